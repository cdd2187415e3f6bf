"""Build two synthetic data directories: one with small edge-case tables, one with empty tables.

Values are sampled from small pools to produce duplicate keys, tied amounts and null-to-null comparisons.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyward.schema import FEED_HEADERS
from tallyward.sources.tables import TABLE_SCHEMAS, create_local_table, table_path

DATE_STRINGS = [
    *("2024-02-05", "5/2/2024", "2024/2/5", " 2024-02-05\xa0", "2024-02-05T23:59:59"),
    *(
        "2023-05-01",
        "2025-12-31",
        "2025-03-25",
        "2023-04-30",
        "2026-01-01",
        "1900-01-01",
    ),
    *(
        "2024-02-30",
        "2024-02-05 24:00:00",
        "05/02/2024 10:00:00",
        "45000",
        "",
        "NA",
        None,
    ),
]
NUMBER_STRINGS = [
    *(
        "1",
        "2",
        "10.50",
        "-3",
        "2.9",
        "0.00005",
        "-0.00004",
        "1.005",
        " 7\t",
        "+.5",
        "5.",
        "1e2",
    ),
    *("12,5", "1.234,56", "R$ 3", "1e20", "NaN", "inf", "NA", "", " ", None),
]
CUSTOMERS = ["1", "2", "007", "7", "10", "15", "900", " 1", "1 ", "", "N/A", None]
INSURERS = [
    "Saúde",
    "SAÚDE",
    "saude",
    "Saúdes",
    "OpB",
    " OpB\xa0",
    'O "p", x',
    "OP-1",
    "",
    None,
]
PROCEDURES = [
    "Proc1",
    "P01",
    "p01",
    "PROC 1",
    "Raio\N{MUSICAL SYMBOL G CLEF}",
    " ",
    "NULL",
    None,
]
CATEGORIES = ["A", "A", "B", " C", "a", None]
STATES = ["SP", "SP", "RJ", " BA", "sp", None]
SEGMENTS = ["Ouro", "Prata", " Ouro", "N/A", "", None]
DAYS = [
    *(
        date(2024, 2, 5),
        date(2024, 2, 12),
        date(2024, 2, 20),
        date(2024, 3, 1),
        date(2025, 2, 1),
    ),
    *(date(2025, 3, 20), date(2025, 11, 3), date(2025, 12, 31), date(1900, 1, 1), None),
]
AMOUNTS = [
    *map(Decimal, ("0", "10", "10", "10.01", "30", "30.01", "999.99", "-10")),
    None,
]


def _generate_timestamp(rng):
    return datetime(2024, 2, 1) + timedelta(days=rng.choice([0, 37, 38, 70, 500]))


def _generate_fields(rng):
    pools = [DATE_STRINGS, CUSTOMERS, INSURERS, PROCEDURES, CATEGORIES]
    pools += [NUMBER_STRINGS, NUMBER_STRINGS, STATES, NUMBER_STRINGS]
    return [rng.choice(pool) for pool in pools]


def _generate_feed_rows(rng):
    paths = [
        "sistema/a.csv",
        "sistema/b.csv",
        "operadoras/a.csv",
        "outros/x/y.csv",
        "solto",
    ]
    rows = [
        [3 * n, rng.choice(paths), _generate_timestamp(rng), *_generate_fields(rng)]
        for n in range(1500)
    ]
    for row in rows[::100]:
        row[5] = "long " * 20
    return [
        *rows,
        [-1, "sistema/only.csv", _generate_timestamp(rng), "2024-02-05", *[None] * 8],
    ]


def _generate_feed_files(rng):
    def format_csv_line(values, delimiter):
        texts = (value or "" for value in values)
        return delimiter.join(
            (
                '"' + text.replace('"', '""') + '"'
                if delimiter in text or '"' in text
                else text
            )
            for text in texts
        )

    files = {
        "sistema/empty.csv": b"",
        "sistema/blank.csv": b"\r\n\n",
        "operadoras/header.csv": b"Data|UF",
        "operadoras/note.txt": "só uma nota\noutra".encode("latin-1"),
    }
    names = ["a.csv", "_b.txt", ".c", "D (1) 50%+[x].CSV", "sem_ponto", "antigos/e.csv"]
    paths = [
        f"{folder}/{name}" for folder in ("sistema", "operadoras") for name in names
    ]
    for file_index, path in enumerate(paths):
        delimiter, column_order = ",;|\t"[file_index % 4], rng.sample(range(10), 10)
        header = [*FEED_HEADERS.values(), "Observação"]
        if file_index == 1:
            header = [f" {name}" for name in header]
        records = [[*_generate_fields(rng), "a;b"] for _ in range(40)]
        for index, record in enumerate(records[1:]):
            record[1] = f"{file_index}-{index}"
        rows = [[row[index] for index in column_order] for row in (header, *records)]
        rows[5].append("surplus")
        rows[6] = rows[6][:1]
        text = ("\r\n" if file_index % 3 else "\n\n").join(
            format_csv_line(row, delimiter) for row in rows
        )
        files[path] = text.encode(
            ("utf-8", "latin-1", "utf-8-sig")[file_index % 3], "replace"
        )
    return [
        (path, _generate_timestamp(rng), content) for path, content in files.items()
    ]


def _generate_visits(rng, count, customers=CUSTOMERS):
    """Generate typed visit rows with unique keys."""
    keys = [
        (day, customer_id, procedure)
        for day in DAYS
        for customer_id in customers
        for procedure in PROCEDURES
    ]
    return [
        (
            *(day, customer, rng.choice(INSURERS), procedure, rng.choice(CATEGORIES)),
            *(rng.choice([0, 1, 3, None]), rng.choice(AMOUNTS), rng.choice(AMOUNTS)),
        )
        for day, customer, procedure in rng.sample(keys, count)
    ]


def _generate_staged_visits(rng, stored_visits):
    new_visits = _generate_visits(rng, 30, ["new"])
    other_visits = _generate_visits(rng, 30, ["other"])
    oversized_row = (date(2024, 2, 5), "x", "OpB", "P01", "A" + " " * 10, 1, None, None)
    batches = [
        new_visits[:20],
        new_visits[19:] + other_visits[:5],
        other_visits,
        _generate_visits(rng, 100),
        stored_visits[:50],
        _generate_visits(rng, 100),
        [new_visits[0], new_visits[0]],
        [oversized_row],
    ]
    return [
        (2 * batch_index, *row)
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]


def _generate_detail_sheet(rng, stored_visits):
    special_char_ids = ["two\r\nlines", "back\\slash`", '"']
    rows = [
        *stored_visits[:100],
        *stored_visits[:20],
        *_generate_visits(rng, 200, CUSTOMERS + special_char_ids),
    ]
    return [
        (
            *row[:5],
            rng.choice(STATES),
            Decimal("1.2345"),
            *row[6:],
            rng.choice(SEGMENTS),
        )
        for row in rows
    ] + [
        (None,) * 10,
        (*stored_visits[200][:5], "SP", None, None, Decimal("0.005"), None),
    ]


def generate_edge_case_tables():
    rng = random.Random(7)
    stored_visits = _generate_visits(rng, 400)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(20)]
    return {
        "feed_files": _generate_feed_files(rng),
        "feed_rows": _generate_feed_rows(rng),
        "stored_visits": [
            (7 * n + 1, *row, _generate_timestamp(rng))
            for n, row in enumerate(stored_visits)
        ],
        "staged_visits": _generate_staged_visits(rng, stored_visits),
        "detail_sheet": _generate_detail_sheet(rng, stored_visits),
        "customer_segments": [
            *[(rng.choice(CUSTOMERS[2:]), rng.choice(SEGMENTS)) for _ in range(14)],
            *[("2", "Prata"), ("0-3", "Ouro"), ("0-3", "Ouro")],
        ],
        "customer_map": [
            *chain,
            *[
                ("c20", " 900"),
                ("1", "2"),
                ("2", "1"),
                ("tail", "1"),
                ("10", "10"),
                ("1 ", "2"),
            ],
            *[
                ("007", "7"),
                ("007", "70"),
                ("via", "007"),
                (None, "1"),
                ("15", ""),
                ("u", "v"),
            ],
        ],
        "insurer_map": [
            *[
                ("saúde ", "Saúde"),
                ("SAÚDE", " Saúde"),
                ("op-1", "OpB"),
                ("OP-1", "Saúde"),
            ],
            *[("opb", "OP-1"), (None, "x"), ("y", " "), ("z", "ab")],
        ],
        "load_log": [(5, datetime(2025, 1, 1), 3, 3, None, None)],
        "report_settings": [
            (1, None, None, None, None, None, None, None),
            (2, " 5/2/2024 ", "junk", "", ["SP", None, "SP"], [None], "Operadora", 2),
            (3, "2025-01-01", "2024-01-01", "BRL", [], [], "ClienteId", 3),
            (4, "", "2024-02-05 00:00:00", "R$", ["sp"], ["A", "a"], "operadora", 5000),
            (5, None, None, None, [], ["B"], "Procedimento", -1),
        ],
    }


def write_data_dir(spark, data_dir, tables):
    """Write every table to the data directory as Parquet; tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        create_local_table(spark, tables.get(name, []), schema).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)
