"""The data rules reimplemented in DuckDB SQL, as fragments for the queries' ``_SQL`` constants.

They share no code with the Spark expressions, so they serve as an independent reference.
The ``_CTE`` and ``_CTES`` constants are common table expressions, to be listed after ``WITH``.
"""

from tallyward.functions.text import MISSING_TOKENS

KEY_COLUMNS = "data_atend, cliente_id, procedimento"
VALUE_COLUMNS = "operadora, categoria, qtde, preco_unitario, receita"
VISIT = "data_atend, cliente_id, operadora, procedimento, categoria, qtde, preco_unitario, receita"
FEED_COLUMNS = VISIT.replace("categoria", "categoria, uf")
KEY_ORDER = "data_atend NULLS FIRST, cliente_id NULLS FIRST, procedimento NULLS FIRST"
STANDARD_HEADERS = (
    "['Data', 'ClienteId', 'Operadora', 'Procedimento', 'Categoria', 'Qtde', 'PrecoUnitario', "
    "'UF', 'Receita']"
)

NOW = "TIMESTAMP '2026-04-01'"
MONTH = "strftime(data_atend, '%Y-%m')"
MONTH_START = "date_trunc('month', data_atend)::DATE"
FOLDER = "split_part(file_path, '/', 1)"
SERIES = "cliente_id || ' – ' || coalesce(segmento, 'N/A')"
IN_PERIOD = "data_atend BETWEEN DATE '2023-05-01' AND DATE '2025-12-31'"
IN_STATES = "uf IN ('SP', 'RJ', 'MG', 'PR', 'RS', 'BA')"
IN_CATEGORIES = "categoria IN ('A', 'B', 'C')"
IN_SCOPE = f"{IN_PERIOD} AND {IN_STATES} AND {IN_CATEGORIES}"
EXCEEDS_LENGTH_LIMITS = """coalesce(greatest(length(cliente_id), length(operadora), length(procedimento)) > 50
    OR length(categoria) > 10, false)"""
QUALITY_COUNTS = """count(*) AS row_count, count(*) - count(data_atend) AS invalid_dates,
    count(data_atend) FILTER (WHERE qtde < 0) AS negative_qtde,
    count(data_atend) FILTER (WHERE preco_unitario < 0) AS negative_preco"""


def sum_revenue(scale: int) -> str:
    return f"coalesce(sum(receita), 0)::DECIMAL(28, {scale})"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def rank(label: str, partition_by: str = "") -> str:
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    order_by = f"receita DESC NULLS LAST, {label} NULLS LAST"
    return f"(row_number() OVER ({partition} ORDER BY {order_by}))::INT"


def key_join_condition(left: str, right: str) -> str:
    keys = KEY_COLUMNS.split(", ")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def select_latest_versions(source: str, partition_by: str = "") -> str:
    partition_keys = ", ".join(filter(None, [partition_by, KEY_COLUMNS]))
    return f"""(SELECT *, count(*) OVER (PARTITION BY {partition_keys}) AS versions FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY seq DESC) = 1)"""


def percentile_90(amount: str = "coalesce(receita, 0)") -> str:
    """Return SQL for the exact 90th percentile, as a decimal."""
    sorted_values = f"list_sort(list({amount}))"
    index_tenths = "9 * (count(*) - 1)"
    lower = f"{sorted_values}[{index_tenths} // 10 + 1]"
    upper = f"{sorted_values}[({index_tenths} + 9) // 10 + 1]"
    weight = f"({index_tenths} % 10)::INT * 0.1"
    return f"coalesce({lower} + ({upper} - {lower})::DECIMAL(24, 4) * {weight}, 0)"


def trim(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def present(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS!r} THEN {text} END"


def clean(text: str) -> str:
    return trim(present(text))


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({trim(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast({trim(text)} AS DECIMAL(18, 4)) END"""


def parse_comma_decimal(text: str) -> str:
    return f"""coalesce({number(f"replace({text}, ',', '.')")}, 0)"""


def whole(amount: str) -> str:
    return f"coalesce(try_cast(trunc({amount}) AS INT), 0)"


def plain_date(text: str) -> str:
    date_formats = {
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y",
        r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
    }
    cases = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{fmt}')::DATE"
        for pattern, fmt in date_formats.items()
    )
    return f"CASE {cases} END"


def parse_date_or_timestamp(text: str) -> str:
    timestamp_pattern = r"^(\d{4}-\d\d?-\d\d?)[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
    return plain_date(rf"regexp_replace({trim(text)}, '{timestamp_pattern}', '\1')")


def loader_label(text: str) -> str:
    default = "" if text == "cliente_id" else "N/A"
    return trim(f"coalesce(nullif({text}, ''), '{default}')")


def apply_to_columns(rule, columns: str) -> str:
    """Return a select list that applies ``rule`` to each of the comma-separated columns."""
    return ", ".join(f"{rule(column)} AS {column}" for column in columns.split(", "))


IMPUTED_REVENUE = """try_cast(coalesce(qtde, 0)::DECIMAL(38, 4) * coalesce(preco_unitario, 0)
    AS DECIMAL(18, 4))"""
STORAGE_CASTS = f"""{whole("qtde")} AS qtde,
    round(coalesce(preco_unitario, 0), 2)::DECIMAL(18, 2) AS preco_unitario,
    round(coalesce(receita, 0), 2)::DECIMAL(18, 2) AS receita"""


def report_cleaning_ctes(source: str) -> str:
    """Return the ``typed``, ``clamped``, ``cleaned`` and ``in_scope`` CTEs."""
    return f"""
typed AS (
    SELECT * REPLACE ({parse_date_or_timestamp("data_atend")} AS data_atend,
        {apply_to_columns(clean, "cliente_id, operadora, procedimento, categoria, uf")},
        {apply_to_columns(number, "qtde, preco_unitario, receita")})
    FROM {source}),
clamped AS (
    SELECT * REPLACE ({apply_to_columns(lambda c: f"if({c} < 0, 0, {c})", "qtde, preco_unitario")})
    FROM typed),
cleaned AS (
    SELECT * REPLACE (coalesce(receita, {IMPUTED_REVENUE}) AS receita), receita IS NULL AS imputed
    FROM clamped WHERE data_atend IS NOT NULL),
in_scope AS (SELECT * FROM cleaned WHERE {IN_SCOPE})"""


def loader_cleaning_ctes(source: str) -> str:
    """Return the CTEs that define ``loadable``."""
    return f"""
loader_typed AS (
    SELECT * REPLACE ({plain_date("data_atend")} AS data_atend,
        {apply_to_columns(loader_label, "cliente_id, operadora, procedimento, categoria")},
        greatest({whole(parse_comma_decimal("qtde"))}, 0) AS qtde,
        greatest({parse_comma_decimal("preco_unitario")}, 0) AS preco_unitario,
        CASE WHEN receita NOT IN ('', 'NA') THEN {parse_comma_decimal("receita")} END AS receita)
    FROM {source}),
loadable AS (
    SELECT * REPLACE ({STORAGE_CASTS})
    FROM (SELECT * REPLACE (coalesce(receita, {IMPUTED_REVENUE}) AS receita) FROM loader_typed)
    WHERE data_atend IS NOT NULL)"""


FEED_CTES = report_cleaning_ctes("feed_rows")

DIMENSION_CTE = f"dimension AS (SELECT {apply_to_columns(clean, 'cliente_id, segmento')} FROM customer_segments)"


def entries(table: str) -> str:
    return f"""entries AS (
    SELECT DISTINCT * FROM (SELECT {apply_to_columns(trim, "de, para")} FROM {table})
    WHERE de <> '' AND para <> '')"""


INSURER_MAPPING_CTES = f"""{entries("insurer_map")},
targets AS (
    SELECT lower(de) AS spelling, min(para) AS target FROM entries
    GROUP BY 1 HAVING count(DISTINCT para) = 1)"""
RECODED_PROCEDURE = (
    "if(procedimento IN ('PROC-01', 'P01', 'PROC 1'), 'Proc1', procedimento)"
)


def _split_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(delim || {line},
            '[' || delim || ']("(?:[^"]|"")*"|[^' || delim || ']*)', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))"""


FILE_CTES = rf"""
listed AS (
    SELECT file_path, {FOLDER} = 'operadoras' AS second_folder,
        length(hex(content)) // 2 AS size, regexp_replace(hex(content), '^EFBBBF', '') AS digits
    FROM feed_files WHERE regexp_full_match(file_path, '(sistema|operadoras)/[^/]*\.[^/]*')),
decoded AS (
    SELECT * EXCLUDE (digits), try(decode(unhex(digits))) IS NOT NULL AS utf8,
        list_filter(regexp_split_to_array(coalesce(try(decode(unhex(digits))), array_to_string(
            list_transform(regexp_extract_all(digits, '..'), lambda byte: chr(('0x' || byte)::INT)),
            '')), '\r?\n'), lambda line: line <> '') AS lines
    FROM listed),
delimited AS (
    SELECT *, CASE WHEN contains(lines[1], ',') THEN ',' WHEN contains(lines[1], ';') THEN ';'
        WHEN contains(lines[1], '|') THEN '|' WHEN contains(lines[1], chr(9)) THEN chr(9)
        ELSE ',' END AS delim
    FROM decoded),
files AS (
    SELECT *, list_transform(written_names, lambda name: {trim("name")}) AS trimmed_names
    FROM (SELECT *, coalesce({_split_fields("lines[1]")}, []) AS written_names FROM delimited)),
split_records AS (
    SELECT * EXCLUDE (line), {_split_fields("line")} AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(len(lines))) AS record_no
          FROM files)
    WHERE record_no > 0)"""


def file_records_cte(header_column: str) -> str:
    """Return the CTEs for ``records``, mapping fields by ``written_names`` or ``trimmed_names``."""
    columns = FEED_COLUMNS.replace(
        "uf, qtde, preco_unitario", "qtde, preco_unitario, uf"
    ).split(", ")
    select_list = ", ".join(
        f"fields[list_position({header_column}, {STANDARD_HEADERS}[{position}])] AS {column}"
        for position, column in enumerate(columns, 1)
    )
    return f"""{FILE_CTES},
records AS (
    SELECT file_path, record_no, {select_list},
        row_number() OVER (ORDER BY second_folder, file_path, record_no) AS seq
    FROM split_records)"""


BATCH_CTES = f"""
batches AS (
    SELECT batch_id, count(*) AS batch_rows,
        count(*) = count(DISTINCT ({KEY_COLUMNS})) AND NOT bool_or({EXCEEDS_LENGTH_LIMITS}) AS valid
    FROM staged_visits GROUP BY batch_id),
accepted AS (FROM staged_visits WHERE batch_id IN (SELECT batch_id FROM batches WHERE valid))"""


def select_if_valid(source: str) -> str:
    """Select all of ``source``, or nothing if it has duplicate keys or exceeds a length limit."""
    return f"""(SELECT * FROM {source} WHERE (
        SELECT count(*) = count(DISTINCT ({KEY_COLUMNS})) AND NOT bool_or({EXCEEDS_LENGTH_LIMITS}) FROM {source}))"""


def inserted(
    source: str, id_offset: str, order_by: str = KEY_ORDER, load_date: str = NOW
) -> str:
    return f"""SELECT {id_offset} + row_number() OVER (ORDER BY {order_by}) AS id, {VISIT},
        {load_date} AS load_date FROM {source}"""


MAX_STORED_ID = "(SELECT coalesce(max(id), 0) FROM stored_visits)"


def select_after_upsert(changes: str, order_by: str = KEY_ORDER) -> str:
    """Select the contents of the stored table after upserting ``changes``."""
    new_rows = (
        f"{changes} c ANTI JOIN stored_visits s ON {key_join_condition('s', 'c')}"
    )
    return f"""
SELECT * FROM stored_visits s ANTI JOIN {changes} c ON {key_join_condition("s", "c")}
UNION ALL SELECT s.id, {apply_to_columns(lambda column: f"c.{column}", VISIT)}, {NOW}
    FROM stored_visits s JOIN {changes} c ON {key_join_condition("s", "c")}
UNION ALL {inserted(new_rows, MAX_STORED_ID, order_by)}"""


def select_after_replace(source: str) -> str:
    """Select the stored table after overwriting it with ``source``; an empty source is a no-op."""
    return f"""{inserted(source, "0")}
UNION ALL SELECT * FROM stored_visits WHERE NOT EXISTS (FROM {source})"""


def select_top_by_revenue(source: str, label: str, top_n: int) -> str:
    """Select the top ``top_n`` labels by revenue as ``rank_no``, ``label`` and ``receita``."""
    return f"""(
    SELECT {rank("label")} AS rank_no, *
    FROM (SELECT {label} AS label, {sum_revenue(4)} AS receita FROM {source} GROUP BY 1)
    QUALIFY rank_no <= {top_n})"""


DATED_DETAIL = "detail_sheet WHERE data_atend IS NOT NULL"


def select_dashboard(label: str, top_n: int) -> str:
    """Select a dashboard over the detail sheet, in long format."""
    return f"""(
    WITH dated AS (SELECT {MONTH} AS mes, {label} AS label, receita FROM {DATED_DETAIL}),
    months AS (SELECT mes, {sum_revenue(4)} AS total FROM dated GROUP BY mes),
    grid AS (
        SELECT rank_no, label, unnest((SELECT list(mes) FROM months)) AS mes
        FROM {select_top_by_revenue("dated", "label", top_n)})
    SELECT grid.mes, rank_no, grid.label, {sum_revenue(4)} AS receita, total
    FROM grid JOIN months ON months.mes = grid.mes
    LEFT JOIN dated ON dated.mes = grid.mes AND dated.label IS NOT DISTINCT FROM grid.label
    GROUP BY ALL)"""
