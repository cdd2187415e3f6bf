"""Tests for file ingestion. All file contents, including the undecodable bytes, are synthetic."""

import csv
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyward.reports.feed_quality import detect_header_drift
from tallyward.schema import DIMENSION_HEADERS, FEED_HEADERS
from tallyward.sources.delimited import profile_files, read_lookup, read_records
from tallyward.sources.files import list_folders
from tallyward.sources.inbox import (
    list_deliveries,
    build_manifest,
    read_raw_feed,
    restore_files,
)
from tallyward.sources.tables import create_local_table
from tests.helpers import CSV_HEADER, collect_sorted_tuples, write_files

UTF8_BOM = b"\xef\xbb\xbf"


def test_manifest_lists_deliveries_in_ingest_order(spark, tmp_path):
    files = {
        "operadoras/A.txt": b"a|b\n1|\xe9",
        "sistema/z {1}: 5%.gz": "a\tb\r\n\r\n1\té\r\n2\tx\r\n",
        "sistema/_under.csv": UTF8_BOM + b"\na;b\n",
        "sistema/.hidden": b"",
        "sistema/no_dot": "a\n1",
        "sistema/old.d/copy.csv": "a\n1",
        "drafts/draft.csv": "a\n1",
    }
    manifest_df = build_manifest(
        list_deliveries(spark, write_files(tmp_path / "in box%20", files))
    )
    assert [tuple(row) for row in manifest_df.orderBy("file_no").collect()] == [
        ("sistema/.hidden", 1, "utf-8", ",", 0),
        ("sistema/_under.csv", 2, "utf-8", ";", 0),
        ("sistema/z {1}: 5%.gz", 3, "utf-8", "\t", 2),
        ("operadoras/A.txt", 4, "latin-1", "|", 1),
    ]


def test_missing_inbox_is_treated_as_empty(spark, tmp_path):
    files = list_deliveries(spark, str(tmp_path / "nowhere"))
    assert files.count == 0
    assert read_raw_feed(files).collect() == []


def test_maps_fields_by_header_and_preserves_extra_columns(spark, tmp_path):
    text = '"UF";Nota; ClienteId ;UF;data\nSP;"a;""b""";007;XX;d;surplus\nNA\n'
    files = list_deliveries(spark, write_files(tmp_path, {"sistema/a.csv": text}))
    full_row, short_row = read_raw_feed(files).orderBy("record_no").collect()
    assert (full_row.uf, full_row.cliente_id, full_row.data_atend) == (
        "SP",
        "007",
        None,
    )
    assert full_row.extras == {"Nota": 'a;"b"', "data": "d"}
    assert (short_row.uf, short_row.cliente_id, short_row.extras) == (
        None,
        None,
        {"Nota": None, "data": None},
    )

    exact_match_df = read_records(files, FEED_HEADERS, trim_names=False)
    assert collect_sorted_tuples(exact_match_df, "record_no", "uf", "cliente_id") == [
        (1, "SP", None),
        (2, "NA", None),
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 10**6])
def test_records_are_independent_of_block_boundaries(spark, tmp_path, block_bytes):
    values = [f"ç{number}" * (number % 9 + 1) for number in range(60)]
    text = "\r\n" * 9 + "Nº;x\r\n" + "".join(f"{value};\r\n\n" for value in values)
    contents = {
        "sistema/a.csv": UTF8_BOM + text.encode(),
        "sistema/b.csv": text.encode() + b"\xe9",
    }
    inbox = write_files(tmp_path, contents)
    files = replace(list_deliveries(spark, inbox), block_bytes=block_bytes)

    def decode_as_latin1(value):
        return value.encode().decode("latin-1")

    records_df = read_records(files, {"utf": "Nº", "latin": decode_as_latin1("Nº")})
    assert collect_sorted_tuples(
        records_df, "file_path", "record_no", "utf", "latin"
    ) == [
        *(("sistema/a.csv", n, value, None) for n, value in enumerate(values, 1)),
        *(
            ("sistema/b.csv", n, None, decode_as_latin1(value))
            for n, value in enumerate(values, 1)
        ),
        ("sistema/b.csv", 61, None, "é"),
    ]
    profile = collect_sorted_tuples(
        profile_files(files), "file_encoding", "file_delimiter", "record_count"
    )
    assert profile == [("latin-1", ";", 61), ("utf-8", ";", 60)]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    text = CSV_HEADER + "\n" + "2024-01-10,1,OpA,P1,A,1,10,SP,10\n" * 150_000
    files = list_deliveries(spark, write_files(tmp_path, {"sistema/large.csv": text}))
    records_df = read_records(replace(files, block_bytes=1 << 15), FEED_HEADERS)
    partition_counts = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 150_000
    assert max(partition_counts) < 60_000


def test_ignores_bytes_appended_after_listing(spark, tmp_path):
    files = list_deliveries(spark, write_files(tmp_path, {"sistema/a.csv": "UF\nSP\n"}))
    write_files(
        tmp_path, {"sistema/a.csv": "UF\nSP\nRJ\n", "sistema/b.csv": "UF\nMG\n"}
    )
    assert collect_sorted_tuples(read_records(files, FEED_HEADERS), "uf") == [("SP",)]


def test_header_drift(spark, tmp_path):
    files = {
        "sistema/good.csv": f'{CSV_HEADER}\n1,2,"3,3",4,5,6,7,8,9',
        "sistema/odd.csv": "UF ;Data;x;x;Data\n1;2\n1;2;3;4;5;6\n1;2;3;4;5",
        "sistema/void.csv": "",
    }
    drift_df = detect_header_drift(list_deliveries(spark, write_files(tmp_path, files)))
    missing_headers = (
        "ClienteId,Operadora,Procedimento,Categoria,Qtde,PrecoUnitario,Receita"
    )
    assert collect_sorted_tuples(drift_df, *drift_df.columns) == [
        ("sistema/good.csv", "", 0, False, False, 0, 0),
        ("sistema/odd.csv", missing_headers, 2, True, True, 1, 1),
        ("sistema/void.csv", CSV_HEADER, 0, False, False, 0, 0),
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("one.csv", [("1", "Médio")]),
        ("parts", [("2", None), ("3", "Ouro")]),
        ("missing.csv", []),
    ],
)
def test_read_lookup_accepts_file_directory_or_missing_path(
    spark, tmp_path, name, rows
):
    files = {
        "one.csv": "Segmento;ClienteId\nMédio;1".encode("latin-1"),
        "parts/a.csv": "ClienteId\n2",
        "parts/b.csv": "ClienteId|Segmento\n3|Ouro",
        "parts/.a.csv.crc": "ClienteId\nchecksum",
    }
    dimension_df = read_lookup(
        spark, f"{write_files(tmp_path, files)}/{name}", DIMENSION_HEADERS
    )
    assert collect_sorted_tuples(dimension_df, *DIMENSION_HEADERS) == rows


def test_restore_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    content = bytes(range(256))
    paths = [
        "sistema/a.gz",
        "../escaped.csv",
        "sistema/../../escaped.csv",
        "/rooted.csv",
    ]
    archive_df = create_local_table(
        spark, [(p, content) for p in paths], "file_path string, content binary"
    )
    restore_files(archive_df, str(tmp_path / "inbox"))
    restored_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert restored_files == {tmp_path / "inbox/sistema/a.gz": content}


def test_conflicting_non_delivery_paths_do_not_block_restore(spark, tmp_path):
    paths = [
        "sistema/old",
        "sistema/old/b.csv",
        "sistema/a.csv/c.csv",
        "sistema/a.csv",
        "sistema",
    ]
    archive_df = create_local_table(
        spark, [(p, b"UF") for p in paths], "file_path string, content binary"
    )
    restore_files(archive_df, str(tmp_path))
    files = list_deliveries(spark, str(tmp_path))
    assert collect_sorted_tuples(files.listing, "file_path") == [("sistema/a.csv",)]


def test_listing_is_complete_and_split_across_partitions(spark, tmp_path):
    files = {f"sistema/{number}.csv": "x" * number for number in range(200)}
    listing_df = list_folders(
        spark, write_files(tmp_path, files), ["sistema"], page_files=7
    )
    assert collect_sorted_tuples(listing_df, "file_path", "size") == sorted(
        (path, len(content)) for path, content in files.items()
    )
    assert (
        max(
            row[1]
            for row in listing_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 70
    )


def test_read_lookup_preserves_multiline_fields_and_extra_columns(spark, tmp_path):
    text = 'ClienteId,Segmento,Região.1,SEGMENTO\n1,"Ouro\nVIP",Sul,x\n2,Prata\n'
    dimension_df = read_lookup(
        spark, write_files(tmp_path, {"a.csv": text}), DIMENSION_HEADERS
    )
    assert dimension_df.columns == [
        "cliente_id",
        "segmento",
        "Região.1",
        "SEGMENTO (2)",
    ]
    rows = sorted(dimension_df.collect())
    assert rows == [("1", "Ouro\nVIP", "Sul", "x"), ("2", "Prata", None, None)]


@pytest.mark.parametrize("block_bytes", [3, 50, 10**6])
def test_multiline_parsing_matches_stdlib_csv(spark, tmp_path, block_bytes):
    body = random.Random(3).choices(
        ["é", "b", '"', '"', ";", ",", "\n", "\r\n"], k=1500
    )
    text = "\n\nx;y\n" + "".join(body)
    files = list_deliveries(spark, write_files(tmp_path, {"sistema/a.csv": text}))
    records_df = read_records(
        replace(files, block_bytes=block_bytes), {"x": "x", "y": "y"}, True
    )
    rows = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]
    expected = [(record_no, *row, None)[:3] for record_no, row in enumerate(rows)]
    assert collect_sorted_tuples(records_df, "record_no", "x", "y") == expected[1:]
