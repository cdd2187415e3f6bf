"""Compare quoted-field parsing with Python's csv reader on exhaustively generated short strings."""

import csv
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyward.functions.fields import ends_in_quotes, split_fields
from tallyward.sources.files import LISTING_SCHEMA, FileSet
from tallyward.sources.tables import create_local_table


@pytest.mark.parametrize("delimiter", ["|", "\t", ":"])
def test_quote_parsing_matches_stdlib_csv_reader(spark, delimiter):
    texts = [
        "".join(text)
        for n in range(1, 7)
        for text in product(f'é"\n{delimiter}', repeat=n)
    ]
    parsed_df = create_local_table(spark, zip(texts), "text string").select(
        "text",
        ends_in_quotes(F.col("text"), F.lit(delimiter)),
        split_fields("text", F.lit(delimiter)),
    )
    for text, has_unclosed_quote, fields in parsed_df.collect():
        *_, last_record = csv.reader(
            f"{text}\nend".splitlines(True), delimiter=delimiter
        )
        assert has_unclosed_quote == (last_record != ["end"]), text
        if "\n" not in text:
            assert fields == next(csv.reader([text], delimiter=delimiter)), text


def test_large_file_is_split_into_many_partitions(spark, tmp_path):
    size_bytes = 1 << 30
    listing_df = create_local_table(spark, [("a.csv", size_bytes)], LISTING_SCHEMA)
    files = FileSet(str(tmp_path), listing_df, 1, size_bytes, size_bytes)
    assert files.fetch(files.blocks()).rdd.getNumPartitions() >= 32
