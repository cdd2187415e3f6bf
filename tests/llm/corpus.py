"""Small test corpora and text helpers. All text here is synthetic."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq

from tallyward.sources.tables import create_local_table, table_path

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "target",
    "key",
    "row",
    "count",
    "kept",
    "n_words",
    "start",
    "spans",
    "score",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_text(seed, length, vocabulary=100_000):
    """Generate ``length`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(length))
    return " ".join(word_ids).translate(str.maketrans(string.digits, "aeéioutnsr"))


def make_edge_case_rows():
    """Return rows with nulls, blanks, unusual whitespace, duplicates, shared passages and a long text."""
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 40_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "no\u00a0break\u2003here \x00 \x1c 😀 É é İ"),
        (7, f"{generate_text(7, 30)} {passage} {generate_text(70, 30)}"),
        (8, f"{generate_text(8, 5)}\n{passage}"),
        (-9, passage.replace(" ", "\t\n", 20)),
        (10, generate_text(10, 120)),
        (10, generate_text(10, 120)),
        (10, generate_text(11, 120)),
        (12, generate_text(10, 120)),
        (None, generate_text(11, 120)),
        (None, generate_text(13, 120)),
        (None, None),
        (14, "la " * 700),
        (15, "x" * 3000),
        (16, "same line\n\nsame line\n \n \nsame line\r\nother"),
        (2**62, long_text),
        (17, long_text[-2000:]),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_local_table(
        spark, padded_rows, f"doc_id long, text string, {extra_columns_ddl}"
    ).repartition(3)


def read_table_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
