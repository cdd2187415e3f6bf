"""Detect benchmark contamination in training documents using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.documents import row_key, with_row_key
from tallyward.llm.positional_index import (
    build_postings,
    find_phrases,
    add_document_key,
    extract_terms,
)
from tallyward.llm.scratch import ScratchTable


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split each benchmark item into sliding windows of ``window`` words.

    Returns ``item_id``, ``terms`` and ``phrase`` (the hash of ``terms``). An item shorter than
    ``window`` produces a single window, and an item with no words produces none.
    """
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        benchmark.select(
            "item_id", extract_terms(F.col("text").cast("string")).alias("words")
        )
        .filter("size(words) > 0")
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            F.col("item_id").cast("string"),
            F.slice("words", "first", window).alias("terms"),
        )
        .withColumn("phrase", F.xxhash64("terms"))
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, ``items`` and
    ``row_key``. ``n_hit`` is the number of words covered by any matching benchmark window, and
    ``items`` lists the matching item ids as sorted strings. Setting ``slop`` also allows proximity
    matches; see ``find_phrases``. Matching ignores ASCII case and punctuation.

    Null text is treated as empty. Each row is evaluated on its own text, even if its id is null or
    duplicated. Benchmark rows that share an id are treated as one item. Those with a null id count
    toward ``n_hit`` but are omitted from ``items``.
    """
    with (
        ScratchTable(build_benchmark_windows(benchmark, window), "windows") as windows,
        ScratchTable(build_postings(documents), "postings") as postings,
    ):
        phrases = windows.select("phrase", "terms").distinct()
        matches = find_phrases(postings, documents, phrases, slop)
        word_counts = postings.groupBy("document").agg(
            (F.max("position") + 1).alias("n_words")
        )
        report = (
            add_document_key(documents)
            .select("document", "doc_id", row_key())
            .join(word_counts, "document", "left")
            .join(_aggregate_hits(matches, windows), "document", "left")
            .selectExpr(
                "doc_id",
                "bigint(coalesce(n_words, 0)) AS n_words",
                "bigint(coalesce(n_hit, 0)) AS n_hit",
                "coalesce(items, array()) AS items",
                "row_key",
            )
        )
        return ScratchTable(report, "contamination").rows


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that ``measure_contamination`` finds a match in, preserving all columns."""
    contaminated = measure_contamination(documents, benchmark, window, slop).filter(
        "n_hit > 0"
    )
    contaminated_keys = ScratchTable(
        contaminated.select("row_key").distinct(), "contaminated"
    ).rows
    return (
        with_row_key(documents)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _aggregate_hits(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the matched word positions and collect the matched item ids for each document.

    Both collected sets are bounded: positions by document length, item ids by benchmark size.
    """
    phrase_items = windows.select(
        "phrase", "item_id", F.size("terms").alias("length")
    ).distinct()
    return (
        matches.join(phrase_items, "phrase")
        .withColumn("position", F.expr("explode(sequence(start, start + length - 1))"))
        .groupBy("document")
        .agg(
            F.size(F.collect_set("position")).alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
