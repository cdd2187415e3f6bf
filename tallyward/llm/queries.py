"""Queries that run the operators on a data directory, as functions of ``(spark, data_dir)``.

Where an operator returns texts or token ids, its query returns their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.chat_template import (
    format_reply_trees,
    extract_loss_text,
    parse_turns,
)
from tallyward.llm.decontamination import measure_contamination
from tallyward.llm.jaccard_join import cluster_similar_documents
from tallyward.llm.language_model import score_documents
from tallyward.llm.packing import pack_documents
from tallyward.llm.pii import PII_PATTERNS, LEARNED_KIND, find_personal_data
from tallyward.llm.quality_classifier import quality_score, train_classifier
from tallyward.llm.quality_rules import evaluate_repetition
from tallyward.llm.reply_trees import link_turns
from tallyward.llm.substring_dedup import remove_duplicate_passages
from tallyward.llm.suffix_dedup import remove_repeated_strings
from tallyward.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and summarize what remains of each."""
    return remove_duplicate_passages(
        read_corpus_table(spark, data_dir), window=13
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeat_chars", "longest_repeat"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, and summarize what remains of each document."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir), length=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_similar_documents(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five label folds."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _fold_id() == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = quality_score(F.col("text"), train_classifier(documents, labels, "quality"))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the rule-based matches, and all spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("spans", lambda span: span.kind != LEARNED_KIND)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), default_tokenizer_path(), capacity=1024
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four of five folds."""
    return score_documents(read_corpus_table(spark, data_dir), held_out=_fold_id() == 1)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark passages, and report the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return measure_contamination(
        read_corpus_table(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns, parse the output back, and summarize each conversation."""
    parsed = (
        format_reply_trees(link_turns(turns))
        .withColumn("turns", parse_turns(F.col("text")))
        .withColumn("loss", extract_loss_text(F.col("text"), F.col("loss_mask")))
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def _fold_id() -> Column:
    """Assign each ``doc_id`` to one of five folds, consistently across tables and runs."""
    return F.crc32(F.col("doc_id").cast("string")) % 5
