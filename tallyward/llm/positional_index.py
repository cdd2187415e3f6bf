"""A positional inverted index with phrase and proximity search, using no Python UDFs.

The index is partitioned by document, like the corpus, so building it needs no shuffle and frequent
terms cause no partition skew. A search only reads the posting lists of each phrase's rarest terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.documents import select_id_and_text
from tallyward.llm.scratch import ScratchTable

# Any non-alphanumeric ASCII character is a word delimiter.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"

# Each row holds only a few numbers, so the broadcast hash table stays within tens of megabytes.
_MOST_BROADCAST_ROWS = 500_000


def extract_terms(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters only."""
    return F.transform(_extract_words(text), _ascii_lower)


def add_document_key(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``document``, the hash key that postings join on."""
    return select_id_and_text(documents).withColumn(
        "document", F.xxhash64("doc_id", "text")
    )


def build_postings(documents: DataFrame) -> DataFrame:
    """Return one row per word occurrence: ``term`` (a 32-bit hash), ``document``, ``position``."""
    words = add_document_key(documents).select(
        "document",
        F.posexplode(_extract_words(F.col("text"))).alias("position", "word"),
    )
    return words.select(
        F.hash(_ascii_lower(F.col("word"))).alias("term"), "document", "position"
    )


def find_phrases(
    postings: DataFrame,
    documents: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    num_probes: int = 3,
) -> DataFrame:
    """Return all phrase matches as ``document``, ``doc_id``, ``phrase``, ``start``, ``exact``.

    ``phrases`` has a unique numeric id ``phrase`` and a non-empty array ``terms``. In a match, the
    first term is exactly at ``start`` and every other term is within ``slop`` words of its expected
    position. The match is ``exact`` if every term is at its expected position.

    The posting lists of a phrase's ``num_probes`` rarest terms are shifted by the terms' offsets
    and intersected, rarest first. The remaining candidates are verified against the text, so
    neither ``num_probes`` nor hash collisions affect the result.
    """
    if slop < 0 or num_probes < 1:
        raise ValueError("slop cannot be negative, and at least one list must be read")
    with ScratchTable(
        _select_rarest_terms(postings, phrases, num_probes), "probes"
    ) as probes:
        common_starts = _find_candidate_starts(postings, probes, 0, slop)
        for rank in range(1, num_probes):
            starts = _find_candidate_starts(postings, probes, rank, slop)
            common_starts = common_starts.join(
                starts, ["document", "phrase", "start"], "left_semi"
            )
        candidates = ScratchTable(common_starts.distinct(), "candidates").rows
    return _verify_candidates(candidates, add_document_key(documents), phrases, slop)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is only
    used for pure ASCII words.
    """
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        translated
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= _MOST_BROADCAST_ROWS else df


def _select_rarest_terms(
    postings: DataFrame, phrases: DataFrame, num_probes: int
) -> DataFrame:
    """Return each phrase's rarest terms as ``phrase``, ``rank``, ``term`` and ``offset``.

    A phrase with fewer than ``num_probes`` terms is padded by repeating its last-ranked term.
    """
    terms = phrases.select(
        "phrase", F.posexplode("terms").alias("offset", "word")
    ).select("phrase", "offset", F.hash("word").alias("term"))
    query_postings = postings.join(
        _broadcast_if_small(terms.select("term")), "term", "left_semi"
    )
    term_counts = terms.join(query_postings.groupBy("term").count(), "term", "left")
    by_rarity = F.array_sort(F.collect_list(F.struct("count", "offset", "term")))
    return (
        term_counts.groupBy("phrase")
        .agg(by_rarity.alias("by_rarity"))
        .filter("by_rarity[0].count IS NOT NULL")
        .withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(num_probes - 1))))
        .withColumn("probe", F.expr("by_rarity[least(rank, size(by_rarity) - 1)]"))
        .select("phrase", "rank", "probe.term", "probe.offset")
    )


def _find_candidate_starts(
    postings: DataFrame, probes: DataFrame, rank: int, slop: int
) -> DataFrame:
    """Return each phrase's candidate start positions, based on its probe term of the given rank."""
    hits = postings.join(
        _broadcast_if_small(probes.filter(F.col("rank") == rank)), "term"
    )
    start = F.col("position") - F.col("offset")
    starts = F.explode(F.sequence(start - slop, start + slop)) if slop else start
    return hits.select("document", "phrase", starts.alias("start")).filter("start >= 0")


def _verify_candidates(
    candidates: DataFrame, keyed_docs: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    candidate_keys = _broadcast_if_small(candidates.select("document").distinct())
    texts = (
        keyed_docs.join(candidate_keys, "document", "left_semi")
        .distinct()
        .select("document", "doc_id", extract_terms(F.col("text")).alias("words"))
    )
    # Tokenize each text once, and pass only the few words at each candidate position downstream.
    passages = (
        texts.hint("merge")
        .join(candidates.join(phrases, "phrase"), "document")
        .withColumn(
            "passage", F.slice("words", F.col("start") + 1, F.size("terms") + slop)
        )
    )

    def is_within_slop(term: Column, offset: Column) -> Column:
        first = F.greatest(offset - slop, F.lit(0))
        return F.array_contains(
            F.slice("passage", first + 1, offset + slop + 1 - first), term
        )

    is_exact = F.slice("passage", 1, F.size("terms")) == F.col("terms")
    is_near = F.expr("get(passage, 0) = terms[0]") & F.array_min(
        F.transform("terms", is_within_slop)
    )
    return passages.filter(is_exact | is_near).select(
        "document", "doc_id", "phrase", "start", is_exact.alias("exact")
    )
