"""Detect and mask personally identifiable information (PII) using only DataFrame functions.

Regex rules detect PII with a fixed format. Their matches seed ``bootstrapping``, which learns the
contexts that PII appears in and uses them to find identifiers that the rules do not cover.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.bootstrapping import BootstrapSettings, bootstrap
from tallyward.llm.documents import select_id_and_text, row_key, with_row_key
from tallyward.llm.scratch import ScratchTable
from tallyward.operators.joins import lookup_join

# Listed in tie-breaking order. The possessive quantifiers and leading lookbehinds do not change the
# matches; they keep matching linear and avoid stack overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidate identifiers: long numbers with optional separators, or words with a digit, ``@`` or ``_``.
LEARNED_KIND = "identifier"
_IDENTIFIER_PATTERN = (
    r"(?<![\w@.+-])"
    r"(?:\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,31}+(?![\w@])"
    r"|(?=[A-Za-z.+-]*+[0-9@_])[\w@]++(?:[.+-][\w@]++)*+)"
)
_MIN_IDENTIFIER_LENGTH = 6
PII_KINDS = (*PII_PATTERNS, LEARNED_KIND)

# Every match contains one of these characters, and checking for them is much cheaper than a regex.
_PREFILTER_CHARACTERS = "0123456789@_"
_CONTEXT_CHARACTERS = 60


def find_personal_data(
    documents: DataFrame,
    seeds: Sequence[str] = (),
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Find the PII spans in each document.

    Returns one row per input row with ``doc_id`` and ``spans``, sorted by start and then in
    ``PII_KINDS`` order. Each span has ``start`` and ``end`` in code points, ``kind``,
    ``byte_start`` and ``byte_end``.

    Each pattern is matched independently, leftmost first, so spans of different kinds may overlap.
    Matches must also pass validation: octets of at most 255 for an IP address, 12 to 19 digits and
    a valid Luhn checksum for a card, and 9 to 15 digits for a phone number. ``identifier`` spans
    are learned by bootstrapping and never overlap other spans. ``seeds`` lists additional
    identifiers known to be PII.

    Null text has no spans. Each row gets the spans of its own text, even if its id is null or
    duplicated.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key())
    rows_with_spans = rows.join(
        _find_spans_by_row(documents, seeds, settings), "row_key", "left"
    )
    spans = F.transform("spans", lambda span: span.dropFields("rank", "covered"))
    return rows_with_spans.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    seeds: Sequence[str] = (),
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return all rows with each PII span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labeled with the first span's kind.
    """
    spans = _find_spans_by_row(documents, seeds, settings)
    rows = with_row_key(documents).join(spans, "row_key", "left")
    text = F.col("row.text").cast("string")
    masked = F.when(F.isnull("spans"), text).otherwise(
        _mask_spans(text, F.col("spans"))
    )
    return rows.select(F.col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def _find_spans_by_row(
    documents: DataFrame, seeds: Sequence[str], settings: BootstrapSettings
) -> DataFrame:
    """Return the sorted ``spans`` for each ``row_key`` that contains PII.

    A span's ``covered`` field is the maximum ``byte_end`` of the preceding spans, or 0 if none.
    """
    is_rule_match = F.col("rank") < len(PII_PATTERNS)
    with ScratchTable(_extract_mentions(documents), "mentions") as mentions:
        instances = bootstrap(
            mentions.select(F.explode("patterns").alias("pattern"), "instance"),
            mentions.filter(is_rule_match | F.col("instance").isin(*seeds)).select(
                "instance"
            ),
            settings,
        )
        candidates = mentions.filter(~is_rule_match)
        learned = lookup_join(candidates, instances, ["instance"], ["row_key"], "inner")
        span_window = Window.partitionBy("row_key").orderBy("start", "rank")
        max_previous_end = F.max("byte_end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = F.struct(
            "start", "rank", "end", "kind", "byte_start", "byte_end", "covered"
        )
        spans = (
            mentions.filter(is_rule_match)
            .unionByName(learned.select(mentions.columns))
            .withColumn("kind", F.get(F.lit(list(PII_KINDS)), "rank"))
            .withColumn("covered", F.coalesce(max_previous_end, F.lit(0)))
            .groupBy("row_key")
            .agg(F.array_sort(F.collect_list(span)).alias("spans"))
        )
        return ScratchTable(spans, "spans").rows


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract valid rule matches, plus the candidate identifiers that do not overlap them."""
    text = F.col("text")
    ranked_patterns = enumerate((*PII_PATTERNS.values(), _IDENTIFIER_PATTERN))
    matches = (
        select_id_and_text(documents)
        .filter(
            F.greatest(
                *(text.contains(character) for character in _PREFILTER_CHARACTERS)
            )
        )
        .select(row_key(), "text")
        .select(
            "row_key",
            F.inline(
                F.concat(*(_extract_matches(text, *pair) for pair in ranked_patterns))
            ),
        )
        .distinct()
        .repartition("row_key")
    )
    cumulative_window = Window.partitionBy("row_key", "rank").orderBy("place")
    valid_matches = (
        matches.withColumn("end", F.sum("characters").over(cumulative_window))
        .withColumn("byte_end", F.sum("bytes").over(cumulative_window))
        .withColumn("start", F.col("end") - F.length("instance"))
        .withColumn("byte_start", F.col("byte_end") - F.octet_length("instance"))
        .filter(_is_valid_match(F.col("rank"), F.col("instance")))
    )
    is_rule_match = F.col("rank") < len(PII_PATTERNS)
    row_window = Window.partitionBy("row_key")
    previous_rule_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_rule_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (previous_rule_end > F.col("start")) | (next_rule_start < F.col("end")),
        F.lit(False),
    )
    return (
        valid_matches.withColumn("wanted", is_rule_match | ~overlaps)
        .filter("wanted")
        .withColumn(
            "patterns",
            _context_patterns(F.col("before"), F.col("instance"), F.col("after")),
        )
        .select(
            "row_key",
            "rank",
            "instance",
            "start",
            "end",
            "byte_start",
            "byte_end",
            "patterns",
        )
    )


def _extract_matches(text: Column, rank: int, pattern: str) -> Column:
    """Extract each match with its context and its end offset relative to the previous match's end."""
    instances = F.regexp_extract_all(text, F.lit(pattern), 0)

    def build_match_struct(instance: Column, index: Column, gaps: Column) -> Column:
        before = F.get(gaps, index)
        after = F.get(gaps, index + 1)
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("place"),
            instance.alias("instance"),
            (F.length(before) + F.length(instance)).alias("characters"),
            (F.octet_length(before) + F.octet_length(instance)).alias("bytes"),
            F.right(before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(after, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    def build_match_structs(matches: Column) -> Column:
        split_text = F.when(F.size(matches) > 0, F.split(text, pattern))
        return _let(
            split_text,
            lambda gaps: F.transform(
                matches, lambda x, i: build_match_struct(x, i, gaps)
            ),
        )

    return _let(instances, build_match_structs)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even inside a higher-order function."""
    return F.get(F.transform(F.array(value), func), 0)


def _is_valid_match(rank: Column, instance: Column) -> Column:
    digits = F.regexp_replace(instance, "[^0-9]", "")
    octets = F.split(instance, r"\.")
    return (
        F.when(
            rank == PII_KINDS.index("ip"),
            F.forall(octets, lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            rank == PII_KINDS.index("card"),
            F.length(digits).between(12, 19) & _passes_luhn(digits),
        )
        .when(rank == PII_KINDS.index("phone"), F.length(digits).between(9, 15))
        .when(
            rank == PII_KINDS.index(LEARNED_KIND),
            F.length(instance) >= _MIN_IDENTIFIER_LENGTH,
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    weighted = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return total % 10 == 0


def _context_patterns(before: Column, instance: Column, after: Column) -> Column:
    """Build the lexical context patterns for a mention.

    A pattern is either the one or two preceding words, or an adjacent word plus the mention's word
    shape. The shape replaces each run of letters with ``a`` and up to three digits with ``9``.
    """

    def tokenize(context: Column) -> Column:
        normalized = F.regexp_replace(F.lower(context), "[0-9]+", "9")
        return F.regexp_extract_all(normalized, F.lit(r"\S+"), 0)

    shape = F.regexp_replace(
        F.regexp_replace(instance, "[A-Za-z]+", "a"), "[0-9]{1,3}", "9"
    )
    second_last, last = (
        F.try_element_at(tokenize(before), F.lit(index)) for index in (-2, -1)
    )
    return F.array_compact(
        F.array(
            F.concat(second_last, F.lit(" "), last, F.lit(" <*>")),
            F.concat(last, F.lit(" <*>")),
            F.concat(last, F.lit(" <"), shape, F.lit(">")),
            F.concat(F.lit("<"), shape, F.lit("> "), F.get(tokenize(after), 0)),
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with placeholders.

    Slices by byte offset, because seeking to a code point takes time linear in its position.
    """

    def build_masked_segment(span: Column, text_bytes: Column) -> Column:
        gap_length = span.byte_start - span.covered
        gap_text = F.substring(text_bytes, span.covered + 1, gap_length).cast("string")
        return F.when(
            gap_length >= 0,
            F.concat(gap_text, F.lit("["), F.upper(span.kind), F.lit("]")),
        )

    def build_masked_text(text_bytes: Column) -> Column:
        suffix = F.substr(text_bytes, F.array_max(spans.byte_end) + 1).cast("string")
        return F.concat_ws(
            "",
            F.transform(spans, lambda span: build_masked_segment(span, text_bytes)),
            suffix,
        )

    return _let(text.cast("binary"), build_masked_text)
