"""Format conversations as ChatML training text with a loss mask, and parse them back.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. ``<|`` is escaped
in roles and texts, so message content cannot inject special tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.reply_trees import select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Escapes are applied in this order and undone in reverse. Roles must also stay on one line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def format_reply_trees(
    messages_df: DataFrame,
    max_branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch chosen by ``select_best_branches`` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``text`` and ``loss_mask``. The mask lists
    the spans of ``text``, in code points, that contain messages from ``trained_roles``. A null role
    or text is written as an empty string.
    """
    role = _escape("role", _ROLE_ESCAPES)
    body = _escape("text", _TEXT_ESCAPES)
    block = F.concat(F.lit(TURN_START), role, F.lit("\n"), body, F.lit(TURN_END))
    turns_df = select_best_branches(messages_df, max_branches).withColumns(
        {"body": body, "block": block}
    )
    turn_window = Window.partitionBy("conv_id", "branch").orderBy("turn")
    offsets_df = turns_df.withColumn(
        "end", F.sum(F.length("block")).over(turn_window) - len(TURN_END)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    loss_span = F.when(F.col("role").isin(*trained_roles), span)
    blocks = F.array_sort(F.collect_list(F.struct("turn", "block"))).getField("block")
    return offsets_df.groupBy("conv_id", "branch", "branch_score").agg(
        F.array_join(blocks, "").alias("text"),
        F.array_sort(F.collect_list(loss_span)).alias("loss_mask"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_mask: Column) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them in order."""
    parts = F.transform(
        loss_mask,
        lambda span: _unescape(
            F.substring(text, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(parts, "")


def _escape(column_name: str, escapes: Iterable[tuple[str, str]]) -> Column:
    return _replace_all(
        F.coalesce(F.col(column_name).cast("string"), F.lit("")), escapes
    )


def _unescape(value: Column) -> Column:
    return _replace_all(
        value, ((escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES))
    )


def _replace_all(value: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        value = F.replace(value, F.lit(old), F.lit(new))
    return value
