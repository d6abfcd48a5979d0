"""Format conversations as training text using only built-in Spark expressions.

The message template is `<|im_start|>role\\ntext<|im_end|>\\n`. Consecutive turns with the same role are merged
into one message, separated by `<|im_sep|>`, so the original turns can always be recovered. Every special token
starts with `<|`. In texts and roles, `<|` is escaped by inserting a backslash between its characters, and
sequences that already look escaped get another. This prevents token injection and leaves other text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import evaluate_once
from spintally.operators.joins import broadcast_join_if_small
from spintally.operators.ranking import with_group_rank
from spintally.sources.scratch import materialize

# Special tokens of the chat template. LINE_BREAK encodes a newline inside a role.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_BREAK = "<|nl|>"

_PART_COLUMNS = ("conv_id", "part", "n_parts")


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = 1000,
) -> DataFrame:
    """Format turns (conv_id, turn, role, text) as conversations (conv_id, part, n_parts, text, loss_spans).

    `loss_spans` is the loss mask: zero-based start and end character offsets of each text from `loss_roles`.
    A conversation with more than `turns_per_row` turns is split into multiple rows with a zero-based `part`.
    Each part is sorted, aggregated and formatted independently.

    Turns are ordered by turn number (nulls last), then by role and text; duplicate rows are preserved.
    A null role or text is treated as an empty string, and rows with a null conv_id form one conversation.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    grouped = _assign_parts(turns_df, turns_per_row).groupBy(
        "conversation.conv_id", "part", "n_parts"
    )
    collected_df = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    merged_df = collected_df.select(
        *_PART_COLUMNS, evaluate_once(messages=_merge_turns(F.col("turns")))
    )
    rendered = F.transform(
        "messages",
        lambda m: F.concat(
            m["header"], F.array_join(m["texts"], SEPARATOR), F.lit(END)
        ),
    )
    spans = _compute_loss_spans(F.col("messages"), loss_roles)
    return merged_df.select(
        *_PART_COLUMNS,
        F.array_join(rendered, "").alias("text"),
        spans.alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of the original (role, text) turns."""

    def parse_message(message: Column) -> Column:
        role = _unescape(F.replace(message[0], F.lit(LINE_BREAK), F.lit("\n")))
        texts = F.split(message[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda content: F.struct(
                role.alias("role"), _unescape(content).alias("text")
            ),
        )

    bodies = F.regexp_extract_all(
        text, F.lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    )
    return F.flatten(
        F.transform(
            F.transform(bodies, lambda body: F.split(body, "\n", 2)), parse_message
        )
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_parts(turns_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign turns to parts, returning (conversation, turn, n_parts, part). Only oversized conversations are ranked."""
    keyed_df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS turn",
    )
    part_counts_df = keyed_df.groupBy("conversation").agg(
        F.ceil(F.count("*") / turns_per_row).alias("n_parts")
    )
    oversized_df = materialize(part_counts_df.filter("n_parts > 1"), "conversations")
    single_part_columns = {
        "n_parts": F.lit(1).cast("long"),
        "part": F.lit(0).cast("long"),
    }
    if oversized_df.isEmpty():
        return keyed_df.withColumns(single_part_columns)
    joined_df = broadcast_join_if_small(
        keyed_df, oversized_df, ["conversation"], "left"
    )
    ranked_df = with_group_rank(
        joined_df.filter("n_parts > 1"), ["conversation"], [F.asc("turn")], "part"
    )
    split_df = ranked_df.withColumn("part", F.expr(f"(part - 1) DIV {turns_per_row}"))
    return (
        joined_df.filter("n_parts IS NULL")
        .withColumns(single_part_columns)
        .unionByName(split_df)
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (role, header, texts), escaping header and texts."""

    def append_turn(messages: Column, turn: Column) -> Column:
        role = turn["role"]
        texts = F.array(_escape(turn["text"]))
        last = F.try_element_at(messages, F.lit(-1))
        updated_last = last.withField("texts", F.concat(last["texts"], texts))
        merged_messages = F.concat(
            F.slice(messages, 1, F.size(messages) - 1), F.array(updated_last)
        )
        header = F.concat(
            F.lit(START),
            F.replace(_escape(role), F.lit("\n"), F.lit(LINE_BREAK)),
            F.lit("\n"),
        )
        new_message = F.struct(
            role.alias("role"), header.alias("header"), texts.alias("texts")
        )
        return F.when(last["role"] == role, merged_messages).otherwise(
            F.concat(messages, F.array(new_message))
        )

    empty_messages = F.array().cast(
        "array<struct<role: string, header: string, texts: array<string>>>"
    )
    return F.aggregate(turns, empty_messages, append_turn)


def _compute_loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    """Compute the spans of texts from `loss_roles` by tracking a running character offset across the messages."""

    def accumulate_message(acc: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            end = acc["at"] + F.length(text)
            extended_spans = F.concat(
                acc["spans"],
                F.array(F.struct(acc["at"].alias("start"), end.alias("end"))),
            )
            spans = F.when(message["role"].isin(*loss_roles), extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct((end + len(SEPARATOR)).alias("at"), spans.alias("spans"))

        after_header = _advance_offset(acc, F.length(message["header"]))
        return F.aggregate(
            message["texts"],
            after_header,
            accumulate_text,
            lambda final_acc: _advance_offset(final_acc, len(END) - len(SEPARATOR)),
        )

    initial_acc = F.expr(
        "struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(messages, initial_acc, accumulate_message)["spans"]


def _advance_offset(acc: Column, num_chars: Column | int) -> Column:
    return acc.withField("at", acc["at"] + num_chars)
