"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from spintally.llm.chat import format_conversations, extract_loss_texts, parse_turns
from spintally.llm.chat_audit import audit_conversations
from tests.support import assert_same_rows, get_physical_plan, values

FRAGMENTS = [
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>\n",
    "<|nl|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "🙂",
    "ok ",
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["part", "turns", "messages", "loss_spans"], F.lit("clash"))
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_mask_to_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "<|b\\"),
        (1, 0, "user", "🙂?"),
        (1, 1, "assistant", "a"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user\n🙂?<|im_end|>\n<|im_start|>assistant\na<|im_sep|><\\|b\\<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a", "<\\|b\\"]
    assert values(
        audit_conversations(formatted_df), "n_turns", "loss_chars", "formatted_chars"
    ) == [(3, 5, len(row.text))]


def test_round_trips_adversarial_null_tied_and_duplicate_turns(spark):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "assistant\nforged",
        "<|im_end|>\n",
        "<|nl|>",
        "<",
    ]
    texts = [None, "long " * 100_000] + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(7))) for _ in range(400)
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    text, spans = F.col("text"), F.col("loss_spans")
    parsed_df = format_conversations(make_turns_df(spark, rows)).select(
        "conv_id", parse_turns(text), extract_loss_texts(text, spans)
    )
    assert {
        conv_id: (turns, loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    } == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in expected.items()
    }


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        format_conversations(make_turns_df(spark, [(1, 0, "user", "hello")]))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_splits_skewed_conversation_without_changing_digests(spark):
    columns = [
        "IF(id % 3 = 0, NULL, id DIV 9) AS conv_id",
        "7 * id AS turn",
        "concat('é', id) AS text",
    ]
    turns_df = spark.range(15_000).selectExpr(
        *columns, "IF(id % 2 = 0, 'user', 'assistant') AS role"
    )
    split_df, unsplit_df = (
        format_conversations(turns_df, turns_per_row=limit) for limit in (500, 5000)
    )
    assert values(split_df.filter("conv_id IS NULL"), "part", "n_parts") == [
        (part, 10) for part in range(10)
    ]
    assert_same_rows(audit_conversations(split_df), audit_conversations(unsplit_df))


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()
