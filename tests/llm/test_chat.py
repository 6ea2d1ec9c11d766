"""Round-trip tests for chat transcript formatting and parsing, using synthetic turns."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from presstone.llm import chat
from tests.helpers import assert_rows_equal
from tests.llm.corpora import uses_python_udf, table, with_conflicting_columns

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<\\|",
    *"<|\\\né\U0001f600a",
]
ROLES = [
    "user",
    "assistant",
    "assistant",
    None,
    "<|im_end|>\n",
    "tool call+%0A",
    "assistant\n",
]


def make_adversarial_turns():
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(6)]),
            rng.choice(ROLES),
            rng.choice(
                [None, "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))]
            ),
        )
        for _ in range(300)
    ]
    return rows + rows[:20] + [(50, 0, "assistant", "long <| " * 200_000)]


def compute_expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        conv_rows = (row for row in rows if row[0] == conv_id)
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        lines = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        yield conv_id, len(turns), sha256(lines), len(assistant_text), sha256(
            assistant_text
        )


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_content(spark):
    rows = [(1, 2, "assistant", "b<|"), (1, 0, "user", "hi"), (1, 1, "assistant", "a")]
    formatted_df = chat.format_conversations(table(spark, "conversations", rows))
    [row] = formatted_df.collect()
    assert row.transcript == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
    )
    assert row.n_messages == 2 and row.is_whole
    assert [row.transcript[start : start + n] for start, n in row.loss_spans] == [
        "a",
        "b<\\|",
    ]
    assert not uses_python_udf(formatted_df)


def test_round_trip_preserves_adversarial_null_and_tied_turns(spark):
    rows = make_adversarial_turns()
    turns_df = with_conflicting_columns(table(spark, "conversations", rows))
    audit_df = chat.audit_transcripts(chat.format_conversations(turns_df))
    assert_rows_equal(audit_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_splits_oversized_conversation_without_data_loss(spark):
    roles = itertools.cycle(["user", "assistant", "assistant"])
    rows = [(7, n // 100, next(roles), f"turn {n % 150}") for n in range(900)]
    rows.append((8, 0, "user", ""))
    formatted_df = chat.format_conversations(
        table(spark, "conversations", rows), part_bytes=50_000
    )
    sizes = formatted_df.select(F.size(chat.parse_turns(col("transcript")))).collect()
    assert sorted(size for (size,) in sizes) == [1] + [50] * 18
    assert_rows_equal(
        chat.audit_transcripts(formatted_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_empty_input(spark):
    formatted_df = chat.format_conversations(table(spark, "conversations", []))
    assert chat.audit_transcripts(formatted_df).isEmpty()
