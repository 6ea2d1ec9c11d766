"""Format conversations as training transcripts with a loss mask, using only Spark expressions.

A message is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and another newline.
Adjacent turns with the same role are merged into one message, separated by ``<|im_sep|>``.
To prevent special token injection, a backslash is inserted into every ``<|`` in the text, or one
more if it already has some. A transcript can therefore always be parsed back into its exact turns.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from presstone.functions.binding import evaluate_once
from presstone.llm.corpus import stage_for_join
from presstone.operators.ordered import with_running_total

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Minimum size counted for a turn when splitting, which also caps the number of turns per part.
_MIN_TURN_BYTES = 1_000


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_bytes: int = 1_000_000
) -> DataFrame:
    """Build transcripts from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_whole``, ``transcript``, ``n_messages`` and ``loss_spans``:
    the zero-based ``start`` and ``length``, in code points, of each text from ``trained_role``.

    Each conversation produces one row, unless its text exceeds ``part_bytes``. It is then split at
    turn boundaries into well-formed transcripts of about that size, ordered by ``part``, so that no
    task has to hold all of it in memory. Turns are never split or dropped.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Null ids form a single conversation.
    """
    collected = (
        _split_conversations(turns, part_bytes)
        .groupBy("conv_id", "part", "is_whole")
        .agg(collect_list(struct("unnumbered", "turn", "role", "text")).alias("turns"))
    )
    merged = collected.withColumn(
        "messages", _merge_adjacent_turns(sort_array("turns"))
    )
    return merged.select(
        "conv_id",
        "part",
        "is_whole",
        array_join(transform("messages", _render_message), "").alias("transcript"),
        size("messages").alias("n_messages"),
        _compute_loss_spans(col("messages"), trained_role).alias("loss_spans"),
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into the ``role`` and ``text`` of its original, unmerged turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = url_decode(substr(header_and_body[0], lit(len(START) + 1)))
        return transform(
            split(header_and_body[1], re.escape(SEPARATOR)),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = array_remove(split(transcript, re.escape(END)), "")
    return flatten(
        transform(
            messages, lambda text: evaluate_once(split(text, "\n", 2), parse_message)
        )
    )


def extract_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(transcript, span["start"] + 1, span["length"]))

    return array_join(transform(loss_spans, extract_span), "")


def audit_transcripts(formatted: DataFrame) -> DataFrame:
    """Parse transcripts and return counts and SHA-256 digests for each conversation.

    ``turns_sha256`` covers the role, a newline, the text and a newline for every turn, and
    ``loss_sha256`` covers the text in the loss spans. Partial digests cannot be merged, so this is
    the only place where the parts of a long conversation are combined into one row.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_parts(column: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", column)))
        return array_join(sorted_parts[column], "").alias(column)

    parts = formatted.withColumn("turns", parse_turns(col("transcript"))).select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        length("transcript").cast("long").alias("formatted_chars"),
        array_join(transform("turns", serialize_turn), "").alias("lines"),
        extract_loss_text(col("transcript"), col("loss_spans")).alias("masked"),
    )
    totals = [F.sum(column).alias(column) for column in ("n_turns", "formatted_chars")]
    reassembled = (
        parts.filter(~col("is_whole"))
        .groupBy("conv_id")
        .agg(*totals, concat_parts("lines"), concat_parts("masked"))
    )
    conversations = (
        parts.filter("is_whole").select(reassembled.columns).unionByName(reassembled)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    """Escape special token prefixes. Text without ``<`` and ``|`` is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    normalized = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_bytes = greatest(octet_length("text"), lit(_MIN_TURN_BYTES))
    conv_sizes = normalized.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(turn_bytes).alias("weight")
    )
    oversized_ids = stage_for_join(
        conv_sizes.filter(col("weight") > part_bytes).select("long_id")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    order_by = ["unnumbered", "turn", "role", "text"]
    cumulative = with_running_total(
        normalized.join(oversized_ids, join_condition, "semi"),
        ["conv_id"],
        order_by,
        turn_bytes,
    )
    part = floor((col("running_total") - turn_bytes) / part_bytes)
    split_turns = cumulative.select(
        *normalized.columns, part.alias("part"), lit(False).alias("is_whole")
    )
    unsplit_turns = normalized.join(oversized_ids, join_condition, "anti")
    return unsplit_turns.withColumns(
        {"part": lit(0), "is_whole": lit(True)}
    ).unionByName(split_turns)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent same-role turns into messages of URL-encoded ``role`` and escaped ``texts``."""

    def make_message(role: Column, texts: Column) -> Column:
        return struct(role.alias("role"), texts.alias("texts"))

    def merge_or_append(messages: Column, current: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        merged = make_message(last["role"], concat(last["texts"], current["texts"]))
        with_merged = concat(F.slice(messages, 1, size(messages) - 1), array(merged))
        with_appended = concat(messages, array(current))
        return when(last["role"] == current["role"], with_merged).otherwise(
            with_appended
        )

    single_turn_messages = transform(
        turns,
        lambda turn: make_message(
            url_encode(turn["role"]), array(escape(turn["text"]))
        ),
    )
    initial = array().cast("array<struct<role:string,texts:array<string>>>")
    return aggregate(single_turn_messages, initial, merge_or_append)


def _render_message(message: Column) -> Column:
    body = array_join(message["texts"], SEPARATOR)
    return concat(lit(START), message["role"], lit("\n"), body, lit(END))


def _compute_loss_spans(messages: Column, trained_role: str) -> Column:
    def measure_segments(message: Column) -> Column:
        header_gap = len(END) + len(START) + length(message["role"]) + 1
        return transform(
            message["texts"],
            lambda text, index: struct(
                when(index == 0, header_gap).otherwise(len(SEPARATOR)).alias("gap"),
                length(text).alias("length"),
                (message["role"] == url_encode(lit(trained_role))).alias("trained"),
            ),
        )

    def make_state(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        start = acc["end"] + segment["gap"]
        spans = acc["spans"]
        span = struct(start.alias("start"), segment["length"].alias("length"))
        updated_spans = when(segment["trained"], concat(spans, array(span))).otherwise(
            spans
        )
        return make_state(start + segment["length"], updated_spans)

    # Each header gap includes the preceding end token, which the first message does not have.
    initial = make_state(
        lit(-len(END)), array().cast("array<struct<start:int,length:int>>")
    )
    return aggregate(
        flatten(transform(messages, measure_segments)), initial, update_state
    )["spans"]
