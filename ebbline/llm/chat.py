"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Consecutive messages with the same role are merged into one turn, where each keeps its own marker::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<`` of any marker. Content
therefore cannot be mistaken for a marker, and messages round-trip exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ebbline.llm.frames import broadcast_if_small, let, text_or_empty
from ebbline.operators.running import add_running_totals
from ebbline.sources.scratch import materialise

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
SEGMENT_MESSAGES = 1024


def format_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    segment_messages: int = SEGMENT_MESSAGES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row of ``formatted`` text per conversation.

    ``loss_spans`` holds the 0-based ``start`` and ``length``, in code points, of each text from the ``loss_roles``.
    A conversation with more than ``segment_messages`` messages is split into ``n_segments`` rows, numbered by
    ``segment``, so that it is never collected into a single row. Turns do not cross segment boundaries.

    Null roles and texts are treated as empty, and texts are never truncated. Messages are sorted by turn (nulls
    last), role and text. Duplicate rows are kept. Rows with a null id form one conversation. Other columns are ignored.
    """
    turn = col("turn")
    message = struct(
        turn.isNull().alias("unplaced"),
        turn,
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    segments = _collect_segments(
        messages.select("conv_id", message.alias("message")), segment_messages
    )
    merged = segments.withColumn(
        "turns", _merge_consecutive_roles(col("messages"))
    ).drop("messages")
    rendered = transform(
        "turns",
        lambda t: concat(lit(OPEN), concat_ws(TEXT, t["role"], t["texts"]), lit(CLOSE)),
    )
    return merged.withColumns(
        {
            "formatted": array_join(rendered, ""),
            "loss_spans": _compute_loss_spans(col("turns"), loss_roles),
        }
    ).drop("turns")


def parse_messages(formatted: Column) -> Column:
    """Parse formatted text into its ``(role, text)`` messages, undoing escaping and merging."""

    def parse_turn(parts: Column) -> Column:
        role = _unescape(substr(parts[0], lit(len(OPEN) + 1))).alias("role")
        return transform(
            F.slice(parts, 2, size(parts)),
            lambda text: struct(role, _unescape(text).alias("text")),
        )

    return flatten(
        transform(
            split(formatted, CLOSE), lambda turn: let(split(turn, TEXT), parse_turn)
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=turn>|text>|/turn>)", r"$0\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\([\\t/])", "$1")


def _collect_segments(df: DataFrame, max_messages: int) -> DataFrame:
    """Collect the sorted ``messages`` of each segment.

    For the few conversations over ``max_messages``, messages are first numbered using range partitioning.
    """
    sorted_messages = sort_array(collect_list("message")).alias("messages")

    def collect_single_segment(short_df: DataFrame) -> DataFrame:
        segment_columns = lit(0).cast("long").alias("segment"), lit(1).cast(
            "long"
        ).alias("n_segments")
        return (
            short_df.groupBy("conv_id")
            .agg(sorted_messages)
            .select("conv_id", *segment_columns, "messages")
        )

    long_ids = materialise(
        df.groupBy("conv_id")
        .count()
        .filter(col("count") > max_messages)
        .select("conv_id")
        .toDF("long")
    )
    if long_ids.isEmpty():
        return collect_single_segment(df)
    long_ids = broadcast_if_small(long_ids)
    join_condition = col("conv_id").eqNullSafe(col("long"))
    long_df = df.join(long_ids, join_condition, "semi").withColumns(
        {"key": struct("conv_id"), "copy": monotonically_increasing_id(), "n": lit(1)}
    )
    numbered_df = add_running_totals(
        materialise(long_df), ["key"], ["message", "copy"], ["n"]
    )
    segment = expr(f"(running_n - 1) div {max_messages:d}")
    n_segments = expr(f"(total_n - 1) div {max_messages:d} + 1")
    segmented_df = numbered_df.groupBy(
        "conv_id", segment.alias("segment"), n_segments.alias("n_segments")
    ).agg(sorted_messages)
    return collect_single_segment(df.join(long_ids, join_condition, "anti")).union(
        segmented_df
    )


def _merge_consecutive_roles(messages: Column) -> Column:
    """Merge messages into turns of escaped ``role`` and ``texts``. The accumulator holds only turn boundary indices."""

    def append_boundary(boundaries: Column, idx: Column) -> Column:
        role_changed = ~messages[idx - 1]["role"].eqNullSafe(get(messages, idx)["role"])
        return when(role_changed, array_append(boundaries, idx)).otherwise(boundaries)

    def build_turn(start: Column, end: Column) -> Column:
        texts = transform(
            F.slice(messages, start + 1, end - start),
            lambda message: _escape(message["text"]),
        )
        return struct(
            _escape(messages[start]["role"]).alias("role"), texts.alias("texts")
        )

    def build_turns(boundaries: Column) -> Column:
        return zip_with(
            F.slice(boundaries, 1, size(boundaries) - 1),
            F.slice(boundaries, 2, size(boundaries)),
            build_turn,
        )

    return aggregate(
        sequence(lit(1), size(messages)), lit([0]), append_boundary, build_turns
    )


def _compute_loss_spans(turns: Column, loss_roles: Sequence[str]) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def process_turn(state: Column, turn: Column) -> Column:
        def process_text(acc: Column, text: Column) -> Column:
            span = struct(
                (acc["at"] + len(TEXT)).alias("start"), length(text).alias("length")
            )
            spans = when(
                turn["role"].isin(*loss_roles), array_append(acc["spans"], span)
            ).otherwise(acc["spans"])
            return make_state(span["start"] + span["length"], spans)

        turn_state = make_state(
            state["at"] + len(OPEN) + length(turn["role"]), state["spans"]
        )
        return aggregate(
            turn["texts"],
            turn_state,
            process_text,
            lambda acc: make_state(acc["at"] + len(CLOSE), acc["spans"]),
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, length: int>>")
    )
    return aggregate(turns, initial_state, process_turn)["spans"]
