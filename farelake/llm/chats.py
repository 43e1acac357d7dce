"""Formatting of chat logs for training, with built-in expressions only.

Services log a conversation again after each exchange, so most logged conversations are a prefix
of a longer one. A rolling hash over the turns identifies every prefix. Conversations whose hash
matches a proper prefix of another are removed by an anti-join, and only the rest are rendered.

Windows and collected arrays are limited to one segment (a range of turn numbers), or to one part of
a segment skewed by repeated turn numbers. Running aggregates carry across parts through one summary
row per part. Text is shuffled only once.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    floor,
    greatest,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.llm.documents import text_or_empty, wide_hash
from farelake.sources.scratch import Scratch, materialize

_SEGMENT = ["conv_id", "segment"]
_SEGMENT_RANGE_KEYS = ["turn_range", "hash_range"]
_PART_KEYS = [*_SEGMENT, *_SEGMENT_RANGE_KEYS]
_TURN_ORDER = ["turn", "content"]
_HASH_COLUMNS = ["high", "low"]
_MIN_TURN_SENTINEL = -(2**63)


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters (ChatML by default) and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def _prepare_messages(turns: DataFrame, segment_turns: int) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = text_or_empty()
    return turns.dropna(subset="conv_id").select(
        "conv_id",
        greatest(floor(col("turn") / segment_turns), lit(0)).alias("segment"),
        "turn",
        struct(*wide_hash(role, text)).alias("content"),
        role.alias("role"),
        text.alias("text"),
    )


def _split_skewed_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Prepare messages with `_PART_KEYS`, splitting segments of over `2 * segment_turns` turns.

    Segments are split by turn number range and then by hash range, which preserves turn order.
    """
    messages = _prepare_messages(turns, segment_turns)
    is_skewed = col("count") > 2 * segment_turns
    with Scratch() as scratch:
        # A plain row count reads no text, so run the distinct count only on large segments.
        large_segments = scratch.materialize(
            messages.groupBy(*_SEGMENT).count().filter(is_skewed)
        )
        per_turn = messages.join(large_segments, _SEGMENT, "left_semi").groupBy(
            *_SEGMENT, "turn"
        )
        per_turn = per_turn.agg(count_distinct("content").alias("n"))
        sizes = per_turn.groupBy(*_SEGMENT).agg(
            F.sum("n").alias("count"), F.max("n").alias("tied")
        )
        skewed_segments = materialize(sizes.filter(is_skewed).drop("count"))
    split_factor = col("tied") / segment_turns
    ranges = {
        "turn_range": coalesce(
            floor(col("turn") * split_factor), lit(_MIN_TURN_SENTINEL)
        ),
        "hash_range": floor((col("content.high") / 2.0**64 + 0.5) * split_factor),
    }
    range_columns = {
        name: when(split_factor.isNull(), 0).otherwise(bucket)
        for name, bucket in ranges.items()
    }
    return (
        messages.join(skewed_segments, _SEGMENT, "left")
        .withColumns(range_columns)
        .drop("tied")
    )


def _add_running_aggregates(
    turns: DataFrame,
    aggregates: Mapping[str, Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each aggregate over the preceding turns of the conversation, or 0 at its first turn."""

    def aggregate_preceding(aggregate: Column, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(aggregate.over(frame), lit(0))

    part_window = Window.partitionBy(*_PART_KEYS).orderBy(*_TURN_ORDER)
    conv_window = Window.partitionBy("conv_id").orderBy("segment", *_SEGMENT_RANGE_KEYS)
    part_totals = turns.groupBy(*_PART_KEYS).agg(
        *(a.alias(name) for name, a in aggregates.items())
    )
    preceding_totals = part_totals.select(
        *_PART_KEYS,
        *(
            aggregate_preceding(a, conv_window).alias(f"carried_{name}")
            for name, a in aggregates.items()
        ),
    )
    running = {
        f"earlier_{name}": combine(
            col(f"carried_{name}"), aggregate_preceding(aggregate, part_window)
        )
        for name, aggregate in aggregates.items()
    }
    return (
        turns.join(preceding_totals, _PART_KEYS)
        .withColumns(running)
        .select(*turns.columns, *running)
    )


def maximal_conversations(turns: DataFrame, segment_turns: int = 1024) -> DataFrame:
    """Return the `conv_id` of each conversation that is not a prefix of a longer one.

    Roles and texts are compared exactly and in order; the turn numbers themselves do not matter.
    Identical conversations are deduplicated to the smallest id and counted in `n_copies`. Nulls
    and duplicate rows are handled as in `format_chats`.
    """
    return _drop_prefix_conversations(_split_skewed_segments(turns, segment_turns))


def _drop_prefix_conversations(messages: DataFrame) -> DataFrame:
    turn_keys = messages.select(*_PART_KEYS, *_TURN_ORDER).distinct()
    with Scratch() as scratch:
        turn_keys = scratch.materialize(turn_keys.withColumn("turns", lit(1)))
        numbered = _add_running_aggregates(
            turn_keys, {"turns": F.sum("turns")}, lambda a, b: a + b
        )
        turn_hash = wide_hash(col("earlier_turns"), col("content"))
        hashed = scratch.materialize(
            numbered.select(*_PART_KEYS, *_TURN_ORDER, *turn_hash)
        )
        xor_aggregates = {name: bit_xor(name) for name in _HASH_COLUMNS}
        prefixes = _add_running_aggregates(
            hashed, xor_aggregates, lambda a, b: a.bitwiseXOR(b)
        )
        prefixes = prefixes.select(
            *(col(f"earlier_{name}").alias(name) for name in _HASH_COLUMNS)
        )
        conv_hashes = hashed.groupBy("conv_id").agg(
            *(a.alias(name) for name, a in xor_aggregates.items())
        )
        deduplicated = conv_hashes.groupBy(*_HASH_COLUMNS).agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
        )
        return materialize(
            deduplicated.join(prefixes.distinct(), _HASH_COLUMNS, "left_anti").drop(
                *_HASH_COLUMNS
            )
        )


def _render_messages(messages: Column, template: ChatTemplate) -> list[Column]:
    def render_header(message: Column) -> Column:
        return concat(
            lit(template.before_role), message["role"], lit(template.after_role)
        )

    def render_message(message: Column) -> Column:
        return concat(render_header(message), message["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc["end"] + length(render_message(message))
        span = struct(
            (acc["end"] + length(render_header(message))).alias("start"),
            end.alias("end"),
        )
        is_trained = message["role"].isin(*template.trained_roles)
        spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    return [
        array_join(transform(messages, render_message), "").alias("text"),
        F.aggregate(messages, initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    ]


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 1024
) -> DataFrame:
    """Render the `maximal_conversations`, each with its `n_copies`.

    Each row holds the `n_turns` and `text` of one `segment` of `segment_turns` turn numbers. A
    segment skewed by repeated or null turn numbers is split into one row per `part` (0-based).
    A typical conversation is one row; the rows of a very long one concatenate to its full text.
    `loss_spans` are code point ranges (end exclusive) of the trained roles' texts and end markers.

    Rows with a null `conv_id` are dropped. A null role becomes "unknown", and null text becomes
    empty. Null turn numbers sort first. Rows are deduplicated, and distinct rows with the same
    turn number are ordered by hash. Text is never truncated. Other columns are ignored, and empty
    input gives an empty result.
    """
    messages = _split_skewed_segments(turns, segment_turns)
    message = struct(*_TURN_ORDER, "role", "text")
    parts = messages.groupBy(*_PART_KEYS).agg(
        sort_array(collect_set(message)).alias("messages")
    )
    maximal_parts = (
        messages.select(*_PART_KEYS)
        .distinct()
        .join(_drop_prefix_conversations(messages), "conv_id")
    )
    part_index = (
        row_number().over(Window.partitionBy(*_SEGMENT).orderBy(*_SEGMENT_RANGE_KEYS))
        - 1
    )
    return parts.join(maximal_parts.withColumn("part", part_index), _PART_KEYS).select(
        *_SEGMENT,
        "part",
        "n_copies",
        size("messages").cast("long").alias("n_turns"),
        *_render_messages(col("messages"), template),
    )
