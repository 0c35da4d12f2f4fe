"""Format chosen/rejected conversation pairs for preference training, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small, enable_skew_split
from routeloom.llm.frames import sanitized_text
from routeloom.sources.stages import staged

TURNS_PER_ROW = 2000

_MAX_BROADCAST_PAIRS = 1_000_000
_RANGE_KEY_CHARS = 100
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, role, ``after_role``, text, ``end_of_turn`` and ``separator``.

    The loss applies to the text and end-of-turn marker of ``trained_role`` turns.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, self._rendered), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for the rendered ``turns`` as 0-based, end-exclusive character ranges."""

        def add_turn(acc: Column, turn: Column) -> Column:
            length = acc["length"] + F.length(self._rendered(turn))
            end = length - len(self.separator)
            loss_range = _range_struct(
                end - len(self.end_of_turn) - F.length(turn["text"]), end
            )
            ranges = F.when(
                turn["role"] == self.trained_role,
                F.array_append(acc["ranges"], loss_range),
            )
            return F.struct(
                length.alias("length"), ranges.otherwise(acc["ranges"]).alias("ranges")
            )

        empty_ranges = F.array().cast("array<struct<start: int, end: int>>")
        return F.aggregate(
            turns,
            F.struct(F.lit(0).alias("length"), empty_ranges.alias("ranges")),
            add_turn,
        )["ranges"]

    def _rendered(self, turn: Column) -> Column:
        suffix = F.lit(self.end_of_turn + self.separator)
        return F.concat(
            F.lit(self.before_role),
            turn["role"],
            F.lit(self.after_role),
            turn["text"],
            suffix,
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and its chosen and rejected completions.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Returns, per ``conv_id``:

    - ``prompt``: the longest common prefix, rendered once. Its ``n_prompt_turns`` turns match on role and text.
    - ``chosen`` and ``rejected``: the completions. Appending either to the prompt gives that full conversation.
    - ``chosen_mask`` and ``rejected_mask``: the character ranges of each completion that contribute to the loss.
    - ``is_trainable``: whether the row is a complete pair and both masks are non-empty. It is false if the
      conversations are identical or one is missing.
    - ``part`` and ``n_parts``: 0 and 1, unless a side has more than ``turns_per_row`` turns. In that case both sides
      are split every ``turns_per_row`` turns so that no task has to hold the full pair. Concatenating the parts gives
      the full prompt and completions. Parts are not trainable on their own; use ``join_parts`` to reassemble them.

    Input rows are deduplicated. Turns are sorted by turn number (nulls first), then by role and text. A null role
    becomes ``unknown`` and null text becomes an empty string. Text is never truncated. Rows with a null ``conv_id``
    are dropped, and empty input returns an empty DataFrame.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    turns = _normalize_turns(chosen, "chosen").union(
        _normalize_turns(rejected, "rejected")
    )
    long_conv_ids = staged(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_row)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        parts = _compare_whole_pairs(turns)
    else:
        long_conv_ids = broadcast_if_small(long_conv_ids, _MAX_BROADCAST_PAIRS)
        long_parts = _compare_long_pairs(
            turns.join(long_conv_ids, "conv_id", "left_semi"), turns_per_row
        )
        parts = _compare_whole_pairs(
            turns.join(long_conv_ids, "conv_id", "left_anti")
        ).unionByName(long_parts)

    completions = {
        side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))
        for side in _SIDES
    }
    formatted = parts.select(
        "conv_id",
        "part",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, F.col("n_prompt_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        "n_parts",
    )
    return _with_trainable_flag(formatted)


def join_parts(formatted: DataFrame) -> DataFrame:
    """Reassemble the parts into one row per pair, as if ``format_preferences`` had not split them.

    Each full pair must fit in a single task, so first filter on ``n_parts`` to drop pairs too long for any model.
    """

    def merge_masks(side: str) -> Column:
        def shift_ranges(part: Column) -> Column:
            offset = part[f"{side}_start"]
            return F.transform(
                part[f"{side}_mask"],
                lambda span: _range_struct(
                    span["start"] + offset, span["end"] + offset
                ),
            )

        return F.flatten(F.transform("parts", shift_ranges)).alias(f"{side}_mask")

    window = Window.partitionBy("conv_id").orderBy("part")
    offsets = {
        f"{side}_start": (F.sum(F.length(side)).over(window) - F.length(side)).cast(
            "int"
        )
        for side in _SIDES
    }
    split_pairs = formatted.filter("n_parts > 1").withColumns(offsets)
    grouped = split_pairs.groupBy("conv_id").agg(
        F.sum("n_prompt_turns").cast("int").alias("n_prompt_turns"),
        F.sort_array(F.collect_list(F.struct(*split_pairs.columns))).alias("parts"),
    )
    merged = grouped.select(
        "conv_id",
        F.lit(0).alias("part"),
        "n_prompt_turns",
        *(
            F.array_join(F.col("parts")[name], "").alias(name)
            for name in ("prompt", *_SIDES)
        ),
        *map(merge_masks, _SIDES),
        F.lit(1).alias("n_parts"),
    )
    return formatted.filter("n_parts = 1").unionByName(_with_trainable_flag(merged))


def _with_trainable_flag(formatted: DataFrame) -> DataFrame:
    has_loss_ranges = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return formatted.withColumn(
        "is_trainable", (F.col("n_parts") == 1) & has_loss_ranges
    )


def _range_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _normalize_turns(turns: DataFrame, side: str) -> DataFrame:
    return turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.lit(side).alias("side"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        sanitized_text().alias("text"),
    )


def _compare_whole_pairs(turns: DataFrame) -> DataFrame:
    return _compare_parts(turns.selectExpr("*", "0L AS part")).selectExpr(
        "*", "1L AS n_parts"
    )


def _compare_long_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Compare pairs part by part. Matching turns after the first divergent part are excluded from the prompt."""
    parts = staged(
        _compare_parts(
            _with_positions(turns).withColumn(
                "part", F.expr(f"position div {turns_per_row}")
            )
        )
    )
    first_divergent_part = F.min(
        F.when(
            F.col("n_prompt_turns") < F.greatest(*map(F.size, _SIDES)), F.col("part")
        )
    )
    pair_stats = parts.groupBy("conv_id").agg(
        first_divergent_part.alias("fork"), F.count("*").alias("n_parts")
    )
    n_prompt_turns = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        F.col("n_prompt_turns")
    )
    return (
        parts.join(enable_skew_split(pair_stats), "conv_id")
        .withColumn("n_prompt_turns", n_prompt_turns)
        .drop("fork")
    )


def _with_positions(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add their 0-based ``position`` within each side of a pair.

    Each range partition numbers its own turns, offset by the turn counts of the preceding partitions.
    """
    side_keys = ["conv_id", "side"]
    sort_keys = [*side_keys, "turn", "role"]
    # Spark samples the keys to choose partition boundaries, so keep them short. Sorting still uses the full text.
    partitioned = turns.distinct().repartitionByRange(
        *sort_keys, F.left("text", F.lit(_RANGE_KEY_CHARS))
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    numbered = staged(
        partitioned.sortWithinPartitions(*sort_keys, "text").withColumns(id_columns)
    )
    range_stats = numbered.groupBy(*side_keys, "range").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_position = (
        F.sum("size").over(Window.partitionBy(*side_keys).orderBy("range")) - 1
    )
    offsets = range_stats.select(
        *side_keys, "range", (last_position - F.col("last_serial")).alias("shift")
    )
    return numbered.join(enable_skew_split(offsets), [*side_keys, "range"]).withColumn(
        "position", F.col("serial") + F.col("shift")
    )


def _compare_parts(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per part and add ``n_prompt_turns``, the length of their common prefix."""
    turn = F.struct("turn", "role", "text")
    turn_arrays = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in _SIDES
    ]
    is_equal = F.zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    prefix_length = F.array_position(F.array_append(is_equal, False), False) - 1
    return (
        turns.groupBy("conv_id", "part")
        .agg(*turn_arrays)
        .withColumn("n_prompt_turns", prefix_length.cast("int"))
    )
