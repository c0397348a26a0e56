"""Format chosen and rejected conversations for preference training, using only SQL expressions.

The turns in the common prefix of both conversations are rendered once, as the prompt. The
remaining turns on each side form its completion, with a character-level loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.scale.frames import union_all

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening + role + separator + text + closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of `(role, text)` turns as a single string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the `(start, end)` in `render(turns)` of each trained turn's text and closing.

        Offsets are zero-based code points with an exclusive end. They are computed from the turn
        lengths, so text that contains the template's markers cannot shift them.
        """
        lengths = F.transform(
            turns, lambda turn: F.length(self._head(turn)) + F.length(self._body(turn))
        )

        def get_loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(self._body(turn))
            is_trained = turn["role"] == self.trained_role
            return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

        return F.array_compact(F.zip_with(turns, _prefix_sums(lengths), get_loss_span))

    def _head(self, turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(self.missing_role))
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Pair two tables of `(conv_id, turn, role, text)` by `conv_id`, and format each pair as a row.

    Returns `conv_id`, `n_prompt_turns`, `prompt`, `chosen`, `chosen_mask`, `rejected`,
    `rejected_mask` and `is_trainable`, which is true when both masks are non-empty.

    `turn` is only the sort key within each side. The sides are then compared by position,
    regardless of their turn numbers or lengths.

    Identical conversations are all prompt, and an unmatched conversation is all completion. Null
    text is treated as empty, a null role becomes the template's `missing_role`, and null turns sort
    first. Rows are deduplicated, and ties on `turn` are ordered by role and text. Rows with a null
    `conv_id` are dropped, other columns are ignored, and empty input returns no rows.
    """
    mismatches = F.zip_with(*SIDES, lambda left, right: ~left.eqNullSafe(right))
    prefix_length = (
        F.array_position(F.array_append(mismatches, True), True).cast("int") - 1
    )
    pairs_df = _pair_conversations(chosen, rejected).withColumn(
        "n_prompt_turns", prefix_length
    )

    n_prompt_turns = F.col("n_prompt_turns")
    columns = [template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt")]
    for side in SIDES:
        completion = F.slice(side, n_prompt_turns + 1, F.size(side))
        columns.append(template.render(completion).alias(side))
        columns.append(template.mask(completion).alias(f"{side}_mask"))
    formatted_df = pairs_df.select("conv_id", n_prompt_turns, *columns)
    return formatted_df.withColumn(
        "is_trainable", F.least(*(F.size(f"{side}_mask") for side in SIDES)) > 0
    )


def _pair_conversations(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return `(conv_id, chosen, rejected)` with each side as an ordered array of `(role, text)`."""
    turns_df = union_all(
        df.where(F.isnotnull("conv_id")).select(
            "conv_id",
            F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text")).alias(
                "said"
            ),
            F.lit(side).alias("side"),
        )
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    )

    def collect_turns(side: str) -> Column:
        sorted_turns = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("said")))
        )
        return F.transform(
            sorted_turns, lambda message: message.dropFields("turn")
        ).alias(side)

    return turns_df.groupBy("conv_id").agg(*map(collect_turns, SIDES))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, doubling the shift on each pass to keep long arrays cheap."""

    def add_shifted(acc: Column, power: Column) -> Column:
        shift = F.pow(2, power).cast("int")
        return F.transform(acc, lambda x, i: F.coalesce(x + F.get(acc, i - shift), x))

    powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(powers, values, add_shifted)
