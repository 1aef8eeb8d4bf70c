"""Audit the overlap between data-cleaning filters and what each removes in every ordering.

A document's outcome under any ordering is determined by the bitmask of the filters it fails, so
the corpus is scanned once and aggregated by (part, mask). Each of these few groups, or *cells*, is
then folded over the array of all orderings to get its per-step counts, and the cells of a part are
summed element-wise. Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.llm.corpus import stored, text_or_empty, split_words
from quotecast.operators.joins import join_dimensions

# Six filters give 720 orderings and 64 masks. This caps the ordering array and the cells per part.
MAX_FILTERS = 6

_COUNT_COLUMNS = "kept", "removed", "redundant", "unique_fails"


@dataclass(frozen=True)
class HeuristicThresholds:
    """Thresholds for four common text filters, A to D. A fifth, E, removes exact duplicates.

    A text fails A with fewer than `min_words` words, and B if under `min_distinct_percent` of them
    are distinct. It fails C if over `max_capital_percent` of its code points are A to Z, and D if
    it contains a match for the regex `symbols`.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: str = "[#$%&*|]"

    def failures(self, text: Column, words: Column) -> dict[str, Column]:
        """Return the failure condition of each filter, given a text and its array of words."""
        uppercase_count = F.regexp_count(text, F.lit("[A-Z]"))
        return {
            "A": F.size(words) < self.min_words,
            "B": _scale_count(F.size(F.array_distinct(words)), 100)
            < _scale_count(F.size(words), self.min_distinct_percent),
            "C": _scale_count(uppercase_count, 100)
            > _scale_count(F.length(text), self.max_capital_percent),
            "D": text.rlike(self.symbols),
        }


def audit_heuristics(
    docs_df: DataFrame,
    labels_df: DataFrame,
    heuristics: HeuristicThresholds = HeuristicThresholds(),
    *,
    id_col: str = "doc_id",
    part_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Run `audit_filters` on filters A to E, as described in `HeuristicThresholds`.

    `good_lost` and `toxic_lost` count removed documents with at least one `quality` or `toxic`
    label of 1, respectively. A document fails E if one with a smaller id, in any part, has the same
    SHA-256 text digest, so rows tied for the smallest id all pass, as do rows with a null id. Null
    text is treated as empty, and long text is not truncated. Other columns are ignored. Only ids,
    flags and digests are shuffled.
    """
    texts_df = sizing.spread(docs_df, id_col).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(part_col).alias("part"),
        text_or_empty(text_col).alias("text"),
        split_words(text_or_empty(text_col)).alias("words"),
    )
    failure_conditions = heuristics.failures(F.col("text"), F.col("words"))
    key_cols = {
        "digest": F.unhex(F.sha2("text", 256)),
        "row": F.monotonically_increasing_id(),
    }
    flagged_df = stored(
        texts_df.withColumns(failure_conditions | key_cols).drop("text", "words")
    )

    agg_exprs = F.count("*").alias("size"), F.min("doc_id").alias("first")
    duplicates_df = stored(
        flagged_df.groupBy("digest").agg(*agg_exprs).filter("size > 1")
    )
    joined_df = join_dimensions(
        flagged_df,
        duplicates_df,
        on="digest",
        row_id="row",
        key_counts=duplicates_df.drop("first"),
    )
    doc_labels_df = labels_df.groupBy(F.col(id_col).cast("bigint").alias("doc_id")).agg(
        *(
            F.max(F.col(label).cast("double") == 1).alias(label)
            for label in ("quality", "toxic")
        )
    )
    return audit_filters(
        join_dimensions(
            joined_df,
            doc_labels_df,
            on="doc_id",
            row_id="row",
            key_counts=flagged_df.groupBy("doc_id").count(),
        ),
        {name: F.col(name) for name in failure_conditions}
        | {"E": F.col("doc_id") > F.col("first")},
        part=F.col("part"),
        losses={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    *,
    part: Column,
    losses: Mapping[str, Column] = MappingProxyType({}),
    separator: str = "",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, including zero counts.

    `failure_conditions` maps each filter name to the condition under which a row fails it.
    `filter_order` is the names joined by `separator`. The other columns count rows in the part:

    - `kept` rows remain after the step, and `removed` rows are dropped by it;
    - `redundant` rows fail the step's filter but were dropped earlier;
    - `unique_fails` rows fail the step's filter and no other;
    - each entry in `losses` counts the removed rows that meet its condition;
    - `shapley` is the filter's `removed` summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are
    counted separately. Empty input has no parts and so returns no rows.
    """
    filter_names = list(failure_conditions)
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(failure_conditions.values())
    )
    row_counts = F.array(F.count("*"), *map(F.count_if, losses.values()))
    cells_df = df.groupBy(F.coalesce(part.cast("string"), F.lit("")), mask).agg(
        row_counts
    )
    cells_df = cells_df.toDF("part", "mask", "tallies")
    parts_df = cells_df.groupBy("part").agg(
        F.collect_list(F.struct("mask", "tallies")).alias("cells")
    )

    orders = list(permutations(range(len(filter_names))))
    # A literal is sent to the executors only once, as part of the stage's broadcast plan.
    order_array = _json_literal(
        [[1 << bit for bit in order] for order in orders], "array<array<int>>"
    )
    step_counts = F.transform(
        "cells", lambda cell: _compute_step_counts(cell, order_array, list(losses))
    )
    count_cols = *_COUNT_COLUMNS, *losses
    totals_df = parts_df.withColumn("shares", step_counts).select(
        "part", _sum_elementwise("shares", count_cols)
    )

    step_metadata = [
        {
            "order": separator.join(filter_names[bit] for bit in order),
            "step": step,
            "bit": bit,
        }
        for order in orders
        for step, bit in enumerate(order, 1)
    ]
    metadata_array = _json_literal(
        step_metadata, "array<struct<order: string, step: int, bit: int>>"
    )
    steps_df = totals_df.select(
        "part", F.arrays_zip(metadata_array.alias("heading"), "sums").alias("steps")
    )
    shapley = F.array(*map(_count_removed_by, range(len(filter_names))))
    exploded_df = steps_df.withColumn("shapley", shapley).select(
        "part", "shapley", F.inline("steps")
    )
    return exploded_df.select(
        "part",
        F.col("heading.order").alias("filter_order"),
        "heading.step",
        *(F.col("sums")[name].alias(name) for name in count_cols),
        F.get("shapley", F.col("heading.bit")).alias("shapley"),
    )


def rank_filter_orders(
    audit_df: DataFrame, costs: Mapping[str, float], *, separator: str = ""
) -> DataFrame:
    """Return the `cost` and 1-based `rank` of each `filter_order` within each `part` of an audit.

    All orderings keep the same rows, but each filter incurs its per-row cost from `costs` for every
    row it evaluates. Ties are broken by name. Costs are additive across parts, so summing them by
    ordering identifies the best one for the whole corpus. It is an error if the keys of `costs`
    differ from the audited filters. Each part has at most 720 orderings, ranked in a single task.
    """
    if not 1 <= len(costs) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    costs_by_order = {
        separator.join(order): [costs[name] for name in order]
        for order in permutations(costs)
    }
    unit_costs = F.try_element_at(
        _json_literal(costs_by_order, "map<string, array<double>>"), "filter_order"
    )
    mismatch_error = F.raise_error(
        F.format_string("the costs do not fit the order %s", "filter_order")
    )
    step_cost = F.element_at(
        F.coalesce(unit_costs, mismatch_error), F.col("step")
    ) * F.expr("kept + removed")
    step_costs_df = audit_df.groupBy("part", "filter_order").agg(
        F.collect_list(step_cost).alias("paid")
    )
    # Sum in sorted order so floating-point rounding cannot break ties differently between runs.
    total_cost = F.aggregate(F.sort_array("paid"), F.lit(0.0), lambda acc, x: acc + x)
    rank = F.row_number().over(
        Window.partitionBy("part").orderBy("cost", "filter_order")
    )
    return step_costs_df.select(
        "part", "filter_order", total_cost.alias("cost")
    ).withColumn("rank", rank)


def _compute_step_counts(cell: Column, orders: Column, losses: Sequence[str]) -> Column:
    """Return one cell's counts at every step of every filter ordering, as a flat array."""

    def apply_filter(state: Column, bit: Column) -> Column:
        fails = cell.mask.bitwiseAND(bit) != 0
        passed_previous = state.alive

        def count_when(name: str, condition: Column, count_index: int = 0) -> Column:
            return (condition.cast("bigint") * cell.tallies[count_index]).alias(name)

        step = F.struct(
            count_when("kept", passed_previous & ~fails),
            count_when("removed", passed_previous & fails),
            count_when("redundant", ~passed_previous & fails),
            count_when("unique_fails", cell.mask == bit),
            *(
                count_when(name, passed_previous & fails, index)
                for index, name in enumerate(losses, 1)
            ),
        )
        steps = F.array_append(state.steps, step)
        return F.struct((passed_previous & ~fails).alias("alive"), steps.alias("steps"))

    zero_counts = F.struct(
        *(F.lit(0).cast("bigint").alias(name) for name in (*_COUNT_COLUMNS, *losses))
    )
    initial_state = F.struct(
        F.lit(True).alias("alive"), F.array_repeat(zero_counts, 0).alias("steps")
    )
    return F.flatten(
        F.transform(
            orders, lambda order: F.aggregate(order, initial_state, apply_filter).steps
        )
    )


def _sum_elementwise(arrays_col: str, fields: Sequence[str]) -> Column:
    """Return the element-wise sum of a non-empty array of equal-length struct arrays."""

    def add_structs(left: Column, right: Column) -> Column:
        return F.struct(*((left[name] + right[name]).alias(name) for name in fields))

    first = F.col(arrays_col)[0]
    rest = F.slice(arrays_col, 2, F.size(arrays_col))
    return F.aggregate(
        rest, first, lambda acc, x: F.zip_with(acc, x, add_structs)
    ).alias("sums")


def _count_removed_by(bit: int) -> Column:
    filter_steps = F.filter("steps", lambda step: step.heading.bit == bit)
    return F.aggregate(
        filter_steps, F.lit(0).cast("bigint"), lambda acc, step: acc + step.sums.removed
    )


def _scale_count(count: Column, factor: int) -> Column:
    return count.cast("bigint") * factor


def _json_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
