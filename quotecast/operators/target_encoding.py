"""Target encoders for categorical columns.

Rows with a null target, such as unpriced or held-out rows, are excluded from means and standard
deviations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.statistics import sample_stddev
from quotecast.operators.encoding import Encoder
from quotecast.operators.reshaping import NAME_COL, VALUE_COL, cells
from quotecast.workspace import materialize

# Sentinel mean for categories with no target values; tree models can separate it from real means.
UNSEEN_MEAN = -999.0

_OVERALL = "_overall"


def compute_target_statistics(
    frame: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return `count`, `n_targets`, `mean` and `sdev` per column and value. Supports streaming."""
    return _aggregate_by_level(
        frame, columns, [target], _build_target_aggregates(target)
    )


def fit_means_and_counts(
    frame: DataFrame, columns: Sequence[str], target: str
) -> Encoder:
    """Fit each category's `mean` (-999 if it has no targets) and `count` (all of its rows)."""
    aggregates = {
        "mean": F.coalesce(F.avg(target), F.lit(UNSEEN_MEAN)),
        "count": F.count("*"),
    }
    levels_df = materialize(_aggregate_by_level(frame, columns, [target], aggregates))
    return Encoder(levels_df, {"mean": UNSEEN_MEAN, "count": 0})


def fit_means(frame: DataFrame, columns: Sequence[str], target: str) -> Encoder:
    """Fit an encoder with only the `mean` field of `fit_means_and_counts`."""
    return fit_means_and_counts(frame, columns, target).only("mean")


def fit_spreads(frame: DataFrame, columns: Sequence[str], target: str) -> Encoder:
    """Fit each category's `mean`, `sdev` and `count`.

    Categories with no target values fall back to the overall mean and standard deviation. The
    standard deviation is null for categories with a single target value.
    """
    levels_df, overall = aggregate_levels_and_overall(
        frame, columns, [target], _build_target_aggregates(target)
    )
    defaults = {field: overall[field] for field in ("mean", "sdev")}
    imputed_columns = {
        field: F.when(F.col("n_targets") > 0, F.col(field)).otherwise(value)
        for field, value in defaults.items()
    }
    return Encoder(levels_df.withColumns(imputed_columns), {**defaults, "count": 0})


def smoothed_mean(
    total: Column, count: Column, prior: Column | float | None, smoothing: float
) -> Column:
    """Return a category's mean shrunk towards `prior`, using `smoothing` as the pseudocount."""
    smoothed = (total + F.lit(prior) * smoothing) / (count + smoothing)
    return F.when(count > 0, smoothed).otherwise(prior)


def fit_smoothed_means(
    frame: DataFrame, columns: Sequence[str], target: str, smoothing: float
) -> Encoder:
    """Fit each category's `mean` (shrunk towards the overall mean) and non-null target `count`."""
    aggregates = {
        "total": F.sum(target),
        "count": F.count(target),
        "prior": F.avg(target),
    }
    levels_df, overall = aggregate_levels_and_overall(
        frame, columns, [target], aggregates
    )
    mean = smoothed_mean(F.col("total"), F.col("count"), overall["prior"], smoothing)
    return Encoder(
        levels_df.withColumn("mean", mean), {"mean": overall["prior"], "count": 0}
    )


def encode_out_of_fold(
    frame: DataFrame,
    columns: Sequence[str],
    target: str,
    *,
    fold: str,
    folds: int,
    smoothing: float,
    row_id: str = "id",
) -> DataFrame:
    """Add the out-of-fold smoothed `mean_<column>` and `count_<column>` for each column.

    A single aggregation covers all folds. It sums the other folds directly, because subtracting a
    fold from the total would leak that fold's targets through floating-point rounding.
    """
    oof_targets = [
        F.when(F.col(fold) != fold_index, F.col(target)) for fold_index in range(folds)
    ]
    aggregates = {
        "totals": F.array(*map(F.sum, oof_targets)),
        "counts": F.array(*map(F.count, oof_targets)),
    }
    levels_df, overall = aggregate_levels_and_overall(
        frame, columns, [target, fold], aggregates
    )
    encoded_df = Encoder(levels_df, dict.fromkeys(aggregates)).apply(
        frame, columns, row_id=row_id
    )

    overall_total = F.get(F.lit(overall["totals"]).cast("array<double>"), fold)
    overall_count = F.get(F.lit(overall["counts"]).cast("array<bigint>"), fold)
    prior = F.try_divide(overall_total, overall_count)
    output_columns = []
    for column in columns:
        total = F.get(f"totals_{column}", fold)
        count = F.get(f"counts_{column}", fold)
        output_columns.append(
            smoothed_mean(total, count, prior, smoothing).alias(f"mean_{column}")
        )
        output_columns.append(count.alias(f"count_{column}"))
    return encoded_df.select(*frame.columns, *output_columns)


def aggregate_levels_and_overall(
    frame: DataFrame,
    columns: Sequence[str],
    agg_inputs: Sequence[str],
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict]:
    """Compute `aggregates` per column and value, and over all rows, in a single pass.

    `agg_inputs` lists the columns that the aggregates reference. If `frame` is empty, the overall
    values are None.
    """
    with_overall_df = frame.withColumn(_OVERALL, F.lit(""))
    levels_df = materialize(
        _aggregate_by_level(
            with_overall_df, [*columns, _OVERALL], agg_inputs, aggregates
        )
    )
    overall_rows = levels_df.filter(F.col(NAME_COL) == _OVERALL).collect()
    return (
        levels_df.filter(F.col(NAME_COL) != _OVERALL),
        overall_rows[0].asDict() if overall_rows else dict.fromkeys(aggregates),
    )


def _build_target_aggregates(target: str) -> dict[str, Column]:
    return {
        "count": F.count("*"),
        "n_targets": F.count(target),
        "mean": F.avg(target),
        "sdev": sample_stddev(target),
    }


def _aggregate_by_level(
    frame: DataFrame,
    columns: Sequence[str],
    agg_inputs: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    grouped = cells(frame, columns, keep=agg_inputs).groupBy(NAME_COL, VALUE_COL)
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
