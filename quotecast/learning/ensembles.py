"""Ensemble predictions: per-member predictions for bagging, out-of-fold ones for stacking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.labels import clamp_nonnegative
from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Fitter,
    Learner,
    Model,
    fit_on_all_rows,
)
from quotecast.learning.ledger import Contender, FitResults, FitCheckpointStore
from quotecast.operators.reshaping import stack
from quotecast.workspace import materialize, new_scratch_path

MEMBERS = "members"


def with_member_predictions(
    df: DataFrame, models: Sequence[Model], into: str = MEMBERS
) -> DataFrame:
    """Add an array column with every model's prediction, computed in a single pass."""
    member_cols = [f"_member_{index}" for index in range(len(models))]
    for model, column in zip(models, member_cols, strict=True):
        df = model.predict(df, column)
    return df.withColumn(into, F.array(*member_cols)).drop(*member_cols)


def bagged_predictions(
    df: DataFrame, learners: Sequence[Learner], fitter: Fitter | None = None
) -> DataFrame:
    """Fit every learner on the labelled rows and predict all rows in a single pass.

    Returns `id` and the `members` array, in learner order. The result is materialized so that
    downstream price lists and results do not rescan the feature matrix. See `fit_on_all_rows`
    for `fitter`.
    """
    models = fit_on_all_rows(df.filter(F.isnotnull(LABEL)), learners, fitter)
    return materialize(with_member_predictions(df, models).select(ID, MEMBERS))


def out_of_fold_predictions(
    df: DataFrame,
    members: Mapping[str, Learner],
    holdouts: Sequence[Column],
    checkpoint_store: FitCheckpointStore | None = None,
) -> DataFrame:
    """Return `id`, `member`, `fold` and the out-of-fold `prediction` for each row and member.

    Each named learner is fitted once per holdout, on the labelled rows outside it. A labelled row
    gets the prediction and index of the last holdout that contains it, or nulls if none does; an
    unlabelled row gets the mean over all holdouts. Negative predictions are first clamped to 0.
    If `checkpoint_store` is given, completed fits are saved there and reused.
    """
    checkpoint_store = checkpoint_store or FitCheckpointStore(
        df.sparkSession, new_scratch_path(df.sparkSession)
    )
    fits = checkpoint_store.fits(
        [Contender(df, learner) for learner in members.values()], holdouts
    )
    return merge_folds(fits, list(members), df, holdouts)


def merge_folds(
    fits: FitResults,
    member_names: Sequence[str],
    df: DataFrame,
    holdouts: Sequence[Column],
) -> DataFrame:
    """Merge the members' per-fold predictions into the output of `out_of_fold_predictions`."""
    is_labelled = F.isnotnull(LABEL)
    prediction = clamp_nonnegative(F.col(PREDICTION))
    never_held_out_df = df.filter(is_labelled & ~F.array_max(F.array(*holdouts)))
    member_index = F.explode(F.sequence(F.lit(0), F.lit(len(member_names) - 1))).alias(
        "place"
    )
    combined_df = stack(
        [fits.predictions(), never_held_out_df.select(ID, LABEL, member_index)]
    )
    has_label = F.max(is_labelled)
    merged_prediction = F.when(has_label, F.max_by(prediction, "fold")).otherwise(
        F.avg(prediction)
    )
    merged_df = combined_df.groupBy(ID, "place").agg(
        F.when(has_label, F.max("fold")).alias("fold"),
        merged_prediction.alias(PREDICTION),
    )
    return merged_df.select(
        ID,
        F.get(F.lit(list(member_names)), "place").alias("member"),
        "fold",
        PREDICTION,
    )
