"""Shared pipeline steps for the modelling jobs."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import parallel_map
from quotecast.functions.blends import BLENDS
from quotecast.functions.labels import LOG, LabelTransform
from quotecast.learning.base import LABEL, Fitter, Learner, replicate_with_seeds
from quotecast.learning.ledger import FitCheckpointStore
from quotecast.learning.neural import NeuralModel, NeuralNetwork
from quotecast.learning.validation import (
    HoldoutErrors,
    Trial,
    evaluate_holdout,
    run_trials,
)
from quotecast.operators import splits
from quotecast.plans.quotes import (
    mask_holdout_costs,
    get_labelled_quotes,
    row_no,
    split_by_id_sign,
    with_label,
)
from quotecast.reporting import report
from quotecast.sources.price_files import write_prices
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

HOLDOUT_FRACTION = 0.3
SPLIT_FRACTION = 0.2


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(F.isnotnull(LABEL))


def filter_labelled_or_test(df: DataFrame) -> DataFrame:
    """Return the labelled quotes and the test quotes (positive ids)."""
    return df.filter(F.isnotnull(LABEL) | (F.col("id") > 0))


def get_job_ledger(
    spark: SparkSession,
    output_dir: str | None,
    state_dir: str | None,
    max_fits: int | None,
) -> FitCheckpointStore:
    """Return the job's fit checkpoint store at `state_dir` (default: `<output_dir>/fits`)."""
    return FitCheckpointStore(
        spark, state_dir or f"{resolve_output_dir(spark, output_dir)}/fits", max_fits
    )


def build_assembly_folds(num_folds: int, seed: int) -> list[Column]:
    """Return holdout predicates for disjoint random folds grouped by assembly."""
    return splits.folds_to_holdouts(
        splits.assign_group_folds(ASSEMBLY_ID, num_folds, seed=seed), num_folds
    )


def build_assembly_holdout(
    tables: InputTables, seed: int, label_transform: LabelTransform = LOG
) -> DataFrame:
    """Return the labelled quotes, masking the costs of just over 30% held out by assembly."""
    quotes_df = get_labelled_quotes(tables)
    [is_holdout] = splits.sample_group_holdouts(
        quotes_df, ASSEMBLY_ID, HOLDOUT_FRACTION, seed=seed
    )
    return with_label(mask_holdout_costs(quotes_df, is_holdout), label_transform)


def true_log_cost() -> Column:
    """Return the ground-truth ln(1 + cost) for both training rows and masked holdout rows."""
    return F.coalesce("truth", LOG.label(F.col("cost")))


def build_fold_holdouts(
    df: DataFrame, num_folds: int, strategy: str = "blocks", seed: int = 0
) -> list[Column]:
    """Return holdout predicates for disjoint folds.

    `strategy` is `blocks` (contiguous in row order), `shuffled` (random rows) or `assemblies`
    (grouped by assembly).
    """
    if strategy == "blocks":
        fold = splits.assign_block_folds(df, row_no(), num_folds)
    elif strategy == "shuffled":
        fold = splits.assign_shuffled_folds(df, "id", num_folds, seed=seed)
    elif strategy == "assemblies":
        fold = splits.assign_group_folds(ASSEMBLY_ID, num_folds, seed=seed)
    else:
        raise ValueError(f"folds are blocks, shuffled or assemblies, not {strategy!r}")
    return splits.folds_to_holdouts(fold, num_folds)


def sample_random_splits(df: DataFrame, num_splits: int, seed: int) -> list[Column]:
    """Return holdout predicates for independent random 80/20 splits."""
    return splits.sample_row_holdouts(
        df, "id", SPLIT_FRACTION, draws=num_splits, seed=seed
    )


def run_repeated_trials(
    df: DataFrame,
    learner: Learner,
    num_seeds: int,
    holdouts: Sequence[Column],
    seed: int,
    fitter: Fitter | None = None,
) -> list[Trial]:
    """Evaluate a learner with several seeds on the same holdouts and report each seed's RMSLE."""
    trials = run_trials(
        df, replicate_with_seeds(learner, num_seeds, seed), holdouts, fit=fitter
    )
    for trial in trials:
        report("cross-validation", seed=seed + trial.number, rmsle=trial.mean)
    return trials


def mean_trial_error(trials: list[Trial]) -> float:
    """Return the mean of the trials' mean errors."""
    return fmean(trial.mean for trial in trials)


def train_with_epoch_metrics(
    df: DataFrame, network: NeuralNetwork, *, truth: Column, held_out: Column
) -> tuple[NeuralModel, list[HoldoutErrors]]:
    """Train on the non-holdout rows, reporting training and holdout loss after each epoch."""
    history = []
    for model in network.epochs_of(df.filter(~held_out)):
        errors = evaluate_holdout(df, model, truth=truth, held_out=held_out)
        history.append(errors)
        report(
            "epoch",
            epoch=len(history),
            fit_loss=errors.fit_loss,
            holdout_loss=errors.holdout_loss,
        )
    return model, history


def write_submission(
    prices_df: DataFrame, output_dir: str, name: str = "prices", cost_col: str = "cost"
) -> None:
    """Write the predicted prices of the test quotes to `<output_dir>/<name>`."""
    _, test_df = split_by_id_sign(prices_df)
    write_prices(
        test_df.select("id", F.col(cost_col).alias("cost")), f"{output_dir}/{name}"
    )


def write_blends(prices_df: DataFrame, output_dir: str) -> None:
    """Write a `prices_<blend>` submission for each `cost_<blend>` column."""
    parallel_map(
        prices_df.sparkSession,
        lambda blend: write_submission(
            prices_df, output_dir, f"prices_{blend}", f"cost_{blend}"
        ),
        BLENDS,
    )
