"""Checkpoint model fits so that later runs can reuse them.

A *fit* is one learner trained with one holdout excluded. Its predictions are saved on completion,
in a directory keyed by a hash of the input data, the learner's settings and the held-out rows.
An interrupted search or stacking run therefore loses only its in-progress fits, and changing any
of the three inputs causes a cache miss. Scores are never saved: they are computed from the
predictions.
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.concurrency import parallel_map
from quotecast.fingerprints import digest, row_hash, aggregate_fingerprint
from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Learner,
    Metric,
    Score,
    get_common_learner_class,
)
from quotecast.reporting import report
from quotecast.sources.stores import is_saved, save_table
from quotecast.workspace import create_small_df

_CHECKPOINT_DDL = f"{ID} bigint, {LABEL} double, {PREDICTION} double, key string"


class UnfinishedError(RuntimeError):
    """Raised when a run hits its fit limit. Completed fits are saved, so the next run resumes."""


class Contender(NamedTuple):
    """A candidate learner and its input data. Unlabelled rows are used only for prediction."""

    rows: DataFrame
    learner: Learner


class FitRecord(NamedTuple):
    """Metadata and prediction path for the candidate at index `place`, with `fold` held out."""

    place: int
    fold: int
    n_fit: int
    key: str
    path: str
    reused: bool


@dataclass(frozen=True)
class FitResults:
    """Completed fits, indexed by candidate and holdout."""

    spark: SparkSession
    table: Sequence[Sequence[FitRecord]]

    def predictions(self) -> DataFrame:
        """Return `place`, `fold`, `id`, `label` and `prediction` for each fit's unseen rows."""
        fits = [fit for candidate_fits in self.table for fit in candidate_fits]
        predictions_df = self.spark.read.schema(_CHECKPOINT_DDL).parquet(
            *sorted({fit.path for fit in fits})
        )
        lookup_rows = [(fit.key, fit.place, fit.fold) for fit in fits]
        lookup_df = F.broadcast(
            create_small_df(self.spark, lookup_rows, "key string, place int, fold int")
        )
        return predictions_df.join(lookup_df, "key").select(
            "place", "fold", ID, LABEL, PREDICTION
        )

    def scores(self, metric: Metric) -> list[list[Score]]:
        """Score every fit on its held-out rows, in one pass."""
        holdout_groups = (
            self.predictions().filter(F.isnotnull(LABEL)).groupBy("place", "fold")
        )
        metrics_df = holdout_groups.agg(
            F.count("*"), metric.aggregate(F.col(PREDICTION), F.col(LABEL))
        )
        metrics_by_fit = {
            (index, fold): metrics for index, fold, *metrics in metrics_df.collect()
        }
        return [
            [
                Score(fit.n_fit, *metrics_by_fit.get((fit.place, fit.fold), (0, None)))
                for fit in candidate_fits
            ]
            for candidate_fits in self.table
        ]


@dataclass(frozen=True)
class FitCheckpointStore:
    """Fit checkpoints stored under `folder`. `max_fits` limits the number of new fits per call.

    Each attempt writes to its own directory, which is valid only once it has Spark's success
    marker. Nothing is overwritten, so multiple jobs can share a store.
    """

    spark: SparkSession
    folder: str
    max_fits: int | None = None

    def fits(
        self, candidates: Sequence[Contender], holdouts: Sequence[Column]
    ) -> FitResults:
        """Run the fits that have no checkpoint, and report how many were reused and run."""
        distinct_dfs = list({candidate.rows for candidate in candidates})
        fingerprints = parallel_map(
            self.spark, lambda df: _fingerprint_holdouts(df, holdouts), distinct_dfs
        )
        records = []
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        for index, (df, learner) in enumerate(candidates):
            records.append([])
            for fold, (n_fit, fingerprint) in enumerate(
                fingerprints[distinct_dfs.index(df)]
            ):
                key = digest(fingerprint, learner)
                existing_path = self._finished(key)
                path = existing_path or f"{self.folder}/{key}/{attempt_dir}"
                records[-1].append(
                    FitRecord(index, fold, n_fit, key, path, existing_path is not None)
                )

        # Order by fold so that a run that stops early covers all candidates evenly.
        required = {
            fit.key: fit
            for fold_fits in zip(*records, strict=True)
            for fit in fold_fits
        }
        missing = [fit for fit in required.values() if not fit.reused]
        scheduled = missing[: self.max_fits]
        _run_fits(candidates, holdouts, scheduled)
        num_remaining = len(missing) - len(scheduled)
        report(
            "fits",
            reused=len(required) - len(missing),
            made=len(scheduled),
            missing=num_remaining,
        )
        if num_remaining:
            raise UnfinishedError(
                f"{num_remaining} of {len(required)} fits are left for the next run"
            )
        return FitResults(self.spark, records)

    def _finished(self, key: str) -> str | None:
        fit_dir = f"{self.folder}/{key}"
        attempt_paths = (
            f"{fit_dir}/{name}"
            for name in sorted(filesystem.list_directory(self.spark, fit_dir))
        )
        return next(
            (path for path in attempt_paths if is_saved(self.spark, path)), None
        )


def _fingerprint_holdouts(
    df: DataFrame, holdouts: Sequence[Column]
) -> list[tuple[int, str]]:
    """Return each holdout's training row count and a fingerprint of the data its fits depend on."""
    is_labelled = F.isnotnull(LABEL)
    columns = sorted(df.columns)
    fold_aggs = (
        F.struct(
            F.count_if(is_labelled & ~holdout),
            aggregate_fingerprint(F.when(is_labelled & holdout, F.xxhash64(ID))),
        )
        for holdout in holdouts
    )
    [(content_hash, fold_stats)] = df.agg(
        aggregate_fingerprint(row_hash(df, columns)), F.array(*fold_aggs)
    ).collect()
    ml_attrs = [(name, df.schema[name].metadata.get("ml_attr")) for name in columns]
    return [
        (n_fit, digest(ml_attrs, content_hash, n_fit, holdout_hash))
        for n_fit, holdout_hash in fold_stats
    ]


def _run_fits(
    candidates: Sequence[Contender],
    holdouts: Sequence[Column],
    fits: Sequence[FitRecord],
) -> None:
    """Run `fits`. Learners of the same family on the same DataFrame share data preparation."""
    spark = candidates[0].rows.sparkSession
    is_labelled = F.isnotnull(LABEL)
    group_keys = [(df, learner.prepared.__func__) for df, learner in candidates]
    fits_by_group = defaultdict(list)
    for fit in fits:
        fits_by_group[group_keys[fit.place]].append(fit)

    def run_group(group_key: tuple) -> None:
        df = group_key[0]
        train_filters = [~holdout for holdout in holdouts]
        # Include learners with no pending fits, so that results do not depend on what was reused.
        learners = [
            candidates[i].learner
            for i, key in enumerate(group_keys)
            if key == group_key
        ]
        with get_common_learner_class(learners).prepared(
            df.filter(is_labelled), learners, train_filters
        ) as train:

            def run_fit(fit: FitRecord) -> None:
                model = train(candidates[fit.place].learner, fit.fold)
                predictions_df = model.predict(
                    df.filter(~is_labelled | holdouts[fit.fold])
                )
                select_exprs = (
                    f"bigint({ID}) AS {ID}",
                    f"double({LABEL}) AS {LABEL}",
                    PREDICTION,
                )
                save_table(
                    predictions_df.selectExpr(*select_exprs, f"'{fit.key}' AS key"),
                    fit.path,
                )

            parallel_map(
                spark, run_fit, fits_by_group[group_key], jobs_each=len(fits_by_group)
            )

    parallel_map(spark, run_group, fits_by_group)
