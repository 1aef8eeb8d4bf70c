"""Stacked ensembles, in which a meta-learner is trained on base learner predictions.

Base learner predictions, folds and member names are published atomically to the `members` store in
the output directory. Jobs that accept `stores` can read any such stores.

Each base learner fit is checkpointed on completion in `state_dir` (default: `<output_dir>/fits`).
A rerun computes only the missing fits, up to `max_fits` per set of base learners.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import run_concurrently
from quotecast.functions import blends
from quotecast.functions.labels import LOG
from quotecast.learning.base import (
    LABEL,
    Learner,
    fit_on_all_rows,
    replicate_with_seeds,
    with_predicted_prices,
)
from quotecast.learning.ensembles import MEMBERS, merge_folds, with_member_predictions
from quotecast.learning.kernel import KernelRegression
from quotecast.learning.ledger import (
    Contender,
    FitResults,
    FitCheckpointStore,
    UnfinishedError,
)
from quotecast.learning.random_cuts import RandomCutTrees
from quotecast.learning.trees import BoostedTrees, ExtraTrees, RandomForest
from quotecast.learning.validation import run_trials
from quotecast.operators import splits
from quotecast.operators.matrix import pack_dense, store_matrix
from quotecast.plans.features import views
from quotecast.plans.modelling import presets
from quotecast.plans.modelling.steps import (
    build_assembly_folds,
    build_fold_holdouts,
    get_job_ledger,
    filter_labelled,
    filter_labelled_or_test,
    write_submission,
)
from quotecast.plans.quotes import get_all_quotes, get_labelled_quotes, with_label
from quotecast.plans.stored_members import (
    MemberPredictions,
    merge_member_stores,
    load_member_predictions,
)
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.stores import MemberStore
from quotecast.sources.tables import InputTables
from quotecast.workspace import resolve_output_dir

_KERNEL = KernelRegression()
_QUICK_STACKER = BoostedTrees(rounds=4, rate=0.8, depth=3, row_share=0.8, bins=64)
_TUNED_BOOSTERS = {"one_hot": presets.TUNED_ONE_HOT_FOLDS, "label": presets.TUNED_LABEL}
_TUNED_FORESTS = {
    "forest": RandomForest(trees=650, depth=25),
    "extra": presets.TUNED_EXTRA_TREES,
}


@dataclass(frozen=True)
class _BaseLearners:
    """Generates out-of-fold predictions for `seeds` members per learner, named `<learner>_<n>`.

    If `keeps_features` is set, the feature matrix is saved with the checkpoints for later runs.
    """

    tables: InputTables
    ledger: FitCheckpointStore
    holdouts: Sequence[Column]
    seeds: int
    seed: int
    keeps_features: bool = False

    def save_boosted(
        self, store: MemberStore, one_hot: Learner, label: Learner
    ) -> FitResults:
        """Fit one learner on the one-hot view and one on the label view, and save predictions."""
        features_df = self._main_matrix()
        one_hot_df = filter_labelled_or_test(features_df.drop(views.LABEL_VIEW))
        label_encoded_df = filter_labelled_or_test(views.as_label_view(features_df))
        return self._save(
            store, {"onehot": (one_hot_df, one_hot), "label": (label_encoded_df, label)}
        )

    def save_forests(
        self, store: MemberStore, forest: Learner, extra: Learner
    ) -> FitResults:
        """Fit random forests and extra trees on the one-hot view, and save predictions."""
        if self.keeps_features:
            one_hot_df = self._main_matrix().drop(views.LABEL_VIEW)
        else:
            one_hot_df = views.build_one_hot_matrix(
                with_label(get_all_quotes(self.tables)), self.tables
            )
        features_df = filter_labelled_or_test(one_hot_df)
        return self._save(
            store, {"forest": (features_df, forest), "extra": (features_df, extra)}
        )

    def _main_matrix(self) -> DataFrame:
        cache_path = f"{self.ledger.folder}/features" if self.keeps_features else None
        return views.build_main_matrix(
            with_label(get_all_quotes(self.tables)), self.tables, cache_path
        )

    def _save(
        self, store: MemberStore, learner_specs: Mapping[str, tuple[DataFrame, Learner]]
    ) -> FitResults:
        members = {}
        for name, (features_df, learner) in learner_specs.items():
            for index, seeded_learner in enumerate(
                replicate_with_seeds(learner, self.seeds, self.seed + len(members)), 1
            ):
                members[f"{name}_{index}"] = Contender(features_df, seeded_learner)
        fits = self.ledger.fits(list(members.values()), self.holdouts)
        store.write_run(
            merge_folds(fits, list(members), features_df, self.holdouts), list(members)
        )
        return fits


@job(**_TUNED_BOOSTERS, seeds=10, folds=10)
def oof_meta_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    seeds: int = 1,
    folds: int = 2,
    overlapping: bool = False,
    state_dir: str | None = None,
    max_fits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate out-of-fold boosted predictions for stacking and save them to the `members` store.

    To avoid leakage, each labelled quote is predicted by a model trained without its assembly's
    fold. Test quotes get the mean prediction over all folds. If `overlapping` is set, the folds are
    independent samples of 1/`folds` of the quotes: a quote uses the last sample that contains it,
    or gets nulls if it was never sampled.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store = MemberStore(spark, f"{output_path}/members")
    if overlapping:
        labelled_df = get_labelled_quotes(tables)
        holdout_fraction = Fraction(1, folds)
        holdouts = splits.sample_group_holdouts(
            labelled_df, ASSEMBLY_ID, holdout_fraction, draws=folds, seed=seed
        )
    else:
        holdouts = build_assembly_folds(folds, seed)
    checkpoint_store = get_job_ledger(spark, output_path, state_dir, max_fits)
    _BaseLearners(tables, checkpoint_store, holdouts, seeds, seed).save_boosted(
        store, one_hot, label
    )
    return store.snapshot().rows().select("id", "member", "fold", "prediction")


@job(**_TUNED_BOOSTERS, seeds=10, folds=10)
def boosted_stack_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    kernel: KernelRegression = _KERNEL,
    seeds: int = 1,
    folds: int = 2,
    state_dir: str | None = None,
    max_fits: int | None = None,
    resume: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Stack out-of-fold boosted predictions from both main views using kernel regression.

    Base learner predictions are saved to the `members` store. If `resume` is set, the job reuses
    the saved members and folds, regardless of its own base learner settings.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store = MemberStore(spark, f"{output_path}/members")
    if not resume:
        checkpoint_store = get_job_ledger(spark, output_path, state_dir, max_fits)
        base_learners = _BaseLearners(
            tables, checkpoint_store, build_assembly_folds(folds, seed), seeds, seed
        )
        base_learners.save_boosted(store, one_hot, label)
    prices_df, member_preds = _run_kernel_stacker(
        tables, store, replace(kernel, seed=seed), output_path
    )
    return prices_df.select(
        "id", "fold", F.array(*member_preds.columns).alias(MEMBERS), "cost"
    )


@job(**_TUNED_BOOSTERS, seeds=10, folds=10)
def resumed_stack_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    kernel: KernelRegression = _KERNEL,
    seeds: int = 1,
    folds: int = 3,
    state_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run the `boosted_stack_submission` pipeline, stopping after half the fits and resuming.

    The two runs share only the checkpointed fits and features. For each of `member_names`, `reused`
    counts the fits contributing to a quote's prediction that were restored from a checkpoint.
    """
    output_path = resolve_output_dir(spark, output_dir)
    store = MemberStore(spark, f"{output_path}/members")
    holdouts = build_assembly_folds(folds, seed)

    def fit_base_learners(max_fits: int | None) -> FitResults:
        checkpoint_store = get_job_ledger(spark, output_path, state_dir, max_fits)
        base_learners = _BaseLearners(
            InputTables(spark, input_dir), checkpoint_store, holdouts, seeds, seed
        )
        return replace(base_learners, keeps_features=True).save_boosted(
            store, one_hot, label
        )

    with suppress(UnfinishedError):
        fit_base_learners(max_fits=seeds * folds)
    reuse_flags = [
        [int(fit.reused) for fit in member_fits]
        for member_fits in fit_base_learners(max_fits=None).table
    ]
    tables = InputTables(spark, input_dir)
    prices_df, member_preds = _run_kernel_stacker(
        tables, store, replace(kernel, seed=seed), output_path
    )

    sorted_flags = (
        flags for _, flags in sorted(zip(member_preds.names, reuse_flags, strict=True))
    )
    reuse_counts = (
        F.coalesce(F.get(F.lit(flags), "fold"), F.lit(sum(flags)))
        for flags in sorted_flags
    )
    return prices_df.select(
        "id",
        "fold",
        *_sort_members_by_name(member_preds),
        F.array(*reuse_counts).alias("reused"),
        "cost",
    )


@job(**_TUNED_FORESTS, seeds=5, folds=10)
def forest_stack_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forest: RandomForest = presets.QUICK_FOREST,
    extra: ExtraTrees = presets.QUICK_EXTRA_TREES,
    random_thresholds: bool = False,
    kernel: KernelRegression = _KERNEL,
    seeds: int = 1,
    folds: int = 2,
    state_dir: str | None = None,
    max_fits: int | None = None,
    resume: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Stack out-of-fold random forest and extra trees predictions using kernel regression.

    The extra trees sample feature subsets, or split thresholds if `random_thresholds` is set.
    Base learner predictions are saved to the `members` store. If `resume` is set, the job reuses
    the saved members and folds, regardless of its own base learner settings.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    store = MemberStore(spark, f"{output_path}/members")
    if not resume:
        checkpoint_store = get_job_ledger(spark, output_path, state_dir, max_fits)
        extra_trees = RandomCutTrees.like(extra) if random_thresholds else extra
        base_learners = _BaseLearners(
            tables, checkpoint_store, build_assembly_folds(folds, seed), seeds, seed
        )
        base_learners.save_forests(store, forest, extra_trees)
    prices_df, member_preds = _run_kernel_stacker(
        tables, store, replace(kernel, seed=seed), output_path
    )
    return prices_df.select(
        "id", "fold", F.array(*member_preds.columns).alias(MEMBERS), "cost"
    )


def _run_kernel_stacker(
    tables: InputTables, store: MemberStore, kernel: KernelRegression, output_dir: str
) -> tuple[DataFrame, MemberPredictions]:
    """Fit the kernel stacker on the store's latest run, predict prices and write the submission."""
    member_preds = merge_member_stores([store])
    features_df = build_complete_member_matrix(member_preds, tables)
    prices_df = with_predicted_prices(
        features_df, kernel.fit(filter_labelled(features_df)), LOG
    )
    write_submission(prices_df, output_dir)
    return prices_df, member_preds


def _sort_members_by_name(member_preds: MemberPredictions) -> tuple[Column, Column]:
    """Return the `member_names` and `members` arrays, both sorted by name in code point order."""
    names, columns = zip(
        *sorted(zip(member_preds.names, member_preds.columns, strict=True)), strict=True
    )
    return F.lit(list(names)).alias("member_names"), F.array(*columns).alias(MEMBERS)


def build_complete_member_matrix(
    member_preds: MemberPredictions, tables: InputTables
) -> DataFrame:
    """Materialize a matrix of the quotes predicted by every member, with labels where available."""
    labels_df = with_label(get_labelled_quotes(tables)).select("id", LABEL)
    complete_df = member_preds.rows.dropna(subset=member_preds.columns).join(
        labels_df, "id", "left"
    )
    return store_matrix(
        pack_dense(complete_df, member_preds.columns, keep=member_preds.columns)
    )


@job()
def kernel_meta_regression(
    spark: SparkSession,
    input_dir: str,
    *,
    kernel: KernelRegression = _KERNEL,
    stores: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Stack the stored forest predictions using kernel regression, and also return their mean."""
    tables = InputTables(spark, input_dir)
    member_preds = load_member_predictions(tables, ["meta_forest"], stores)
    features_df = build_complete_member_matrix(member_preds, tables)
    prices_df = with_predicted_prices(
        features_df, replace(kernel, seed=seed).fit(filter_labelled(features_df)), LOG
    )
    return prices_df.select(
        "id", blends.mean(member_preds.columns).alias("member_mean"), "cost"
    )


@job(
    trees=presets.TUNED_STACKER,
    validated=replace(presets.TUNED_STACKER, rounds=500),
    folds=10,
)
def stored_stack_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: BoostedTrees = _QUICK_STACKER,
    validated: BoostedTrees = _QUICK_STACKER,
    seeds: int = 2,
    folds: int = 2,
    stores: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Stack all stored predictions using boosted trees, without refitting the base learners.

    Quotes missing a member prediction are dropped and their count is reported. `cv_rmsle` is the
    mean error of the `validated` learner over contiguous folds.
    """
    tables = InputTables(spark, input_dir)
    features_df = _build_and_report_member_matrix(
        load_member_predictions(tables, stores=stores), tables
    )
    stackers = replicate_with_seeds(trees, seeds, seed)
    holdouts = build_fold_holdouts(filter_labelled(features_df), folds)
    prices_df = _run_boosted_stackers(
        features_df, stackers, replace(validated, seed=seed), holdouts
    )
    write_submission(prices_df, resolve_output_dir(spark, output_dir))
    return prices_df.select("id", "predictions", "cost", "cv_rmsle")


@job(
    **_TUNED_BOOSTERS,
    **_TUNED_FORESTS,
    trees=presets.TUNED_STACKER,
    boosted_seeds=10,
    forest_seeds=5,
    folds=10,
)
def chained_stack_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    forest: RandomForest = presets.QUICK_FOREST,
    extra: ExtraTrees = presets.QUICK_EXTRA_TREES,
    trees: BoostedTrees = _QUICK_STACKER,
    boosted_seeds: int = 1,
    forest_seeds: int = 1,
    seeds: int = 2,
    folds: int = 2,
    state_dir: str | None = None,
    max_fits: int | None = None,
    resume: bool = False,
    stores: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Save boosted and forest predictions to two stores, then stack both using boosted trees.

    The stores, `boosted/members` and `forest/members`, use the same assembly-grouped folds.
    The forest run reuses the one-hot view that the boosted run saved with its checkpoints.
    `resume` runs only the stacking step on those stores; `stores` does the same on other stores.
    That step reuses the saved members and folds, and reports the stacker's error on each fold.
    """
    tables = InputTables(spark, input_dir)
    output_path = resolve_output_dir(spark, output_dir)
    boosted_store = MemberStore(spark, f"{output_path}/boosted/members")
    forest_store = MemberStore(spark, f"{output_path}/forest/members")
    if not (resume or stores):
        checkpoint_store = get_job_ledger(spark, output_path, state_dir, max_fits)
        holdouts = build_assembly_folds(folds, seed)
        base_learners = _BaseLearners(
            tables, checkpoint_store, holdouts, boosted_seeds, seed, keeps_features=True
        )
        base_learners.save_boosted(boosted_store, one_hot, label)
        replace(base_learners, seeds=forest_seeds).save_forests(
            forest_store, forest, extra
        )

    if stores:
        member_preds = load_member_predictions(tables, stores=stores)
    else:
        member_preds = merge_member_stores([boosted_store, forest_store])
    features_df = _build_and_report_member_matrix(member_preds, tables)
    stackers = replicate_with_seeds(trees, seeds, seed)
    saved_folds = sorted(features_df.agg(F.collect_set("fold")).first()[0])
    if len(saved_folds) > 1:
        holdouts = [F.col("fold").eqNullSafe(fold) for fold in saved_folds]
    else:
        holdouts = build_fold_holdouts(filter_labelled(features_df), folds)
    prices_df = _run_boosted_stackers(features_df, stackers, stackers[0], holdouts)
    write_submission(prices_df, output_path)
    return prices_df.select(
        "id", "fold", *_sort_members_by_name(member_preds), "predictions", "cost"
    )


def _build_and_report_member_matrix(
    member_preds: MemberPredictions, tables: InputTables
) -> DataFrame:
    features_df, total_count = run_concurrently(
        tables.spark,
        lambda: build_complete_member_matrix(member_preds, tables),
        member_preds.rows.count,
    )
    report("stored quotes", incomplete=total_count - features_df.count())
    return features_df


def _run_boosted_stackers(
    features_df: DataFrame,
    stackers: Sequence[Learner],
    validated: Learner,
    holdouts: Sequence[Column],
) -> DataFrame:
    """Add the stackers' `predictions`, their mean `cost`, and the `cv_rmsle` of `validated`."""
    models, [trial] = run_concurrently(
        features_df.sparkSession,
        lambda: fit_on_all_rows(filter_labelled(features_df), stackers),
        lambda: run_trials(filter_labelled(features_df), [validated], holdouts),
    )
    for fold, score in enumerate(trial.scores):
        report("fold", fold=fold, rmsle=score.value)
    cost = blends.bag_in_price_space(blends.elements("predictions", len(models)))
    predictions_df = with_member_predictions(features_df, models, "predictions")
    return predictions_df.withColumns({"cost": cost, "cv_rmsle": F.lit(trial.mean)})
