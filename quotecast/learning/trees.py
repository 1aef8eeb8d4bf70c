"""Gradient-boosted trees, random forests and extra trees as Spark ML models.

Small matrices are trained with Spark ML. Spark ML densifies every row on each fit, so large
matrices use `histogram_trees`, which applies the same split criterion with its own random sampling.
"""

import math
import uuid
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.concurrency import parallel_map, get_max_parallel_jobs
from quotecast.functions.statistics import rmse
from quotecast.learning.base import (
    ID,
    LABEL,
    PREDICTION,
    Fitter,
    Learner,
    Score,
    arranged_for_training,
    require_training_rows,
)
from quotecast.learning.binning import LargeMatrix, is_large_matrix
from quotecast.learning.histogram_trees import TreePlan, boost_trees, grow_trees
from quotecast.learning.tree_export import to_spark_ensemble
from quotecast.operators.matrix import (
    FEATURES_COL,
    get_feature_names_table,
    get_num_features,
)
from quotecast.python_steps import held_back
from quotecast.reporting import report
from quotecast.sources.stores import is_saved, save_table
from quotecast.workspace import new_scratch_path, get_checkpoint_dir, create_small_df

# Maximum tree depth supported by Spark ML.
MAX_DEPTH = 30
# Up to this depth, sending the partial trees to every task is cheaper than caching node IDs.
_SHALLOW_DEPTH = 15

# Spark adds the iteration and partition index to the seed, so nearby seeds would share samples.
_SEED_SPACING = 100_000_007

# Number of tasks used to merge the per-feature summaries.
_SUMMARY_TASKS = 16

_METADATA_DDL = "is_boosted boolean, positions array<int>, width int, base double"

TREE_INPUT = "_tree_input"
TREE_OUTPUT = "_tree_output"


@dataclass(frozen=True)
class FeatureSubset:
    """The feature `positions` eligible for splits, out of `width` features listed in `names`."""

    positions: Sequence[int]
    width: int
    names: DataFrame

    def named(self, rows: DataFrame) -> DataFrame:
        """Replace `index`, a nullable index into this subset, with the `feature` name."""
        schema = "index int, position int"
        positions_df = create_small_df(
            rows.sparkSession, enumerate(self.positions), schema
        )
        joined_df = rows.join(
            positions_df.join(self.names, "position"), "index", "left"
        )
        return joined_df.select("feature", *rows.drop("index").columns)

    def added_to(self, rows: DataFrame) -> DataFrame:
        """Add a vector column containing only the selected features."""
        if len(self.positions) == self.width:
            return rows.withColumn(TREE_INPUT, F.col(FEATURES_COL))
        slicer = VectorSlicer(
            inputCol=FEATURES_COL, outputCol=TREE_INPUT, indices=self.positions
        )
        return slicer.transform(rows)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble, its input features, and a `base` offset added to its predictions."""

    spark: SparkSession
    ensemble: GBTRegressionModel | RandomForestRegressionModel
    offered: FeatureSubset
    base: float = 0.0

    def predict(self, rows: DataFrame, into: str = PREDICTION) -> DataFrame:
        """Add each row's prediction as the column `into`."""
        scored_df = self.ensemble.transform(self.offered.added_to(rows))
        if self.base:
            scored_df = scored_df.withColumn(
                TREE_OUTPUT, F.col(TREE_OUTPUT) + self.base
            )
        return scored_df.withColumnRenamed(TREE_OUTPUT, into).drop(TREE_INPUT)

    def with_leaves(self, rows: DataFrame, into: str) -> DataFrame:
        """Add an array with the row's leaf index in each tree, numbered left to right."""
        df = self.ensemble.transform(
            self.offered.added_to(rows), {self.ensemble.leafCol: into}
        )
        leaf_indices = vector_to_array(F.col(into)).cast("array<int>")
        return df.withColumn(into, leaf_indices).drop(TREE_INPUT, TREE_OUTPUT)

    def with_stages(self, rows: DataFrame, into: str) -> DataFrame:
        """Add an array of staged predictions, one per boosting round."""
        contributions = (
            self._leaf_values() * np.array(self.ensemble.treeWeights)[:, None]
        )
        contributions[0] += self.base
        contributions_bc = self.spark.sparkContext.broadcast(contributions)

        def predict_batch(leaves: pa.Array) -> pa.Array:
            num_trees = len(contributions_bc.value)
            leaf_indices = leaves.flatten().to_numpy().reshape(-1, num_trees)
            sums = contributions_bc.value[np.arange(num_trees), leaf_indices].cumsum(
                axis=1
            )
            return pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, num_trees), sums.ravel()
            )

        @F.arrow_udf("array<double>")
        def predict_stages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return held_back(map(predict_batch, batches))

        return self.with_leaves(rows, into).withColumn(into, predict_stages(into))

    def importances(self) -> DataFrame:
        """Return each used `feature` and its share of the reduction in squared error."""
        importances = enumerate(self.ensemble.featureImportances.toArray().tolist())
        nonzero = [
            (index, importance) for index, importance in importances if importance
        ]
        return self.offered.named(
            create_small_df(self.spark, nonzero, "index int, importance double")
        )

    def split_counts(self) -> DataFrame:
        """Return the number of `splits` on each `feature` across all trees."""
        internal_nodes_df = self._nodes.filter(F.col("leftChild") >= 0)
        by_feature = internal_nodes_df.groupBy(
            F.col("split.featureIndex").alias("index")
        )
        return self.offered.named(by_feature.agg(F.count("*").alias("splits")))

    def node_table(self) -> DataFrame:
        """Return `tree`, `path`, `feature`, `threshold`, `n_rows` and `value` for every node.

        `path` encodes the branches from the root: L if the feature is at most the threshold, else
        R. Leaves have no feature or threshold, and categorical splits have no threshold. `value`
        is the mean target of the `n_rows` training rows that reach the node.
        """

        def add_paths(nodes: pa.Table) -> pa.Table:
            nodes, paths = nodes.sort_by("id"), {0: ""}
            for node in nodes.select(["id", "leftChild", "rightChild"]).to_pylist():
                paths[node["leftChild"]] = paths[node["id"]] + "L"
                paths[node["rightChild"]] = paths[node["id"]] + "R"
            return nodes.append_column(
                "path", pa.array(paths[i] for i in range(len(nodes)))
            )

        nodes_df = self._nodes.selectExpr(
            "treeID AS tree",
            "split.featureIndex AS index",
            "if(split.numCategories < 0, get(split.leftCategoriesOrThreshold, 0), NULL) threshold",
            "rawCount AS n_rows",
            "prediction AS value",
            *("id", "leftChild", "rightChild"),
        )
        schema = nodes_df.withColumn("path", F.lit(None).cast("string")).schema
        named_df = self.offered.named(
            nodes_df.groupBy("tree").applyInArrow(add_paths, schema)
        )
        return named_df.select(
            "tree", "path", "feature", "threshold", "n_rows", "value"
        )

    def save(self, path: str) -> None:
        """Write the ensemble, feature names and metadata to a new directory."""
        self.ensemble.save(f"{path}/ensemble")
        self.offered.names.write.parquet(f"{path}/feature_names")
        is_boosted = isinstance(self.ensemble, GBTRegressionModel)
        metadata = [(is_boosted, self.offered.positions, self.offered.width, self.base)]
        save_table(
            create_small_df(self.spark, metadata, _METADATA_DDL), f"{path}/about"
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written model exists at `path`."""
        return is_saved(spark, f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        metadata_df = spark.read.schema(_METADATA_DDL).parquet(f"{path}/about")
        is_boosted, positions, width, base = metadata_df.first()
        model_cls = GBTRegressionModel if is_boosted else RandomForestRegressionModel
        features = FeatureSubset(
            positions, width, spark.read.parquet(f"{path}/feature_names")
        )
        return cls(spark, model_cls.load(f"{path}/ensemble"), features, base or 0.0)

    @cached_property
    def _nodes(self) -> DataFrame:
        """All nodes of all trees. PySpark only exposes them through a saved model's data."""
        path = new_scratch_path(self.spark)
        self.ensemble.save(path)
        return self.spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")

    def _leaf_values(self) -> np.ndarray:
        """Return predictions indexed by (tree, leaf). Node IDs and leaf indices are depth-first."""
        leaves = self._nodes.filter(F.col("leftChild") < 0).groupBy("treeID")
        predictions = F.sort_array(F.collect_list(F.struct("id", "prediction")))[
            "prediction"
        ]
        by_tree = (
            leaves.agg(predictions)
            .toArrow()
            .sort_by("treeID")
            .column(1)
            .combine_chunks()
        )
        leaf_counts = by_tree.value_lengths().to_numpy()
        values = np.zeros((len(leaf_counts), leaf_counts.max()))
        values[np.arange(leaf_counts.max()) < leaf_counts[:, None]] = (
            by_tree.flatten().to_numpy()
        )
        return values


def build_weighted_ensemble(
    spark: SparkSession, trees: Sequence[JavaObject], weight: float
) -> JavaObject:
    """Build a `GBTRegressionModel` predicting `weight` times the sum of separately trained trees.

    The Spark ML constructor is public but not exposed in PySpark, so both the input trees and the
    result are JVM objects.
    """
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    gateway.jvm.java.util.Arrays.fill(weights, float(weight))
    for index, tree in enumerate(trees):
        java_trees[index] = tree
    ensemble = regression.GBTRegressionModel(
        f"trees_{uuid.uuid4().hex}", java_trees, weights
    )
    return ensemble.setFeaturesCol(TREE_INPUT).setPredictionCol(TREE_OUTPUT)


def _count_rows_and_nonzeros(
    rows: DataFrame, subsets: Sequence[Column]
) -> tuple[int, np.ndarray]:
    """Return the row count and per-feature nonzero counts. Every subset must be non-empty."""
    nonzeros = Summarizer.numNonZeros(F.col(FEATURES_COL))
    grouped = rows.groupBy(F.spark_partition_id() % _SUMMARY_TASKS)
    partials = grouped.agg(
        F.count("*"), F.array(*map(F.count_if, subsets)), nonzeros
    ).collect()
    require_training_rows(len(partials))
    _, row_counts, subset_sizes, nonzero_counts = zip(*partials, strict=True)
    require_training_rows(np.sum(subset_sizes, axis=0).min())
    return sum(row_counts), sum(counts.toArray() for counts in nonzero_counts)


def _scores(
    rows: DataFrame, models: Sequence[TreeModel], holdouts: Sequence[Column]
) -> list[Score]:
    """Evaluate each model on its own holdout set, computing predictions for those rows only."""
    predictions, metrics = [], []
    for index, (model, is_holdout) in enumerate(zip(models, holdouts, strict=True)):
        rows = model.predict(rows, prediction_col := f"_scored_{index}")
        predictions.append(
            F.when(is_holdout, F.col(prediction_col)).alias(prediction_col)
        )
        metrics.append(
            F.struct(F.count(prediction_col), rmse(F.col(prediction_col), F.col(LABEL)))
        )
    scored_df = rows.select(LABEL, *predictions)
    [(num_rows, results)] = scored_df.agg(F.count("*"), F.array(*metrics)).collect()
    return [Score(num_rows - count, count, error) for count, error in results]


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner):
    """Base learner with the hyperparameters common to all tree ensembles.

    `min_leaf` is the minimum number of rows per leaf. `feature_share` is the fraction of the
    matrix's features considered at each split, or one of `all`, `sqrt` and `log2`. Split thresholds
    are chosen from `bins` quantiles per feature.
    """

    depth: int
    min_leaf: int = 1
    feature_share: float | str = 1.0
    bins: int = 255
    seed: int = 0

    least_tasks: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"depth must lie between 1 and {MAX_DEPTH}, not {self.depth}"
            )

    def fit(self, rows: DataFrame) -> TreeModel:
        """Fit the ensemble on a materialized feature matrix."""
        with self.prepared(rows, [self], [F.lit(True)]) as fit:
            return fit(self, 0)

    @classmethod
    @contextmanager
    def prepared(
        cls, rows: DataFrame, learners: Sequence[Self], subsets: Sequence[Column]
    ) -> Iterator[Callable[[Self, int], TreeModel]]:
        """Bin or repartition the matrix, cache it once, and yield a function that fits a subset."""
        # Long boosting runs need a checkpoint directory to truncate their lineage.
        get_checkpoint_dir(rows.sparkSession)
        if not is_large_matrix(rows.count(), width := get_num_features(rows)):
            with cls._arranged(rows, learners, subsets) as fit:
                yield fit
            return

        features = FeatureSubset(
            list(range(width)), width, get_feature_names_table(rows)
        )
        with LargeMatrix(rows, subsets, len(learners) * len(subsets)) as matrix:

            def fit_binned(learner: TreeLearner, index: int) -> TreeModel:
                report("fit", learner=learner, features=width)
                return TreeModel(
                    rows.sparkSession, learner._grow_binned(matrix, index), features
                )

            yield fit_binned

    @classmethod
    @contextmanager
    def _arranged(
        cls, rows: DataFrame, learners: Sequence[Self], subsets: Sequence[Column]
    ) -> Iterator[Callable[[Self, int], TreeModel]]:
        """Prune rare features from a small matrix, then shuffle and cache it for Spark ML.

        Spark ML densifies sparse rows before training, so runtime and memory scale with the
        number of features. A feature that is nonzero in too few rows to fill a leaf cannot be
        split on, and dropping such features can remove most of a one-hot matrix.
        """
        spark = rows.sparkSession
        num_rows, nonzero_counts = _count_rows_and_nonzeros(rows, subsets)
        min_leaf = min(learner.min_leaf for learner in learners)
        positions = np.flatnonzero(nonzero_counts >= min_leaf).tolist() or [0]
        features = FeatureSubset(
            positions, get_num_features(rows), get_feature_names_table(rows)
        )

        membership = F.array(*subsets).alias("subsets")
        input_df = features.added_to(rows).select(ID, LABEL, TREE_INPUT, membership)
        context = arranged_for_training(
            input_df, num_rows, cls.least_tasks, width=len(positions)
        )
        with context as train_df:

            def fit(learner: TreeLearner, index: int) -> TreeModel:
                report("fit", learner=learner, features=features.width)
                ensemble = learner._grow(
                    train_df.filter(f"subsets[{index}]"), features.width
                )
                return TreeModel(spark, ensemble, features)

            yield fit

    @classmethod
    def score_fits(
        cls,
        rows: DataFrame,
        learners: Sequence[Self],
        holdouts: Sequence[Column],
        fit: Fitter,
    ) -> list[list[Score]]:
        """Fit models in parallel batches and score each batch in one pass over the matrix."""
        spark, scores = rows.sparkSession, []
        jobs = list(product(learners, range(len(holdouts))))
        batch_size = get_max_parallel_jobs(spark)
        for start in range(0, len(jobs), batch_size):
            batch = jobs[start : start + batch_size]
            models = parallel_map(spark, lambda job: fit(*job), batch)
            scores += _scores(rows, models, [holdouts[index] for _, index in batch])
        score_iter = iter(scores)
        return [[next(score_iter) for _ in holdouts] for _ in learners]

    def open_share(self, width: int) -> float:
        """Return the fraction of the `width` features considered at each split."""
        if not isinstance(self.feature_share, str):
            return float(self.feature_share)
        counts = {"all": width, "sqrt": math.sqrt(width), "log2": math.log2(width)}
        return max(math.ceil(counts[self.feature_share]), 1) / width

    def _shared_parameters(self, width: int) -> dict:
        return {
            "featuresCol": TREE_INPUT,
            "labelCol": LABEL,
            "predictionCol": TREE_OUTPUT,
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "minInstancesPerNode": self.min_leaf,
            "featureSubsetStrategy": str(self.open_share(width)),
            "cacheNodeIds": self.depth > _SHALLOW_DEPTH,
            "seed": self.seed * _SEED_SPACING,
        }

    def _grow(
        self, train_df: DataFrame, width: int
    ) -> GBTRegressionModel | RandomForestRegressionModel:
        """Train the ensemble on cached rows. `width` is the feature count before pruning."""
        return self._estimator(**self._shared_parameters(width)).fit(train_df)

    def _plan(self, width: int, tree_index: int, **draws) -> TreePlan:
        """Return the size limits and sampling settings for the tree at `tree_index`."""
        seed = self.seed % 2**64, tree_index
        return TreePlan(
            seed, self.depth, self.min_leaf, self.open_share(width), **draws
        )

    def _ensemble(
        self,
        matrix: LargeMatrix,
        trees: Sequence[tuple],
        weights: Sequence[float] | None = None,
    ) -> GBTRegressionModel | RandomForestRegressionModel:
        parameters = self._shared_parameters(matrix.width)
        return to_spark_ensemble(matrix.rows.sparkSession, trees, parameters, weights)

    def _forest(
        self, matrix: LargeMatrix, subset: int, size: int, *, bootstrap: bool
    ) -> RandomForestRegressionModel:
        binned = matrix.by_quantiles(self.bins)
        plans = [
            self._plan(matrix.width, index, bootstrap=bootstrap)
            for index in range(size)
        ]
        return self._ensemble(
            matrix, [(tree, binned.bins) for tree in grow_trees(binned, subset, plans)]
        )

    @abstractmethod
    def _grow_binned(
        self, matrix: LargeMatrix, subset: int
    ) -> GBTRegressionModel | RandomForestRegressionModel:
        """Train the ensemble on the row subset at index `subset` of a large matrix."""

    @abstractmethod
    def _estimator(self, **shared) -> Estimator:
        """Build the Spark ML estimator from `shared` and learner-specific parameters."""


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(TreeLearner):
    """Squared-loss gradient boosting.

    The first tree fits the label. Each later tree fits the residuals on a random `row_share`
    fraction of the rows and is scaled by the learning rate `rate`.
    """

    rounds: int
    rate: float
    row_share: float = 1.0

    def _estimator(self, **shared) -> GBTRegressor:
        # Spark fits the gradient of the squared error, which is twice the residual.
        return GBTRegressor(
            maxIter=self.rounds,
            stepSize=self.rate / 2,
            subsamplingRate=self.row_share,
            **shared,
        )

    def _grow_binned(self, matrix: LargeMatrix, subset: int) -> GBTRegressionModel:
        binned = matrix.by_quantiles(self.bins)
        weights = [1.0] + [self.rate] * (self.rounds - 1)
        make_plan = partial(self._plan, matrix.width, row_share=self.row_share)
        trees = boost_trees(binned, subset, make_plan, weights)
        # Match Spark ML: trees after the first predict twice the residual at half the weight.
        for tree in trees[1:]:
            tree.scale(2)
        spark_weights = [1.0] + [self.rate / 2] * (self.rounds - 1)
        return self._ensemble(
            matrix, [(tree, binned.bins) for tree in trees], spark_weights
        )


@dataclass(frozen=True, kw_only=True)
class RandomForest(TreeLearner):
    """An ensemble that averages `trees` trees, each trained on its own bootstrap sample."""

    trees: int

    def _estimator(self, **shared) -> RandomForestRegressor:
        return RandomForestRegressor(numTrees=self.trees, bootstrap=True, **shared)

    def _grow_binned(
        self, matrix: LargeMatrix, subset: int
    ) -> RandomForestRegressionModel:
        return self._forest(matrix, subset, self.trees, bootstrap=True)


@dataclass(frozen=True, kw_only=True)
class ExtraTrees(TreeLearner):
    """An ensemble that averages `trees` randomized trees, trained without bootstrapping.

    This approximates extremely randomized trees (Geurts, Ernst and Wehenkel, 2006): every node
    samples a subset of the features, and all trees are trained in the same passes over the data.
    `random_cuts.RandomCutTrees` randomizes the thresholds instead.
    """

    trees: int
    feature_share: float | str = 0.5

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.feature_share in (1, "all"):
            raise ValueError(
                "with all features open these trees are equal; use RandomCutTrees"
            )

    def _estimator(self, **shared) -> RandomForestRegressor:
        return RandomForestRegressor(numTrees=self.trees, bootstrap=False, **shared)

    def _grow_binned(
        self, matrix: LargeMatrix, subset: int
    ) -> RandomForestRegressionModel:
        return self._forest(matrix, subset, self.trees, bootstrap=False)
