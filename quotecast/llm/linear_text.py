"""Linear models on hashed text features: training data sampling and corpus scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import batches
from quotecast.llm.corpus import (
    nest_input_columns,
    stored,
    text_or_empty,
    unnest_input_columns,
)
from quotecast.llm.shipping import ship_library
from quotecast.workspace import create_small_df

FEATURE_BITS = 22
FEATURES = 2**FEATURE_BITS


class SparseRows(NamedTuple):
    """A CSR matrix: row `r` is the slice `bounds[r]:bounds[r + 1]` of `features` and `values`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, num_rows: int, *hashed_features: tuple[np.ndarray, np.ndarray]
    ) -> "SparseRows":
        """Build a feature count matrix from pairs of (row indices, 64-bit hashes)."""
        keys = [
            (rows << FEATURE_BITS) | (hashes % FEATURES).view(np.int64)
            for rows, hashes in hashed_features
        ]
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(batches.mark_run_starts(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        offsets = np.searchsorted(keys, np.arange(num_rows + 1) << FEATURE_BITS)
        return cls(
            offsets, (keys & (FEATURES - 1)).astype(np.int32), counts.astype(np.float32)
        )

    @classmethod
    def of(cls, table: pa.Table) -> "SparseRows":
        """Build a matrix from the `features` and `values` columns produced by `featurize_text`."""
        lengths = pc.list_value_length(table["features"]).to_numpy()
        flat_arrays = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        return cls(batches.lengths_to_offsets(lengths), *flat_arrays)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored entry."""
        return batches.lengths_to_parent_indices(np.diff(self.bounds))

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per stored entry."""
        return np.bincount(self.owners, terms, len(self.bounds) - 1)


Featurizer = Callable[[pa.Array], SparseRows]


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def held_out(num_folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Return whether the id string's CRC-32 modulo `num_folds` equals `fold`; false for null."""
    return F.equal_null(F.crc32(F.col(id_col).cast("string")) % num_folds, F.lit(fold))


def featurize_text(text: Column, featurizer: Featurizer) -> Column:
    """Return a text's sparse feature vector as a struct of `features` and `values`."""

    @F.arrow_udf("features array<int>, values array<float>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrices = (
            featurizer(texts[row_slice])
            for row_slice in batches.slice_texts_by_bytes(texts)
        )
        return pa.concat_arrays(
            batches.to_struct_array(
                features=batches.to_list_array(matrix.bounds, matrix.features),
                values=batches.to_list_array(matrix.bounds, matrix.values),
            )
            for matrix in matrices
        )

    return featurize_batch(text)


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the labelled sample used to fit a model in a single process.

    Labelled ids are sampled in an order determined by `seed`, up to `max_rows` rows and
    `max_bytes` bytes of untruncated text.
    """

    max_rows: int = 20_000
    max_bytes: int = 32_000_000
    seed: int = 0

    def draw(
        self,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_col: str,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        """Return a sample of (`draw`, `label`, `text`), with one row per id.

        Null ids and labels other than 0 and 1 are dropped. Duplicate ids are resolved by taking
        the maximum label and the minimum text.
        """
        valid_labels_df = labels_df.filter(
            F.col(id_col).isNotNull() & F.col(label_col).cast("double").isin(0, 1)
        )
        sample_key = F.xxhash64(F.lit(self.seed), F.col(id_col).cast("bigint")).alias(
            "draw"
        )
        keyed_labels_df = valid_labels_df.select(
            sample_key, F.col(label_col).cast("int").alias("label")
        )
        keyed_labels_df = keyed_labels_df.groupBy("draw").agg(
            F.max("label").alias("label")
        )
        sampled_labels_df = F.broadcast(
            _take_smallest_draws(stored(keyed_labels_df), self.max_rows)
        )
        texts_df = docs_df.select(
            sample_key, text_or_empty(text_col).alias("text")
        ).join(sampled_labels_df, "draw")
        deduped_df = stored(
            texts_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
        )

        remaining_bytes = self.max_bytes
        selected_keys = []
        for key, num_bytes in sorted(
            deduped_df.select("draw", F.octet_length("text")).collect()
        ):
            if num_bytes <= remaining_bytes:
                remaining_bytes -= num_bytes
                selected_keys.append((key,))
        return deduped_df.join(
            F.broadcast(
                create_small_df(docs_df.sparkSession, selected_keys, "draw bigint")
            ),
            "draw",
        )


def _take_smallest_draws(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the `num_rows` rows with the smallest `draw`.

    Assumes `draw` is uniformly distributed, so a prefilter leaves few extra rows to sort.
    """
    fraction = (num_rows + 10 * num_rows**0.5 + 100) / max(df.count(), 1)
    candidates_df = df.filter(
        F.col("draw") <= min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    )
    return candidates_df.orderBy("draw").limit(num_rows)


@dataclass(frozen=True)
class LinearTextModel:
    """Logistic regression on the output of `featurizer`, storing only nonzero weights."""

    featurizer: Featurizer
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, featurizer: Featurizer
    ) -> "LinearTextModel":
        """Load a model written by `save`. `featurizer` must match the one used in training."""
        table = spark.read.parquet(model_dir).toArrow().sort_by("feature")
        features = table["feature"].to_numpy()
        weights = table["weight"].to_numpy()
        return cls(featurizer, features[1:], weights[1:], float(weights[0]))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write (`feature`, `weight`) as Parquet to a new directory; feature -1 is the bias."""
        columns = {
            "feature": np.r_[-1, self.features],
            "weight": np.r_[self.bias, self.weights],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(model_dir)

    def score(self, docs_df: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a `score` column with the probability of label 1 given the full text.

        Rows are scored independently, so ids are ignored and identical texts get the same score.
        Null or empty text has no features and is scored on the bias alone. There is no shuffle, and
        the broadcast weights are bounded by the number of hash buckets. Long text is not truncated.
        An existing `score` column is replaced, and empty input returns no rows.
        """
        ship_library(docs_df.sparkSession)
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
        return unnest_input_columns(
            nest_input_columns(
                docs_df, score=score_batch.asNondeterministic()(text_or_empty(text_col))
            ),
            "score",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text: sigmoid(features @ weights + bias)."""
        dense_weights = np.zeros(FEATURES, np.float32)
        logits = np.full(len(texts), self.bias)
        dense_weights[self.features] = self.weights
        for row_slice in batches.slice_texts_by_bytes(texts):
            matrix = self.featurizer(texts[row_slice])
            logits[row_slice] += matrix.row_sums(
                dense_weights[matrix.features] * matrix.values
            )
        return sigmoid(logits)
