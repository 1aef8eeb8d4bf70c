"""Text quality classifier: logistic regression on hashed word n-grams, using FTRL-Proximal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.corpus import nest_input_columns, text_or_empty, unnest_input_columns
from quotecast.llm.linear_text import (
    FEATURES,
    LinearTextModel,
    SamplingConfig,
    SparseRows,
    featurize_text,
    sigmoid,
)
from quotecast.llm.shipping import ship_library
from quotecast.llm.words import ALNUM_AND_PUNCT_CLASSES, Words, hash_ngrams
from quotecast.reporting import report

# Sentinel hash for a word that repeats the previous word, so all such repeats share one feature.
_DITTO = 1


def quality_features(texts: pa.Array) -> SparseRows:
    """Return word unigram and bigram features, weighted by the square root of relative frequency.

    Case is preserved, and a run of punctuation counts as a word. Vectors have unit L2 norm, so
    scores do not depend on text length.
    """
    words = Words.of(texts, ALNUM_AND_PUNCT_CLASSES)
    hashes = words.hashes()
    row_idx = words.owners
    bigram_starts = words.gram_starts(2)
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = (
        _DITTO
    )
    bigrams = row_idx[bigram_starts], hash_ngrams(hashes, 2)[bigram_starts]
    counts = SparseRows.counted(len(texts), (row_idx, hashes), bigrams)
    totals = np.repeat(2 * words.counts - 1, np.diff(counts.bounds))
    return counts._replace(values=np.sqrt(counts.values / totals, dtype=np.float32))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates (McMahan et al., 2013).

    A feature's learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. The `l1` penalty
    keeps the weights of features with little evidence at exactly zero.
    """

    alpha: float = 8.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.001
    epochs: int = 3
    seed: int = 0

    def fit(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Train the model and return one weight per hash bucket, followed by the bias."""
        z, grad_sq_sum = np.zeros((2, FEATURES + 1), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row_idx in rng.permutation(len(labels)):
                row_slice = slice(rows.bounds[row_idx], rows.bounds[row_idx + 1])
                features = np.append(rows.features[row_slice], FEATURES)
                values = np.append(rows.values[row_slice], 1)
                row_z = z[features]
                row_grad_sq_sum = grad_sq_sum[features]
                weights = self._leader(row_z, row_grad_sq_sum)
                gradient = (sigmoid(weights @ values) - labels[row_idx]) * values
                new_grad_sq_sum = row_grad_sq_sum + gradient**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(row_grad_sq_sum)
                ) / self.alpha
                z[features] = row_z + gradient - sigma * weights
                grad_sq_sum[features] = new_grad_sq_sum
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ftrl: Ftrl = Ftrl(),
    sample: SamplingConfig = SamplingConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LinearTextModel:
    """Train on a bounded `sample` of the documents that `labels` marks as good (1) or bad (0).

    See `SamplingConfig.draw` for null and duplicate handling. If there are no labelled documents,
    every text scores 0.5.
    """
    ship_library(docs.sparkSession)
    sampled = sample.draw(docs, labels, label_col, id_col, text_col)
    vectors = sampled.withColumn(
        "vector", featurize_text(F.col("text"), quality_features)
    )
    table = vectors.select("draw", "label", "vector.*").toArrow().sort_by("draw")
    weights = ftrl.fit(SparseRows.of(table), table["label"].to_numpy())
    nonzero_idx = np.flatnonzero(weights[:-1]).astype(np.int32)
    report("quality model", rows=len(table), features=len(nonzero_idx))
    return LinearTextModel(
        quality_features, nonzero_idx, weights[nonzero_idx], float(weights[-1])
    )


def drop_low_quality(
    docs: DataFrame, model: LinearTextModel, threshold: float, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""
    scored = model.score(nest_input_columns(docs, text=text_or_empty(text_col)))
    return unnest_input_columns(scored.filter(F.col("score") >= threshold))
