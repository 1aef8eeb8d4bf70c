"""Toxicity classifier regularised to be insensitive to identity terms.

Abusive text often names its target, so a plain classifier learns that the identity term itself is
toxic. To counter this bias, every labelled sentence containing an identity term is paired with
copies that substitute other terms, and the squared difference of their logits is added to the loss
(counterfactual logit pairing; Garg et al., 2019).

A text is split into overlapping fixed-length passages and gets the maximum passage score. Features
are binary and weights are non-negative, so benign words outside a toxic passage cannot dilute the
score. Only for book-length texts, where some false positives are expected by chance, are the few
highest-scoring passages ignored.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm import batches
from quotecast.llm.linear_text import (
    FEATURES,
    LinearTextModel,
    SamplingConfig,
    SparseRows,
    featurize_text,
    sigmoid,
)
from quotecast.llm.shipping import ship_library
from quotecast.llm.words import ALNUM_CLASSES, Words, mix64
from quotecast.reporting import report

# Neutral identity terms. Each term is swapped with the others in the same tuple.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "african", "arab", "indigenous"),
    ("mexican", "chinese", "indian", "american", "european", "immigrant", "refugee"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# A text has about one feature for every two bytes, so this sample takes about 90 MB.
TOXICITY_SAMPLE = SamplingConfig(max_bytes=24_000_000)

PASSAGE_WORDS = 256

_STEM_BYTES = 4, 5, 6, 7
# Term frequency thresholds within a passage, as (min count, min fraction of words). In a full
# passage the first needs two occurrences, so a single occurrence reaches it only in a short text.
_GRADES = (1, 0.004), (2, 0.0)
# Benign text can produce one false positive in this many passages, about 65,000 words.
_PASSAGES_PER_FALSE_POSITIVE = 512
_SENTENCE_PATTERN = r"[^.!?\n]+"


def toxicity_features(texts: pa.Array) -> SparseRows:
    """Return binary features for the lower-cased words and stems of each text.

    Stems generalise to unseen suffixes. A term gets an extra feature for each frequency threshold
    it reaches, as some words are benign in isolation but abusive when repeated throughout a
    passage. These frequency features have odd indices.
    """
    words = Words.of(pc.utf8_lower(texts), ALNUM_CLASSES)
    return _extract_binary_features(words, words.bounds[:-1], words.counts)


def extract_passage_features(
    texts: pa.Array, stride: int
) -> tuple[SparseRows, np.ndarray]:
    """Return features for passages starting every `stride` words, and each text's passage count."""
    words = Words.of(pc.utf8_lower(texts), ALNUM_CLASSES)
    passage_counts = 1 + np.maximum(-((PASSAGE_WORDS - words.counts) // stride), 0)
    text_ids = batches.lengths_to_parent_indices(passage_counts)
    lengths = np.minimum(words.counts, PASSAGE_WORDS)[text_ids]
    # Shift the last passage back so that it is as long as the others.
    starts = words.bounds[text_ids] + stride * batches.concat_ranges(0, passage_counts)
    starts = np.minimum(starts, words.bounds[text_ids + 1] - lengths)
    return _extract_binary_features(words, starts, lengths), passage_counts


def _extract_binary_features(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> SparseRows:
    passage_ids = batches.lengths_to_parent_indices(lengths)
    word_ids = batches.concat_ranges(starts, lengths)
    sizes = (words.ends - words.starts)[word_ids]
    stems = (
        (
            passage_ids[sizes >= size],
            mix64(words.leading_bytes(size)[word_ids[sizes >= size]]),
        )
        for size in _STEM_BYTES
    )
    term_counts = SparseRows.counted(
        len(starts), (passage_ids, words.hashes()[word_ids]), *stems
    )
    rows = term_counts.owners
    term_ids = term_counts.features.astype(np.uint64)
    features = [(rows, term_ids << 1)]
    for grade, (min_count, min_fraction) in enumerate(_GRADES, 1):
        is_frequent = (
            term_counts.values >= np.maximum(min_count, min_fraction * lengths)[rows]
        )
        features.append(
            (rows[is_frequent], mix64(term_ids[is_frequent] + grade * FEATURES) | 1)
        )
    feature_counts = SparseRows.counted(len(starts), *features)
    return feature_counts._replace(values=np.ones_like(feature_counts.values))


class PassageModel(LinearTextModel):
    """Scores a text by max-pooling over passages with 50% overlap."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        dense_weights = np.zeros(FEATURES, np.float32)
        logits = np.full(len(texts), self.bias)
        dense_weights[self.features] = self.weights
        for rows in batches.slice_texts_by_bytes(texts, batches.SLICE_BYTES // 2):
            passages, passage_counts = extract_passage_features(
                texts[rows], PASSAGE_WORDS // 2
            )
            scores = passages.row_sums(dense_weights[passages.features])
            offsets = batches.lengths_to_offsets(passage_counts)
            max_scores = np.maximum.reduceat(scores, offsets[:-1])
            # Passages overlap, so each false positive affects two of them.
            n_ignored = 2 * (passage_counts // _PASSAGES_PER_FALSE_POSITIVE)
            for i in np.flatnonzero(n_ignored):
                max_scores[i] = np.sort(scores[offsets[i] : offsets[i + 1]])[
                    -1 - n_ignored[i]
                ]
            logits[rows] += max_scores
        return sigmoid(logits)


@dataclass(frozen=True)
class CounterfactualLogisticRegression:
    """Logistic loss, plus `fairness` times the squared logit gaps of the counterfactual pairs.

    Only features over-represented in toxic rows are selected: `min_evidence` is their minimum
    log-likelihood ratio. `l1` is the L1 penalty for a feature at that minimum, and the penalty
    decreases as the ratio grows. It is doubled for frequency features, so that presence features
    are preferred wherever they explain the labels. The loss is minimised by projected Adam steps.
    """

    fairness: float = 5.0
    min_evidence: float = 6.0
    l1: float = 0.6
    steps: int = 400
    rate: float = 0.3

    def fit(
        self,
        rows: SparseRows,
        passage_counts: np.ndarray,
        labels: np.ndarray,
        pair_diffs: SparseRows,
        pair_weights: np.ndarray,
    ) -> PassageModel:
        """Fit the model, predicting each text's label from its highest-scoring passage.

        `rows` holds the passage features and `passage_counts` the number of passages per text.
        Each row of `pair_diffs` is a sentence's feature vector minus that of one counterfactual.
        """
        text_ids = batches.lengths_to_parent_indices(passage_counts)
        starts = batches.lengths_to_offsets(passage_counts)[:-1]
        llr = _compute_log_likelihood_ratios(
            _merge_passage_features(rows, passage_counts), labels
        )
        selected = np.flatnonzero(llr >= self.min_evidence).astype(np.int32)
        l1_penalty = np.append(
            self.l1 * (1 + selected % 2) * self.min_evidence / llr[selected], 0
        )
        passages = _SparseFeatureMatrix(rows, selected)
        pairs = _SparseFeatureMatrix(pair_diffs, selected)

        # The last parameter is the bias. One non-toxic pseudo-observation keeps it finite and low.
        parameters, momentum, second_moment = np.zeros((3, len(selected) + 1))
        for step in range(1, self.steps + 1):
            weights, bias = parameters[:-1], parameters[-1]
            scores = passages.times(weights)
            max_scores = np.maximum.reduceat(scores, starts)
            errors = sigmoid(max_scores + bias) - labels
            is_max = scores == max_scores[text_ids]
            score_grad = (
                is_max * (errors / np.bincount(text_ids, is_max, len(labels)))[text_ids]
            )
            fairness_grad = pairs.transposed_times(pair_weights * pairs.times(weights))
            weight_grad = (
                passages.transposed_times(score_grad)
                + 2 * self.fairness * fairness_grad
            )
            gradient = (
                np.append(weight_grad, errors.sum() + sigmoid(bias) - 0.01) + l1_penalty
            )
            momentum += 0.1 * (gradient - momentum)
            second_moment += 0.05 * (gradient**2 - second_moment)
            direction = (
                momentum
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
            )
            parameters -= self.rate * (1 - step / self.steps) * direction
            np.maximum(weights, 0, out=weights)
        active = np.flatnonzero(parameters[:-1])
        return PassageModel(
            toxicity_features, selected[active], parameters[active], parameters[-1]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    learner: CounterfactualLogisticRegression = CounterfactualLogisticRegression(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sample: SamplingConfig = TOXICITY_SAMPLE,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PassageModel:
    """Train on a bounded `sample` of the documents that `labels` marks as toxic (1) or not (0).

    `identity_terms` lists groups of interchangeable lower-case terms. See `SamplingConfig.draw` for
    how null and duplicate rows are handled. With no toxic examples, every text scores 0.01 or less.
    """
    ship_library(docs.sparkSession)
    sample_df = sample.draw(docs, labels, label_col, id_col, text_col)
    passages_df = sample_df.select(
        "draw", "label", _featurize_passages(F.col("text")).alias("passages")
    )
    table = passages_df.toArrow().sort_by("draw")
    passages = pc.list_flatten(table["passages"])
    offsets = batches.lengths_to_offsets(pc.list_value_length(passages).to_numpy())
    features = pc.list_flatten(passages).to_numpy()
    pair_diffs = (
        _compute_feature_diffs(generate_counterfactuals(sample_df, identity_terms))
        .toArrow()
        .sort_by("order")
    )
    model = learner.fit(
        SparseRows(offsets, features, np.broadcast_to(np.float32(1), len(features))),
        pc.list_value_length(table["passages"]).to_numpy(),
        table["label"].to_numpy(),
        SparseRows.of(pair_diffs),
        pair_diffs["weight"].to_numpy(),
    )
    report(
        "toxicity model",
        rows=len(table),
        swaps=len(pair_diffs),
        features=len(model.features),
    )
    return model


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return (`sentence`, `swapped`, `weight`) for each single-term substitution in `text`.

    The weights of all substitutions of one term in one sentence sum to 1.
    """
    term_structs = [
        F.struct(
            F.lit(rf"(?<![\p{{L}}\p{{N}}]){re.escape(term)}(?![\p{{L}}\p{{N}}])").alias(
                "pattern"
            ),
            F.lit(term).alias("term"),
            F.lit([other for other in group if other != term]).alias("others"),
        )
        for group in identity_terms
        for term in group
    ]
    term_type = "struct<pattern string, term string, others array<string>>"
    terms = F.array(*term_structs).cast(f"array<{term_type}>")
    sentence = F.col("sentence")
    sentences_df = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_SENTENCE_PATTERN), 0))
    )
    matches = F.filter(
        terms, lambda x: sentence.contains(x.term) & F.rlike(sentence, x.pattern)
    )
    mentions_df = sentences_df.toDF("sentence").select("sentence", F.inline(matches))
    return mentions_df.withColumn("other", F.explode("others")).select(
        "sentence",
        F.regexp_replace(sentence, F.col("pattern"), F.col("other")).alias("swapped"),
        (1 / F.size("others")).alias("weight"),
    )


def _featurize_passages(text: Column) -> Column:
    """Split a text into consecutive passages and return the feature indices of each."""

    def featurize_slice(texts: pa.Array) -> pa.Array:
        rows, passage_counts = extract_passage_features(texts, PASSAGE_WORDS)
        passages = batches.to_list_array(rows.bounds, rows.features)
        return batches.to_list_array(
            batches.lengths_to_offsets(passage_counts), passages
        )

    @F.arrow_udf("array<array<int>>")
    def featurize_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            featurize_slice(texts[rows]) for rows in batches.slice_texts_by_bytes(texts)
        )

    return featurize_udf(text)


def _compute_feature_diffs(pairs_df: DataFrame) -> DataFrame:
    """Return the distinct feature vector differences of the pairs, with their summed weights."""
    before, after = (
        featurize_text(F.col(name), toxicity_features)["features"]
        for name in ("sentence", "swapped")
    )
    diffs_df = pairs_df.select(
        before.alias("before"), after.alias("after"), "weight"
    ).selectExpr(
        "array_except(before, after) AS lost",
        "array_except(after, before) AS won",
        "weight",
    )
    aggregated_df = diffs_df.groupBy("lost", "won").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )
    return aggregated_df.selectExpr(
        "xxhash64(lost, won) AS order",
        "concat(lost, won) AS features",
        "concat(array_repeat(1F, size(lost)), array_repeat(-1F, size(won))) AS values",
        "weight",
    )


def _merge_passage_features(
    passages: SparseRows, passage_counts: np.ndarray
) -> SparseRows:
    """Merge each text's passages, deduplicating features so that each counts once per text."""
    text_offsets = passages.bounds[batches.lengths_to_offsets(passage_counts)]
    feature_sets = [
        batches.distinct(passages.features[start:end])
        for start, end in pairwise(text_offsets)
    ]
    features = np.concatenate([passages.features[:0], *feature_sets])
    offsets = batches.lengths_to_offsets(
        np.array([len(ids) for ids in feature_sets], int)
    )
    return SparseRows(offsets, features, passages.values[: len(features)])


def _compute_log_likelihood_ratios(rows: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio for being over-represented in toxic rows.

    Long rows are more likely to contain any feature, so the base rate is the toxic rows' share of
    all feature occurrences.
    """
    is_toxic = np.repeat(labels == 1, np.diff(rows.bounds))
    features, n_toxic = np.unique(rows.features[is_toxic], return_counts=True)
    doc_freq = np.zeros(FEATURES, np.int32)
    np.add.at(doc_freq, rows.features, np.int32(1))
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    rate = n_toxic / doc_freq[features]
    n_benign = doc_freq[features] - n_toxic
    llr = n_toxic * np.log(rate / base_rate) + n_benign * np.log(
        (1 - rate + 1e-12) / (1 - base_rate)
    )
    dense_llr = np.zeros(FEATURES, np.float32)
    dense_llr[features] = llr * (rate > base_rate)
    return dense_llr


class _SparseFeatureMatrix:
    """Sparse COO matrix over the sorted `selected` features, for matrix-vector products."""

    def __init__(self, rows: SparseRows, selected: np.ndarray):
        is_selected = np.zeros(FEATURES, bool)
        is_selected[selected] = True
        indices = np.flatnonzero(is_selected[rows.features])
        self.rows = np.searchsorted(rows.bounds, indices, side="right") - 1
        self.columns = np.searchsorted(selected, rows.features[indices])
        self.values = rows.values[indices]
        self.height = len(rows.bounds) - 1
        self.width = len(selected)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns] * self.values, self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows] * self.values, self.width)
