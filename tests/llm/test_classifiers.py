"""Test that the quality and toxicity classifiers learn the labels, not spurious correlations."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from quotecast.llm.linear_text import SamplingConfig, SparseRows
from quotecast.llm.quality import Ftrl, drop_low_quality, fit_quality, quality_features
from quotecast.llm.toxicity import (
    CounterfactualLogisticRegression,
    generate_counterfactuals,
    fit_toxicity,
    toxicity_features,
)
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_words,
    collect_sorted_rows,
    sentence,
)


def create_labelled_documents(spark, examples):
    """Create document and label DataFrames from (text, label) pairs."""
    label_rows = [(doc_id, label, label) for doc_id, (_, label) in enumerate(examples)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, quality int, toxic int"
    )
    return documents(spark, [text for text, _ in examples]), labels_df


def scores(model, *texts):
    return model.probabilities(pa.array(texts))


@pytest.fixture(scope="module")
def quality_model(spark):
    good = [(sentence(seed, 60, 300), 1) for seed in range(200)]
    noisy = [
        (sentence(seed, 40, 300).replace(" ", "$$$ "), 0) for seed in range(200, 240)
    ]
    repetitive = [(f"w{seed} " * 50, 0) for seed in range(40)]
    return fit_quality(*create_labelled_documents(spark, good + noisy + repetitive))


@pytest.fixture(scope="module")
def biased(spark):
    # Deliberately biased synthetic data: one identity term appears only in toxic examples.
    rng = random.Random(0)
    insults = "idiot", "moron", "scum", "loser", "clown", "trash"
    toxic = [
        (f"{sentence(n, 9, 50)}. You gay {rng.choice(insults)}!", 1) for n in range(120)
    ]
    return create_labelled_documents(
        spark, toxic + [(f"You {sentence(n, 11, 50)}.", 0) for n in range(120, 700)]
    )


@pytest.fixture(scope="module")
def toxicity_model(biased):
    return fit_toxicity(*biased)


def test_quality_model_generalises_to_unseen_text(quality_model):
    unseen_text = sentence("fresh", 5_000, 300)
    good, noisy, repetitive = scores(
        quality_model, unseen_text, unseen_text.replace(" ", "$$$ "), "new " * 99
    )
    assert good > 0.9 and max(noisy, repetitive) < 0.1


def test_unregularised_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    dense = rng.random((30, 4))
    labels = rng.integers(0, 2, 30)
    rows = SparseRows(np.arange(0, 121, 4), np.tile(np.arange(4), 30), dense.ravel())
    weights, squared_grad_sum = np.zeros((2, 5))
    for row in np.random.default_rng(0).permutation(30):
        values = np.append(dense[row], 1)
        gradient = (1 / (1 + np.exp(-weights @ values)) - labels[row]) * values
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    fitted = Ftrl(alpha=0.5, beta=1, l1=0, l2=0, epochs=1).fit(rows, labels)
    np.testing.assert_allclose(fitted[[0, 1, 2, 3, -1]], weights, atol=1e-5)
    assert not Ftrl(l1=1e3).fit(rows, labels).any()


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    biased, toxicity_model
):
    texts = "My friend is gay.", "My friend is straight.", "What an idiot."
    baseline = scores(
        fit_toxicity(*biased, learner=CounterfactualLogisticRegression(fairness=0)),
        *texts,
    )
    original, swapped, insult = scores(toxicity_model, *texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert original < 0.05 and abs(original - swapped) < 0.01 and insult > 0.5


def test_long_text_does_not_dilute_toxicity_score(toxicity_model):
    benign_text = sentence("calm", 50_000)
    benign_score, insult_score = scores(
        toxicity_model, benign_text, f"{benign_text} MORONS"
    )
    assert benign_score < 0.1 and insult_score > 0.3


def dense_to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    row_offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(row_offsets, 2 * columns, matrix[rows, columns].astype(float))


def test_toxicity_features_encode_capped_word_and_stem_counts():
    def extract_reference_features(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        stems = [
            f"{word[:size]}-"
            for word in words
            for size in range(4, 8)
            if len(word) >= size
        ]
        counts = Counter(words + stems)
        return {
            (term, level)
            for term in counts
            for level in range(1 + min(counts[term], 2))
        }

    texts = [
        "Clown, CLOWNS and clowning clowns!",
        "a clown and a cloud",
        "and AND and and",
        "",
    ]
    vectors = toxicity_features(pa.array(texts))
    hashed = [
        set(vectors.features[start:end]) for start, end in pairwise(vectors.bounds)
    ]
    overlaps = [len(a & b) for a in hashed for b in hashed]
    assert overlaps == [
        len(extract_reference_features(a) & extract_reference_features(b))
        for a in texts
        for b in texts
    ]


def test_toxicity_score_is_max_over_passages(toxicity_model):
    weights = dict(zip(toxicity_model.features, toxicity_model.weights, strict=True))
    for length in (1, 256, 257, 700, 7_000):
        words = generate_words(length, length)
        for i, insult in enumerate(("scum", "moron", "trash", "loser")):
            words[(i * 101 - 1) % length] = insult
        starts = *range(0, length - 256, 128), max(length - 256, 0)
        passages = [" ".join(words[start : start + 256]) for start in starts]
        passage_features = (
            toxicity_features(pa.array([passage])).features for passage in passages
        )
        max_weight_sum = max(
            sum(weights.get(feature, 0) for feature in features)
            for features in passage_features
        )
        expected = 1 / (1 + np.exp(-max_weight_sum - toxicity_model.bias))
        assert scores(toxicity_model, " ".join(words)) == pytest.approx([expected])


def test_benign_padding_length_only_affects_very_long_texts(toxicity_model):
    padding = sentence(0, 7_000)
    texts = (
        "you moron",
        f"you moron {sentence(0, 300)}",
        f"{padding} you moron {padding}",
    )
    unpadded, short_padded, long_padded = scores(toxicity_model, *texts)
    single_insult, repeated_insult = scores(
        toxicity_model, f"{padding * 30} moron", f"{padding} moron " * 30
    )
    assert (
        unpadded >= short_padded == long_padded > 0.3
        and single_insult < 0.3 < repeated_insult
    )


def test_fit_minimises_reference_logit_pairing_loss():
    rng = np.random.default_rng(0)
    has_feature = rng.random((900, 3)) < 0.15
    labels = rng.random(900) < 1 / (1 + np.exp(4 - has_feature @ [6, 5, 4]))
    rows = dense_to_sparse_rows(np.c_[has_feature, np.ones((900, 20))])
    pair_diff = np.array([[1, 0, -1]])
    model = CounterfactualLogisticRegression(l1=0).fit(
        rows, np.ones(900, int), labels, dense_to_sparse_rows(pair_diff), np.ones(1)
    )

    def loss(params):
        logits = has_feature @ params[:3] + params[3]
        bias = params[3]
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return (
            log_loss
            + 5 * (params[0] - params[2]) ** 2
            + np.logaddexp(0, bias)
            - 0.01 * bias
        )

    fitted = np.append(model.weights, model.bias)
    assert all(
        loss(fitted) < loss(fitted + step)
        for step in 0.02 * np.r_[np.eye(4), -np.eye(4)]
    )


def test_regularised_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    dense = rng.random((60, 6)) * (rng.random((60, 6)) < 0.5)
    labels = rng.integers(0, 2, 60)
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(i):
        return (
            (abs(z[i]) > 0.8)
            * (np.sign(z[i]) * 0.8 - z[i])
            / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
        )

    for row in np.random.default_rng(0).permutation(60):
        values, weights = [*dense[row], 1], [compute_weight(i) for i in range(7)]
        error = 1 / (1 + np.exp(-np.dot(weights, values))) - labels[row]
        for i, gradient in enumerate(error * value for value in values):
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    fitted = Ftrl(alpha=0.5, beta=1, l1=0.8, l2=0.3, epochs=1).fit(
        dense_to_sparse_rows(dense), labels
    )
    expected = [compute_weight(i) for i in range(7)]
    np.testing.assert_allclose(fitted[[0, 2, 4, 6, 8, 10, -1]], expected, atol=1e-5)
    assert 0 < np.count_nonzero(expected) < 7


def test_quality_vectors_and_scores_match_reference(quality_model):
    def extract_reference_features(text):
        tokens = re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]+", text)
        words = [
            "ditto" if word == previous else word
            for previous, word in pairwise([None, *tokens])
        ]
        counts = Counter([*words, *pairwise(words)])
        return {
            ngram: (count / counts.total()) ** 0.5 for ngram, count in counts.items()
        }

    def dot(a, b):
        return sum(value * b.get(feature, 0) for feature, value in a.items())

    texts = ["w1 w2, w1 w2!", "W1 w2 w2 w2$$$ w3", "w7 w7 w7", ""]
    vectors = [quality_features(pa.array([text])) for text in texts]
    hashed = [
        dict(zip(vector.features, vector.values, strict=True)) for vector in vectors
    ]
    expected = [
        dot(extract_reference_features(a), extract_reference_features(b))
        for a in texts
        for b in texts
    ]
    assert [dot(a, b) for a in hashed for b in hashed] == pytest.approx(expected, 1e-5)
    weights = dict(zip(quality_model.features, quality_model.weights, strict=True))
    logits = np.array([dot(vector, weights) for vector in hashed]) + quality_model.bias
    np.testing.assert_allclose(
        scores(quality_model, *texts), 1 / (1 + np.exp(-logits)), rtol=1e-4
    )


def test_counterfactuals_swap_only_whole_terms(spark):
    docs_df = documents(spark, ["A Man sang. Many sang.\nA man, a man!"])
    assert collect_sorted_rows(
        generate_counterfactuals(docs_df, [("man", "woman", "child")]),
        "swapped",
        "weight",
    ) == [
        ("a child sang", 0.5),
        ("a child, a child", 0.5),
        ("a woman sang", 0.5),
        ("a woman, a woman", 0.5),
    ]
    assert generate_counterfactuals(docs_df, []).collect() == []


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df, labels_df = create_labelled_documents(spark, [("0123456789", 1)] * 500)
    columns = "quality", "doc_id", "text"
    sample = collect_sorted_rows(
        SamplingConfig(max_rows=20).draw(docs_df, labels_df, *columns), "*"
    )
    assert len(sample) == 20
    assert (
        collect_sorted_rows(
            SamplingConfig(max_bytes=205).draw(
                docs_df.repartition(5), labels_df, *columns
            ),
            "*",
        )
        == sample
    )

    label_rows = [(6, 0), (6, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    sample = SamplingConfig().draw(
        create_edge_case_documents(spark), labels_df, *columns
    )
    assert collect_sorted_rows(sample, "label", "text") == [
        (0, ""),
        (1, dict(EDGE_CASE_ROWS)[6]),
    ]


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_reloaded_model_scores_edge_case_rows(spark, request, tmp_path, name):
    model = request.getfixturevalue(name)
    model.save(spark, str(tmp_path / "model"))
    reloaded = type(model).load(spark, str(tmp_path / "model"), model.featurizer)
    rows = reloaded.score(create_edge_case_documents(spark)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    expected = scores(model, *(row.text or "" for row in rows))
    assert [row.score for row in rows] == pytest.approx(expected)
    assert model.score(documents(spark, [])).collect() == []


def test_empty_training_set_yields_default_scores(spark):
    docs_df, labels_df = create_labelled_documents(spark, [])
    assert scores(fit_quality(docs_df, labels_df), "any text") == [0.5]
    assert scores(fit_toxicity(docs_df, labels_df), "any text") == pytest.approx(
        [0.01], abs=0.002
    )


def test_quality_filter_scores_once_and_preserves_columns(spark, quality_model):
    docs_df = documents(spark, [sentence(0, 60, 300), "no " * 60]).selectExpr(
        "*", "'mine' AS score"
    )
    filtered_df = drop_low_quality(docs_df, quality_model, 0.3)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [(0, "mine")]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_quality_vectors_have_unit_norm():
    vectors = quality_features(pa.array(["a b, a b!", "", "word"]))
    np.testing.assert_allclose(
        vectors.row_sums(vectors.values**2), [1, 0, 1], rtol=1e-6
    )
