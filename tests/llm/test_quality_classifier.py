import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    compute_text_statistics,
)
from tests.llm.corpus import assert_preserves_input, generate_text
from tests.support import values

LABEL_SCHEMA = "doc_id long, label int"


def example(seed):
    """Return a synthetic (text, label) pair. Every third seed yields one of three kinds of low-quality text."""
    text = generate_text(seed, 30 + seed % 200)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "## "),
        f"{text.split()[0]} " * 80,
    ]
    return (low_quality_texts[seed % 9 // 3], 0) if seed % 3 == 0 else (text, 1)


EXAMPLES = list(map(example, range(400)))


@pytest.fixture(scope="module")
def model(texts, table):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(EXAMPLES[:300])] + [
        (None, 0),
        (301, None),
        (302, 7),
    ]
    return fit_quality_model(
        texts([text for text, _ in EXAMPLES]), table(LABEL_SCHEMA, labels)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_aggregated_normal_equations_match_ridge_fit_on_labelled_rows(model):
    corpus, labels = zip(*EXAMPLES[:300], strict=True)
    features = model.features(compute_text_statistics(pa.array(corpus)))
    expected = np.linalg.solve(
        features.T @ features + 0.01 * np.eye(256), features.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all() and set(
        model.probabilities[[0, -1]]
    ) == {0, 1}


def test_classifies_held_out_texts(model, texts):
    corpus, labels = zip(*EXAMPLES[300:], strict=True)
    assert [
        int(score >= 0.7) for score in values(model.score(texts(corpus)), "score")
    ] == list(labels)


def test_handles_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    scored_df = model.score(odd_docs)
    assert_preserves_input(scored_df, odd_docs, ["score"])
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))
    assert values(scored_df.where("doc_id IN (1, 2, 3)"), "score") == [0, 0, 0]
    assert model.score(no_docs).isEmpty()


@pytest.mark.parametrize(
    "labels, expected", [([], 1), ([(1, 0)], 1), ([(4, 0)], 0), ([(6, 1), (7, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(
    odd_docs, table, labels, expected
):
    model = fit_quality_model(odd_docs, table(LABEL_SCHEMA, labels))
    assert set(values(model.score(odd_docs.where("doc_id > 3")), "score")) == {expected}
