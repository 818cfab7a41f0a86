"""Tests for the quality classifier: accuracy on unseen texts, and blockwise k-NN voting against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from daybreak.llm.quality_classifier import QualityClassifier
from daybreak.llm.sampling import sample_examples
from tests.llm import corpus


def make_document_text(doc_id: int) -> str:
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    text = corpus.generate_text(doc_id, 40 + doc_id % 100)
    corrupted_variants = (
        text.upper(),
        text.replace(" ", " | "),
        " ".join(word for word in text.split()[:8] for _ in range(12)),
    )
    return text if doc_id % 4 else corrupted_variants[doc_id % 3]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark) -> QualityClassifier:
    docs = corpus.documents(
        spark,
        [
            *((i, make_document_text(i)) for i in range(600)),
            (1, make_document_text(1)),
            (600, None),
            (None, "a"),
        ],
    )
    label_rows = [
        *((i, int(i % 4 > 0)) for i in range(700)),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return QualityClassifier.fit(
        corpus.with_conflicting_columns(docs),
        labels(spark, label_rows),
        max_examples=400,
    )


def test_classifies_unseen_texts(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.documents(
            spark, [(i, make_document_text(i)) for i in range(1000, 1400)]
        ),
        "score",
    )
    retained_rows = model.keep(docs).collect()
    assert [row.doc_id for row in retained_rows] == [
        i for i in range(1000, 1400) if i % 4
    ]
    assert 399 <= len(model.labels) <= 400 and {row.score for row in retained_rows} == {
        "mine"
    }


def test_blockwise_knn_matches_brute_force_regardless_of_batch_size(model):
    noisy_model = QualityClassifier(
        model.projection,
        model.vectors,
        np.arange(len(model.labels)) % 2.0,
        model.neighbours,
    )
    texts = pa.array([make_document_text(i) for i in range(2000, 2300)])
    scores = noisy_model.score(texts).to_pylist()
    for i, vector in enumerate(noisy_model.embed(texts)):
        votes = sorted(
            zip(
                noisy_model.vectors.astype(int) @ vector.astype(int),
                noisy_model.labels,
                strict=True,
            ),
            reverse=True,
        )
        if votes[noisy_model.neighbours - 1][0] > votes[noisy_model.neighbours][0]:
            weights, neighbour_labels = zip(
                *votes[: noisy_model.neighbours], strict=True
            )
            assert scores[i] == approx(np.average(neighbour_labels, weights=weights))
        assert noisy_model.score(texts[i : i + 1]).to_pylist() == [scores[i]]


def test_scores_edge_case_texts_with_or_without_training_examples(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS]),
        "score",
    )
    scored = model.with_scores(docs).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in scored
    )
    corpus.assert_conflicting_columns_preserved(scored)
    untrained_model = QualityClassifier.fit(docs, labels(spark, []))
    assert [row.score for row in untrained_model.with_scores(docs).collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
    ]


def test_sampling_is_bounded_and_deterministic(spark):
    docs = corpus.documents(spark, [(i, "text") for i in range(500)])
    labels_df = labels(spark, [(i, int(i < 5)) for i in range(500)])
    samples = [
        sorted(sample_examples(df, labels_df, 20, True).collect())
        for df in (docs, docs.repartition(5))
    ]
    assert (
        samples[0] == samples[1]
        and sorted(row.label for row in samples[0]) == [0] * 20 + [1] * 5
    )
