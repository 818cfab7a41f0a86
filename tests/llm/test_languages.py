"""Tests for language identification on synthetic languages, where related languages share most syllables."""

import numpy as np
import pytest
from pytest import approx

from daybreak.llm.languages import (
    SVM_PENALTY,
    ROOT_NODE,
    LanguageIdentifier,
    fit_linear_svm,
)
from tests.llm import corpus

NORTH = "sk ør en ik th st um ald".split()
SOUTH = "ia lo ri ta ne co mu pe".split()
SYLLABLES_BY_LANGUAGE = {
    "da": [*NORTH, "æg", "hv"],
    "sv": [*NORTH, "äck", "tt"],
    "es": [*SOUTH, "ño", "ue"],
    "pt": [*SOUTH, "ão", "lh"],
    "it": [*SOUTH, "zz", "gli"],
    "xx": "да не ко ми".split(),
}


def make_labeled_samples(ids: range) -> list[tuple]:
    languages = list(SYLLABLES_BY_LANGUAGE)
    return [
        (
            i,
            corpus.generate_text(
                i, 20 + i % 50, SYLLABLES_BY_LANGUAGE[languages[i % 6]]
            ),
            languages[i % 6],
        )
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    edge_case_rows = [
        (None, "no id", "da"),
        (900, None, "zz"),
        (901, "no language", None),
        *make_labeled_samples(range(3)),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*make_labeled_samples(range(600)), *edge_case_rows])
    )
    return LanguageIdentifier.fit(docs, max_examples=80)


def test_pairwise_svms_only_compare_families_or_languages_within_a_family(model):
    assert model.members == {
        "Germanic": ["da", "sv"],
        "Romance": ["es", "it", "pt"],
        "(xx)": ["xx"],
    }
    assert (
        sorted(node for node, _, _ in model.machines)
        == [ROOT_NODE] * 3 + ["Germanic"] + ["Romance"] * 3
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = model.with_languages(
        corpus.documents(spark, make_labeled_samples(range(1000, 1600)))
    ).collect()
    assert all(row.lang in model.members[row.family] for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    assert np.mean([row.score for row in rows]) > 0.8


def test_texts_without_letters_are_undetermined(spark, model):
    docs = corpus.documents(
        spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS * 2]
    )
    rows = model.with_languages(
        corpus.with_conflicting_columns(docs, "score")
    ).collect()
    assert [row.lang_pred == "und" for row in rows[:8]] == [
        True,
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert rows[:8] == rows[8:] and all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )
    corpus.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    ("taught", "expected"), [([], ("und", 0)), ([(1, "only one", "da")], ("da", 1))]
)
def test_prediction_with_fewer_than_two_training_languages(spark, taught, expected):
    identifier = LanguageIdentifier.fit(corpus.documents(spark, taught))
    row = identifier.with_languages(corpus.documents(spark, [(1, "any text")])).first()
    assert (row.lang_pred, row.score) == expected


def test_linear_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    labels = np.repeat([1.0, -1.0], 30)
    features = rng.normal(size=(60, 4)) + labels[:, None] / 2
    weights = fit_linear_svm(features, labels, tolerance=1e-8)
    features_with_bias = np.column_stack([features, np.ones(60)])
    margin_violations = np.maximum(1 - labels * (features_with_bias @ weights), 0)
    assert weights == approx(
        2 * SVM_PENALTY * (margin_violations * labels) @ features_with_bias, abs=1e-4
    )
