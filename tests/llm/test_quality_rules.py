"""Tests for quality rules: text statistics, robust covariance against brute force, and document filtering."""

from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from daybreak.llm.quality_rules import evaluate_document_quality, text_statistics
from daybreak.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from daybreak.sources.storage import TempTableStore
from tests.llm import corpus


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, (0, 0, 0, 0, 0)),
        (" \n\n \n", (0, 0, 0, 0, 0)),
        ("a a a", (3, 3, 0, 0, 0)),
        ("a a a a", (4, 4, 0, 0, 4)),
        ("a b c d x a b\tc\nd A b c", (12, 12, 0, 0, 8)),
        ("#1 <😀>\n#1 <😀>\n\n\n#1 <😀> \na b", (7, 18, 9, 1, 6)),
    ],
)
def test_text_statistics_match_expected_counts(spark, text, expected):
    stats_df = (
        corpus.documents(spark, [(1, text)]).repartition(1).select(text_statistics())
    )
    corpus.assert_no_python_or_cross_join(stats_df)
    stats = stats_df.first()[0]
    assert (
        stats.n_words,
        stats.word_chars,
        stats.n_symbols,
        stats.n_dup_lines,
        stats.n_repeat_words,
    ) == expected


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 2, 6)] == approx(
        [5.024, 7.378, 14.449], abs=1e-3
    )


def test_robust_covariance_uses_minimum_determinant_subset(spark):
    rng = np.random.default_rng(1)
    groups = {
        name: np.vstack(
            [
                rng.normal(size=(9, 2)) @ [[3, 2], [0, 1]] + shift,
                rng.normal(size=(3, 2)) + [40, -30],
            ]
        )
        for name, shift in (("one", 0), ("other", 9))
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ] + [("small", [0.0, 0.0])]
    with TempTableStore(spark, "test") as temp_store:
        points_df = spark.createDataFrame(rows, "scope string, point array<double>")
        models = fit_robust_covariance(points_df, 2, 0.75, 10, temp_store).collect()

    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)

    def compute_covariance(subset: tuple) -> np.ndarray:
        return consistency_factor * np.cov(np.transpose(subset), bias=True) + np.eye(2)

    assert {model.scope for model in models} == set(groups)
    for model in models:
        best_subset = min(
            combinations(groups[model.scope], 9),
            key=lambda subset: np.linalg.det(compute_covariance(subset)),
        )
        assert model.centre == approx(np.mean(best_subset, axis=0))
        assert model.precision == approx(
            np.linalg.inv(compute_covariance(best_subset)).ravel()
        )


def test_detects_outliers_per_group_with_one_third_contamination(spark):
    clean_docs = [(i, corpus.generate_text(i, 60 + i)) for i in range(80)]
    noisy_docs = [
        (100 + i, corpus.generate_text(i, 90).replace(" ", "### " if i % 2 else " | "))
        for i in range(36)
    ]
    uppercase_docs = [
        (200 + i, corpus.generate_text(i, 90).upper(), "en", "telex" if i else "web")
        for i in range(61)
    ]
    null_key_docs = [
        (300, corpus.generate_text(0, 90), "fr", None),
        (301, corpus.generate_text(0, 90).replace(" ", "$$$ "), None, "web"),
    ]
    edge_case_docs = [
        (400 + i, text) for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ] + [(500, "again and again " * 40)]
    rows = [
        *clean_docs,
        *noisy_docs,
        *uppercase_docs,
        *null_key_docs,
        *edge_case_docs,
        clean_docs[0],
        (None, corpus.generate_text(1, 50_000)),
    ]
    results = evaluate_document_quality(
        corpus.with_conflicting_columns(
            corpus.documents(spark, rows), "kept", "n_words"
        )
    ).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.kept} == {
        *range(80),
        *range(201, 261),
        300,
        None,
    }
    assert {row.doc_id for row in results if row.base_failed} == {
        doc_id for doc_id, _ in edge_case_docs
    }


def test_rejects_mostly_duplicate_short_lines_in_clean_group(spark):
    # Synthetic pages: single-word lines repeat in varying order, so lines are duplicated but phrases are not.
    def build_page(seed: int, n_short_lines: int) -> str:
        menu_items = [
            "bade",
            "figo",
            "huka",
            "lemino",
            "pura",
            "setivo",
            "wuan",
            "elin",
            "orusba",
            "defi",
            "gohu",
        ]
        menu_lines = [
            menu_items[i * step % 11] for step in range(1, 11) for i in range(11)
        ]
        return "\n".join([corpus.generate_text(seed, 400), *menu_lines[:n_short_lines]])

    clean_docs = [(i, corpus.generate_text(i, 200 + i)) for i in range(80)]
    pages = [
        (100, build_page(100, 15)),
        (101, build_page(101, 47)),
        (102, build_page(102, 110)),
    ]
    results_by_id = {
        row.doc_id: row
        for row in evaluate_document_quality(
            corpus.documents(spark, clean_docs + pages)
        ).collect()
    }
    assert [
        results_by_id[i].n_dup_lines / results_by_id[i].n_lines for i, _ in pages
    ] == approx([0.25, 0.75, 0.89], abs=0.01)
    assert not any(row.base_failed for row in results_by_id.values())
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {
        101,
        102,
    }


def test_small_corpus_uses_only_fixed_thresholds(spark):
    result_df = evaluate_document_quality(
        corpus.documents(
            spark, [(1, corpus.generate_text(1, 50)), (2, corpus.generate_text(2, 49))]
        )
    )
    assert sorted(result_df.select("doc_id", "kept", "distance").collect()) == [
        (1, True, None),
        (2, False, None),
    ]
