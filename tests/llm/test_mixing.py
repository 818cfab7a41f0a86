"""Tests for source mixing: exact targets, source totals within one document of target, and unbiased sampling."""

from collections import Counter, defaultdict

import pytest
from pytest import approx

from daybreak.llm.mixing import mix, with_copy_counts
from daybreak.llm.recipe import assign_source_weights
from daybreak.operators import partitioning
from tests.llm import corpus


def make_document_row(doc_id: int | None, n_words: int, source: str | None) -> tuple:
    return doc_id, "w " * n_words, "en", source


def weights(spark, **weight_by_source: float):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = corpus.documents(
        spark,
        [
            make_document_row(1, 10, "Z"),
            make_document_row(2, 75, "a"),
            make_document_row(3, 515, "b"),
            make_document_row(4, 400, None),
        ],
    )
    mixed = with_copy_counts(docs, assign_source_weights(docs))
    corpus.assert_no_python_or_cross_join(mixed)
    # With weights 5, 2, 1, 5, "a" is initially allocated 154 words and only exceeds its cap of 225 after receiving excess from "Z".
    rows_by_source = {row.source: row for row in mixed.collect()}
    assert {source: row.target for source, row in rows_by_source.items()} == approx(
        {"Z": 30, "a": 225, "b": 745 / 6, None: 3725 / 6}
    )
    assert rows_by_source["Z"].copies == rows_by_source["a"].copies == 3


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_source_totals_are_within_one_document_of_target_and_sampling_is_unbiased(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", broadcast_rows)
    docs = corpus.documents(
        spark,
        [
            make_document_row(i, (0, 3, 10, 40)[i // 2 % 4], "ab"[i % 2])
            for i in range(8000)
        ],
    )
    rows = with_copy_counts(docs, weights(spark, a=1.7, b=0.3), fan_in=8).collect()
    sampled_words = Counter()
    copy_counts = defaultdict(list)
    for row in rows:
        sampled_words[row.source, row.target] += row.size * row.copies
        copy_counts[row.source, row.size].append(row.copies)
    assert all(
        abs(n_words - target) < 40 for (_, target), n_words in sampled_words.items()
    )
    for (source, _), counts in copy_counts.items():
        rate = {"a": 1.7, "b": 0.3}[source]
        assert set(counts) == {int(rate), int(rate) + 1} and sum(counts) / len(
            counts
        ) == approx(rate, abs=0.06)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = corpus.documents(
        spark, [make_document_row(i, 1 + i % 7, "ab"[i % 2]) for i in range(300)]
    )

    def sample_doc_ids(df, seed: int) -> list[int]:
        return sorted(
            row.doc_id
            for row in mix(df, weights(spark, a=2.0, b=1.0), seed=seed).collect()
        )

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(7), 1)
        != sample_doc_ids(docs, 2)
    )


def test_edge_case_rows_get_copy_counts_that_match_mix_output(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        make_document_row(None, 5, None),
        *[make_document_row(20, 4, "twice")] * 2,
    ]
    rows += [make_document_row(21, 9, "unweighted"), make_document_row(22, 0, "hollow")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows), "copies")
    source_weights = assign_source_weights(docs).filter(
        "source IS DISTINCT FROM 'unweighted'"
    )
    copy_count_rows = with_copy_counts(docs, source_weights).collect()
    mixed = mix(docs, source_weights).collect()
    assert len(copy_count_rows) == len(rows)
    assert [row.source_size for row in copy_count_rows if row.doc_id == 20] == [8, 8]
    assert [row.copies for row in copy_count_rows if row.doc_id in (21, 22)] == [0, 0]
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in copy_count_rows for _ in range(row.copies)
    )
    assert {row.copies for row in mixed} == {"mine"}
    corpus.assert_conflicting_columns_preserved([*copy_count_rows, *mixed])
