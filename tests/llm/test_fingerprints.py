"""Tests that compare bottom-k sketch estimates with exact shingle set statistics."""

import pytest
from pytest import approx

from daybreak.llm.fingerprints import BottomKSketcher, sketch_to_hex
from tests.llm import corpus


def run(start: int, stop: int) -> str:
    """Return a text of numbered words with one five-word shingle starting at each number in [start, stop)."""
    return " ".join(f"w{i}" for i in range(start, stop + 4))


def compare_texts(
    spark, sketcher: BottomKSketcher, text: str | None, other: str | None
):
    docs = corpus.documents(spark, [(None, text, other)])
    return sketcher.compare(docs, other="lang").first()


@pytest.mark.parametrize(
    ("text", "other", "expected"),
    [
        (run(0, 40), run(10, 100), (40, 0.3, 0.75)),
        ("Two\twords", "two words ", (1, 1, 1)),
        ("a " * 50, "a a a a", (1, 0, 0)),
        (None, " ", (0, 1, 1)),
        ("", "word", (0, 0, 1)),
    ],
    ids=range(5),
)
def test_small_set_metrics_are_exact(spark, text, other, expected):
    row = compare_texts(spark, BottomKSketcher(), text, other)
    assert (row.n_shingles, row.other.resemblance, row.other.containment) == expected


def test_large_set_estimates_are_within_tolerance(spark):
    row = compare_texts(
        spark, BottomKSketcher(k=1024), run(0, 40_000), run(10_000, 100_000)
    )
    assert len(row.sketch) == 1024 and row.n_shingles == approx(40_000, rel=0.1)
    assert (row.other.resemblance, row.other.containment) == approx(
        (0.3, 0.75), abs=0.06
    )


def test_merged_sketches_equal_bottom_k_of_union(spark):
    rows = [
        (1, run(0, 3000)),
        (1, run(3000, 7000)),
        (1, run(3000, 7000)),
        (1, None),
        (None, run(0, 7000)),
        (3, ""),
    ]
    docs = corpus.documents(spark, rows)
    all_hashes = (
        BottomKSketcher(k=10_000)
        .with_fingerprints(docs)
        .filter("doc_id IS NULL")
        .first()
        .sketch
    )
    merged = BottomKSketcher().merge_groups(
        BottomKSketcher().with_fingerprints(docs), ["doc_id"]
    )
    assert len(all_hashes) == 7000
    assert dict(merged.collect()) == {
        1: sorted(all_hashes)[:128],
        None: sorted(all_hashes)[:128],
        3: [],
    }


def test_equal_texts_have_equal_fingerprints(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(corpus.EDGE_CASE_TEXTS * 2)), "sketch"
    )
    sketched = (
        BottomKSketcher()
        .with_fingerprints(docs.repartition(3))
        .withColumn("printed", sketch_to_hex("sketch"))
    )
    corpus.assert_no_python_or_cross_join(sketched)
    rows = sketched.orderBy("doc_id").collect()
    assert [row.printed for row in rows[:8]] == [row.printed for row in rows[8:]]
    assert [len(row.printed) for row in rows[:8]] == [0, 0, 0, 16, 16, 16, 16, 16]
    corpus.assert_conflicting_columns_preserved(rows)
