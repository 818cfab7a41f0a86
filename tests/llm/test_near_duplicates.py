"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from daybreak.llm import linking
from daybreak.llm.columns import text_digest
from daybreak.llm.minhash import Banding, TensoredBanding
from daybreak.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.llm import corpus


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_components(texts: list, width: int, threshold: str) -> list[int]:
    shingle_sets, components = [get_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(threshold) * len(left | right):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return components


def make_edge_case_texts() -> list:
    """Build variants above and below the similarity threshold, a transitive chain with disjoint ends, and boundary pairs."""
    base_text = corpus.generate_text("base", 200)
    chain_words = corpus.words("chain", 400)
    variants = [corpus.replace_random_words(base_text, i, i % 9) for i in range(120)]
    second_order_variants = [
        corpus.replace_random_words(variants[i], -i, 3) for i in range(60)
    ]
    chain = [
        " ".join(chain_words[start : start + 100])
        for start in sorted(range(0, 300, 6), key=lambda start: start % 42)
    ]
    boundary_texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("a", 22), ("a", 19), ("b", 22), ("b", 18))
    ]
    return [
        *variants,
        *second_order_variants,
        *chain,
        *boundary_texts,
        *corpus.EDGE_CASE_TEXTS,
        "",
        "TWO\nwords",
        "É b c",
        "é b c",
        base_text.upper(),
    ]


def test_groups_match_brute_force_connected_components(spark):
    texts = make_edge_case_texts()
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, enumerate(texts)), "component_id"
    )
    components = brute_force_components(texts, 3, "0.85")
    expected = [
        (i, len(get_shingles(text, 3)), components[i], components[i] == i)
        for i, text in enumerate(texts)
    ]
    assert sorted(find_duplicate_groups(docs, 3, 0.85).collect()) == expected


def test_small_blocks_do_not_lose_cross_block_matches(spark, monkeypatch):
    monkeypatch.setattr(linking, "GUESTS", 1)
    texts = [text for text in make_edge_case_texts() if get_shingles(text, 3)]
    docs = corpus.documents(spark, enumerate(texts))
    clusters = linking.similarity_classes(
        docs, TensoredBanding(3, 0.85), block_bytes=6000
    )
    result_df = (
        docs.withColumn("digest", text_digest())
        .join(clusters, "digest")
        .orderBy("doc_id")
    )
    assert [row.first_doc for row in result_df.collect()] == brute_force_components(
        texts, 3, "0.85"
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = corpus.generate_text(1, 60_000)
    short_text = corpus.generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, corpus.replace_random_words(long_text, 1, 100)),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (None, "alone"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, (8, None), (9, None), (10, "")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        10,
        3,
        7,
        8,
        9,
        None,
    ]


def test_tensored_banding_needs_fewer_minhashes_than_classic_banding():
    tensored = TensoredBanding(3, 0.85)
    classic = Banding(3, 0.85, rows=8, miss_rate=1e-5)
    assert (tensored.bands * tensored.rows, classic.bands * classic.rows) == (80, 296)


@pytest.mark.parametrize("rows", [1, 4])
def test_band_key_collision_rate_matches_theory(spark, rows):
    texts = [
        " ".join(f"w{pair}x{i}" for i in range(n))
        for pair in range(1500)
        for n in (40, 32)
    ]
    banding = Banding(width=1, rows=rows)
    signatures_df = banding.with_signatures(
        corpus.documents(spark, enumerate(texts))
    ).orderBy("doc_id")
    keys = np.array([row["keys"] for row in signatures_df.collect()])
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**rows
    assert collision_counts.mean() == approx(banding.bands * collision_prob, rel=0.03)
    assert collision_counts.var() == approx(
        banding.bands * collision_prob * (1 - collision_prob), rel=0.12
    )
