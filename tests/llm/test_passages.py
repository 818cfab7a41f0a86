"""Tests for passage deduplication, with repeated passages inserted at each kind of position in a document."""

import random

import pyarrow as pa
import pytest

from daybreak.llm.passages import _window_minhashes, remove_repeated_passages
from tests.llm import corpus

LONG, QUOTE, SHORT_QUOTE, FOOTER = (
    corpus.generate_text(seed, n) for seed, n in enumerate((150, 50, 49, 12))
)
MULTILINE_PASSAGE = "\n".join(corpus.generate_text(f"verse {i}", 20) for i in range(3))
UNIQUE_PASSAGES = [corpus.generate_text(f"own {i}", 70) for i in range(30)]
# doc_id -> (input text, expected text after deduplication)
CASES = {
    1: (
        f"{LONG}\n{UNIQUE_PASSAGES[0]} {QUOTE} {UNIQUE_PASSAGES[1]} {SHORT_QUOTE}\n{MULTILINE_PASSAGE}\n{UNIQUE_PASSAGES[2]}\n{FOOTER}",
    )
    * 2,
    2: (
        f"{UNIQUE_PASSAGES[3]}\n{LONG}\n{UNIQUE_PASSAGES[4]}",
        f"{UNIQUE_PASSAGES[3]}\n{UNIQUE_PASSAGES[4]}",
    ),
    3: (
        f"😀 {UNIQUE_PASSAGES[5]}\n{corpus.replace_random_words(LONG, 1, 2).upper()}",
        f"😀 {UNIQUE_PASSAGES[5]}\n",
    ),
    4: (
        f"{UNIQUE_PASSAGES[6]} {QUOTE} {UNIQUE_PASSAGES[7]}",
        f"{UNIQUE_PASSAGES[6]} {UNIQUE_PASSAGES[7]}",
    ),
    5: (f"{UNIQUE_PASSAGES[8]} {SHORT_QUOTE} {UNIQUE_PASSAGES[9]}",) * 2,
    6: (
        f"{UNIQUE_PASSAGES[10]}\n{MULTILINE_PASSAGE.replace(chr(10), chr(10) * 2)}\n{UNIQUE_PASSAGES[11]}\n{FOOTER}",
        f"{UNIQUE_PASSAGES[10]}\n{UNIQUE_PASSAGES[11]}\n{FOOTER}",
    ),
    7: (f"{UNIQUE_PASSAGES[12]}\n{UNIQUE_PASSAGES[12]}\n{FOOTER}",) * 2,
    8: (f"{UNIQUE_PASSAGES[12]}\n{UNIQUE_PASSAGES[12]}\n{FOOTER}", ""),
    9: (corpus.replace_random_words(LONG, 2, 20),) * 2,
    10: (
        f"{corpus.generate_text('huge', 40_000)} {QUOTE}",
        f"{corpus.generate_text('huge', 40_000)} ",
    ),
    11: (
        f"{UNIQUE_PASSAGES[14]} {QUOTE.replace(' ', chr(10), 30)} {UNIQUE_PASSAGES[15]}",
        f"{UNIQUE_PASSAGES[14]} {UNIQUE_PASSAGES[15]}",
    ),
    12: (
        f"{UNIQUE_PASSAGES[16]} {SHORT_QUOTE.replace(' ', chr(10), 30)} {UNIQUE_PASSAGES[17]}",
    )
    * 2,
    None: (f"{QUOTE}\n{UNIQUE_PASSAGES[13]}", f"\n{UNIQUE_PASSAGES[13]}"),
    **{20 + i: (text, text) for i, text in enumerate(corpus.EDGE_CASE_TEXTS * 2)},
}


@pytest.fixture(scope="module")
def cleaned(spark) -> list:
    rows = [(doc_id, text) for doc_id, (text, _) in CASES.items()] + [
        (1, CASES[1][0]),
        (2, CASES[2][0]),
    ]
    return remove_repeated_passages(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()


def test_removes_only_later_duplicates_of_long_passages(cleaned):
    assert len(cleaned) == len(CASES) + 2
    assert [row.doc_id for row in cleaned if row.text != CASES[row.doc_id][1]] == []
    corpus.assert_conflicting_columns_preserved(cleaned)


def test_reports_removed_spans_and_word_counts(cleaned):
    rows_by_id = {row.doc_id: row for row in cleaned}
    ((start, end),) = rows_by_id[3].removed_spans
    assert CASES[3][0][start:end] == corpus.replace_random_words(LONG, 1, 2).upper()
    counts = {
        i: (rows_by_id[i].n_removed_words, rows_by_id[i].n_shared_words)
        for i in (1, 4, 5, 6, 20)
    }
    assert counts == {1: (0, 260), 4: (50, 50), 5: (0, 0), 6: (60, 60), 20: (0, 0)}


def test_paragraphs_sharing_a_window_share_a_minhash():
    quotes = [corpus.generate_text(i, 50) for i in range(200)]
    paragraphs = [
        f"{corpus.generate_text(-i, i % 60)} {quote} {corpus.generate_text(i + 0.5, i % 7)}"
        for i, quote in enumerate(quotes)
    ]
    texts = pa.array(quotes + paragraphs + [SHORT_QUOTE])
    keys = _window_minhashes(
        texts, pa.nulls(len(texts), pa.list_(pa.int32())), 50
    ).to_pylist()
    assert all(
        len(quote_keys) == 1 and quote_keys[0] in paragraph_keys
        for quote_keys, paragraph_keys in zip(keys[:200], keys[200:400], strict=True)
    )
    assert keys[-1] == []


def test_quote_removal_matches_brute_force_regardless_of_line_breaks(spark):
    rng = random.Random(7)
    source_words = [f"quoted{i}" for i in range(900)]
    texts = []
    for doc_id in range(60):
        start = rng.randrange(800)
        unique_words = [f"own{doc_id}x{i}" for i in range(80)]
        words = (
            unique_words[:40]
            + source_words[start : start + rng.randrange(40, 120)]
            + unique_words[40:]
        )
        words_per_line = rng.randrange(3, 9)
        separators = [
            rng.choice(["\n", "\r\n", "\n\n"]) if i % words_per_line == 0 else " "
            for i in range(len(words))
        ]
        texts.append(
            "".join(
                word + separator
                for word, separator in zip(words, separators, strict=True)
            )
        )
    expected, seen_windows = {}, set()
    for doc_id, words in enumerate(text.split() for text in texts):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        repeated_words = {
            word for window in seen_windows.intersection(windows) for word in window
        }
        expected[doc_id] = [word for word in words if word not in repeated_words], len(
            repeated_words
        )
        seen_windows.update(windows)
    cleaned = remove_repeated_passages(
        corpus.documents(spark, list(enumerate(texts)))
    ).collect()
    assert {
        row.doc_id: (row.text.split(), row.n_removed_words) for row in cleaned
    } == expected
    assert sum(row.n_removed_words > 0 for row in cleaned) > 15


def test_retained_passage_counts_as_shared_when_its_duplicate_is_in_removed_paragraphs(
    spark,
):
    long_text, other_long_text = (
        corpus.generate_text(f"host {i}", 900) for i in range(2)
    )
    suffix, other_suffix = (corpus.generate_text(f"added {i}", 60) for i in range(2))
    cross_paragraph_passage = " ".join(
        UNIQUE_PASSAGES[4].split()[-30:] + UNIQUE_PASSAGES[5].split()[:30]
    )
    # (input text, expected removed word count, expected shared word count)
    cases = [
        (long_text, 0, 900),
        (f"{long_text} {suffix}", 960, 960),
        (f"{UNIQUE_PASSAGES[0]} {suffix} {UNIQUE_PASSAGES[1]}", 0, 60),
        (f"{UNIQUE_PASSAGES[2]} {other_suffix} {UNIQUE_PASSAGES[3]}", 0, 60),
        (other_long_text, 0, 900),
        (f"{other_long_text} {other_suffix}", 960, 960),
        (UNIQUE_PASSAGES[4], 0, 70),
        (UNIQUE_PASSAGES[5], 0, 70),
        (f"{UNIQUE_PASSAGES[4]}\n{UNIQUE_PASSAGES[5]}", 140, 140),
        (f"{UNIQUE_PASSAGES[6]} {cross_paragraph_passage} {UNIQUE_PASSAGES[7]}", 0, 60),
    ]
    docs = corpus.documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    cleaned = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(row.n_removed_words, row.n_shared_words) for row in cleaned] == [
        case[1:] for case in cases
    ]
    assert [row.text for row in cleaned] == [
        "" if n_removed else text for text, n_removed, _ in cases
    ]
