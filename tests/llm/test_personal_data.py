"""Tests for PII detection: base spans against reference regexes, the label model, and classifier-only spans.

All names, numbers, addresses and credentials in this module are synthetic.
"""

import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from daybreak.llm.personal_data import PiiDetector, estimate_labeler_accuracies
from daybreak.llm.span_labelers import KEY_PREFIXES, CandidateSpan, find_candidates
from tests.llm import corpus

PII_REDACTION_CASES = {
    "😀 write to jo.doe@mail.example.com.": "😀 write to <EMAIL>.",
    "from 203.0.113.7 or +1 (202) 555-0143": "from <IP> or <PHONE>",
    "order 4111 1111 1111 1111": "order <CARD>",
    "4111111111111111@example.com": "<EMAIL>",
    "Ask Mary Johnson about it": "Ask <NAME> about it",
    "seen by Dr. Zyx Quorbel today": "seen by Dr. <NAME> today",
    "call 202-555-0143": "call <PHONE>",
    "born on 1980-02-29, SSN 123-45-6789": "born on <BIRTH_DATE>, SSN <NATIONAL_ID>",
    "lives at 12 Quorbel Street": "lives at <ADDRESS>",
    "pay to DE89 3704 0044 0532 0130 00": "pay to <IBAN>",
    "password=0123456789abcdef": "password=<CREDENTIAL>",
    "jo [at] example [dot] org": "<EMAIL>",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0",
    "Over The Hills and Tiki Tiki",
    "commit 0123456789abcdef and 89abcdef01234567",
    "released 2020-02-29, invoice 202-555-0143",
    "not 4111 1111 1111 1112, 256.1.1.1 or +1 23",
]
FRAGMENTS = [*"@._+- (0é", "a@b.c", "1.2", ".255", "0256", "4111", "1111" * 3, "+12025"]


def find_reference_base_spans(text: str) -> set[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        doubled = [
            digit * 2 if i % 2 else digit
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(number - 9 if number > 9 else number for number in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return {
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    }


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
@settings(deadline=None, database=None, derandomize=True, max_examples=2000)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert {
        (span.kind, span.start, span.end) for span in find_candidates(text) if span.base
    } == find_reference_base_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    for fragment in ("a", "1", "1.", "1 ", "a@", "Aa", "+1"):
        assert not any(
            span.kind in ("email", "card")
            for span in find_candidates(f"{fragment * 200_000} [at] @ 1")
        )


def test_labeler_accuracies_are_estimated_without_ground_truth():
    true_accuracies = np.array([0.95, 0.75, 0.6])
    votes = np.array(list(product((-1, 0, 1), repeat=3)))
    vote_probs_by_label = [
        np.where(votes == label, true_accuracies, 1 - true_accuracies)
        for label in (1, -1)
    ]
    likelihoods = [
        np.where(votes == 0, 0.3, 0.7 * vote_probs).prod(axis=1)
        for vote_probs in vote_probs_by_label
    ]
    accuracies, posteriors = estimate_labeler_accuracies(votes, 1e6 * sum(likelihoods))
    assert accuracies == approx(true_accuracies, abs=0.005)
    assert posteriors[votes.any(axis=1)] == approx(
        (likelihoods[0] / sum(likelihoods))[votes.any(axis=1)], abs=0.01
    )


def test_redacts_only_pii(spark):
    texts = [
        *PII_REDACTION_CASES,
        *NON_PII_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(1, 5000),
    ] * 2
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text in texts]), "spans", "profiles"
    )
    detector = PiiDetector.fit(docs)
    redacted = detector.redact(docs).collect()
    detected = detector.with_spans(docs).collect()
    assert [row.text for row in redacted] == [
        PII_REDACTION_CASES.get(text, text) for text in texts
    ]
    assert [bool(row.spans) for row in detected] == [
        text in PII_REDACTION_CASES for text in texts
    ]
    assert detected[0].spans == [("email", 11, 34, True)]
    assert detected[3].spans == [("email", 0, 28, True), ("card", 0, 16, True)]
    corpus.assert_conflicting_columns_preserved([*redacted, *detected])


def test_detects_pii_types_absent_from_training_data():
    detector = PiiDetector.from_counts({})
    assert [
        bool(detector.spans_in(text)) for text in [*PII_REDACTION_CASES, *NON_PII_TEXTS]
    ] == [True] * 12 + [False] * 5


def test_detects_api_keys_in_texts_without_digits():
    # The keys are synthetic test data.
    keys = [f"{prefix}ABCDEFGHIJKLMNOP" for prefix in KEY_PREFIXES]
    detector = PiiDetector.from_counts({})
    detected = [detector.spans_in(f"use {key} to sign in") for key in keys]
    assert detected == [
        [CandidateSpan("credential", 4, 4 + len(key), False)] for key in keys
    ]
