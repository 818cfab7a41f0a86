"""Detect and redact personally identifiable information (PII) using weak supervision.

Labelers vote on candidate spans. There are no ground-truth labels, so expectation-maximisation estimates each
labeler's accuracy from their agreement (Dawid and Skene, 1979). The resulting probabilities are the soft training
labels of a logistic span classifier, which also uses each span's shape and surrounding characters as features.

Votes and features have low cardinality, so the candidates of a corpus of any size aggregate to a bounded table of
counts per profile. Both models are fitted to that table, which is equivalent to fitting them to every candidate.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.llm.batches import map_texts
from daybreak.llm.columns import with_struct_fields
from daybreak.llm.span_labelers import (
    KINDS,
    LABELERS,
    CandidateSpan,
    find_candidates,
    apply_labelers,
)

# Prior on labeler accuracy, as pseudo-counts: 8 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 8.0, 10.0
# The training label of a candidate on which every labeler abstains.
UNSUPPORTED_PRIOR = 0.05
RIDGE_PENALTY = 0.01
TOLERANCE = 1e-6


@dataclass(frozen=True, order=True)
class SpanProfile:
    """The categorical model inputs for a candidate span. There are 10 x 27 x 4 x 4 x 3 x 3 possible profiles."""

    kind: int
    regex: int
    gazetteer: int
    context: int
    length: int
    alphabet: int
    before: int
    after: int


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII detector: labeler accuracies (`reliabilities`) by kind, and classifier `weights` by feature."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[tuple, float]

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Fit the detector to all candidate spans in `text`. Rows are not deduplicated."""
        profiles_type = pa.list_(pa.list_(pa.int32()))

        def extract_profiles(text: str) -> list[list[int]]:
            return [
                list(vars(build_span_profile(text, span)).values())
                for span in find_candidates(text)
            ]

        def profile_batch(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [pa.array(map(extract_profiles, texts.to_pylist()), profiles_type)],
                ["profiles"],
            )

        profiles_df = with_struct_fields(
            docs,
            map_texts(docs.sparkSession, profile_batch, "profiles array<array<int>>"),
        )
        profile_counts = (
            profiles_df.select(F.explode("profiles").alias("profile"))
            .groupBy("profile")
            .count()
            .collect()
        )
        return cls.from_counts(
            {SpanProfile(*profile): count for profile, count in profile_counts}
        )

    @classmethod
    def from_counts(cls, profile_counts: dict[SpanProfile, int]) -> Self:
        """Fit the label model and the span classifier from candidate counts per profile."""
        profiles = sorted(profile_counts)
        kinds = np.array([profile.kind for profile in profiles])
        votes = np.array(
            [
                [getattr(profile, labeler) for profile in profiles]
                for labeler in LABELERS
            ]
        ).T
        counts = np.array([profile_counts[profile] for profile in profiles], np.float64)
        labels = np.zeros(len(profiles))
        reliabilities = {}
        for kind_index, kind in enumerate(KINDS):
            kind_mask = kinds == kind_index
            accuracies, labels[kind_mask] = estimate_labeler_accuracies(
                votes[kind_mask], counts[kind_mask]
            )
            reliabilities[kind] = dict(zip(LABELERS, accuracies.tolist(), strict=True))
        return cls(reliabilities, _fit_classifier(profiles, labels, counts))

    def spans_in(self, text: str) -> list[CandidateSpan]:
        """Return all base spans, plus classifier-accepted spans that overlap no base or higher-scoring selected span."""
        logits = {
            span: (
                np.inf if span.base else self._log_odds(build_span_profile(text, span))
            )
            for span in find_candidates(text)
        }
        spans, covered_positions = [], set()
        for span in sorted(logits, key=logits.get, reverse=True):
            if span.base or (
                logits[span] > 0
                and covered_positions.isdisjoint(range(span.start, span.end))
            ):
                spans.append(span)
                covered_positions.update(range(span.start, span.end))
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add `spans`: the kind, start, end and base flag of each PII span in `text`, sorted by start, then `KINDS` order.

        Offsets are zero-based code points with an exclusive end. Base spans are well-formed emails, IPv4 addresses,
        card numbers and international phone numbers; they are always included, and those of different kinds may overlap.
        A null or empty text has no spans. The result depends only on the text, so duplicate rows get the same spans.
        """
        fields = [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("base", pa.bool_()),
        ]

        def detect_spans(texts: pa.Array) -> pa.Array:
            spans = [
                [vars(span) for span in self.spans_in(text)]
                for text in texts.to_pylist()
            ]
            return pa.StructArray.from_arrays(
                [pa.array(spans, pa.list_(pa.struct(fields)))], ["spans"]
            )

        result_type = (
            "spans array<struct<kind: string, start: int, end: int, base: boolean>>"
        )
        return with_struct_fields(
            docs, map_texts(docs.sparkSession, detect_spans, result_type)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in `text` with a placeholder such as `<EMAIL>`. Overlaps are merged; nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _redact_spans(text, self.spans_in(text))
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )

        return docs.withColumn(
            "text",
            F.when(
                F.isnotnull("text"),
                map_texts(docs.sparkSession, redact_batch, "string"),
            ),
        )

    def _log_odds(self, profile: SpanProfile) -> float:
        return sum(
            self.weights.get(feature, _prior_weight(feature))
            for feature in _extract_features(profile)
        )


def build_span_profile(text: str, span: CandidateSpan) -> SpanProfile:
    """Build a candidate's profile from its votes, length bucket, alphabet and the classes of its adjacent characters."""

    def classify_char(character: str) -> int:
        return (
            1 if character.isalnum() else 2 if character and character in "\"'=:" else 0
        )

    value = text[span.start : span.end]
    alphabet = bool(re.search("[0-9]", value)) + 2 * (value != value.upper())
    adjacent_classes = classify_char(
        text[max(span.start - 1, 0) : span.start]
    ), classify_char(text[span.end : span.end + 1])
    return SpanProfile(
        KINDS.index(span.kind),
        *apply_labelers(text, span),
        min(len(value) // 12, 3),
        alphabet,
        *adjacent_classes,
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy on the votes it casts, and each vote pattern's probability of being PII.

    `votes` has a row per pattern and a column per labeler. Labelers are assumed to make independent errors and to be no
    worse than random.
    """
    accuracies = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    max_delta = np.inf
    while max_delta > TOLERANCE:
        pii_probs = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        updated = np.clip(
            (expected_correct + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
            0.999,
        )
        accuracies, max_delta = updated, np.abs(updated - accuracies).max()
    return accuracies, np.where(votes.any(axis=1), pii_probs, UNSUPPORTED_PRIOR)


def _extract_features(profile: SpanProfile) -> list[tuple]:
    """Return a feature for each labeler's vote, plus each profile field crossed with the span kind."""
    votes = [(None, labeler, getattr(profile, labeler)) for labeler in LABELERS]
    return [*votes, *((profile.kind, *item) for item in vars(profile).items())]


def _prior_weight(feature: tuple) -> float:
    """Return a feature's prior weight, also used for unseen features. Under the prior, a span needs a positive vote."""
    kind, field_name, value = feature
    return 2.0 * value if kind is None else -1.0 if field_name == "kind" else 0.0


def _fit_classifier(
    profiles: Sequence[SpanProfile], labels: np.ndarray, counts: np.ndarray
) -> dict[tuple, float]:
    """Fit ridge logistic regression to soft labels using Newton's method with backtracking line search."""
    features = list(
        dict.fromkeys(
            feature for profile in profiles for feature in _extract_features(profile)
        )
    )
    feature_index = {feature: i for i, feature in enumerate(features)}
    design = np.zeros((len(profiles), len(features)))
    for row, profile in zip(design, profiles, strict=True):
        row[[feature_index[feature] for feature in _extract_features(profile)]] = 1
    prior_weights = np.array([_prior_weight(feature) for feature in features])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return counts @ (
            np.logaddexp(0, logits) - labels * logits
        ) + RIDGE_PENALTY / 2 * np.sum((weights - prior_weights) ** 2)

    weights, step = prior_weights, np.ones(len(features))
    while np.any(np.abs(step) > TOLERANCE):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - labels)) + RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = (
            design.T * (counts * probs * (1 - probs))
        ) @ design + RIDGE_PENALTY * np.eye(len(features))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights) and np.any(
            np.abs(step) > TOLERANCE
        ):
            step /= 2
        weights = weights - step
    return dict(zip(features, weights.tolist(), strict=True))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(logits / 2) / 2


def _redact_spans(text: str, spans: Sequence[CandidateSpan]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
