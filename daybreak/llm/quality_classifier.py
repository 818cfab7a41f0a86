"""A k-nearest-neighbour quality classifier in a latent semantic space.

Each text has three groups of term features: hashed words, character-class trigrams (shapes), and gaps between repeated
words. A truncated singular value decomposition of the labelled examples' weighted terms gives the latent space. The
examples' vectors are broadcast, every document is compared with all of them in blocks, and its nearest neighbours vote
with their cosine similarities as weights.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import make_struct
from daybreak.llm.batches import (
    to_utf8_bytes,
    map_texts,
    list_array_to_matrix,
    counts_to_offsets,
    concat_ranges,
    sqrt_term_frequencies,
    matrix_to_list_array,
    hash_words,
)
from daybreak.llm.columns import has_words, unused_column_name, with_struct_fields
from daybreak.llm.sampling import sample_examples

# Byte classes for the shape trigrams. All other bytes, such as lower-case letters and non-ASCII, form a default class.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b".,:;'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
WORD_TERMS = 256
SHAPE_TERMS = (len(BYTE_CLASSES) + 1) ** 3
GAP_TERMS = 5
# Unit vectors are quantized to integer multiples of 1 / QUANTIZATION_SCALE. Their dot products are then exact in
# float32, so a score does not depend on the block in which it was computed.
QUANTIZATION_SCALE = 2048
BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted k-NN model: the `projection` into the latent space, and the training `vectors` and binary `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8000,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> Self:
        """Train on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

        Other labels and texts without words are ignored. Small training sets use a k below `neighbours`, so that a
        rare kind of text is not outvoted by distant neighbours.
        """
        examples_df = sample_examples(
            docs, labels.filter(F.col("label").isin(0, 1)), max_examples
        ).filter(has_words())
        term_features = map_texts(
            docs.sparkSession,
            lambda texts: matrix_to_list_array(_extract_term_features(texts)),
            "array<float>",
        )
        table = examples_df.select(
            "doc_id", "label", term_features.alias("terms")
        ).toArrow()
        # Fill the matrix batch by batch, directly in `doc_id` order, to avoid two extra copies of the sample.
        order = np.argsort(table["doc_id"].to_numpy())
        terms = np.empty((len(table), WORD_TERMS + SHAPE_TERMS + GAP_TERMS), np.float32)
        row_indices = np.argsort(order)
        for batch in table["terms"].chunks:
            terms[row_indices[: len(batch)]], row_indices = (
                list_array_to_matrix(batch, terms.shape[1]),
                row_indices[len(batch) :],
            )
        # Take the square root of the IDF so that a few rare terms, such as a phone number's digits, do not dominate a text.
        idf_weights = np.sqrt(
            1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        )
        _, eigenvectors = np.linalg.eigh(
            (terms.T @ terms) * np.outer(idf_weights, idf_weights)
        )
        projection = (
            idf_weights[:, None]
            * eigenvectors[:, -max(1, min(dimensions, len(terms))) :]
        )
        k = min(neighbours, max(1, round(len(terms) ** 0.5 / 4)))
        return cls(
            projection,
            _embed(terms, projection),
            table["label"].to_numpy()[order].astype(np.float64),
            k,
        )

    def with_scores(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score: the similarity-weighted fraction of neighbours with label 1. It depends only on the text.

        A null text or one without words scores 0. If the training set was empty, all other texts score 1. Ties
        between neighbours are broken deterministically, so identical texts get identical scores.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(vars(self))
        score = map_texts(
            docs.sparkSession,
            lambda texts: QualityClassifier(**model_bc.value).score(texts),
            "double",
        )
        return with_struct_fields(docs, make_struct(**{output_col: score}))

    def keep(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to the rows that score at least `threshold`, leaving their columns unchanged."""
        score_col = unused_column_name(docs, "score")
        return (
            self.with_scores(docs, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed a batch of texts as latent vectors with norm `QUANTIZATION_SCALE`, or 0 for a text without words."""
        return _embed(_extract_term_features(texts), self.projection)

    def score(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts."""
        if not len(self.labels):
            return pa.array((hash_words(texts)[1] > 0).astype(np.float64))
        vectors, scores = self.embed(texts), []
        for start in range(0, len(vectors), BLOCK_ROWS):
            similarities = vectors[start : start + BLOCK_ROWS] @ self.vectors.T
            nearest = np.argpartition(similarities, -self.neighbours, axis=1)[
                :, -self.neighbours :
            ]
            weights = np.maximum(
                np.take_along_axis(similarities, nearest, axis=1), 0
            ).astype(np.float64)
            scores.append(
                (weights * self.labels[nearest]).sum(axis=1)
                / np.maximum(weights.sum(axis=1), 1)
            )
        return pa.array(np.concatenate(scores))


def _embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    blocks = np.array_split(terms, len(terms) // BLOCK_ROWS + 1)
    latent = np.concatenate([block @ projection for block in blocks])
    norms = np.linalg.norm(latent, axis=1, keepdims=True)
    return np.rint(latent * QUANTIZATION_SCALE / np.maximum(norms, 1e-12)).astype(
        np.float32
    )


def _extract_term_features(texts: pa.Array) -> np.ndarray:
    word_hashes, n_words = hash_words(texts)
    # A word's gap is the distance to its previous occurrence in the text, or 0 if none is within GAP_TERMS - 1 words.
    positions = concat_ranges(0, n_words)
    gaps = np.zeros(len(word_hashes), np.int64)
    for gap in range(GAP_TERMS - 1, 0, -1):
        gaps[gap:][
            (word_hashes[gap:] == word_hashes[:-gap]) & (positions[gap:] >= gap)
        ] = gap

    byte_to_class = np.zeros(256, np.uint16)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    data, lengths = to_utf8_bytes(texts)
    classes = byte_to_class[data]
    base = len(BYTE_CLASSES) + 1
    n_shapes = np.maximum(lengths - 2, 0)
    shapes = ((classes[:-2] * base + classes[1:-1]) * base + classes[2:])[
        concat_ranges(counts_to_offsets(lengths)[:-1], n_shapes)
    ]

    feature_groups = [
        sqrt_term_frequencies(
            (word_hashes % np.uint64(WORD_TERMS)).astype(np.int64), n_words, WORD_TERMS
        ),
        sqrt_term_frequencies(shapes, n_shapes, SHAPE_TERMS),
        sqrt_term_frequencies(gaps, n_words, GAP_TERMS),
    ]
    return np.hstack(feature_groups) * (n_words > 0)[:, None]
