"""MinHash signatures of word shingles, and locality-sensitive hashing (LSH) buckets for finding similar texts."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.llm.batches import (
    SLICE_ROWS,
    to_list_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    hash_words,
)
from daybreak.llm.columns import with_struct_fields
from daybreak.operators.partitioning import with_group_aggregates


@dataclass(frozen=True)
class Banding:
    """Standard LSH banding: two texts are candidates if all `rows` minhashes match in at least one band.

    Uses the fewest bands for which a pair at the Jaccard `threshold` is missed with probability at most `miss_rate`.
    The false negative rate is much lower for more similar pairs. Shingles are `width` words long.
    """

    width: int = 5
    threshold: float = 0.8
    rows: int = 3
    miss_rate: float = 1e-3

    # Minimum number of matching bands for a candidate pair.
    agreement = 1

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or self.rows < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "width and rows must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies `miss_rate`."""
        return next(
            n
            for n in count(self.agreement)
            if self.miss_probability(self.threshold, n) <= self.miss_rate
        )

    def miss_probability(self, similarity: float, bands: int) -> float:
        """Return the probability that two texts with this similarity match in fewer than `agreement` of the bands."""
        p_match = similarity**self.rows
        return sum(
            math.comb(bands, k) * p_match**k * (1 - p_match) ** (bands - k)
            for k in range(self.agreement)
        )

    def with_signatures(self, texts: DataFrame) -> DataFrame:
        """Add `n_shingles`, the distinct shingle count, and `keys`, one per band (empty for a text without words)."""
        width = self.width
        rows = self.rows
        bands = self.bands
        result_type = "n_shingles long, keys array<long>"
        signature = map_texts(
            texts.sparkSession,
            lambda batch: _compute_signatures(batch, width, rows, bands),
            result_type,
        )
        return with_struct_fields(texts, signature)

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Return a row per `node` and `bucket` shared with another node, with the bucket's minimum node as `leader`."""
        return _filter_shared_buckets(
            signatures.select("node", F.explode("keys").alias("bucket"))
        )


@dataclass(frozen=True)
class TensoredBanding(Banding):
    """LSH banding whose hash table keys are all pairs from a small set of half-keys (Andoni and Indyk, 2006).

    m half-keys of `rows` minhashes give m (m - 1) / 2 tables with keys twice as long, so the number of minhashes grows
    as the square root of the number of tables. At a threshold of 0.85, 80 minhashes yield 190 tables with 8 minhashes
    per key.
    """

    rows: int = 4
    miss_rate: float = 1e-5

    agreement = 2

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Build buckets from shared half-keys only, since a full key can only collide if both its halves do."""
        half_keys = (
            super()
            .buckets(signatures)
            .groupBy("node")
            .agg(F.sort_array(F.collect_list("bucket")).alias("halves"))
        )
        first_halves = half_keys.select(
            "node", "halves", F.posexplode("halves").alias("i", "first")
        )
        pairs = first_halves.withColumn(
            "second", F.explode(F.slice("halves", F.col("i") + 2, F.size("halves")))
        )
        return _filter_shared_buckets(
            pairs.select("node", F.xxhash64("first", "second").alias("bucket"))
        )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    aggregates = F.min("node").alias("leader"), F.count("*").alias("n")
    return with_group_aggregates(
        members, ["bucket"], "node", *aggregates, having="n > 1"
    ).drop("n")


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the shingle count per text, given the output of `hash_words`.

    A text with at least one but fewer than `width` words forms a single shingle.
    """
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    offsets = counts_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for position, multiplier in enumerate(_random_odd_multipliers(width, 1)):
        hashes += padded[position : position + len(hashes)] * multiplier
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    return _mix64(hashes[concat_ranges(offsets[:-1], n_shingles)]), n_shingles


def _compute_signatures(texts: pa.Array, width: int, rows: int, bands: int) -> pa.Array:
    hashes, counts = hash_shingles(*hash_words(texts), width)
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    hashes32 = (hashes >> 32).astype(np.uint32) | 1
    band_keys = np.zeros((bands, len(starts)), np.uint64)
    permutations = _random_odd_multipliers(rows * bands, 2).astype(np.uint32)
    for i, (permutation, multiplier) in enumerate(
        zip(permutations, _random_odd_multipliers(rows * bands, 3), strict=True)
    ):
        band_keys[i // rows] += (
            np.minimum.reduceat(hashes32 * permutation, starts) * multiplier
        )
    keys_per_text = to_list_array(
        band_keys.T.ravel().view(np.int64), np.where(counts > 0, bands, 0)
    )
    return pa.StructArray.from_arrays(
        [_count_distinct(hashes, counts), keys_per_text], ["n_shingles", "keys"]
    )


def _count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count distinct hashes per text in a single sort, by packing the text index into the high bits of each hash."""
    index_bits = (SLICE_ROWS - 1).bit_length()
    packed = np.sort(
        np.repeat(np.arange(len(counts), dtype=np.uint64) << (64 - index_bits), counts)
        | (hashes >> index_bits)
    )
    duplicate_text_indices = packed[1:][packed[1:] == packed[:-1]] >> (64 - index_bits)
    return counts - np.bincount(
        duplicate_text_indices.astype(np.int64), minlength=len(counts)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _random_odd_multipliers(n: int, stream: int) -> np.ndarray:
    """Return `n` deterministic pseudo-random odd numbers. Multiplying by one of them permutes the hash space."""
    return _mix64(np.arange(n, dtype=np.uint64) + np.uint64(stream << 32)) | np.uint64(
        1
    )
