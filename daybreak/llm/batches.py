"""Utilities for running NumPy kernels over Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.llm.columns import text_or_empty

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 1 << 20
# Limit the input per kernel call so that its working arrays roughly fit in the CPU cache.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 2048
# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default 64 MB limit on Arrow batches sent to Python, unless the session already sets one."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def broadcast_rows(rows: DataFrame, arrange: Callable[[pa.Table], object]) -> Broadcast:
    """Collect a DataFrame of bounded size, broadcast the result of `arrange` on it, and release unused Arrow memory."""
    broadcast_var = rows.sparkSession.sparkContext.broadcast(arrange(rows.toArrow()))
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return broadcast_var


def map_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF. It receives non-null texts and must return one value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    limit_arrow_batch_size(spark)
    return F.arrow_udf(apply_kernel, result_type)(text_or_empty(text))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about `SLICE_BYTES` each. A longer text is never split."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)),
            start + SLICE_ROWS,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each text."""
    joined = pc.binary_join(
        to_list_array(texts, np.array([len(texts)])), pa.scalar("", texts.type)
    )[0]
    return (
        np.frombuffer(joined.as_buffer(), np.uint8),
        pc.binary_length(texts).to_numpy(),
    )


def encode_varints(numbers: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Varint-encode non-negative integers into one byte string per segment, with segment lengths given by `counts`.

    Each byte holds seven payload bits; the high bit marks the first byte of a number.
    """
    byte_widths = 1 + sum(numbers >= 1 << bits for bits in (7, 14, 21, 28))
    value_offsets = counts_to_offsets(byte_widths)
    data = (
        np.repeat(numbers, byte_widths) >> 7 * concat_ranges(0, byte_widths) & 0x7F
    ).astype(np.uint8)
    data[value_offsets[:-1]] |= 0x80
    row_offsets = value_offsets[counts_to_offsets(counts)].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(row_offsets), pa.py_buffer(data)]
    )


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into the original numbers and counts."""
    data, lengths = to_utf8_bytes(encoded)
    starts = np.flatnonzero(data >= 0x80)
    shifted_payloads = (data & 0x7F).astype(np.int64) << 7 * concat_ranges(
        0, np.diff(starts, append=len(data))
    )
    return np.add.reduceat(shifted_payloads, starts), np.diff(
        np.searchsorted(starts, counts_to_offsets(lengths))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned `xxhash64` of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(string, HASH_SEED) for string in encoded], np.uint64
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word after ASCII lowercasing, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded_words = words.dictionary_encode()
    hashes = hash_strings(encoded_words.dictionary)[
        encoded_words.indices.to_numpy()[is_word]
    ]
    return hashes, np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[is_word], minlength=len(texts)
    )


def sqrt_term_frequencies(
    terms: np.ndarray, counts: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies: a unit vector, or zeros if it has no terms."""
    flat_indices = np.repeat(np.arange(len(counts)) * n_terms, counts) + terms
    frequencies = (
        np.bincount(flat_indices, minlength=len(counts) * n_terms)
        .reshape(-1, n_terms)
        .astype(np.float32)
    )
    return np.sqrt(frequencies / np.maximum(counts, 1).astype(np.float32)[:, None])
