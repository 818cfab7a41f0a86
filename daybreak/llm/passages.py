"""Remove passages that already appear in an earlier document, using paragraph-level MinHash banding.

A paragraph is a line with at least one word. Paragraphs that collide in a band are verified by the exact Jaccard
similarity of their shingles and clustered into components. The document with the smallest id keeps a component's
paragraphs. In other documents they are removed wherever they form a run of at least `min_words` words, so short,
isolated boilerplate is retained.

A passage that is quoted inside a paragraph, or has different line breaks, matches no paragraph signature. To catch
these, a minhash is also computed for every sliding window of `min_words` words, ignoring line breaks, so any two texts
that share such a passage are guaranteed to collide. Colliding windows are compared by hash, and only the shared words
are removed.
"""

import re
from collections.abc import Callable, Iterable
from itertools import accumulate, groupby
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import bind_once
from daybreak.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    iter_batch_slices,
    hash_words,
)
from daybreak.llm.columns import (
    WORD_PATTERN,
    text_digest,
    has_words,
    row_key,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from daybreak.llm.linking import similarity_classes
from daybreak.llm.minhash import Banding, hash_shingles
from daybreak.operators.partitioning import salted_aggregate_join, with_group_aggregates
from daybreak.sources.storage import TempTableStore, materialize, cleanup_shuffle_files

Span = tuple[int, int]
REMOVAL_RESULT_SCHEMA = "rest string, removed_spans array<struct<start: int, end: int>>, n_removed_words long, n_shared_words long"
WINDOWS_SCHEMA = "array<struct<start: int, high: long, low: long, standing: byte>>"
KEYS_SCHEMA = "array<struct<key: long, standing: byte>>"
# A line's duplicate status (`standing`): it matches no other document, only later documents, or an earlier document.
OWN, SHARED, GOING = range(3)
# Matches a word and its trailing whitespace on the same line.
SPACED_WORD_PATTERN = re.compile(WORD_PATTERN + r"[\x20\x09\x0B-\x0D]*")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove repeated passages from `text`, and add `removed_spans`, `n_removed_words` and `n_shared_words`.

    Spans are zero-based, end-exclusive code point offsets into the original text. Shared words are those in passages
    that appear in any other document, so they are also counted in the document that keeps the passage. A passage that
    is removed as part of a near-duplicate paragraph is retained in the first document that contains it elsewhere, and
    counts as shared there.

    A row is retained even if its text ends up empty, and a null text stays null. Repeats within one `doc_id` are not
    removed, so duplicate rows get the same result. Rows with a null id are ordered last.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(row_key("text").alias("row"), text_or_empty().alias("text"))
    with TempTableStore(spark, "passages") as temp_store:
        similar_lines = temp_store.keep(
            _find_similar_lines(texts, Banding(width, threshold))
        )
        cleanup_shuffle_files(spark)
        repeated = similar_lines.select(
            "row", F.concat("lines", "later_lines").alias("repeated")
        )
        shared_windows = _find_shared_windows(texts, repeated, min_words, temp_store)
        match_struct = F.struct(
            "lines", "later_lines", "windows", "later_windows"
        ).alias("marks")
        matches = materialize(
            similar_lines.join(shared_windows, "row", "full").select(
                "row", match_struct
            ),
            "repeated-passages",
        )
    cleanup_shuffle_files(spark)
    return _remove_marked_passages(docs, matches, min_words)


def _doc_id_nulls_last() -> Column:
    """Return the document id of `row`, with null mapped to the maximum long so that it sorts last."""
    return F.coalesce(F.col("row.id").cast("long"), F.lit(2**63 - 1))


def _collect_positions_by_row(
    matches: DataFrame, position_col: str, name: str
) -> DataFrame:
    """Collect each row's matched positions as `name`, and those with an earlier `first_doc` as `later_<name>`."""
    later_position = F.when(
        _doc_id_nulls_last() > F.col("first_doc"), F.col(position_col)
    )
    return matches.groupBy("row").agg(
        F.collect_set(position_col).alias(name),
        F.collect_set(later_position).alias(f"later_{name}"),
    )


def _find_similar_lines(texts: DataFrame, banding: Banding) -> DataFrame:
    """Return, per `row`, the indices of the `lines` whose component spans multiple documents."""
    lines = texts.select(
        "row",
        _doc_id_nulls_last().alias("doc_id"),
        F.split("text", "\n").alias("lines"),
    )
    paragraphs = lines.select(
        "row", "doc_id", F.posexplode("lines").alias("line", "text")
    ).filter(has_words())
    cross_doc_clusters = (
        similarity_classes(paragraphs, banding)
        .filter("first_doc < last_doc")
        .drop("n_shingles", "last_doc")
    )
    cleanup_shuffle_files(texts.sparkSession)
    line_digests = paragraphs.select(
        "row", "doc_id", "line", text_digest().alias("digest")
    )
    return _collect_positions_by_row(
        salted_aggregate_join(line_digests, cross_doc_clusters, ["digest"], "doc_id"),
        "line",
        "lines",
    )


def _find_shared_windows(
    texts: DataFrame, repeated: DataFrame, min_words: int, temp_store: TempTableStore
) -> DataFrame:
    """Return, per `row`, the starting word offsets of the `windows` that also appear in another document.

    `repeated` lists a row's `SHARED` lines once and its `GOING` lines twice. A window entirely within `GOING` lines
    marks its duplicates as shared but never counts as the first occurrence, so the retained copy of a passage is never
    one that may itself be removed.
    """

    def apply_kernel(
        kernel: Callable[..., pa.Array], result_type: str, *array_cols: str
    ) -> Column:
        def process_batch(*columns: pa.Array) -> pa.Array:
            chunks = (
                [column[batch_slice] for column in columns]
                for batch_slice in iter_batch_slices(columns[0])
            )
            return pa.concat_arrays([kernel(*chunk, min_words) for chunk in chunks])

        return F.arrow_udf(process_batch, result_type)("text", *array_cols)

    minhashes = apply_kernel(_window_minhashes, KEYS_SCHEMA, "repeated")
    signatures = temp_store.keep(
        texts.join(repeated, "row", "left").select("row", minhashes.alias("keys"))
    )
    cleanup_shuffle_files(texts.sparkSession)
    window_keys = signatures.select("row", F.inline("keys"))
    is_retained = F.col("standing") < GOING
    first_doc = F.min(F.when(is_retained, _doc_id_nulls_last()))
    has_multiple_docs = F.min(_doc_id_nulls_last()) < F.max(_doc_id_nulls_last())
    # A collision with a `GOING` window adds no information about a window whose lines are all known to be shared.
    is_informative = (
        (first_doc < F.max(F.when(is_retained, _doc_id_nulls_last())))
        | (has_multiple_docs & (F.min("standing") == OWN))
    ).alias("telling")
    collisions = with_group_aggregates(
        window_keys, ["key"], "row", is_informative, having="telling"
    )
    candidates = (
        collisions.groupBy("row")
        .agg(F.collect_set("key").alias("keys"))
        .join(repeated, "row", "left")
    )

    hashes = apply_kernel(_window_hashes, WINDOWS_SCHEMA, "repeated", "keys")
    candidate_hashes = temp_store.keep(
        texts.join(temp_store.keep(candidates), "row").select(
            "row", hashes.alias("hashes")
        )
    )
    cleanup_shuffle_files(texts.sparkSession)
    windows = candidate_hashes.select("row", F.inline("hashes"))
    shared_windows = with_group_aggregates(
        windows,
        ["high", "low"],
        "row",
        first_doc.alias("first_doc"),
        is_informative,
        having="telling",
    )
    return _collect_positions_by_row(
        shared_windows.filter(is_retained), "start", "windows"
    )


class _WindowBatch:
    """Sliding word windows over a batch of texts.

    `words` holds the word hashes of the whole batch. `starts` and `bounds` are the offsets in `words` at which the
    windows and the texts begin. `standings` holds the minimum duplicate status among each window's lines.
    """

    def __init__(self, texts: pa.Array, repeated: pa.Array, size: int) -> None:
        lines = pc.split_pattern(texts, "\n")
        line_offsets = counts_to_offsets(pc.list_value_length(lines).to_numpy())
        self.words, n_words = hash_words(lines.flatten())
        self.bounds = counts_to_offsets(n_words)[line_offsets]
        self.size = size
        self.starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )
        n_repeated = pc.list_value_length(repeated).fill_null(0).to_numpy()
        repeated_indices = (
            np.repeat(line_offsets[:-1], n_repeated) + repeated.flatten().to_numpy()
        )
        word_statuses = np.repeat(
            np.bincount(repeated_indices, minlength=len(n_words)).astype(np.int8),
            n_words,
        )
        self.standings = _rolling_min(word_statuses, size)[self.starts]

    def minhashes(self) -> np.ndarray:
        """Return the minhash of each window.

        Shingles are a third of the window size, since common phrases would make shorter ones collide by chance.
        """
        width = -(-self.size // 3)
        return _rolling_min(_rolling_hashes(self.words, width), self.size - width + 1)[
            self.starts
        ]

    def by_text(self, values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.Array:
        """Group the values of the windows at `starts` into one list per text."""
        return to_list_array(values, np.diff(np.searchsorted(starts, self.bounds)))


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return hash_shingles(word_hashes, np.array([len(word_hashes)]), width)[0].view(
        np.int64
    )


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_minhashes(texts: pa.Array, repeated: pa.Array, min_words: int) -> pa.Array:
    """Return each window's minhash and duplicate status, collapsing consecutive windows that match on both."""
    windows = _WindowBatch(texts, repeated, min_words)
    minhashes = windows.minhashes()
    is_run_start = np.ones(len(minhashes), bool)
    is_run_start[1:] = (minhashes[1:] != minhashes[:-1]) | np.isin(
        windows.starts[1:], windows.bounds
    )
    is_run_start[1:] |= np.diff(windows.standings) != 0
    keys = pa.StructArray.from_arrays(
        [minhashes[is_run_start], windows.standings[is_run_start]], ["key", "standing"]
    )
    return windows.by_text(keys, windows.starts[is_run_start])


def _window_hashes(
    texts: pa.Array, repeated: pa.Array, keys: pa.Array, min_words: int
) -> pa.Array:
    """Return the starting word offset, 128-bit hash and duplicate status of each window whose minhash is in `keys`."""
    windows = _WindowBatch(texts, repeated, min_words)
    is_candidate = pc.is_in(windows.minhashes(), keys.flatten()).to_numpy(
        zero_copy_only=False
    )
    starts = windows.starts[is_candidate]
    high, low = (
        _rolling_hashes(word_hashes, min_words)[starts]
        for word_hashes in (windows.words, windows.words.byteswap())
    )
    offsets_in_text = (
        starts - windows.bounds[np.searchsorted(windows.bounds, starts, "right") - 1]
    ).astype(np.int32)
    fields = [offsets_in_text, high, low, windows.standings[is_candidate]]
    return windows.by_text(
        pa.StructArray.from_arrays(fields, ["start", "high", "low", "standing"]), starts
    )


def _remove_marked_passages(
    docs: DataFrame, matches: DataFrame, min_words: int
) -> DataFrame:
    """Remove the matched passages from `docs`. Only texts that have matches are serialized to the Python UDF."""
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    count_fields = [("n_removed_words", pa.int64()), ("n_shared_words", pa.int64())]
    result_type = pa.struct(
        [("rest", pa.string()), ("removed_spans", span_type), *count_fields]
    )

    def process_batch(texts: pa.Array, batch_marks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_marks.to_pylist(), strict=True)
        return pa.array(
            [
                (
                    _remove_passages_from_text(text, marks, min_words)
                    if marks
                    else (None, [], 0, 0)
                )
                for text, marks in rows
            ],
            result_type,
        )

    key_col = unused_column_name(docs, "row")
    marks_col = unused_column_name(docs, "marks")
    joined = docs.withColumn(key_col, row_key("text")).join(
        matches.toDF(key_col, marks_col), key_col, "left"
    )
    removal_result = F.arrow_udf(process_batch, REMOVAL_RESULT_SCHEMA)(
        F.when(F.isnotnull(marks_col), F.col("text")), marks_col
    )
    fields = bind_once(
        F.col(marks_col),
        lambda result: result.withField(
            "text", F.coalesce(result["rest"], "text")
        ).dropFields("rest"),
    )
    return with_struct_fields(
        joined.withColumn(marks_col, removal_result), fields
    ).drop(key_col, marks_col)


def _remove_passages_from_text(
    text: str, marks: dict[str, list[int] | None], min_words: int
) -> tuple[str, list[Span], int, int]:
    def find_spans(lines: set[int], windows: set[int]) -> tuple[list[Span], int]:
        spans = _merge_spans(
            [
                *_line_spans(text, lines, min_words),
                *_window_spans(text, windows, min_words),
            ]
        )
        return spans, sum(_count_words(text[start:end]) for start, end in spans)

    shared_positions = [set(marks[name] or ()) for name in ("lines", "windows")]
    later_positions = [
        set(marks[name] or ()) for name in ("later_lines", "later_windows")
    ]
    removed_spans, n_removed = find_spans(*later_positions)
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return (
        remaining_text,
        removed_spans,
        n_removed,
        (
            n_removed
            if later_positions == shared_positions
            else find_spans(*shared_positions)[1]
        ),
    )


def _count_words(text: str) -> int:
    return len(text.encode().split())


def _line_spans(text: str, marked_lines: set[int], min_words: int) -> list[Span]:
    """Return the spans of marked paragraph runs with at least `min_words` words, including the trailing newline."""
    if not marked_lines:
        return []
    lines = text.split("\n")
    starts = [0, *accumulate(len(line) + 1 for line in lines)]
    paragraph_indices = (i for i, line in enumerate(lines) if line.strip(whitespace))
    runs = (
        list(run)
        for is_marked, run in groupby(paragraph_indices, marked_lines.__contains__)
        if is_marked
    )
    spans = ((starts[run[0]], min(starts[run[-1] + 1], len(text))) for run in runs)
    return [
        (start, end)
        for start, end in spans
        if _count_words(text[start:end]) >= min_words
    ]


def _window_spans(text: str, window_starts: set[int], min_words: int) -> list[Span]:
    """Return the spans of marked window runs, excluding any trailing newline so surrounding lines are not joined."""
    if not window_starts:
        return []
    words = list(SPACED_WORD_PATTERN.finditer(text))
    runs = _merge_spans((start, start + min_words) for start in window_starts)
    return [(words[start].start(), words[stop - 1].end()) for start, stop in runs]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
