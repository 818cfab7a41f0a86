"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles, which is a uniform sample of
them. Merging the sketches of a text's chunks gives exactly the sketch of the full text. A sketch with fewer than k
hashes contains the entire set, so its estimates are exact; otherwise the error is about 1 / sqrt(k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import bind_once, make_struct
from daybreak.llm.columns import with_struct_fields, split_words
from daybreak.operators.partitioning import top_n_per_group

MAX_HASH = 2**63 - 1
# Sketch long texts in chunks of this many shingles to avoid holding or sorting all their hashes at once.
SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches of `k` hashes over lowercased shingles of `width` words."""

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError("k must be at least 2 and width at least 1")

    def sketch(self, text: Column | str = "text") -> Column:
        """Compute a text's sketch. Fewer than `width` words form one shingle; null or blank text gives an empty sketch."""

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.width, F.lit(0))

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                shingle_starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + (SHINGLES_PER_CHUNK - 1), last_start),
                )
                hashes = F.transform(
                    shingle_starts,
                    lambda start: F.xxhash64(F.slice(words, start + 1, self.width)),
                )
                return self.merge(acc, self._up_to(hashes, self._reach(acc)))

            empty_sketch = F.array().cast("array<long>")
            chunk_starts = F.sequence(F.lit(0), last_start, F.lit(SHINGLES_PER_CHUNK))
            return F.when(
                F.size(words) > 0, F.aggregate(chunk_starts, empty_sketch, merge_chunk)
            ).otherwise(empty_sketch)

        return bind_once(split_words(F.lower(text)), sketch_words)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union. Chunks of one text must overlap by `width - 1` words to keep every shingle."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches per group, such as a source or a chunked document. Null sketches are treated as empty.

        Each task emits at most k hashes per group, so groups can be arbitrarily large.
        """
        hashes = df.select(
            F.struct(*group_cols).alias("group"),
            F.explode_outer(sketch_col).alias("hash"),
        ).distinct()
        bottom_k = top_n_per_group(
            hashes, ["group"], [F.asc_nulls_last("hash")], self.k
        )
        merged = bottom_k.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("merged")
        )
        return merged.select("group.*", F.col("merged").alias(sketch_col))

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        hash_space_fraction = self._reach(sketch).cast("double") / 2.0**64 + 0.5
        return F.when(F.size(sketch) < self.k, F.size(sketch).cast("double")).otherwise(
            (self.k - 1) / hash_space_fraction
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        return self._shared_share(left, right, F.array_union(left, right), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query`'s shingles that also occur in `reference`.

        Returns 1 if `query` is empty, and null if `reference` is so much larger that no query hash falls within the
        range its sketch covers.
        """
        return self._shared_share(
            query, reference, query, F.when(F.size(query) == 0, 1.0)
        )

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add `sketch` and the estimated `n_shingles`. Both depend only on the text, so identical texts match."""
        fields = bind_once(
            self.sketch(),
            lambda sketch: make_struct(
                sketch=sketch, n_shingles=self.distinct_count(sketch)
            ),
        )
        return with_struct_fields(docs, fields)

    def compare(self, docs: DataFrame, **other_cols: str) -> DataFrame:
        """Add the `with_fingerprints` columns and compare `text` with other text columns in the same row.

        For example, `draft="draft_text"` adds a struct `draft` with that column's `sketch`, its `resemblance` to the
        text, and the text's `containment` in it.
        """

        def build_comparison(other_sketch: Column) -> Column:
            text_sketch = F.col("sketch")
            metrics = {
                "resemblance": self.resemblance(text_sketch, other_sketch),
                "containment": self.containment(text_sketch, other_sketch),
            }
            return make_struct(sketch=other_sketch, **metrics)

        comparisons = {
            name: bind_once(self.sketch(text_col), build_comparison)
            for name, text_col in other_cols.items()
        }
        return with_struct_fields(
            self.with_fingerprints(docs), make_struct(**comparisons)
        )

    def _reach(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash in its set."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(MAX_HASH))

    def _shared_share(
        self, left: Column, right: Column, candidate_hashes: Column, default: Column
    ) -> Column:
        sample = self._up_to(
            candidate_hashes, F.least(self._reach(left), self._reach(right))
        )
        return F.coalesce(
            F.try_divide(F.size(F.array_intersect(left, right)), F.size(sample)),
            default,
        )

    @staticmethod
    def _up_to(hashes: Column, threshold: Column) -> Column:
        return bind_once(
            threshold,
            lambda upper_bound: F.filter(hashes, lambda value: value <= upper_bound),
        )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
