"""SentencePiece encoding through a lookup table of distinct words, and decoding.

A word here is a run of whitespace markers plus everything up to the next marker. No piece crosses a word boundary, so
a text's token ids are the concatenation of its words' token ids. Each distinct word in the corpus is therefore
tokenized once, and its token ids are joined back to every position where it occurs.

Word frequencies are heavily skewed, so the join is split in two. A bounded number of the most frequent words is
broadcast and looked up map-side. Occurrences of all other words are shuffled to the rest of the table, which keeps the
bucketing from its aggregation. For the final join, each text is shuffled as its word ranks, about two bytes per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daybreak.llm.batches import (
    broadcast_rows,
    to_utf8_bytes,
    hash_strings,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    counts_to_offsets,
    encode_varints,
    iter_batch_slices,
    decode_varints,
)
from daybreak.llm.columns import (
    row_key,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from daybreak.sources.storage import (
    BucketedTempTableStore,
    materialize,
    cleanup_shuffle_files,
    read_unbucketed,
)

SPACE_MARKER = "▁"
# Longer words are never broadcast, which bounds the broadcast's size in bytes as well as its row count.
MAX_COMMON_WORD_LENGTH = 64
# A common word's slot is its 1-based frequency rank. All other words get this sentinel.
RARE_SLOT = 0
SLOT_ORDER = [("n", "descending"), ("word", "ascending")]
# A `doc_id` with more rows than this is treated as a skewed join key.
MAX_ROWS_PER_ID = 1_000
# A word with at most this many occurrences is never treated as skewed, however small the average bucket is.
MAX_POSITIONS_PER_WORD = 1_000


class PieceTokenizer:
    """A tokenizer for SentencePiece models whose only normalisation is marking spaces and the start of the text.

    Other models are rejected because their output cannot be reproduced by encoding word by word.
    """

    def __init__(self, model_path: str) -> None:
        # The processor is pickled together with its model, so executors do not need a copy of the file.
        self._processor = processor = SentencePieceProcessor(model_file=model_path)
        if any(
            SPACE_MARKER in processor.id_to_piece(i).lstrip(SPACE_MARKER)
            for i in range(len(processor))
        ):
            raise ValueError("The model has pieces that span several words")
        probe = "  A\tﬁ\nＡ é  "
        if processor.normalize(probe) != SPACE_MARKER + probe.replace(
            " ", SPACE_MARKER
        ):
            raise ValueError("The model normalises text, or does not mark its start")

    def encode(self, docs: DataFrame, common_words: int = 1_000_000) -> DataFrame:
        """Add `ids`, identical to SentencePiece's encoding of `text` without sampling or BOS/EOS tokens.

        A null or empty text has no tokens. `doc_id` may be null or duplicated. At most `common_words` words are
        broadcast; this limit affects performance but never the result.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        # Rare words' token ids are shuffled twice, so use the narrowest type that fits the vocabulary.
        id_type = "smallint" if len(self._processor) <= 2**15 else "int"
        with BucketedTempTableStore(spark, "pieces", "word") as temp_store:
            words_df = temp_store.keep(
                self.word_table(docs).withColumn(
                    "ids", F.col("ids").cast(f"array<{id_type}>")
                )
            )
            cleanup_shuffle_files(spark)
            is_common = _is_common_word(words_df, common_words)
            words_bc, ids_bc = _broadcast_common_words(words_df.filter(is_common))
            rare_words = map_texts(
                spark,
                lambda texts: _extract_rare_words(texts, words_bc.value),
                "rare array<string>",
            )
            rare_words_df = with_struct_fields(
                docs.select(row_key("text").alias("row"), "text"), rare_words
            )
            occurrences_df = rare_words_df.select(
                "row.*", F.posexplode("rare").alias("place", "word")
            )
            # Spark can only split a skewed key across tasks if both sides of the join are shuffled.
            if _has_skewed_word(words_df.filter(~is_common), temp_store.buckets):
                words_df = read_unbucketed(words_df)
            rare_lookup_df = words_df.filter(~is_common).select("word", "ids")
            rare_tokens_df = materialize(
                occurrences_df.join(rare_lookup_df, "word").drop("word"), "rare-words"
            )
        cleanup_shuffle_files(spark)

        ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))[
            "ids"
        ].alias("rare_ids")
        rare_ids_df = rare_tokens_df.groupBy(
            F.struct("id", "content").alias("row")
        ).agg(ordered_ids)
        # The join below reuses this shuffle, but Spark can only split a skewed key if the join has its own shuffle.
        if _has_skewed_id(docs):
            rare_ids_df = materialize(rare_ids_df, "rare-ids")
            cleanup_shuffle_files(spark)

        key_col, slots_col, rare_ids_col = (
            unused_column_name(docs, name) for name in ("row", "slots", "rare_ids")
        )
        encoded_slots = map_texts(
            spark, lambda texts: _encode_slots(texts, words_bc.value), "binary"
        )
        keyed_df = docs.withColumns(
            {key_col: row_key("text"), slots_col: encoded_slots}
        )
        joined_df = keyed_df.join(
            rare_ids_df.toDF(key_col, rare_ids_col), key_col, "left"
        )
        return joined_df.withColumn(
            "ids", _assemble_token_ids(slots_col, rare_ids_col, ids_bc)
        ).drop(key_col, slots_col, rare_ids_col)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add `decoded`, SentencePiece's decoding of `ids`. A null array decodes to an empty string."""
        processor = self._processor

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            id_arrays = id_lists.to_numpy(zero_copy_only=False)
            return pa.array(
                [
                    "" if ids is None else processor.decode(ids.tolist())
                    for ids in id_arrays
                ],
                pa.string(),
            )

        limit_arrow_batch_size(df.sparkSession)
        return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))

    def word_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct `word` (with markers as spaces), its occurrence count `n` and its token `ids`."""
        processor = self._processor

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    pretokenize(batch["text"])[0].value_counts().flatten(),
                    ["word", "n"],
                )

        def encode_words(words: pa.Array) -> pa.Array:
            # SentencePiece marks the start of a text, so prepend a dummy word and drop its token ids.
            prefix_length = len(processor.encode("a"))
            encoded = processor.encode(
                ["a" + word for word in words.to_pylist()], num_threads=1
            )
            return pa.array(
                [ids[prefix_length:] for ids in encoded], pa.list_(pa.int32())
            )

        partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_words, "word string, n long"
        )
        word_counts_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        return word_counts_df.withColumn(
            "ids", F.arrow_udf(encode_words, "array<int>")("word")
        )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, with markers as spaces. Return the flattened words and the word count per text."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
    )
    data, lengths = to_utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    text_offsets = counts_to_offsets(lengths)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= data[:-1] != ord(" ")
    is_word_start[text_offsets[:-1][lengths > 0]] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _has_skewed_id(docs: DataFrame) -> bool:
    return (
        not docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_ID)
        .isEmpty()
    )


def _has_skewed_word(words_df: DataFrame, num_buckets: int) -> bool:
    """Check whether a word has more occurrences than an average bucket, e.g. a frequent word too long to broadcast."""
    max_count, total_count = words_df.agg(F.max("n"), F.sum("n")).first()
    return max_count is not None and max_count > max(
        MAX_POSITIONS_PER_WORD, total_count / num_buckets
    )


def _is_common_word(words_df: DataFrame, limit: int) -> Column:
    """Return a non-null predicate that matches at most `limit` of the most frequent words."""
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_LENGTH
    # Bin frequencies on a log scale, 16 bins per power of two, so the histogram has at most about a thousand rows.
    frequency_bin = F.floor(16 * F.log2("n"))
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("level")))
    histogram_df = (
        words_df.filter(is_short)
        .groupBy(frequency_bin.alias("level"))
        .count()
        .withColumn("words", cumulative_count)
    )
    min_bin = (
        histogram_df.filter(F.col("words") <= limit).agg(F.min("level")).first()[0]
    )
    return F.lit(False) if min_bin is None else is_short & (frequency_bin >= min_bin)


def _broadcast_common_words(common_df: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Broadcast the common words with their slots, sorted by hash, and their token ids, sorted by slot.

    The row count is bounded, so they are sorted after collection to avoid a shuffle.
    """

    def assign_slots(words: pa.Table) -> pa.Table:
        slots = np.empty(len(words), np.int32)
        slots[pc.sort_indices(words, SLOT_ORDER).to_numpy()] = np.arange(
            1, len(words) + 1, dtype=np.int32
        )
        return (
            words.drop_columns("n")
            .append_column("slot", [slots])
            .sort_by("hash")
            .combine_chunks()
        )

    def sort_ids_by_slot(words: pa.Table) -> pa.Array:
        return words["ids"].take(pc.sort_indices(words, SLOT_ORDER)).combine_chunks()

    words_bc = broadcast_rows(
        common_df.select(F.xxhash64("word").alias("hash"), "word", "n"), assign_slots
    )
    return words_bc, broadcast_rows(
        common_df.select("word", "n", "ids"), sort_ids_by_slot
    )


def _lookup_slots(words: pa.Array, common_table: pa.Table) -> np.ndarray:
    """Look up each word's slot. A common word must never get `RARE_SLOT`, because the rare-word join excludes it."""
    if not len(common_table):
        return np.full(len(words), RARE_SLOT)
    dict_encoded = words.dictionary_encode()
    hashes = hash_strings(dict_encoded.dictionary).view(np.int64)
    common_hashes = common_table["hash"].to_numpy()
    candidates = common_table.take(
        np.minimum(np.searchsorted(common_hashes, hashes), len(common_table) - 1)
    )
    slots = np.where(
        pc.equal(candidates["word"], dict_encoded.dictionary).to_numpy(),
        candidates["slot"].to_numpy(),
        RARE_SLOT,
    )
    # Binary search only finds the first word with a given hash, so resolve hash collisions with a linear scan.
    for collision_index in np.flatnonzero(
        (slots == RARE_SLOT) & (candidates["hash"].to_numpy() == hashes)
    ):
        match_index = pc.index(
            common_table["word"], dict_encoded.dictionary[collision_index]
        ).as_py()
        slots[collision_index] = (
            RARE_SLOT if match_index < 0 else common_table["slot"][match_index].as_py()
        )
    return slots[dict_encoded.indices.to_numpy()]


def _encode_slots(texts: pa.Array, common_table: pa.Table) -> pa.Array:
    words, counts = pretokenize(texts)
    return encode_varints(_lookup_slots(words, common_table), counts)


def _extract_rare_words(texts: pa.Array, common_table: pa.Table) -> pa.Array:
    words, counts = pretokenize(texts)
    rare_indices = np.flatnonzero(_lookup_slots(words, common_table) == RARE_SLOT)
    rare_words = to_list_array(
        words.take(rare_indices),
        np.diff(np.searchsorted(rare_indices, counts_to_offsets(counts))),
    )
    return pa.StructArray.from_arrays([rare_words], ["rare"])


def _assemble_token_ids(
    slots_col: str, rare_ids_col: str, common_ids_bc: Broadcast
) -> Column:
    """Build each text's token ids by merging broadcast common-word ids with its rare-word ids, in word order."""

    def assemble_slice(slots: pa.Array, rare_ids: pa.Array) -> pa.Array:
        slot_values, counts = decode_varints(slots)
        is_rare = slot_values == RARE_SLOT
        common_ids = common_ids_bc.value.take(slot_values[~is_rare] - 1)
        order = (
            np.where(is_rare, len(common_ids) + np.cumsum(is_rare), np.cumsum(~is_rare))
            - 1
        )
        ids_by_word = pa.concat_arrays(
            [common_ids, rare_ids.flatten().cast(common_ids.type)]
        ).take(order)
        return to_list_array(
            ids_by_word.flatten().cast(pa.int32()),
            np.diff(ids_by_word.offsets.to_numpy()[counts_to_offsets(counts)]),
        )

    def assemble_batch(slots: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                assemble_slice(slots[chunk], rare_ids[chunk])
                for chunk in iter_batch_slices(slots)
            ]
        )

    return F.arrow_udf(assemble_batch, "array<int>")(slots_col, rare_ids_col)
