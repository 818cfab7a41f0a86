"""Tests that compare word-by-word tokenization with SentencePiece's encoding of whole texts."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from daybreak.llm import recipe
from daybreak.llm.batches import broadcast_rows, encode_varints, decode_varints
from daybreak.llm.pieces import (
    MAX_COMMON_WORD_LENGTH,
    MAX_POSITIONS_PER_WORD,
    RARE_SLOT,
    MAX_ROWS_PER_ID,
    _lookup_slots,
    pretokenize,
)
from daybreak.sources.storage import materialize
from tests.llm import corpus

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "\n",
    "\t",
    "\r\n",
    "the",
    "Ünï",
    "😀",
    "日本語",
    "<s>",
    "<0x41>",
    "\x00",
    "1",
    ".",
    "ﬁ",
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
    )


def test_pretokenize_attaches_all_leading_space_markers_to_word():
    words, counts = pretokenize(pa.array(["skipped", "a  b\nc ", "", " ▁d"])[1:])
    assert words.to_pylist() == [" a", "  b\nc", " ", "   d"] and counts.tolist() == [
        3,
        0,
        1,
    ]


def test_varints_round_trip_at_every_byte_width():
    numbers = [
        0,
        *(2**bits + offset for bits in (7, 14, 21, 28) for offset in (-1, 0)),
        2**31 - 1,
    ]
    encoded = encode_varints(np.array(numbers, np.int32), np.array([0, 3, 0, 7]))
    assert [len(row) for row in encoded.to_pylist()] == [0, 4, 0, 26]
    assert [part.tolist() for part in decode_varints(encoded)] == [
        numbers,
        [0, 3, 0, 7],
    ]


@pytest.mark.parametrize("common_words", [0, 300, 1_000_000])
def test_encode_and_decode_match_sentencepiece_for_any_broadcast_size(
    spark, library, common_words
):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        " ",
        corpus.generate_text(1, 30_000),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(400)),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, "same id, other text"),
        (None, "no id"),
        (None, "no id"),
    ]
    tokenizer = recipe.load_tokenizer()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows), "ids")
    decoded_rows = tokenizer.decode(tokenizer.encode(docs, common_words)).collect()
    assert sorted((str(row.doc_id), str(row.text)) for row in decoded_rows) == sorted(
        (str(i), str(text)) for i, text in rows
    )
    for row in decoded_rows:
        assert row.ids == library.encode(row.text or "")
        assert (
            row.decoded == library.decode(row.ids) == (row.text or "").replace("▁", " ")
        )
    corpus.assert_conflicting_columns_preserved(decoded_rows)


def test_rare_word_ids_are_smallint_and_join_to_documents_without_extra_shuffle(
    spark, spark_setting, monkeypatch, capsys
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    def with_plan_capture(action):
        return lambda df, argument: plans.append(get_plan(df)) or action(df, argument)

    monkeypatch.setattr(
        "daybreak.llm.pieces.broadcast_rows", with_plan_capture(broadcast_rows)
    )
    monkeypatch.setattr(
        "daybreak.llm.pieces.materialize", with_plan_capture(materialize)
    )
    final_plan = get_plan(
        recipe.load_tokenizer().encode(
            corpus.documents(spark, [(1, "to be or"), (2, "not to be")]), 2
        )
    )
    *broadcast_plans, word_join_plan = plans
    assert len(broadcast_plans) == 2 and not any(
        "Exchange" in plan for plan in broadcast_plans
    )
    assert re.search(r"Filter .*octet_length\(word", word_join_plan)
    assert (
        final_plan.count("Exchange") == 2
        and "collect_set" in final_plan
        and "ids:array<smallint>" in final_plan
    )


@pytest.fixture
def word_join_of(spark, spark_setting, library, monkeypatch, capsys):
    """Return a function that encodes rows, checks the token IDs against SentencePiece, and returns the rare-word join plan."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []

    def capture_plan_and_materialize(df, label):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out.split("== Initial Plan ==")[0])
        return materialize(df, label)

    def encode_and_get_plan(rows, common_words) -> str:
        encoded_rows = (
            recipe.load_tokenizer()
            .encode(corpus.documents(spark, rows), common_words)
            .collect()
        )
        assert sorted(row.ids for row in encoded_rows) == sorted(
            library.encode(text or "") for _, text in rows
        )
        return plans[0]

    monkeypatch.setattr("daybreak.llm.pieces.materialize", capture_plan_and_materialize)
    return encode_and_get_plan


def test_word_table_is_joined_without_shuffle_and_dropped_from_catalog(
    spark, word_join_of
):
    rows = [
        (1, "to be or"),
        (1, "to be or"),
        (1, "not to be"),
        (None, "that is"),
        (2, None),
        (3, ""),
    ]
    tables_before = spark.catalog.listTables()
    plan = word_join_of(rows, common_words=2)
    assert (
        plan.count("Exchange hashpartitioning(word") == 1 and "Bucketed: true" in plan
    )
    assert spark.catalog.listTables() == tables_before


def test_frequent_word_too_long_to_broadcast_uses_skew_join(
    spark_setting, word_join_of
):
    spark_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100")
    spark_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    text = " ".join(["=" * MAX_COMMON_WORD_LENGTH] * MAX_POSITIONS_PER_WORD)
    assert "skew=true" in word_join_of(
        [(doc_id, text) for doc_id in range(8)], common_words=2
    )


def test_heavily_duplicated_row_uses_skew_join(spark, spark_setting, library, capsys):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100")
    spark_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    rows = [
        (1, "one text"),
        (2, None),
        *[(None, "the same again")] * (MAX_ROWS_PER_ID + 1),
    ]
    encoded = recipe.load_tokenizer().encode(
        corpus.documents(spark, rows).repartition(4), common_words=0
    )
    assert sorted(row.ids for row in encoded.collect()) == sorted(
        library.encode(text or "") for _, text in rows
    )
    encoded.explain()
    assert "skew=true" in capsys.readouterr().out


def test_slot_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "daybreak.llm.pieces.hash_strings",
        lambda words: np.full(len(words), 7, np.uint64),
    )
    common_word_table = pa.table(
        {"hash": [7, 7], "word": [" to", " be"], "slot": [2, 1]}
    )
    assert _lookup_slots(
        pa.array([" be", " or", " to", " be"]), common_word_table
    ).tolist() == [1, RARE_SLOT, 2, 1]


def test_each_distinct_word_is_tokenized_once(spark, library):
    word_table = recipe.load_tokenizer().word_table(
        corpus.documents(spark, [(1, "to be or"), (2, "not to be"), (3, None)])
    )
    expected = [
        (f" {word}", n, library.encode(word))
        for word, n in {"be": 2, "not": 1, "or": 1, "to": 2}.items()
    ]
    assert sorted(word_table.collect()) == expected


def test_null_or_empty_ids_decode_to_empty_string(spark):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [
        row.decoded for row in recipe.load_tokenizer().decode(ids_df).collect()
    ] == ["", ""]
