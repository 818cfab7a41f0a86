"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import getmembers, isfunction

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from daybreak.llm import queries, queries_sql, recipe
from daybreak.llm.tables import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from daybreak.sources.storage import materialize
from tests.comparison import assert_same_rows
from tests.llm import corpus

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
}
QUERIES["pipeline"] = corpus_pipeline.run


@pytest.fixture(scope="module")
def results(
    spark, sample_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, bool], Future]]:
    """Run the queries concurrently and yield their futures, keyed by (query name, whether the input has rows)."""
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            empty_dir / f"{name}.parquet",
        )

    def run_query(name: str, has_rows: bool) -> pa.Table:
        return QUERIES[name](
            spark, sample_dir if has_rows else str(empty_dir)
        ).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, has_rows): pool.submit(run_query, name, has_rows)
        for has_rows in (True, False)
        for name in QUERIES
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def labelled(results, sample_dir):
    """Return a function that joins a query's result with the documents and labels on doc_id."""
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")
    docs = docs.join(
        pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    )

    def get_labeled_result(name: str) -> pd.DataFrame:
        result_df = results[name, True].result().to_pandas().set_index("doc_id")
        assert name == "pipeline" or sorted(result_df.index) == sorted(docs.index)
        return result_df.join(docs, rsuffix="_given")

    return get_labeled_result


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return pa.table(connection.sql(sql))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(results, name):
    empty_result, sample_result = (
        results[name, has_rows].result() for has_rows in (False, True)
    )
    assert (
        empty_result.num_rows == 0 < sample_result.num_rows
        and empty_result.column_names == sample_result.column_names
    )


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("near_duplicate_groups", queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
        ("quality_verdicts", queries_sql.TEXT_STATISTICS_SQL),
    ],
    ids=["near_duplicates", "statistics"],
)
def test_query_matches_reference_sql(results, sample_dir, name, sql):
    expected = run_sql(sql, sample_dir)
    assert_same_rows(
        results[name, True].result().select(expected.column_names), expected
    )


def test_source_mix_meets_targets(labelled):
    mix_df = labelled("source_mix")
    source_stats = mix_df.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix_df["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all() and (mix_df.taken <= 3 * mix_df["size"]).all()


def test_filter_predictions_match_labels(labelled):
    verdicts = (
        labelled("quality_verdicts").query("not base_failed").dropna(subset="quality")
    )
    scores = labelled("quality_scores").query("held_out").dropna(subset="quality")
    languages = labelled("language_predictions").query("held_out")
    assert (verdicts.kept == verdicts.quality).mean() > 0.98
    assert (scores.predicted == scores.quality).mean() > 0.97
    assert (languages.lang_pred == languages.lang).mean() > 0.98


def test_digests_match_spans_and_token_ids(labelled):
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
    )
    for row in labelled("piece_round_trip").itertuples():
        token_ids = reference_tokenizer.encode(row.text)
        assert row[1:4] == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(reference_tokenizer.decode(token_ids)),
        )
    spans_df = labelled("personal_data_spans")
    assert (spans_df.n_email == spans_df.text.str.count("@")).all()
    email_only_df = spans_df[spans_df.spans.str.fullmatch(r"(email:\d+:\d+,?)*")]
    assert (
        email_only_df.n_email.any()
        and (email_only_df.base_sha256 == email_only_df.spans.map(sha256)).all()
    )


def test_pipeline_removes_duplicates_and_low_quality_documents(labelled):
    result_df = labelled("pipeline")
    assert result_df.index.value_counts().max() <= 3
    assert (
        result_df.text.nunique() == result_df.index.nunique()
        and (result_df.quality == 0).mean() < 0.01
    )


def test_each_stage_handles_edge_case_rows(spark, labelled, sample_dir):
    scored = labelled("quality_scores").query("n_chars > 2000").drop_duplicates("text")
    (good_text, other_good_text), (low_quality_text,) = (
        scored.query("score == 1").text[:2],
        scored.query("score == 0").text[:1],
    )
    # The email address is synthetic test data.
    rows = [
        (1, good_text),
        (1, good_text),
        (2, corpus.replace_random_words(good_text, 1, 1)),
        (3, low_quality_text),
    ]
    rows.append((None, f"{other_good_text} jo@example.com", None, None))
    input_df = corpus.documents(spark, [*rows, *enumerate(corpus.EDGE_CASE_TEXTS, 10)])
    docs = corpus.with_conflicting_columns(input_df, "score", "copies", "ids")
    *stage_outputs, encoded = (
        materialize(stage(spark, docs, sample_dir), "test")
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        result.dtypes == input_df.select(*DOCUMENT_COLUMNS).dtypes
        for result in stage_outputs
    )

    filtered, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in result.collect()) for result in stage_outputs
    )
    assert [filtered[i] for i in (1, 2, 3, None, 10, 11)] == [2, 1, 0, 1, 0, 0]
    assert [deduplicated[i] for i in (1, 2, 3, None, 10, 11)] == [1, 0, 1, 1, 1, 1]
    assert redacted.total() == encoded.count() == input_df.count() and mixed.total() > 0
    null_id_row = stage_outputs[2].where("doc_id IS NULL").first()
    assert null_id_row.text.endswith(" <EMAIL>") and null_id_row.n_chars == len(
        null_id_row.text
    )
