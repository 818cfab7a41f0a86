"""Predefined queries over a directory of corpus tables. Each takes `(spark, data_dir)` and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.llm import recipe
from daybreak.llm.dialogues import render_perspectives
from daybreak.llm.languages import LanguageIdentifier
from daybreak.llm.mixing import with_copy_counts
from daybreak.llm.near_duplicates import find_duplicate_groups
from daybreak.llm.passages import remove_repeated_passages
from daybreak.llm.personal_data import PiiDetector
from daybreak.llm.quality_rules import evaluate_document_quality
from daybreak.llm.span_labelers import BASE_KINDS
from daybreak.llm.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document when the corpus size is allocated across sources by weight."""
    docs = read_table(spark, data_dir, "documents")
    mixed_df = with_copy_counts(docs, recipe.assign_source_weights(docs)).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results on the threshold and per-(language, source) outlier checks."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_document_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    spans_df = PiiDetector.fit(docs).with_spans(docs)
    base_spans = F.filter("spans", lambda span: span["base"])
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return recipe.tokenize_round_trip(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with passages duplicated from earlier documents removed, plus removal counts."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.col("n_shared_words") > 0).alias("has_repeats"),
        "n_shared_words",
        "n_removed_words",
        F.size("removed_spans").cast("long").alias("n_removed_passages"),
        "text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example from each participant's perspective, with its loss spans."""
    perspectives_df = render_perspectives(read_table(spark, data_dir, "conversations"))
    n_trained_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    size_cols = {
        "n_messages": F.size("messages").cast("long"),
        "n_trained_chars": n_trained_chars.cast("long"),
    }
    return perspectives_df.withColumns(size_cols).drop("messages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-nearest-neighbour quality score and predicted label."""
    scored_df = recipe.quality_classifier(spark, data_dir).with_scores(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = LanguageIdentifier.fit(
        docs.filter(~recipe.is_held_out())
    ).with_languages(docs)
    return predictions_df.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )
