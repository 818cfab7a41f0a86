"""Production settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybreak.llm.pieces import PieceTokenizer
from daybreak.llm.quality_classifier import QualityClassifier
from daybreak.llm.tables import read_table

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of ids excluded from training and used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier to the quality labels in `data_dir`, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .withColumnRenamed("quality", "label")
    )
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """`SOURCE_WEIGHTS`, dealt again and again to the sources in order of their names, with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def load_tokenizer(model_dir: str | None = None) -> PieceTokenizer:
    """Load the production tokenizer from `model_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return PieceTokenizer(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def tokenize_round_trip(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    tokenizer = load_tokenizer()
    return tokenizer.decode(tokenizer.encode(docs.select("doc_id", "text"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
