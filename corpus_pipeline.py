"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but the last return
only the five columns of `documents`. Any column may contain nulls, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.llm import recipe
from daybreak.llm.mixing import mix
from daybreak.llm.near_duplicates import drop_near_duplicates
from daybreak.llm.personal_data import PiiDetector
from daybreak.llm.tables import DOCUMENT_COLUMNS, read_table
from daybreak.sources.storage import TempTableStore, materialize, cleanup_shuffle_files


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`.

    Documents with no words are also dropped. Duplicate rows are preserved.
    """
    return recipe.quality_classifier(spark, sf_dir).keep(
        docs.select(*DOCUMENT_COLUMNS), recipe.QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Documents with no words never match others."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        PiiDetector.fit(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each source, including null, matches its target weight.

    Each row appears at most three times and keeps its original id.
    """
    return mix(docs.select(*DOCUMENT_COLUMNS), recipe.assign_source_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and hash the token ids and decoded text. Null text has no tokens."""
    return recipe.tokenize_round_trip(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, final_stage = (stage for _, stage in STAGES)
    with TempTableStore(spark, "corpus") as temp_store:
        for stage in preprocessing_stages:
            docs = temp_store.keep(stage(spark, docs, sf_dir))
            cleanup_shuffle_files(spark)
        return materialize(final_stage(spark, docs, sf_dir), "encoded-corpus")
