"""Schemas and reader for the corpus tables, stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.sources.tables import read_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from `TABLE_SCHEMAS`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
