"""Lossless CSV output: nulls, numbers, timestamps and strings round-trip exactly."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybreak.sources.storage import glob_paths

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True, eq=False)
class CsvSnapshot:
    """The result of saving bars as CSV.

    Attributes:
        bars: All saved bars, read back from storage.
        quoted: The bars whose symbol matches `needs_quoting`, read back from the quoted files only.
        n_rows: Number of bars written.
    """

    bars: DataFrame
    quoted: DataFrame
    n_rows: int


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with CSV files that have headers, and return a DataFrame that reads them back."""
    _csv_writer(rows).mode("overwrite").csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def save_snapshot(bars: DataFrame, path: str) -> CsvSnapshot:
    """Save bars like `save_csv`, in a format that is also safe for readers without quote support.

    Bars are written unquoted, except those whose symbol matches `needs_quoting`. These go to separate files in which
    the header is quoted too, so such a reader rejects the whole file rather than assign its bars to the wrong symbol.
    """
    spark = bars.sparkSession
    observation = Observation()
    # Bars with a null symbol match neither filter, so they are not written and must not be counted.
    metrics = F.count("symbol").alias("n_rows"), F.count_if(needs_quoting()).alias(
        "n_quoted"
    )
    unquoted_df = bars.observe(observation, *metrics).filter(~needs_quoting())
    # The writer quotes values at the start of a line that look like comments, so use a comma, which starts no line.
    _csv_writer(unquoted_df).options(escapeQuotes="false", comment=",").mode(
        "overwrite"
    ).csv(path)
    quoted_df = bars.limit(0)
    if observation.get.get("n_quoted"):
        unquoted_files = set(glob_paths(spark, f"{path}/part-*"))
        _csv_writer(bars.filter(needs_quoting())).option("quoteAll", "true").mode(
            "append"
        ).csv(path)
        quoted_df = read_csv(
            spark,
            sorted(set(glob_paths(spark, f"{path}/part-*")) - unquoted_files),
            bars.schema,
        )
    return CsvSnapshot(
        read_csv(spark, path, bars.schema),
        quoted_df,
        observation.get.get("n_rows") or 0,
    )


def needs_quoting() -> Column:
    """Check if `symbol` is empty, contains a comma or line break, starts with a quote, or has a space at either end."""
    return F.col("symbol").rlike(r'\A\z|[,\n\r]|\A[" ]| \z')


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by `save_csv`. For external bar files, see `daybreak.sources.csv_snapshots`."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )
    # The reader parses empty strings as null. Symbols are never null, so restore the empty string.
    return (
        df.withColumn("symbol", F.coalesce("symbol", F.lit("")))
        if "symbol" in df.columns
        else df
    )


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(
        **CSV_OPTIONS,
        timestampFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )
