"""Batch and streaming readers for Parquet inputs. A table is a single file or a directory of files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from daybreak.sources import schemas, storage

TABLE_SCHEMAS = {
    "minute_bars": schemas.BARS,
    "live_bars": schemas.LIVE_BARS,
    "trade_ticks": schemas.TRADE_TICKS,
    "bar_csv_lines": schemas.CSV_LINES,
    "bar_responses": schemas.BAR_RESPONSES,
    "order_log": schemas.ORDER_LOG,
    "backtest_requests": schemas.BACKTEST_REQUESTS,
    "market_sessions": schemas.MARKET_SESSIONS,
    "order_fills": schemas.ORDER_FILLS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, oldest file first. `files_per_batch` rate-limits backlog processing."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, path):
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` from `<data_dir>/<name>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
