"""Ingestion and data quality queries for the bar archive, provider responses, CSV snapshots and trade ticks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daybreak.jobs import market_data as jobs
from daybreak.operators import bars, features, quality, quantiles, ticks
from daybreak.operators.series import SYMBOL_KEYS
from daybreak.sources import csv_snapshots, provider
from daybreak.sources.storage import work_folder
from daybreak.sources.tables import read_table

SAMPLE_START = datetime(2025, 1, 2, tzinfo=UTC)
SAMPLE_END = datetime(2025, 1, 5, tzinfo=UTC)
SNAPSHOT_AS_OF = datetime(2026, 4, 10, 16, 20, tzinfo=UTC)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived bars by symbol and timestamp, and replace invalid values with null."""
    return bars.clean_bars(read_table(spark, data_dir, "minute_bars"))


def bars_at_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive to 5-minute, 15-minute, hourly and daily bars."""
    return bars.resample(read_table(spark, data_dir, "minute_bars"), (5, 15, 60, 1440))


def ticks_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trade ticks into minute bars."""
    return ticks.minute_bars(read_table(spark, data_dir, "trade_ticks"))


def normalize_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar in the provider responses."""
    return jobs.import_responses(
        read_table(spark, data_dir, "bar_responses"), work_folder(spark, "responses")
    ).table


def provider_response_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that need refetching because they failed or contain entries without a timestamp."""
    return provider.find_invalid_responses(read_table(spark, data_dir, "bar_responses"))


def bar_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three days of provider bars to CSV and return the exported rows."""
    responses = read_table(spark, data_dir, "bar_responses")
    return jobs.export_sample(
        responses, work_folder(spark, "sample"), SAMPLE_START, SAMPLE_END
    ).table


def history_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trailing year of the archive to CSV and return the exported rows."""
    archive = read_table(spark, data_dir, "minute_bars")
    return jobs.export_snapshot(
        archive, work_folder(spark, "snapshot"), SNAPSHOT_AS_OF
    ).table


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a bar store from the archive, upsert the provider responses, and label each row's change type."""
    output_dir = work_folder(spark, "store")
    jobs.load_archive(read_table(spark, data_dir, "minute_bars"), output_dir)
    return jobs.merge_responses(
        read_table(spark, data_dir, "bar_responses"), output_dir
    ).table


def csv_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV snapshots into typed bars, excluding invalid files and lines."""
    return jobs.import_csv(
        read_table(spark, data_dir, "bar_csv_lines"), work_folder(spark, "csv-scan")
    ).table


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV lines with their file name, line number and reason, for repairing the snapshots."""
    return csv_snapshots.rejected_lines(
        csv_snapshots.parse_lines(read_table(spark, data_dir, "bar_csv_lines"))
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing columns and line counts by status for each CSV snapshot."""
    return csv_snapshots.validate_files(read_table(spark, data_dir, "bar_csv_lines"))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's available history and number of missing exchange sessions."""
    return quality.coverage(
        read_table(spark, data_dir, "minute_bars"),
        read_table(spark, data_dir, "market_sessions"),
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with duplicate bars, missing or inconsistent prices, or jumps that would distort a backtest."""
    return quality.find_invalid_sessions(read_table(spark, data_dir, "minute_bars"))


def suspected_stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with a suspected stock split. Earlier prices need adjusting before a backtest."""
    return quality.suspected_splits(read_table(spark, data_dir, "minute_bars"))


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in bars during regular trading hours. Gaps shift the model's slots and need backfilling."""
    calendar = read_table(spark, data_dir, "market_sessions")
    return quality.missing_bar_gaps(
        read_table(spark, data_dir, "minute_bars"), calendar
    )


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive's single-venue bars against bars aggregated from all trades."""
    return quality.reconcile_bars_with_ticks(
        read_table(spark, data_dir, "minute_bars"),
        read_table(spark, data_dir, "trade_ticks"),
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of bar returns per symbol (0.05% rank error), to set jump thresholds."""
    returns = features.intraday_features(read_table(spark, data_dir, "minute_bars"))
    return_quantiles = quantiles.approximate_quantiles(
        returns, SYMBOL_KEYS, "ret", (0.001, 0.01, 0.5, 0.99, 0.999), rank_error=0.0005
    )
    return return_quantiles.withColumnRenamed("n_values", "n_returns")


def approx_tape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of trades, symbols and minute bars in the tick data per day, per month and in total."""
    return ticks.tape_coverage(read_table(spark, data_dir, "trade_ticks"))
