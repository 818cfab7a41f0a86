"""Market data jobs: bar imports, CSV exports, and the nightly merge into the bar store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.functions.clock import session_date
from daybreak.jobs.result import JobResult, save_reports
from daybreak.operators import bars as bar_ops
from daybreak.operators.bars import BAR_COLUMNS, BAR_KEY
from daybreak.operators.series import distinct_dates
from daybreak.sources import csv_snapshots, provider, schemas, storage
from daybreak.sources.csv_tables import save_snapshot
from daybreak.sources.dated_table import BASE_REVISION, DatePartitionedTable
from daybreak.sources.storage import materialize, save_parquet
from daybreak.sources.tables import read_parquet


def export_sample(
    responses: DataFrame,
    output: str,
    start: datetime,
    end: datetime,
    symbols: Sequence[str] | None = None,
    width_minutes: int | None = None,
) -> JobResult:
    """Export the provider's bars from `start` through `end` as CSV to `<output>/bar_sample`."""
    bars = bar_ops.filter_bar_range(
        provider.normalize_responses(bar_ops.filter_symbols(responses, symbols)),
        start,
        end,
    )
    return _export_bars(
        bar_ops.resample_to_width(bars, width_minutes), output, "bar_sample"
    )


def export_snapshot(
    bars: DataFrame,
    output: str,
    as_of: datetime,
    symbols: Sequence[str] | None = None,
    width_minutes: int | None = None,
) -> JobResult:
    """Save the year of bars before `as_of`, less the provider's embargo, as CSV in `<output>/bar_history`.

    A symbol that needs quoting is saved too, but `import_csv` cannot read it back, so it is reported.
    """
    trailing_bars = bar_ops.filter_trailing_window(
        bar_ops.filter_symbols(bars, symbols), as_of
    )
    cleaned_bars = (
        bar_ops.clean_bars(trailing_bars)
        if width_minutes is None
        else bar_ops.resample_to_width(trailing_bars, width_minutes)
    )
    return _export_bars(cleaned_bars, output, "bar_history")


def import_responses(responses: DataFrame, output: str) -> JobResult:
    """Extract bars from provider responses, and report failed responses and entries without a timestamp."""
    reports = save_reports(
        output, response_problems=provider.find_invalid_responses(responses)
    )
    return JobResult(provider.normalize_responses(responses), reports)


def import_csv(snapshots: DataFrame | str, output: str) -> JobResult:
    """Import bars from CSV snapshots, given as a directory path or a DataFrame of lines.

    Rejected lines are written to `<output>/rejected_lines` with their location and rejection reason. For a directory,
    files that yield no lines are also reported.
    """
    lines, reports = snapshots, {}
    if isinstance(snapshots, str):
        spark = SparkSession.active()
        lines = csv_snapshots.read_lines(spark, snapshots)
        reports = save_reports(
            output, skipped_files=csv_snapshots.skipped_files(spark, snapshots, lines)
        )
    parsed = materialize(csv_snapshots.parse_lines(lines), "parsed-lines")
    rejected = save_parquet(
        csv_snapshots.rejected_lines(parsed), f"{output}/rejected_lines"
    )
    return JobResult(
        csv_snapshots.deduplicate_valid_bars(parsed),
        {"rejected_lines": rejected, **reports},
    )


def bar_store(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the bar table at `path`, partitioned by UTC month so that `filter_bar_range` can prune partitions."""
    return DatePartitionedTable(
        spark, path, f"{schemas.BARS}, month date", BAR_KEY, partition="month"
    )


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each bar from a bar store, or read any other Parquet table as is."""
    store = bar_store(spark, path)
    return (
        read_parquet(spark, path, schemas.BARS)
        if store.last_revision() is None
        else store.read()
    )


def load_archive(bars: DataFrame, output: str) -> JobResult:
    """Clean archived bars and upsert them into `<output>/bar_store`."""
    store = bar_store(bars.sparkSession, f"{output}/bar_store")
    cleaned_bars = _with_month(bar_ops.clean_bars(bars))
    store.recover()
    if store.last_revision() is not None:
        return _upsert_bars(store, cleaned_bars, output)
    store.upsert(cleaned_bars, BASE_REVISION)
    return JobResult(store.read())


def merge_responses(responses: DataFrame, output: str) -> JobResult:
    """Upsert the provider's new and revised bars into `<output>/bar_store`, writing only bars that changed.

    Returns the full store with each bar's `change` since the last completed merge: 'inserted', 'updated' or
    'unchanged'. A retry therefore reports the same changes that the interrupted run would have.
    """
    store = bar_store(responses.sparkSession, f"{output}/bar_store")
    invalid_responses = provider.find_invalid_responses(responses)
    return _upsert_bars(
        store,
        _with_month(provider.normalize_responses(responses)),
        output,
        response_problems=invalid_responses,
    )


def _upsert_bars(
    store: DatePartitionedTable, bars: DataFrame, output: str, **reports: DataFrame
) -> JobResult:
    store.recover()
    marker_path = f"{store.path}/_finished"
    completed_revision = int(
        storage.read_marker(store.spark, marker_path) or BASE_REVISION
    )
    written_revision = store.last_revision() or BASE_REVISION
    was_interrupted = written_revision > completed_revision
    next_revision = max(written_revision, completed_revision) + 1
    if not was_interrupted:
        store.compact()
    with storage.TempTableStore(store.spark, "merge") as temp_tables:
        incoming = temp_tables.keep(bars)
        months = distinct_dates(incoming, "month")
        changes = materialize(
            bar_ops.bar_changes(
                store.read(months, before=completed_revision + 1), incoming
            ),
            "bar-changes",
        )
        pending_changes = (
            bar_ops.bar_changes(store.read(months), incoming)
            if was_interrupted
            else changes
        )
        store.upsert(_with_month(pending_changes.drop("change")), next_revision)
    change_counts = changes.agg(
        *(
            F.count_if(F.col("change") == kind).alias(f"n_{kind}")
            for kind in ("inserted", "updated")
        )
    )
    saved_reports = save_reports(output, bar_changes=change_counts, **reports)
    storage.write_marker(store.spark, marker_path, str(next_revision))
    bars_with_change = store.read().join(
        changes.select(*BAR_KEY, "change"), list(BAR_KEY), "left"
    )
    return JobResult(
        bars_with_change.select(*BAR_COLUMNS, "change").fillna({"change": "unchanged"}),
        saved_reports,
    )


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", F.trunc(session_date("timestamp"), "month"))


def _export_bars(bars: DataFrame, output: str, name: str) -> JobResult:
    snapshot = save_snapshot(
        bars.select(*BAR_COLUMNS).sortWithinPartitions(*BAR_KEY), f"{output}/{name}"
    )
    reports = {
        f"{name}_size": storage.create_literal_df(
            bars.sparkSession, [(snapshot.n_rows,)], "n_rows long"
        ),
        f"{name}_first_bars": bar_ops.get_first_bars(snapshot.bars),
        f"{name}_quoted_symbols": snapshot.quoted.groupBy("symbol").agg(
            F.count("*").alias("n_rows")
        ),
    }
    return JobResult(snapshot.bars, save_reports(output, **reports))
