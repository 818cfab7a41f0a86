"""Tests that streaming jobs match batch results across micro-batches, mid-batch crashes and restarts."""

import os
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybreak.operators.sizing import target_vols
from daybreak.plans import session_plan
from daybreak.plans.backtest import daily_regime
from daybreak.queries import trading_sql
from daybreak.sources.dated_table import DatePartitionedTable
from daybreak.sources.storage import create_literal_df, materialize
from daybreak.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_parquet,
    stream_table,
)
from daybreak.strategy import STANDARD
from daybreak.streaming.feed_health import DeliveryAudit, FeedGapMonitor
from daybreak.streaming.live_bars import LiveBarTable, VolatilityWatch
from daybreak.streaming.running import BatchStateStore
from daybreak.streaming.tick_bars import TickBarBuilder
from daybreak.streaming.trader import TradingDesk
from tests.awkward_market import TABLE_FIELDS, TRADING_DAYS, NEXT_TRADING_DAY, at
from tests.comparison import assert_same_rows, run_sql


class FileStreamSource:
    """A directory-backed stream source that writes one Parquet file per micro-batch."""

    def __init__(self, spark, source_dir: Path, table: str) -> None:
        source_dir.mkdir()
        self._spark = spark
        self._folder = source_dir
        self._table = table
        self._n_files = 0

    def deliver(self, *batches: pa.Table) -> DataFrame:
        for batch in batches:
            self._n_files += 1
            staging_path = self._folder / "_draft"
            pq.write_table(batch, staging_path)
            os.utime(staging_path, (time.time() - 1000 + self._n_files,) * 2)
            staging_path.rename(self._folder / f"{self._n_files}.parquet")
        return stream_parquet(
            self._spark,
            str(self._folder),
            TABLE_SCHEMAS[self._table],
            files_per_batch=1,
        )


def split_into_batches(
    data_dir: str, table: str, sort_col: str, keep_ties_together: bool = True
) -> list[pa.Table]:
    """Sort a table and split it mid-day into three batches, with an extra empty batch before the last."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(sort_col)
    sort_keys = rows[sort_col].to_numpy()
    split_indices = [len(rows) * 2 // 5, len(rows) * 3 // 4]
    first, second = (
        np.searchsorted(sort_keys, sort_keys[split_indices])
        if keep_ties_together
        else split_indices
    )
    return [rows[:first], rows[first:second], rows[:0], rows[second:]]


def split_with_symbol_lag(data_dir: str) -> list[pa.Table]:
    """Split the live feed so that one symbol's full backlog arrives first and the other symbols lag by weeks."""
    batches = split_into_batches(data_dir, "live_bars", "polled_at")
    is_lead_symbol = pc.field("symbol") == "AAA"
    return [
        pa.concat_tables(batches).filter(is_lead_symbol),
        *(batch.filter(~is_lead_symbol) for batch in batches),
    ]


def count_rows_by_file(directory: Path) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")
    }


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Return a function that runs the first batch, crashes after a write in the second, and restarts for the rest."""

    def run(
        start_query: Callable[[DataFrame], StreamingQuery],
        table: str,
        batches: list,
        writer_cls: type,
        method_name: str,
    ) -> None:
        source = FileStreamSource(spark, tmp_path / "feed", table)
        original_write = getattr(writer_cls, method_name)

        def write_and_crash(*args):
            original_write(*args)
            raise OSError("simulated crash")

        start_query(source.deliver(batches[0])).awaitTermination()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(writer_cls, method_name, write_and_crash)
            start_query(source.deliver(batches[1])).awaitTermination()
        start_query(source.deliver(*batches[2:])).awaitTermination()

    return run


def test_trader_emits_orders_exactly_once_with_lagging_symbols(
    spark, awkward_dir, tmp_path, run_with_crash
):
    trader = TradingDesk(spark, f"{tmp_path}/desk")
    history = read_table(spark, awkward_dir, "minute_bars")
    batches = split_with_symbol_lag(awkward_dir)
    run_with_crash(
        lambda stream: trader.start(stream, history, interval=None),
        "live_bars",
        batches,
        DatePartitionedTable,
        "upsert",
    )
    assert_same_rows(
        trader.orders(), run_sql(trading_sql.LIVE_ORDER_STREAM, awkward_dir)
    )
    targets_sql = f"SELECT *, coalesce(target_shares, 0) AS holding FROM ({trading_sql.STREAM_TARGET_POSITIONS})"
    assert_same_rows(trader.targets(), run_sql(targets_sql, awkward_dir))


@pytest.mark.parametrize(
    "changes",
    [
        {"noise_window": 1, "k_base": 0.9},
        {"noise_window": 4, "prior_noise": True, "flat_from_close": True},
    ],
)
def test_live_scoring_uses_strategy_parameters(spark, awkward_dir, tmp_path, changes):
    trader = TradingDesk(spark, str(tmp_path), replace(STANDARD, **changes))
    stream = stream_table(spark, awkward_dir, "live_bars")
    history = read_table(spark, awkward_dir, "minute_bars")
    trader.start(stream, history, interval=None).awaitTermination()
    assert_same_rows(
        trader.targets().drop("holding"),
        run_sql(trading_sql.build_live_targets_sql(trader.strategy), awkward_dir),
    )


def test_trader_with_processing_time_trigger_and_symbol_filter(
    spark, awkward_dir, tmp_path
):
    trader = TradingDesk(spark, str(tmp_path))
    stream = stream_table(spark, awkward_dir, "live_bars")
    history = read_table(spark, awkward_dir, "minute_bars")
    query = trader.start(
        stream, history, ["AAA", "DENSE", "NEW"], interval=timedelta(seconds=1)
    )
    query.processAllAvailable()
    query.stop()
    expected = run_sql(
        f"FROM ({trading_sql.STREAM_TARGET_POSITIONS}) WHERE symbol IN ('AAA', 'DENSE')",
        awkward_dir,
    )
    assert expected.num_rows > 0
    assert_same_rows(trader.targets().drop("holding"), expected)


@pytest.mark.parametrize("history", ["symbol = 'ONE'", "false"])
def test_trader_runs_without_usable_history(spark, awkward_dir, tmp_path, history):
    trader = TradingDesk(spark, f"{tmp_path}/desk")
    bars = read_table(spark, awkward_dir, "minute_bars")
    stream = FileStreamSource(spark, tmp_path / "feed", "live_bars").deliver(
        *split_into_batches(awkward_dir, "live_bars", "polled_at")[:2]
    )
    trader.start(stream, bars.filter(history), interval=None).awaitTermination()
    assert trader.targets().isEmpty() and trader.orders().isEmpty()


def test_micro_batch_does_not_read_bars_or_plans_of_completed_days(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(session_plan, "work_folder", lambda *_: f"{tmp_path}/desk")
    rows = pq.read_table(f"{awkward_dir}/live_bars.parquet")
    is_today = pc.field("polled_at") >= at(NEXT_TRADING_DAY, "00:00")
    trader = TradingDesk(spark, f"{tmp_path}/desk")
    source = FileStreamSource(spark, tmp_path / "feed", "live_bars")
    history = read_table(spark, awkward_dir, "minute_bars")
    query = trader.start(
        source.deliver(rows.filter(~is_today)), history, interval=timedelta(seconds=1)
    )
    query.processAllAvailable()
    for path in (tmp_path / "desk").glob("*/date=*/**/*.parquet"):
        path.write_text("deliberately corrupted")
    source.deliver(rows.filter(is_today))
    query.processAllAvailable()
    query.stop()
    assert not query.lastProgress.stateOperators
    assert_same_rows(
        trader.orders(), run_sql(trading_sql.LIVE_ORDER_STREAM, awkward_dir)
    )


def test_delivery_audit_recovers_from_crash(
    spark, awkward_dir, tmp_path, run_with_crash
):
    audit = DeliveryAudit(spark, f"{tmp_path}/audit")
    run_with_crash(
        audit.start,
        "live_bars",
        split_with_symbol_lag(awkward_dir),
        DatePartitionedTable,
        "upsert",
    )
    assert_same_rows(
        audit.totals(), run_sql(trading_sql.STREAM_LATE_BAR_AUDIT, awkward_dir)
    )


def test_feed_gap_monitor_recovers_from_crash(
    spark, awkward_dir, tmp_path, run_with_crash
):
    monitor = FeedGapMonitor(spark, f"{tmp_path}/watch")
    run_with_crash(
        monitor.start,
        "live_bars",
        split_into_batches(awkward_dir, "live_bars", "polled_at"),
        BatchStateStore,
        "leave",
    )
    assert_same_rows(
        monitor.silences(), run_sql(trading_sql.STREAM_FEED_SILENCES, awkward_dir)
    )


def test_live_bars_and_volatility_are_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, run_with_crash
):
    tracker = VolatilityWatch(spark, f"{tmp_path}/watch")
    targets = materialize(
        target_vols(daily_regime(read_table(spark, awkward_dir, "minute_bars"))),
        "targets",
    )
    unordered_batches = split_into_batches(awkward_dir, "live_bars", "delivery_id")
    run_with_crash(
        lambda stream: tracker.start(stream, targets),
        "live_bars",
        unordered_batches,
        DatePartitionedTable,
        "upsert",
    )
    assert_same_rows(
        LiveBarTable(spark, tracker.folder).bars(),
        run_sql(trading_sql.STREAM_BAR_INGEST, awkward_dir),
    )
    assert_same_rows(
        tracker.sessions(), run_sql(trading_sql.STREAM_SESSION_VOLATILITY, awkward_dir)
    )


def test_tick_bars_recover_with_unordered_input_and_quarantine_late_trades(
    spark, awkward_dir, tmp_path, run_with_crash
):
    builder = TickBarBuilder(spark, f"{tmp_path}/builder")
    batches = split_into_batches(
        awkward_dir, "trade_ticks", "trade_id", keep_ties_together=False
    )
    run_with_crash(
        builder.start, "trade_ticks", batches, DatePartitionedTable, "upsert"
    )
    assert_same_rows(builder.bars(), run_sql(trading_sql.STREAM_TICK_BARS, awkward_dir))
    deadline_expr = "date_trunc('minute', timestamp) + INTERVAL 6 MINUTE"
    late_trades_sql = (
        f"SELECT DISTINCT trade_id FROM trade_ticks WHERE reported_at > {deadline_expr}"
    )
    assert_same_rows(
        builder.late_trades().select("trade_id"), run_sql(late_trades_sql, awkward_dir)
    )


def test_out_of_order_trade_reported_on_time_updates_its_bar(spark, tmp_path):
    def make_trades(*rows: tuple[int, str, float]) -> pa.Table:
        records = [
            {"trade_id": trade_id, "symbol": "AAA", "price": price, "size": 1}
            | dict.fromkeys(
                ("timestamp", "reported_at"), at(NEXT_TRADING_DAY, time_of_day)
            )
            for trade_id, time_of_day, price in rows
        ]
        return pa.Table.from_pylist(records, pa.schema(TABLE_FIELDS["trade_ticks"]))

    first_trade = (1, "14:00:10", 10.0)
    out_of_order_trade = (4, "14:00:30", 99.0)
    batches = (
        make_trades(first_trade),
        make_trades(first_trade, (2, "14:00:20", 12.0), (3, "15:00", 11.0)),
        make_trades(out_of_order_trade),
    )
    builder = TickBarBuilder(spark, f"{tmp_path}/builder")
    builder.start(
        FileStreamSource(spark, tmp_path / "feed", "trade_ticks").deliver(*batches)
    ).awaitTermination()
    assert sorted(builder.bars().select("open", "close", "trade_count").collect()) == [
        (10, 99, 3),
        (11, 11, 1),
    ]
    assert builder.late_trades().isEmpty()


@pytest.mark.parametrize(
    "job", [LiveBarTable, VolatilityWatch, DeliveryAudit, TickBarBuilder]
)
def test_small_batch_has_bounded_write_amplification(spark, awkward_dir, tmp_path, job):
    table, sort_col = (
        ("trade_ticks", "reported_at")
        if job is TickBarBuilder
        else ("live_bars", "polled_at")
    )
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").sort_by(sort_col)
    source = FileStreamSource(spark, tmp_path / "feed", table)
    extra_args = (
        [create_literal_df(spark, [], "symbol string, target_vol double")]
        if job is VolatilityWatch
        else []
    )
    split_index = len(rows.filter(pc.field(sort_col) < at(TRADING_DAYS[-1], "16:00")))
    job(spark, f"{tmp_path}/job").start(
        source.deliver(rows[:split_index]), *extra_args
    ).awaitTermination()
    counts_before = count_rows_by_file(tmp_path / "job")
    job(spark, f"{tmp_path}/job").start(
        source.deliver(rows[split_index : split_index + 4]), *extra_args
    ).awaitTermination()
    counts_after = count_rows_by_file(tmp_path / "job")
    assert (
        counts_before.items() < counts_after.items()
        and 0 < sum(counts_after.values()) - sum(counts_before.values()) <= 2 * 4
    )
