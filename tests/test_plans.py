"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from daybreak import ParameterGrid, run_backtest
from daybreak.functions.clock import session_date
from daybreak.operators.bars import filter_bar_range
from daybreak.operators.features import intraday_features
from daybreak.operators.orders import price_points
from daybreak.operators.ticks import minute_bars
from daybreak.plans.sweep import parameter_sweep
from daybreak.plans.variants import rule_ablation
from daybreak.queries import market_data
from daybreak.sources import schemas
from daybreak.sources.storage import create_literal_df
from daybreak.sources.tables import read_table

PLAN_BUILDERS = {
    "features": intraday_features,
    "scored_bars": lambda bars: run_backtest(bars).scored_bars,
    "equity": lambda bars: run_backtest(bars).equity,
    "sweep": lambda bars: parameter_sweep(bars, ParameterGrid()),
    "ablation": rule_ablation,
}


@pytest.fixture
def plan_of(spark_setting, capsys):
    """Return a function that executes a DataFrame and returns its final plan, with auto-broadcast disabled."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.maxMetadataStringLength", "1000")

    def get_executed_plan(df) -> str:
        assert df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize("name", PLAN_BUILDERS)
def test_bars_are_scanned_once_with_pushdown_and_no_python_udfs(
    spark, awkward_dir, plan_of, name
):
    bars = filter_bar_range(
        read_table(spark, awkward_dir, "minute_bars"),
        datetime(2025, 12, 1),
        symbols=["AAA", "DENSE"],
    )
    plan = plan_of(PLAN_BUILDERS[name](bars))
    (scan,) = re.findall(r"FileScan .*", plan)
    assert (
        "ReadSchema: struct<symbol:string,timestamp:timestamp,open:double,close:double>"
        in scan
    )
    assert (
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", scan)
        and "In(symbol" in scan
    )
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop|Broadcast", plan
    )
    # A window partitioned by symbol and ordered by timestamp would put a skewed symbol's full history in one task.
    assert not re.search(r"windowspecdefinition\(symbol#\d+, timestamp#", plan)


@pytest.mark.parametrize("query", [market_data.clean_bars, market_data.bar_coverage])
def test_cleaning_and_coverage_avoid_collect_aggregates(
    spark, awkward_dir, plan_of, query
):
    assert "collect_" not in plan_of(query(spark, awkward_dir))


def test_csv_validation_parses_each_line_once(spark, awkward_dir, plan_of):
    scans = re.findall(
        r"FileScan .*", plan_of(market_data.csv_file_validation(spark, awkward_dir))
    )
    assert sorted("EqualTo(line_no,1)" in scan for scan in scans) == [False, True]


def test_ticks_are_scanned_and_shuffled_once_and_filtered_before_aggregation(
    spark, awkward_dir, plan_of
):
    order_log = read_table(spark, awkward_dir, "order_log").withColumnRenamed(
        "submitted_at", "timestamp"
    )
    orders = order_log.withColumn("date", session_date("timestamp"))
    plan = plan_of(price_points(read_table(spark, awkward_dir, "trade_ticks"), orders))
    plan_above_scan, _ = re.split(r"FileScan .*trade_ticks.*", plan)
    assert re.findall(r"Aggregate|Join|Exchange", plan_above_scan) == [
        "Aggregate",
        "Aggregate",
        "Join",
        "Exchange",
    ]


def test_minute_bars_drop_only_exact_duplicates_and_keep_null_keys(spark):
    # Synthetic trades.
    first_ts, later_ts = (
        datetime(2026, 1, 5, 14, 0, second, tzinfo=UTC) for second in (0, 30)
    )
    valid_rows = [
        (2, "A", first_ts, 4.0, 1),
        (1, "A", first_ts, 2.0, 1),
        (1, "A", later_ts, 3.0, 2),
        (1, "A", later_ts, 3.0, 3),
    ]
    rows_with_nulls = [
        (None, "A", first_ts, 11.0, 1),
        (3, None, later_ts, 5.0, 1),
        (4, "A", None, 6.0, 1),
        (5, "B", first_ts, None, 1),
    ]
    schema = (
        "trade_id long, symbol string, timestamp timestamp, price double, size long"
    )
    expected = [
        ("A", first_ts, 2.0, 11.0, 2.0, 3.0, 8.0, 5, 4.0),
        (None, first_ts, 5.0, 5.0, 5.0, 5.0, 1.0, 1, 5.0),
        ("A", None, None, 6.0, 6.0, None, 1.0, 1, 6.0),
    ]
    bars = minute_bars(
        create_literal_df(spark, [*valid_rows, *rows_with_nulls] * 2, schema)
    )
    assert Counter(bars.collect()) == Counter(
        create_literal_df(spark, expected, schemas.BARS).collect()
    )
