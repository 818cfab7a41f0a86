"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pandas as pd
import pytest
from pytest import approx
from daybreak.cli import main
from daybreak.queries.market_data_sql import (
    BAR_SAMPLE_EXPORT,
    BARS_AT_TIMEFRAMES,
    CLEAN_BARS,
)
from daybreak.queries.trading_sql import LIVE_ORDER_STREAM
from tests.comparison import assert_same_rows, run_sql, to_pandas


@pytest.fixture
def daybreak(spark, tmp_path):
    return lambda command: main([*command.split(), "--output", str(tmp_path)], spark)


def read_csv(directory: Path) -> pd.DataFrame:
    parts = [pd.read_csv(path) for path in sorted(directory.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def test_sample_reports_row_count_and_first_bars(daybreak, awkward_dir, tmp_path):
    options = "--start 2025-01-02 --end 2025-01-05 --symbols AAA"
    daybreak(f"sample --responses {awkward_dir}/bar_responses.parquet {options}")
    expected = run_sql(f"FROM ({BAR_SAMPLE_EXPORT}) WHERE symbol = 'AAA'", awkward_dir)
    assert read_csv(tmp_path / "reports" / "bar_sample_size").n_rows.tolist() == [
        expected.num_rows
    ]
    first_bars_pdf = read_csv(tmp_path / "reports" / "bar_sample_first_bars")
    assert (
        first_bars_pdf.timestamp.tolist()
        == sorted(read_csv(tmp_path / "bar_sample").timestamp)[:5]
    )


def test_sweep_and_diagnose_read_snapshot_output(daybreak, awkward_dir, tmp_path):
    daybreak(
        f"snapshot --bars {awkward_dir}/minute_bars.parquet --as-of 2026-04-11 --symbols DENSE"
    )
    daybreak(
        f"sweep --csv {tmp_path}/bar_history --k-base 1 2 --noise-window 15 --train-ratio 0.7 --cost-bps 2"
    )
    daybreak(f"diagnose --csv {tmp_path}/bar_history")
    sweep_pdf = read_csv(tmp_path / "parameter_sweep").sort_values("k_base")
    diagnostics_pdf = read_csv(tmp_path / "diagnostics")
    assert sweep_pdf.k_base.tolist() == [1, 2]
    assert sweep_pdf.iloc[1, -17:].tolist() == approx(
        diagnostics_pdf.iloc[0, -17:].tolist()
    )


def test_trade_catch_up_processes_backlog_and_exits(
    daybreak, spark, awkward_dir, tmp_path
):
    daybreak(
        f"trade --feed {awkward_dir}/live_bars.parquet --bars {awkward_dir}/minute_bars.parquet --catch-up"
    )
    orders_df = spark.read.parquet(f"{tmp_path}/trading/orders").drop("batch_id")
    assert_same_rows(orders_df, run_sql(LIVE_ORDER_STREAM, awkward_dir))


def test_query_writes_named_query_result(daybreak, spark, awkward_dir, tmp_path):
    daybreak(f"query --name bar_coverage --data {awkward_dir}")
    assert (
        spark.read.parquet(f"{tmp_path}/bar_coverage")
        .where("symbol = 'ONE'")
        .first()
        .n_single_bar_days
        == 1
    )


@pytest.mark.parametrize(
    "line", ["sweep", "backtest", "query --name nothing --data anywhere"]
)
def test_rejects_missing_or_invalid_arguments(daybreak, line):
    with pytest.raises(SystemExit):
        daybreak(line)
