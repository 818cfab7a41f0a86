"""Tests for approximate aggregates and parameter searches against exact or brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from daybreak.operators.quantiles import approximate_quantiles, exact_medians
from daybreak.queries import market_data, model, tuning
from daybreak.queries.model_sql import MODEL_CTES, build_stage_ctes
from daybreak.queries.performance_sql import SPLIT_STATISTICS_CTES
from tests.comparison import run_sql, to_pandas

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "sample_dir"], indirect=True
)


def assert_within_rank_error(
    quantiles_pdf: pd.DataFrame, count_col: str, values: pd.Series, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    assert quantiles_pdf.quantile_value.is_monotonic_increasing
    assert (quantiles_pdf[count_col] == n).all()
    for p, value in zip(quantiles_pdf.p, quantiles_pdf.quantile_value):
        allowed_values = sorted_values[
            max(math.floor((p - rank_error) * n), 1)
            - 1 : math.ceil((p + rank_error) * n)
        ]
        assert np.abs(allowed_values - value).min() < 1e-12


def run_model_per_symbol(
    data_dir: str, params_pdf: pd.DataFrame, select_sql: str
) -> pd.DataFrame:
    """Run the model in SQL with per-symbol `k_base` and `lam` values."""
    values_sql = ", ".join(
        f"($${row.symbol}$$, '{row.k_base}'::DOUBLE, '{row.lam}'::DOUBLE)"
        for row in params_pdf.itertuples()
    )
    settings_sql = f"""
    SELECT *, 20 AS rv_window, 15 AS noise_window, 0.7e0 AS train_ratio, 2e0 AS max_size, 1e0 AS cost_bps
    FROM (VALUES {values_sql}) AS points(symbol, k_base, lam)
    """
    return to_pandas(
        run_sql(
            f"WITH {build_stage_ctes(settings=settings_sql)}, {SPLIT_STATISTICS_CTES} {select_sql}",
            data_dir,
        ),
        "symbol",
    )


@PARAMETRIZE_DATASETS
def test_return_quantiles_are_within_rank_error(spark, data_dir):
    actual_pdf = to_pandas(market_data.approx_return_quantiles(spark, data_dir), "p")
    returns_pdf = run_sql(
        f"{MODEL_CTES} SELECT symbol, ret FROM features WHERE ret IS NOT NULL", data_dir
    ).to_pandas()
    assert len(actual_pdf) == 5 * returns_pdf.symbol.nunique()
    for symbol, group_pdf in returns_pdf.groupby("symbol"):
        assert_within_rank_error(
            actual_pdf[actual_pdf.symbol == symbol], "n_returns", group_pdf.ret, 0.0005
        )


@PARAMETRIZE_DATASETS
def test_breach_quantiles_are_within_rank_error(spark, data_dir):
    actual_pdf = to_pandas(model.approx_breach_quantiles(spark, data_dir), "p")
    bucket_expr = "strftime(time_bucket(INTERVAL 30 MINUTE, timestamp), '%H:%M')"
    sql = f"{MODEL_CTES} SELECT {bucket_expr} AS half_hour, move_from_open / avg_move_ext AS ratio FROM noise"
    ratios_pdf = run_sql(f"{sql} WHERE avg_move_ext > 0", data_dir).to_pandas()
    assert len(actual_pdf) == 4 * ratios_pdf.half_hour.nunique()
    for half_hour, group_pdf in ratios_pdf.groupby("half_hour"):
        assert_within_rank_error(
            actual_pdf[actual_pdf.half_hour == half_hour],
            "n_bars",
            group_pdf.ratio,
            0.001,
        )


@PARAMETRIZE_DATASETS
def test_tape_coverage_is_within_five_percent(spark, data_dir):
    actual_pdf = to_pandas(market_data.approx_tape_coverage(spark, data_dir), "period")
    sql = """
    SELECT period, count(*) AS n_rows, count(DISTINCT trade_id) AS approx_trades,
        count(DISTINCT symbol) AS approx_symbols, count(DISTINCT (symbol, date_trunc('minute', utc))) AS approx_bars
    FROM (SELECT *, unnest([strftime(utc, '%Y-%m-%d'), strftime(utc, '%Y-%m'), 'all']) AS period
          FROM (SELECT *, timezone('UTC', timestamp) AS utc FROM trade_ticks))
    GROUP BY 1
    """
    exact_pdf = to_pandas(run_sql(sql, data_dir), "period")
    assert actual_pdf[["period", "n_rows"]].equals(exact_pdf[["period", "n_rows"]])
    for column in ("approx_trades", "approx_symbols", "approx_bars"):
        assert actual_pdf[column].tolist() == approx(
            exact_pdf[column].tolist(), rel=0.05
        )


def test_merged_sketches_for_large_group_are_within_rank_error(spark):
    n = 1_000_003
    permuted_df = spark.range(n, numPartitions=100).selectExpr(
        "'all' AS name", f"double(id * 7919 % {n}) AS value"
    )
    quantiles_df = approximate_quantiles(
        permuted_df,
        ["name"],
        "value",
        (0.001, 0.01, 0.5, 0.99, 0.999),
        rank_error=0.0005,
    )
    assert_within_rank_error(
        to_pandas(quantiles_df, "p"), "n_values", pd.Series(range(n)), 0.0005
    )


def test_exact_medians_handle_edge_case_groups(spark):
    rng = np.random.default_rng(3)
    groups = {
        "single": [7.0],
        "far_apart": [-1e300, 1e-300],
        "mostly_zero": [0.0] * 500 + [-0.0, 1.0, -2.0],
        "one_bin": 1 + rng.random(400) * 1e-9,
        "tied_middle": [1.0] * 50 + [2.0] * 50,
        "even": rng.normal(size=2000),
        "odd": -rng.lognormal(size=1001),
    }
    input_pdf = pd.concat(
        pd.DataFrame({"name": name, "value": [*values, None]})
        for name, values in groups.items()
    )
    input_df = spark.createDataFrame(input_pdf).replace(math.nan, None)
    medians = dict(exact_medians(input_df, ["name"], "value").collect())
    assert medians == {name: np.median(values) for name, values in groups.items()}


def test_calibration_finds_narrowest_band_within_target_entry_rate(spark, awkward_dir):
    actual_pdf = to_pandas(tuning.band_width_calibration(spark, awkward_dir), "symbol")

    def compute_entry_rates(k_base) -> pd.DataFrame:
        select_sql = (
            "SELECT symbol, count(*) AS n, count(direction) / n AS rate FROM daily"
        )
        params_pdf = actual_pdf.assign(k_base=k_base, lam=0.15)
        return run_model_per_symbol(
            awkward_dir, params_pdf, f"{select_sql} WHERE split = 'train' GROUP BY 1"
        )

    default_rates_pdf = compute_entry_rates(2.0)
    assert actual_pdf.n_train_days.tolist() == default_rates_pdf.n.tolist()
    assert actual_pdf.default_entry_rate.tolist() == approx(
        default_rates_pdf.rate.tolist()
    )
    assert (
        actual_pdf.reached.tolist() == (compute_entry_rates(8.0).rate <= 0.25).tolist()
    )
    assert (
        (compute_entry_rates(actual_pdf.k_base + 1e-6).rate <= 0.25)
        | ~actual_pdf.reached
    ).all()
    assert (
        (compute_entry_rates(actual_pdf.k_base - 1e-6).rate > 0.25)
        | (actual_pdf.k_base == 0.5)
    ).all()
    assert actual_pdf.set_index("symbol").k_base["FLAT"] == 0.5


def test_refined_parameters_reproduce_sharpe_ratios_and_beat_grid_search(
    spark, awkward_dir
):
    actual_pdf = to_pandas(
        tuning.refined_parameter_search(spark, awkward_dir), "symbol"
    )

    def compute_sharpe_ratios(params_pdf: pd.DataFrame, split: str) -> list[float]:
        return run_model_per_symbol(
            awkward_dir, params_pdf, f"FROM by_split WHERE split = '{split}'"
        ).sharpe.tolist()

    assert actual_pdf.train_sharpe.tolist() == approx(
        compute_sharpe_ratios(actual_pdf, "train")
    )
    assert actual_pdf.test_sharpe.tolist() == approx(
        compute_sharpe_ratios(actual_pdf, "test")
    )
    grid_sharpes = [
        compute_sharpe_ratios(actual_pdf.assign(k_base=k, lam=lam), "train")
        for k in (1, 1.5, 2, 2.5, 3)
        for lam in (0, 0.15, 0.5)
    ]
    assert actual_pdf.start_sharpe.tolist() == approx(
        np.max(grid_sharpes, axis=0).tolist()
    )
    assert (actual_pdf.train_sharpe >= actual_pdf.start_sharpe).all()
    assert (actual_pdf.train_sharpe > actual_pdf.start_sharpe + 1e-6).mean() > 0.5
    assert (
        actual_pdf.k_base.between(1, 3)
        & actual_pdf.lam.between(0, 0.5)
        & (actual_pdf.n_train_days >= 10)
    ).all()
