"""Tests for the strategy on a week of hand-checkable synthetic bars, and for general backtest invariants."""

from dataclasses import replace
from datetime import date, time, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pytest import approx

from daybreak import ParameterGrid, Strategy, backtest_features, run_backtest
from daybreak.operators import orders, performance, regime
from daybreak.operators.features import intraday_features
from daybreak.plans.custom import backtest_model, noise_breakout
from daybreak.plans.variants import compare_strategies
from daybreak.sources.storage import create_literal_df, materialize
from daybreak.sources.tables import read_table
from tests.awkward_market import at
from tests.comparison import assert_same_rows, to_pandas

BAR_TIMES = ("09:30", "10:00", "15:30", "16:00", "16:30")

# Keyed by day of January 2025: the session open, followed by the close of each bar.
PRICES = {
    6: (100, 100.1, 100.3, 100.0, 100.2, 100.1),
    7: (100, 99.9, 99.7, 100.2, 99.8, 100.0),
    8: (100, 100.2, 100.2, 99.7, 100.3, 100.1),
    9: (100, 100.1, 101.5, 98.0, 101.0, 100.5),
    10: (100, 100.0, 99.9, 96.0, 96.2, 96.0),
    13: (96, 96.02, 96.01, 96.02, 96.01, 96.02),
    14: (96, 96.0, 96.3, 96.5, 96.4, 96.6),
}
SHORT_WINDOW_STRATEGY = Strategy(
    k_base=1.0, rv_window=3, noise_window=2, train_ratio=0.75, cost_bps=1.0
)
NAN = float("nan")


@pytest.fixture(scope="module")
def week(spark):
    rows = [
        ("AAA", at(date(2025, 1, day), bar_time), float(open_), close)
        for day, prices in PRICES.items()
        for bar_time, open_, close in zip(BAR_TIMES, prices, prices[1:])
    ]
    bars_df = create_literal_df(
        spark, rows, "symbol string, timestamp timestamp, open double, close double"
    )
    return materialize(bars_df, "week")


@pytest.fixture(scope="module")
def run(week):
    return run_backtest(week, SHORT_WINDOW_STRATEGY)


def test_regime_and_position_sizes(run):
    days_pdf = to_pandas(run.days, "date")

    def approx_values(*values):
        return approx(values, abs=1e-6, nan_ok=True)

    assert days_pdf.split.tolist() == ["train"] * 5 + ["test"] * 2
    assert days_pdf.daily_rv.tolist() == approx_values(
        0.048301, 0.071783, 0.081903, 0.479175, 0.342136, 0.002760, 0.034489
    )
    assert days_pdf.k_adaptive.tolist() == approx_values(
        NAN, NAN, NAN, 1.135211, 1.189061, 1.030995, 0.846785
    )
    assert days_pdf.target_vol.unique().tolist() == approx_values(0.076843)
    # The fifth and sixth position sizes are halved after high-volatility days, and the last is capped.
    assert days_pdf.pos_size.tolist() == approx_values(
        NAN, 1.590920, 1.070491, 0.938219, 0.080183, 0.112299, 2.0
    )


def test_first_breakout_position_is_held_except_on_closing_bar(run):
    positions = (
        to_pandas(run.scored_bars, "timestamp")
        .base_position.to_numpy()
        .reshape(4, 5)
        .tolist()
    )
    assert positions == [
        [0, 1, 1, 0, 1],
        [0, 0, -1, 0, -1],
        [0, 0, 0, 0, 0],
        [0, 1, 1, 0, 1],
    ]


def test_pnl_equity_and_statistics(run):
    equity_pdf = to_pandas(run.equity, "date")
    assert equity_pdf.daily_pnl.tolist() == approx(
        [-0.02482995, 0.00333582, 0, 0.01393471], abs=1e-8
    )
    assert equity_pdf.equity_curve.tolist() == approx(
        [0.97517005, 0.97842304, 0.97842304, 0.99205708], abs=1e-8
    )
    sharpe_by_split = dict(run.statistics.select("split", "sharpe").collect())
    assert sharpe_by_split == approx(
        {"overall": -1.828547, "train": -8.566108, "test": 11.224972}, abs=1e-6
    )


def test_diagnostics(run):
    row = performance.diagnostics(run.daily).first()
    assert (
        row.days_with_entry_rate,
        row.avg_pos_size,
        row.avg_trades_per_day,
    ) == approx((0.75, 0.782675, 2.263801))
    assert (row.pnl_q25, row.pnl_median, row.pnl_q75) == approx(
        (-0.00620749, 0.00166791, 0.00598554), abs=1e-8
    )


def test_overnight_position_is_closed_next_morning(run):
    intents_pdf = to_pandas(
        orders.order_intents(orders.with_target_shares(run.scored_bars)), "timestamp"
    )
    assert [
        f"{row.timestamp:%d %H:%M} {row.side} {row.qty}"
        for row in intents_pdf.itertuples()
    ] == [
        "09 10:00 buy 1",
        "09 16:00 sell 1",
        "09 16:30 buy 1",
        "10 09:30 sell 1",
        "14 10:00 buy 2",
        "14 16:00 sell 2",
        "14 16:30 buy 2",
    ]


def test_next_bar_fill_and_flat_from_close(week):
    equity_df = run_backtest(
        week, replace(SHORT_WINDOW_STRATEGY, next_bar_fill=True, flat_from_close=True)
    ).equity
    assert to_pandas(equity_df, "date").daily_pnl.tolist() == approx(
        [-0.00482083, -0.00018291, 0, 0.00167577], abs=1e-8
    )


def test_equity_is_invariant_to_row_order_duplicates_price_scale_and_other_symbols(
    week, run
):
    scaled_df = week.withColumns(
        {"open": F.col("open") * 4, "close": F.col("close") * 4}
    )
    other_symbol_df = week.withColumns({"symbol": F.lit("aaa"), "close": F.col("open")})
    combined_df = scaled_df.union(other_symbol_df).union(scaled_df).repartition(5)
    assert_same_rows(
        run_backtest(combined_df, SHORT_WINDOW_STRATEGY).equity.where("symbol = 'AAA'"),
        run.equity,
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "string"])
def test_naive_timestamps_are_treated_as_utc(week, kind):
    naive_timestamp = F.convert_timezone(None, F.lit("UTC"), "timestamp").cast(kind)
    assert_same_rows(
        intraday_features(week.withColumn("timestamp", naive_timestamp)),
        intraday_features(week),
    )


def test_unparseable_timestamp_raises(week):
    # Spark wraps the error when several stages fail on it at once.
    with pytest.raises(
        (SparkRuntimeException, Py4JJavaError), match="Not a timestamp: AAA"
    ):
        intraday_features(week.withColumn("timestamp", F.col("symbol"))).collect()


def test_precomputed_features_score_the_same_as_raw_bars(spark, awkward_dir):
    bars_df = read_table(spark, awkward_dir, "minute_bars")
    pandas_style_df = intraday_features(bars_df).fillna(
        NAN, ["close", "open_price", "ret", "move_from_open"]
    )
    assert_same_rows(
        backtest_features(pandas_style_df).scored_bars,
        run_backtest(bars_df).scored_bars,
    )


def test_bars_in_same_precomputed_slot_share_mean_move(week):
    features_df = intraday_features(week).withColumn("minute", F.lit(1))
    daily_moves = (
        to_pandas(features_df, "timestamp").groupby("date").move_from_open.mean()
    )
    scored_pdf = to_pandas(
        backtest_features(features_df, SHORT_WINDOW_STRATEGY).scored_bars, "timestamp"
    )
    assert scored_pdf.avg_move_ext.tolist() == approx(
        daily_moves.rolling(2).mean()[scored_pdf.date].tolist()
    )


def test_daily_pnl_matches_scored_bars_when_close_time_is_in_entry_window(
    spark, awkward_dir
):
    strategy = Strategy(
        k_base=0.8, close_time=time(14, 30), next_bar_fill=True, prior_noise=True
    )
    result = run_backtest(read_table(spark, awkward_dir, "minute_bars"), strategy)
    assert_same_rows(
        result.equity.drop("equity_curve"), performance.daily_pnl(result.scored_bars)
    )


def test_backtest_supports_custom_model(week):
    def score_by_volume(features_df):
        return features_df.select(
            "symbol",
            "timestamp",
            (F.col("ret") * F.col("volume")).alias("strategy_ret_ext"),
        )

    bars_df = week.withColumns({"volume": F.lit(2.0), "venue": F.lit("X")})
    result = backtest_model(
        bars_df.union(bars_df), score_by_volume, SHORT_WINDOW_STRATEGY
    )
    assert result.scored_bars.count() == 35 and set(bars_df.columns) < set(
        result.scored_bars.columns
    )
    assert to_pandas(result.equity, "date").daily_pnl.sum() == approx(2 * -0.03559095)
    assert (
        to_pandas(result.splits, "date").split.tolist() == ["train"] * 5 + ["test"] * 2
    )
    with pytest.raises(ValueError, match="strategy_ret_ext"):
        backtest_model(week, lambda features_df: features_df)


def test_noise_breakout_model_matches_builtin_backtest(week, run):
    result = backtest_model(
        week,
        lambda features_df: noise_breakout(features_df, SHORT_WINDOW_STRATEGY),
        SHORT_WINDOW_STRATEGY,
    )
    assert_same_rows(result.scored_bars.drop("open"), run.scored_bars)
    assert_same_rows(result.equity, run.equity)
    assert_same_rows(result.statistics, run.statistics)


def test_compare_strategies_matches_individual_backtests(week):
    other_strategy = replace(
        SHORT_WINDOW_STRATEGY,
        rv_window=2,
        noise_window=3,
        train_ratio=0.5,
        cost_bps=9.0,
        prior_noise=True,
    )
    equity_df = compare_strategies(
        week, {"short": SHORT_WINDOW_STRATEGY, "other": other_strategy}
    ).equity
    assert_same_rows(
        equity_df.where("variant = 'other'").drop("variant"),
        run_backtest(week, other_strategy).equity,
    )
    with pytest.raises(ValueError, match="zone"):
        compare_strategies(
            week,
            {
                "utc": SHORT_WINDOW_STRATEGY,
                "local": replace(SHORT_WINDOW_STRATEGY, zone="America/New_York"),
            },
        )


def test_error_lists_all_missing_columns(week):
    with pytest.raises(ValueError, match="minute, ret$"):
        backtest_features(intraday_features(week).drop("ret", "minute"))
    with pytest.raises(ValueError, match="open, close$"):
        run_backtest(week.select("symbol", "timestamp"))


def test_train_test_split_uses_floating_point_arithmetic(spark):
    days_df = spark.range(90).selectExpr(
        "'AAA' AS symbol", "date_from_unix_date(id) AS date"
    )
    assert (
        regime.with_split(days_df, Strategy(train_ratio=0.7))
        .where("split = 'train'")
        .count()
        == 62
    )


def test_equity_keeps_compounding_below_zero(spark):
    rows = [
        ("AAA", date(2025, 1, 1) + timedelta(n), pnl)
        for n, pnl in enumerate([0.1, -0.5, -2.0, 0.5])
    ]
    equity_df = performance.with_equity(
        create_literal_df(spark, rows, "symbol string, date date, daily_pnl double")
    )
    assert to_pandas(equity_df, "date").equity_curve.tolist() == approx(
        [1.1, 0.55, -0.55, -0.825]
    )
    episode = performance.drawdown_episodes(equity_df).first()
    assert (episode.n_days, episode.depth, episode.recovery_date) == (
        3,
        approx(1.75),
        None,
    )


def test_shares_are_rounded_half_to_even(spark):
    positions_df = create_literal_df(
        spark,
        [(0.5,), (1.5,), (2.5,), (-0.5,), (-1.5,), (None,)],
        "position_ext double",
    )
    assert [
        row.target_shares for row in orders.with_target_shares(positions_df).collect()
    ] == [0, 2, 2, 0, -2, None]


@pytest.mark.parametrize(
    "setting", [{"k_base": 0}, {"lam": NAN}, {"rv_window": 1}, {"train_ratio": 70}]
)
def test_strategy_rejects_invalid_parameters(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Strategy(**setting)


def test_parameter_grid_deduplicates_and_rejects_invalid_values():
    assert ParameterGrid(k_base=[2.0, 1.0, 2.0]).k_base == (1.0, 2.0)
    for values in ([], [10, 0]):
        with pytest.raises(ValueError, match="noise_window"):
            ParameterGrid(noise_window=values)
