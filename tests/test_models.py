"""Tests for the statistical models against brute-force references and synthetic data with known parameters."""

import math
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from daybreak.jobs import training
from daybreak.models import (
    bootstrap,
    entry_wins,
    hidden_states,
    session_types,
    volatility_forecast,
)
from daybreak.queries import research
from daybreak.queries.model_sql import MODEL_CTES
from daybreak.sources.storage import create_literal_df
from daybreak.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql, to_pandas


@pytest.fixture
def bars(spark, awkward_dir):
    return read_table(spark, awkward_dir, "minute_bars")


def query_model(data_dir: str, select_sql: str) -> pd.DataFrame:
    return to_pandas(run_sql(f"{MODEL_CTES} {select_sql}", data_dir), "symbol", "date")


def test_bootstrap_interval_matches_larger_resample(spark, awkward_dir):
    actual = to_pandas(research.sharpe_bootstrap(spark, awkward_dir), "symbol")
    daily = query_model(
        awkward_dir, "FROM daily QUALIFY count(*) OVER (PARTITION BY symbol) >= 20"
    )
    assert actual.symbol.tolist() == daily.symbol.unique().tolist()
    for row in actual.itertuples():
        pnl = daily.daily_pnl[daily.symbol == row.symbol]
        assert row.n_days == len(pnl)
        if pnl.nunique() == 1:
            assert (row.sharpe, row.sharpe_low, row.sharpe_high, row.prob_positive) == (
                0,
                0,
                0,
                0,
            )
            continue
        resamples = pd.DataFrame(
            np.random.default_rng(9).choice(pnl, (len(pnl), 30_000))
        )
        ratios = (resamples.mean() / resamples.std() * math.sqrt(252)).fillna(0)
        assert row.sharpe == approx(pnl.mean() / pnl.std() * math.sqrt(252))
        assert (
            ratios.quantile(0.02) - 1e-9
            <= row.sharpe_low
            <= ratios.quantile(0.08) + 1e-9
        )
        assert (
            ratios.quantile(0.92) - 1e-9
            <= row.sharpe_high
            <= ratios.quantile(0.98) + 1e-9
        )
        assert row.prob_positive == approx((ratios > 0).mean(), abs=0.06)


def test_sharpe_ratio_is_zero_for_constant_samples():
    assert bootstrap.sharpe_ratios(np.full((1, 21), 0.1)).tolist() == [0]


def compute_reference_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    long_run_variance = variance = sum(ret * ret for ret in returns) / len(returns)
    log_likelihood = 0.0
    for ret in returns:
        log_likelihood -= 0.5 * (math.log(variance) + ret * ret / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret * ret + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_garch_likelihood_matches_or_exceeds_grid_search(spark, awkward_dir):
    actual = to_pandas(research.garch_volatility_fit(spark, awkward_dir), "symbol")
    returns_sql = "SELECT symbol, date, ln(arg_max(close, timestamp) / max(open_price)) AS r FROM features GROUP BY 1, 2"
    series = (
        query_model(awkward_dir, returns_sql).dropna().groupby("symbol").r.agg(list)
    )
    assert actual.symbol.tolist() == [
        symbol
        for symbol, returns in series.items()
        if len(returns) >= 30 and any(returns)
    ]
    for row in actual.itertuples():
        returns = series[row.symbol]
        assert row.n_sessions == len(returns)
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.999
        assert (row.log_likelihood, row.next_vol) == approx(
            compute_reference_garch(returns, row.alpha, row.beta)
        )
        grid_max = max(
            compute_reference_garch(returns, a / 50, b / 50)[0]
            for a in range(50)
            for b in range(50 - a)
        )
        assert row.log_likelihood >= grid_max - 1e-7


def test_forward_backward_matches_path_enumeration():
    log_vols = np.array([[0.1], [1.2], [0.9], [-0.3], [0.4], [1.5], [0.0]])
    means = np.array([0.0, 1.0])
    variance = 0.3
    transition = np.array([[0.9, 0.1], [0.3, 0.7]])
    emission = np.exp(-((log_vols - means) ** 2) / (2 * variance))

    def compute_posterior(n: int) -> np.ndarray:
        paths = np.array(list(product((0, 1), repeat=n)))
        weights = emission[np.arange(n), paths].prod(axis=1) * transition[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        return weights @ paths / weights.sum()

    filtered, smoothed, transition_counts = hidden_states.forward_backward(
        emission, transition
    )
    assert smoothed[:, 1] == approx(compute_posterior(7))
    assert filtered[:, 1] == approx([compute_posterior(n)[-1] for n in range(1, 8)])
    assert transition_counts.sum(axis=1) == approx(smoothed[:-1].sum(axis=0))


def test_hmm_recovers_simulated_states_despite_outliers():
    rng = np.random.default_rng(5)
    is_turbulent = np.cumsum(rng.random(1500) < 0.04) % 2 == 1
    volatility = np.where(is_turbulent, 0.025, 0.01) * rng.lognormal(0, 0.3, 1500)
    volatility[::200] = 5.0
    fit = hidden_states.fit_states(volatility)
    assert (
        fit["converged"]
        and ((fit["prob_turbulent"] > 0.5) == is_turbulent).mean() > 0.97
    )
    assert ((fit["prob_turbulent_next"][:-1] > 0.5) == is_turbulent[1:]).mean() > 0.9
    assert (fit["calm_vol"], fit["turbulent_vol"]) == approx((0.01, 0.025), rel=0.05)
    assert (fit["prob_calm_to_turbulent"], fit["prob_turbulent_to_calm"]) == approx(
        (0.04, 0.04), abs=0.02
    )


def test_every_session_has_state_or_skip_reason(spark, awkward_dir):
    sessions = to_pandas(
        research.hidden_volatility_states(spark, awkward_dir), "symbol", "date"
    )
    assert sessions[["symbol", "date"]].equals(
        query_model(awkward_dir, "FROM regime")[["symbol", "date"]]
    )
    assert (sessions.state.isna() == sessions.reason.notna()).all()
    assert set(sessions.query("symbol in ('YOUNG', 'FLAT')").reason) == {
        "too_few_sessions",
        "no_volatility",
    }
    actual = sessions.dropna(subset="converged", ignore_index=True)
    days = query_model(
        awkward_dir,
        "FROM regime WHERE daily_rv > 0 QUALIFY count(*) OVER (PARTITION BY symbol) >= 30",
    )
    assert actual[["symbol", "date"]].equals(days[["symbol", "date"]])
    fits = [
        hidden_states.fit_states(group.daily_rv.to_numpy())
        for _, group in days.groupby("symbol")
    ]
    expected = [fit["prob_turbulent"] for fit in fits]
    assert actual.prob_turbulent.tolist() == approx(
        np.concatenate(expected).tolist(), abs=1e-6
    )
    assert ((actual.state == "turbulent") == (actual.prob_turbulent > 0.5)).all()
    assert (actual.calm_vol <= actual.turbulent_vol).all()


def test_volatility_forecast_matches_least_squares_on_train_split(
    spark, bars, awkward_dir, tmp_path
):
    days = query_model(awkward_dir, "FROM regime")
    days["week"] = days.groupby("symbol").prev_rv.transform(
        lambda rv: rv.rolling(5).apply(np.mean, raw=True)
    )
    feature_cols = ["prev_rv", "week", "rv_roll_mean"]
    days = days[(days[feature_cols] > 0).all(axis=1)]
    design = np.column_stack([np.ones(len(days)), np.log(days[feature_cols])])
    is_train = (days.split == "train") & (days.daily_rv > 0)
    weights = np.linalg.lstsq(design[is_train], np.log(days.daily_rv[is_train]))[0]

    result = training.train_volatility_forecast(bars, str(tmp_path))
    assert to_pandas(result.table, "symbol", "date").forecast_rv.tolist() == approx(
        np.exp(design @ weights), rel=1e-9
    )
    assert [
        row.weight
        for row in spark.read.parquet(f"{tmp_path}/volatility_model").collect()
    ] == approx(weights)
    test_errors = result.reports["forecast_errors"].where("split = 'test'").first()
    assert test_errors.forecast_rv_error < test_errors.prev_rv_error


def test_collinear_features_produce_no_forecast(spark):
    base_rv = F.col("id") + 1.0
    rv_cols = {
        "daily_rv": base_rv % 7 + 1,
        "prev_rv": base_rv,
        "week_rv": base_rv * base_rv,
        "rv_roll_mean": base_rv % 5 + 1,
    }
    constant_cols = {
        "symbol": F.lit("A"),
        "date": F.lit(date(2026, 1, 5)),
        "split": F.lit("train"),
    }
    df = spark.range(50).withColumns(constant_cols | rv_cols)
    assert volatility_forecast.fit_volatility_model(df) is None
    assert volatility_forecast.forecast_volatility(df, None).isEmpty()


def test_win_probabilities_match_newtons_method(spark, bars, awkward_dir, tmp_path):
    trades = query_model(
        awkward_dir,
        """SELECT symbol, date, daily.split, daily_pnl > 0 AS won, direction, daily.vol_zscore,
            coalesce(daily.pos_size, 0), hour(timestamp) * 60 + minute(timestamp), move_from_open / avg_move_ext
        FROM scored JOIN daily USING (symbol, date) WHERE first_signal IS NOT NULL""",
    )
    features = trades.iloc[:, 4:]
    is_train = (trades.split == "train").to_numpy()
    design = np.column_stack(
        [
            np.ones(len(trades)),
            (features - features[is_train].mean()) / features[is_train].std(ddof=0),
        ]
    )
    x = design[is_train]
    y = trades.won[is_train]
    penalty = np.diag([0] + [0.01] * 5)
    weights = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(x) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + penalty @ weights)

    result = training.train_entry_win_model(bars, str(tmp_path))
    actual = to_pandas(result.table, "symbol", "date")
    assert actual.iloc[:, :4].equals(trades.iloc[:, :4])
    assert actual.win_probability.tolist() == approx(
        1 / (1 + np.exp(-design @ weights)), abs=1e-9
    )
    assert [
        row.weight
        for row in spark.read.parquet(f"{tmp_path}/entry_win_model").collect()
    ] == approx(weights)
    train_losses = result.reports["log_losses"].where("split = 'train'").first()
    assert train_losses.model_log_loss < train_losses.win_rate_log_loss


def test_single_class_training_data_produces_no_model(spark):
    schema = "split string, won boolean, " + ", ".join(
        f"{name} double" for name in entry_wins.FEATURE_COLUMNS
    )
    rows = [
        ("train", True, *[1.0] * 5),
        ("train", True, *[2.0] * 5),
        ("test", False, *[3.0] * 5),
    ]
    assert entry_wins.fit_win_model(create_literal_df(spark, rows, schema)) is None


def test_session_clustering_is_converged_and_near_optimal(
    spark, bars, awkward_dir, tmp_path
):
    result = training.train_session_types(bars, str(tmp_path))
    actual = to_pandas(result.table, "symbol", "date")
    features_sql = f"""
    {MODEL_CTES}
    SELECT symbol, date, vol_zscore, ln(daily_rv / prev_rv) AS vol_change, abs(sum(ret)) / sum(abs(ret)) AS trendiness
    FROM regime JOIN features USING (symbol, date)
    WHERE vol_zscore IS NOT NULL AND daily_rv > 0 AND prev_rv > 0
    GROUP BY ALL
    """
    assert_same_rows(result.table.drop("cluster"), run_sql(features_sql, awkward_dir))

    features = actual[list(session_types.INPUTS)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in np.unique(labels)
            ]
        )

    def compute_kmeans_cost(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = (
            ((points - initial_centroids[:, np.newaxis]) ** 2)
            .sum(axis=2)
            .argmin(axis=0)
        )
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=0)
        return compute_squared_distances(labels).min(axis=0).sum()

    distances = compute_squared_distances(actual.cluster.to_numpy())
    assert actual.groupby("cluster").vol_change.mean().sort_values().index.tolist() == [
        0,
        1,
        2,
        3,
    ]
    assert (distances.argmin(axis=0) == actual.cluster).mean() >= 0.99
    assert distances[actual.cluster, actual.index].sum() <= 1.02 * min(
        map(compute_kmeans_cost, range(40))
    )
    assert (
        to_pandas(result.reports["clusters"], "cluster").n_sessions.tolist()
        == np.bincount(actual.cluster).tolist()
    )

    repartitioned_df = (
        spark.read.parquet(f"{tmp_path}/session_traits")
        .drop("daily_pnl")
        .repartition(7)
    )
    assert_same_rows(session_types.cluster_sessions(repartitioned_df), result.table)


@pytest.mark.parametrize(
    ("changes", "clusters"),
    [
        ([0.0, 1e-3, 2e-3, 50.0], [0, 1, 2, 3]),
        ([1.0, 1.0, 2.0], [0, 0, 1]),
        ([3.0, 3.0], [0, 0]),
    ],
)
def test_small_input_gets_one_cluster_per_distinct_session(spark, changes, clusters):
    rows = [(0.0, change, 0.5) for change in changes]
    features_df = create_literal_df(
        spark, rows, "vol_zscore double, vol_change double, trendiness double"
    )
    assert (
        to_pandas(
            session_types.cluster_sessions(features_df), "vol_change"
        ).cluster.tolist()
        == clusters
    )
