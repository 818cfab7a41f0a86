"""Bar-level DuckDB SQL reference implementation of the model, without the Spark plans' optimisations."""

from daybreak.queries.market_data_sql import CLEAN_BARS
from daybreak.strategy import STANDARD, Strategy

TRAIN_MEDIAN = (
    "median(CASE WHEN split = 'train' THEN prev_rv END) OVER (PARTITION BY symbol)"
)

NUMERIC_PARAMS = ("k_base", "lam", "train_ratio", "max_size", "cost_bps")
WINDOW_PARAMS = ("rv_window", "noise_window")


def build_stage_ctes(
    bars_sql: str = CLEAN_BARS,
    strategy: Strategy = STANDARD,
    settings: str = "",
    target_vol: str = TRAIN_MEDIAN,
) -> str:
    """Build the CTEs for every model stage from `features` to `equity`.

    Args:
        bars_sql: Query returning cleaned bars. Its `symbol` column may be any key that identifies a run.
        settings: Query returning the seven parameters for each `symbol`. Defaults to the values in `strategy`.
        target_vol: SQL expression for the target volatility, evaluated on each row of `regime`.
    """
    param_exprs = [
        f"'{getattr(strategy, name)}'::DOUBLE AS {name}" for name in NUMERIC_PARAMS
    ]
    param_exprs += [f"{getattr(strategy, name)} AS {name}" for name in WINDOW_PARAMS]
    settings = settings or f"SELECT DISTINCT symbol, {', '.join(param_exprs)} FROM bars"
    noise_lag = int(strategy.prior_noise)
    return f"""
    bars AS ({bars_sql}), settings AS ({settings}), clocked AS (
        SELECT *, timezone('{strategy.zone}', timezone('UTC', timestamp)) AS wall, wall::DATE AS date FROM bars
    ), features AS (
        SELECT symbol, timestamp, date, strftime(wall, '%H:%M:%S') AS time, row_number() OVER whole_day AS minute,
            close, first_value(open IGNORE NULLS) OVER whole_day AS open_price,
            ln(close) - ln(lag(close) OVER (PARTITION BY symbol ORDER BY timestamp)) AS ret,
            abs(close / open_price - 1) AS move_from_open
        FROM clocked
        WINDOW whole_day AS (
            PARTITION BY symbol, date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ), volatility AS (
        SELECT *, lag(daily_rv) OVER (PARTITION BY symbol ORDER BY date) AS prev_rv
        FROM (SELECT symbol, date, stddev_samp(ret) * sqrt(390) AS daily_rv FROM features GROUP BY 1, 2)
    ), regime AS (
        SELECT *, CASE WHEN count(prev_rv) OVER recent = rv_window THEN avg(prev_rv) OVER recent END AS rv_roll_mean,
            CASE WHEN count(prev_rv) OVER recent = rv_window THEN stddev_samp(prev_rv) OVER recent END AS rv_roll_sd,
            (prev_rv - rv_roll_mean) / (rv_roll_sd + 1e-8) AS vol_zscore, k_base * exp(lam * vol_zscore) AS k_adaptive,
            CASE WHEN row_number() OVER recent <= floor(count(*) OVER (PARTITION BY symbol) * train_ratio)
                THEN 'train' ELSE 'test' END AS split
        FROM volatility JOIN settings USING (symbol)
        WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS (rv_window - 1) PRECEDING)
    ), sizing AS (
        SELECT *, CASE WHEN {strategy.unit_size} THEN 1 WHEN target_vol + prev_rv IS NOT NULL
            THEN least(target_vol / (prev_rv + 1e-8), max_size) * if(prev_rv > 2 * target_vol, 0.5, 1) END AS pos_size
        FROM (SELECT *, {target_vol} AS target_vol FROM regime)
    ), noise AS (
        SELECT features.*, CASE WHEN count(move_from_open) OVER slot = noise_window
            THEN avg(move_from_open) OVER slot END AS avg_move_ext
        FROM features JOIN settings USING (symbol)
        WINDOW slot AS (PARTITION BY symbol, minute ORDER BY date
            ROWS BETWEEN (noise_window - 1 + {noise_lag}) PRECEDING AND {noise_lag} PRECEDING)
    ), banded AS (
        SELECT *, open_price * (1 + k_adaptive * avg_move_ext) AS upper_ext,
            open_price * (1 - k_adaptive * avg_move_ext) AS lower_ext,
            CASE WHEN time NOT BETWEEN '10:00:00' AND '15:30:00' THEN NULL
                WHEN close > upper_ext THEN 1e0 WHEN close < lower_ext THEN -1e0 END AS raw_signal
        FROM noise JOIN sizing USING (symbol, date)
        WHERE k_adaptive IS NOT NULL AND avg_move_ext IS NOT NULL
    ), signals AS (
        SELECT *, CASE WHEN count(raw_signal) OVER so_far = 1 THEN raw_signal END AS first_signal,
            CASE WHEN time {'>=' if strategy.flat_from_close else '='} '16:00:00' THEN 0
                ELSE coalesce(first_value(raw_signal IGNORE NULLS) OVER so_far, 0) END AS base_position,
            base_position * pos_size + 0e0 AS position_ext
        FROM banded
        WINDOW so_far AS (PARTITION BY symbol, date ORDER BY timestamp ROWS UNBOUNDED PRECEDING)
    ), scored AS (
        SELECT *, lag(position_ext, 1, 0 * pos_size) OVER (PARTITION BY symbol, date ORDER BY timestamp) AS held_before,
            abs(position_ext - held_before) AS trade_ext, trade_ext * (cost_bps / 10000) AS cost_ext,
            {'held_before' if strategy.next_bar_fill else 'position_ext'} * ret - cost_ext + 0e0 AS strategy_ret_ext
        FROM signals
    ), daily AS (
        SELECT symbol, date, split, vol_zscore, pos_size, target_vol, count(*) AS n_bars,
            max(first_signal) AS direction, coalesce(sum(trade_ext), 0) AS turnover,
            coalesce(sum(strategy_ret_ext), 0) AS daily_pnl
        FROM scored
        GROUP BY ALL
    ), equity AS (
        SELECT *, product(1 + daily_pnl) OVER (PARTITION BY symbol ORDER BY date) AS equity_curve FROM daily
    )
    """


MODEL_CTES = f"WITH {build_stage_ctes()}"

INTRADAY_FEATURES = f"{MODEL_CTES} SELECT * FROM features"

VOLATILITY_REGIME = f"""
{MODEL_CTES} SELECT symbol, date, daily_rv, prev_rv, rv_roll_mean, rv_roll_sd, vol_zscore, k_adaptive, split FROM regime
"""

POSITION_SIZING = f"{MODEL_CTES} SELECT symbol, date, split, prev_rv, target_vol, pos_size FROM sizing"

POINT_IN_TIME_SIZING = f"""
WITH {build_stage_ctes(target_vol="median(prev_rv) OVER (PARTITION BY symbol ORDER BY date)")}
SELECT symbol, date, count(prev_rv) OVER (PARTITION BY symbol ORDER BY date) AS n_known, target_vol, pos_size
FROM sizing
"""

OVERNIGHT_GAP_VOLATILITY = f"""
{MODEL_CTES}
SELECT symbol, date, max(ret) FILTER (minute = 1) AS gap_ret, stddev_samp(ret) * sqrt(390) AS daily_rv,
    stddev_samp(ret) FILTER (minute > 1) * sqrt(390) AS intraday_rv,
    gap_ret * gap_ret / nullif(sum(ret * ret), 0) AS gap_share
FROM features
GROUP BY 1, 2
"""

NOISE_PROFILE = f"{MODEL_CTES} SELECT symbol, date, minute, move_from_open AS move, avg_move_ext FROM noise"

CLOCK_SLOT_NOISE = f"""
{MODEL_CTES}, slots AS (
    SELECT symbol, date, hour(timestamp) * 2 + minute(timestamp) // 30 AS slot, count(*) AS n_bars,
        avg(move_from_open) AS move
    FROM features
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN count(move) OVER recent = 15 THEN avg(move) OVER recent END AS avg_move_ext
FROM slots
WINDOW recent AS (PARTITION BY symbol, slot ORDER BY date ROWS 14 PRECEDING)
"""

BANDED_BARS = f"""
{MODEL_CTES}
SELECT symbol, timestamp, date, minute, close, open_price, vol_zscore, k_adaptive, pos_size, avg_move_ext,
    upper_ext, lower_ext
FROM banded
"""

BREAKOUT_SIGNALS = f"""
{MODEL_CTES} SELECT symbol, timestamp, date, time, raw_signal, first_signal, base_position, position_ext FROM signals
"""

SCORED_BARS = f"""
{MODEL_CTES}
SELECT symbol, timestamp, date, split, ret, pos_size, first_signal, position_ext, trade_ext, cost_ext, strategy_ret_ext
FROM scored
"""

SIGNAL_COUNTS = f"""
{MODEL_CTES}
SELECT symbol, count(*) AS n_scored_bars, count(raw_signal) AS n_raw_signals, count(first_signal) AS n_entries,
    count(*) FILTER (base_position <> 0) AS n_base_bars, count(*) FILTER (position_ext <> 0) AS n_sized_bars
FROM signals
GROUP BY 1
"""

SCORED_BAR_PREVIEW = f"""
{MODEL_CTES}, sections AS (
    SELECT *, 'first_signals' AS section, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS seq
    FROM scored WHERE raw_signal IS NOT NULL QUALIFY seq <= 20
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS seq
    FROM scored QUALIFY seq <= 5
)
SELECT symbol, section, seq, timestamp, close, upper_ext, lower_ext, raw_signal, first_signal, base_position,
    position_ext, strategy_ret_ext
FROM sections
"""
