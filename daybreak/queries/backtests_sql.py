"""DuckDB reference SQL for the backtest queries."""

from dataclasses import replace

from daybreak.queries import market_data_sql as market
from daybreak.queries.model_sql import build_stage_ctes
from daybreak.queries.performance_sql import (
    RUN_METRICS_CTE,
    SPLIT_STATISTICS_CTES,
    build_sharpe_sql,
)
from daybreak.strategy import EXCHANGE_TIME, STANDARD, TRADABLE, Strategy


def build_equity_sql(
    bars_sql: str = market.CLEAN_BARS, strategy: Strategy = STANDARD
) -> str:
    """Build a query that computes daily PnL and equity from the bars selected by `bars_sql`."""
    return f"WITH {build_stage_ctes(bars_sql, strategy)} SELECT symbol, date, split, daily_pnl, equity_curve FROM equity"


DAILY_PNL_EQUITY = build_equity_sql()

BACKTEST_REPORT = build_equity_sql(
    f"FROM ({market.CLEAN_BARS}) WHERE timestamp BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2026-04-02'"
)

EXCHANGE_TIME_BACKTEST = build_equity_sql(strategy=EXCHANGE_TIME)

TRADABLE_BACKTEST = build_equity_sql(strategy=TRADABLE)

TICK_BACKTEST = build_equity_sql(market.TICKS_TO_MINUTE_BARS)

CSV_BACKTEST_REPORT = f"""
WITH {build_stage_ctes(market.CSV_BAR_SCAN)}, {SPLIT_STATISTICS_CTES} SELECT * EXCLUDE (win_rate) FROM by_split
"""

STRATEGY_DIAGNOSTICS = f"""
WITH {build_stage_ctes(market.CSV_BAR_SCAN, Strategy(cost_bps=2))}, {RUN_METRICS_CTE}, quartiles AS (
    SELECT symbol, count(*) AS n_days, quantile_cont(daily_pnl, 0.25) AS pnl_q25, median(daily_pnl) AS pnl_median,
        quantile_cont(daily_pnl, 0.75) AS pnl_q75
    FROM daily
    GROUP BY 1
)
SELECT * FROM quartiles JOIN metrics USING (symbol)
"""

INTRADAY_TIMEFRAMES = f"""
SELECT * REPLACE (struct_pack(width_minutes, symbol) AS symbol) FROM ({market.BARS_AT_TIMEFRAMES})
WHERE width_minutes < 1440
"""

TIMEFRAME_BACKTESTS = f"""
WITH {build_stage_ctes(INTRADAY_TIMEFRAMES)}, {SPLIT_STATISTICS_CTES}
SELECT unnest(symbol), * EXCLUDE (symbol, win_rate) FROM by_split
"""

RULE_OVERRIDES = {
    "default": {},
    "fixed_band": {"lam": 0},
    "unit_size": {"unit_size": True},
    "prior_noise": {"prior_noise": True},
    "flat_from_close": {"flat_from_close": True},
    "next_bar_fill": {"next_bar_fill": True},
}

RULE_ABLATION = " UNION ALL ".join(f"""(
    WITH {build_stage_ctes(strategy=replace(STANDARD, **overrides))}
    SELECT symbol, '{variant}' AS variant, count(*) AS n_days, count(direction) AS n_entries,
        sum(daily_pnl) AS net_return, {build_sharpe_sql()} AS sharpe
    FROM daily
    GROUP BY 1
    )""" for variant, overrides in RULE_OVERRIDES.items())

VALID_REQUESTS = """
SELECT * FROM (
    SELECT request_id AS symbol, requests.symbol AS wanted, timezone('UTC', start_at) AS start_at,
        timezone('UTC', end_at) AS end_at, coalesce(k_base, 2) AS k_base, coalesce(lam, 0.15) AS lam,
        coalesce(rv_window, 20) AS rv_window, coalesce(noise_window, 15) AS noise_window,
        coalesce(train_ratio, 0.7) AS train_ratio, coalesce(max_size, 2) AS max_size, coalesce(cost_bps, 2) AS cost_bps
    FROM backtest_requests AS requests
)
WHERE isfinite(k_base) AND isfinite(lam) AND isfinite(max_size) AND isfinite(cost_bps) AND k_base > 0 AND max_size > 0
    AND rv_window >= 2 AND noise_window >= 1 AND cost_bps >= 0 AND train_ratio BETWEEN 0 AND 1
    AND coalesce(end_at >= start_at, true)
"""

REQUESTED_BARS = f"""
SELECT requests.symbol, timestamp, open, close
FROM ({VALID_REQUESTS}) AS requests JOIN ({market.CLEAN_BARS}) AS archive ON wanted = archive.symbol
WHERE coalesce(timestamp >= start_at, true) AND coalesce(timestamp <= end_at, true)
"""

REQUESTED_BACKTESTS = f"""
WITH {build_stage_ctes(REQUESTED_BARS, settings=VALID_REQUESTS)}, results AS (
    SELECT symbol AS request_id, count(*) AS n_days, sum(daily_pnl) AS net_return,
        arg_max(equity_curve, date) AS final_equity, {build_sharpe_sql()} AS sharpe,
        {build_sharpe_sql("CASE WHEN split = 'test' THEN daily_pnl END")} AS test_sharpe
    FROM equity
    GROUP BY 1
)
SELECT request_id, symbol, CASE WHEN request_id NOT IN (SELECT symbol FROM settings) THEN 'invalid'
        WHEN n_days IS NULL THEN 'no_result' ELSE 'ok' END AS status,
    n_days, net_return, final_equity, sharpe, test_sharpe
FROM backtest_requests LEFT JOIN results USING (request_id)
"""

INITIAL_LOAD_BARS = (
    f"FROM ({market.CLEAN_BARS}) WHERE timestamp < TIMESTAMP '2026-03-01'"
)

INCREMENTAL_BACKTEST = f"""
WITH frozen AS (WITH {build_stage_ctes(INITIAL_LOAD_BARS)} SELECT DISTINCT symbol, target_vol FROM sizing),
{build_stage_ctes(target_vol="(SELECT frozen.target_vol FROM frozen WHERE frozen.symbol = regime.symbol)")}
SELECT symbol, date, (1 + (date >= DATE '2026-03-01')::INT + (date >= DATE '2026-04-01')::INT)::BIGINT AS load_no,
    target_vol, daily_pnl, equity_curve
FROM equity
"""

REVISION_PNL_IMPACT = f"""
SELECT symbol, date,
    CASE WHEN earlier.daily_pnl IS NULL THEN 'added' WHEN later.daily_pnl IS NULL THEN 'removed' ELSE 'restated' END
        AS change,
    earlier.daily_pnl AS old_pnl, later.daily_pnl AS new_pnl
FROM ({DAILY_PNL_EQUITY}) AS earlier FULL JOIN ({build_equity_sql(market.BAR_STORE_UPSERT)}) AS later USING (symbol, date)
WHERE coalesce(abs(earlier.daily_pnl - later.daily_pnl) > 1e-10, true)
"""

ADJUSTED_BARS = f"""
WITH raw AS ({market.CLEAN_BARS}), actions AS (
    SELECT DISTINCT *, timezone('UTC', timezone('America/New_York', effective_date::TIMESTAMP)) AS effective_at
    FROM corporate_actions
), factors AS (
    SELECT actions.symbol, effective_at, if(isfinite(split_ratio) AND split_ratio > 0, 1 / split_ratio, 1)
        * if(dividend > 0 AND dividend < close, 1 - dividend / close, 1) AS factor
    FROM actions ASOF LEFT JOIN (FROM raw WHERE close IS NOT NULL) AS priced
        ON actions.symbol = priced.symbol AND effective_at > timestamp
)
SELECT raw.symbol, timestamp, coalesce(product(factor ORDER BY effective_at DESC, factor), 1) AS price_factor,
    any_value(open) * price_factor AS open, any_value(close) * price_factor AS close
FROM raw LEFT JOIN factors ON raw.symbol = factors.symbol AND timestamp < effective_at
GROUP BY 1, 2
"""

SPLIT_ADJUSTED_BACKTEST = f"""
WITH last_bars AS (
    SELECT symbol, timestamp::DATE AS date, arg_max(price_factor, timestamp) AS price_factor
    FROM ({ADJUSTED_BARS})
    GROUP BY 1, 2
)
SELECT symbol, date, adjusted.split, price_factor, adjusted.daily_pnl, adjusted.equity_curve,
    plain.daily_pnl AS unadjusted_pnl, abs(adjusted.daily_pnl - plain.daily_pnl) > 1e-10 AS changed
FROM ({build_equity_sql(ADJUSTED_BARS)}) AS adjusted
JOIN ({DAILY_PNL_EQUITY}) AS plain USING (symbol, date)
JOIN last_bars USING (symbol, date)
"""

CUSTOM_STRATEGY_BACKTEST = f"""
WITH {build_stage_ctes()}, levels AS (
    SELECT symbol, date, lag(max(high)) OVER days AS top, lag(min(low)) OVER days AS bottom,
        lag(median(volume)) OVER days AS usual
    FROM clocked
    GROUP BY 1, 2
    WINDOW days AS (PARTITION BY symbol ORDER BY date)
), breaches AS (
    SELECT symbol, timestamp, date, time, ret, CASE WHEN time BETWEEN '10:00:00' AND '15:30:00' AND volume > usual
        THEN CASE WHEN bars.close > top THEN 1e0 WHEN bars.close < bottom THEN -1e0 END END AS signal
    FROM features JOIN bars USING (symbol, timestamp) JOIN levels USING (symbol, date)
    WHERE top + bottom + usual IS NOT NULL
), positions AS (
    SELECT *, if(time = '16:00:00', 0, coalesce(first_value(signal IGNORE NULLS) OVER so_far, 0)) AS position_ext
    FROM breaches
    WINDOW so_far AS (PARTITION BY symbol, date ORDER BY timestamp)
), net AS (
    SELECT *, position_ext * ret - abs(position_ext - lag(position_ext, 1, 0) OVER day) / 10000 AS strategy_ret_ext
    FROM positions
    WINDOW day AS (PARTITION BY symbol, date ORDER BY timestamp)
)
SELECT symbol, timestamp, date, split, {market.VALUE_COLUMNS}, position_ext, strategy_ret_ext,
    coalesce(sum(strategy_ret_ext) OVER (PARTITION BY symbol, date), 0) AS daily_pnl
FROM net JOIN bars USING (symbol, timestamp) JOIN regime USING (symbol, date)
"""
