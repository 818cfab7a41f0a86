"""DuckDB SQL reference implementations of the performance queries."""

from daybreak.queries.market_data_sql import CLEAN_BARS
from daybreak.queries.model_sql import MODEL_CTES, build_stage_ctes


def build_sharpe_sql(pnl_col: str = "daily_pnl") -> str:
    """Build an aggregate expression for the annualised Sharpe ratio."""
    return f"coalesce(avg({pnl_col}) * 252 / nullif(stddev_samp({pnl_col}) * sqrt(252), 0), 0)"


LABELLED_DAYS_CTE = """
labelled AS (
    SELECT labels.*, daily_pnl
    FROM (SELECT DISTINCT symbol, unnest(['overall', 'train', 'test']) AS split FROM daily) AS labels
    LEFT JOIN daily ON labels.symbol = daily.symbol AND labels.split IN ('overall', daily.split)
)
"""

SPLIT_STATISTICS_CTES = f"""
{LABELLED_DAYS_CTE}, by_split AS (
    SELECT symbol, split, count(daily_pnl) AS n_days, avg(daily_pnl) AS mean_daily, stddev_samp(daily_pnl) AS std_daily,
        mean_daily * 252 AS ann_return, std_daily * sqrt(252) AS ann_vol, {build_sharpe_sql()} AS sharpe,
        avg((daily_pnl > 0)::INT) AS win_rate
    FROM labelled
    GROUP BY 1, 2
)
"""

RUN_METRICS_CTE = """
metrics AS (
    SELECT symbol, count(direction) / count(*) AS days_with_entry_rate, any_value(bar_size) AS avg_pos_size,
        sum(daily_pnl) AS net_strategy_return, avg(turnover) AS avg_trades_per_day,
        avg(daily_pnl) AS overall_mean_daily_pnl, stddev_samp(daily_pnl) AS overall_std_daily_pnl,
        min(daily_pnl) AS overall_min_daily_pnl, max(daily_pnl) AS overall_max_daily_pnl,
        avg((daily_pnl > 0)::INT) AS overall_win_rate,
        avg(daily_pnl) FILTER (split = 'train') AS train_mean_daily_pnl,
        avg(daily_pnl) FILTER (split = 'test') AS test_mean_daily_pnl,
        avg((daily_pnl > 0)::INT) FILTER (split = 'train') AS train_win_rate,
        avg((daily_pnl > 0)::INT) FILTER (split = 'test') AS test_win_rate,
        min(daily_pnl) FILTER (split = 'train') AS train_worst_day,
        max(daily_pnl) FILTER (split = 'train') AS train_best_day,
        min(daily_pnl) FILTER (split = 'test') AS test_worst_day,
        max(daily_pnl) FILTER (split = 'test') AS test_best_day
    FROM daily JOIN (SELECT symbol, avg(pos_size) AS bar_size FROM scored GROUP BY 1) USING (symbol)
    GROUP BY 1
)
"""

LEDGER_CTE = """
ledger AS (
    SELECT symbol, date, min(timestamp) AS entry_at, max(first_signal)::BIGINT AS direction,
        arg_min(close, timestamp) AS entry_close, max(pos_size) AS pos_size, count(*) AS n_bars,
        coalesce(sum(trade_ext), 0) AS turnover, arg_max(running, timestamp) AS net_return,
        max(running) AS best_return, min(running) AS worst_return, arg_max(base_position, timestamp) <> 0 AS left_open
    FROM (
        SELECT *, sum(coalesce(strategy_ret_ext, 0)) OVER so_far AS running
        FROM scored
        WINDOW so_far AS (PARTITION BY symbol, date ORDER BY timestamp)
        QUALIFY count(first_signal) OVER so_far > 0
    )
    GROUP BY 1, 2
)
"""

DRAWDOWN_CTES = """
drawdowns AS (
    SELECT symbol, date, row_number() OVER history AS day_no, lead(date) OVER history AS next_date,
        1 - equity_curve / greatest(1, max(equity_curve) OVER history) AS drawdown
    FROM equity
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
), under_water AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM drawdowns
    WHERE drawdown > 1e-12
), episodes AS (
    SELECT symbol, min(date) AS start_date, min(date) FILTER (deepest - drawdown <= 1e-12) AS trough_date,
        last(next_date ORDER BY date) AS recovery_date, count(*) AS n_days, max(drawdown) AS depth
    FROM (SELECT *, max(drawdown) OVER (PARTITION BY symbol, run) AS deepest FROM under_water)
    GROUP BY symbol, run
)
"""

PERFORMANCE_BY_SPLIT = f"{MODEL_CTES}, {SPLIT_STATISTICS_CTES} SELECT * FROM by_split"

PNL_DISTRIBUTION = f"""
{MODEL_CTES}, {LABELLED_DAYS_CTE}
SELECT symbol, split, count(daily_pnl) AS n_days, avg(daily_pnl) AS mean_daily, stddev_samp(daily_pnl) AS std_daily,
    min(daily_pnl) AS worst_day, quantile_cont(daily_pnl, 0.25) AS pnl_q25, median(daily_pnl) AS pnl_median,
    quantile_cont(daily_pnl, 0.75) AS pnl_q75, max(daily_pnl) AS best_day
FROM labelled
GROUP BY 1, 2
"""

SPLIT_TOTALS = f"""
{MODEL_CTES}
SELECT symbol, split, count(date) AS n_sessions, min(date) AS first_date, max(date) AS last_date,
    count(n_bars) AS n_scored_days, coalesce(sum(n_bars), 0)::BIGINT AS n_scored_bars,
    coalesce(sum(daily_pnl), 0) AS net_return
FROM (SELECT symbol, unnest(['train', 'test']) AS split FROM settings)
LEFT JOIN regime USING (symbol, split)
LEFT JOIN daily USING (symbol, split, date)
GROUP BY 1, 2
"""

ENTRY_LEDGER = f"{MODEL_CTES}, {LEDGER_CTE} SELECT * FROM ledger"

DRAWDOWN_EPISODES = f"{MODEL_CTES}, {DRAWDOWN_CTES} SELECT * FROM episodes"

ROLLING_PERFORMANCE = f"""
{MODEL_CTES}
SELECT symbol, date, 252 * avg(daily_pnl) OVER recent AS ann_return,
    sqrt(252) * stddev_samp(daily_pnl) OVER recent AS ann_vol, coalesce(ann_return / nullif(ann_vol, 0), 0) AS sharpe,
    avg((daily_pnl > 0)::INT) OVER recent AS win_rate, count(direction) OVER recent / 20 AS entry_rate
FROM daily
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
"""

PERIOD_RETURNS = f"""
{MODEL_CTES}
SELECT symbol, level, period, count(*) AS n_days, product(1 + daily_pnl) - 1 AS period_return,
    min(daily_pnl) AS worst_day, max(daily_pnl) AS best_day
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS level,
        unnest([strftime(date, '%Y-%m'), year(date) || '-Q' || quarter(date), strftime(date, '%Y'), 'all']) AS period
    FROM daily
)
GROUP BY 1, 2, 3
"""

PNL_BY_REGIME = f"""
{MODEL_CTES}
SELECT split, CASE WHEN vol_zscore < -1 THEN 'low' WHEN vol_zscore > 1 THEN 'high' ELSE 'normal' END AS regime,
    count(*) AS n_days, count(*) FILTER (direction = 1) AS n_long, count(*) FILTER (direction = -1) AS n_short,
    avg(pos_size) AS avg_pos_size, avg(daily_pnl) AS mean_daily_pnl,
    avg((daily_pnl > 0)::INT) FILTER (direction IS NOT NULL) AS entry_win_rate
FROM daily
GROUP BY 1, 2
"""

PNL_BY_ENTRY_TIME = f"""
{MODEL_CTES}, {LEDGER_CTE}
SELECT strftime(time_bucket(INTERVAL 30 MINUTE, entry_at), '%H:%M') AS half_hour, direction, count(*) AS n_entries,
    count(DISTINCT symbol) AS n_symbols, avg(net_return) AS mean_return, median(net_return) AS median_return,
    avg((net_return > 0)::INT) AS win_rate
FROM ledger
GROUP BY 1, 2
"""

BARS_BY_COST = f"""
SELECT * REPLACE (struct_pack(name := symbol, cost := unnest([0, 0.5, 1, 2, 5, 10]::DOUBLE[])) AS symbol)
FROM ({CLEAN_BARS})
"""

SETTINGS_BY_COST = """
SELECT DISTINCT symbol, 2e0 AS k_base, 0.15e0 AS lam, 20 AS rv_window, 15 AS noise_window, 0.7e0 AS train_ratio,
    2e0 AS max_size, symbol.cost AS cost_bps
FROM bars
"""

COST_SENSITIVITY = f"""
WITH {build_stage_ctes(BARS_BY_COST, settings=SETTINGS_BY_COST)}, breakeven AS (
    SELECT symbol, 10000 * sum(position_ext * ret) / nullif(sum(trade_ext), 0) AS breakeven_bps
    FROM scored
    WHERE strategy_ret_ext IS NOT NULL
    GROUP BY 1
), runs AS (
    SELECT symbol, sum(daily_pnl) AS net_return, {build_sharpe_sql()} AS sharpe FROM daily GROUP BY 1
)
SELECT runs.symbol.name AS symbol, runs.symbol.cost AS cost_bps, net_return, sharpe, breakeven_bps
FROM runs LEFT JOIN breakeven USING (symbol)
"""

SYMBOL_LEADERBOARD = f"""
{MODEL_CTES}, {SPLIT_STATISTICS_CTES}, {DRAWDOWN_CTES}
SELECT row_number() OVER (ORDER BY round(test.sharpe, 9) DESC, symbol) AS place, symbol, test.n_days AS test_days,
    test.sharpe AS test_sharpe, test.ann_return AS test_ann_return, train.sharpe AS train_sharpe,
    coalesce(deepest, 0) AS max_drawdown
FROM by_split AS test
JOIN by_split AS train USING (symbol)
LEFT JOIN (SELECT symbol, max(depth) AS deepest FROM episodes GROUP BY 1) USING (symbol)
WHERE test.split = 'test' AND train.split = 'train' AND test.n_days >= 10 AND test.ann_vol > 0
QUALIFY place <= 20
"""

COMBINED_EQUITY = f"""
{MODEL_CTES}, book AS (
    SELECT date, count(*) AS n_symbols, count(*) FILTER (direction = 1) AS n_long,
        count(*) FILTER (direction = -1) AS n_short, avg(daily_pnl) AS daily_pnl
    FROM daily
    GROUP BY 1
)
SELECT *, product(1 + daily_pnl) OVER (ORDER BY date) AS equity_curve FROM book
"""

PNL_CORRELATION_PEERS = f"""
{MODEL_CTES}, pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_common, corr(a.daily_pnl, b.daily_pnl) AS correlation
    FROM daily AS a JOIN daily AS b ON a.date = b.date AND a.symbol <> b.symbol
    GROUP BY 1, 2
    HAVING n_common >= 20 AND min(a.daily_pnl) < max(a.daily_pnl) AND min(b.daily_pnl) < max(b.daily_pnl)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS place, peer,
    n_common, correlation
FROM pairs
QUALIFY place <= 3
"""
