"""Parameter sweep queries in plain DuckDB SQL. Each grid point runs the full model on its own copy of the bars."""

from daybreak.queries.market_data_sql import CLEAN_BARS
from daybreak.queries.model_sql import build_stage_ctes
from daybreak.queries.performance_sql import RUN_METRICS_CTE

GRID_SETTINGS = """
SELECT DISTINCT symbol, symbol.k_base, 0.15e0 AS lam, 20 AS rv_window, symbol.noise_window, symbol.train_ratio,
    2e0 AS max_size, symbol.cost_bps
FROM bars
"""


def build_grid_ctes(train_ratios: str, costs_bps: str) -> str:
    """Build the model stage CTEs for the nine band settings, cross joined with the given train ratios and costs."""
    bars_sql = f"""
    SELECT struct_pack(name := symbol, k_base, noise_window, train_ratio, cost_bps) AS symbol, timestamp, open, close
    FROM ({CLEAN_BARS}),
        unnest([1.8, 2.0, 2.2]::DOUBLE[]) AS k(k_base), unnest([10, 15, 20]::BIGINT[]) AS n(noise_window),
        unnest({train_ratios}::DOUBLE[]) AS t(train_ratio), unnest({costs_bps}::DOUBLE[]) AS c(cost_bps)
    """
    return build_stage_ctes(bars_sql, settings=GRID_SETTINGS)


PARAMETER_SWEEP = f"""
WITH {build_grid_ctes("[0.6, 0.7]", "[0.5, 1.0]")}, {RUN_METRICS_CTE}
SELECT * RENAME (name AS symbol) FROM (SELECT unnest(symbol), * EXCLUDE (symbol) FROM metrics)
"""

SWEEP_BEST_CONFIG = f"""
SELECT symbol, train_ratio, cost_bps, count(*) OVER candidates AS n_candidates, k_base, noise_window,
    train_mean_daily_pnl, test_mean_daily_pnl,
    CASE WHEN test_mean_daily_pnl IS NOT NULL
        THEN rank() OVER (candidates ORDER BY round(test_mean_daily_pnl, 12) DESC NULLS LAST) END AS test_rank
FROM ({PARAMETER_SWEEP})
WHERE train_mean_daily_pnl IS NOT NULL
WINDOW candidates AS (PARTITION BY symbol, train_ratio, cost_bps)
QUALIFY row_number() OVER (candidates ORDER BY round(train_mean_daily_pnl, 12) DESC, k_base, noise_window) = 1
"""

SWEEP_PARAMETER_EFFECTS = f"""
SELECT parameter, value, count(*) AS n_runs, avg(test_mean_daily_pnl) AS mean_test_pnl,
    median(test_mean_daily_pnl) AS median_test_pnl, avg((test_mean_daily_pnl > 0)::INT) AS share_positive,
    avg(days_with_entry_rate) AS mean_entry_rate
FROM (
    SELECT *, unnest(['k_base', 'noise_window', 'train_ratio', 'cost_bps']) AS parameter,
        unnest([k_base, noise_window, train_ratio, cost_bps]) AS value
    FROM ({PARAMETER_SWEEP})
    WHERE test_mean_daily_pnl IS NOT NULL
)
GROUP BY 1, 2
"""

BAND_GRID_CTES = build_grid_ctes("[0.7]", "[1.0]")

WALK_FORWARD_BACKTEST = f"""
WITH {BAND_GRID_CTES}, sessions AS (
    SELECT symbol.name, date, prev_rv FROM regime WHERE k_base = 2 AND noise_window = 15
), months AS (
    SELECT name, month_start, median(prev_rv) AS target_vol
    FROM (SELECT DISTINCT name, date_trunc('month', date)::DATE AS month_start FROM sessions) JOIN sessions USING (name)
    WHERE date < month_start
    GROUP BY 1, 2
), unit_days AS (
    SELECT symbol.name, k_base, noise_window, date, prev_rv, sum(base_position * ret - traded / 10000) AS unit_pnl
    FROM (
        SELECT *, abs(base_position - lag(base_position, 1, 0) OVER (PARTITION BY symbol, date ORDER BY timestamp))
            AS traded
        FROM signals
    )
    GROUP BY ALL
), resized AS (
    SELECT *, date < month_start AS is_prior, CASE WHEN target_vol + unit_pnl IS NULL THEN 0
        ELSE unit_pnl * least(target_vol / (prev_rv + 1e-8), 2) * if(prev_rv > 2 * target_vol, 0.5, 1) END AS pnl
    FROM months JOIN unit_days USING (name)
    WHERE date_trunc('month', date) <= month_start
)
SELECT name AS symbol, month_start, target_vol, k_base, noise_window, avg(pnl) FILTER (is_prior) AS prior_mean_pnl,
    count(*) FILTER (NOT is_prior) AS n_days, coalesce(sum(pnl) FILTER (NOT is_prior), 0) AS month_pnl
FROM resized
GROUP BY name, month_start, target_vol, k_base, noise_window
HAVING count(*) FILTER (is_prior) >= 20
QUALIFY row_number() OVER (
    PARTITION BY name, month_start ORDER BY round(prior_mean_pnl, 12) DESC, k_base, noise_window) = 1
"""

SWEEP_OVERFIT_PROBABILITY = f"""
WITH {BAND_GRID_CTES}, common AS (
    SELECT symbol.name, symbol.k_base, symbol.noise_window, date, daily_pnl
    FROM daily
    QUALIFY count(*) OVER (PARTITION BY symbol.name, date) = 9
), blocks AS (
    SELECT *, count(*) OVER (PARTITION BY name) // 9 AS n_days,
        8 * (dense_rank() OVER (PARTITION BY name ORDER BY date) - 1) // n_days AS block
    FROM common
    QUALIFY n_days >= 16
), halves AS (
    SELECT name, n_days, choice, k_base, noise_window,
        round(sum(daily_pnl) FILTER ((choice >> block) & 1 = 1), 10) AS in_sample,
        round(sum(daily_pnl) FILTER ((choice >> block) & 1 = 0), 10) AS out_of_sample
    FROM blocks, range(256) AS choices(choice)
    WHERE bit_count(choice) = 4
    GROUP BY ALL
), winners AS (
    SELECT *, rank() OVER (PARTITION BY name, choice ORDER BY out_of_sample DESC) - 1 AS n_better
    FROM halves
    QUALIFY row_number() OVER (PARTITION BY name, choice ORDER BY in_sample DESC, k_base, noise_window) = 1
)
SELECT name AS symbol, n_days, count(*) FILTER (n_better >= 5) AS n_overfit, n_overfit / 70 AS overfit_probability
FROM winners
GROUP BY 1, 2
"""
