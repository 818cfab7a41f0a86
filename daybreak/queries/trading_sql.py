"""DuckDB SQL reference implementations of the trading and streaming queries, each run as a batch over all input."""

from daybreak.queries.market_data_sql import (
    CLEAN_BARS,
    CLEAN_VALUE_EXPRS,
    VALID_TRADES,
    VALUE_COLUMNS,
    build_minute_bars_sql,
)
from daybreak.queries.model_sql import MODEL_CTES, build_stage_ctes
from daybreak.queries.performance_sql import COST_SENSITIVITY
from daybreak.strategy import STANDARD, Strategy

TARGET_SHARES_EXPR = "round_even(position_ext, 0)::BIGINT"
MARKET_ORDER_EXPRS = (
    "if(delta > 0, 'buy', 'sell') AS side, abs(delta) AS qty, 'day' AS time_in_force"
)


def build_orders_sql(targets_sql: str, time_col: str) -> str:
    """Build a query that returns one order for each change in the `target_shares` column of `targets_sql`."""
    return f"""
    SELECT symbol, {time_col}, {MARKET_ORDER_EXPRS}, target_shares
    FROM (
        SELECT *, target_shares - lag(target_shares, 1, 0) OVER (PARTITION BY symbol ORDER BY {time_col}) AS delta
        FROM ({targets_sql})
        WHERE target_shares IS NOT NULL
    )
    WHERE delta <> 0
    """


LATEST_POSITION = f"""
{MODEL_CTES}
SELECT symbol, timestamp, position_ext, {TARGET_SHARES_EXPR} AS target_shares
FROM signals
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) = 1
"""

BAR_TARGETS = f"{MODEL_CTES} SELECT symbol, timestamp, {TARGET_SHARES_EXPR} AS target_shares FROM signals"

ORDER_INTENTS = build_orders_sql(BAR_TARGETS, "timestamp")

BOOK_EXPOSURE_TIMELINE = f"""
WITH intents AS ({ORDER_INTENTS}), holdings AS (
    SELECT instants.timestamp, n_orders, arg_max(target_shares, intents.timestamp) AS holding
    FROM (SELECT timestamp, count(*) AS n_orders FROM intents GROUP BY 1) AS instants
    JOIN intents ON intents.timestamp <= instants.timestamp
    GROUP BY instants.timestamp, n_orders, symbol
)
SELECT timestamp, n_orders, count(*) FILTER (holding > 0) AS n_long, count(*) FILTER (holding < 0) AS n_short,
    sum(holding)::BIGINT AS net_shares, sum(abs(holding))::BIGINT AS gross_shares
FROM holdings
GROUP BY 1, 2
"""

SENT_ORDERS = """
SELECT DISTINCT order_id, symbol, timezone('UTC', submitted_at) AS submitted_at,
    if(lower(side) = 'buy', 1, -1)::BIGINT AS direction, qty
FROM order_log
WHERE side IS NOT NULL AND qty > 0
"""

REBALANCE_ORDERS = f"""
SELECT symbol, holding, target_shares, {MARKET_ORDER_EXPRS}
FROM (
    SELECT symbol, target_shares, coalesce(sum(direction * qty), 0)::BIGINT AS holding, target_shares - holding AS delta
    FROM ({LATEST_POSITION}) LEFT JOIN ({SENT_ORDERS}) USING (symbol)
    GROUP BY 1, 2
)
WHERE delta <> 0
"""

ORDER_SLIPPAGE = f"""
SELECT order_id, sent.symbol, submitted_at, direction,
    last(price ORDER BY traded_at, trade_id) FILTER (traded_at <= submitted_at) AS price_before,
    first(price ORDER BY traded_at, trade_id) FILTER (traded_at > submitted_at) AS price_after,
    direction * 10000 * (price_after - price_before) / price_before + 0e0 AS slippage_bps
FROM ({SENT_ORDERS}) AS sent
LEFT JOIN ({VALID_TRADES}) AS trades ON sent.symbol = trades.symbol AND submitted_at::DATE = traded_at::DATE
GROUP BY 1, 2, 3, 4
"""

EDGE_AFTER_SLIPPAGE = f"""
SELECT symbol, breakeven_bps, count(slippage_bps) AS n_orders, avg(slippage_bps) AS mean_slippage_bps,
    stddev_samp(slippage_bps) / sqrt(n_orders) AS standard_error_bps, breakeven_bps - mean_slippage_bps AS margin_bps
FROM ({COST_SENSITIVITY}) LEFT JOIN ({ORDER_SLIPPAGE}) USING (symbol)
WHERE cost_bps = 1
GROUP BY 1, 2
"""

NEXT_SESSION_PLAN = f"""
{MODEL_CTES}, coming AS (
    SELECT symbol, target_vol, arg_max(daily_rv, date) AS last_rv,
        2 * exp(0.15 * (last_rv - avg(daily_rv)) / (stddev_samp(daily_rv) + 1e-8)) AS k_adaptive
    FROM (FROM sizing QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 20)
    GROUP BY 1, 2
    HAVING count(daily_rv) = 20
), slots AS (
    SELECT symbol, minute, sum(move_from_open) AS prior_move_sum
    FROM (FROM features QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY date DESC) <= 14)
    GROUP BY 1, 2
    HAVING count(move_from_open) = 14
)
SELECT symbol, minute, target_vol, k_adaptive, CASE WHEN target_vol IS NOT NULL
    THEN least(target_vol / (last_rv + 1e-8), 2) * if(last_rv > 2 * target_vol, 0.5, 1) END AS pos_size, prior_move_sum
FROM coming JOIN slots USING (symbol)
"""

DELIVERIES = f"""
SELECT *, polled_at::DATE AS date, timestamp BETWEEN date + TIME '13:30:00' AND polled_at AS accepted
FROM (
    SELECT delivery_id, symbol, timezone('UTC', polled_at) AS polled_at, timezone('UTC', timestamp) AS timestamp,
        {CLEAN_VALUE_EXPRS}
    FROM live_bars
)
"""

LATEST_VERSION_FILTER = "row_number() OVER (PARTITION BY symbol, timestamp ORDER BY polled_at DESC, delivery_id DESC) = 1"

SESSION_TO_DATE = f"""
SELECT symbol, timestamp, {VALUE_COLUMNS}
FROM ({DELIVERIES})
WHERE polled_at <= TIMESTAMP '2026-04-10 17:00:00' AND timestamp BETWEEN TIMESTAMP '2026-04-10 13:30:00' AND polled_at
QUALIFY {LATEST_VERSION_FILTER}
"""

STREAM_BAR_INGEST = f"""
SELECT symbol, timestamp, {VALUE_COLUMNS}, polled_at FROM ({DELIVERIES}) WHERE accepted QUALIFY {LATEST_VERSION_FILTER}
"""

BARS_AS_OF_POLL = f"""
WITH deliveries AS ({DELIVERIES}), polls AS (SELECT DISTINCT symbol, date, polled_at AS poll FROM deliveries)
SELECT struct_pack(name := symbol, poll) AS symbol, timestamp, open, close
FROM (
    SELECT symbol, poll, timestamp, open, close
    FROM polls JOIN deliveries USING (symbol, date)
    WHERE accepted AND polled_at <= poll
    QUALIFY row_number() OVER (PARTITION BY symbol, poll, timestamp ORDER BY polled_at DESC, delivery_id DESC) = 1
    UNION ALL
    SELECT symbol, poll, timestamp, open, close FROM polls JOIN ({CLEAN_BARS}) USING (symbol) WHERE timestamp < date
)
"""


def build_live_targets_sql(strategy: Strategy) -> str:
    """Build a query for each poll's target position that reruns the full model on the data known as of that poll."""
    frozen_target_vol = "(SELECT frozen.target_vol FROM frozen WHERE frozen.symbol = regime.symbol.name)"
    return f"""
    WITH frozen AS (WITH {build_stage_ctes(strategy=strategy)} SELECT DISTINCT symbol, target_vol FROM sizing),
    {build_stage_ctes(BARS_AS_OF_POLL, strategy, target_vol=frozen_target_vol)}
    SELECT signals.symbol.name AS symbol, signals.symbol.poll AS polled_at, timestamp AS bar_timestamp, position_ext,
        {TARGET_SHARES_EXPR} AS target_shares
    FROM signals
    WHERE date = signals.symbol.poll::DATE
    QUALIFY row_number() OVER (PARTITION BY signals.symbol ORDER BY timestamp DESC) = 1
    """


STREAM_TARGET_POSITIONS = build_live_targets_sql(STANDARD)

LIVE_ORDER_STREAM = build_orders_sql(STREAM_TARGET_POSITIONS, "polled_at")

LIVE_BACKTEST_DRIFT = f"""
SELECT symbol, polled_at::DATE AS date, count(*) AS n_polls, count(gap) AS n_compared,
    count(*) FILTER (gap > 0) AS n_different, min(polled_at) FILTER (gap > 0) AS first_different_at,
    max(gap) AS max_share_gap
FROM (
    SELECT live.symbol, polled_at, abs(live.target_shares - archive.target_shares) AS gap
    FROM ({STREAM_TARGET_POSITIONS}) AS live
    LEFT JOIN ({BAR_TARGETS}) AS archive ON live.symbol = archive.symbol AND bar_timestamp = archive.timestamp
)
GROUP BY 1, 2
"""

STREAM_SESSION_VOLATILITY = f"""
{MODEL_CTES}, live AS (
    SELECT symbol, timestamp::DATE AS date,
        ln(close) - ln(lag(close) OVER (PARTITION BY symbol, timestamp::DATE ORDER BY timestamp)) AS ret
    FROM ({STREAM_BAR_INGEST})
)
SELECT symbol, date, count(*) AS n_bars, sqrt(390) * stddev_samp(ret) AS session_rv, target_vol,
    coalesce(session_rv > 2 * target_vol, false) AS high_vol
FROM live LEFT JOIN (SELECT DISTINCT symbol, target_vol FROM sizing) USING (symbol)
GROUP BY symbol, date, target_vol
"""

STREAM_LATE_BAR_AUDIT = f"""
WITH judged AS (
    SELECT symbol, date, CASE WHEN NOT accepted THEN 'ignored'
        WHEN row_number() OVER versions > 1
            THEN if(lag(struct_pack({VALUE_COLUMNS})) OVER versions IS DISTINCT FROM struct_pack({VALUE_COLUMNS}),
                'corrected', 'repeated')
        WHEN max(timestamp) OVER earlier_polls > timestamp THEN 'late' ELSE 'in_order' END AS verdict
    FROM ({DELIVERIES})
    WINDOW versions AS (PARTITION BY symbol, accepted, timestamp ORDER BY polled_at, delivery_id),
        earlier_polls AS (PARTITION BY symbol, accepted ORDER BY polled_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT symbol, date, count(*) AS n_rows, count(*) FILTER (verdict = 'ignored') AS n_ignored,
    count(*) FILTER (verdict = 'repeated') AS n_repeated, count(*) FILTER (verdict = 'corrected') AS n_corrected,
    count(*) FILTER (verdict = 'late') AS n_late, count(*) FILTER (verdict = 'in_order') AS n_in_order
FROM judged
GROUP BY 1, 2
"""

STREAM_FEED_SILENCES = f"""
SELECT symbol, lag(polled_at) OVER (PARTITION BY symbol, date ORDER BY polled_at) AS silent_from,
    polled_at AS resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds, n_rows_on_resume
FROM (SELECT symbol, date, polled_at, count(*) AS n_rows_on_resume FROM ({DELIVERIES}) GROUP BY ALL)
QUALIFY silent_seconds > 900
"""

STREAM_TICK_BARS = build_minute_bars_sql(
    f"FROM ({VALID_TRADES}) WHERE reported_at <= date_trunc('minute', traded_at) + INTERVAL 6 MINUTE"
)

VALID_FILLS = f"""
SELECT DISTINCT fill_id, order_id, symbol, direction, timezone('UTC', filled_at) AS filled_at, fills.qty,
    CASE WHEN isfinite(price) AND price > 0 THEN price END AS price
FROM order_fills AS fills JOIN ({SENT_ORDERS}) USING (order_id)
WHERE fills.qty > 0
"""

FILL_RECONCILIATION = f"""
WITH totals AS (
    SELECT order_id, sum(qty) AS shares, sum(price * qty) / sum(qty) FILTER (price IS NOT NULL) AS avg_price,
        max(filled_at) AS last_filled_at
    FROM ({VALID_FILLS})
    GROUP BY 1
), orders AS (
    SELECT sent.*, coalesce(shares, 0)::BIGINT AS filled_qty, avg_price, last_filled_at
    FROM ({SENT_ORDERS}) AS sent LEFT JOIN totals USING (order_id)
)
SELECT *, CASE WHEN filled_qty = 0 THEN 'unfilled' WHEN filled_qty < qty THEN 'partial'
        WHEN filled_qty = qty THEN 'filled' ELSE 'overfilled' END AS status,
    (sum(direction * qty) OVER so_far)::BIGINT AS assumed_holding,
    (sum(direction * filled_qty) OVER so_far)::BIGINT AS real_holding, real_holding - assumed_holding AS drift
FROM orders
WINDOW so_far AS (PARTITION BY symbol ORDER BY submitted_at, order_id)
"""

# Explode fills to one row per share so that buys and sells can be matched FIFO by share number.
ACCOUNT_PNL_STATEMENT = f"""
WITH shares AS (
    SELECT symbol, direction, filled_at::DATE AS date, price,
        row_number() OVER (PARTITION BY symbol, direction ORDER BY filled_at, fill_id) AS share_no
    FROM (SELECT *, unnest(range(qty)) FROM ({VALID_FILLS}))
), lots AS (
    SELECT symbol, b.date AS bought, b.price AS paid, s.date AS sold, s.price AS received, count(*) AS n
    FROM (FROM shares WHERE direction = 1) b FULL JOIN (FROM shares WHERE direction = -1) s USING (symbol, share_no)
    GROUP BY ALL
), closes AS (
    SELECT symbol, traded_at::DATE AS date, arg_max(price, (traded_at, trade_id)) AS mark_price
    FROM ({VALID_TRADES})
    GROUP BY 1, 2
), days AS (
    FROM (SELECT symbol, date FROM shares UNION SELECT symbol, date FROM closes)
    ASOF LEFT JOIN closes USING (symbol, date)
), states AS (
    SELECT *, coalesce(bought <= date, false)::INT - coalesce(sold <= date, false)::INT AS held
    FROM days JOIN lots USING (symbol)
    WHERE least(bought, sold) <= date
)
SELECT symbol, date, sum(held * n)::BIGINT AS holding, mark_price,
    coalesce(sum(n * (received - paid)) FILTER (greatest(bought, sold) = date), 0) AS realized_pnl,
    coalesce(sum(n * held * (mark_price - if(held = 1, paid, received))), 0) AS unrealized_pnl,
    coalesce(sum(n * (received - paid)) FILTER (held = 0), 0) + unrealized_pnl AS total_pnl
FROM states
GROUP BY symbol, date, mark_price
"""
