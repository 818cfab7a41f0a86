"""Explicit schemas for the input tables. Schema inference is never used."""

BAR_VALUE_FIELDS = "open double, high double, low double, close double, volume double, trade_count long, vwap double"

BARS = f"symbol string, timestamp timestamp, {BAR_VALUE_FIELDS}"

LIVE_BARS = f"delivery_id long, symbol string, polled_at timestamp, timestamp timestamp, {BAR_VALUE_FIELDS}"

TRADE_TICKS = """
    trade_id long, symbol string, timestamp timestamp, price double, size long,
    venue string, conditions array<string>, reported_at timestamp
"""

CSV_LINES = "file_name string, line_no long, line_text string"

BAR_RESPONSES = """
    response_id long, symbol string, fetched_at timestamp, error_text string,
    bars array<struct<t: timestamp, o: double, h: double, l: double, c: double, v: double, n: long, vw: double>>
"""

ORDER_LOG = "order_id long, symbol string, submitted_at timestamp, side string, qty long, time_in_force string"

BACKTEST_REQUESTS = """
    request_id long, symbol string, start_at timestamp, end_at timestamp, k_base double, lam double,
    rv_window long, noise_window long, train_ratio double, max_size double, cost_bps double
"""

MARKET_SESSIONS = "session_date date, opens_at timestamp, closes_at timestamp"

ORDER_FILLS = "fill_id long, order_id long, filled_at timestamp, price double, qty long"

CORPORATE_ACTIONS = "action_id long, symbol string, effective_date date, split_ratio double, dividend double"
