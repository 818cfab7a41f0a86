"""DuckDB reference SQL for the market data queries. Timestamps are converted to timezone-naive UTC on read."""

PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")
VALUE_COLUMNS = "open, high, low, close, volume, trade_count, vwap"

CLEAN_VALUE_EXPRS = ", ".join(
    f"CASE WHEN isfinite({name}) AND {name} {'>' if name in PRICE_COLUMNS else '>='} 0 THEN {name} END AS {name}"
    for name in VALUE_COLUMNS.split(", ")
)

RAW_BARS = "SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM minute_bars"

CLEAN_BARS = f"SELECT DISTINCT symbol, timestamp, {CLEAN_VALUE_EXPRS} FROM ({RAW_BARS})"

BARS_AT_TIMEFRAMES = f"""
SELECT width::BIGINT AS width_minutes, symbol, time_bucket(to_minutes(width), bars.timestamp) AS timestamp,
    arg_min(open, bars.timestamp) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, bars.timestamp) AS close, sum(volume) AS volume, sum(trade_count)::BIGINT AS trade_count,
    sum(vwap * volume) / nullif(sum(volume) FILTER (vwap IS NOT NULL), 0) AS vwap
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width FROM ({CLEAN_BARS})) AS bars
GROUP BY 1, 2, 3
"""

VALID_TRADES = """
SELECT DISTINCT trade_id, symbol, timezone('UTC', timestamp) AS traded_at, price, size,
    timezone('UTC', reported_at) AS reported_at
FROM trade_ticks
WHERE isfinite(price) AND price > 0 AND size > 0
"""


def build_minute_bars_sql(trades_sql: str) -> str:
    """Build a query that aggregates the trades selected by `trades_sql` into minute bars."""
    return f"""
    SELECT symbol, date_trunc('minute', traded_at) AS timestamp,
        first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY traded_at, trade_id) AS close, sum(size)::DOUBLE AS volume, count(*) AS trade_count,
        sum(price * size) / sum(size) AS vwap
    FROM ({trades_sql})
    GROUP BY 1, 2
    """


TICKS_TO_MINUTE_BARS = build_minute_bars_sql(VALID_TRADES)

NORMALIZE_PROVIDER_BARS = f"""
WITH entries AS (
    SELECT symbol, fetched_at, response_id, unnest(bars) AS bar, generate_subscripts(bars, 1) AS place
    FROM bar_responses
    WHERE error_text IS NULL
), newest AS (
    SELECT symbol, timezone('UTC', bar.t) AS timestamp, bar.o AS open, bar.h AS high, bar.l AS low, bar.c AS close,
        bar.v AS volume, bar.n AS trade_count, bar.vw AS vwap, fetched_at
    FROM entries
    WHERE bar.t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar.t ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT symbol, timestamp, {CLEAN_VALUE_EXPRS}, timezone('UTC', fetched_at) AS fetched_at FROM newest
"""

PROVIDER_RESPONSE_PROBLEMS = """
SELECT response_id, symbol, timezone('UTC', fetched_at) AS fetched_at, error_text,
    coalesce(len(bars), 0) AS n_entries, coalesce(len([bar FOR bar IN bars IF bar.t IS NULL]), 0) AS n_unstamped
FROM bar_responses
WHERE error_text IS NOT NULL OR bars IS NULL OR n_unstamped > 0
"""

BAR_SAMPLE_EXPORT = f"""
SELECT * EXCLUDE (fetched_at) FROM ({NORMALIZE_PROVIDER_BARS})
WHERE timestamp BETWEEN TIMESTAMP '2025-01-02' AND TIMESTAMP '2025-01-05'
"""

HISTORY_SNAPSHOT_EXPORT = f"""
SELECT * FROM ({CLEAN_BARS})
WHERE timestamp BETWEEN TIMESTAMP '2025-04-10 16:00:00' AND TIMESTAMP '2026-04-10 16:00:00'
"""

BAR_STORE_UPSERT = f"""
WITH stored AS ({CLEAN_BARS}), incoming AS (SELECT * EXCLUDE (fetched_at) FROM ({NORMALIZE_PROVIDER_BARS}))
SELECT *, 'inserted' AS change FROM incoming ANTI JOIN stored USING (symbol, timestamp)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM stored) SEMI JOIN stored USING (symbol, timestamp)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN incoming USING (symbol, timestamp)
"""

CSV_NUMERIC_EXPRS = ", ".join(
    rf"""try_cast(regexp_extract(
        fields[list_position(names, '{name}')], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS {name}"""
    for name in VALUE_COLUMNS.split(", ")
)

CSV_LINE_STATUS_CTES = rf"""
files AS (
    SELECT file_name, [trim(name, ' ') FOR name IN string_split(header, ',')] AS names,
        [name FOR name IN ['symbol', 'timestamp', 'open', 'close'] IF NOT list_contains(names, name)] AS missing_columns
    FROM (SELECT file_name, coalesce(max(line_text) FILTER (line_no = 1), '') AS header FROM bar_csv_lines GROUP BY 1)
), lines AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields
    FROM bar_csv_lines JOIN files USING (file_name)
    WHERE line_no <> 1 AND line_text <> ''
), texts AS (
    SELECT *, fields[list_position(names, 'symbol')] AS symbol, {CSV_NUMERIC_EXPRS},
        regexp_extract(
            fields[list_position(names, 'timestamp')],
            '^(\d\d\d\d-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{{1,6}})?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['wall', 'sign', 'hours', 'minutes']) AS stamp
    FROM lines
), stamped AS (
    SELECT *, try_cast(stamp.wall AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(stamp.sign || '1' AS INT) * (try_cast(stamp.hours AS INT) * 60 + try_cast(stamp.minutes AS INT)), 0
    )) AS timestamp
    FROM texts
), judged AS (
    SELECT *, CASE WHEN len(missing_columns) > 0 THEN 'missing_columns' WHEN len(fields) <> len(names) THEN 'bad_width'
        WHEN symbol = '' THEN 'bad_symbol' WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM stamped
), fates AS (
    SELECT *, coalesce(reason, CASE row_number() OVER versions WHEN 1 THEN 'kept' ELSE 'superseded' END) AS fate
    FROM judged
    WINDOW versions AS (PARTITION BY reason, symbol, timestamp ORDER BY file_name DESC, line_no DESC)
)
"""

CSV_BAR_SCAN = f"""
WITH {CSV_LINE_STATUS_CTES}
SELECT * REPLACE (CASE WHEN trade_count = floor(trade_count) THEN try_cast(trade_count AS BIGINT) END AS trade_count)
FROM (SELECT symbol, timestamp, {CLEAN_VALUE_EXPRS} FROM fates WHERE fate = 'kept')
"""

CSV_REJECTED_LINES = f"""
WITH {CSV_LINE_STATUS_CTES}
SELECT file_name, line_no, reason, line_text FROM fates WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, 'missing_columns', line_text
FROM bar_csv_lines JOIN files USING (file_name)
WHERE line_no = 1 AND len(missing_columns) > 0
"""

CSV_FILE_VALIDATION = f"""
WITH {CSV_LINE_STATUS_CTES}
SELECT file_name, files.missing_columns, count(fate) AS n_lines,
    count(*) FILTER (fate = 'bad_width') AS n_bad_width, count(*) FILTER (fate = 'bad_symbol') AS n_bad_symbol,
    count(*) FILTER (fate = 'bad_timestamp') AS n_bad_timestamp,
    count(*) FILTER (fate = 'superseded') AS n_superseded, count(*) FILTER (fate = 'kept') AS n_kept
FROM files LEFT JOIN fates USING (file_name)
GROUP BY 1, 2
"""

BAR_COVERAGE = f"""
WITH days AS (
    SELECT symbol, timestamp::DATE AS date, count(*) AS day_rows, count(DISTINCT timestamp) AS day_bars
    FROM ({RAW_BARS})
    GROUP BY 1, 2
), symbols AS (
    SELECT symbol, sum(day_rows)::BIGINT AS n_rows, sum(day_bars)::BIGINT AS n_bars, count(*) AS n_days,
        min(date) AS min_date, max(date) AS max_date, list(date) AS dates,
        count(*) FILTER (day_bars = 1) AS n_single_bar_days
    FROM days
    GROUP BY 1
)
SELECT symbol, n_rows, n_bars, n_days, min_date, max_date,
    (SELECT count(*) FROM market_sessions
     WHERE session_date BETWEEN min_date AND max_date AND NOT list_contains(dates, session_date)) AS n_missing_sessions,
    n_single_bar_days
FROM symbols
"""

BAR_QUALITY_AUDIT = f"""
WITH bars AS (
    SELECT *, timestamp::DATE AS date, ln(close) - ln(lag(close) OVER (PARTITION BY symbol ORDER BY timestamp)) AS ret
    FROM ({CLEAN_BARS})
), raw AS (
    SELECT symbol, timestamp::DATE AS date, count(*) AS n_rows FROM ({RAW_BARS}) GROUP BY 1, 2
)
SELECT symbol, date, count(*) AS n_bars, n_rows - count(*) AS n_repeats,
    count(*) - count(open) AS n_bad_open, count(*) - count(close) AS n_bad_close,
    count(open + high + low + close) FILTER (open > high OR close > high OR open < low OR close < low)
        AS n_inconsistent,
    count(*) FILTER (abs(ret) > 0.1) AS n_jumps
FROM bars JOIN raw USING (symbol, date)
GROUP BY symbol, date, n_rows
HAVING n_repeats + n_bad_open + n_bad_close + n_inconsistent + n_jumps > 0
"""

SUSPECTED_STOCK_SPLITS = f"""
WITH levels AS (
    SELECT symbol, timestamp::DATE AS date, median(close) AS level
    FROM ({CLEAN_BARS})
    WHERE close IS NOT NULL
    GROUP BY 1, 2
), steps AS (
    SELECT *, lag(level) OVER days AS previous_level FROM levels
    WINDOW days AS (PARTITION BY symbol ORDER BY date)
    QUALIFY abs(ln(lead(level) OVER days / level)) < ln(1.4)
        AND abs(ln(lag(level, 2) OVER days / previous_level)) < ln(1.4)
), jumps AS (
    SELECT *, if(level > previous_level, level / previous_level, previous_level / level) AS jump FROM steps
)
SELECT * EXCLUDE (jump), if(level > previous_level, 1 / round(jump), round(jump)) AS split_ratio
FROM jumps WHERE round(jump) >= 2 AND abs(jump - round(jump)) <= least(0.1 * round(jump), 0.25)
"""

MISSING_BAR_GAPS = f"""
WITH regular AS (
    SELECT session_date,
        unnest(range(timezone('UTC', opens_at), timezone('UTC', closes_at), INTERVAL 1 MINUTE)) AS starts_at
    FROM market_sessions
), covered AS (
    SELECT DISTINCT symbol, date_trunc('minute', timestamp) AS starts_at FROM ({RAW_BARS})
), uncovered AS (
    SELECT *, starts_at - to_minutes(row_number() OVER (PARTITION BY symbol, session_date ORDER BY starts_at)) AS run
    FROM (SELECT DISTINCT symbol, session_date FROM covered JOIN regular USING (starts_at))
    JOIN regular USING (session_date)
    ANTI JOIN covered USING (symbol, starts_at)
)
SELECT symbol, session_date, min(starts_at) AS gap_start, max(starts_at) + INTERVAL 1 MINUTE AS gap_end,
    count(*) AS n_minutes
FROM uncovered
GROUP BY symbol, session_date, run
"""

TICK_BAR_RECONCILIATION = f"""
SELECT symbol, timestamp::DATE AS date,
    count(*) FILTER (a.symbol = t.symbol) AS n_matched, count(*) FILTER (t.symbol IS NULL) AS n_archive_only,
    count(*) FILTER (a.symbol IS NULL) AS n_tape_only,
    avg(10000 * abs(a.close - t.close) / t.close) AS mean_diff_bps,
    max(10000 * abs(a.close - t.close) / t.close) AS max_diff_bps,
    sum(a.volume) FILTER (t.volume IS NOT NULL) / sum(t.volume) FILTER (a.volume IS NOT NULL) AS volume_share
FROM ({CLEAN_BARS}) AS a FULL JOIN ({TICKS_TO_MINUTE_BARS}) AS t USING (symbol, timestamp)
GROUP BY 1, 2
HAVING count(a.symbol) > 0 AND count(t.symbol) > 0
"""
