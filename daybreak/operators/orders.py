"""Target positions, order intents, holdings and execution quality. This module makes no broker calls."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybreak.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    interval_start,
    second_of_day,
    session_date,
)
from daybreak.functions.rules import BASIS_POINTS, target_shares
from daybreak.operators.series import before, so_far
from daybreak.operators.ticks import open_close_aggregates, valid_trades
from daybreak.sources.storage import materialize

QUARTER_HOUR_SECONDS = 15 * SECONDS_PER_MINUTE


def latest_positions(scored_bars: DataFrame) -> DataFrame:
    """Return each symbol's position on its latest scored bar, even if null, along with its `target_shares`."""
    latest = scored_bars.groupBy("symbol").agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("position_ext", "timestamp").alias("position_ext"),
    )
    return with_target_shares(latest)


def with_target_shares(positions: DataFrame) -> DataFrame:
    """Add `target_shares`, the position in whole shares."""
    return positions.withColumn("target_shares", target_shares(F.col("position_ext")))


def order_intents(
    targets: DataFrame,
    timestamp_col: str = "timestamp",
    initial_holding: Column | None = None,
) -> DataFrame:
    """Generate a market order whenever a symbol's `target_shares` changes. Holdings carry over across dates.

    Unchanged targets are filtered out within each day first, so the per-symbol window only sees a few rows per day.
    """
    target = F.col("target_shares")
    day_window = Window.partitionBy("symbol", "date").orderBy(timestamp_col)
    changes = (
        targets.filter(target.isNotNull())
        .withColumn("is_change", ~target.eqNullSafe(F.lag(target).over(day_window)))
        .filter("is_change")
    )
    holding = F.coalesce(
        F.lag(target).over(Window.partitionBy("symbol").orderBy(timestamp_col)),
        F.lit(initial_holding),
        F.lit(0),
    )
    nonzero_deltas = changes.withColumn("delta", target - holding).filter(
        F.col("delta") != 0
    )
    return nonzero_deltas.select(
        "symbol", timestamp_col, *_market_order_columns(F.col("delta")), target
    )


def book_exposure(orders: DataFrame) -> DataFrame:
    """Compute portfolio-wide position counts and share exposure after each timestamp in the `order_intents` output.

    Each order is converted to an exposure delta. Running sums are partitioned by date, so the unpartitioned window
    across dates only processes one row per date.
    """
    shares_after = F.col("target_shares")
    shares_before = shares_after - F.when(
        F.col("side") == "buy", F.col("qty")
    ).otherwise(-F.col("qty"))
    deltas = {
        "n_long": (shares_after > 0).cast("long") - (shares_before > 0).cast("long"),
        "n_short": (shares_after < 0).cast("long") - (shares_before < 0).cast("long"),
        "net_shares": shares_after - shares_before,
        "gross_shares": F.abs(shares_after) - F.abs(shares_before),
    }
    timestamp_deltas = orders.groupBy(
        session_date("timestamp").alias("date"), "timestamp"
    ).agg(
        F.count("*").alias("n_orders"),
        *(F.sum(delta).alias(name) for name, delta in deltas.items()),
    )
    daily_deltas = timestamp_deltas.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in deltas)
    )
    prior_days_window = before(Window.orderBy("date"))
    intraday_window = so_far(Window.partitionBy("date").orderBy("timestamp"))
    opening_exposure = daily_deltas.select(
        "date",
        *(
            F.sum(name).over(prior_days_window).alias(f"carried_{name}")
            for name in deltas
        ),
    )
    return timestamp_deltas.join(opening_exposure.fillna(0), "date").select(
        "timestamp",
        "n_orders",
        *(
            (F.col(f"carried_{name}") + F.sum(name).over(intraday_window)).alias(name)
            for name in deltas
        ),
    )


def sent_orders(order_log: DataFrame) -> DataFrame:
    """Return the deduplicated orders that have a side and a positive quantity.

    The side 'buy' is matched case-insensitively; any other side is treated as a sell.
    """
    direction = F.when(F.lower("side") == "buy", 1).otherwise(-1).cast("long")
    valid_orders = order_log.filter(F.col("side").isNotNull() & (F.col("qty") > 0))
    return valid_orders.select(
        "order_id", "symbol", "submitted_at", direction.alias("direction"), "qty"
    ).distinct()


def rebalance(targets: DataFrame, order_log: DataFrame) -> DataFrame:
    """Generate orders that move the holdings implied by the log to `target_shares`. Skip symbols with no target."""
    holdings = (
        sent_orders(order_log)
        .groupBy("symbol")
        .agg(F.sum(F.col("direction") * F.col("qty")).alias("holding"))
    )
    delta = F.col("target_shares") - F.col("holding")
    portfolio = targets.join(holdings, "symbol", "left").fillna({"holding": 0})
    return portfolio.filter(delta != 0).select(
        "symbol", "holding", "target_shares", *_market_order_columns(delta)
    )


def slippage(order_log: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each order's adverse price move, from the day's last trade at or before it to the first trade after it.

    Ticks are scanned once, by `price_points`. The as-of join then runs at two levels, so that a skewed symbol's day is
    never sorted in one task: timestamps are only sorted within a minute, and the day window sees one row per minute.
    """
    day_keys = ["symbol", "date"]
    minute_keys = ["symbol", "date", "minute"]
    time_columns = {
        "date": session_date("timestamp"),
        "minute": interval_start("timestamp"),
    }
    orders = (
        sent_orders(order_log)
        .withColumn("timestamp", F.col("submitted_at"))
        .withColumns(time_columns)
    )
    prices = materialize(price_points(ticks, orders), "price-points").withColumns(
        time_columns
    )

    open_close_aggs = F.min_by("open", "timestamp").alias("open"), F.max_by(
        "close", "timestamp"
    ).alias("close")
    minute_prices = (
        prices.groupBy(*minute_keys)
        .agg(*open_close_aggs)
        .join(orders.select(*minute_keys).distinct(), minute_keys, "full")
    )
    previous_price, next_price = _adjacent_prices(
        Window.partitionBy(*day_keys), F.col("minute")
    )
    cross_minute_prices = minute_prices.select(
        *minute_keys,
        previous_price.alias("before_minute"),
        next_price.alias("after_minute"),
    )

    is_order = F.col("order_id").isNotNull()
    previous_price, next_price = _adjacent_prices(
        Window.partitionBy(*minute_keys), F.col("timestamp"), is_order
    )
    intra_minute_prices = (
        orders.unionByName(prices.filter("has_order"), allowMissingColumns=True)
        .withColumns({"before_order": previous_price, "after_order": next_price})
        .filter(is_order)
    )

    price_before = F.coalesce("before_order", "before_minute")
    price_after = F.coalesce("after_order", "after_minute")
    return intra_minute_prices.join(cross_minute_prices, minute_keys).select(
        "order_id",
        "symbol",
        "submitted_at",
        "direction",
        price_before.alias("price_before"),
        price_after.alias("price_after"),
        (
            F.col("direction")
            * BASIS_POINTS
            * (price_after - price_before)
            / price_before
            + 0.0
        ).alias("slippage_bps"),
    )


def price_points(ticks: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate trades to `open` and `close`: per timestamp in minutes that have an order, otherwise per minute.

    Days on which a symbol has no order are filtered out before aggregation. The join key includes the quarter hour
    to spread a skewed symbol's day across tasks, and each quarter hour has a bitmask of the minutes with an order.
    """
    quarter_hour = F.floor(second_of_day("timestamp") / QUARTER_HOUR_SECONDS).cast(
        "int"
    )
    minute_bit = F.floor(
        second_of_day("timestamp") % QUARTER_HOUR_SECONDS / SECONDS_PER_MINUTE
    ).cast("int")
    order_masks = orders.select(
        "symbol",
        "date",
        quarter_hour.alias("quarter"),
        F.pow(2, minute_bit).cast("int").alias("mask"),
    )
    quarter_indices = F.sequence(
        F.lit(0), F.lit(SECONDS_PER_DAY // QUARTER_HOUR_SECONDS - 1)
    )
    quarter_grid = (
        orders.select("symbol", "date")
        .distinct()
        .withColumn("quarter", F.explode(quarter_indices))
    )
    join_keys = ["symbol", "date", "quarter"]
    masks = order_masks.unionByName(quarter_grid.withColumn("mask", F.lit(0)))
    quarter_masks = masks.groupBy(*join_keys).agg(F.bit_or("mask").alias("mask"))
    trades = valid_trades(ticks).withColumns(
        {"date": session_date("timestamp"), "quarter": quarter_hour}
    )
    # Prevent a broadcast join: Spark underestimates the exploded masks as having no more rows than the orders.
    matched_trades = trades.join(
        quarter_masks.hint("shuffle_hash"), join_keys
    ).withColumn("has_order", F.bit_get("mask", minute_bit) == 1)
    time_bucket = F.when(F.col("has_order"), F.col("timestamp")).otherwise(
        interval_start("timestamp")
    )
    prices = matched_trades.groupBy(
        *join_keys, "has_order", time_bucket.alias("at")
    ).agg(*open_close_aggregates())
    return prices.select(
        "symbol", F.col("at").alias("timestamp"), "has_order", "open", "close"
    )


def live_drift(live_targets: DataFrame, scored_bars: DataFrame) -> DataFrame:
    """Measure how often and by how much live and backtest targets differ on the same bars, per symbol and day."""
    backtest = scored_bars.select(
        "symbol",
        F.col("timestamp").alias("bar_timestamp"),
        target_shares(F.col("position_ext")).alias("expected"),
    )
    share_diff = F.abs(F.col("target_shares") - F.col("expected"))
    return (
        live_targets.join(backtest, ["symbol", "bar_timestamp"], "left")
        .groupBy("symbol", session_date("polled_at").alias("date"))
        .agg(
            F.count("*").alias("n_polls"),
            F.count(share_diff).alias("n_compared"),
            F.count_if(share_diff > 0).alias("n_different"),
            F.min(F.when(share_diff > 0, F.col("polled_at"))).alias(
                "first_different_at"
            ),
            F.max(share_diff).alias("max_share_gap"),
        )
    )


def _market_order_columns(delta: Column) -> list[Column]:
    side = F.when(delta > 0, "buy").otherwise("sell")
    return [
        side.alias("side"),
        F.abs(delta).alias("qty"),
        F.lit("day").alias("time_in_force"),
    ]


def _adjacent_prices(window: WindowSpec, *sort_keys: Column) -> tuple[Column, Column]:
    """Return the last non-null `close` before each row and the first non-null `open` after it.

    The `open` lookup uses a preceding frame in descending order, as an unbounded following frame takes quadratic time.
    """
    asc_window = window.orderBy(*sort_keys)
    desc_window = window.orderBy(*(key.desc() for key in sort_keys))
    return F.last("close", True).over(before(asc_window)), F.last("open", True).over(
        before(desc_window)
    )
