"""Reconcile broker fills against sent orders and compute the actual PnL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.clock import SECONDS_PER_HOUR, interval_start, session_date
from daybreak.functions.values import clean_price, alias_columns, make_struct
from daybreak.operators.orders import sent_orders
from daybreak.operators.partitioning import skewed_join
from daybreak.operators.running import with_running_maxima, with_running_sums
from daybreak.operators.series import SYMBOL_KEYS, date_ordered_window, so_far
from daybreak.operators.ticks import open_close_aggregates, valid_trades

# A symbol's shares are bucketed by the log of the cumulative share count, with this many blocks per log unit. No block
# then holds more than 0.4% of the shares, and there are at most about 11,000 blocks.
SHARE_BLOCKS = 256
MAX_LONG = 2**63 - 1


def get_ignored_orders(order_log: DataFrame) -> DataFrame:
    """Return the logged orders that `sent_orders` excludes, each with its `reason`."""
    reason = F.when(F.isnull("side"), "no_side").when(~_is_positive("qty"), "bad_qty")
    return (
        order_log.withColumn("reason", reason).filter(F.isnotnull("reason")).distinct()
    )


def match_fills(fills: DataFrame, order_log: DataFrame) -> DataFrame:
    """Clean and deduplicate fills, adding the order's `symbol` and `direction` and a rejection `reason` if invalid."""
    ignored = get_ignored_orders(order_log).select(
        "order_id", F.lit(True).alias("is_ignored")
    )
    orders = (
        sent_orders(order_log)
        .select("order_id", "symbol", "direction")
        .unionByName(ignored, True)
    )
    deduplicated = fills.withColumn("price", clean_price(F.col("price"))).distinct()
    reason = (
        F.when(F.col("is_ignored"), "ignored_order")
        .when(F.isnull("direction"), "unknown_order")
        .when(~_is_positive("qty"), "bad_qty")
    )
    matched = skewed_join(deduplicated, orders, ["order_id"], "fill_id", "left")
    return matched.select(*fills.columns, "symbol", "direction", reason.alias("reason"))


def reconcile_orders(order_log: DataFrame, matched: DataFrame) -> DataFrame:
    """Return each sent order's fill status and its symbol's expected and actual position after the order."""
    qty = F.col("qty")
    filled_qty = F.col("filled_qty")
    fill_totals = (
        _filter_valid_fills(matched)
        .groupBy("order_id")
        .agg(
            F.sum(qty).alias("filled_qty"),
            (
                F.sum(F.col("price") * qty) / F.sum(F.when(F.isnotnull("price"), qty))
            ).alias("avg_price"),
            F.max("filled_at").alias("last_filled_at"),
        )
    )
    status = (
        F.when(filled_qty == 0, "unfilled")
        .when(filled_qty < qty, "partial")
        .when(filled_qty == qty, "filled")
    )
    orders = (
        sent_orders(order_log)
        .join(fill_totals, "order_id", "left")
        .fillna({"filled_qty": 0})
    )
    orders = orders.withColumn("status", status.otherwise("overfilled"))
    position_deltas = {
        "assumed_holding": F.col("direction") * qty,
        "real_holding": F.col("direction") * filled_qty,
    }
    hour = interval_start("submitted_at", SECONDS_PER_HOUR)
    positions = with_running_sums(
        orders, SYMBOL_KEYS, hour, ("submitted_at", "order_id"), **position_deltas
    )
    return positions.select(
        *orders.columns,
        *position_deltas,
        (F.col("real_holding") - F.col("assumed_holding")).alias("drift"),
    )


def find_position_mismatches(reconciled: DataFrame) -> DataFrame:
    """Return the symbols whose actual final position differs from the expected one."""
    positions = reconciled.groupBy("symbol").agg(
        F.sum(F.col("direction") * F.col("qty")).alias("assumed_holding"),
        F.sum(F.col("direction") * F.col("filled_qty")).alias("real_holding"),
    )
    return positions.withColumn(
        "drift", F.col("real_holding") - F.col("assumed_holding")
    ).filter("drift != 0")


def unpriced_fills(matched: DataFrame) -> DataFrame:
    """Return the accepted fills that have no valid price. They affect the position but not the PnL."""
    return (
        _filter_valid_fills(matched).filter(F.isnull("price")).drop("price", "reason")
    )


def with_cumulative_shares(matched: DataFrame) -> DataFrame:
    """Return the valid fills with `through`, the cumulative shares traded per symbol and direction."""
    hour = interval_start("filled_at", SECONDS_PER_HOUR)
    order_by = ("filled_at", "fill_id")
    cumulative_fills = with_running_sums(
        _filter_valid_fills(matched),
        ("symbol", "direction"),
        hour,
        order_by,
        through=F.col("qty"),
    )
    return cumulative_fills.select(
        "symbol",
        "direction",
        "through",
        "qty",
        session_date("filled_at").alias("date"),
        "price",
    )


def pnl_statement(cumulative_fills: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute end-of-day position, mark price and PnL for each UTC date with a fill or trade, from a symbol's first fill.

    `cumulative_fills` comes from `with_cumulative_shares`. Lots are closed FIFO and marked to the latest trade price.
    """
    minute_bars = (
        valid_trades(ticks)
        .groupBy("symbol", interval_start("timestamp").alias("minute"))
        .agg(*open_close_aggregates())
    )
    closes = minute_bars.groupBy("symbol", session_date("minute").alias("date")).agg(
        F.max_by("close", "minute").alias("close")
    )
    daily = _aggregate_daily_changes(_match_fifo_lots(cumulative_fills)).join(
        closes, ["symbol", "date"], "full"
    )
    running_window = so_far(date_ordered_window())
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in ("holding", "priced", "cost", "realized")
    }
    positions = daily.select(
        "symbol",
        "date",
        F.last("close", True).over(running_window).alias("mark_price"),
        F.coalesce("realized", F.lit(0.0)).alias("realized_pnl"),
        *alias_columns(running_totals),
    )
    unrealized_pnl = F.when(
        F.col("priced") != 0, F.col("priced") * F.col("mark_price") - F.col("cost")
    )
    valued = positions.filter(F.isnotnull("holding")).withColumn(
        "unrealized_pnl", F.coalesce(unrealized_pnl, F.lit(0.0))
    )
    total_pnl = (F.col("realized") + F.col("unrealized_pnl")).alias("total_pnl")
    return valued.select(
        "symbol",
        "date",
        "holding",
        "mark_price",
        "realized_pnl",
        "unrealized_pnl",
        total_pnl,
    )


def _match_fifo_lots(cumulative_fills: DataFrame) -> DataFrame:
    """Match fills into lots of `qty` shares with one `buy` and one `sell`. An open lot has a null date on one side.

    Under FIFO, the n-th share bought matches the n-th share sold, whichever came first. Every fill boundary is thus a
    lot boundary, and in descending cumulative share order, a lot's two fills are the last seen in each direction.
    """
    cumulative_qty = F.col("through")
    direction = F.col("direction")
    fill = make_struct(
        depth=-cumulative_qty,
        after=cumulative_qty - F.col("qty"),
        date=F.col("date"),
        price=F.col("price"),
    )
    sides = {"buy": F.when(direction > 0, fill), "sell": F.when(direction < 0, fill)}
    block = -F.floor(F.log(cumulative_qty) * SHARE_BLOCKS)
    # In each direction, a sentinel fill with a null date represents all shares not yet traded.
    sentinels = cumulative_fills.groupBy("symbol", "direction").agg(
        (MAX_LONG - F.max(cumulative_qty)).alias("qty")
    )
    fills = cumulative_fills.unionByName(
        sentinels.withColumn("through", F.lit(MAX_LONG)), True
    ).withColumn("depth", -cumulative_qty)
    paired = with_running_maxima(fills, SYMBOL_KEYS, block, ("depth",), **sides).filter(
        cumulative_qty < MAX_LONG
    )
    lots = paired.groupBy("symbol", "through").agg(
        F.max("buy").alias("buy"), F.max("sell").alias("sell")
    )
    return lots.withColumn(
        "qty", cumulative_qty - F.greatest("buy.after", "sell.after")
    )


def _aggregate_daily_changes(lots: DataFrame) -> DataFrame:
    """Sum `realized` PnL and the changes in `holding`, `priced` shares and their `cost` per symbol and date."""
    buy, sell = F.col("buy"), F.col("sell")
    is_long = F.least(buy.date, sell.date) == buy.date
    # A lot opened and closed on the same date is never marked to market, so it is excluded from the running cost.
    opening_price = F.when(
        ~buy.date.eqNullSafe(sell.date),
        F.when(is_long, buy.price).otherwise(sell.price),
    )

    def build_change(fill: Column, shares: Column, is_closing: Column) -> Column:
        return make_struct(
            date=fill.date,
            holding=shares,
            priced=F.when(opening_price.isNotNull(), shares).otherwise(0),
            cost=F.coalesce(shares * opening_price, F.lit(0.0)),
            realized=F.coalesce(
                F.when(is_closing, F.col("qty") * (sell.price - buy.price)), F.lit(0.0)
            ),
        )

    legs = F.array(
        build_change(buy, F.col("qty"), buy.date > sell.date),
        build_change(sell, -F.col("qty"), sell.date >= buy.date),
    )
    changes = lots.select("symbol", F.inline(legs)).filter(F.isnotnull("date"))
    return changes.groupBy("symbol", "date").agg(
        *(F.sum(name).alias(name) for name in changes.columns[2:])
    )


def _filter_valid_fills(matched: DataFrame) -> DataFrame:
    return matched.filter(F.isnull("reason"))


def _is_positive(col_name: str) -> Column:
    return F.coalesce(F.col(col_name) > 0, F.lit(False))
