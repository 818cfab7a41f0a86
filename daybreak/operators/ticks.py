"""Aggregation of trade ticks into minute bars."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybreak.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    interval_start,
    session_date,
)
from daybreak.functions.values import is_valid_price, make_struct

TRADE_COLUMNS = ("trade_id", "symbol", "timestamp", "price", "size")

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def valid_trades(ticks: DataFrame) -> DataFrame:
    """Filter to trades with a finite, positive price and a positive size."""
    return ticks.filter(is_valid_price(F.col("price")) & (F.col("size") > 0))


def open_close_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Build aggregates for a minute's first (`open`) and last (`close`) price, ordered by timestamp, then trade ID.

    Both sort keys are encoded in one decimal, because ordering by a struct would force a sort aggregation instead of
    a hash aggregation. If `window` is given, the aggregates are computed over it instead of over a group.
    """
    micros = F.pmod(
        F.unix_micros("timestamp"), SECONDS_PER_MINUTE * MICROS_PER_SECOND
    ).cast("decimal(8, 0)")
    sort_key = micros * F.lit(Decimal(2**64)) + F.col("trade_id")
    aggregates = {
        "open": F.min_by("price", sort_key),
        "close": F.max_by("price", sort_key),
    }
    return [
        (price if window is None else price.over(window)).alias(name)
        for name, price in aggregates.items()
    ]


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Deduplicate valid trades and aggregate them into one bar per symbol and UTC minute.

    Duplicates share a symbol and minute, so one shuffle and one sort cover both deduplication and aggregation.
    Window functions reuse that sort, whereas `distinct` and `groupBy` would hold four hash tables in the same task.
    """
    minute_start = interval_start("timestamp")
    minute_window = Window.partitionBy("symbol", "start")
    trades = (
        valid_trades(ticks)
        .select(*TRADE_COLUMNS)
        .repartition("symbol", minute_start)
        .withColumn("start", minute_start)
    )
    ordered_window = minute_window.orderBy("timestamp", "trade_id", "price", "size")
    ranked = trades.withColumns(
        {
            "number": F.row_number().over(ordered_window),
            "rank": F.rank().over(ordered_window),
        }
    )
    # Duplicates share a rank, which equals the row number of the first occurrence.
    deduplicated = ranked.filter(F.col("number") == F.col("rank"))
    bars = deduplicated.select(
        "*",
        *open_close_aggregates(minute_window),
        F.max("price").over(minute_window).alias("high"),
        F.min("price").over(minute_window).alias("low"),
        F.sum(F.col("size").cast("double")).over(minute_window).alias("volume"),
        F.count("*").over(minute_window).alias("trade_count"),
        F.sum(F.col("price") * F.col("size")).over(minute_window).alias("notional"),
    ).filter(F.col("number") == 1)
    vwap = (F.col("notional") / F.col("volume")).alias("vwap")
    return bars.select(
        "symbol",
        F.col("start").alias("timestamp"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trade_count",
        vwap,
    )


def tape_coverage(ticks: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct trades, symbols and minute bars per day, per month and overall.

    The ticks are scanned once to build daily HyperLogLog sketches, which are merged for the monthly and overall counts.
    """
    sketch_inputs = {
        "approx_trades": F.col("trade_id"),
        "approx_symbols": F.xxhash64("symbol"),
        "approx_bars": F.xxhash64("symbol", interval_start("timestamp")),
    }
    daily_sketches = ticks.groupBy(session_date("timestamp").alias("date")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(value, HLL_PRECISION_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = F.array(
        make_struct(level="day", period=F.date_format("date", "yyyy-MM-dd")),
        make_struct(level="month", period=F.date_format("date", "yyyy-MM")),
        make_struct(level="total", period="all"),
    )
    return (
        daily_sketches.select("*", F.inline(periods))
        .groupBy("level", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
