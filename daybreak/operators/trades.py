"""Reporting views of a backtest's signals and trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.clock import format_half_hour, half_hour
from daybreak.functions.statistics import share, total
from daybreak.functions.values import make_struct
from daybreak.operators.partitioning import top_n_per_group
from daybreak.operators.quantiles import exact_medians
from daybreak.operators.series import so_far


def signal_counts(scored_bars: DataFrame) -> DataFrame:
    """Count scored bars, band breaches, entries and bars with an open position per symbol."""
    return scored_bars.groupBy("symbol").agg(
        F.count("*").alias("n_scored_bars"),
        F.count("raw_signal").alias("n_raw_signals"),
        F.count("first_signal").alias("n_entries"),
        F.count_if(F.col("base_position") != 0).alias("n_base_bars"),
        F.count_if(F.col("position_ext") != 0).alias("n_sized_bars"),
    )


def preview_scored_bars(
    scored_bars: DataFrame, n_signals: int = 20, n_tail: int = 5
) -> DataFrame:
    """Return each symbol's earliest bars with a signal and its latest bars, as two sections numbered by `seq`."""
    micros = F.unix_micros("timestamp")
    sections = F.array(
        make_struct(
            section="first_signals",
            length=n_signals,
            order=F.when(F.col("raw_signal").isNotNull(), micros),
        ),
        make_struct(section="tail", length=n_tail, order=-micros),
    )
    candidates = scored_bars.select("*", F.inline(sections)).filter(
        F.col("order").isNotNull()
    )
    ranked = top_n_per_group(
        candidates, ("symbol", "section"), ["order"], max(n_signals, n_tail)
    )
    return ranked.filter(F.col("seq") <= F.col("length")).drop("length", "order")


def entry_ledger(scored_bars: DataFrame) -> DataFrame:
    """Summarize each trade: entry, turnover, net return, best and worst running return, and whether it stayed open."""
    running_window = so_far(Window.partitionBy("symbol", "date").orderBy("timestamp"))
    is_entry = F.col("first_signal").isNotNull()
    running_totals = {
        "entries_so_far": F.count("first_signal").over(running_window),
        "running_return": F.sum(F.coalesce("strategy_ret_ext", F.lit(0.0))).over(
            running_window
        ),
    }
    return (
        scored_bars.withColumns(running_totals)
        .filter(F.col("entries_so_far") > 0)
        .groupBy("symbol", "date")
        .agg(
            F.min("timestamp").alias("entry_at"),
            F.max("first_signal").cast("long").alias("direction"),
            F.max(F.when(is_entry, F.col("close"))).alias("entry_close"),
            F.max("pos_size").alias("pos_size"),
            F.count("*").alias("n_bars"),
            total("trade_ext").alias("turnover"),
            F.max_by("running_return", "timestamp").alias("net_return"),
            F.max("running_return").alias("best_return"),
            F.min("running_return").alias("worst_return"),
            (F.max_by("base_position", "timestamp") != 0).alias("left_open"),
        )
    )


def trades_with_entry_time(daily: DataFrame) -> DataFrame:
    """Return each trade's entry time as a UTC half-hour bucket, with its direction and net return."""
    return daily.select(
        "symbol",
        format_half_hour(half_hour("entry.timestamp")).alias("half_hour"),
        F.col("direction").cast("long").alias("direction"),
        F.col("daily_pnl").alias("net_return"),
    ).filter(F.col("direction").isNotNull())


def pnl_by_entry_time(trades: DataFrame) -> DataFrame:
    """Aggregate the output of `trades_with_entry_time` by half hour and direction, across all symbols."""
    group_keys = ["half_hour", "direction"]
    stats = trades.groupBy(*group_keys).agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.avg("net_return").alias("mean_return"),
        share(F.col("net_return") > 0).alias("win_rate"),
    )
    return stats.join(
        exact_medians(trades, group_keys, "net_return"), group_keys
    ).select(
        *group_keys,
        "n_entries",
        "n_symbols",
        "mean_return",
        F.col("median").alias("median_return"),
        "win_rate"
    )
