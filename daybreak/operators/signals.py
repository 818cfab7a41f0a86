"""Bands, entries, positions and costs for packed sessions.

No state carries over between dates, so each calculation runs within a single row and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.clock import format_time
from daybreak.functions.values import lag_array
from daybreak.operators.series import SYMBOL_KEYS, Keys
from daybreak.strategy import Strategy


def join_regime(
    sessions: DataFrame, days: DataFrame, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Join the daily regime and position size onto packed sessions, dropping warm-up days but keeping null sizes."""
    return sessions.join(days.filter(F.col("vol_zscore").isNotNull()), [*by, "date"])


def filter_band_breaches(strategy: Strategy, bars_col: str = "bars") -> Column:
    """Filter a session's bar array to the bars that close outside their bands within the entry window."""
    return F.filter(bars_col, lambda bar: _signal(bar, strategy).isNotNull())


def with_entry(
    sessions: DataFrame, strategy: Strategy, bars_col: str = "bars"
) -> DataFrame:
    """Add the `entry` bar and `direction` of the session's first band breach. Both are null if there is no breach.

    Later breaches are ignored, even in the opposite direction. To test many band widths, run `filter_band_breaches`
    once for the narrowest and pass that column as `bars_col`: breaches of wider bands are a subset of those bars.
    """
    entry_df = sessions.withColumn(
        "entry", F.get(filter_band_breaches(strategy, bars_col), 0)
    )
    return entry_df.withColumn(
        "direction", F.signum(F.col("entry.close") - F.col("open_price"))
    )


def score_bars(
    sessions: DataFrame, strategy: Strategy, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Explode `with_entry` sessions into scored bars with bands, signals, position, turnover, cost and net return."""
    bar = F.col("pair.bars")
    entry_at = F.col("entry.timestamp")

    def base_position(bar_struct: Column) -> Column:
        is_held = (bar_struct.timestamp >= entry_at) & ~rules.is_flattened(
            bar_struct.second, strategy
        )
        return F.when(is_held, F.col("direction")).otherwise(0.0)

    bar_pairs = F.arrays_zip("bars", lag_array(F.col("bars")).alias("previous"))
    upper, lower = _bands(bar)
    signals = sessions.withColumn("pair", F.explode_outer(bar_pairs)).select(
        *by,
        bar.timestamp.alias("timestamp"),
        "date",
        format_time(bar.second).alias("time"),
        bar.minute.alias("minute"),
        "split",
        bar.close.alias("close"),
        "open_price",
        _bar_return(bar).alias("ret"),
        rules.move_from_open(bar.close, F.col("open_price")).alias("move_from_open"),
        "vol_zscore",
        "k_adaptive",
        "pos_size",
        bar.avg_move_ext.alias("avg_move_ext"),
        upper.alias("upper_ext"),
        lower.alias("lower_ext"),
        _signal(bar, strategy).alias("raw_signal"),
        F.when(bar.timestamp == entry_at, F.col("direction")).alias("first_signal"),
        base_position(bar).alias("base_position"),
        base_position(F.col("pair.previous")).alias("previous_base"),
    )
    position, prev_position = (
        rules.scale_by_size(F.col(name), F.col("pos_size"))
        for name in ("base_position", "previous_base")
    )
    turnover = rules.turnover(position, prev_position)
    cost = rules.trading_cost(turnover, strategy)
    net_return = (
        rules.gross_return(position, prev_position, F.col("ret"), strategy) - cost
    )
    pnl_columns = {
        "position_ext": position,
        "trade_ext": turnover,
        "cost_ext": cost,
        "strategy_ret_ext": net_return,
    }
    return signals.withColumns(pnl_columns).drop("previous_base")


def unit_trades(sessions: DataFrame, strategy: Strategy) -> DataFrame:
    """Replace the bars of `with_entry` sessions with the gross return and turnover of a one-unit position.

    A position has at most two holding periods, from entry to the flatten window and from the end of that window to
    the last bar, so only returns need to be summed. Size and cost are constant within a day and are applied later.
    A bar with a null return also has a null net return: its turnover counts in `unit_turnover` but not `unit_charged`.
    """
    returns = F.col("_returns")
    length = F.array_size("_returns")
    holding_periods = ((F.lit(0), F.col("_exit")), (F.col("_resume"), length))
    return_offset = F.lit(strategy.next_bar_fill).cast("int") + 1
    held_returns = F.concat(
        *(
            F.slice(returns, start + return_offset, end - start)
            for start, end in holding_periods
        )
    )
    return_sum = F.aggregate(
        held_returns, F.lit(0.0), lambda acc, ret: F.coalesce(acc + ret, acc)
    )
    # One unit is traded at the start and end of each holding period, unless the session ends first.
    trade_indices = [
        F.when((start < end) & (index < length), index)
        for start, end in holding_periods
        for index in (start, end)
    ]
    totals = {
        "unit_gross": F.coalesce(return_sum * F.col("direction"), F.lit(0.0)),
        "unit_turnover": sum(
            index.isNotNull().cast("double") for index in trade_indices
        ),
        "unit_charged": sum(
            F.get(returns, index).isNotNull().cast("double") for index in trade_indices
        ),
    }
    return (
        _with_trade_returns(sessions, strategy)
        .withColumns(totals)
        .drop("_returns", "_exit", "_resume")
    )


def unit_net_return(strategy: Strategy) -> Column:
    """Compute the return per unit of position size, net of costs, for a `unit_trades` row."""
    return F.col("unit_gross") - rules.trading_cost(F.col("unit_charged"), strategy)


def with_daily_pnl(trades: DataFrame, strategy: Strategy) -> DataFrame:
    """Add `daily_pnl` and `turnover` by scaling unit trades by `pos_size`. Both are 0 on days with no entry or size."""
    size = F.coalesce("pos_size", F.lit(0.0))
    return trades.withColumns(
        {
            "daily_pnl": rules.scale_by_size(unit_net_return(strategy), size),
            "turnover": rules.scale_by_size(F.col("unit_turnover"), size),
        }
    )


def _with_trade_returns(sessions: DataFrame, strategy: Strategy) -> DataFrame:
    """Replace `bars` with the bar count and the `_returns` from entry onward (null if there is no entry).

    The position is flat over the zero-based index range [`_exit`, `_resume`) of `_returns`.
    """
    entry = F.col("entry")
    trade_bars = F.col("_trade")
    flat_flags = F.col("_flat")
    entry_index = F.array_position("bars.timestamp", entry.timestamp).cast("int")
    length = F.array_size(trade_bars)
    first_flat, last_flat_from_end = (
        F.array_position(flags, True).cast("int")
        for flags in (flat_flags, F.reverse(flat_flags))
    )
    return (
        sessions.withColumn("n_bars", F.size("bars").cast("long"))
        .withColumn(
            "_trade",
            F.when(entry.isNotNull(), F.slice("bars", entry_index, F.size("bars"))),
        )
        .withColumn(
            "_returns",
            F.concat(F.array(_bar_return(entry)), F.slice(trade_bars.ret, 2, length)),
        )
        .withColumn(
            "_flat",
            F.transform(
                trade_bars.second, lambda second: rules.is_flattened(second, strategy)
            ),
        )
        .withColumn("_exit", F.when(first_flat > 0, first_flat - 1).otherwise(length))
        .withColumn(
            "_resume",
            F.when(last_flat_from_end > 0, length - last_flat_from_end + 1).otherwise(
                length
            ),
        )
        .drop("bars", "_trade", "_flat")
    )


def _bands(bar: Column) -> tuple[Column, Column]:
    return rules.noise_bands(F.col("open_price"), F.col("k_adaptive"), bar.avg_move_ext)


def _signal(bar: Column, strategy: Strategy) -> Column:
    return F.when(
        rules.in_entry_window(bar.second, strategy),
        rules.band_breach(bar.close, *_bands(bar)),
    )


def _bar_return(bar: Column) -> Column:
    """Get a bar's return, falling back to the session-level `gap_ret` for the first bar of a session."""
    return F.coalesce(bar.ret, F.when(bar.minute == 1, F.col("gap_ret")))
