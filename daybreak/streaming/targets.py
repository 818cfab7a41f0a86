"""Compute each poll's target position from the live session so far and a plan derived from historical bars.

A session's bars are collected into one array of versions, each with the range of poll times for which it is valid.
Each poll filters that array to a point-in-time snapshot and scores it with the backtest formulas, entirely in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.clock import second_of_day
from daybreak.functions.values import bind_once, make_struct
from daybreak.operators.bars import get_latest_versions
from daybreak.operators.orders import with_target_shares
from daybreak.operators.partitioning import repartition_for_compute
from daybreak.plans.session_plan import noise_lookback_sessions
from daybreak.strategy import STANDARD, Strategy

SESSION_KEYS = ["symbol", "date"]


def compute_target_positions(
    polls_df: DataFrame,
    accepted_df: DataFrame,
    plans_df: DataFrame,
    strategy: Strategy = STANDARD,
) -> DataFrame:
    """Return one target position for each poll whose session has a scored bar.

    Args:
        polls_df: `symbol`, `date` and `polled_at` of the polls to score; duplicates are ignored.
        accepted_df: Accepted deliveries for those sessions. For earlier polls, each bar's latest version is enough.
        plans_df: `session_plans` for the poll dates.
    """
    polls_by_session = repartition_for_compute(
        polls_df.select(*SESSION_KEYS, "polled_at").distinct(), *SESSION_KEYS
    ).groupBy(*SESSION_KEYS)
    sessions_df = polls_by_session.agg(F.collect_list("polled_at").alias("polls")).join(
        _collect_bar_versions(accepted_df, strategy), SESSION_KEYS
    )
    exploded_df = sessions_df.join(plans_df, SESSION_KEYS).withColumn(
        "polled_at", F.explode_outer("polls")
    )
    polled_at = F.col("polled_at")
    bars_as_of_poll = F.filter(
        "versions",
        lambda bar: (bar.since <= polled_at)
        & F.coalesce(polled_at < bar.until, F.lit(True)),
    )
    scored_df = exploded_df.select(
        *SESSION_KEYS,
        polled_at,
        "pos_size",
        F.inline(
            bind_once(
                bars_as_of_poll, lambda bars: _get_latest_scored_bar(bars, strategy)
            )
        )
    )
    base_position = F.when(
        rules.is_flattened(F.col("second"), strategy), 0.0
    ).otherwise(F.col("direction"))
    position = rules.scale_by_size(base_position, F.col("pos_size")).alias(
        "position_ext"
    )
    return with_target_shares(
        scored_df.select(
            *SESSION_KEYS,
            polled_at,
            F.col("timestamp").alias("bar_timestamp"),
            position
        )
    )


def _collect_bar_versions(accepted_df: DataFrame, strategy: Strategy) -> DataFrame:
    """Collect each session's `versions`, sorted by bar timestamp. Deliveries with unchanged open and close are skipped."""
    deliveries_df = accepted_df.select(
        *SESSION_KEYS, "timestamp", "polled_at", "delivery_id", "open", "close"
    )
    deduplicated_df = get_latest_versions(
        deliveries_df, ("delivery_id",), (*SESSION_KEYS, "timestamp", "polled_at")
    )
    bar_window = Window.partitionBy(*SESSION_KEYS, "timestamp").orderBy("polled_at")
    prices = F.struct("open", "close")
    changes_df = deduplicated_df.withColumn(
        "is_change", ~prices.eqNullSafe(F.lag(prices).over(bar_window))
    ).filter("is_change")
    version = make_struct(
        timestamp=F.col("timestamp"),
        since=F.col("polled_at"),
        until=F.lead("polled_at").over(bar_window),
        second=second_of_day("timestamp", strategy.zone),
        open=F.col("open"),
        close=F.col("close"),
    )
    versions_by_session = changes_df.withColumn("version", version).groupBy(
        *SESSION_KEYS
    )
    return versions_by_session.agg(
        F.sort_array(F.collect_list("version")).alias("versions")
    )


def _get_latest_scored_bar(bars: Column, strategy: Strategy) -> Column:
    """Return an array of at most one element: the session's last bar with noise bands, plus the entry direction."""

    def score_session(open_price: Column) -> Column:
        def compute_noise(bar: Column, index: Column) -> Column:
            prior_move_sum = (
                F.get("prior_move_sums", index)
                if noise_lookback_sessions(strategy)
                else F.lit(0.0)
            )
            current_move = (
                F.lit(0.0)
                if strategy.prior_noise
                else rules.move_from_open(bar.close, open_price)
            )
            return (prior_move_sum + current_move) / strategy.noise_window

        def is_entry_signal(bar: Column, index: Column) -> Column:
            bands = rules.noise_bands(
                open_price, F.col("k_adaptive"), compute_noise(bar, index)
            )
            return (
                rules.in_entry_window(bar.second, strategy)
                & rules.band_breach(bar.close, *bands).isNotNull()
            )

        direction = F.coalesce(
            F.signum(F.get(F.filter(bars, is_entry_signal), 0).close - open_price),
            F.lit(0.0),
        )
        last_scored = F.slice(
            F.filter(bars, lambda bar, index: compute_noise(bar, index).isNotNull()),
            -1,
            1,
        )
        return F.transform(
            last_scored, lambda bar: bar.withField("direction", direction)
        )

    return bind_once(
        F.coalesce(F.get(bars, 0).open, F.get(F.array_compact(bars.open), 0)),
        score_session,
    )
