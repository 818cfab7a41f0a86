"""Tests for live scoring against hand-calculated results for the polls of one synthetic session."""

from datetime import date

from pyspark.sql import functions as F

from daybreak import Strategy
from daybreak.sources.storage import create_literal_df
from daybreak.streaming.targets import compute_target_positions
from tests.awkward_market import at

DAY = date(2026, 1, 5)
DELIVERIES_SCHEMA = "delivery_id long, polled_at timestamp, timestamp timestamp, open double, close double"


def collect_positions(spark, *deliveries: tuple) -> list[tuple[int, float]]:
    """Return (bar hour, position) for each poll that produces a target. The third slot's bands are very wide."""
    session_cols = {"symbol": F.lit("AAA"), "date": F.lit(DAY)}
    rows = [
        (
            delivery_id,
            at(DAY, f"20:{poll_minute:02}"),
            at(DAY, f"{bar_hour}:00"),
            open_,
            close,
        )
        for delivery_id, (poll_minute, bar_hour, open_, close) in enumerate(deliveries)
    ]
    accepted_df = create_literal_df(spark, rows, DELIVERIES_SCHEMA).withColumns(
        session_cols
    )
    base_plan_df = create_literal_df(
        spark, [(1.5, 2.0)], "k_adaptive double, pos_size double"
    ).withColumns(session_cols)
    plans_df = base_plan_df.withColumn(
        "prior_move_sums", F.lit([0.01, 0.002, 0.3, None, 0.01])
    )
    targets_df = compute_target_positions(
        accepted_df, accepted_df, plans_df, Strategy(noise_window=3)
    ).orderBy("polled_at")
    return targets_df.select(
        F.unix_seconds("bar_timestamp") % 86400 / 3600, "position_ext"
    ).collect()


def test_late_breach_overrides_entry_and_correction_cancels_it(spark):
    # The late bar shifts the last bar to the third slot, where it falls inside the bands.
    in_order_deliveries = (1, 13, 100, 100), (1, 15, 100, 95)
    positions = collect_positions(
        spark,
        *in_order_deliveries,
        (2, 14, 100, 104),
        (3, 14, 100, 90),
        (3, 14, 100, 100),
    )
    assert positions == [(15, -2), (15, 2), (15, 0)]


def test_skips_bars_without_bands_and_flattens_on_closing_bar(spark):
    deliveries_with_nulls = (1, 12, None, 100), (2, 13, 100, 104), (3, 14, 100, None)
    assert (
        collect_positions(
            spark, *deliveries_with_nulls, (4, 15, 1, 1), (5, 16, 1, 1), (6, 17, 1, 1)
        )
        == [(13, 2)] * 3 + [(16, 0)] * 2
    )
