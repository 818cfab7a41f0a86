"""Tests against hand-calculated results on small synthetic inputs that cover ties and boundary conditions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from daybreak import ParameterGrid, Strategy
from daybreak.jobs import account
from daybreak.operators import adjustments, deliveries, orders, quality
from daybreak.plans import sweep
from daybreak.plans.variants import revision_impact
from daybreak.sources import csv_snapshots, provider, schemas
from daybreak.sources.storage import create_literal_df
from daybreak.strategy import STANDARD
from tests.awkward_market import at
from tests.test_backtest import BAR_TIMES, PRICES, SHORT_WINDOW_STRATEGY

DAY = date(2026, 1, 5)
ORDERS_SCHEMA = (
    "order_id long, symbol string, submitted_at timestamp, side string, qty long"
)
TRADES_SCHEMA = (
    "trade_id long, symbol string, timestamp timestamp, price double, size long"
)
CLOSES_SCHEMA = "symbol string, timestamp timestamp, open double, close double"


def on(time_str: str, day_offset: int = 0) -> datetime:
    return at(DAY + timedelta(day_offset), time_str)


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


def collect_normalized_rows(df, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with timestamps in UTC and floats rounded to nine decimals."""

    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return round(value, 9) if isinstance(value, float) else value

    selected_df = df.select(*columns or "*")
    return [
        tuple(map(normalize, row))
        for row in selected_df.orderBy(*selected_df.columns).collect()
    ]


def test_slippage_compares_last_trade_at_or_before_order_with_first_trade_after(table):
    ticks_df = table(
        TRADES_SCHEMA,
        (1, "A", on("23:59:59", -1), 1.0, 1),
        *(
            (3, "A", on("14:00:30"), 100.0, 1),
            (2, "A", on("14:00:30"), 90.0, 1),
            (4, "A", on("14:00:31"), 5.0, 0),
        ),
        *((6, "A", on("14:15"), 200.0, 1), (5, "A", on("14:15"), 101.0, 1)),
        *((7, "A", on("00:00", 1), 1.0, 1), (8, "a", on("14:00:40"), 1.0, 1)),
    )
    orders_df = table(
        ORDERS_SCHEMA,
        *[(1, "A", on("14:00:30"), "BUY", 1)] * 2,
        *(
            (2, "A", on("14:00:29.999999"), "buy", 1),
            (3, "A", on("14:14:59"), "buy ", 1),
        ),
        *(
            (4, "A", on("14:15"), "sell", 1),
            (5, "A", on("14:10"), "buy", 0),
            (6, "B", on("14:10"), "buy", 1),
        ),
    )
    assert collect_normalized_rows(
        orders.slippage(orders_df, ticks_df),
        "order_id",
        "price_before",
        "price_after",
        "slippage_bps",
    ) == [
        (1, 100, 101, 100),
        (2, None, 90, None),
        (3, 100, 101, -100),
        (4, 200, None, None),
        (6, None, None, None),
    ]


def test_rebalance_counts_each_valid_order_once(table):
    targets_df = table(
        "symbol string, target_shares long", ("A", 2), ("B", -1), ("C", None), ("D", 1)
    )
    order_specs = [
        ("A", "Buy", 9),
        ("A", " buy", 2),
        ("A", None, 5),
        ("A", "sell", -5),
        ("C", "buy", 1),
        ("D", "buy", 1),
    ]
    order_rows = [
        (order_id, symbol, on("14:00"), side, qty)
        for order_id, (symbol, side, qty) in enumerate(order_specs)
    ]
    result_df = orders.rebalance(
        targets_df, table(ORDERS_SCHEMA, *order_rows, order_rows[0])
    )
    assert collect_normalized_rows(result_df) == [
        ("A", 7, 2, "sell", 5, "day"),
        ("B", 0, -1, "sell", 1, "day"),
    ]


def test_book_exposure_includes_same_timestamp_orders_and_carries_overnight(table):
    intents_df = table(
        "symbol string, timestamp timestamp, side string, qty long, target_shares long",
        *(("A", on("14:00"), "buy", 2, 2), ("B", on("14:00"), "sell", 1, -1)),
        *(("A", on("15:00"), "sell", 3, -1), ("B", on("13:00", 3), "buy", 1, 0)),
    )
    assert collect_normalized_rows(orders.book_exposure(intents_df)) == [
        (on("14:00"), 2, 1, 1, 1, 3),
        (on("15:00"), 1, 0, 2, -2, 2),
        (on("13:00", 3), 1, 0, 1, -1, 1),
    ]


def test_missing_bar_gaps_include_session_open_and_exclude_close(table):
    calendar_df = table(schemas.MARKET_SESSIONS, (DAY, on("14:30"), on("14:40")))
    times_by_symbol = {
        "A": ("14:29:59", "14:31", "14:31:59", "14:32", "14:37", "14:40")
    }
    times_by_symbol |= {"B": ("14:30", "14:39:59"), "C": ("14:40",)}
    bars_df = table(
        CLOSES_SCHEMA,
        *(
            (symbol, on(bar_time), None, None)
            for symbol, times in times_by_symbol.items()
            for bar_time in times
        ),
    )
    assert collect_normalized_rows(
        quality.missing_bar_gaps(bars_df, calendar_df),
        "symbol",
        "gap_start",
        "gap_end",
        "n_minutes",
    ) == [
        ("A", on("14:30"), on("14:31"), 1),
        ("A", on("14:33"), on("14:37"), 4),
        ("A", on("14:38"), on("14:40"), 2),
        ("B", on("14:31"), on("14:39"), 8),
    ]


def test_csv_lines_are_counted_under_first_matching_rule(table):
    header = "symbol,timestamp,open,close"
    bar_line = "A,2026-01-05 14:00:00,1,1"
    files = {
        "B.csv": [
            header,
            bar_line,
            "A,2026-01-05 14:01:00,1,1",
            ",never,1",
            ",never,1,1",
            header,
            "",
            None,
        ],
        "a.csv": [header, bar_line, "A,2026-01-05T09:00:00-05:00,1,1"],
        "c.csv": ["Symbol,timestamp,open", bar_line, "A"],
        "d.csv": [None],
    }
    rows = [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert collect_normalized_rows(
        csv_snapshots.validate_files(table(schemas.CSV_LINES, *rows))
    ) == [
        ("B.csv", [], 5, 1, 1, 1, 1, 1),
        ("a.csv", [], 2, 0, 0, 0, 1, 1),
        ("c.csv", ["symbol", "close"], 2, 0, 0, 0, 0, 0),
        ("d.csv", header.split(","), 0, 0, 0, 0, 0, 0),
    ]


def test_deliveries_are_classified_by_first_matching_rule(table):
    cases = [
        ("13:35", "13:29:59", 1.0, "ignored"),
        ("13:35", "13:36", 1.0, "ignored"),
        ("13:35", "13:35", 1.0, "in_order"),
        ("13:35", "13:30", 0.0, "in_order"),
        ("13:40", "13:30", None, "repeated"),
        ("13:40", "13:35", 2.0, "corrected"),
        ("13:40", "13:35", 1.0, "corrected"),
        ("13:40", "13:34:59", 1.0, "late"),
        ("13:40", "13:35:30", 1.0, "in_order"),
        ("13:40", "13:36", 1.0, "in_order"),
    ]
    rows = [
        (n, "A", on(poll_time), on(bar_time), 1, 1, 1, close, 1, 1, 1)
        for n, (poll_time, bar_time, close, _) in enumerate(cases)
    ]
    classified_df = deliveries.classify_deliveries(
        deliveries.with_session(table(schemas.LIVE_BARS, *rows), STANDARD)
    )
    assert collect_normalized_rows(classified_df, "delivery_id", "verdict") == [
        (n, case[-1]) for n, case in enumerate(cases)
    ]


def test_best_config_ignores_test_split_and_floating_point_noise(table):
    config_means = [
        (2.0, 10, 0.5 + 1e-14, 0.9),
        (1.8, 20, 0.5, 0.1 + 1e-14),
        (1.8, 15, 0.5, 0.1),
        (1.8, 10, 0.4, 0.2),
    ]
    runs = [("A", *run) for run in (*config_means, (2.2, 10, None, 5.0))]
    runs += [("B", 2.0, 10, -1.0, None), ("C", 2.0, 10, None, 1)]
    schema = "symbol string, k_base double, noise_window long, train_mean_daily_pnl double, test_mean_daily_pnl double"
    best_configs_df = sweep.select_best_configs(
        table(schema, *runs).withColumns(
            {"train_ratio": F.lit(0.7), "cost_bps": F.lit(1.0)}
        )
    )
    actual = collect_normalized_rows(
        best_configs_df, "symbol", "n_candidates", "k_base", "noise_window", "test_rank"
    )
    assert actual == [("A", 4, 1.8, 15, 3), ("B", 1, 2.0, 10, None)]


def test_monthly_bands_and_position_sizes_are_selected_from_prior_days(table):
    dates = [
        date(2026, 1, 30),
        date(2026, 2, 1),
        date(2026, 3, 1),
        date(2026, 3, 2),
        date(2026, 4, 1),
    ]
    days_df = table(
        "symbol string, date date, prev_rv double",
        *zip("AAAAA", dates, (1, 3, 4, 8, 1)),
    )
    gross_by_config = {
        (1.0, 5): (0.1, 0.3, 0.4, 0.8),
        (1.0, 9): (0.2, 0, -1, 0),
        (2.0, 5): (0.2, 0, 4, 0),
        (2.0, 9): (9,),
    }
    rows = [
        ("A", *config, day, 1, unit_gross, 0)
        for config, returns in gross_by_config.items()
        for day, unit_gross in zip(dates, returns)
    ]
    schema = "symbol string, k_base double, noise_window long, date date, direction double, unit_gross double"
    trades_df = table(f"{schema}, unit_charged double", *rows).join(
        days_df, ["symbol", "date"]
    )
    configs_df = sweep.select_monthly_configs(
        trades_df,
        days_df,
        ParameterGrid([1.0, 2.0], [5, 9]),
        Strategy(eps=0),
        min_days=2,
    )
    # March's target volatility is 2, giving sizes 2, 2/3, 1/2 and, after a high-volatility day, 1/8. Three configs tie at 0.2.
    # April's target is 3.5, which makes the first three sizes 2, 7/6 and 7/8.
    assert collect_normalized_rows(configs_df.drop("symbol")) == [
        (date(2026, 3, 1), 2, 1.0, 5, 0.2, 2, 0.3),
        (date(2026, 4, 1), 3.5, 2.0, 5, 0.975, 0, 0),
    ]


def test_best_band_is_overfit_when_most_bands_strictly_outperform_it(table):
    # For each symbol, each band's PnL over the first and second half of the period.
    pnls_by_symbol = {
        "flips": [(3, 0), (2, 1), (1, 2)],
        "middling": [(3, 1), (1, 1 + 1e-12), (1, 2)],
        "tied": [(3, 0), (3 + 1e-12, 2), (0, 1)],
    }
    rows = [
        (symbol, DAY + timedelta(day), band, 10, pnls[day // 2] / 2)
        for symbol, band_pnls in pnls_by_symbol.items()
        for band, pnls in enumerate(band_pnls)
        for day in range(4)
    ]
    short_history_rows = [("short", *row[1:]) for row in rows[1:12]]
    daily_df = table(
        "symbol string, date date, k_base double, noise_window long, daily_pnl double",
        *rows,
        *short_history_rows,
    )
    result_df = sweep.count_overfits(daily_df, n_bands=3, n_blocks=2)
    assert collect_normalized_rows(result_df) == [
        ("flips", 4, 2, 1),
        ("middling", 4, 0, 0),
        ("tied", 4, 1, 0.5),
    ]


def test_revisions_add_remove_and_restate_days(table):
    def build_week_bars(symbol: str) -> list[tuple]:
        bars = [
            (day, *bar)
            for day, prices in PRICES.items()
            for bar in zip(BAR_TIMES, prices, prices[1:])
        ]
        return [
            (symbol, at(date(2025, 1, day), bar_time), open_, close)
            for day, bar_time, open_, close in bars
        ]

    def revise_last_close(symbol: str, close: float) -> tuple:
        return *build_week_bars(symbol)[-1][:3], close

    stored_bars = [
        bar
        for symbol in ("same", "tiny", "moved", "blanked")
        for bar in build_week_bars(symbol)
    ]
    null_close_bars = [(*bar[:3], None) for bar in build_week_bars("blanked")[-5:]]
    revisions = [
        revise_last_close("same", 96.6),
        revise_last_close("tiny", 96.6 + 1e-9),
        revise_last_close("moved", 96.4),
        *null_close_bars,
    ]
    impact_df = revision_impact(
        table(CLOSES_SCHEMA, *stored_bars),
        table(CLOSES_SCHEMA, *revisions, *build_week_bars("new")[:20]),
        SHORT_WINDOW_STRATEGY,
    )
    assert collect_normalized_rows(impact_df, "symbol", "date", "change") == [
        ("blanked", date(2025, 1, 14), "removed"),
        ("moved", date(2025, 1, 14), "restated"),
        ("new", date(2025, 1, 9), "added"),
    ]
    # After the revision, the two-unit position no longer earns ln(96.6 / 96.4) per unit.
    assert impact_df.filter("change = 'restated'").first()[3:] == approx(
        (0.01393471, 0.00978963), abs=1e-8
    )


def test_suspected_split_requires_persistent_jump_by_integer_factor(table):
    closes_by_symbol = {"split": (99, 100, 49, 50), "reverse": (1, 1, 10.2, 10)}
    closes_by_symbol |= {"crash": (110, 110, 20, 20), "print": (9, 9, 3, 9, 9)}
    bars = [
        (symbol, on("14:00", day), 1, close)
        for symbol, closes in closes_by_symbol.items()
        for day, close in enumerate(closes)
    ]
    splits_df = quality.suspected_splits(table(CLOSES_SCHEMA, *bars))
    assert collect_normalized_rows(splits_df, "symbol", "split_ratio") == [
        ("reverse", 0.1),
        ("split", 2),
    ]


def test_response_with_null_bar_list_is_invalid_but_empty_list_is_valid(spark):
    rows = [
        (1, "A", on("22:00"), None, None),
        (2, "A", on("22:00"), None, []),
        (3, "A", on("22:00"), "", []),
    ]
    invalid_df = provider.find_invalid_responses(
        spark.createDataFrame(rows, schemas.BAR_RESPONSES)
    )
    assert collect_normalized_rows(invalid_df, "response_id") == [(1,), (3,)]


def test_corporate_actions_adjust_bars_before_new_york_midnight(table):
    closes = [
        ("A", on("20:00"), 1, 50),
        ("A", on("04:59:59", 1), 1, None),
        ("A", on("05:00", 1), 1, 8),
    ]
    tuesday = DAY + timedelta(1)
    later_date = DAY + timedelta(9)
    actions = [
        *[(1, "A", tuesday, 2.0, 5.0)] * 2,
        (2, "A", tuesday, 0.0, 10.0),
        (3, "A", later_date, 0.5, 8.0),
    ]
    bars_df = table(CLOSES_SCHEMA, *closes, ("a", on("20:00"), 1, 1))
    daily_closes_df = adjustments.get_daily_closes(bars_df)
    factors_df = adjustments.compute_action_factors(
        table(schemas.CORPORATE_ACTIONS, *actions, (4, "A", DAY, 3.0, 1.0)),
        daily_closes_df,
    )
    assert collect_normalized_rows(
        factors_df.filter("bad_ratio OR bad_dividend"), "action_id", "bad_ratio"
    ) == [(2, True), (3, False)]
    adjusted_df = adjustments.with_price_factors(
        bars_df, adjustments.compute_price_factors(factors_df, daily_closes_df)
    )
    assert [
        row[-1]
        for row in collect_normalized_rows(
            adjusted_df, "symbol", "timestamp", "price_factor"
        )
    ] == [0.72, 0.72, 2, 1]


def test_fills_close_lots_in_fifo_order(table, tmp_path):
    order_specs = [("buy", 15), ("sell", 18), ("buy", 2), ("buy", 7), (None, 1)]
    orders_df = table(
        ORDERS_SCHEMA,
        *(
            (order_id, "A", on("14:00"), side, qty)
            for order_id, (side, qty) in enumerate(order_specs, 1)
        ),
    )
    fills_df = table(
        schemas.ORDER_FILLS,
        *((2, 1, on("14:00"), 12.0, 5), *[(1, 1, on("14:00"), 10.0, 10)] * 2),
        *(
            (3, 2, on("14:00", 1), 13.0, 12),
            (4, 2, on("14:00", 3), 11.0, 8),
            (5, 3, on("14:00", 4), 0.0, 1),
        ),
        *(
            (6, 4, on("14:00"), 1.0, 0),
            (7, 5, on("14:00"), 1.0, 1),
            (8, 9, on("14:00"), 1.0, 1),
        ),
    )
    reconciliation = account.reconcile_fills(orders_df, fills_df, str(tmp_path))
    assert collect_normalized_rows(
        reconciliation.table,
        "order_id",
        "status",
        "avg_price",
        "assumed_holding",
        "drift",
    )[1:] == [
        (2, "overfilled", 12.2, -3, -2),
        (3, "partial", None, -1, -3),
        (4, "unfilled", None, 6, -10),
    ]
    expected_reasons = [(6, "bad_qty"), (7, "ignored_order"), (8, "unknown_order")]
    assert (
        collect_normalized_rows(
            reconciliation.reports["ignored_fills"], "fill_id", "reason"
        )
        == expected_reasons
    )
    assert collect_normalized_rows(reconciliation.reports["drifted_holdings"]) == [
        ("A", 6, -4, -10)
    ]

    ticks_df = table(
        TRADES_SCHEMA,
        *(
            (day, "A", on("20:00", day), price, 1)
            for day, price in {-1: 9.0, 2: 14.0}.items()
        ),
    )
    statement = account.build_pnl_statement(
        orders_df, fills_df, ticks_df, str(tmp_path)
    )
    assert [row[2:] for row in collect_normalized_rows(statement.table)] == [
        (15, 9, 0, -25, -25),
        (3, 9, 32, -9, 23),
        (3, 14, 0, 6, 38),
        (-5, 14, -3, -15, 14),
        (-4, 14, 0, -12, 17),
    ]
    assert collect_normalized_rows(statement.reports["unpriced_fills"], "fill_id") == [
        (5,)
    ]
