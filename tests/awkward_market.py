"""Generate a small synthetic market dataset for tests, with deliberately invalid values and malformed CSV text."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from itertools import count, cycle
from pathlib import Path
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NEW_YORK = ZoneInfo("America/New_York")
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

TRADING_DAYS = [
    date(2025, 1, 2),
    date(2025, 1, 3),
    *pd.bdate_range("2025-12-01", "2026-04-10").date,
]
NEXT_TRADING_DAY = date(2026, 4, 13)

# Symbols that differ only in case, whitespace or Unicode normalization, and symbols that need quoting in CSV.
EDGE_CASE_SYMBOLS = [
    "AAA",
    "aaa",
    " AAA ",
    "\u00c9",
    "E\u0301",
    "\U0001f600",
    "\uff21",
    'A,"B"',
    "#A\nB",
    "",
]

# Times at and around the entry window boundaries, the flatten time and midnight, in both UTC and New York time.
EDGE_TIMES = """
    00:00 00:30 09:59:59 10:00 13:30 13:45 14:00 14:30 14:31 15:00 15:29:30 15:30 15:30:01 15:59 16:00 16:01
    19:30 20:00 20:30 21:00 23:59:59.999999
""".split()
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]

INSTANT = pa.timestamp("us", "UTC")
BAR_VALUE_FIELDS = {
    name: pa.float64() for name in ("open", "high", "low", "close", "volume")
}
BAR_VALUE_FIELDS |= {"trade_count": pa.int64(), "vwap": pa.float64()}
BAR_FIELDS = {"symbol": pa.string(), "timestamp": INSTANT, **BAR_VALUE_FIELDS}
PROVIDER_FIELD_NAMES = dict(
    zip(("timestamp", *BAR_VALUE_FIELDS), ("t", "o", "h", "l", "c", "v", "n", "vw"))
)
PARAMETER_FIELDS = {
    name: pa.float64()
    for name in ("k_base", "lam", "train_ratio", "max_size", "cost_bps")
}

TABLE_FIELDS = {
    "minute_bars": BAR_FIELDS,
    "live_bars": {"delivery_id": pa.int64(), "polled_at": INSTANT, **BAR_FIELDS},
    "bar_csv_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "market_sessions": {
        "session_date": pa.date32(),
        "opens_at": INSTANT,
        "closes_at": INSTANT,
    },
    "trade_ticks": {
        **{
            "trade_id": pa.int64(),
            "symbol": pa.string(),
            "timestamp": INSTANT,
            "price": pa.float64(),
        },
        **{
            "size": pa.int64(),
            "venue": pa.string(),
            "conditions": pa.list_(pa.string()),
            "reported_at": INSTANT,
        },
    },
    "bar_responses": {
        **{
            "response_id": pa.int64(),
            "symbol": pa.string(),
            "fetched_at": INSTANT,
            "error_text": pa.string(),
        },
        "bars": pa.list_(
            pa.struct(
                {
                    provider_name: BAR_FIELDS[name]
                    for name, provider_name in PROVIDER_FIELD_NAMES.items()
                }
            )
        ),
    },
    "order_log": {
        **{"order_id": pa.int64(), "symbol": pa.string(), "submitted_at": INSTANT},
        **{"side": pa.string(), "qty": pa.int64(), "time_in_force": pa.string()},
    },
    "order_fills": {
        **{"fill_id": pa.int64(), "order_id": pa.int64(), "filled_at": INSTANT},
        **{"price": pa.float64(), "qty": pa.int64()},
    },
    "corporate_actions": {
        **{
            "action_id": pa.int64(),
            "symbol": pa.string(),
            "effective_date": pa.date32(),
        },
        **{"split_ratio": pa.float64(), "dividend": pa.float64()},
    },
    "backtest_requests": {
        **{
            "request_id": pa.int64(),
            "symbol": pa.string(),
            "start_at": INSTANT,
            "end_at": INSTANT,
        },
        **{"rv_window": pa.int64(), "noise_window": pa.int64(), **PARAMETER_FIELDS},
    },
}


def at(day: date, time_of_day: str) -> datetime:
    """Build a UTC timestamp from a date and an ISO time string."""
    return datetime.combine(day, time.fromisoformat(time_of_day), UTC)


def write_edge_case_market_data(
    output_dir: Path, keep_rows: bool = True, seed: int = 1
) -> None:
    """Write all standard tables as Parquet, with rows in random order."""
    rng = random.Random(seed)
    bars = _bars(rng)
    ticks = _generate_ticks(rng, bars)
    tables = {
        # Simulate key skew: duplicates of one bar and one trade make up about a third of their tables.
        "minute_bars": bars + rng.sample(bars, 200) + [bars[900]] * (len(bars) // 2),
        "trade_ticks": ticks + rng.sample(ticks, 50) + [ticks[300]] * (len(ticks) // 2),
        "live_bars": _generate_deliveries(rng, bars),
        "bar_csv_lines": _generate_csv_lines(rng, bars),
        "bar_responses": _generate_responses(rng, bars),
        "order_log": _orders(rng, ticks),
        "backtest_requests": _generate_requests(rng),
        "market_sessions": _generate_calendar(),
    }
    tables |= {
        "order_fills": _generate_fills(rng, tables["order_log"]),
        "corporate_actions": _generate_corporate_actions(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            rows if keep_rows else [], pa.schema(TABLE_FIELDS[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _bars(rng: random.Random) -> list[dict]:
    drifts = {day: (rng.gauss(0, 0.002), rng.gauss(0, 0.002)) for day in TRADING_DAYS}

    def generate_history(
        symbol: str,
        days: list[date],
        sector: int,
        volatility: float = 0.003,
        max_extra_bars: int = 0,
    ) -> list[dict]:
        rows, price = [], rng.uniform(20, 200)
        for day in days:
            extra_timestamps = [
                at(day, "13:31:20") + 3 * n * MINUTE
                for n in range(rng.randint(max_extra_bars // 3, max_extra_bars))
            ]
            timestamps = sorted(
                [
                    at(day, time_of_day)
                    for time_of_day in EDGE_TIMES
                    if rng.random() < 0.7
                ]
                + extra_timestamps
            )
            session_volatility = volatility * rng.lognormvariate(0, 0.6)
            for timestamp in timestamps:
                prev_price = price
                price = price * math.exp(
                    rng.gauss(
                        drifts[day][sector] if volatility else 0, session_volatility
                    )
                )
                high = max(prev_price, price)
                low = min(prev_price, price)
                values = (
                    prev_price,
                    high,
                    low,
                    price,
                    float(rng.randint(0, 900)),
                    rng.randint(0, 9),
                    price,
                )
                rows.append(
                    {
                        "symbol": symbol,
                        "timestamp": timestamp,
                        **dict(zip(BAR_VALUE_FIELDS, values)),
                    }
                )
        return rows

    bars = [
        bar
        for index, symbol in enumerate(EDGE_CASE_SYMBOLS)
        for bar in generate_history(symbol, TRADING_DAYS, index % 2)
    ]
    bars += generate_history(
        "DENSE", TRADING_DAYS, 0, volatility=0.02, max_extra_bars=90
    ) + generate_history("YOUNG", TRADING_DAYS[-28:], 1)
    bars = [_maybe_corrupt_bar(rng, bar, 0.02) for bar in bars]
    # Volatility is undefined for a single-bar day, and moves from the open are undefined when all opens are null.
    bars = [
        bar
        for bar in bars
        if (bar["symbol"], bar["timestamp"].date()) != ("aaa", TRADING_DAYS[30])
    ]
    bars += generate_history("aaa", [TRADING_DAYS[30]], 0)[:1]
    bars = [
        (
            bar | {"open": None}
            if (bar["symbol"], bar["timestamp"].date()) == ("", TRADING_DAYS[40])
            else bar
        )
        for bar in bars
    ]
    bars += (
        generate_history("FLAT", TRADING_DAYS, 0, volatility=0)
        + generate_history("ONE", TRADING_DAYS[-1:], 0)[:1]
    )
    # A split and a reverse split, followed by a crash and a day of bad prints, neither of which is a split.
    close_by_date = dict(
        zip(
            TRADING_DAYS[-10:],
            (30.0, 31.0, 10.0, 10.1, 100.0, 110.0, 20.0, 20.0, 2.0, 20.0),
        )
    )
    bars += [
        bar | {"close": close_by_date[bar["timestamp"].date()]}
        for bar in generate_history("SPLIT", TRADING_DAYS[-10:], 0, 0)
    ]
    return bars + [
        bar | dict.fromkeys(BAR_VALUE_FIELDS)
        for bar in generate_history("VOID", TRADING_DAYS[-3:], 0)
    ]


def _maybe_corrupt_bar(rng: random.Random, bar: dict, probability: float) -> dict:
    if rng.random() >= probability:
        return bar
    name = rng.choice(list(BAR_VALUE_FIELDS))
    return bar | {
        name: rng.choice(
            [None, -1] if name == "trade_count" else [*INVALID_NUMBERS, 1234.5, 0.5]
        )
    }


def _revise_bar(rng: random.Random, bar: dict) -> dict:
    revised_prices = {
        name: bar[name] and bar[name] * rng.uniform(0.98, 1.02)
        for name in ("open", "close")
    }
    return _maybe_corrupt_bar(rng, bar | revised_prices, 0.3)


def _filter_bars(bars: list[dict], symbol: str, days: list[date]) -> list[dict]:
    return [
        bar
        for bar in bars
        if bar["symbol"] == symbol and bar["timestamp"].date() in days
    ]


def _generate_deliveries(rng: random.Random, bars: list[dict]) -> list[dict]:
    rows = []
    for symbol in ("AAA", "aaa", "", "\u00c9", "FLAT", "YOUNG", "ONE", "DENSE"):
        source_bars = _filter_bars(
            bars,
            symbol,
            (
                TRADING_DAYS[-1:]
                if symbol == "DENSE"
                else [TRADING_DAYS[-40], *TRADING_DAYS[-3:]]
            ),
        )
        date_offset = NEXT_TRADING_DAY - TRADING_DAYS[-9]
        source_bars += [
            bar | {"timestamp": bar["timestamp"] + date_offset}
            for bar in _filter_bars(bars, symbol, [TRADING_DAYS[-9]])
        ]
        for bar in source_bars + [bar | {"symbol": "NEW"} for bar in source_bars[:5]]:
            minute_start = bar["timestamp"].replace(second=0, microsecond=0)
            for delay in rng.choices(
                [-1, 0, 1, 1, 1, 15, 16, 31, 91, 600], k=rng.randint(1, 3)
            ):
                version = _revise_bar(rng, bar) if rng.random() < 0.3 else bar
                rows.append(version | {"polled_at": minute_start + delay * MINUTE})
    rng.shuffle(rows)
    return [row | {"delivery_id": index} for index, row in enumerate(rows)]


def _generate_ticks(rng: random.Random, bars: list[dict]) -> list[dict]:
    rows = []
    for bar in (
        _filter_bars(bars, "AAA", TRADING_DAYS[-32:])
        + _filter_bars(bars, "", TRADING_DAYS[-32:])
        + _filter_bars(bars, "YOUNG", TRADING_DAYS[-2:])
    ):
        minute_start = (
            bar["timestamp"].replace(second=0, microsecond=0)
            + rng.choice([0, 0, 0, 2]) * MINUTE
        )
        base_price = bar["vwap"] if bar["vwap"] and 1 < bar["vwap"] < 1000 else 50.0
        for _ in range(rng.randint(0, 4)):
            timestamp = minute_start + rng.choice(
                [0 * MICROSECOND, MINUTE / 2, MINUTE / 2, MINUTE - MICROSECOND]
            )
            deadline = minute_start + 6 * MINUTE
            reported_at = rng.choice(
                [timestamp] * 5
                + [timestamp - 30 * MINUTE, deadline, deadline + MICROSECOND]
            )
            price = (
                rng.choice(INVALID_NUMBERS)
                if rng.random() < 0.03
                else base_price * rng.uniform(0.999, 1.001)
            )
            size = rng.choice([None, 0, -5] + [1, 7, 100, 250] * 10)
            trade = {
                "symbol": bar["symbol"],
                "timestamp": timestamp,
                "price": price,
                "size": size,
            }
            rows.append(trade | {"reported_at": reported_at})
    rng.shuffle(rows)
    return [row | {"trade_id": index - 100} for index, row in enumerate(rows)]


def _orders(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = [
        {
            "order_id": index,
            "symbol": rng.choice([tick["symbol"]] * 5 + ["aaa", "UNKNOWN"]),
            "submitted_at": tick["timestamp"]
            + rng.choice(
                [0 * MICROSECOND, MICROSECOND, -MICROSECOND, 7 * MINUTE, -500 * MINUTE]
            ),
            "side": rng.choice(["buy", "BUY", "buy ", "sell", "sell_short", "", None]),
            "qty": rng.choice([1, 2, 30, 30, 0, -3, None]),
        }
        for index, tick in enumerate(rng.choices(ticks[:150], k=300))
    ]
    return rows + rows[:20]


def _generate_fills(rng: random.Random, orders: list[dict]) -> list[dict]:
    rows = [
        {
            "fill_id": index,
            "order_id": rng.choice([order["order_id"]] * 20 + [-1]),
            "filled_at": order["submitted_at"]
            + rng.choice(
                [
                    0 * MICROSECOND,
                    0 * MICROSECOND,
                    -MICROSECOND,
                    90 * MINUTE,
                    3000 * MINUTE,
                ]
            ),
            "price": (
                rng.choice(INVALID_NUMBERS)
                if rng.random() < 0.1
                else rng.uniform(40, 60)
            ),
            "qty": rng.choice([1, 1, 2, 15, 15, 30, 0, -3, None]),
        }
        for index, order in enumerate(rng.choices(orders, k=600))
    ]
    return rows + rows[:20]


def _generate_corporate_actions(rng: random.Random) -> list[dict]:
    rows = [
        {
            "action_id": index,
            "symbol": rng.choice(["AAA", "DENSE", "", "FLAT", "VOID", "UNKNOWN"]),
            "effective_date": rng.choice(
                [
                    *TRADING_DAYS[::16],
                    TRADING_DAYS[-1],
                    date(2026, 2, 14),
                    date(2020, 1, 1),
                    NEXT_TRADING_DAY,
                ]
            ),
            "split_ratio": rng.choice([2.0, 0.2, 1.05, 1.0, *INVALID_NUMBERS]),
            "dividend": rng.choice([0.25, 1.5, 3.0, 1e6, *INVALID_NUMBERS]),
        }
        for index in range(70)
    ]
    return rows + rows[:10]


def _generate_responses(rng: random.Random, bars: list[dict]) -> list[dict]:
    rows = []
    for symbol in ("AAA", " AAA ", 'A,"B"', "#A\nB", "", "YOUNG"):
        source_bars = _filter_bars(
            bars, symbol, [*TRADING_DAYS[:2], TRADING_DAYS[-20], TRADING_DAYS[-1]]
        )
        source_bars += [
            bar | {"timestamp": bar["timestamp"] + timedelta(days=3)}
            for bar in source_bars
        ]
        for _ in range(4):
            response_bars = [
                _revise_bar(rng, bar) if rng.random() < 0.4 else bar
                for bar in rng.choices(source_bars, k=40)
            ]
            entries = [
                {
                    provider_name: bar[name]
                    for name, provider_name in PROVIDER_FIELD_NAMES.items()
                }
                for bar in response_bars
            ]
            fetched_at = at(NEXT_TRADING_DAY, rng.choice(["22:00", "23:00"]))
            error = rng.choice([None, None, None, None, "", "timed out"])
            rows.append(
                {
                    "symbol": symbol,
                    "fetched_at": fetched_at,
                    "error_text": error,
                    "bars": [*entries, None, {}],
                }
            )
    rows += [rows[0] | {"error_text": None, "bars": entries} for entries in (None, [])]
    rows.append(rows[1] | {"symbol": "NEW", "error_text": None})
    return [row | {"response_id": index} for index, row in enumerate(rows)]


def _generate_csv_lines(rng: random.Random, bars: list[dict]) -> list[dict]:
    timestamp_formatters = cycle(
        [
            str,
            lambda timestamp: timestamp.astimezone(NEW_YORK).isoformat(),
            lambda timestamp: timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            lambda timestamp: f" {timestamp.replace(tzinfo=None)} ",
        ]
    )

    def to_csv_lines(header: str, rows: list[dict]) -> list[str]:
        formatted_rows = [
            row | {"timestamp": next(timestamp_formatters)(row["timestamp"])}
            for row in rows
        ]
        return [
            header,
            *(
                ",".join(str(row.get(name.strip(), "")) for name in header.split(","))
                for row in formatted_rows
            ),
        ]

    number_strings = [
        "1e2",
        "+1.5E-1",
        ".5",
        "5.",
        "12.0",
        "12.5",
        "1e999",
        "0x10",
        "1d",
        "1_0",
        "n/a",
        "",
        "\t5",
        "\u0663",
    ]
    timestamp_strings = [
        *(
            "2026-02-30 10:00:00",
            "2026-01-05 24:00:00",
            "2026-01-05 10:00:60",
            "2026-01-05 10:00",
            "2026-01-05",
        ),
        *(
            "2026-1-5 10:00:00",
            "2026-01-05 10:00:00.1234567",
            "2026-01-05 10:00:00+0100",
            "2026-01-05 10:00:00 UTC",
        ),
        *(
            "2026-01-05 10:00:00.5+05:45",
            "2026-01-05T10:00:00-00:30",
            "2024-02-29 10:00:00Z",
            "2026-01-05 10:00:00.",
        ),
    ]
    short_header = "symbol,timestamp,open,close,trade_count"
    revised_bars = [
        _revise_bar(rng, bar) for bar in _filter_bars(bars, "AAA", TRADING_DAYS[58:60])
    ]
    files = {
        "a.csv": to_csv_lines(
            ",".join(BAR_FIELDS),
            _filter_bars(bars, "AAA", TRADING_DAYS[:60])
            + _filter_bars(bars, "YOUNG", TRADING_DAYS),
        ),
        "b.csv": to_csv_lines(", close,timestamp,open ,symbol", revised_bars),
        "B.csv": to_csv_lines(
            "timestamp,symbol,close,open,volume",
            _filter_bars(bars, "AAA", TRADING_DAYS[55:])
            + _filter_bars(bars, "FLAT", TRADING_DAYS),
        ),
        "numbers.csv": [
            short_header,
            *(
                f"N,2026-01-05 10:00:{n:02},{text},{text},{text}"
                for n, text in enumerate(number_strings)
            ),
        ],
        "stamps.csv": [
            short_header,
            *(f"S,{text},1,2,3" for text in timestamp_strings),
        ],
        "lines.csv": [
            short_header,
            None,
            "",
            " ",
            short_header,
            "L,2026-01-05 10:00:00,1,2",
            " ,2026-01-05 10:00:00,1,2,3",
        ]
        + [
            '"L,M",2026-01-05 10:00:00,1,2,3',
            '"L",2026-01-05 10:00:00,1,2,3',
            '"L",2026-01-05T10:00:00Z,4,,6',
        ],
        "twice.csv": [
            "symbol,timestamp,open,close,close",
            "T,2026-01-05 10:00:00,1,2,3",
        ],
        "capitals.csv": ["Symbol,timestamp,open,Close", "C,2026-01-05 10:00:00,1,2"],
        "null_header.csv": [None, "H,2026-01-05 10:00:00,1,2"],
        "only_header.csv": [short_header],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in zip(count(1), lines)
    ]
    return [
        *rows,
        {"file_name": "no_header.csv", "line_no": 2, "line_text": short_header},
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    start_times = (
        at(TRADING_DAYS[5], "15:00"),
        at(TRADING_DAYS[12], "14:30"),
        at(TRADING_DAYS[20], "00:00"),
    )
    choices = {
        "symbol": ["AAA", "DENSE", "DENSE", "aaa", "", "FLAT", "YOUNG"],
        "start_at": [None, at(date(1900, 1, 1), "00:00"), *start_times],
        "end_at": [
            None,
            at(date(2200, 1, 1), "00:00"),
            at(TRADING_DAYS[-5], "16:00"),
            at(TRADING_DAYS[-20], "00:00"),
        ],
        "k_base": [None, 0.6, 1.3],
        "lam": [None, 0.0, -0.2],
        "rv_window": [None, 2, 7],
        "noise_window": [None, 1, 2, 3, 7, 33],
        "train_ratio": [None, None, 0.0, 0.5, 1.0],
        "max_size": [None, 0.8],
        "cost_bps": [None, 0.0, 30.0],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(50)
    ]
    edge_cases = [
        *(
            {"k_base": 0.0},
            {"lam": math.nan},
            {"lam": -math.inf},
            {"rv_window": 1},
            {"noise_window": 0},
        ),
        *(
            {"train_ratio": 1.01},
            {"max_size": math.inf},
            {"cost_bps": -0.1},
            {"symbol": "UNKNOWN"},
            {"symbol": "ONE"},
        ),
        *(
            {"rv_window": 10**12},
            {"noise_window": 10**12},
            {"start_at": at(NEXT_TRADING_DAY, "00:00")},
        ),
        {
            "start_at": at(TRADING_DAYS[9], "10:00"),
            "end_at": at(TRADING_DAYS[9], "09:00"),
        },
        {
            "start_at": at(TRADING_DAYS[9], "10:00"),
            "end_at": at(TRADING_DAYS[9], "10:00"),
        },
    ]
    rows += [{"symbol": "AAA"} | overrides for overrides in edge_cases] + rows[:5]
    return [row | {"request_id": index} for index, row in enumerate(rows)]


def _generate_calendar() -> list[dict]:
    early_closes = {date(2025, 12, 24): time(13)}
    return [
        {
            "session_date": day,
            "opens_at": datetime.combine(day, time(9, 30), NEW_YORK).astimezone(UTC),
            "closes_at": datetime.combine(
                day, early_closes.get(day, time(16)), NEW_YORK
            ).astimezone(UTC),
        }
        for day in (*TRADING_DAYS, date(2025, 6, 2), NEXT_TRADING_DAY)
        if day != date(2025, 12, 25)
    ]
