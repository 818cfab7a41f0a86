"""Run a daybreak job, write its tables and reports to subdirectories of --output, and print their first rows."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybreak.jobs import account, backtests, market_data, training
from daybreak.jobs.incremental import IncrementalBacktest
from daybreak.jobs.result import JobResult
from daybreak.operators import sizing
from daybreak.operators.bars import resample_to_width, filter_bar_range
from daybreak.plans.backtest import daily_regime
from daybreak.plans.sweep import GRID_COLUMNS
from daybreak.queries import all_queries
from daybreak.session import build_session
from daybreak.sources import schemas
from daybreak.sources.storage import materialize, save_parquet
from daybreak.sources.tables import read_parquet, stream_parquet
from daybreak.strategy import STANDARD, ParameterGrid, Strategy
from daybreak.streaming.feed_health import DeliveryAudit, FeedGapMonitor
from daybreak.streaming.live_bars import LiveBarTable, VolatilityWatch
from daybreak.streaming.running import POLL_INTERVAL
from daybreak.streaming.tick_bars import TickBarBuilder
from daybreak.streaming.trader import TradingDesk

Command = Callable[[SparkSession, argparse.Namespace], JobResult | StreamingQuery]

INSTANT = {"type": datetime.fromisoformat, "metavar": "INSTANT"}
OPTIONS = {
    "output": {"help": "folder under which the job keeps its tables"},
    "bars": {"help": "Parquet table of minute bars, or a bar store"},
    "csv": {"help": "folder of CSV snapshots"},
    "responses": {"help": "Parquet table of provider responses"},
    "actions": {"help": "Parquet table of splits and dividends"},
    "orders": {"help": "Parquet table of sent orders"},
    "fills": {"help": "Parquet table of the broker's fills"},
    "ticks": {"help": "Parquet table of trades"},
    "model": {
        "type": pkgutil.resolve_name,
        "help": "module:function that turns feature bars into scored bars",
    },
    "bar-minutes": {"type": int, "help": "roll the bars up to this width first"},
    "feed": {"help": "Parquet table to which the feed adds files"},
    "data": {"help": "folder of the standard tables"},
    "symbols": {"nargs": "+", "help": "only these symbols"},
    "start": {
        **INSTANT,
        "help": "first instant, in ISO format; UTC unless it names an offset",
    },
    "end": {**INSTANT, "help": "last instant, included"},
    "as-of": {**INSTANT, "help": "the instant that counts as now"},
    "load-no": {"type": int, "help": "number of this load, from 1"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "poll-seconds": {
        "type": float,
        "default": POLL_INTERVAL.total_seconds(),
        "help": "default: %(default)s",
    },
    "files-per-batch": {
        "type": int,
        "help": "read at most this many of the feed's files in one micro-batch",
    },
    "catch-up": {
        "action": "store_true",
        "help": "work through what has arrived, then stop",
    },
}
RANGE_OPTIONS = ("symbols", "start", "end")
STREAMING_OPTIONS = ("poll-seconds", "files-per-batch", "catch-up")

PARSER = argparse.ArgumentParser(prog="daybreak", description=__doc__)
COMMANDS = PARSER.add_subparsers(required=True, metavar="COMMAND")


def _add_strategy_options(
    parser: argparse.ArgumentParser, defaults: Strategy, swept: Sequence[str]
) -> None:
    group = parser.add_argument_group("strategy", "see daybreak.Strategy")
    for field in fields(Strategy):
        if field.name in swept:
            option = {
                "type": field.type,
                "nargs": "+",
                "default": getattr(ParameterGrid(), field.name),
            }
        elif field.type is bool:
            option = {"action": "store_true"}
        else:
            parse = time.fromisoformat if field.type is time else field.type
            option = {"type": parse, "default": getattr(defaults, field.name)}
        group.add_argument(
            f"--{field.name.replace('_', '-')}", help="default: %(default)s", **option
        )


def command(
    required: Sequence[str],
    optional: Sequence[str] = (),
    strategy: Strategy | None = None,
    swept: Sequence[str] = (),
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `OPTIONS`, plus one option per field of `strategy`.

    Fields listed in `swept` accept multiple values.
    """

    def register(handler: Command) -> Command:
        help_text = inspect.getdoc(handler)
        parser = COMMANDS.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        parser.set_defaults(run=handler)
        for name in (*required, "output", *optional):
            parser.add_argument(
                f"--{name}", required=name not in optional, **OPTIONS[name]
            )
        if strategy:
            _add_strategy_options(parser, strategy, swept)
        return handler

    return register


@command(["responses", "start", "end"], ["symbols", "bar-minutes"])
def sample(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Export the provider's bars for a time range as CSV."""
    responses = read_parquet(spark, args.responses, schemas.BAR_RESPONSES)
    return market_data.export_sample(
        responses, args.output, args.start, args.end, args.symbols, args.bar_minutes
    )


@command(["bars", "as-of"], ["symbols", "bar-minutes"])
def snapshot(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Export the trailing year of bars as CSV."""
    return market_data.export_snapshot(
        _bars(spark, args), args.output, args.as_of, args.symbols, args.bar_minutes
    )


@command(["csv"])
def import_csv(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Convert CSV snapshots to a Parquet table of bars."""
    imported = market_data.import_csv(args.csv, args.output)
    return replace(
        imported, table=save_parquet(imported.table, f"{args.output}/imported_bars")
    )


@command(["bars"])
def load(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Load an archive of bars into the bar store."""
    return market_data.load_archive(_bars(spark, args), args.output)


@command(["responses"])
def merge(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Upsert the provider's new and revised bars into the bar store."""
    return market_data.merge_responses(
        read_parquet(spark, args.responses, schemas.BAR_RESPONSES), args.output
    )


@command(["bars"], [*RANGE_OPTIONS, "bar-minutes"], STANDARD)
def backtest(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Backtest a range of bars, and save daily PnL and equity."""
    backtest_args = (
        args.start,
        args.end,
        args.symbols,
        _strategy(args),
        args.bar_minutes,
    )
    return backtests.backtest_range(_bars(spark, args), args.output, *backtest_args)


@command(["bars", "model"], [*RANGE_OPTIONS, "bar-minutes"], STANDARD)
def custom_backtest(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Backtest a custom model, and save its scored bars, daily PnL and equity."""
    backtest_args = (
        args.start,
        args.end,
        args.symbols,
        _strategy(args),
        args.bar_minutes,
    )
    return backtests.backtest_custom(
        _bars(spark, args), args.output, args.model, *backtest_args
    )


@command(["bars", "actions"], ["symbols"], STANDARD)
def adjusted_backtest(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Backtest on prices adjusted for splits and dividends, and show which days are affected."""
    actions = read_parquet(spark, args.actions, schemas.CORPORATE_ACTIONS)
    return backtests.backtest_adjusted(
        _bars(spark, args), actions, args.output, args.symbols, _strategy(args)
    )


@command(["csv"], strategy=STANDARD)
def csv_backtest(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Backtest CSV snapshots, and save daily PnL and equity."""
    return backtests.backtest_csv(args.csv, args.output, _strategy(args))


@command(["csv"], strategy=Strategy())
def diagnose(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Summarize the strategy's trading activity and daily PnL on CSV snapshots."""
    return backtests.diagnose_csv(args.csv, args.output, _strategy(args))


@command(
    [], ["bars", "csv", *RANGE_OPTIONS, "bar-minutes"], STANDARD, swept=GRID_COLUMNS
)
def sweep(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Backtest a parameter grid on either --bars or --csv."""
    if bool(args.bars) == bool(args.csv):
        PARSER.error("sweep needs either --bars or --csv")
    bars = (
        _bars(spark, args)
        if args.bars
        else market_data.import_csv(args.csv, args.output).table
    )
    grid = ParameterGrid(**{name: getattr(args, name) for name in GRID_COLUMNS})
    selected_bars = resample_to_width(
        filter_bar_range(bars, args.start, args.end, args.symbols), args.bar_minutes
    )
    return backtests.sweep_grid(
        selected_bars, args.output, grid, _strategy(args, swept=GRID_COLUMNS)
    )


@command(["bars"], strategy=STANDARD)
def search(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Tune each symbol's band parameters on its training split."""
    return backtests.search_parameters(_bars(spark, args), args.output, _strategy(args))


@command(["bars", "load-no"], RANGE_OPTIONS, STANDARD)
def extend(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Extend a stored backtest with an incremental load of new sessions."""
    incremental_backtest = IncrementalBacktest(spark, args.output, _strategy(args))
    incremental_backtest.add_load(
        args.load_no,
        filter_bar_range(_bars(spark, args), args.start, args.end, args.symbols),
    )
    return JobResult(incremental_backtest.days())


@command(["bars"], strategy=STANDARD)
def plan(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Save the next session's band multipliers, position sizes and noise estimates."""
    return backtests.plan_next_session(_bars(spark, args), args.output, _strategy(args))


@command(["bars"], strategy=STANDARD)
def train_forecast(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Train and save the volatility forecast model."""
    return training.train_volatility_forecast(
        _bars(spark, args), args.output, _strategy(args)
    )


@command(["bars"], strategy=STANDARD)
def train_wins(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Train and save the model that predicts winning entries."""
    return training.train_entry_win_model(
        _bars(spark, args), args.output, _strategy(args)
    )


@command(["bars"], strategy=STANDARD)
def train_types(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Cluster trading sessions into session types."""
    return training.train_session_types(
        _bars(spark, args), args.output, _strategy(args)
    )


@command(["orders", "fills"])
def reconcile(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Reconcile submitted orders with broker fills, and report position mismatches."""
    return account.reconcile_fills(*_read_orders_and_fills(spark, args), args.output)


@command(["orders", "fills", "ticks"])
def statement(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Compute daily holdings and realized and unrealized PnL from broker fills."""
    ticks = read_parquet(spark, args.ticks, schemas.TRADE_TICKS)
    return account.build_pnl_statement(
        *_read_orders_and_fills(spark, args), ticks, args.output
    )


@command(["feed", "bars"], ["symbols", *STREAMING_OPTIONS], STANDARD)
def trade(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Generate target positions and order intents from the live bar feed."""
    trader = TradingDesk(spark, f"{args.output}/trading", _strategy(args))
    return trader.start(
        _read_live_bars(spark, args),
        _bars(spark, args),
        args.symbols,
        _get_trigger_interval(args),
    )


@command(["feed"], STREAMING_OPTIONS)
def ingest(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Continuously ingest the live bar feed into a table."""
    return LiveBarTable(spark, f"{args.output}/ingest").start(
        _read_live_bars(spark, args), _get_trigger_interval(args)
    )


@command(["feed"], STREAMING_OPTIONS)
def build_bars(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Aggregate a stream of trade ticks into minute bars."""
    ticks = stream_parquet(spark, args.feed, schemas.TRADE_TICKS, args.files_per_batch)
    return TickBarBuilder(spark, f"{args.output}/tick_bars").start(
        ticks, _get_trigger_interval(args)
    )


@command(["feed"], STREAMING_OPTIONS)
def watch_deliveries(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Count late, duplicate and corrected bars in the live feed."""
    return DeliveryAudit(spark, f"{args.output}/delivery_audit").start(
        _read_live_bars(spark, args), _get_trigger_interval(args)
    )


@command(["feed"], STREAMING_OPTIONS)
def watch_silences(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Record gaps during which the live feed delivered no data."""
    return FeedGapMonitor(spark, f"{args.output}/silence_watch").start(
        _read_live_bars(spark, args), _get_trigger_interval(args)
    )


@command(["feed", "bars"], STREAMING_OPTIONS, STANDARD)
def watch_volatility(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Track each live session's realized volatility against its symbol's target."""
    tracker = VolatilityWatch(spark, f"{args.output}/volatility_watch", _strategy(args))
    target_vols = materialize(
        sizing.target_vols(daily_regime(_bars(spark, args), tracker.strategy)),
        "target-vols",
    )
    return tracker.start(
        _read_live_bars(spark, args), target_vols, _get_trigger_interval(args)
    )


@command(["name", "data"])
def query(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Run a predefined query and save the result as Parquet."""
    return JobResult(
        save_parquet(
            all_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
        )
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. Streaming queries run until stopped or, with --catch-up, until the backlog is processed."""
    args = PARSER.parse_args(argv)
    result = args.run(spark or build_session(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    for name, df in {"result": result.table, **result.reports}.items():
        print(name)
        df.show(truncate=40)


def _bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return market_data.read_bars(spark, args.bars)


def _read_orders_and_fills(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_parquet(spark, args.orders, schemas.ORDER_LOG), read_parquet(
        spark, args.fills, schemas.ORDER_FILLS
    )


def _read_live_bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_parquet(spark, args.feed, schemas.LIVE_BARS, args.files_per_batch)


def _get_trigger_interval(args: argparse.Namespace) -> timedelta | None:
    return None if args.catch_up else timedelta(seconds=args.poll_seconds)


def _strategy(args: argparse.Namespace, swept: Sequence[str] = ()) -> Strategy:
    return Strategy(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Strategy)
            if field.name not in swept
        }
    )
