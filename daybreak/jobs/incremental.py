"""Incremental backtest that processes each new load without recomputing the full history."""

from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.operators import features, noise, performance, regime, sizing
from daybreak.operators.partitioning import top_n_per_group, salted_join
from daybreak.operators.series import SYMBOL_KEYS, distinct_dates
from daybreak.plans.backtest import score
from daybreak.sources import storage
from daybreak.strategy import STANDARD, Strategy

DAILY_PNL_SCHEMA = "symbol string, date date, load_no long, target_vol double, daily_pnl double, equity_curve double"


@dataclass(frozen=True)
class IncrementalBacktest:
    """Daily PnL and equity table under `folder`, equivalent to one run over all loads with fixed target volatilities.

    Each load has its own directory containing its daily results and the state the next load needs: the return moments
    of recent sessions and the recent moves for each time-of-day slot. A commit marker is written last, so an
    interrupted load can safely be retried.
    """

    spark: SparkSession
    folder: str
    strategy: Strategy = STANDARD

    def add_load(self, load_no: int, bars: DataFrame) -> None:
        """Score a load of complete sessions. Load 1 sets the target volatilities; committed loads are skipped.

        Bars already processed by an earlier load are ignored, so loads may overlap.

        Raises:
            ValueError: If the load contains new bars in or before a symbol's last stored session, since they would
                change stored results. This happens when the previous load ended mid-session.
        """
        if self._is_finished(load_no):
            return
        if load_no != 1 and not self._is_finished(load_no - 1):
            raise ValueError(f"Load {load_no} cannot come before load {load_no - 1}")
        if load_no != 1 and storage.read_marker(
            self.spark, self._path(1, "_finished")
        ) != repr(self.strategy):
            raise ValueError(
                f"The backtest in {self.folder} was started with another strategy"
            )
        feature_bars, moments = self._store_history(load_no, bars)
        volatility = regime.with_previous_vol(
            regime.with_realized_vol(moments, self.strategy)
        )
        new_days = regime.with_regime(volatility, self.strategy).filter("is_new")
        days_with_targets = new_days.join(
            self._targets(load_no, volatility), "symbol", "left"
        )
        sized_days = sizing.with_position_size(days_with_targets, self.strategy)
        run = score(
            noise.with_noise(feature_bars, self.strategy).filter("is_new"),
            sized_days,
            self.strategy,
        )

        opening_equity = (
            self.days()
            .groupBy("symbol")
            .agg(F.max_by("equity_curve", "date").alias("opening"))
        )
        equity_df = performance.with_equity(run.daily).join(
            opening_equity, "symbol", "left"
        )
        result_df = equity_df.select(
            "symbol",
            "date",
            F.lit(load_no).cast("long").alias("load_no"),
            "target_vol",
            "daily_pnl",
            (F.coalesce("opening", F.lit(1.0)) * F.col("equity_curve")).alias(
                "equity_curve"
            ),
        )
        storage.save_parquet(result_df, self._path(load_no, "days"))
        storage.write_marker(
            self.spark, self._path(load_no, "_finished"), repr(self.strategy)
        )

    def days(self) -> DataFrame:
        """Return the daily PnL and equity from all committed loads."""
        paths = [
            self._path(load_no, "days")
            for load_no in takewhile(self._is_finished, count(1))
        ]
        return (
            self.spark.read.schema(DAILY_PNL_SCHEMA).parquet(*paths)
            if paths
            else storage.create_literal_df(self.spark, [], DAILY_PNL_SCHEMA)
        )

    def _store_history(
        self, load_no: int, bars: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Write the load's feature bars and session moments (`is_new`), plus lookback rows for the rolling windows."""
        sessions = features.pack_sessions(bars, self.strategy.zone)
        if load_no > 1:
            last_dates = (
                self._previous(load_no, "moments")
                .groupBy("symbol")
                .agg(F.max("date").alias("stored_until"))
            )
            is_new_session = F.coalesce(
                F.col("date") > F.col("stored_until"), F.lit(True)
            )
            sessions = salted_join(sessions, last_dates, "symbol", "date", "left")
            self._refuse_unseen_bars(load_no, sessions.filter(~is_new_session))
            sessions = sessions.filter(is_new_session)

        def save_with_lookback(
            name: str, new_df: DataFrame, group_keys: tuple[str, ...], lookback: int
        ) -> DataFrame:
            df = new_df.withColumn("is_new", F.lit(True))
            if load_no > 1:
                lookback_df = top_n_per_group(
                    self._previous(load_no, name),
                    group_keys,
                    [F.desc("date")],
                    lookback,
                )
                df = df.unionByName(
                    lookback_df.drop("seq").withColumn("is_new", F.lit(False))
                )
            return storage.save_parquet(df, self._path(load_no, name))

        new_bars = features.features_by_session(sessions, self.strategy.zone)
        feature_bars = save_with_lookback(
            "features", new_bars, ("symbol", "minute"), self.strategy.noise_window
        )
        new_moments = regime.session_moments(feature_bars.filter("is_new"))
        # Keep one extra session: its close is needed for the first overnight return in the volatility window.
        return feature_bars, save_with_lookback(
            "moments", new_moments, SYMBOL_KEYS, self.strategy.rv_window + 1
        )

    def _refuse_unseen_bars(
        self, load_no: int, overlapping_sessions: DataFrame
    ) -> None:
        dates = distinct_dates(overlapping_sessions)
        if not dates:
            return
        stored_df = self.spark.read.parquet(
            *(self._path(prior_load, "features") for prior_load in range(1, load_no))
        )
        incoming_df = overlapping_sessions.select(
            "symbol", "date", F.explode("bars.timestamp").alias("timestamp")
        )
        late_bar = incoming_df.join(
            stored_df.filter(F.col("date").isin(dates)),
            ["symbol", "timestamp"],
            "left_anti",
        ).first()
        if late_bar:
            raise ValueError(
                f"Load {load_no} has new bars of {late_bar.symbol!r} on {late_bar.date}, a closed date"
            )

    def _targets(self, load_no: int, volatility: DataFrame) -> DataFrame:
        path = f"{self.folder}/target_vols"
        if load_no == 1:
            return storage.save_parquet(
                sizing.target_vols(regime.with_split(volatility, self.strategy)), path
            )
        return self.spark.read.schema("symbol string, target_vol double").parquet(path)

    def _previous(self, load_no: int, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(load_no - 1, name))

    def _is_finished(self, load_no: int) -> bool:
        return bool(storage.read_marker(self.spark, self._path(load_no, "_finished")))

    def _path(self, load_no: int, name: str) -> str:
        return f"{self.folder}/loads/{load_no}/{name}"
