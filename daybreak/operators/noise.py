"""The intraday noise profile: the average price move from the open at each slot of a session.

A slot's history includes only sessions that contain the slot; any number of shorter sessions may be skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import alias_columns, make_struct
from daybreak.operators.series import SYMBOL_KEYS, Keys, with_rolling_aggregates
from daybreak.strategy import Strategy

BAR_FIELDS = ("timestamp", "second", "minute", "close", "ret")


def slot_keys(features: DataFrame, by: Keys = SYMBOL_KEYS) -> Keys:
    """Return a slot's key columns, including `slot_block` if present so that the existing partitioning is reused."""
    return (
        (*by, "slot_block", "minute")
        if "slot_block" in features.columns
        else (*by, "minute")
    )


def with_noise(
    features: DataFrame,
    strategy: Strategy,
    by: Keys = SYMBOL_KEYS,
    name: str = "avg_move_ext",
) -> DataFrame:
    """Add the rolling mean move of each bar's slot over `noise_window` sessions. Requires one bar per slot and session."""
    return _with_mean_move(
        features, slot_keys(features, by), "move_from_open", strategy, name
    )


def compute_slot_noise(
    features: DataFrame, slot: Column, strategy: Strategy
) -> DataFrame:
    """Compute the noise profile for slots that may hold several bars per session, averaging their moves first."""
    moves = features.groupBy("symbol", "date", slot.alias("slot")).agg(
        F.count("*").alias("n_bars"), F.avg("move_from_open").alias("move")
    )
    return _with_mean_move(moves, ("symbol", "slot"), "move", strategy, "avg_move_ext")


def attach_noise(features: DataFrame, strategy: Strategy) -> DataFrame:
    """Add the noise estimate like `with_noise`, but allow several bars of a session to share a `minute`."""
    profile = compute_slot_noise(features, F.col("minute"), strategy)
    noise = profile.select(
        "symbol", "date", F.col("slot").alias("minute"), "avg_move_ext"
    )
    return features.join(noise, ["symbol", "date", "minute"], "left")


def repack_sessions(
    features: DataFrame, extra_fields: Keys, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Pack feature bars back into sessions in time order, keeping `BAR_FIELDS` and `extra_fields`."""
    sessions = features.withColumn("bar", F.struct(*BAR_FIELDS, *extra_fields)).groupBy(
        *by, "date"
    )
    return sessions.agg(
        F.max("open_price").alias("open_price"),
        F.sort_array(F.collect_list("bar")).alias("bars"),
    )


def pack_bars_with_noise(
    features: DataFrame, by: Keys = SYMBOL_KEYS, noises: Keys = ("avg_move_ext",)
) -> DataFrame:
    """Pack the bars that have a noise estimate back into sessions."""
    return repack_sessions(features.filter(F.coalesce(*noises).isNotNull()), noises, by)


def pack_noise_variants(
    features: DataFrame, strategies: Sequence[Strategy]
) -> DataFrame:
    """Return packed sessions for each distinct (`noise_window`, `prior_noise`) pair in `strategies`.

    The estimates are separate columns that share one pair of shuffles; sessions are only replicated afterwards.
    """
    variants = list(
        {
            (strategy.noise_window, strategy.prior_noise): strategy
            for strategy in strategies
        }.values()
    )
    noise_cols = [f"noise_{i}" for i in range(len(variants))]
    for name, strategy in zip(noise_cols, variants):
        features = with_noise(features, strategy, name=name)
    variant_structs = [
        make_struct(
            noise_no=i,
            noise_window=F.lit(variant.noise_window).cast("long"),
            prior_noise=variant.prior_noise,
        )
        for i, variant in enumerate(variants)
    ]

    def select_variant_noise(bar_or_bars: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("noise_no") == i, bar_or_bars[name])
                for i, name in enumerate(noise_cols)
            )
        )

    bars = F.col("bars")
    fields = {
        **{field: bars[field] for field in BAR_FIELDS},
        "avg_move_ext": select_variant_noise(bars),
    }
    return (
        pack_bars_with_noise(features, noises=noise_cols)
        .select("*", F.inline(F.array(*variant_structs)))
        .filter(F.exists(bars, lambda bar: select_variant_noise(bar).isNotNull()))
        .withColumn(
            "bars", F.filter(bars, lambda bar: select_variant_noise(bar).isNotNull())
        )
        .withColumn("bars", F.arrays_zip(*alias_columns(fields)))
        .drop("noise_no")
    )


def _with_mean_move(
    df: DataFrame, slot_cols: Keys, move_col: str, strategy: Strategy, name: str
) -> DataFrame:
    rolling_sums = with_rolling_aggregates(
        df,
        slot_cols,
        move_col,
        strategy.noise_window,
        {name: F.sum},
        strategy.prior_noise,
    )
    return rolling_sums.withColumn(name, F.col(name) / strategy.noise_window)
