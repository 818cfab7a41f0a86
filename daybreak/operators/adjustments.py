"""Adjust historical prices for stock splits and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.clock import session_date
from daybreak.functions.values import clean_price, is_valid_price
from daybreak.operators.partitioning import skewed_join
from daybreak.operators.series import before, date_ordered_window

# Corporate actions take effect at midnight in this time zone.
EXCHANGE_ZONE = "America/New_York"
PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid `close`, if any, per symbol and `date` in the exchange time zone."""
    close = clean_price(F.col("close"))
    grouped = bars.groupBy(
        "symbol", session_date("timestamp", EXCHANGE_ZONE).alias("date")
    )
    return grouped.agg(
        F.max_by(close, F.when(close.isNotNull(), F.col("timestamp"))).alias("close")
    )


def compute_action_factors(actions: DataFrame, closes: DataFrame) -> DataFrame:
    """Deduplicate corporate actions and add each one's price adjustment `factor` and preceding `last_close`.

    An invalid split ratio or dividend is treated as missing and flagged in `bad_ratio` or `bad_dividend`.
    """
    actions = actions.distinct().withColumn("date", F.col("effective_date"))
    days = closes.join(
        actions.select("symbol", "date").distinct(), ["symbol", "date"], "full"
    )
    prior_closes = days.select(
        "symbol",
        "date",
        F.last("close", True).over(before(date_ordered_window())).alias("last_close"),
    )
    ratio = F.col("split_ratio")
    dividend = F.col("dividend")
    last_close = F.col("last_close")
    split_factor = F.when(is_valid_price(ratio), 1 / ratio).otherwise(1.0)
    dividend_factor = F.when(
        (dividend > 0) & (dividend < last_close), 1 - dividend / last_close
    ).otherwise(1.0)
    derived_cols = {
        "factor": split_factor * dividend_factor,
        "bad_ratio": F.coalesce(~is_valid_price(ratio), F.lit(False)),
        "bad_dividend": F.coalesce(
            (dividend != 0) & (~is_valid_price(dividend) | (dividend >= last_close)),
            F.lit(False),
        ),
    }
    return (
        skewed_join(actions, prior_closes, ["symbol", "date"], "action_id")
        .drop("date")
        .withColumns(derived_cols)
    )


def compute_price_factors(factors: DataFrame, closes: DataFrame) -> DataFrame:
    """For each date from `get_daily_closes`, compute the product of all later factors from `compute_action_factors`.

    `is_affected` is true for a symbol if the product differs from 1 on any of its dates.
    """
    daily_factors = factors.groupBy(
        "symbol", F.col("effective_date").alias("date")
    ).agg(F.product("factor").alias("factor"))
    later_dates = before(Window.partitionBy("symbol").orderBy(F.desc("date")))
    days = closes.withColumn("has_bars", F.lit(True)).join(
        daily_factors, ["symbol", "date"], "full"
    )
    cumulative = days.withColumn(
        "price_factor", F.coalesce(F.product("factor").over(later_dates), F.lit(1.0))
    )
    is_affected = F.bool_or(F.col("price_factor") != 1).over(
        Window.partitionBy("symbol")
    )
    return cumulative.filter("has_bars").select(
        "symbol", "date", "price_factor", is_affected.alias("is_affected")
    )


def with_price_factors(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Join the output of `compute_price_factors` to bars on symbol and exchange date."""
    dated = bars.withColumn("date", session_date("timestamp", EXCHANGE_ZONE))
    return dated.join(factors, ["symbol", "date"]).drop("date")


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Multiply each price column present in `bars` by `price_factor`."""
    return bars.withColumns(
        {
            name: F.col(name) * F.col("price_factor")
            for name in PRICE_COLUMNS
            if name in bars.columns
        }
    )
