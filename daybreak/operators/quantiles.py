"""Distributed quantiles for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.operators.series import Keys, so_far

BINS_PER_DOUBLING = 256
MIN_EXPONENT = -1075


def approximate_quantiles(
    df: DataFrame,
    by: Keys,
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute an approximate quantile (an observed value) per group and probability `p`, with exact `n_values`."""
    # Merging sketches loses some accuracy, so build them with higher accuracy than requested.
    sketch = F.percentile_approx(value_col, list(probabilities), int(2.5 / rank_error))
    group_quantiles = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("n_values"), sketch.alias("quantile_value"))
    )
    pairs = F.arrays_zip(F.lit(list(probabilities)).alias("p"), "quantile_value")
    return group_quantiles.select(*by, "n_values", F.inline(pairs)).select(
        *by, "p", "n_values", "quantile_value"
    )


def exact_medians(df: DataFrame, by: Keys, value_col: str) -> DataFrame:
    """Compute the exact `median` of each group's finite values. `df` is scanned twice, so it should be cheap to read.

    Spark's built-in median collects all of a group's values in one task. This instead uses a histogram to locate the
    narrow bins containing the two middle ranks, and only sorts the distinct values in those bins.
    """
    value = F.col(value_col)
    # Logarithmic bins (0.3% wide) preserve the sort order and do not require the value range to be known.
    magnitude = F.floor((F.log2(F.abs(value)) - MIN_EXPONENT) * BINS_PER_DOUBLING)
    bin_index = F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    binned = df.filter(value.isNotNull()).select(*by, bin_index.alias("bin_no"), value)

    group_window = Window.partitionBy(*by)
    group_size = F.col("group_size")
    middle_ranks = (F.floor((group_size + 1) / 2), F.floor(group_size / 2) + 1)

    def contains_rank(rank: Column) -> Column:
        return (rank > F.col("last_rank") - F.col("count")) & (
            rank <= F.col("last_rank")
        )

    histogram = binned.groupBy(*by, "bin_no").count()
    middle_bins = (
        histogram.withColumn(
            "last_rank", F.sum("count").over(so_far(group_window.orderBy("bin_no")))
        )
        .withColumn("group_size", F.sum("count").over(group_window))
        .filter(contains_rank(middle_ranks[0]) | contains_rank(middle_ranks[1]))
        .select(
            *by,
            "bin_no",
            "group_size",
            (F.col("last_rank") - F.col("count")).alias("n_below")
        )
    )
    value_counts = (
        binned.join(middle_bins, [*by, "bin_no"])
        .groupBy(*middle_bins.columns, value_col)
        .count()
    )
    bin_window = so_far(Window.partitionBy(*by, "bin_no").orderBy(value_col))
    ranked = value_counts.withColumn(
        "last_rank", F.col("n_below") + F.sum("count").over(bin_window)
    )
    low, high = (F.max(F.when(contains_rank(rank), value)) for rank in middle_ranks)
    return ranked.groupBy(*by).agg(((low + high) / 2).alias("median"))
