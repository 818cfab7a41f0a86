"""Running aggregates over arbitrarily large groups.

A plain window would shuffle each group to a single task. Instead, each group is split into blocks: rows are only
sorted within their block, and preceding blocks are pre-aggregated to one row each.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.operators.series import Keys, before, so_far


def with_running_sums(
    rows: DataFrame, by: Keys, block: Column, order: Keys, **values: Column
) -> DataFrame:
    """Add the running sum of each value, including the current row. `block` must be non-decreasing in `order`."""
    return _with_running_aggregate(
        rows,
        by,
        block,
        order,
        values,
        F.sum,
        lambda prefix, current: F.coalesce(prefix + current, current),
    )


def with_running_maxima(
    rows: DataFrame, by: Keys, block: Column, order: Keys, **values: Column
) -> DataFrame:
    """Add the running maximum of each value, ignoring nulls. Arguments are the same as for `with_running_sums`."""
    return _with_running_aggregate(rows, by, block, order, values, F.max, F.greatest)


def _with_running_aggregate(
    rows: DataFrame,
    by: Keys,
    block: Column,
    order: Keys,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    rows_with_block = rows.withColumn("_block", block)
    block_aggs = rows_with_block.groupBy(*by, "_block").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    prior_blocks_window = before(Window.partitionBy(*by).orderBy("_block"))
    prefix_aggs = F.struct(
        *(aggregate(name).over(prior_blocks_window).alias(name) for name in values)
    ).alias("_earlier")
    block_window = so_far(Window.partitionBy(*by, "_block").orderBy(*order))
    running_columns = {
        name: combine(F.col("_earlier")[name], aggregate(value).over(block_window))
        for name, value in values.items()
    }
    joined = rows_with_block.join(
        block_aggs.select(*by, "_block", prefix_aggs), [*by, "_block"]
    )
    return joined.withColumns(running_columns).drop("_block", "_earlier")
