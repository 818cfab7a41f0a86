"""Helpers for fitting a small numerical model to each symbol's daily series."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.operators.partitioning import repartition_for_compute

FitFunction = Callable[[np.ndarray], Mapping[str, object]]


def daily_series(daily: DataFrame, value_col: str, min_days: int) -> DataFrame:
    """Collect date-ordered `dates` and `values` arrays for each symbol with at least `min_days` non-null values."""
    non_null = daily.where(F.col(value_col).isNotNull())
    grouped = non_null.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", value_col))).alias("days")
    )
    eligible = grouped.where(F.size("days") >= min_days)
    return eligible.select(
        "symbol",
        F.col("days.date").alias("dates"),
        F.col("days")[value_col].alias("values"),
    )


def with_fit_results(series: DataFrame, fit_fn: FitFunction, schema: str) -> DataFrame:
    """Apply `fit_fn` to each row's `values` and add the results as columns, matched to `schema` by name."""

    @F.pandas_udf(schema)
    def fit_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fit_fn(values) for values in batch])

    return (
        repartition_for_compute(series)
        .withColumn("fit", fit_udf("values"))
        .select(*series.columns, "fit.*")
    )
