"""Tests for rolling windows (compared with pandas) and data skew handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from daybreak.operators.features import features_by_slot, pack_sessions
from daybreak.operators.partitioning import salted_join
from daybreak.operators.series import with_rolling_aggregates
from tests.comparison import to_pandas


def get_largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def plain_shuffles(spark_setting):
    """Disable auto-broadcast joins and AQE partition coalescing to get the plans used for large inputs."""
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("exclude_current", [False, True])
def test_rolling_aggregates_support_per_series_window_length(spark, exclude_current):
    df = spark.range(40 * 60).selectExpr(
        "id div 60 + 1 AS length",
        "date_from_unix_date(id % 60 * 3) AS date",
        "if(id % 47 = 0, NULL, sin(id)) AS value",
    )
    for name, length in {"own": F.col("length"), "fixed": 7}.items():
        df = with_rolling_aggregates(
            df, ["length"], "value", length, {name: F.sum}, exclude_current
        )
    for length, series in to_pandas(df, "date").groupby("length"):
        values = series.value.shift(int(exclude_current))
        assert series.own.tolist() == approx(
            values.rolling(length).sum().tolist(), nan_ok=True
        )
        assert series.fixed.tolist() == approx(
            values.rolling(7).sum().tolist(), nan_ok=True
        )


def test_salted_join_preserves_rows_and_distributes_skewed_key(spark, plain_shuffles):
    skewed_df = spark.range(9000).selectExpr(
        "if(id < 8000, 'heavy', string(id % 2)) AS key", "id"
    )
    lookup_df = spark.createDataFrame(
        [("heavy", 1), ("0", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert dict(joined_df.groupBy("value").count().collect()) == {
        1: 8000,
        2: 500,
        None: 500,
    }
    assert get_largest_partition_fraction(joined_df) < 0.3


def test_single_symbol_is_distributed_across_partitions(spark, plain_shuffles):
    timestamp_expr = (
        "timestamp_seconds(id div 390 * 86400 + id % 390 * 60) AS timestamp"
    )
    bars = spark.range(100 * 390).selectExpr(
        "'AAA' AS symbol", timestamp_expr, "9 AS open", "9 AS close"
    )
    sessions = pack_sessions(bars)
    slot_features = features_by_slot(sessions)
    assert (
        max(
            get_largest_partition_fraction(sessions),
            get_largest_partition_fraction(slot_features),
        )
        < 0.3
    )
    assert np.array_equal(
        to_pandas(slot_features, "timestamp").minute, np.tile(np.arange(1, 391), 100)
    )
