"""Repartitioning and join helpers for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.operators.series import Keys

# Number of salt buckets. Must be a power of two, because the salt is taken from the low bits of a hash.
SALTS = 32
# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 50_000


def top_n_per_group(
    rows: DataFrame, by: Keys, order: Sequence[Column | str], n: int, rank: str = "seq"
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn(rank, row_number)
        .filter(F.col(rank) <= n)
        .withColumn(rank, F.col(rank).cast("long"))
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame with an explicit partition count, so AQE does not coalesce it.

    Uses round-robin partitioning if no keys are given.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per `key`, salting `rows` by `salt_col` to spread each key across tasks."""
    salted = rows.withColumn("_salt", F.hash(salt_col).bitwiseAND(SALTS - 1))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if its row count is small, otherwise use a salted join."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt_col, how)


def salt_bitmask(salt_col: str) -> Column:
    """Build the `_salts` aggregate for `salted_aggregate_join`: a bitmask of the salts present in each group."""
    salt_bit = F.call_function(
        "shiftleft", F.lit(1), F.hash(salt_col).bitwiseAND(SALTS - 1)
    )
    return F.bit_or(salt_bit).alias("_salts")


def salted_aggregate_join(
    rows: DataFrame,
    group_aggs: DataFrame,
    keys: Keys,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group aggregates with a salted join. The aggregates must include `salt_bitmask`.

    Each group is only replicated for the salts it uses, so salting adds little overhead for the many small groups.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)),
        lambda bit: F.bit_get("_salts", bit) == 1,
    )
    replicated = group_aggs.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    salted = rows.withColumn("_salt", F.hash(salt_col).bitwiseAND(SALTS - 1))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def skewed_join(
    rows: DataFrame, table: DataFrame, keys: Keys, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Like `salted_join`, for a table too large to fully replicate. Keys are only replicated for salts in `rows`."""
    matched_lookup = (
        rows.groupBy(*keys).agg(salt_bitmask(salt_col)).join(table, list(keys))
    )
    return salted_aggregate_join(rows, matched_lookup, keys, salt_col, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Keys,
    salt_col: str,
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Only rows whose group satisfies the `having` condition are returned. Keys must not be null.
    """
    return salted_aggregate_join(
        rows,
        rows.groupBy(*keys).agg(*aggregates, salt_bitmask(salt_col)).filter(having),
        keys,
        salt_col,
    )
