"""Build a SparkSession with the recommended config for this library. Any other session also works."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Results never depend on the session time zone; this only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Microsecond timestamps have Parquet statistics, so range filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Packed trading sessions take far more time per byte than flat rows, so even small shuffles need parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Most jobs share the model's generated code, which overflows the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("daybreak").config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so small jobs overlap. Wait for all of them before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
