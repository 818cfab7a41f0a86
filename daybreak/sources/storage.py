"""Temporary directories, intermediate tables and marker files on any Hadoop-compatible file system."""

import posixpath
import tempfile
import time
import uuid
from collections.abc import Iterable, Sequence
from typing import Self
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEAN_UP_PAUSES = (0.0, 0.15, 0.25)


def work_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under the shared checkpoint directory. It is deleted when the application exits."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    temp_dir = f"{root.rstrip('/')}/daybreak-{label}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike `createDataFrame`, it needs no Python worker to read."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )
    return df if structs else df.limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_literal_df(spark, [], schema)
    )


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, which truncates its lineage and survives executor loss."""
    return save_parquet(rows, f"{work_folder(rows.sparkSession, label)}/rows")


class TempTableStore:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = work_folder(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = _get_fs_and_path(self._spark, self._folder)
        file_system.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but the result is only valid until the context exits."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


class BucketedTempTableStore(TempTableStore):
    """Stores temporary tables bucketed by `key`, so joins on that key avoid shuffling them.

    Spark only tracks bucketing for catalog tables, so each table is registered in the catalog until the context exits.
    """

    def __init__(self, spark: SparkSession, label: str, key: str) -> None:
        super().__init__(spark, label)
        self._key, self._names = key, []
        # Use one bucket per shuffle partition, so data already grouped by the key produces one file per bucket.
        initial_partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        self.buckets = int(
            initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        )

    def __exit__(self, *exc_info: object) -> None:
        for table_name in self._names:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        super().__exit__(*exc_info)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Save a DataFrame as a bucketed table that is valid until the context exits."""
        table_name = f"daybreak_{uuid.uuid4().hex}"
        self._names.append(table_name)
        writer = rows.write.bucketBy(self.buckets, self._key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=f"{self._folder}/{table_name}",
            compression="zstd",
        )
        return self._spark.table(table_name)


def read_unbucketed(table: DataFrame) -> DataFrame:
    """Read the files of a non-empty bucketed table as plain Parquet."""
    return table.sparkSession.read.schema(table.schema).parquet(
        unquote(posixpath.dirname(table.inputFiles()[0]))
    )


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Free the disk space used by the shuffle files of completed jobs.

    Spark only deletes shuffle files once their plans are garbage-collected, and a plan only becomes unreachable after
    the cleanup triggered by an earlier collection. This therefore runs several GC cycles with a delay between them.
    """
    for delay in CLEAN_UP_PAUSES:
        time.sleep(delay)
        spark._jvm.System.gc()


class StagingTable:
    """A DataFrame staged in a new directory under `parent_dir`. It persists after application exit unless discarded."""

    def __init__(self, rows: DataFrame, parent_dir: str) -> None:
        self.name = uuid.uuid4().hex
        self._spark, self._folder = rows.sparkSession, f"{parent_dir}/{self.name}"
        rows.write.parquet(self._folder)

    def discard(self) -> None:
        """Delete this table's staging directory."""
        file_system, path = _get_fs_and_path(self._spark, self._folder)
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists and is a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full URIs of the files and directories matching a glob, including hidden ones that Spark ignores."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically write a marker file that records job progress. A crash leaves the old or the new content intact."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, path, rename_options)


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location. PySpark has no public API for either."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
