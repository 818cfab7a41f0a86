"""A merge-on-read Parquet table whose upsert cost depends only on the incoming rows."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.operators.bars import get_latest_versions
from daybreak.operators.series import Keys
from daybreak.sources import storage

BASE_REVISION = 0
# Compaction threshold: the number of delta (non-base) revisions in a partition.
MAX_REVISIONS = 16


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer table with one row per key, stored in `<partition>=<date>/revision=<n>` directories.

    Each write adds a revision without modifying the others, and reads return the latest version of each key.
    Compaction merges a partition's revisions into its base, revision 0.

    Attributes:
        schema: The table schema, including the `partition` column.
        key: The primary key columns.
        version: Columns that identify and order a row's versions. If empty, the latest revision takes precedence.
        partition: The date column to partition by. It must be functionally dependent on the key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Keys
    version: Keys = ()
    partition: str = "date"

    def read(
        self, partitions: Sequence[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were `before` a revision. Empty until the first write."""
        revision_dirs = self._folders(partitions, before)
        base_df = self._scan(
            [
                path
                for path, (_, revision) in revision_dirs.items()
                if revision == BASE_REVISION
            ]
        )
        delta_dirs = {
            path: day
            for path, (day, revision) in revision_dirs.items()
            if revision != BASE_REVISION
        }
        if not delta_dirs:
            return base_df.drop("revision")
        # Include the partition column in the key so that filters on it are pushed down to the scan.
        merge_key = list(dict.fromkeys((*self.key, self.partition)))
        changes_df = self._scan(list(delta_dirs))
        if self.version or len(delta_dirs) == len(revision_dirs):
            has_deltas = F.col(self.partition).isin(sorted(set(delta_dirs.values())))
            changes_df = changes_df.unionByName(base_df.filter(has_deltas))
            unchanged_df = base_df.filter(~has_deltas)
        else:
            unchanged_df = base_df.join(changes_df, merge_key, "left_anti")
        return (
            get_latest_versions(changes_df, (*self.version, "revision"), merge_key)
            .unionByName(unchanged_df)
            .drop("revision")
        )

    def written_rows(
        self, partitions: Sequence[date], before: int | None = None
    ) -> DataFrame:
        """Like `read`, but skip deduplication to avoid a shuffle. May return superseded and duplicate rows."""
        return self._scan(list(self._folders(partitions, before))).drop("revision")

    def last_revision(self) -> int | None:
        """Return the highest revision that contains rows, or None if the table is empty."""
        return max((revision for _, revision in self._folders().values()), default=None)

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Upsert rows, which must have unique keys. Rewriting a revision overwrites it, so retries are idempotent."""
        self.recover()
        # Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
        rebalanced_df = df.withColumn("revision", F.lit(revision)).hint(
            "rebalance", self.partition
        )
        writer = rebalanced_df.sortWithinPartitions(
            self.partition, "revision", *self.key
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition, "revision"
        ).parquet(self.path)

    def compact(
        self, until: date = date.max, min_revisions: int = MAX_REVISIONS
    ) -> None:
        """Compact the partitions before `until` that have at least `min_revisions` delta revisions.

        Overwriting a directory is not atomic, so the rows are first staged and recorded in a marker file. `recover`
        uses the marker to complete an interrupted compaction.
        """
        self.recover()
        counts = Counter(
            day
            for day, revision in self._folders().values()
            if revision != BASE_REVISION and day < until
        )
        for day in sorted(
            day for day, count in counts.items() if count >= min_revisions
        ):
            staging_table = storage.StagingTable(
                self.read([day]).drop(self.partition), f"{self.path}/_staged"
            )
            storage.write_marker(
                self.spark, f"{self.path}/_pending", f"{day} {staging_table.name}"
            )
            self.recover()
            staging_table.discard()

    def recover(self) -> None:
        """Commit the pending staged partition, if any. A writer that reads before writing must call this explicitly."""
        pending = storage.read_marker(self.spark, f"{self.path}/_pending")
        if pending:
            day, staging_name = pending.split()
            self._replace_partition(
                day, self.spark.read.parquet(f"{self.path}/_staged/{staging_name}")
            )
            storage.write_marker(self.spark, f"{self.path}/_pending")

    def _replace_partition(self, day: str, df: DataFrame) -> None:
        sorted_df = df.withColumn(
            "revision", F.lit(BASE_REVISION)
        ).sortWithinPartitions(
            "revision", *(name for name in self.key if name != self.partition)
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("revision").parquet(f"{self.path}/{self.partition}={day}")

    def _folders(
        self, partitions: Sequence[date] | None = None, before: int | None = None
    ) -> dict[str, tuple[date, int]]:
        """Map each revision directory to its partition date and revision, listing only the requested partitions."""
        date_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        revision_dirs = {}
        for path in storage.glob_paths(
            self.spark, f"{self.path}/{self.partition}={date_glob}/revision=*"
        ):
            day, revision = (
                segment.partition("=")[2] for segment in path.split("/")[-2:]
            )
            if before is None or int(revision) < before:
                revision_dirs[path] = date.fromisoformat(day), int(revision)
        return revision_dirs

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, revision long"
        if not paths:
            return storage.create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
