"""A keyed Parquet table that supports upserts without a full rewrite."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from slotcast.sources.key_filter import anti_join_keys
from slotcast.sources.storage import (
    list_committed_folders,
    glob_paths,
    overwrite_writer,
    get_size_in_bytes,
    create_local_dataframe,
)

# Compact a month once it has at least this many deltas and their total size exceeds this fraction of its base.
_COMPACTION_MIN_DELTAS = 4
_COMPACTION_MIN_RATIO = 0.1


@dataclass
class _MonthPartition:
    """The directories of one month partition: its base, if any, and the deltas written since."""

    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


class UpsertTable:
    """A merge-on-read table made of a snapshot and subsequent deltas. Reads return the latest row for each key.

    Rows are partitioned by the month of the key's first date column. An upsert writes only the changed rows. A read
    merges the months that have deltas and scans the rest directly. Compaction rewrites only months with deltas.

    Every write goes to a new version directory that becomes visible on commit, so writes are atomic and
    idempotent. Concurrent writers are not supported. Nothing is deleted; superseded directories are no longer
    read and can be cleaned up by a retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)

    def exists(self) -> bool:
        return bool(self._versions("snapshots"))

    def replace(self, df: DataFrame, balanced: bool = False) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        Set `balanced` to skip the shuffle if `df` is already rebalanced by month.
        """
        self._write(df, "snapshots", balanced)

    def upsert(self, df: DataFrame, balanced: bool = False) -> None:
        """Insert or update the rows in `df`, whose keys must be unique. Key matching is null-safe."""
        if self.exists():
            self._write(df, "changes", balanced)
        else:
            self.replace(df, balanced)
        self._compact(
            [partition for partition in self._months() if self._is_due(partition)]
        )

    def compact(self) -> None:
        """Compact every partition that has deltas, so reads no longer need to merge."""
        self._compact([partition for partition in self._months() if partition.changes])

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        partitions = self._months()
        unchanged_df = self._scan(
            [
                path
                for partition in partitions
                if not partition.changes
                for path in partition.base
            ]
        )
        changed_partitions = [
            partition for partition in partitions if partition.changes
        ]
        return (
            unchanged_df.unionByName(self._merged(changed_partitions))
            if changed_partitions
            else unchanged_df
        )

    def _merged(self, partitions: Collection[_MonthPartition]) -> DataFrame:
        base_df = self._scan(
            [path for partition in partitions for path in partition.base]
        )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/changes"
        )
        changes_df = reader.parquet(
            *(path for partition in partitions for path in partition.changes)
        )
        unchanged_df = anti_join_keys(base_df, changes_df.select(*self.key))
        if any(len(partition.changes) > 1 for partition in partitions):
            version_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("version"))
            )
            changes_df = changes_df.withColumn("age", version_rank).filter("age = 1")
        return changes_df.select(*self.schema.names).unionByName(unchanged_df)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _months(self) -> list[_MonthPartition]:
        snapshot_version = max(self._versions("snapshots"), default=0)
        writes = []
        for write_type in ["snapshots", "compacted", "changes"]:
            active_versions = {
                f"version={version}": version
                for version in self._versions(write_type)
                if version >= snapshot_version
            }
            for path in (
                glob_paths(self.spark, f"{self.path}/{write_type}/*/filed_month=*")
                if active_versions
                else []
            ):
                _, version_dir, month_dir = path.rsplit("/", 2)
                if version_dir in active_versions:
                    writes.append(
                        (active_versions[version_dir], write_type, month_dir, path)
                    )
        partitions = defaultdict(_MonthPartition)
        for _, write_type, month_dir, path in sorted(writes):
            if write_type == "changes":
                partitions[month_dir].changes.append(path)
            else:
                partitions[month_dir] = _MonthPartition([path])
        return list(partitions.values())

    def _is_due(self, partition: _MonthPartition) -> bool:
        """Return whether a partition needs compaction. The thresholds keep the cost proportional to the delta size."""
        if len(partition.changes) < _COMPACTION_MIN_DELTAS:
            return False
        return self._size(partition.changes) > _COMPACTION_MIN_RATIO * self._size(
            partition.base
        )

    def _compact(self, partitions: Collection[_MonthPartition]) -> None:
        if partitions:
            self._write(self._merged(partitions), "compacted")

    def _versions(self, write_type: str) -> list[int]:
        return [
            int(name.removeprefix("version="))
            for name in list_committed_folders(self.spark, f"{self.path}/{write_type}")
        ]

    def _size(self, paths: Sequence[str]) -> int:
        return sum(get_size_in_bytes(self.spark, path) for path in paths)

    def _write(self, df: DataFrame, write_type: str, balanced: bool = False) -> None:
        version = max(self._versions("{snapshots,compacted,changes}"), default=0) + 1
        date_cols = [
            name
            for name in self.key
            if isinstance(self.schema[name].dataType, DateType)
        ][:1]
        month = F.coalesce(
            *(F.year(date_col) * 100 + F.month(date_col) for date_col in date_cols),
            F.lit(0),
        )
        output_df = df.select(*self.schema.names, month.alias("filed_month"))
        # Rebalancing writes a small month as a single file and splits a large month across many tasks.
        output_df = (
            output_df if balanced else output_df.hint("rebalance", "filed_month")
        )
        overwrite_writer(output_df).partitionBy("filed_month").parquet(
            f"{self.path}/{write_type}/version={version}"
        )
