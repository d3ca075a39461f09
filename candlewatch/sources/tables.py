"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Files are never deleted or overwritten. Each table assumes a single writer at a time.
"""

import secrets
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from candlewatch.functions.times import floor_div, utc_date
from candlewatch.operators.joins import SizedDataFrame, checkpoint_with_size
from candlewatch.session import checkpoint
from candlewatch.sources import files


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table into ``name=value`` directories so that lookups and updates can prune partitions."""

    name: str
    column: str
    value_of: Callable[[Column], Column] = field(compare=False)

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.value_of(col(self.column))


def by_day(column: str = "ts") -> Partitioning:
    """Partition by the UTC date of ``column``."""
    return Partitioning("day", column, utc_date)


# About one day of hourly fetch runs per partition, and a fixed number of hash buckets for tables with one row per symbol.
BY_RUNS = Partitioning("runs", "run_id", lambda run_id: floor_div(run_id, 24))
BY_SYMBOL = Partitioning(
    "bucket", "symbol", lambda symbol: pmod(xxhash64(symbol), lit(32))
)


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema, key, optional partitioning and file format."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    parts: Partitioning | None = None
    file_format: str = "parquet"


@dataclass(frozen=True)
class _TableDirectory:
    spark: SparkSession
    path: str
    layout: TableLayout

    def exists(self) -> bool:
        """Return whether the table path exists, meaning that a write has at least started."""
        return bool(files.glob_paths(self.spark, self.path))

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return files.empty(self.spark, self.layout.schema)
        df = self.spark.read.load(paths, self.layout.file_format, self.layout.schema)
        return df.drop(self.layout.parts.name) if self.layout.parts else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing by partition unless ``df`` has the partition column, which marks it as presorted."""
        schema = StructType.fromDDL(self.layout.schema)
        partitioning = self.layout.parts
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        ]
        if partitioning is None:
            return df.selectExpr(*cast_exprs).write.format(self.layout.file_format)
        if partitioning.name in df.columns:
            output_df = df.selectExpr(*cast_exprs, partitioning.name)
        else:
            output_df = (
                df.selectExpr(*cast_exprs)
                .withColumn(partitioning.name, partitioning.value())
                .hint("rebalance", partitioning.name)
            )
        return output_df.write.format(self.layout.file_format).partitionBy(
            partitioning.name
        )


class _BaseTable(_TableDirectory, ABC):
    @abstractmethod
    def read(self, parts: Collection | None = None) -> DataFrame:
        """Read the table, or only the partitions in ``parts``. The result is empty before the first write."""

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to. The date range bounds how many values are collected."""
        if not (self.layout.parts and self.exists()):
            return self.read()
        return self.read(
            [
                partition
                for (partition,) in df.select(self.layout.parts.value())
                .distinct()
                .collect()
            ]
        )

    def read_near(self, lookup_keys: SizedDataFrame) -> DataFrame:
        """Read the rows matching ``lookup_keys``, or their entire partitions if there are too many keys."""
        return lookup_keys.narrow(
            self.read_parts_of(lookup_keys.rows), *self.layout.key
        )


class AppendTable(_BaseTable):
    """An append-only Parquet directory with one row per key.

    An interrupted write may leave some of its rows behind; a retry inserts only the missing ones.
    """

    def read(self, parts: Collection | None = None) -> DataFrame:
        patterns = (
            [self.path]
            if parts is None
            else [
                f"{self.path}/{self.layout.parts.name}={partition}"
                for partition in parts
            ]
        )
        return self._scan(
            [
                path
                for pattern in patterns
                for path in files.glob_paths(self.spark, pattern)
            ]
        )

    def parts(self) -> list[str]:
        """Return the existing partition values in lexicographic order."""
        partition_dirs = files.glob_paths(
            self.spark, f"{self.path}/{self.layout.parts.name}=*"
        )
        return sorted({path.rpartition("=")[2] for path in partition_dirs})

    def append(self, df: DataFrame) -> None:
        """Append rows that are known to be new, without checking for existing keys."""
        # Use a random attempt id to get a separate staging directory. With a shared one, this commit
        # would also publish any task output left behind by a killed write.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").save(self.path)

    def append_and_return(self, df: DataFrame) -> DataFrame:
        """Checkpoint, append and return rows derived from this table. Empty input adds no file to an existing table."""
        new_rows = checkpoint(df)
        if not (self.exists() and new_rows.isEmpty()):
            self.append(new_rows)
        return new_rows

    def add(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table. Keys must be unique within ``df``."""
        if self.exists():
            self.add_and_return(df)
        else:
            self.append(df)

    def add_and_return(self, df: DataFrame) -> DataFrame:
        """Like ``add``, but also return the inserted rows."""
        return self.append_and_return(self.absent(df))

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        incoming = checkpoint_with_size(df)
        existing_keys = incoming.join_side(
            self.read_near(incoming).select(*self.layout.key)
        )
        return incoming.rows.join(
            existing_keys, list(self.layout.key), "left_anti"
        ).select(*df.columns)


class SnapshotTable(_BaseTable):
    """A directory of numbered versions, where readers see the latest one with a ``_SUCCESS`` marker.

    This makes replacing the contents atomic and allows a version to be derived from the previous one.
    In a partitioned table a version replaces only the partitions it contains, so an update rewrites only those.
    """

    def read(self, parts: Collection | None = None) -> DataFrame:
        if not self.layout.parts:
            return self._scan(self.versions()[-1:])
        latest_versions = self._newest_version_by_part()
        partitions = (
            latest_versions.keys()
            if parts is None
            else latest_versions.keys() & set(map(str, parts))
        )
        return self._scan(
            [
                f"{latest_versions[partition]}/{self.layout.parts.name}={partition}"
                for partition in sorted(partitions)
            ]
        )

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        version_dirs = files.glob_paths(self.spark, f"{self.path}/v[0-9]*")
        next_version = (
            int(version_dirs[-1].rpartition("/v")[2]) + 1 if version_dirs else 1
        )
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(f"{self.path}/v{next_version:09d}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` and read the table back."""
        self.publish(df)
        return self.read()

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Publish a version in which ``df`` replaces the existing rows that match ``condition``."""
        retained_df = self.read().filter(~condition)
        self.publish(retained_df.union(df.select(*retained_df.columns)))

    def superseded(self) -> list[str]:
        """Return the committed versions that no new reader will use, which retention cleanup may remove."""
        active_versions = (
            self._newest_version_by_part().values() if self.layout.parts else ()
        )
        return sorted(set(self.versions()[:-1]) - set(active_versions))

    def versions(self) -> list[str]:
        """Return the directories of the committed versions, oldest first."""
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in files.glob_paths(self.spark, f"{self.path}/v[0-9]*/_SUCCESS")
        ]

    def _newest_version_by_part(self) -> dict[str, str]:
        committed = set(self.versions())
        separator = f"/{self.layout.parts.name}="
        split_paths = (
            path.rpartition(separator)
            for path in files.glob_paths(self.spark, f"{self.path}/v[0-9]*{separator}*")
        )
        return {
            partition: version
            for version, _, partition in split_paths
            if version in committed
        }


class FileExport(_TableDirectory):
    """An export for consumers that read from a fixed path, the ``current`` subdirectory.

    New files are staged and then swapped in with two renames, so readers never see a mix of old and new files.
    The previous export is archived under ``_earlier``.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the current export with ``df`` and read it back."""
        export_id = uuid.uuid4().hex
        current_path = f"{self.path}/current"
        self._writer(df).save(f"{self.path}/_drafts/{export_id}")
        if files.glob_paths(self.spark, current_path):
            files.rename(self.spark, current_path, f"{self.path}/_earlier/{export_id}")
        files.rename(self.spark, f"{self.path}/_drafts/{export_id}", current_path)
        return self._scan([current_path])
