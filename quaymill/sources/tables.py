"""Versioned Parquet outputs with atomic commits, so jobs are safe to interrupt and rerun.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here every write goes to a new folder
instead, then commits a numbered manifest under ``_versions`` listing the folders that make up the table. A job that
stops before the commit leaves the table unchanged. Each table supports one writer at a time, and data is never deleted.

Data folders are stored under ``_data``, which Spark's file listing ignores. Reading the table path as plain Parquet
therefore fails instead of mixing current and superseded rows.
"""

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaymill.sources import files


class VersionedFolder:
    """A folder of immutable subfolders with a manifest listing the current ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/_data"

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        names = files.list_names(self.spark, f"{self.path}/_versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or interrupted writes. Only delete them while no job is running."""
        referenced = {folder.split("/")[0] for folder in self._record()["folders"]}
        names = files.list_names(self.spark, self._data)
        return sorted(
            f"{self._data}/{name}"
            for name in names
            if name.startswith("write=") and name not in referenced
        )

    def _record(self) -> dict:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return json.loads(files.read_text(self.spark, self._record_path(version)))

    def _publish(self, version: int, **manifest) -> None:
        files.publish_text(
            self.spark, self._record_path(version), json.dumps(manifest, indent=1)
        )

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    @staticmethod
    def _new_folder(version: int) -> str:
        return f"write=v{version:08d}-{uuid.uuid4().hex[:8]}"


class Artifact(VersionedFolder):
    """A versioned artifact saved as a single folder, such as a trained model."""

    def save(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new folder path, then commit that folder as the current version."""
        version = self.version() + 1
        folder = self._new_folder(version)
        write_fn(f"{self._data}/{folder}")
        self._publish(version, folders=[folder])

    def current(self) -> str:
        """Return the path of the latest committed version."""
        return f"{self._data}/{self._record()['folders'][0]}"


class Table(VersionedFolder):
    """A versioned table, optionally partitioned by one non-null column of dates or strings that need no escaping."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later writes do not affect it."""
        manifest = self._record()
        folders = manifest["folders"]
        if partitions is not None:
            requested_partitions = self._partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if _basename(folder) in requested_partitions
            ]
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*[f"{self._data}/{folder}" for folder in folders]).select(
            *schema.names
        )

    def read_or_empty(
        self, template_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return self.read(partitions) if self.exists() else template_df.limit(0)

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the whole table with ``df``."""
        return self._write(df, replaces=lambda folder, written: True)

    def append(self, df: DataFrame) -> "Table":
        """Append ``df`` to the table."""
        return self._write(df, replaces=lambda folder, written: False)

    def replace_partitions(self, df: DataFrame, partitions: Iterable = ()) -> "Table":
        """Overwrite the partitions present in ``df``, and clear any of ``partitions`` that ``df`` has no rows for."""
        requested_partitions = self._partition_names(partitions)
        return self._write(
            df,
            replaces=lambda folder, written: _basename(folder)
            in written | requested_partitions,
        )

    def _partition_names(self, partitions: Iterable) -> set[str]:
        if not self.partition_by:
            raise ValueError(f"{self.path} was opened without a partition column")
        return {f"{self.partition_by}={value}" for value in partitions}

    def _write(
        self, df: DataFrame, replaces: Callable[[str, set[str]], bool]
    ) -> "Table":
        version = self.version() + 1
        current_folders = self._record()["folders"] if version > 1 else []
        folder = self._new_folder(version)
        target_path = f"{self._data}/{folder}"
        if self.partition_by:
            df.write.partitionBy(self.partition_by).parquet(target_path)
            written_partitions = {
                name
                for name in files.list_names(self.spark, target_path)
                if "=" in name
            }
            added_folders = [f"{folder}/{name}" for name in sorted(written_partitions)]
        else:
            df.write.parquet(target_path)
            written_partitions, added_folders = set(), [folder]
        retained_folders = [
            existing
            for existing in current_folders
            if not replaces(existing, written_partitions)
        ]
        if any(
            _parse_partition_column(existing) != self.partition_by
            for existing in retained_folders
        ):
            raise ValueError(f"{self.path} is not partitioned by {self.partition_by}")
        self._publish(
            version,
            folders=retained_folders + added_folders,
            schema=df.schema.toNullable().jsonValue(),
        )
        return self


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Return the sorted distinct dates in ``column``. Dates have low cardinality, so they are safe to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter on the min/max range of ``column`` in ``df``, using literals to allow predicate pushdown."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(min_value), F.lit(max_value))


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance ``df`` for a partitioned write, avoiding small files and splitting large partitions across tasks."""
    return df.hint("rebalance", column)


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _parse_partition_column(folder: str) -> str | None:
    return folder.partition("/")[2].partition("=")[0] or None
