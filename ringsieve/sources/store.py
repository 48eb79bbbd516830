"""Versioned output tables stored as immutable Parquet directories.

Overwriting a table writes a new ``version=N`` directory next to the old one. Readers use only committed
versions, so an interrupted write leaves the previous data readable and never exposes partial results.
Cleanup of superseded versions is left to the storage system's retention policy.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.session import run_concurrently, new_scratch_path, create_small_df
from ringsieve.settings import ALL_DATES, Period

log = logging.getLogger(__name__)

# Force Spark to write the _SUCCESS marker even if it is disabled in the cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_OPEN_END = "open"
_MAX_LOGGED_ROWS = 100


class MissingOutputError(LookupError):
    """Raised when a job requires an output that no upstream job has committed."""


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory`` on any Hadoop file system, or ``[]`` if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def _parse_partition_labels(dir_name: str) -> list[str]:
    return dir_name.partition("=")[2].split("_")


@dataclass(frozen=True)
class Table:
    """A versioned table that is fully overwritten by each write."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self.finished_versions())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.spark.read.parquet(self.current_folder())

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        version_dir = self.next_folder()
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(version_dir)
        log.info("stored %s", version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def current_folder(self) -> str:
        """Return the directory of the latest committed version."""
        for name in self.finished_versions():
            return f"{self.path}/{name}"
        raise MissingOutputError(f"nothing has been stored at {self.path}")

    def next_folder(self, *labels: object) -> str:
        """Return the directory for the next version, with ``labels`` appended to its name."""
        next_version = (
            max(
                (int(_parse_partition_labels(name)[0]) for name in self._attempts()),
                default=0,
            )
            + 1
        )
        return "_".join([f"{self.path}/version={next_version:08d}", *map(str, labels)])

    def _attempts(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("version=")
        ]

    def finished_versions(self) -> Iterator[str]:
        """Yield the directory names of committed versions, newest first."""
        return (
            name
            for name in reversed(self._attempts())
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        )


@dataclass(frozen=True)
class DailyTable(Table):
    """A date-partitioned table in which each write overwrites one date range."""

    date_column: str = "dt"

    def write(self, df: DataFrame, period: Period = ALL_DATES) -> DataFrame:
        """Overwrite all partitions in ``period``, including dates with no rows in ``df``, and read them back."""
        version_dir = self.next_folder(
            period.first_day or _OPEN_END, period.last_day or _OPEN_END
        )
        if not self._layout.exists() or self._layout.read().dtypes != df.dtypes:
            self._layout.write(create_small_df(self.spark, [], df.schema.toDDL()))
        rebalanced_df = df.where(period.contains(self.date_column)).hint(
            "rebalance", self.date_column
        )
        rebalanced_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            self.date_column
        ).parquet(version_dir)
        return (
            self.spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)
        )

    def read(self, period: Period = ALL_DATES) -> DataFrame:
        """Read each date in ``period`` from the latest version that covers it, in a single scan."""
        partition_dirs, newer_periods = [], []
        for version, version_period in self._writes():
            if version_period.overlaps(period) and version_period not in newer_periods:
                for entry in list_names(self.spark, f"{self.path}/{version}"):
                    day = (
                        date.fromisoformat(_parse_partition_labels(entry)[0])
                        if entry.startswith(f"{self.date_column}=")
                        else None
                    )
                    if (
                        day
                        and period.holds(day)
                        and not any(newer.holds(day) for newer in newer_periods)
                    ):
                        partition_dirs.append(f"{self.path}/{version}/{entry}")
                newer_periods.append(version_period)
        schema = self._layout.read().schema
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
            .select(schema.names)
        )

    def span(self) -> Period | None:
        """Return the date range spanning all committed versions, or ``None`` if there are none."""
        periods = [period for _, period in self._writes()]
        if not periods:
            return None
        first_days = [period.first_day for period in periods]
        last_days = [period.last_day for period in periods]
        return Period(
            min(first_days) if all(first_days) else None,
            max(last_days) if all(last_days) else None,
        )

    @property
    def _layout(self) -> Table:
        """An empty table that stores the schema, which cannot be inferred from dates with no rows."""
        return Table(self.spark, f"{self.path}/_layout")

    def _writes(self) -> Iterator[tuple[str, Period]]:
        """Yield the directory name and date range of each committed version, newest first."""
        for name in self.finished_versions():
            yield name, Period(
                *(
                    None if day == _OPEN_END else date.fromisoformat(day)
                    for day in _parse_partition_labels(name)[1:]
                )
            )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each upsert writes only the changed rows.

    Each upsert has an increasing load ID and is skipped if already applied, so replaying a load or micro-batch is
    idempotent. Because reads merge the changes, a partition with more than ``max_changes`` active directories is
    compacted into one. ``partition_key`` names an integer key column; without it the table has a single partition.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_key: str | None = None
    max_changes: int = 32

    def last_load(self) -> int:
        """Return the load ID of the latest committed upsert, or -1 if there is none."""
        return next(
            (
                int(_parse_partition_labels(name)[1])
                for name in Table(self.spark, self.path).finished_versions()
            ),
            -1,
        )

    def upsert(self, df: DataFrame, load_id: int) -> bool:
        """Upsert ``df``, which must have one row per key. Return False if the load was skipped as already applied."""
        if load_id <= self.last_load():
            return False
        self._append(df, load_id, "changes")
        partitions_to_compact = {
            partition
            for partition, dirs in self._live_folders().items()
            if len(dirs) > self.max_changes
        }
        if partitions_to_compact:
            self._append(self.read(partitions_to_compact), load_id, "folded")
        return True

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to ``partitions``."""
        partition_dirs = [
            dirs
            for partition, dirs in self._live_folders().items()
            if partitions is None or partition in partitions
        ]
        paths = [path for dirs in partition_dirs for path in dirs]
        df = self.spark.read.schema(f"{self.schema}, _load long").parquet(*paths)
        columns = df.drop("_load").columns
        if len(paths) > len(partition_dirs):
            values = F.struct(*(name for name in columns if name not in self.keys))
            df = (
                df.groupBy(*self.keys)
                .agg(F.max_by(values, "_load").alias("row"))
                .select(*self.keys, "row.*")
            )
        return df.select(*columns)

    def _live_folders(self) -> dict[int, list[str]]:
        """Return each partition's active directories: its latest compaction and all later changes."""
        active_dirs, compacted_partitions = {}, set()
        for version in Table(self.spark, self.path).finished_versions():
            for name in list_names(self.spark, f"{self.path}/{version}"):
                if name.startswith("partition=") and name not in compacted_partitions:
                    active_dirs.setdefault(
                        int(_parse_partition_labels(name)[0]), []
                    ).append(f"{self.path}/{version}/{name}")
                    if version.endswith("_folded"):
                        compacted_partitions.add(name)
            if compacted_partitions and not self.partition_key:
                break
        return active_dirs

    def _append(self, df: DataFrame, load_id: int, write_type: str) -> None:
        output_df = df.withColumns(
            {"_load": F.lit(load_id).cast("long"), "partition": F.lit(0)}
        )
        if self.partition_key:
            output_df = output_df.withColumn(
                "partition", F.col(self.partition_key)
            ).hint("rebalance", "partition")
        version_dir = Table(self.spark, self.path).next_folder(load_id, write_type)
        output_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            "partition"
        ).parquet(version_dir)


class OutputStore:
    """Access to a run's output tables. ``output_dir`` defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return an unpartitioned table."""
        return Table(self.spark, self.path(name))

    def daily(self, name: str, date_column: str = "dt") -> DailyTable:
        """Return a table with one partition per day."""
        return DailyTable(self.spark, self.path(name), date_column)

    def snapshot(self, name: str, snapshot_date: date) -> Table:
        """Return the snapshot of ``name`` for one date. Writing it does not affect other snapshots."""
        return Table(self.spark, f"{self.path(name)}/snapshot_date={snapshot_date}")

    def snapshot_dates(self, name: str) -> list[date]:
        """Return the dates of the committed snapshots of ``name``, oldest first."""
        entries = list_names(self.spark, self.path(name))
        dates = [
            date.fromisoformat(_parse_partition_labels(entry)[0])
            for entry in entries
            if entry.startswith("snapshot_date=")
        ]
        return [day for day in dates if self.snapshot(name, day).exists()]

    def latest(self, name: str, max_date: date = date.max) -> Table:
        """Return the latest snapshot of ``name`` dated on or before ``max_date``."""
        dates = [day for day in self.snapshot_dates(name) if day <= max_date]
        if not dates:
            raise MissingOutputError(f"no snapshot of {name} under {self.folder}")
        return self.snapshot(name, dates[-1])

    def report(self, snapshot_date: date, reports: Mapping[str, DataFrame]) -> None:
        """Write small, human-readable report tables concurrently and log their rows."""
        writes = {
            name: partial(self.snapshot(name, snapshot_date).write, df)
            for name, df in reports.items()
        }
        for name, df in run_concurrently(self.spark, writes).items():
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%s:\n%s",
                    name,
                    df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
                )
