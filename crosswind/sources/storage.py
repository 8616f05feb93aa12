"""Output tables stored as plain Parquet directories, written so that an interrupted job can be safely rerun.

Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, month, pmod, year
from pyspark.sql.types import StructType

from crosswind.sources import files

YEAR_MONTH = ("year", "month")

# Written after the data. Acts as the commit marker and provides the schema needed to read an empty table.
_SCHEMA_FILE = "_schema.json"

# Spark's encoding of partition values in directory names: the escaped characters and the null placeholder.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and return the stored rows."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_year_month(rows: DataFrame, date_col: Column) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns, derived from ``date_col``."""
    return rows.withColumns({"year": year(date_col), "month": month(date_col)})


def _write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    files.create_text_atomic(spark, f"{path}/{_SCHEMA_FILE}", schema.json())


def _reader_with_schema(spark: SparkSession, path: str) -> DataFrameReader:
    return spark.read.schema(
        StructType.fromJson(
            json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
        )
    )


def _read(spark: SparkSession, path: str, data_path: str | None = None) -> DataFrame:
    return _reader_with_schema(spark, path).parquet(data_path or path)


def _escape_partition_value(value) -> str:
    return (
        _NULL_PARTITION
        if value in (None, "")
        else _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as full snapshots, one directory per version. Readers see the latest committed version."""

    spark: SparkSession
    path: str

    def _last_version(self) -> int:
        """Find the latest committed version, probing forward from the recorded one to avoid listing old versions."""
        version = int(
            files.read_text_or_empty(self.spark, f"{self.path}/_noted_version") or 0
        )
        while files.exists(self.spark, f"{self._folder(version + 1)}/{_SCHEMA_FILE}"):
            version += 1
        return version

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def exists(self) -> bool:
        return self._last_version() > 0

    def read(self) -> DataFrame:
        return _read(self.spark, self._folder(self._last_version()))

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and return them. They may be derived from the current version."""
        version = self._last_version() + 1
        stored_df = write_table(rows, self._folder(version))
        _write_schema(self.spark, self._folder(version), rows.schema)
        files.write_text(self.spark, f"{self.path}/_noted_version", str(version))
        return stored_df

    def read_or_build(
        self, build_fn: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Return the stored rows, calling ``build_fn`` only if no version is committed or ``refresh`` is set."""
        return (
            self.read() if self.exists() and not refresh else self.publish(build_fn())
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A table updated by overwriting individual partitions, leaving the files of other partitions untouched.

    Each task writes one file per partition it has rows for, which works well for roughly time-ordered input.
    For other input, set ``files_per_partition`` to first rebalance each partition's rows across that many tasks;
    adaptive query execution (AQE) can still split a large partition further.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = YEAR_MONTH
    sort_by: tuple[str, ...] = ()
    files_per_partition: int | None = None

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_SCHEMA_FILE}")

    def read(self) -> DataFrame:
        return _read(self.spark, self.path)

    def folder_of(self, *partition_values) -> str:
        """Return the partition directory for the given values of the leading partition columns."""
        segments = (
            f"{name}={_escape_partition_value(value)}"
            for name, value in zip(self.partition_by, partition_values)
        )
        return "/".join([self.path, *segments])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""
        self._finish_rewrite()
        self._overwrite(self._gathered(rows))

    def replace_partition(self, rows: DataFrame, *partition_values) -> DataFrame:
        """Overwrite one partition without a shuffle. ``rows`` may be empty and must omit the partition columns."""
        self._finish_rewrite()
        stored_df = write_table(rows, self.folder_of(*partition_values))
        if not self.exists():
            with_partition_cols_df = rows.withColumns(
                dict(zip(self.partition_by, map(lit, partition_values)))
            )
            _write_schema(self.spark, self.path, with_partition_cols_df.schema)
        return stored_df

    def read_for_update(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions present in ``partitions_df``.

        ``partitions_df`` must contain all partition columns or a leading subset. Other directories are not listed.
        """
        self._finish_rewrite()
        if partitions_df is None:
            return self.read()
        return (
            _reader_with_schema(self.spark, self.path)
            .option("basePath", self.path)
            .parquet(*self._stored_folders(partitions_df))
        )

    def in_partitions_of(self, rows: DataFrame) -> Column:
        """Return a partition pruning filter for ``rows``. Partitions are days or months, so few are collected."""
        partition_key = concat_ws("/", *self.partition_by)
        return partition_key.isin(
            [
                row[0]
                for row in rows.select(*self.partition_by)
                .distinct()
                .select(partition_key)
                .collect()
            ]
        )

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite partitions with ``rows`` derived from those same partitions, and return the new rows.

        The rows are written to a staging directory first. If the job fails while overwriting the partitions,
        the next write completes the overwrite from the staged copy.
        """
        if not self.exists():
            self.replace(rows)
            return self.read()
        staged_df = write_table(self._gathered(rows), self._pending)
        files.write_text(self.spark, f"{self._pending}.state", "saved")
        self._finish_rewrite()
        return staged_df

    def merge(
        self, updates_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert ``updates_df`` and return the new contents of the affected partitions.

        ``merge_fn`` reduces the union of existing and incoming rows to one row per key. If it uses only min and
        max aggregates, the merge is idempotent and independent of batch order.
        """
        return self.rewrite(
            merge_fn(
                self.read_for_update(updates_df).unionByName(updates_df)
                if self.exists()
                else updates_df
            )
        )

    def clear_unfilled(self, wanted: DataFrame, written: DataFrame) -> None:
        """Truncate existing partitions that appear in ``wanted`` but have no rows in ``written``.

        Dynamic partition overwrite only replaces partitions that receive rows, so these would keep stale data.
        """
        partition_cols = list(self.partition_by)
        stale_partitions_df = (
            wanted.select(partition_cols)
            .distinct()
            .join(
                written.select(partition_cols).distinct(), partition_cols, "left_anti"
            )
        )
        self._finish_rewrite()
        for partition_dir in self._stored_folders(stale_partitions_df):
            write_table(written.drop(*partition_cols).limit(0), partition_dir)

    def _stored_folders(self, rows: DataFrame) -> list[str]:
        partition_cols = [
            col(name).cast("string")
            for name in takewhile(rows.columns.__contains__, self.partition_by)
        ]
        partition_dirs = (
            self.folder_of(*values)
            for values in rows.select(partition_cols).distinct().collect()
        )
        return [
            partition_dir
            for partition_dir in partition_dirs
            if files.exists(self.spark, partition_dir)
        ]

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/rows"

    def _gathered(self, rows: DataFrame) -> DataFrame:
        if not self.files_per_partition:
            return rows
        salted_df = rows.withColumn(
            "file_number", pmod(F.hash(*rows.columns), self.files_per_partition)
        )
        return salted_df.hint("rebalance", *self.partition_by, "file_number").drop(
            "file_number"
        )

    def _finish_rewrite(self) -> None:
        state_path = f"{self._pending}.state"
        if (
            files.exists(self.spark, state_path)
            and files.read_text(self.spark, state_path) == "saved"
        ):
            self._overwrite(_read(self.spark, self.path, self._pending))
            files.write_text(self.spark, state_path, "applied")

    def _overwrite(self, rows: DataFrame) -> None:
        sorted_df = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        # Dynamic overwrite commits partitions one by one on the driver. Append to a new directory to avoid that cost.
        mode = "overwrite" if files.exists(self.spark, self.path) else "append"
        writer.parquet(self.path, mode=mode, partitionBy=list(self.partition_by))
        if not self.exists():
            _write_schema(self.spark, self.path, rows.schema)
