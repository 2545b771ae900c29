"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions: a job that fails during an overwrite leaves a partial table. Every write
therefore goes to a new subdirectory, and a small commit file, written last, records each table's
subdirectories and the job's progress. Readers see only committed tables, and a restart resumes from the
last completed run. Nothing is overwritten or deleted. A store supports only one writer at a time.

Tables may use standard Parquet partitioning, in which case lookups read only the partitions for their keys.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from channelwise.operators.joins import semi_join, anti_join
from channelwise.operators.ranking import first_per_key
from channelwise.session import run_per_table
from channelwise.sources import files
from channelwise.sources.tables import Tables, create_small_table

# Appends and upserts add directories that are merged on read. A partition with more than this many is compacted.
MAX_FOLDERS = 32

_PARTITION = "partition_no"


@dataclass
class _Table:
    schema: str
    parts: list[str] = field(default_factory=list)
    key: str | None = None
    change_sets: list[str] = field(default_factory=list)
    upserts: int = 0
    split: str | None = None

    def only(self, partitions: Container[str]) -> _Table:
        """Return a copy of the table metadata restricted to the given partitions."""
        parts, change_sets = (
            [folder for folder in folders if _parse_partition(folder) in partitions]
            for folders in (self.parts, self.change_sets)
        )
        return dataclasses.replace(self, parts=parts, change_sets=change_sets)


class Store(Tables):
    """A mapping of names to tables, reflecting the last commit plus this instance's uncommitted writes.

    Attributes:
        version: the number of commits so far.
        progress: job metadata saved with the commit, such as the last run date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._last_version()
        commit = (
            files.read_json(spark, self._commit_file(self.version))
            if self.version
            else {}
        )
        self.progress: dict = commit.get("progress", {})
        self._tables = {
            name: _Table(**table) for name, table in commit.get("tables", {}).items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.folder} has no table {name}")
        return self._rows_of(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, pruning partitions and filtering before merging upserts."""
        table = self._tables[name]
        if table.split:
            table = table.only(
                {
                    str(row[0])
                    for row in keys.selectExpr(table.split).distinct().collect()
                }
            )
        rows = semi_join(self._read(table.schema, table.parts), keys)
        if not table.change_sets:
            return rows
        changes = semi_join(self._read_changes(table), keys)
        return _resolve_upserts(table, changes).unionByName(
            rows.join(changes, table.key, "left_anti")
        )

    def replace(
        self, name: str, rows: DataFrame, split: str | None = None
    ) -> DataFrame:
        """Replace a table's contents and return the written table.

        Args:
            split: SQL expression that maps the table's key to one of a bounded number of integer partitions.
        """
        self._tables[name] = _Table(
            _schema_ddl(rows), self._write(name, rows, split), split=split
        )
        return self[name]

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        return run_per_table(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        table = self._tables.setdefault(name, _Table(_schema_ddl(rows)))
        table.parts += self._write(name, rows, table.split)
        self._merge_if_scattered(name)

    def upsert(
        self, name: str, rows: DataFrame, key: str, removed: str = "false"
    ) -> DataFrame:
        """Upsert rows by a unique, non-null key and return the written rows.

        The cost scales with ``rows``, not with the table size. Rows matching the SQL condition ``removed``
        act as tombstones and delete their key from the table.
        """
        if name not in self:
            return self.replace(name, rows.where(f"NOT ({removed})"))
        table = self._tables[name]
        table.key, table.upserts = key, max(table.upserts + 1, len(table.change_sets))
        metadata_columns = {
            "_change_set": lit(table.upserts),
            "_removed": expr(removed),
        }
        change_set = self._write(name, rows.withColumns(metadata_columns), table.split)
        table.change_sets += change_set
        self._merge_if_scattered(name)
        return self._read(table.schema, change_set).where(f"NOT ({removed})")

    def commit(self, **progress: object) -> None:
        """Atomically publish all writes since the last commit, together with the job's progress."""
        self.progress = {**self.progress, **progress}
        tables = {name: asdict(table) for name, table in self._tables.items()}
        commit = {"progress": self.progress, "tables": tables}
        files.create_json(self.spark, self._commit_file(self.version + 1), commit)
        self.version += 1

    def split_of(self, name: str) -> str | None:
        """Return a table's partition expression, so that another table can be partitioned the same way."""
        return self._tables[name].split

    def folders_in_use(self) -> list[str]:
        """Return the directories the current tables use. A retention job may expire their other subdirectories."""
        parts = (
            part
            for table in self._tables.values()
            for part in table.parts + table.change_sets
        )
        return [f"{self.folder}/{part}" for part in parts]

    def unused_name(self) -> str:
        """Return a subdirectory name for the next commit that is unique across attempts."""
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _merge_if_scattered(self, name: str) -> None:
        table = self._tables[name]
        folder_counts = Counter(map(_parse_partition, table.parts + table.change_sets))
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count > MAX_FOLDERS
        }:
            compacted = self._write(
                name, self._rows_of(table.only(fragmented)), table.split
            )
            self._tables[name] = table.only(folder_counts.keys() - fragmented)
            self._tables[name].parts += compacted

    def _write(self, name: str, rows: DataFrame, split: str | None) -> list[str]:
        part = f"{name}/{self.unused_name()}"
        if not split:
            rows.write.parquet(f"{self.folder}/{part}")
            return [part]
        partitioned = rows.withColumn(_PARTITION, expr(split)).hint(
            "rebalance", _PARTITION
        )
        partitioned.write.partitionBy(_PARTITION).parquet(f"{self.folder}/{part}")
        written_paths = (
            f"{part}/{entry}"
            for entry in files.list_names(self.spark, f"{self.folder}/{part}")
        )
        return list(filter(_parse_partition, written_paths))

    def _rows_of(self, table: _Table) -> DataFrame:
        rows = self._read(table.schema, table.parts)
        if not table.change_sets:
            return rows
        changes = self._read_changes(table)
        return _resolve_upserts(table, changes).union(
            anti_join(rows, changes.select(table.key))
        )

    def _read(self, schema: str, parts: list[str]) -> DataFrame:
        if not parts:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _read_changes(self, table: _Table) -> DataFrame:
        return self._read(
            f"{table.schema}, _change_set int, _removed boolean", table.change_sets
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search over the consecutive commits, without listing them."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _resolve_upserts(table: _Table, changes: DataFrame) -> DataFrame:
    """Return the latest upserted row for each key, excluding keys whose latest row is a tombstone."""
    if len(table.change_sets) > 1:
        changes = first_per_key(changes, [table.key], [desc("_change_set")])
    return changes.where("NOT _removed").drop("_change_set", "_removed")


def _parse_partition(folder: str) -> str:
    """Return the partition value in a path, or an empty string for an unpartitioned table."""
    return folder.partition(f"/{_PARTITION}=")[2]


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
