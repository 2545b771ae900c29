"""Readers for the input tables, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelwise.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]


class ParquetTables(Tables):
    """A mapping of names to input tables, each loaded lazily with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files over a week older than the newest, which could drop late-arriving copies.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or fitted weights, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
