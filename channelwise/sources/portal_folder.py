"""Read the portal's directory of regional Excel and CSV exports and decode them on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from channelwise.functions.tax_ids import normalize_tax_id
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources import export_decoding
from channelwise.sources.files import resolve_arrow_path, qualify_path
from channelwise.sources.tables import create_small_table

# Pickle the decoder module by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(export_decoding)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory's files as ``file_name`` (the relative path) and ``file_bytes``.

    Spark's built-in reader skips empty files and names that start with an underscore or a dot, so the
    files are listed on the driver and opened on the executors.
    """
    fs, root = resolve_arrow_path(qualify_path(spark, folder))
    entries = fs.get_file_info(FileSelector(root, recursive=True))
    names = [
        (entry.path.removeprefix(f"{root}/"),) for entry in entries if entry.is_file
    ]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with fs.open_input_stream(f"{root}/{name}", compression=None) as file:
                    yield pa.record_batch(
                        {"file_name": [name], "file_bytes": [file.read()]}
                    )

    file_listing = create_small_table(spark, names, "file_name string")
    repartitioned = file_listing.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return repartitioned.mapInArrow(read_files, "file_name string, file_bytes binary")


def decode_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of each valid export, with columns mapped by header, plus one row per skipped file."""
    headers = dict(rules.portal_headers)
    schema = ", ".join(
        f"{column} string" for column in ("file_name", *headers, "skip_reason")
    )
    decode = partial(
        export_decoding.decode_batches, sheet=rules.portal_sheet, headers=headers
    )
    contents = files.select("file_name", "file_bytes")
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if contents.rdd.getNumPartitions() < parallelism:
        # Decoding costs far more per byte than Spark assumes when it sizes scan partitions.
        contents = contents.repartition(parallelism, "file_name")
    return contents.mapInArrow(decode, schema)


def get_export_rows(decoded: DataFrame) -> DataFrame:
    """Return the portal users from all regions, with a normalized ``tax_id`` as the join key."""
    rows = decoded.where("skip_reason IS NULL").drop("skip_reason")
    return rows.withColumn("tax_id", normalize_tax_id("cnpj"))


def skipped_files(decoded: DataFrame) -> DataFrame:
    """Return the name and skip reason of each file that is not a valid export."""
    return decoded.where("skip_reason IS NOT NULL").select("file_name", "skip_reason")
