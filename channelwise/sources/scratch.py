"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from channelwise.session import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="channelwise-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            folder = temp_dir.name
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, giving later steps column pruning and accurate size statistics.

    The staging directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    rows.write.parquet(folder)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(folder)
