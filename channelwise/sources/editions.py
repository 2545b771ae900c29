"""Publish a file export at a fixed path without mixing output from two runs or deleting any data.

Each run first stages a complete *edition* (one version of the export) in the sibling folder ``<target>.editions``.
Only then is the previous edition archived there and the new one moved into place. The target therefore holds one
run's files and can be read like any folder. It contains ``_SUCCESS`` only while that edition is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from channelwise.sources import files
from channelwise.sources.store import Store

SUCCESS_MARKER = "_SUCCESS"


@contextmanager
def new_edition(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder whose contents replace the current edition in ``target`` if the block succeeds.

    Unrelated entries in ``target`` are preserved. A name collision with one raises ``FileExistsError``.
    """
    target = files.qualify_path(spark, target)
    journal = Store(spark, f"{target}.editions")
    _finish_swap(journal, target)
    staging_dir = f"{journal.folder}/{journal.unused_name()}"
    yield staging_dir

    if not files.exists(spark, f"{staging_dir}/{SUCCESS_MARKER}"):
        files.create_json(spark, f"{staging_dir}/{SUCCESS_MARKER}", {})
    entries = sorted(
        files.list_names(spark, staging_dir), key=lambda entry: entry == SUCCESS_MARKER
    )
    previous = journal.progress.get("current", {"name": None, "entries": []})
    for entry in set(entries) - set(previous["entries"]):
        if files.exists(spark, f"{target}/{entry}"):
            raise FileExistsError(f"{target}/{entry} is not from an earlier export")
    journal.commit(
        previous=previous,
        current={"name": staging_dir.rpartition("/")[2], "entries": entries},
    )
    _finish_swap(journal, target)


def _finish_swap(journal: Store, target: str) -> None:
    """Apply the last committed swap, resuming it if an earlier run was interrupted."""
    if not journal.progress:
        return
    spark = journal.spark
    previous = journal.progress["previous"]
    current = journal.progress["current"]
    archive_dir, staging_dir = (
        f"{journal.folder}/{edition['name']}" for edition in (previous, current)
    )
    pending_entries = set(files.list_names(spark, staging_dir))
    if pending_entries >= set(current["entries"]):
        for entry in reversed(previous["entries"]):
            if files.exists(spark, f"{target}/{entry}"):
                files.move(spark, f"{target}/{entry}", f"{archive_dir}/{entry}")
    for entry in filter(pending_entries.__contains__, current["entries"]):
        files.move(spark, f"{staging_dir}/{entry}", f"{target}/{entry}")
