"""Test that streaming results are independent of arrival order, batch boundaries and failure timing."""

import os
import shutil
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from channelwise.cli import main
from channelwise.plans import stored_invoices
from channelwise.queries import updates
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.store import Store
from channelwise.sources.tables import stream_table
from channelwise.streaming import last_purchases
from channelwise.streaming.feed_audit import DAILY_METRICS_TABLE, start_feed_audit
from tests.awkward_tables import EXPORT_DATES
from tests.support import assert_matches_sql, in_background, write_table, write_tables
from tests.worked_example import TABLES, parse_timestamp

STREAM_SOURCES = {
    "stream_daily_channel_revenue": "movnfs_feed",
    "stream_last_purchase": "movnfs_feed",
    "stream_channel_activations": "movnfs_feed",
    "stream_feed_audit": "movnfs_feed",
    "stream_portal_accounts": "portal_history",
    "stream_action_plan": "portal_history",
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward, tmp_path_factory):
    """Run each stream over three files, injecting one failure before a commit and one right after a commit."""
    failure_points, original_commit = {}, Store.commit

    def commit_or_fail(store, **progress):
        failure_point = failure_points.pop(store.folder, None)
        if failure_point != "before commit":
            original_commit(store, **progress)
        if failure_point:
            raise InterruptedError("stopped by the test")

    def run_stream(name, base_dir):
        source = STREAM_SOURCES[name]
        target_dir = str(base_dir / "target")
        data_dir = write_tables(
            base_dir / "data", {t: rows for t, rows in awkward.items() if t != source}
        )
        run_query = partial(getattr(updates, name), spark, data_dir, target_dir)
        for file_index, failure_point in enumerate(
            [None, "after commit", "before commit"]
        ):
            landing_path = (
                base_dir / "data" / f"{source}.parquet" / f"{file_index}.parquet"
            )
            write_table(landing_path, source, awkward[source][file_index::3])
            if failure_point:
                failure_points[target_dir] = failure_point
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    run_query()
            result_df = run_query()
        return result_df, Store(spark, target_dir)

    jobs = {
        name: partial(run_stream, name, tmp_path_factory.mktemp(name))
        for name in STREAM_SOURCES
    }
    with mock.patch.object(Store, "commit", commit_or_fail), in_background(
        jobs
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_changes_are_applied_exactly_once(interrupted_runs, awkward_dir, name):
    result_df, store = interrupted_runs[name].result()
    assert (store.version, store.progress["batch"]) == (4, 2)
    assert_matches_sql(result_df, awkward_dir, getattr(updates, f"{name.upper()}_SQL"))


@pytest.mark.parametrize(
    "name", [name for name in STREAM_SOURCES if name != "stream_feed_audit"]
)
def test_restart_picks_up_new_customers(spark, awkward, awkward_dir, tmp_path, name):
    data_dir = tmp_path / "data"
    source = STREAM_SOURCES[name]
    write_tables(
        data_dir,
        {
            table: rows
            for table, rows in awkward.items()
            if table not in ("cadcli", source)
        },
    )
    for file_index in range(2):
        for table in ("cadcli", source):
            write_table(
                data_dir / f"{table}.parquet" / f"{file_index}.parquet",
                table,
                awkward[table][file_index::2],
            )
        result_df = getattr(updates, name)(
            spark, str(data_dir), str(tmp_path / "target")
        )
    assert_matches_sql(result_df, awkward_dir, getattr(updates, f"{name.upper()}_SQL"))


def test_action_plan_updates_from_either_source_and_ignores_stale_export(
    spark, awkward, tmp_path
):
    data_dir = tmp_path / "data"
    history = awkward["portal_history"]
    feed = awkward["movnfs_feed"]
    write_tables(data_dir, {name: awkward[name] for name in ERP_TABLES})
    old_export, middle_export, new_export = (
        [row for row in history if row[0] == day] for day in EXPORT_DATES[-3:]
    )
    batches = [
        {"portal_history": middle_export, "movnfs_feed": feed[::2]},
        {"portal_history": new_export},
    ]
    for file_index, batch in enumerate(
        [*batches, {"portal_history": old_export, "movnfs_feed": feed[1::2]}]
    ):
        for table, rows in batch.items():
            write_table(
                data_dir / f"{table}.parquet" / f"{file_index}.parquet", table, rows
            )
        plan_df = updates.stream_action_plan(
            spark, str(data_dir), str(tmp_path / "target")
        )
        assert_matches_sql(plan_df, data_dir, updates.STREAM_ACTION_PLAN_SQL)


def test_batch_prunes_partitions_and_skips_history_for_new_sale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_invoices, "LEAST_RANGE_WIDTH", 5)
    monkeypatch.setattr(last_purchases, "INVOICES_PER_BUCKET", 1)
    data_dir = write_tables(tmp_path / "data", TABLES)

    def apply_and_get_scanned_partitions(change_id, invoice):
        change = (
            change_id,
            parse_timestamp("2026-07-02"),
            parse_timestamp("2026-07-02"),
            *invoice,
        )
        write_table(
            f"{data_dir}/movnfs_feed.parquet/{change_id}.parquet",
            "movnfs_feed",
            [change],
        )
        with mock.patch.object(
            Store, "_read", autospec=True, side_effect=Store._read
        ) as read_spy:
            result_df = updates.stream_last_purchase(
                spark, data_dir, str(tmp_path / "target")
            )
        assert_matches_sql(result_df, data_dir, updates.STREAM_LAST_PURCHASE_SQL)
        folders = [folder for call in read_spy.mock_calls for folder in call.args[2]]
        partitions = {
            (folder.split("/")[0], folder.split("=")[1]) for folder in folders
        }
        return sorted(
            partition
            for partition in partitions
            if partition[0] != last_purchases.LAST_PURCHASE
        )

    sale = (13, parse_timestamp("2026-07-01 10:00"), 1, 1, "PORTAL", 5.0, 100, "V")
    apply_and_get_scanned_partitions(1, TABLES["movnfs"][0])
    assert apply_and_get_scanned_partitions(2, (*sale, None)) == [("movnfs", "2")]
    cancellation_partitions = apply_and_get_scanned_partitions(
        3, (*sale, parse_timestamp("2026-07-02"))
    )
    assert [table for table, _ in cancellation_partitions] == [
        "movnfs",
        last_purchases.SALES_LEDGER,
    ]


def test_running_stream_ingests_file_with_old_modification_time(
    spark, awkward, awkward_dir, tmp_path
):
    feed = awkward["movnfs_feed"]
    landing_dir = tmp_path / "movnfs_feed.parquet"
    target_dir = str(tmp_path / "audit")
    write_table(landing_dir / "new.parquet", "movnfs_feed", feed[::2])
    write_table(tmp_path / "old.parquet", "movnfs_feed", feed[1::2])
    os.utime(tmp_path / "old.parquet", (1e9, 1e9))

    query = start_feed_audit(
        stream_table(spark, str(tmp_path), "movnfs_feed"), target_dir, every="1 second"
    )
    try:
        query.processAllAvailable()
        os.link(tmp_path / "old.parquet", landing_dir / "old.parquet")
        # Wait twice: the first call may return after a trigger that listed the directory before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        Store(spark, target_dir)[DAILY_METRICS_TABLE],
        awkward_dir,
        updates.STREAM_FEED_AUDIT_SQL,
    )


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, awkward_dir, tmp_path):
    main(["stream", awkward_dir, str(tmp_path / "audit"), "feed-audit"])
    shutil.copytree(
        tmp_path / "audit", tmp_path / "copy", ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(FileNotFoundError, match="_stream"):
        main(["stream", awkward_dir, str(tmp_path / "copy"), "feed-audit"])
