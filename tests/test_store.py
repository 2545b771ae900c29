"""Test atomic updates to stored tables and exports, and checkpointing to the shared directory."""

from pathlib import Path
from unittest import mock

import pytest

from channelwise.sources import files, scratch
from channelwise.sources import store as store_module
from channelwise.sources.editions import new_edition
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def create_key_value_df(spark, *rows):
    return create_small_table(spark, rows, "k bigint, v string")


def test_writes_are_visible_only_after_atomic_commit(spark, open_store):
    writer = open_store()
    writer.replace_all(
        {
            "a": create_key_value_df(spark, (1, "old")),
            "b": create_key_value_df(spark, (1, "old")),
        }
    )
    assert list(open_store()) == []
    writer.commit(run=1)

    aborted_writer = open_store()
    aborted_writer.replace("a", create_key_value_df(spark, (1, "lost")))
    aborted_writer.append("b", create_key_value_df(spark, (2, "lost")))

    retry_writer = open_store()
    retry_writer.append("b", create_key_value_df(spark, (2, "new")))
    retry_writer.commit(note="again")
    reader = open_store()
    assert (reader.version, reader.progress) == (2, {"run": 1, "note": "again"})
    assert dict(reader["a"].collect()) == {1: "old"}
    assert sorted(reader["b"].collect()) == [(1, "old"), (2, "new")]


def test_concurrent_commit_is_rejected(open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert open_store().progress == {"writer": "first"}


def test_store_opens_at_latest_committed_version(open_store):
    for version in range(1, 20):
        open_store().commit()
        assert open_store().version == version


def test_compaction_preserves_upserts_and_deletes(spark, open_store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "x", 1: None},
        {3: "d"},
        {2: None, 4: "e"},
    ]
    for batch in batches:
        store = open_store()
        upserted_df = store.upsert(
            "t", create_key_value_df(spark, *batch.items()), "k", removed="v IS NULL"
        )
        store.commit()
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert dict(upserted_df.collect()) == {
            key: value for key, value in batch.items() if value
        }
        assert sorted(open_store()["t"].collect()) == sorted(expected.items())

    store = open_store()
    assert len(store.folders_in_use()) <= 3
    assert store.lookup("t", spark.range(1, 4).toDF("k")).collect() == [(3, "d")]


def test_repeated_appends_trigger_compaction(spark, open_store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = open_store()
    for key in range(5):
        store.append("t", create_key_value_df(spark, (key, "v")))
    assert len(store.folders_in_use()) <= 2
    assert sorted(store["t"].collect()) == [(key, "v") for key in range(5)]


def test_partitioned_table_reads_and_compacts_only_affected_partitions(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = open_store()
    store.replace(
        "t",
        create_key_value_df(spark, (1, "a"), (2, "b"), (11, "c"), (21, "d")),
        split="k div 10",
    )
    store.upsert("t", create_key_value_df(spark, (1, "x"), (11, "y")), "k")
    other_dirs = [
        folder for folder in store.folders_in_use() if not folder.endswith("=0")
    ]
    store.upsert(
        "t", create_key_value_df(spark, (2, None), (3, "z")), "k", removed="v IS NULL"
    )
    store.commit()

    store = open_store()
    assert (
        set(other_dirs) < set(store.folders_in_use())
        and len(store.folders_in_use()) == len(other_dirs) + 1
    )
    assert dict(store["t"].collect()) == {1: "x", 3: "z", 11: "y", 21: "d"}
    matched_df = store.lookup("t", spark.range(11, 13).toDF("k"))
    assert matched_df.collect() == [(11, "y")]
    assert {Path(path).parent.name for path in matched_df.inputFiles()} == {
        "partition_no=1"
    }


def write_edition(spark, target_dir, **contents):
    with new_edition(spark, str(target_dir)) as staging_dir:
        for name, content in contents.items():
            files.create_json(spark, f"{staging_dir}/{name}", content)


def visible(folder):
    return {path.name: path.read_text() for path in folder.glob("[!._]*")}


def test_previous_export_is_preserved_on_failure_and_archived_on_replace(
    spark, tmp_path
):
    target_dir = tmp_path / "export"
    write_edition(spark, target_dir, a=1, b=1)
    with pytest.raises(InterruptedError), new_edition(spark, str(target_dir)):
        raise InterruptedError
    assert visible(target_dir) == {"a": "1", "b": "1"}

    (target_dir / "notes").write_text("somebody else's")
    with pytest.raises(FileExistsError, match="notes"):
        write_edition(spark, target_dir, notes=2)
    write_edition(spark, target_dir, b=2, c=2)
    assert visible(target_dir) == {"b": "2", "c": "2", "notes": "somebody else's"}
    assert {"a": "1", "b": "1"} in map(
        visible, (tmp_path / "export.editions").iterdir()
    )


@pytest.mark.parametrize("moves_done", range(6))
def test_interrupted_swap_never_mixes_versions_and_recovers_on_next_run(
    spark, tmp_path, moves_done
):
    target_dir = tmp_path / "export"
    original_move = files.move
    write_edition(spark, target_dir, a=1, b=1)

    def move_or_fail(*args):
        if mock_move.call_count > moves_done:
            raise InterruptedError
        original_move(*args)

    mock_move = mock.Mock(side_effect=move_or_fail)
    with mock.patch.object(files, "move", mock_move), pytest.raises(InterruptedError):
        write_edition(spark, target_dir, b=2, c=2)
    assert len(set(visible(target_dir).values())) <= 1 and (
        target_dir / "_SUCCESS"
    ).exists() == (moves_done == 0)
    write_edition(spark, target_dir, d=3)
    assert visible(target_dir) == {"d": "3"} and (target_dir / "_SUCCESS").exists()


def test_checkpoints_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.checkpoint(spark.range(5)).count() == 5
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert all(
        checkpoint_dir in path
        for path in scratch.checkpoint_to_parquet(spark.range(5)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_spark)
