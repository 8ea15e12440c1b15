"""Tests for atomic output replacement, incrementally updated tables and the shared folder."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from marketloom.session import map_concurrently, create_small_df
from marketloom.sources import files, workspace
from marketloom.sources.batch_log import BatchLog
from marketloom.sources.files import VersionedFolder, replace_table
from marketloom.sources.keyed_table import KeyedTable
from tests.support import Stopped, assert_same_rows, stopping_at

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_every=3
    )


def test_interrupted_write_preserves_previous_version(spark, rows, tmp_path):
    root = str(tmp_path / "output")

    def read_current() -> list:
        return spark.read.parquet(
            f"{VersionedFolder(spark, root).current()}/t"
        ).collect()

    replace_table(rows(("a", 1)), root, "t")
    with stopping_at("output"), pytest.raises(Stopped):
        replace_table(rows(("a", 2)), root, "t")
    assert read_current() == [("a", 1)]
    replace_table(rows(("b", 3)), root, "t")
    assert read_current() == [("b", 3)]


def test_published_path_is_stable_and_superseded_versions_are_listed(
    spark, rows, tmp_path
):
    root = tmp_path / "output"

    def open_folder() -> VersionedFolder:
        return VersionedFolder(spark, str(root))

    for value in range(3):
        with stopping_at("output"), pytest.raises(Stopped):
            replace_table(rows(("stopped", value)), str(root), "t")
        replace_table(rows(("a", value)), str(root), "t")
        assert open_folder().publish() == open_folder().current() == f"{root}/current"
        assert spark.read.parquet(f"{root}/current/t").collect() == [("a", value)]
    with stopping_at("output"), pytest.raises(Stopped):
        replace_table(rows(("under way", 3)), str(root), "t")
    (root / "notes").mkdir()

    assert [version.number for version in open_folder().versions()] == [0, 1, 2]
    superseded = {keep: open_folder().superseded(keep) for keep in (1, 2)}
    assert [int(Path(path).name[:10]) for path in superseded[2]] == [0, 0, 1, 2]
    assert set(superseded[1]) - set(superseded[2]) == {open_folder().versions()[1].path}


def test_expire_removes_only_versions_created_by_this_process(
    spark, rows, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, str(tmp_path))
    replace_table(rows(("a", 0)), folder.root, "t")
    previous_run_path = folder.current()
    monkeypatch.setattr(files, "_made_here", set())
    for value in (1, 2):
        replace_table(rows(("a", value)), folder.root, "t")
    assert folder.expire() == [previous_run_path]
    assert [version.number for version in folder.versions()] == [0, 2]


def test_keyed_table_merge_applies_upserts_and_deletes(rows, open_table):
    keys = [None, "", "a", "b", "c"]
    table = open_table()
    expected = {}
    for batch_id in range(9):
        upserts = {keys[batch_id % 5]: batch_id, keys[batch_id * 2 % 5]: None}
        deleted_key = keys[batch_id * 3 % 5]
        table.merge(batch_id, rows(*upserts.items()), removed=rows((deleted_key, 0)))
        expected.pop(deleted_key, None)
        expected |= upserts
        assert_same_rows(open_table().read().collect(), expected.items())


def test_accumulate_is_idempotent_for_replayed_batches(rows, open_table):
    total = F.sum("value").alias("value")
    open_table().accumulate(0, rows(("a", 1), (None, 5)), total)
    with stopping_at("table"), pytest.raises(Stopped):
        open_table().accumulate(1, rows((None, 10)), total)
    for batch_id in (1, 1, 0):
        open_table().accumulate(batch_id, rows((None, 10)), total)

    assert_same_rows(open_table().read().collect(), [("a", 1), (None, 15)])
    assert_same_rows(open_table().read(before=1).collect(), [("a", 1), (None, 5)])


def test_keyed_table_deletes_only_versions_written_by_same_instance(rows, open_table):
    open_table().replace(0, rows(("a", 0)))
    table = open_table()
    for batch_id in range(1, 8):
        table.replace(batch_id, rows(("a", batch_id)))
    assert [version.number for version in table.folder.versions()] == [0, 4, 5, 6, 7]


def test_batch_log_append_is_atomic_and_idempotent(spark, rows, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), {"left": SCHEMA, "right": SCHEMA})
    batch = {"left": rows(("a", 1)), "right": rows()}
    with stopping_at("log"), pytest.raises(Stopped):
        log.append(0, batch)
    assert log.read("left").isEmpty()
    for batch_id in (0, 0, 1):
        log.append(batch_id, batch)
    assert (log.read("left").count(), log.read("right").count()) == (2, 0)


def test_intermediate_tables_are_staged_in_shared_folder(spark, rows):
    staged_df = workspace.stage(rows(("a", 1)))
    shared_dir = Path(workspace.shared_folder(spark).removeprefix("file:"))
    assert all(
        shared_dir in Path(file.removeprefix("file:")).parents
        for file in staged_df.inputFiles()
    )


def make_mock_session(master: str, shared_folder: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_configured_shared_folder():
    assert (
        workspace.shared_folder(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_mock_session("yarn", None))


def test_local_session_creates_default_shared_folder():
    session = make_mock_session("local[2]", None)
    workspace.shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_map_concurrently_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: 6 // n, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 6 // n, [1, 0, 3])


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, batch int", ["id"], compact_every=2
    )
    table.replace(0, spark.range(100).selectExpr("id", "0 AS batch"))
    expected = dict.fromkeys(range(100), 0)

    def merge_and_verify(
        batch_id: int, upsert_ids: range, deleted_id: int
    ) -> list[str]:
        upserts_df = spark.range(upsert_ids.start, upsert_ids.stop).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        table.merge(
            batch_id, upserts_df, removed=spark.range(deleted_id, deleted_id + 1)
        )
        del expected[deleted_id]
        expected.update(dict.fromkeys(upsert_ids, batch_id))
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert table.upserted_by(batch_id).count() == len(upsert_ids)
        return [version.label for version in table.folder.versions()]

    for batch_id in range(1, 5):
        labels = merge_and_verify(
            batch_id, range(batch_id - 1, batch_id), deleted_id=2 * batch_id
        )
    assert labels == ["snapshot", "digest", "digest", "digest"]
    merge_and_verify(5, range(90, 130), deleted_id=50)
    assert merge_and_verify(6, range(0, 1), deleted_id=51)[-1] == "snapshot"
