"""Tests for stored tables and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from starsift.sources import scratch, stored_table
from starsift.sources.filesystem import Folder
from starsift.sources.stored_table import DELETED, StoredTable
from tests.helpers import Stopped, get_physical_plan, sum_plan_metric, rows, table

SCHEMA = {"id": "bigint", "name": "string"}


@pytest.fixture
def people(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/people", SCHEMA, keys=["id"])


@pytest.fixture
def batch(spark):
    return lambda *records: table(spark, {**SCHEMA, DELETED: "boolean"}, records)


def test_new_table_is_empty_with_declared_schema(people):
    assert people.read().dtypes == list(SCHEMA.items())
    assert rows(people.read()) == []


def test_read_returns_latest_record_per_key(people, batch):
    people.replace(batch((1, "a"), (2, "b"), (3, "c")))
    snapshot_df = people.read()
    people.upsert(batch((1, None), (2, "gone", True), (3, "gone", True), (4, "d")))
    people.upsert(batch((3, "back"), (4, "e")))
    people.append(batch((5, "f")))
    assert rows(people.read()) == [(1, None), (3, "back"), (4, "e"), (5, "f")]
    assert rows(people.read(matching=batch((2,), (4,), (4,), (5,)))) == [
        (4, "e"),
        (5, "f"),
    ]
    assert rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_key_filter_is_applied_before_shuffle(people, batch):
    for name in "ab":
        people.upsert(batch((1, name), (2, name)))
    plan = get_physical_plan(people.read(matching=batch((1,))))
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )


def test_writes_are_idempotent_per_label_until_table_is_replaced(people, batch):
    label = "loads/2024-01-05 10:00 é%"
    people.append(batch((1, "a")), label)
    assert rows(people.append(batch((2, "b")), label)) == [(1, "a")]
    assert rows(people.read()) == [(1, "a")]
    people.replace(batch())
    assert not people.has(label)


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_interrupted_write_leaves_table_unchanged(
    people, batch, stop_before_commit, write
):
    people.replace(batch((1, "a")))
    stop_before_commit("people")
    with pytest.raises(Stopped):
        getattr(people, write)(batch((2, "b")), "second")
    assert rows(people.read()) == [(1, "a")]
    assert len(people.obsolete_folders()) == 1
    getattr(people, write)(batch((2, "b")), "second")
    assert rows(people.read()).count((2, "b")) == 1


def test_accumulated_upserts_are_compacted_and_labels_preserved(
    people, batch, monkeypatch
):
    monkeypatch.setattr(stored_table, "_UPSERTS_BEFORE_MERGING", 2)
    people.upsert(batch((1, "a"), (2, "b")), "first")
    people.upsert(batch((2, "gone", True)), "second")
    assert [commit.kind for commit in people.live_commits()] == ["compact"]
    assert rows(people.read()) == [(1, "a")]
    assert people.has("first")
    assert len(people.obsolete_folders()) == 2


def test_small_upserts_are_merged_without_rewriting_base_files(
    spark, people, batch, monkeypatch
):
    monkeypatch.setattr(stored_table, "_UPSERTS_BEFORE_MERGING", 3)
    people.replace(spark.range(5000).selectExpr("id", "md5(string(id)) AS name"))
    for change in [(1, "old"), (2, "end", True), (1, "new")]:
        people.upsert(batch(change), change[1])
    assert [(c.version, c.kind) for c in people.live_commits()] == [
        (1, "replace"),
        (5, "upsert"),
    ]
    assert rows(people.read(matching=batch((1,), (2,)))) == [(1, "new")]
    assert people.has("old")


def test_lookup_of_clustered_keys_prunes_scan(
    spark, people, batch, setting, monkeypatch
):
    monkeypatch.setattr(stored_table, "_BYTES_WORTH_PRUNING", 0)
    setting("spark.sql.adaptive.enabled", "false")
    people.upsert(spark.range(8000).selectExpr("id", "'x' AS name").repartition(8))
    people.compact()
    result = people.read(matching=batch((10,), (12,), (7990,), (None,)))
    assert sum_plan_metric(result, "Scan parquet", "numOutputRows") < 3000
    assert rows(result) == [(10, "x"), (12, "x"), (7990, "x")]
    assert people.read(matching=batch()).isEmpty()


def test_concurrent_marker_creation_succeeds_exactly_once(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(lambda text: folder.create_marker("one", text), "abcdefgh")
        )
    assert (
        sum(created) == 1
        and folder.read_marker("one") == "abcdefgh"[created.index(True)]
    )
    assert folder.names() == ["one"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(session, "work")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.scratch_path(session, "work").startswith(
        "hdfs:///shared/starsift/work-"
    )
