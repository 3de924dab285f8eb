"""Tests that store commits are atomic, idempotent and non-destructive."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from certkeep.session import run_in_parallel
from certkeep.sources import store as store_module
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.scratch import materialize, get_checkpoint_dir, workspace
from certkeep.sources.store import Store
from tests.samples import make_course, read_tables


def ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = Store(spark, output)
    store.commit("load", Changes(replace={"a": spark.range(2), "b": spark.range(3)}))
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )

    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            "grow", Changes(replace={"a": spark.range(9)}, append={"b": failing_df})
        )

    for reader in (store, Store(spark, output)):
        assert (ids(reader.read("a")), ids(reader.read("b"))) == ([0, 1], [0, 1, 2])


def test_append_preserves_input_and_earlier_snapshots(
    spark, folder_with, tables_with, output
):
    folder = folder_with(courses=[make_course("A")])
    store = Store(spark, output, folder)
    snapshot = store.tables

    store.commit(
        "add",
        Changes(append={"courses": tables_with(courses=[make_course("B")]).courses}),
    )

    assert ids(Store(spark, output).read("courses")) == ["A", "B"]
    assert ids(snapshot.courses) == ["A"]
    assert read_tables(folder)["courses"] == [make_course("A")]


def test_commit_once_is_idempotent_per_token(spark, output):
    def build_changes() -> Changes:
        return Changes(append={"a": spark.range(1)}, counts={"added": 1})

    counts = [
        Store(spark, output).commit_once("add", token, build_changes)
        for token in ("mon", "mon", "tue")
    ]

    assert counts == [{"added": 1}] * 3
    assert ids(Store(spark, output).read("a")) == [0, 0]


def test_stale_writer_cannot_commit(spark, output):
    writer = Store(spark, output)
    stale_writer = Store(spark, output)
    writer.commit("load", Changes(replace={"a": spark.range(1)}))
    with pytest.raises(FileExistsError):
        stale_writer.commit("load", Changes(replace={"a": spark.range(5)}))
    assert ids(Store(spark, output).read("a")) == [0]


def test_merges_upsert_delete_and_trigger_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    store, expected = Store(spark, output), {}
    for step in range(6):
        upserts_df = spark.range(step, step + 3).withColumn("step", F.lit(step))
        deletes_df = spark.range(step - 1, step + 1) if step % 2 else None
        store.commit(
            "merge", Changes(merge={"a": Merge(upserts_df, ["id"], deletes_df)})
        )

        if deletes_df is not None:
            del expected[step - 1]
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert sorted(Store(spark, output).read("a").collect()) == sorted(
            expected.items()
        )
        assert len(store.live_paths()) == 1 + step % 3


def test_small_patches_are_compacted_without_rewriting_large_base(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    store = Store(spark, output)
    base_df = spark.range(100_000).withColumn("step", F.hash("id"))
    store.commit("load", Changes(replace={"a": base_df}))
    (base_path,) = store.live_paths()
    for step in range(3):
        merge = Merge(
            spark.range(1).withColumn("step", F.lit(step)),
            ["id"],
            spark.range(step + 1),
        )
        store.commit("merge", Changes(merge={"a": merge}))

    assert (
        len(store.live_paths() - {base_path}) == 1 and base_path in store.live_paths()
    )
    assert store.read("a").where("id < 3").collect() == [(0, 2)]


def test_append_rejects_schema_mismatch(spark, output):
    store = Store(spark, output)
    store.commit("load", Changes(append={"a": spark.range(1)}))
    with pytest.raises(ValueError, match="new rows hold"):
        store.commit("load", Changes(append={"a": spark.range(1).toDF("other")}))


def test_reading_input_table_without_input_dir_raises(spark, output):
    assert Store(spark, output).read("notifications").isEmpty()
    with pytest.raises(LookupError, match="no input folder"):
        Store(spark, output).read("requests")


def test_combining_changes_to_same_table_raises(spark):
    with pytest.raises(ValueError, match="both sides"):
        Changes(replace={"a": spark.range(1)}) | Changes(append={"a": spark.range(1)})


def test_store_root_defaults_to_checkpoint_subdirectory(spark):
    assert Path(Store(spark).root).parent.name == Path(get_checkpoint_dir(spark)).name


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_workspace_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with workspace(spark):
        (temp_df,) = run_in_parallel(spark, lambda: materialize(spark.range(2)))
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert files and all(path.exists() for path in files)

    assert ids(outer_df) == [0, 1, 2]
    assert not any(path.exists() for path in files)
