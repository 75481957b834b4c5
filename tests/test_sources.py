"""Tests for table publishing, scratch storage and reading tables by name."""

import pytest
from pyspark.sql import functions as F

from jobtide.sources import scratch, tables
from jobtide.sources.store import Store
from tests.support import write_tables


def ids(df):
    return sorted(row.id for row in df.collect())


def test_uncommitted_writes_are_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, tmp_path).publish(
        {"a": spark.range(1), "b": spark.range(2)}, note="kept"
    )
    snapshot_df = store.read("a")
    store.draft().write("a", spark.range(9))
    draft = store.draft()
    draft.write("a", spark.range(3))
    assert ids(Store(spark, tmp_path).read("a")) == [0]

    draft.commit()
    reopened = Store(spark, tmp_path)
    assert (ids(reopened.read("a")), ids(reopened.read("b"))) == ([0, 1, 2], [0, 1])
    assert reopened.notes == {"note": "kept"}
    assert ids(snapshot_df) == [0]


def test_store_resolves_latest_version(spark, tmp_path):
    for version in range(1, 19):
        Store(spark, tmp_path).publish({}, number=version)
        assert Store(spark, tmp_path).notes["number"] == version


def test_conflicting_commit_is_rejected(spark, tmp_path):
    stale_draft = Store(spark, tmp_path).draft()
    Store(spark, tmp_path).publish({"a": spark.range(1)})
    stale_draft.write("a", spark.range(5))
    with pytest.raises(FileExistsError):
        stale_draft.commit()
    assert ids(Store(spark, tmp_path).read("a")) == [0]


def test_multi_table_write_allows_empty_tables(spark, tmp_path):
    draft = Store(spark, tmp_path).draft()
    df = spark.range(4).withColumn("extra", F.lit(1))
    target_table = F.when(F.col("id") < 1, "low").otherwise("high")
    draft.write_apart(
        df, target_table, {"low": ["id"], "high": df.columns, "none": ["id"]}
    )
    store = draft.commit()
    assert [ids(store.read(name)) for name in ("low", "high", "none")] == [
        [0],
        [1, 2, 3],
        [],
    ]
    assert store.read("low").columns == ["id"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark)


def test_large_rule_table_is_not_truncated(spark, tmp_path):
    rules = [
        {"rule_id": n, "rule_set": "city", "keyword": str(n)} for n in range(20_000)
    ]
    assert (
        len(tables.read_rules(spark, write_tables(tmp_path, label_rule=rules)).rules)
        == 20_000
    )
