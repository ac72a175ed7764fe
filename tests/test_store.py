"""Test store commits, exports and the shared directory."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error
from cytoloom.sources.store import Store
from cytoloom.study import Study
from cytoloom.workspace import (
    checkpoint,
    materialize_lookup_table,
    scratch_scope,
    get_shared_dir,
)


@pytest.fixture
def table(spark):
    return lambda **values: spark.createDataFrame(
        pa.table({"key": list(values), "value": list(values.values())})
    )


def read_sorted_rows(store: Store, table_name: str) -> list[tuple]:
    return sorted(map(tuple, store.read(table_name).collect()))


def test_replace_append_upsert_and_compact(spark, tmp_path, table):
    store = Store(spark, tmp_path)
    store.publish(numbers=table(z=0))
    store.publish(numbers=table(a=1, b=2))
    old_snapshot_df = store.read("numbers")
    upserts = [("upsert", table(a=n, d=n)) for n in range(12, 3, -1)]
    for mode, df in [("append", table(c=3)), *upserts, ("upsert", table(c=0))]:
        with store.change() as transaction:
            transaction.write({"numbers": df}, mode, ["key"])

    expected = [("a", 4), ("b", 2), ("c", 0), ("d", 4)]
    assert read_sorted_rows(store, "numbers") == expected
    store.compact()
    assert (
        read_sorted_rows(store, "numbers") == expected
        and len(store.snapshot().folders("numbers")) == 1
    )
    assert store.snapshot().version == 14 and old_snapshot_df.count() == 2


def test_last_upsert_in_transaction_wins(spark, tmp_path, table):
    store = Store(spark, tmp_path)
    with store.change() as transaction:
        for value in range(12):
            transaction.write({"numbers": table(a=value)}, "upsert", ["key"])
    assert read_sorted_rows(store, "numbers") == [("a", 11)]


def test_failed_write_commits_no_tables(spark, tmp_path, table):
    store = Store(spark, tmp_path)
    store.publish(first=table(a=1))
    failing_df = table(a=2).withColumn("value", raise_error("disk on fire").cast("int"))
    with pytest.raises(Exception, match="disk on fire"):
        store.publish(first=table(a=2), second=failing_df)
    assert read_sorted_rows(store, "first") == [("a", 1)] and not store.snapshot().has(
        "second"
    )


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path, table):
    store = Store(spark, tmp_path)
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.change() as transaction:
        transaction.write({"numbers": table(a=1)}, "replace")
        store.publish(numbers=table(a=2))
    assert read_sorted_rows(store, "numbers") == [("a", 2)]


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete table 'subjects'"):
        Study.read(spark, str(tmp_path))


def test_checkpoints_are_written_to_shared_dir(spark, table):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing = set(checkpoint_dir.iterdir())
    df = checkpoint(table(a=1))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - existing
        and df.count() == 1
    )


def test_scratch_scope_removes_only_its_own_tables(spark, table):
    outer_df = materialize_lookup_table(table(a=1))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize_lookup_table(table(a=2)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert (
        not scoped_file.exists()
        and outer_df.union(materialize_lookup_table(table(a=3))).count() == 2
    )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]
