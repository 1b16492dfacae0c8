"""Tests for scratch storage, journals and stored tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tallyfit.errors import StoredStateError
from tallyfit.operators.columns import sum_columns
from tallyfit.sources.files import Location
from tallyfit.sources.journal import Journal
from tallyfit.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    shared_folder,
    staged,
)
from tallyfit.sources.stored_table import AggregateTable, StoredTable
from tallyfit.sources.tables import create_local_dataframe
from tests.support import Stopped, assert_rows, interrupt_at_commit


def counts(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, n bigint")


def add_up(rows):
    return rows.groupBy("key").agg(*sum_columns("n"))


def make_mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        shared_folder(make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:/x"}))
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session({}))


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session) == shared_folder(session) == dirs[1]


def test_intermediate_results_are_written_to_shared_dir(spark):
    stored_df = materialize(counts(spark, ("a", 1)), "test")
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in stored_df.inputFiles()
    )
    with staged(spark, stored_df) as staged_df:
        assert_rows(staged_df, [("a", 1)])
        file = Location(spark, staged_df.inputFiles()[0])
    assert not file.exists()
    assert_rows(stored_df, [("a", 1)])


def test_cleanup_removes_only_its_own_intermediate_results(spark):
    existing_df = materialize(counts(spark, ("a", 1)), "test")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(existing_df.union(existing_df), "test"))
        return add_up(intermediate_dfs[0])

    assert_rows(materialize_and_clean_up(compute, "test"), [("a", 2)])
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    assert_rows(existing_df, [("a", 1)])


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.record({"step": 1})
    with pytest.raises(StoredStateError):
        second_writer.record({"step": 2})
    assert Journal(spark, str(tmp_path)).state == {"step": 1}


def test_read_raises_before_first_write(spark, tmp_path):
    with pytest.raises(StoredStateError):
        StoredTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize("first, second", [(0, 1), (["a.log"], ["b.log", "c.log"])])
def test_append_is_idempotent_across_interruptions_and_retries(
    spark, tmp_path, first, second
):
    def open_table():
        return StoredTable(spark, str(tmp_path), partition_by="key")

    open_table().append(counts(spark, ("a", 1)), first)
    with pytest.raises(Stopped), interrupt_at_commit(1):
        open_table().append(counts(spark, ("a", 2), (None, 3)), second)
    assert_rows(open_table().read(), [("a", 1)])

    for batch_id in (second, second, first):
        open_table().append(counts(spark, ("a", 2), (None, 3)), batch_id)
    assert_rows(open_table().read(), [("a", 1), ("a", 2), (None, 3)])
    assert len(open_table().unused_folders()) == 1


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(counts(spark, ("old", 1)))
    snapshot_df = table.read()
    table.replace(counts(spark, ("new", 2)))
    assert_rows(table.read(), [("new", 2)])
    assert_rows(snapshot_df, [("old", 1)])


def test_merge_updates_existing_keys_and_inserts_new_keys(spark, tmp_path):
    table = AggregateTable(spark, str(tmp_path), add_up)
    table.merge(counts(spark, ("kept", 1), ("a", 1), (None, 1)), 0)
    table.merge(counts(spark, ("a", 2), (None, 4), ("", 8)), 1)
    assert spark.read.parquet(str(tmp_path / "data" / "write=2")).count() == 3
    assert_rows(table.read(), [("kept", 1), ("a", 3), (None, 5), ("", 8)])


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path):
    def open_table():
        return AggregateTable(spark, str(tmp_path), add_up, fan_in=2)

    open_table().merge(counts(spark, ("a", 1), ("b", 1)), 0)
    with pytest.raises(Stopped), interrupt_at_commit(2):
        open_table().merge(counts(spark, ("a", 10), ("c", 1)), 1)
    for batch_id in (1, 2, 2, 0):
        open_table().merge(counts(spark, ("a", 10)), batch_id)
    assert_rows(open_table().read(), [("a", 21), ("b", 1), ("c", 1)])
    assert (
        len({file.rpartition("/")[0] for file in open_table().read().inputFiles()}) == 1
    )


def test_merging_small_batches_does_not_read_large_base_files(spark, tmp_path):
    table = AggregateTable(spark, str(tmp_path), add_up, fan_in=3)
    keys_df = spark.range(100_000).select(col("id").cast("string").alias("key"))
    table.merge(keys_df.withColumn("n", lit(1).cast("bigint")), 0)
    base_contents = {
        file: file.read_bytes() for file in tmp_path.glob("data/write=1/*.parquet")
    }
    for file, content in base_contents.items():
        # Deliberately corrupt the base files so that any attempt to read them fails.
        file.write_bytes(bytes(len(content)))
    for batch_id in range(1, 6):
        table.merge(counts(spark, ("7", 1), ("new", 1)), batch_id)
    assert table.unused_folders()

    for file, content in base_contents.items():
        file.write_bytes(content)
    assert_rows(table.read().filter("n > 1"), [("7", 6), ("new", 5)])
