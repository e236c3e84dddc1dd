"""Tests that table writes are atomic, idempotent and never destroy other writers' data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from rotorwatch.schema import SchemaError
from rotorwatch.sources.keyed import KeyedTable
from rotorwatch.sources.storage import Storage, Versions
from rotorwatch.sources.tables import Batch, ConflictError, MissingTableError
from rotorwatch.sources.warehouse import Warehouse
from tests.support import column


def ids(df):
    return sorted(column(df, "id"))


def test_missing_table_raises_descriptive_error(warehouse):
    with pytest.raises(MissingTableError, match="energy_data/absent"):
        warehouse.table("absent").read()


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    table.update(lambda df: df.filter("id > 0"))
    assert ids(snapshot_df) == ids(table.read(version=0)) == [0, 1]
    assert ids(warehouse.table("numbers").read()) == [1, 2]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("numbers")
    table.append(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('disk on fire')) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        getattr(table, write)(failing_df)
    assert ids(warehouse.table("numbers").read()) == [0, 1, 2]


def test_batch_append_is_idempotent_per_stream(spark, warehouse):
    batches = [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("b", 0),
        Batch("a", 1),
    ]
    written_counts = [
        warehouse.table("numbers").append(spark.range(1), batch) for batch in batches
    ]
    assert written_counts == [1, 1, 0, 1, 0]
    assert ids(warehouse.table("numbers").read()) == [0, 0, 0]


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("numbers", partition_by=["part"])
    table.append(spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS part"))
    table.replace(spark.sql("SELECT 9L AS id, 1L AS part"), [1, None])
    assert ids(table.read()) == [2, 5, 9]
    assert ids(table.read([2])) == [2, 5]
    head = table.head()
    assert (head.rows_added, head.rows_removed, head.total_rows) == (1, 4, 3)


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(SchemaError, match="id int"):
        table.append(spark.sql("SELECT 1 AS id"))


def test_update_conflicts_with_concurrent_append_without_data_loss(spark, warehouse):
    def negate_with_concurrent_append(df):
        warehouse.table("numbers").append(spark.range(7, 8), Batch("a", 0))
        return df.selectExpr("-id AS id")

    table = warehouse.table("numbers")
    table.append(spark.range(1, 3))
    with pytest.raises(ConflictError):
        table.update(negate_with_concurrent_append)
    assert ids(table.read()) == [1, 2, 7]
    assert table.head().includes(Batch("a", 0))


def test_update_conflicts_with_concurrent_overwrite(spark, warehouse):
    def simulate_concurrent_overwrite(df):
        warehouse.publish("numbers", spark.range(5, 6))
        return df

    warehouse.publish("numbers", spark.range(3))
    with pytest.raises(ConflictError):
        warehouse.table("numbers").update(simulate_concurrent_overwrite)
    assert ids(warehouse.table("numbers").read()) == [5]


def test_append_fails_when_concurrent_writer_commits_first(
    spark, warehouse, monkeypatch
):
    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        warehouse.publish("numbers", spark.range(5, 6))
        Versions.publish(*args)

    warehouse.publish("numbers", spark.range(3))
    monkeypatch.setattr(Versions, "publish", publish_after_concurrent_commit)
    with pytest.raises(ConflictError):
        warehouse.table("numbers").append(spark.range(9, 10))
    assert ids(warehouse.table("numbers").read()) == [5]


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    barrier = Barrier(4)

    def attempt_commits(writer_id):
        commits = []
        for version in range(100):
            barrier.wait(timeout=60)
            try:
                Versions(storage, str(tmp_path)).publish(version, {"by": writer_id})
            except FileExistsError:
                continue
            commits.append((version, writer_id))
        return commits

    with ThreadPoolExecutor(4) as pool:
        all_commits = sorted(
            commit
            for commits in pool.map(attempt_commits, range(4))
            for commit in commits
        )
    version_log = Versions(storage, str(tmp_path))
    assert all_commits == [
        (version, version_log.read(version)["by"]) for version in range(100)
    ]


def test_publishing_existing_version_fails(spark, tmp_path):
    first_writer, second_writer = (
        Versions(Storage(spark, str(tmp_path)), str(tmp_path)) for _ in range(2)
    )
    first_writer.publish(0, {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish(0, {"by": "second"})
    assert second_writer.read(second_writer.newest()) == {"by": "first"}


def test_new_and_existing_readers_find_latest_version(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    writer = Versions(storage, str(tmp_path))
    reader = Versions(storage, str(tmp_path))
    for version in range(20):
        writer.publish(version, {})
        assert Versions(storage, str(tmp_path)).newest() == reader.newest() == version


def test_replaced_folders_are_archived_after_retention_and_never_deleted(
    spark, warehouse
):
    table = warehouse.table("numbers", partition_by=["part"])
    table.append(spark.range(4).selectExpr("id", "id % 2 AS part"))
    snapshot_df = table.read()
    table.replace(spark.sql("SELECT 9L AS id, 1L AS part"), [1])
    file_count = len(list(Path(table.location).rglob("*.parquet")))

    table.archive_replaced(timedelta(hours=1))
    assert ids(snapshot_df) == [0, 1, 2, 3]
    warehouse.table("numbers").archive_replaced()
    assert ids(spark.read.parquet(table.data_folder)) == ids(table.read()) == [0, 2, 9]
    assert len(list(Path(table.location).rglob("*.parquet"))) == file_count

    table.compact()
    table.archive_replaced()
    assert ids(spark.read.parquet(table.data_folder)) == [0, 2, 9]
    assert ids(table.read(version=0)) == [0, 1, 2, 3]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_appends_log_only_new_folders_and_compaction_merges_them(
    spark, warehouse, partition_by
):
    table = warehouse.table("numbers", partition_by)
    for batch_id in range(8):
        batch_df = spark.range(2 * batch_id, 2 * batch_id + 2).selectExpr(
            "id", "id % 2 AS part"
        )
        table.append(batch_df, Batch("a", batch_id))
        assert len(table.head().folders) == 1 + len(partition_by)
    table.compact()
    assert len(table.read().inputFiles()) == 1 + len(partition_by)
    assert ids(table.read()) == list(range(16))
    assert table.head().includes(Batch("a", 7))


def make_tally_df(spark, num_keys):
    return spark.range(num_keys).selectExpr("id", "1L AS tally")


@pytest.fixture
def tallies(spark, warehouse):
    """Return a keyed table of ten IDs that merges rows by summing `tally`."""

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("tally").alias("tally"))

    table = KeyedTable(warehouse.table("tallies"), sum_by_id, 6).create(
        make_tally_df(spark, 10).schema
    )
    table.upsert(make_tally_df(spark, 10))
    return table


def test_upserts_are_appended_until_compaction_threshold(spark, tallies):
    (base_folder,) = tallies.table.folders()
    for batch_id in (0, 1, 1, 2, 3, 4):
        tallies.upsert(make_tally_df(spark, 4), Batch("a", batch_id))
        assert (
            column(tallies.read().orderBy("id"), "tally")
            == [batch_id + 2] * 4 + [1] * 6
        )
        assert base_folder in tallies.table.folders()
    tallies.upsert(make_tally_df(spark, 6))
    assert len(tallies.table.folders()) == 1
    assert column(tallies.read().orderBy("id"), "tally") == [7] * 4 + [2] * 2 + [1] * 4


def test_update_operates_on_merged_rows(spark, tallies):
    tallies.upsert(make_tally_df(spark, 2))
    tallies.update(lambda df: df.filter("tally = 2"))
    assert ids(tallies.read()) == [0, 1]


def test_storage_options_are_passed_to_writer(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "site", {"compression": "zstd"}).publish(
        "t", spark.range(1)
    )
    assert list((tmp_path / "site" / "t").rglob("*.zstd.parquet"))
