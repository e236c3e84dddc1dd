"""Tests for the data lake lifecycle: setup, layout, verification, compaction, and repair."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rotorwatch.jobs import lake as jobs
from rotorwatch.plans.lake import lake_snapshot_status
from rotorwatch.schema import POWER, READING_COLUMNS, TELEMETRY, TURBINE_LIST
from rotorwatch.sources.inputs import read_input
from rotorwatch.sources.lake import DEFAULT_BUCKETS, Lake
from rotorwatch.sources.quarantine import quarantine_table
from rotorwatch.sources.storage import Versions
from rotorwatch.sources.tables import MissingTableError
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    get_physical_plan,
    reading,
    records,
    run_reference_query,
)


@pytest.fixture
def lake(spark, warehouse, awkward_dir):
    populated_lake = Lake(warehouse).create()
    populated_lake.append(read_input(spark, awkward_dir, "sensor_telemetry"))
    return populated_lake


def test_create_preserves_rows_unless_recreate_is_set(warehouse, lake):
    row_count = lake.read().count()
    assert Lake(warehouse).create().read().count() == row_count > 0
    recreated = Lake(warehouse).create(recreate=True)
    assert (recreated.read().count(), recreated.read_data_files().count()) == (0, 0)
    assert recreated.read().schema == TELEMETRY
    assert column(recreated.status(), "current_snapshot") == [None]


def test_append_drops_label_column(spark, lake):
    lake.append(
        make_df(spark, TELEMETRY, [reading()]).selectExpr("*", "2 AS maintenance_label")
    )
    assert lake.read().schema == TELEMETRY


@pytest.mark.parametrize("buckets", [DEFAULT_BUCKETS, 64])
def test_short_turbine_list_is_pushed_down_to_scan(spark, warehouse, buckets):
    lake = Lake(warehouse).create(buckets=buckets)
    lake.append(
        make_df(
            spark, TELEMETRY, [reading(turbine) for turbine in (*range(20), 7, None)]
        )
    )
    history = lake.read_turbines(make_df(spark, TURBINE_LIST, [{"turbine_id": 7}]))
    assert column(history, "turbine_id") == [7, 7]
    plan = get_physical_plan(history)
    assert "turbine_bucket" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "EqualTo(turbine_id,7)" in plan
    assert lake.read_turbines(make_df(spark, TURBINE_LIST, [])).count() == 0


def test_every_file_is_sorted_by_turbine_and_time(lake):
    appended_files = lake.read().inputFiles()
    for file in (
        *appended_files,
        *lake.compact(retention=timedelta(days=1)).inputFiles(),
    ):
        keys = (
            pq.ParquetFile(urlparse(file).path)
            .read(["turbine_id", "event_time"])
            .drop_null()
        )
        assert keys == keys.sort_by(
            [("turbine_id", "ascending"), ("event_time", "ascending")]
        )


def test_verify_raises_when_lake_table_is_missing(warehouse):
    with pytest.raises(MissingTableError, match="sensor_telemetry"):
        jobs.verify(warehouse)


def test_verify_returns_kpis_and_registers_sql_view(
    spark, warehouse, lake, awkward_dir
):
    report = jobs.verify(warehouse)
    assert (report.table_name, report.snapshot) == ("energy_data.sensor_telemetry", 1)
    for kpis, kpi_type in [
        (report.operating_kpis, "operating"),
        (report.health_kpis, "health"),
    ]:
        assert (
            records(kpis)
            == run_reference_query(awkward_dir, f"turbine_{kpi_type}_kpis").to_pylist()
        )
    assert (
        spark.table("sensor_telemetry_view").count()
        == report.summary.first().total_rows
    )


def test_verify_logs_corrupt_data_files_without_failing(warehouse, lake, caplog):
    # The corrupt file is synthetic test data.
    Path(lake.table.data_folder, "stray.parquet").write_text("not parquet")
    summary = jobs.verify(warehouse).summary.first()
    assert summary.total_rows > 0 and summary.file_rows is None
    assert "cannot be read directly" in caplog.text


def test_snapshot_status_lists_rows_added_per_commit(spark, data_dir):
    loaded_count = read_input(spark, data_dir, "sensor_telemetry").count()
    ingested_count = run_reference_query(data_dir, "stream_ingest").num_rows
    status = lake_snapshot_status(spark, data_dir).orderBy("commit_no")
    assert status.select("operation", "rows_added", "is_current").collect() == [
        ("create", 0, False),
        ("append", loaded_count, False),
        ("append", ingested_count, loaded_count > 0),
    ]
    assert set(column(status, "current_snapshot")) == {2 if loaded_count else None}


def test_reports_remain_accurate_after_compactions(spark, warehouse):
    lake = Lake(warehouse).create(buckets=2)
    history = [reading(turbine, at(days=turbine % 3)) for turbine in range(30)]
    for rows in (history + history[:4], [history[0], reading(30), reading(None, None)]):
        lake.append(make_df(spark, TELEMETRY, rows))
        lake.compact()
    summary = jobs.verify(warehouse).summary.first()
    raw_df = spark.read.parquet(lake.table.data_folder, recursiveFileLookup=True)
    assert summary.total_rows == summary.file_rows == raw_df.count() == 32
    commits = (
        lake.status()
        .orderBy("commit_no")
        .select("rows_added", "rows_removed", "total_rows")
    )
    assert commits.collect() == [
        (0, 0, 0),
        (34, 0, 34),
        (0, 4, 30),
        (3, 0, 33),
        (0, 1, 32),
    ]
    for name in (jobs.OPERATING_TABLE, jobs.HEALTH_TABLE):
        assert set(column(warehouse.table(name).read(), "turbine_id")) == {
            *range(31),
            None,
        }


def test_retention_keeps_previous_snapshot_readable_after_compaction(lake):
    snapshot_df = lake.read()
    row_count = lake.table.head().total_rows
    assert (
        lake.compact(retention=timedelta(days=1)).count()
        < row_count
        == snapshot_df.count()
    )


def test_compaction_leaves_one_file_per_date_and_bucket(spark, warehouse):
    lake = Lake(warehouse).create(buckets=2)
    batch = [reading(turbine, at(days=day)) for turbine in range(9) for day in range(2)]
    for _ in range(3):
        lake.append(make_df(spark, TELEMETRY, batch))
    compacted = lake.compact()
    assert column(compacted, "copies") == [3] * len(batch)
    assert len(compacted.inputFiles()) == 4


def test_incremental_compaction_rewrites_only_date_partitions_with_new_rows(
    spark, warehouse
):
    lake = Lake(warehouse).create()
    lake.append(make_df(spark, TELEMETRY, [reading(1, at()), reading(1, at(days=1))]))
    files_before = set(lake.compact().inputFiles())
    lake.append(make_df(spark, TELEMETRY, [reading(1, at(days=1))]))
    assert lake.read_dates([date(2026, 6, 2)]).count() == 2
    compacted = lake.compact()
    assert column(compacted.orderBy("event_date"), "copies") == [1, 2]
    assert [
        "2026-06-01" in file for file in files_before & set(compacted.inputFiles())
    ] == [True]


def test_interrupted_compaction_can_be_retried(
    warehouse, lake, awkward_dir, monkeypatch
):
    def fail_publish(*_):
        raise ConnectionError("lost just before the commit")

    before = lake.read()
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Versions, "publish", fail_publish)
        lake.compact()
    assert_same_rows(Lake(warehouse).read(), before)
    assert_same_rows(
        Lake(warehouse).compact(), run_reference_query(awkward_dir, "lake_compaction")
    )
    assert_same_rows(
        Lake(warehouse).compact(), run_reference_query(awkward_dir, "lake_compaction")
    )


def test_merge_backlog_is_idempotent(spark, warehouse, lake, awkward_dir):
    backlog = read_input(spark, awkward_dir, "sensor_stream")
    before = lake.read()
    first = jobs.merge_backlog(warehouse, backlog)
    second = jobs.merge_backlog(warehouse, backlog)
    assert first.inserted + first.skipped + first.rejected == backlog.count()
    assert (second.inserted, second.skipped) == (0, first.inserted + first.skipped)
    assert_same_rows(lake.read(), before.union(first.readings.select(*READING_COLUMNS)))
    quarantined = quarantine_table(warehouse).read().drop(*READING_COLUMNS)
    assert_same_rows(quarantined, run_reference_query(awkward_dir, "stream_quarantine"))
    lake.compact()
    assert jobs.merge_backlog(warehouse, backlog).inserted == 0


def test_daily_kpi_rerun_overwrites_only_requested_dates(spark, warehouse):
    def make_readings(power, days):
        return make_df(
            spark,
            TELEMETRY,
            [reading(1, at(days=day), **{POWER: power}) for day in days],
        )

    jobs.update_daily_kpis(warehouse, make_readings(100.0, [0, 1, 2]))
    rerun_dates = [date(2026, 6, 1), date(2026, 6, 3)]
    kpis = jobs.update_daily_kpis(warehouse, make_readings(200.0, [0, 1]), rerun_dates)
    daily_power = kpis.filter("turbine_id = 1").select("event_date", "avg_power_kw")
    assert dict(daily_power.collect()) == {date(2026, 6, 1): 200, date(2026, 6, 2): 100}


def test_range_validation_splits_all_readings_into_valid_and_rejected(warehouse, lake):
    valid_df, rejected_df = jobs.validate_ranges(warehouse, lake.read())
    assert valid_df.count() > 0 and all(column(rejected_df, "violations"))
    assert_same_rows(valid_df.union(rejected_df.drop("violations")), lake.read())
