"""Data lake maintenance jobs: verification, repair and KPI aggregation."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from rotorwatch.cluster import cached, run_in_parallel, materialize
from rotorwatch.functions.times import on_dates
from rotorwatch.operators import kpis
from rotorwatch.operators.arrivals import find_new_readings
from rotorwatch.operators.events import (
    filter_malformed,
    parse_events,
    filter_well_formed,
)
from rotorwatch.operators.quality import split_by_range
from rotorwatch.sources.lake import Lake
from rotorwatch.sources.quarantine import quarantine_table
from rotorwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_TABLE = "lake_report"
OPERATING_TABLE = "turbine_operating_kpis"
HEALTH_TABLE = "turbine_health_kpis"
DAILY_KPI_TABLE = "daily_turbine_kpis"
VALID_TABLE = "readings_in_range"
REJECT_TABLE = "readings_out_of_range"


@dataclass(frozen=True)
class Verification:
    """The result of verifying the lake. `snapshot` is None if the lake is empty.

    `report` contains all turbine-level and lake-level KPIs; the other tables are subsets of it.
    """

    table_name: str
    snapshot: int | None
    report: DataFrame
    summary: DataFrame
    operating_kpis: DataFrame
    health_kpis: DataFrame


@dataclass(frozen=True)
class BacklogMerge:
    """Message counts by outcome for a backlog merge, and the inserted `readings`."""

    inserted: int
    skipped: int
    rejected: int
    readings: DataFrame


def verify(warehouse: Warehouse) -> Verification:
    """Summarise the lake, cross-check it against its data files and expose it as a SQL view.

    The report and both KPI tables are computed from a single scan and fully overwritten. If the
    data files cannot be read directly, a warning is logged and both file metrics are null.
    """
    lake = Lake(warehouse)
    snapshot = lake.snapshot()
    readings = lake.create_view()
    log.info(
        "%s is at snapshot %s", lake.name, "none" if snapshot is None else snapshot
    )
    rollup, file_metrics = run_in_parallel(
        warehouse.spark,
        lambda: materialize(kpis.compute_kpi_rollup(readings)),
        lambda: _compute_file_metrics(lake),
    )
    is_lake = col("scope") == "lake"
    turbine_count = rollup.filter("turbine_id IS NOT NULL").count()
    all_metrics = rollup.select(
        "scope",
        "turbine_id",
        "readings",
        expr(
            f"IF(scope = 'lake', {turbine_count}L, bigint(turbine_id IS NOT NULL)) AS turbines"
        ),
        *rollup.drop("scope", "turbine_id", "readings").columns,
        *[when(is_lake, metric).alias(name) for name, metric in file_metrics.items()],
    )
    report, operating, health = warehouse.publish_all(
        {
            REPORT_TABLE: all_metrics,
            OPERATING_TABLE: rollup.filter(~is_lake).select(
                "turbine_id", *kpis.OPERATING_KPIS
            ),
            HEALTH_TABLE: rollup.filter(~is_lake).select(
                "turbine_id", *kpis.HEALTH_KPIS
            ),
        }
    )
    summary = report.filter(is_lake).selectExpr(
        "readings AS total_rows", "turbines", "first_event", "last_event", *file_metrics
    )
    sorted_kpis = map(kpis.in_turbine_order, (operating, health))
    return Verification(lake.name, snapshot, report, summary, *sorted_kpis)


def merge_backlog(warehouse: Warehouse, messages: DataFrame) -> BacklogMerge:
    """Insert readings missing from the lake, to recover from a lost streaming checkpoint.

    The readings are inserted in one commit. The merge is idempotent for both lake and quarantine.
    """
    lake = Lake(warehouse)
    quarantine = quarantine_table(warehouse)
    with cached(parse_events(messages)) as events:
        total, rejected = events.selectExpr(
            "count(*)", "count_if(NOT well_formed)"
        ).first()
        readings = filter_well_formed(events)
        new_readings, _ = run_in_parallel(
            warehouse.spark,
            lambda: materialize(
                find_new_readings(readings, lake.read_dates_of(readings))
            ),
            lambda: quarantine.append(
                filter_malformed(events).exceptAll(quarantine.read())
            ),
        )
    inserted = lake.append(new_readings)
    result = BacklogMerge(inserted, total - rejected - inserted, rejected, new_readings)
    log.info(
        "%d inserted, %d skipped, %d rejected",
        inserted,
        result.skipped,
        result.rejected,
    )
    return result


def update_daily_kpis(
    warehouse: Warehouse, readings: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Rebuild the daily KPI table, or only the given date partitions, and return the table."""
    table = warehouse.table(DAILY_KPI_TABLE, partition_by=["event_date"])
    if dates is not None:
        readings = readings.filter(on_dates("event_time", dates))
    table.replace(table.clustered(kpis.compute_daily_kpis(readings)), dates)
    return table.read()


def validate_ranges(
    warehouse: Warehouse, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Publish the readings that pass every range check, and the rejects with their violations."""
    valid, rejects = split_by_range(readings)
    return warehouse.publish_all({VALID_TABLE: valid, REJECT_TABLE: rejects})


def _compute_file_metrics(lake: Lake) -> dict[str, Column]:
    try:
        files_df = lake.read_data_files()
        row_count, avg_power = files_df.select(
            kpis.kpi("readings"), kpis.kpi("avg_power_kw")
        ).first()
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "the data files of %s cannot be read directly: %s", lake.name, error
        )
        row_count = avg_power = None
    return {
        "file_rows": lit(row_count).cast("bigint"),
        "file_avg_power_kw": lit(avg_power).cast("double"),
    }
