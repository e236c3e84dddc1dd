"""Tables derived from the sensor stream: running KPIs, hourly health and deduplicated readings.

These tables accept arbitrarily late events, so they use no watermark. Running KPIs keep one state
row per turbine and deduplication keeps one per reading, which is why `session.py` configures the
RocksDB state store. Hourly metrics are additive, so they need no state beyond their output table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rotorwatch.functions.times import EVENT_DATE
from rotorwatch.operators import kpis
from rotorwatch.operators.events import parse_events, filter_well_formed
from rotorwatch.operators.latest import greatest_row
from rotorwatch.schema import READING_COLUMNS, SENSORS
from rotorwatch.sources.keyed import KeyedTable
from rotorwatch.sources.tables import Batch, Table
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.runner import Schedule, Stream


def turbine_kpi_table(warehouse: Warehouse) -> KeyedTable:
    """Return the KPI table, which keeps the row with the highest reading count per turbine."""
    return KeyedTable(
        warehouse.table("turbine_kpis"),
        partial(greatest_row, columns=kpis.RUNNING_KPIS),
    )


def hourly_health_table(warehouse: Warehouse) -> KeyedTable:
    """Return the hourly health table, which merges partial aggregates per turbine and hour."""
    table = warehouse.table("hourly_health", sort_by=["hour_start"])
    return KeyedTable(table, kpis.hourly_health, max_writes=None)


def distinct_reading_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated readings, partitioned by event date."""
    return warehouse.table("distinct_readings", partition_by=["event_date"])


def start_turbine_kpis(
    warehouse: Warehouse, messages: DataFrame, schedule: Schedule = Schedule()
) -> Stream:
    """Maintain cumulative operating and health KPIs for each turbine."""
    kpis_df = kpis.compute_turbine_kpis(
        filter_well_formed(parse_events(messages)), *kpis.RUNNING_KPIS
    )
    table = turbine_kpi_table(warehouse).create(kpis_df.schema)

    def write_batch(updates_df: DataFrame, batch: Batch) -> None:
        # A replayed batch must be re-executed to rebuild the state; the upsert is idempotent.
        table.upsert(updates_df)

    return Stream(
        kpis_df, write_batch, warehouse.checkpoint("turbine_kpis"), schedule, "update"
    )


def start_hourly_health(
    warehouse: Warehouse, messages: DataFrame, schedule: Schedule = Schedule()
) -> Stream:
    """Maintain hourly thermal and vibration metrics per turbine; late events update past hours."""
    increments_df = kpis.compute_hourly_increments(
        filter_well_formed(parse_events(messages))
    )
    table = hourly_health_table(warehouse).create(
        kpis.hourly_health(increments_df).schema
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(kpis.hourly_health(batch_df), batch)

    return Stream(
        increments_df, write_batch, warehouse.checkpoint("hourly_health"), schedule
    )


def start_distinct_readings(
    warehouse: Warehouse, messages: DataFrame, schedule: Schedule = Schedule()
) -> Stream:
    """Deduplicate readings across batches, appending only the first occurrence of each.

    Deduplication uses the state store, so only the batch is shuffled, never the target table.
    """
    # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
    normalized = {sensor: col(sensor) + 0.0 for sensor in SENSORS}
    readings_df = (
        filter_well_formed(parse_events(messages))
        .select(*READING_COLUMNS)
        .withColumns(normalized)
    )
    deduplicated_df = readings_df.dropDuplicates().withColumn(
        "event_date", expr(EVENT_DATE)
    )
    table = distinct_reading_table(warehouse).create(deduplicated_df.schema)

    def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        if table.head().includes(batch):
            # A replayed batch must be re-executed to rebuild the state.
            batch_df.write.save(format="noop", mode="overwrite")
        return {"appended": table.append(table.clustered(batch_df), batch)}

    return Stream(
        deduplicated_df,
        write_batch,
        warehouse.checkpoint("distinct_readings"),
        schedule,
    )
