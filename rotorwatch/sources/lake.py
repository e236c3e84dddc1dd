"""Data lake table holding all ingested readings, bucketed by turbine.

Partitioning by turbine would produce millions of small files for a large fleet. Instead, turbines
are hashed into a fixed number of bucket partitions and sorted within each file, so filtering by
turbine benefits from both partition pruning and Parquet row group skipping.

Appends land in the null `event_date` partition, so late-arriving rows do not create extra files.
Compaction moves them to their date partitions and deduplicates them, keeping a count in `copies`.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from rotorwatch.cluster import estimate_size_bytes
from rotorwatch.functions.times import EVENT_DATE, on_dates
from rotorwatch.operators.features import clean_sensors
from rotorwatch.operators.fleet import filter_by_turbines
from rotorwatch.schema import READING_COLUMNS, TELEMETRY, require_columns, struct_of
from rotorwatch.sources.tables import Batch
from rotorwatch.sources.warehouse import Warehouse

TABLE_NAME = "sensor_telemetry"
VIEW_NAME = "sensor_telemetry_view"
DEFAULT_BUCKETS = 8
# Target bucket size and bucket count limits for a lake initialized from historical data.
BUCKET_BYTES = 16 * 1024**3
MIN_BUCKETS, MAX_BUCKETS = 4, 1024
# Up to this many buckets, appends skip the shuffle and each task writes its own files.
DIRECT_WRITE_BUCKETS = 16
# Filters on up to this many turbines are pushed down to the scan; longer lists use a join.
MAX_PUSHDOWN_TURBINES = 100

_LAYOUT_SCHEMA = struct_of(
    copies=LongType(), event_date=DateType(), turbine_bucket=IntegerType()
)
_STORAGE_SCHEMA = StructType([*TELEMETRY, *_LAYOUT_SCHEMA])


def estimate_bucket_count(readings: DataFrame) -> int:
    """Return a bucket count based on the estimated size of `readings`."""
    return min(
        max(estimate_size_bytes(readings) // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS
    )


class Lake:
    """A warehouse's lake table, with ten nullable data columns and no label column."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.name = f"{warehouse.namespace}.{TABLE_NAME}"
        self.table = warehouse.table(
            TABLE_NAME,
            ["event_date", "turbine_bucket"],
            sort_by=["turbine_id", "event_time"],
        )

    def create(self, recreate: bool = False, buckets: int = DEFAULT_BUCKETS) -> Lake:
        """Create the namespace and table if missing. `recreate` drops an existing table."""
        if buckets < 1:
            raise ValueError(f"the lake needs at least one bucket, not {buckets}")
        self.table.create(_STORAGE_SCHEMA, recreate, buckets=buckets)
        if recreate:
            self.table.archive_replaced()
        return self

    def append(self, readings: DataFrame, batch: Batch | None = None) -> int:
        """Append readings atomically, nulling non-finite sensor values. Return the row count."""
        require_columns(readings.columns, READING_COLUMNS, "the telemetry")
        layout_columns = {
            "copies": expr("1L"),
            "event_date": expr("date(NULL)"),
            "turbine_bucket": self._bucket(),
        }
        df = clean_sensors(readings.select(*READING_COLUMNS)).withColumns(
            layout_columns
        )
        if self._buckets() > DIRECT_WRITE_BUCKETS:
            df = self.table.clustered(df)
        return self.table.append(df, batch)

    def read(self) -> DataFrame:
        """Return all readings in the current snapshot."""
        return self.table.read().select(*READING_COLUMNS)

    def read_with_batches(self) -> DataFrame:
        """Return all readings with their `batch_no`, which is null if bulk-loaded or compacted."""
        return self.table.read_with_batches().select("batch_no", *READING_COLUMNS)

    def read_dates_of(self, events: DataFrame) -> DataFrame:
        """Return the readings for the UTC dates present in `events`."""
        pruned_df = self.table.read(
            [None, *self.table.partitions_met_by(events, EVENT_DATE)]
        )
        # Safe to broadcast: even with bad timestamps, there are under four million possible dates.
        dates = broadcast(events.selectExpr(f"{EVENT_DATE} AS _date").distinct())
        return pruned_df.join(dates, expr(f"{EVENT_DATE} = _date"), "left_semi").select(
            *READING_COLUMNS
        )

    def read_dates(self, dates: Collection[date | str]) -> DataFrame:
        """Return the readings for the given UTC dates, pruning the partitions of other dates."""
        pruned_df = self.table.read([None, *dates])
        return pruned_df.filter(on_dates("event_time", dates)).select(*READING_COLUMNS)

    def read_turbines(self, turbines: DataFrame) -> DataFrame:
        """Return the full history of each `turbine_id` in `turbines`, which can be any size."""
        turbine_ids = turbines.selectExpr("bigint(turbine_id) AS turbine_id").dropna()
        id_rows = turbine_ids.select("turbine_id", self._bucket()).take(
            MAX_PUSHDOWN_TURBINES + 1
        )
        if len(id_rows) > MAX_PUSHDOWN_TURBINES:
            return filter_by_turbines(self.read(), turbine_ids).select(*READING_COLUMNS)
        bucket_filter = col("turbine_bucket").isin({bucket for _, bucket in id_rows})
        turbine_filter = col("turbine_id").isin(
            {turbine_id for turbine_id, _ in id_rows}
        )
        return (
            self.table.read()
            .filter(bucket_filter & turbine_filter)
            .select(*READING_COLUMNS)
        )

    def read_data_files(self) -> DataFrame:
        """Read all files under the data directory, bypassing the commit log."""
        return self.table.read_files(TELEMETRY)

    def create_view(self, name: str = VIEW_NAME) -> DataFrame:
        """Register the current snapshot as a temporary view called `name`."""
        snapshot = self.read()
        snapshot.createOrReplaceTempView(name)
        return snapshot

    def snapshot(self) -> int | None:
        """Return the current snapshot version, or None if the table is empty."""
        head = self.table.head()
        return head.version if head.total_rows else None

    def status(self) -> DataFrame:
        """Return one row per commit with its added and removed row counts and the current snapshot.

        Rows that are only rewritten by compaction count as neither added nor removed.
        """
        current_version = lit(self.snapshot()).cast("bigint")
        return self.table.history().select(
            lit(self.name).alias("table_name"),
            current_version.alias("current_snapshot"),
            col("version").alias("commit_no"),
            "operation",
            "committed_at",
            expr("greatest(rows_added - rows_removed, 0) AS rows_added"),
            expr("greatest(rows_removed - rows_added, 0) AS rows_removed"),
            "total_rows",
            col("version").eqNullSafe(current_version).alias("is_current"),
        )

    def compact(self, retention: timedelta = timedelta(0)) -> DataFrame:
        """Deduplicate new rows, partition them by date and turbine bucket, and return the table.

        Only date partitions that receive new rows are rewritten. They are replaced in a single
        commit, so an interrupted run leaves the table unchanged.

        Files replaced more than `retention` ago are then archived. The default archives all
        replaced files, leaving only live rows in the data directory. If other jobs may be reading
        the lake, set `retention` longer than their run time.
        """
        version = self.table.head().version
        if self.table.folders([None], version):
            dates = self.table.partitions_met_by(
                self.table.read([None], version), EVENT_DATE
            )
            self.table.update(self._filed, {None, *dates}, version=version)
        self.table.archive_replaced(retention)
        return self.table.read().select("event_date", *READING_COLUMNS, "copies")

    def _filed(self, df: DataFrame) -> DataFrame:
        deduplicated_df = df.groupBy(*READING_COLUMNS).agg(
            expr("sum(copies) AS copies")
        )
        layout_columns = {
            "event_date": expr(EVENT_DATE),
            "turbine_bucket": self._bucket(),
        }
        return self.table.clustered(deduplicated_df.withColumns(layout_columns))

    def _buckets(self) -> int:
        return self.table.head().properties["buckets"]

    def _bucket(self) -> Column:
        return expr(f"pmod(hash(turbine_id), {self._buckets()})")
