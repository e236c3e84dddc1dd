"""The turbine feature view definition, with offline and online feature retrieval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, when

from rotorwatch.functions.times import timestamp_literal, interval_literal
from rotorwatch.operators.features import with_features
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.latest import greatest_row
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder, number_rows
from rotorwatch.operators.reshape import filter_non_null, explode_rows
from rotorwatch.schema import (
    FEATURES,
    INDICATORS,
    ROTOR,
    SENSORS,
    SchemaError,
    require_columns,
)

# Start of the synthetic event times assigned to a file without timestamps.
DEFAULT_START_TIME = datetime(2024, 1, 1)


@dataclass(frozen=True)
class FeatureView:
    """The data contract between the feature tables and the model.

    A row of `source` holds a turbine's values as measured at `event_time`, and `validity` is its
    TTL. If a measurement has several versions, the one with the latest `created_time` takes
    precedence.
    """

    name: str = "turbine_features"
    source: str = "offline_features"
    fields: tuple[str, ...] = FEATURES
    validity: timedelta = timedelta(days=730)

    key = "turbine_id"
    event_time = "event_time"
    created_time = "created_time"

    @property
    def refs(self) -> list[str]:
        """The `view:field` feature references used in requests."""
        return [f"{self.name}:{field}" for field in self.fields]

    def check(
        self,
        offline: DataFrame,
        online: DataFrame,
        model_features: Sequence[str] = FEATURES,
    ) -> None:
        """Validate model feature coverage and both table schemas; errors name the failing columns."""
        require_columns(self.fields, model_features, f"feature view {self.name}")
        self._check_table(
            offline, "the offline table", self.event_time, self.created_time
        )
        self._check_table(online, "the online table", self.event_time)

    def _check_table(
        self, table: DataFrame, table_label: str, *time_columns: str
    ) -> None:
        actual = dict(table.dtypes)
        # Indicators are derived at read time, so a table need not store them.
        stored_fields = [
            name for name in self.fields if name in actual or name not in INDICATORS
        ]
        expected = {
            self.key: "bigint",
            **dict.fromkeys(time_columns, "timestamp_ntz"),
            **dict.fromkeys(stored_fields, "double"),
        }
        mismatches = [
            f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        ]
        if mismatches:
            raise SchemaError(
                f"{table_label} cannot serve {self.name}: {'; '.join(mismatches)}"
            )


TURBINE_FEATURES = FeatureView()


def check_feature_coverage(
    offline: DataFrame, online: DataFrame, view: FeatureView = TURBINE_FEATURES
) -> DataFrame:
    """Validate both tables against the view and count their total and non-null rows per field."""
    view.check(offline, online)
    combined = (
        with_features(offline)
        .selectExpr("true AS offline", *view.fields)
        .union(with_features(online).selectExpr("false", *view.fields))
    )
    return combined.select(
        explode_rows(
            {
                "position": position,
                "feature_ref": f"'{ref}'",
                "data_type": f"'{dict(combined.dtypes)[field]}'",
                "offline_rows": "count_if(offline)",
                "offline_filled": f"count_if(offline AND {field} IS NOT NULL)",
                "online_rows": "count_if(NOT offline)",
                "online_filled": f"count_if(NOT offline AND {field} IS NOT NULL)",
            }
            for position, (field, ref) in enumerate(zip(view.fields, view.refs), 1)
        )
    )


def build_offline_features(
    readings: DataFrame, created: datetime, start_time: datetime = DEFAULT_START_TIME
) -> DataFrame:
    """Build feature rows, assigning each turbine synthetic hourly event times in file order."""
    require_columns(
        readings.columns, ["row_id", "turbine_id", *SENSORS], "the feature source"
    )
    typed = filter_non_null(readings, "turbine_id").selectExpr(
        "row_id",
        "bigint(turbine_id) AS turbine_id",
        *[f"double({sensor}) AS {sensor}" for sensor in SENSORS],
    )
    return with_features(
        number_rows(typed, "hours", ["turbine_id"], ["row_id"])
    ).select(
        "turbine_id",
        (timestamp_literal(start_time) + expr("hours * INTERVAL 1 HOUR")).alias(
            "event_time"
        ),
        timestamp_literal(created).alias("created_time"),
        *FEATURES,
    )


def summarize_offline_features(history: DataFrame) -> DataFrame:
    """Summarize rows, distinct readings and time range per turbine; a null id marks the total."""
    turbine_stats = history.groupBy("turbine_id").agg(
        expr("bigint(turbine_id IS NOT NULL) AS turbines"),
        expr("count(*) AS total_rows"),
        expr("count(DISTINCT event_time) AS readings"),
        expr("min(event_time) AS first_event"),
        expr("max(event_time) AS last_event"),
        expr("max(created_time) AS last_created"),
    )
    # A row of zeros keeps the grand total in the result when the table is empty.
    zero_row = history.sparkSession.sql(
        "SELECT 0L AS turbines, 0L AS total_rows, 0L AS readings"
    )
    summary = turbine_stats.unionByName(zero_row, True).rollup("turbine_id")
    return (
        summary.agg(
            *[F.sum(name).alias(name) for name in zero_row.columns],
            expr("min(first_event) AS first_event"),
            expr("max(last_event) AS last_event"),
            expr("max(last_created) AS last_created"),
            expr("grouping(turbine_id) = 1 AS is_total"),
        )
        .filter("is_total OR total_rows > 0")
        .drop("is_total")
    )


def get_features_as_of(
    history: DataFrame, as_of: datetime, view: FeatureView = TURBINE_FEATURES
) -> DataFrame:
    """Return each turbine's latest unexpired features as of the given time."""
    valid = history.filter(
        col("event_time").between(
            timestamp_literal(as_of - view.validity), timestamp_literal(as_of)
        )
    )
    latest = greatest_row(valid, ["event_time", "created_time", *SENSORS])
    return with_features(latest).drop("created_time")


def point_in_time_join(
    requests: DataFrame,
    history: DataFrame,
    view: FeatureView = TURBINE_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each request to its features as of `requested_at`, or nulls if none were valid.

    A range join would pair each of a turbine's requests with much of its history. Instead, both
    are unioned into one timeline and the latest history row is forward-filled onto each request.
    Additional request columns listed in `keep` are passed through.
    """

    def build_timeline(request_rows: DataFrame, history_rows: DataFrame) -> DataFrame:
        # A history row has a null request id, so it sorts before requests with the same timestamp.
        feature_struct = (
            f"struct(event_time AS feature_time, created_time, {', '.join(SENSORS)})"
        )
        return request_rows.selectExpr("*", "NULL AS row").union(
            history_rows.selectExpr(
                "NULL",
                "turbine_id",
                "event_time",
                *["NULL"] * len(keep),
                feature_struct,
            )
        )

    request_rows = requests.select("request_id", "turbine_id", "requested_at", *keep)
    history_rows = filter_non_null(history, "turbine_id", "event_time")
    order = SlicedOrder.of(
        build_timeline(request_rows, history_rows),
        ["turbine_id"],
        ["requested_at", "request_id"],
    )
    if order.has_large_ties():
        history_rows = history_rows.distinct()
    filled = order.running(
        build_timeline(request_rows.distinct(), history_rows),
        latest=RunningAggregate("max", col("row")),
    )
    is_within_ttl = expr("requested_at - latest.feature_time") <= interval_literal(
        view.validity
    )
    joined = filled.filter("row IS NULL").withColumn(
        "found", when(is_within_ttl, col("latest"))
    )
    return with_features(joined.select(*request_rows.columns, "found.*"))


def filter_servable(online: DataFrame) -> DataFrame:
    """Keep the online rows that can be served: those with a non-null rotor speed."""
    return online.filter(f"{ROTOR} IS NOT NULL")


def lookup_online_features(
    requests: DataFrame, online: DataFrame, view: FeatureView = TURBINE_FEATURES
) -> DataFrame:
    """Return one row per request and feature, with outcome ok, unknown_feature or not_found."""
    distinct_requests = requests.select(
        "request_id", "turbine_id", "feature_refs"
    ).distinct()
    joined = lookup_join(
        distinct_requests, filter_servable(online), "turbine_id", "left"
    ).selectExpr(
        *distinct_requests.columns,
        f"{ROTOR} IS NOT NULL AS found",
        f"array({', '.join(view.fields)}) AS stored",
    )
    exploded = joined.select(
        "*", posexplode("feature_refs").alias("index", "feature_ref")
    )
    known_refs = ", ".join(f"'{ref}'" for ref in view.refs)
    field_no = expr(
        f"int(coalesce(array_position(array({known_refs}), feature_ref), 0))"
    )
    return exploded.withColumn("field_no", field_no).selectExpr(
        "request_id",
        "index + 1 AS position",
        "turbine_id",
        "feature_ref",
        "CASE WHEN field_no = 0 THEN 'unknown_feature' WHEN found THEN 'ok' "
        "ELSE 'not_found' END AS outcome",
        "get(stored, field_no - 1) AS feature_value",
    )


def check_freshness(online: DataFrame, lake: DataFrame) -> DataFrame:
    """Report per turbine whether the online table lags the lake, and by how many rows."""
    online_times = online.selectExpr("turbine_id", "event_time AS online_time")
    lake_times = filter_non_null(lake, "turbine_id", "event_time").select(
        "turbine_id", "event_time"
    )
    lake_stats = (
        lookup_join(lake_times, online_times, "turbine_id", "left")
        .groupBy("turbine_id")
        .agg(
            expr("max(event_time) AS lake_time"),
            expr(
                "count_if(online_time IS NULL OR event_time > online_time) AS unpushed"
            ),
        )
    )
    return online_times.join(lake_stats, "turbine_id", "full").selectExpr(
        "turbine_id",
        "online_time",
        "lake_time",
        """CASE WHEN online_time IS NULL THEN 'missing_online'
                WHEN lake_time IS NULL THEN 'no_readings'
                WHEN lake_time > online_time THEN 'stale'
                ELSE 'current' END AS state""",
        "coalesce(unpushed, 0) AS unpushed_rows",
    )
