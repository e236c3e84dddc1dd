"""Latest readings and feature values per turbine.

These are plain aggregations, so they tolerate skew: partial aggregation reduces each task's
rows to one per turbine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, LongType

from rotorwatch.operators.features import clean_sensors, with_features
from rotorwatch.operators.reshape import filter_non_null
from rotorwatch.schema import FEATURES, SENSORS, TIME, struct_of

# The value and source event of each feature, in model order.
ORIGINS_TYPE = ArrayType(
    struct_of(event_time=TIME, message_id=LongType(), value=DoubleType())
)


def greatest_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of `columns` per turbine, with nulls sorting lowest."""
    max_rows = df.groupBy("turbine_id").agg(
        expr(f"max(struct({', '.join(columns)})) AS row")
    )
    return max_rows.select("turbine_id", "row.*")


def latest_reading(readings: DataFrame) -> DataFrame:
    """Return the latest reading per turbine, breaking ties by highest sensor values."""
    return greatest_row(
        clean_sensors(_drop_null_keys(readings)), ["event_time", *SENSORS]
    )


def get_latest_features(readings: DataFrame) -> DataFrame:
    """Return each feature's latest non-null value per turbine, breaking ties by highest value."""
    latest_values = [
        expr(f"{_last_known(name, 'event_time')}.value AS {name}") for name in FEATURES
    ]
    by_turbine = with_features(_drop_null_keys(readings)).groupBy("turbine_id")
    return by_turbine.agg(expr("max(event_time) AS event_time"), *latest_values)


def get_last_batch_features(events: DataFrame) -> DataFrame:
    """Return each turbine's features from its last batch, as if each batch overwrote the row.

    Within that `batch_no`, each feature takes its latest non-null value, ordered by event time
    and then message ID.
    """

    def last_batch_value(name: str) -> Column:
        latest = _last_known(name, "batch_no, event_time, message_id")
        return expr(
            f"IF({latest}.batch_no = max(batch_no), {latest}.value, NULL) AS {name}"
        )

    by_turbine = with_features(events).groupBy("turbine_id")
    return by_turbine.agg(
        expr("max(batch_no) AS batch_no"), *map(last_batch_value, FEATURES)
    )


def get_features_with_origins(events: DataFrame) -> DataFrame:
    """Return each feature's latest non-null value per turbine, by event time and message ID.

    `origins` records the source event of each value, so merging results from several batches
    gives the same output regardless of how the events were batched.
    """
    origin_exprs = [_last_known(name, "event_time, message_id") for name in FEATURES]
    return _aggregate_origins(with_features(events), origin_exprs, ["event_time"])


def merge_features_with_origins(
    df: DataFrame, greatest_of: Sequence[str] = ()
) -> DataFrame:
    """Merge `get_features_with_origins` results into one row per turbine.

    Also takes the maximum of each `greatest_of` column. Rows without origins fall back to their
    `event_time` for every feature.
    """
    fallback_order = "event_time, bigint(NULL) AS message_id"
    origin_exprs = [
        f"max(coalesce(origins[{index}], {_candidate(name, fallback_order)}))"
        for index, name in enumerate(FEATURES)
    ]
    return _aggregate_origins(df, origin_exprs, ["event_time", *greatest_of])


def upsert(
    target: DataFrame, updates: DataFrame, update_condition: str = "true"
) -> DataFrame:
    """Upsert `updates` into `target`. Both must have one row per turbine.

    A matched row is replaced if `update_condition`, a SQL predicate on `new` and `old`, is true.
    """
    columns = ", ".join(target.columns)
    old = target.selectExpr("turbine_id", f"struct({columns}) AS old")
    new = updates.selectExpr("turbine_id", f"struct({columns}) AS new")
    merge_expr = f"coalesce(IF({update_condition}, new, NULL), old, new) AS winner"
    return old.join(new, "turbine_id", "full").selectExpr(merge_expr).select("winner.*")


def _aggregate_origins(
    df: DataFrame, origin_exprs: Sequence[str], greatest_of: Sequence[str]
) -> DataFrame:
    aggregated = df.groupBy("turbine_id").agg(
        *[expr(f"max({name}) AS {name}") for name in greatest_of],
        expr(f"array({', '.join(origin_exprs)}) AS origins"),
    )
    value_exprs = [
        f"origins[{index}].value AS {name}" for index, name in enumerate(FEATURES)
    ]
    return aggregated.selectExpr("*", *value_exprs)


def _drop_null_keys(readings: DataFrame) -> DataFrame:
    return filter_non_null(readings, "turbine_id", "event_time")


def _candidate(feature: str, order_by: str) -> str:
    return f"IF({feature} IS NULL, NULL, struct({order_by}, {feature} AS value))"


def _last_known(feature: str, order_by: str) -> str:
    return f"max({_candidate(feature, order_by)})"
