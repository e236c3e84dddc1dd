"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from rotorwatch.operators.joins import BROADCAST_BYTES_SETTING
from rotorwatch.operators.ordering import SLICE_ROWS_SETTING
from rotorwatch.plans import sql
from rotorwatch.schema import FEATURES, INPUT_TABLES, PROBABILITIES, SENSORS

# Force small tables through the large-data code paths: key slicing and salted lookup joins.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "5",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

NOON = datetime(2026, 6, 1, 12)
HEALTHY_READING = dict(zip(SENSORS, (20.0, 10.0, 1500.0, 70.0, 65.0, 2.5, 20.0, 50.0)))


def at(hours=0, **kwargs):
    return NOON + timedelta(hours=hours, **kwargs)


def reading(turbine_id=1, event_time=NOON, **fields):
    return {
        "event_time": event_time,
        "turbine_id": turbine_id,
        **HEALTHY_READING,
        **fields,
    }


def message(message_id, turbine_id="1", event_time="2026-06-01T12:00:00Z", **fields):
    raw_values = {sensor: str(value) for sensor, value in HEALTHY_READING.items()}
    envelope = {"message_id": message_id, "received_at": NOON}
    return {
        **envelope,
        "event_time": event_time,
        "turbine_id": turbine_id,
        **raw_values,
        **fields,
    }


def score(score_id, turbine_id=1, scored_at=NOON, suggested=0.0, urgent=0.0, **fields):
    base_row = {
        "score_id": score_id,
        "turbine_id": turbine_id,
        "scored_at": scored_at,
        **fields,
    }
    return base_row | dict(
        zip(PROBABILITIES, (1 - suggested - urgent, suggested, urgent))
    )


def serving_features(row):
    """Compute the 13 expected features for a row in plain Python."""
    sensors = [row[name] if is_finite(row[name]) else math.nan for name in SENSORS]
    rotor, _, power, oil, bearing, vibration, ambient, humidity = sensors
    rotor_divisor = rotor + 0.00001 or math.nan
    derived = [
        oil - bearing,
        power / rotor_divisor,
        oil - ambient,
        vibration / rotor_divisor,
    ]
    values = [*sensors, *derived, ambient * (humidity / 100)]
    return {
        name: None if math.isnan(value) else value
        for name, value in zip(FEATURES, values)
    }


def is_finite(value):
    return value is not None and math.isfinite(value)


def round_half_up(value, digits):
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -digits, ROUND_HALF_UP))


def reference_decision(row):
    """Compute the expected rule, decision and risk from class probabilities in plain Python."""
    suggested = row["prob_suggested"]
    urgent = row["prob_urgent"]
    rule_index = [
        urgent >= 0.2,
        suggested >= 0.25,
        suggested + urgent >= 0.35,
        True,
    ].index(True)
    risk = round_half_up((suggested + urgent) * 100, 2)
    return {
        "rule_id": rule_index + 1,
        "decision": (2, 1, 1, 0)[rule_index],
        "risk_pct": risk,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def records(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return df.select(name).toArrow().column(0).to_pylist()


def get_physical_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, query_name):
    """Run the named query's reference SQL in DuckDB and return the result."""
    return run_sql(data_dir, sql.statement(query_name))


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables have equal schemas and rows, within float tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_items == expected_items
    actual_items, expected_items = (
        sorted(table.to_pylist(), key=_sort_key) for table in tables
    )
    for row, expected_row in zip(actual_items, expected_items):
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if _values_differ(row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {row}"
    assert len(actual_items) == len(expected_items)


def assert_valid_probabilities(rows):
    for row in rows:
        values = [row[name] for name in PROBABILITIES]
        assert 0 <= min(values) and max(values) <= 1 and math.isclose(sum(values), 1)


def _values_differ(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return not math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual != expected


def _sort_key(row):
    return [(value is None, value) for value in row.values()]
