"""Convert between the stream's string-valued events and typed readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from rotorwatch.functions import text
from rotorwatch.functions.numbers import concat_flag_names
from rotorwatch.operators.reshape import filter_non_null, with_columns_evaluated_once
from rotorwatch.schema import MESSAGES, READING_COLUMNS, SENSORS, require_columns

ENVELOPE_COLUMNS = ("message_id", "received_at")


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message into typed columns and add a `well_formed` flag.

    A well-formed message has an ISO timestamp, an integer turbine id, and sensor values that are
    finite, `nan` or null. Ranges are not checked. A malformed message keeps its text in `raw`.
    """
    require_columns(messages.columns, MESSAGES.names, "the stream")
    parsed = with_columns_evaluated_once(messages, _parsers(text.read_measurement))
    is_well_formed = (
        F.expr(
            f"{_typed_column('event_time')} IS NOT NULL AND {_typed_column('turbine_id')} IS NOT NULL"
        )
        & text.all_finite_or_missing(*map(_typed_column, SENSORS))
        & text.has_numeric_syntax(*SENSORS)
    )
    return parsed.withColumn("well_formed", is_well_formed).selectExpr(
        *[name for name in messages.columns if name not in READING_COLUMNS],
        *[f"{_typed_column(name)} AS {name}" for name in ("event_time", "turbine_id")],
        *[f"nanvl({_typed_column(sensor)}, NULL) AS {sensor}" for sensor in SENSORS],
        "well_formed",
        f"IF(well_formed, NULL, array({', '.join(READING_COLUMNS)})) AS raw",
    )


def filter_well_formed(events: DataFrame) -> DataFrame:
    """Return the well-formed readings from parsed events, keeping the other message columns."""
    return events.filter("well_formed").drop("well_formed", "raw")


def filter_malformed(events: DataFrame) -> DataFrame:
    """Return each malformed event's full raw message and the names of its invalid fields."""
    fields = [f"raw[{index}] AS {name}" for index, name in enumerate(READING_COLUMNS)]
    # Malformed events are rare, so rebalance to avoid writing a small file per task.
    malformed = (
        events.filter("NOT well_formed")
        .select(*ENVELOPE_COLUMNS, "raw")
        .hint("rebalance")
    )
    parsed = malformed.selectExpr(*ENVELOPE_COLUMNS, *fields).withColumns(
        _parsers(text.parse_measurement)
    )
    invalid_flags = {
        name: (
            ~text.all_finite_or_missing(_typed_column(name))
            if name in SENSORS
            else isnull(_typed_column(name))
        )
        for name in READING_COLUMNS
    }
    raw_value_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in READING_COLUMNS)
    return parsed.withColumn("bad_fields", concat_flag_names(invalid_flags)).selectExpr(
        *ENVELOPE_COLUMNS,
        *READING_COLUMNS,
        "bad_fields",
        f"CASE substring_index(bad_fields, ',', 1) {raw_value_cases} END AS first_bad_text",
    )


def decode_json(records: DataFrame, payload_expr: str) -> DataFrame:
    """Add the string columns of `schema.MESSAGES` from the flat JSON in the SQL `payload_expr`.

    Field names are case-insensitive, `timestamp` is an alias for `event_time`, and duplicate
    fields use the last value. A payload that is not a JSON object is stored in `event_time`, so
    that it is quarantined intact.
    """
    entries = F.expr(
        f"reverse(map_entries(from_json({payload_expr}, 'map<string, string>')))"
    )
    normalized_names = "transform(_fields.key, key -> IF(lower(key) = 'timestamp', 'event_time', lower(key)))"
    parsed = with_columns_evaluated_once(records, {"_fields": entries})
    with_names = with_columns_evaluated_once(
        parsed, {"_names": F.expr(normalized_names)}
    )
    value_exprs = {
        column: f"get(_fields, int(array_position(_names, '{column}')) - 1).value"
        for column in MESSAGES.names
    }
    value_exprs["event_time"] = (
        f"IF(_fields IS NULL, {payload_expr}, {value_exprs['event_time']})"
    )
    decoded = with_names.withColumns(
        {column: F.expr(expr) for column, expr in value_exprs.items()}
    )
    return decoded.drop("_fields", "_names")


def encode_events(readings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialize readings as flat string-valued events that round-trip to the same values.

    Readings without a time or turbine id cannot be published and are dropped. Only the ten reading
    columns and `passthrough_columns` are included, so a label never leaks into the stream.
    """
    require_columns(readings.columns, READING_COLUMNS, "the readings")
    return filter_non_null(readings, "event_time", "turbine_id").select(
        *passthrough_columns,
        text.format_time("event_time").alias("event_time"),
        F.expr("string(turbine_id) AS turbine_id"),
        *[text.format_number(sensor).alias(sensor) for sensor in SENSORS],
    )


def _typed_column(name: str) -> str:
    return f"_typed_{name}"


def _parsers(sensor_parser: Callable[[str], Column]) -> dict[str, Column]:
    parsers = {"event_time": text.parse_time, "turbine_id": text.parse_integer}
    return {
        _typed_column(name): parsers.get(name, sensor_parser)(name)
        for name in READING_COLUMNS
    }
