"""Column names, allowed ranges and table schemas shared by every job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed range (inclusive) for each of the eight sensors, in feature vector order.
SENSOR_RANGES = {
    "rotor_speed_rpm": (0, 50),
    "wind_speed_mps": (0, 40),
    "power_output_kw": (0, 3000),
    "gearbox_oil_temp_c": (0, 150),
    "generator_bearing_temp_c": (0, 150),
    "vibration_level_mmps": (0, 20),
    "ambient_temp_c": (-30, 60),
    "humidity_pct": (0, 100),
}
SENSORS = tuple(SENSOR_RANGES)
ROTOR, WIND, POWER, OIL, BEARING, VIBRATION, AMBIENT, HUMIDITY = SENSORS

# The five indicators derived from the sensors; they follow the sensors in the feature vector.
INDICATORS = (
    "thermal_imbalance",
    "power_efficiency",
    "thermal_stress",
    "vibration_per_rpm",
    "heat_humidity_index",
)
FEATURES = SENSORS + INDICATORS
READING_COLUMNS = ("event_time", "turbine_id", *SENSORS)

LABEL = "maintenance_label"
# Display names for the maintenance classes, with a fallback for unknown labels.
LABEL_NAMES = {
    0: "Normal (Healthy)",
    1: "Maintenance Suggested",
    2: "Immediate Maintenance Required",
}
UNKNOWN_LABEL_NAME = "Inconnu"
CLASSES = tuple(LABEL_NAMES)
PROBABILITIES = ("prob_normal", "prob_suggested", "prob_urgent")


class SchemaError(ValueError):
    """Raised when a table's required columns are missing or have the wrong type."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `SchemaError` listing any `required` columns that are missing from `actual`."""
    actual = set(actual)
    missing = [name for name in required if name not in actual]
    if missing:
        raise SchemaError(f"{source_name} lacks required columns: {', '.join(missing)}")


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All timestamps are UTC wall-clock values, so results do not depend on the session time zone.
TIME = TimestampNTZType()
_SENSOR_TYPES = dict.fromkeys(SENSORS, DoubleType())

TELEMETRY = struct_of(event_time=TIME, turbine_id=LongType(), **_SENSOR_TYPES)
MESSAGES = struct_of(
    message_id=LongType(),
    received_at=TIME,
    **dict.fromkeys(READING_COLUMNS, StringType()),
)
LABELLED_READINGS = struct_of(
    row_id=LongType(),
    turbine_id=LongType(),
    **_SENSOR_TYPES,
    maintenance_label=IntegerType(),
)
CSV_LINES = struct_of(file_id=LongType(), line_no=LongType(), line_text=StringType())
FEATURE_HISTORY = struct_of(
    turbine_id=LongType(), event_time=TIME, created_time=TIME, **_SENSOR_TYPES
)
ONLINE_READINGS = struct_of(turbine_id=LongType(), event_time=TIME, **_SENSOR_TYPES)
TURBINE_LIST = struct_of(turbine_id=LongType())
LOOKUP_REQUESTS = struct_of(
    request_id=LongType(),
    turbine_id=LongType(),
    requested_at=TIME,
    feature_refs=ArrayType(StringType()),
)
PREDICT_REQUESTS = struct_of(request_id=LongType(), received_at=TIME, body=StringType())
CLASS_SCORES = struct_of(
    score_id=LongType(),
    turbine_id=LongType(),
    scored_at=TIME,
    **dict.fromkeys(PROBABILITIES, DoubleType()),
    inspected_label=IntegerType(),
)

# Schemas of the input tables in a data directory, each stored as `<name>.parquet`.
INPUT_TABLES = {
    "sensor_stream": MESSAGES,
    "sensor_telemetry": TELEMETRY,
    "train_readings": LABELLED_READINGS,
    "test_readings": LABELLED_READINGS,
    "csv_lines": CSV_LINES,
    "feature_history": FEATURE_HISTORY,
    "online_store": ONLINE_READINGS,
    "monitored_turbines": TURBINE_LIST,
    "lookup_requests": LOOKUP_REQUESTS,
    "predict_requests": PREDICT_REQUESTS,
    "class_scores": CLASS_SCORES,
}
