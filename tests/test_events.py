"""Tests for parsing text stream events into typed readings and encoding readings as events.

The malformed values are synthetic test data.
"""

import math
from datetime import datetime

import pytest

from rotorwatch.operators.events import (
    encode_events,
    filter_malformed,
    parse_events,
    filter_well_formed,
)
from rotorwatch.operators.features import clean_sensors
from rotorwatch.plans.files import encode_stream_events
from rotorwatch.schema import (
    HUMIDITY,
    MESSAGES,
    READING_COLUMNS,
    ROTOR,
    TELEMETRY,
    WIND,
    SchemaError,
)
from rotorwatch.sources.inputs import read_input
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    message,
    reading,
    records,
)


def parse_valid_values(spark, field, texts):
    """Map each valid string to its parsed value in `field`, asserting the rest are rejected."""
    messages = [
        message(message_id, **{field: text}) for message_id, text in enumerate(texts)
    ]
    events = parse_events(make_df(spark, MESSAGES, messages))
    parsed = {
        texts[row["message_id"]]: row[field]
        for row in records(filter_well_formed(events))
    }
    rejected = {
        (row["bad_fields"], row["first_bad_text"])
        for row in records(filter_malformed(events))
    }
    assert rejected == {(field, text) for text in texts if text not in parsed}
    return parsed


def reparse_events(events):
    messages = events.selectExpr(
        "0L AS message_id", "localtimestamp() AS received_at", "*"
    )
    return filter_well_formed(parse_events(messages)).select(*READING_COLUMNS)


def test_sensor_value_parses_to_finite_number_or_null(spark):
    valid = {"7": 7.0, " -.5 ": -0.5, "5.": 5.0, "+1.2e+01": 12.0, "9999": 9999.0}
    valid |= {"nan": None, "NaN": None, " nAN ": None, None: None}
    invalid = [
        *awkward.INVALID_NUMBERS,
        "-NaN",
        "+NaN",
        "-nan",
        "na",
        "7 5",
        ".",
        "e5",
        "1e",
        "--7",
    ]
    assert parse_valid_values(spark, WIND, [*valid, *invalid]) == valid


def test_turbine_id_parses_to_64_bit_integer(spark):
    valid = {"007": 7, " +8 ": 8, "-9223372036854775808": -(2**63)}
    assert (
        parse_valid_values(spark, "turbine_id", [*valid, *awkward.INVALID_TURBINE_IDS])
        == valid
    )


def test_event_time_parses_valid_iso_timestamps_to_utc(spark):
    valid = {
        "2026-06-01T12:00:00": at(),
        "2026-06-01 12:00:00.5Z": at(milliseconds=500),
        "2026-06-01T12:00:00.000001+00:00": at(microseconds=1),
        "2026-06-01T12:00:00+02:00": at(-2),
        " 2026-06-01T12:00:00-00:30 ": at(minutes=30),
        "2026-06-01T12:00:00-18:00": at(18),
        "0001-01-01T00:00:00": datetime.min,
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert (
        parse_valid_values(spark, "event_time", [*valid, *awkward.INVALID_TIMESTAMPS])
        == valid
    )


def test_rejected_event_preserves_raw_text_and_lists_all_invalid_fields(spark):
    # The core dump text is synthetic test data.
    raw_message = message(1, **{WIND: " core dumped " * 5000, HUMIDITY: "50%"})
    (rejected,) = records(
        filter_malformed(parse_events(make_df(spark, MESSAGES, [raw_message])))
    )
    assert rejected == {
        **raw_message,
        "bad_fields": f"{WIND},{HUMIDITY}",
        "first_bad_text": raw_message[WIND],
    }


def test_missing_stream_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match=WIND):
        parse_events(make_df(spark, MESSAGES, []).drop(WIND))


def test_timestamps_are_encoded_with_six_or_zero_fractional_digits(spark):
    timestamps = (at(), at(milliseconds=120), datetime.min)
    events = encode_events(
        make_df(spark, TELEMETRY, [reading(1, ts) for ts in timestamps])
    )
    assert column(events, "event_time") == [
        f"{ts.isoformat()}+00:00" for ts in timestamps
    ]


def test_extreme_values_round_trip_without_precision_loss(spark):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e23, -1e-5]
    rows = [reading(**{ROTOR: value}) for value in (*values, None, math.nan, -math.inf)]
    events = encode_events(make_df(spark, TELEMETRY, rows))
    assert column(events, ROTOR)[-3:] == ["nan"] * 3
    assert column(reparse_events(events), ROTOR) == [*values, None, None, None]


def test_published_events_round_trip_to_cleaned_readings(spark, data_dir):
    events = encode_stream_events(spark, data_dir)
    keyed_readings = read_input(spark, data_dir, "sensor_telemetry").dropna(
        subset=READING_COLUMNS[:2]
    )
    assert all(
        text and " " not in text for row in records(events) for text in row.values()
    )
    assert_same_rows(reparse_events(events), clean_sensors(keyed_readings))
