"""Tests for validating the JSON bodies of what-if prediction requests."""

import json
import re

from rotorwatch.operators.requests import validate_requests
from rotorwatch.plans.scoring import manual_request_validation
from rotorwatch.schema import PREDICT_REQUESTS, ROTOR, SENSOR_RANGES, SENSORS, WIND
from rotorwatch.sources.inputs import read_input
from tests.support import HEALTHY_READING, make_df, records

VALID_BODY = json.dumps(HEALTHY_READING)
VALID = ("valid", "")
BAD_BODY = ("bad_body", None)


def make_body_with_fields(extra_fields):
    return f"{VALID_BODY[:-1]}, {extra_fields}}}"


def reference_verdict(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return BAD_BODY
    if not isinstance(payload, dict):
        return BAD_BODY
    invalid_fields = [
        sensor
        for sensor, (low, high) in SENSOR_RANGES.items()
        if not isinstance(text := payload.get(sensor), str)
        or not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        or not low <= float(text) <= high
    ]
    return ("bad_fields", ",".join(invalid_fields)) if invalid_fields else VALID


def test_validates_request_body_edge_cases(spark):
    # The malformed and malicious bodies are synthetic test data.
    expected = {
        VALID_BODY: VALID,
        json.dumps({name: low for name, (low, _) in SENSOR_RANGES.items()}): VALID,
        json.dumps(
            {name: str(high) for name, (_, high) in SENSOR_RANGES.items()}
        ): VALID,
        VALID_BODY.replace("rotor", r"\u0072otor"): VALID,
        make_body_with_fields(
            '"corrupt": 1, "items": [], "_seal": "x", "_corrupt_record": {}'
        ): VALID,
        make_body_with_fields(f'"{ROTOR}": 99, "{ROTOR}": 9'): VALID,
        make_body_with_fields(f'"{ROTOR}": -5'): ("bad_fields", ROTOR),
        make_body_with_fields(f'"{ROTOR}": null, "{WIND}": 85'): (
            "bad_fields",
            f"{ROTOR},{WIND}",
        ),
        make_body_with_fields(f'"{WIND}": 1e999'): ("bad_fields", WIND),
        f'{{"reading": {VALID_BODY}}}': ("bad_fields", ",".join(SENSORS)),
        make_body_with_fields('"extra": NaN'): BAD_BODY,
        make_body_with_fields('"extra": [1,]'): BAD_BODY,
        make_body_with_fields('"extra": "line\nbreak"'): BAD_BODY,
        make_body_with_fields(r'"extra": "\q"'): BAD_BODY,
        f"{VALID_BODY} // done": BAD_BODY,
        f'{VALID_BODY},{{"_seal": "0"}}]}}': BAD_BODY,
        f'{VALID_BODY}], "items": [{{}}, {VALID_BODY}': BAD_BODY,
        f"\ufeff{VALID_BODY}": BAD_BODY,
        json.dumps(VALID_BODY): BAD_BODY,
        '""': BAD_BODY,
    }
    validated = validate_requests(
        make_df(spark, PREDICT_REQUESTS, [{"body": b} for b in expected])
    )
    actual = {
        row["body"]: (row["outcome"], row["bad_fields"]) for row in records(validated)
    }
    assert actual == expected == {body: reference_verdict(body) for body in expected}


def test_validation_matches_strict_json_parser(spark, data_dir):
    expected = [
        (row["request_id"], *reference_verdict(row["body"]))
        for row in records(read_input(spark, data_dir, "predict_requests"))
    ]
    assert sorted(manual_request_validation(spark, data_dir).collect()) == sorted(
        expected
    )
