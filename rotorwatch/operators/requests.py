"""Validate the JSON bodies of what-if requests and build their responses."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, when

from rotorwatch.cluster import repartition_for_parallelism
from rotorwatch.functions.cascade import CLASS_NAMES, Thresholds
from rotorwatch.functions.numbers import in_range, concat_flag_names
from rotorwatch.functions.text import parse_measurement
from rotorwatch.operators.decisions import decide, describe_decisions
from rotorwatch.operators.reshape import with_columns_evaluated_once
from rotorwatch.schema import FEATURES, PROBABILITIES, SENSORS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_FIELDS = ", ".join(f"{name} string" for name in (*SENSORS, "_seal"))
_WRAPPED_BODY_SCHEMA = f"items array<struct<{_FIELDS}>>, corrupt string"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request body and add the eight sensor columns, `outcome` and `bad_fields`.

    The outcome is `bad_body` unless the body is exactly one strict JSON object. It is
    `bad_fields` unless every sensor is a number or numeric string within its allowed range.
    """
    parsed = _parse_bodies(repartition_for_parallelism(requests))
    typed = with_columns_evaluated_once(
        parsed, {sensor: parse_measurement(sensor) for sensor in SENSORS}
    )
    invalid_fields = concat_flag_names(
        {sensor: ~in_range(sensor) for sensor in SENSORS}
    )
    return typed.withColumn(
        "bad_fields", when(col("_is_object"), invalid_fields)
    ).selectExpr(
        *requests.columns,
        *SENSORS,
        "CASE WHEN NOT _is_object THEN 'bad_body' WHEN bad_fields = '' THEN 'valid' "
        "ELSE 'bad_fields' END AS outcome",
        "bad_fields",
    )


def get_accepted_readings(validated: DataFrame) -> DataFrame:
    """Return the readings from valid requests, with a null `turbine_id`."""
    valid = validated.filter("outcome = 'valid'")
    return valid.selectExpr("request_id", "bigint(NULL) AS turbine_id", *SENSORS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their bodies and validation errors."""
    return validated.filter("outcome != 'valid'").drop(*SENSORS)


def build_responses(
    scored: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build the response to each scored request. `found` is false if it has no probabilities."""
    rounded_probs = ", ".join(
        f"round({p}, 4) AS {name}" for p, name in zip(PROBABILITIES, CLASS_NAMES)
    )
    has_score = "prob_normal IS NOT NULL"
    return describe_decisions(decide(scored, thresholds), thresholds).selectExpr(
        "request_id",
        "turbine_id",
        f"{has_score} AS found",
        "decision",
        "status",
        "icon",
        "rule_id",
        "rule_text",
        "risk_pct",
        *PROBABILITIES,
        f"IF({has_score}, struct({rounded_probs}), NULL) AS probabilities",
        f"IF({has_score}, struct({', '.join(FEATURES)}), NULL) AS features_used",
    )


def _parse_bodies(requests: DataFrame) -> DataFrame:
    """Add each sensor as a string, and `_is_object`: whether the body is exactly one JSON object.

    Spark stops parsing after the first JSON value, so by default it accepts trailing text.
    The body is therefore wrapped between two sentinel objects holding a random nonce that clients
    cannot guess. If both are parsed in the expected positions, the body was a single value.
    """
    nonce = uuid4().hex
    sentinel = json.dumps({"_seal": nonce})
    wrapped_body = concat(
        lit('{"items": [' + sentinel + ","), "body", lit("," + sentinel + "]}")
    )
    parsed = with_columns_evaluated_once(
        requests,
        {"_json": from_json(wrapped_body, _WRAPPED_BODY_SCHEMA, _STRICT_JSON_OPTIONS)},
    )
    first, body, last = (f"get(_json.items, {index})" for index in range(3))
    is_object = f"""
        _json.corrupt IS NULL AND size(_json.items) = 3 AND {body} IS NOT NULL
        AND {first}._seal = '{nonce}' AND {last}._seal = '{nonce}'
    """
    return parsed.selectExpr(
        "*", f"({is_object}) IS TRUE AS _is_object", f"inline(array({body}))"
    )
