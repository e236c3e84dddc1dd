"""Queries that train and save a model, then score turbines, what-if requests and history.

Each scoring query takes the model `recipe` as its third argument.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.cluster import run_in_parallel
from rotorwatch.functions.indicators import TRAINING
from rotorwatch.jobs.scoring import SCORE, WHAT_IF_TABLE, Scorer
from rotorwatch.model.recipes import BoostedTrees, Forest, Recipe
from rotorwatch.operators.requests import validate_requests
from rotorwatch.plans.staging import (
    read_online_features,
    replay_input,
    train_scorer,
    create_warehouse_with_online_table,
)
from rotorwatch.schema import PROBABILITIES, SENSOR_RANGES, VIBRATION
from rotorwatch.sources.inputs import read_input, stream_input
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.ingest import start_ingest, start_online_features
from rotorwatch.streaming.scoring import (
    BoardHistory,
    FleetStatus,
    start_what_if_answers,
)


def diagnose_turbine_requests(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Score each requested turbine using its online features."""
    requests = read_input(spark, data_dir, "lookup_requests")
    online = read_online_features(spark, data_dir)
    responses = _scorer(spark, data_dir, recipe).diagnose(requests, online)
    return responses.select(
        "request_id", "turbine_id", "found", "features_used.*", *SCORE
    )


def diagnose_past_requests(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Score each request's point-in-time features with the current model for incident analysis."""
    requests = read_input(spark, data_dir, "lookup_requests")
    history = read_input(spark, data_dir, "feature_history")
    responses = _scorer(spark, data_dir, recipe).diagnose_past(requests, history)
    return responses.select("request_id", "turbine_id", "found", *SCORE)


def manual_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each what-if request and list all of its invalid fields."""
    validated = validate_requests(read_input(spark, data_dir, "predict_requests"))
    return validated.select("request_id", "outcome", "bad_fields")


def score_manual_requests(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Score each valid what-if request and return its decision."""
    scorer = _scorer(spark, data_dir, recipe)
    scorer.answer_what_if(read_input(spark, data_dir, "predict_requests"))
    responses = scorer.warehouse.table(WHAT_IF_TABLE).read()
    return responses.select("request_id", "features_used.*", *SCORE)


def stream_manual_requests(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Score a stream of what-if requests and return the full response for each valid request."""
    scorer = _scorer(spark, data_dir, recipe)
    start_what_if_answers(
        scorer, stream_input(spark, data_dir, "predict_requests")
    ).finish()
    responses = scorer.warehouse.table(WHAT_IF_TABLE).read()
    return responses.select("request_id", *SCORE, "status", "icon", "rule_text")


def fleet_status_board(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Publish the fleet board with each monitored turbine's decision, risk and risk band."""
    monitored = read_input(spark, data_dir, "monitored_turbines")
    online = read_online_features(spark, data_dir)
    board = _scorer(spark, data_dir, recipe).publish_board(online, monitored)
    return board.drop("status", "icon", "rule_text")


def lake_backfill_scoring(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Backfill decisions for all historical lake readings."""
    readings = read_input(spark, data_dir, "sensor_telemetry")
    return _scorer(spark, data_dir, recipe).backfill(readings)


def what_if_sensor_sweep(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Score each turbine at every integer vibration level in the allowed range."""
    low, high = SENSOR_RANGES[VIBRATION]
    online = read_input(spark, data_dir, "online_store")
    sweep_results = _scorer(spark, data_dir, recipe).sweep(
        online, VIBRATION, range(low, high + 1)
    )
    renamed = sweep_results.withColumnRenamed("setting", "vibration_setting")
    return renamed.select(
        "turbine_id", "vibration_setting", "vibration_per_rpm", *SCORE
    )


def stream_fleet_scoring(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Run the streaming feature and scoring pipeline and return the final fleet status."""
    scorer = _scorer(spark, data_dir, recipe)
    status = FleetStatus(scorer)
    messages = stream_input(spark, data_dir, "sensor_stream")
    start_online_features(scorer.warehouse, messages).finish(status.refresh)
    return status.table.read().drop("risk_pct")


def fleet_refresh_history(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Snapshot the fleet board before ingestion, every two seconds during it and on completion."""
    warehouse = create_warehouse_with_online_table(spark, data_dir)
    scorer, messages = run_in_parallel(
        spark,
        lambda: train_scorer(warehouse, data_dir, recipe),
        lambda: replay_input(spark, data_dir, "sensor_stream", ["message_id"]),
    )
    history = BoardHistory(scorer, read_input(spark, data_dir, "monitored_turbines"))
    history.refresh()
    start_ingest(warehouse, messages).finish(
        history.refresh, every=timedelta(seconds=2)
    )
    return history.table.read()


def train_and_serve_model(
    spark: SparkSession, data_dir: str, recipe: Recipe = BoostedTrees()
) -> DataFrame:
    """Train and save a model, then score every online turbine and valid what-if request."""
    scorer = train_scorer(Warehouse.scratch(spark), data_dir, recipe, TRAINING)
    online = read_online_features(spark, data_dir)
    turbine_requests = online.selectExpr("turbine_id AS request_id", "turbine_id")
    diagnoses, _ = run_in_parallel(
        spark,
        lambda: scorer.diagnose(turbine_requests, online),
        lambda: scorer.answer_what_if(read_input(spark, data_dir, "predict_requests")),
    )
    output_exprs = (
        "request_id AS subject_id",
        "features_used.*",
        *PROBABILITIES,
        "decision",
    )
    turbine_responses = diagnoses.filter("found").selectExpr(
        "'turbine' AS route", *output_exprs
    )
    manual_responses = (
        scorer.warehouse.table(WHAT_IF_TABLE)
        .read()
        .selectExpr("'manual' AS route", *output_exprs)
    )
    return turbine_responses.union(manual_responses)


def _scorer(spark: SparkSession, data_dir: str, recipe: Recipe) -> Scorer:
    return train_scorer(Warehouse.scratch(spark), data_dir, recipe)
