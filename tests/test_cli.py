"""Test the CLI end to end on a small turbine fleet."""

import json

import pytest

from rotorwatch.cli import main
from rotorwatch.jobs.files import LABELLED_TABLE
from rotorwatch.sources.inputs import input_location
from rotorwatch.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_labelled_file_to_fleet_board(run, sample_dir, tmp_path):
    root = tmp_path / "warehouse"
    landing_dir = tmp_path / "inbox"
    train_path, test_path = (
        input_location(sample_dir, f"{name}_readings") for name in ("train", "test")
    )
    run("init", root, "--buckets", 2, "--option", "compression", "zstd")
    assert json.loads(run("health", root, status=1))["lake"] == "ok"

    run(
        "replay",
        test_path,
        landing_dir,
        "--turbines",
        1,
        2,
        "--events",
        150,
        "--file-events",
        70,
    )
    ingest_stats = json.loads(
        run("ingest", root, landing_dir, "--batch-size", 50, "--max-batches", 1)
    )
    assert (ingest_stats["batches"], ingest_stats["persisted"]) == (1, 50)

    assert "vibration_level_mmps" in run(
        "train", root, train_path, test_path, "--recipe", "forest"
    )
    run("live", root, landing_dir, status=1)
    assert (
        json.loads(run("live", root, landing_dir, "--batch-size", 50))["persisted"]
        == 100
    )
    assert (
        len(run("sql", root, "SELECT * FROM sensor_telemetry_view").splitlines())
        == 1 + 150
    )
    assert "avg_oil_temp_c" in run("verify", root)
    assert "|3         |false" in run("diagnose", root, 1, 3)
    assert (
        run("board", root, 1, 2, "--urgent", 0).count("Immediate Maintenance Required")
        == 2
    )
    assert "decision" in run("backfill", root)
    assert set(json.loads(run("health", root)).values()) == {"ok"}


def test_table_maintenance_commands(run, awkward_dir, tmp_path):
    def input_path(name):
        return input_location(awkward_dir, name)

    assert (
        json.loads(run("init", tmp_path, "--load", input_path("sensor_telemetry")))[
            "loaded"
        ]
        > 0
    )
    assert (
        json.loads(run("merge-backlog", tmp_path, input_path("sensor_stream")))[
            "inserted"
        ]
        > 0
    )
    assert run("replaced", tmp_path, "sensor_telemetry") == ""
    run("compact", tmp_path, "--retention", 1)
    assert (
        len(run("replaced", tmp_path, "sensor_telemetry", "--archive").splitlines())
        == 2
    )
    assert run("replaced", tmp_path, "sensor_telemetry") == ""
    run("compact", tmp_path, "--table", "event_quarantine")
    kpi_output = run("daily-kpis", tmp_path, "--dates", "2026-05-31")
    assert "2026-05-31" in kpi_output and "2026-05-30" not in kpi_output
    run("build-features", tmp_path, input_path("test_readings"))
    assert "offline" in run("materialize", tmp_path, "--at", "2024-06-01T00:00:00")
    run("rebuild-online", tmp_path)
    assert "true" not in run("expire", tmp_path)
    assert json.loads(
        run("keep", "hourly-health", tmp_path, input_path("sensor_stream"))
    )["batches"]
    assert (
        json.loads(run("notify", tmp_path, input_path("class_scores")))["notified"] > 0
    )
    run(
        "train",
        tmp_path,
        input_path("train_readings"),
        input_path("test_readings"),
        "--set",
        "rounds",
        2,
    )
    run("compact", tmp_path, "--table", "hourly_health")
    inputs = (input_path("train_readings"), input_path("class_scores"))
    assert "false_alarms" in run("compare", tmp_path, *inputs, "--set", "rounds", 2)
    assert (
        json.loads(run("what-if", tmp_path, input_path("predict_requests")))["answered"]
        > 0
    )
    assert json.loads(
        run("live", tmp_path, input_path("sensor_stream"), "--turbines", 1)
    )["batches"]
    assert "risk_band" in run("board", tmp_path, input_path("monitored_turbines"))


def test_data_migration_and_validation_commands(spark, run, awkward_dir, tmp_path):
    source_root, target_root, landing_dir = (
        tmp_path / name for name in ("old", "new", "inbox")
    )
    run("init", source_root, "--load", input_location(awkward_dir, "sensor_telemetry"))
    assert "humidity_pct" in run("screen", source_root)
    run("republish", source_root, landing_dir, "--format", "json")
    ingest_stats = json.loads(
        run(
            "ingest",
            target_root,
            landing_dir,
            "--format",
            "json",
            "--strict",
            "--push",
            "off",
        )
    )
    assert ingest_stats["persisted"] > 0
    run("load-csv", target_root, input_location(awkward_dir, "csv_lines"))
    assert not Warehouse(spark, str(target_root)).table(LABELLED_TABLE).is_empty()
    assert "Normal (Healthy)" in run(
        "decide", target_root, input_location(awkward_dir, "class_scores")
    )


def test_query_prints_or_writes_results(spark, run, sample_dir, tmp_path):
    assert "Maintenance Suggested" in run("query", "confusion_matrix", sample_dir)
    run("query", "confusion_matrix", sample_dir, "--output", tmp_path / "matrix")
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 3


def test_missing_table_or_model_logs_clear_error(run, tmp_path, caplog):
    run("verify", tmp_path, status=1)
    run("backfill", tmp_path, status=1)
    assert "no table at" in caplog.text and "no model at" in caplog.text
