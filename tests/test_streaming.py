"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and crashes.

The malformed events are synthetic and the failures are simulated.
"""

import json
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rotorwatch.jobs.files import republish
from rotorwatch.plans.staging import replay_input
from rotorwatch.plans.streams import ingest_restart_recovery, stream_decision_changes
from rotorwatch.schema import CLASS_SCORES, MESSAGES, TELEMETRY, WIND
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.inputs import input_location, read_input
from rotorwatch.sources.lake import Lake
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.quarantine import quarantine_table
from rotorwatch.sources.storage import Versions
from rotorwatch.sources.tables import Table
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming import ingest, notifications, summaries
from rotorwatch.streaming.batching import OrderedBatches
from rotorwatch.streaming.ingest import Push, start_ingest
from rotorwatch.streaming.recovery import simulate_crash_recovery
from rotorwatch.streaming.runner import Schedule, Stream
from tests.support import (
    HEALTHY_READING,
    assert_same_rows,
    column,
    make_df,
    message,
    reading,
    records,
    run_reference_query,
)

JOBS = {
    "stream_ingest": (start_ingest, Lake),
    "stream_online_features": (ingest.start_online_features, OnlineStore),
    "stream_quarantine": (ingest.start_quarantine, quarantine_table),
    "stream_turbine_kpis": (summaries.start_turbine_kpis, summaries.turbine_kpi_table),
    "stream_hourly_health": (
        summaries.start_hourly_health,
        summaries.hourly_health_table,
    ),
    "stream_distinct_readings": (
        summaries.start_distinct_readings,
        summaries.distinct_reading_table,
    ),
    "stream_decision_changes": (
        notifications.start_decision_changes,
        notifications.notification_table,
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(spark, str(tmp_path / "inbox"))


def publish_messages(inbox, *messages):
    inbox.publish(make_df(inbox.spark, MESSAGES, messages).coalesce(1))


def collect_batch_message_ids(stream_df, checkpoint, schedule=Schedule()):
    """Run the stream and return the sorted message IDs of each micro-batch."""
    batches = []
    Stream(
        stream_df,
        lambda df, _: batches.append(column(df, "message_id")),
        checkpoint,
        schedule,
    ).finish()
    return [sorted(ids) for ids in batches]


def assert_matches_reference(table, data_dir, query):
    expected = run_reference_query(data_dir, query)
    assert_same_rows(table.read().select(expected.column_names), expected)


@pytest.mark.parametrize("query", JOBS)
def test_restart_and_crash_do_not_change_result(
    spark, warehouse, awkward_dir, query, monkeypatch
):
    start_job, get_table = JOBS[query]
    input_name = (
        "class_scores" if query == "stream_decision_changes" else "sensor_stream"
    )
    input_df = read_input(spark, awkward_dir, input_name)
    input_path = input_location(awkward_dir, input_name)
    batching_args = (-(-input_df.count() // 4), input_df.schema, input_df.columns[:1])
    stream_df = OrderedBatches(
        Inbox(spark, input_path), warehouse.queue(query), *batching_args
    ).rows
    original_publish = Versions.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError("lost right after a commit")

    assert (
        start_job(warehouse, stream_df, Schedule(max_batches=2)).finish()["batches"]
        == 2
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Versions, "publish", publish_then_fail)
        start_job(warehouse, stream_df).finish()
    start_job(warehouse, stream_df).finish()
    assert start_job(warehouse, stream_df).finish()["batches"] == 0
    assert_matches_reference(get_table(warehouse), awkward_dir, query)
    if query == "stream_ingest":
        assert_matches_reference(
            quarantine_table(warehouse), awkward_dir, "stream_quarantine"
        )
        assert_matches_reference(
            OnlineStore(warehouse), awkward_dir, "stream_online_features"
        )


def test_crash_simulation_applies_each_batch_exactly_once(
    spark, warehouse, awkward_dir, caplog
):
    caplog.set_level("INFO", "rotorwatch")
    lake = Lake(warehouse).create()
    messages_df = replay_input(spark, awkward_dir, "sensor_stream", ["message_id"])
    simulate_crash_recovery(warehouse, messages_df)
    assert "crashed as rehearsed" in caplog.text
    assert lake.snapshot() == 3
    assert_matches_reference(
        quarantine_table(warehouse), awkward_dir, "stream_quarantine"
    )


def test_crash_simulation_raises_if_no_crash_occurs(warehouse, inbox):
    Lake(warehouse).create()
    publish_messages(inbox, message(1), message(2))
    with pytest.raises(ValueError, match="single batch"):
        simulate_crash_recovery(warehouse, inbox.stream())


@pytest.mark.parametrize("files", [1, 2, 7])
def test_ordering_and_batching_are_independent_of_file_layout(
    spark, awkward_dir, tmp_path, files, caplog
):
    caplog.set_level("INFO", "rotorwatch")
    for input_name in ("sensor_stream", "class_scores", "sensor_telemetry"):
        input_path = input_location(tmp_path, input_name)
        shuffled_df = (
            read_input(spark, awkward_dir, input_name).repartition(5).repartition(files)
        )
        shuffled_df.write.parquet(input_path)
        for marker in ("_started", "_committed"):
            Path(input_path, marker).touch()

    ids = sorted(column(read_input(spark, tmp_path, "sensor_stream"), "message_id"))
    batch_size = -(-len(ids) // 3)
    messages_df = replay_input(spark, tmp_path, "sensor_stream", ["message_id"])
    actual = collect_batch_message_ids(messages_df, str(tmp_path / "progress"))
    assert actual == [
        ids[:batch_size],
        ids[batch_size : 2 * batch_size],
        ids[2 * batch_size :],
    ]
    for query in (stream_decision_changes, ingest_restart_recovery):
        assert_same_rows(
            query(spark, str(tmp_path)),
            run_reference_query(awkward_dir, query.__name__),
        )
    assert caplog.text.count("crashed as rehearsed") == 1


def test_partial_batch_is_not_merged_with_later_messages(warehouse, inbox, monkeypatch):
    monkeypatch.setattr("rotorwatch.streaming.batching.LEAST_TASK_ROWS", 1)
    publish_messages(inbox, *map(message, (5, 3, 1, 2, 4)))
    OrderedBatches(inbox, warehouse.queue("test"), 4)
    publish_messages(inbox, *map(message, range(6, 11)))
    batches = OrderedBatches(inbox, warehouse.queue("test"), 4, follow=True)
    schedule = Schedule(follow=True, max_batches=4)
    try:
        actual = collect_batch_message_ids(
            batches.rows, warehouse.checkpoint("test"), schedule
        )
        batches.check()
    finally:
        batches.stop()
    assert actual == [[1, 2, 3, 4], [5], [6, 7, 8, 9], [10]]


def test_out_of_order_scores_are_rejected(spark, warehouse, inbox, awkward_dir):
    scores_df = read_input(spark, awkward_dir, "class_scores")
    inbox.publish(scores_df.repartition(2))
    stream = notifications.start_decision_changes(
        warehouse, inbox.stream(CLASS_SCORES, 1)
    )
    with pytest.raises(StreamingQueryException, match="UnorderedBatchError"):
        stream.finish()
    assert notifications.notification_table(warehouse).head().version == 1


def test_deduplicates_without_scanning_table(warehouse, inbox, as_if_huge, monkeypatch):
    appended_counts = []
    with monkeypatch.context() as patched:
        patched.delattr(Table, "_scan")
        for wind_speeds in (["0.0", "1"], ["-0.0", "1.00", "2"], ["2", "0"]):
            publish_messages(
                inbox, *[message(1, **{WIND: speed}) for speed in wind_speeds]
            )
            totals = summaries.start_distinct_readings(
                warehouse, inbox.stream()
            ).finish()
            appended_counts.append(totals["appended"])
    assert appended_counts == [2, 1, 0]


def test_json_ingest_preserves_values_for_both_field_naming_schemes(
    warehouse, tmp_path
):
    def make_json_line(message_id):
        if message_id % 2:
            return json.dumps(message(message_id, str(message_id)), default=str)
        sensors = {name.title(): str(value) for name, value in HEALTHY_READING.items()}
        aliased_fields = {
            "timestamp": "2026-06-01T14:00:00+02:00",
            "Turbine_ID": message_id,
            **sensors,
        }
        return json.dumps({"message_id": message_id, **aliased_fields})

    events_dir = tmp_path / "events"
    events_dir.mkdir()
    for name, message_ids in (("a", (5, 2)), ("b", (4, 1, 3))):
        (events_dir / f"{name}.json").write_text(
            "\n\n".join(map(make_json_line, message_ids))
        )
    first_run = ingest.ingest_json_inbox(warehouse, str(events_dir), 2, max_batches=1)
    resumed_run = ingest.ingest_json_inbox(warehouse, str(events_dir), 2)
    assert [(run["batches"], run["persisted"]) for run in (first_run, resumed_run)] == [
        (1, 2),
        (2, 3),
    ]
    assert records(Lake(warehouse).read_with_batches().orderBy("turbine_id")) == [
        {"batch_no": (turbine_id + 1) // 2, **reading(turbine_id)}
        for turbine_id in range(1, 6)
    ]
    assert OnlineStore(warehouse).read().count() == 5


def test_totals_account_for_every_message(warehouse, inbox):
    publish_messages(inbox, message(1), message(2, turbine_id="WT-7"))
    publish_messages(inbox, message(3), message(4))
    totals = start_ingest(warehouse, inbox.stream(files_per_batch=1)).finish()
    assert totals == {
        "batches": 2,
        "persisted": 3,
        "quarantined": 1,
        "failed_pushes": 0,
    }


def test_new_checkpoint_does_not_skip_or_overwrite_batches(
    warehouse, inbox, monkeypatch
):
    publish_messages(inbox, message(1))
    start_ingest(warehouse, inbox.stream()).finish()
    monkeypatch.setattr(
        Warehouse, "checkpoint", lambda self, name: self.location("elsewhere")
    )
    start_ingest(warehouse, inbox.stream()).finish()
    assert Lake(warehouse).read().count() == 2


def test_strict_ingest_fails_entire_batch_on_malformed_message(warehouse, inbox):
    publish_messages(inbox, message(1), message(2, **{WIND: "calm"}))
    with pytest.raises(StreamingQueryException, match=f"message 2: bad {WIND}"):
        start_ingest(warehouse, inbox.stream(), strict=True).finish()
    assert Lake(warehouse).snapshot() is None
    assert start_ingest(warehouse, inbox.stream()).finish()["persisted"] == 1


def test_failed_push_is_logged_and_ingest_continues(
    warehouse, inbox, monkeypatch, caplog
):
    def raise_connection_error(*_):
        raise ConnectionError("the online table is down")

    monkeypatch.setattr(OnlineStore, "merge_events", raise_connection_error)
    publish_messages(inbox, message(1))
    publish_messages(inbox, message(2))
    totals = start_ingest(warehouse, inbox.stream(files_per_batch=1)).finish()
    assert (totals["persisted"], totals["failed_pushes"]) == (2, 2)
    assert "the online table is down" in caplog.text


@pytest.mark.parametrize("push, wind", [(Push.BY_EVENT_TIME, 12), (Push.BY_ARRIVAL, 9)])
def test_late_batch_overwrites_features_only_in_arrival_mode(
    warehouse, inbox, push, wind
):
    publish_messages(
        inbox, message(1, event_time="2026-06-01T12:00:00", **{WIND: "12"})
    )
    publish_messages(inbox, message(2, event_time="2026-06-01T09:00:00", **{WIND: "9"}))
    start_ingest(warehouse, inbox.stream(files_per_batch=1), push=push).finish()
    assert column(OnlineStore(warehouse).read(), WIND) == [wind]


def test_follow_mode_waits_for_events_until_max_batches(warehouse, inbox):
    stream = start_ingest(
        warehouse, inbox.stream(), Schedule(follow=True, max_batches=1)
    )
    try:
        assert not stream.wait(timedelta(seconds=1))
        publish_messages(inbox, message(1))
        assert stream.wait(timedelta(seconds=60))
    finally:
        stream.stop()
    assert stream.totals["persisted"] == 1


def test_refresh_runs_periodically_and_stops_stream_on_failure(spark, warehouse, inbox):
    call_counter = count(1)

    def refresh():
        if next(call_counter) == 3:
            raise ConnectionError("the board is unreachable")

    stream = start_ingest(warehouse, inbox.stream(), Schedule(follow=True))
    with pytest.raises(ConnectionError):
        stream.finish(refresh, every=timedelta(milliseconds=100))
    assert not spark.streams.active


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_republished_readings_can_be_ingested(spark, warehouse, tmp_path, file_format):
    inbox = Inbox(spark, str(tmp_path / "inbox"), file_format)
    input_row = reading(**{WIND: None})
    republish(make_df(spark, TELEMETRY, [input_row]), inbox)
    assert start_ingest(warehouse, inbox.stream()).finish()["failed_pushes"] == 0
    assert records(Lake(warehouse).read()) == [input_row]


def test_malformed_json_line_is_quarantined_verbatim(spark, warehouse, tmp_path):
    truncated_line = '{"turbine_id": "1", "rotor_sp'
    (tmp_path / "events.json").write_text(
        f"{json.dumps(message(1), default=str)}\n{truncated_line}\n"
    )
    inbox = Inbox(spark, str(tmp_path / "events.json"), "json")
    assert start_ingest(warehouse, inbox.stream()).finish()["persisted"] == 1
    assert column(quarantine_table(warehouse).read(), "first_bad_text") == [
        truncated_line
    ]


def test_missing_inbox_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        Inbox(spark, str(tmp_path / "absent")).stream()


def test_ordered_batching_reads_json_lines_once(spark, warehouse, tmp_path):
    lines = [
        json.dumps(message(message_id), default=str)
        for message_id in reversed(range(500))
    ]
    (tmp_path / "events.json").write_text("\n".join(lines))
    inbox = Inbox(spark, str(tmp_path / "events.json"), "json")
    relay = OrderedBatches(inbox, warehouse.queue("test"), 200)._relay
    assert sum(
        progress.numInputRows for progress in relay._query.recentProgress
    ) == len(lines)
