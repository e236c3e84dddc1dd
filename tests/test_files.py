"""Tests for reading input files with declared schemas, loading CSV lines, and replaying files."""

import pytest

from rotorwatch.jobs import files
from rotorwatch.operators import replay
from rotorwatch.schema import (
    CSV_LINES,
    LABEL,
    LABELLED_READINGS,
    ROTOR,
    SENSORS,
    TELEMETRY,
    WIND,
    SchemaError,
)
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.inputs import read_files
from tests.support import (
    HEALTHY_READING,
    at,
    column,
    make_df,
    reading,
    records,
    settings,
)

CSV_HEADER = ",".join(["turbine_id", *SENSORS])
CSV_SENSOR_VALUES = ",".join(map(str, HEALTHY_READING.values()))


def csv_file(directory, *lines, name="readings.csv"):
    (directory / name).write_text("\n".join(lines))
    return str(directory / name)


def labelled(spark, *turbines):
    rows = [
        reading(turbine, row_id=n, **{LABEL: 2}) for n, turbine in enumerate(turbines)
    ]
    return make_df(spark, LABELLED_READINGS, rows)


def test_csv_columns_match_regardless_of_case_and_order(spark, tmp_path):
    source = csv_file(
        tmp_path,
        f"Maintenance_Label,Note,{CSV_HEADER.title()}",
        f'2.0,"a,b",7,{CSV_SENSOR_VALUES}',
    )
    readings = read_files(spark, source, LABELLED_READINGS)
    assert readings.dtypes == make_df(spark, LABELLED_READINGS, []).dtypes
    assert records(readings) == [
        {"row_id": 0, "turbine_id": 7, **HEALTHY_READING, LABEL: 2}
    ]


def test_csv_rows_are_numbered_in_file_order_across_splits(spark, tmp_path, as_if_huge):
    for name, turbines in [("b.csv", range(50, 300)), ("a.csv", range(50))]:
        csv_file(
            tmp_path,
            CSV_HEADER,
            *[f"{turbine},{CSV_SENSOR_VALUES}" for turbine in turbines],
            name=name,
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        readings = read_files(spark, str(tmp_path), LABELLED_READINGS, optional=[LABEL])
    assert sorted(readings.select("row_id", "turbine_id").collect()) == [
        (n, n) for n in range(300)
    ]


def test_csv_timestamps_are_converted_to_utc(spark, tmp_path):
    source = csv_file(
        tmp_path,
        f"event_time,{CSV_HEADER}",
        f"2026-06-01T14:00:00+02:00,1,{CSV_SENSOR_VALUES}",
    )
    assert column(read_files(spark, source, TELEMETRY), "event_time") == [at()]


def test_read_errors_identify_missing_file_missing_columns_or_malformed_value(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_files(spark, str(tmp_path / "absent.csv"), LABELLED_READINGS)
    with pytest.raises(SchemaError, match=f"{WIND}, {LABEL}"):
        read_files(
            spark,
            csv_file(tmp_path, CSV_HEADER.replace(WIND, "gusts")),
            LABELLED_READINGS,
        )
    # The malformed turbine ID is synthetic test data.
    malformed_path = csv_file(
        tmp_path, CSV_HEADER, f"WT-7,{CSV_SENSOR_VALUES}", name="other.csv"
    )
    with pytest.raises(Exception, match="unreadable turbine_id: WT-7"):
        read_files(spark, malformed_path, LABELLED_READINGS, optional=[LABEL]).collect()


def test_load_csv_lines_quarantines_invalid_files_and_lines(spark, warehouse):
    # The malformed lines are synthetic test data.
    lines_by_file = {
        1: [
            f"\ufeff{CSV_HEADER}\r",
            f'"7",{CSV_SENSOR_VALUES}\r',
            "",
            "7,1",
            f"x,{CSV_SENSOR_VALUES}",
            f'"7,{CSV_SENSOR_VALUES}',
        ],
        2: [CSV_HEADER.replace(ROTOR, ROTOR.upper()), f"7,{CSV_SENSOR_VALUES}"],
    }
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id in lines_by_file
        for line_no, text in enumerate(lines_by_file[file_id], 1)
    ]
    loaded = files.load_csv_lines(warehouse, make_df(spark, CSV_LINES, rows))
    assert loaded.collect() == [(1, 2, 7, *HEALTHY_READING.values(), None)]
    assert sorted(warehouse.table(files.BAD_LINE_TABLE).read().collect()) == [
        (1, 4, lines_by_file[1][3], "field_count"),
        (1, 5, lines_by_file[1][4], "bad_value"),
        (1, 6, lines_by_file[1][5], "field_count"),
    ]
    rejected = warehouse.table(files.REJECTED_FILE_TABLE).read()
    assert rejected.select("file_id", "missing_columns").collect() == [(2, ROTOR)]


def test_replay_reports_missing_columns(spark):
    with pytest.raises(SchemaError, match=f"{ROTOR}, {WIND}"):
        replay.interleave_turbines(labelled(spark, 1).drop(WIND, ROTOR))


@pytest.mark.parametrize("events", [0, 2, 7, 200])
def test_cycle_readings_repeats_rows_up_to_event_count(spark, events):
    replayed = replay.cycle_readings(labelled(spark, 5, 6, 7), events).select(
        "position", "cycle", "row_id"
    )
    assert sorted(replayed.collect()) == [(n, n // 3, n % 3) for n in range(events)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replay_interleaves_turbines_at_configured_rate(spark, tmp_path, file_format):
    inbox = Inbox(spark, str(tmp_path), file_format, rows_per_file=2)
    files.replay_readings(
        labelled(spark, 2, 2, 2, 1), inbox, events=6, start=at(), rate=4
    )
    messages = inbox.backlog().orderBy("message_id")
    assert column(messages, "turbine_id") == ["1", "2", "2", "2", "1", "2"]
    assert column(messages, "received_at") == [at(seconds=n / 4) for n in range(6)]
    raw_df = spark.read.load(str(tmp_path), file_format, recursiveFileLookup=True)
    assert LABEL not in raw_df.columns
