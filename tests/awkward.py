"""Small input tables covering the edge cases that the jobs must handle.

All rows are synthetic, and the corrupted text is intentional. The data is skewed, with a third of
the rows on one turbine. Timestamps and values repeat often, and many fall exactly on a boundary.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from rotorwatch.schema import (
    FEATURES,
    INPUT_TABLES,
    LABEL,
    OIL,
    PROBABILITIES,
    SENSOR_RANGES,
    SENSORS,
    VIBRATION,
)
from tests.support import make_arrow_table

JUNE = datetime(2026, 6, 1)
TICK = timedelta(microseconds=1)
TURBINES = (*range(2, 14), 0, -4, 7_000_000_001, 2**63 - 1)

INVALID_NUMBERS = (
    "",
    " ",
    "inf",
    "-inf",
    "7,5",
    "7.5F",
    "7d",
    "1e999",
    "0x1p3",
    "\t7",
    "7\n",
    "٧",
)
EDGE_CASE_NUMBERS = (
    "nan",
    " NaN ",
    "NAN",
    None,
    "+.5",
    "5.",
    " 007 ",
    "1.2e+01",
    "-0.0",
    "1E-400",
)
INVALID_TURBINE_IDS = (
    None,
    "",
    "7.0",
    "WT-7",
    "1e1",
    "9223372036854775808",
    "\t7",
    "+",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "2026-06-01",
    "2026-02-30T00:00:00",
    "2026-06-01T24:00:00",
    "2026-06-01T10:00:60",
    "2026-06-01T10:00",
    "2026-06-01t10:00:00",
    "2026-06-01T10:00:00.",
    "2026-06-01T10:00:00.1234567",
    "2026-06-01T10:00:00+18:01",
    "2026-06-01T10:00:00+0200",
    "2026-06-01T10:00:00 UTC",
    "0000-01-01T00:00:00",
)
# Includes a leap day, a date in the Julian-Gregorian cutover gap and a time in a DST gap.
EDGE_CASE_TIMESTAMPS = (
    "1970-01-01T00:00:00+18:00",
    " 2024-02-29 23:59:59.5-00:30 ",
    "1582-10-10T00:00:00Z",
    "2026-03-08T02:30:00",
)
PROBABILITY_CASES = (
    (0.8, 0.0, 0.2),
    (0.75, 0.25, 0.0),
    (0.65, 0.2, 0.15),
    (0.65, 0.24, 0.11),
    (0.65004, 0.17498, 0.17498),
    (0.5, 0.25, 0.25),
    (0.4, 0.4, 0.2),
    (0.2, 0.4, 0.4),
    (0.87655, 0.12345, 0.00005),
    (0.0, 0.52, 0.52),
    (1.0, -0.0, 0.0),
    (0.95, 0.0, 0.0),
    (0.9, 0.1, 0.05),
    (0.8, 0.8, 0.8),
    (-0.1, 0.6, 0.5),
    (60.0, 30.0, 10.0),
    (0.5, None, 0.5),
    (0.5, 0.5, math.nan),
    (0.5, math.inf, 0.0),
)


def write_tables(output_dir, rows_by_table):
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed=7):
    gen = _RowGenerator(seed)
    lake_rows = gen.with_copies([gen.reading() for _ in range(600)])
    rows_by_table = {
        "sensor_telemetry": lake_rows,
        "sensor_stream": gen.numbered("message_id", gen.messages(lake_rows)),
        "train_readings": gen.numbered("row_id", [gen.labelled() for _ in range(400)]),
        "test_readings": gen.numbered("row_id", [gen.labelled() for _ in range(201)]),
        "csv_lines": [line for file_id in range(40) for line in gen.csv_file(file_id)],
        "feature_history": gen.with_copies(gen.history()),
        "online_store": [
            gen.online_row(turbine_id) for turbine_id in (1, 99, *TURBINES[2:])
        ],
        "monitored_turbines": [
            {"turbine_id": turbine_id} for turbine_id in (1, 1, 98, *TURBINES[1:])
        ],
        "lookup_requests": gen.with_copies(
            [gen.lookup(request_id) for request_id in range(300)]
        ),
        "predict_requests": gen.numbered(
            "request_id", [gen.what_if() for _ in range(300)]
        ),
        "class_scores": gen.numbered("score_id", [gen.score() for _ in range(600)]),
    }
    for rows in rows_by_table.values():
        gen.shuffle(rows)
    return rows_by_table


class _RowGenerator(random.Random):
    def mostly(self, default, *alternatives, odds=0.1):
        return self.choice(alternatives) if self.random() < odds else default

    def with_copies(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        )

    def numbered(self, id_column, rows):
        ids = sorted(self.sample(range(2**33, 2**33 + 10 * len(rows)), len(rows)))
        return [{**row, id_column: row_id} for row_id, row in zip(ids, rows)]

    def turbine(self):
        return self.mostly(self.choice(TURBINES), 1, odds=0.35)

    def time(self):
        return self.nudged(JUNE - timedelta(hours=2 * self.randrange(60)))

    def old_time(self):
        days = self.choice((-1, 0, 1, 29, 30, 31, 400, 729, 730, 731, 760))
        return self.nudged(JUNE - timedelta(days=days))

    def nudged(self, timestamp):
        return timestamp + self.mostly(0, -1, 1, odds=0.3) * TICK

    def sensors(self, base_values=None):
        edge_cases = (None, math.nan, math.inf, -math.inf, -0.0, -999.0, -1e-5, -1e-3)
        values = {}
        for sensor, (low, high) in SENSOR_RANGES.items():
            value = round((base_values or {}).get(sensor, self.uniform(low, high)), 2)
            values[sensor] = self.mostly(value, low, high, high + 0.005, *edge_cases)
        return values

    def reading(self):
        edge_times = (None, datetime(1969, 12, 31, 23), datetime(2026, 3, 8, 2, 30))
        event_time = self.mostly(self.time(), *edge_times)
        turbine_id = self.mostly(self.turbine(), None)
        return {"event_time": event_time, "turbine_id": turbine_id, **self.sensors()}

    def labelled(self):
        """Generate a labelled reading.

        Faults increase vibration and oil temperature, unless an edge case replaces those values.
        """
        fault = self.choice((0, 0, 0, 1, 2))
        signals = {
            VIBRATION: self.gauss(2 + 3 * fault, 0.8),
            OIL: self.gauss(60 + 15 * fault, 6),
        }
        return {
            "turbine_id": self.mostly(self.turbine(), None),
            **self.sensors(signals),
            LABEL: self.mostly(fault, None, -1, 9, 0),
        }

    def messages(self, lake_rows):
        keyed_rows = [
            row for row in lake_rows if row["event_time"] and row["turbine_id"]
        ]
        new_rows = [{**self.reading(), "event_time": self.time()} for _ in range(400)]
        readings = self.with_copies(new_rows + self.sample(keyed_rows, 60))
        self.shuffle(readings)
        return [self.message(reading) for reading in readings]

    def message(self, reading):
        offset_hours, zone = self.choice(
            ((0, ""), (0, "Z"), (2, "+02:00"), (-9.5, "-09:30"))
        )
        local_time = (reading["event_time"] + timedelta(hours=offset_hours)).isoformat(
            self.choice("T ")
        )
        turbine_id = self.choice(("{}", "{}", " {} ")).format(reading["turbine_id"])
        return {
            "received_at": reading["event_time"]
            + timedelta(hours=self.choice((-1, 0, 1, 30))),
            "event_time": self.mostly(
                local_time + zone, *INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS
            ),
            "turbine_id": self.mostly(
                turbine_id, "+002", *INVALID_TURBINE_IDS, odds=0.05
            ),
            **{sensor: self.number_text(reading[sensor]) for sensor in SENSORS},
        }

    def number_text(self, value):
        text = repr(value) if value is not None and math.isfinite(value) else "nan"
        return self.mostly(text, *INVALID_NUMBERS, *EDGE_CASE_NUMBERS, odds=0.03)

    def csv_file(self, file_id):
        columns = [
            "turbine_id",
            *SENSORS,
            *self.sample([LABEL, LABEL, "note", SENSORS[0]], 2),
        ]
        self.shuffle(columns)
        header = [
            self.mostly(name, name.upper(), f" {name}", odds=0.02) for name in columns
        ]
        lines = [
            self.mostly("", "\ufeff", odds=0.3)
            + self.csv_line(header if file_id else columns)
        ]
        for _ in range(self.randrange(12) if file_id else 120):
            cells = {
                name: self.number_text(value) for name, value in self.sensors().items()
            }
            cells["turbine_id"] = self.mostly(
                str(self.turbine()), " 007", *INVALID_TURBINE_IDS
            )
            cells[LABEL] = self.mostly(
                "1", "", " ", "-3", "1.0", "nan", "2147483648", odds=0.3
            )
            cells["note"] = self.choice(('"a, ""b"","', '5" bolt', "größer", '""', ""))
            line = self.csv_line(
                (cells[name] or "").replace("\n", "") for name in columns
            )
            lines.append(
                self.mostly(line, "", "\r", lines[0], f"{line},", f'"{line}', "1,2")
            )
        first_line_no = self.mostly(1, 2) if file_id else 1
        return [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, first_line_no)
        ]

    def csv_line(self, cells):
        quoted = (
            cell if '"' in cell else self.mostly(cell, f'"{cell}"') for cell in cells
        )
        return ",".join(quoted) + self.mostly("", "\r", odds=0.3)

    def history(self):
        versions = {(self.turbine(), self.old_time(), self.time()) for _ in range(90)}
        return [
            {
                "turbine_id": turbine_id,
                "event_time": event_time,
                "created_time": created_time,
                **self.sensors(),
            }
            for turbine_id, event_time, created_time in sorted(versions)
        ]

    def online_row(self, turbine_id):
        return {
            "turbine_id": turbine_id,
            "event_time": self.old_time(),
            **self.sensors(),
        }

    def lookup(self, request_id):
        refs = [
            self.mostly(
                f"turbine_features:{name}", None, name, f"other:{name}", odds=0.2
            )
            for name in self.choices(FEATURES, k=self.randrange(5))
        ]
        return {
            "request_id": request_id,
            "turbine_id": self.mostly(self.turbine(), None, 98),
            "requested_at": self.mostly(self.old_time(), None),
            "feature_refs": self.mostly(refs, None),
        }

    def what_if(self):
        edge_cases = (
            '"7"',
            '" 1e1 "',
            '"7F"',
            '"nan"',
            "true",
            "[7]",
            '{"v": 7}',
            "1e999",
            "07",
            "7E0",
        )
        pairs = [
            f'"{self.mostly(name, name.title(), odds=0.01)}": '
            + self.mostly(json.dumps(value), *edge_cases, odds=0.03)
            for name, value in self.sensors().items()
        ]
        pairs += self.choice(
            ([], [], ['"note": "}],"'], [f'"{SENSORS[0]}": {self.choice(edge_cases)}'])
        )
        body = (
            "{" + self.choice((", ", ",\n")).join(self.sample(pairs, len(pairs))) + "}"
        )
        malformed = (
            None,
            "",
            "null",
            "7",
            "{}",
            body[:-1],
            f"[{body}]",
            body.replace('"', "'"),
        )
        trailing = (
            f"{body} x",
            f"{body},{body}",
            body + body,
            f"{body[:-1]},}}",
            f" {body}\n",
        )
        return {
            "received_at": self.time(),
            "body": self.mostly(body, *malformed, *trailing, odds=0.25),
        }

    def score(self):
        p_suggested = round(self.random() * 0.35, 5)
        p_urgent = round(self.random() * 0.25, 5)
        probabilities = (1 - p_suggested - p_urgent, p_suggested, p_urgent)
        return {
            "turbine_id": self.mostly(self.turbine(), None),
            "scored_at": self.time(),
            **dict(
                zip(
                    PROBABILITIES,
                    self.mostly(probabilities, *PROBABILITY_CASES, odds=0.4),
                )
            ),
            "inspected_label": self.choice((None, 0, 0, 1, 2, 9)),
        }
