"""Test decoding Kafka records into stream messages."""

import json
from datetime import timezone

from rotorwatch.operators.events import (
    filter_malformed,
    parse_events,
    filter_well_formed,
)
from rotorwatch.schema import MESSAGES, READING_COLUMNS
from rotorwatch.sources.broker import decode_kafka_records
from tests.support import HEALTHY_READING, NOON, column, make_df, reading, records


def test_decodes_records_and_keeps_malformed_payloads_for_quarantine(spark):
    raw_values = {name.title(): str(value) for name, value in HEALTHY_READING.items()}
    # The last payload is intentionally malformed.
    payloads = [
        json.dumps(
            {"timestamp": f"{NOON.isoformat()}+00:00", "Turbine_ID": "1", **raw_values}
        ),
        json.dumps({"event_time": str(NOON), "turbine_id": 1, **HEALTHY_READING}),
        '{"turbine_id": 1, "rotor',
    ]
    sent_at = NOON.replace(tzinfo=timezone.utc)
    rows = [
        (payload.encode(), n % 2, n // 2, sent_at) for n, payload in enumerate(payloads)
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages = decode_kafka_records(spark.createDataFrame(rows, schema))
    assert messages.dtypes == make_df(spark, MESSAGES, []).dtypes
    assert len(set(column(messages, "message_id"))) == 3
    assert column(messages, "received_at") == [NOON] * 3
    events = parse_events(messages)
    assert (
        records(filter_well_formed(events).select(*READING_COLUMNS)) == [reading()] * 2
    )
    assert column(filter_malformed(events), "first_bad_text") == payloads[-1:]
