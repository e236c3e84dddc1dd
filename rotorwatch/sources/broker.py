"""Kafka source for sensor events. Requires the `spark-sql-kafka-0-10` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rotorwatch.functions.times import to_utc_ntz
from rotorwatch.operators.events import decode_json
from rotorwatch.schema import READING_COLUMNS

# Number of low bits of a message ID that hold the Kafka partition; the high bits hold the offset.
PARTITION_BITS = 16


def read_topic(
    spark: SparkSession, servers: str, topic: str, max_batch_size: int | None = None
) -> DataFrame:
    """Stream a topic from the earliest offsets, with up to `max_batch_size` messages per batch."""
    options = {"kafka.bootstrap.servers": servers, "startingOffsets": "earliest"}
    if max_batch_size:
        options["maxOffsetsPerTrigger"] = str(max_batch_size)
    return decode_kafka_records(
        spark.readStream.load(format="kafka", subscribe=topic, **options)
    )


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records with flat JSON event values into the `schema.MESSAGES` columns."""
    return decode_json(records, "string(value)").select(
        expr(f"shiftleft(offset, {PARTITION_BITS}) + partition AS message_id"),
        to_utc_ntz("timestamp").alias("received_at"),
        *READING_COLUMNS,
    )
