"""Join a large fact table to a lookup table when the join key may be skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rotorwatch.operators.ordering import SlicedOrder

BROADCAST_BYTES_SETTING = "spark.rotorwatch.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024
_VALUE_BYTES = 8
_ROW_OVERHEAD_BYTES = 48
_VARIABLE_LENGTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def fits_broadcast(df: DataFrame, at_most: DataFrame | None = None) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold.

    The estimate uses the row count of `df`, or of `at_most`, a table that is cheaper to count and
    has at least as many rows. Variable-length columns are measured and added to the estimate.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    row_bytes = _VALUE_BYTES * len(df.columns) + _ROW_OVERHEAD_BYTES
    estimated_bytes = (df if at_most is None else at_most).count() * row_bytes
    varlen_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    if varlen_columns and estimated_bytes <= max_bytes:
        estimated_bytes += (
            df.agg(F.sum(octet_length(to_json(struct(*varlen_columns))))).first()[0]
            or 0
        )
    return estimated_bytes <= max_bytes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    at_most: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a table with one row per `join_key`, as an inner, left or semi join.

    Broadcast the lookup if it passes `fits_broadcast`; otherwise fall back to `salted_join`.
    """
    if fits_broadcast(lookup, at_most):
        return facts.join(broadcast(lookup), join_key, how)
    return salted_join(facts, lookup, join_key, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join like `lookup_join`, salting hot keys without checking the size of the lookup.

    Fact rows with a hot key are salted by source partition id, which also spreads duplicate
    rows, and the key's lookup row is replicated for each salt value.
    """
    key_distribution = SlicedOrder.of(facts, [join_key], [])
    if not key_distribution.cuts:
        return facts.join(lookup, join_key, how)
    num_salts = when(
        key_distribution.is_hot(), key_distribution.most_slices()
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [join_key, "_salt"], how).drop("_salt")
