"""Quarantine (dead-letter) table for stream events that failed parsing, kept intact for repair."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructType

from rotorwatch.schema import MESSAGES, struct_of
from rotorwatch.sources.tables import Table
from rotorwatch.sources.warehouse import Warehouse

TABLE_NAME = "event_quarantine"

_QUARANTINE_SCHEMA = StructType(
    [*MESSAGES, *struct_of(bad_fields=StringType(), first_bad_text=StringType())]
)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's quarantine table, creating it if it does not exist."""
    return warehouse.table(TABLE_NAME).create(_QUARANTINE_SCHEMA)
