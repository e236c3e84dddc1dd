"""Online feature store: one row of current features per turbine, always updated atomically."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, LongType

from rotorwatch.functions.times import timestamp_literal, interval_literal, utc_now
from rotorwatch.operators import latest
from rotorwatch.operators.features import with_features
from rotorwatch.schema import FEATURES, TIME, struct_of
from rotorwatch.sources.keyed import KeyedTable
from rotorwatch.sources.tables import Batch
from rotorwatch.sources.warehouse import Warehouse

TABLE_NAME = "online_features"
SERVING_COLUMNS = ("turbine_id", "event_time", *FEATURES)
# Time to live (TTL) of a key, measured from its last write.
KEY_RETENTION = timedelta(days=30)

# The serving columns, plus metadata on the last write and the source event of each feature.
_STORAGE_SCHEMA = struct_of(
    turbine_id=LongType(),
    event_time=TIME,
    **dict.fromkeys(FEATURES, DoubleType()),
    written_at=TIME,
    batch_no=LongType(),
    origins=latest.ORIGINS_TYPE,
)


class OnlineStore:
    """A warehouse's online feature table."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.rows = KeyedTable(warehouse.table(TABLE_NAME), _merge)

    def create(self) -> OnlineStore:
        """Create an empty table if it does not exist."""
        self.rows.create(_STORAGE_SCHEMA)
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Return each turbine's event time and 13 features as of `version` (default: latest)."""
        return self.rows.read(version).select(*SERVING_COLUMNS)

    def restore(self, export_df: DataFrame) -> OnlineStore:
        """Rebuild the table from a sensor export, using `event_time` as the last write time."""
        self.rows.table.replace(
            _to_storage_schema(with_features(export_df), written_at=col("event_time"))
        )
        return self

    def replace(self, features: DataFrame) -> None:
        """Replace the table with new feature rows."""
        self.rows.table.replace(
            _to_storage_schema(features, written_at=timestamp_literal(utc_now()))
        )

    def merge_events(self, events: DataFrame, batch: Batch | None = None) -> None:
        """Upsert typed events by event time, so late events never overwrite newer values."""
        features = latest.get_features_with_origins(events)
        self.rows.upsert(
            _to_storage_schema(features, written_at=timestamp_literal(utc_now())), batch
        )

    def overwrite(self, features: DataFrame, batch: Batch | None = None) -> None:
        """Upsert full rows (last write wins), setting `event_time` and `written_at` to now."""
        now = timestamp_literal(utc_now())
        updates = _to_storage_schema(features, event_time=now, written_at=now)
        self.rows.update(lambda df: latest.upsert(df, updates), batch)

    def upsert_newer(self, features: DataFrame) -> datetime:
        """Upsert full rows, replacing only older ones, and return the `written_at` timestamp."""
        now = utc_now()
        updates = _to_storage_schema(features, written_at=timestamp_literal(now))
        self.rows.update(
            lambda df: latest.upsert(df, updates, "new.event_time > old.event_time")
        )
        return now

    def expire(
        self, as_of: datetime, retention: timedelta = KEY_RETENTION
    ) -> DataFrame:
        """Delete keys last written over `retention` before `as_of`. Return every key's expiry."""
        expires_at = col("written_at") + interval_literal(retention)
        is_expired = expires_at < timestamp_literal(as_of)
        keys = self.rows.read().select("turbine_id", "written_at")
        self.rows.update(lambda df: df.filter(~is_expired))
        return keys.withColumns({"expires_at": expires_at, "expired": is_expired})


def _merge(rows: DataFrame) -> DataFrame:
    return latest.merge_features_with_origins(
        rows, greatest_of=["written_at", "batch_no"]
    )


def _to_storage_schema(features: DataFrame, **timestamp_columns: Column) -> DataFrame:
    missing_columns = {
        name: lit(None).cast(_STORAGE_SCHEMA[name].dataType)
        for name in ("batch_no", "origins")
        if name not in features.columns
    }
    return features.withColumns(timestamp_columns | missing_columns).select(
        _STORAGE_SCHEMA.names
    )
