"""Populate the offline and online feature tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rotorwatch.functions.times import timestamp_literal, utc_now
from rotorwatch.operators import feature_view, kpis
from rotorwatch.operators.arrivals import BATCH_EVENTS, assign_event_batches
from rotorwatch.operators.feature_view import TURBINE_FEATURES, FeatureView
from rotorwatch.operators.latest import get_last_batch_features, get_latest_features
from rotorwatch.schema import FEATURES, LABEL, LABELLED_READINGS
from rotorwatch.sources.inputs import read_files
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OfflineBuild:
    """The offline feature table, read back after the write, and its summary statistics."""

    features: DataFrame
    total_rows: int
    turbines: int
    first_event: datetime | None
    last_event: datetime | None
    size_bytes: int


def build_offline(
    warehouse: Warehouse, source: str, view: FeatureView = TURBINE_FEATURES
) -> OfflineBuild:
    """Overwrite the view's offline table with features computed from CSV or Parquet readings."""
    readings = read_files(warehouse.spark, source, LABELLED_READINGS, optional=[LABEL])
    table = warehouse.table(view.source)
    table.replace(feature_view.build_offline_features(readings, created=utc_now()))
    features = table.read()
    turbine_kpis = kpis.compute_turbine_kpis(
        features, "readings", "first_event", "last_event"
    )
    stats = {
        **kpis.summarize_kpis(turbine_kpis).first().asDict(),
        "size_bytes": table.size_bytes(),
    }
    log.info(
        "offline features: %(total_rows)d rows of %(turbines)d turbines, "
        "%(first_event)s to %(last_event)s, %(size_bytes)d bytes",
        stats,
    )
    return OfflineBuild(features, **stats)


def materialize_online(
    warehouse: Warehouse,
    history: DataFrame,
    as_of: datetime,
    view: FeatureView = TURBINE_FEATURES,
) -> DataFrame:
    """Upsert the offline features valid at `as_of` without overwriting newer online rows.

    Returns the online table, with a `source` column indicating whether this run wrote each row.
    """
    store = OnlineStore(warehouse).create()
    written_at = store.upsert_newer(
        feature_view.get_features_as_of(history, as_of, view)
    )
    source = when(
        col("written_at") == timestamp_literal(written_at), "offline"
    ).otherwise("online")
    return store.rows.read().select(
        "turbine_id", source.alias("source"), "event_time", *FEATURES
    )


def rebuild_online(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Overwrite the online table with each turbine's last known values and return it."""
    store = OnlineStore(warehouse)
    store.replace(get_latest_features(readings))
    return store.read()


def overwrite_online(
    warehouse: Warehouse, messages: DataFrame, batch_size: int = BATCH_EVENTS
) -> DataFrame:
    """Apply a backlog in batches of `batch_size` events (last write wins) and return the table.

    A turbine's last batch overwrites all earlier ones, so a single upsert is sufficient.
    """
    store = OnlineStore(warehouse).create()
    store.overwrite(get_last_batch_features(assign_event_batches(messages, batch_size)))
    return store.rows.read().select("turbine_id", "batch_no", *FEATURES)
