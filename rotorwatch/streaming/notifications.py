"""Emit notifications from the score stream whenever a turbine's decision changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType

from rotorwatch.cluster import cached
from rotorwatch.functions.cascade import Thresholds
from rotorwatch.operators import alerts
from rotorwatch.schema import TIME, struct_of
from rotorwatch.sources.keyed import KeyedTable
from rotorwatch.sources.tables import Batch, Table
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.runner import Schedule, Stream

SCORE_ORDER = ("score_id",)
# Maximum scores per micro-batch, which limits how much is reprocessed after a restart.
BATCH_SCORES = 100_000_000

_NOTIFICATIONS_SCHEMA = struct_of(
    score_id=LongType(),
    turbine_id=LongType(),
    scored_at=TIME,
    previous_decision=IntegerType(),
    decision=IntegerType(),
)


class UnorderedBatchError(ValueError):
    """Raised when a batch contains a `score_id` at or below the last committed one."""


def notification_table(warehouse: Warehouse) -> Table:
    """Return the table that notifications are appended to."""
    return warehouse.table("decision_changes")


def start_decision_changes(
    warehouse: Warehouse,
    scores: DataFrame,
    schedule: Schedule = Schedule(),
    thresholds: Thresholds = Thresholds(),
) -> Stream:
    """Append one notification per decision change.

    Batches must arrive in `score_id` order, e.g. from `OrderedBatches`. An out-of-order batch
    fails before anything is written, because it would produce incorrect notifications.

    Each turbine's current decision is stored in a table rather than in per-key streaming state,
    which would route all scores for a hot key through a single Python task.
    """
    decisions_df = alerts.get_turbine_decisions(scores, thresholds).select(
        "turbine_id", *alerts.DECISION_STATE_COLUMNS
    )
    notifications = notification_table(warehouse).create(_NOTIFICATIONS_SCHEMA)
    state_table = KeyedTable(
        warehouse.table("standing_decisions"), alerts.standing_decisions
    )
    state_table.create(decisions_df.schema)

    def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        last_commit = state_table.table.head()
        if last_commit.includes(batch):
            return {"notified": 0}
        with cached(batch_df) as new_df:
            min_id, max_id = new_df.selectExpr("min(score_id)", "max(score_id)").first()
            if min_id is None:
                return {"notified": 0}
            last_score_id = last_commit.properties.get("last_score_id", min_id - 1)
            if min_id <= last_score_id:
                raise UnorderedBatchError(
                    f"score {min_id} arrives after score {last_score_id}"
                )
            latest_df = alerts.standing_decisions(new_df)
            previous_df = state_table.read().join(latest_df, "turbine_id", "left_semi")
            # Commit notifications before state, so a crash in between loses no notifications.
            notified = notifications.append(
                alerts.decision_changes(new_df, previous_df), batch
            )
            state_table.upsert(latest_df, batch, last_score_id=max_id)
        return {"notified": notified}

    return Stream(
        decisions_df, write_batch, warehouse.checkpoint("decision_changes"), schedule
    )
