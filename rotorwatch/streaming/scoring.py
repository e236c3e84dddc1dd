"""Real-time scoring of what-if requests and fleet status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rotorwatch.cluster import materialize
from rotorwatch.functions.times import timestamp_literal, utc_now
from rotorwatch.jobs.scoring import Scorer
from rotorwatch.operators.feature_view import filter_servable
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.tables import Batch
from rotorwatch.streaming.runner import Schedule, Stream

STATUS_TABLE = "fleet_status"
HISTORY_TABLE = "fleet_board_history"

_REFRESHES = "refreshes"


def start_what_if_answers(
    scorer: Scorer, requests_df: DataFrame, schedule: Schedule = Schedule()
) -> Stream:
    """Answer each what-if request in the stream exactly once."""
    checkpoint = scorer.warehouse.checkpoint("what_if_answers")
    return Stream(requests_df, scorer.answer_what_if, checkpoint, schedule)


class FleetStatus:
    """The current decision for each turbine with servable features in the online table."""

    def __init__(self, scorer: Scorer) -> None:
        self.table = scorer.warehouse.table(STATUS_TABLE)
        self._scorer = scorer
        self._online = OnlineStore(scorer.warehouse).create()
        self._scored_version: int | None = None

    def refresh(self) -> None:
        """Rescore the fleet if the online table has changed since the last refresh."""
        version = self._online.rows.version()
        if version != self._scored_version:
            self.table.replace(
                self._scorer.decide(filter_servable(self._online.read(version)))
            )
            self._scored_version = version


class BoardHistory:
    """A history of fleet board snapshots, numbered from 1 by `refresh_no`."""

    def __init__(self, scorer: Scorer, monitored_df: DataFrame) -> None:
        self.table = scorer.warehouse.table(HISTORY_TABLE)
        self._scorer = scorer
        self._monitored = monitored_df
        self._online = OnlineStore(scorer.warehouse).create()
        self._scored_version: int | None = None
        self._board: DataFrame | None = None

    def refresh(self) -> None:
        """Append the current board to the history, rescoring only if the features have changed."""
        version = self._online.rows.version()
        refresh_no = (
            self.table.head().last_batches[_REFRESHES] + 1 if self.table.exists() else 1
        )
        if version != self._scored_version:
            board_df = self._scorer.board(self._online.read(version), self._monitored)
            self._board, self._scored_version = materialize(board_df), version
        audit_columns = (
            expr(f"{refresh_no}L AS refresh_no"),
            timestamp_literal(utc_now()).alias("refreshed_at"),
            expr(f"{version}L AS online_version"),
        )
        self.table.append(
            self._board.select(*audit_columns, "*"), Batch(_REFRESHES, refresh_no)
        )
