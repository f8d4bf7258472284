"""What streaming queries report about each of their triggers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = "batch_id long, started_at timestamp, input_rows long, seconds double, late_rows long"


class ProgressLog(StreamingQueryListener):
    """Keeps one short line per trigger; a query itself remembers only its last hundred.

    ``seconds`` runs from the trigger's start to its commit. ``late_rows`` are the
    rows that stateful operators dropped behind the watermark.
    """

    def __init__(self) -> None:
        self._lines: dict[str, dict[int, tuple]] = defaultdict(dict)
        self._ended: dict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        own = event.progress
        late = sum(operator.numRowsDroppedByWatermark for operator in own.stateOperators)
        line = (own.batchId, own.timestamp, own.numInputRows, own.durationMs.get("triggerExecution", 0) / 1000, late)
        self._lines[str(own.runId)][own.batchId] = line

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def triggers(self, spark: SparkSession, query: StreamingQuery, timeout_s: float = 60) -> DataFrame:
        """One row per trigger of a query that has ended; its last reports may take a moment to arrive."""
        if not self._ended[str(query.runId)].wait(timeout_s):
            raise TimeoutError("the query has not reported its end")
        lines = spark.createDataFrame(list(self._lines[str(query.runId)].values()), PROGRESS_SCHEMA.replace("timestamp", "string"))
        return lines.withColumn("started_at", lines.started_at.cast("timestamp"))


@contextmanager
def progress_log(spark: SparkSession) -> Iterator[ProgressLog]:
    """Listen to all queries that start and end within the block."""
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        yield log
    finally:
        spark.streams.removeListener(log)
