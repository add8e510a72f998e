"""What streams do to their state: late rows, evicted groups, and the groups still open."""

from __future__ import annotations

from collections import deque
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryListener

BATCH = "query string, batch_id long, input_rows long, watermark string, open_groups long, evicted_groups long, late_rows long"


class BatchLog(StreamingQueryListener):
    """Keeps the figures of the latest ``keep`` micro-batches of all queries in a session.

    Register it with ``spark.streams.addListener``.  Late rows are those that the watermark of the
    batch before had passed when they came; evicted groups are those it has closed.  Late rows of one
    group are added up first in each task, and count as one.
    """

    def __init__(self, keep: int = 10_000):
        self.batches: deque[tuple] = deque(maxlen=keep)
        self.ended: dict[str, Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.runId), Event())

    def onQueryProgress(self, event) -> None:
        p = event.progress
        state = p.stateOperators
        self.batches.append((str(p.id), p.batchId, p.numInputRows, dict(p.eventTime).get("watermark"), sum(s.numRowsTotal for s in state),
                             sum(s.numRowsRemoved for s in state), sum(s.numRowsDroppedByWatermark for s in state)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), Event()).set()

    def wait_for(self, query, seconds: float = 60) -> None:
        """Wait until everything about a query that has ended is here; figures arrive a little later than results."""
        if not self.ended.setdefault(str(query.runId), Event()).wait(seconds):
            raise TimeoutError(f"no word of the end of query {query.id}")

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.batches), BATCH)


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups that a stopped aggregating stream will go on with, read from its checkpoint."""
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
