"""Running-bus ingestion: topic -> typed rows -> hourly partitioned lake, exactly once.

Every message becomes one lake row (undecodable ones with null data columns
and an ``is_valid`` flag upstream), stamped with the snapshot time of its
micro-batch: the batch's processing time by default, or the message's own
timestamp.  Stamps are local wall-clock time and the ``year/month/day/hour``
folders are derived from that same stamp, so a folder holds exactly the rows
of its hour.  Each batch lands under its own name in the lake's log, so a batch
replayed after a crash lands once, and a restart on the same checkpoint reads only
uncommitted input.  Other jobs may rewrite hours of the lake meanwhile.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas as S
from fleetlake.functions.messages import with_parsed_message
from fleetlake.functions.time import local_wall_clock
from fleetlake.operators.messages import messages_to_lake_rows
from fleetlake.operators.quality import LANDED_ROW_RULES
from fleetlake.sinks.lake_log import append_rows
from fleetlake.streaming.sinks import apply_trigger


def snapshot_clock(clock: str, zone: str) -> Column:
    """The snapshot time of a message as local wall-clock time.

    ``processing``: the micro-batch's processing time, shared by every row of
    the batch.  ``message``: the message's own (producer) timestamp.
    """
    if clock == "processing":
        instant = F.current_timestamp()
    elif clock == "message":
        instant = F.col("timestamp")
    else:
        raise ValueError(f"unknown clock {clock!r}")
    return local_wall_clock(instant, zone)


def running_lake_rows(messages: DataFrame, zone: str, clock: str = "processing") -> DataFrame:
    """Lake rows of a (streaming or batch) message DataFrame."""
    return messages_to_lake_rows(messages, snapshot_clock(clock, zone))


def start_lake_sink(rows: DataFrame, lake_root: str, checkpoint: str, *, trigger: dict | None = None,
                    query_name: str | None = None):
    """Append each micro-batch to the lake under its rows' hour folders, and grade its rows on the way."""
    def land(batch: DataFrame, batch_id: int) -> None:
        # The id that the checkpoint gives its query: a new checkpoint starts a new series of batches.
        query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        append_rows(batch, lake_root, f"batch-{query}-{batch_id:09d}", LANDED_ROW_RULES)

    w = (rows.select(*S.RUNNING_LAKE.fieldNames()).writeStream.outputMode("append").foreachBatch(land)
         .option("checkpointLocation", checkpoint))
    if query_name:
        w = w.queryName(query_name)
    return apply_trigger(w, trigger).start()


def start_running_ingest(messages: DataFrame, lake_root: str, checkpoint: str, *, zone: str,
                         clock: str = "processing", trigger: dict | None = None):
    """Start the ingestion query: decode, stamp and land every message of ``messages``."""
    return start_lake_sink(running_lake_rows(messages, zone, clock), lake_root, checkpoint, trigger=trigger)


def stamped_messages(messages: DataFrame, clock: str = "processing") -> DataFrame:
    """Parsed messages with their snapshot stamp as an instant (``timestamp`` type)."""
    stamp = F.current_timestamp() if clock == "processing" else F.col("timestamp")
    return with_parsed_message(messages).select("partition", "offset", "m.c", "m.cl", "m.qv",
                                                stamp.alias("timestamp"))
