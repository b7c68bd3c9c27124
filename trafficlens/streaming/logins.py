"""Failure-run alerts as a Structured Streaming job over login CSV lines.

Lines arrive in input order. A valid event is dropped as late when its time is
more than 3 s before the largest time among earlier valid lines; that largest
time is carried from batch to batch. Alerts need each user's events in time
order, and a kept event can still be preceded by one arriving later, but
never by more than 3 s before the largest time seen. So every batch holds
back the events within 3 s of that time and releases the older ones, which
are final, to the run detector together with the last two released events of
each user. When the input ends, :func:`flush` releases what is still held.

State and output live under one folder, partitioned by batch id and written
with overwrite (``state/mark``, ``state/pending``, ``state/tail``,
``alerts``), so a batch replayed after a stop replaces its own partitions and
every alert is written exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_SECOND
from ..operators.arrival import max_before
from ..operators.sequences import row_index
from ..plans.logins import LATE_BOUND_S, LINE_CHUNK, RUN_LENGTH, failure_runs, user_chunk
from ..sources.login_csv import valid_events
from ..sources.tables import LOGIN_CSV_LINES
from .state import carried

EVENT_COLS = ["line_no", "user_id", "ip", "status", "ts", "is_failure"]
FLUSH_BATCH = 1 << 40
EPOCH = dt.datetime(1970, 1, 1)


def _path(root: str, part: str, batch_id: int) -> str:
    return os.path.join(root, part, f"batch_id={batch_id}")


def _previous(spark: SparkSession, root: str, batch_id: int):
    """Mark, held-back events and per-user tails left by the previous batch."""
    marks = carried(spark, root, "state/mark", batch_id, "mark timestamp").first()
    schema = valid_events(spark.createDataFrame([], LOGIN_CSV_LINES)).schema
    return (marks[0] if marks else None, *(carried(spark, root, part, batch_id, schema) for part in ("state/pending", "state/tail")))


def _release(spark: SparkSession, root: str, batch_id: int, mark, pending: DataFrame,
             tail: DataFrame, cutoff) -> None:
    """Release held events older than ``cutoff`` (all when None), detect runs
    ending in them, and save the new state of ``batch_id``."""
    older = F.lit(True) if cutoff is None else (F.col("ts") < F.lit(cutoff).cast("timestamp"))
    released = pending.where(older)
    held = pending.where(~older)
    seq = tail.withColumn("_new", F.lit(False)).unionByName(released.withColumn("_new", F.lit(True)))
    alerts = failure_runs(seq.drop("_new")).join(
        released.select(F.col("line_no").alias("last_line_no")), "last_line_no")
    alerts.select("user_id", "first_fail_time", "first_line_no", "last_fail_time", "last_line_no",
                  "warning_msg").write.mode("overwrite").parquet(_path(root, "alerts", batch_id))
    order = [F.col("ts").desc(), F.col("line_no").desc()]
    new_tail = (row_index(seq.drop("_new"), ["user_id"], order, "_from_end", chunk=-user_chunk())
                .where(F.col("_from_end") <= RUN_LENGTH - 1).drop("_from_end"))
    new_tail.write.mode("overwrite").parquet(_path(root, "state/tail", batch_id))
    held.write.mode("overwrite").parquet(_path(root, "state/pending", batch_id))
    spark.createDataFrame([(mark,)], "mark timestamp").write.mode("overwrite").parquet(
        _path(root, "state/mark", batch_id))


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    mark, pending, tail = _previous(spark, root, batch_id)
    evts = valid_events(batch).persist()
    try:
        carried = F.lit(mark).cast("timestamp")
        judged = max_before(evts, F.col("ts"), [F.col("line_no")],
                            F.floor(F.col("line_no") / F.lit(LINE_CHUNK)), "_seen")
        judged = judged.withColumn("_seen", F.greatest("_seen", carried))
        late = F.unix_micros("ts") < F.unix_micros("_seen") - F.lit(LATE_BOUND_S * MICROS_PER_SECOND)
        kept = judged.where(~F.coalesce(late, F.lit(False))).select(*EVENT_COLS)
        batch_max = evts.agg(F.max("ts")).first()[0]
        new_mark = max([m for m in (mark, batch_max) if m is not None], default=None)
        # Events older than the mark minus the bound can no longer be preceded.
        cutoff = EPOCH if new_mark is None else new_mark - dt.timedelta(seconds=LATE_BOUND_S)
        _release(spark, root, batch_id, new_mark, pending.unionByName(kept), tail, cutoff)
    finally:
        evts.unpersist()


def start_failure_runs(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                       processing_time: str = "5 seconds"):
    """Start the alert job over a stream of login CSV lines."""
    writer = (lines.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def flush(spark: SparkSession, root: str, last_batch_id: int) -> None:
    """End of input: release every held event and write the last alerts."""
    mark, pending, tail = _previous(spark, root, last_batch_id + 1)
    _release(spark, root, FLUSH_BATCH, mark, pending, tail, None)


def last_batch(spark: SparkSession, root: str) -> int:
    marks = spark.read.parquet(os.path.join(root, "state", "mark"))
    return marks.where(F.col("batch_id") < FLUSH_BATCH).agg(F.max("batch_id")).first()[0]


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "alerts")).drop("batch_id")
