"""Responses per status class in 10 s windows as Structured Streaming.

Records arrive in (arrival_ts, record_id) order. A response is late when the
largest event time among responses that arrived before it reaches its window
end plus 3 s: inside a micro-batch that maximum runs in arrival order, and it
starts from the maximum carried from earlier batches. Each batch writes its
counts and its running maximum under its batch id (see :mod:`.state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_SECOND
from ..operators.arrival import max_before
from ..operators.windows import tumbling_end
from ..plans.http import (ARRIVAL_CHUNK_US, STATUS_LATENESS_S, STATUS_WINDOW_S, responses_of,
                          status_class)
from .state import read_part, start_batches, write_batch
from .windows import as_time, newest_before, save_newest


def start_status_windows(records: DataFrame, root: str, checkpoint: str, **trigger):
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = newest_before(batch.sparkSession, root, batch_id)
        resp = responses_of(batch, keep=("arrival_ts",)).where(F.col("event_ts").isNotNull())
        chunk = F.floor(F.unix_micros("arrival_ts") / F.lit(ARRIVAL_CHUNK_US))
        judged = (max_before(resp, F.col("event_ts"), [F.col("arrival_ts"), F.col("record_id")], chunk)
                  .withColumn("seen_max", F.greatest("seen_max", as_time(before))))
        end = tumbling_end(F.col("event_ts"), STATUS_WINDOW_S)
        late = (F.unix_micros("seen_max")
                >= F.unix_micros(end) + F.lit(STATUS_LATENESS_S * MICROS_PER_SECOND))
        counts = (judged.where(~F.coalesce(late, F.lit(False)))
                  .groupBy(end.alias("window_end"), status_class(F.col("status_code")).alias("status_class"))
                  .agg(F.count(F.lit(1)).alias("responses")))
        write_batch(counts, root, "counts", batch_id)
        save_newest(resp, before, root, batch_id)
    return start_batches(records, handle, checkpoint, **trigger)


def status_windows_so_far(spark: SparkSession, root: str) -> DataFrame:
    return (read_part(spark, root, "counts").groupBy("window_end", "status_class")
            .agg(F.sum("responses").cast("long").alias("responses")))
