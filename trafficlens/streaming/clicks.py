"""Click-stream jobs as Structured Streaming: top clicked URLs and
de-duplicated clicks, resumable from a checkpoint (see :mod:`.state`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_n
from ..operators.windows import sliding_counts
from ..plans.clicks import BAND_AFTER_MS, BAND_BEFORE_MS, CLICK_SLIDE_S, CLICK_TOP, CLICK_WINDOW_S
from .state import read_part, start_batches, write_batch

CLICK_KEY = ["user_name", "url", "ts_ms"]


def start_top_clicked(clicks: DataFrame, root: str, checkpoint: str, **trigger):
    """Count every click (however late) into 10 s windows sliding by 5 s."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("url").isNotNull()).withColumn("_ts", F.timestamp_millis("ts_ms"))
        write_batch(sliding_counts(rows, "_ts", ["url"], CLICK_WINDOW_S, CLICK_SLIDE_S, "clicks"),
                    root, "counts", batch_id)
    return start_batches(clicks, handle, checkpoint, **trigger)


def top_clicked_so_far(spark: SparkSession, root: str, n: int = CLICK_TOP) -> DataFrame:
    counts = (read_part(spark, root, "counts")
              .groupBy("window_end", "url").agg(F.sum("clicks").alias("clicks")))
    return (top_n(counts, ["window_end"], [F.col("clicks").desc(), F.col("url").asc()], n)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "url", "clicks"))


def start_dedupe(clicks: DataFrame, root: str, checkpoint: str, **trigger):
    """Write each distinct click once, when first seen, and count its copies.

    A click is new when no earlier batch wrote it; earlier batches' distinct
    clicks are the job's own output, read back (null-safe on every column).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy(*CLICK_KEY).agg(F.count(F.lit(1)).alias("copies"))
        write_batch(counts, root, "copies", batch_id)
        seen = read_part(spark, root, "distinct", schema=batch.select(*CLICK_KEY).schema,
                         before=batch_id)
        fresh = counts.select(*CLICK_KEY)
        if seen is not None:
            cond = None
            for c in CLICK_KEY:
                eq = fresh[c].eqNullSafe(seen[c])
                cond = eq if cond is None else cond & eq
            fresh = fresh.join(seen, cond, "left_anti")
        write_batch(fresh, root, "distinct", batch_id)
    return start_batches(clicks, handle, checkpoint, **trigger)


def distinct_clicks_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct click written so far, with all copies counted."""
    distinct = read_part(spark, root, "distinct")
    copies = read_part(spark, root, "copies").groupBy(*CLICK_KEY).agg(F.sum("copies").alias("copies"))
    cond = None
    for c in CLICK_KEY:
        eq = distinct[c].eqNullSafe(copies[c])
        cond = eq if cond is None else cond & eq
    return distinct.join(copies, cond).select(*[distinct[c] for c in CLICK_KEY],
                                              copies["copies"].cast("long").alias("copies"))


def order_clicks(orders: DataFrame, clicks: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Join two streams: each order with the user's clicks from 5 s before to 10 s after it.

    Both sides stay in Spark's state store until ``lateness`` and the time band
    have passed. A time bucket in the join key spreads a busy user's state over
    many tasks.
    """
    width = BAND_BEFORE_MS + BAND_AFTER_MS + 1
    bucket = lambda ms: F.floor(ms / F.lit(width))
    o = (orders.select(F.col("user_name").alias("_user"), "order_id", F.col("ts_ms").alias("order_ts_ms"),
                       F.timestamp_millis("ts_ms").alias("_order_ts")).withWatermark("_order_ts", lateness)
         .withColumn("_near", F.explode(F.sequence(bucket(F.col("order_ts_ms") - BAND_BEFORE_MS), bucket(F.col("order_ts_ms") + BAND_AFTER_MS)))))
    c = (clicks.select("user_name", "url", F.col("ts_ms").alias("click_ts_ms"), bucket(F.col("ts_ms")).alias("_bucket"),
                       F.timestamp_millis("ts_ms").alias("_click_ts")).withWatermark("_click_ts", lateness))
    near = F.expr(f"_user = user_name AND _near = _bucket AND _click_ts >= _order_ts - INTERVAL {BAND_BEFORE_MS // 1000} SECONDS "
                  f"AND _click_ts <= _order_ts + INTERVAL {BAND_AFTER_MS // 1000} SECONDS")
    return o.join(c, near).select("user_name", "order_id", "order_ts_ms", "url", "click_ts_ms")


def start_order_clicks(orders: DataFrame, clicks: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                       processing_time: str = "5 seconds", state_partitions: int | None = None):
    """Write the pairs of two live streams to ``output``, each exactly once.

    Every batch saves the state of each partition anew, so there are only as
    many as cores (or ``state_partitions``). The first start fixes their number.
    """
    writer = (order_clicks(orders, clicks).writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    spark, setting = orders.sparkSession, "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    # A query keeps the settings that it is started with.
    spark.conf.set(setting, str(state_partitions or min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, usual)
