"""The page-view dashboard as a stream: 10 s windows, per URL and in total.

A request is late when the newest event time of earlier batches has reached
the end of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import is_static_asset
from ..operators.windows import tumbling_counts
from ..plans.http import PV_WINDOW_S, dashboard_requests
from .state import read_part, start_batches, write_batch
from .windows import add_counts, newest_before, save_newest, window_counts


def start_page_views(records: DataFrame, root: str, checkpoint: str, **trigger):
    """Count page views of a stream of topic records into two tables under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = dashboard_requests(batch).select("url", "event_ts").persist()
        try:
            before = newest_before(batch.sparkSession, root, batch_id)
            newest = save_newest(requests, before, root, batch_id)
            pages = tumbling_counts(requests.where(~is_static_asset(F.col("url"))), "event_ts", ["url"], PV_WINDOW_S)
            in_time = F.coalesce(F.unix_micros("window_end") > F.lit(before), F.lit(True))
            totals = add_counts(pages.where(in_time), newest, 0, root, batch_id)
            write_batch(totals.where("state = 'final'").groupBy("window_end").agg(F.sum("views").alias("views")), root, "windows", batch_id)
        finally:
            requests.unpersist()
    return start_batches(records, handle, checkpoint, **trigger)


def url_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL of every window that has closed."""
    return window_counts(spark, root, open_too=False)


def window_views(spark: SparkSession, root: str) -> DataFrame:
    """Views over all URLs of every window that has closed."""
    return read_part(spark, root, "windows")
