"""Checkpointed copy of the topic into a table, and publishing decoded requests.

The file sink and the checkpoint together make the copy exactly-once: a
micro-batch's files are committed to the sink's log only with its offsets, so
a restart neither loses nor repeats records.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_records import decode_requests
from ..functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from ..functions.urls import host_of_address
from ..session import scratch_path
from ..sources.tables import stream_table
from ..sources.topic import write_topic_files

CHECKPOINT_INTERVAL = "5 seconds"
# A resumed job reads so many files at once that all cores have work.
RESUMED_FILES = 64
RECORD_COLUMNS = ["record_id", "topic", "kafka_partition", "kafka_offset", "arrival_ts", "value"]


def start_ingest(records: DataFrame, output: str, checkpoint: str, available_now: bool = False):
    """Start copying a record stream into a parquet table."""
    writer = (records.select(*RECORD_COLUMNS).writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    return writer.start()


def _stop_and_resume(start) -> None:
    """Run ``start(available_now)`` until its first batch is done, then resume it for the rest."""
    first = start(False)
    while first.isActive and not first.recentProgress:
        time.sleep(0.1)
    first.stop()
    start(True).awaitTermination()


def _records_stream(spark: SparkSession, base_dir: str, resumed: bool) -> DataFrame:
    return stream_table(spark, base_dir, "http_dump_records", RESUMED_FILES if resumed else 1)


def checkpointed_topic_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the records table as a stream into a new table and read it back.

    The run is cut in two: the first query stops after its first batch, the
    second resumes from the checkpoint; the table holds every record once.
    """
    out, ckpt = scratch_path(spark, "topic-copy"), scratch_path(spark, "topic-copy-checkpoint")
    _stop_and_resume(lambda now: start_ingest(_records_stream(spark, base_dir, now), out, ckpt, now))
    return spark.read.parquet(out).select(*RECORD_COLUMNS)


def _two(c) -> F.Column:
    return F.lpad(c.cast("int").cast("string"), 2, "0")


def utc_text_micros(ts) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a timestamp in UTC, whatever the session zone."""
    u = F.unix_micros(ts)
    days = F.floor(u / F.lit(MICROS_PER_DAY)).cast("int")
    rest = F.pmod(u, F.lit(MICROS_PER_DAY))
    secs = F.floor(rest / F.lit(MICROS_PER_SECOND))
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit(" "),
                    _two(F.floor(secs / 3600)), F.lit(":"),
                    _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                    F.lit(":"), _two(F.pmod(secs, F.lit(60))), F.lit("."),
                    F.lpad(F.pmod(rest, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"))


def request_messages(records: DataFrame) -> DataFrame:
    """Decoded platform requests as compact JSON messages keyed by client address."""
    req = decode_requests(records)
    body = F.to_json(F.struct("record_id", "seq", "url",
                              F.when(F.col("event_ts").isNotNull(), utc_text_micros(F.col("event_ts")))
                              .alias("event_ts")),
                     {"ignoreNullFields": "false"})
    return req.select(host_of_address(F.col("src")).alias("key"), body.alias("value"))


def publish_decoded_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the decoded requests to a topic of files and read the topic.

    As with the copy above, the run is stopped and resumed.
    """
    topic, ckpt = scratch_path(spark, "requests-topic"), scratch_path(spark, "requests-topic-checkpoint")
    _stop_and_resume(lambda now: write_topic_files(
        request_messages(_records_stream(spark, base_dir, now)), topic, ckpt, now))
    return spark.read.schema("key string, value string").parquet(topic)
