"""HTTP-dump topic records as a stream: from a broker or from files.

The record shape is that of ``http_dump_records``: record_id, topic,
kafka_partition, kafka_offset, msg_key, arrival_ts and value. Offsets are
owned by each query's checkpoint, so a stopped job resumes exactly where its
last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import HTTP_DUMP_RECORDS


def read_topic_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic as HTTP-dump records (needs the Kafka connector).

    A broker message has no record id of its own; partition and offset
    identify it, so ``record_id`` is built from them.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return topic_records(raw)


def topic_records(raw: DataFrame) -> DataFrame:
    """HTTP-dump records from the columns that a broker delivers."""
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def read_record_files_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                             files_per_batch: int | None = None) -> DataFrame:
    """Read parquet files of HTTP-dump records in ``folder`` as a stream.

    ``name_glob`` selects the files by name; files are taken oldest first,
    ``files_per_batch`` at a time when given.
    """
    reader = (spark.readStream.schema(HTTP_DUMP_RECORDS)
              .option("pathGlobFilter", name_glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_topic_files(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = False):
    """Write a stream of ``key``/``value`` strings to a topic that is a folder of files.

    The folder's log names the files of every finished batch, so readers see
    each message exactly once, also after a stop.
    """
    writer = (messages.select("key", "value").writeStream.format("parquet").option("path", folder)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def write_topic(messages: DataFrame, brokers: str, topic: str, checkpoint: str):
    """Write a stream of ``key``/``value`` strings to a Kafka topic.

    A batch cut off by a failure is sent again, so readers that need each
    message once must drop repeats.
    """
    return (messages.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
