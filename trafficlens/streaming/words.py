"""Running word counts as Structured Streaming, resumable from a checkpoint.

Each micro-batch numbers its own occurrences of every word in (line_id, pos)
order and adds the word's count so far, which the previous batch left as
state (see :mod:`.state`). Lines must arrive in line-id order across batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import split_tokens
from ..plans.words import running_counts, word_counts
from .state import carried, read_part, start_batches, write_batch


def start_running_counts(lines: DataFrame, root: str, checkpoint: str, **trigger):
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = carried(batch.sparkSession, root, "word_counts", batch_id, "word string, n long")
        here = (running_counts(batch).join(before.withColumnRenamed("n", "_before"), "word", "left")
                .withColumn("n", F.col("n") + F.coalesce(F.col("_before"), F.lit(0))))
        write_batch(here.select("line_id", "pos", "word", F.col("n").cast("long").alias("n")),
                    root, "running", batch_id)
        write_batch(before.unionByName(word_counts(batch)).groupBy("word").agg(F.sum("n").alias("n")),
                    root, "word_counts", batch_id)
    return start_batches(lines, handle, checkpoint, **trigger)


def running_so_far(spark: SparkSession, root: str) -> DataFrame:
    return read_part(spark, root, "running")


def start_word_counts(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True, processing_time: str = "5 seconds"):
    """Count the words of a stream of lines (``value``) in Spark's state store.

    Each micro-batch writes the new count of every word that it holds.
    """
    words = lines.select(F.explode(split_tokens(F.col("value"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (words.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, root, "updates", batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def word_counts_so_far(spark: SparkSession, root: str) -> DataFrame:
    """The last count that was written for each word."""
    updates = spark.read.schema("word string, n long, batch_id long").parquet(os.path.join(root, "updates"))
    return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))
