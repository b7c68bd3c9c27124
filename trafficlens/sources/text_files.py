"""Text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MARK_BYTES = 3


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file_name``, ``file_line`` (from 1) and ``line``.

    A line ends at a line feed alone; carriage returns and a byte-order mark
    stay part of it. Large files are read in blocks by many tasks: a line's
    number is its place in its block after the lines of the blocks before.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("_size"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.max("_size").alias("_size"))
    file = Window.partitionBy("_path")
    before = F.sum("_lines").over(file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    # The reader skips a mark at the start of a file, which shows in the file's size;
    # a last line without a line feed makes one byte less.
    marked = F.col("_size") - F.sum("_bytes").over(file) >= _MARK_BYTES - 1
    places = blocks.select("_path", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"), marked.alias("_marked"))
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return raw.join(places, ["_path", "_block"]).select(
        "file_name", number.cast("long").alias("file_line"),
        F.when(F.col("_marked") & (number == 1), F.concat(F.lit("﻿"), "line")).otherwise(F.col("line")).alias("line"))


def stream_lines(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The lines of text files as a stream, in a column ``value``."""
    return spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(path)
