"""Largest value seen before each row, in a global arrival order.

Streaming jobs judge lateness by the largest event time seen so far. Batch
replays of those jobs need, for every row, the maximum over all rows that
arrived earlier. A window over the whole table would put every row into one
task; instead rows are cut into chunks that follow the arrival order (an
arrival second, a range of line numbers). Each chunk's maximum is computed in
parallel, a prefix maximum is taken over the per-chunk table (itself in two
levels), and the running maximum inside each chunk is a window partitioned by
chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


GROUP_CHUNKS = 4096


def prefix_max_before(table: DataFrame, pos: str, value: str, out_col: str,
                      group: int = GROUP_CHUNKS) -> DataFrame:
    """Running maximum of ``value`` over rows with a smaller ``pos``.

    Positions are grouped ``group`` at a time: group maxima get their prefix
    in one small window, and each group's own prefix is a window partitioned
    by group, so no single task holds a table that grows with the input. A row
    without a position counts as the first, but is not returned.
    """
    t = table.withColumn("_g", F.floor(F.col(pos) / F.lit(group)))
    groups = t.groupBy("_g").agg(F.max(value).alias("_gmax"))
    before_group = groups.select("_g", F.max("_gmax").over(
        Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)).alias("_gprior"))
    inside = Window.partitionBy("_g").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    # Each group is there. An inner join would filter one side once more, and Spark would then compute ``table`` twice.
    return (t.withColumn("_in", F.max(value).over(inside)).join(before_group, "_g", "left").where(F.col(pos).isNotNull())
            .withColumn(out_col, F.greatest("_gprior", "_in")).drop("_g", "_in", "_gprior"))


def max_before(df: DataFrame, value: Column, order: list[Column], chunk: Column,
               out_col: str = "seen_max") -> DataFrame:
    """Add ``out_col``: the largest ``value`` among rows strictly before each row.

    ``order`` must be a total order of the rows and ``chunk`` an integer that
    never decreases along it. Null values are ignored; the first row (and any
    row preceded only by nulls) gets null.
    """
    tagged = df.withColumn("_chunk", chunk).withColumn("_value", value)
    per_chunk = tagged.groupBy("_chunk").agg(F.max("_value").alias("_chunk_max"))
    prior = prefix_max_before(per_chunk, "_chunk", "_chunk_max", "_prior").drop("_chunk_max")
    inside = (Window.partitionBy("_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.withColumn("_inside", F.max("_value").over(inside))
            .join(prior, "_chunk")
            .withColumn(out_col, F.greatest("_prior", "_inside"))
            .drop("_chunk", "_value", "_inside", "_prior"))
