"""Request counts per URL and day, merged load by load without double counting.

Each load's counts are written to the table's partition for that load with
dynamic partition overwrite, so applying a load again replaces its earlier
contribution instead of adding to it, and the partitions present are the
record of which loads were applied. The merged view sums over loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_records import decode_requests
from ..functions.times import utc_day


def load_counts(records: DataFrame, load_col: str = "load_id") -> DataFrame:
    """Per load, URL and UTC day: the number of platform requests."""
    req = decode_requests(records, keep=(load_col,)).where(
        F.col("event_ts").isNotNull() & F.col("url").isNotNull())
    return (req.groupBy(load_col, "url", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests")))


def merge_loads(spark: SparkSession, records: DataFrame, table: str, load_col: str = "load_id") -> None:
    """Merge the loads in ``records`` (tagged by ``load_col``) into ``table``.

    Only the partitions of the loads present are replaced.
    """
    counts = load_counts(records, load_col)
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(load_col).parquet(table))


def merged_counts(spark: SparkSession, table: str, load_col: str = "load_id") -> DataFrame:
    """The table's current totals: requests and contributing loads per URL and day."""
    t = spark.read.parquet(table)
    return (t.groupBy("url", "day")
            .agg(F.sum("requests").alias("requests"), F.count_distinct(load_col).alias("loads")))


def applied_loads(spark: SparkSession, table: str, load_col: str = "load_id") -> DataFrame:
    return spark.read.parquet(table).select(load_col).distinct()
