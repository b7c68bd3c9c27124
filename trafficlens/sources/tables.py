"""Declared schemas of the raw inputs and a reader that applies them.

Every job reads its input with an explicit schema, so a file with a missing
or retyped column fails at planning time instead of producing wrong rows, and
the parquet scan reads only the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HTTP_DUMP_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LOGIN_CSV_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

CLICK_LOG = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

APP_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

PROVIDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

PRODUCT_SALES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

CLICK_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    *CLICK_LOG.fields,
    T.StructField("arrival_ms", T.LongType()),
])

SCHEMAS = {
    "click_arrivals": CLICK_ARRIVALS,
    "http_dump_records": HTTP_DUMP_RECORDS,
    "login_csv_lines": LOGIN_CSV_LINES,
    "click_log": CLICK_LOG,
    "order_log": ORDER_LOG,
    "app_payments": APP_PAYMENTS,
    "provider_payments": PROVIDER_PAYMENTS,
    "product_sales": PRODUCT_SALES,
    "word_lines": WORD_LINES,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read one input table as a stream of its files, be it one file or a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if status.isDirectory():
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
