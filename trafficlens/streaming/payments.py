"""Live reconciliation of app and provider payments.

Both streams feed one query. Every micro-batch is reconciled together with the
records that still wait for their partner, and keeps those that the next batch
can match: at most one per order, none older than the timeout. The state thus
stays as small as the traffic of a few seconds, and an order with very many
records is split by time, as in the batch job.

Batches must follow each other in time; inside a batch records may come in any
order. A record that comes too late for its partner is reported alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.payments import TIMEOUT_MS, reconcile_payments
from .state import END_OF_INPUT, batch_path, carried, last_batch, start_batches

OUTCOME = ("order_id string, outcome string, app_ts_ms long, app_channel string, provider_ts_ms long, provider_channel string, "
           "status string")
COLUMNS = [c.split()[0] for c in OUTCOME.split(", ")]


def _with_part(outcomes: DataFrame, newest: int | None, timeout_ms: int) -> DataFrame:
    """Add ``part``: matched, unmatched or, if the next batch can still match it, waiting.

    Only the last record of an order can wait, and only if it came within the
    timeout of the newest record.
    """
    app, provider = F.col("app_ts_ms"), F.col("provider_ts_ms")
    by_provider = F.coalesce(provider >= app, provider.isNotNull())
    recent = F.greatest(app, provider) >= F.lit(newest) - timeout_ms
    # Of records at the same time, a pair's second one comes before a lone one of its side.
    latest_first = Window.partitionBy("order_id", F.when(~recent, F.floor(F.greatest(app, provider) / timeout_ms))).orderBy(
        F.greatest(app, provider).desc(), by_provider.desc(), (F.col("outcome") == "matched").asc(),
        F.when(by_provider, F.col("provider_channel")).otherwise(F.col("app_channel")).desc_nulls_last(), F.desc_nulls_last("status"))
    return outcomes.withColumn("_last", F.row_number().over(latest_first) == 1).select("*", (
        F.when(F.col("outcome") == "matched", "matched").when(recent & F.col("_last"), "waiting").otherwise("unmatched")).alias("part")).drop("_last")


def _waiting(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return carried(spark, root, "outcomes", batch_id, f"{OUTCOME}, part string").where("part = 'waiting'").select(*COLUMNS)


def start_reconciliation(app: DataFrame, provider: DataFrame, root: str, checkpoint: str, timeout_ms: int = TIMEOUT_MS, **trigger):
    """Reconcile two payment streams into matched and unmatched records under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        waiting = _waiting(batch.sparkSession, root, batch_id)
        waiting = waiting.select((F.col("outcome") == "provider_missing").alias("is_app"), "order_id",
                                 F.coalesce("app_channel", "provider_channel").alias("channel"), "status",
                                 F.coalesce("app_ts_ms", "provider_ts_ms").alias("ts_ms"))
        records = waiting.unionByName(batch).persist()
        try:
            newest = records.agg(F.max("ts_ms")).first()[0]
            outcomes = reconcile_payments(records.where("is_app").drop("is_app", "status"), records.where("NOT is_app").drop("is_app"), timeout_ms)
            (_with_part(outcomes, newest, timeout_ms).write.mode("overwrite").partitionBy("part")
             .parquet(batch_path(root, "outcomes", batch_id)))
        finally:
            records.unpersist()

    app = app.select(F.lit(True).alias("is_app"), "order_id", "channel", F.lit(None).cast("string").alias("status"), "ts_ms")
    provider = provider.select(F.lit(False).alias("is_app"), "order_id", "channel", "status", "ts_ms")
    return start_batches(app.unionByName(provider), handle, checkpoint, **trigger)


def report_waiting(spark: SparkSession, root: str) -> None:
    """End of input: report the records that still wait as unmatched."""
    waiting = _waiting(spark, root, last_batch(spark, root, "outcomes") + 1)
    (waiting.withColumn("part", F.lit("unmatched")).write.mode("overwrite").partitionBy("part")
     .parquet(batch_path(root, "outcomes", END_OF_INPUT)))


def reported(spark: SparkSession, root: str, part: str) -> DataFrame:
    """All ``matched`` pairs or all ``unmatched`` records reported so far."""
    schema = f"{OUTCOME}, batch_id long, part string"
    return spark.read.schema(schema).parquet(os.path.join(root, "outcomes")).where(F.col("part") == part).select(*COLUMNS)
