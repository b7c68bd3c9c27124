"""Payment reconciliation between app reports and provider notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import epoch_ms_day, epoch_ms_hour
from ..operators.joins import reconcile
from ..sources.tables import read_table

TIMEOUT_MS = 5_000


def app_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_payments")


def provider_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "provider_payments")


def reconcile_payments(app: DataFrame, provider: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Every payment record as matched or missing its partner; status is carried, not judged."""
    out = reconcile(app, provider, "order_id", "ts_ms", timeout_ms,
                    ["channel"], ["channel", "status"], ["channel", "status"])
    return out.select("order_id", "outcome", "app_ts_ms", "app_channel", "provider_ts_ms",
                      "provider_channel", F.col("provider_status").alias("status"))


def reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_payments(app_payments(spark, base_dir), provider_payments(spark, base_dir))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched pairs and lone records; write them apart by ``outcome``."""
    return reconciliation(spark, base_dir)


def settlement_delay_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider confirmation delay of matched payments per channel and hour."""
    m = reconciliation(spark, base_dir).where(F.col("outcome") == "matched")
    delay = F.col("provider_ts_ms") - F.col("app_ts_ms")
    return (m.groupBy(F.col("app_channel").alias("channel"), epoch_ms_hour("app_ts_ms").alias("hour"))
            .agg(F.count(F.lit(1)).alias("matched"), F.avg(delay).alias("avg_delay_ms"),
                 F.max(delay).alias("max_delay_ms"),
                 F.count(F.when(delay < 0, 1)).alias("negative"),
                 F.count(F.when(~F.coalesce(F.col("status") == "success", F.lit(False)), 1))
                 .alias("not_success")))


def unmatched_payments_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lone payment records per side and channel."""
    r = reconciliation(spark, base_dir).where(F.col("outcome") != "matched")
    app_side = F.col("outcome") == "provider_missing"
    ts = F.when(app_side, F.col("app_ts_ms")).otherwise(F.col("provider_ts_ms"))
    channel = F.when(app_side, F.col("app_channel")).otherwise(F.col("provider_channel"))
    return (r.groupBy(epoch_ms_day(ts).alias("day"), "outcome", channel.alias("channel"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("order_id").alias("orders")))


def failed_provider_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched payments with a non-success status or disagreeing channels."""
    m = reconciliation(spark, base_dir).where(F.col("outcome") == "matched")
    bad_status = ~F.coalesce(F.col("status") == "success", F.lit(False))
    bad_channel = ~F.col("app_channel").eqNullSafe(F.col("provider_channel"))
    reason = (F.when(bad_status & bad_channel, F.lit("both"))
              .when(bad_status, F.lit("status")).otherwise(F.lit("channel")))
    return (m.where(bad_status | bad_channel)
            .select("order_id", "app_ts_ms", "provider_ts_ms", "app_channel", "provider_channel",
                    "status", reason.alias("reason")))
