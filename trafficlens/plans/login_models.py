"""Failure-risk scoring of logins, learnt from earlier days.

Each login is described only by what was known before it: whether the
user's previous login failed, how long ago it was, and how many failures came
directly before it. Failure rates per combination are learnt from the days
before the cut-off (with add-one smoothing towards the overall rate) and
looked up for every login at or after it. The table of rates is tiny and
bounded by the number of combinations, so scoring is a plain join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequences import run_lengths
from .logins import events, user_chunk

SCORING_START = dt.datetime(2025, 6, 4, tzinfo=dt.timezone.utc)
PRIOR_WEIGHT = 2.0


def login_features(evts: DataFrame) -> DataFrame:
    """Add prior-only features per login: prev_fail, gap_bucket, run_bucket."""
    order = [F.col("ts"), F.col("line_no")]
    prev = run_lengths(evts, ["user_id"], order, F.col("is_failure"), "run_before", previous=("ts", "is_failure"),
                       chunk=user_chunk())
    gap = F.unix_seconds("ts") - F.unix_seconds("prev1_ts")
    gap_bucket = (F.when(F.col("prev1_ts").isNull(), "first").when(gap < 10, "lt10s")
                  .when(gap < 60, "lt60s").when(gap < 600, "lt10m").otherwise("later"))
    return prev.select("line_no", "ts", "is_failure",
                       F.coalesce(F.col("prev1_is_failure"), F.lit(False)).alias("prev_fail"),
                       gap_bucket.alias("gap_bucket"),
                       F.least(F.col("run_before"), F.lit(3)).alias("run_bucket"))


def failure_scores(evts: DataFrame, start: dt.datetime = SCORING_START) -> DataFrame:
    feats = login_features(evts)
    cut = F.lit(start)
    train = feats.where(F.col("ts") < cut)
    keys = ["prev_fail", "gap_bucket", "run_bucket"]
    # One row per feature combination, plus the overall rate on every row.
    rates = (train.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("is_failure").cast("double")).alias("k")))
    totals = Window.partitionBy(F.lit(0))
    rates = rates.withColumn("p0", F.sum("k").over(totals) / F.sum("n").over(totals)).select(
        *keys, "p0",
        ((F.col("k") + F.lit(PRIOR_WEIGHT) * F.col("p0")) / (F.col("n") + F.lit(PRIOR_WEIGHT)))
        .alias("rate"))
    # One scalar: the overall training failure rate, for unseen combinations.
    p0 = train.agg(F.avg(F.col("is_failure").cast("double"))).first()[0] or 0.0
    scored = feats.where(F.col("ts") >= cut).join(rates, keys, "left")
    return scored.select("line_no", F.coalesce("rate", F.lit(p0)).alias("p_fail"))


def login_failure_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of failing for every login of the last day, from earlier days."""
    return failure_scores(events(spark, base_dir))
