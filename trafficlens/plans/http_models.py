"""Forecasts over HTTP traffic, trained only on data before the forecast day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_HOUR, utc_day
from .http import page_requests, records

FORECAST_DAY = dt.datetime(2025, 6, 4, tzinfo=dt.timezone.utc)
BUSIEST = 50
LOOKBACK_DAYS = 2


def hourly_forecast(reqs: DataFrame, day: dt.datetime = FORECAST_DAY, busiest: int = BUSIEST,
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Views per hour of ``day`` for the busiest URLs before it.

    The forecast for an hour is the mean of that URL's views at the same hour
    of day over the ``lookback_days`` calendar days right before ``day`` (a
    day without views of the URL counts as 0). Averaging several days smooths
    the noise of a single day's count.
    """
    cut = F.lit(day)
    train = reqs.where(F.col("event_ts") < cut)
    top = (train.groupBy("url").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("url").asc()).limit(busiest).select("url"))
    first_day = F.date_sub(F.lit(day.date()), lookback_days)
    hour_of_day = (F.floor(F.pmod(F.unix_micros("event_ts"), F.lit(24 * MICROS_PER_HOUR))
                           / F.lit(MICROS_PER_HOUR)).cast("int"))
    recent = (train.withColumn("day", utc_day(F.col("event_ts")))
              .where(F.col("day") >= first_day).join(top, "url")
              .groupBy("url", hour_of_day.alias("hod")).agg(F.count(F.lit(1)).alias("_views")))
    start_us = int(day.timestamp()) * 1_000_000
    grid = top.select("url", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    return (grid.join(recent, ["url", "hod"], "left")
            .select("url",
                    F.timestamp_micros(F.lit(start_us) + F.col("hod") * F.lit(MICROS_PER_HOUR)).alias("hour"),
                    (F.coalesce(F.col("_views"), F.lit(0)).cast("double")
                     / F.lit(float(lookback_days))).alias("predicted")))


def url_hourly_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly views of the 50 busiest URLs on the forecast day."""
    return hourly_forecast(page_requests(records(spark, base_dir)))
