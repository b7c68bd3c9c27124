"""Client behaviour over HTTP traffic: automation scores, behaviour clusters
and unusual traffic windows.

Features are computed per client (the request's source address without its
port) with grouped aggregations and chunked per-client sequences, so a busy
monitor or crawler is spread over many tasks. Clustering uses Spark ML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_SECOND, utc_hour
from ..functions.urls import host_of_address
from ..operators.sequences import with_previous
from ..operators.windows import tumbling_end
from ..session import scratch_path
from .http import client_chunk, client_requests, exchange_sides, records

# User agents of scripts, crawlers and monitors (case-insensitive).
AUTOMATED_AGENT = r"(?i)(bot|crawl|spider|slurp|probe|monitor|curl|wget|python|httpclient|java/|go-http|headless|okhttp|scrapy)"
CLUSTERS = 3
ANOMALY_WINDOW_S = 10
ANOMALY_Z = 4.0
ANOMALY_MIN_REQUESTS = 5
ERROR_JUMP = 0.5
ERROR_MIN = 3


def client_features(recs: DataFrame) -> DataFrame:
    """Per client: volume, timing regularity, agents, path concentration, errors."""
    reqs = client_requests(recs)
    gaps = with_previous(reqs, ["client"], [F.col("event_ts"), F.col("record_id")], ["event_ts"],
                         chunk=client_chunk())
    gap_s = (F.unix_micros("event_ts") - F.unix_micros("prev1_event_ts")) / F.lit(float(MICROS_PER_SECOND))
    timing = (gaps.groupBy("client")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.avg(gap_s).alias("mean_gap_s"), F.stddev_pop(gap_s).alias("std_gap_s"),
                   F.count_distinct(utc_hour(F.col("event_ts"))).alias("active_hours"),
                   F.count_distinct("user_agent").alias("distinct_agents"),
                   F.avg(F.coalesce(F.col("user_agent").rlike(AUTOMATED_AGENT), F.lit(False))
                         .cast("double")).alias("agent_share"),
                   F.count_distinct("url").alias("distinct_urls")))
    per_url = reqs.groupBy("client", "url").agg(F.count(F.lit(1)).alias("_n"))
    top = per_url.groupBy("client").agg(F.max("_n").alias("_top"))
    req_side, resp_side = exchange_sides(recs)
    answered = (req_side.select("seq", host_of_address(F.col("src")).alias("client"))
                .join(resp_side.select("seq", "status_code"), "seq")
                .groupBy("client")
                .agg(F.avg((F.col("status_code") >= 400).cast("double")).alias("error_share")))
    feats = timing.join(top, "client").join(answered, "client", "left")
    cv = F.when(F.col("mean_gap_s") > 0, F.col("std_gap_s") / F.col("mean_gap_s"))
    return feats.select(
        "client", "requests", "active_hours", "distinct_agents", "distinct_urls",
        (F.col("requests") / F.greatest(F.col("active_hours"), F.lit(1))).alias("requests_per_hour"),
        F.coalesce(cv, F.lit(0.0)).alias("gap_cv"), "agent_share",
        (F.col("_top") / F.col("requests")).alias("top_url_share"),
        F.coalesce("error_share", F.lit(0.0)).alias("error_share"))


def bot_scores(feats: DataFrame) -> DataFrame:
    """Likelihood that a client's traffic is automated, in [0, 1].

    Automated clients announce script or crawler agents, send at regular
    intervals (low variation of gaps), keep hitting a few paths, and send
    many requests per active hour. Each sign adds to a logistic score.
    """
    regular = F.greatest(F.lit(0.0), F.lit(1.0) - F.least(F.col("gap_cv"), F.lit(1.0)))
    volume = F.log10(F.col("requests_per_hour") + 1)
    z = (F.lit(-3.0) + F.lit(3.0) * F.col("agent_share") + F.lit(2.0) * regular
         + F.lit(1.5) * F.col("top_url_share") + F.lit(1.0) * volume
         + F.when(F.col("requests") < 5, F.lit(-1.0)).otherwise(F.lit(0.0)))
    return feats.withColumn("bot_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def bot_client_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every client with its behaviour features and automation score."""
    return bot_scores(client_features(records(spark, base_dir)))


def client_behavior_clusters(spark: SparkSession, base_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Clients grouped by request rate, URL mix, agents and error share (k-means)."""
    return behavior_clusters(client_features(records(spark, base_dir)), k)


def behavior_clusters(client_feats: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Cluster the clients of :func:`client_features`.

    Scaling, clustering and the result each read the features, so these are
    worked out once and kept in the scratch folder.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    spark, path = client_feats.sparkSession, scratch_path(client_feats.sparkSession, "client-features")
    client_feats.write.parquet(path)
    feats = spark.read.schema(client_feats.schema).parquet(path).withColumn(
        "log_rate", F.log10(F.col("requests_per_hour") + 1)).withColumn(
        "url_variety", F.col("distinct_urls") / F.col("requests"))
    cols = ["log_rate", "url_variety", "agent_share", "error_share", "gap_cv", "top_url_share"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=7, featuresCol="_features", predictionCol="cluster"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("client", F.col("cluster").cast("int").alias("cluster"),
                                         "requests", *cols)


def traffic_anomaly_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 s windows whose volume or error share is unusual for the URL and hour of day.

    See :func:`unusual_windows` for the rule.
    """
    req, resp = exchange_sides(records(spark, base_dir))
    rows = (req.where(F.col("url").isNotNull() & F.col("event_ts").isNotNull())
            .join(resp.select("seq", "status_code"), "seq", "left")
            .withColumn("is_error", F.coalesce(F.col("status_code") >= 400, F.lit(False))))
    windows = (rows.groupBy("url", tumbling_end(F.col("event_ts"), ANOMALY_WINDOW_S).alias("window_end"))
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count(F.when(F.col("is_error"), 1)).alias("errors")))
    return unusual_windows(windows)


def unusual_windows(windows: DataFrame) -> DataFrame:
    """Windows (``url``, ``window_end``, ``requests``, ``errors``) that stand out.

    The baseline per URL and hour of day (UTC) is the mean and spread of the
    URL's non-empty windows at that hour over all days, and their error share.
    A window is flagged when its volume is ``ANOMALY_Z`` deviations above the
    mean (and at least ``ANOMALY_MIN_REQUESTS``), or when its error share
    exceeds the usual one by ``ERROR_JUMP`` with ``ERROR_MIN`` errors.
    """
    start_s = F.unix_seconds("window_end") - F.lit(ANOMALY_WINDOW_S)
    windows = windows.withColumn("hod", F.floor(F.pmod(start_s, F.lit(86400)) / 3600))
    usual = windows.groupBy("url", "hod").agg(F.avg("requests").alias("mean"), F.stddev_pop("requests").alias("std"),
                                              (F.sum("errors") / F.sum("requests")).alias("usual_error_share"))
    scored = (windows.join(usual, ["url", "hod"])
              .withColumn("volume_z", F.when(F.col("std") > 0, (F.col("requests") - F.col("mean")) / F.col("std"))
                          .otherwise(F.lit(0.0)))
              .withColumn("error_share", F.col("errors") / F.col("requests")))
    volume = (F.col("volume_z") >= ANOMALY_Z) & (F.col("requests") >= ANOMALY_MIN_REQUESTS)
    errs = ((F.col("error_share") - F.col("usual_error_share")) >= ERROR_JUMP) & (F.col("errors") >= ERROR_MIN)
    reason = (F.when(volume & errs, F.lit("both")).when(volume, F.lit("volume"))
              .when(errs, F.lit("errors")))
    return (scored.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("window_end", "url", "requests", "errors", "volume_z", "error_share",
                    "usual_error_share", "reason"))
