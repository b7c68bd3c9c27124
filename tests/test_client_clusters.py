"""Client clusters work out the features once, on made-up clients."""

from pyspark.sql import functions as F

from trafficlens.plans.behavior import behavior_clusters


def test_features_are_worked_out_once(spark, tmp_path):
    kind = F.col("id") % 3
    (spark.range(12).select(F.col("id").cast("string").alias("client"), F.lit(10).alias("requests"), (kind + 1).alias("distinct_urls"),
                            (10 * kind + 1.0).alias("requests_per_hour"), *((kind / 2).alias(c) for c in ("gap_cv", "agent_share", "top_url_share", "error_share")))
     .write.parquet(str(tmp_path / "features")))
    clusters = behavior_clusters(spark.read.parquet(str(tmp_path / "features")))
    assert not [f for f in clusters.inputFiles() if f"{tmp_path.name}/features" in f]
    assert len({(int(r.client) % 3, r.cluster) for r in clusters.collect()}) == 3
