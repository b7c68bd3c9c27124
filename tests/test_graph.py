from pyspark.sql import functions as F

from trafficlens.operators.graph import component_roots, connected_components, pagerank


def test_a_long_chain_is_one_group_and_nothing_stays_cached(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    links = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("user"), F.col("id").alias("via"))
    groups = connected_components(spark, links.select("user").distinct(), links, "user", "via")
    assert [tuple(r) for r in groups.select("group_id", "group_size").distinct().collect()] == [(0, 1001)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_roots_ignore_loops_repeats_and_nulls(spark):
    rows = [(3, 3), (5, 4), (4, 5), (4, 2), (None, 1), (9, 8)]
    got = component_roots(spark, spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, got)) == [(4, 2), (5, 2), (9, 8)]


def test_pagerank_equals_dense_model(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("c", "d", 1)]
    got = {r.node: r["rank"] for r in pagerank(spark, spark.createDataFrame(edges, "s string, t string, w long"), "s", "t", "w").collect()}
    rank = dict.fromkeys("abcd", 0.25)
    for _ in range(300):
        new = {n: 0.15 / 4 + 0.85 * rank["d"] / 4 for n in rank}
        for s, t, w in edges:
            new[t] += 0.85 * rank[s] * w / sum(x for a, _, x in edges if a == s)
        rank = new
    assert all(abs(rank[n] - got[n]) < 1e-8 for n in rank)
