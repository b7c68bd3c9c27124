"""The largest value before each row, in arrival order."""

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.arrival import max_before


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([(0, None), (1, 5), (2, 3), (10, 9), (11, None), (50_000, 1), (None, 99)], "n long, v long")


def judged(rows):
    return max_before(rows, F.col("v"), [F.col("n")], F.floor(F.col("n") / 10))


def test_largest_before(rows):
    placed = rows.where(F.col("n").isNotNull())
    assert {r["n"]: r["seen_max"] for r in judged(placed).collect()} == {0: None, 1: None, 2: 5, 10: 5, 11: 9, 50_000: 9}
    # A row without a place in the order counts as the first, but is not returned.
    assert {r["n"]: r["seen_max"] for r in judged(rows).collect()} == dict.fromkeys([0, 1, 2, 10, 11, 50_000], 99)
    assert judged(rows.limit(0)).count() == 0


def test_chunk_table_is_computed_once(spark, rows):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows reuse in the plan
    try:
        plan = judged(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Scan ExistingRDD") == 2  # for the rows and for the table
