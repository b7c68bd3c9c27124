"""Source divergence equals reference SQL, on the given tables and on made-up odd rows."""

import os
import random

import pytest

from compare import compare, duck
from trafficlens.llm import source_divergence as divergence
from trafficlens.llm.queries import source_term_divergence
from trafficlens.llm.queries_sql import SOURCE_TERM_DIVERGENCE


def differences(spark, base):
    con = duck(base)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet/*.parquet')"
                if os.path.isdir(f"{base}/documents.parquet") else
                f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    return compare(source_term_divergence(spark, base), con, SOURCE_TERM_DIVERGENCE)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, folder):
    assert not differences(spark, os.path.join(data_root, folder))


@pytest.mark.parametrize("cells", [1 << 22, 12])
def test_odd_rows(spark, tmp_path, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS_IN_SLICE", cells)
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 500)
    rng = random.Random(3)
    # Terms of all packed widths: up to 8, 16, 32 and 5000 bytes, some equal in their first 8 or 16.
    terms = ["a", "É", "éa", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "漢" * 9, "x" * 5000, "Ab", "aB", " "]
    rows = [(i, rng.choice(["en", "", None]), rng.choice(["s1", "s2", "", None, "é"]),
             rng.choice(["", " ", "1", "-"]).join(rng.choices(terms, k=rng.randint(0, 30))), 1) for i in range(400)]
    rows += [(1000, "xx", "only", None, 1), (1001, "yy", "a", "", 1), (1002, "yy", "b", "12 3", 1)] + [(7, "en", "s1", "Ab ab", 1)] * 40
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n long")
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert not differences(spark, str(tmp_path))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
