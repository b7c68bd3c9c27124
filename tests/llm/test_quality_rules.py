"""Text measures against plain counting, and compression bands on made-up good and bad texts."""

import base64
import random
import re
from collections import Counter

import pytest

from trafficlens.llm import queries
from trafficlens.llm.quality_rules import text_quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    odd = [None, "", " \n\t ", "a", "a a", "a a a", "a a a a", "x\n\nx\n \n x\nx", "é 漢字   \x1c #|<", "a b c a b c", "\r\nab\r\nab\n"]
    made_up = [" ".join(rng.choice(["a", "b", "ç", "#1", "\n", "a\n", "b\t"]) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    return odd + made_up + ["w " * 200_000]


def test_counts_equal_plain_ones(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r.q)[:5] for r in rows.select("doc_id", text_quality("text").alias("q")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        assert got[i] == plain(text), text
    assert got[len(texts) - 1] == (200_000, 200_000, 0, 0, 200_000)


def test_bands_reject_repetitive_and_random_text(spark, tmp_path):
    rng = random.Random(5)
    syllables = "ka to mi re su lo van der ing tion ble pre con ment al is un ex por ti ga".split()
    lexicon = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)]
    prose = lambda n: " ".join(lexicon[int(3000 * rng.random() ** 3)] for _ in range(n))
    coded = lambda n: " ".join(re.findall(".{1,12}", base64.b64encode(rng.randbytes(n)).decode()))
    stuck = lambda n: "\n".join(f"Read more about item {i % 10} in the shop" for i in range(n))
    good = [prose(n) for n in (60, 100, 300, 1000, 5000, 40000)] + [prose(4000) + coded(2000)]
    bad = [coded(n) for n in (600, 3000, 60000)] + [stuck(n) for n in (100, 3000)] + [prose(4000) + coded(60000), None, "", "too short"]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {r.doc_id for r in queries.document_quality(spark, str(tmp_path)).where("kept").collect()}
    assert kept == set(range(len(good)))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_quality(spark, str(tmp_path)).collect() == []
