import random

import numpy as np
import pytest

from trafficlens.llm.bucket_counts import BUCKETS
from trafficlens.llm.jaccard_join import common_keys, jaccard_groups, key_members, linked, set_keys, set_marks
from trafficlens.llm.tables import likely_rows


def brute_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if k else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in ids}


def made_up_texts(seed):
    """Copies with growing edits, texts that share one long passage, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one two three", "ONE two  three", "x " * 400]
    for size in (6, 9, 14, 25, 60, 300):
        base = [word() for _ in range(size)]
        for _ in range(9):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(max(1, size // 60)):
                base[rng.randrange(size)] = word()
            if rng.random() < 0.3:
                base.append(word())
    texts += [" ".join(passage + [word() for _ in range(rng.randint(1, 40))]) for _ in range(15)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    rows = made_up_texts(size)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, id string")
    got = jaccard_groups(docs, size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows, size, percent)
    assert len(got) == len(rows)


def test_null_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, "A b c d")], schema)
    got = sorted((r.doc_id or 0, r.component_id) for r in jaccard_groups(docs, size=3).collect())
    assert got == [(0, None), (3, 3), (7, 3), (7, 3)]
    assert jaccard_groups(spark.createDataFrame([], schema)).count() == 0


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        seen = rng.integers(0, 5, BUCKETS)
        for _ in range(3000):
            n = int(rng.integers(1, 200))
            union = np.sort(rng.integers(0, 2**63, n).astype(np.uint64))
            lost = rng.permutation(n)[:int(n * (100 - percent) / 100)]
            side = rng.random(len(lost)) < 0.5
            a, b = np.delete(union, lost[side]), np.delete(union, lost[~side])
            assert linked(a, b, percent)
            assert set(set_keys(a, percent, seen)) & set(set_keys(b, percent, seen))


def test_linked_sets_share_as_many_keys_as_each_needs():
    rng = np.random.default_rng(6)
    for percent in (60, 80, 90):
        seen = rng.integers(0, 5, BUCKETS)
        for _ in range(2000):
            union = np.sort(rng.integers(0, 2**63, int(rng.integers(1, 300))).astype(np.uint64))
            lost = rng.permutation(len(union))[:len(union) * (100 - percent) // 100]
            side = rng.random(len(lost)) < rng.choice([0, 0.5, 1])
            a, b = np.delete(union, lost[side]), np.delete(union, lost[~side])
            both = len(set(set_keys(a, percent, seen)) & set(set_keys(b, percent, seen)))
            assert both >= max(common_keys(len(a), percent), common_keys(len(b), percent))


def test_only_texts_with_many_common_keys_are_compared(spark):
    """Texts made up for the test: two near copies, and others that have single phrases in common."""
    rng = random.Random(3)
    base = [f"w{rng.random()}" for _ in range(200)]
    rows = [(1, base), (2, base[:-1] + ["end"])]
    for i in range(3, 30):
        words = [f"w{rng.random()}" for _ in range(200)]
        at = rng.randrange(190)
        words[at:at + 4] = base[at:at + 4]
        rows.append((i, words))
    texts = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "id long, text string")
    marks = texts.mapInArrow(set_marks(3, True, 90), "id long, n_shingles long, set long, needed long")
    assert {r.id for r in key_members(texts, marks, 3, 90, True).collect()} == {1, 2}


def test_likely_rows_hold_all_that_are_asked_for(spark):
    rows = spark.range(20000).selectExpr("id", "string(id) AS text")
    got = {r.id for r in likely_rows(rows, spark.range(0, 20000, 40)).collect()}
    assert set(range(0, 20000, 40)) <= got
    assert len(got) < 5000


def test_sets_give_up_frequent_keys_but_share_one_with_each_link(spark):
    """Near copies made up for the test: each has another word changed."""
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1:]])) for i in range(150)]
    texts = spark.createDataFrame(rows, "id long, text string")
    marks = texts.mapInArrow(set_marks(3, True, 90), "id long, n_shingles long, set long, needed long")
    keys = {i: set() for i in range(150)}
    for row in key_members(texts, marks, 3, 90, True).collect():
        keys[row.id].add(row.key)
    sent = len(set_keys(np.arange(148, dtype=np.uint64), 90, np.zeros(BUCKETS, np.int64)))
    assert max(map(len, keys.values())) <= sent - common_keys(148, 90) + 1
    assert all(keys[i] & keys[j] for i in keys for j in keys)


def test_likely_rows_and_the_others_are_all_rows(spark):
    rows, ids = spark.range(5000).selectExpr("id", "string(id) AS text"), spark.range(0, 5000, 70)
    both = likely_rows(rows, ids).union(likely_rows(rows, ids, others=True))
    assert sorted(r.id for r in both.collect()) == list(range(5000))
