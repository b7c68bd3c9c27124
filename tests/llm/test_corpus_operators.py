"""Each operator against a plain version of itself, on small made-up rows."""

import itertools
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from trafficlens.llm import hilbert_shards as curve
from trafficlens.llm import packing, toxicity
from trafficlens.llm.fingerprints import changed_paragraphs, fingerprint, fingerprint_likeness
from trafficlens.llm.hash_forest import nearest_vectors
from trafficlens.llm.html_text import main_text, main_texts
from trafficlens.llm.line_chunks import drop_repeated_chunks, line_chunks
from trafficlens.llm.mixing import capped_targets, mix_sources, route_quotas
from trafficlens.llm.packing import pack_documents
from trafficlens.llm.substring_dedup import drop_repeated_passages
from trafficlens.llm.toxicity import fit_toxicity

ODD_TEXTS = [None, "", " \n\t ", "one", "x " * 3000, "é ß 漢字\n\n", "a\x1cb c"]


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


def test_curve_steps_to_neighbours():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        positions, states = curve.curve_steps(dims)
        places = {}
        for cell in np.ndindex(*[1 << bits] * dims):
            place = state = 0
            for bit in reversed(range(bits)):
                at = state * (1 << dims) + sum((x >> bit & 1) << k for k, x in enumerate(cell))
                place, state = place * (1 << dims) + positions[at], states[at]
            places[place] = np.array(cell)
        line = [places[i] for i in range(len(places))]
        assert all(abs(a - b).sum() == 1 for a, b in zip(line, line[1:]))


def test_shards_differ_by_one_row(spark):
    rows = [(i if i % 9 else None, f"src{i % 3}" if i % 5 else None, i * i % 97) for i in range(101)] + [(1, "src1", 1)] * 3
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = curve.hilbert_shards(df, ["source", "size"], 7).collect()
    assert len(got) == len(rows)
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert curve.hilbert_shards(df.limit(0), ["source", "size"], 7).count() == 0


def test_flow_uses_fresh_words_before_repeats():
    # The first source can only be served by what it shares with the second.
    assert route_quotas([([0, 1], 100), ([1], 100)], [100, 100], 2) == [100, 100]
    assert route_quotas([([0], 50), ([0, 1], 50)], [120, 40], 2) == [80, 80] or \
        sum(route_quotas([([0], 50), ([0, 1], 50)], [120, 40], 2)) == 160
    assert capped_targets([10, 100], [1, 1], 110, 2) == [20.0, 90.0]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice(["a", "b", None])], rng.choice([0, 5, 40, 300, None])) for i in range(400)] + [(None, None, 7)]
    df = spark.createDataFrame(rows, "doc_id long, names array<string>, size long")
    got = mix_sources(df, "doc_id", "names", "size", weights=[3, 1, 2]).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * (r["size"] or 0) for r in got)
    for name in ("a", "b", None):
        own = [r for r in got if (r.names or [None]) == [name]]
        assert abs(sum(r.taken for r in own) - own[0].target[0]) <= 1
    assert mix_sources(df.limit(0), "doc_id", "names", "size").count() == 0


def test_forest_finds_most_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((3000, 16))
    rows[7] = rows[1400] = rows[5]
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    bad = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (None, [1.0] * 16), (9003, [None] * 16)]
    df = spark.createDataFrame(data + bad, "vec_id long, v array<double>")
    got = nearest_vectors(df, df.where("vec_id % 50 = 5 OR vec_id > 8999"), "vec_id", "v", shard_rows=1000).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.id)
        assert r.score == pytest.approx(np.linalg.norm(rows[r.query_id] - rows[r.id]))
    hits = 0
    for q in range(5, 3000, 50):
        far = np.linalg.norm(rows - rows[q], axis=1)
        far[q] = np.inf
        hits += len(set(np.argsort(far, kind="stable")[:10]) & set(found[q]))
    assert set(found) == set(range(5, 3000, 50)) and hits >= 0.9 * 600
    assert found[5][:2] == [7, 1400]


def test_repeated_rows_are_one_neighbour(spark):
    rows = np.random.default_rng(4).standard_normal((60, 8)).tolist()
    df = spark.createDataFrame([*enumerate(rows), *enumerate(rows[:30]), (3, rows[50])], "vec_id long, v array<double>")
    got = nearest_vectors(df, df.where("vec_id < 4"), "vec_id", "v").orderBy("query_id", "rank").collect()
    for q in range(3):
        far = np.linalg.norm(np.array(rows) - rows[q], axis=1)
        far[3] = min(far[3], far[50])
        assert [r.id for r in got if r.query_id == q] == [i for i in np.argsort(far, kind="stable") if i != q][:10]
    assert len({r.id for r in got if r.query_id == 3}) == 10 and len(got) == 40
    assert nearest_vectors(df.limit(0), df, "vec_id", "v").count() == 0


# Made up for the test: a page whose parts are marked in different ways.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site</h2></header><div class="main-menu"><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></div>
<div class="story"><h1>Great &amp; small</h1><p>It rained, and  it\nrained. <b>All day<br>long.</b><p>Then, at last, the sun came out.
<div class="advert">Buy this now, it is cheap.</div><ul><li>First, a point.</li><li>Then, another.</li></ul></div>
<section id="comments"><p>I liked this, thank you. Well done!</p></section><form>Sign up, it is free.</form>
<div class="cookie-notice"><p>We use cookies, as you know.</p></div><footer><p>All rights, reserved.</p></footer></body></html>"""


def test_page_text(spark):
    want = ("Great & small It rained, and it rained. All day long. Then, at last, the sun came out. "
            "First, a point. Then, another.")
    assert main_text(PAGE) == want
    assert main_text("plain &lt;text&gt;") == "plain <text>"
    for broken in ("", None, "<", "<p", "<div" * 50, "</p></p>", "<script>var a", "<!--", "<div>" * 3000):
        assert isinstance(main_text(broken), str)
    got = main_texts(spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: want, 2: ""}


def test_page_text_keeps_all_sections():
    # Made-up pages; one part of each article holds most of its text.
    long = " ".join(["The river rose again, and the bridge was closed."] * 30)
    short = "A short lead, with a comma."
    page = "<html><body><div class=menu><a href=/a>One</a></div>{}<footer>All rights, reserved.</footer></body></html>"
    sections = f"<h1>Floods</h1><div class=lead>{short}</div><div class=body><p>{long}</p></div><section><p>{short}</p></section>"
    for frame in ("article", "main"):
        assert main_text(page.format(f"<{frame}>{sections}</{frame}>")) == f"Floods {short} {long} {short}"
    for tag, inner in (("ul", f"<li>{long}</li>"), ("pre", long), ("blockquote", f"<p>{long}</p>")):
        for frame in ("article", "div"):
            html = page.format(f"<{frame}><p>{short}</p><{tag}>{inner}</{tag}><p>{short}</p></{frame}>")
            assert main_text(html) == f"{short} {long} {short}", (frame, tag)
    line = long[:480].strip()
    story = f"<div class=story><div class=one>{f'<p>{line}</p>' * 4}</div><div class=two><p>{line}</p></div></div>"
    assert main_text(page.format(story)) == " ".join([line] * 5)


def test_page_text_keeps_headings_without_an_article():
    # Made-up pages without an article element.
    long = " ".join(["The river rose again, and the bridge was closed."] * 30)
    menu = "<div id=x1><a href=/a>One</a> <a href=/b>Two</a></div>"
    assert main_text(f"<body>{menu}<h1>Floods</h1><div class=text><p>{long}</p></div></body>") == f"Floods {long}"
    story = f"<div><h1>Floods</h1><div class=lead>A short lead</div><div class=body>{long}</div></div>"
    assert main_text(f"<body>{menu}{story}<footer>All rights, reserved.</footer></body>") == f"Floods A short lead {long}"


def test_broken_pages_take_linear_time():
    for part in ("<a ", "<a b=\"", "<a b='", "<div>", "<p><div>", "<!", "<![", "<li><div>", "<a b=\"'", "</div ", "&lt", "<table><td>"):
        start = time.process_time()
        main_text(part * (100_000 // len(part)))
        assert time.process_time() - start < 3, part
    assert main_text("<p class=x\">It's here.</p><p title='a>b' id=c>1 < 2</p>") == "It's here. 1 < 2"


def test_repeated_chunks_keep_their_first_place(spark):
    rng = random.Random(4)
    lines = [" ".join(words(rng, 8)) for _ in range(60)]
    texts = ["\n".join(lines), "\n".join([*(" ".join(words(rng, 8)) for _ in range(9)), *lines]), "\n".join(lines[:1])]
    rows = list(enumerate([*texts, *ODD_TEXTS])) + [(None, texts[0])]
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in drop_repeated_chunks(df).collect()}
    assert all("\n".join(line_chunks(t or "")) == (t or "") for _, t in rows)
    assert got[0].text == texts[0] and got[2].text == texts[2] and got[None].text == texts[0]
    assert got[1].n_removed > 45 and got[1].text.split("\n")[:8] == texts[1].split("\n")[:8]
    assert all(got[i + 3].text == t for i, t in enumerate(ODD_TEXTS)) and got[0].key == "kept"


def test_short_repeated_passages_go_whole(spark):
    rng = random.Random(5)
    line = lambda: " ".join(words(rng, 8))
    rows, want = [], {}
    for i in range(60):
        shared = [line() for _ in range((2, 3, 5)[i % 3])]
        if i % 4 == 0:
            shared.insert(1, "")
        around = [[line() for _ in range(4)] for _ in range(4)]
        rows += [(i, "\n".join(around[0] + shared + around[1])), (100 + i, "\n".join(around[2] + shared + around[3]))]
        want |= {i: (rows[-2][1], 0), 100 + i: ("\n".join(around[2] + around[3]), len(shared))}
    one = line()
    # A single shared line stays, and a repeat never takes lines from its own first place.
    rows += [(200, f"{line()}\n{one}\n{line()}"), (201, f"{line()}\n{one}\n{line()}"), (202, "\n".join(["again"] * 5))]
    want |= {200: (rows[-3][1], 0), 201: (rows[-2][1], 0), 202: ("again\nagain", 3)}
    got = drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want


def test_passages_with_equal_digests_are_compared_as_text(spark):
    rng = random.Random(9)
    rows = [(i, "\n".join(" ".join(words(rng, 6)) for _ in range(8))) for i in range(120)]
    rows += [(200 + i, f"{text}\n{' '.join(words(rng, 6))}") for i, text in rows[::10]]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    # One byte has 256 values for about 1,000 different passages.
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_chunks(df, key_bytes=1).collect()}
    assert got == {i: (text, 0) if i < 200 else (text.split("\n")[-1], 8) for i, text in rows}


def plain_passages(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for s in range(len(own) - window + 1):
            run = tuple(own[s:s + window])
            if run in seen:
                gone[s:s + window] = [True] * window
            seen.add(run)
        out[i] = (len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode())
    return out


def test_repeated_passages_equal_plain_version(spark):
    rng = random.Random(6)
    shared = [words(rng, n) for n in (19, 20, 21, 70)]
    texts = list(ODD_TEXTS)
    for _ in range(40):
        parts = [p for _ in range(3) for p in (words(rng, rng.randint(0, 30)), rng.choice(shared)[rng.randint(0, 3):])]
        texts.append(rng.choice([" ", "\n"]).join(w for p in parts for w in p))
    rows = list(enumerate(texts))
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == plain_passages(rows, 20)


def test_fingerprints(spark):
    rng = random.Random(8)
    lines = [" ".join(words(rng, 12)) for _ in range(30)]
    edited = [*lines[:11], "something else entirely, made new", *lines[12:]]
    texts = ["\n".join(lines), "\n".join(edited), "\n".join(lines), *ODD_TEXTS]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", fingerprint("text").alias("f"))
    prints = [r.f for r in sorted(df.collect())]
    assert prints[0] == prints[2] and prints[3] == prints[4] and len(set(prints)) == len(set(texts)) - 1
    assert changed_paragraphs(prints[0], prints[1]) == [11]
    assert 0.9 < fingerprint_likeness(prints[0], prints[1]) < 1 == fingerprint_likeness(prints[0], prints[2])
    assert fingerprint_likeness(prints[0], prints[7]) < 0.1


def test_toxicity_sees_through_spelling(spark):
    # Made-up prose; "grumblefist" stands for an insult.
    rng = random.Random(9)
    prose = lambda: words(rng, 40, "aeioulnrst")
    docs = [(i, " ".join([*prose(), *(["grumblefist"] if i % 4 == 0 else [])])) for i in range(400)]
    tests = ["grumblefist", "Grumblefist!!", "grumb1ef1st", "g r u m b l e f i s t", "grumblefiiiist", "gr.um.ble.fi.st"]
    asked = [(1000 + i, " ".join([*prose(), t, *prose()])) for i, t in enumerate(tests)]
    clean = [(2000 + i, " ".join(prose())) for i in range(20)] + [(3000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    table = spark.createDataFrame(docs + asked + clean, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in fit_toxicity(table, labels).score(table).collect()}
    assert all(scores[i] > 0.6 for i, _ in asked), [scores[i] for i, _ in asked]
    assert all(0 <= scores[i] < 0.4 for i, _ in clean)


@pytest.mark.parametrize("matrix_docs", [0, packing.MATRIX_DOCS])
def test_long_texts_find_related_ones(monkeypatch, matrix_docs):
    monkeypatch.setattr(packing, "MATRIX_DOCS", matrix_docs)
    rng = np.random.default_rng(12)
    # Every text has 200 words of its own and some of 300 common ones; each ten texts share 15 words of a topic.
    texts = [np.unique([*range(1000 + 200 * i, 1200 + 200 * i), *range(400 + 15 * (i // 10), 415 + 15 * (i // 10)),
                        *rng.integers(0, 300, 60)]) for i in range(100)]
    times = [rng.integers(1, 5, len(t)) for t in texts]
    lengths = np.array([t.sum() for t in times])
    seen = np.bincount(np.concatenate(texts))
    idf = np.log1p((100 - seen + 0.5) / (seen + 0.5))
    index = packing.Bm25Index([(t << 6 | n).astype(np.uint32) for t, n in zip(texts, times)], lengths, lengths.mean(), idf)
    for seed in range(0, 100, 7):
        used = np.arange(100) == seed
        scores = [sum(idf[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * lengths[i] / lengths.mean()))
                      for t, n in zip(texts[i], times[i]) if t in texts[seed]) for i in range(100)]
        got = index.neighbours(seed, used).tolist()
        assert {i // 10 for i in got[:9]} == {seed // 10}
        assert np.allclose(np.array(scores)[got], sorted((s for i, s in enumerate(scores) if i != seed), reverse=True), rtol=1e-4)


def test_toxicity_finds_where_spaced_words_begin(spark):
    # Made-up chatter with two insults in the labelled texts.
    rng = random.Random(11)
    common = ("you are a an the and to of in it is was that this for on with he she they we have had not but at by from "
              "some time day good man woman house morning radio music garden water people never always idea ion").split()
    chat = lambda n: " ".join(rng.choice(common) for _ in range(n))
    docs = [(i, f"{chat(30)} you {('idiot', 'moron')[i % 8 // 4]} {chat(5)}" if i % 4 == 0 else chat(36)) for i in range(800)]
    asked = ["you are a m o r o n", "y o u i d i o t", "id iot", "you are an id iot.", "he is a mor on", "1 d 1 0 t", "i d i o o o t",
             "you_are_an_idiot_and_" + "_".join(common), "y o u a r e s u c h a n i d i o t"]
    clean = ["you are a m a n", "g o o d m o r n i n g", "it is in the gar den", "he had an idea", "a b c"]
    table = spark.createDataFrame(docs + [(1000 + i, t) for i, t in enumerate(asked + clean)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scores = {r.text: r.score for r in fit_toxicity(table, labels).score(table.where("doc_id >= 1000")).collect()}
    missed = [t for t in asked if scores[t] <= 0.6] + [t for t in clean if scores[t] >= 0.4]
    assert not missed


def test_long_runs_are_restored_in_linear_time():
    letters = np.log(np.random.default_rng(1).dirichlet(np.ones(28), (28, 28))).tolist()
    known = toxicity.StemWeights({"idiot": 0.9}, letters)
    for text in ("1 " * 20_000, "1" * 20_000, "a1" * 10_000, "a 1 " * 5_000, "a_" * 10_000):
        start = time.process_time()
        assert 0 <= toxicity.text_score(text, known, 0.1) <= 1
        assert time.process_time() - start < 3, text[:5]


def test_restored_words_equal_a_search_of_all_readings():
    letters = np.log(np.random.default_rng(2).dirichlet(np.ones(28), (28, 28))).tolist()

    def score(word):
        line = [0, 0, *(0 if c == " " else ord(c) - 96 for c in word), 0]
        return sum(letters[a][b][c] for a, b, c in zip(line, line[1:], line[2:]))

    for token in ("h3l1o", "a.b4d", "ab cd e", "b66a1", "be3f"):
        options = [[(c, 0.0)] if c.isalpha() else
                   [*((x, toxicity.SWAP) for x in toxicity.LOOKALIKES[c]), ("", toxicity.DROP_SIGN)] if c in toxicity.LOOKALIKES
                   else [(" ", 0.0), ("", 0.0 if c == " " else toxicity.DROP_SEPARATOR)] for c in token]
        for at in range(1, len(token)):
            if token[at] == token[at - 1]:
                options[at].append(("", toxicity.DROP_REPEAT))
        readings = [("".join(c for c, _ in way), sum(cost for _, cost in way)) for way in itertools.product(*options)]
        best = max(readings, key=lambda reading: score(reading[0]) + reading[1])[0]
        assert toxicity.restore(token, letters) == best


def test_packing_is_an_exact_round_trip(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(10)
    texts = [*ODD_TEXTS, *(" ".join(words(rng, rng.randint(1, 400))) for _ in range(60))]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 2, window=256,
                         shard_docs=30).collect()
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted((r for r in got if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    fill = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256 and sum(v < 224 for v in fill.values()) <= 3


def test_word_ids_are_looked_up_once_for_many_texts(monkeypatch):
    """A model made up for the test, of single letters."""
    import json
    from types import SimpleNamespace

    model = json.dumps({"version": "1.0", "added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "Whitespace"},
                        "post_processor": None, "decoder": None, "truncation": None, "padding": None,
                        "model": {"type": "BPE", "vocab": {c: i for i, c in enumerate("abcdefgh")}, "merges": []}})
    blocks = []
    encode = packing.WordIds.encode
    monkeypatch.setattr(packing.WordIds, "encode", lambda self, words: blocks.append(words) or encode(self, words))
    texts = ["abc de " * 20_000, "", "fgh abc " * 20_000, "de " * 60_000]
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(texts)], ["id", "text"])
    got = pa.Table.from_batches(list(packing._measure(SimpleNamespace(value=model), 2)(iter([batch]))))
    assert got.column("tokens").to_pylist() == [100_001, 1, 120_001, 120_001]
    assert len(blocks) == 1
