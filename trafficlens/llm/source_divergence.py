"""How far the word use of each source lies from that of its language.

Terms are maximal runs of ASCII letters and non-ASCII characters, with A-Z
folded. They are counted in packed form: a term of up to 8 bytes is one 64-bit
word, one of up to 16 bytes two words, both sorted by radix; longer terms are
byte strings, sorted apart for each range of lengths. Sorting brings equal
terms together, so counting them is counting runs. Spark adds up the counts of
all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import kept
from .text_arrays import text_blocks

BLOCK_BYTES = 1 << 22
CELLS_IN_SLICE = 1 << 22
SCALE = 1_000_000_000
_COUNTS = "lang string, source string, term string, n long, docs long"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[*range(65), *range(91, 97), *range(123, 128)]] = 0
_FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)


def radix_order(words: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Sort ``order`` by the given 64-bit words, the most significant first.

    Equal items keep their order. Each pass sorts by 16 bits.
    """
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word[order] >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit, kind="stable")]
    return order


def _strings(rows: np.ndarray) -> pa.Array:
    """Strings from rows of bytes that are padded with zeros."""
    inside = rows != 0
    ends = np.concatenate(([0], np.cumsum(inside.sum(axis=1)))).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(ends), pa.py_buffer(rows[inside].tobytes()))
    return text.cast(pa.string())


def _runs(changed: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """First item, group, length and number of documents of each run.

    ``changed`` tells which sorted items differ in their term from the item before.
    """
    first = np.flatnonzero(changed | np.concatenate(([True], group[1:] != group[:-1])))
    new_doc = np.concatenate(([True], doc[1:] != doc[:-1]))
    new_doc[first] = True
    return first, group[first], np.diff(np.append(first, len(doc))), np.add.reduceat(new_doc.astype(np.int64), first)


def count_block(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Count the terms of the texts ``data[bounds[i]:bounds[i + 1]]`` for each group.

    Yields terms, groups, occurrences and numbers of texts, one batch per
    range of term lengths.
    """
    n = len(data)
    text = np.zeros(n + 16, np.uint8)
    text[:n] = _FOLDED[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = text[:n] != 0
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = closes[cuts] = True
    starts = np.flatnonzero(opens)
    lengths = np.flatnonzero(closes) - starts
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))
    group_of = group[doc].astype(np.uint64)
    eight = np.ndarray((n + 9,), ">u8", text, 0, (1,))
    width = np.maximum(np.ceil(np.log2(np.maximum(lengths, 1))).astype(int), 3)
    for size in np.unique(width):
        at = np.flatnonzero(width == size)
        order = radix_order([group_of[at]], np.arange(len(at)))
        if size <= 4:
            parts = [eight[starts[at] + 8 * k].astype(np.uint64) & _FIRST_BYTES[np.clip(lengths[at] - 8 * k, 0, 8)]
                     for k in range(1 << size - 3)]
            order = radix_order(parts, order)
            rows = np.stack([p[order] for p in parts], axis=1)
            changed = np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))
        else:
            long = np.array([text[s:s + k].tobytes() for s, k in zip(starts[at], lengths[at])], f"S{1 << size}")
            rows = long[order]
            again = np.argsort(rows, kind="stable")
            order, rows = order[again], rows[again]
            changed = np.concatenate(([True], rows[1:] != rows[:-1]))
        first, groups, times, docs = _runs(changed, group[doc[at[order]]], doc[at[order]])
        found = rows[first].astype(">u8") if size <= 4 else rows[first]
        yield _strings(found.view(np.uint8).reshape(len(first), 1 << size)), groups, times, docs


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (pc.dictionary_encode(batch.column(c)) for c in ("lang", "source"))
        pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        _, sample, group = np.unique(pair, return_index=True, return_inverse=True)
        for low, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
            for terms, groups, times, docs in count_block(data, bounds, group[low:low + len(bounds) - 1]):
                rows = pa.array(sample[groups])
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(rows), batch.column("source").take(rows), terms,
                                                  pa.array(times, pa.int64()), pa.array(docs, pa.int64())],
                                                 ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term, n and lang_n of the terms in ``min_docs`` documents of a language."""
    found = docs.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")
    return (found.withColumns({"docs": F.sum("docs").over(same_term), "lang_n": F.sum("n").over(same_term)})
            .where(F.col("docs") >= min_docs).drop("docs"))


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of all kept terms in billionths, in exact arithmetic."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * ({count} + 5)) div nullif({total} + 5 * n_terms, 0)")


def _pair_distances(key: tuple, rows: pa.Table) -> pa.Table:
    """Sum of differences between each two sources over the terms of one slice.

    A row without a term holds the share of every term that its source lacks.
    """
    source = pc.dictionary_encode(rows["source"].combine_chunks())
    term = pc.dictionary_encode(rows["term"].combine_chunks())
    share = rows["share"].to_numpy()
    s, t = source.indices.to_numpy(), pc.fill_null(term.indices, -1).to_numpy()
    absent = np.zeros(len(source.dictionary), np.int64)
    absent[s[t < 0]] = share[t < 0]
    shares = np.repeat(absent[:, None], len(term.dictionary), axis=1)
    shares[s[t >= 0], t[t >= 0]] = share[t >= 0]
    n = len(shares)
    sums = np.array([np.abs(shares - row).sum(axis=1) for row in shares], np.int64).reshape(n, n)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    names = source.dictionary
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": sums[a, b]})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the term shares of all sources of a language.

    Only terms in at least ``min_docs`` documents of the language count; every
    row is a document, repeated ones too. A term's share in a group is
    ``1 + floor(10**9 * (count + 5) / (N + 5 * V))`` for its V kept terms with N
    occurrences. Returns lang, source, part, item, value, rank:

    - part ``pair``: the distance to every other source of the language, summed
      over all kept terms (0 if there are none);
    - part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by the difference of the shares.

    Null languages, sources and texts count as empty ones. An empty table gives
    an empty result. Other columns are left out.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = kept(term_counts(docs, min_docs), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    sources = docs.select("lang", "source").distinct()
    n_slices = F.ceil(F.col("n_terms") * F.col("n_sources") / CELLS_IN_SLICE)
    groups = kept(
        sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .join(sources.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang")
        .na.fill(0, ["total", "n_terms", "lang_total"])
        .select("lang", "source", "total", "n_terms", "lang_total", F.greatest(n_slices, F.lit(1)).cast("int").alias("n_slices"),
                F.coalesce(_share("0", "total"), F.lit(0)).alias("absent")), "term-totals")

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"),
        F.pmod(F.xxhash64("term"), "n_slices").cast("int").alias("slice"))
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    cells = shares.select("lang", "slice", "source", "term", "share").unionByName(groups.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"), "source",
        F.lit(None).cast("string").alias("term"), F.col("absent").alias("share")))
    pairs = (cells.groupBy("lang", "slice").applyInArrow(_pair_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(by_value))
            .unionByName(terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)))
