"""Removal of long word passages that occur earlier in a corpus.

Every run of ``window`` words is judged on the input: if the same words start
earlier (in a document of smaller id or earlier in the same one), all its words
go, so a repeated passage disappears from every place but its first.

Comparing all runs of all documents would move the corpus many times over. Two
equal runs contain the same short word sequence of smallest hash, their anchor,
and neighbouring runs mostly share one. Anchors are therefore counted first, and
only runs whose anchor occurs in several documents are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import id_and_text, kept
from .text_arrays import Words, distinct, hash_words, shingles, text_blocks

ANCHOR_WORDS = 8


def runs_and_anchors(words: Words, i: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of text ``i`` in order, and the anchor of each."""
    if words.first[i + 1] - words.first[i] < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    short = min(ANCHOR_WORDS, window)
    grams = shingles(words, i, short)
    # The smallest of each span, by doubling the spans already compared.
    span, low = 1, grams
    while span < window - short + 1:
        step = min(span, window - short + 1 - span)
        low = np.minimum(low[:len(low) - step], low[step:])
        span += step
    return shingles(words, i, window), low


def _mapper(window: int, wanted: bool):
    """Arrow mapper from texts to their anchors, or to the runs at wanted anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, bounds in text_blocks(batch.column("text")):
                words, out = hash_words(data, bounds), []
                for i in range(len(bounds) - 1):
                    runs, anchors = runs_and_anchors(words, i, window)
                    if wanted:
                        known = np.sort(batch.column("keys")[low + i].values.to_numpy().view(np.uint64))
                        at = np.minimum(np.searchsorted(known, anchors), len(known) - 1)
                        anchors = runs[known[at] == anchors]
                    out.append(distinct(anchors).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, len(out)),
                                                  pa.array(out, pa.list_(pa.int64()))], ["id", "keys"])
    return run


def _keep_words(window: int):
    """Arrow mapper from texts and the runs that earlier documents have to what stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, bounds in text_blocks(batch.column("text")):
                words, rows = hash_words(data, bounds), []
                raw = data.tobytes()
                for i, (first, last) in enumerate(zip(words.first, words.first[1:])):
                    runs, _ = runs_and_anchors(words, i, window)
                    gone = np.ones(len(runs), bool)
                    gone[np.unique(runs, return_index=True)[1]] = False
                    keys = batch.column("keys")[low + i]
                    if keys.is_valid:
                        gone |= np.isin(runs, keys.values.to_numpy().view(np.uint64))
                    # A word is covered if one of the runs that start up to it is gone.
                    edge = np.zeros(last - first + 1, np.int64)
                    edge[:len(gone)] += gone
                    edge[window:window + len(gone)] -= gone[:len(edge) - window]
                    stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0) + first
                    text = b" ".join([raw[a:b] for a, b in zip(words.starts[stay].tolist(), words.ends[stay].tolist())])
                    rows.append((int(last - first), int(last - first - len(stay)), text.decode()))
                counts, removed, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, len(rows)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "text"])
    return run


def _in_several(keys: DataFrame) -> DataFrame:
    """Keys that occur in more than one document, with the smallest id."""
    return (keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .where("first < last").select("key", "first"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove words covered by a run of ``window`` words that starts earlier.

    Words are split at ASCII white space and compared as they are. Returns
    ``id_col``, ``n_words``, ``n_removed`` and ``text``, the words that stay
    joined by one space. A null text has no words. Rows with a null id lose
    only repeats within themselves; repeated rows of one id do not count
    against each other.
    """
    texts = id_and_text(docs, id_col, text_col)
    named = texts.where("id IS NOT NULL AND text IS NOT NULL")
    shape = "id long, keys array<long>"
    anchors = kept(named.mapInArrow(_mapper(window, False), shape), "anchors").select("id", F.explode("keys").alias("key"))
    wanted = anchors.join(_in_several(anchors), "key").groupBy("id").agg(F.collect_set("key").alias("keys"))
    runs = kept(named.join(wanted, "id").mapInArrow(_mapper(window, True), shape), "shared-runs")
    runs = runs.select("id", F.explode("keys").alias("key"))
    earlier = (runs.join(_in_several(runs), "key").where("id > first")
               .groupBy("id").agg(F.collect_set("key").alias("keys")))
    return (texts.join(earlier, "id", "left")
            .mapInArrow(_keep_words(window), "id long, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))
