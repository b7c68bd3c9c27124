"""Packing documents into fixed windows next to related ones.

Documents are dealt into shards by the smallest hash of their terms, which
similar ones tend to share, and each shard gets a BM25 inverted index. A seed
document opens a window; the index returns its nearest unused neighbours, which fill the window
in turn. The last one is cut where the window ends and opens the next window
with its rest, so hardly any padding is left. Term statistics cover all
documents.

Documents are tokenized once. What stays of them is their length, their terms
and a running checksum every few tokens, from which the checksum of any piece
follows; cuts fall on those marks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bucket_counts import BUCKETS, bucket_counts
from .tables import id_and_text, kept
from .text_arrays import STEP, Words, hash_words, mix, text_blocks

MARK = 32
K1, B = 1.2, 0.75
COMMON = 20  # a term in more than one of so many documents is scored by matrix products
MATRIX_DOCS = 8192
BLOCK_BYTES = 1 << 20  # large blocks look up fewer words, as more of them repeat
CACHED_WORDS = 3_000_000
_tokenizers: dict[int, "WordIds"] = {}


class WordIds:
    """Token ids of words, remembered by the words' hashes while a worker lives."""

    def __init__(self, model: str) -> None:
        # Spark runs a worker per core; threads inside one would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ends = np.zeros(1 << 16, np.int64)  # of each slot's ids; the first slot is empty
        self.ids = np.empty(1 << 18, np.uint32)

    def _learn(self, hashes: list[int], words: list[str]) -> range:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count, used = len(self.slots) + 1, self.ends[len(self.slots)]
        ends = used + np.cumsum([len(ids) for ids in found])
        while count + len(words) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ends[count:count + len(words)] = ends
        self.ids[used:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1] - used))
        new = range(count, count + len(words))
        self.slots.update(zip(hashes, new))
        return new

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and where each text starts among them.

        The tokenizer must never join characters across white space.
        """
        if len(self.slots) > CACHED_WORDS:
            self.forget()
        order = np.argsort(words.hashes)
        ranked = words.hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)]
        names, one = ranked[new].tolist(), order[new]
        slots = np.fromiter(map(self.slots.get, names, repeat(0)), np.int64, len(names))
        missing = np.flatnonzero(slots == 0)
        if len(missing):
            raw = words.data.tobytes()
            slots[missing] = self._learn([names[i] for i in missing.tolist()],
                                         [raw[a:b].decode() for a, b in zip(words.starts[one[missing]].tolist(), words.ends[one[missing]].tolist())])
        slot = np.empty(len(order), np.int64)
        slot[order] = np.repeat(slots, np.diff(np.append(np.flatnonzero(new), len(order))))
        low = self.ends[slot - 1]
        length = self.ends[slot] - low
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(low - before[:-1], length) + np.arange(before[-1])]
        return ids, before[words.first]


def _word_ids(model: str) -> WordIds:
    key = hash(model)
    if key not in _tokenizers:
        _tokenizers[key] = WordIds(model)
    return _tokenizers[key]


def _terms(words: Words) -> tuple[list[bytes], np.ndarray]:
    """Term buckets of each text with how often they occur, and its topic."""
    texts = len(words.first) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(words.first))
    both = np.sort(owner << np.uint64(18) | words.hashes % np.uint64(BUCKETS))
    at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[:len(both)])
    times = np.minimum(np.diff(np.append(at, len(both))), 63).astype(np.uint32)
    owner, term = both[at] >> np.uint64(18), (both[at] % np.uint64(BUCKETS)).astype(np.uint32)
    bounds = np.searchsorted(owner, np.arange(texts + 1, dtype=np.uint64))
    topics = np.zeros(texts, np.int64)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        topics[full] = np.minimum.reduceat(mix((term + np.uint64(1)) * STEP), bounds[:-1][full]).view(np.int64)
    packed = term << np.uint32(6) | times
    return [packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], topics


def _measure(model, end_id: int):
    """Arrow mapper from texts to their lengths, checksums and terms."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(model.value)
        for batch in batches:
            for low, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                words = hash_words(data, bounds)
                ids, at = encoder.encode(words)
                tokens = [ids[a:b].astype("<u4").tobytes() + end for a, b in zip(at, at[1:])]
                sums = [list(accumulate((t[i:i + 4 * MARK] for i in range(0, len(t), 4 * MARK)),
                                        lambda crc, piece: zlib.crc32(piece, crc), initial=0)) for t in tokens]
                terms, topics = _terms(hash_words(data, bounds, lower=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(low, len(tokens)), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                     pa.array([np.array(s, "<u4").tobytes() for s in sums], pa.binary()),
                     pa.array(terms, pa.binary()), pa.array(topics, pa.int64())],
                    ["id", "tokens", "sums", "terms", "topic"])
    return run


def _term_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Term buckets of each text."""
    for terms in batch.column("terms"):
        yield np.frombuffer(terms.as_buffer(), np.uint32) >> 6


class Bm25Index:
    """Inverted index of one shard's documents.

    Nearly all postings belong to a few common terms. What those add to the
    score of every two documents is worked out at once, unless the shard is so
    large that this would need too much memory.
    """

    def __init__(self, terms: list[np.ndarray], lengths: np.ndarray, mean: float, idf: np.ndarray) -> None:
        packed = np.concatenate(terms) if terms else np.empty(0, np.uint32)
        self.first = np.cumsum([0, *map(len, terms)])
        doc = np.repeat(np.arange(len(terms)), np.diff(self.first))
        names, term, count = np.unique(packed >> 6, return_inverse=True, return_counts=True)
        times = (packed & 63).astype(float)
        norm = K1 * (1 - B + B * lengths[doc] / mean)
        weight = idf[names[term]] * times * (K1 + 1) / (times + norm)
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        # Where the postings of each document's terms begin, and how many are still to be looked up.
        begin, left = np.cumsum(count) - count, count.copy()
        self.shared = None
        if len(terms) <= MATRIX_DOCS:
            common = count * COMMON > len(terms)
            often = order[common[term[order]]]
            self.shared = self._products((np.cumsum(common) - 1)[term[often]], doc[often], weight[often], len(terms))
            left[common] = 0
        self.begin, self.left = begin[term], left[term]

    @staticmethod
    def _products(row: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int, step: int = 512) -> np.ndarray:
        """What common terms, numbered by ``row``, add to the score of each document for each seed."""
        total = np.zeros((docs, docs), np.float32)
        for low in range(0, int(row[-1]) + 1 if len(row) else 0, step):
            a, b = np.searchsorted(row, [low, low + step])
            weights = np.zeros((step, docs), np.float32)
            weights[row[a:b] - low, doc[a:b]] = weight[a:b]
            total += (weights > 0).astype(np.float32).T @ weights
        return total

    def neighbours(self, doc: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with one, the best by all its terms first."""
        own = slice(self.first[doc], self.first[doc + 1])
        left = self.left[own]
        ends = np.cumsum(left)
        at = np.repeat(self.begin[own] - ends + left, left) + np.arange(left.sum())
        scores = np.bincount(self.doc[at], self.weight[at], len(used))
        if self.shared is not None:
            scores = scores + self.shared[doc]
        scores[used] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(lengths: np.ndarray, index: Bm25Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut and order documents into windows: doc, start, length, window and offset."""
    used = np.zeros(len(lengths), bool)
    number, room, start = 0, window, 0
    queue: list[int] = []
    seed = 0
    doc = None
    while True:
        if doc is None:
            while queue and used[queue[-1]]:
                queue.pop()
            if not queue:
                while seed < len(lengths) and used[seed]:
                    seed += 1
                if seed == len(lengths):
                    return
                queue.append(seed)
            doc, start = queue.pop(), 0
            used[doc] = True
        rest = int(lengths[doc]) - start
        if room == window and rest <= window:
            # What follows should be close to what opens the window; a longer rest leaves no room for others.
            queue = index.neighbours(doc, used)[::-1].tolist()
        take = rest if rest <= room else room // MARK * MARK
        if take:
            yield doc, start, take, number, window - room
            start, room = start + take, room - take
        if take < rest:
            number, room = number + 1, window
        else:
            doc = None
            if not room:
                number, room = number + 1, window


def _crc_steps() -> list[list[int]]:
    """What a checksum becomes after 4 * 2**k zero bytes, for each of its bits."""
    step = [(zlib.crc32(bytes(4), 1 << bit) ^ zlib.crc32(bytes(4), 0)) for bit in range(32)]
    steps = [step]
    for _ in range(40):
        last = steps[-1]
        steps.append([_advance(value, last) for value in last])
    return steps


def _advance(crc: int, step: list[int]) -> int:
    out = 0
    while crc:
        low = crc & -crc
        out ^= step[low.bit_length() - 1]
        crc ^= low
    return out


def piece_crc(before: int, after: int, tokens: int, steps: list[list[int]]) -> int:
    """Checksum of a piece from the running ones before and after it."""
    k = 0
    while tokens and before:
        if tokens & 1:
            before = _advance(before, steps[k])
        tokens >>= 1
        k += 1
    return before ^ after


def _pack(window: int, mean: float, idf):
    """Arrow mapper from the documents of a shard to their packed pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        shard = pa.Table.from_batches(rows)
        lengths = shard.column("tokens").to_numpy()
        terms = [np.frombuffer(t.as_buffer(), np.uint32) for t in shard.column("terms")]
        sums = [np.frombuffer(s.as_buffer(), np.uint32) for s in shard.column("sums")]
        ids, steps = shard.column("id").to_pylist(), _crc_steps()
        first = TaskContext.get().partitionId() << 32
        out = []
        for doc, start, length, number, offset in fill_windows(lengths, Bm25Index(terms, lengths, mean, idf.value), window):
            crc = piece_crc(int(sums[doc][start // MARK]), int(sums[doc][-(-(start + length) // MARK)]), length, steps)
            out.append((ids[doc], start, length, crc, int(lengths[doc]), first + number, offset))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                         ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, shard_docs: int = 2000) -> DataFrame:
    """Place every token of every document into sequences of ``window`` tokens.

    A document is its text's ids by the tokenizer in ``tokenizer_file`` (read
    on the driver, without special tokens) and ``end_id``; a null text is
    empty. Each id lies in exactly one piece. Returns a row per piece:
    ``id_col``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless from 0). A sequence
    ends less than 32 tokens early where a document is cut, and once per shard
    of about ``shard_docs`` documents. Null ids and repeated rows are packed
    like others.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        model = context.broadcast(file.read())
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    measured = kept(texts.mapInArrow(_measure(model, end_id),
                                     "id long, tokens long, sums binary, terms binary, topic long"), "measured-documents")
    count, mean = measured.agg(F.count(F.lit(1)), F.avg("tokens")).first()
    seen = bucket_counts(measured.select("terms"), _term_buckets)
    idf = context.broadcast(np.log1p((count - seen + 0.5) / (seen + 0.5)))
    shards = max(1, -(-count // shard_docs))
    return (measured.repartitionByRange(shards, "topic", "id").sortWithinPartitions("topic", "id")
            .mapInArrow(_pack(window, mean or 1.0, idf), "id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                                         "sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
