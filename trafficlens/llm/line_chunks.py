"""Removal of multi-line passages that repeat across a corpus.

Lines are grouped into chunks whose boundaries depend only on the lines around
them: a rolling hash over line hashes picks them, so a line inserted above moves
no later boundary. A repeat may begin or end inside a chunk, so every two
neighbouring lines with text are compared too; where they overlap, they follow a
repeat line by line to its ends. Whatever of these an earlier document has is
removed; single lines stay, since short lines repeat for good reasons.

Digests find the passages that several documents seem to share. Only those are
then grouped by their text, so passages count as repeated when all their bytes
are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import kept

MIX = 0x9E3779B97F4A7C15
WORD = (1 << 64) - 1


def line_chunks(text: str, every: int = 3) -> list[str]:
    """Cut a text into chunks of whole lines; joined by line ends they give it back.

    A chunk ends after a line when the hash of it and the line before is
    divisible by ``every``, which is also the mean number of lines in a chunk.
    """
    chunks, held, before = [], [], 0
    for line in text.split("\n"):
        held.append(line)
        now = xxhash.xxh3_64_intdigest(line)
        if ((now * MIX + before & WORD) >> 32) % every == 0:
            chunks.append("\n".join(held))
            held = []
        before = now
    if held:
        chunks.append("\n".join(held))
    return chunks


def _key(passage: str, size: int) -> bytes:
    return blake2b(passage.encode(), digest_size=size).digest()


def _passages(text: str, every: int) -> tuple[list[str], list[tuple[int, int, str]]]:
    """Lines of a text, and its chunks and line pairs: first line, end and text.

    Blank lines between the two lines of a pair belong to it.
    """
    lines, spans, at = text.split("\n"), set(), 0
    for chunk in line_chunks(text, every):
        end = at + chunk.count("\n") + 1
        if end - at > 1 and not chunk.isspace():
            spans.add((at, end))
        at = end
    full = [i for i, line in enumerate(lines) if line and not line.isspace()]
    spans.update((i, j + 1) for i, j in zip(full, full[1:]))
    return lines, [(i, j, "\n".join(lines[i:j])) for i, j in sorted(spans)]


def _passage_keys(every: int, size: int):
    """Arrow mapper from texts to the different keys of their passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                own = {_key(passage, size) for _, _, passage in _passages(text, every)[1]}
                ids += [id_] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["id", "key"])
    return run


def _shared_passages(text_col: str, every: int, size: int):
    """Arrow mapper from texts and the keys they share to the passages of these keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("_drop_keys").is_valid())
            rows = []
            for id_, text, shared in zip(*(batch.column(c).to_pylist() for c in ("_drop_id", text_col, "_drop_keys"))):
                if text is not None:
                    own = {passage: _key(passage, size) for _, _, passage in _passages(text, every)[1]}
                    shared = set(shared)
                    rows += [(id_, key, passage) for passage, key in own.items() if key in shared]
            ids, keys, passages = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(passages, pa.string())], ["id", "key", "passage"])
    return run


def _without(text: str, drop: dict[bytes, set[str] | None], every: int, size: int) -> tuple[str, int, int]:
    """The text without the dropped passages and its own repeats, lines had and removed.

    ``drop`` has the keys of passages to drop, with their texts where others share the key.
    """
    lines, passages = _passages(text, every)
    keep, ends = [True] * len(lines), {}
    for start, end, passage in passages:
        gone = False
        if drop and (key := _key(passage, size)) in drop:
            gone = drop[key] is None or passage in drop[key]
        # A repeat that overlaps its first place would take lines from it.
        if gone or ends.setdefault(passage, end) <= start:
            keep[start:end] = [False] * (end - start)
    return "\n".join(line for line, stays in zip(lines, keep) if stays), len(lines), keep.count(False)


def _drops(found: list[dict] | None) -> dict[bytes, set[str] | None]:
    drop: dict[bytes, set[str] | None] = {}
    for row in found or ():
        if row["passage"] is None:
            drop[row["key"]] = None
        else:
            drop.setdefault(row["key"], set()).add(row["passage"])
    return drop


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", every: int = 3,
                         key_bytes: int = 8) -> DataFrame:
    """Remove passages of two or more lines that occur in a document of smaller id.

    Repeats inside one document go too. Keeps all rows and columns of ``docs``
    with the shortened text, and adds ``n_lines`` and ``n_removed``. A null
    text stays null with no lines. Rows with a null id lose only repeats
    within themselves and are no reason to remove a passage elsewhere. Repeated
    rows of one id count as one document. ``key_bytes`` is the length of the
    digests that bring passages together; the result does not depend on it.
    """
    # A clashing name in docs would be hidden by these, so the list travels under its own.
    pairs = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = pairs.mapInArrow(_passage_keys(every, key_bytes), "id long, key binary")
    several = marks.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = kept(marks.join(several.select("key"), "key").select("id", "key"), "shared-passage-keys")

    def with_list(lists: DataFrame) -> DataFrame:
        return docs.join(lists.withColumnRenamed("id", "_drop_id"), F.col(id_col).cast("long") == F.col("_drop_id"), "left")

    texts = with_list(shared.groupBy("id").agg(F.collect_set("key").alias("_drop_keys"))).mapInArrow(
        _shared_passages(text_col, every, key_bytes), "id long, key binary, passage string")
    # Nearly every key has one text. Only where it has more must the texts travel on to tell them apart.
    repeated = (texts.groupBy("key", "passage").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .groupBy("key").agg(F.collect_list(F.struct("first", "last", "passage")).alias("found"))
                .select("key", (F.size("found") > 1).alias("mixed"), F.inline("found")).where("first < last")
                .select("key", "first", F.when(F.col("mixed"), F.col("passage")).alias("passage")))
    joined = with_list(shared.join(repeated, "key").where("id > first").groupBy("id")
                       .agg(F.collect_set(F.struct("key", "passage")).alias("_drop_keys")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [("", 0, 0) if text is None else _without(text, _drops(found), every, key_bytes)
                    for text, found in zip(batch.column(text_col).to_pylist(), batch.column("_drop_keys").to_pylist())]
            texts, lines, removed = zip(*rows) if rows else ((), (), ())
            texts = [None if old is None else new for old, new in zip(batch.column(text_col).to_pylist(), texts)]
            new = {text_col: pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)

    names = [*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed"]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema} | {
        text_col: "string", "n_lines": "bigint", "n_removed": "bigint"}
    return joined.drop("_drop_id", *[c for c in ("n_lines", "n_removed") if c in docs.columns]).mapInArrow(
        cut, ", ".join(f"`{c}` {kinds[c]}" for c in names))
