"""Near-duplicate groups by the Jaccard similarity of word shingles.

Two texts link when the shingles they share are at least a given part of the
shingles that either has. The result is exact up to hash collisions, and no
step pairs up all members of a group of copies:

1. Texts with equal shingle sets collapse to one representative.
2. Each set emits its rarest shingles as keys, half as many again as it may
   lack in a linked set. Linked sets always share a good part of them, unrelated
   texts hardly any: a passage that many texts have is frequent and comes last.
   Sets that share too few keys with others drop out here, before any set is
   moved. As linked sets share several keys, each set can then give up its most
   frequent ones. Keys travel in packed blocks, not as a row each.
3. Within each key, every set is compared with a few leaders first, which
   settles groups of copies in linear work.
4. Where a key still joins sets of different groups, they meet in tiles of
   bounded size within one size band.

Tiles hold bitmap signatures, a sixteenth of the sets' size. Their bit counts
bound the overlap of a pair from above, and only pairs that can still link have
their sorted arrays intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from .bucket_counts import BUCKETS, bucket_counts
from .tables import id_and_text, kept, likely_rows
from .text_arrays import STEP, distinct, groups, hash_words, mix, shingles, text_blocks

TILE = 256
STAR_ROUNDS = 2
BLOCK_BITS = 12  # of a key name its block; the next 32 bits are sent
BLOCK_KEYS = 1 << 20


def _lacking(size: int, percent: int) -> int:
    """Most shingles that a set of this size has and a linked one has not."""
    return size - (percent * size + 99) // 100


def set_keys(values: np.ndarray, percent: int, seen: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set; linked sets have ``common_keys`` of them in common.

    ``seen`` counts shingles in buckets. Any counts keep links, as all sets are
    ordered alike; good ones keep unrelated sets apart.
    """
    lacking = _lacking(len(values), percent)
    last = lacking + lacking // 2
    count = np.minimum(seen[(values % np.uint64(BUCKETS)).astype(np.int64)], (1 << 24) - 1).astype(np.uint64)
    return values[np.argpartition(count << np.uint64(40) | values >> np.uint64(24), last)[:last + 1]]


def common_keys(size: int, percent: int) -> int:
    """Fewest keys that a set of this size shares with any linked set, which may be smaller."""
    return 1 + _lacking((percent * size + 99) // 100, percent) // 2


def _shingle_buckets(size: int, lower: bool):
    """Buckets of the different shingles of each text, for counting them."""

    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, bounds in text_blocks(batch.column("text")):
            words = hash_words(data, bounds, lower)
            for i in range(len(bounds) - 1):
                yield (distinct(shingles(words, i, size)) % np.uint64(BUCKETS)).astype(np.int64)
    return run


def _text_sets(batches: Iterator[pa.RecordBatch], size: int, lower: bool) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of a few texts at a time."""
    for batch in batches:
        for low, data, bounds in text_blocks(batch.column("text")):
            words = hash_words(data, bounds, lower)
            sets = [distinct(shingles(words, i, size)) for i in range(len(bounds) - 1)]
            yield batch.column("id").slice(low, len(sets)), sets


def _name(values: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(values + STEP).sum().view(np.int64))


def _sets(size: int, lower: bool):
    """Arrow mapper from texts to shingle sets and their bitmaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _text_sets(batches, size, lower):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([bitmap(s).tobytes() for s in sets], pa.binary())], ["id", "values", "bits"])
    return run


def set_marks(size: int, lower: bool, percent: int):
    """Arrow mapper from texts to the size and hash of their sets and the keys that a link needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _text_sets(batches, size, lower):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_name(s) for s in sets], pa.int64()),
                 pa.array([common_keys(len(s), percent) for s in sets], pa.int64())],
                ["id", "n_shingles", "set", "needed"])
    return run


def _key_blocks(size: int, lower: bool, percent: int, seen):
    """Arrow mapper from texts to the keys of their sets, packed by the first bits of the keys."""

    def packed(keys: list[np.ndarray], names: list[int]) -> pa.RecordBatch:
        owners = np.repeat(np.array(names, np.int64), [len(k) for k in keys])
        every = np.concatenate(keys)
        order = np.argsort(every)
        every = every[order]
        blocks = (every >> np.uint64(64 - BLOCK_BITS)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]]))
        parts = ((every >> np.uint64(32 - BLOCK_BITS)).astype(np.uint32), owners[order])
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks[cuts[:-1]], pa.int64()),
             *(pa.array([part[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for part in parts)],
            ["block", "keys", "sets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        keys, names, held = [], [], 0
        for _, sets in _text_sets(batches, size, lower):
            for values in sets:
                if len(values) and (name := _name(values)) not in done:
                    done.add(name)
                    names.append(name)
                    keys.append(set_keys(values, percent, seen.value))
                    held += len(keys[-1])
            if held >= BLOCK_KEYS:
                yield packed(keys, names)
                keys, names, held = [], [], 0
        if held:
            yield packed(keys, names)
    return run


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow mapper from blocks of keys to those that several sets have, with these sets and their number."""
    for block in groups(batches, "block"):
        keys, sets = (np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in block.column(name)])
                      for name, kind in (("keys", np.uint32), ("sets", np.int64)))
        order = np.argsort(keys)
        again = keys[order[1:]] == keys[order[:-1]]
        order = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])]
        order = order[np.lexsort((sets[order], keys[order]))]
        keys, sets = keys[order], sets[order]
        same = keys[1:] == keys[:-1]
        first = np.concatenate([[True], ~same | (sets[1:] != sets[:-1])])[:len(keys)]
        keys, sets = keys[first], sets[first]  # the same set may come from several tasks
        same = keys[1:] == keys[:-1]
        several = (np.concatenate([[False], same]) | np.concatenate([same, [False]]))[:len(keys)]
        if several.any():
            high = block.column("block")[0].as_py() << 32
            keys, sets = keys[several], sets[several]
            _, at, owners = np.unique(keys, return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64) | high), pa.array(sets), pa.array(owners[at])],
                                             ["key", "set", "owners"])


def key_members(texts: DataFrame, firsts: DataFrame, size: int, percent: int, lower: bool) -> DataFrame:
    """Keys with the sets that have them, without sets that share too few keys to link.

    ``firsts`` has the ``id``, ``n_shingles`` and ``needed`` keys of each ``set``.
    A set leaves out its ``needed - 1`` most frequent keys. Linked sets have
    ``needed`` or more in common, and all keys are ordered alike, so the rarest
    of these stays with both. Returns ``key``, ``id`` and ``n_shingles``.
    """
    seen = texts.sparkSession.sparkContext.broadcast(bucket_counts(texts.select("text"), _shingle_buckets(size, lower)))
    shared = kept(texts.where("id IS NOT NULL").mapInArrow(_key_blocks(size, lower, percent, seen), "block long, keys binary, sets binary")
                  .repartition("block").sortWithinPartitions("block").mapInArrow(_shared_keys, "key long, set long, owners long"), "shared-keys")
    own = Window.partitionBy("set")
    ranked = shared.select("key", "set", F.row_number().over(own.orderBy(F.desc("owners"), "key")).alias("place"),
                           F.count(F.lit(1)).over(own).alias("keys"))
    members = kept(ranked.join(firsts, "set").where("keys >= needed AND place >= needed").select("key", "id", "n_shingles"), "near-members")
    # Near copies share many keys. Keys with the same members say the same, so one of them is enough.
    chosen = (members.groupBy("key").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"))
              .where("members > 1").groupBy("lead", "members", "who").agg(F.min("key").alias("key")))
    return members.join(chosen.select("key"), "key")


def bitmap(values: np.ndarray) -> np.ndarray:
    """Bitmap with a bit for the hash of each shingle, two to four bits a shingle."""
    bits = max(64, 1 << (2 * len(values)).bit_length())
    out = np.zeros(bits, bool)
    out[(values % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(out, bitorder="little").view(np.uint64)


def fold(maps: np.ndarray, words: int) -> np.ndarray:
    """Shorter bitmaps of the same sets; lengths are powers of two."""
    while maps.shape[1] > words:
        half = maps.shape[1] // 2
        maps = maps[:, :half] | maps[:, half:]
    return maps


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union or more."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(short) < percent * len(long):
        return False
    at = np.searchsorted(long, short)
    common = int(np.count_nonzero(long[np.minimum(at, len(long) - 1)] == short))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _tile_pairs(percent: int):
    """Arrow mapper from tiles to the pairs across groups whose bitmaps allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            ids, roots, sizes = (tile.column(c).to_numpy() for c in ("id", "root", "n_shingles"))
            left, right = (tile.column(c).to_numpy() for c in ("is_left", "is_right"))
            maps = [np.frombuffer(v.as_buffer(), np.uint64) for v in tile.column("bits")]
            lengths = np.array([len(m) for m in maps])
            alike = {n: np.flatnonzero(right & (lengths == n)) for n in np.unique(lengths).tolist()}
            stacked = {n: np.stack([maps[i] for i in rows]) for n, rows in alike.items() if len(rows)}
            for i in np.flatnonzero(left):
                for n, others in stacked.items():
                    fits = (100 * np.minimum(sizes[alike[n]], sizes[i]) >= percent * np.maximum(sizes[alike[n]], sizes[i]))
                    fits &= roots[alike[n]] != roots[i]
                    if not fits.any():
                        continue
                    js, short = alike[n][fits], min(n, len(maps[i]))
                    theirs, own = fold(others[fits], short), fold(maps[i][None], short)
                    # A bit that only one map has proves a shingle that only that set has.
                    only_i = np.bitwise_count(own & ~theirs).sum(1, dtype=np.int64)
                    only_j = np.bitwise_count(theirs & ~own).sum(1, dtype=np.int64)
                    most = np.minimum(sizes[i] - only_i, sizes[js] - only_j)
                    js = js[100 * most >= percent * (sizes[i] + sizes[js] - most)]
                    if len(js):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(ids[i], ids[js])), pa.array(np.maximum(ids[i], ids[js]))], ["a", "b"])
    return run


def _tile_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between rows of different groups that meet in a tile."""
    dealt = (tiles.join(sets.select("id", "n_shingles", "bits"), "id").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_tile_pairs(percent), "a long, b long").distinct())
    dealt = kept(dealt, "likely-links")
    # Few sets are left in such pairs, so only these are moved.
    values = likely_rows(sets.select("id", "values"), dealt.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    both = (dealt.join(values.select(F.col("id").alias("a"), F.col("values").alias("values_a")), "a")
            .join(values.select(F.col("id").alias("b"), F.col("values").alias("values_b")), "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [linked(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent)
                    for pair in zip(batch.column("values_a"), batch.column("values_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "values_a", "values_b").mapInArrow(check, "a long, b long")


def _stars(pairs: DataFrame) -> DataFrame:
    """Tiles in which each leader meets its members; many members come in blocks."""
    blocks = pairs.groupBy("lead", "lead_root").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks")
    sides = (pairs.join(blocks.drop("lead_root"), "lead")
             .select("lead", "id", "root", block.alias("block"), F.lit(False).alias("is_left"))
             .union(blocks.select("lead", F.col("lead").alias("id"), F.col("lead_root").alias("root"),
                                  F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                                  F.lit(True).alias("is_left"))))
    return sides.select(F.xxhash64("lead", "block").alias("tile"), "id", "root", "is_left", (~F.col("is_left")).alias("is_right"))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   percent: int = 80, lower: bool = True) -> DataFrame:
    """Group texts that are linked by near-equal sets of ``size``-word shingles.

    Two texts link when their common shingles are at least ``percent`` percent
    (above 50) of the shingles of either. Words are split at ASCII white space
    and A-Z folded if ``lower``. A text with fewer words than ``size`` has its
    whole word sequence as its only shingle; a null or wordless text has none
    and links with nothing.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links, its own included.
    Rows with a null id keep a null component and link nothing. Repeated rows
    stay repeated.
    """
    spark = docs.sparkSession
    share = percent / 100
    texts = id_and_text(docs, id_col, text_col)
    marks = kept(texts.mapInArrow(set_marks(size, lower, percent), "id long, n_shingles long, set long, needed long"), "set-marks")
    same = ["n_shingles", "set"]
    firsts = kept(marks.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
                  .agg(F.min("id").alias("id"), F.min("needed").alias("needed")), "distinct-sets")
    members = kept(key_members(texts, firsts, size, percent, lower), "members")
    wanted = members.select("id").distinct()
    near = kept(likely_rows(texts, wanted), "near-texts")
    # Only ids that several rows have need a shuffle to leave one set each.
    repeated = (marks.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("id")
                .join(wanted, "id", "left_semi"))

    def sets_of(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_sets(size, lower), "id long, values binary, bits binary")

    sets = kept(sets_of(likely_rows(near, repeated, others=True)).union(sets_of(likely_rows(near, repeated).dropDuplicates(["id"])))
                .withColumn("n_shingles", (F.octet_length("values") / 8).cast("long")), "shingle-sets")

    # Compare every member with one leader of its keys. Each further round takes new leaders in
    # the keys whose members are still apart, so that the tiles below have little left to do.
    labelled, roots = members.select("key", "id", "n_shingles", F.col("id").alias("root")), None
    for number in range(STAR_ROUNDS):
        turn = F.xxhash64(F.lit(number), "id") if number else F.col("id")
        leads = labelled.groupBy("key").agg(F.min_by("id", turn).alias("lead"), F.min_by("root", turn).alias("lead_root"),
                                            F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        pairs = labelled.join(leads, "key").where("root <> lead_root").select("lead", "lead_root", "id", "root").distinct()
        new = kept(_tile_links(_stars(pairs), sets, percent), "star-links")
        roots = component_roots(spark, new if roots is None else new.union(roots), "a", "b")
        labelled = (members.join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .select("key", "id", "n_shingles", F.coalesce("root", "id").alias("root")))

    # Keys that still join different groups: compare their members within size bands and blocks.
    # Keys with the same members say the same, so one of them is enough.
    open_keys = (labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                             F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"))
                 .where("low <> high").groupBy("low", "high", "members", "who").agg(F.min("key").alias("key"))
                 .select("key", F.ceil(F.col("members") / TILE).alias("blocks")))
    band = F.floor(F.log(F.col("n_shingles")) / -math.log(share) + 1e-9)
    spots = (labelled.join(open_keys, "key")
             .withColumn("band", F.explode(F.array(band, band + 1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("key", "band", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                     "id", "root", (F.col("block") <= F.col("other")).alias("is_left"),
                     (F.col("block") >= F.col("other")).alias("is_right")))
    full = spots.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    more = kept(_tile_links(spots.join(full.select("tile"), "tile", "left_semi"), sets, percent), "tile-links")
    joined = component_roots(spark, more.union(roots), "a", "b")

    named = (firsts.select(*same, "id").join(joined.withColumnRenamed("node", "id"), "id", "left")
             .select(*same, F.coalesce("root", "id").alias("first_id")))
    return (marks.select("id", *same).join(named, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id")).alias("component_id")))
