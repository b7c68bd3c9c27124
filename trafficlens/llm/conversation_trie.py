"""The trie of all conversations' first turns, with totals for every subtree.

Serving or training on conversations that begin alike can reuse the shared
turns. A node stands for a distinct sequence of first turns. Totals of subtrees
come from an Euler tour: every node has an arc that enters it and one that
leaves it, and an arc knows the next one. The tour is a linked list, which is
ranked in two steps: tasks join the arcs of their own block into chains, then
the far shorter list of chains is ranked. The sum over a subtree is the
difference of the sums at its node's two arcs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequences import row_index
from .tables import kept

TURNS_IN_CHUNK = 4096
NODES_IN_BLOCK = 1 << 18
SIBLINGS_IN_BUCKET = 1 << 16
CHAINS_IN_TASK = 1 << 20

_NODE = ["depth", "a", "b"]
_PARENT = ["parent_depth", "parent_a", "parent_b"]


def _turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn with a 128-bit hash of all turns up to it.

    The hash is the XOR of one hash per position and turn, so the parts of a
    long conversation are hashed apart and then put together.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("_a"), F.xxhash64(F.lit("b"), role, text).alias("_b0"),
        F.octet_length(text).cast("long").alias("size"))
    chunk = F.coalesce(F.floor(F.col("turn") / TURNS_IN_CHUNK), F.lit(-1 << 62))
    rows = row_index(rows, ["conv_id"], [F.asc_nulls_first("turn"), F.asc("_a"), F.asc("_b0")], "depth", chunk=chunk)
    rows = rows.select("conv_id", "depth", "size", F.floor(F.col("depth") / TURNS_IN_CHUNK).alias("part"),
                       F.xxhash64("depth", "_a", "_b0").alias("own_a"), F.xxhash64(F.lit("b"), "depth", "_a", "_b0").alias("own_b"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    parts_before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "part").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
              .select("conv_id", "part", F.bit_xor("a").over(parts_before).alias("before_a"), F.bit_xor("b").over(parts_before).alias("before_b"))
              .where("part > 0"))
    xor = lambda x, y: F.col(x).bitwiseXOR(F.coalesce(F.col(y), F.lit(0)))
    return (rows.withColumns({"a": F.bit_xor("own_a").over(so_far), "b": F.bit_xor("own_b").over(so_far)})
            .join(before, ["conv_id", "part"], "left")
            .withColumns({"a": xor("a", "before_a"), "b": xor("b", "before_b")})
            .select("conv_id", "depth", "size", "a", "b", xor("a", "own_a").alias("parent_a"), xor("b", "own_b").alias("parent_b")))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversation ids of each node, from rows sorted by node and id."""
    node, digest = None, sha256()
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in _NODE], axis=1)
        ids = batch.column("conv_id").to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)] if ids else []
        done = []
        for low, high in zip(cuts, cuts[1:]):
            here = tuple(keys[low].tolist())
            if here == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, sha256()
            digest.update(",".join(map(str, ids[low:high])).encode())
        yield _ends_batch(done)
    yield _ends_batch([(*node, digest.hexdigest())] if node else [])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*_NODE, "ends_sha256"])


def _linked_nodes(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All nodes with their parent, first child and next sibling, each named by its smallest conversation.

    Siblings are ordered by bucket, then by conversation. The buckets split
    nodes with very many children.
    """
    zero = F.lit(0).cast("long")
    top = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *(zero.alias(c) for c in _NODE), "conv_id", "n_convs", zero.alias("size"), *(F.lit(None).cast("long").alias(c) for c in _PARENT))
    nodes = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b")).withColumn("parent_depth", F.col("depth") - 1)
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(*_NODE), "depth").alias("last"))
    ends = (ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", zero).alias(c) for c in _NODE))
            .repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
            .mapInArrow(_digest_ends, "depth long, a long, b long, ends_sha256 string"))
    nodes = kept(top.unionByName(nodes).join(ends, _NODE, "left")
                 .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest()))), "trie-nodes")

    children = nodes.where("depth > 0")
    n_children = children.groupBy(*_PARENT).agg(F.count("*").alias("n_children"))
    # Few nodes have more children than a bucket holds: at most one for so many nodes.
    wide = n_children.where(F.col("n_children") > SIBLINGS_IN_BUCKET).select(
        *_PARENT, F.ceil(F.col("n_children") / SIBLINGS_IN_BUCKET).alias("n_buckets"))
    children = children.join(wide, _PARENT, "left").withColumn(
        "bucket", F.coalesce(F.pmod(F.xxhash64("conv_id"), "n_buckets"), zero)).drop("n_buckets")
    buckets = children.groupBy(*_PARENT, "bucket").agg(F.min("conv_id").alias("first"))
    first_children = buckets.groupBy(*_PARENT).agg(F.min_by("first", "bucket").alias("first_child"))
    as_node = lambda df: df.withColumnsRenamed(dict(zip(_PARENT, _NODE)))
    nodes = nodes.join(as_node(n_children.join(first_children, _PARENT)), _NODE, "left")
    places = (buckets.withColumn("after_bucket", F.lead("first").over(Window.partitionBy(*_PARENT).orderBy("bucket")))
              .join(nodes.select(*(F.col(c).alias(p) for c, p in zip(_NODE, _PARENT)), F.col("conv_id").alias("parent_conv_id")), _PARENT))
    in_bucket = Window.partitionBy(*_PARENT, "bucket").orderBy("conv_id")
    siblings = (children.withColumn("next_in_bucket", F.lead("conv_id").over(in_bucket))
                .join(places, [*_PARENT, "bucket"])
                .select(*_NODE, "parent_conv_id", F.coalesce("next_in_bucket", "after_bucket").alias("next_sibling")))
    return nodes.join(siblings, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "ends_sha256",
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), "first_child", "next_sibling")


def _finder(conv: np.ndarray, place: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the row of each (conversation, place), or -1."""
    ids, span = np.unique(conv), place.max() + 4
    keys = np.searchsorted(ids, conv) * span + place
    order = np.argsort(keys)
    keys = keys[order]

    def find(conv: np.ndarray, place: np.ndarray) -> np.ndarray:
        code = np.minimum(np.searchsorted(ids, conv), len(ids) - 1)
        asked = code * span + place
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        return np.where((ids[code] == conv) & (keys[at] == asked) & (place >= 0), order[at], -1)
    return find


def follow(after: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Last item of every item's chain, and the sums of the weights up to it.

    ``after`` holds the next item, or -1 at the end of a chain. Each round
    doubles how far all items look ahead.
    """
    last, sums, after = np.arange(len(after)), [w.copy() for w in weights], after.copy()
    while True:
        at = np.flatnonzero(after >= 0)
        if not len(at):
            return last, *sums
        to = after[at]
        last[at] = last[to]
        for s in sums:
            s[at] = s[at] + s[to]
        after[at] = after[to]


def _join_arcs(nodes: pa.Table) -> pa.Table:
    """Join the arcs of a block's nodes into chains.

    An arc is named by its node's conversation and its place, twice the depth
    and one more if it leaves the node. For both arcs of every node this adds
    the arc that follows its chain, the sums up to there, and whether the arc
    begins a chain.
    """
    number = lambda c: nodes[c].combine_chunks().fill_null(-1).to_numpy()
    known = lambda c: nodes[c].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
    n, conv, depth = nodes.num_rows, number("conv_id"), number("depth")
    child, sibling, parent = known("first_child"), known("next_sibling"), known("parent_conv_id")
    next_conv = np.concatenate([np.where(child, number("first_child"), conv), np.where(sibling, number("next_sibling"), number("parent_conv_id"))])
    next_place = np.concatenate([2 * depth + np.where(child, 2, 1), np.where(sibling, 2 * depth, np.where(parent, 2 * depth - 1, -1))])
    after = _finder(np.tile(conv, 2), np.concatenate([2 * depth, 2 * depth + 1]))(next_conv, next_place)
    nothing = np.zeros(n, np.int64)
    last, leaves, saved = follow(after, np.concatenate([(~child).astype(np.int64), nothing]), np.concatenate([number("saved"), nothing]))
    begins = np.ones(2 * n, bool)
    begins[after[after >= 0]] = False
    over = next_place[last] < 0
    out = nodes.select(["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "ends_sha256"])
    for name, part in (("enter", slice(0, n)), ("leave", slice(n, None))):
        chain = pa.StructArray.from_arrays([pa.array(next_conv[last][part]), pa.array(next_place[last][part])], ["conv_id", "place"],
                                           mask=pa.array(over[part]))
        for column, values in (("next", chain), ("leaves", leaves[part]), ("saved", saved[part]), ("begins", begins[part])):
            out = out.append_column(f"{name}_{column}", values if column == "next" else pa.array(values))
    return out


_CHAINS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, ends_sha256 string, " + ", ".join(
    f"{arc}_next struct<conv_id: long, place: long>, {arc}_leaves long, {arc}_saved long, {arc}_begins boolean" for arc in ("enter", "leave")))


def _rank_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums from every chain to the end of the tour, for a list that fits one task."""
    rows = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ("conv_id", "place", "next_conv", "next_place", "leaves", "saved")]))
    number = lambda c: rows[c].combine_chunks().fill_null(-1).to_numpy()
    if rows.num_rows:
        after = _finder(number("conv_id"), number("place"))(number("next_conv"), number("next_place"))
        _, leaves, saved = follow(after, number("leaves"), number("saved"))
        arc = pa.StructArray.from_arrays([pa.array(number("conv_id")), pa.array(number("place"))], ["conv_id", "place"])
        yield pa.RecordBatch.from_arrays([arc, pa.array(leaves), pa.array(saved)], ["arc", "leaves", "saved"])


def rank_chains(chains: DataFrame) -> DataFrame:
    """Sum leaves and savings from every chain to the end of the list.

    ``chains`` has ``arc``, ``next`` (null at the end), ``leaves`` and
    ``saved``. Long lists are ranked by joins that double how far each chain
    looks ahead; those of up to ``CHAINS_IN_TASK`` chains by one task.
    """
    if chains.count() <= CHAINS_IN_TASK:
        flat = chains.select("arc.conv_id", "arc.place", F.col("next.conv_id").alias("next_conv"), F.col("next.place").alias("next_place"),
                             "leaves", "saved")
        return flat.coalesce(1).mapInArrow(_rank_in_task, "arc struct<conv_id: long, place: long>, leaves long, saved long")
    while not chains.where("next IS NOT NULL").isEmpty():
        ahead = chains.select(F.col("arc").alias("next"), F.col("next").alias("_next"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        moved = chains.where("next IS NOT NULL").join(ahead, "next").select(
            "arc", F.col("_next").alias("next"), (F.col("leaves") + F.col("_leaves")).alias("leaves"), (F.col("saved") + F.col("_saved")).alias("saved"))
        chains = kept(moved.unionByName(chains.where("next IS NULL")), "ranked-chains")
    return chains.select("arc", "leaves", "saved")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, with totals over what continues it.

    ``turns`` has conv_id, turn, role and text; turns are taken in the order of
    ``turn``, null first, and in any fixed order where it repeats. Null roles
    and texts are empty ones, rows without conv_id are left out. ``conversations``
    may name further conv_ids, which then have no turns. Returns one row per node:

    - ``conv_id``, the smallest conversation that begins so, and ``depth``, its turns
    - ``parent_conv_id``, the same for one turn less; null at the root
    - ``n_convs`` conversations that begin so, ``n_children`` different next turns
    - ``n_leaves`` nodes without children in the subtree, itself included
    - ``saved_tokens``, the bytes of text in the subtree that need not be read again
    - ``ends_sha256``, hash of the ids of the conversations that end here, comma-joined

    An empty table has no nodes. Other columns are ignored.
    """
    rows = kept(_turn_prefixes(turns), "turn-prefixes")
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    nodes = kept(_linked_nodes(rows, ids.where("conv_id IS NOT NULL").distinct()), "trie-links")
    n_blocks = -(-nodes.count() // NODES_IN_BLOCK)
    near = F.xxhash64(F.floor(F.col("conv_id") / 64), F.floor(F.col("depth") / TURNS_IN_CHUNK))
    chains = kept(nodes.groupBy(F.pmod(near, F.lit(max(n_blocks, 1))).alias("block")).applyInArrow(_join_arcs, _CHAINS), "tour-chains")

    arcs = [chains.where(f"{arc}_begins").select(
        F.struct("conv_id", (2 * F.col("depth") + step).alias("place")).alias("arc"), F.col(f"{arc}_next").alias("next"),
        F.col(f"{arc}_leaves").alias("leaves"), F.col(f"{arc}_saved").alias("saved")) for step, arc in enumerate(("enter", "leave"))]
    ranks = rank_chains(arcs[0].unionByName(arcs[1]))
    # Only nodes whose two arcs lie in different chains need the sums of what follows these.
    same = F.col("enter_next").eqNullSafe(F.col("leave_next"))
    spread = chains.where(~same)
    for arc in ("enter", "leave"):
        after = ranks.select(F.col("arc").alias(f"{arc}_next"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        spread = spread.join(after, f"{arc}_next", "left").withColumns(
            {f"{arc}_{c}": F.col(f"{arc}_{c}") + F.coalesce(f"_{c}", F.lit(0)) for c in ("leaves", "saved")}).drop("_leaves", "_saved")
    return chains.where(same).unionByName(spread).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("enter_leaves") - F.col("leave_leaves")).alias("n_leaves"),
        (F.col("enter_saved") - F.col("leave_saved")).alias("saved_tokens"), "ends_sha256")
