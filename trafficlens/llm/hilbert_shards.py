"""Shards of documents that lie together in several metadata dimensions.

Each dimension is quantised into levels of about equal row counts, the levels
are the coordinates of a cell, and cells are visited along a Hilbert curve.
Runs of that order become shards, so each shard covers a narrow range of every
dimension and a reader with a filter on any of them skips most files. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import kept


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """Transition tables of the Hilbert curve through a ``dims``-cube.

    A state is an entry corner and a direction of the curve in a cell. For
    ``state * 2**dims + corner`` they give the position of that corner on the
    curve and the state inside it.
    """
    size = 1 << dims
    gray = [i ^ i >> 1 for i in range(size)]
    rank = {g: i for i, g in enumerate(gray)}
    turn = lambda x, k: (x >> k % dims | x << dims - k % dims) & size - 1
    ones = lambda i: (~i & i + 1).bit_length() - 1
    positions, states = [], []
    for state in range(size * dims):
        entry, axis = divmod(state, dims)
        for corner in range(size):
            w = rank[turn(corner ^ entry, axis + 1)]
            start = gray[2 * ((w - 1) // 2)] if w else 0
            along = 0 if not w else ones(w - 1 if w % 2 == 0 else w) % dims
            positions.append(w)
            states.append((entry ^ turn(start, dims - (axis + 1) % dims)) * dims + (axis + along + 1) % dims)
    return positions, states


def curve_index(levels: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell whose coordinates have ``bits`` bits."""
    dims = len(levels)
    positions, states = (F.array(*map(F.lit, t)) for t in curve_steps(dims))
    corners = F.array(*[sum((F.shiftright(x, bit).bitwiseAND(1) * (1 << k) for k, x in enumerate(levels)), F.lit(0))
                        for bit in reversed(range(bits))])

    def down(acc: Column, corner: Column) -> Column:
        at = acc["state"] * (1 << dims) + corner
        return F.struct((acc["place"] * (1 << dims) + F.get(positions, at)).alias("place"),
                        F.get(states, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(corners, start, down, lambda acc: acc["place"])


def _as_number(value: Column, prefix: Column) -> Column:
    """An order-keeping number of a string: the six bytes after a common prefix."""
    tail = F.substring(F.encode(value, "UTF-8"), prefix + 1, F.lit(6))
    return F.conv(F.rpad(F.hex(tail), 12, "0"), 16, 10).cast("double")


def _levels(df: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """Level columns from 0 to 2**bits - 1; level 0 also takes nulls."""
    texts = [c for c in dims if dict(df.dtypes)[c] == "string"]
    ends = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in texts for f in (F.min, F.max)]).first() if texts else {}
    numbers = {}
    for c in dims:
        if c in texts:
            # What the smallest and the largest text have in common, all texts between them have too.
            low, high = ((ends[f"{end}_{c}"] or "").encode() for end in ("min", "max"))
            same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            numbers[c] = _as_number(F.col(c), F.lit(same))
        else:
            numbers[c] = F.col(c).cast("double")
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(numbers[c], parts, 10000).alias(c) for c in dims]).first()

    def level(value: Column, edges: list[float]) -> Column:
        steps = F.array(*map(F.lit, edges)).cast("array<double>")
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(steps, lambda edge: edge < value)))

    return [level(numbers[c], sorted(set(cuts[c] or []))) for c in dims]


def hilbert_shards(df: DataFrame, dims: list[str], shards: int, bits: int = 5) -> DataFrame:
    """Number rows along a Hilbert curve through ``dims`` and cut equal runs.

    ``dims`` are numeric or string columns. Adds ``curve_place``, ``shard``
    (from 0; sizes differ by one row at most) and ``slot`` (the place in the
    shard, gapless from 0). Rows of one cell follow in order of all their
    columns, so repeated rows are neighbours. Nulls share the first level.
    With fewer rows than shards, some shards stay empty.
    """
    names = [f"_level_{i}" for i in range(len(dims))]
    levels = df.withColumns(dict(zip(names, _levels(df, dims, bits))))
    placed = kept(levels.withColumn("curve_place", curve_index([F.col(c) for c in names], bits)).drop(*names),
                  "curve-places")
    ordered = [F.col("curve_place"), *[F.col(c) for c in df.columns]]
    # The high bits of the generated id are the partition, the low 33 the row in it.
    runs = kept(placed.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
                .withColumn("_at", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("_at", 33)
    counts = {r["part"]: r["rows"] for r in
              runs.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    before, total = {}, 0
    for p in sorted(counts):  # one entry per shuffle partition
        before[p] = total
        total += counts[p]
    if not total:
        return runs.drop("_at").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    offset = F.get(F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(max(before) + 1)]), part.cast("int"))
    rank = offset + F.col("_at").bitwiseAND((1 << 33) - 1)
    shard = F.expr(f"CAST(_rank * {shards} DIV {total} AS INT)")
    # The first rank of shard s is the smallest r with r * shards >= s * total.
    first = F.expr(f"(shard * {total}L + {shards - 1}) DIV {shards}")
    return (runs.withColumn("_rank", rank).withColumn("shard", shard)
            .withColumn("slot", F.col("_rank") - first).drop("_at", "_rank"))
