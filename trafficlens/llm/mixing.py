"""Mixing overlapping sources to target weights with as few repeats as possible.

Documents that belong to the same set of sources are interchangeable, so the
choice is made between such patterns, not between documents. A min-cost flow
routes words from patterns to source quotas: the first use of a word is free
and every further use costs more, so repeats start only when fresh text has run
out and spread evenly. Documents are then drawn in a seeded random order until
each pattern has given what the flow asks of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import kept

SLICES = 4096


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, cap: float) -> list[float]:
    """Share ``total`` by weight, none above ``cap`` times its size.

    What a capped source leaves over is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    free = {i for i, w in enumerate(weights) if w > 0}
    left = min(total, cap * sum(sizes[i] for i in free))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= cap * sizes[i]}
        for i in full or free:
            targets[i] = cap * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left = max(0.0, left - sum(targets[i] for i in full))
        free -= full
    return [float(t) for t in targets]


def route_quotas(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Words that each pattern gives under a min-cost flow.

    ``patterns`` lists the source numbers and the words of each pattern. Layer
    ``k`` of a pattern holds its words' ``k``-th use at cost ``k``. Since costs
    depend on the layer alone, the flow is filled layer by layer; each layer
    adds augmenting paths from unmet quotas over patterns with room, through
    the quotas that earlier flow can leave for others.
    """
    flow = [[0] * len(quotas) for _ in patterns]
    need = list(quotas)
    holders: list[list[int]] = [[] for _ in quotas]
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            holders[s].append(p)
    for layer in range(1, repeats + 1):
        room = [size * layer - sum(flow[p]) for p, (_, size) in enumerate(patterns)]
        for s in range(len(quotas)):
            while need[s] > 0:
                came: dict[int, tuple[int, int] | None] = {s: None}
                queue, end = [s], None
                for at in queue:
                    for p in holders[at]:
                        if room[p] > 0:
                            end = (at, p)
                            break
                        for other in patterns[p][0]:
                            if other not in came and flow[p][other] > 0:
                                came[other] = (at, p)
                                queue.append(other)
                    if end:
                        break
                if not end:
                    break
                at, p = end
                amount, steps = min(need[s], room[p]), []
                while came[at]:
                    back, q = came[at]
                    amount = min(amount, flow[q][at])
                    steps.append((q, at, back))
                    at = back
                room[p] -= amount
                flow[p][end[0]] += amount
                for q, leave, enter in steps:
                    flow[q][leave] -= amount
                    flow[q][enter] += amount
                need[s] -= amount
    return [sum(row) for row in flow]


def mix_sources(docs: DataFrame, id_col: str, sources_col: str, size_col: str, weights: Sequence[float] | None = None,
                share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    ``sources_col`` is an array of source names; a null array is the source
    null. Sources in code-point order, null last, weigh ``weights`` in turn
    (equal if not given) and share ``share`` times all words, none more than
    ``repeats`` times its own. Adds ``taken``: a multiple of the size for
    whole uses, and one last document per pattern that is used in part, so a
    pattern gives exactly its due. Also adds ``target``, the array of the
    targets of the document's sources, and ``source_sizes`` likewise. The
    number of source patterns must fit in the driver's memory; documents stay
    distributed. Documents without words are taken zero times.
    """
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    names = F.coalesce(F.array_sort(F.array_distinct(sources_col)), F.array(F.lit(None).cast("string")))
    known = docs.withColumns({"_size": size, "_pattern": names})
    # The order of a pattern's documents: a seeded hash, whose top bits name a slice of them.
    known = known.withColumn("_order", F.xxhash64(F.lit(seed), id_col, "_size"))
    known = known.withColumn("_slice", F.pmod(F.shiftright("_order", 40), F.lit(SLICES)))
    slices = kept(known.groupBy("_pattern", "_slice").agg(F.sum("_size").alias("words")), "pattern-slices")

    found = [(tuple(r[0]), r[1]) for r in slices.groupBy("_pattern").agg(F.sum("words")).collect()]
    found.sort(key=lambda r: [(n is None, n or "") for n in r[0]])
    order = sorted({n for names_, _ in found for n in names_}, key=lambda n: (n is None, n or ""))
    number = {n: i for i, n in enumerate(order)}
    patterns = [([number[n] for n in names_], words) for names_, words in found]
    sizes = [sum(words for own, words in patterns if i in own) for i in range(len(order))]
    weigh = [(weights or [1])[i % len(weights or [1])] for i in range(len(order))]
    targets = capped_targets(sizes, weigh, share * sum(words for _, words in patterns), repeats)
    taken = route_quotas(patterns, [round(t) for t in targets], repeats)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(list(names_), t // words if words else 0, t % words if words else 0,
          [targets[number[n]] for n in names_], [sizes[number[n]] for n in names_])
         for (names_, words), t in zip(found, taken)],
        "_names array<string>, _uses long, _rest long, target array<double>, source_sizes array<long>")
    same = F.col("_pattern").eqNullSafe(F.col("_names"))
    upto = Window.partitionBy("_pattern").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("_before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
              .join(F.broadcast(plan.select("_names", "_rest")), same)
              .withColumn("_left", F.col("_rest") - F.col("_before")))
    edge = starts.where("_left > 0 AND _left < words").select("_names", F.col("_slice").alias("_edge"), "_left")
    cut = starts.where("_left >= words").groupBy("_names").agg(F.max("_slice").alias("_whole"))
    plan = plan.join(edge, "_names", "left").join(cut, "_names", "left")
    planned = known.join(F.broadcast(plan), same)
    # Slices before the edge are used whole; only the edge slice needs its documents in order.
    inner = Window.partitionBy("_pattern").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    on_edge = F.coalesce(F.col("_slice") == F.col("_edge"), F.lit(False))
    extra = F.when(F.col("_slice") <= F.coalesce("_whole", F.lit(-1)), F.col("_size")).otherwise(F.lit(0))
    rest = planned.where(~on_edge).withColumn("_extra", extra)
    last = (planned.where(on_edge)
            .withColumn("_seen", F.coalesce(F.sum("_size").over(inner), F.lit(0)))
            .withColumn("_extra", F.greatest(F.lit(0), F.least("_size", F.col("_left") - F.col("_seen"))))
            .drop("_seen"))
    return (rest.unionByName(last).withColumn("taken", F.col("_size") * F.col("_uses") + F.col("_extra"))
            .select(*docs.columns, "taken", "target", "source_sizes"))
