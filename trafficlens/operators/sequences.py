"""Per-key event sequences: neighbours, runs and sessions.

All operators take an explicit key and a total order inside the key, so
results never depend on input order.

Without ``chunk`` they are windows partitioned by the key. With ``chunk`` (a
value that never decreases along the order, e.g. a time bucket) a key's rows
are split into chunks that are sorted and scanned in parallel. Each operator
makes one pass over the chunks and one table with a row per key and chunk, in
which it works out what a chunk needs from the rows before it, and joins that
table once. The table grows with the number of chunks, not with the rows, so a
key holding a large share of the data never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def chunks() -> WindowSpec:
    """A key's chunks in order."""
    return Window.partitionBy("_k").orderBy("_b")


def earlier_chunks() -> WindowSpec:
    return chunks().rowsBetween(Window.unboundedPreceding, -1)


def split_keys(df: DataFrame, key: list[str], order: list[Column], chunk: Column | None) -> tuple[DataFrame, WindowSpec]:
    """Add key ``_k``, chunk ``_b`` and position in the chunk ``_rn``, and give the chunk's window.

    ``_k`` is a struct, which is never null, so joins on it match null keys and
    keep the partitioning of the window.
    """
    d = df.withColumns({"_k": F.struct(*key), "_b": F.lit(0) if chunk is None else chunk})
    w = Window.partitionBy("_k", "_b").orderBy(*order)
    return d.withColumn("_rn", F.row_number().over(w)), w


def join_chunks(d: DataFrame, table: DataFrame) -> DataFrame:
    """Join per-chunk values onto the rows of ``split_keys``."""
    return d.join(table, ["_k", "_b"], "left")


def with_previous(df: DataFrame, key: list[str], order: list[Column], cols: list[str],
                  steps: int = 1, prefix: str = "prev", chunk: Column | None = None) -> DataFrame:
    """Add ``{prefix}{i}_{col}``: the value ``i`` rows earlier in the key."""
    if chunk is None:
        w = Window.partitionBy(*key).orderBy(*order)
        return df.withColumns({f"{prefix}{i}_{c}": F.lag(c, i).over(w) for i in range(1, steps + 1) for c in cols})
    d, w = split_keys(df, key, order, chunk)
    d = d.withColumn("_row", F.struct(*cols))
    d = d.withColumns({f"_p{i}": F.lag("_row", i).over(w) for i in range(1, steps + 1)})
    # The last rows of a chunk, latest first; a short chunk is followed by those before it.
    tail = F.array("_row", *[f"_p{i}" for i in range(1, steps)])
    tails = d.groupBy("_k", "_b").agg(F.max_by(tail, "_rn").alias("_tail"))
    carried = F.flatten(F.reverse(F.collect_list("_tail").over(chunks().rowsBetween(-steps, -1))))
    table = tails.select("_k", "_b", F.filter(carried, lambda row: row.isNotNull()).alias("_carry"))
    d = join_chunks(d, table)
    out = {}
    for i in range(1, steps + 1):
        row = F.coalesce(F.col(f"_p{i}"), F.get("_carry", F.lit(i) - F.col("_rn")))
        out |= {f"{prefix}{i}_{c}": row[c] for c in cols}
    return d.withColumns(out).drop("_k", "_b", "_rn", "_row", "_carry", *[f"_p{i}" for i in range(1, steps + 1)])


def row_index(df: DataFrame, key: list[str], order: list[Column], out_col: str = "_idx",
              chunk: Column | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its key."""
    if chunk is None:
        return df.withColumn(out_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    d, _ = split_keys(df, key, order, chunk)
    counts = d.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n"))
    table = counts.select("_k", "_b", F.coalesce(F.sum("_n").over(earlier_chunks()), F.lit(0)).alias("_before"))
    return (join_chunks(d, table).withColumn(out_col, (F.col("_before") + F.col("_rn")).cast("long"))
            .drop("_k", "_b", "_rn", "_before"))


def sessionize(df: DataFrame, key: list[str], ts: Column, order: list[Column],
               gap: Column, session_col: str = "session_start", chunk: Column | None = None) -> DataFrame:
    """Tag each row with the start time of its session.

    A session starts at a key's first row and at every row whose gap to the
    previous row of the key exceeds ``gap`` (an exactly equal gap continues
    the session). ``ts`` is the time, which never decreases along ``order``.
    """
    d = df.withColumn("_ts", ts)
    if chunk is None:
        w = Window.partitionBy(*key).orderBy(*order)
        starts = F.coalesce(F.col("_ts") - F.lag("_ts").over(w) > gap, F.lit(True))
        return (d.withColumn("_start", F.when(starts, F.col("_ts")))
                .withColumn(session_col, F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .drop("_ts", "_start"))
    d, w = split_keys(d, key, order, chunk)
    d = d.withColumn("_start", F.when(F.col("_ts") - F.lag("_ts").over(w) > gap, F.col("_ts")))
    d = d.withColumn("_inside", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Whether a chunk's first row starts a session shows against the last row of the chunk before.
    table = (d.groupBy("_k", "_b").agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.max("_start").alias("_own"))
             .withColumn("_opens", F.when(F.coalesce(F.col("_first") - F.lag("_last").over(chunks()) > gap, F.lit(True)),
                                          F.col("_first")))
             .select("_k", "_b", F.coalesce("_opens", F.max(F.coalesce("_own", "_opens")).over(earlier_chunks())).alias("_carry")))
    return (join_chunks(d, table).withColumn(session_col, F.coalesce("_inside", "_carry"))
            .drop("_k", "_b", "_rn", "_ts", "_start", "_inside", "_carry"))


def run_lengths(df: DataFrame, key: list[str], order: list[Column], flag: Column, run_col: str = "run_before",
                start_col: str = "run_start", start_value: Column | None = None,
                previous: tuple[str, ...] = (), chunk: Column | None = None) -> DataFrame:
    """Add ``run_col``: how many rows directly before each row have ``flag`` true.

    Also adds ``start_col``, the ``start_value`` of the first row of that run
    (null when the run is empty), and ``prev1_{col}``, the value one row
    earlier, for each column in ``previous``.
    """
    value = F.lit(None).cast("string") if start_value is None else start_value
    d, w = split_keys(df.withColumn("_flag", F.coalesce(flag, F.lit(False))), key, order, chunk)
    # All that can be told from a row's own columns is added once the rows are dealt out, so that it is not shuffled.
    d = d.withColumns({c: F.col("_k")[c] for c in key})
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("_flag") & ~F.lag("_flag", 1, False).over(w)
    d = d.withColumns({"_stop": F.when(~F.col("_flag"), F.col("_rn")), "_opens": F.when(opens, F.struct(value.alias("v"))),
                       **{f"_prev_{c}": F.lag(c).over(w) for c in previous}})
    d = d.withColumns({"_break": F.max("_stop").over(before), "_start": F.last("_opens", ignorenulls=True).over(before)})

    ends = (d.groupBy("_k", "_b")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("_stop").alias("_last_stop"),
                 F.max_by(F.struct(F.lit(True).alias("_any"), *previous), "_rn").alias("_last_row"),
                 F.max_by("_opens", F.when(F.col("_opens").isNotNull(), F.col("_rn"))).alias("_last_opens"))
            .withColumn("_before", F.coalesce(F.sum("_n").over(earlier_chunks()), F.lit(0)))
            .withColumn("_run", F.col("_before") - F.coalesce(
                F.max(F.col("_before") + F.col("_last_stop")).over(earlier_chunks()), F.lit(0)))
            # Where the run that reaches the end of the chunk starts, if it starts in this chunk.
            .withColumn("_begins", F.when((F.col("_last_stop") < F.col("_n")) | (F.col("_last_stop").isNull() & (F.col("_run") == 0)),
                                          F.col("_last_opens"))))
    table = ends.select("_k", "_b", "_run", F.lag("_last_row").over(chunks()).alias("_carried_row"),
                        F.when(F.col("_run") > 0, F.last("_begins", ignorenulls=True).over(earlier_chunks())).alias("_carried_start"))
    d = join_chunks(d, table)
    inside = F.col("_break").isNotNull()
    length = F.col("_rn") - 1 + F.when(inside, -F.col("_break")).otherwise(F.col("_run"))
    d = d.withColumns({run_col: length.cast("long"),
                       **{f"prev1_{c}": F.when(F.col("_rn") > 1, F.col(f"_prev_{c}")).otherwise(F.col("_carried_row")[c])
                          for c in previous}})
    if start_value is not None:
        # A run that goes on from an earlier chunk started there.
        start = F.when(inside, F.col("_start")).otherwise(F.coalesce("_carried_start", "_start"))
        d = d.withColumn(start_col, F.when(F.col(run_col) > 0, start["v"]))
    return d.drop("_k", "_b", "_rn", "_flag", "_stop", "_opens", "_break", "_start", "_run", "_carried_row", "_carried_start",
                  *[f"_prev_{c}" for c in previous])
