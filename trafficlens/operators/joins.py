"""Two-stream joins: time bands, tumbling windows, as-of lookups and
one-to-one reconciliation.

Time conditions are turned into equality on a time bucket wherever the
semantics allow, so a key with many rows (a monitor, a hot user) is spread
over many join partitions instead of pairing all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sequences import chunks, earlier_chunks, join_chunks, split_keys


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Inner join of rows with equal ``key`` and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (both bounds inclusive).

    Times are integers (e.g. epoch ms). Right rows are bucketed by
    ``upper - lower + 1`` units; each left row is repeated only for the (at
    most two) buckets its band touches, and the join is an equi-join on key
    and bucket with the band as a residual filter. Column names of the two
    sides must not collide except for ``key``.
    """
    width = upper - lower + 1
    r = right.withColumn("_bucket", F.floor(F.col(right_ts) / F.lit(width)))
    lo = F.floor((F.col(left_ts) + F.lit(lower)) / F.lit(width))
    hi = F.floor((F.col(left_ts) + F.lit(upper)) / F.lit(width))
    lft = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    cond = ((F.col(right_ts) >= F.col(left_ts) + F.lit(lower))
            & (F.col(right_ts) <= F.col(left_ts) + F.lit(upper)))
    return lft.join(r, [key, "_bucket"]).where(cond).drop("_bucket")


def asof_last(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              lookback: int, take: list[str], prefer_smallest: list[str]) -> DataFrame:
    """For each left row, the latest right row of the same key with
    ``left_ts - lookback <= right_ts <= left_ts``.

    Among right rows of equal time, the one with the smallest
    ``prefer_smallest`` columns (a subset of ``take``) wins. Adds the
    ``take`` columns of the chosen right row (null when there is none) and
    ``<right_ts>_matched``, its time.

    Right rows are copied into their own lookback-sized bucket and the next
    one; each left row only needs its own bucket, so the scan is a window
    partitioned by (key, bucket) and a busy key is split by time.
    """
    b = lookback if lookback > 0 else 1
    lb = left.select("*", F.floor(F.col(left_ts) / F.lit(b)).alias("_bucket"),
                     F.lit(1).alias("_side"), F.col(left_ts).alias("_t"))
    rb = right.select(F.col(key), F.col(right_ts).alias("_rt"), *[F.col(c).alias(f"_r_{c}") for c in take],
                      F.explode(F.array(F.floor(F.col(right_ts) / F.lit(b)),
                                        F.floor(F.col(right_ts) / F.lit(b)) + 1)).alias("_bucket"),
                      F.lit(0).alias("_side"), F.col(right_ts).alias("_t"))
    tb_cols = [F.col(f"_r_{c}").desc_nulls_first() for c in prefer_smallest]
    for c in lb.columns:
        if c not in rb.columns:
            rb = rb.withColumn(c, F.lit(None).cast(lb.schema[c].dataType))
    for c in rb.columns:
        if c not in lb.columns:
            lb = lb.withColumn(c, F.lit(None).cast(rb.schema[c].dataType))
    both = lb.unionByName(rb)
    w = (Window.partitionBy(key, "_bucket").orderBy(F.col("_t"), F.col("_side"), *tb_cols)
         .rowsBetween(Window.unboundedPreceding, 0))
    picked = F.last(F.when(F.col("_side") == 0, F.struct(
        F.col("_rt").alias("t"), *[F.col(f"_r_{c}").alias(c) for c in take])), ignorenulls=True).over(w)
    out = both.withColumn("_pick", picked).where(F.col("_side") == 1)
    ok = F.col("_pick.t") >= F.col(left_ts) - F.lit(lookback)
    result = out.select(*left.columns,
                        *[F.when(ok, F.col(f"_pick.{c}")).alias(c) for c in take],
                        F.when(ok, F.col("_pick.t")).alias(f"{right_ts}_matched"))
    return result


def reconcile(app: DataFrame, provider: DataFrame, key: str, ts: str, timeout: int,
              app_cols: list[str], provider_cols: list[str], order_cols: list[str],
              chunk: int = 60_000) -> DataFrame:
    """Pair records of two sides one-to-one per key, within ``timeout``.

    Per key, records are scanned in (time, side: app first, ``order_cols``
    ascending with nulls first) order with one waiting slot per side. A record
    matches the waiting record of the other side when that one is at most
    ``timeout`` older; otherwise the waiting record is reported alone and the
    new one waits (displacing an earlier record of its own side, which is
    reported alone too).

    At most one slot is ever filled, so the waiting record is always the
    previous record of the key, and record i matches record i-1 exactly when
    they can pair and record i-1 did not itself match: inside each run of
    pairable neighbours, every other record matches. Records are scanned in
    ``chunk``-wide time buckets; one table with a row per key and bucket tells
    each bucket its neighbours' records and where the run it opens in began,
    so an order id with very many records is still spread out.

    Returns one row per pair or lone record: ``key``, ``outcome``
    (``matched``, ``provider_missing`` for a lone app record, ``app_missing``
    for a lone provider record), ``app_<ts>`` and the app columns prefixed
    ``app_``, ``provider_<ts>`` and the provider columns prefixed
    ``provider_``.
    """
    def side(df: DataFrame, flag: int, cols: list[str], other: DataFrame, other_cols: list[str]):
        mine = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in cols])
        theirs = other.select(F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in other_cols]))
        empty = F.lit(None).cast(theirs.schema[0].dataType)
        sort = [(F.col(c) if c in df.columns else F.lit(None).cast(
            other.schema[c].dataType)).alias(f"_o{i}") for i, c in enumerate(order_cols)]
        structs = (mine.alias("_app"), empty.alias("_prov")) if flag == 0 else \
            (empty.alias("_app"), mine.alias("_prov"))
        return df.select(F.col(key), F.col(ts).alias("_ts"), F.lit(flag).alias("_side"),
                         *structs, *sort)

    a = side(app, 0, app_cols, provider, provider_cols)
    p = side(provider, 1, provider_cols, app, app_cols)
    order_cols = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_cols))]
    # Exact repeats are numbered so the scan order is total; counting them
    # first keeps a heavily repeated record from gathering in one task.
    both = a.unionByName(p)
    cols = both.columns
    both = (both.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_dup")))
    fwd = [F.col("_ts").asc(), F.col("_side").asc(), *order_cols, F.col("_dup").asc()]

    def pairable(first, second):
        return F.coalesce((first["_side"] != second["_side"]) & (second["_ts"] - first["_ts"] <= F.lit(timeout)), F.lit(False))

    tagged, w = split_keys(both, [key], fwd, F.floor(F.col("_ts") / F.lit(chunk)))
    tagged = tagged.withColumn("_row", F.struct("_side", "_ts", "_app", "_prov")).withColumn("_mark", F.struct("_side", "_ts"))
    tagged = tagged.withColumns({"_last": F.lag("_row").over(w), "_next": F.lead("_mark").over(w)})
    # A run starts at each record that cannot pair with the one before it.
    tagged = tagged.withColumn("_start", F.when((F.col("_rn") > 1) & ~pairable(F.col("_last"), F.col("_mark")), F.col("_rn")))
    tagged = tagged.withColumn("_inside", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    table = (tagged.groupBy("_k", "_b")
             .agg(F.count(F.lit(1)).alias("_n"), F.min_by("_mark", "_rn").alias("_head"), F.max_by("_row", "_rn").alias("_tail"),
                  F.max("_start").alias("_own"))
             .withColumns({"_before": F.coalesce(F.sum("_n").over(earlier_chunks()), F.lit(0)),
                           "_last_tail": F.lag("_tail").over(chunks()), "_next_head": F.lead("_head").over(chunks())})
             .withColumn("_opens", F.when(~pairable(F.col("_last_tail"), F.col("_head")), F.col("_before") + 1))
             .withColumn("_run", F.coalesce("_opens", F.max(F.coalesce(F.col("_before") + F.col("_own"), "_opens"))
                                            .over(earlier_chunks())))
             .select("_k", "_b", "_last_tail", "_next_head", (F.col("_before") - F.col("_run")).alias("_shift")))
    tagged = join_chunks(tagged, table)
    place = F.col("_rn") + F.coalesce(-F.col("_inside"), F.col("_shift"))
    tagged = tagged.withColumns({"_matches_prev": place % 2 == 1, "_prev": F.coalesce("_last", "_last_tail")})
    tagged = tagged.withColumn("_next_matches", ~F.col("_matches_prev") & pairable(
        F.col("_mark"), F.coalesce("_next", "_next_head")))
    # One output row per pair (emitted by its second record) or lone record;
    # the first record of a pair emits nothing.
    matched = F.col("_matches_prev")
    out = (tagged.where(matched | ~F.col("_next_matches"))
           .select(F.col(key),
                   F.when(matched, F.lit("matched"))
                   .when(F.col("_side") == 0, F.lit("provider_missing"))
                   .otherwise(F.lit("app_missing")).alias("outcome"),
                   F.when(matched, F.coalesce("_app", "_prev._app")).otherwise(F.col("_app")).alias("_a"),
                   F.when(matched, F.coalesce("_prov", "_prev._prov")).otherwise(F.col("_prov")).alias("_p")))
    return out.select(key, "outcome",
                      F.col("_a.ts").alias(f"app_{ts}"),
                      *[F.col(f"_a.{c}").alias(f"app_{c}") for c in app_cols],
                      F.col("_p.ts").alias(f"provider_{ts}"),
                      *[F.col(f"_p.{c}").alias(f"provider_{c}") for c in provider_cols])
