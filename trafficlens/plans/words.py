"""Word counts over ``word_lines`` (``line_id``, ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tokens import non_empty_tokens, split_tokens
from ..sources.tables import read_table

TOP_WORDS = 20
HLL_LG_K = 14
# Lines per chunk when numbering a word's occurrences in line order.
LINE_CHUNK = 4096


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def tokens_of(line_rows: DataFrame) -> DataFrame:
    """One row per token: line_id, pos (from 0), word."""
    return line_rows.select("line_id", F.posexplode(split_tokens(F.col("value"))).alias("pos", "word"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokens_of(lines(spark, base_dir)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")


def word_counts(line_rows: DataFrame) -> DataFrame:
    return tokens_of(line_rows).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every token, the empty one included."""
    return word_counts(lines(spark, base_dir))


def running_counts(line_rows: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """Running count of each word in (line_id, pos) order.

    Lines are cut into chunks by line id. A word's count before each chunk
    comes from per-(word, chunk) totals, and only the chunk's own occurrences
    are numbered by a window, so a very frequent word is numbered by many
    tasks in parallel.
    """
    toks = tokens_of(line_rows).withColumn("_chunk", F.floor(F.col("line_id") / F.lit(chunk)))
    per_chunk = toks.groupBy("word", "_chunk").agg(F.count(F.lit(1)).alias("_c"))
    before = (per_chunk.withColumn("_before", F.coalesce(F.sum("_c").over(
        Window.partitionBy("word").orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_c"))
    inside = Window.partitionBy("word", "_chunk").orderBy("line_id", "pos")
    numbered = toks.withColumn("_i", F.row_number().over(inside))
    return (numbered.join(before, ["word", "_chunk"])
            .select("line_id", F.col("pos").cast("int").alias("pos"), "word",
                    (F.col("_before") + F.col("_i")).cast("long").alias("n")))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every token occurrence, the word's count so far in line order."""
    return running_counts(lines(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent non-empty words."""
    counts = word_counts(lines(spark, base_dir)).where(F.col("word") != "")
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(TOP_WORDS)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def word_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of adjacent non-empty words within a line, counted."""
    toks = lines(spark, base_dir).select(non_empty_tokens(F.col("value")).alias("t"))
    pairs = toks.where(F.size("t") >= 2).select(F.explode(F.expr(
        "transform(sequence(1, size(t) - 1), i -> struct(t[i - 1] as first, t[i] as second))"
    )).alias("p"))
    return pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty token count and an HLL estimate of the vocabulary size."""
    toks = lines(spark, base_dir).select(F.explode(non_empty_tokens(F.col("value"))).alias("word"))
    return toks.agg(F.count(F.lit(1)).alias("tokens"),
                    F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).alias("approx_words"))
