"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but
the last return the columns of the documents; ``run`` writes each result as
Parquet to the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.jaccard_join import jaccard_groups
from trafficlens.llm.line_chunks import drop_repeated_chunks
from trafficlens.llm.mixing import mix_sources
from trafficlens.llm.packing import pack_documents
from trafficlens.llm.queries import word_count
from trafficlens.llm.tables import corpus_table, kept
from trafficlens.llm.toxicity import fit_toxicity

TOXIC_FROM = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, corpus_table(spark, base_dir, "labels"))
    return model.score(docs, score_col="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut multi-line passages that earlier documents have; drop what is left empty by it."""
    cut = drop_repeated_chunks(docs).where((F.col("n_removed") == 0) | (F.trim("text") != "")).drop("n_lines", "n_removed")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies."""
    groups = jaccard_groups(docs.select("doc_id", "text"), size=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights.

    A document that the mix takes in part is used once more if that part is
    half of it or more. Documents without words stay, as no quota holds them.
    """
    sized = docs.withColumns({"_sources": F.array("source"), "_size": word_count("text")})
    taken = mix_sources(sized, "doc_id", "_sources", "_size", weights=[3, 1, 2])
    uses = F.when(F.col("_size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("_size"))).cast("int")
    return (taken.withColumn("_uses", uses).where("_uses > 0")
            .withColumn("_use", F.explode(F.sequence(F.lit(1), "_uses"))).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the chosen documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
