"""Reports of the corpus operators over the standard tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hash_forest import nearest_vectors
from .hilbert_shards import hilbert_shards
from .html_text import main_texts
from .jaccard_join import jaccard_groups
from .line_chunks import drop_repeated_chunks
from .mixing import mix_sources
from .packing import pack_documents
from .quality_rules import fails_base_rules, text_quality
from .source_divergence import source_divergence
from .substring_dedup import drop_repeated_passages
from .tables import corpus_table, kept
from .toxicity import fit_toxicity


def near_equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return jaccard_groups(corpus_table(spark, base_dir, "documents"), size=3, percent=90)


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document."""
    docs = kept(corpus_table(spark, base_dir, "documents").select(
        "doc_id", F.array("source").alias("sources"), word_count("text").alias("size")), "sized-documents")
    return mix_sources(docs, "doc_id", "sources", "size", weights=[3, 1, 2]).select(
        "doc_id", "size", F.element_at("source_sizes", 1).alias("source_size"),
        F.element_at("target", 1).alias("target"), "taken", F.element_at("sources", 1).alias("source"))


def metadata_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 24 shards of equal row counts along source, language and size."""
    docs = kept(corpus_table(spark, base_dir, "documents").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")), "document-metadata")
    return hilbert_shards(docs, ["source", "lang", "size"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_place")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = corpus_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return main_texts(pages, "html").select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth one, searched among all."""
    vectors = corpus_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    found = nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels.

    Documents whose id has a CRC-32 of remainder 2 modulo 4 are held out.
    """
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = corpus_table(spark, base_dir, "labels").where(~held_out)
    scored = fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the multi-line passages that earlier ones have."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_chunks(docs).select("doc_id", "n_lines", "n_removed", "text")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, related ones together.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(corpus_table(spark, base_dir, "documents"), model, end_id=2)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without 20-word runs that start earlier."""
    docs = corpus_table(spark, base_dir, "documents")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_term_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source."""
    return source_divergence(corpus_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", text_quality("text").alias("quality"))
    return (docs.withColumn("base_failed", fails_base_rules(F.col("quality")))
            .select("doc_id", "quality.*", "base_failed").withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
            .drop("in_band"))
