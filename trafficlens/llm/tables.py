"""Reading and keeping tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, with the columns it has."""
    return spark.read.parquet(table_path(base_dir, name))


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    The next steps then start from files that outlive a lost executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id, as a long named ``id``, and the text, named ``text``."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def likely_rows(rows: DataFrame, ids: DataFrame, others: bool = False) -> DataFrame:
    """Rows whose ``id`` may be one of ``ids``: all of these, and at most one in 32 others.

    A join with few ids would move all rows first; after this, it moves little
    else than what it returns. Only a bitmap of four bytes per id is broadcast.
    With ``others``, returns exactly the rows that are left out without it.
    """
    block = 1 << 15
    blocks = -(-32 * ids.count() // block) or 1
    spot = F.pmod(F.xxhash64("id"), F.lit(blocks * block))
    found = np.zeros((blocks, block // 8), np.uint8)
    for number, bits in (ids.select(spot.alias("spot")).groupBy(F.floor(F.col("spot") / block))
                         .agg(F.bitmap_construct_agg(F.col("spot") % block)).collect()):
        found[number] = np.frombuffer(bits, np.uint8)
    table, names = rows.sparkSession.sparkContext.broadcast(found.ravel()), rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column("_spot").to_numpy()
            yield batch.select(names).filter(pa.array((table.value[spots >> 3] >> (spots & 7) & 1) != others))

    return rows.withColumn("_spot", spot).mapInArrow(run, rows.schema)
