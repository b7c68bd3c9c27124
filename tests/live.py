"""Feed made-up rows to a stream in batches that are stopped and resumed."""

import os


def run_in_batches(spark, folder, schemas, batches, start):
    """Give ``start`` one stream per schema; each batch has a list of rows per stream.

    The job runs over the first half of the batches, stops, and resumes for the rest.
    """
    half = len(batches) // 2
    for low, high in ((0, half), (half, len(batches))):
        for i, batch in enumerate(batches[low:high], start=low):
            for k, (schema, rows) in enumerate(zip(schemas, batch)):
                os.makedirs(f"{folder}/{k}", exist_ok=True)
                spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/staged-{k}-{i}")
                name, = (n for n in os.listdir(f"{folder}/staged-{k}-{i}") if n.endswith(".parquet"))
                os.link(f"{folder}/staged-{k}-{i}/{name}", f"{folder}/{k}/{i}.parquet")
                os.utime(f"{folder}/{k}/{i}.parquet", (1_700_000_000 + i,) * 2)
        start(*(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{k}")
                for k, schema in enumerate(schemas))).awaitTermination()
