import pytest

from trafficlens.sources.tables import HTTP_DUMP_RECORDS
from trafficlens.streaming.ingest import checkpointed_topic_ingest


@pytest.mark.parametrize("files", [1, 5])
def test_ingest_resumes_and_holds_every_record_once(spark, tmp_path, files):
    rows = [(i, "httpdump", 0, i, None, None, "{}") for i in range(50)]
    path = str(tmp_path / "http_dump_records.parquet")
    df = spark.createDataFrame(rows, HTTP_DUMP_RECORDS)
    if files == 1:
        df.toPandas().to_parquet(path, coerce_timestamps="us")
    else:
        df.repartition(files).write.parquet(path)
    copied = checkpointed_topic_ingest(spark, str(tmp_path)).collect()
    assert sorted(r.record_id for r in copied) == list(range(50))
