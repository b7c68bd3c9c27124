"""A resumed publisher takes many files at once, on made-up requests."""

import json
import os

from pyspark.sql import functions as F

from trafficlens.sources.tables import HTTP_DUMP_RECORDS
from trafficlens.streaming import ingest


def test_resumed_publisher_reads_many_files_at_once(spark, tmp_path, monkeypatch):
    message = {"seq": 1, "src": "127.0.0.1:1", "dest": "127.0.0.1:2", "timestamp": "2025-06-02T08:00:00+08:00",
               "requestUri": "/a", "method": "GET", "header": {}}
    value = json.dumps({"fields": {"source_platform": "dsmp", "log_topic": "http"}, "message": json.dumps(message)})
    columns = {"record_id": F.col("id"), "value": F.lit(value)}
    (spark.range(0, 12, 1, 12).select(*(columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in HTTP_DUMP_RECORDS))
     .write.parquet(str(tmp_path / "http_dump_records.parquet")))
    monkeypatch.setattr(ingest, "scratch_path", lambda _, name: str(tmp_path / name))
    published = ingest.publish_decoded_requests(spark, str(tmp_path)).collect()
    assert sorted(json.loads(r.value)["record_id"] for r in published) == list(range(12))
    assert {r.key for r in published} == {"127.0.0.1"}
    batches = [n for n in os.listdir(tmp_path / "requests-topic-checkpoint" / "commits") if n.isdigit()]
    assert len(batches) < 8
