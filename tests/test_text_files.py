"""Text files as numbered lines, login files and word counts, on made-up files."""

import os

import pytest

from trafficlens.sources.login_csv import load_login_files, loaded_events, quarantined_lines
from trafficlens.sources.text_files import numbered_lines, stream_lines
from trafficlens.sources.topic import topic_records
from trafficlens.streaming.words import start_word_counts, word_counts_so_far

FILES = {"a.csv": b"\xef\xbb\xbfuser,ip\r\n\n7,1.1.1.1,fail,1700000000\n\n7,1.1.1.1,ok,1700000001", "b.csv": b"\n\n\n",
         "marked.csv": b"\xef\xbb\xbf", "empty.csv": b"", "c.csv": "é\r\r\n漢字,x\n".encode() * 50}


@pytest.mark.parametrize("block", ["128MB", "7"])
def test_lines_keep_their_place(spark, tmp_path, block):
    for name, data in FILES.items():
        (tmp_path / name).write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = {(r.file_name, r.file_line): r.line for r in numbered_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = {name: data.decode().split("\n") for name, data in FILES.items() if name != "marked.csv"}
    assert got == {(name, i): line for name, found in lines.items() for i, line in enumerate(found if found[-1] else found[:-1], start=1)}


def test_login_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(FILES["a.csv"])
    load_login_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    events = loaded_events(spark, str(tmp_path / "out")).collect()
    assert sorted((r.file_name, r.file_line, r.user_id, r.status, r.is_failure) for r in events) == [("a.csv", 3, 7, "fail", True), ("a.csv", 5, 7, "ok", False)]
    bad = quarantined_lines(spark, str(tmp_path / "out")).collect()
    assert sorted((r.file_line, r.line, r.reason) for r in bad) == [(1, "﻿user,ip\r", "too_few_fields"), (2, "", "empty"), (4, "", "empty")]


def test_streamed_word_counts_resume(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for i, text in enumerate(["a b\na  \r\n", "b\n", "a\n\n"]):
        (folder / f"{i}.txt").write_text(text, newline="")
        os.utime(folder / f"{i}.txt", (1_700_000_000 + i,) * 2)
        start_word_counts(stream_lines(spark, str(folder)), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert {r.word: r.n for r in word_counts_so_far(spark, str(tmp_path / "out")).collect()} == {"a": 3, "b": 2, "": 2, "\r": 1}


def test_broker_messages_become_records(spark):
    raw = spark.createDataFrame([(bytearray(b"k"), bytearray("é".encode()), "httpdump", 3, 5, None), (None, None, "httpdump", 0, 5, None)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = topic_records(raw)
    from trafficlens.sources.tables import HTTP_DUMP_RECORDS
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in HTTP_DUMP_RECORDS]
    assert [(r.record_id, r.msg_key, r.value) for r in got.collect()] == [((3 << 40) + 5, "k", "é"), (5, None, None)]
