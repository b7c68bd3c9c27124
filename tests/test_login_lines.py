"""Login lines become typed events or are set apart with a reason. All lines are made up for the test."""

import pytest

from trafficlens.sources.login_csv import parse_lines, valid_events


@pytest.fixture(scope="module")
def lines(spark):
    texts = ["7,10.0.0.1,fail,1748822402", "-7,,FAIL,1748822402,more,,", "7,10.0.0.1,fail,1748822402\n", None, "", ",,,",
             "7,a,fail,,,", "x,a,fail,1748822402", " 7,a,fail,1748822402", "99999999999999999999,a,fail,1748822402",
             "7,a,fail,+1748822402", "7,a,fail,946684799", "7,a,fail,4102444800"]
    return spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")


def test_reasons(lines):
    got = {r["line_no"]: r for r in parse_lines(lines).collect()}
    assert [got[i]["reason"] for i in range(13)] == [
        None, None, "bad_time", "empty", "empty", "too_few_fields", "too_few_fields", "bad_user_id", "bad_user_id",
        "bad_user_id", "bad_time", "time_out_of_range", "time_out_of_range"]
    assert all(got[i][c] is None for i in range(2, 13) for c in ("user_id", "ip", "status", "ts", "is_failure"))
    assert [tuple(r)[:4] + (r["is_failure"],) for r in sorted(valid_events(lines).collect())] == [
        (0, 7, "10.0.0.1", "fail", True), (1, -7, "", "FAIL", False)]


def test_a_line_is_split_once(lines):
    assert parse_lines(lines)._jdf.queryExecution().executedPlan().toString().count("split(") == 1
