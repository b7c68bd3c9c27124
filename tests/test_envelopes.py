import json

from trafficlens.functions.json_records import decode_responses, invalid_reason, route_records, unwrap_envelope


def record(platform="dsmp", message=None, tail=""):
    return json.dumps({"fields": {"source_platform": platform}, "message": message or {"seq": 1}}) + tail


def test_only_string_platforms_and_whole_objects_are_valid(spark):
    # Made-up records, most of them broken on purpose.
    values = {record(): "response", record(5): "invalid", record(None): "invalid", record(tail=" x"): "invalid",
              record(tail=" \n"): "response", record(message='{"method": 1} x'): "invalid",
              record(message='{"method": 1}'): "request", record("other"): "other_platform", "[1]": "invalid",
              record(message='{"method":"GET"} {}'): "invalid", record(message='{"method":"GET"},{}'): "invalid",
              record() + record(): "invalid", record(message="[1]"): "invalid", "": "invalid", "{": "invalid",
              json.dumps({"fields": json.dumps({"source_platform": "dsmp"}), "message": {}}): "invalid",
              json.dumps({"fields": {"source_platform": 5, "x": {"source_platform": "dsmp"}}, "message": {}}): "invalid",
              json.dumps({"fields": {"x": {"source_platform": "crm"}, "source_platform": "dsmp"}, "message": {}}): "response"}
    df = spark.createDataFrame(list(enumerate(values)), "record_id long, value string")
    got = {r.value: r.route for r in route_records(df).collect()}
    assert got == values


def test_negative_integers_are_numbers(spark):
    df = spark.createDataFrame([(1, record(message={"seq": -5, "statusCode": -1}))], "record_id long, value string")
    row = decode_responses(df).first()
    assert (row.seq, row.status_code) == (-5, -1)


def test_quoted_negative_integers_are_not(spark):
    messages = [{"seq": "-5", "statusCode": "-1"}, {"seq": "5", "statusCode": "200"}, {"seq": "5x", "statusCode": 1.5}, {"seq": "٣"}]
    df = spark.createDataFrame([(i, record(message=m)) for i, m in enumerate(messages)], "record_id long, value string")
    assert sorted((r.record_id, r.seq, r.status_code) for r in decode_responses(df).collect()) == [
        (0, None, None), (1, 5, 200), (2, None, None), (3, None, None)]


def test_reasons_of_broken_records(spark):
    values = {None: "null_value", "{} {}": "not_json_object", "[{}]": "not_json_object", "{}": "no_platform",
              record(5): "no_platform", record(message="{} x"): "bad_message", record(): None}
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert {r.value: r.reason for r in unwrap_envelope(df).select("value", invalid_reason().alias("reason")).collect()} == values
