"""Decoding of HTTP-dump topic records.

A record's ``value`` is a JSON envelope::

    {"fields": {"source_platform": ..., "log_topic": ...}, "message": ...}

``message`` holds one HTTP request or response, either as JSON text inside a
string or as a nested object. A message with the key ``method`` (even when
its value is null) is a request; any other is a response.

Decoding is done with ``from_json`` against declared schemas, so it stays in
the JVM. Fields whose JSON type varies in the wild (``seq``, ``statusCode``,
header values) are read as text and converted with ``try_cast``, so a bad
value nulls one field, never a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .times import event_time_from_text
from .urls import host_of_address, normalize_url

# The platform is read as a variant, which keeps its JSON type.
ENVELOPE_SCHEMA = "struct<fields: struct<source_platform: variant>, message: string>"

# A message is read as a map of its top-level keys to raw values: strings come
# unquoted, anything else as its JSON text. Key presence (``method`` even with
# a null value) and every field then come from one parse of the message.
MESSAGE_SCHEMA = "map<string, string>"
HEADER_SCHEMA = "map<string, string>"

DEFAULT_PLATFORM = "dsmp"
DEFAULT_ZONE = "+08:00"

ROUTE_REQUEST = "request"
ROUTE_RESPONSE = "response"
ROUTE_OTHER = "other_platform"
ROUTE_INVALID = "invalid"


def _one_object(text: Column, schema: str) -> Column:
    """The JSON object that makes up the whole text, or null.

    The parser ignores what follows an object, but not what follows it inside
    an array, so the text is read as the only element of one.
    """
    closed = F.when(F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}")), text)
    found = F.from_json(F.concat(F.lit("["), closed, F.lit("]")), f"array<{schema}>")
    # The lambda's argument is parsed once, however often it is used.
    return F.get(F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, F.get(objects, 0))), 0)


def _number(name: str, type_name: str) -> Column:
    """A message field that is a JSON integer or a string of ASCII digits, as a number; else null."""
    text = F.col("msg").getItem(name)
    json_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json("message"), f"$.{name}", "variant"))
    return (F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(type_name))
            .when(text.rlike(r"^-[0-9]+\z"), F.when(json_type != "STRING", text.try_cast(type_name))))


def header_value(header: Column, name: str) -> Column:
    """First array element of the first header entry named ``name``.

    Names are compared ignoring case; entries keep their order in the record.
    A value that is not a JSON array gives null.
    """
    entries = F.filter(F.map_entries(header), lambda e: F.lower(e["key"]) == F.lit(name))
    raw = F.get(entries, 0)["value"]
    return F.get(F.from_json(raw, "array<string>"), 0)


def unwrap_envelope(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``platform``, ``message`` (text) and ``msg`` (the message's keys and raw values).

    ``platform`` is null unless the value is a JSON object with a string
    ``fields.source_platform``; ``msg`` is null unless ``message`` is a JSON
    object or a string holding one.

    The envelope and the message are each parsed once per record: the parsed
    columns are produced by a generator, which filters on them cannot be
    pushed below, so routing filters reuse the parse instead of repeating it.
    """
    env = records.withColumn("_env", F.explode_outer(F.array(_one_object(F.col(value_col), ENVELOPE_SCHEMA))))
    platform, message = F.col("_env.fields.source_platform"), F.col("_env.message")
    parsed = F.struct(F.when(F.schema_of_variant(platform) == "STRING", platform.cast("string")).alias("platform"),
                      message.alias("message"), _one_object(message, MESSAGE_SCHEMA).alias("msg"))
    return env.select(*records.columns, F.inline(F.array(parsed)))


def route_column(platform: str = DEFAULT_PLATFORM) -> Column:
    """Route of an unwrapped record: request, response, other platform, invalid."""
    p = F.col("platform")
    msg = F.col("msg")
    return (F.when(p.isNull() | msg.isNull(), F.lit(ROUTE_INVALID))
            .when(p != F.lit(platform), F.lit(ROUTE_OTHER))
            .when(F.map_contains_key(msg, "method"), F.lit(ROUTE_REQUEST))
            .otherwise(F.lit(ROUTE_RESPONSE)))


def any_platform_route() -> Column:
    """Route ignoring the platform: request, response or invalid."""
    p = F.col("platform")
    msg = F.col("msg")
    return (F.when(p.isNull() | msg.isNull(), F.lit(ROUTE_INVALID))
            .when(F.map_contains_key(msg, "method"), F.lit(ROUTE_REQUEST))
            .otherwise(F.lit(ROUTE_RESPONSE)))


def invalid_reason() -> Column:
    """First reason a raw record cannot be decoded, or null when it can."""
    v = F.col("value")
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(F.col("platform").isNull(), F.when(_one_object(v, MESSAGE_SCHEMA).isNull(), F.lit("not_json_object"))
                  .otherwise(F.lit("no_platform")))
            .when(F.col("msg").isNull(), F.lit("bad_message")))


def route_records(records: DataFrame, platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Unwrap every record and label it with exactly one route."""
    return unwrap_envelope(records).withColumn("route", route_column(platform))


def field(name: str) -> Column:
    """Raw value of a top-level message field (null when absent)."""
    return F.col("msg").getItem(name)


def decode_requests(records: DataFrame, platform: str = DEFAULT_PLATFORM,
                    zone_offset: str = DEFAULT_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed request rows of one platform (exact, case-sensitive match)."""
    routed = route_records(records, platform)
    header = F.from_json(field("header"), HEADER_SCHEMA)
    return (routed.where(F.col("route") == ROUTE_REQUEST)
            .select(
                "record_id", *keep,
                _number("seq", "bigint").alias("seq"),
                field("src").alias("src"),
                field("dest").alias("dest"),
                field("method").alias("method"),
                field("requestUri").alias("request_uri"),
                normalize_url(field("requestUri")).alias("url"),
                event_time_from_text(field("timestamp"), zone_offset).alias("event_ts"),
                header_value(header, "user-agent").alias("user_agent"),
                header_value(header, "referer").alias("referer"),
                field("appName").alias("app_name"),
            ))


def decode_responses(records: DataFrame, platform: str = DEFAULT_PLATFORM,
                     zone_offset: str = DEFAULT_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed response rows of one platform (exact, case-sensitive match)."""
    routed = route_records(records, platform)
    return (routed.where(F.col("route") == ROUTE_RESPONSE)
            .select(
                "record_id", *keep,
                _number("seq", "bigint").alias("seq"),
                field("src").alias("src"),
                field("dest").alias("dest"),
                host_of_address(field("dest")).alias("client"),
                event_time_from_text(field("timestamp"), zone_offset).alias("event_ts"),
                _number("statusCode", "int").alias("status_code"),
                field("body").alias("body"),
                F.coalesce(field("body") == F.lit("fail"), F.lit(False)).alias("is_failure"),
            ))
