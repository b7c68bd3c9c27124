"""Login CSV lines: ``user_id,ip,status,epoch_seconds`` with no quoting.

Lines are split on ',' exactly as written; trailing empty fields are dropped,
fields after the fourth are ignored. A line is valid when it has at least
four fields, the first and fourth are an optional '-' and ASCII digits that
fit a bigint, and the time lies in [2000-01-01, 2100-01-01). Anything else is
quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .text_files import numbered_lines

# Valid epoch-second range: 2000-01-01T00:00:00Z inclusive to 2100-01-01 exclusive.
MIN_EPOCH_S = 946684800
MAX_EPOCH_S = 4102444800
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``ip``, ``status``, ``ts``, ``is_failure`` and ``reason``.

    ``reason`` is null for a valid line; the typed columns are null otherwise.
    """
    split = lines.withColumn("_f", F.split(F.rtrim(F.col(line_col), F.lit(",")), ",", -1))
    user_txt, ts_txt = F.get("_f", F.lit(0)), F.get("_f", F.lit(3))
    typed = split.withColumns({"_user": F.when(user_txt.rlike(INTEGER_TEXT), user_txt.try_cast("bigint")),
                               "_secs": F.when(ts_txt.rlike(INTEGER_TEXT), ts_txt.try_cast("bigint"))})
    secs = F.col("_secs")
    reason = (F.when(F.col(line_col).isNull() | (F.col(line_col) == ""), F.lit("empty"))
              .when(F.size("_f") < 4, F.lit("too_few_fields"))
              .when(F.col("_user").isNull(), F.lit("bad_user_id"))
              .when(secs.isNull(), F.lit("bad_time"))
              .when((secs < MIN_EPOCH_S) | (secs >= MAX_EPOCH_S), F.lit("time_out_of_range")))
    valid = F.col("reason").isNull()
    return typed.withColumn("reason", reason).select(
        *lines.columns,
        F.when(valid, F.col("_user")).alias("user_id"),
        F.when(valid, F.get("_f", F.lit(1))).alias("ip"),
        F.when(valid, F.get("_f", F.lit(2))).alias("status"),
        F.when(valid, F.timestamp_seconds(secs)).alias("ts"),
        F.when(valid, F.get("_f", F.lit(2)) == F.lit("fail")).alias("is_failure"),
        "reason")


def read_login_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_csv_lines")


def load_login_files(spark: SparkSession, path: str, output: str) -> None:
    """Load login CSV files into a typed table, with invalid lines set apart.

    Files are read in one pass, without header or quoting. See
    :func:`loaded_events` and :func:`quarantined_lines` for the two tables.
    """
    parsed = parse_lines(numbered_lines(spark, path))
    part = F.when(F.col("reason").isNull(), "events").otherwise("quarantine")
    (parsed.withColumns({"part": part, "line": F.when(F.col("reason").isNotNull(), F.col("line"))})
     .write.partitionBy("part").parquet(output))


def _loaded(spark: SparkSession, output: str, part: str, columns: str) -> DataFrame:
    rows = spark.read.schema(f"{columns}, part string").parquet(output)
    return rows.where(F.col("part") == part).drop("part")


def loaded_events(spark: SparkSession, output: str) -> DataFrame:
    """The valid events, each with its file and line."""
    return _loaded(spark, output, "events", "file_name string, file_line long, user_id long, ip string, status string, "
                                            "ts timestamp, is_failure boolean")


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that are no events, with the reason."""
    return _loaded(spark, output, "quarantine", "file_name string, file_line long, line string, reason string")


def valid_events(lines: DataFrame) -> DataFrame:
    return (parse_lines(lines).where(F.col("reason").isNull())
            .select("line_no", "user_id", "ip", "status", "ts", "is_failure"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: file name, line number, line and reason."""
    return (parse_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))
