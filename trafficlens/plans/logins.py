"""Login abuse jobs over raw login CSV lines.

Events are the valid lines of ``login_csv_lines`` (see
:mod:`trafficlens.sources.login_csv`); a failure is the status ``fail``
exactly. Sequence rules order a user's events by time, then line number, so
results never depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_SECOND, utc_day, utc_minute
from ..operators.arrival import max_before
from ..operators.sequences import run_lengths, with_previous
from ..sources.login_csv import invalid_lines, read_login_lines, valid_events

RUN_LENGTH = 3
RUN_WITHIN_S = 5
LATE_BOUND_S = 3
PAIR_WITHIN_S = 2
WARNING_MSG = "login fail 3 times"
# Line-number chunks for replaying input-order lateness.
LINE_CHUNK = 100_000
# Time chunks that split a busy user's sequence over many tasks.
USER_CHUNK_S = 600


def user_chunk() -> "F.Column":
    return F.floor(F.unix_seconds("ts") / F.lit(USER_CHUNK_S))


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_events(read_login_lines(spark, base_dir))


def parse_login_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed login events; invalid lines go to :func:`login_quarantine`."""
    return events(spark, base_dir)


def login_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_lines(read_login_lines(spark, base_dir))


def drop_late(evts: DataFrame, bound_s: int = LATE_BOUND_S) -> DataFrame:
    """Drop events more than ``bound_s`` before the largest earlier time.

    "Earlier" is input order (line number), as a stream would see the lines.
    """
    judged = max_before(evts, F.col("ts"), [F.col("line_no")],
                        F.floor(F.col("line_no") / F.lit(LINE_CHUNK)), "seen_max")
    late = F.unix_micros("ts") < F.unix_micros("seen_max") - F.lit(bound_s * MICROS_PER_SECOND)
    return judged.where(~F.coalesce(late, F.lit(False))).drop("seen_max")


def failure_runs(evts: DataFrame, n: int = RUN_LENGTH, within_s: int = RUN_WITHIN_S) -> DataFrame:
    """``n`` consecutive failures of a user spanning less than ``within_s``.

    Matches overlap: four quick failures give two alerts.
    """
    order = [F.col("ts"), F.col("line_no")]
    prev = with_previous(evts, ["user_id"], order, ["ts", "line_no", "is_failure"], steps=n - 1,
                         chunk=user_chunk())
    all_fail = F.col("is_failure")
    for i in range(1, n):
        all_fail = all_fail & F.coalesce(F.col(f"prev{i}_is_failure"), F.lit(False))
    first_ts = F.col(f"prev{n - 1}_ts")
    span_ok = (F.unix_micros("ts") - F.unix_micros(first_ts)) < within_s * MICROS_PER_SECOND
    return (prev.where(all_fail & span_ok)
            .select("user_id", first_ts.alias("first_fail_time"),
                    F.col(f"prev{n - 1}_line_no").alias("first_line_no"),
                    F.col("ts").alias("last_fail_time"), F.col("line_no").alias("last_line_no"),
                    F.lit(WARNING_MSG).alias("warning_msg")))


def login_failure_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three consecutive failed logins of a user within five seconds."""
    return failure_runs(drop_late(events(spark, base_dir)))


def failed_login_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user's failure directly after another failure at most 2 s earlier."""
    evts = events(spark, base_dir)
    prev = with_previous(evts, ["user_id"], [F.col("ts"), F.col("line_no")],
                         ["ts", "line_no", "is_failure"], chunk=user_chunk())
    within = (F.unix_micros("ts") - F.unix_micros("prev1_ts")) <= PAIR_WITHIN_S * MICROS_PER_SECOND
    return (prev.where(F.col("is_failure") & F.col("prev1_is_failure") & within)
            .select("user_id", F.col("prev1_ts").alias("first_ts"),
                    F.col("prev1_line_no").alias("first_line_no"),
                    F.col("ts").alias("last_ts"), F.col("line_no").alias("last_line_no")))


STUFFING_MIN_FAILURES = 5
STUFFING_MIN_USERS = 2


def credential_stuffing_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses with many failures over several accounts in one minute."""
    evts = events(spark, base_dir)
    agg = (evts.groupBy("ip", utc_minute(F.col("ts")).alias("minute"))
           .agg(F.count(F.when(F.col("is_failure"), 1)).alias("failures"),
                F.count_distinct(F.when(F.col("is_failure"), F.col("user_id"))).alias("users"),
                F.count(F.lit(1)).alias("attempts")))
    return agg.where((F.col("failures") >= STUFFING_MIN_FAILURES)
                     & (F.col("users") >= STUFFING_MIN_USERS))


def ip_user_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address and day: attempts, accounts, failing accounts, failures."""
    evts = events(spark, base_dir)
    return (evts.groupBy("ip", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct(F.when(F.col("is_failure"), F.col("user_id"))).alias("failing_users"),
                 F.count(F.when(F.col("is_failure"), 1)).alias("failures")))


GUESS_RUN = 3
GUESS_WITHIN_S = 60


def success_after_failure_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins right after three or more failures (within 60 s)."""
    success = F.col("status") == "success"
    # Only successes are reported, so only they need their address.
    evts = events(spark, base_dir).select("user_id", "line_no", "ts", "is_failure", success.alias("is_success"),
                                          F.when(success, F.col("ip")).alias("ip"))
    order = [F.col("ts"), F.col("line_no")]
    runs = run_lengths(evts, ["user_id"], order, F.col("is_failure"), "run_failures",
                       start_col="first_fail_ts", start_value=F.col("ts"), previous=("ts",), chunk=user_chunk())
    within = (F.unix_micros("ts") - F.unix_micros("prev1_ts")) <= GUESS_WITHIN_S * MICROS_PER_SECOND
    return (runs.where(F.col("is_success") & (F.col("run_failures") >= GUESS_RUN) & within)
            .select("user_id", F.col("line_no").alias("success_line_no"),
                    F.col("ts").alias("success_ts"), "ip", "run_failures", "first_fail_ts"))


def login_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and day: attempts by outcome, addresses, first and last time."""
    evts = events(spark, base_dir)
    st = F.col("status")
    return (evts.groupBy("user_id", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(st == "fail", 1)).alias("failures"),
                 F.count(F.when(st == "success", 1)).alias("successes"),
                 F.count(F.when(~st.isin("fail", "success"), 1)).alias("other_status"),
                 F.count_distinct("ip").alias("distinct_ips"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


GATEWAY_USERS = 20


def shared_ip_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts linked through shared addresses, as connected components.

    Addresses used by more than 20 accounts (gateways) are left out.
    """
    from ..operators.graph import connected_components
    evts = events(spark, base_dir)
    users = evts.select("user_id").distinct()
    links = evts.select("user_id", "ip").where(F.col("ip").isNotNull()).distinct()
    fanout = links.groupBy("ip").agg(F.count(F.lit(1)).alias("_users"))
    kept = links.join(fanout.where(F.col("_users") <= GATEWAY_USERS), "ip").select("user_id", "ip")
    groups = connected_components(spark, users, kept, "user_id", "ip")
    return groups.select("user_id", "group_id", "group_size")
