"""Streaming audit jobs: ingest, continuous reports, alerts and grant merges.

Every job reads an audit table as a file stream with its declared schema
(files named ``<table>*.<fmt>`` arriving in one folder), keeps its progress
in a checkpoint folder, and writes through an idempotent sink
(:mod:`privwatch.streaming.sinks`), so stopping and restarting at any point
neither loses nor repeats a row.

Late data: login and statement rows may arrive days (or, after an outage,
months) after their event time, and repeated deliveries may be far apart.
No job relies on a watermark to drop late rows: deduplication is by key
against a durable, day-partitioned table that each job owns, and windowed
counts are recomputed per touched day from that table, so every row counts
exactly once whatever its age.

Each ``start_*`` function returns the running :class:`StreamingQuery`; each
``read_*`` function reads the sink back as the report's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from privwatch.functions.timefns import hour_start
from privwatch.operators.configuration import (
    SENSITIVE_PHRASES,
    is_network_policy_change,
    is_privileged_object_change,
)
from privwatch.operators.grant_records import ROLE_GRANT_KEY, ROLE_GRANT_MERGES, USER_GRANT_KEY, USER_GRANT_MERGES
from privwatch.operators.privileged import admin_grant_statements
from privwatch.sources.tables import SCHEMAS
from privwatch.streaming.sinks import (
    append_and_roll_up,
    append_new_by_key,
    merge_by_key,
    read_merged,
    read_or_empty,
)

FILES_PER_BATCH = 200


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int = FILES_PER_BATCH,
    file_pattern: str | None = None,
) -> DataFrame:
    """A stream of the files arriving in ``folder``, read with the table's declared schema.

    By default the files named ``<table>*.<fmt>`` are read, and those inside
    folders of such names, so one landing folder can serve several tables;
    pass ``file_pattern="*"`` for a folder that holds one table only.  A batch
    takes ``max_files_per_trigger`` files at most, so a backlog comes in parts.
    """
    reader = spark.readStream.format(fmt).schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{folder}/{file_pattern or f'{table}*.{fmt}'}")


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _epoch: sink(batch)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Ingest: append every event once to a durable audit table.

def start_login_ingest(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Append arriving login attempts to ``target``, once per ``event_id``.

    The table is partitioned by ``event_date``; repeated deliveries are
    dropped by key, late rows are kept like any other.
    """
    stream = read_stream(spark, folder, "login_history", fmt, file_pattern=file_pattern)
    return _start(
        stream,
        lambda b: append_new_by_key(b, target, ["event_id"], "event_date", F.to_date("event_timestamp")),
        checkpoint,
        once=once,
    )


def read_login_ingest(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType(list(SCHEMAS["login_history"].fields)).add("event_date", "date")
    return read_or_empty(spark, target, schema).select(*SCHEMAS["login_history"].fieldNames())


def start_statement_ingest(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Append arriving statements to ``target``, once per ``query_id``, partitioned by ``start_date``."""
    stream = read_stream(spark, folder, "query_history", fmt, file_pattern=file_pattern)
    return _start(
        stream,
        lambda b: append_new_by_key(b, target, ["query_id"], "start_date", F.to_date("start_time")),
        checkpoint,
        once=once,
    )


def read_statement_ingest(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType(list(SCHEMAS["query_history"].fields)).add("start_date", "date")
    return read_or_empty(spark, target, schema).select(*SCHEMAS["query_history"].fieldNames())


# Continuous reports over the login stream.

def start_failed_login_bursts(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Failure counts per (exact user, clock hour), each ``event_id`` once, rows of any lateness.

    The job's state is its own table of distinct failed attempts under
    ``<target>/events``, partitioned by day; each batch recounts the hours of
    the days it touched into ``<target>/hours``.  An hour lies in one day, so
    a recount never needs another day's rows.
    """
    def hours(events: DataFrame) -> DataFrame:
        return events.groupBy("day", "user_name", hour_start("event_timestamp").alias("window_start")).agg(
            F.count(F.lit(1)).alias("failures")
        )

    failed = read_stream(spark, folder, "login_history", fmt, file_pattern=file_pattern).where(
        (F.col("is_success") == "NO") & F.col("user_name").isNotNull()
    ).select("event_id", "event_timestamp", "user_name")
    return _start(
        failed,
        lambda b: append_and_roll_up(
            b, f"{target}/events", f"{target}/hours", ["event_id"], "day", F.to_date("event_timestamp"), hours
        ),
        checkpoint,
        once=once,
    )


def read_failed_login_bursts(spark: SparkSession, target: str, threshold: int = 5) -> DataFrame:
    schema = "user_name string, window_start timestamp_ntz, failures long, day date"
    return (
        read_or_empty(spark, f"{target}/hours", StructType.fromDDL(schema))
        .where(F.col("failures") >= threshold)
        .select(
            "user_name",
            "window_start",
            F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
            "failures",
        )
        .orderBy(F.desc("failures"), "user_name", "window_start")
    )


FAILURE_KEY = ["user_name", "error_message"]
FAILURE_MERGES = {"num_of_failures": "max"}


def start_login_failures_running(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Keep the failed-login report (per user and message, repeats counted) current.

    The running count per key lives in the state store (one entry per user
    and message).  Each batch merges the keys it changed into a current-state
    table with ``max``: counts only grow, so a replayed batch changes nothing.
    """
    counts = (
        read_stream(spark, folder, "login_history", fmt, file_pattern=file_pattern)
        .where(F.col("is_success") == "NO")
        .groupBy("user_name", "error_message")
        .agg(F.count(F.lit(1)).alias("num_of_failures"))
    )
    return _start(
        counts,
        lambda b: merge_by_key(b, target, FAILURE_KEY, FAILURE_MERGES),
        checkpoint,
        mode="update",
        once=once,
    )


def read_login_failures_running(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType.fromDDL("user_name string, error_message string, num_of_failures long")
    counts = read_merged(spark, target, schema, FAILURE_KEY, FAILURE_MERGES)
    return counts.orderBy(F.desc("num_of_failures"), "user_name", "error_message")


def start_first_seen_login_ips(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """First successful login time and distinct successes per (user, address).

    Distinct successful attempts are kept under ``<target>/events`` (by day);
    each batch recomputes, for the days it touched, the per-day first time
    and count of every (user, address) into ``<target>/days``.  Copies of an
    attempt share its day, so per-day distinct counts add up exactly.
    """
    def per_day(events: DataFrame) -> DataFrame:
        return events.groupBy("day", "user_name", "client_ip").agg(
            F.min("event_timestamp").alias("first_seen"), F.count(F.lit(1)).alias("successes")
        )

    ok = read_stream(spark, folder, "login_history", fmt, file_pattern=file_pattern).where(
        (F.col("is_success") == "YES") & F.col("user_name").isNotNull()
    ).select("event_id", "event_timestamp", "user_name", "client_ip")
    return _start(
        ok,
        lambda b: append_and_roll_up(
            b, f"{target}/events", f"{target}/days", ["event_id"], "day", F.to_date("event_timestamp"), per_day
        ),
        checkpoint,
        once=once,
    )


def read_first_seen_login_ips(spark: SparkSession, target: str) -> DataFrame:
    schema = "user_name string, client_ip string, first_seen timestamp_ntz, successes long, day date"
    return (
        read_or_empty(spark, f"{target}/days", StructType.fromDDL(schema))
        .groupBy("user_name", "client_ip")
        .agg(F.min("first_seen").alias("first_seen"), F.sum("successes").alias("successes"))
        .orderBy("user_name", "client_ip")
    )


# Alerts over the statement stream.

ALERT_COLUMNS = ["query_id", "user_name", "role_name", "end_time", "query_text"]


def start_privileged_change_alerts(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """One alert per statement that changes a sensitive object or a network policy.

    Alerts are stored partitioned by the statement's start date; a statement
    already alerted (a repeated delivery, or a replayed batch) is skipped.
    """
    alerts = (
        read_stream(spark, folder, "query_history", fmt, file_pattern=file_pattern)
        .withColumn("object_change", F.coalesce(is_privileged_object_change(), F.lit(False)))
        .withColumn("network_policy_change", F.coalesce(is_network_policy_change(), F.lit(False)))
        .where(F.col("object_change") | F.col("network_policy_change"))
        .select(*ALERT_COLUMNS, "object_change", "network_policy_change", "start_time")
    )
    return _start(
        alerts,
        lambda b: append_new_by_key(b, target, ["query_id"], "alert_date", F.to_date("start_time")),
        checkpoint,
        once=once,
    )


def read_privileged_change_alerts(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "query_id string, user_name string, role_name string, end_time timestamp_ntz, "
        "query_text string, object_change boolean, network_policy_change boolean, "
        "start_time timestamp_ntz, alert_date date"
    )
    return read_or_empty(spark, target, StructType.fromDDL(schema)).drop("start_time", "alert_date")


def start_admin_grant_alerts(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """One alert per successful grant of the administrator role."""
    stream = read_stream(spark, folder, "query_history", fmt, file_pattern=file_pattern)
    alerts = admin_grant_statements(stream).select(*ALERT_COLUMNS, "start_time")
    return _start(
        alerts,
        lambda b: append_new_by_key(b, target, ["query_id"], "alert_date", F.to_date("start_time")),
        checkpoint,
        once=once,
    )


def read_admin_grant_alerts(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "query_id string, user_name string, role_name string, end_time timestamp_ntz, "
        "query_text string, start_time timestamp_ntz, alert_date date"
    )
    return read_or_empty(spark, target, StructType.fromDDL(schema)).drop("start_time", "alert_date")


# Merges of grant change records into current-state tables.


def merge_user_grants(updates: DataFrame, target: str) -> None:
    """Merge user-grant rows: earliest revocation wins, greatest grantor kept."""
    merge_by_key(updates, target, USER_GRANT_KEY, USER_GRANT_MERGES)


def merge_role_grants(updates: DataFrame, target: str) -> None:
    """Merge role-grant rows: earliest revocation, latest modification, any grant option."""
    merge_by_key(updates, target, ROLE_GRANT_KEY, ROLE_GRANT_MERGES)


def start_user_grant_merge(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    return _start(
        read_stream(spark, folder, "grants_to_users", fmt, file_pattern=file_pattern),
        lambda b: merge_user_grants(b, target),
        checkpoint,
        once=once,
    )


def read_user_grants(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "grantee_name string, role string, created_on timestamp_ntz, deleted_on timestamp_ntz, "
        "granted_by string"
    )
    return read_merged(spark, target, StructType.fromDDL(schema), USER_GRANT_KEY, USER_GRANT_MERGES)


def start_role_grant_merge(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    return _start(
        read_stream(spark, folder, "grants_to_roles", fmt, file_pattern=file_pattern),
        lambda b: merge_role_grants(b, target),
        checkpoint,
        once=once,
    )


def read_role_grants(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "grantee_name string, privilege string, granted_on string, name string, "
        "table_catalog string, table_schema string, created_on timestamp_ntz, "
        "modified_on timestamp_ntz, deleted_on timestamp_ntz, grant_option boolean, "
        "granted_by string"
    )
    return read_merged(spark, target, StructType.fromDDL(schema), ROLE_GRANT_KEY, ROLE_GRANT_MERGES)


# Reference SQL (DuckDB dialect) for the final content of each sink.
LOGIN_INGEST_SQL = "SELECT DISTINCT * FROM login_history"

STATEMENT_INGEST_SQL = "SELECT DISTINCT * FROM query_history"

FAILED_LOGIN_BURSTS_SQL = """
SELECT user_name, date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT event_id) AS failures
FROM login_history WHERE is_success = 'NO' AND user_name IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT event_id) >= 5
"""

FIRST_SEEN_LOGIN_IPS_SQL = """
SELECT user_name, client_ip, min(event_timestamp) AS first_seen,
       count(DISTINCT event_id) AS successes
FROM login_history WHERE is_success = 'YES' AND user_name IS NOT NULL
GROUP BY 1, 2
"""

_OBJECT_CHANGE = (
    "coalesce(execution_status = 'SUCCESS' AND query_type IS NOT NULL AND query_type <> 'SELECT' AND ("
    + " OR ".join(f"contains(lower(query_text), '{p}')" for p in SENSITIVE_PHRASES)
    + "), false)"
)
_NETWORK_CHANGE = """coalesce((execution_status = 'SUCCESS'
        AND query_type IN ('CREATE_NETWORK_POLICY', 'ALTER_NETWORK_POLICY', 'DROP_NETWORK_POLICY'))
    OR ((query_text ILIKE '% set network_policy%' OR query_text ILIKE '% unset network_policy%')
        AND query_type NOT IN ('SELECT', 'UNKNOWN')), false)"""

PRIVILEGED_CHANGE_ALERTS_SQL = f"""
SELECT DISTINCT query_id, user_name, role_name, end_time, query_text,
       {_OBJECT_CHANGE} AS object_change, {_NETWORK_CHANGE} AS network_policy_change
FROM query_history WHERE {_OBJECT_CHANGE} OR {_NETWORK_CHANGE}
"""

ADMIN_GRANT_ALERTS_SQL = """
SELECT DISTINCT query_id, user_name, role_name, end_time, query_text FROM query_history
WHERE execution_status = 'SUCCESS' AND query_type = 'GRANT'
  AND query_text ILIKE '%grant%accountadmin%to%'
"""

USER_GRANT_MERGE_SQL = """
SELECT grantee_name, role, created_on, min(deleted_on) AS deleted_on, max(granted_by) AS granted_by
FROM grants_to_users GROUP BY 1, 2, 3
"""

ROLE_GRANT_MERGE_SQL = """
SELECT grantee_name, privilege, granted_on, name, table_catalog, table_schema, created_on,
       max(modified_on) AS modified_on, min(deleted_on) AS deleted_on,
       bool_or(grant_option) AS grant_option, max(granted_by) AS granted_by
FROM grants_to_roles GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
