"""Configuration-management reports: sensitive object changes and network
policy changes found in the statement log.

Detection is by text, exactly as an auditor would grep: plain substrings for
the sensitive phrases and whole-text ``ILIKE`` patterns (``_`` is a wildcard)
for network policies.  Each report is a single filtered scan of the log; the
per-user chart aggregate combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privwatch.functions.text import contains_any_ci, ilike_any
from privwatch.functions.timefns import millis_text

# Phrases whose presence marks a sensitive object or privilege change.
SENSITIVE_PHRASES = (
    "create role",
    "manage grants",
    "create integration",
    "create share",
    "create account",
    "monitor usage",
    "ownership",
    "drop table",
    "drop database",
    "create stage",
    "drop stage",
    "alter stage",
)

# Statement types that are network-policy changes by definition.
NETWORK_POLICY_TYPES = ("CREATE_NETWORK_POLICY", "ALTER_NETWORK_POLICY", "DROP_NETWORK_POLICY")
# Whole-text patterns for setting or unsetting a policy; a blank must precede the verb.
NETWORK_POLICY_PATTERNS = ("% set network_policy%", "% unset network_policy%")


def is_privileged_object_change(phrases=SENSITIVE_PHRASES) -> Column:
    """Successful, typed, non-``SELECT`` statement containing a sensitive phrase."""
    return (
        (F.col("execution_status") == "SUCCESS")
        & F.col("query_type").isNotNull()
        & (F.col("query_type") != "SELECT")
        & contains_any_ci(F.col("query_text"), phrases)
    )


def is_network_policy_change() -> Column:
    """A successful network-policy DDL, or a set/unset of a policy by a typed
    statement that is neither ``SELECT`` nor ``UNKNOWN``.

    The second branch has no status test, so failed attempts are reported.
    """
    ddl = (F.col("execution_status") == "SUCCESS") & F.col("query_type").isin(*NETWORK_POLICY_TYPES)
    text = ilike_any(F.col("query_text"), NETWORK_POLICY_PATTERNS) & ~F.col("query_type").isin(
        "SELECT", "UNKNOWN"
    )
    return ddl | text


def privileged_object_changes(statements: DataFrame, phrases=SENSITIVE_PHRASES) -> DataFrame:
    """Statements that change sensitive objects or privileges, newest first.

    One row per statement row however many phrases match.  Phrases are plain
    substrings, so ``create or replace role`` does not match ``create role``.
    """
    return (
        statements.where(is_privileged_object_change(phrases))
        .select("query_text", "user_name", "role_name", "end_time")
        .orderBy(F.col("end_time").desc_nulls_first(), "user_name", "role_name", "query_text")
    )


def network_policy_changes(statements: DataFrame) -> DataFrame:
    """Sentences describing network-policy changes, newest first.

    A statement matching both branches appears once (one filter, not a union).
    """
    return (
        statements.where(is_network_policy_change())
        .orderBy(F.col("end_time").desc_nulls_first(), "user_name", "query_text")
        .select(
            F.concat(
                F.col("user_name"),
                F.lit(" made the following Network Policy change on "),
                millis_text("end_time"),
                F.lit(" ["),
                F.col("query_text"),
                F.lit("]"),
            ).alias("events")
        )
    )


def privileged_changes_by_user(statements: DataFrame, phrases=SENSITIVE_PHRASES) -> DataFrame:
    """Count of :func:`privileged_object_changes` rows per user, largest first."""
    return (
        statements.where(is_privileged_object_change(phrases))
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("num_of_changes"))
        .orderBy(F.desc("num_of_changes"), "user_name")
    )


# Reference SQL (DuckDB dialect).
PRIVILEGED_ROWS_SQL = "execution_status = 'SUCCESS' AND query_type IS NOT NULL AND query_type <> 'SELECT' AND (" + " OR ".join(
    f"contains(lower(query_text), '{p}')" for p in SENSITIVE_PHRASES
) + ")"

NETWORK_POLICY_ROWS_SQL = """(execution_status = 'SUCCESS'
        AND query_type IN ('CREATE_NETWORK_POLICY', 'ALTER_NETWORK_POLICY', 'DROP_NETWORK_POLICY'))
    OR ((query_text ILIKE '% set network_policy%' OR query_text ILIKE '% unset network_policy%')
        AND query_type NOT IN ('SELECT', 'UNKNOWN'))"""

PRIVILEGED_OBJECT_CHANGES_SQL = f"""
SELECT query_text, user_name, role_name, end_time FROM query_history
WHERE {PRIVILEGED_ROWS_SQL}
"""

NETWORK_POLICY_CHANGES_SQL = f"""
SELECT user_name || ' made the following Network Policy change on '
       || strftime(end_time, '%Y-%m-%d %H:%M:%S.%g') || ' [' || query_text || ']' AS events
FROM query_history WHERE {NETWORK_POLICY_ROWS_SQL}
"""

PRIVILEGED_CHANGES_BY_USER_SQL = f"""
SELECT user_name, count(*) AS num_of_changes FROM query_history
WHERE {PRIVILEGED_ROWS_SQL} GROUP BY user_name
"""
