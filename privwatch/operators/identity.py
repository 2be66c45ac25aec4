"""Identity-management reports: password age, stale users, provisioning tokens
and user-object hygiene."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.functions.timefns import add_months_keep_time, ago, as_of_lit, days_between

SCIM_TOKEN_PATTERN = "select%SYSTEM$GENERATE_SCIM_ACCESS_TOKEN%"
SCIM_TOKEN_WHERE_PATTERN = "select%where%SYSTEM$GENERATE_SCIM_ACCESS_TOKEN%"


def _live_users(users: DataFrame) -> DataFrame:
    return users.where(F.col("deleted_on").isNull())


def oldest_passwords(users: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Live users with a known password time, oldest first, labelled ``'<n> days ago'``.

    ``has_password`` is deliberately not consulted.
    """
    return (
        _live_users(users)
        .where(F.col("password_last_set_time").isNotNull())
        .orderBy("password_last_set_time", "name")
        .select("name", ago("password_last_set_time", as_of).alias("password_last_changed"))
    )


def stale_users(users: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every live user with days since the last login (or creation, if never).

    There is no threshold; the most stale come first, compared as numbers.
    """
    days = days_between(F.coalesce("last_success_login", "created_on"), as_of_lit(as_of))
    return (
        _live_users(users)
        .select("name", days.alias("_days"))
        .orderBy(F.col("_days").desc_nulls_first(), "name")
        .select("name", F.concat(F.col("_days").cast("string"), F.lit(" days ago")).alias("last_login"))
    )


def scim_token_statements(statements: DataFrame) -> DataFrame:
    """Successful provisioning-token generations.

    The text must start with ``select`` (leading blanks or comments hide it)
    and must not have ``where`` between ``select`` and the function name.
    """
    q = F.col("query_text")
    return statements.where(
        (F.col("execution_status") == "SUCCESS")
        & q.ilike(SCIM_TOKEN_PATTERN)
        & ~q.ilike(SCIM_TOKEN_WHERE_PATTERN)
    )


def _expires_in_days(end_time: F.Column, as_of: _dt.datetime, months: int) -> F.Column:
    return days_between(as_of_lit(as_of), add_months_keep_time(end_time, months))


def scim_token_lifecycle(statements: DataFrame, as_of: _dt.datetime, lifetime_months: int = 6) -> DataFrame:
    """Every provisioning-token generation with its age, expiry and days left.

    ``expires_on`` counts from the start time but ``expires_in_days`` from the
    end time, both ``lifetime_months`` later; negative once expired.
    """
    return (
        scim_token_statements(statements)
        .select(
            F.col("user_name").alias("by_whom"),
            ago("start_time", as_of).alias("created_on"),
            add_months_keep_time("start_time", lifetime_months).alias("expires_on"),
            _expires_in_days(F.col("end_time"), as_of, lifetime_months).alias("expires_in_days"),
        )
        .orderBy(F.col("expires_in_days").asc_nulls_last(), "by_whom", "expires_on")
    )


def latest_scim_token_per_user(
    statements: DataFrame, as_of: _dt.datetime, lifetime_months: int = 6
) -> DataFrame:
    """The latest token generation of each user (NULL user one group), with expiry.

    Latest start time wins, ties going to the greatest ``query_id``.  The pick
    is a ``max`` over a (start_time, query_id, end_time) struct, which combines
    map-side, so a user with a huge share of the log is no hot spot.
    """
    latest = (
        scim_token_statements(statements)
        .groupBy("user_name")
        .agg(F.max(F.struct("start_time", "query_id", "end_time")).alias("t"))
    )
    return latest.select(
        F.col("user_name").alias("by_whom"),
        F.col("t.query_id").alias("query_id"),
        F.col("t.start_time").alias("issued_at"),
        add_months_keep_time(F.col("t.start_time"), lifetime_months).alias("expires_on"),
        _expires_in_days(F.col("t.end_time"), as_of, lifetime_months).alias("expires_in_days"),
    ).orderBy(F.col("expires_in_days").asc_nulls_last(), "by_whom")


def expiring_scim_tokens(
    statements: DataFrame, as_of: _dt.datetime, lifetime_months: int = 6, horizon_days: int = 30
) -> DataFrame:
    """Users whose latest token expires within ``horizon_days`` (0 to horizon, inclusive)."""
    return latest_scim_token_per_user(statements, as_of, lifetime_months).where(
        F.col("expires_in_days").between(0, horizon_days)
    )


def dormant_privileged_users(
    users: DataFrame, grants: DataFrame, as_of: _dt.datetime, days: int = 90, admin_role: str = "ACCOUNTADMIN"
) -> DataFrame:
    """Live users idle for more than ``days`` days who still hold live role grants.

    Idle time runs from the last successful login, or from creation for a
    user who never logged in, to ``as_of`` (calendar days).  Such accounts
    keep their access without anyone using it, the classic target for
    credential reuse.  ``live_grants`` counts the user's live grant rows
    (names compared exactly); ``holds_admin`` tells whether one is
    ``admin_role``.  The grants are aggregated per grantee before the join.
    """
    held = (
        grants.where(F.col("deleted_on").isNull())
        .groupBy(F.col("grantee_name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("live_grants"),
            F.max(F.col("role") == admin_role).alias("holds_admin"),
        )
    )
    idle = days_between(F.coalesce("last_success_login", "created_on"), as_of_lit(as_of))
    return (
        _live_users(users)
        .select("user_id", "name", "last_success_login", idle.alias("idle_days"))
        .where(F.col("idle_days") > days)
        .join(held, "name")
        .select("user_id", "name", "last_success_login", "idle_days", "live_grants", "holds_admin")
        .orderBy(F.desc("holds_admin"), F.desc("idle_days"), "user_id")
    )


def folded_name(name: F.Column) -> F.Column:
    """Name without outer white space (Unicode), lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def duplicate_user_names(users: DataFrame) -> DataFrame:
    """Names carried by several user objects once outer blanks and case are ignored."""
    return (
        users.groupBy(folded_name(F.col("name")).alias("folded_name"))
        .agg(
            F.count(F.lit(1)).alias("user_rows"),
            F.count(F.when(F.col("deleted_on").isNull(), 1)).alias("live_rows"),
            F.count_distinct("name").alias("spellings"),
        )
        .where(F.col("user_rows") >= 2)
        .orderBy(F.desc("user_rows"), "folded_name")
    )


def users_without_grants(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Live users whom no live grant names exactly (a different case or a trailing blank does not count)."""
    held = grants.where(F.col("deleted_on").isNull()).select(F.col("grantee_name").alias("name"))
    return (
        _live_users(users).join(held, "name", "left_anti").select("user_id", "name").orderBy("user_id")
    )


# Reference SQL (DuckDB dialect).  {as_of} is a TIMESTAMP literal.
_DAYS_AGO = "CAST(date_diff('day', CAST({col} AS DATE), CAST({{as_of}} AS DATE)) AS VARCHAR) || ' days ago'"
# Months added with the day clipped and a month's last day kept last.
_PLUS_MONTHS = (
    "CASE WHEN CAST({col} AS DATE) = last_day({col}) "
    "THEN CAST(last_day({col} + INTERVAL 6 MONTH) AS TIMESTAMP) "
    "+ ({col} - CAST(CAST({col} AS DATE) AS TIMESTAMP)) "
    "ELSE {col} + INTERVAL 6 MONTH END"
)

OLDEST_PASSWORDS_SQL = f"""
SELECT name, {_DAYS_AGO.format(col='password_last_set_time')} AS password_last_changed
FROM account_users WHERE deleted_on IS NULL AND password_last_set_time IS NOT NULL
"""

STALE_USERS_SQL = f"""
SELECT name, {_DAYS_AGO.format(col='coalesce(last_success_login, created_on)')} AS last_login
FROM account_users WHERE deleted_on IS NULL
"""

_SCIM_ROWS = """
FROM query_history
WHERE execution_status = 'SUCCESS'
  AND query_text ILIKE 'select%SYSTEM$GENERATE_SCIM_ACCESS_TOKEN%'
  AND NOT query_text ILIKE 'select%where%SYSTEM$GENERATE_SCIM_ACCESS_TOKEN%'
"""

SCIM_TOKEN_LIFECYCLE_SQL = f"""
SELECT user_name AS by_whom,
       {_DAYS_AGO.format(col='start_time')} AS created_on,
       {_PLUS_MONTHS.format(col='start_time')} AS expires_on,
       date_diff('day', CAST({{as_of}} AS DATE), CAST({_PLUS_MONTHS.format(col='end_time')} AS DATE))
         AS expires_in_days
{_SCIM_ROWS}
"""

LATEST_SCIM_TOKEN_PER_USER_SQL = f"""
SELECT by_whom, query_id, issued_at,
       {_PLUS_MONTHS.format(col='issued_at')} AS expires_on,
       date_diff('day', CAST({{as_of}} AS DATE), CAST({_PLUS_MONTHS.format(col='end_time')} AS DATE))
         AS expires_in_days
FROM (SELECT user_name AS by_whom, query_id, start_time AS issued_at, end_time,
             row_number() OVER (PARTITION BY user_name
                                ORDER BY start_time DESC, query_id DESC) AS rn
      {_SCIM_ROWS})
WHERE rn = 1
"""

EXPIRING_SCIM_TOKENS_SQL = f"""
SELECT * FROM ({LATEST_SCIM_TOKEN_PER_USER_SQL}) WHERE expires_in_days BETWEEN 0 AND 30
"""

DUPLICATE_USER_NAMES_SQL = """
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS folded_name,
       count(*) AS user_rows,
       count(*) FILTER (WHERE deleted_on IS NULL) AS live_rows,
       count(DISTINCT name) AS spellings
FROM account_users GROUP BY 1 HAVING count(*) >= 2
"""

USERS_WITHOUT_GRANTS_SQL = """
SELECT user_id, name FROM account_users u
WHERE deleted_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM grants_to_users g
                  WHERE g.deleted_on IS NULL AND g.grantee_name = u.name)
"""

DORMANT_PRIVILEGED_USERS_SQL = """
SELECT u.user_id, u.name, u.last_success_login,
       date_diff('day', CAST(coalesce(u.last_success_login, u.created_on) AS DATE), CAST({as_of} AS DATE))
         AS idle_days,
       g.live_grants, g.holds_admin
FROM account_users u
JOIN (SELECT grantee_name, count(*) AS live_grants, bool_or(role = 'ACCOUNTADMIN') AS holds_admin
      FROM grants_to_users WHERE deleted_on IS NULL GROUP BY grantee_name) g ON g.grantee_name = u.name
WHERE u.deleted_on IS NULL
  AND date_diff('day', CAST(coalesce(u.last_success_login, u.created_on) AS DATE), CAST({as_of} AS DATE)) > 90
"""
