"""Privileged-access reports: who holds the administrator role, and how safely.

These read the statement log and the (small) user and grant tables.  Joins of
users with grants are between dimension-sized tables; Spark picks broadcast or
sort-merge from their measured sizes at run time (adaptive execution), so no
side is forced into memory.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.functions.timefns import ago, as_of_lit, days_between, millis_text

ADMIN_ROLE = "ACCOUNTADMIN"
ADMIN_GRANT_PATTERN = "%grant%accountadmin%to%"


def _live(df: DataFrame, col: str = "deleted_on") -> DataFrame:
    return df.where(F.col(col).isNull())


def _live_admin_grants(grants: DataFrame, admin_role: str) -> DataFrame:
    return _live(grants).where(F.col("role") == admin_role)


def admin_grant_statements(statements: DataFrame, pattern: str = ADMIN_GRANT_PATTERN) -> DataFrame:
    """Successful ``GRANT`` statements whose text matches ``pattern`` in any case."""
    return statements.where(
        (F.col("execution_status") == "SUCCESS")
        & (F.col("query_type") == "GRANT")
        & F.col("query_text").ilike(pattern)
    )


def admin_grants(statements: DataFrame, pattern: str = ADMIN_GRANT_PATTERN) -> DataFrame:
    """Sentences for successful grants of the administrator role, newest first.

    ``description`` names the role the statement *ran under* (the log does not
    record the role granted); it is NULL when any part is NULL.
    """
    return (
        admin_grant_statements(statements, pattern)
        .orderBy(F.col("end_time").desc_nulls_first(), "query_text", "user_name", "role_name")
        .select(
            F.concat(
                F.col("user_name"),
                F.lit(" granted the "),
                F.col("role_name"),
                F.lit(" role on "),
                millis_text("end_time"),
            ).alias("description"),
            F.col("query_text").alias("statement"),
        )
    )


# A "grant role <role> to user|role <grantee>" statement, after leading blanks
# and comments; names are bare or double-quoted.
ROLE_GRANT_TEXT = r'(?is)^\s*(?:(?:/\*.*?\*/|--[^\n]*)\s*)*grant\s+role\s+("[^"]+"|[^\s;"]+)\s+to\s+(user|role)\s+("[^"]+"|[^\s;"]+)'


def _identifier(raw: str) -> F.Column:
    """A quoted name without its quotes and case kept; a bare name upper-cased."""
    quoted = F.col(raw).startswith('"')
    return F.when(quoted, F.expr(f"substring({raw}, 2, length({raw}) - 2)")).otherwise(F.upper(raw))


def role_grant_statements(statements: DataFrame) -> DataFrame:
    """Who granted which role to which user or role, read from successful grant statements.

    The statement log records the role a statement *ran under*, not the role
    it granted; this report parses ``grant role <r> to user|role <g>`` (after
    leading blanks and comments) so that an auditor sees the granted role and
    its grantee.  Bare names are upper-cased, quoted names kept as written.
    One row per distinct statement.
    """
    text = F.col("query_text")
    parsed = (
        statements.where((F.col("execution_status") == "SUCCESS") & (F.col("query_type") == "GRANT"))
        .select("query_id", "user_name", "role_name", "end_time", "query_text")
        .dropDuplicates(["query_id"])
        .select(
            "query_id",
            "user_name",
            "role_name",
            "end_time",
            F.regexp_extract(text, ROLE_GRANT_TEXT, 1).alias("_role"),
            F.upper(F.regexp_extract(text, ROLE_GRANT_TEXT, 2)).alias("grantee_kind"),
            F.regexp_extract(text, ROLE_GRANT_TEXT, 3).alias("_grantee"),
        )
        .where(F.col("_role") != "")
    )
    return parsed.select(
        "query_id",
        "user_name",
        "role_name",
        _identifier("_role").alias("granted_role"),
        "grantee_kind",
        _identifier("_grantee").alias("grantee"),
        "end_time",
    ).orderBy(F.col("end_time").desc_nulls_first(), "query_id")


def admins_without_mfa(
    users: DataFrame, grants: DataFrame, as_of: _dt.datetime, admin_role: str = ADMIN_ROLE
) -> DataFrame:
    """Live password users with a live direct admin grant and no second factor.

    One row per (user, grant) pair, so repeated live grants repeat the user; a
    NULL flag excludes the user.  Latest login first, never-logged-in first of all.
    """
    u = _live(users).where(F.col("has_password") & ~F.col("ext_authn_duo"))
    g = _live_admin_grants(grants, admin_role).select(F.col("grantee_name").alias("name"))
    return (
        u.join(g, "name")
        .orderBy(F.col("last_success_login").desc_nulls_first(), "name", "password_last_set_time")
        .select(
            "name",
            ago("last_success_login", as_of).alias("last_login"),
            ago("password_last_set_time", as_of).alias("password_age"),
        )
    )


def admin_default_roles(users: DataFrame, grants: DataFrame, admin_role: str = ADMIN_ROLE) -> DataFrame:
    """Default role of every live user holding a live direct admin grant.

    One row per (grant, user) pair, repeats included; ascending grantee.
    """
    g = _live_admin_grants(grants, admin_role).select("role", "grantee_name")
    u = _live(users).select(F.col("name").alias("grantee_name"), "default_role")
    return g.join(u, "grantee_name").select("role", "grantee_name", "default_role").orderBy(
        "grantee_name", "default_role"
    )


def _direct_admin_users(users: DataFrame, grants: DataFrame, admin_role: str) -> DataFrame:
    g = _live_admin_grants(grants, admin_role).select(F.col("grantee_name").alias("name"))
    return _live(users).join(g, "name", "left_semi")


def admin_default_role_users(
    users: DataFrame, grants: DataFrame, admin_role: str = ADMIN_ROLE
) -> DataFrame:
    """Live direct admins whose default role is missing or is the admin role itself.

    A semi join, so repeated grants do not repeat the user.
    """
    return (
        _direct_admin_users(users, grants, admin_role)
        .where(F.col("default_role").isNull() | (F.col("default_role") == admin_role))
        .select("user_id", "name", "default_role")
        .orderBy("user_id")
    )


def stale_admins(
    users: DataFrame,
    grants: DataFrame,
    as_of: _dt.datetime,
    admin_role: str = ADMIN_ROLE,
    stale_days: int = 90,
) -> DataFrame:
    """Live direct admins who never logged in, or not within ``stale_days`` days."""
    days = days_between("last_success_login", as_of_lit(as_of))
    return (
        _direct_admin_users(users, grants, admin_role)
        .select("user_id", "name", "last_success_login", days.alias("days_since_login"))
        .where(F.col("last_success_login").isNull() | (F.col("days_since_login") > stale_days))
        .orderBy(F.col("days_since_login").desc_nulls_first(), "user_id")
    )


# Statement types that read or load data: routine work that needs no admin role.
ROUTINE_TYPES = ("SELECT", "INSERT", "UPDATE", "DELETE", "MERGE", "COPY", "SHOW", "DESCRIBE")


def admin_role_routine_use(statements: DataFrame, admin_role: str = ADMIN_ROLE) -> DataFrame:
    """Per user, statements run under the admin role and how many were routine work.

    Running everyday queries and loads as the administrator widens the blast
    radius of a stolen session; this report ranks users by such routine
    statements.  Distinct statements only (copies share a ``query_id``);
    ``routine_share`` is routine over all, rounded half up to three places.
    """
    per_user = (
        statements.where(F.col("role_name") == admin_role)
        .select("query_id", "user_name", "query_type", "start_time")
        .dropDuplicates(["query_id"])
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("admin_statements"),
            F.count(F.when(F.col("query_type").isin(*ROUTINE_TYPES), 1)).alias("routine_statements"),
            F.min("start_time").alias("first_use"),
            F.max("start_time").alias("last_use"),
        )
    )
    return per_user.select(
        "user_name",
        "admin_statements",
        "routine_statements",
        rounded_ratio(F.col("routine_statements"), F.col("admin_statements"), 3).alias("routine_share"),
        "first_use",
        "last_use",
    ).orderBy(F.desc("routine_statements"), "user_name")


def rounded_ratio(num: F.Column, den: F.Column, places: int) -> F.Column:
    """``num / den`` rounded to ``places`` decimals, halves up, exactly; NULL if ``den`` is 0.

    For non-negative integer counts ``round(n/d, p) = floor((2*10^p*n + d) / (2d)) / 10^p``.
    The floor is taken exactly, by subtracting the remainder before dividing,
    so no binary fraction can tip a half.
    """
    scale = 10**places
    x = F.lit(2 * scale) * num + den
    y = F.lit(2) * den
    q = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(den > 0, (q / F.lit(scale)).cast("double"))


def mfa_coverage_summary(users: DataFrame) -> DataFrame:
    """One row: second-factor enrolment among live password users."""
    live = _live(users)
    pw = F.col("has_password")
    duo = F.col("ext_authn_duo")
    counts = live.agg(
        F.count(F.lit(1)).alias("live_users"),
        F.count(F.when(pw, 1)).alias("password_users"),
        F.count(F.when(pw & duo, 1)).alias("with_mfa"),
        F.count(F.when(pw & ~duo, 1)).alias("without_mfa"),
    )
    return counts.withColumn(
        "mfa_share", rounded_ratio(F.col("with_mfa"), F.col("password_users"), 3)
    )


# Reference SQL (DuckDB dialect).  {as_of} is a TIMESTAMP literal.
ADMIN_GRANTS_SQL = """
SELECT user_name || ' granted the ' || role_name || ' role on '
       || strftime(end_time, '%Y-%m-%d %H:%M:%S.%g') AS description,
       query_text AS statement
FROM query_history
WHERE execution_status = 'SUCCESS' AND query_type = 'GRANT'
  AND query_text ILIKE '%grant%accountadmin%to%'
"""

ADMINS_WITHOUT_MFA_SQL = """
SELECT u.name,
       CAST(date_diff('day', CAST(u.last_success_login AS DATE), CAST({as_of} AS DATE)) AS VARCHAR)
         || ' days ago' AS last_login,
       CAST(date_diff('day', CAST(u.password_last_set_time AS DATE), CAST({as_of} AS DATE)) AS VARCHAR)
         || ' days ago' AS password_age
FROM account_users u JOIN grants_to_users g ON u.name = g.grantee_name
WHERE u.deleted_on IS NULL AND u.has_password AND NOT u.ext_authn_duo
  AND g.deleted_on IS NULL AND g.role = 'ACCOUNTADMIN'
"""

ADMIN_DEFAULT_ROLES_SQL = """
SELECT g.role, g.grantee_name, u.default_role
FROM grants_to_users g JOIN account_users u ON g.grantee_name = u.name
WHERE g.deleted_on IS NULL AND g.role = 'ACCOUNTADMIN' AND u.deleted_on IS NULL
"""

ADMIN_DEFAULT_ROLE_USERS_SQL = """
SELECT user_id, name, default_role FROM account_users u
WHERE deleted_on IS NULL
  AND (default_role IS NULL OR default_role = 'ACCOUNTADMIN')
  AND EXISTS (SELECT 1 FROM grants_to_users g WHERE g.deleted_on IS NULL
              AND g.role = 'ACCOUNTADMIN' AND g.grantee_name = u.name)
"""

STALE_ADMINS_SQL = """
SELECT user_id, name, last_success_login,
       date_diff('day', CAST(last_success_login AS DATE), CAST({as_of} AS DATE)) AS days_since_login
FROM account_users u
WHERE deleted_on IS NULL
  AND EXISTS (SELECT 1 FROM grants_to_users g WHERE g.deleted_on IS NULL
              AND g.role = 'ACCOUNTADMIN' AND g.grantee_name = u.name)
  AND (last_success_login IS NULL
       OR date_diff('day', CAST(last_success_login AS DATE), CAST({as_of} AS DATE)) > 90)
"""

MFA_COVERAGE_SUMMARY_SQL = """
SELECT live_users, password_users, with_mfa, without_mfa,
       CASE WHEN password_users > 0
            THEN CAST(((2000 * with_mfa + password_users) // (2 * password_users)) AS DOUBLE) / 1000
       END AS mfa_share
FROM (SELECT count(*) AS live_users,
             count(*) FILTER (WHERE has_password) AS password_users,
             count(*) FILTER (WHERE has_password AND ext_authn_duo) AS with_mfa,
             count(*) FILTER (WHERE has_password AND NOT ext_authn_duo) AS without_mfa
      FROM account_users WHERE deleted_on IS NULL)
"""

ADMIN_ROLE_ROUTINE_USE_SQL = """
SELECT user_name, admin_statements, routine_statements,
       CAST((2000 * routine_statements + admin_statements) // (2 * admin_statements) AS DOUBLE) / 1000
         AS routine_share,
       first_use, last_use
FROM (SELECT user_name, count(DISTINCT query_id) AS admin_statements,
             count(DISTINCT query_id) FILTER (WHERE query_type IN
               ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'MERGE', 'COPY', 'SHOW', 'DESCRIBE'))
               AS routine_statements,
             min(start_time) AS first_use, max(start_time) AS last_use
      FROM query_history WHERE role_name = 'ACCOUNTADMIN' GROUP BY user_name)
"""

_ROLE_GRANT_RE = ROLE_GRANT_TEXT.replace("'", "''")
_IDENT = "CASE WHEN starts_with({x}, '\"') THEN {x}[2:-2] ELSE upper({x}) END"

ROLE_GRANT_STATEMENTS_SQL = f"""
SELECT query_id, user_name, role_name,
       {_IDENT.format(x='r')} AS granted_role, upper(k) AS grantee_kind,
       {_IDENT.format(x='g')} AS grantee, end_time
FROM (SELECT DISTINCT query_id, user_name, role_name, end_time,
             regexp_extract(query_text, '{_ROLE_GRANT_RE}', 1) AS r,
             regexp_extract(query_text, '{_ROLE_GRANT_RE}', 2) AS k,
             regexp_extract(query_text, '{_ROLE_GRANT_RE}', 3) AS g
      FROM query_history WHERE execution_status = 'SUCCESS' AND query_type = 'GRANT')
WHERE r <> ''
"""
