"""Report groups, ad-hoc SQL reports and writing results.

A *suite* is one page of the audit: a named, ordered group of reports that
share one set of audit tables and one reference time.  Running a suite
writes each report's full result to ``<dest>/<report>`` (replacing what was
there, so a rerun or a restart after a failure gives the same content) and
returns one row per report with the number of rows written, counted from the
written data.

The least-privilege suite computes the per-root privilege totals once,
materialises them, and hands the same result to both reports that need it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.functions.timefns import resolve_as_of
from privwatch.operators import (
    authentication as auth,
    configuration as conf,
    identity as ident,
    least_privilege as lp,
    privileged as priv,
    role_graph as rg,
    statements as stm,
)
from privwatch.runtime import materialize
from privwatch.sources.tables import AuditTables

Report = Callable[[AuditTables, _dt.datetime, dict, dict], DataFrame]
Settings = dict[str, dict] | None


def _statements(t: AuditTables, shared: dict) -> DataFrame:
    """The statement log, summarised when the run did so."""
    return shared.get("statement_summary", t.query_history)


def _text_rows(t: AuditTables, shared: dict) -> DataFrame:
    """The statement rows the text-matching reports read: the flagged ones when
    the run summarised the log, else all."""
    return stm.flagged_statements(shared["statement_summary"]) if "statement_summary" in shared else t.query_history


def _logins(t: AuditTables, shared: dict) -> DataFrame:
    """The login attempts, summarised when the run did so, else the whole log."""
    return shared.get("login_summary", t.login_history)


def _root_counts(t: AuditTables, shared: dict) -> DataFrame:
    if "root_counts" not in shared:
        shared["root_counts"] = materialize(rg.root_privilege_counts(t.account_roles, t.grants_to_roles))
    return shared["root_counts"]


# Reports that read the statement log, all but the first by its text.
STATEMENT_REPORTS = frozenset({
    "least_used_role_grants", "admin_grants", "scim_token_lifecycle", "grants_to_public",
    "privileged_object_changes", "network_policy_changes", "privileged_changes_by_user",
})

# Reports of each suite, in page order.  Each takes the tables, the run's
# reference time, a dict of results shared within the run and the report's settings.
SUITES: dict[str, dict[str, Report]] = {
    "authentication": {
        "login_failures": lambda t, a, s, k: auth.login_failures(_logins(t, s), **k),
        "auth_by_method": lambda t, a, s, k: auth.auth_by_method(_logins(t, s), **k),
        "keypair_bypass": lambda t, a, s, k: auth.keypair_bypass(_logins(t, s), t.account_users, **k),
        "login_failures_by_user": lambda t, a, s, k: auth.login_failures_by_user(_logins(t, s), **k),
    },
    "privileged_access": {
        "admin_grants": lambda t, a, s, k: priv.admin_grants(_text_rows(t, s), **k),
        "admins_without_mfa": lambda t, a, s, k: priv.admins_without_mfa(t.account_users, t.grants_to_users, a, **k),
        "admin_default_roles": lambda t, a, s, k: priv.admin_default_roles(t.account_users, t.grants_to_users, **k),
    },
    "identity": {
        "oldest_passwords": lambda t, a, s, k: ident.oldest_passwords(t.account_users, a, **k),
        "stale_users": lambda t, a, s, k: ident.stale_users(t.account_users, a, **k),
        "scim_token_lifecycle": lambda t, a, s, k: ident.scim_token_lifecycle(_text_rows(t, s), a, **k),
    },
    "least_privilege": {
        "user_privilege_totals": lambda t, a, s, k: lp.user_privilege_totals(t.grants_to_users, _root_counts(t, s), **k),
        "bloated_roles": lambda t, a, s, k: lp.bloated_roles(_root_counts(t, s), **k),
        "grants_to_public": lambda t, a, s, k: lp.grants_to_public(_text_rows(t, s), **k),
        "unmanaged_schema_grants": lambda t, a, s, k: lp.unmanaged_schema_grants(t.grants_to_roles, t.schemata, **k),
        "user_role_ratio": lambda t, a, s, k: lp.user_role_ratio(t.account_users, t.account_roles, **k),
        "avg_role_grants_per_user": lambda t, a, s, k: lp.avg_role_grants_per_user(t.grants_to_users, **k),
        "least_used_role_grants": lambda t, a, s, k: lp.least_used_role_grants(t.grants_to_users, _statements(t, s), a, **k),
    },
    "configuration": {
        "privileged_object_changes": lambda t, a, s, k: conf.privileged_object_changes(_text_rows(t, s), **k),
        "network_policy_changes": lambda t, a, s, k: conf.network_policy_changes(_text_rows(t, s), **k),
        "privileged_changes_by_user": lambda t, a, s, k: conf.privileged_changes_by_user(_text_rows(t, s), **k),
    },
}

# Tables that each suite reads.
SUITE_TABLES: dict[str, tuple[str, ...]] = {
    "authentication": ("login_history", "account_users"),
    "privileged_access": ("query_history", "account_users", "grants_to_users"),
    "identity": ("query_history", "account_users"),
    "least_privilege": (
        "query_history", "account_users", "account_roles", "grants_to_users", "grants_to_roles", "schemata",
    ),
    "configuration": ("query_history",),
}


# Text formats would otherwise cut times to milliseconds (and CSV would drop the header).
_FULL_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TEXT_FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "json": {"timestampNTZFormat": _FULL_TIME},
    "csv": {"timestampNTZFormat": _FULL_TIME, "header": "true"},
}


def write_report(
    df: DataFrame,
    dest: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write a report result and return it as read back from storage.

    ``dest`` is a folder (any Spark file format) or, with ``table``, ignored in
    favour of a catalog table name written with ``saveAsTable``.  The default
    mode replaces earlier content, so writing twice leaves one copy.  Text
    formats keep microseconds and are read back with the report's own schema.
    """
    options = TEXT_FORMAT_OPTIONS.get(fmt, {})
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    if table:
        writer.saveAsTable(table)
        return spark.table(table)
    writer.save(dest)
    reader = spark.read.format(fmt).options(**options)
    if options:
        reader = reader.schema(df.schema)
    return reader.load(dest)


def sql_report(t: AuditTables, sql: str, **params) -> DataFrame:
    """Run caller-supplied Spark SQL as a report over the audit tables.

    Tables are bound by name: write ``{login_history}``, ``{query_history}``,
    ... in the text (the typed DataFrames are substituted, with no temporary
    view left behind); ``{users}`` and ``{roles}`` are short for
    ``{account_users}`` and ``{account_roles}``.  ``params`` binds further
    ``{name}`` values.
    """
    tables = {**t.as_dict(), "users": t.account_users, "roles": t.account_roles}
    return t.spark.sql(sql, **tables, **params)


def _row_count(df: DataFrame, report: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(report).alias("report"), "row_count"
    )


def _write_reports(
    t: AuditTables,
    planned: list[tuple[str, str]],
    dest: str,
    when: _dt.datetime,
    fmt: str,
    shared: dict,
    parallelism: int,
    settings: Settings,
) -> DataFrame:
    """Write each (suite, report) under ``dest`` and return (suite, report, row_count).

    Reports are independent Spark jobs, so up to ``parallelism`` of them are
    submitted at once from separate threads; Spark interleaves their tasks,
    which keeps the cluster busy while small reports finish.  Results shared
    between reports are computed before any report starts: the root privilege
    totals, the login summary and, when several reports need it, the statement
    summary, so each log is scanned once per run.
    """
    unknown = set(settings or {}) - {report for _, report in planned}
    if unknown:
        raise ValueError(f"settings for reports that this run does not have: {sorted(unknown)}")
    if any(suite == "authentication" for suite, _ in planned):
        shared.setdefault("login_summary", materialize(auth.login_summary(t.login_history)))
    if any(suite == "least_privilege" for suite, _ in planned):
        _root_counts(t, shared)
    if sum(report in STATEMENT_REPORTS for _, report in planned) > 1 and "statement_summary" not in shared:
        shared["statement_summary"] = materialize(stm.statement_summary(t.query_history))
    base = dest.rstrip("/")

    def write(item: tuple[str, str]) -> DataFrame:
        suite, report = item
        written = write_report(SUITES[suite][report](t, when, shared, (settings or {}).get(report, {})), f"{base}/{report}", fmt)
        return _row_count(written, report).select(F.lit(suite).alias("suite"), "report", "row_count")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(write, planned))
    return reduce(DataFrame.unionByName, counts)


def run_suite(
    t: AuditTables,
    suite: str,
    dest: str,
    as_of: _dt.datetime | str | None = None,
    fmt: str = "parquet",
    shared: dict | None = None,
    parallelism: int = 4,
    settings: Settings = None,
) -> DataFrame:
    """Run one report group, write every report under ``dest``, return row counts.

    ``as_of`` is read once and used by every report of the suite.  ``settings``
    holds keyword arguments by report name, for example
    ``{"unmanaged_schema_grants": {"trusted_grantors": ["SECURITYADMIN"]}}``.  The result
    has one row per report, (report, row_count), counted from what was
    written; it is a lazy DataFrame over the written folders.
    """
    when = resolve_as_of(as_of)
    planned = [(suite, report) for report in SUITES[suite]]
    out = _write_reports(t, planned, dest, when, fmt, {} if shared is None else shared, parallelism, settings)
    return out.select("report", "row_count")


def full_audit_run(
    t: AuditTables,
    dest: str,
    as_of: _dt.datetime | str | None = None,
    fmt: str = "parquet",
    parallelism: int = 4,
    settings: Settings = None,
) -> DataFrame:
    """All five suites with one reference time; every report written under ``dest``.

    Returns (suite, report, row_count), twenty rows.  Every write replaces the
    report's folder, so a run stopped midway and started again with the same
    ``as_of`` ends with the same written results.
    """
    when = resolve_as_of(as_of)
    planned = [(suite, report) for suite, reports in SUITES.items() for report in reports]
    return _write_reports(t, planned, dest, when, fmt, {}, parallelism, settings)


def _suite_counts_sql(reports: dict[str, str], suite: str | None = None) -> str:
    label = f"'{suite}' AS suite, " if suite else ""
    return "\nUNION ALL\n".join(
        f"SELECT {label}'{name}' AS report, count(*) AS row_count FROM ({sql})" for name, sql in reports.items()
    )


# Reference SQL (DuckDB dialect) of every report in each suite, in page order.
SUITE_REPORT_SQL: dict[str, dict[str, str]] = {
    "authentication": {
        "login_failures": auth.LOGIN_FAILURES_SQL,
        "auth_by_method": auth.AUTH_BY_METHOD_SQL,
        "keypair_bypass": auth.KEYPAIR_BYPASS_SQL,
        "login_failures_by_user": auth.LOGIN_FAILURES_BY_USER_SQL,
    },
    "privileged_access": {
        "admin_grants": priv.ADMIN_GRANTS_SQL,
        "admins_without_mfa": priv.ADMINS_WITHOUT_MFA_SQL,
        "admin_default_roles": priv.ADMIN_DEFAULT_ROLES_SQL,
    },
    "identity": {
        "oldest_passwords": ident.OLDEST_PASSWORDS_SQL,
        "stale_users": ident.STALE_USERS_SQL,
        "scim_token_lifecycle": ident.SCIM_TOKEN_LIFECYCLE_SQL,
    },
    "least_privilege": {
        "user_privilege_totals": lp.USER_PRIVILEGE_TOTALS_SQL,
        "bloated_roles": lp.BLOATED_ROLES_SQL,
        "grants_to_public": lp.GRANTS_TO_PUBLIC_SQL,
        "unmanaged_schema_grants": lp.UNMANAGED_SCHEMA_GRANTS_SQL,
        "user_role_ratio": lp.USER_ROLE_RATIO_SQL,
        "avg_role_grants_per_user": lp.AVG_ROLE_GRANTS_PER_USER_SQL,
        "least_used_role_grants": lp.LEAST_USED_ROLE_GRANTS_SQL,
    },
    "configuration": {
        "privileged_object_changes": conf.PRIVILEGED_OBJECT_CHANGES_SQL,
        "network_policy_changes": conf.NETWORK_POLICY_CHANGES_SQL,
        "privileged_changes_by_user": conf.PRIVILEGED_CHANGES_BY_USER_SQL,
    },
}

# Row counts each suite reports, and those of the full run.
SUITE_COUNTS_SQL: dict[str, str] = {s: _suite_counts_sql(r) for s, r in SUITE_REPORT_SQL.items()}
FULL_AUDIT_RUN_SQL = "\nUNION ALL\n".join(_suite_counts_sql(r, s) for s, r in SUITE_REPORT_SQL.items())
