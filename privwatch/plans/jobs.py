"""Ready-to-run jobs: each reads the audit tables it needs from a source and
returns one report as a lazy DataFrame.

``source`` is a folder holding ``<table>.parquet`` (or another format, given
by ``fmt``), a catalog database name with ``fmt="table"``, or a mapping from
table names to places.  Further keyword arguments (``settings``) go to the
report, for example ``trusted_grantors`` or ``service_pattern``.  Jobs that
depend on a reference time take ``as_of``; it defaults to the current time,
read once per call.  Nothing is collected: the caller decides whether to
show, write or count the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from privwatch.functions.timefns import resolve_as_of
from privwatch.operators import (
    access,
    authentication as auth,
    configuration as conf,
    holding,
    identity as ident,
    incidents,
    least_privilege as lp,
    privileged as priv,
    role_graph as rg,
    statements as stm,
)
from privwatch.plans import findings, suites
from privwatch.runtime import scratch_folder
from privwatch.sources import tables
from privwatch.sources.tables import AuditTables, Source
from privwatch.streaming import jobs as sj

AsOf = _dt.datetime | str | None


def _t(spark: SparkSession, source: Source, table: str, fmt: str) -> DataFrame:
    return tables.scan(spark, source, table, fmt)


def _logins(spark, source, fmt):
    return _t(spark, source, "login_history", fmt)


def _statements(spark, source, fmt):
    return _t(spark, source, "query_history", fmt)


def _users(spark, source, fmt):
    return _t(spark, source, "account_users", fmt)


def _roles(spark, source, fmt):
    return _t(spark, source, "account_roles", fmt)


def _user_grants(spark, source, fmt):
    return _t(spark, source, "grants_to_users", fmt)


def _role_grants(spark, source, fmt):
    return _t(spark, source, "grants_to_roles", fmt)


def _schemata(spark, source, fmt):
    return _t(spark, source, "schemata", fmt)


# Typed scans and the load check.


def load_audit_tables(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    """Row counts of the seven audit tables, after checking their declared columns."""
    return tables.load_audit_tables(AuditTables.load(spark, source, fmt))


def scan_login_history(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "login_history", fmt, tables.SCAN_COLUMNS["login_history"])


def scan_query_history(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "query_history", fmt, tables.SCAN_COLUMNS["query_history"])


def scan_users(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "account_users", fmt, tables.SCAN_COLUMNS["account_users"])


def scan_roles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "account_roles", fmt, tables.SCAN_COLUMNS["account_roles"])


def scan_grants_to_users(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "grants_to_users", fmt, tables.SCAN_COLUMNS["grants_to_users"])


def scan_grants_to_roles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "grants_to_roles", fmt, tables.SCAN_COLUMNS["grants_to_roles"])


def scan_schemata(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return tables.scan(spark, source, "schemata", fmt, tables.SCAN_COLUMNS["schemata"])


# Authentication.


def login_failures(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return auth.login_failures(_logins(spark, source, fmt))


def login_failures_by_user(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return auth.login_failures_by_user(_logins(spark, source, fmt))


def auth_by_method(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return auth.auth_by_method(_logins(spark, source, fmt), **settings)


def auth_method_trend_daily(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return auth.auth_method_trend_daily(_logins(spark, source, fmt), **settings)


def keypair_bypass(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return auth.keypair_bypass(_logins(spark, source, fmt), _users(spark, source, fmt), **settings)


def login_outcomes_daily(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return auth.login_outcomes_daily(_logins(spark, source, fmt))


def unknown_user_login_failures(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return auth.unknown_user_login_failures(_logins(spark, source, fmt), _users(spark, source, fmt))


def password_spray_sources(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return auth.password_spray_sources(_logins(spark, source, fmt), **settings)


def approx_distinct_login_ips(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return auth.approx_distinct_login_ips(_logins(spark, source, fmt), **settings)


# Privileged access.


def admin_grants(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return priv.admin_grants(_statements(spark, source, fmt), **settings)


def role_grant_statements(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return priv.role_grant_statements(_statements(spark, source, fmt))


def admins_without_mfa(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings) -> DataFrame:
    return priv.admins_without_mfa(
        _users(spark, source, fmt), _user_grants(spark, source, fmt), resolve_as_of(as_of), **settings
    )


def admin_default_roles(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return priv.admin_default_roles(_users(spark, source, fmt), _user_grants(spark, source, fmt), **settings)


def admin_default_role_users(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return priv.admin_default_role_users(_users(spark, source, fmt), _user_grants(spark, source, fmt), **settings)


def stale_admins(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings) -> DataFrame:
    return priv.stale_admins(
        _users(spark, source, fmt), _user_grants(spark, source, fmt), resolve_as_of(as_of), **settings
    )


def admin_role_routine_use(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return priv.admin_role_routine_use(_statements(spark, source, fmt), **settings)


def mfa_coverage_summary(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return priv.mfa_coverage_summary(_users(spark, source, fmt))


# Identity.


def oldest_passwords(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None) -> DataFrame:
    return ident.oldest_passwords(_users(spark, source, fmt), resolve_as_of(as_of))


def stale_users(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None) -> DataFrame:
    return ident.stale_users(_users(spark, source, fmt), resolve_as_of(as_of))


def scim_token_lifecycle(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings) -> DataFrame:
    return ident.scim_token_lifecycle(_statements(spark, source, fmt), resolve_as_of(as_of), **settings)


def latest_scim_token_per_user(
    spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings
) -> DataFrame:
    return ident.latest_scim_token_per_user(_statements(spark, source, fmt), resolve_as_of(as_of), **settings)


def expiring_scim_tokens(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings) -> DataFrame:
    return ident.expiring_scim_tokens(_statements(spark, source, fmt), resolve_as_of(as_of), **settings)


def dormant_privileged_users(
    spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings
) -> DataFrame:
    return ident.dormant_privileged_users(
        _users(spark, source, fmt), _user_grants(spark, source, fmt), resolve_as_of(as_of), **settings
    )


def duplicate_user_names(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return ident.duplicate_user_names(_users(spark, source, fmt))


def users_without_grants(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return ident.users_without_grants(_users(spark, source, fmt), _user_grants(spark, source, fmt))


# Least privilege and the role graph.


def role_edges(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.role_edges(_role_grants(spark, source, fmt))


def root_roles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.root_roles(_roles(spark, source, fmt), _role_grants(spark, source, fmt))


def role_hierarchy(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.role_hierarchy(_roles(spark, source, fmt), _role_grants(spark, source, fmt))


def role_paths(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.role_paths(_roles(spark, source, fmt), _role_grants(spark, source, fmt))


def role_path_privileges(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.role_path_privileges(_roles(spark, source, fmt), _role_grants(spark, source, fmt))


def root_privilege_counts(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.root_privilege_counts(_roles(spark, source, fmt), _role_grants(spark, source, fmt))


def role_closure(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.role_closure(_role_grants(spark, source, fmt))


def role_cycles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.role_cycles(_role_grants(spark, source, fmt))


def unreachable_roles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return rg.unreachable_roles(_roles(spark, source, fmt), _role_grants(spark, source, fmt))


def user_privilege_totals(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    counts = root_privilege_counts(spark, source, fmt)
    return lp.user_privilege_totals(_user_grants(spark, source, fmt), counts)


def bloated_roles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.bloated_roles(root_privilege_counts(spark, source, fmt))


def grants_to_public(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return lp.grants_to_public(_statements(spark, source, fmt), **settings)


def unmanaged_schema_grants(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return lp.unmanaged_schema_grants(_role_grants(spark, source, fmt), _schemata(spark, source, fmt), **settings)


def user_role_ratio(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.user_role_ratio(_users(spark, source, fmt), _roles(spark, source, fmt))


def avg_role_grants_per_user(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.avg_role_grants_per_user(_user_grants(spark, source, fmt))


def least_used_role_grants(spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None) -> DataFrame:
    return lp.least_used_role_grants(
        _user_grants(spark, source, fmt), _statements(spark, source, fmt), resolve_as_of(as_of)
    )


def unused_roles(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.unused_roles(
        _roles(spark, source, fmt), _user_grants(spark, source, fmt), _statements(spark, source, fmt)
    )


def dangling_grants(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.dangling_grants(
        _user_grants(spark, source, fmt), _users(spark, source, fmt), _roles(spark, source, fmt)
    )


def grantable_privileges(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.grantable_privileges(_role_grants(spark, source, fmt))


def public_role_privileges(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.public_role_privileges(_role_grants(spark, source, fmt))


def grant_churn_daily(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.grant_churn_daily(_user_grants(spark, source, fmt), _role_grants(spark, source, fmt))


def effective_user_privileges(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return lp.effective_user_privileges(_user_grants(spark, source, fmt), _role_grants(spark, source, fmt))


def inherited_admin_users(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return lp.inherited_admin_users(_user_grants(spark, source, fmt), _role_grants(spark, source, fmt), **settings)


def inherited_admins_without_mfa(
    spark: SparkSession, source: Source, fmt: str = "parquet", as_of: AsOf = None, **settings
) -> DataFrame:
    return lp.inherited_admins_without_mfa(
        _users(spark, source, fmt),
        _user_grants(spark, source, fmt),
        _role_grants(spark, source, fmt),
        resolve_as_of(as_of), **settings
    )


def user_role_clusters(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return lp.user_role_clusters(_user_grants(spark, source, fmt), **settings)


# Reviews of access over time, and incident response.


def access_review(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return access.access_review(
        _user_grants(spark, source, fmt), _role_grants(spark, source, fmt), _statements(spark, source, fmt),
        _users(spark, source, fmt), _roles(spark, source, fmt),
    )


def object_privilege_use(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return access.object_privilege_use(_role_grants(spark, source, fmt), _statements(spark, source, fmt))


def admin_escalation(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return access.admin_escalation(_user_grants(spark, source, fmt), _role_grants(spark, source, fmt), **settings)


def unheld_role_use(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return holding.unheld_role_use(
        _statements(spark, source, fmt), _user_grants(spark, source, fmt), _role_grants(spark, source, fmt)
    )


def privileged_access_periods(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return holding.privileged_access_periods(
        _user_grants(spark, source, fmt), _role_grants(spark, source, fmt), _statements(spark, source, fmt), **settings
    )


def role_privilege_drift(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return holding.role_privilege_drift(_roles(spark, source, fmt), _role_grants(spark, source, fmt), **settings)


def spray_breach_activity(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return incidents.spray_breach_activity(_logins(spark, source, fmt), _statements(spark, source, fmt), **settings)


def copied_table_access(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return incidents.copied_table_access(_statements(spark, source, fmt), _role_grants(spark, source, fmt))


def site_audit_findings(
    spark: SparkSession,
    export: str,
    names: dict[str, str] | None = None,
    fmt: str = "parquet",
    as_of: AsOf = None,
    settings: dict[str, dict] | None = None,
) -> DataFrame:
    """Findings per subject in a raw account export that has its own table names.

    Names of tables and columns match in any case; ``names`` gives those that
    differ by more.  ``settings`` holds keyword arguments by report name.
    """
    t = AuditTables.load(spark, tables.export_tables(export, names, fmt), fmt)
    return findings.findings(t, findings.SITE_AUDIT, resolve_as_of(as_of), settings)


def audit_follow_up(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    t = AuditTables.load(spark, source, fmt)
    columns = (*tables.SCHEMAS["schemata"].fieldNames(), "created")
    t.schemata = tables.scan(spark, source, "schemata", fmt, columns)
    return findings.audit_follow_up(t, **settings)


# Configuration.


def privileged_object_changes(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return conf.privileged_object_changes(_statements(spark, source, fmt), **settings)


def network_policy_changes(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return conf.network_policy_changes(_statements(spark, source, fmt))


def privileged_changes_by_user(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return conf.privileged_changes_by_user(_statements(spark, source, fmt), **settings)


# Statement log.


def failed_statements_by_user(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return stm.failed_statements_by_user(_statements(spark, source, fmt))


def statement_fingerprints(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return stm.statement_fingerprints(_statements(spark, source, fmt))


def top_statement_users(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return stm.top_statement_users(_statements(spark, source, fmt), **settings)


def role_usage_summary(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return stm.role_usage_summary(_statements(spark, source, fmt), _roles(spark, source, fmt))


def approx_statement_duration_quantiles(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return stm.approx_statement_duration_quantiles(_statements(spark, source, fmt), **settings)


def review_sample_statements(spark: SparkSession, source: Source, fmt: str = "parquet", seed: int = 0) -> DataFrame:
    return stm.review_sample_statements(_statements(spark, source, fmt), seed=seed)


# Report groups, ad-hoc SQL and writing results.  Without ``dest`` the results
# go to a new folder under the session's shared checkpoint folder.


def _suite(spark: SparkSession, source: Source, suite: str, dest, as_of: AsOf, fmt: str, settings) -> DataFrame:
    t = AuditTables.load(spark, source, fmt, suites.SUITE_TABLES[suite])
    out = dest or scratch_folder(spark, suite)
    return suites.run_suite(t, suite, out, resolve_as_of(as_of), settings=settings)


def authentication_suite(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, as_of: AsOf = None,
    settings: suites.Settings = None,
) -> DataFrame:
    return _suite(spark, source, "authentication", dest, as_of, fmt, settings)


def privileged_access_suite(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, as_of: AsOf = None,
    settings: suites.Settings = None,
) -> DataFrame:
    return _suite(spark, source, "privileged_access", dest, as_of, fmt, settings)


def identity_suite(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, as_of: AsOf = None,
    settings: suites.Settings = None,
) -> DataFrame:
    return _suite(spark, source, "identity", dest, as_of, fmt, settings)


def least_privilege_suite(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, as_of: AsOf = None,
    settings: suites.Settings = None,
) -> DataFrame:
    return _suite(spark, source, "least_privilege", dest, as_of, fmt, settings)


def configuration_suite(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, as_of: AsOf = None,
    settings: suites.Settings = None,
) -> DataFrame:
    return _suite(spark, source, "configuration", dest, as_of, fmt, settings)


def full_audit_run(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, as_of: AsOf = None,
    settings: suites.Settings = None,
) -> DataFrame:
    t = AuditTables.load(spark, source, fmt)
    return suites.full_audit_run(t, dest or scratch_folder(spark, "full-audit"), resolve_as_of(as_of), settings=settings)


# An ad-hoc report: statements and users per statement type and outcome.
STATEMENT_OUTCOMES_SQL = """
SELECT query_type, execution_status,
       count(DISTINCT query_id) AS statements,
       count(DISTINCT user_name) AS users
FROM {query_history}
GROUP BY query_type, execution_status
"""
# The same report over tables registered under their own names.
STATEMENT_OUTCOMES_REFERENCE_SQL = STATEMENT_OUTCOMES_SQL.format(query_history="query_history")


def sql_report(
    spark: SparkSession, source: Source, fmt: str = "parquet", sql: str = STATEMENT_OUTCOMES_SQL
) -> DataFrame:
    return suites.sql_report(AuditTables.load(spark, source, fmt), sql)


def write_report(
    spark: SparkSession, source: Source, fmt: str = "parquet", dest: str | None = None, out_fmt: str = "parquet"
) -> DataFrame:
    """Write the failed-login report and return it as read back from storage."""
    report = auth.login_failures(_logins(spark, source, fmt))
    return suites.write_report(report, dest or scratch_folder(spark, "report"), out_fmt)


# Streaming jobs, run until they have consumed everything available.  Without
# explicit locations the sink and its progress go to a new folder under the
# shared checkpoint folder.


def _run_stream(spark: SparkSession, name: str, start, read, source: str, fmt: str, **kw) -> DataFrame:
    base = scratch_folder(spark, name)
    target, progress = f"{base}/table", f"{base}/progress"
    start(spark, source, target, progress, fmt=fmt, **kw).awaitTermination()
    return read(spark, target)


def login_history_stream_ingest(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(spark, "login-ingest", sj.start_login_ingest, sj.read_login_ingest, source, fmt)


def query_history_stream_ingest(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(spark, "statement-ingest", sj.start_statement_ingest, sj.read_statement_ingest, source, fmt)


def failed_login_bursts(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(
        spark, "login-bursts", sj.start_failed_login_bursts, sj.read_failed_login_bursts, source, fmt
    )


def login_failures_running(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(
        spark, "login-failures", sj.start_login_failures_running, sj.read_login_failures_running, source, fmt
    )


def first_seen_login_ips(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(
        spark, "first-seen-ips", sj.start_first_seen_login_ips, sj.read_first_seen_login_ips, source, fmt
    )


def privileged_change_alerts(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(
        spark, "change-alerts", sj.start_privileged_change_alerts, sj.read_privileged_change_alerts, source, fmt
    )


def admin_grant_alerts(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(
        spark, "admin-alerts", sj.start_admin_grant_alerts, sj.read_admin_grant_alerts, source, fmt
    )


def grants_to_users_upsert(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(spark, "user-grants", sj.start_user_grant_merge, sj.read_user_grants, source, fmt)


def grants_to_roles_upsert(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    return _run_stream(spark, "role-grants", sj.start_role_grant_merge, sj.read_role_grants, source, fmt)


def login_anomaly_scores(spark: SparkSession, source: Source, fmt: str = "parquet") -> DataFrame:
    return auth.login_anomaly_scores(_logins(spark, source, fmt))


def query_type_inference(spark: SparkSession, source: Source, fmt: str = "parquet", **settings) -> DataFrame:
    return stm.query_type_inference(_statements(spark, source, fmt), **settings)
