"""Every report with a SQL statement of its result equals that statement run
by DuckDB over the same Parquet tables, on regular and on odd data (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from conftest import AS_OF, at, duck, rows_of, same_multiset, sql_rows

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
from privwatch.plans import jobs
from privwatch.sources import tables

# (job, reference SQL, whether the job takes as_of)
CASES = {
    "login_failures": (jobs.login_failures, auth.LOGIN_FAILURES_SQL, False),
    "login_failures_by_user": (jobs.login_failures_by_user, auth.LOGIN_FAILURES_BY_USER_SQL, False),
    "auth_by_method": (jobs.auth_by_method, auth.AUTH_BY_METHOD_SQL, False),
    "auth_method_trend_daily": (jobs.auth_method_trend_daily, auth.AUTH_METHOD_TREND_DAILY_SQL, False),
    "keypair_bypass": (jobs.keypair_bypass, auth.KEYPAIR_BYPASS_SQL, False),
    "login_outcomes_daily": (jobs.login_outcomes_daily, auth.LOGIN_OUTCOMES_DAILY_SQL, False),
    "unknown_user_login_failures": (jobs.unknown_user_login_failures, auth.UNKNOWN_USER_LOGIN_FAILURES_SQL, False),
    "password_spray_sources": (jobs.password_spray_sources, auth.PASSWORD_SPRAY_SOURCES_SQL, False),
    "admin_grants": (jobs.admin_grants, priv.ADMIN_GRANTS_SQL, False),
    "role_grant_statements": (jobs.role_grant_statements, priv.ROLE_GRANT_STATEMENTS_SQL, False),
    "admins_without_mfa": (jobs.admins_without_mfa, priv.ADMINS_WITHOUT_MFA_SQL, True),
    "admin_default_roles": (jobs.admin_default_roles, priv.ADMIN_DEFAULT_ROLES_SQL, False),
    "admin_default_role_users": (jobs.admin_default_role_users, priv.ADMIN_DEFAULT_ROLE_USERS_SQL, False),
    "stale_admins": (jobs.stale_admins, priv.STALE_ADMINS_SQL, True),
    "mfa_coverage_summary": (jobs.mfa_coverage_summary, priv.MFA_COVERAGE_SUMMARY_SQL, False),
    "admin_role_routine_use": (jobs.admin_role_routine_use, priv.ADMIN_ROLE_ROUTINE_USE_SQL, False),
    "oldest_passwords": (jobs.oldest_passwords, ident.OLDEST_PASSWORDS_SQL, True),
    "stale_users": (jobs.stale_users, ident.STALE_USERS_SQL, True),
    "scim_token_lifecycle": (jobs.scim_token_lifecycle, ident.SCIM_TOKEN_LIFECYCLE_SQL, True),
    "latest_scim_token_per_user": (jobs.latest_scim_token_per_user, ident.LATEST_SCIM_TOKEN_PER_USER_SQL, True),
    "expiring_scim_tokens": (jobs.expiring_scim_tokens, ident.EXPIRING_SCIM_TOKENS_SQL, True),
    "duplicate_user_names": (jobs.duplicate_user_names, ident.DUPLICATE_USER_NAMES_SQL, False),
    "dormant_privileged_users": (jobs.dormant_privileged_users, ident.DORMANT_PRIVILEGED_USERS_SQL, True),
    "users_without_grants": (jobs.users_without_grants, ident.USERS_WITHOUT_GRANTS_SQL, False),
    "role_edges": (jobs.role_edges, rg.ROLE_EDGES_SQL, False),
    "root_roles": (jobs.root_roles, rg.ROOT_ROLES_SQL, False),
    "role_hierarchy": (jobs.role_hierarchy, rg.ROLE_HIERARCHY_SQL, False),
    "role_paths": (jobs.role_paths, rg.ROLE_PATHS_SQL, False),
    "role_path_privileges": (jobs.role_path_privileges, rg.ROLE_PATH_PRIVILEGES_SQL, False),
    "root_privilege_counts": (jobs.root_privilege_counts, rg.ROOT_PRIVILEGE_COUNTS_SQL, False),
    "role_closure": (jobs.role_closure, rg.ROLE_CLOSURE_SQL, False),
    "unreachable_roles": (jobs.unreachable_roles, rg.UNREACHABLE_ROLES_SQL, False),
    "user_privilege_totals": (jobs.user_privilege_totals, lp.USER_PRIVILEGE_TOTALS_SQL, False),
    "bloated_roles": (jobs.bloated_roles, lp.BLOATED_ROLES_SQL, False),
    "grants_to_public": (jobs.grants_to_public, lp.GRANTS_TO_PUBLIC_SQL, False),
    "unmanaged_schema_grants": (jobs.unmanaged_schema_grants, lp.UNMANAGED_SCHEMA_GRANTS_SQL, False),
    "user_role_ratio": (jobs.user_role_ratio, lp.USER_ROLE_RATIO_SQL, False),
    "avg_role_grants_per_user": (jobs.avg_role_grants_per_user, lp.AVG_ROLE_GRANTS_PER_USER_SQL, False),
    "least_used_role_grants": (jobs.least_used_role_grants, lp.LEAST_USED_ROLE_GRANTS_SQL, True),
    "unused_roles": (jobs.unused_roles, lp.UNUSED_ROLES_SQL, False),
    "dangling_grants": (jobs.dangling_grants, lp.DANGLING_GRANTS_SQL, False),
    "grantable_privileges": (jobs.grantable_privileges, lp.GRANTABLE_PRIVILEGES_SQL, False),
    "public_role_privileges": (jobs.public_role_privileges, lp.PUBLIC_ROLE_PRIVILEGES_SQL, False),
    "grant_churn_daily": (jobs.grant_churn_daily, lp.GRANT_CHURN_DAILY_SQL, False),
    "effective_user_privileges": (jobs.effective_user_privileges, lp.EFFECTIVE_USER_PRIVILEGES_SQL, False),
    "inherited_admin_users": (jobs.inherited_admin_users, lp.INHERITED_ADMIN_USERS_SQL, False),
    "inherited_admins_without_mfa": (
        jobs.inherited_admins_without_mfa, lp.INHERITED_ADMINS_WITHOUT_MFA_SQL, True
    ),
    "privileged_object_changes": (jobs.privileged_object_changes, conf.PRIVILEGED_OBJECT_CHANGES_SQL, False),
    "network_policy_changes": (jobs.network_policy_changes, conf.NETWORK_POLICY_CHANGES_SQL, False),
    "privileged_changes_by_user": (jobs.privileged_changes_by_user, conf.PRIVILEGED_CHANGES_BY_USER_SQL, False),
    "failed_statements_by_user": (jobs.failed_statements_by_user, stm.FAILED_STATEMENTS_BY_USER_SQL, False),
    "top_statement_users": (jobs.top_statement_users, stm.TOP_STATEMENT_USERS_SQL, False),
    "role_usage_summary": (jobs.role_usage_summary, stm.ROLE_USAGE_SUMMARY_SQL, False),
    "statement_fingerprints": (jobs.statement_fingerprints, stm.STATEMENT_FINGERPRINTS_SQL, False),
    "query_type_inference": (jobs.query_type_inference, stm.QUERY_TYPE_INFERENCE_SQL, False),
    "role_cycles": (jobs.role_cycles, rg.ROLE_CYCLES_SQL, False),
    "access_review": (jobs.access_review, access.ACCESS_REVIEW_SQL, False),
    "object_privilege_use": (jobs.object_privilege_use, access.OBJECT_PRIVILEGE_USE_SQL, False),
    "admin_escalation": (jobs.admin_escalation, access.ADMIN_ESCALATION_SQL, False),
    "unheld_role_use": (jobs.unheld_role_use, holding.UNHELD_ROLE_USE_SQL, False),
    "privileged_access_periods": (jobs.privileged_access_periods, holding.PRIVILEGED_ACCESS_PERIODS_SQL, False),
    "role_privilege_drift": (jobs.role_privilege_drift, holding.ROLE_PRIVILEGE_DRIFT_SQL, False),
    "spray_breach_activity": (jobs.spray_breach_activity, incidents.SPRAY_BREACH_ACTIVITY_SQL, False),
    "copied_table_access": (jobs.copied_table_access, incidents.COPIED_TABLE_ACCESS_SQL, False),
    "load_audit_tables": (jobs.load_audit_tables, tables.LOAD_AUDIT_TABLES_SQL, False),
    "scan_login_history": (jobs.scan_login_history, tables.SCAN_SQL["login_history"], False),
    "scan_query_history": (jobs.scan_query_history, tables.SCAN_SQL["query_history"], False),
    "scan_users": (jobs.scan_users, tables.SCAN_SQL["account_users"], False),
    "scan_roles": (jobs.scan_roles, tables.SCAN_SQL["account_roles"], False),
    "scan_grants_to_users": (jobs.scan_grants_to_users, tables.SCAN_SQL["grants_to_users"], False),
    "scan_grants_to_roles": (jobs.scan_grants_to_roles, tables.SCAN_SQL["grants_to_roles"], False),
    "scan_schemata": (jobs.scan_schemata, tables.SCAN_SQL["schemata"], False),
    "sql_report": (jobs.sql_report, jobs.STATEMENT_OUTCOMES_REFERENCE_SQL, False),
}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql, dated = CASES[name]
    df = job(spark, folder, as_of=AS_OF) if dated else job(spark, folder)
    got = rows_of(df)
    want = sql_rows(duck(folder), at(sql))
    assert same_multiset(got, want), f"{name}: {len(got)} rows from Spark, {len(want)} from SQL"


def test_reports_are_not_trivially_empty(spark, sf001):
    for name in ("login_failures", "role_paths", "grants_to_public", "least_used_role_grants"):
        job, _, dated = CASES[name]
        df = job(spark, sf001, as_of=AS_OF) if dated else job(spark, sf001)
        assert df.count() > 0, name
