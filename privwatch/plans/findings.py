"""Findings: what the audit reports say about each user, role, address or grantor.

A finding is a report and the subject its rows name.  Reports of different
shapes become comparable that way: between subjects, and between two audits.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.functions.timefns import as_of_lit
from privwatch.operators import (
    authentication as auth,
    grant_records,
    identity as ident,
    least_privilege as lp,
    privileged as priv,
    role_graph as rg,
)
from privwatch.runtime import materialize
from privwatch.sources.tables import AuditTables

AUDIT_FROM, AUDIT_TO = _dt.datetime(2025, 7, 1), _dt.datetime(2026, 1, 1)

# Each report with the column that names its subject.  Reports take the tables,
# the reference time and the report's own settings.
Finder = tuple[Callable[..., DataFrame], str]
REPORTS: dict[str, Finder] = {
    "keypair_bypass": (lambda t, a, **k: auth.keypair_bypass(t.login_history, t.account_users, **k), "user_name"),
    "password_spray_sources": (lambda t, a, **k: auth.password_spray_sources(t.login_history, **k), "client_ip"),
    "admins_without_mfa": (lambda t, a, **k: priv.admins_without_mfa(t.account_users, t.grants_to_users, a, **k), "name"),
    "stale_admins": (lambda t, a, **k: priv.stale_admins(t.account_users, t.grants_to_users, a, **k), "name"),
    "admin_default_role_users": (lambda t, a, **k: priv.admin_default_role_users(t.account_users, t.grants_to_users, **k), "name"),
    "expiring_scim_tokens": (lambda t, a, **k: ident.expiring_scim_tokens(t.query_history, a, **k), "by_whom"),
    "dangling_grants": (lambda t, a, **k: lp.dangling_grants(t.grants_to_users, t.account_users, t.account_roles, **k), "grantee_name"),
    "unmanaged_schema_grants": (lambda t, a, **k: lp.unmanaged_schema_grants(t.grants_to_roles, t.schemata, **k), "granted_by"),
    "inherited_admin_users": (lambda t, a, **k: lp.inherited_admin_users(t.grants_to_users, t.grants_to_roles, **k), "grantee_name"),
    "users_without_grants": (lambda t, a, **k: ident.users_without_grants(t.account_users, t.grants_to_users, **k), "name"),
    "unused_roles": (lambda t, a, **k: lp.unused_roles(t.account_roles, t.grants_to_users, t.query_history, **k), "name"),
    "unreachable_roles": (lambda t, a, **k: rg.unreachable_roles(t.account_roles, t.grants_to_roles, **k), "name"),
    "role_cycles": (lambda t, a, **k: rg.role_cycles(t.grants_to_roles, **k), "name"),
}
SITE_AUDIT = (
    "keypair_bypass", "admins_without_mfa", "stale_admins", "admin_default_role_users",
    "expiring_scim_tokens", "password_spray_sources", "dangling_grants", "unmanaged_schema_grants",
)
FOLLOW_UP = (
    "inherited_admin_users", "users_without_grants", "unused_roles", "unreachable_roles",
    "role_cycles", "dangling_grants", "unmanaged_schema_grants", "password_spray_sources",
)


def findings(
    t: AuditTables, reports: tuple[str, ...], as_of: _dt.datetime, settings: dict[str, dict] | None = None
) -> DataFrame:
    """(report, subject, findings): the number of rows each report has for a subject.

    ``settings`` holds keyword arguments by report name.
    """
    unknown = set(settings or {}) - set(reports)
    if unknown:
        raise ValueError(f"settings for reports that this run does not have: {sorted(unknown)}")

    def count(name: str) -> DataFrame:
        report, subject = REPORTS[name]
        rows = report(t, as_of, **(settings or {}).get(name, {}))
        return rows.groupBy(F.col(subject).alias("subject")).agg(F.count("*").alias("findings")).select(F.lit(name).alias("report"), "subject", "findings")

    return reduce(DataFrame.unionByName, map(count, reports))


def account_at(t: AuditTables, when: _dt.datetime) -> AuditTables:
    """The account as it was at ``when``: later events and objects are gone, later deletions undone.

    Grants come as one row each, whatever number of records they have.
    """
    at = as_of_lit(when)

    def then(df: DataFrame, created: str = "created_on", deleted: str = "deleted_on") -> DataFrame:
        return df.where(F.col(created) <= at).withColumn(deleted, F.when(F.col(deleted) <= at, F.col(deleted)))

    return AuditTables(
        login_history=t.login_history.where(F.col("event_timestamp") <= at),
        query_history=t.query_history.where(F.col("start_time") <= at),
        account_users=then(t.account_users),
        account_roles=then(t.account_roles),
        grants_to_users=then(grant_records.user_grants(t.grants_to_users)),
        grants_to_roles=then(grant_records.role_grants(t.grants_to_roles)).withColumn("granted_to", F.lit("ROLE")),
        schemata=then(t.schemata, "created", "deleted"),
    )


def audit_follow_up(t: AuditTables, from_time: _dt.datetime = AUDIT_FROM, to_time: _dt.datetime = AUDIT_TO) -> DataFrame:
    """Findings of two audits of one account: ``new``, ``settled`` or still ``open``.

    ``t.schemata`` needs its column ``created`` besides the declared ones.
    """

    def audit(when: _dt.datetime, status: str) -> DataFrame:
        then = account_at(t, when)
        # The role walks read the grants many times.
        then.grants_to_users, then.grants_to_roles = materialize(then.grants_to_users), materialize(then.grants_to_roles)
        return findings(then, FOLLOW_UP, when).select("report", "subject", F.lit(status).alias("status"))

    both = audit(from_time, "settled").union(audit(to_time, "new")).groupBy("report", "subject")
    both = both.agg(F.min("status").alias("status"), F.max("status").alias("_other"))
    return both.select("report", "subject", F.when(F.col("status") == F.col("_other"), F.col("status")).otherwise("open").alias("status"))
