"""A tiny account whose every report result was worked out by hand.

The rows are small on purpose: each one pins a rule that is easy to get
wrong (NULL groups, labels with a trailing blank, day counts across
midnight, month ends, text sorting of ages, per-path counting, ...).  All
names and statements are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from privwatch.operators import (
    authentication as auth,
    configuration as conf,
    identity as ident,
    least_privilege as lp,
    privileged as priv,
    role_graph as rg,
    statements as stm,
)
from privwatch.sources.tables import SCHEMAS, AuditTables

AS_OF = dt.datetime(2024, 3, 10, 1, 0, 0)


def d(month: int, day: int, h: int = 0, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, h, m, s)


def frame(spark, table: str, rows: list[dict]):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


LOGINS = [
    ("ADA", "NO", "BAD_PASSWORD", "PASSWORD", None),
    ("ADA", "NO", "BAD_PASSWORD", "PASSWORD", None),
    ("ADA", "NO", None, "PASSWORD", None),
    ("ADA", "YES", None, "PASSWORD", "PUSH"),
    ("CY", "YES", None, None, None),
    ("ETL_SVC", "YES", None, "OAUTH", None),
    ("ETL_SVC", "YES", None, "RSA_KEYPAIR", None),
    ("WORKSHEETS_APP_USER", "YES", None, "PASSWORD", None),
]

STATEMENTS = [
    ("q1", "ADA", "ACCOUNTADMIN", "SELECT", "SUCCESS", "select system$generate_scim_access_token(idp)",
     d(2, 29, 23, 59, 59), d(3, 1, 0, 0, 1)),
    ("q2", "ADA", "B", "GRANT", "SUCCESS", "grant role accountadmin to user bo", d(3, 1), d(3, 1)),
    ("q3", "ADA", "ACCOUNTADMIN", "SELECT", "SUCCESS", "select 1 where t = system$generate_scim_access_token",
     d(3, 2), d(3, 2)),
    ("q4", "ETL_SVC", "A", "GRANT", "SUCCESS", "grant monitor on schema db.public to role b", d(3, 3), d(3, 3)),
    ("q5", "CY", "ACCOUNTADMIN", "ALTER_ACCOUNT", "FAIL", "alter account set network_policy = p", d(3, 4), d(3, 4)),
    ("q6", "CY", "ACCOUNTADMIN", "CREATE_NETWORK_POLICY", "FAIL", "create network policy p", d(3, 5), d(3, 5)),
    ("q7", "CY", "ACCOUNTADMIN", "CREATE", "SUCCESS", "create role x", d(3, 6), d(3, 6)),
    ("q8", "CY", "ACCOUNTADMIN", "CREATE", "SUCCESS", "create or replace role x", d(3, 7), d(3, 7)),
]

USERS = [
    (1, "ADA", "A", d(1, 1), None, d(3, 9, 23), d(1, 1), True, False, False),
    (2, "BO", None, d(3, 1), None, None, d(3, 1), True, False, False),
    (3, "CY", "ACCOUNTADMIN", d(1, 1), None, d(3, 10, 0, 30), d(2, 29), True, False, None),
    (4, "ETL_SVC", "A", d(2, 1), None, d(3, 8, 12), None, False, True, False),
    (5, "ETL_SVC", None, d(1, 1), d(1, 31), None, None, False, True, False),
]

ROLES = [("ACCOUNTADMIN", None), ("A", None), ("B", None), ("LEAF", None), ("EMPTY", None),
         ("ORPHAN", None), ("GONE", d(2, 1)), ("OLD", d(2, 1))]

USER_GRANTS = [
    ("ADA", "ACCOUNTADMIN", d(1, 1), None),
    ("ADA", "EMPTY", d(2, 29), None),
    ("BO", "ACCOUNTADMIN", d(3, 1), None),
    ("BO", "EMPTY", d(3, 1), d(3, 2)),
    ("CY", "ACCOUNTADMIN", d(1, 1), None),
    ("ETL_SVC", "A", d(2, 1), None),
]

ROLE_GRANTS = [
    ("ACCOUNTADMIN", "USAGE", "ROLE", "A", None, None, None, None),
    ("ACCOUNTADMIN", "USAGE", "ROLE", "B", None, None, None, None),
    ("A", "USAGE", "ROLE", "LEAF", None, None, None, None),
    ("B", "USAGE", "ROLE", "LEAF", None, None, None, None),
    ("A", "USAGE", "ROLE", "EMPTY", None, None, None, d(2, 1)),
    ("GONE", "USAGE", "ROLE", "ORPHAN", None, None, None, None),
    ("B", "OWNERSHIP", "ROLE", "EMPTY", None, None, None, None),
    ("A", "SELECT", "TABLE", "T1", "DB", "OPEN", "B", None),
    ("LEAF", "SELECT", "TABLE", "T2", "DB", "OPEN", "A", None),
    ("LEAF", "INSERT", "TABLE", "T2", "DB", "OPEN", "SECURITYADMIN", None),
    ("LEAF", "SELECT", "TABLE", "T3", "DB", "MANAGED", "B", None),
    ("LEAF", "DELETE", "TABLE", "T2", "DB", "OPEN", "B", d(2, 1)),
]

SCHEMATA = [(1, "OPEN", "DB", "A", "NO", None), (2, "MANAGED", "DB", "A", "YES", None)]


@pytest.fixture(scope="module")
def t(spark) -> AuditTables:
    logins = [
        dict(event_id=i, event_timestamp=d(3, 1, i), event_type="LOGIN", user_name=u, client_ip="10.0.0.1",
             reported_client_type="WEB", is_success=ok, error_message=msg,
             first_authentication_factor=f1, second_authentication_factor=f2)
        for i, (u, ok, msg, f1, f2) in enumerate(LOGINS)
    ]
    stmts = [
        dict(query_id=q, user_name=u, role_name=r, query_type=k, execution_status=st, query_text=txt,
             start_time=s0, end_time=s1, session_id=1)
        for q, u, r, k, st, txt, s0, s1 in STATEMENTS
    ]
    users = [
        dict(user_id=i, name=n, default_role=dr, created_on=c, deleted_on=x, last_success_login=ll,
             password_last_set_time=pw, has_password=hp, has_rsa_public_key=rsa, ext_authn_duo=duo)
        for i, n, dr, c, x, ll, pw, hp, rsa, duo in USERS
    ]
    roles = [dict(role_id=i, name=n, created_on=d(1, 1), deleted_on=x) for i, (n, x) in enumerate(ROLES)]
    ugrants = [
        dict(grantee_name=g, role=r, created_on=c, deleted_on=x, granted_to="USER")
        for g, r, c, x in USER_GRANTS
    ]
    rgrants = [
        dict(grantee_name=g, privilege=p, granted_on=k, name=n, table_catalog=cat, table_schema=sch,
             granted_by=by, deleted_on=x, granted_to="ROLE", grant_option=False, created_on=d(1, 1),
             modified_on=d(1, 1))
        for g, p, k, n, cat, sch, by, x in ROLE_GRANTS
    ]
    schemata = [
        dict(schema_id=i, schema_name=s, catalog_name=c, schema_owner=o, is_managed_access=m, deleted=x)
        for i, s, c, o, m, x in SCHEMATA
    ]
    return AuditTables(
        login_history=frame(spark, "login_history", logins),
        query_history=frame(spark, "query_history", stmts),
        account_users=frame(spark, "account_users", users),
        account_roles=frame(spark, "account_roles", roles),
        grants_to_users=frame(spark, "grants_to_users", ugrants),
        grants_to_roles=frame(spark, "grants_to_roles", rgrants),
        schemata=frame(spark, "schemata", schemata),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_login_failures_groups_null_messages(t):
    assert rows(auth.login_failures(t.login_history)) == [("ADA", "BAD_PASSWORD", 2), ("ADA", None, 1)]


def test_login_failures_by_user_adds_user_total(t):
    got = rows(auth.login_failures_by_user(t.login_history))
    assert got == [("ADA", "BAD_PASSWORD", 2, 3), ("ADA", None, 1, 3)]


def test_auth_by_method_labels_keep_trailing_blank(t):
    got = set(rows(auth.auth_by_method(t.login_history)))
    assert got == {("PASSWORD PUSH", 1), ("OAUTH ", 1), ("RSA_KEYPAIR ", 1), (None, 1)}


def test_keypair_bypass_counts_each_key_holding_user_row(t):
    assert rows(auth.keypair_bypass(t.login_history, t.account_users)) == [("ETL_SVC", "OAUTH", None, 2)]


def test_admin_grants_names_the_role_the_statement_ran_under(t):
    assert rows(priv.admin_grants(t.query_history)) == [
        ("ADA granted the B role on 2024-03-01 00:00:00.000", "grant role accountadmin to user bo")
    ]


def test_admins_without_mfa_puts_never_logged_in_first(t):
    got = rows(priv.admins_without_mfa(t.account_users, t.grants_to_users, AS_OF))
    assert got == [("BO", None, "9 days ago"), ("ADA", "1 days ago", "69 days ago")]


def test_admin_default_roles_does_not_filter_default_role(t):
    got = rows(priv.admin_default_roles(t.account_users, t.grants_to_users))
    assert got == [("ACCOUNTADMIN", "ADA", "A"), ("ACCOUNTADMIN", "BO", None), ("ACCOUNTADMIN", "CY", "ACCOUNTADMIN")]


def test_oldest_passwords_sorts_on_the_time(t):
    got = rows(ident.oldest_passwords(t.account_users, AS_OF))
    assert got == [("ADA", "69 days ago"), ("CY", "10 days ago"), ("BO", "9 days ago")]


def test_stale_users_counts_midnights(t):
    got = rows(ident.stale_users(t.account_users, AS_OF))
    assert got == [("BO", "9 days ago"), ("ETL_SVC", "2 days ago"), ("ADA", "1 days ago"), ("CY", "0 days ago")]


def test_scim_token_lifecycle_month_end_and_end_time(t):
    got = rows(ident.scim_token_lifecycle(t.query_history, AS_OF))
    assert got == [("ADA", "10 days ago", d(8, 31, 23, 59, 59), 175)]


def test_role_edges_and_roots(t):
    edges = set(rows(rg.role_edges(t.grants_to_roles)))
    assert edges == {("ACCOUNTADMIN", "A"), ("ACCOUNTADMIN", "B"), ("A", "LEAF"), ("B", "LEAF"), ("GONE", "ORPHAN")}
    assert sorted(rows(rg.root_roles(t.account_roles, t.grants_to_roles))) == [("ACCOUNTADMIN",), ("EMPTY",)]
    hierarchy = rows(rg.role_hierarchy(t.account_roles, t.grants_to_roles))
    assert sorted(hierarchy) == sorted([*edges, ("root", "ACCOUNTADMIN"), ("root", "EMPTY")])


def test_role_paths_text_starts_with_a_blank(t):
    got = sorted(r[3] for r in rows(rg.role_paths(t.account_roles, t.grants_to_roles)))
    assert got == sorted([
        " ACCOUNTADMIN", " EMPTY", " ACCOUNTADMIN -> A", " ACCOUNTADMIN -> B",
        " ACCOUNTADMIN -> A -> LEAF", " ACCOUNTADMIN -> B -> LEAF",
    ])


def test_role_path_privileges_keep_a_null_row(t):
    got = rows(rg.role_path_privileges(t.account_roles, t.grants_to_roles))
    assert len(got) == 10
    nulls = sorted(r[1] for r in got if r[2] is None)
    assert nulls == ["ACCOUNTADMIN", "B", "EMPTY"]
    assert "Role  ACCOUNTADMIN -> A has SELECT on TABLE T1" in {r[5] for r in got}


def test_root_privilege_counts_per_path(t):
    got = rows(rg.root_privilege_counts(t.account_roles, t.grants_to_roles))
    assert got == [("ACCOUNTADMIN", 9), ("EMPTY", 1)]


def test_user_privilege_totals_ignore_non_roots(t):
    counts = rg.root_privilege_counts(t.account_roles, t.grants_to_roles)
    got = rows(lp.user_privilege_totals(t.grants_to_users, counts))
    assert got == [("ADA", 2, 10), ("BO", 1, 9), ("CY", 1, 9)]
    assert rows(lp.bloated_roles(counts)) == [("ACCOUNTADMIN", 9), ("EMPTY", 1)]


def test_grants_to_public_matches_by_substring(t):
    got = rows(lp.grants_to_public(t.query_history))
    assert [r[2] for r in got] == ["grant monitor on schema db.public to role b"]


def test_unmanaged_schema_grants_exclusions(t):
    got = rows(lp.unmanaged_schema_grants(t.grants_to_roles, t.schemata))
    assert got == [("DB", "OPEN", "A", "SELECT", "B", "TABLE", "T1", "ROLE", "A", False)]


def test_ratios_round_half_up(t):
    assert rows(lp.user_role_ratio(t.account_users, t.account_roles)) == [(0.6,)]
    assert rows(lp.avg_role_grants_per_user(t.grants_to_users)) == [(1.3,)]


def test_least_used_role_grants_sorts_age_as_text(t):
    got = rows(lp.least_used_role_grants(t.grants_to_users, t.query_history, AS_OF))
    assert got == [
        ("BO", "ACCOUNTADMIN", d(2, 29, 23, 59, 59), 0, "9 days ago"),
        ("ADA", "EMPTY", d(2, 29, 23, 59, 59), 0, "10 days ago"),
        ("ADA", "ACCOUNTADMIN", d(3, 2), 2, "69 days ago"),
        ("ETL_SVC", "A", d(3, 3), 1, "38 days ago"),
        ("CY", "ACCOUNTADMIN", d(3, 7), 4, "69 days ago"),
    ]


def test_privileged_object_changes_need_the_exact_phrase(t):
    got = rows(conf.privileged_object_changes(t.query_history))
    assert [r[0] for r in got] == ["create role x"]
    assert rows(conf.privileged_changes_by_user(t.query_history)) == [("CY", 1)]


def test_network_policy_changes_report_failed_set_statements(t):
    got = rows(conf.network_policy_changes(t.query_history))
    assert got == [
        ("CY made the following Network Policy change on 2024-03-04 00:00:00.000 "
         "[alter account set network_policy = p]",)
    ]


def test_inherited_admins(t):
    got = sorted(rows(lp.inherited_admin_users(t.grants_to_users, t.grants_to_roles)))
    assert got == [("ADA", True, 0), ("BO", True, 0), ("CY", True, 0)]


def test_role_grant_statements_parse_the_granted_role(spark):
    # Made-up statements: comments, quoted names, mixed case, a failed one and a privilege grant.
    names = SCHEMAS["query_history"].fieldNames()
    rows = [
        dict(query_id="g1", query_text="/* job */ Grant role analyst to user bo", query_type="GRANT",
             execution_status="SUCCESS", user_name="ADA", role_name="SECURITYADMIN", start_time=d(3, 1)),
        dict(query_id="g2", query_text='grant role "Mixed Case" to ROLE "Team A";', query_type="GRANT",
             execution_status="SUCCESS", user_name="ADA", role_name="USERADMIN", start_time=d(3, 2)),
        dict(query_id="g3", query_text="grant role x to user y", query_type="GRANT",
             execution_status="FAIL", user_name="CY", role_name="PUBLIC", start_time=d(3, 3)),
        dict(query_id="g4", query_text="grant select on table t to role r", query_type="GRANT",
             execution_status="SUCCESS", user_name="CY", role_name="SYSADMIN", start_time=d(3, 4)),
    ]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["query_history"])
    got = sorted((r["query_id"], r["granted_role"], r["grantee_kind"], r["grantee"])
                 for r in priv.role_grant_statements(df).collect())
    assert got == [("g1", "ANALYST", "USER", "BO"), ("g2", "Mixed Case", "ROLE", "Team A")]


def test_user_role_clusters_join_near_identical_sets_only(spark):
    # Made-up users: a team sharing eight roles with small differences, an unrelated pair, one loner.
    team = [f"TEAM_{i}" for i in range(8)]
    held = {f"t{i}": team for i in range(5)}
    held |= {"t5": team[:-1], "t6": [*team, "EXTRA"], "p0": ["X", "Y"], "p1": ["X", "Y"], "lone": ["TEAM_0", "Z", "W"]}
    grants = [dict(grantee_name=u, role=r) for u, roles in held.items() for r in roles]
    got = rows(lp.user_role_clusters(frame(spark, "grants_to_users", grants)))
    assert [(roles, sets, users) for _, _, roles, sets, users in got] == [
        (team, 3, 7), (["X", "Y"], 1, 2), (["TEAM_0", "W", "Z"], 1, 1)
    ]


def test_user_role_clusters_broadcast_no_role_sets(spark, tmp_path):
    grants = [dict(grantee_name=f"u{i}", role=f"R{i % 7}") for i in range(20)]
    frame(spark, "grants_to_users", grants).write.parquet(str(tmp_path / "grants"))
    got = lp.user_role_clusters(spark.read.parquet(str(tmp_path / "grants")))
    assert got.count() == 7
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_daily_login_reports(t):
    day = dt.date(2024, 3, 1)
    assert set(rows(auth.auth_method_trend_daily(t.login_history))) == {
        (day, "PASSWORD PUSH", 1), (day, "OAUTH ", 1), (day, "RSA_KEYPAIR ", 1), (day, None, 1)
    }
    assert rows(auth.login_outcomes_daily(t.login_history)) == [(day, "WEB", 8, 5, 3)]


def test_failures_of_unknown_names_and_spraying_addresses(t):
    assert rows(auth.unknown_user_login_failures(t.login_history, t.account_users)) == []
    others = t.account_users.where("name <> 'ADA'")
    assert rows(auth.unknown_user_login_failures(t.login_history, others)) == [("ADA", 3, 1, d(3, 1), d(3, 1, 2))]
    per_hour = [("10.0.0.1", d(3, 1, h), 1, 1) for h in range(3)]
    assert rows(auth.password_spray_sources(t.login_history, min_users=1)) == per_hour
    assert rows(auth.password_spray_sources(t.login_history, min_users=2)) == []


def test_administrators_by_default_role_and_last_login(t):
    got = rows(priv.admin_default_role_users(t.account_users, t.grants_to_users))
    assert got == [(2, "BO", None), (3, "CY", "ACCOUNTADMIN")]
    got = rows(priv.stale_admins(t.account_users, t.grants_to_users, AS_OF, stale_days=0))
    assert got == [(2, "BO", None, None), (1, "ADA", d(3, 9, 23), 1)]
    # An unknown enrolment (CY) counts on neither side.
    assert rows(priv.mfa_coverage_summary(t.account_users)) == [(4, 3, 0, 2, 0.0)]


def test_routine_work_as_administrator(t):
    assert rows(priv.admin_role_routine_use(t.query_history)) == [
        ("ADA", 2, 2, 1.0, d(2, 29, 23, 59, 59), d(3, 2)), ("CY", 4, 0, 0.0, d(3, 4), d(3, 7))
    ]


def test_latest_and_expiring_tokens(t):
    latest = [("ADA", "q1", d(2, 29, 23, 59, 59), d(8, 31, 23, 59, 59), 175)]
    assert rows(ident.latest_scim_token_per_user(t.query_history, AS_OF)) == latest
    assert rows(ident.expiring_scim_tokens(t.query_history, AS_OF, horizon_days=174)) == []
    assert rows(ident.expiring_scim_tokens(t.query_history, AS_OF, horizon_days=175)) == latest


def test_idle_users_and_users_without_grants(t):
    assert rows(ident.dormant_privileged_users(t.account_users, t.grants_to_users, AS_OF, days=0)) == [
        (2, "BO", None, 9, 1, True), (1, "ADA", d(3, 9, 23), 1, 2, True), (4, "ETL_SVC", d(3, 8, 12), 2, 1, False)
    ]
    assert rows(ident.users_without_grants(t.account_users, t.grants_to_users)) == []
    # BO's grant of EMPTY was revoked.
    empty_only = t.grants_to_users.where("role = 'EMPTY'")
    assert rows(ident.users_without_grants(t.account_users, empty_only)) == [(2, "BO"), (3, "CY"), (4, "ETL_SVC")]


def test_unused_roles_and_dangling_grants(t):
    assert rows(lp.unused_roles(t.account_roles, t.grants_to_users, t.query_history)) == [(3, "LEAF"), (5, "ORPHAN")]
    assert rows(lp.dangling_grants(t.grants_to_users, t.account_users, t.account_roles)) == []
    no_bo, no_a = t.account_users.where("name <> 'BO'"), t.account_roles.where("name <> 'A'")
    assert sorted(rows(lp.dangling_grants(t.grants_to_users, no_bo, no_a))) == [
        ("BO", "ACCOUNTADMIN", d(3, 1), True, False), ("ETL_SVC", "A", d(2, 1), False, True)
    ]


LEAF_GRANTS = {("SELECT", "TABLE", "T2", "DB", "OPEN"), ("INSERT", "TABLE", "T2", "DB", "OPEN"),
               ("SELECT", "TABLE", "T3", "DB", "MANAGED")}


def test_grantable_and_public_privileges_leave_out_revoked_ones(t):
    assert rows(lp.grantable_privileges(t.grants_to_roles)) == []
    optional = t.grants_to_roles.selectExpr("* EXCEPT (grant_option)", "grantee_name = 'LEAF' AS grant_option")
    twice = optional.union(optional)
    assert set(rows(lp.grantable_privileges(twice))) == {("LEAF", *g, 2) for g in LEAF_GRANTS}
    public = t.grants_to_roles.replace("LEAF", "PUBLIC", ["grantee_name"])
    assert set(rows(lp.public_role_privileges(public))) == {(*g, d(1, 1), 1) for g in LEAF_GRANTS}


def test_grant_churn_counts_each_grant_once(t):
    got = rows(lp.grant_churn_daily(t.grants_to_users.union(t.grants_to_users), t.grants_to_roles))
    assert [((day.month, day.day), *rest) for day, *rest in got] == [
        ((1, 1), "role_grant", 12, 0), ((1, 1), "user_grant", 2, 0), ((2, 1), "role_grant", 0, 2),
        ((2, 1), "user_grant", 1, 0), ((2, 29), "user_grant", 1, 0), ((3, 1), "user_grant", 2, 0),
        ((3, 2), "user_grant", 0, 1),
    ]


def test_effective_privileges_include_inherited_ones(t):
    everything = LEAF_GRANTS | {("SELECT", "TABLE", "T1", "DB", "OPEN")}
    got = rows(lp.effective_user_privileges(t.grants_to_users, t.grants_to_roles))
    assert len(got) == 16
    assert set(got) == {(u, *g, 1) for u in ("ADA", "BO", "CY", "ETL_SVC") for g in everything}


def test_effective_privileges_of_administrators_are_not_shuffled(spark, monkeypatch):
    # Made-up roles: T0 is carried by roles inside and outside BOSS, and several roles carry the warehouse.
    monkeypatch.setattr(lp, "CELL_USERS", 2, raising=False)
    monkeypatch.setattr(lp, "CELL_PRIVILEGES", 3, raising=False)
    below = {"BOSS": ["A", "B", "C"], "A": ["C"], "SIDE": ["OUT"]}
    tables = {"A": ["T0", "T1"], "B": ["T2", "WH"], "C": ["T3", "WH"], "OUT": ["T0", "T4", "WH"], "SIDE": ["T5"], "BOSS": ["T6"]}
    held = {f"u{i}": ["BOSS", "A"] for i in range(5)} | {"u5": ["BOSS", "SIDE"], "u6": ["BOSS", "OUT"], "v": ["SIDE", "A"], "w": ["C"]}
    roles = [dict(grantee_name=r, name=x, granted_on="ROLE", privilege="USAGE") for r, to in below.items() for x in to]
    roles += [dict(grantee_name=r, name=x, granted_on="TABLE", privilege="SELECT") for r, to in tables.items() for x in to]
    users = [dict(grantee_name=u, role=r) for u, to in held.items() for r in to]
    got = lp.effective_user_privileges(frame(spark, "grants_to_users", users), frame(spark, "grants_to_roles", roles))

    want = []
    for user, to in held.items():
        found = set(to)
        while more := {x for r in found for x in below.get(r, [])} - found:
            found |= more
        want += [(user, x, n) for x, n in Counter(x for r in found for x in tables[r]).items()]
    assert sorted((r.grantee_name, r.object_name, r.via_roles) for r in got.collect()) == sorted(want)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]


def test_an_administrator_by_inheritance(spark, t):
    boss = frame(spark, "grants_to_roles", [dict(grantee_name="BOSS", privilege="USAGE", granted_on="ROLE", name="ACCOUNTADMIN")])
    held = frame(spark, "grants_to_users", [dict(grantee_name="DI", role="BOSS"), dict(grantee_name="ADA", role="BOSS")])
    roles, users = t.grants_to_roles.union(boss), t.grants_to_users.where("grantee_name = 'ADA'").union(held)
    assert rows(lp.inherited_admin_users(users, roles)) == [("ADA", True, 0), ("DI", False, 1)]
    people = t.account_users.replace("BO", "DI", ["name"])
    assert rows(lp.inherited_admins_without_mfa(people, users, roles, AS_OF)) == [
        (1, "ADA", True, "1 days ago", "69 days ago"), (2, "DI", False, None, "9 days ago")
    ]


def test_failed_statements_and_role_usage_count_copies_once(t):
    log = t.query_history.union(t.query_history)
    assert rows(stm.failed_statements_by_user(log)) == [("CY", None, 2, d(3, 5))]
    assert rows(stm.role_usage_summary(log, t.account_roles)) == [
        ("ACCOUNTADMIN", 6, 2, d(2, 29, 23, 59, 59), d(3, 7), True),
        ("A", 1, 1, d(3, 3), d(3, 3), True), ("B", 1, 1, d(3, 1), d(3, 1), True),
    ]
