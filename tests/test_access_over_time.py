"""Reports on access and its history, on small random accounts with cycles of
roles, grants revoked and made again, repeated records and blind spots.

All names, grants and statements are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import duck, rows_of, same_multiset, sql_rows
from pyspark.sql.types import StructType

from privwatch.operators import access, holding, incidents
from privwatch.plans import findings, jobs
from privwatch.sources.tables import FURTHER_COLUMNS, SCHEMAS, AuditTables, export_tables

START = dt.datetime(2024, 1, 1)
ROLES = ["ACCOUNTADMIN", "SECURITYADMIN", "PUBLIC", *[f"R{i}" for i in range(9)]]
USERS = [f"U{i}" for i in range(7)]
TABLES = [("DB", "S", f"T{i}") for i in range(6)]


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def account(seed: int) -> dict[str, list[dict]]:
    """Random rows of every table; about a quarter of all grants are revoked."""
    pick = random.Random(seed)

    def life() -> dict:
        made = pick.randrange(700)
        return dict(created_on=day(made), deleted_on=day(made + pick.randrange(0, 300)) if pick.random() < 0.4 else None)

    inherit = [dict(grantee_name=pick.choice(ROLES), privilege="USAGE", granted_on="ROLE", name=pick.choice(ROLES), **life()) for _ in range(22)]
    rights = []
    for _ in range(30):
        db, schema, name = pick.choice(TABLES)
        rights.append(dict(grantee_name=pick.choice(ROLES), privilege=pick.choice(["SELECT", "INSERT"]), granted_on="TABLE",
                           name=name, table_catalog=db, table_schema=schema, **life()))
    owned = [dict(grantee_name=pick.choice(ROLES[3:]), privilege="OWNERSHIP", granted_on="ROLE", name=pick.choice(ROLES), **life()) for _ in range(5)]
    held = [dict(grantee_name=pick.choice(USERS), role=pick.choice(ROLES), granted_to="USER", **life()) for _ in range(25)]
    # Some revoked grants also have their earlier live record, others a copy.
    for rows in (inherit, rights, held):
        rows += [dict(r, deleted_on=pick.choice([None, r["deleted_on"]])) for r in pick.sample(rows, 4)]
    names = ["{2}", "{1}.{2}", "{0}.{1}.{2}", "x{0}.{1}.{2}"]
    ran = []
    for i in range(150):
        a, b = (pick.choice(names).format(*pick.choice(TABLES)) for _ in range(2))
        ran.append(dict(query_id=f"q{i}", user_name=pick.choice(USERS), role_name=pick.choice([None, *ROLES]), session_id=1,
                        query_text=f"insert into {a} select * from {b.lower()};", query_type=pick.choice(["INSERT", "SELECT"]),
                        execution_status=pick.choice(["SUCCESS", "SUCCESS", "FAIL"]), start_time=day(pick.randrange(900)),
                        database_name=pick.choice([None, "DB"]), schema_name=pick.choice([None, "S"])))
    logins = [dict(event_id=i, event_timestamp=day(pick.randrange(900)), event_type="LOGIN", user_name=pick.choice([None, *USERS]),
                   client_ip=pick.choice(["10.0.0.1", "10.0.0.2"]), is_success="YES", reported_client_type="WEB") for i in range(60)]
    logins += [dict(event_id=1000 + i, event_timestamp=day(300), event_type="LOGIN", user_name=f"guess{i}", client_ip="10.0.0.1",
                    is_success="NO", reported_client_type="WEB") for i in range(12)]
    return {
        "grants_to_roles": inherit + rights + owned, "grants_to_users": held, "query_history": ran + ran[:9], "login_history": logins + logins[:5],
        "account_roles": [dict(role_id=i, name=n, **life()) for i, n in enumerate(ROLES)],
        "account_users": [dict(user_id=i, name=n, **life()) for i, n in enumerate(USERS)],
        "schemata": [dict(schema_id=1, schema_name="S", catalog_name="DB", schema_owner="R1", is_managed_access="NO", created=START)],
    }


def write(spark, tables: dict[str, list[dict]], folder) -> str:
    for table, schema in SCHEMAS.items():
        schema = StructType([*schema.fields, *FURTHER_COLUMNS.get(table, StructType()).fields])
        rows = [tuple(r.get(n) for n in schema.fieldNames()) for r in tables.get(table, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=[1, 2])
def folder(spark, request, tmp_path_factory) -> str:
    return write(spark, account(request.param), tmp_path_factory.mktemp(f"account{request.param}"))


CASES = {
    "access_review": (jobs.access_review, access.ACCESS_REVIEW_SQL),
    "object_privilege_use": (jobs.object_privilege_use, access.OBJECT_PRIVILEGE_USE_SQL),
    "admin_escalation": (jobs.admin_escalation, access.ADMIN_ESCALATION_SQL),
    "unheld_role_use": (jobs.unheld_role_use, holding.UNHELD_ROLE_USE_SQL),
    "privileged_access_periods": (jobs.privileged_access_periods, holding.PRIVILEGED_ACCESS_PERIODS_SQL),
    "role_privilege_drift": (jobs.role_privilege_drift, holding.ROLE_PRIVILEGE_DRIFT_SQL),
    "spray_breach_activity": (jobs.spray_breach_activity, incidents.SPRAY_BREACH_ACTIVITY_SQL),
    "copied_table_access": (jobs.copied_table_access, incidents.COPIED_TABLE_ACCESS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_reference_sql_with_cycles(spark, folder, name):
    job, sql = CASES[name]
    want = sql_rows(duck(folder, "/*.parquet"), sql)
    assert same_multiset(rows_of(job(spark, folder)), want)


def test_names_that_are_no_objects_are_sifted_out_before_the_shuffle(spark):
    names = spark.range(20_000).selectExpr("concat('db.s.t', id) AS object", "id")
    wanted = names.where("id % 100 = 0").select("object")
    left = access.probably_in(names, wanted, "object")
    assert left.join(wanted, "object").count() == 200
    assert left.count() < 250
    assert "Exchange hashpartitioning(object" not in left._jdf.queryExecution().executedPlan().toString()


def test_roles_are_held_only_while_the_whole_path_is_in_force(spark, tmp_path):
    grants = [
        dict(grantee_name="A", privilege="USAGE", granted_on="ROLE", name="B", created_on=day(10), deleted_on=day(20)),
        dict(grantee_name="B", privilege="USAGE", granted_on="ROLE", name="ACCOUNTADMIN", created_on=day(15), deleted_on=day(40)),
        dict(grantee_name="A", privilege="USAGE", granted_on="ROLE", name="B", created_on=day(20), deleted_on=day(25)),
        dict(grantee_name="ACCOUNTADMIN", privilege="USAGE", granted_on="ROLE", name="A", created_on=day(0)),
    ]
    ran = [dict(query_id=f"q{n}", user_name="U", role_name="ACCOUNTADMIN", execution_status="SUCCESS", query_text="", session_id=1,
                start_time=day(n)) for n in (14, 15, 20, 24, 25, 30)]
    source = write(spark, {"grants_to_roles": grants, "query_history": ran + ran,
                           "grants_to_users": [dict(grantee_name="U", role="A", created_on=day(0), granted_to="USER")]}, tmp_path)
    assert rows_of(jobs.unheld_role_use(spark, source)) == [("U", "ACCOUNTADMIN", 3, day(14), day(30), False)]
    held = rows_of(jobs.privileged_access_periods(spark, source))
    assert held == [("U", "ACCOUNTADMIN", day(15), day(25), False, 3)]


def test_export_tables_are_found_in_any_case_and_by_their_own_names(spark, tmp_path):
    rows = account(3)
    source = write(spark, rows, tmp_path / "plain")
    names = {"account_users": "Users", "account_roles": "roles"}
    for table in SCHEMAS:
        frame = spark.read.parquet(f"{source}/{table}.parquet")
        frame.toDF(*[c.upper() for c in frame.columns]).write.parquet(f"{tmp_path}/export/{names.get(table, table).upper()}.parquet")
    settings = {"password_spray_sources": {"min_users": 12}, "stale_admins": {"stale_days": 1}}
    when = day(800)
    got = jobs.site_audit_findings(spark, f"{tmp_path}/export", names, as_of=when, settings=settings)
    want = findings.findings(AuditTables.load(spark, source), findings.SITE_AUDIT, when, settings)
    assert same_multiset(rows_of(got), rows_of(want))
    assert ("password_spray_sources", "10.0.0.1", 1) in rows_of(got)
    with pytest.raises(ValueError):
        export_tables("x", {"people": "users"})
    with pytest.raises(ValueError):
        findings.findings(AuditTables.load(spark, source), findings.SITE_AUDIT, when, {"unused_roles": {}})


def test_follow_up_compares_the_account_at_two_times(spark, tmp_path):
    users = [dict(user_id=1, name="EARLY", created_on=day(0)), dict(user_id=2, name="BOTH", created_on=day(0)),
             dict(user_id=3, name="LATE", created_on=day(50)), dict(user_id=4, name="GONE", created_on=day(0), deleted_on=day(50))]
    held = [dict(grantee_name="EARLY", role="R", granted_to="USER", created_on=day(50))]
    source = write(spark, {"account_users": users, "grants_to_users": held,
                           "account_roles": [dict(role_id=1, name="R", created_on=day(0))]}, tmp_path)
    got = rows_of(jobs.audit_follow_up(spark, source, from_time=day(10), to_time=day(60)))
    assert sorted(got) == [
        ("unused_roles", "R", "settled"),
        ("users_without_grants", "BOTH", "open"),
        ("users_without_grants", "EARLY", "settled"),
        ("users_without_grants", "GONE", "settled"),
        ("users_without_grants", "LATE", "new"),
    ]
