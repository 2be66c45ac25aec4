"""Typed scans, plan shape, suites, SQL reports and written results."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import AS_OF, duck, rows_of, same_multiset, sql_rows
from pyspark.sql import functions as F

from privwatch.operators import authentication as auth
from privwatch.plans import jobs, suites
from privwatch.sources import tables
from privwatch.sources.tables import SCHEMAS, AuditTables, MissingColumnError


def test_missing_column_is_named(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/account_users.parquet").drop("has_rsa_public_key")
    with pytest.raises(MissingColumnError, match="account_users.*has_rsa_public_key"):
        tables.conform(raw, "account_users")


def test_scans_keep_every_row_and_type_flags(spark, odd):
    users = jobs.scan_users(spark, odd)
    assert dict(users.dtypes)["has_password"] == "boolean"
    assert dict(users.dtypes)["created_on"] == "timestamp_ntz"
    con = duck(odd)
    for name, table in [("scan_login_history", "login_history"), ("scan_grants_to_roles", "grants_to_roles")]:
        got = rows_of(getattr(jobs, name)(spark, odd))
        cols = ", ".join(tables.SCAN_COLUMNS[table])
        assert same_multiset(got, sql_rows(con, f"SELECT {cols} FROM {table}"))


def test_load_audit_tables_counts_rows(spark, odd):
    got = dict(rows_of(jobs.load_audit_tables(spark, odd)))
    con = duck(odd)
    assert got == {t: con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in tables.TABLE_NAMES}


def test_times_are_not_shifted_by_the_session_zone(spark, sf001):
    utc = jobs.scan_query_history(spark, sf001).select("start_time").orderBy("start_time").first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = jobs.scan_query_history(spark, sf001).select("start_time").orderBy("start_time").first()[0]
        ago_label = (
            spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 30),)], "t timestamp_ntz")
            .select(F.concat(F.lit("x"), F.col("t").cast("string")))
            .first()[0]
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
    assert ago_label == "x2024-03-09 23:30:00"


def test_instant_timestamps_keep_their_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        raw = spark.sql("SELECT TIMESTAMP '2024-01-01 00:00:00+00:00' AS created_on, 1L AS role_id, 'R' AS name, "
                        "CAST(NULL AS TIMESTAMP) AS deleted_on")
        got = tables.conform(raw, "account_roles").first()["created_on"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 1, 1)


def test_instants_in_a_skipped_hour_are_not_shifted(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.sql("SELECT TIMESTAMP '2024-03-10 02:30:00.000001+00:00' AS created_on, 1L AS role_id, 'R' AS name, "
                        "TIMESTAMP '1960-05-01 02:30:00+00:00' AS deleted_on")
        got = tables.conform(raw, "account_roles").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["created_on"] == dt.datetime(2024, 3, 10, 2, 30, 0, 1)
    assert got["deleted_on"] == dt.datetime(1960, 5, 1, 2, 30)


def test_an_account_export_with_its_own_names_and_upper_case_columns(spark, odd):
    places = {}
    base = tempfile.mkdtemp(prefix="privwatch-export-")
    for table, name in {"account_users": "users", "account_roles": "roles"}.items():
        raw = spark.read.parquet(f"{odd}/{table}.parquet")
        places[table] = f"{base}/{name}"
        raw.toDF(*[c.upper() for c in raw.columns]).write.parquet(places[table])
    assert rows_of(jobs.user_role_ratio(spark, places)) == rows_of(jobs.user_role_ratio(spark, odd))
    assert same_multiset(rows_of(jobs.scan_users(spark, places)), rows_of(jobs.scan_users(spark, odd)))


def test_settings_reach_the_reports_of_a_suite(spark, sf001):
    everyone = [r[0] for r in jobs.scan_grants_to_roles(spark, sf001).select("granted_by").distinct().collect() if r[0]]
    trust = {"unmanaged_schema_grants": {"trusted_grantors": everyone}}
    assert jobs.unmanaged_schema_grants(spark, sf001).count() > 0
    assert dict(rows_of(jobs.least_privilege_suite(spark, sf001, settings=trust)))["unmanaged_schema_grants"] == 0
    with pytest.raises(ValueError, match="stale_users"):
        jobs.configuration_suite(spark, sf001, settings={"stale_users": {}})


def test_login_reports_are_the_same_on_the_summary(spark, odd):
    logins, users = tables.scan(spark, odd, "login_history"), tables.scan(spark, odd, "account_users")
    summary = auth.login_summary(logins)
    for report in (auth.login_failures, auth.login_failures_by_user, auth.auth_by_method,
                   lambda log: auth.keypair_bypass(log, users)):
        assert same_multiset(rows_of(report(summary)), rows_of(report(logins)))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["login_failures", "keypair_bypass", "least_used_role_grants",
                                  "statement_fingerprints", "network_policy_changes", "effective_user_privileges"])
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = jobs.login_failures(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_success), EqualTo(is_success,NO)]" in plan
    assert "ReadSchema: struct<user_name:string,is_success:string,error_message:string>" in plan


def test_review_sample_limits_each_user_before_the_shuffle(spark, sf001):
    df = jobs.review_sample_statements(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_suite_writes_each_report_and_rerun_replaces(spark, sf001):
    t = AuditTables.load(spark, sf001)
    dest = tempfile.mkdtemp(prefix="privwatch-suite-")
    first = dict(rows_of(suites.run_suite(t, "authentication", dest, AS_OF)))
    second = dict(rows_of(suites.run_suite(t, "authentication", dest, AS_OF)))
    assert first == second
    assert set(first) == {"login_failures", "auth_by_method", "keypair_bypass", "login_failures_by_user"}
    written = rows_of(spark.read.parquet(f"{dest}/login_failures"))
    assert len(written) == first["login_failures"]
    assert same_multiset(written, rows_of(auth.login_failures(t.login_history)))


def test_full_run_has_twenty_reports_and_one_reference_time(spark, sf001):
    t = AuditTables.load(spark, sf001)
    dest = tempfile.mkdtemp(prefix="privwatch-full-")
    counts = rows_of(suites.full_audit_run(t, dest, AS_OF))
    assert len(counts) == 20
    assert {s for s, _, _ in counts} == set(suites.SUITES)
    labels = spark.read.parquet(f"{dest}/stale_users").select("last_login").collect()
    want = rows_of(jobs.stale_users(spark, sf001, as_of=AS_OF).select("last_login"))
    assert same_multiset([tuple(r) for r in labels], want)
    privs = dict((r, n) for _, r, n in counts)
    changes = spark.read.parquet(f"{dest}/privileged_changes_by_user").agg(F.sum("num_of_changes")).first()[0]
    assert changes == privs["privileged_object_changes"]
    written = {r: rows_of(spark.read.parquet(f"{dest}/{r}")) for _, r, _ in counts}
    again = rows_of(suites.full_audit_run(t, dest, AS_OF))
    assert same_multiset(again, counts)
    for report, rows in written.items():
        assert same_multiset(rows_of(spark.read.parquet(f"{dest}/{report}")), rows), report


def test_sql_report_binds_tables_by_name(spark, sf001):
    t = AuditTables.load(spark, sf001)
    got = suites.sql_report(
        t, "SELECT count(*) AS n FROM {login_history} WHERE is_success = {ok}", ok="NO"
    ).first()["n"]
    assert got == t.login_history.where("is_success = 'NO'").count()
    joined = suites.sql_report(
        t, "SELECT count(*) AS n FROM {users} u JOIN {grants_to_users} g ON g.grantee_name = u.name"
    ).first()["n"]
    assert joined == t.account_users.join(t.grants_to_users, t.account_users.name == t.grants_to_users.grantee_name).count()


def test_write_report_round_trip(spark, sf001):
    report = jobs.grants_to_public(spark, sf001)
    dest = tempfile.mkdtemp(prefix="privwatch-write-") + "/out"
    suites.write_report(report, dest, fmt="json")
    back = suites.write_report(report, dest, fmt="json")
    assert same_multiset(rows_of(back), rows_of(report))
    csv_back = suites.write_report(report, dest + "-csv", fmt="csv")
    assert same_multiset(rows_of(csv_back), rows_of(report))


def test_declared_schemas_cover_every_scan_column():
    for table, cols in tables.SCAN_COLUMNS.items():
        assert set(cols) <= set(SCHEMAS[table].fieldNames())


def test_reports_give_the_same_rows_on_the_statement_summary(spark, odd):
    from privwatch.operators import configuration as conf
    from privwatch.operators import identity as ident
    from privwatch.operators import least_privilege as lp
    from privwatch.operators import privileged as priv
    from privwatch.operators import statements as stm

    log = tables.scan(spark, odd, "query_history")
    summary = stm.statement_summary(log)
    flagged = stm.flagged_statements(summary)
    assert flagged.count() < log.count()
    for report in (
        priv.admin_grants,
        lp.grants_to_public,
        conf.privileged_object_changes,
        conf.network_policy_changes,
        conf.privileged_changes_by_user,
        lambda q: ident.scim_token_lifecycle(q, AS_OF),
    ):
        assert same_multiset(rows_of(report(flagged)), rows_of(report(log)))
    grants = tables.scan(spark, odd, "grants_to_users")
    used, want = (rows_of(lp.least_used_role_grants(grants, q, AS_OF)) for q in (summary, log))
    assert same_multiset(used, want)


def test_full_run_reads_each_log_once(spark, sf001, tmp_path):
    t = AuditTables.load(spark, sf001)
    read = {name: spark.sparkContext.accumulator(0) for name in ("query_history", "login_history")}

    def counted(name: str):
        rows, seen = getattr(t, name), read[name]

        def run(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        return rows.mapInArrow(run, rows.schema)

    size = {name: getattr(t, name).count() for name in read}
    t.query_history, t.login_history = counted("query_history"), counted("login_history")
    assert suites.full_audit_run(t, str(tmp_path), as_of=AS_OF).count() == 20
    assert {name: seen.value for name, seen in read.items()} == size
