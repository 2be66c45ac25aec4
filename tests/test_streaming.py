"""Streaming jobs fed in several arrivals with restarts in between.

The audit tables are cut, in their stored (arrival) order, into files that
land one after another in a folder.  Each job is started, stopped after it
has caught up, and started again on the next arrival with the same progress
folder; its final sink must equal the batch answer over the whole table.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import duck, rows_of, same_multiset, sql_rows

from privwatch.operators import authentication as auth
from privwatch.streaming import jobs as sj


def arrivals(folder: str, table: str, parts: int, seed: int | None = None) -> list:
    """The table cut into ``parts`` consecutive slices (shuffled rows if ``seed``)."""
    data = pq.read_table(f"{folder}/{table}.parquet")
    if seed is not None:
        order = list(range(data.num_rows))
        random.Random(seed).shuffle(order)
        data = data.take(order)
    size = -(-data.num_rows // parts)
    return [data.slice(i * size, size) for i in range(parts)]


def run_in_arrivals(spark, source, table, start, parts=3, seed=None, **kw):
    """Land each slice, run ``start`` until caught up, restart for the next; then once more."""
    base = Path(tempfile.mkdtemp(prefix="privwatch-stream-"))
    landing, target, progress = base / "landing", str(base / "table"), str(base / "progress")
    landing.mkdir()
    for i, piece in enumerate(arrivals(source, table, parts, seed)):
        pq.write_table(piece, landing / f"{table}-{i:05d}.parquet")
        start(spark, str(landing), target, progress, **kw).awaitTermination()
    start(spark, str(landing), target, progress, **kw).awaitTermination()
    return target


def test_login_ingest_keeps_each_event_once(spark, sf001):
    target = run_in_arrivals(spark, sf001, "login_history", sj.start_login_ingest)
    got = rows_of(sj.read_login_ingest(spark, target))
    want = sql_rows(duck(sf001), sj.LOGIN_INGEST_SQL)
    assert len(got) == len({r[0] for r in got})
    assert same_multiset(got, want)


def test_statement_ingest_keeps_each_statement_once(spark, odd):
    target = run_in_arrivals(spark, odd, "query_history", sj.start_statement_ingest, parts=2)
    got = rows_of(sj.read_statement_ingest(spark, target))
    assert same_multiset(got, sql_rows(duck(odd), sj.STATEMENT_INGEST_SQL))


def test_running_login_failures_survive_restarts(spark, sf001):
    target = run_in_arrivals(spark, sf001, "login_history", sj.start_login_failures_running)
    got = rows_of(sj.read_login_failures_running(spark, target))
    assert same_multiset(got, sql_rows(duck(sf001), auth.LOGIN_FAILURES_SQL))


def test_failed_login_bursts_count_late_rows(spark, sf001):
    target = run_in_arrivals(spark, sf001, "login_history", sj.start_failed_login_bursts)
    got = rows_of(sj.read_failed_login_bursts(spark, target))
    assert got, "the data has bursts"
    assert same_multiset(got, sql_rows(duck(sf001), sj.FAILED_LOGIN_BURSTS_SQL))


def test_first_seen_login_ips(spark, odd):
    target = run_in_arrivals(spark, odd, "login_history", sj.start_first_seen_login_ips)
    got = rows_of(sj.read_first_seen_login_ips(spark, target))
    assert same_multiset(got, sql_rows(duck(odd), sj.FIRST_SEEN_LOGIN_IPS_SQL))


@pytest.mark.parametrize(
    "start,read,sql",
    [
        (sj.start_privileged_change_alerts, sj.read_privileged_change_alerts, sj.PRIVILEGED_CHANGE_ALERTS_SQL),
        (sj.start_admin_grant_alerts, sj.read_admin_grant_alerts, sj.ADMIN_GRANT_ALERTS_SQL),
    ],
)
def test_alerts_fire_once_per_statement(spark, odd, start, read, sql):
    target = run_in_arrivals(spark, odd, "query_history", start)
    got = rows_of(read(spark, target))
    assert len(got) == len({r[0] for r in got})
    assert same_multiset(got, sql_rows(duck(odd), sql))


@pytest.mark.parametrize(
    "table,start,read,sql",
    [
        ("grants_to_users", sj.start_user_grant_merge, sj.read_user_grants, sj.USER_GRANT_MERGE_SQL),
        ("grants_to_roles", sj.start_role_grant_merge, sj.read_role_grants, sj.ROLE_GRANT_MERGE_SQL),
    ],
)
def test_grant_merges_in_any_order(spark, odd, table, start, read, sql):
    target = run_in_arrivals(spark, odd, table, start, parts=4, seed=7)
    got = rows_of(read(spark, target))
    assert same_multiset(got, sql_rows(duck(odd), sql))


def test_merging_the_same_rows_again_changes_nothing(spark, odd):
    target = tempfile.mkdtemp(prefix="privwatch-merge-") + "/grants"
    updates = spark.read.parquet(f"{odd}/grants_to_users.parquet")
    sj.merge_user_grants(updates, target)
    first = rows_of(sj.read_user_grants(spark, target))
    sj.merge_user_grants(updates, target)
    assert same_multiset(rows_of(sj.read_user_grants(spark, target)), first)


def test_a_merge_that_stopped_halfway_is_completed_by_its_replay(spark, odd):
    target = Path(tempfile.mkdtemp(prefix="privwatch-merge-")) / "grants"
    updates = spark.read.parquet(f"{odd}/grants_to_users.parquet")
    early, late = updates.where("deleted_on IS NULL"), updates.where("deleted_on IS NOT NULL")
    sj.merge_user_grants(early.repartition(6), str(target))
    before = {f.name for f in target.glob("part-*.parquet")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sj.merge_user_grants(late, str(target))
        written = sorted(f for f in target.glob("part-*.parquet") if f.name not in before)
        assert len(written) > 1
        # As after a stop in the middle of the commit: half of the new files never arrived.
        half = Path(tempfile.mkdtemp(prefix="privwatch-merge-")) / "grants"
        half.mkdir()
        for f in target.glob("part-*.parquet"):
            if f.name in before or f in written[::2]:
                (half / f.name).write_bytes(f.read_bytes())
        sj.merge_user_grants(late, str(half))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert same_multiset(rows_of(sj.read_user_grants(spark, str(half))), sql_rows(duck(odd), sj.USER_GRANT_MERGE_SQL))


def test_merges_in_random_batches_equal_one_grouping(spark):
    # Made-up grant change records with NULL keys, repeats and revocations.
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(60):
        grantee = rng.choice(["u1", "u2", "u3 ", None])
        role = rng.choice(["R1", "R2", None])
        created = base + dt.timedelta(days=rng.randrange(3))
        deleted = None if rng.random() < 0.6 else base + dt.timedelta(days=10 + rng.randrange(5))
        by = rng.choice(["SECURITYADMIN", "USERADMIN", None])
        rows.append((created, deleted, role, "USER", grantee, by))
    rows += rows[:7]
    schema = (
        "created_on timestamp_ntz, deleted_on timestamp_ntz, role string, granted_to string, "
        "grantee_name string, granted_by string"
    )
    want = {}
    for created, deleted, role, _, grantee, by in rows:
        k = (grantee, role, created)
        d0, b0 = want.get(k, (None, None))
        d1 = min(x for x in (d0, deleted) if x is not None) if (d0 or deleted) else None
        b1 = max(x for x in (b0, by) if x is not None) if (b0 or by) else None
        want[k] = (d1, b1)
    target = tempfile.mkdtemp(prefix="privwatch-merge-") + "/grants"
    order = rows[:]
    rng.shuffle(order)
    for start in range(0, len(order), 17):
        sj.merge_user_grants(spark.createDataFrame(order[start:start + 17], schema), target)
    sj.merge_user_grants(spark.createDataFrame(order[:20], schema), target)
    got = {(r["grantee_name"], r["role"], r["created_on"]): (r["deleted_on"], r["granted_by"])
           for r in sj.read_user_grants(spark, target).collect()}
    assert got == want
