"""Statement-log reports checked against brute force, laws and error bounds."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from privwatch.functions.text import fingerprint
from privwatch.operators import authentication as auth
from privwatch.operators import statements as stm
from privwatch.plans import jobs
from privwatch.sources.tables import SCHEMAS


def py_fingerprint(text: str) -> str:
    s = text.lower()
    s = re.sub(r"'[^']*'", "?", s)
    s = re.sub(r"(?<![^\W\d_]|[0-9_$])[0-9]+(?![^\W\d_]|[0-9_$])", "?", s)
    s = re.sub(r"[ \t\n\r]+", " ", s)
    return s.strip(" ")


# Made-up statement texts, including odd spacing, quotes and digits next to names.
TEXTS = [
    "SELECT * FROM t WHERE id = 42",
    "select *   from T where id = 7",
    "select * from t2 where name = 'bob' and x=3",
    "  /* job 12 */ grant role r1 to user 'x'\n",
    "insert into t values (1, 2, 'it''s')",
    "select $1, _9, a9, 9a, 12.5 from x",
    "select 'unterminated from t",
    "\tCOPY INTO t FROM @s/2025/01/ ",
]


def test_fingerprint_matches_plain_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "q string")
    got = [r[0] for r in df.select(fingerprint(df.q)).collect()]
    assert got == [py_fingerprint(t) for t in TEXTS]
    assert got[0] == got[1]


def test_statement_fingerprints_groups(spark, sf001):
    got = {r["fingerprint"]: r for r in jobs.statement_fingerprints(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT query_id, query_text, user_name, start_time FROM '{sf001}/query_history.parquet'"
    ).fetchall()
    ids, users, times = defaultdict(set), defaultdict(set), defaultdict(list)
    for qid, text, user, start in rows:
        f = py_fingerprint(text)
        ids[f].add(qid)
        if user is not None:
            users[f].add(user)
        times[f].append(start)
    assert set(got) == set(ids)
    for f, r in got.items():
        assert r["statements"] == len(ids[f])
        assert r["users"] == len(users[f])
        assert (r["first_seen"], r["last_seen"]) == (min(times[f]), max(times[f]))


def test_top_statement_users_keeps_ties(spark):
    rows = []
    for user, n in [("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1)]:
        rows += [(f"{user}{i}", user) for i in range(n)]
    rows.append(("a0", "a"))  # a repeated delivery counts once
    df = spark.createDataFrame(rows, "query_id string, user_name string")
    got = sorted(tuple(r) for r in stm.top_statement_users(df, k=3).collect())
    assert got == [("a", 5, 1), ("b", 5, 1), ("c", 3, 3), ("d", 3, 3)]


def test_review_sample_laws(spark, odd):
    q = spark.read.parquet(f"{odd}/query_history.parquet")
    sample = stm.review_sample_statements(q, n=3, seed=11).collect()
    again = stm.review_sample_statements(q, n=3, seed=11).collect()
    assert sorted(r["query_id"] for r in sample) == sorted(r["query_id"] for r in again)
    sensitive = stm.sensitive_statements(q).where("user_name IS NOT NULL").select("query_id", "user_name").collect()
    available = Counter(r["user_name"] for r in sensitive)
    by_id = {r["query_id"]: r["user_name"] for r in sensitive}
    chosen = Counter(r["user_name"] for r in sample)
    assert chosen == Counter({u: min(3, n) for u, n in available.items()})
    assert len({r["query_id"] for r in sample}) == len(sample)
    assert all(by_id[r["query_id"]] == r["user_name"] for r in sample)


def test_duration_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_statement_duration_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    values = defaultdict(list)
    for wh, ms in con.execute(
        f"SELECT warehouse_name, total_elapsed_time FROM (SELECT DISTINCT query_id, warehouse_name, "
        f"total_elapsed_time FROM '{sf001}/query_history.parquet' WHERE total_elapsed_time IS NOT NULL "
        "AND warehouse_name IS NOT NULL)"
    ).fetchall():
        values[wh].append(ms)
    assert {r["warehouse_name"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["warehouse_name"]])
        n = len(vals)
        assert r["statements"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_distinct_address_estimates_within_bounds(spark, sf001):
    got = {r["user_name"]: r for r in jobs.approx_distinct_login_ips(spark, sf001).collect()}
    con = duckdb.connect()
    exact = dict(
        (u, (a, ips))
        for u, a, ips in con.execute(
            f"SELECT user_name, count(DISTINCT event_id), count(DISTINCT client_ip) "
            f"FROM '{sf001}/login_history.parquet' WHERE user_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    within5 = 0
    for u, (attempts, ips) in exact.items():
        est = got[u]["approx_addresses"]
        assert got[u]["attempts"] == attempts
        assert est >= 0 and (est == 0) == (ips == 0)
        assert abs(est - ips) <= 0.15 * ips
        within5 += abs(est - ips) <= 0.05 * ips
    assert within5 >= 0.95 * len(exact)


def test_query_type_inference_held_out_accuracy(spark, sf001):
    q = spark.read.parquet(f"{sf001}/query_history.parquet").where("query_type IS NOT NULL AND query_type <> 'UNKNOWN'")
    held_out = q.where("xxhash64(query_id) % 5 = 0")
    train = q.join(held_out.select("query_id"), "query_id", "left_anti")
    model = stm.statement_type_model(train)
    blind = held_out.withColumn("query_type", F.lit(None).cast("string"))
    pred = stm.query_type_inference(blind, model).select("query_id", "inferred_type")
    truth = held_out.select("query_id", "query_type").distinct()
    rows = pred.join(truth, "query_id").collect()
    assert rows
    accuracy = sum(r["inferred_type"] == r["query_type"] for r in rows) / len(rows)
    assert accuracy >= 0.9


def test_login_anomaly_scores_flag_a_sudden_spike(spark):
    base = dt.datetime(2025, 3, 1, 12)
    rows, eid = [], 0
    names = SCHEMAS["login_history"].fieldNames()
    for day in range(10):
        for user in ("steady", "spiky", "other"):
            n_fail = 30 if (user == "spiky" and day == 7) else 1
            for i in range(n_fail + 2):
                eid += 1
                rows.append(dict(event_id=eid, event_timestamp=base + dt.timedelta(days=day, minutes=i),
                                 user_name=user, client_ip="10.0.0.1", is_success="NO" if i < n_fail else "YES"))
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["login_history"])
    got = auth.login_anomaly_scores(df).collect()
    assert got[0]["user_name"] == "spiky"
    assert got[0]["worst_day"] == dt.date(2025, 3, 8)
    assert got[0]["failures"] == 30
    assert {r["user_name"] for r in got} == {"steady", "spiky", "other"}


def test_a_spike_after_five_quiet_days_stands_out(spark):
    rows = [(day * 100 + i, dt.datetime(2025, 3, 1 + day, 12, i), "solo", "10.0.0.1", "YES")
            for day in range(6) for i in range(40 if day == 5 else 2)]
    df = spark.createDataFrame(rows, "event_id long, event_timestamp timestamp_ntz, user_name string, client_ip string, is_success string")
    got = auth.login_anomaly_scores(df).first()
    assert (got["worst_day"], got["own_z"], got["peer_z"]) == (dt.date(2025, 3, 6), 38.0, 0.0)


def test_login_anomaly_scores_match_plain_pandas(spark, odd):
    import pandas as pd

    got = {r["user_name"]: r for r in auth.login_anomaly_scores(spark.read.parquet(f"{odd}/login_history.parquet")).collect()}
    raw = pd.read_parquet(f"{odd}/login_history.parquet")
    ev = raw[raw.user_name.notna()].drop_duplicates("event_id").copy()
    ev["day"] = ev.event_timestamp.dt.date
    first_day = ev.groupby(["user_name", "client_ip"]).day.min().rename("first_day").reset_index()
    first_active = ev.groupby("user_name").day.min().rename("first_active")
    first_day = first_day.join(first_active, on="user_name")
    new = first_day[first_day.first_day > first_day.first_active].groupby(["user_name", "first_day"]).size()
    hour = ev.event_timestamp.dt.hour
    ev["night"] = (hour >= 0) & (hour < 6)
    ev["fail"] = ev.is_success == "NO"
    daily = ev.groupby(["user_name", "day"]).agg(
        attempts=("event_id", "size"), failures=("fail", "sum"),
        addresses=("client_ip", "nunique"), night_attempts=("night", "sum"),
    )
    daily["new_addresses"] = [new.get((u, d), 0) for u, d in daily.index]
    daily = daily.reset_index()
    feats = ["attempts", "failures", "addresses", "new_addresses", "night_attempts"]

    def deviations(by):
        # Every row against the others of its group, one by one.
        out = pd.Series(0.0, index=daily.index)
        for _, group in daily.groupby(by):
            for row in group.index if len(group) > 1 else []:
                others = group.drop(row)[feats].astype(float)
                out[row] = ((group.loc[row, feats].astype(float) - others.mean()) / others.std(ddof=0).clip(lower=1)).max()
        return out

    daily["score"] = pd.concat([deviations("user_name"), deviations("day")], axis=1).max(axis=1)
    want = daily.groupby("user_name").score.max()
    assert set(got) == set(want.index)
    for user, score in want.items():
        assert abs(got[user]["anomaly_score"] - score) < 1e-3, user
