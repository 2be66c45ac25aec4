"""Role-graph operators against brute force on small generated hierarchies.

Role names and grants are made up for the test.  Each case builds a
``grants_to_roles`` table whose USAGE-on-ROLE rows are the edges, plus a few
privileges, and compares the DataFrame operators with plain-Python walks.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import pytest

from privwatch.operators import role_graph as rg
from privwatch.sources.tables import SCHEMAS


def grants_frame(spark, edges, privileges=(), revoked=()):
    """edges: (holder, held); privileges: (role, object); revoked: edges with a drop time."""
    import datetime as dt

    names = SCHEMAS["grants_to_roles"].fieldNames()
    when = dt.datetime(2024, 1, 1)
    rows = []
    for src, dst in edges:
        rows.append(dict(grantee_name=src, privilege="USAGE", granted_on="ROLE", name=dst, created_on=when))
    for src, dst in revoked:
        rows.append(dict(grantee_name=src, privilege="USAGE", granted_on="ROLE", name=dst, created_on=when,
                         deleted_on=when))
    for role, obj in privileges:
        rows.append(dict(grantee_name=role, privilege="SELECT", granted_on="TABLE", name=obj, created_on=when))
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["grants_to_roles"])


def roles_frame(spark, names, dropped=()):
    schema = SCHEMAS["account_roles"]
    import datetime as dt

    when = dt.datetime(2024, 1, 1)
    rows = [(i, n, when, when if n in dropped else None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schema)


def brute_paths(roots, edges):
    children = defaultdict(list)
    for s, d in edges:
        children[s].append(d)
    out = []
    stack = [[r] for r in roots]
    while stack:
        p = stack.pop()
        out.append(p)
        for c in children[p[-1]]:
            stack.append(p + [c])
    return out


def brute_roots(names, edges, dropped=()):
    targets = {d for _, d in edges}
    return [n for n in names if n not in dropped and n not in targets]


def brute_closure(edges):
    children = defaultdict(set)
    for s, d in edges:
        children[s].add(d)
    out = {}
    for a in {s for s, _ in edges}:
        seen = {}
        q = deque((c, 1) for c in children[a])
        while q:
            v, k = q.popleft()
            if v in seen:
                continue
            seen[v] = k
            q.extend((c, k + 1) for c in children[v])
        for v, k in seen.items():
            out[(a, v)] = k
    return out


def random_dag(rng, n_roles, n_edges, n_privs):
    names = [f"R{i}" for i in range(n_roles)]
    edges = []
    for _ in range(n_edges):
        a, b = sorted(rng.sample(range(n_roles), 2))
        edges.append((names[a], names[b]))
    edges += rng.sample(edges, min(3, len(edges)))  # repeated edge rows
    privs = [(names[rng.randrange(n_roles)], f"T{i}") for i in range(n_privs)]
    return names, edges, privs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_equal_enumeration_on_random_dags(spark, seed):
    rng = random.Random(seed)
    names, edges, privs = random_dag(rng, 12, 20, 15)
    dropped = {names[-1]}
    g = grants_frame(spark, edges, privs)
    r = roles_frame(spark, names, dropped)
    roots = brute_roots(names, edges, dropped)
    paths = brute_paths(roots, edges)
    held = Counter(role for role, _ in privs)
    want = Counter()
    for p in paths:
        want[p[0]] += max(1, held[p[-1]])
    got = {row["role"]: row["num_of_privs"] for row in rg.root_privilege_counts(r, g).collect()}
    assert got == dict(want)
    enumerated = Counter(row["path"].strip().split(" -> ")[0]
                         for row in rg.role_path_privileges(r, g).collect())
    assert dict(enumerated) == dict(want)
    got_paths = sorted(row["path"] for row in rg.role_paths(r, g).collect())
    assert got_paths == sorted(" " + " -> ".join(p) for p in paths)


def test_stacked_diamonds_count_exactly(spark):
    # 40 stacked diamonds: 2**40 paths from the top to the bottom role.
    edges = []
    for i in range(40):
        top, bottom = f"D{i}", f"D{i + 1}"
        edges += [(top, f"L{i}"), (top, f"R{i}"), (f"L{i}", bottom), (f"R{i}", bottom)]
    names = sorted({n for e in edges for n in e})
    g = grants_frame(spark, edges, [("D40", "T1"), ("D40", "T2")])
    got = rg.root_privilege_counts(roles_frame(spark, names), g).collect()
    paths_to_bottom = 2**40
    # Every role reachable from D0 counts once per path, the bottom twice.
    per_level = sum(2 * 2**i + 2**(i + 1) for i in range(40))  # L/R roles and the next D roles
    want = 1 + per_level - paths_to_bottom + 2 * paths_to_bottom
    assert [(r["role"], r["num_of_privs"]) for r in got] == [("D0", want)]


def test_reachable_cycle_fails(spark):
    edges = [("TOP", "A"), ("A", "B"), ("B", "A")]
    g = grants_frame(spark, edges)
    r = roles_frame(spark, ["TOP", "A", "B"])
    with pytest.raises(rg.RoleCycleError):
        rg.assert_no_reachable_cycle(rg.root_roles(r, g), rg.distinct_edges(g))
    with pytest.raises(rg.RoleCycleError):
        rg.root_privilege_counts(r, g).collect()


def test_unreachable_cycle_is_ignored_and_revoked_edges_do_not_count(spark):
    edges = [("TOP", "A"), ("X", "Y"), ("Y", "X")]
    g = grants_frame(spark, edges, revoked=[("A", "TOP")])
    r = roles_frame(spark, ["TOP", "A", "X", "Y"])
    got = [(row["role"], row["num_of_privs"]) for row in rg.root_privilege_counts(r, g).collect()]
    assert got == [("TOP", 2)]
    assert sorted(x["name"] for x in rg.unreachable_roles(r, g).collect()) == ["X", "Y"]
    cycles = {(x["name"], x["cycle_length"]) for x in rg.role_cycles(g).collect()}
    assert cycles == {("X", 2), ("Y", 2)}


def test_deep_chain_passes_the_cycle_check(spark):
    n = 35
    names = [f"C{i}" for i in range(n)]
    edges = [(names[i], names[i + 1]) for i in range(n - 1)]
    g = grants_frame(spark, edges)
    got = rg.root_privilege_counts(roles_frame(spark, names), g).collect()
    assert [(r["role"], r["num_of_privs"]) for r in got] == [("C0", n)]


@pytest.mark.parametrize("seed", [4, 5])
def test_closure_and_cycles_match_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    names = [f"N{i}" for i in range(10)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(16)]
    g = grants_frame(spark, edges)
    want = brute_closure(edges)
    got = {(r["ancestor"], r["descendant"]): r["min_depth"] for r in rg.role_closure(g).collect()}
    assert got == want
    want_cycles = {a: k for (a, b), k in want.items() if a == b}
    got_cycles = {r["name"]: r["cycle_length"] for r in rg.role_cycles(g).collect()}
    assert got_cycles == want_cycles


def test_ancestors_of_a_role(spark):
    edges = [("A", "B"), ("B", "ADMIN"), ("C", "ADMIN"), ("D", "A")]
    g = grants_frame(spark, edges)
    got = {r["role"]: r["depth"] for r in rg.ancestors_of("ADMIN", g).collect()}
    assert got == {"B": 1, "C": 1, "A": 2, "D": 3}


def test_cycle_with_repeated_edges_fails_before_any_path_is_listed(spark):
    # Two roles below a root hold each other, each grant row twice: the paths would double for ever.
    edges = [("ROOT", "A")] + [("A", "B"), ("B", "A")] * 2
    roles = spark.createDataFrame([(1, "ROOT", None), (2, "A", None), (3, "B", None)], "role_id long, name string, deleted_on timestamp")
    grants = spark.createDataFrame(
        [(None, "USAGE", "ROLE", held, holder) for holder, held in edges],
        "deleted_on timestamp, privilege string, granted_on string, name string, grantee_name string",
    )
    for report in (rg.role_paths, rg.role_path_privileges, rg.root_privilege_counts):
        with pytest.raises(rg.RoleCycleError):
            report(roles, grants).collect()


def test_live_roots_that_share_a_name_keep_a_row_each(spark):
    roles = spark.createDataFrame([(1, "X", None), (2, "X", None)], "role_id long, name string, deleted_on timestamp")
    grants = spark.createDataFrame(
        [(None, "SELECT", "TABLE", f"T{i}", "X") for i in range(3)],
        "deleted_on timestamp, privilege string, granted_on string, name string, grantee_name string",
    )
    assert [tuple(r) for r in rg.root_privilege_counts(roles, grants).collect()] == [("X", 3), ("X", 3)]
