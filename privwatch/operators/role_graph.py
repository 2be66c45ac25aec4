"""The role hierarchy: edges, roots, paths, closure, cycles and per-root totals.

A live grant of ``USAGE`` on a ``ROLE`` is an edge from the holder
(``grantee_name``) to the role it inherits (``name``).  A *root* is a live role
that no live edge points to.  Everything here is a loop of DataFrame joins:

* each step advances up to ``HOPS`` levels and is checkpointed to the shared
  checkpoint folder, so the plan does not grow with the depth and a lost
  executor only costs the current step;
* the loop stops on an empty frontier.

Nothing is collected: the graph stays distributed whatever its size.  The
per-root totals never list paths: every role hands its amount to the roles
above it, level by level, as exact ``decimal(38,0)`` numbers, one row per role.

Reports that follow paths notice a cycle below a root while they walk and
raise :class:`RoleCycleError`.  Closure and cycle detection accept cycles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.runtime import is_empty, materialize

COUNT = "decimal(38,0)"
PATH_SEPARATOR = " -> "
# Levels walked between two checkpoints.
HOPS = 4


class RoleCycleError(RuntimeError):
    """A cycle of live role grants is reachable from a root role."""


def role_edges(grants_to_roles: DataFrame) -> DataFrame:
    """Live ``USAGE``-on-``ROLE`` grants as (grantee_name, name); repeats stay.

    Neither end is checked against the role table.
    """
    return grants_to_roles.where(
        (F.col("granted_on") == "ROLE")
        & (F.col("privilege") == "USAGE")
        & F.col("deleted_on").isNull()
    ).select("grantee_name", "name")


def distinct_edges(grants_to_roles: DataFrame) -> DataFrame:
    """Distinct live edges as (src, dst)."""
    return (
        role_edges(grants_to_roles)
        .select(F.col("grantee_name").alias("src"), F.col("name").alias("dst"))
        .distinct()
    )


def root_roles(roles: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Live roles that no live edge points to, isolated roles included.

    An edge from a dropped or unknown holder still makes its target a non-root.
    One row per live role row.
    """
    targets = role_edges(grants_to_roles).select("name")
    return roles.where(F.col("deleted_on").isNull()).select("name").join(targets, "name", "left_anti")


def role_hierarchy(roles: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """The live edges followed by one edge from the placeholder ``'root'`` to each root."""
    tops = root_roles(roles, grants_to_roles).select(F.lit("root").alias("grantee_name"), "name")
    return role_edges(grants_to_roles).unionByName(tops)


def hop_table(dedges: DataFrame, hops: int = HOPS) -> DataFrame:
    """(src, dst, hops): pairs joined by a path of at most ``hops`` edges, with the fewest edges.

    Built once per walk with ``hops - 1`` joins; the breadth-first searches
    below then advance up to ``hops`` levels per join.
    """
    step = dedges.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
    layer = materialize(dedges.select("src", "dst", F.lit(1).cast("long").alias("hops")))
    layers = [layer]
    for d in range(2, hops + 1):
        known = reduce(DataFrame.unionByName, layers).select("src", "dst")
        layer = materialize(
            layer.join(step, F.col("dst") == F.col("_via"))
            .select("src", F.col("_to").alias("dst"))
            .distinct()
            .join(known, ["src", "dst"], "left_anti")
            .withColumn("hops", F.lit(d).cast("long"))
        )
        layers.append(layer)
    return materialize(reduce(DataFrame.unionByName, layers))


def _search(
    frontier: DataFrame,
    depth: int,
    jumps: DataFrame,
    keys: list[str],
    node: str,
    seen: list[DataFrame],
    stride: int = HOPS,
) -> list[DataFrame]:
    """Breadth-first search in strides of ``stride`` levels (``jumps`` must
    hold every pair up to ``stride`` edges apart, with the fewest edges).

    ``frontier`` holds (``keys``, ``node``, ``depth``) at the one exact
    distance ``depth`` from each search's start; ``seen`` the rows already found.  Each stride
    joins the frontier with the hop table: the shortest route to anything at
    most ``stride`` levels further passes through the frontier, so the minimum
    over it is the true distance of every row not seen before.  The search
    ends when no row lies exactly ``stride`` levels beyond the frontier.
    """
    while True:
        found = (
            frontier.join(jumps, frontier[node] == jumps["src"])
            .groupBy(*keys, F.col("dst").alias(node))
            .agg(F.min(F.col("depth") + F.col("hops")).alias("depth"))
        )
        known = reduce(DataFrame.unionByName, seen).select(*keys, node)
        new = materialize(found.join(known, [*keys, node], "left_anti"))
        seen.append(new)
        depth += stride
        frontier = new.where(F.col("depth") == depth)
        if is_empty(frontier):
            return seen


def reached_from(starts: DataFrame, dedges: DataFrame) -> DataFrame:
    """Distinct (start, name): every role reached from the names in ``starts`` (start, name), those included.

    Ends on cyclic graphs too, since rows already seen are not followed again.
    """
    dedges = dedges.where("src IS NOT NULL AND dst IS NOT NULL")
    names = dedges.select("src").union(dedges.select("dst")).distinct()
    # A role also leads to itself, so rows found on the way are kept.
    steps = materialize(dedges.select("src", "dst").union(names.select("src", F.col("src").alias("dst"))))
    new = materialize(starts.select("start", "name").distinct())
    seen = [new]
    while not is_empty(new):
        for _ in range(HOPS):
            new = new.join(steps, new["name"] == steps["src"]).select("start", F.col("dst").alias("name")).distinct()
        new = materialize(new.join(reduce(DataFrame.unionByName, seen), ["start", "name"], "left_anti"))
        seen.append(new)
    return reduce(DataFrame.unionByName, seen)


def reachable_roles(starts: DataFrame, dedges: DataFrame) -> DataFrame:
    """Distinct names reachable from the ``name`` column of ``starts`` (the starts included)."""
    return reached_from(starts.select(F.lit(0).alias("start"), "name"), dedges).select("name")


def cycle_core(dedges: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing edges out of sources and into sinks.

    An edge on a cycle always survives, and an acyclic graph is emptied, so the
    result is empty exactly when ``dedges`` has no cycle.  Each round removes
    at least the outermost layer, so rounds are bounded by the longest path.
    """
    core = materialize(dedges.select("src", "dst"))
    size = core.count()
    while size:
        has_in = core.select(F.col("dst").alias("v")).distinct()
        has_out = core.select(F.col("src").alias("v")).distinct()
        trimmed = materialize(
            core.join(has_in, core["src"] == has_in["v"], "left_semi").join(
                has_out, core["dst"] == has_out["v"], "left_semi"
            )
        )
        new_size = trimmed.count()
        core = trimmed
        if new_size == size:
            break
        size = new_size
    return core


def assert_no_reachable_cycle(roots: DataFrame, dedges: DataFrame) -> None:
    """Raise :class:`RoleCycleError` if a cycle of ``dedges`` is reachable from ``roots``."""
    core = cycle_core(dedges)
    reach = reachable_roles(roots, dedges)
    hit = core.join(reach, core["src"] == reach["name"], "left_semi")
    if not is_empty(hit):
        sample = [r["src"] for r in hit.select("src").distinct().orderBy("src").limit(5).collect()]
        raise RoleCycleError(
            "a cycle of live role grants is reachable from a root role; roles on or between "
            f"cycles include {sample}"
        )


def role_paths(roles: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Every downward path from a root: root, last role, level and path text.

    The path text is a space followed by the names joined by ``' -> '``.
    Repeated edge rows repeat paths; the root alone is a path of level 1.  A
    path that meets a role twice shows a cycle and raises :class:`RoleCycleError`.
    """
    edges = role_edges(grants_to_roles).select(F.col("grantee_name").alias("_src"), F.col("name").alias("_dst"))
    # With a row without target per role, an open path yields itself, closed, and its extensions.
    edges = materialize(edges.where("_dst IS NOT NULL").union(edges.select("_src", F.lit(None).cast("string")).distinct()))
    paths = root_roles(roles, grants_to_roles).select(F.array("name").alias("steps"), F.lit(True).alias("open"))
    done = []
    while True:
        for _ in range(HOPS):
            last = F.when(F.col("open"), F.element_at("steps", -1))
            paths = paths.join(edges, last == F.col("_src"), "left").select(
                F.when(F.col("_dst").isNull(), F.col("steps")).otherwise(F.array_append("steps", F.col("_dst"))).alias("steps"),
                F.col("_dst").isNotNull().alias("open"),
            )
        paths = materialize(paths)
        done.append(paths.where(~F.col("open")))
        paths = paths.where("open")
        twice = F.size(F.array_distinct("steps")) < F.size("steps")
        left, repeated = paths.agg(F.count("*"), F.max(F.when(twice, F.array_join("steps", PATH_SEPARATOR)))).first()
        if repeated:
            raise RoleCycleError(f"a cycle of live role grants is reachable from a root role: {repeated}")
        if not left:
            break
    return reduce(DataFrame.unionByName, done).select(
        F.element_at("steps", 1).alias("root"),
        F.element_at("steps", -1).alias("name"),
        F.size("steps").cast("long").alias("level"),
        F.concat(F.lit(" "), F.array_join("steps", PATH_SEPARATOR)).alias("path"),
    )


def _held_privileges(grants_to_roles: DataFrame) -> DataFrame:
    """Live grants of anything but a role, with a known object kind."""
    return grants_to_roles.where(
        F.col("deleted_on").isNull()
        & F.col("granted_on").isNotNull()
        & (F.col("granted_on") != "ROLE")
    )


def role_path_privileges(roles: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Each path paired with each live non-role privilege of its last role.

    A path whose last role holds none keeps one row of NULLs.  The privileges
    are filtered before the left join, so a non-matching grant never removes
    the path's row.
    """
    paths = role_paths(roles, grants_to_roles).select("path", F.col("name").alias("role_name"))
    privs = _held_privileges(grants_to_roles).select(
        F.col("grantee_name").alias("role_name"),
        "privilege",
        "granted_on",
        F.col("name").alias("priv_name"),
    )
    return paths.join(privs, "role_name", "left").select(
        "path",
        "role_name",
        "privilege",
        "granted_on",
        "priv_name",
        F.concat(
            F.lit("Role "),
            F.col("path"),
            F.lit(" has "),
            F.col("privilege"),
            F.lit(" on "),
            F.col("granted_on"),
            F.lit(" "),
            F.col("priv_name"),
        ).alias("description"),
    )


def _totals(state: DataFrame, grants_to_roles: DataFrame) -> DataFrame | None:
    """(name, total) for the roles of ``state`` (name, own), or None if they form a cycle."""
    zero = F.lit(0).cast(COUNT)
    state = materialize(state.select("name", F.col("own").alias("moving"), F.col("own").alias("total")))
    steps = (
        role_edges(grants_to_roles)
        .join(state.select("name"), "name", "left_semi")
        .groupBy(F.col("name").alias("_from"), F.col("grantee_name").alias("_to"))
        .agg(F.count(F.lit(1)).cast(COUNT).alias("_times"))
        # A role also hands its total on to itself.
        .union(state.select("name", "name", F.lit(None).cast(COUNT)))
    )
    steps = materialize(steps)
    left = None
    while True:
        for _ in range(HOPS):
            moved = F.coalesce(F.col("moving") * F.col("_times"), zero)
            kept = F.when(F.col("_times").isNull(), F.col("total")).otherwise(moved)
            state = (
                state.join(steps, state["name"] == steps["_from"])
                .groupBy(F.col("_to").alias("name"))
                .agg(F.sum(moved).cast(COUNT).alias("moving"), F.sum(kept).cast(COUNT).alias("total"))
            )
        state = materialize(state)
        before, left = left, state.where(F.col("moving") > 0).count()
        if not left:
            return state.select("name", "total")
        if left == before:
            return None


def privilege_totals(roots: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """(name, total) of each root: the (path, live non-role privilege) entries from it down.

    Each role starts with its own privileges, or 1 if it has none.  These
    amounts move up the edges, one level a step and times the number of
    repeated edge rows, and every role adds up what reaches it.  A step keeps
    one row per role, whatever the number of paths.

    The roles that still pass on an amount after n steps have a path of n
    edges below them.  They become fewer with every step unless there is a
    cycle; only then are the roles below the roots looked up, which leaves
    unreachable cycles out.
    """
    own = (
        _held_privileges(grants_to_roles)
        .groupBy(F.col("grantee_name").alias("name"))
        .agg(F.count(F.lit(1)).cast(COUNT).alias("_own"))
    )

    def start(names: DataFrame) -> DataFrame:
        return names.join(own, "name", "left").select("name", F.coalesce("_own", F.lit(1).cast(COUNT)).alias("own"))

    edges = role_edges(grants_to_roles)
    everyone = roots.select("name").union(edges.select("name")).union(edges.select("grantee_name")).distinct()
    totals = _totals(start(everyone.where("name IS NOT NULL")), grants_to_roles)
    if totals is None:
        dedges = materialize(distinct_edges(grants_to_roles))
        assert_no_reachable_cycle(roots, dedges)
        totals = _totals(start(reachable_roles(roots, dedges)), grants_to_roles)
    return totals


def root_privilege_counts(roles: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Per root role, the number of (path, live non-role privilege) entries beneath it.

    Equal to counting the rows of :func:`role_path_privileges` per root, where
    a path whose last role holds nothing counts once, but without listing a
    path.  Live roles that share a name keep a row each.
    """
    roots = materialize(root_roles(roles, grants_to_roles))
    totals = privilege_totals(roots, grants_to_roles)
    return (
        roots.select("name")
        .join(totals, "name")
        .select(F.col("name").alias("role"), F.col("total").cast("long").alias("num_of_privs"))
        .orderBy(F.desc("num_of_privs"), "role")
    )


def role_closure(grants_to_roles: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair joined by live edges, with the fewest edges between.

    The hop table already holds every pair up to ``HOPS`` edges apart; a
    strided breadth-first search (see :func:`_search`) extends it, dropping
    pairs already known, so cycles end the search like anything else.  A
    role on a cycle reaches itself.
    """
    jumps = hop_table(materialize(distinct_edges(grants_to_roles)))
    first = jumps.select(
        F.col("src").alias("ancestor"), F.col("dst").alias("descendant"), F.col("hops").alias("depth")
    )
    frontier = first.where(F.col("depth") == HOPS)
    seen = [first] if is_empty(frontier) else _search(frontier, HOPS, jumps, ["ancestor"], "descendant", [first])
    return reduce(DataFrame.unionByName, seen).select(
        "ancestor", "descendant", F.col("depth").alias("min_depth")
    )


def descendants(starts: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """(ancestor, descendant, depth): every role reachable from each role in
    ``starts.name``, the role itself included at depth 0.

    The closure restricted to the roles that matter (for example, the roles
    users hold directly), found by the same strided search as
    :func:`role_closure`.
    """
    jumps = hop_table(materialize(distinct_edges(grants_to_roles)))
    begin = materialize(
        starts.select(
            F.col("name").alias("ancestor"), F.col("name").alias("descendant"), F.lit(0).cast("long").alias("depth")
        ).distinct()
    )
    seen = _search(begin, 0, jumps, ["ancestor"], "descendant", [begin])
    return reduce(DataFrame.unionByName, seen)


def role_cycles(grants_to_roles: DataFrame) -> DataFrame:
    """Roles that reach themselves through live edges, with the shortest cycle length.

    The closure is computed only over the cycle core (see :func:`cycle_core`),
    which is empty for an acyclic hierarchy, so the common case costs a few
    trimming rounds and no closure at all.
    """
    core = cycle_core(distinct_edges(grants_to_roles))
    as_grants = core.select(
        F.col("src").alias("grantee_name"),
        F.col("dst").alias("name"),
        F.lit("ROLE").alias("granted_on"),
        F.lit("USAGE").alias("privilege"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_on"),
    )
    closure = role_closure(as_grants)
    return closure.where(F.col("ancestor") == F.col("descendant")).select(
        F.col("ancestor").alias("name"), F.col("min_depth").alias("cycle_length")
    )


def unreachable_roles(roles: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Live roles that are neither roots nor reachable from a root."""
    roots = root_roles(roles, grants_to_roles)
    reach = reachable_roles(roots, materialize(distinct_edges(grants_to_roles)))
    return (
        roles.where(F.col("deleted_on").isNull())
        .join(reach, "name", "left_anti")
        .select("role_id", "name")
        .orderBy("role_id")
    )


def ancestors_of(target: str, grants_to_roles: DataFrame) -> DataFrame:
    """Roles from which ``target`` is reachable by live edges, with the fewest edges (``role``, ``depth``).

    A breadth-first search backwards from the one target, one level per
    join: it touches only the target's ancestors, far less than the full
    closure or a hop table of the whole hierarchy.
    """
    reversed_edges = materialize(
        distinct_edges(grants_to_roles).select(
            F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).cast("long").alias("hops")
        )
    )
    begin = materialize(
        grants_to_roles.sparkSession.createDataFrame([(target, 0)], "role string, depth long")
    )
    seen = _search(begin, 0, reversed_edges, [], "role", [begin], stride=1)
    return reduce(DataFrame.unionByName, seen[1:]).select("role", "depth")


# Reference SQL (DuckDB dialect) for the parts that need no recursion.
ROLE_EDGES_SQL = """
SELECT grantee_name, name FROM grants_to_roles
WHERE granted_on = 'ROLE' AND privilege = 'USAGE' AND deleted_on IS NULL
"""

ROOT_ROLES_SQL = """
SELECT r.name FROM account_roles r
WHERE r.deleted_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM grants_to_roles g
                  WHERE g.granted_on = 'ROLE' AND g.privilege = 'USAGE'
                    AND g.deleted_on IS NULL AND g.name = r.name)
"""

ROLE_HIERARCHY_SQL = f"""
{ROLE_EDGES_SQL}
UNION ALL
SELECT 'root' AS grantee_name, name FROM ({ROOT_ROLES_SQL})
"""

# Paths by recursive walk (the test data's hierarchy is acyclic).
ROLE_PATHS_SQL = f"""
WITH RECURSIVE p(root, name, level, path) AS (
  SELECT name, name, 1::BIGINT, ' ' || name FROM ({ROOT_ROLES_SQL})
  UNION ALL
  SELECT p.root, e.name, p.level + 1, p.path || ' -> ' || e.name
  FROM p JOIN ({ROLE_EDGES_SQL}) e ON e.grantee_name = p.name
)
SELECT root, name, level, path FROM p
"""

ROLE_PATH_PRIVILEGES_SQL = f"""
SELECT p.path, p.name AS role_name, g.privilege, g.granted_on, g.name AS priv_name,
       'Role ' || p.path || ' has ' || g.privilege || ' on ' || g.granted_on || ' ' || g.name
         AS description
FROM ({ROLE_PATHS_SQL}) p
LEFT JOIN (SELECT * FROM grants_to_roles
           WHERE deleted_on IS NULL AND granted_on IS NOT NULL AND granted_on <> 'ROLE') g
  ON g.grantee_name = p.name
"""

ROOT_PRIVILEGE_COUNTS_SQL = f"""
SELECT split_part(trim(path), ' -> ', 1) AS role, count(*) AS num_of_privs
FROM ({ROLE_PATH_PRIVILEGES_SQL}) GROUP BY 1
"""

ROLE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT grantee_name AS src, name AS dst FROM grants_to_roles
  WHERE granted_on = 'ROLE' AND privilege = 'USAGE' AND deleted_on IS NULL
), c(ancestor, descendant, depth) AS (
  SELECT src, dst, 1::BIGINT FROM e
  UNION
  SELECT c.ancestor, e.dst, c.depth + 1 FROM c JOIN e ON e.src = c.descendant
  WHERE c.depth < (SELECT count(*) FROM e)
)
SELECT ancestor, descendant, min(depth) AS min_depth FROM c GROUP BY 1, 2
"""

ROLE_CYCLES_SQL = f"""
SELECT ancestor AS name, min_depth AS cycle_length FROM ({ROLE_CLOSURE_SQL})
WHERE ancestor = descendant
"""

UNREACHABLE_ROLES_SQL = f"""
WITH RECURSIVE reach(name) AS (
  SELECT name FROM ({ROOT_ROLES_SQL})
  UNION
  SELECT e.name FROM reach JOIN ({ROLE_EDGES_SQL}) e ON e.grantee_name = reach.name
)
SELECT role_id, name FROM account_roles
WHERE deleted_on IS NULL AND name NOT IN (SELECT name FROM reach WHERE name IS NOT NULL)
"""
