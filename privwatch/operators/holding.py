"""Who held what at which moment, from the times that grants were made and revoked.

A path through the hierarchy counts only while all its grants are in force, so
the periods of its edges are intersected on the way, and the periods of all
paths between two roles are joined where they overlap or touch.  Periods only
ever grow, which ends the walk on cycles too.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privwatch.functions.timefns import as_of_lit
from privwatch.operators.access import PUBLIC_ROLE, pairs_above
from privwatch.operators.grant_records import GRANTS_SQL, PRIVILEGE, in_force, privileges, role_grants, user_grants
from privwatch.operators.role_graph import HOPS, reached_from
from privwatch.runtime import is_empty, materialize

PRIVILEGED_ROLES = ("ACCOUNTADMIN", "SECURITYADMIN")
DRIFT_FROM, DRIFT_TO = _dt.datetime(2024, 7, 1), _dt.datetime(2025, 7, 1)
# The ends of time: before any grant, and "never revoked".
ALWAYS, FOREVER = _dt.datetime(1, 1, 1), _dt.datetime(9999, 12, 31)


def _periods(grants: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` with the period ``since`` (included) to ``until`` (excluded) of each grant."""
    rows = grants.select(*columns, F.col("created_on").alias("since"), F.coalesce("deleted_on", as_of_lit(FOREVER)).alias("until"))
    return rows.where("since < until")


def joined_periods(rows: DataFrame, *keys: str, flag: str | None = None) -> DataFrame:
    """The periods of each key, joined where they overlap or touch; ``flag`` is true if it is for any part."""
    order = Window.partitionBy(*keys).orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_apart", F.when(F.col("since") <= before, 0).otherwise(1))
    rows = rows.withColumn("_period", F.sum("_apart").over(order))
    flags = [F.max(flag).alias(flag)] if flag else []
    return rows.groupBy(*keys, "_period").agg(F.min("since").alias("since"), F.max("until").alias("until"), *flags).drop("_period")


def inclusion_periods(roles: DataFrame, grants: DataFrame) -> DataFrame:
    """(upper, lower, since, until): when each role ``upper`` included a role ``lower`` of ``roles``, itself always.

    The walk goes from the roles asked for to those above them.
    """
    edges = grants.where("granted_on = 'ROLE' AND privilege = 'USAGE' AND grantee_name IS NOT NULL AND name IS NOT NULL")
    edges = joined_periods(_periods(edges, F.col("name").alias("_from"), F.col("grantee_name").alias("_to")), "_from", "_to")
    edges = edges.withColumnsRenamed({"since": "_since", "until": "_until"})
    names = edges.select("_from").union(edges.select("_to")).distinct()
    # A role also leads to itself, so rows found on the way are kept.
    steps = materialize(edges.union(names.select("_from", "_from", as_of_lit(ALWAYS), as_of_lit(FOREVER))))
    itself = [as_of_lit(ALWAYS).alias("since"), as_of_lit(FOREVER).alias("until")]
    known = new = materialize(roles.select(F.col("lower").alias("upper"), "lower", *itself).distinct())
    while not is_empty(new):
        for _ in range(HOPS):
            both = [F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until")]
            new = new.join(steps, new["upper"] == steps["_from"]).select(F.col("_to").alias("upper"), "lower", *both)
            new = new.where("since < until").distinct()
        grown = materialize(joined_periods(known.union(new), "upper", "lower"))
        new = grown.join(known, ["upper", "lower", "since", "until"], "left_anti").select(*grown.columns)
        known = grown
    return known


def _held_periods(grants: DataFrame, included: DataFrame) -> DataFrame:
    """``included`` (pairs of :func:`inclusion_periods` met with grants, ``_since`` to ``_until``), both in force."""
    both = grants.withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
    return both.where("since < until").drop("_since", "_until")


def unheld_role_use(statements: DataFrame, grants_to_users: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Statements that succeeded under a role their user did not hold at that moment, per user and role.

    A user holds the roles granted to them and all these include at the time.
    The log meets one row per user and role, with the periods of holding it, so a
    user with very many statements is spread over tasks like any skewed join.
    """
    ran = statements.where("execution_status = 'SUCCESS' AND role_name IS NOT NULL").where(F.col("role_name") != PUBLIC_ROLE)
    ran = ran.select("query_id", "user_name", "role_name", "start_time")
    granted = materialize(_periods(user_grants(grants_to_users), F.col("grantee_name").alias("user_name"), F.col("role").alias("upper")))
    used = materialize(ran.select("user_name", F.col("role_name").alias("lower")).distinct())
    included = inclusion_periods(used.select("lower"), role_grants(grants_to_roles))
    included = included.withColumnsRenamed({"since": "_since", "until": "_until"})
    held = _held_periods(pairs_above("user_name", used, granted, included), included)
    held = joined_periods(held.select("user_name", F.col("lower").alias("role_name"), "since", "until"), "user_name", "role_name")
    held = held.groupBy("user_name", "role_name").agg(F.collect_list(F.struct("since", "until")).alias("held"))
    at = F.exists("held", lambda p: (p.since <= F.col("start_time")) & (F.col("start_time") < p.until))
    unheld = ran.join(held, ["user_name", "role_name"], "left").where(~F.coalesce(at, F.lit(False)))
    found = unheld.groupBy("user_name", "role_name").agg(
        F.count_distinct("query_id").alias("statements"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    direct = grants_to_users.select(F.col("grantee_name").alias("user_name"), F.col("role").alias("role_name")).distinct()
    found = found.join(direct.withColumn("had_direct_grant", F.lit(True)), ["user_name", "role_name"], "left")
    return found.fillna(False, ["had_direct_grant"])


def privileged_access_periods(
    grants_to_users: DataFrame, grants_to_roles: DataFrame, statements: DataFrame, roles=PRIVILEGED_ROLES
) -> DataFrame:
    """From when to when each user held one of ``roles``, by whichever grants, and how much they used it.

    One row per unbroken period; ``held_until`` is NULL while it lasts.
    """
    spark = grants_to_roles.sparkSession
    wanted = spark.createDataFrame([(r,) for r in roles], "lower string")
    included = inclusion_periods(wanted, role_grants(grants_to_roles)).withColumnsRenamed({"since": "_since", "until": "_until"})
    granted = _periods(user_grants(grants_to_users), F.col("grantee_name"), F.col("role").alias("upper"))
    held = _held_periods(granted.join(included, "upper"), included)
    held = held.select("grantee_name", F.col("lower").alias("role"), "since", "until", (F.col("upper") == F.col("lower")).alias("ever_direct"))
    held = materialize(joined_periods(held, "grantee_name", "role", flag="ever_direct"))
    ran = statements.where(F.col("role_name").isin(list(roles))).select(
        F.col("user_name").alias("grantee_name"), F.col("role_name").alias("role"), "query_id", "start_time"
    )
    used = ran.join(held, ["grantee_name", "role"]).where("since <= start_time AND start_time < until")
    used = used.groupBy("grantee_name", "role", "since").agg(F.count_distinct("query_id").alias("statements"))
    return held.join(used, ["grantee_name", "role", "since"], "left").fillna(0, ["statements"]).select(
        "grantee_name",
        "role",
        F.col("since").alias("held_from"),
        F.when(F.col("until") < as_of_lit(FOREVER), F.col("until")).alias("held_until"),
        "ever_direct",
        "statements",
    )


def role_privilege_drift(
    roles: DataFrame, grants_to_roles: DataFrame, from_time: _dt.datetime = DRIFT_FROM, to_time: _dt.datetime = DRIFT_TO
) -> DataFrame:
    """Per root role, the privileges it reached at only one of two moments: ``gained`` or ``lost``.

    The hierarchy is walked as it stood at each moment, for every role that was a
    root at either.  Cycles of that time do no harm.
    """
    grants = materialize(role_grants(grants_to_roles))

    def at(when: _dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
        then = grants.where(in_force(when))
        edges = then.where("granted_on = 'ROLE' AND privilege = 'USAGE'").select(F.col("grantee_name").alias("src"), F.col("name").alias("dst"))
        tops = roles.where(in_force(when)).select("name").join(edges.select(F.col("dst").alias("name")), "name", "left_anti")
        return then, edges.distinct(), tops

    before, after = at(from_time), at(to_time)
    tops = materialize(before[2].union(after[2]).distinct())

    def reached(moment: tuple[DataFrame, DataFrame, DataFrame], flag: str) -> DataFrame:
        then, edges, _ = moment
        pairs = reached_from(tops.select(F.col("name").alias("start"), "name"), edges).withColumnRenamed("name", "role")
        return pairs.join(privileges(then), "role").select(F.col("start").alias("root"), *PRIVILEGE, F.lit(flag).alias("change"))

    both = reached(before, "lost").union(reached(after, "gained"))
    both = both.groupBy("root", *PRIVILEGE).agg(F.min("change").alias("change"), F.max("change").alias("_other"))
    return both.where("change = _other").select(
        "root", "change", "privilege", "granted_on", F.col("name").alias("object_name"), "table_catalog", "table_schema"
    )


# Reference SQL (DuckDB dialect): every way of holding a role, with its period.
_HELD_SQL = f"""{GRANTS_SQL},
edge AS (SELECT grantee_name AS src, name AS dst, created_on AS a, coalesce(deleted_on, 'infinity') AS b
         FROM rg WHERE granted_on = 'ROLE' AND privilege = 'USAGE' AND coalesce(deleted_on, 'infinity') > created_on),
held(user_name, role, a, b, direct) AS (
  SELECT grantee_name, role, created_on, coalesce(deleted_on, 'infinity'), true FROM ug
  WHERE coalesce(deleted_on, 'infinity') > created_on
  UNION
  SELECT user_name, dst, greatest(h.a, e.a), least(h.b, e.b), false FROM held h JOIN edge e ON e.src = h.role
  WHERE greatest(h.a, e.a) < least(h.b, e.b)
)
"""

UNHELD_ROLE_USE_SQL = f"""
WITH RECURSIVE {_HELD_SQL}
SELECT user_name, role_name, count(DISTINCT query_id) AS statements, min(start_time) AS first_start, max(start_time) AS last_start,
       EXISTS (SELECT 1 FROM grants_to_users g WHERE g.grantee_name = user_name AND g.role = role_name) AS had_direct_grant
FROM query_history q WHERE execution_status = 'SUCCESS' AND role_name <> 'PUBLIC'
  AND NOT EXISTS (SELECT 1 FROM held h WHERE h.user_name = q.user_name AND h.role = q.role_name AND h.a <= start_time AND start_time < h.b)
GROUP BY user_name, role_name
"""

PRIVILEGED_ACCESS_PERIODS_SQL = f"""
WITH RECURSIVE {_HELD_SQL},
part AS (SELECT *, max(b) OVER (PARTITION BY user_name, role ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
         FROM held WHERE role IN ('ACCOUNTADMIN', 'SECURITYADMIN')),
numbered AS (SELECT *, sum(CASE WHEN a <= before THEN 0 ELSE 1 END) OVER (PARTITION BY user_name, role ORDER BY a, b) AS n FROM part),
whole AS (SELECT user_name, role, min(a) AS a, max(b) AS b, bool_or(direct) AS direct FROM numbered GROUP BY user_name, role, n)
SELECT user_name AS grantee_name, role, a AS held_from, CASE WHEN b < 'infinity' THEN b END AS held_until, direct AS ever_direct,
       (SELECT count(DISTINCT query_id) FROM query_history q WHERE q.user_name = whole.user_name AND role_name = role
        AND a <= start_time AND start_time < b) AS statements
FROM whole
"""


def _moment_sql(name: str, when: str) -> str:
    force = f"created_on <= TIMESTAMP '{when}' AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '{when}')"
    return f"""
{name}_grant AS (SELECT * FROM rg WHERE {force}),
{name}_edge AS (SELECT DISTINCT grantee_name AS src, name AS dst FROM {name}_grant WHERE granted_on = 'ROLE' AND privilege = 'USAGE'),
{name}_top AS (SELECT name FROM account_roles WHERE {force} AND name NOT IN (SELECT dst FROM {name}_edge))
"""


def _reached_sql(name: str) -> str:
    return f"""
{name}_reach(root, role) AS (
  SELECT name, name FROM top UNION SELECT root, dst FROM {name}_reach JOIN {name}_edge ON src = role
), {name}_has AS (SELECT DISTINCT root, privilege, granted_on, name AS object_name, table_catalog, table_schema
                  FROM {name}_reach JOIN {name}_grant ON grantee_name = role WHERE granted_on <> 'ROLE')
"""


ROLE_PRIVILEGE_DRIFT_SQL = f"""
WITH RECURSIVE {GRANTS_SQL}, {_moment_sql("old", "2024-07-01")}, {_moment_sql("new", "2025-07-01")},
top AS (SELECT name FROM old_top UNION SELECT name FROM new_top), {_reached_sql("old")}, {_reached_sql("new")}
SELECT root, 'gained' AS change, * EXCLUDE root FROM (SELECT * FROM new_has EXCEPT SELECT * FROM old_has)
UNION ALL
SELECT root, 'lost' AS change, * EXCLUDE root FROM (SELECT * FROM old_has EXCEPT SELECT * FROM new_has)
"""
