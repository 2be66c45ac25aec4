"""Least-privilege reports: who holds what, how much, and whether it is used.

The per-root totals come from :mod:`privwatch.operators.role_graph`; the
reports here join them, or the grant tables, with users and the statement
log.  The statement log is always aggregated (map-side combined) before it
meets a grant table, so a hot user or role never turns into a hot join key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privwatch.functions.timefns import ago
from privwatch.operators import role_graph
from privwatch.operators.grant_records import PRIVILEGE
from privwatch.operators.privileged import ADMIN_ROLE, rounded_ratio
from privwatch.runtime import materialize

TRUSTED_GRANTORS = ("ACCOUNTADMIN", "SECURITYADMIN")
PUBLIC_GRANT_PATTERN = "%to%public%"
# Users and privileges paired up in one cell of a main role's grid, about.
CELL_USERS = 1000
CELL_PRIVILEGES = 5000


def _live(df: DataFrame) -> DataFrame:
    return df.where(F.col("deleted_on").isNull())


def user_privilege_totals(grants_to_users: DataFrame, root_counts: DataFrame) -> DataFrame:
    """Users ranked by the privileges reachable through the root roles they hold.

    ``root_counts`` is :func:`role_graph.root_privilege_counts`.  Each live
    grant of a root role counts once in ``num_of_roles`` and adds that root's
    total; grants of non-root roles add nothing, so a user holding no root is
    absent.  The root totals are one row per root, so the join is small.
    """
    grants = _live(grants_to_users).select("grantee_name", "role")
    return (
        grants.join(root_counts.select("role", "num_of_privs"), "role")
        .groupBy(F.col("grantee_name").alias("user"))
        .agg(
            F.count("role").alias("num_of_roles"),
            F.sum("num_of_privs").alias("num_of_privs"),
        )
        .orderBy(F.desc("num_of_privs"), "user")
    )


def bloated_roles(root_counts: DataFrame) -> DataFrame:
    """Root roles ranked by the privilege entries beneath them, largest first."""
    return root_counts.select("role", "num_of_privs").orderBy(F.desc("num_of_privs"), "role")


def grants_to_public(statements: DataFrame, pattern: str = PUBLIC_GRANT_PATTERN) -> DataFrame:
    """Successful grant statements whose text matches ``%to%public%``, newest first.

    Substring matching, so ``grant monitor on schema db.public to role x``
    matches ('monitor' contains 'to'); revoked grants still appear.
    """
    return (
        statements.where(
            (F.col("execution_status") == "SUCCESS")
            & (F.col("query_type") == "GRANT")
            & F.col("query_text").ilike(pattern)
        )
        .select("user_name", "role_name", "query_text", "end_time")
        .orderBy(F.col("end_time").desc_nulls_first(), "user_name", "role_name", "query_text")
    )


def unmanaged_schema_grants(
    grants_to_roles: DataFrame, schemata: DataFrame, trusted_grantors=TRUSTED_GRANTORS
) -> DataFrame:
    """Live grants in live unmanaged schemas by a grantor that is neither trusted
    nor the schema's owner.  A NULL grantor or owner drops the pair."""
    g = _live(grants_to_roles).where(
        F.col("granted_by").isNotNull() & ~F.col("granted_by").isin(list(trusted_grantors))
    )
    s = schemata.where(
        F.col("deleted").isNull()
        & (F.col("is_managed_access") == "NO")
        & F.col("schema_owner").isNotNull()
    ).select(
        F.col("catalog_name").alias("table_catalog"),
        F.col("schema_name").alias("table_schema"),
        "schema_owner",
    )
    return (
        g.join(s, ["table_catalog", "table_schema"])
        .where(F.col("schema_owner") != F.col("granted_by"))
        .select(
            "table_catalog",
            "table_schema",
            "schema_owner",
            "privilege",
            "granted_by",
            "granted_on",
            "name",
            "granted_to",
            "grantee_name",
            "grant_option",
        )
        .orderBy("table_catalog", "table_schema", "grantee_name", "privilege", "name", "granted_by")
    )


def user_role_ratio(users: DataFrame, roles: DataFrame) -> DataFrame:
    """One row: user rows per role row (dropped ones included), rounded half up to 0.1.

    NULL when there are no role rows.  The role count is a scalar subquery,
    evaluated once and used as a constant in the one-row user count.
    """
    role_rows = roles.agg(F.count(F.lit(1))).scalar()
    return users.agg(F.count(F.lit(1)).alias("_u")).select(
        rounded_ratio(F.col("_u"), role_rows, 1).alias("user_role_ratio")
    )


def avg_role_grants_per_user(grants_to_users: DataFrame) -> DataFrame:
    """One row: mean live grants per grantee holding at least one, rounded half up to 0.1."""
    per_grantee = _live(grants_to_users).groupBy("grantee_name").agg(F.count(F.lit(1)).alias("n"))
    return per_grantee.agg(
        rounded_ratio(F.sum("n"), F.count(F.lit(1)), 1).alias("avg_role_grants")
    )


def least_used_role_grants(
    grants_to_users: DataFrame, statements: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """For every live user grant: last use and number of statements run under it.

    ``statements`` is the log or its summary (``statements.statement_summary``).
    Usage is aggregated per (user, role) and kept, so it is read once.  An unused
    grant, or one whose statements never ended, gets the log's earliest start
    time (a scalar subquery, computed once) as ``last_used``; only
    ``times_used = 0`` marks it unused.  ``age``
    sorts as text, so ``'9 days ago'`` precedes ``'10 days ago'`` descending.
    """
    times = F.sum("statements") if "statements" in statements.columns else F.count(F.lit(1))
    usage = statements.groupBy(
        F.col("user_name").alias("grantee_name"), F.col("role_name").alias("role")
    ).agg(F.max("end_time").alias("_last"), times.alias("_times"), F.min("start_time").alias("_first"))
    usage = materialize(usage)
    earliest = usage.agg(F.min("_first")).scalar()
    return (
        _live(grants_to_users)
        .select("grantee_name", "role", "created_on")
        .join(usage, ["grantee_name", "role"], "left")
        .select(
            "grantee_name",
            "role",
            F.coalesce(F.col("_last"), earliest).alias("last_used"),
            F.coalesce("_times", F.lit(0)).cast("long").alias("times_used"),
            ago("created_on", as_of).alias("age"),
        )
        .orderBy(
            F.col("last_used").asc_nulls_last(),
            "times_used",
            F.col("age").desc_nulls_first(),
            "grantee_name",
            "role",
        )
    )


def unused_roles(roles: DataFrame, grants_to_users: DataFrame, statements: DataFrame) -> DataFrame:
    """Live roles no live user grant names and no statement ran under.

    Being held through another role does not count as use.  The statement
    log contributes only its distinct role names (combined map-side).
    """
    held = _live(grants_to_users).select(F.col("role").alias("name"))
    ran = statements.select(F.col("role_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    return (
        _live(roles)
        .join(held, "name", "left_anti")
        .join(ran, "name", "left_anti")
        .select("role_id", "name")
        .orderBy("role_id")
    )


def dangling_grants(grants_to_users: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Live user grants whose grantee or role matches no live user or role object."""
    live_users = _live(users).select(F.col("name").alias("grantee_name")).distinct().withColumn(
        "_u", F.lit(True)
    )
    live_roles = _live(roles).select(F.col("name").alias("role")).distinct().withColumn(
        "_r", F.lit(True)
    )
    return (
        _live(grants_to_users)
        .select("grantee_name", "role", "created_on")
        .join(live_users, "grantee_name", "left")
        .join(live_roles, "role", "left")
        .select(
            "grantee_name",
            "role",
            "created_on",
            F.col("_u").isNull().alias("missing_user"),
            F.col("_r").isNull().alias("missing_role"),
        )
        .where(F.col("missing_user") | F.col("missing_role"))
    )


GRANT_KEY = ("grantee_name", "privilege", "granted_on", "name", "table_catalog", "table_schema")


def grantable_privileges(grants_to_roles: DataFrame) -> DataFrame:
    """Live privileges carrying the grant option, one row per distinct grant."""
    return (
        _live(grants_to_roles)
        .where(F.col("grant_option"))
        .groupBy(*GRANT_KEY)
        .agg(F.count(F.lit(1)).alias("grant_rows"))
    )


def public_role_privileges(grants_to_roles: DataFrame) -> DataFrame:
    """Live privileges of the ``PUBLIC`` role, which every user receives."""
    return (
        _live(grants_to_roles)
        .where(F.col("grantee_name") == "PUBLIC")
        .groupBy(*GRANT_KEY[1:])
        .agg(F.min("created_on").alias("first_granted"), F.count(F.lit(1)).alias("grant_rows"))
    )


def grant_churn_daily(grants_to_users: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Grants created and revoked per day, for user grants and role grants.

    A grant is its distinct key plus ``created_on``; it is revoked on the day
    of its earliest ``deleted_on``.  Each grant contributes one creation event
    and at most one revocation event; events are counted per (day, kind).
    """

    def events(df: DataFrame, key: tuple[str, ...], kind: str) -> DataFrame:
        grants = df.groupBy(*key, "created_on").agg(F.min("deleted_on").alias("_revoked"))
        created = grants.select(
            F.to_date("created_on").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("r")
        )
        revoked = grants.where(F.col("_revoked").isNotNull()).select(
            F.to_date("_revoked").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("r")
        )
        return created.unionByName(revoked).withColumn("kind", F.lit(kind))

    all_events = events(grants_to_users, ("grantee_name", "role"), "user_grant").unionByName(
        events(grants_to_roles, GRANT_KEY, "role_grant")
    )
    return (
        all_events.groupBy("day", "kind")
        .agg(F.sum("c").cast("long").alias("created"), F.sum("r").cast("long").alias("revoked"))
        .orderBy("day", "kind")
    )


def _carried_units(grants_to_roles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Live privileges by who carries them: (unit, what), and (role, unit, size).

    Privileges that only one role carries are met together or not at all, so they
    form one unit per role.  A privilege of several roles is a unit of its own.
    """
    grants = _live(grants_to_roles).where(F.col("granted_on") != "ROLE")
    carried = materialize(grants.select(F.col("grantee_name").alias("role"), F.struct(*PRIVILEGE).alias("what")).distinct())
    whats = carried.groupBy("what").agg(F.count("*").alias("carriers"), F.min("role").alias("role"))
    whats = materialize(whats.withColumn("id", F.monotonically_increasing_id()))
    alone, shared = whats.where("carriers = 1"), whats.where("carriers > 1")
    own = materialize(alone.groupBy("role").agg(F.min("id").alias("unit"), F.count("*").alias("size")))
    members = alone.join(own, "role").select("unit", "what").union(shared.select("id", "what"))
    common = carried.join(shared.select("id", "what"), "what").select("role", "id", F.lit(1).cast("long"))
    return materialize(members), materialize(own.union(common))


def effective_user_privileges(grants_to_users: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Every privilege each grantee holds directly or through inherited roles.

    ``via_roles`` counts the distinct held roles carrying the privilege.
    Dropped roles are not excluded and ``PUBLIC`` is not implied.

    The result can be far larger than the tables, as each administrator holds
    almost everything, so its rows are made by the last join and never shuffled.
    Privileges are counted once per *main* role, the one of a grantee's roles that
    includes most.  What the grantee's other roles add to it is counted per grantee.
    """
    direct = _live(grants_to_users).select(F.struct("grantee_name").alias("user"), "role").where("role IS NOT NULL").distinct()
    direct = materialize(direct)
    reach = role_graph.descendants(direct.select(F.col("role").alias("name")), grants_to_roles)
    reach = materialize(reach.select("ancestor", F.col("descendant").alias("role")))
    members, carried = _carried_units(grants_to_roles)

    widths = reach.groupBy(F.col("ancestor").alias("role")).agg(F.count("*").alias("width"))
    mains = direct.join(widths, "role").groupBy("user").agg(F.max(F.struct("width", "role")).role.alias("main"))
    mains = materialize(mains)
    crowds = mains.groupBy("main").agg(F.ceil(F.count("*") / CELL_USERS).alias("parts"))
    counted = crowds.select("main").join(reach, F.col("main") == F.col("ancestor")).join(carried, "role")
    counted = materialize(counted.groupBy("main", "unit").agg(F.count("*").alias("via"), F.max("size").alias("size")))
    # A grid per main role: every cell pairs some of its users with some of its privileges.
    sums = counted.groupBy("main").agg(F.ceil(F.sum("size") / CELL_PRIVILEGES).alias("slots"))
    grid = materialize(crowds.join(sums, "main"))
    part = F.pmod(F.xxhash64("user"), F.col("parts"))

    covered = reach.select(F.col("ancestor").alias("main"), "role")
    others = direct.join(mains, "user").join(covered, ["main", "role"], "left_anti")
    added = others.join(reach.withColumnRenamed("role", "lower"), F.col("role") == F.col("ancestor"))
    added = added.select("user", "main", F.col("lower").alias("role")).distinct().join(covered, ["main", "role"], "left_anti")
    added = added.join(carried, "role").groupBy("user", "main", "unit").agg(F.count("*").alias("more"))
    added = materialize(added.join(counted.drop("size"), ["main", "unit"], "left"))
    several = added.select("user", "unit", (F.col("more") + F.coalesce("via", F.lit(0))).alias("via")).join(members, "unit")

    apart = added.where("via IS NOT NULL").join(grid, "main").groupBy("main", part.alias("part"), "unit")
    apart = apart.agg(F.collect_list("user").alias("apart"))
    whole = counted.join(grid, "main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    whole = whole.join(apart, ["main", "part", "unit"], "left").join(members, "unit")
    whole = whole.withColumn("slot", F.pmod(F.xxhash64("what"), F.col("slots"))).select("main", "part", "slot", "what", "via", "apart")
    users = mains.join(grid, "main").select(
        "main", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"), "user"
    )
    whole = whole.join(users.hint("merge"), ["main", "part", "slot"]).where("apart IS NULL OR NOT array_contains(apart, user)")
    columns = [F.col(f"what.{c}").alias("object_name" if c == "name" else c) for c in PRIVILEGE]
    return whole.select("user", "what", "via").union(several.select("user", "what", "via")).select(
        "user.grantee_name", *columns, F.col("via").alias("via_roles")
    )


def inherited_admin_users(
    grants_to_users: DataFrame, grants_to_roles: DataFrame, admin_role: str = ADMIN_ROLE
) -> DataFrame:
    """Grantees holding the admin role directly or through the hierarchy.

    Only the roles that reach ``admin_role`` are computed (a backward walk
    from that one role), not the full closure.
    """
    reach = role_graph.ancestors_of(admin_role, grants_to_roles).unionByName(
        grants_to_roles.sparkSession.createDataFrame([(admin_role, 0)], "role string, depth long")
    )
    return (
        _live(grants_to_users)
        .select("grantee_name", "role")
        .join(reach, "role")
        .groupBy("grantee_name")
        .agg(
            F.max(F.col("depth") == 0).alias("direct"),
            F.min("depth").alias("min_depth"),
        )
        .orderBy("grantee_name")
    )


def inherited_admins_without_mfa(
    users: DataFrame,
    grants_to_users: DataFrame,
    grants_to_roles: DataFrame,
    as_of: _dt.datetime,
    admin_role: str = ADMIN_ROLE,
) -> DataFrame:
    """Live password users without a second factor who hold the admin role,
    directly or inherited."""
    admins = inherited_admin_users(grants_to_users, grants_to_roles, admin_role).select(
        F.col("grantee_name").alias("name"), "direct"
    )
    return (
        _live(users)
        .where(F.col("has_password") & ~F.col("ext_authn_duo"))
        .join(admins, "name")
        .select(
            "user_id",
            "name",
            "direct",
            ago("last_success_login", as_of).alias("last_login"),
            ago("password_last_set_time", as_of).alias("password_age"),
        )
        .orderBy("user_id")
    )


def role_sets(grants_to_users: DataFrame) -> DataFrame:
    """Distinct sets of live directly granted roles: (set_id, roles, users holding exactly this set)."""
    return (
        _live(grants_to_users)
        .groupBy("grantee_name")
        .agg(F.array_sort(F.collect_set("role")).alias("roles"))
        .groupBy("roles")
        .agg(F.count(F.lit(1)).alias("users"))
        .select(F.sha2(F.to_json("roles"), 256).alias("set_id"), "roles", "users")
    )


def user_role_clusters(grants_to_users: DataFrame, similarity: float = 0.6, bands: int = 24) -> DataFrame:
    """Groups of grantees whose sets of live directly granted roles are alike.

    Each group is a candidate for one consolidated role.  Two sets are alike when
    they share at least ``similarity`` of their joint roles.  A set follows the
    set held by most users among those alike that it meets, and a group is
    everything that follows one set in the end; ``roles`` is that set,
    ``role_sets`` the number of different sets and ``users`` the number of
    grantees.  Every grantee is in exactly one group.

    Grantees are first reduced to distinct sets.  Sets meet in ``bands`` of two
    minimum hashes (two sets at the threshold share one with a probability of
    over 99.99%), where each is compared with the most common set only, so no
    group is ever paired up with itself.
    """
    # Their number grows with the grantees, and Spark takes compressed tables for small ones.
    sets = materialize(role_sets(grants_to_users)).hint("merge")

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform("roles", lambda role: F.xxhash64(role, F.lit(seed))))

    keys = [F.xxhash64(F.lit(b), smallest(2 * b), smallest(2 * b + 1)) for b in range(bands)]
    banded = sets.select("*", F.explode(F.array(*keys)).alias("band"))
    leaders = banded.groupBy("band").agg(F.max(F.struct("users", "set_id", "roles")).alias("leader"))
    shared = F.size(F.array_intersect("roles", "leader.roles"))
    alike = shared >= similarity * F.size(F.array_union("roles", "leader.roles"))
    follows = (
        banded.join(leaders, "band")
        .where(alike)
        .groupBy("set_id")
        .agg(F.max(F.struct("leader.users", "leader.set_id")).alias("most"))
        .select("set_id", F.col("most.set_id").alias("head"))
    )
    # Each set follows itself or a more common one, so the heads' heads lead to the top.
    heads = materialize(sets.select("set_id").join(follows, "set_id", "left").select("set_id", F.coalesce("head", "set_id").alias("head")))
    while True:
        above = heads.select(F.col("set_id").alias("head"), F.col("head").alias("top"))
        raised = materialize(heads.join(above, "head").select("set_id", "head", "top"))
        if raised.where(F.col("head") != F.col("top")).isEmpty():
            break
        heads = raised.select("set_id", F.col("top").alias("head"))
    groups = (
        sets.join(heads, "set_id")
        .groupBy(F.col("head").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("role_sets"), F.sum("users").alias("users"))
    )
    return (
        groups.join(sets.select(F.col("set_id").alias("cluster_id"), "roles"), "cluster_id")
        .select("cluster_id", F.size("roles").alias("num_of_roles"), "roles", "role_sets", "users")
        .orderBy(F.desc("users"), F.desc("num_of_roles"), "cluster_id")
    )


# Reference SQL (DuckDB dialect).  {as_of} is a TIMESTAMP literal.
GRANTS_TO_PUBLIC_SQL = """
SELECT user_name, role_name, query_text, end_time FROM query_history
WHERE execution_status = 'SUCCESS' AND query_type = 'GRANT' AND query_text ILIKE '%to%public%'
"""

UNMANAGED_SCHEMA_GRANTS_SQL = """
SELECT g.table_catalog, g.table_schema, s.schema_owner, g.privilege, g.granted_by,
       g.granted_on, g.name, g.granted_to, g.grantee_name, g.grant_option
FROM grants_to_roles g JOIN schemata s
  ON s.catalog_name = g.table_catalog AND s.schema_name = g.table_schema
WHERE g.deleted_on IS NULL AND s.deleted IS NULL AND s.is_managed_access = 'NO'
  AND g.granted_by NOT IN ('ACCOUNTADMIN', 'SECURITYADMIN')
  AND s.schema_owner <> g.granted_by
"""

USER_ROLE_RATIO_SQL = """
SELECT CASE WHEN r > 0 THEN CAST((20 * u + r) // (2 * r) AS DOUBLE) / 10 END AS user_role_ratio
FROM (SELECT count(*) AS u FROM account_users), (SELECT count(*) AS r FROM account_roles)
"""

AVG_ROLE_GRANTS_PER_USER_SQL = """
SELECT CASE WHEN count(*) > 0
            THEN CAST((20 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END
         AS avg_role_grants
FROM (SELECT grantee_name, count(*) AS n FROM grants_to_users
      WHERE deleted_on IS NULL GROUP BY grantee_name)
"""

LEAST_USED_ROLE_GRANTS_SQL = """
SELECT g.grantee_name, g.role,
       coalesce(u.last_used, (SELECT min(start_time) FROM query_history)) AS last_used,
       coalesce(u.times_used, 0) AS times_used,
       CAST(date_diff('day', CAST(g.created_on AS DATE), CAST({as_of} AS DATE)) AS VARCHAR)
         || ' days ago' AS age
FROM grants_to_users g
LEFT JOIN (SELECT user_name, role_name, max(end_time) AS last_used, count(*) AS times_used
           FROM query_history GROUP BY 1, 2) u
  ON u.user_name = g.grantee_name AND u.role_name = g.role
WHERE g.deleted_on IS NULL
"""

UNUSED_ROLES_SQL = """
SELECT role_id, name FROM account_roles r
WHERE deleted_on IS NULL
  AND NOT EXISTS (SELECT 1 FROM grants_to_users g WHERE g.deleted_on IS NULL AND g.role = r.name)
  AND NOT EXISTS (SELECT 1 FROM query_history q WHERE q.role_name = r.name)
"""

DANGLING_GRANTS_SQL = """
SELECT grantee_name, role, created_on, missing_user, missing_role FROM (
  SELECT g.grantee_name, g.role, g.created_on,
         NOT EXISTS (SELECT 1 FROM account_users u
                     WHERE u.deleted_on IS NULL AND u.name = g.grantee_name) AS missing_user,
         NOT EXISTS (SELECT 1 FROM account_roles r
                     WHERE r.deleted_on IS NULL AND r.name = g.role) AS missing_role
  FROM grants_to_users g WHERE g.deleted_on IS NULL)
WHERE missing_user OR missing_role
"""

GRANTABLE_PRIVILEGES_SQL = """
SELECT grantee_name, privilege, granted_on, name, table_catalog, table_schema,
       count(*) AS grant_rows
FROM grants_to_roles WHERE deleted_on IS NULL AND grant_option
GROUP BY 1, 2, 3, 4, 5, 6
"""

PUBLIC_ROLE_PRIVILEGES_SQL = """
SELECT privilege, granted_on, name, table_catalog, table_schema,
       min(created_on) AS first_granted, count(*) AS grant_rows
FROM grants_to_roles WHERE deleted_on IS NULL AND grantee_name = 'PUBLIC'
GROUP BY 1, 2, 3, 4, 5
"""

GRANT_CHURN_DAILY_SQL = """
WITH ug AS (SELECT grantee_name, role, created_on, min(deleted_on) AS revoked
            FROM grants_to_users GROUP BY 1, 2, 3),
     rg AS (SELECT grantee_name, privilege, granted_on, name, table_catalog, table_schema,
                   created_on, min(deleted_on) AS revoked
            FROM grants_to_roles GROUP BY 1, 2, 3, 4, 5, 6, 7),
     ev AS (SELECT CAST(created_on AS DATE) AS day, 'user_grant' AS kind, 1 AS c, 0 AS r FROM ug
            UNION ALL SELECT CAST(revoked AS DATE), 'user_grant', 0, 1 FROM ug WHERE revoked IS NOT NULL
            UNION ALL SELECT CAST(created_on AS DATE), 'role_grant', 1, 0 FROM rg
            UNION ALL SELECT CAST(revoked AS DATE), 'role_grant', 0, 1 FROM rg WHERE revoked IS NOT NULL)
SELECT day, kind, CAST(sum(c) AS BIGINT) AS created, CAST(sum(r) AS BIGINT) AS revoked
FROM ev GROUP BY 1, 2
"""

BLOATED_ROLES_SQL = role_graph.ROOT_PRIVILEGE_COUNTS_SQL

USER_PRIVILEGE_TOTALS_SQL = f"""
SELECT g.grantee_name AS "user", count(g.role) AS num_of_roles,
       CAST(sum(c.num_of_privs) AS BIGINT) AS num_of_privs
FROM grants_to_users g JOIN ({role_graph.ROOT_PRIVILEGE_COUNTS_SQL}) c ON c.role = g.role
WHERE g.deleted_on IS NULL
GROUP BY g.grantee_name
"""

EFFECTIVE_USER_PRIVILEGES_SQL = f"""
WITH direct AS (SELECT DISTINCT grantee_name, role AS held_role FROM grants_to_users
                WHERE deleted_on IS NULL),
     held AS (SELECT * FROM direct
              UNION
              SELECT d.grantee_name, c.descendant FROM direct d
              JOIN ({role_graph.ROLE_CLOSURE_SQL}) c ON c.ancestor = d.held_role),
     privs AS (SELECT DISTINCT grantee_name AS held_role, privilege, granted_on, name AS object_name,
                      table_catalog, table_schema
               FROM grants_to_roles
               WHERE deleted_on IS NULL AND granted_on IS NOT NULL AND granted_on <> 'ROLE')
SELECT h.grantee_name, p.privilege, p.granted_on, p.object_name, p.table_catalog, p.table_schema,
       count(DISTINCT h.held_role) AS via_roles
FROM held h JOIN privs p ON p.held_role = h.held_role
GROUP BY 1, 2, 3, 4, 5, 6
"""

INHERITED_ADMIN_USERS_SQL = f"""
SELECT g.grantee_name, bool_or(g.role = 'ACCOUNTADMIN') AS direct,
       min(CASE WHEN g.role = 'ACCOUNTADMIN' THEN 0 ELSE c.min_depth END) AS min_depth
FROM grants_to_users g
LEFT JOIN ({role_graph.ROLE_CLOSURE_SQL}) c ON c.ancestor = g.role AND c.descendant = 'ACCOUNTADMIN'
WHERE g.deleted_on IS NULL AND (g.role = 'ACCOUNTADMIN' OR c.ancestor IS NOT NULL)
GROUP BY g.grantee_name
"""

INHERITED_ADMINS_WITHOUT_MFA_SQL = f"""
SELECT u.user_id, u.name, a.direct,
       CAST(date_diff('day', CAST(u.last_success_login AS DATE), CAST({{as_of}} AS DATE)) AS VARCHAR)
         || ' days ago' AS last_login,
       CAST(date_diff('day', CAST(u.password_last_set_time AS DATE), CAST({{as_of}} AS DATE)) AS VARCHAR)
         || ' days ago' AS password_age
FROM account_users u JOIN ({INHERITED_ADMIN_USERS_SQL}) a ON a.grantee_name = u.name
WHERE u.deleted_on IS NULL AND u.has_password AND NOT u.ext_authn_duo
"""
