"""Reviews of what roles give access to, and whether that access is used.

These reports compare two roles of one group: two roles that a user holds, or a
role that named an object and one that may use it.  :func:`pairs_above` finds the
pairs in which one role includes the other.  It looks either through the roles
above the lower one or through the group, whichever is fewer, so neither a user
with very many roles nor a role that everybody inherits makes the work grow with
a square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privwatch.operators.grant_records import PRIVILEGE, REACH_SQL, current, privileges, role_grants, user_grants
from privwatch.operators.privileged import ADMIN_ROLE
from privwatch.operators.role_graph import distinct_edges, reached_from
from privwatch.runtime import is_empty, materialize

PUBLIC_ROLE = "PUBLIC"
GRANT_MANAGERS = ("SECURITYADMIN",)
# Names of objects in a statement: runs of letters, digits, _, $ and dots.
OBJECT_NAME = r"[\p{L}\p{Nd}_$.]+"
# Bits of the first look for a value among many: 2**20 rows of 64, however many there are.
LOOK_WORDS = 20


def pairs_above(group: str, lower: DataFrame, upper: DataFrame, reach: DataFrame) -> DataFrame:
    """Rows of ``lower`` and ``upper`` of the same ``group`` whose role ``upper`` reaches the role ``lower``.

    ``reach`` lists (``upper``, ``lower``) pairs; further columns of all three stay.
    """
    members = upper.groupBy(group).agg(F.count("*").alias("_members"))
    above = reach.groupBy("lower").agg(F.count("*").alias("_above"))
    sized = lower.join(members, group).join(above, "lower")
    by_role = sized.where("_above <= _members").drop("_above", "_members").join(reach, "lower").join(upper, [group, "upper"])
    by_group = sized.where("_above > _members").drop("_above", "_members").join(upper, group).join(reach, ["upper", "lower"])
    return by_role.unionByName(by_group)


def _reach(roles: DataFrame, edges: DataFrame) -> DataFrame:
    """(upper, lower) for each role ``upper`` in ``roles`` and every role it includes, itself too."""
    reached = reached_from(roles.select(F.col("upper").alias("start"), F.col("upper").alias("name")), edges)
    return reached.select(F.col("start").alias("upper"), F.col("name").alias("lower"))


def role_use(statements: DataFrame) -> DataFrame:
    """Distinct statements per user and role, with the latest start (``times``, ``last_used``)."""
    return statements.groupBy("user_name", "role_name").agg(
        F.count_distinct("query_id").alias("times"), F.max("start_time").alias("last_used")
    )


def reached_privileges(reach: DataFrame, grants: DataFrame) -> DataFrame:
    """Per role ``upper``, the number of distinct privileges held by the roles it includes.

    Most privileges are held by one role only; these are counted per role before they
    meet the hierarchy, and only shared ones have to be told apart after it.
    """
    held = privileges(grants).select(F.col("role").alias("lower"), F.struct(*PRIVILEGE).alias("what"))
    holders = held.groupBy("what").agg(F.count("*").alias("holders"), F.min("lower").alias("lower"))
    alone = holders.where("holders = 1").groupBy("lower").agg(F.count("*").alias("n"))
    alone = reach.join(alone, "lower").groupBy("upper").agg(F.sum("n").alias("n"))
    shared = held.join(holders.where("holders > 1").select("what"), "what")
    shared = reach.join(shared, "lower").groupBy("upper").agg(F.count_distinct("what").alias("n"))
    return alone.union(shared).groupBy("upper").agg(F.sum("n").alias("privileges"))


def access_review(
    grants_to_users: DataFrame, grants_to_roles: DataFrame, statements: DataFrame, users: DataFrame, roles: DataFrame
) -> DataFrame:
    """Recertification sheet: what every current role grant of a user is used for and adds.

    One row per (grantee_name, role): how often the user ran statements under the
    role itself and under roles it includes, how many other roles of the user
    include it, how many privileges it reaches, and whether both ends still exist.
    """
    held = current(user_grants(grants_to_users)).groupBy("grantee_name", "role").agg(F.min("created_on").alias("granted_since"))
    held = materialize(held)
    grants = materialize(current(role_grants(grants_to_roles)))
    upper = held.select(F.col("grantee_name").alias("user_name"), F.col("role").alias("upper"))
    reach = materialize(_reach(upper.select("upper").distinct(), distinct_edges(grants)))
    others = reach.where("upper != lower")
    use = materialize(role_use(statements))

    below = pairs_above("user_name", use.select("user_name", F.col("role_name").alias("lower"), "times"), upper, others)
    below = below.groupBy("user_name", "upper").agg(F.sum("times").alias("times_used_below"))
    covered = pairs_above("user_name", upper.withColumnRenamed("upper", "lower"), upper, others)
    covered = covered.groupBy("user_name", "lower").agg(F.count("*").alias("covered_by"))

    def exists(objects: DataFrame, name: str, flag: str) -> DataFrame:
        return objects.where("deleted_on IS NULL").select(F.col("name").alias(name)).distinct().withColumn(flag, F.lit(True))

    def per_grant(df: DataFrame, role: str) -> DataFrame:
        return df.withColumnsRenamed({"user_name": "grantee_name", role: "role"})

    return (
        held.join(per_grant(use, "role_name"), ["grantee_name", "role"], "left")
        .join(per_grant(below, "upper"), ["grantee_name", "role"], "left")
        .join(per_grant(covered, "lower"), ["grantee_name", "role"], "left")
        .join(reached_privileges(reach, grants).withColumnRenamed("upper", "role"), "role", "left")
        .join(exists(users, "grantee_name", "is_live_user"), "grantee_name", "left")
        .join(exists(roles, "role", "is_live_role"), "role", "left")
        .withColumnRenamed("times", "times_used")
        .fillna(0, ["times_used", "times_used_below", "covered_by", "privileges"])
        .fillna(False, ["is_live_user", "is_live_role"])
        .select(
            "grantee_name", "role", "granted_since", "times_used", "last_used", "times_used_below",
            "covered_by", "privileges", "is_live_user", "is_live_role",
        )
    )


def named_objects(statements: DataFrame) -> DataFrame:
    """(query_id, role_name, start_time, object): every name in a statement as ``catalog.schema.name``, lower case.

    Names with fewer parts are completed by the statement's database and schema.
    """
    name = F.col("name")
    dots = F.length(name) - F.length(F.translate(name, ".", ""))
    whole = (
        F.when(dots >= 2, name)
        .when(dots == 1, F.concat("database_name", F.lit("."), name))
        .otherwise(F.concat("database_name", F.lit("."), "schema_name", F.lit("."), name))
    )
    names = F.array_distinct(F.regexp_extract_all("query_text", F.lit(OBJECT_NAME), F.lit(0)))
    found = statements.select("query_id", "role_name", "start_time", "database_name", "schema_name", F.explode(names).alias("name"))
    return found.select("query_id", "role_name", "start_time", F.lower(whole).alias("object")).where("object IS NOT NULL")


def probably_in(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``wanted``; none that is gets lost.

    Every wanted value sets one bit, chosen by its hash, in a table small enough for
    every task, so the rows are sifted where they are read.  An exact join must follow.
    """
    word = F.shiftrightunsigned(F.xxhash64(column), 64 - LOOK_WORDS)
    bit = F.pmod(F.xxhash64(column), F.lit(64)).cast("int")
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word")
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bits), "_word")
    return found.where(F.getbit("_bits", F.col("_bit")) == 1).select(*rows.columns)


def object_privilege_use(grants_to_roles: DataFrame, statements: DataFrame) -> DataFrame:
    """How often successful statements named an object under a role that relies on a privilege for it.

    One row per current table or view privilege of a role.  Statements count if
    they ran under that role or one that includes it, and under any role for
    ``PUBLIC``.  Names in the text and names of objects are joined by equality.
    """
    grants = materialize(current(role_grants(grants_to_roles)))
    wanted = privileges(grants).where(
        F.col("granted_on").isin("TABLE", "VIEW") & F.col("table_catalog").isNotNull() & F.col("table_schema").isNotNull()
    )
    wanted = wanted.withColumn("object", F.lower(F.concat_ws(".", "table_catalog", "table_schema", "name")))
    named = named_objects(statements.where("execution_status = 'SUCCESS'"))
    # Most names in a text are no objects; they are dropped before anything is shuffled.
    named = probably_in(named, wanted, "object")
    # One row per object and role, however many statements name it.
    use = named.groupBy("object", F.col("role_name").alias("upper")).agg(
        F.count_distinct("query_id").alias("times"), F.max("start_time").alias("last")
    )
    use = materialize(use)
    reach = materialize(_reach(use.select("upper").where("upper IS NOT NULL").distinct(), distinct_edges(grants)))
    lower = wanted.select("object", F.col("role").alias("lower")).distinct()
    relied = pairs_above("object", lower.where(F.col("lower") != PUBLIC_ROLE), use, reach).select("object", "lower", "times", "last")
    relied = relied.union(use.select("object", F.lit(PUBLIC_ROLE), "times", "last"))
    relied = relied.groupBy("object", F.col("lower").alias("role")).agg(F.sum("times").alias("times_named"), F.max("last").alias("last_named"))
    return (
        wanted.join(relied, ["object", "role"], "left")
        .fillna(0, ["times_named"])
        .select(
            F.col("role").alias("grantee_name"), "privilege", "granted_on", "table_catalog", "table_schema",
            F.col("name").alias("object_name"), "times_named", "last_named",
        )
    )


def admin_escalation(
    grants_to_users: DataFrame, grants_to_roles: DataFrame, admin_role: str = ADMIN_ROLE, grant_managers=GRANT_MANAGERS
) -> DataFrame:
    """Roles of users who are no administrators, from which they could make themselves one.

    A role's holder can take every role that it, or a role it includes, owns;
    grant managers and roles with ``MANAGE GRANTS`` can take any.  ``takes`` is
    the fewest roles to take until one includes ``admin_role``.  The search goes
    backwards: from the roles that are enough to those that can take one of them.
    """
    grants = materialize(current(role_grants(grants_to_roles)))
    upwards = materialize(distinct_edges(grants).select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    own = grants.where("privilege = 'OWNERSHIP' AND granted_on = 'ROLE'").select("name", F.col("grantee_name").alias("owner"))
    own = materialize(own.distinct())
    managers = grants.where("privilege = 'MANAGE GRANTS' AND granted_on = 'ACCOUNT'").select(F.col("grantee_name").alias("name"))
    spark = grants.sparkSession
    managers = managers.union(spark.createDataFrame([(m,) for m in grant_managers], "name string"))

    def holders(names: DataFrame) -> DataFrame:
        """The roles that include one of ``names``, these too."""
        return reached_from(names.select(F.lit(0).alias("start"), "name"), upwards).select("name")

    new = materialize(holders(spark.createDataFrame([(admin_role,)], "name string")).withColumn("takes", F.lit(0).cast("long")))
    found = new
    takes = 0
    while not is_empty(new):
        takes += 1
        able = new.join(own, "name").select(F.col("owner").alias("name"))
        able = able.union(managers) if takes == 1 else able
        new = holders(able).join(found, "name", "left_anti").distinct()
        new = materialize(new.withColumn("takes", F.lit(takes).cast("long")))
        found = found.union(new)
    held = current(user_grants(grants_to_users)).select("grantee_name", F.col("role").alias("name")).distinct().join(found, "name")
    admins = held.where("takes = 0").select("grantee_name")
    return held.join(admins, "grantee_name", "left_anti").select("grantee_name", F.col("name").alias("role"), "takes")


# Reference SQL (DuckDB dialect).
ACCESS_REVIEW_SQL = f"""
WITH RECURSIVE {REACH_SQL},
held AS (SELECT grantee_name, role, min(created_on) AS granted_since FROM cu GROUP BY 1, 2),
ran AS (SELECT DISTINCT query_id, user_name, role_name, start_time FROM query_history)
SELECT grantee_name, role, granted_since,
  (SELECT count(*) FROM ran WHERE user_name = grantee_name AND role_name = role) AS times_used,
  (SELECT max(start_time) FROM ran WHERE user_name = grantee_name AND role_name = role) AS last_used,
  (SELECT count(*) FROM ran JOIN reach ON lower_role = role_name
   WHERE user_name = grantee_name AND upper_role = role AND role_name <> role) AS times_used_below,
  (SELECT count(*) FROM held h JOIN reach ON upper_role = h.role
   WHERE h.grantee_name = held.grantee_name AND lower_role = held.role AND h.role <> held.role) AS covered_by,
  (SELECT count(*) FROM (SELECT DISTINCT privilege, granted_on, name, table_catalog, table_schema
   FROM cr JOIN reach ON lower_role = cr.grantee_name WHERE upper_role = held.role AND granted_on <> 'ROLE')) AS privileges,
  EXISTS (SELECT 1 FROM account_users u WHERE u.deleted_on IS NULL AND u.name = grantee_name) AS is_live_user,
  EXISTS (SELECT 1 FROM account_roles r WHERE r.deleted_on IS NULL AND r.name = held.role) AS is_live_role
FROM held
"""

OBJECT_PRIVILEGE_USE_SQL = rf"""
WITH RECURSIVE {REACH_SQL},
part AS (
  SELECT DISTINCT query_id, role_name, start_time, database_name AS d, schema_name AS s,
         unnest(regexp_extract_all(query_text, '[\p{{L}}\p{{Nd}}_$.]+')) AS name
  FROM query_history WHERE execution_status = 'SUCCESS'
), named AS (
  SELECT DISTINCT query_id, role_name, start_time, lower(CASE len(name) - len(replace(name, '.', ''))
         WHEN 0 THEN d || '.' || s || '.' || name WHEN 1 THEN d || '.' || name ELSE name END) AS object FROM part
), wanted AS (
  SELECT DISTINCT grantee_name, privilege, granted_on, table_catalog, table_schema, name AS object_name FROM cr
  WHERE granted_on IN ('TABLE', 'VIEW') AND table_catalog IS NOT NULL AND table_schema IS NOT NULL
)
SELECT w.*, count(DISTINCT query_id) AS times_named, max(start_time) AS last_named
FROM wanted w LEFT JOIN named n ON n.object = lower(table_catalog || '.' || table_schema || '.' || object_name)
  AND (grantee_name = 'PUBLIC' OR EXISTS (SELECT 1 FROM reach WHERE upper_role = role_name AND lower_role = grantee_name))
GROUP BY ALL
"""

ADMIN_ESCALATION_SQL = f"""
WITH RECURSIVE {REACH_SQL},
taking(taker, taken) AS (
  SELECT upper_role, name FROM cr JOIN reach ON lower_role = grantee_name WHERE privilege = 'OWNERSHIP' AND granted_on = 'ROLE'
  UNION
  SELECT upper_role, 'ACCOUNTADMIN' FROM reach WHERE lower_role = 'SECURITYADMIN'
  UNION
  SELECT upper_role, 'ACCOUNTADMIN' FROM cr JOIN reach ON lower_role = grantee_name
  WHERE privilege = 'MANAGE GRANTS' AND granted_on = 'ACCOUNT'
), search(role, takes) AS (
  SELECT upper_role, 0::BIGINT FROM reach WHERE lower_role = 'ACCOUNTADMIN'
  UNION
  SELECT taker, takes + 1 FROM search JOIN taking ON taken = search.role WHERE takes < 50
), best AS (SELECT role, min(takes) AS takes FROM search GROUP BY 1)
SELECT DISTINCT grantee_name, role, takes FROM cu JOIN best USING (role)
WHERE grantee_name NOT IN (SELECT grantee_name FROM cu JOIN best USING (role) WHERE takes = 0)
"""
