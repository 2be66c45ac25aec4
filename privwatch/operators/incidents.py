"""Incident response: what happened after an account or a table's data got out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privwatch.functions.timefns import hour_start
from privwatch.operators.access import PUBLIC_ROLE
from privwatch.operators.authentication import PASSWORD_SPRAY_SOURCES_SQL, password_spray_sources
from privwatch.operators.configuration import (
    NETWORK_POLICY_ROWS_SQL,
    PRIVILEGED_ROWS_SQL,
    is_network_policy_change,
    is_privileged_object_change,
)
from privwatch.operators.grant_records import REACH_SQL, current, privileges, role_grants
from privwatch.operators.role_graph import distinct_edges, reached_from
from privwatch.runtime import is_empty, materialize

COPYING_TYPES = ("INSERT", "MERGE", "CREATE_TABLE_AS_SELECT")
# A full table name: three parts joined by dots, not within a longer run of name characters.
FULL_NAME = r"(?<![\p{L}\p{Nd}_$.])[\p{L}\p{Nd}_$]+\.[\p{L}\p{Nd}_$]+\.[\p{L}\p{Nd}_$]+(?![\p{L}\p{Nd}_$.])"


def spray_breach_activity(logins: DataFrame, statements: DataFrame, min_users: int = 10, days: int = 7) -> DataFrame:
    """What accounts ran within ``days`` of a successful login from a password-spraying address.

    Every statement gets its user's latest such login before it.  Users are
    followed hour by hour: the last login of each hour is carried on to the next
    hours, and only within an hour are logins and statements put in order, so a
    user with a third of the log is spread over thousands of groups.
    """
    sprays = password_spray_sources(logins, min_users).groupBy("client_ip").agg(F.min("window_start").alias("sprayed"))
    login = F.struct(F.col("event_timestamp").alias("at"), F.col("event_id").alias("id"), F.col("client_ip").alias("ip"))
    suspect = logins.where("is_success = 'YES' AND user_name IS NOT NULL").join(sprays, "client_ip").where("event_timestamp >= sprayed")
    suspect = materialize(suspect.select("user_name", hour_start("event_timestamp").alias("hour"), login.alias("login")).distinct())

    users = suspect.select("user_name").distinct()
    active = statements.select("user_name", hour_start("start_time").alias("hour")).distinct().join(users, "user_name", "left_semi")
    hours = suspect.unionByName(active.withColumn("login", F.lit(None).cast(suspect.schema["login"].dataType)))
    hours = hours.groupBy("user_name", "hour").agg(F.max("login").alias("login"))
    earlier = Window.partitionBy("user_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("carried", F.last("login", ignorenulls=True).over(earlier))
    window = F.make_dt_interval(F.lit(days))
    hours = hours.where((F.col("login").isNotNull()) | (F.col("carried.at") + window > F.col("hour")))

    ran = statements.withColumn("hour", hour_start("start_time")).join(hours.drop("login"), ["user_name", "hour"])
    changes = is_privileged_object_change() | is_network_policy_change()
    ran = ran.select(
        "user_name", "hour", F.col("start_time").alias("time"), "carried", F.lit(None).cast(suspect.schema["login"].dataType).alias("login"),
        F.struct("query_id", "role_name", "execution_status", "query_text", F.coalesce(changes, F.lit(False)).alias("privileged")).alias("ran"),
    )
    events = ran.unionByName(suspect.select("user_name", "hour", F.col("login.at").alias("time"), "login"), allowMissingColumns=True)
    # At the same moment logins come first, the greatest id last.
    order = Window.partitionBy("user_name", "hour").orderBy("time", F.col("login").isNull(), "login.id")
    events = events.withColumn("login", F.coalesce(F.last("login", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)), "carried"))
    exposed = events.where(F.col("ran").isNotNull() & (F.col("login.at") + window > F.col("time")))
    return exposed.select(
        "ran.query_id", "user_name", "ran.role_name", "ran.execution_status", F.col("time").alias("start_time"), "ran.query_text",
        F.col("login.id").alias("login_event_id"), F.col("login.at").alias("login_time"), F.col("login.ip").alias("client_ip"), "ran.privileged",
    ).dropDuplicates(["query_id"])


def table_copies(statements: DataFrame) -> DataFrame:
    """(source, target, at): distinct moments at which a statement copied rows between two named tables."""
    copying = statements.where(F.col("query_type").isin(*COPYING_TYPES) & (F.col("execution_status") == "SUCCESS"))
    names = F.transform(F.regexp_extract_all("query_text", F.lit(FULL_NAME), F.lit(0)), F.upper)
    rows = copying.select(F.col("start_time").alias("at"), names.alias("names")).where(F.size("names") > 1)
    rows = rows.select("at", F.element_at("names", 1).alias("target"), F.explode(F.slice("names", 2, F.size("names"))).alias("source"))
    return rows.where("source != target").select("source", "target", "at").distinct()


def data_spread(copies: DataFrame) -> DataFrame:
    """(origin, table, since): tables that hold data of others, by copies each no earlier than the one before.

    Only the earliest arrival matters for going on, so a pair is followed again
    only when an earlier way is found.
    """
    step = copies.select(F.col("source").alias("_from"), F.col("target").alias("_to"), F.col("at").alias("_at"))
    known = new = materialize(copies.groupBy(F.col("source").alias("origin"), F.col("target").alias("table")).agg(F.min("at").alias("since")))
    while not is_empty(new):
        further = new.join(step, (F.col("table") == F.col("_from")) & (F.col("_at") >= F.col("since")) & (F.col("origin") != F.col("_to")))
        further = further.groupBy("origin", F.col("_to").alias("table")).agg(F.min("_at").alias("since"))
        best = materialize(known.union(further).groupBy("origin", "table").agg(F.min("since").alias("since")))
        new = best.join(known, ["origin", "table", "since"], "left_anti")
        known = best
    return known


def copied_table_access(statements: DataFrame, grants_to_roles: DataFrame) -> DataFrame:
    """Roles that can read copied data without being allowed to read the table it came from.

    ``since`` is when the data can have reached the copy first.  A role can read
    what it or an included role may select or owns; ``PUBLIC`` opens a table to all.
    """
    spread = materialize(data_spread(materialize(table_copies(statements))))
    grants = materialize(current(role_grants(grants_to_roles)))
    readable = privileges(grants).where("privilege IN ('SELECT', 'OWNERSHIP') AND granted_on IN ('TABLE', 'VIEW')")
    readable = readable.select("role", F.upper(F.concat("table_catalog", F.lit("."), "table_schema", F.lit("."), "name")).alias("table"))
    involved = spread.select("table").union(spread.select("origin")).distinct()
    readable = materialize(readable.distinct().join(involved, "table", "left_semi"))
    upwards = distinct_edges(grants).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    above = reached_from(readable.select(F.col("role").alias("start"), F.col("role").alias("name")).distinct(), upwards)
    can = readable.join(above, readable["role"] == above["start"]).select(F.col("name").alias("role"), "table").distinct()
    can = materialize(can)
    open_to_all = can.where(F.col("role") == PUBLIC_ROLE).select(F.col("table").alias("origin"))
    found = spread.join(open_to_all, "origin", "left_anti").join(can, "table")
    found = found.join(can.withColumnRenamed("table", "origin"), ["role", "origin"], "left_anti")
    return found.select("role", F.col("origin").alias("source_table"), F.col("table").alias("copy_table"), "since")


# Reference SQL (DuckDB dialect).
SPRAY_BREACH_ACTIVITY_SQL = f"""
WITH suspect AS (
  SELECT DISTINCT l.user_name, l.event_timestamp, l.event_id, l.client_ip
  FROM login_history l JOIN ({PASSWORD_SPRAY_SOURCES_SQL}) s ON s.client_ip = l.client_ip AND s.window_start <= l.event_timestamp
  WHERE l.is_success = 'YES' AND l.user_name IS NOT NULL
), ran AS (
  SELECT DISTINCT query_id, user_name, role_name, execution_status, start_time, query_text,
         coalesce(({PRIVILEGED_ROWS_SQL}) OR ({NETWORK_POLICY_ROWS_SQL}), false) AS privileged FROM query_history
), latest AS (
  SELECT ran.*, max({{'at': event_timestamp, 'id': event_id, 'ip': client_ip}}) AS l
  FROM ran JOIN suspect USING (user_name) WHERE event_timestamp <= start_time GROUP BY ALL
)
SELECT query_id, user_name, role_name, execution_status, start_time, query_text,
       l.id AS login_event_id, l.at AS login_time, l.ip AS client_ip, privileged
FROM latest WHERE start_time < l.at + INTERVAL 7 DAY
"""

COPIED_TABLE_ACCESS_SQL = rf"""
WITH RECURSIVE {REACH_SQL},
named AS (
  SELECT start_time AS t, list_transform(list_filter(regexp_extract_all(query_text, '[\p{{L}}\p{{Nd}}_$.]+'),
         lambda x: regexp_full_match(x, '[^.]+\.[^.]+\.[^.]+')), lambda x: upper(x)) AS names
  FROM query_history WHERE execution_status = 'SUCCESS' AND query_type IN ('INSERT', 'MERGE', 'CREATE_TABLE_AS_SELECT')
), copy AS (SELECT DISTINCT t, names[1] AS dst, unnest(names[2:]) AS src FROM named),
spread(origin, tbl, since) AS (
  SELECT src, dst, t FROM copy UNION SELECT origin, dst, t FROM spread JOIN copy ON src = tbl AND t >= since
), first AS (SELECT origin, tbl, min(since) AS since FROM spread WHERE origin <> tbl GROUP BY 1, 2),
can AS (
  SELECT DISTINCT upper_role AS role, upper(table_catalog || '.' || table_schema || '.' || name) AS tbl
  FROM cr JOIN reach ON lower_role = grantee_name WHERE privilege IN ('SELECT', 'OWNERSHIP') AND granted_on IN ('TABLE', 'VIEW')
)
SELECT role, origin AS source_table, tbl AS copy_table, since FROM first JOIN can USING (tbl)
WHERE NOT EXISTS (SELECT 1 FROM can c WHERE c.tbl = origin AND c.role IN (can.role, 'PUBLIC'))
"""
