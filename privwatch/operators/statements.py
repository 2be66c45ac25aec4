"""Reports over the statement log as a whole: failures, text shapes, heavy
users, role usage, durations and review samples.

The statement log is the largest input and one service account may run a
large share of it.  Repeated deliveries share a ``query_id`` and are exact
copies, so "distinct statements" is either a ``count_distinct`` (which Spark
plans as a shuffle on (group, id) followed by a combinable count) or a
``dropDuplicates`` on the id, which spreads evenly.  No report gathers a user's
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privwatch.functions.text import fingerprint
from privwatch.operators.configuration import is_network_policy_change, is_privileged_object_change
from privwatch.operators.identity import SCIM_TOKEN_PATTERN


def is_flagged() -> F.Column:
    """Whether any report that goes by statement text could select the row.

    Successful grants, successful provisioning-token calls, sensitive object
    changes and network-policy changes.
    """
    success = F.col("execution_status") == "SUCCESS"
    return (
        (success & (F.col("query_type") == "GRANT"))
        | (success & F.col("query_text").ilike(SCIM_TOKEN_PATTERN))
        | is_privileged_object_change()
        | is_network_policy_change()
    )


def statement_summary(statements: DataFrame) -> DataFrame:
    """The log in one scan: statements counted per user and role, flagged ones kept whole.

    ``least_used_role_grants`` gives the same rows on this summary as on the log,
    and the reports that go by text do on its :func:`flagged_statements`.
    """
    text = ("query_id", "query_type", "execution_status", "query_text", "start_time", "end_time")
    flagged = F.when(is_flagged(), F.struct(*text))
    return statements.groupBy("user_name", "role_name", flagged.alias("flagged")).agg(
        F.count("*").alias("statements"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
    )


def flagged_statements(summary: DataFrame) -> DataFrame:
    """The flagged rows behind a :func:`statement_summary`, repeated ones too."""
    rows = summary.where("flagged IS NOT NULL").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "statements")))
    return rows.select("user_name", "role_name", "flagged.*")


def failed_statements_by_user(statements: DataFrame) -> DataFrame:
    """Failed statements per exact (user, error code): distinct ids and the latest start."""
    return (
        statements.where(F.col("execution_status") == "FAIL")
        .select("query_id", "user_name", "error_code", "start_time")
        .dropDuplicates(["query_id"])
        .groupBy("user_name", "error_code")
        .agg(
            F.count(F.lit(1)).alias("failed_statements"),
            F.max("start_time").alias("last_failure"),
        )
        .orderBy(F.desc("failed_statements"), "user_name", "error_code")
    )


def statement_fingerprints(statements: DataFrame) -> DataFrame:
    """Statements grouped by normalised text shape (see :func:`fingerprint`).

    Texts are normalised where they are read, so only their shapes are moved
    to remove copies by ``query_id``.
    """
    return (
        statements.select("query_id", fingerprint(F.col("query_text")).alias("fingerprint"), "user_name", "start_time")
        .dropDuplicates(["query_id"])
        .groupBy("fingerprint")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count_distinct("user_name").alias("users"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .orderBy(F.desc("statements"), "fingerprint")
    )


def statements_per_user(statements: DataFrame) -> DataFrame:
    """Distinct statements per exact user name, NULL excluded.

    Copies are removed by ``query_id`` (a shuffle spread evenly over ids), so
    the per-user count combines map-side however many statements a user runs.
    """
    return (
        statements.where(F.col("user_name").isNotNull())
        .select("query_id", "user_name")
        .dropDuplicates(["query_id"])
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("statements"))
    )


def top_statement_users(statements: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most statements; rank = 1 + users with strictly more; ties at the cut kept.

    The rank is computed on the histogram of per-user counts (one row per
    distinct count value), not on the users themselves, so no window ever
    holds every user.  At most ``k`` count values can have a rank up to ``k``,
    so the join back to the users broadcasts a side of at most ``k`` rows.
    """
    per_user = statements_per_user(statements)
    histogram = per_user.groupBy("statements").agg(F.count(F.lit(1)).alias("n_users"))
    higher = Window.orderBy(F.desc("statements")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        histogram.withColumn("rank", F.coalesce(F.sum("n_users").over(higher), F.lit(0)) + 1)
        .where(F.col("rank") <= k)
        .select("statements", "rank")
    )
    return (
        per_user.join(F.broadcast(ranks), "statements")
        .select("user_name", "statements", F.col("rank").cast("long").alias("rank"))
        .orderBy("rank", "user_name")
    )


def role_usage_summary(statements: DataFrame, roles: DataFrame) -> DataFrame:
    """Per role that ran statements: distinct statements and users, first and last use,
    and whether a live role object of that exact name exists."""
    usage = (
        statements.where(F.col("role_name").isNotNull())
        .select("query_id", "role_name", "user_name", "start_time", "end_time")
        .dropDuplicates(["query_id"])
        .groupBy("role_name")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count_distinct("user_name").alias("users"),
            F.min("start_time").alias("first_used"),
            F.max("end_time").alias("last_used"),
        )
    )
    live = (
        roles.where(F.col("deleted_on").isNull())
        .select(F.col("name").alias("role_name"))
        .distinct()
        .withColumn("is_live_role", F.lit(True))
    )
    return (
        usage.join(live, "role_name", "left")
        .select(
            "role_name",
            "statements",
            "users",
            "first_used",
            "last_used",
            F.coalesce("is_live_role", F.lit(False)).alias("is_live_role"),
        )
        .orderBy(F.desc("statements"), "role_name")
    )


def approx_statement_duration_quantiles(statements: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per warehouse: exact statement count and approximate p50/p90/p99 duration (ms).

    Copies are removed by ``query_id`` first.  The quantiles come from
    ``percentile_approx`` sketches that merge map-side; with ``accuracy`` a
    the rank error is at most ``n / a``.
    """
    base = (
        statements.where(F.col("total_elapsed_time").isNotNull() & F.col("warehouse_name").isNotNull())
        .select("query_id", "warehouse_name", "total_elapsed_time")
        .dropDuplicates(["query_id"])
    )
    q = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return (
        base.groupBy("warehouse_name")
        .agg(F.count(F.lit(1)).alias("statements"), q.alias("q"))
        .select(
            "warehouse_name",
            "statements",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
        .orderBy("warehouse_name")
    )


def sensitive_statements(statements: DataFrame) -> DataFrame:
    """Distinct statements that are sensitive object changes or network-policy changes."""
    return statements.where(is_privileged_object_change() | is_network_policy_change()).dropDuplicates(
        ["query_id"]
    )


def review_sample_statements(statements: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Per user, a uniform random sample of ``min(n, available)`` sensitive statements.

    Each statement gets a pseudo-random key ``xxhash64(seed, query_id)``; a
    user's sample is its ``n`` smallest keys, so the same seed on the same
    input picks the same statements.  The filter ``row_number() <= n`` lets
    Spark insert a partial per-group limit before the shuffle, so even a user
    with a third of the log ships at most ``n`` rows per task.
    """
    keyed = (
        sensitive_statements(statements)
        .where(F.col("user_name").isNotNull())
        .select(
            "query_id",
            "user_name",
            "query_text",
            "end_time",
            F.xxhash64(F.lit(seed), F.col("query_id")).alias("_key"),
        )
    )
    w = Window.partitionBy("user_name").orderBy("_key", "query_id")
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("query_id", "user_name", "query_text", "end_time")
    )


# Reference SQL (DuckDB dialect).
FAILED_STATEMENTS_BY_USER_SQL = """
SELECT user_name, error_code, count(DISTINCT query_id) AS failed_statements,
       max(start_time) AS last_failure
FROM query_history WHERE execution_status = 'FAIL' GROUP BY 1, 2
"""

TOP_STATEMENT_USERS_SQL = """
SELECT user_name, statements, rank FROM (
  SELECT user_name, statements, rank() OVER (ORDER BY statements DESC) AS rank
  FROM (SELECT user_name, count(DISTINCT query_id) AS statements FROM query_history
        WHERE user_name IS NOT NULL GROUP BY user_name))
WHERE rank <= 10
"""

ROLE_USAGE_SUMMARY_SQL = """
SELECT q.role_name, count(DISTINCT q.query_id) AS statements,
       count(DISTINCT q.user_name) AS users, min(q.start_time) AS first_used,
       max(q.end_time) AS last_used,
       EXISTS (SELECT 1 FROM account_roles r WHERE r.deleted_on IS NULL AND r.name = q.role_name)
         AS is_live_role
FROM query_history q WHERE q.role_name IS NOT NULL GROUP BY q.role_name
"""


def leading_words(text: F.Column) -> tuple[F.Column, F.Column]:
    """The first and the first two words of a statement, lower-cased, after
    removing comments and leading blanks."""
    s = F.lower(text)
    s = F.regexp_replace(s, r"(?s)/\*.*?\*/", " ")
    s = F.regexp_replace(s, r"--[^\n]*", " ")
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.trim(s)
    one = F.regexp_extract(s, r"^([a-z_]+)", 1)
    two = F.regexp_extract(s, r"^([a-z_]+ [a-z_]+)", 1)
    return F.nullif(one, F.lit("")), F.nullif(two, F.lit(""))


def statement_type_model(statements: DataFrame) -> DataFrame:
    """For each leading-word key, the most frequent statement type among typed statements.

    Keys are the first two words (``key_words = 2``) and, as a fallback, the
    first word (``key_words = 1``).  Distinct statements only; ``support`` is
    the number of typed statements with the key and ``confidence`` the share
    that has the chosen type (ties go to the alphabetically first type).
    """
    one, two = leading_words(F.col("query_text"))
    typed = (
        statements.where(F.col("query_type").isNotNull() & (F.col("query_type") != "UNKNOWN"))
        .select("query_id", "query_type", one.alias("one"), two.alias("two"))
        .dropDuplicates(["query_id"])
    )
    keyed = typed.select(
        "query_type", F.explode(F.array(F.struct(F.lit(2).alias("key_words"), F.col("two").alias("key")),
                                        F.struct(F.lit(1).alias("key_words"), F.col("one").alias("key")))).alias("k")
    ).select("query_type", "k.key_words", "k.key").where(F.col("key").isNotNull())
    counts = keyed.groupBy("key_words", "key", "query_type").agg(F.count(F.lit(1)).alias("n"))
    # The smallest (-n, type) is the most frequent type, ties to the first name.
    return counts.groupBy("key_words", "key").agg(
        F.sum("n").alias("support"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), "query_type")).alias("best"),
    ).select(
        "key_words",
        "key",
        F.col("best.query_type").alias("query_type"),
        "support",
        F.round(-F.col("best.neg_n") / F.col("support"), 4).alias("confidence"),
    )


def query_type_inference(statements: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """Infer the type of untyped statements (``query_type`` NULL or ``UNKNOWN``).

    Each distinct untyped statement takes the type the model gives its first
    two words, else its first word; ``basis`` says which, and ``'none'`` with
    type ``UNKNOWN`` when neither key was seen among typed statements.
    """
    model = model if model is not None else statement_type_model(statements)
    untyped = (
        statements.where(F.col("query_type").isNull() | (F.col("query_type") == "UNKNOWN"))
        .select("query_id", "query_text", F.col("query_type").alias("recorded_type"))
        .dropDuplicates(["query_id"])
    )
    one, two = leading_words(F.col("query_text"))
    untyped = untyped.withColumn("_k1", one).withColumn("_k2", two)
    m2 = model.where(F.col("key_words") == 2).select(
        F.col("key").alias("_k2"), F.col("query_type").alias("_t2"), F.col("confidence").alias("_c2")
    )
    m1 = model.where(F.col("key_words") == 1).select(
        F.col("key").alias("_k1"), F.col("query_type").alias("_t1"), F.col("confidence").alias("_c1")
    )
    joined = untyped.join(m2, "_k2", "left").join(m1, "_k1", "left")
    return joined.select(
        "query_id",
        "recorded_type",
        F.coalesce("_t2", "_t1", F.lit("UNKNOWN")).alias("inferred_type"),
        F.coalesce("_c2", "_c1", F.lit(0.0)).alias("confidence"),
        F.when(F.col("_t2").isNotNull(), F.lit("first_two_words"))
        .when(F.col("_t1").isNotNull(), F.lit("first_word"))
        .otherwise(F.lit("none"))
        .alias("basis"),
        "query_text",
    ).orderBy("query_id")

# The fingerprint in DuckDB's regular expressions, which lack look-behind: a
# digit run is matched with its neighbours, and a second pass catches runs
# whose neighbour the first pass consumed.
_DIGITS = r"'(^|[^\p{L}0-9_$])[0-9]+($|[^\p{L}0-9_$])', '\1?\2', 'g'"
_FINGERPRINT = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "lower(query_text), '''[^'']*''', '?', 'g'), "
    f"{_DIGITS}), {_DIGITS}), "
    r"'[ \t\n\r]+', ' ', 'g'))"
)

STATEMENT_FINGERPRINTS_SQL = f"""
SELECT {_FINGERPRINT} AS fingerprint, count(DISTINCT query_id) AS statements,
       count(DISTINCT user_name) AS users, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM query_history GROUP BY 1
"""

_WORDS = (
    "trim(regexp_replace(regexp_replace(regexp_replace(lower(query_text), "
    r"'/\*.*?\*/', ' ', 'gs'), '--[^\n]*', ' ', 'g'), '\s+', ' ', 'g'))"
)

QUERY_TYPE_INFERENCE_SQL = f"""
WITH typed AS (SELECT DISTINCT query_id, query_text, query_type FROM query_history
               WHERE query_type IS NOT NULL AND query_type <> 'UNKNOWN'),
     keyed AS (SELECT query_type, 2 AS key_words,
                      nullif(regexp_extract({_WORDS}, '^([a-z_]+ [a-z_]+)', 1), '') AS key FROM typed
               UNION ALL
               SELECT query_type, 1, nullif(regexp_extract({_WORDS}, '^([a-z_]+)', 1), '') FROM typed),
     counts AS (SELECT key_words, key, query_type, count(*) AS n FROM keyed
                WHERE key IS NOT NULL GROUP BY 1, 2, 3),
     model AS (SELECT key_words, key, query_type,
                      round(n / sum(n) OVER (PARTITION BY key_words, key), 4) AS confidence
               FROM counts
               QUALIFY row_number() OVER (PARTITION BY key_words, key ORDER BY n DESC, query_type) = 1),
     untyped AS (SELECT DISTINCT query_id, query_type AS recorded_type, query_text,
                        nullif(regexp_extract({_WORDS}, '^([a-z_]+)', 1), '') AS k1,
                        nullif(regexp_extract({_WORDS}, '^([a-z_]+ [a-z_]+)', 1), '') AS k2
                 FROM query_history WHERE query_type IS NULL OR query_type = 'UNKNOWN')
SELECT u.query_id, u.recorded_type,
       coalesce(m2.query_type, m1.query_type, 'UNKNOWN') AS inferred_type,
       coalesce(m2.confidence, m1.confidence, 0.0) AS confidence,
       CASE WHEN m2.query_type IS NOT NULL THEN 'first_two_words'
            WHEN m1.query_type IS NOT NULL THEN 'first_word' ELSE 'none' END AS basis,
       u.query_text
FROM untyped u
LEFT JOIN model m2 ON m2.key_words = 2 AND m2.key = u.k2
LEFT JOIN model m1 ON m1.key_words = 1 AND m1.key = u.k1
"""
