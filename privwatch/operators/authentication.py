"""Authentication reports over the login log.

The login log is one of the two large inputs.  Every report here is a filter
followed by a grouped aggregate, so Spark combines partial counts on the map
side before the shuffle: a user or address that holds a third of all attempts
costs one partial row per task, not one hot reducer.  Where a report needs the
user table it first aggregates the log and only then joins the (much smaller)
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privwatch.functions.timefns import hour_start
from privwatch.runtime import materialize

DEFAULT_EXCLUDED_USERS = ("WORKSHEETS_APP_USER",)


def login_summary(logins: DataFrame) -> DataFrame:
    """Attempts counted per user, outcome, message and factors.

    :func:`login_failures`, :func:`login_failures_by_user`, :func:`auth_by_method`
    and :func:`keypair_bypass` give the same rows on this summary as on the log,
    so a run of all four reads the log once.
    """
    keys = ("user_name", "is_success", "error_message", "first_authentication_factor", "second_authentication_factor")
    return logins.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"))


def _attempts(logins: DataFrame) -> Column:
    """Counts attempts: one per row of the log, or those a summary row stands for."""
    return F.sum("attempts") if "attempts" in logins.columns else F.count(F.lit(1))


def login_failures(logins: DataFrame) -> DataFrame:
    """Failed attempts per exact (user_name, error_message), largest first.

    Only ``is_success = 'NO'`` counts; NULL user names and NULL messages each
    form one group; repeated rows count again; names compare exactly.
    """
    return (
        logins.where(F.col("is_success") == "NO")
        .groupBy("user_name", "error_message")
        .agg(_attempts(logins).alias("num_of_failures"))
        .orderBy(F.desc("num_of_failures"), "user_name", "error_message")
    )


def login_failures_by_user(logins: DataFrame) -> DataFrame:
    """:func:`login_failures` rows, each with its user's total, for a stacked chart.

    The per-user total is a window sum over the small aggregate, not a second
    pass over the log.  Order: user total, then the row's own count, both
    descending.
    """
    per_user = Window.partitionBy("user_name")
    return (
        login_failures(logins)
        .withColumn("user_total", F.sum("num_of_failures").over(per_user))
        .orderBy(F.desc("user_total"), F.desc("num_of_failures"), "user_name", "error_message")
    )


def _method_label() -> F.Column:
    # First factor, one space, second factor or ''; NULL when the first is NULL.
    return F.concat(
        F.col("first_authentication_factor"),
        F.lit(" "),
        F.coalesce(F.col("second_authentication_factor"), F.lit("")),
    )


def _successes_by_named_users(logins: DataFrame, exclude_users) -> DataFrame:
    return logins.where(
        (F.col("is_success") == "YES")
        & F.col("user_name").isNotNull()
        & ~F.col("user_name").isin(list(exclude_users))
    )


def auth_by_method(logins: DataFrame, exclude_users=DEFAULT_EXCLUDED_USERS) -> DataFrame:
    """Successful logins per authentication-method label, largest first.

    The label is the first factor, a space and the second factor (or ``''``),
    so ``'PASSWORD '`` differs from ``'PASSWORD MFA_PUSH'``; a NULL first factor
    gives the NULL label.  Attempts by ``exclude_users`` (exact names) and by a
    NULL user are left out.
    """
    return (
        _successes_by_named_users(logins, exclude_users)
        .groupBy(_method_label().alias("authentication_method"))
        .agg(_attempts(logins).alias("num_of_events"))
        .orderBy(F.desc("num_of_events"), "authentication_method")
    )


def auth_method_trend_daily(logins: DataFrame, exclude_users=DEFAULT_EXCLUDED_USERS) -> DataFrame:
    """:func:`auth_by_method` split per calendar day of the attempt."""
    return (
        _successes_by_named_users(logins, exclude_users)
        .groupBy(
            F.to_date("event_timestamp").alias("day"),
            _method_label().alias("authentication_method"),
        )
        .agg(F.count(F.lit(1)).alias("num_of_events"))
        .orderBy("day", F.desc("num_of_events"), "authentication_method")
    )


def keypair_bypass(logins: DataFrame, users: DataFrame, service_pattern: str = "%svc") -> DataFrame:
    """Successful logins of key-holding service users that did not use the key.

    A login counts when it succeeded, its first factor is known and is not
    ``RSA_KEYPAIR``, and its user name matches ``service_pattern`` in any case.
    Each such login pairs with every user row of exactly that name that has a
    public key, dropped rows included, so a name with two key-holding rows
    counts twice.

    Plan: the log is aggregated to (user, factors) counts first, and the user
    rows to a per-name multiplicity; the join is between two small aggregates,
    so a service account with a huge share of the log never becomes a hot
    join key.
    """
    attempts = (
        logins.where(
            (F.col("is_success") == "YES")
            & F.col("first_authentication_factor").isNotNull()
            & (F.col("first_authentication_factor") != "RSA_KEYPAIR")
            & F.col("user_name").ilike(service_pattern)
        )
        .groupBy("user_name", "first_authentication_factor", "second_authentication_factor")
        .agg(_attempts(logins).alias("attempts"))
    )
    key_holders = (
        users.where(F.col("has_rsa_public_key"))
        .groupBy(F.col("name").alias("user_name"))
        .agg(F.count(F.lit(1)).alias("key_rows"))
    )
    return (
        attempts.join(key_holders, "user_name")
        .select(
            "user_name",
            "first_authentication_factor",
            "second_authentication_factor",
            (F.col("attempts") * F.col("key_rows")).alias("num_of_events"),
        )
        .orderBy(
            F.desc("num_of_events"),
            "user_name",
            "first_authentication_factor",
            "second_authentication_factor",
        )
    )


def login_outcomes_daily(logins: DataFrame) -> DataFrame:
    """Distinct attempts, successes and failures per day and client type.

    Repeated deliveries share an ``event_id``; they are removed by a
    ``dropDuplicates`` shuffled on the id (evenly spread), after which plain
    counts with map-side combining finish the job.
    """
    return (
        logins.select("event_id", "event_timestamp", "reported_client_type", "is_success")
        .dropDuplicates(["event_id"])
        .groupBy(F.to_date("event_timestamp").alias("day"), "reported_client_type")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("is_success") == "YES", 1)).alias("successes"),
            F.count(F.when(F.col("is_success") == "NO", 1)).alias("failures"),
        )
        .orderBy("day", "reported_client_type")
    )


def unknown_user_login_failures(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Failed logins for names that match no user object, live or dropped.

    The failures are aggregated per name first; the anti-join then runs
    between that aggregate and the distinct user names.
    """
    failed = (
        logins.where((F.col("is_success") == "NO") & F.col("user_name").isNotNull())
        .select("event_id", "user_name", "client_ip", "event_timestamp")
        .dropDuplicates(["event_id"])
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("client_ip").alias("addresses"),
            F.min("event_timestamp").alias("first_attempt"),
            F.max("event_timestamp").alias("last_attempt"),
        )
    )
    known = users.select(F.col("name").alias("user_name")).where(F.col("user_name").isNotNull()).distinct()
    return failed.join(known, "user_name", "left_anti").orderBy(F.desc("failures"), "user_name")


def password_spray_sources(logins: DataFrame, min_users: int = 10) -> DataFrame:
    """Addresses that failed logins for at least ``min_users`` names in one clock hour.

    Copies are removed by ``event_id`` first, so the attempt count is a plain
    combinable count and only the user count needs a distinct aggregate.
    """
    return (
        logins.where(F.col("is_success") == "NO")
        .select("event_id", "client_ip", "event_timestamp", "user_name")
        .dropDuplicates(["event_id"])
        .groupBy("client_ip", hour_start("event_timestamp").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("failed_attempts"),
            F.count_distinct("user_name").alias("distinct_users"),
        )
        .where(F.col("distinct_users") >= min_users)
        .orderBy(F.desc("distinct_users"), "client_ip", "window_start")
    )


def approx_distinct_login_ips(logins: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per user: exact distinct attempts and an estimate of distinct addresses.

    The estimate is a HyperLogLog sketch of ``2 ** log_registers`` registers,
    which starts small, counts small address sets exactly and stays within a
    few percent for large ones.  Sketches merge map-side, so a user with a
    huge address set costs one sketch per task.  Copies are removed by
    ``event_id`` first: mixing an exact distinct count with the sketch in one
    aggregate would make Spark keep a sketch per (user, event).
    """
    addresses = F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", F.lit(log_registers)))
    return (
        logins.where(F.col("user_name").isNotNull())
        .select("event_id", "user_name", "client_ip")
        .dropDuplicates(["event_id"])
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("attempts"), F.coalesce(addresses, F.lit(0)).alias("approx_addresses"))
        .orderBy("user_name")
    )


# Reference SQL (DuckDB dialect) over tables registered under their own names.
LOGIN_FAILURES_SQL = """
SELECT user_name, error_message, count(*) AS num_of_failures
FROM login_history WHERE is_success = 'NO'
GROUP BY user_name, error_message
"""

LOGIN_FAILURES_BY_USER_SQL = """
SELECT user_name, error_message, num_of_failures,
       sum(num_of_failures) OVER (PARTITION BY user_name) AS user_total
FROM (SELECT user_name, error_message, count(*) AS num_of_failures
      FROM login_history WHERE is_success = 'NO'
      GROUP BY user_name, error_message)
"""

AUTH_BY_METHOD_SQL = """
SELECT first_authentication_factor || ' ' || coalesce(second_authentication_factor, '')
         AS authentication_method,
       count(*) AS num_of_events
FROM login_history
WHERE is_success = 'YES' AND user_name IS NOT NULL AND user_name <> 'WORKSHEETS_APP_USER'
GROUP BY 1
"""

AUTH_METHOD_TREND_DAILY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day,
       first_authentication_factor || ' ' || coalesce(second_authentication_factor, '')
         AS authentication_method,
       count(*) AS num_of_events
FROM login_history
WHERE is_success = 'YES' AND user_name IS NOT NULL AND user_name <> 'WORKSHEETS_APP_USER'
GROUP BY 1, 2
"""

KEYPAIR_BYPASS_SQL = """
SELECT l.user_name, l.first_authentication_factor, l.second_authentication_factor,
       count(*) AS num_of_events
FROM login_history l JOIN account_users u ON l.user_name = u.name
WHERE l.is_success = 'YES' AND l.first_authentication_factor IS NOT NULL
  AND l.first_authentication_factor <> 'RSA_KEYPAIR'
  AND l.user_name ILIKE '%svc' AND u.has_rsa_public_key
GROUP BY 1, 2, 3
"""

LOGIN_OUTCOMES_DAILY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day, reported_client_type,
       count(DISTINCT event_id) AS attempts,
       count(DISTINCT CASE WHEN is_success = 'YES' THEN event_id END) AS successes,
       count(DISTINCT CASE WHEN is_success = 'NO' THEN event_id END) AS failures
FROM login_history GROUP BY 1, 2
"""

UNKNOWN_USER_LOGIN_FAILURES_SQL = """
SELECT user_name, count(DISTINCT event_id) AS failures,
       count(DISTINCT client_ip) AS addresses,
       min(event_timestamp) AS first_attempt, max(event_timestamp) AS last_attempt
FROM login_history l
WHERE is_success = 'NO' AND user_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_users u WHERE u.name = l.user_name)
GROUP BY user_name
"""

PASSWORD_SPRAY_SOURCES_SQL = """
SELECT client_ip, date_trunc('hour', event_timestamp) AS window_start,
       count(DISTINCT event_id) AS failed_attempts,
       count(DISTINCT user_name) AS distinct_users
FROM login_history WHERE is_success = 'NO'
GROUP BY 1, 2 HAVING count(DISTINCT user_name) >= 10
"""


# Daily login features compared by the anomaly score.
ANOMALY_FEATURES = ("attempts", "failures", "addresses", "new_addresses", "night_attempts")


def daily_login_features(logins: DataFrame, night_hours: tuple[int, int] = (0, 6)) -> DataFrame:
    """Per (user, day): distinct attempts, failures, addresses, addresses never
    used by that user on an earlier day, and attempts during night hours (UTC).

    Attempts are deduplicated by ``event_id``; every feature is an aggregate,
    so the daily table has at most one row per active user and day.
    """
    events = (
        logins.where(F.col("user_name").isNotNull())
        .select("event_id", "event_timestamp", "user_name", "client_ip", "is_success")
        .dropDuplicates(["event_id"])
        .withColumn("day", F.to_date("event_timestamp"))
    )
    first_use = events.groupBy("user_name", "client_ip").agg(F.min("day").alias("first_day"))
    first_active = events.groupBy("user_name").agg(F.min("day").alias("first_active"))
    new_addresses = (
        first_use.join(first_active, "user_name")
        .where(F.col("first_day") > F.col("first_active"))
        .groupBy("user_name", F.col("first_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_addresses"))
    )
    hour = F.hour("event_timestamp")
    night = (hour >= night_hours[0]) & (hour < night_hours[1])
    daily = events.groupBy("user_name", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("is_success") == "NO", 1)).alias("failures"),
        F.count_distinct("client_ip").alias("addresses"),
        F.count(F.when(night, 1)).alias("night_attempts"),
    )
    return daily.join(new_addresses, ["user_name", "day"], "left").fillna(0, ["new_addresses"])


def _deviation(value: str, group: str) -> Column:
    """How far a value lies above the mean of the other rows of its group, in their
    standard deviations, or in events where they deviate by less than one; 0
    where there are no other rows."""
    x, others = F.col(value), F.nullif(F.col(f"{group}_rows") - 1, F.lit(0))
    mean = (F.col(f"{group}_sum_{value}") - x) / others
    variance = (F.col(f"{group}_squares_{value}") - x * x) / others - mean * mean
    return F.coalesce((x - mean) / F.sqrt(F.greatest(variance, F.lit(1.0))), F.lit(0.0))


def login_anomaly_scores(logins: DataFrame) -> DataFrame:
    """Score each user's login behaviour against their own history and their peers.

    For every user-day, each feature of :func:`daily_login_features` is compared
    with the user's other active days and with the other users of the same day.
    The day scored is never part of its own baseline, so a spike can't hide
    itself.  Differences are counted in standard deviations of the baseline, of
    at least one event, so quiet and even histories give finite scores.  A
    user-day's score is the largest of these; the user's ``anomaly_score`` is
    the largest over their days, reported with that day and its features.

    Baselines are sums and sums of squares joined back (never a window over all
    users of a day), so a busy day or a busy user costs no single task more
    than its own aggregate rows.  The daily table (one row per active user
    and day) is checkpointed once and read by both baselines and the scoring
    join, so the login log is scanned by a single job.
    """
    daily = materialize(daily_login_features(logins))
    feats = list(ANOMALY_FEATURES)

    def baseline(by: str, group: str) -> DataFrame:
        return daily.groupBy(by).agg(
            F.count(F.lit(1)).alias(f"{group}_rows"),
            *[F.sum(f).alias(f"{group}_sum_{f}") for f in feats],
            *[F.sum(F.col(f) * F.col(f)).alias(f"{group}_squares_{f}") for f in feats],
        )

    scored = (
        daily.join(baseline("user_name", "own"), "user_name")
        .join(baseline("day", "peer"), "day")
        .select(
            "user_name",
            "day",
            F.col("own_rows").alias("days_active"),
            *feats,
            F.greatest(*[_deviation(f, "own") for f in feats]).alias("own_z"),
            F.greatest(*[_deviation(f, "peer") for f in feats]).alias("peer_z"),
        )
        .withColumn("score", F.greatest("own_z", "peer_z"))
    )
    worst = scored.groupBy("user_name").agg(
        F.max(F.struct("score", "day", "own_z", "peer_z", *feats)).alias("w"),
        F.first("days_active").alias("days_active"),
    )
    return worst.select(
        "user_name",
        "days_active",
        F.round(F.col("w.score"), 4).alias("anomaly_score"),
        F.col("w.day").alias("worst_day"),
        F.round(F.col("w.own_z"), 4).alias("own_z"),
        F.round(F.col("w.peer_z"), 4).alias("peer_z"),
        *[F.col(f"w.{f}").alias(f) for f in feats],
    ).orderBy(F.desc("anomaly_score"), "user_name")
