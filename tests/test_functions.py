"""Column helpers against plain Python on chosen and generated values."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from privwatch.functions.timefns import add_months_keep_time, ago, days_between, millis_text
from privwatch.operators.identity import folded_name
from privwatch.operators.privileged import rounded_ratio


def one(spark, column, schema, row):
    return spark.createDataFrame([row], schema).select(column).first()[0]


def test_day_counts_cross_midnights(spark):
    got = one(spark, days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz",
              (dt.datetime(2024, 3, 9, 23), dt.datetime(2024, 3, 10, 1)))
    assert got == 1
    label = one(spark, ago("a", dt.datetime(2024, 3, 10, 0, 30)), "a timestamp_ntz", (dt.datetime(2024, 3, 10, 0, 1),))
    assert label == "0 days ago"
    assert one(spark, ago("a", dt.datetime(2024, 3, 10)), "a timestamp_ntz", (None,)) is None


def test_months_keep_time_and_month_ends(spark):
    cases = {
        dt.datetime(2024, 2, 29, 23, 59, 59): dt.datetime(2024, 8, 31, 23, 59, 59),
        dt.datetime(2024, 8, 31, 10, 0): dt.datetime(2025, 2, 28, 10, 0),
        dt.datetime(2024, 3, 30, 1, 2, 3, 4): dt.datetime(2024, 9, 30, 1, 2, 3, 4),
        dt.datetime(2024, 3, 31, 0, 0): dt.datetime(2024, 9, 30, 0, 0),
        dt.datetime(2023, 8, 31, 12, 0): dt.datetime(2024, 2, 29, 12, 0),
    }
    for start, want in cases.items():
        assert one(spark, add_months_keep_time("a", 6), "a timestamp_ntz", (start,)) == want


def test_millisecond_text(spark):
    for value, want in [
        (dt.datetime(2024, 3, 1), "2024-03-01 00:00:00.000"),
        (dt.datetime(2024, 3, 1, 1, 2, 3, 500000), "2024-03-01 01:02:03.500"),
        (dt.datetime(2024, 3, 1, 1, 2, 3, 123999), "2024-03-01 01:02:03.123"),
    ]:
        assert one(spark, millis_text("a"), "a timestamp_ntz", (value,)) == want


def test_folded_names(spark):
    # Made-up names with outer blanks, tabs and accented capitals.
    for name, want in [(" Émiron\t", "émiron"), ("ÉMIRON", "émiron"), ("a b ", "a b")]:
        assert one(spark, folded_name(F.col("n")), "n string", (name,)) == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**9)), min_size=1, max_size=20))
def test_rounded_ratio_halves_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 1)).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            q = Fraction(n, d) * 10
            want = (q + Fraction(1, 2)).__floor__() / 10
            assert g == want


def test_hour_start_ignores_the_session_zone(spark):
    from privwatch.functions.timefns import hour_start

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:45 on 10 March 2024 does not exist in New York (clocks jump to 03:00).
        got = one(spark, hour_start("a"), "a timestamp_ntz", (dt.datetime(2024, 3, 10, 2, 45, 12),))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 3, 10, 2, 0)
