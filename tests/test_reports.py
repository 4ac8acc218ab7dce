"""Golden cases for report tie rules and edge rows, on small frames built here.

All fact and dimension rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tagmart.plans import reports

D = dt.date
FACT_COLS = "fact_id long, hashtag_id long, date_id date, views long, engagement_rate decimal(10,4)"


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_COLS).select(
        "*", *[F.lit(None).cast("long").alias(c) for c in ("likes", "shares", "comments")]
    )


def dims(spark, rows):
    return spark.createDataFrame(rows, "hashtag_id long, hashtag_name string, category string")


def test_category_leader_ties_go_to_smaller_name_then_fact_id(spark):
    f = facts(spark, [(1, 1, D(2024, 1, 1), 50, None), (2, 2, D(2024, 1, 1), 50, None),
                      (3, 3, D(2024, 1, 1), None, None), (4, 4, D(2024, 1, 1), 7, None)])
    d = dims(spark, [(1, "#b", "Tech"), (2, "#a", "Tech"), (3, "#z", "Tech"), (4, "#n", None)])
    got = {(r["date_id"], r["category"]): (r["hashtag_name"], r["views"]) for r in reports.category_leaders(f, d).collect()}
    assert got == {(D(2024, 1, 1), "Tech"): ("#a", 50), (D(2024, 1, 1), None): ("#n", 7)}


def test_top_hashtags_ties_at_the_cut(spark):
    f = facts(spark, [(i, i, D(2024, 1, 1), v, None) for i, v in enumerate([None, 9, 9, 9, 5], start=1)]
              + [(9, 99, D(2024, 1, 1), 100, None)])
    d = dims(spark, [(1, "#n", "c"), (2, "#c", "c"), (3, "#a", "c"), (4, "#b", "c"), (5, "#e", "c")])
    got = [tuple(r) for r in reports.top_hashtags(f, d, D(2024, 1, 1), k=3).collect()]
    assert got == [("#n", None, 1), ("#a", 9, 2), ("#b", 9, 2)]
    assert reports.top_hashtags(f, d, D(2024, 1, 2), k=3).count() == 0


def test_lifetime_peak_is_earliest_day_of_the_peak(spark):
    f = facts(spark, [(1, 1, D(2024, 1, 3), 9, None), (2, 1, D(2024, 1, 1), 9, None),
                      (3, 1, D(2024, 1, 2), None, None), (4, 2, D(2024, 1, 5), None, None),
                      (5, None, D(2024, 1, 5), 1, None)])
    got = {r["hashtag_id"]: r for r in reports.hashtag_lifetime_stats(f).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["peak_views"], got[1]["peak_date"], got[1]["active_days"], got[1]["total_views"]) == (9, D(2024, 1, 1), 3, 18)
    assert (got[2]["peak_views"], got[2]["peak_date"], got[2]["total_views"]) == (None, None, None)


def test_overview_leaders_and_counts(spark):
    f = facts(spark, [(1, 1, D(2024, 1, 1), 10, Decimal("0.2")), (2, 2, D(2024, 1, 1), 10, Decimal("0.2")),
                      (3, 3, D(2024, 1, 1), None, None), (4, 1, D(2023, 1, 1), 999, Decimal("0.9"))])
    d = dims(spark, [(1, "#b", "Tech"), (2, "#a", "Tech"), (3, "#c", None), (4, "#d", "Food")])
    row = reports.overview_kpis(f, d, D(2024, 1, 1), D(2024, 1, 31)).collect()
    assert len(row) == 1
    assert tuple(row[0]) == (4, 2, 20, "#a", "#a")


def test_streaks_pick_longest_then_earliest(spark):
    days = [1, 2, 3, 7, 8, 9, 12]
    f = facts(spark, [(i, 1, D(2024, 1, d), 1, None) for i, d in enumerate(days)] + [(99, 1, D(2024, 1, 2), 1, None)])
    row = reports.hashtag_streaks(f).collect()[0]
    assert (row["longest_streak_days"], row["streak_start"], row["streak_end"], row["fact_days"]) == (3, D(2024, 1, 1), D(2024, 1, 3), 7)


def test_completeness_counts_days_not_rows(spark):
    f = facts(spark, [(1, 1, D(2024, 1, 1), 1, None), (2, 1, D(2024, 1, 1), 2, None), (3, 1, D(2024, 1, 3), None, None),
                      (4, 7, D(2024, 1, 2), 1, None)])
    d = dims(spark, [(1, "#a", "x"), (2, "#b", "x")])
    got = {r["hashtag_id"]: (r["days_expected"], r["days_present"], r["completeness_pct"]) for r in
           reports.completeness(f, d, D(2024, 1, 1), D(2024, 1, 4)).collect()}
    assert got == {1: (4, 2, 50.0), 2: (4, 0, 0.0)}
