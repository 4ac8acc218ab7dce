"""Trends of single hashtags: spikes in daily views, a week's forecast, and retention.

All three reduce the facts to one row per hashtag and day (or week) first. What
follows works on a hashtag's days, of which there are at most as many as the
calendar holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmart.functions.dates import as_date
from tagmart.operators.dimensions import as_python_date, in_calendar

HISTORY_DAYS = 28
HALF_LIFE = 10.0  # days after which a fact counts half as much in a forecast
TREND_CAUTION = 1000.0  # weight of the assumption that a hashtag has no trend, in squared days


def daily_views(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Views per (date_id, hashtag_id) of the facts with views and a known hashtag."""
    ids = dim.select("hashtag_id").distinct()
    return facts.where(F.col("views").isNotNull()).join(ids, "hashtag_id").groupBy("date_id", "hashtag_id").agg(F.sum("views").alias("views"))


def view_spikes(facts: DataFrame, dim: DataFrame, days: int = 7, times: int = 2) -> DataFrame:
    """Days on which a hashtag drew at least `times` its mean daily views of the `days` calendar days before.

    Days without facts are left out of the mean, and a hashtag without any in that
    span has no baseline. The comparison is made in whole numbers.
    """
    week = Window.partitionBy("hashtag_id").orderBy(F.unix_date("date_id")).rangeBetween(-days, -1)
    usual = daily_views(facts, dim).select("*", F.count("views").over(week).alias("baseline_days"), F.sum("views").over(week).alias("_sum"))
    wide = "decimal(38,0)"
    spike = F.col("views").cast(wide) * F.col("baseline_days") >= F.col("_sum").cast(wide) * times
    names = dim.select("hashtag_id", "hashtag_name")
    baseline = F.col("_sum") / F.col("baseline_days")
    return (
        usual.where((F.col("_sum") > 0) & spike)
        .join(names, "hashtag_id")
        .select(
            "date_id", "hashtag_id", "hashtag_name", "views", "baseline_days",
            baseline.alias("baseline_views"), (F.col("views") / baseline).alias("spike_ratio"),
        )
    )


def forecast_views(facts: DataFrame, dim: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Expected daily views of each hashtag for the `days` days after as_of.

    A line is fitted to the logarithm of each hashtag's daily views over the last
    HISTORY_DAYS days, late days counting more. Its slope is drawn towards zero the
    less the days say about it, so few or scattered facts give their mean. The fit
    needs only sums, and facts after as_of are not read. Hashtags without facts in
    that span get no forecast.
    """
    today = as_date(as_of)
    recent = facts.where((F.col("views") >= 0) & F.col("date_id").between(F.date_sub(today, HISTORY_DAYS - 1), today))
    x = -F.datediff(today, F.col("date_id")).cast("double")
    points = daily_views(recent, dim).select("hashtag_id", x.alias("x"), F.log1p("views").alias("y"), F.pow(F.lit(0.5), -x / HALF_LIFE).alias("w"))

    def total(value: Column) -> Column:
        return F.sum(F.col("w") * value)

    sums = points.groupBy("hashtag_id").agg(
        F.sum("w").alias("w"),
        total(F.col("x")).alias("x"),
        total(F.col("y")).alias("y"),
        total(F.col("x") * F.col("x")).alias("xx"),
        total(F.col("x") * F.col("y")).alias("xy"),
    )
    mean_x, mean_y = F.col("x") / F.col("w"), F.col("y") / F.col("w")
    slope = (F.col("xy") - F.col("x") * mean_y) / (F.col("xx") - F.col("x") * mean_x + TREND_CAUTION)
    ahead = sums.select("hashtag_id", mean_x.alias("x"), mean_y.alias("y"), slope.alias("slope"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"))
    expected = F.expm1(F.col("y") + F.col("slope") * (F.col("ahead") - F.col("x")))
    return ahead.select("hashtag_id", F.date_add(today, F.col("ahead")).alias("date_id"), F.greatest(expected, F.lit(0.0)).alias("forecast_views"))


def hashtag_retention(facts: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    """Of the hashtags first seen in a week, how many still have facts in each later week.

    Weeks run from Monday to Sunday, and only weeks that ended by as_of count.
    Every week from the first to the last is listed, also when no hashtag is left.
    """
    day = as_python_date(as_of)
    last = day - _dt.timedelta(days=(day.weekday() + 1) % 7 + 6)  # Monday of the last whole week
    past = facts.where(in_calendar(F.col("date_id")) & (F.col("date_id") < as_date(last + _dt.timedelta(days=7))))
    week = F.trunc("date_id", "week").alias("week")
    active = past.select("hashtag_id", week).distinct().join(dim.select("hashtag_id").distinct(), "hashtag_id")
    weeks = active.groupBy("hashtag_id").agg(F.collect_set("week").alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = seen.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_hashtags"))
    cohorts = counts.where("week = cohort_week").select("cohort_week", F.col("active_hashtags").alias("hashtags"))
    grid = cohorts.select("*", F.explode(F.sequence("cohort_week", as_date(last), F.expr("interval 7 days"))).alias("week"))
    found = F.coalesce("active_hashtags", F.lit(0))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "hashtags",
        found.alias("active_hashtags"),
        (F.lit(100.0) * found / F.col("hashtags")).alias("retention_pct"),
    )
