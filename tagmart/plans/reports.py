"""Reports over the daily facts and the dimensions.

Each report is a function from DataFrames to a lazy DataFrame. Date filters are
written on the fact's own date column, so they reach the Parquet scan (partition
pruning on the warehouse table, row-group skipping on a plain file) before any
join. The calendar is broadcast (its size is fixed by its date range); the
hashtag dimension grows with the data and is left to the planner and AQE.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.dates import as_date
from tagmart.functions.metrics import growth_percent
from tagmart.operators.dimensions import broadcast_calendar, calendar, date_series, in_calendar
from tagmart.operators.facts import rank_by_views


def _with_dim(facts: DataFrame, dim: DataFrame, columns=("hashtag_name",)) -> DataFrame:
    d = dim.select(F.col("hashtag_id").alias("_dim_id"), *columns)
    return facts.join(d, facts["hashtag_id"] == d["_dim_id"], "inner").drop("_dim_id")


def _with_calendar(spark: SparkSession, facts: DataFrame, start=schemas.CALENDAR_START, end=schemas.CALENDAR_END) -> DataFrame:
    cal = broadcast_calendar(calendar(spark, start, end).withColumnRenamed("date_id", "_cal_date"), start, end)
    return facts.join(cal, facts["date_id"] == cal["_cal_date"], "inner").drop("_cal_date")


def scan_day(facts: DataFrame, ds) -> DataFrame:
    """The fact rows of one day, every column unchanged."""
    return facts.where(F.col("date_id") == as_date(ds))


def star_join(spark: SparkSession, facts: DataFrame, dim: DataFrame) -> DataFrame:
    """One wide row per fact with a known hashtag and a calendar day."""
    f = facts.where(in_calendar(F.col("date_id")))
    joined = _with_calendar(spark, _with_dim(f, dim, ("hashtag_name", "category")))
    return joined.select(
        "fact_id", "date_id", "hashtag_name", "category", "year", "month",
        "week_of_year", "day_of_week", "is_weekend", "views", "engagement_rate",
    )


def daily_rank(facts: DataFrame) -> DataFrame:
    """Every fact ranked within its day by views, highest first, nulls first."""
    return rank_by_views(facts.select("fact_id", "date_id", "hashtag_id", "views"))


def period_totals(facts: DataFrame, start, end) -> DataFrame:
    """Total views and fact rows per hashtag over [start, end]."""
    return (
        facts.where(F.col("date_id").between(as_date(start), as_date(end)) & F.col("hashtag_id").isNotNull())
        .groupBy("hashtag_id")
        .agg(F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("fact_rows"))
    )


def top_hashtags(facts: DataFrame, dim: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The day's k best ranked hashtags; ties at the cut go to the smaller name, then id.

    Rank order is views descending with nulls first, so the k best rows are a
    distributed top-k (TakeOrderedAndProject) on (views desc nulls first, name, id).
    Every row that ranks above a kept row is kept too, so the competition rank can
    be computed inside those k rows.
    """
    day = _with_dim(scan_day(facts, as_of), dim)
    top = day.orderBy(
        F.col("views").desc_nulls_first(), F.col("hashtag_name").asc(), F.col("hashtag_id").asc()
    ).limit(k)
    # At most k rows: a window without partitioning is bounded here.
    ranked = top.select(
        "hashtag_name", "hashtag_id", F.col("views").alias("total_views"),
        F.rank().over(Window.orderBy(F.col("views").desc_nulls_first())).cast("int").alias("rank_by_views"),
    )
    return ranked.orderBy("rank_by_views", "hashtag_name", "hashtag_id").select(
        "hashtag_name", "total_views", "rank_by_views"
    )


def engagement_trend(spark: SparkSession, facts: DataFrame, dim: DataFrame, year: int) -> DataFrame:
    """Daily mean rate and total views per hashtag name for one calendar year, newest first."""
    start, end = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    f = facts.where(F.col("date_id").between(as_date(start), as_date(end)))
    joined = _with_calendar(spark, _with_dim(f, dim)).where(F.col("year") == year)
    return (
        joined.groupBy("date_id", "hashtag_name")
        .agg(
            F.avg(F.col("engagement_rate").cast("double")).alias("avg_engagement"),
            F.sum("views").alias("total_views"),
        )
        .orderBy(F.col("date_id").desc())
    )


def week_over_week(facts: DataFrame, dim: DataFrame, as_of, disjoint: bool = False) -> DataFrame:
    """Views this week against last week per hashtag, growth in percent, best first.

    By default the current window is every day from as_of - 7 on, with no upper
    bound (with a past as_of it takes in every later day), and the previous window
    as_of - 14 to as_of - 7, so day -7 counts in both. With `disjoint` the windows
    are as_of - 6 .. as_of and as_of - 13 .. as_of - 7. Hashtags without a row in
    the current window are left out. One scan, one aggregation.
    """
    day = as_date(as_of)
    d = F.col("date_id")
    if disjoint:
        current = d.between(F.date_sub(day, 6), day)
        previous = d.between(F.date_sub(day, 13), F.date_sub(day, 7))
        lower = F.date_sub(day, 13)
        scope = d.between(lower, day)
    else:
        current = d >= F.date_sub(day, 7)
        previous = d.between(F.date_sub(day, 14), F.date_sub(day, 7))
        scope = d >= F.date_sub(day, 14)
    f = facts.where(scope)
    totals = f.groupBy("hashtag_id").agg(
        F.sum(F.when(current, F.col("views"))).alias("current_week"),
        F.sum(F.when(previous, F.col("views"))).alias("previous_week"),
        F.count_if(current).alias("_current_rows"),
    ).where(F.col("_current_rows") > 0)
    named = _with_dim(totals, dim)
    return named.select(
        "hashtag_name",
        "current_week",
        "previous_week",
        growth_percent(F.col("current_week"), F.col("previous_week")).alias("growth_percent"),
    ).orderBy(F.col("growth_percent").desc_nulls_last())


def category_week_over_week(facts: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    """Views of the last seven days (as_of - 6 .. as_of) against the seven before, per
    category, with growth in percent; a null category is its own group."""
    day = as_date(as_of)
    d = F.col("date_id")
    f = _with_dim(facts.where(d.between(F.date_sub(day, 13), day)), dim, ("category",))
    current = d.between(F.date_sub(day, 6), day)
    totals = f.groupBy("category").agg(
        F.sum(F.when(current, F.col("views"))).alias("current_week"),
        F.sum(F.when(~current, F.col("views"))).alias("previous_week"),
    )
    return totals.select(
        "category", "current_week", "previous_week",
        growth_percent(F.col("current_week"), F.col("previous_week")).alias("growth_percent"),
    ).orderBy(F.col("growth_percent").desc_nulls_last(), "category")


def trend(facts: DataFrame, dim: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Daily views and mean rate per hashtag name over the `days` days ending at as_of."""
    day = as_date(as_of)
    f = facts.where(F.col("date_id").between(F.date_sub(day, days - 1), day))
    return _with_dim(f, dim).groupBy("date_id", "hashtag_name").agg(
        F.sum("views").alias("total_views"),
        F.avg(F.col("engagement_rate").cast("double")).alias("avg_engagement"),
    )


def expected_grid(dim: DataFrame, start, end) -> DataFrame:
    """Every dimension hashtag crossed with every day of [start, end].

    Generated per dimension row with `sequence` + `explode`: no join is needed.
    """
    return dim.select(
        "hashtag_id", F.explode(F.sequence(as_date(start), as_date(end))).alias("date_id")
    )


def completeness(facts: DataFrame, dim: DataFrame, start, end) -> DataFrame:
    """Per dimension hashtag: days of the period with a fact, against the days expected."""
    s, e = as_date(start), as_date(end)
    present = (
        facts.where(F.col("date_id").between(s, e) & F.col("hashtag_id").isNotNull())
        .groupBy("hashtag_id")
        .agg(F.count_distinct("date_id").alias("days_present"))
        .withColumnRenamed("hashtag_id", "_fid")
    )
    expected = F.datediff(e, s) + 1
    joined = dim.join(present, dim["hashtag_id"] == present["_fid"], "left")
    days_present = F.coalesce(F.col("days_present"), F.lit(0)).cast("long")
    return joined.select(
        "hashtag_id",
        "hashtag_name",
        expected.cast("long").alias("days_expected"),
        days_present.alias("days_present"),
        (F.lit(100.0) * days_present / expected).alias("completeness_pct"),
    )


def overview_kpis(facts: DataFrame, dim: DataFrame, start, end) -> DataFrame:
    """One row: hashtags and categories in the dimension, total views of the period, and
    the leaders by summed views and by mean rate (ties to the smaller name)."""
    dims = dim.agg(
        F.count(F.lit(1)).alias("hashtags"),
        F.count_distinct("category").alias("categories"),
        F.lit(1).alias("_one"),
    )
    f = facts.where(F.col("date_id").between(as_date(start), as_date(end)))
    per_name = _with_dim(f, dim).groupBy("hashtag_name").agg(
        F.sum("views").alias("_views"),
        F.sum("engagement_rate").cast("decimal(20,4)").alias("_rate_sum"),
        F.count("engagement_rate").alias("_rate_n"),
    )
    # These widths leave the quotient 17 decimal places, so that close means do not tie.
    mean = F.col("_rate_sum") / F.col("_rate_n").cast("decimal(12,0)")
    leaders = per_name.agg(
        F.sum("_views").alias("total_views"),
        F.min(F.when(F.col("_views").isNotNull(), F.struct((-F.col("_views")).alias("k"), F.col("hashtag_name").alias("n")))).alias("_top_views"),
        F.min(F.when(F.col("_rate_n") > 0, F.struct((-mean).alias("k"), F.col("hashtag_name").alias("n")))).alias("_top_rate"),
        F.lit(1).alias("_one"),
    )
    # Both sides are single rows: a bounded broadcast on a constant key.
    return dims.join(F.broadcast(leaders), "_one", "inner").select(
        "hashtags",
        "categories",
        "total_views",
        F.col("_top_views.n").alias("top_by_views"),
        F.col("_top_rate.n").alias("top_by_engagement"),
    )


def category_daily_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (date_id, category): total views, distinct hashtags, mean rate."""
    return _with_dim(facts, dim, ("category",)).groupBy("date_id", "category").agg(
        F.sum("views").alias("total_views"),
        F.count_distinct("hashtag_id").alias("hashtags"),
        F.avg(F.col("engagement_rate").cast("double")).alias("avg_engagement"),
    )


def category_leaders(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """The most viewed hashtag per (date_id, category); ties to the smaller name, then fact_id.

    One `min` over (-views, name, fact_id) structs: partially aggregated per task.
    """
    rows = _with_dim(facts.where(F.col("views").isNotNull()), dim, ("hashtag_name", "category"))
    best = F.min(F.struct((-F.col("views")).alias("k"), "hashtag_name", "fact_id", "views")).alias("_b")
    return rows.groupBy("date_id", "category").agg(best).select(
        "date_id", "category", F.col("_b.hashtag_name").alias("hashtag_name"), F.col("_b.views").alias("views")
    )


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Monthly sums of the four counters and distinct fact days per hashtag."""
    f = facts.where(F.col("hashtag_id").isNotNull() & in_calendar(F.col("date_id")))
    return f.groupBy("hashtag_id", F.year("date_id").alias("year"), F.month("date_id").alias("month")).agg(
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("shares").alias("total_shares"),
        F.sum("comments").alias("total_comments"),
        F.count_distinct("date_id").alias("fact_days"),
    )


def weekday_pattern(spark: SparkSession, facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Views and engagement per (category, day of week), Sunday = 0."""
    f = facts.where(in_calendar(F.col("date_id")))
    joined = _with_calendar(spark, _with_dim(f, dim, ("category",)))
    return joined.groupBy("category", "day_of_week").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("views").alias("total_views"),
        (F.sum("views").cast("double") / F.count("views")).alias("avg_views"),
        F.avg(F.col("engagement_rate").cast("double")).alias("avg_engagement"),
    ).select(
        "category", "day_of_week", "fact_rows", "total_views",
        F.when(F.col("total_views").isNotNull(), F.col("avg_views")).alias("avg_views"),
        "avg_engagement",
    )


def hashtag_lifetime_stats(facts: DataFrame) -> DataFrame:
    """Per hashtag: first and last fact day, active days, total and peak views, peak day.

    The peak comes from one `max` over (views, -day) structs, so the earliest day
    of the peak wins without a window.
    """
    f = facts.where(F.col("hashtag_id").isNotNull())
    peak = F.max(F.struct("views", (-F.unix_date("date_id")).alias("_neg_day"))).alias("_p")
    out = f.groupBy("hashtag_id").agg(
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.count_distinct("date_id").alias("active_days"),
        F.sum("views").alias("total_views"),
        peak,
    )
    return out.select(
        "hashtag_id", "first_date", "last_date", "active_days", "total_views",
        F.col("_p.views").alias("peak_views"),
        F.when(F.col("_p.views").isNotNull(), F.date_from_unix_date(-F.col("_p._neg_day"))).alias("peak_date"),
    )


def rank_movers(facts: DataFrame, as_of) -> DataFrame:
    """Per hashtag with facts on as_of and the day before: best rank each day and the change.

    A day's ranks depend only on that day's rows, so only the two days are read.
    """
    day = as_date(as_of)
    two_days = facts.where(F.col("date_id").between(F.date_sub(day, 1), day))
    ranked = rank_by_views(two_days.select("date_id", "hashtag_id", "views"))
    best = ranked.where(F.col("hashtag_id").isNotNull()).groupBy("hashtag_id").agg(
        F.min(F.when(F.col("date_id") == day, F.col("rank_by_views"))).alias("rank_today"),
        F.min(F.when(F.col("date_id") == F.date_sub(day, 1), F.col("rank_by_views"))).alias("rank_yesterday"),
    )
    return best.where(F.col("rank_today").isNotNull() & F.col("rank_yesterday").isNotNull()).select(
        "hashtag_id", "rank_today", "rank_yesterday",
        (F.col("rank_yesterday") - F.col("rank_today")).cast("int").alias("rank_change"),
    )


def hashtag_streaks(facts: DataFrame) -> DataFrame:
    """Per hashtag: its longest run of consecutive fact days, with the run's first and
    last day (the earliest run on a tie) and its number of fact days.

    Distinct (hashtag, day) pairs are numbered per hashtag; day minus number is
    constant along a run. A hashtag has at most one row per calendar day, so each
    window partition is bounded by the length of the calendar.
    """
    days = facts.where(F.col("hashtag_id").isNotNull() & F.col("date_id").isNotNull()).select(
        "hashtag_id", "date_id"
    ).distinct()
    order = Window.partitionBy("hashtag_id").orderBy("date_id")
    runs = days.select(
        "hashtag_id", "date_id",
        F.date_sub(F.col("date_id"), F.row_number().over(order)).alias("_run"),
    ).groupBy("hashtag_id", "_run").agg(
        F.min("date_id").alias("streak_start"), F.max("date_id").alias("streak_end"),
        F.count(F.lit(1)).alias("streak_days"),
    )
    best = runs.groupBy("hashtag_id").agg(
        F.max(F.struct(F.col("streak_days"), (-F.unix_date("streak_start")).alias("_neg"), "streak_start", "streak_end")).alias("_b"),
        F.sum("streak_days").alias("fact_days"),
    )
    return best.select(
        "hashtag_id",
        F.col("_b.streak_days").alias("longest_streak_days"),
        F.col("_b.streak_start").alias("streak_start"),
        F.col("_b.streak_end").alias("streak_end"),
        "fact_days",
    )


def load_status(spark: SparkSession, records: DataFrame, staged: DataFrame, facts: DataFrame, start, end) -> DataFrame:
    """How far the load of every date of [start, end] got.

    Counts of ingested records, staged rows and facts, the first check that the
    staged rows fail, and the status: loaded, failed_check, staged, landed or missing.
    """
    s, e = as_date(start), as_date(end)

    def rows_per_day(rows: DataFrame, day: str, name: str, *more) -> DataFrame:
        return rows.where(F.col(day).between(s, e)).groupBy(F.col(day).alias("report_date")).agg(F.count(F.lit(1)).alias(name), *more)

    failed = (
        F.when(F.count_if(F.col("views").isNull()) > 0, "null_views")
        .when(F.count_if(F.col("views") < 0) > 0, "negative_views")
        .when(F.count_if(F.col("engagement_rate") < 0) > 0, "negative_engagement")
    )
    days = (
        date_series(spark, start, end, "report_date")
        .join(rows_per_day(records, "report_date", "landed_records"), "report_date", "left")
        .join(rows_per_day(staged, "report_date", "staged_rows", failed.alias("failed_check")), "report_date", "left")
        .join(rows_per_day(facts, "date_id", "fact_rows"), "report_date", "left")
        .fillna(0, ["landed_records", "staged_rows", "fact_rows"])
    )
    status = (
        F.when(F.col("fact_rows") > 0, "loaded")
        .when(F.col("failed_check").isNotNull(), "failed_check")
        .when(F.col("staged_rows") > 0, "staged")
        .when(F.col("landed_records") > 0, "landed")
        .otherwise("missing")
    )
    return days.select("report_date", "landed_records", "staged_rows", "fact_rows", "failed_check", status.alias("status"))
