"""Calendar and hashtag dimension operators.

The calendar is generated with `sequence` + `explode`; its size is fixed by the
date range (4,018 rows by default), so it is the one side that is broadcast.
The hashtag dimension grows with the number of hashtags and is joined by shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.dates import as_date, as_timestamp_ntz, calendar_parts

# A calendar this long (about 270 years) is still only a few hundred kilobytes.
MAX_BROADCAST_CALENDAR_DAYS = 100_000


def date_series(spark: SparkSession, start, end, name: str = "date_id") -> DataFrame:
    """Every date from start to end, both included, one row each."""
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end))).alias(name)
    )


def calendar(
    spark: SparkSession,
    start: _dt.date = schemas.CALENDAR_START,
    end: _dt.date = schemas.CALENDAR_END,
) -> DataFrame:
    """The calendar dimension: one row per day with its parts (see `calendar_parts`)."""
    days = date_series(spark, start, end)
    return days.select("date_id", *calendar_parts(F.col("date_id")))


def broadcast_calendar(cal: DataFrame, start, end) -> DataFrame:
    """Hint a broadcast only when the calendar's date range bounds its size."""
    days = (as_python_date(end) - as_python_date(start)).days + 1
    return F.broadcast(cal) if days <= MAX_BROADCAST_CALENDAR_DAYS else cal


def as_python_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def in_calendar(date: Column, start=schemas.CALENDAR_START, end=schemas.CALENDAR_END) -> Column:
    """True when the date lies in the calendar's range. Null dates are not in it."""
    return date.between(as_date(start), as_date(end))


def categorize(names: DataFrame, catalog: DataFrame, name_column: str = "hashtag_name") -> DataFrame:
    """Add `category`: the catalog category of the exactly equal name, else 'General'.

    Matching is exact: case, spaces, full-width signs, invisible characters and
    Unicode form all matter.
    """
    cat = catalog.select(
        F.col("hashtag_name").alias("_cat_name"), F.col("category").alias("_cat_category")
    ).dropDuplicates(["_cat_name"])
    joined = names.join(cat, names[name_column] == cat["_cat_name"], "left")
    return joined.select(
        *[names[c] for c in names.columns],
        F.coalesce(F.col("_cat_category"), F.lit(schemas.DEFAULT_CATEGORY)).alias("category"),
    )


def seed_rows(catalog: DataFrame, run_ts) -> DataFrame:
    """Dimension rows for the catalog: id = catalog order, active, created at run_ts."""
    return catalog.select(
        F.col("catalog_order").cast("long").alias("hashtag_id"),
        "hashtag_name",
        "category",
        as_timestamp_ntz(run_ts).alias("created_at"),
        F.lit(True).alias("is_active"),
    )


def new_names(staged: DataFrame, dim: DataFrame, name_column: str = "hashtag_name") -> DataFrame:
    """Rows of `staged` whose name no dimension row holds exactly (left anti join)."""
    known = dim.select(F.col("hashtag_name").alias("_known"))
    return staged.join(known, staged[name_column] == known["_known"], "left_anti")


def first_seen(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged names unknown to the dimension, with their first report day and row count."""
    return (
        new_names(staged, dim)
        .groupBy("hashtag_name")
        .agg(
            F.min("report_date").alias("first_report_date"),
            F.count(F.lit(1)).alias("staged_rows"),
        )
    )
