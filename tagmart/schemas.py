"""Declared schemas, column widths and fixed values of the hashtag warehouse.

Every read passes one of these schemas, so nothing is inferred from the files.
Partitioned warehouse tables keep their date column last, as Spark stores it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Raw record as an extractor lands it: report_date and extracted_at are still text.
FEED = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("report_date", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("engagement_rate", T.DoubleType()),
        T.StructField("extracted_at", T.StringType()),
    ]
)

RATE = T.DecimalType(10, 4)

# A landed record after typing: the shape staged rows are built from.
RECORD = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("hashtag_name", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("engagement_rate", RATE),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("hashtag_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("catalog_order", T.IntegerType()),
    ]
)

STAGING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("hashtag_name", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("engagement_rate", RATE),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DIM_HASHTAG = T.StructType(
    [
        T.StructField("hashtag_id", T.LongType()),
        T.StructField("hashtag_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

FACTS = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("hashtag_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("engagement_rate", RATE),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RANKING = T.StructType(
    [
        T.StructField("rank_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("hashtag_id", T.LongType()),
        T.StructField("total_views", T.LongType()),
        T.StructField("rank_by_views", T.IntegerType()),
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

# Input tables of a warehouse snapshot, by file name.
INPUT_TABLES = {
    "tag_feed": FEED,
    "tag_catalog": CATALOG,
    "hashtag_dim": DIM_HASHTAG,
    "tag_facts": FACTS,
    "tag_staging": STAGING,
}

METRICS = ("views", "likes", "shares", "comments")
UPDATE_COLUMNS = METRICS + ("engagement_rate",)

# Default calendar range: every day from 2020-01-01 to 2030-12-31.
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)

# Declared widths in Unicode code points.
NAME_WIDTH = 255
CATEGORY_WIDTH = 100

DEFAULT_CATEGORY = "General"
