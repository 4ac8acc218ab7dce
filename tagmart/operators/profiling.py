"""Monitoring and profiling of landed records.

Every profile is a grouped aggregation, pre-aggregated on the map side: repeated
rows are first collapsed per distinct value with a count, so a hashtag that holds
a large share of the feed is reduced before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.metrics import derived_engagement_rate
from tagmart.operators.dimensions import in_calendar, new_names
from tagmart.sources.feed import typed

# Records whose extraction day is this many days or more after the report day are late.
LATE_AFTER_DAYS = 2


def batch_summary(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landed batch: records, invalid, repeated and late records, extraction span.

    Repeated rows are rows minus distinct rows within the batch, every column
    compared with nulls equal. Late: a valid record extracted (UTC day) at least
    `late_after_days` after its report day.
    """
    raw_cols = [f.name for f in schemas.FEED.fields]
    distinct_rows = feed.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_n"))
    t = typed(distinct_rows)
    valid = F.col("reason").isNull()
    late = valid & (
        F.datediff(F.to_date(F.col("_extracted_at")), F.col("_report_date")) >= late_after_days
    )
    return t.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("record_count"),
        F.sum(F.when(~valid, F.col("_n")).otherwise(0)).cast("long").alias("invalid_count"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_count"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("long").alias("late_count"),
        F.min("_extracted_at").alias("first_extracted_at"),
        F.max("_extracted_at").alias("last_extracted_at"),
    )


def extraction_lag_days():
    """UTC calendar day of extracted_at minus report_date, in days (null without a time)."""
    return F.datediff(F.to_date(F.col("extracted_at")), F.col("report_date")).cast("int")


def late_arrival_profile(records: DataFrame) -> DataFrame:
    """Per (report_date, lag_days): records and distinct hashtags."""
    per_name = records.groupBy(
        "report_date", extraction_lag_days().alias("lag_days"), "hashtag_name"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_name.groupBy("report_date", "lag_days").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("hashtags"),
    )


def restatement_audit(records: DataFrame) -> DataFrame:
    """Hashtag days delivered with two or more distinct counter tuples (nulls equal)."""
    tuple_cols = list(schemas.UPDATE_COLUMNS)
    per_tuple = records.groupBy("hashtag_name", "report_date", *tuple_cols).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_tuple.groupBy("hashtag_name", "report_date")
        .agg(
            F.sum("_n").cast("long").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def daily_summary(latest: DataFrame) -> DataFrame:
    """Per report day of the latest records: hashtags, total views, mean rate, null views."""
    return latest.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("hashtags"),
        F.sum("views").alias("total_views"),
        F.avg(F.col("engagement_rate").cast("double")).alias("mean_rate"),
        F.count_if(F.col("views").isNull()).alias("null_views"),
    )


def with_derived_rate(latest: DataFrame) -> DataFrame:
    return latest.select(
        "*",
        derived_engagement_rate(
            F.col("likes"), F.col("shares"), F.col("comments"), F.col("views")
        ).alias("derived_rate"),
    )


def rate_mismatch(latest: DataFrame, threshold: str = "0.0100") -> DataFrame:
    """Records whose stated rate differs from the counters' rate by more than threshold."""
    d = with_derived_rate(latest)
    diff = (F.col("engagement_rate") - F.col("derived_rate")).cast("decimal(10,4)")
    return d.where(
        F.col("engagement_rate").isNotNull()
        & F.col("derived_rate").isNotNull()
        & (F.abs(F.col("engagement_rate") - F.col("derived_rate")) > F.lit(threshold).cast("decimal(10,4)"))
    ).select(
        "hashtag_name",
        "report_date",
        F.col("engagement_rate").alias("stated_rate"),
        "derived_rate",
        diff.alias("difference"),
    )


def conform_to_calendar(records: DataFrame, start=schemas.CALENDAR_START, end=schemas.CALENDAR_END) -> DataFrame:
    """Per report day: records, and whether the calendar keeps them in a fact load."""
    return records.groupBy("report_date").agg(F.count(F.lit(1)).alias("records")).select(
        "report_date", "records", in_calendar(F.col("report_date"), start, end).alias("in_calendar")
    )


def new_hashtags_per_day(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Per day: names seen for the first time that the dimension does not hold.

    Counts per (name, day) are taken first; the first day of a name and its
    records there come from one `min` over (day, count) structs.
    """
    per_day = records.groupBy("hashtag_name", "report_date").agg(F.count(F.lit(1)).alias("_n"))
    unknown = new_names(per_day, dim)
    first = unknown.groupBy("hashtag_name").agg(F.min(F.struct("report_date", "_n")).alias("_f"))
    return first.groupBy(F.col("_f.report_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("new_hashtags"),
        F.sum("_f._n").cast("long").alias("new_records"),
    )


def table_counts(tables) -> DataFrame:
    """One row per (table_name, frame): its row count; an empty table gives 0."""
    parts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, frame in tables
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def name_collisions(names: DataFrame, normalize) -> DataFrame:
    """Normal forms shared by two or more distinct exact names, with the names sorted.

    `names` has one column `hashtag_name`; `normalize` maps a name Column to its form.
    Names are made distinct before the (Python) normalisation runs.
    """
    distinct = names.where(F.col("hashtag_name").isNotNull()).distinct()
    folded = distinct.select("hashtag_name", normalize(F.col("hashtag_name")).alias("normalized_name"))
    return (
        folded.groupBy("normalized_name")
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.sort_array(F.collect_list("hashtag_name")).alias("names"),
        )
        .where(F.col("name_count") >= 2)
    )


def quarantine_by_batch(quarantined: DataFrame) -> DataFrame:
    """Per landed batch and reason: the quarantined records, to spot an extractor
    that starts sending broken names or dates."""
    return quarantined.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("records"))
