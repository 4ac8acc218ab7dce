"""Typing and quarantine of landed extractor records.

A landed record carries text dates and times and a binary-float rate. `typed`
adds the parsed columns and the first rule a record breaks; `ingest` keeps the
valid records in the shape staging rows are built from, `quarantine` sets the
others aside with their reason. Together they partition the feed: every record
lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.dates import parse_instant_utc, parse_report_date, report_date_spellings

REASON_NULL_HASHTAG = "null_hashtag"
REASON_TOO_LONG = "hashtag_too_long"
REASON_BAD_DATE = "bad_report_date"

RECORD_COLUMNS = [f.name for f in schemas.RECORD.fields]


def typed_rate(rate: Column) -> Column:
    """The source's binary-float rate as decimal(10,4), half away from zero.

    Spark converts a double to decimal through its shortest decimal text, so
    0.12345 becomes 0.1235. A value too wide for decimal(10,4) is null.
    """
    return rate.try_cast(schemas.RATE)


def rejection_reason(feed: DataFrame) -> Column:
    """The first rule a raw record breaks, or null for a valid record."""
    hashtag = F.col("hashtag")
    return (
        F.when(hashtag.isNull(), F.lit(REASON_NULL_HASHTAG))
        .when(F.char_length(hashtag) > schemas.NAME_WIDTH, F.lit(REASON_TOO_LONG))
        .when(parse_report_date(F.col("report_date")).isNull(), F.lit(REASON_BAD_DATE))
    )


def typed(feed: DataFrame) -> DataFrame:
    """Raw records with the typed columns added under `_`-prefixed names and `reason`."""
    return feed.select(
        "*",
        parse_report_date(F.col("report_date")).alias("_report_date"),
        typed_rate(F.col("engagement_rate")).alias("_engagement_rate"),
        parse_instant_utc(F.col("extracted_at")).alias("_extracted_at"),
        rejection_reason(feed).alias("reason"),
    )


def _as_record(typed_feed: DataFrame) -> DataFrame:
    return typed_feed.select(
        "batch_id",
        F.col("hashtag").alias("hashtag_name"),
        F.col("_report_date").alias("report_date"),
        *schemas.METRICS,
        F.col("_engagement_rate").alias("engagement_rate"),
        F.col("_extracted_at").alias("extracted_at"),
    )


def ingest(feed: DataFrame) -> DataFrame:
    """Valid landed records typed as staging rows; repeats are kept.

    Valid: hashtag not null and at most 255 code points, report_date a real
    `Y-M-D` date of any year. The name is kept exactly as delivered. Counters are
    copied, the rate rounded to 4 places, extracted_at turned into UTC wall time
    (null when unreadable).
    """
    return _as_record(typed(feed).where(F.col("reason").isNull()))


def of_days(feed: DataFrame, days) -> DataFrame:
    """Raw records of the given report days, in every spelling `parse_report_date` reads."""
    return feed.where(F.col("report_date").isin(sorted({s for day in days for s in report_date_spellings(day)})))


def ingest_days(feed: DataFrame, days) -> DataFrame:
    """`ingest` restricted to records of the given report days.

    The day filter runs on the raw text first (every spelling of each day), so
    the scan can skip other days and only the kept records are parsed.
    """
    return ingest(of_days(feed, days))


def quarantine(feed: DataFrame) -> DataFrame:
    """Records that cannot be staged, with the raw values and the first rule broken."""
    return (
        typed(feed)
        .where(F.col("reason").isNotNull())
        .select("batch_id", "hashtag", "report_date", "views", "extracted_at", "reason")
    )


def write_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Write the feed's quarantined records to a new folder and return them as written."""
    quarantine(feed).write.parquet(path)
    return feed.sparkSession.read.parquet(path)


def day_frame(feed: DataFrame) -> DataFrame:
    """Records with a valid report_date, typed, whatever their hashtag.

    Quality checks count over this frame, so null and over-long names are kept.
    """
    return _as_record(typed(feed).where(F.col("_report_date").isNotNull()))
