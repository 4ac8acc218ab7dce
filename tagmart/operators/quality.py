"""Data-quality checks, the quality gate, and constraint violation finders.

Record checks run over a day frame (records with a valid report day) in a single
aggregation: every check is a `count_if` in one `groupBy(report_date)`, so the
input is scanned once however many checks there are. The result per day is tiny,
and only that is ever brought to the Spark driver, to raise a gate failure.

Plain Parquet files do not enforce NOT NULL, UNIQUE, CHECK, REFERENCES or VARCHAR
widths, so each constraint becomes a finder that returns the violating rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.dates import as_date
from tagmart.functions.metrics import round_ratio
from tagmart.operators.dimensions import date_series, in_calendar

# Record checks in gate order: name, predicate counted per day.
RECORD_CHECKS = (
    ("null_hashtag", lambda: F.col("hashtag_name").isNull()),
    ("null_views", lambda: F.col("views").isNull()),
    ("negative_views", lambda: F.col("views") < 0),
    ("negative_engagement", lambda: F.col("engagement_rate") < 0),
)
MIN_RECORDS = "min_records"
CHECK_ORDER = [name for name, _ in RECORD_CHECKS] + [MIN_RECORDS]


class QualityGateError(RuntimeError):
    """A day failed a quality check; carries the check name and observed value."""

    def __init__(self, report_date, check_name: str, observed: int, detail: str = ""):
        self.report_date = report_date
        self.check_name = check_name
        self.observed = observed
        super().__init__(
            f"quality check failed for {report_date}: {check_name} = {observed}{detail}"
        )


def check_counts(day_frame: DataFrame) -> DataFrame:
    """Per report_date: one column per record check plus `records`, in one pass."""
    return day_frame.groupBy("report_date").agg(
        *[F.count_if(pred()).alias(name) for name, pred in RECORD_CHECKS],
        F.count(F.lit(1)).alias("records"),
    )


def single_check(day_frame: DataFrame, check_name: str) -> DataFrame:
    """One record check per report day present: observed count and passed flag."""
    predicate = dict(RECORD_CHECKS)[check_name]()
    return day_frame.groupBy("report_date").agg(
        F.count_if(predicate).alias("observed")
    ).select("report_date", "observed", (F.col("observed") == 0).alias("passed"))


def _requested_counts(spark: SparkSession, day_frame: DataFrame, start, end) -> DataFrame:
    """check_counts for every date of [start, end], zero-filled for empty days."""
    days = date_series(spark, start, end, "report_date")
    counts = check_counts(
        day_frame.where(F.col("report_date").between(as_date(start), as_date(end)))
    )
    joined = days.join(counts, "report_date", "left")
    return joined.select(
        "report_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CHECK_ORDER[:-1]],
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
    )


def min_records_check(
    spark: SparkSession, day_frame: DataFrame, start, end, min_records: int = 1
) -> DataFrame:
    """Each requested day has at least `min_records` rows; an empty day counts 0."""
    counts = _requested_counts(spark, day_frame, start, end)
    return counts.select(
        "report_date",
        F.col("records").alias("observed"),
        (F.col("records") >= min_records).alias("passed"),
    )


def quality_report(
    spark: SparkSession, day_frame: DataFrame, start, end, min_records: int = 1
) -> DataFrame:
    """Five checks for every day of [start, end] with the day's first failure.

    One row per (report_date, check_name) with check_order, observed, passed and
    gate_failure: the failed check with the lowest order for that day, or null.
    """
    counts = _requested_counts(spark, day_frame, start, end)
    passed = {name: F.col(name) == 0 for name in CHECK_ORDER[:-1]}
    passed[MIN_RECORDS] = F.col("records") >= min_records
    failure = F.lit(None).cast("string")
    for name in reversed(CHECK_ORDER):
        failure = F.when(~passed[name], F.lit(name)).otherwise(failure)
    observed = {name: F.col(name) for name in CHECK_ORDER[:-1]}
    observed[MIN_RECORDS] = F.col("records")
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.lit(i + 1).alias("check_order"),
                observed[name].alias("observed"),
                passed[name].alias("passed"),
            )
            for i, name in enumerate(CHECK_ORDER)
        ]
    )
    return counts.select(
        "report_date", F.inline(checks), failure.alias("gate_failure")
    )


def failed_days(report: DataFrame) -> DataFrame:
    """(report_date, gate_failure, observed) of the days a quality report fails."""
    return report.where(
        F.col("gate_failure").isNotNull() & (F.col("check_name") == F.col("gate_failure"))
    ).select("report_date", "gate_failure", "observed")


def assert_gate(report: DataFrame) -> None:
    """Raise QualityGateError for the first failing day, naming its first failed check."""
    rows = failed_days(report).orderBy("report_date").limit(1).collect()
    if rows:
        row = rows[0]
        raise QualityGateError(row["report_date"], row["gate_failure"], row["observed"])


# ----------------------------------------------------------------- constraints


def _key_text(column: Column) -> Column:
    """A key part as text: dates YYYY-MM-DD, integers in decimal, names exactly."""
    return column.cast("string")


def violations_not_null(tables: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Rows whose required columns are null.

    `tables` holds (table_name, frame, row id column, required columns).
    One output row per (table, row, null column).
    """
    parts = []
    for table_name, frame, row_id, required in tables:
        for column in required:
            parts.append(
                frame.where(F.col(column).isNull()).select(
                    F.lit(table_name).alias("table_name"),
                    F.col(row_id).cast("long").alias("row_id"),
                    F.lit(column).alias("column_name"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def violations_unique(tables: Sequence[tuple[str, DataFrame, Sequence[Sequence[str]]]]) -> DataFrame:
    """Key values held by two or more rows; a key with a null part is never a repeat.

    `tables` holds (table_name, frame, keys). `key_value` joins the parts with '|'.
    """
    parts = []
    for table_name, frame, keys in tables:
        for key in keys:
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            grouped = (
                frame.where(complete)
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
            )
            parts.append(
                grouped.select(
                    F.lit(table_name).alias("table_name"),
                    F.lit(",".join(key)).alias("key_columns"),
                    F.concat_ws("|", *[_key_text(F.col(c)) for c in key]).alias("key_value"),
                    "row_count",
                )
            )
    return reduce(DataFrame.unionByName, parts)


# Fact value constraints: name and the predicate a row must not break. A null
# value passes, as SQL CHECK constraints do.
FACT_CHECKS = (
    ("views_nonnegative", lambda: F.col("views") >= 0),
    ("likes_nonnegative", lambda: F.col("likes") >= 0),
    ("shares_nonnegative", lambda: F.col("shares") >= 0),
    ("comments_nonnegative", lambda: F.col("comments") >= 0),
    ("rate_in_range", lambda: F.col("engagement_rate").between(0, 1)),
)


def broken_constraints(checks=FACT_CHECKS) -> Column:
    """Array of the names of the constraints a row breaks (empty when none)."""
    return F.filter(
        F.array(*[F.when(~pred(), F.lit(name)) for name, pred in checks]),
        lambda x: x.isNotNull(),
    )


def violations_check(facts: DataFrame, checks=FACT_CHECKS) -> DataFrame:
    """One row per (fact row, failed constraint) with fact_id, date_id and hashtag_id."""
    return facts.select(
        "fact_id",
        F.explode(broken_constraints(checks)).alias("constraint_name"),
        "date_id",
        "hashtag_id",
    )


def violations_foreign_key(
    facts: DataFrame, dim: DataFrame, start=schemas.CALENDAR_START, end=schemas.CALENDAR_END
) -> DataFrame:
    """Facts pointing at a hashtag missing from the dimension or a day off the calendar.

    Null references are not reported here (see violations_not_null).
    """
    ids = dim.select(F.col("hashtag_id").alias("_id"))
    with_id = facts.where(F.col("hashtag_id").isNotNull())
    missing_hashtag = with_id.join(ids, with_id["hashtag_id"] == ids["_id"], "left_anti").select(
        "fact_id",
        F.lit("hashtag_id").alias("column_name"),
        F.col("hashtag_id").cast("string").alias("missing_value"),
    )
    missing_date = facts.where(
        F.col("date_id").isNotNull() & ~in_calendar(F.col("date_id"), start, end)
    ).select(
        "fact_id",
        F.lit("date_id").alias("column_name"),
        F.date_format("date_id", "yyyy-MM-dd").alias("missing_value"),
    )
    return missing_hashtag.unionByName(missing_date)


def violations_width(columns: Sequence[tuple[str, DataFrame, str, int]]) -> DataFrame:
    """Distinct text values longer than their declared width, in code points.

    `columns` holds (table_name, frame, column, limit).
    """
    parts = []
    for table_name, frame, column, limit in columns:
        parts.append(
            frame.where(F.char_length(F.col(column)) > limit)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                F.char_length("value").cast("int").alias("value_length"),
                "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def feed_rates(feed: DataFrame) -> DataFrame:
    """Raw feed records with each of their rates: rate_kind, rate (before rounding) and too_wide.

    'stated' is the source's rate, 'derived' that of the record's own counters (null
    when views are missing or 0 or another counter is missing). A rate is too wide
    when it is not a finite number or doesn't fit the rate column once rounded.
    """
    wide = "decimal(38,0)"
    interactions = F.col("likes").cast(wide) + F.col("shares").cast(wide) + F.col("comments").cast(wide)
    views = F.when(F.col("views") != 0, F.col("views"))
    fits = round_ratio(interactions, views, 4).try_cast(schemas.RATE)
    rates = [
        ("stated", F.col("engagement_rate"), F.col("engagement_rate").try_cast(schemas.RATE)),
        ("derived", interactions.cast("double") / views.cast("double"), fits),
    ]
    kinds = [
        F.struct(F.lit(kind).alias("rate_kind"), rate.alias("rate"), (rate.isNotNull() & fitting.isNull()).alias("too_wide"))
        for kind, rate, fitting in rates
    ]
    return feed.select("*", F.inline(F.array(*kinds)))


def rate_width_summary(rates: DataFrame) -> DataFrame:
    """Per rate_kind of feed_rates: records with a rate, those too wide, and the finite extremes. Always two rows."""
    finite = F.when(~F.isnan("rate") & (F.abs("rate") != float("inf")), F.col("rate"))
    found = rates.groupBy("rate_kind").agg(
        F.count("rate").alias("records"),
        F.count_if("too_wide").alias("too_wide"),
        F.min(finite).alias("least_rate"),
        F.max(finite).alias("greatest_rate"),
    )
    kinds = rates.sparkSession.range(1).select(F.explode(F.array(F.lit("stated"), F.lit("derived"))).alias("rate_kind"))
    return kinds.join(found, "rate_kind", "left").fillna(0, ["records", "too_wide"])


def null_profile(tables: Sequence[tuple[str, DataFrame]], max_null_percent: float = 0.0) -> DataFrame:
    """Null share of every column of every table, one aggregation pass per table.

    An empty string or NaN is not null.
    """
    parts = []
    for table_name, frame in tables:
        columns = frame.columns
        agg = frame.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                for i, c in enumerate(columns)
            ]
        )
        parts.append(
            agg.select(F.lit(table_name).alias("table_name"), "_rows", F.inline(entries)).select(
                "table_name",
                "column_name",
                F.col("_rows").alias("row_count"),
                "null_count",
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    percent = F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("row_count"))
    return out.select(
        "*",
        percent.alias("null_percent"),
        (percent <= F.lit(float(max_null_percent))).alias("within_limit"),
    )
