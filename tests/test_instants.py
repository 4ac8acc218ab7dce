"""ISO-8601 instants in every layout, and means that differ late in their decimals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagmart.functions.dates import parse_instant_utc, parse_report_date
from tagmart.plans.reports import overview_kpis

INSTANTS = {
    "2024-03-05T01:00:00Z": dt.datetime(2024, 3, 5, 1),
    "2024-03-05 01:00": dt.datetime(2024, 3, 5, 1),
    "2024-03-05T01:00:00.1234567Z": dt.datetime(2024, 3, 5, 1, 0, 0, 123456),
    "2024-03-05T01:00:00.123456789+00:00": dt.datetime(2024, 3, 5, 1, 0, 0, 123456),
    "2024-03-05T08:30:00+0730": dt.datetime(2024, 3, 5, 1),
    "2024-03-05T08:00:00+07": dt.datetime(2024, 3, 5, 1),
    "2024-03-04T20:00:00.5-05:00": dt.datetime(2024, 3, 5, 1, 0, 0, 500000),
    "20240305T010000Z": dt.datetime(2024, 3, 5, 1),
    "20240305T0800+07": dt.datetime(2024, 3, 5, 1),
    "2024-02-30T01:00:00Z": None,
    "2024-03-05": None,
    "yesterday": None,
}


def test_instants(spark):
    rows = spark.createDataFrame([(text,) for text in INSTANTS], "text string")
    found = rows.select("text", parse_instant_utc(F.col("text")).alias("at")).collect()
    assert {row["text"]: row["at"] for row in found} == INSTANTS


def test_a_report_date_is_the_whole_text(spark):
    rows = spark.createDataFrame([("2024-3-5",), ("2024-3-5\n",), ("2024-02-30",)], "text string")
    found = [row[0] for row in rows.select(parse_report_date(F.col("text"))).collect()]
    assert found == [dt.date(2024, 3, 5), None, None]


def test_overview_tells_close_means_apart(spark):
    dim = spark.createDataFrame([(1, "#a", "x"), (2, "#b", "x")], "hashtag_id long, hashtag_name string, category string")
    # One rate is 0.0001 higher in each: 1/12 of it is more than 1/13.
    facts = [(2, dt.date(2024, 1, day), 1, "0.5001" if day == 1 else "0.5000") for day in range(1, 13)]
    facts += [(1, dt.date(2024, 1, day), 1, "0.5001" if day == 1 else "0.5000") for day in range(1, 14)]
    frame = spark.createDataFrame(facts, "hashtag_id long, date_id date, views long, rate string")
    frame = frame.withColumn("engagement_rate", F.col("rate").cast("decimal(10,4)"))
    assert overview_kpis(frame, dim, "2024-01-01", "2024-01-31").first()["top_by_engagement"] == "#b"
