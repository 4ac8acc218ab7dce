"""Plan shape: day filters reach the scan, and report plans stay in the JVM."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagmart.plans import from_tables as ft
from tagmart.sources.warehouse import FACTS

JVM_ONLY = [
    "top_hashtags", "week_over_week", "engagement_trend", "dq_report", "dedupe_latest_records",
    "daily_rank", "batch_summary", "completeness", "category_leaders", "hashtag_lifetime_stats",
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JVM_ONLY)
def test_report_plans_have_no_python_udf(spark, sf0001, capsys, name):
    text = plan_text(getattr(ft, name)(spark, sf0001), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_snapshot_day_scan_pushes_the_day_filter(spark, sf0001, capsys):
    text = plan_text(ft.scan_day(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(date_id), EqualTo(date_id,2024-03-05)]" in text


def test_warehouse_day_scan_prunes_partitions(spark, sf0001, capsys):
    wh = ft.snapshot_warehouse(spark, sf0001)
    text = plan_text(wh.read(FACTS).where(F.col("date_id") == dt.date(2024, 3, 5)), capsys)
    assert "PartitionFilters: [isnotnull(date_id" in text and "2024-03-05" in text


def test_feed_scan_reads_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(ft.heavy_hitter_hashtags(spark, sf0001), capsys)
    assert "ReadSchema: struct<hashtag:string>" in text
