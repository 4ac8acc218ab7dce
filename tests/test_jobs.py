"""Warehouse jobs on a copy of the smallest snapshot: laws and write safety."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagmart.operators import quality
from tagmart.plans import from_tables as ft
from tagmart.plans import jobs
from tagmart.session import new_work_dir
from tagmart.sources import feed, tables
from tagmart.sources.warehouse import FACTS, HASHTAGS, RANKING, STAGING, Warehouse

D = dt.date
RUN_TS = dt.datetime(2024, 5, 2)


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def wh(spark, sf0001):
    return ft.snapshot_warehouse(spark, sf0001)


def test_clear_day_removes_only_that_day(spark, wh, sf0001):
    before = tables.staging(spark, sf0001)
    jobs.clear_staging_day(wh, D(2024, 3, 5))
    jobs.clear_staging_day(wh, D(2024, 3, 5))
    jobs.clear_staging_day(wh, D(2023, 1, 1))
    assert rows(wh.read(STAGING)) == rows(before.where(F.col("report_date") != D(2024, 3, 5)))


def test_append_keeps_repeats_with_unique_ids(spark, wh, sf0001):
    before = wh.count(STAGING)
    day = feed.ingest(tables.feed(spark, sf0001)).where(F.col("report_date") == D(2024, 3, 5))
    jobs.append_staging(wh, day, RUN_TS)
    after = wh.read(STAGING)
    assert after.count() == before + day.count()
    assert after.select("id").distinct().count() == after.count()
    jobs.append_staging(wh, day.limit(0), RUN_TS)
    assert wh.count(STAGING) == before + day.count()


def test_dimension_load_is_append_only_and_idempotent(spark, wh, sf0001):
    before = tables.hashtag_dim(spark, sf0001)
    jobs.load_dim_hashtag(wh, tables.catalog(spark, sf0001), RUN_TS)
    after = wh.read(HASHTAGS)
    assert rows(after.join(before.select("hashtag_id"), "hashtag_id", "left_semi")) == rows(before)
    added = after.join(before.select("hashtag_id"), "hashtag_id", "left_anti")
    staged_new = tables.staging(spark, sf0001).select("hashtag_name").distinct().join(
        before.select("hashtag_name"), "hashtag_name", "left_anti")
    assert rows(added.select("hashtag_name")) == rows(staged_new)
    assert after.select("hashtag_id").distinct().count() == after.count()
    jobs.load_dim_hashtag(wh, tables.catalog(spark, sf0001), RUN_TS)
    assert wh.count(HASHTAGS) == after.count()


def test_fact_load_is_all_or_nothing(spark, wh):
    day = D(2024, 3, 5)
    # Made-up corrupt counter staged for one known hashtag of that day.
    staged = wh.read(STAGING).where(F.col("report_date") == day)
    bad = staged.limit(1).withColumn("comments", F.lit(-5).cast("long"))
    good = staged.join(bad.select("id"), "id", "left_anti")
    wh.replace_days(STAGING, good.unionByName(bad), [day])
    before = rows(wh.read(FACTS))
    dim_names = wh.read(HASHTAGS).select("hashtag_name")
    if bad.join(dim_names, "hashtag_name", "left_semi").count() == 0:
        pytest.skip("the altered row has no dimension hashtag")
    with pytest.raises(jobs.ConstraintError):
        jobs.load_facts(wh, [day], RUN_TS)
    assert rows(wh.read(FACTS)) == before


def test_rank_rebuild_replaces_only_its_day(spark, wh):
    jobs.rebuild_ranking(wh, [D(2024, 3, 4), D(2024, 3, 5)])
    other = rows(wh.read(RANKING).where(F.col("report_date") == D(2024, 3, 4)))
    jobs.rebuild_ranking(wh, [D(2024, 3, 5)])
    assert rows(wh.read(RANKING).where(F.col("report_date") == D(2024, 3, 4))) == other
    jobs.rebuild_ranking(wh, [D(2031, 1, 1)])
    assert wh.read(RANKING).where(F.col("report_date") == D(2031, 1, 1)).count() == 0
    # A day whose facts are gone comes out empty, and replacing it clears it.
    assert wh.read(RANKING).where(F.col("report_date") == D(2024, 3, 5)).count() > 0
    wh.clear_day(FACTS, D(2024, 3, 5))
    jobs.rebuild_ranking(wh, [D(2024, 3, 5)])
    assert wh.read(RANKING).where(F.col("report_date") == D(2024, 3, 5)).count() == 0
    assert rows(wh.read(RANKING).where(F.col("report_date") == D(2024, 3, 4))) == other


def test_daily_run_twice_gives_the_same_output(spark, sf0001):
    first = rows(ft.run_daily(spark, sf0001))
    assert first
    wh = ft.snapshot_warehouse(spark, sf0001)
    records = feed.ingest(tables.feed(spark, sf0001))
    catalog = tables.catalog(spark, sf0001)
    jobs.run_daily(wh, records, catalog, D(2024, 3, 5), RUN_TS)
    once = rows(jobs.daily_output(wh, D(2024, 3, 5), True), drop=("hashtag_id",))
    jobs.run_daily(wh, records, catalog, D(2024, 3, 5), RUN_TS)
    twice = rows(jobs.daily_output(wh, D(2024, 3, 5), True), drop=("hashtag_id",))
    assert once == twice


def test_daily_run_with_no_records_changes_nothing(spark, wh, sf0001):
    before = {t: rows(wh.read(t)) for t in (STAGING, FACTS, HASHTAGS)}
    with pytest.raises(jobs.EmptyBatchError):
        jobs.run_daily(wh, feed.ingest(tables.feed(spark, sf0001)), tables.catalog(spark, sf0001), D(2029, 1, 1), RUN_TS)
    assert {t: rows(wh.read(t)) for t in before} == before


def test_failed_gate_keeps_staged_day_and_changes_no_facts(spark, wh, sf0001):
    records = feed.ingest(tables.feed(spark, sf0001))
    day = D(2024, 3, 6)
    # Made-up null views on every record of the day.
    dirty = records.withColumn(
        "views", F.when(F.col("report_date") == day, F.lit(None).cast("long")).otherwise(F.col("views")))
    facts_before = rows(wh.read(FACTS))
    with pytest.raises(quality.QualityGateError, match="null_views"):
        jobs.run_daily(wh, dirty, tables.catalog(spark, sf0001), day, RUN_TS)
    assert wh.read(STAGING).where(F.col("report_date") == day).where(F.col("views").isNull()).count() > 0
    assert rows(wh.read(FACTS)) == facts_before


def _facts_by_name(wh, drop_ids=True):
    facts = wh.read(FACTS).join(wh.read(HASHTAGS).select("hashtag_id", "hashtag_name"), "hashtag_id", "left")
    return rows(facts, drop=("fact_id", "hashtag_id", "created_at") if drop_ids else ())


def test_backfill_equals_daily_runs(spark, sf0001):
    start, end = D(2024, 3, 3), D(2024, 3, 8)
    records = feed.ingest(tables.feed(spark, sf0001))
    catalog = tables.catalog(spark, sf0001)
    once = ft.snapshot_warehouse(spark, sf0001)
    report = jobs.backfill(once, records, catalog, start, end, RUN_TS)
    assert report.count() == 6
    daily = ft.snapshot_warehouse(spark, sf0001)
    day = start
    while day <= end:
        try:
            jobs.run_daily(daily, records, catalog, day, RUN_TS)
        except (jobs.EmptyBatchError, jobs.ConstraintError, quality.QualityGateError):
            pass
        day += dt.timedelta(days=1)
    assert _facts_by_name(once) == _facts_by_name(daily)
    rank_once = rows(once.read(RANKING), drop=("rank_id", "hashtag_id"))
    rank_daily = rows(daily.read(RANKING), drop=("rank_id", "hashtag_id"))
    assert rank_once == rank_daily
    assert rows(once.read(STAGING), drop=("id",)) == rows(daily.read(STAGING), drop=("id",))
    assert rows(once.read(HASHTAGS), drop=("hashtag_id",)) == rows(daily.read(HASHTAGS), drop=("hashtag_id",))


def test_backfill_equals_daily_runs_when_days_fail(spark, odd):
    # Every day of this range fails its gate on the odd snapshot (null views).
    start, end = D(2024, 3, 6), D(2024, 3, 8)
    records = feed.ingest(tables.feed(spark, odd))
    catalog = tables.catalog(spark, odd)
    once = ft.snapshot_warehouse(spark, odd)
    report = jobs.backfill(once, records, catalog, start, end, RUN_TS)
    daily = ft.snapshot_warehouse(spark, odd)
    day = start
    while day <= end:
        try:
            jobs.run_daily(daily, records, catalog, day, RUN_TS)
        except (jobs.EmptyBatchError, jobs.ConstraintError, quality.QualityGateError):
            pass
        day += dt.timedelta(days=1)
    assert _facts_by_name(once) == _facts_by_name(daily)
    assert rows(once.read(HASHTAGS), drop=("hashtag_id",)) == rows(daily.read(HASHTAGS), drop=("hashtag_id",))
    assert rows(once.read(STAGING), drop=("id",)) == rows(daily.read(STAGING), drop=("id",))
    assert report.where("status = 'failed'").count() + report.where("status = 'loaded'").count() == 3


def test_warehouse_init_is_repeatable(spark, sf0001):
    root = new_work_dir(spark, "init-test")
    catalog = tables.catalog(spark, sf0001)
    first = rows(jobs.init_warehouse(Warehouse(spark, root), catalog, RUN_TS))
    assert dict(first) == {"agg_hashtag_rank": 0, "dim_date": 4018, "dim_hashtag": 24,
                           "fact_hashtag_daily": 0, "stg_hashtag_raw": 0}
    wh = Warehouse(spark, root)
    wh.append(STAGING, wh.read(STAGING).limit(0))
    assert rows(jobs.init_warehouse(Warehouse(spark, root), catalog, RUN_TS)) == first
    reset = dict(rows(jobs.init_warehouse(Warehouse(spark, root), catalog, RUN_TS, reset=True)))
    assert reset["dim_date"] == 4018 and reset["dim_hashtag"] == 24


def test_upsert_rejects_repeated_keys(spark, wh, sf0001):
    records = feed.ingest(tables.feed(spark, sf0001)).where(F.col("report_date") == D(2024, 3, 5))
    before = rows(wh.read(STAGING))
    with pytest.raises(jobs.DuplicateKeyError):
        jobs.upsert_staging(wh, records.unionByName(records), RUN_TS)
    assert rows(wh.read(STAGING)) == before
