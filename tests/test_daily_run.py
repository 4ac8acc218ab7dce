"""End-to-end daily runs on a freshly initialised warehouse with made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.plans import jobs
from tagmart.session import new_work_dir
from tagmart.sources import feed
from tagmart.sources.warehouse import CALENDAR, FACTS, HASHTAGS, RANKING, STAGING, Warehouse

DAY = dt.date(2024, 1, 15)
RUN_TS = dt.datetime(2024, 1, 16, 1, 0, 0)


def catalog(spark):
    # A made-up three-hashtag catalog.
    return spark.createDataFrame(
        [("#tech", "Technology", 1), ("#ai", "Technology", 2), ("#food", "Lifestyle", 3)], schemas.CATALOG
    )


def landed(spark, rows):
    # Made-up extractor records for one day: (hashtag, views, likes, shares, comments, rate).
    return feed.ingest(spark.createDataFrame(
        [(1, h, "2024-01-15", v, lk, sh, c, r, "2024-01-16T00:30:00+00:00") for h, v, lk, sh, c, r in rows],
        schemas.FEED,
    ))


def counts(wh):
    return {t: wh.count(t) for t in (STAGING, HASHTAGS, CALENDAR, FACTS, RANKING)}


def test_clean_day_then_rerun(spark):
    wh = Warehouse(spark, new_work_dir(spark, "daily-test"))
    jobs.init_warehouse(wh, catalog(spark), RUN_TS)
    first = [
        ("#tech", 1000, 100, 20, 5, 0.125), ("#ai", 1000, 80, 15, 5, 0.1), ("#food", 800, 40, 8, 4, 0.065),
        ("#Tech", 320, 7, 2, 1, 0.0313), ("#newtag", 0, 0, 0, 0, None),
    ]
    jobs.run_daily(wh, landed(spark, first), catalog(spark), DAY, RUN_TS)
    assert counts(wh) == {STAGING: 5, HASHTAGS: 5, CALENDAR: 4018, FACTS: 5, RANKING: 5}
    out = {r["hashtag_name"]: r for r in jobs.daily_output(wh, DAY, True).collect()}
    assert {n: (r["category"], r["rank_by_views"]) for n, r in out.items()} == {
        "#tech": ("Technology", 1), "#ai": ("Technology", 1), "#food": ("Lifestyle", 3),
        "#Tech": ("General", 4), "#newtag": ("General", 5),
    }
    assert out["#food"]["engagement_rate"] == Decimal("0.0650") and out["#newtag"]["engagement_rate"] is None
    ids = {r["hashtag_name"]: r["hashtag_id"] for r in wh.read(HASHTAGS).collect()}
    assert (ids["#tech"], ids["#ai"], ids["#food"]) == (1, 2, 3) and {ids["#Tech"], ids["#newtag"]} == {4, 5}
    before = {r["hashtag_id"]: r for r in wh.read(FACTS).collect()}

    second = [("#food", 800, 40, 8, 4, 0.065), ("#tech", 500, None, 20, 5, 0.125)]
    jobs.run_daily(wh, landed(spark, second), catalog(spark), DAY, dt.datetime(2024, 1, 17))
    assert wh.count(STAGING) == 2 and wh.count(FACTS) == 5
    after = {r["hashtag_id"]: r for r in wh.read(FACTS).collect()}
    tech = after[1]
    assert (tech["views"], tech["likes"]) == (500, None)
    assert (tech["fact_id"], tech["created_at"]) == (before[1]["fact_id"], before[1]["created_at"])
    ranks = {r["hashtag_name"]: r["rank_by_views"] for r in jobs.daily_output(wh, DAY, True).collect()}
    assert ranks == {"#ai": 1, "#food": 2, "#tech": 3, "#Tech": 4, "#newtag": 5}
    assert wh.read(FACTS).where(F.col("date_id") != DAY).count() == 0
