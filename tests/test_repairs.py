"""Constraints enforced on write, merged hashtags, forecasts, rate widths, quarantine and reserved ids."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.names import normalize_name_text
from tagmart.operators import merge, quality, trends
from tagmart.plans import from_tables as ft
from tagmart.plans import jobs
from tagmart.session import new_work_dir
from tagmart.sources import tables, warehouse


def test_enforced_constraints_hold(spark, odd):
    """One valid row of each key stays, both tables are written, and a second run rejects nothing."""
    wh = ft.snapshot_warehouse(spark, odd, (warehouse.HASHTAGS,))
    facts = tables.facts(spark, odd)
    rejected = jobs.enforce_constraints(wh, facts)
    kept = wh.read(warehouse.FACTS)
    assert rejected.count() == wh.saved(jobs.REJECTED_FACTS).count() > 0
    assert kept.count() + rejected.count() == facts.count()
    keys = {(r["date_id"], r["hashtag_id"]) for r in kept.select("date_id", "hashtag_id").collect()}
    assert len(keys) == kept.count()
    lost = rejected.where("rejected_for = 'repeated_key'").select("date_id", "hashtag_id").collect()
    assert lost and {tuple(r) for r in lost} <= keys
    assert jobs.enforce_constraints(wh, jobs.checkpointed(kept)).count() == 0
    assert wh.read(warehouse.FACTS).count() == len(keys)


def test_merged_variants_equal_plain_python(spark, odd):
    wh = ft.snapshot_warehouse(spark, odd, (warehouse.HASHTAGS,))
    jobs.enforce_constraints(wh, tables.facts(spark, odd))
    before = [r.asDict() for r in wh.read(warehouse.FACTS).collect()]
    names = {r["hashtag_id"]: normalize_name_text(r["hashtag_name"]) for r in wh.read(warehouse.HASHTAGS).collect()}
    least = {}
    for hashtag_id, name in names.items():
        least[name] = min(hashtag_id, least.get(name, hashtag_id))
    groups = defaultdict(list)
    for row in before:
        groups[row["date_id"], least[names[row["hashtag_id"]]]].append(row)
    expected = {}
    for key, rows in groups.items():
        first = min(rows, key=lambda r: r["fact_id"])
        sums = [sum(v) if (v := [r[c] for r in rows if r[c] is not None]) else None for c in schemas.METRICS]
        rates = [r["engagement_rate"] for r in rows if r["engagement_rate"] is not None]
        rate = (sum(rates) / len(rates)).quantize(Decimal("0.0001"), ROUND_HALF_UP) if rates else None
        expected[key] = (first["fact_id"], first["created_at"], *sums, rate)
    days = jobs.merge_variants(wh)
    columns = ["fact_id", "created_at", *schemas.METRICS, "engagement_rate"]
    found = {(r["date_id"], r["hashtag_id"]): tuple(r[c] for c in columns) for r in wh.read(warehouse.FACTS).collect()}
    assert found == expected and len(found) < len(before)
    assert wh.days(warehouse.RANKING) == days
    assert wh.saved(jobs.MERGED_HASHTAGS).count() == len(names) - len(least)
    assert jobs.merge_variants(wh) == []


def test_forecast_beats_the_latest_value(spark, sf001):
    facts, dim = tables.facts(spark, sf001), tables.hashtag_dim(spark, sf001)
    as_of = dt.date(2024, 3, 2)
    found = {(r["hashtag_id"], r["date_id"]): r["forecast_views"] for r in trends.forecast_views(facts, dim, as_of).collect()}
    later_changed = facts.withColumn("views", F.when(F.col("date_id") > as_of, 7).otherwise(F.col("views")))
    assert found == {(r["hashtag_id"], r["date_id"]): r["forecast_views"] for r in trends.forecast_views(later_changed, dim, as_of).collect()}
    daily = {(r["hashtag_id"], r["date_id"]): r["views"] for r in trends.daily_views(facts.where("views >= 0"), dim).collect()}
    latest = {h: (d, v) for (h, d), v in sorted(daily.items(), key=lambda x: x[0][1]) if d <= as_of}
    error = naive = 0.0
    for (hashtag, day), forecast in found.items():
        assert forecast >= 0 and math.isfinite(forecast)
        if (hashtag, day) in daily:
            actual = math.log1p(daily[hashtag, day])
            error += abs(math.log1p(forecast) - actual)
            naive += abs(math.log1p(latest[hashtag][1]) - actual)
    assert error <= 0.95 * naive
    assert len(found) == 7 * len({h for h, _ in found})


def test_rates_at_the_edge_of_the_column(spark):
    """Made-up records: rates just below a million and from there on, NaN and infinity, and counters that give such rates."""
    stated = [999999.9999, 999999.99994, 999999.99996, 1_000_000.0, -1_000_000.0, math.nan, math.inf, None, 0.5]
    rows = [(1, "#a", "2024-03-01", 1, 999_999, 0, 0, rate, None) for rate in stated]
    rows += [(1, "#a", "2024-03-01", 1, 999_999, 1, 0, None, None), (1, "#a", "2024-03-01", 0, 1, 1, 1, None, None)]
    rates = quality.feed_rates(spark.createDataFrame(rows, schemas.FEED))
    found = {r["rate_kind"]: tuple(r)[1:] for r in quality.rate_width_summary(rates).collect()}
    assert found == {"stated": (8, 5, -1_000_000.0, 1_000_000.0), "derived": (10, 1, 999_999.0, 1_000_000.0)}
    none = quality.rate_width_summary(quality.feed_rates(spark.createDataFrame([], schemas.FEED))).collect()
    assert sorted(map(tuple, none)) == [("derived", 0, 0, None, None), ("stated", 0, 0, None, None)]


def test_valid_and_quarantined_records_make_up_the_feed(spark, odd):
    path = new_work_dir(spark, "test-quarantine")
    valid = ft.ingest_records(spark, odd, path)
    set_aside = spark.read.parquet(path)
    assert set_aside.where("reason IS NULL").count() == 0 < set_aside.count()
    assert valid.count() + set_aside.count() == tables.feed(spark, odd).count()


def test_reserved_ids_are_never_given_twice(spark, odd):
    wh = ft.snapshot_warehouse(spark, odd, (warehouse.HASHTAGS,))
    highest = merge.max_id(wh.read(warehouse.HASHTAGS), "hashtag_id")
    assert wh.reserve_ids(warehouse.HASHTAGS, 5) == highest
    assert wh.reserve_ids(warehouse.HASHTAGS, 1) == highest + 5
    again = warehouse.Warehouse(spark, wh.root, wh.database)
    assert again.last_id(warehouse.HASHTAGS) == highest + 6
    assert again.last_id(warehouse.STAGING) == 0
