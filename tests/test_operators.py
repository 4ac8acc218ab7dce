"""Golden cases for the operators, on small frames built in the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.metrics import derived_engagement_rate, growth_percent, stable_key_hash
from tagmart.functions.names import normalize_name_text
from tagmart.operators import dimensions, merge, quality
from tagmart.plans import reports
from tagmart.sources import feed

D = dt.date
RAW_COLS = [f.name for f in schemas.FEED.fields]


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED)


def test_ingest_types_and_quarantines(spark):
    # Made-up landed records, some deliberately broken (bad dates, unreadable times).
    rows = [
        (1, "#ai", "2024-3-5", 10, 1, 1, 1, 0.12345, "2024-03-05T07:30:00.5+07:00"),
        (1, "#ai", "2024-03-05", 10, 1, 1, 1, None, "2024-03-05T00:00:01Z"),
        (1, None, "2024-03-05", 1, 1, 1, 1, 0.1, None),
        (1, "#" + "x" * 255, "2024-03-05", 1, 1, 1, 1, 0.1, None),
        (1, "#ok", "2024-02-30", 1, 1, 1, 1, 0.1, None),
        (1, "#ok", " 2024-03-05", 1, 1, 1, 1, 0.1, None),
        (1, "#ok", "2024-3-5T00:00", 1, 1, 1, 1, 0.1, ""),
        (2, "#old", "2019-12-31", -1, None, 1, -5, 1.5, "garbage"),
    ]
    df = feed_frame(spark, rows)
    good = feed.ingest(df).orderBy("batch_id", "extracted_at").collect()
    bad = feed.quarantine(df).collect()
    assert len(good) + len(bad) == len(rows)
    assert [r["reason"] for r in bad].count("bad_report_date") == 3
    assert {r["reason"] for r in bad} == {"null_hashtag", "hashtag_too_long", "bad_report_date"}
    first = [r for r in good if r["engagement_rate"] == Decimal("0.1235")][0]
    assert first["report_date"] == D(2024, 3, 5)
    assert first["extracted_at"] == dt.datetime(2024, 3, 5, 0, 30, 0, 500000)
    old = [r for r in good if r["hashtag_name"] == "#old"][0]
    assert old["extracted_at"] is None and old["report_date"] == D(2019, 12, 31)


def test_exact_rates_and_growth(spark):
    df = spark.createDataFrame(
        [(1, 0, 0, 32), (1, 1, 1, 3), (None, 1, 1, 3), (1, 1, 1, 0), (-7, 0, 0, 2), (2, 0, 0, -4)],
        "likes long, shares long, comments long, views long",
    )
    rates = [
        r[0]
        for r in df.select(
            derived_engagement_rate(F.col("likes"), F.col("shares"), F.col("comments"), F.col("views"))
        ).collect()
    ]
    assert rates == [Decimal("0.0313"), Decimal("1.0000"), None, None, Decimal("-3.5000"), Decimal("-0.5000")]
    g = spark.createDataFrame([(275, 150), (801, 800), (799, 800), (10, 0), (10, None), (None, 5)], "c long, p long")
    out = [r[0] for r in g.select(growth_percent(F.col("c"), F.col("p"))).collect()]
    assert out == [Decimal("83.33"), Decimal("0.13"), Decimal("-0.13"), None, None, None]


def test_stable_key_hash_matches_md5(spark):
    names = ["#ai", "\uff03TrendWave", " #homecafe", "#streetbites\u200b", "é"]
    df = spark.createDataFrame([(n, D(2024, 3, 5)) for n in names], "n string, d date")
    got = {r["n"]: r["h"] for r in df.select("n", stable_key_hash(F.col("n"), F.col("d")).alias("h")).collect()}
    for n in names:
        digest = hashlib.md5(f"{n}_2024-03-05".encode("utf-8")).digest()
        assert got[n] == int.from_bytes(digest, "big") % 100_000_000


def test_name_normal_form():
    assert normalize_name_text(" #TrendWave ") == "#trendwave"
    assert normalize_name_text("\uff03trendwave") == "#trendwave"
    assert normalize_name_text("#streetbites\u200b") == "#streetbites"
    assert normalize_name_text("#café") == unicodedata.normalize("NFKC", "#café")
    assert normalize_name_text(None) is None


def test_calendar_edges(spark):
    cal = dimensions.calendar(spark)
    assert cal.count() == 4018
    assert cal.where("is_weekend").count() == 1148
    rows = {r["date_id"]: r for r in cal.where(F.col("date_id").isin(
        [D(2020, 1, 1), D(2020, 2, 29), D(2021, 1, 3), D(2024, 12, 30), D(2030, 12, 31)])).collect()}
    assert (rows[D(2020, 1, 1)]["week_of_year"], rows[D(2020, 1, 1)]["day_of_week"]) == (1, 3)
    assert (rows[D(2020, 2, 29)]["week_of_year"], rows[D(2020, 2, 29)]["is_weekend"]) == (9, True)
    assert (rows[D(2021, 1, 3)]["year"], rows[D(2021, 1, 3)]["week_of_year"], rows[D(2021, 1, 3)]["day_of_week"]) == (2021, 53, 0)
    assert (rows[D(2024, 12, 30)]["quarter"], rows[D(2024, 12, 30)]["week_of_year"]) == (4, 1)
    assert rows[D(2030, 12, 31)]["day_of_week"] == 2


def test_quality_gate_on_dirty_day(spark):
    # A made-up dirty day: one record for each check, plus a repeated key.
    rows = [
        (None, 10, 0, Decimal("0.1")), ("#ai", None, 0, Decimal("0.1")), ("#food", -5, 0, Decimal("0.1")),
        ("#music", 10, 0, Decimal("-0.1")), ("#dance", 10, -25, Decimal("0.1")), ("#comedy", 10, 0, Decimal("1.5")),
        ("#tech", 10, 0, None), ("#tech", 20, 0, Decimal("1.0")),
    ]
    day = spark.createDataFrame(rows, "hashtag_name string, views long, comments long, engagement_rate decimal(10,4)")
    day = day.select("*", F.lit(D(2024, 1, 15)).alias("report_date"))
    report = quality.quality_report(spark, day, D(2024, 1, 15), D(2024, 1, 16))
    got = {(r["report_date"], r["check_name"]): (r["observed"], r["passed"], r["gate_failure"]) for r in report.collect()}
    assert got[(D(2024, 1, 15), "null_hashtag")] == (1, False, "null_hashtag")
    assert got[(D(2024, 1, 15), "negative_engagement")] == (1, False, "null_hashtag")
    assert got[(D(2024, 1, 15), "min_records")] == (8, True, "null_hashtag")
    assert got[(D(2024, 1, 16), "min_records")] == (0, False, "min_records")
    assert got[(D(2024, 1, 16), "null_views")] == (0, True, "min_records")
    with pytest.raises(quality.QualityGateError, match="null_hashtag = 1"):
        quality.assert_gate(report)
    fact_rows = day.select(F.lit(1).cast("long").alias("fact_id"), "views", F.lit(0).cast("long").alias("likes"),
                           F.lit(0).cast("long").alias("shares"), "comments", "engagement_rate",
                           F.lit(None).cast("date").alias("date_id"), F.lit(None).cast("long").alias("hashtag_id"))
    assert quality.violations_check(fact_rows).count() == 4


def test_week_over_week_windows(spark):
    rows = [
        (1, D(2023, 12, 31), 999), (1, D(2024, 1, 1), 100), (1, D(2024, 1, 8), 50), (1, D(2024, 1, 15), 200),
        (1, D(2024, 1, 16), 25), (2, D(2024, 1, 3), 800), (2, D(2024, 1, 10), 801), (3, D(2024, 1, 3), 800),
        (3, D(2024, 1, 10), 799), (4, D(2024, 1, 3), 0), (4, D(2024, 1, 10), 10), (5, D(2024, 1, 10), 10),
        (6, D(2024, 1, 3), 10),
    ]
    f = spark.createDataFrame(rows, "hashtag_id long, date_id date, views long")
    dim = spark.createDataFrame(
        [(1, "#tech"), (2, "#ai"), (3, "#food"), (4, "#music"), (5, "#dance"), (6, "#travel")],
        "hashtag_id long, hashtag_name string")
    out = reports.week_over_week(f, dim, D(2024, 1, 15)).collect()
    got = {r["hashtag_name"]: (r["current_week"], r["previous_week"], r["growth_percent"]) for r in out}
    assert got == {
        "#tech": (275, 150, Decimal("83.33")), "#ai": (801, 800, Decimal("0.13")),
        "#food": (799, 800, Decimal("-0.13")), "#music": (10, 0, None), "#dance": (10, None, None),
    }
    assert [r["hashtag_name"] for r in out][:3] == ["#tech", "#ai", "#food"]
    disjoint = {r["hashtag_name"]: r for r in reports.week_over_week(f, dim, D(2024, 1, 15), disjoint=True).collect()}
    assert (disjoint["#tech"]["current_week"], disjoint["#tech"]["previous_week"]) == (200, 50)
    assert disjoint["#tech"]["growth_percent"] == Decimal("300.00")


def test_assign_ids_are_dense_unique_and_stable(spark):
    names = spark.createDataFrame([(f"#n{i}",) for i in range(500)], "hashtag_name string")
    a = {r["hashtag_name"]: r["hashtag_id"] for r in merge.assign_ids(names, ["hashtag_name"], "hashtag_id", 40).collect()}
    b = {r["hashtag_name"]: r["hashtag_id"] for r in
         merge.assign_ids(names.repartition(7), ["hashtag_name"], "hashtag_id", 40, buckets=1024).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(41, 541))


def test_upsert_replaces_with_nulls_and_keeps_ids(spark):
    old = spark.createDataFrame(
        [(1, D(2024, 1, 15), 1, 1000, 100, "t0"), (2, D(2024, 1, 15), 11, 800, 40, "t0"),
         (3, D(2024, 1, 15), None, 5, 5, "t0"), (4, D(2024, 1, 15), 1, 7, 7, "t0")],
        "fact_id long, date_id date, hashtag_id long, views long, likes long, created_at string")
    new = spark.createDataFrame(
        [(D(2024, 1, 15), 1, 500, None), (D(2024, 1, 15), 99, 3, 3)],
        "date_id date, hashtag_id long, views long, likes long")
    merged = merge.upsert(old, new, ["date_id", "hashtag_id"], ["views", "likes"], "fact_id", 10,
                          insert_defaults={"created_at": F.lit("t1")}).collect()
    by_id = {r["fact_id"]: r for r in merged}
    assert len(merged) == 5
    assert (by_id[1]["views"], by_id[1]["likes"], by_id[1]["created_at"]) == (500, None, "t0")
    assert (by_id[4]["views"], by_id[4]["likes"]) == (500, None)
    assert by_id[3]["hashtag_id"] is None and by_id[2]["views"] == 800
    assert (by_id[11]["hashtag_id"], by_id[11]["created_at"]) == (99, "t1")


def test_collisions_and_estimates_against_brute_force(spark, sf001):
    import collections

    from tagmart.plans import from_tables as ft

    records = ft.ingest_records(spark, sf001)
    names = set()
    for t in (ft.tables.hashtag_dim(spark, sf001), ft.tables.staging(spark, sf001), records):
        names |= {r[0] for r in t.select("hashtag_name").distinct().collect() if r[0] is not None}
    groups = collections.defaultdict(list)
    for n in names:
        groups[normalize_name_text(n)].append(n)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["normalized_name"]: list(r["names"]) for r in ft.hashtag_name_collisions(spark, sf001).collect()}
    assert got == expected

    exact = {r[0]: r[1] for r in records.groupBy("report_date").agg(F.count_distinct("hashtag_name")).collect()}
    for r in ft.approx_distinct_hashtags(spark, sf001).collect():
        assert abs(r["distinct_estimate"] - exact[r["report_date"]]) <= 0.05 * exact[r["report_date"]]

    latest = ft.dedupe_latest_records(spark, sf001).where(F.col("views").isNotNull())
    by_day = collections.defaultdict(list)
    for r in latest.select("report_date", "views").collect():
        by_day[r[0]].append(r[1])
    import math

    for r in ft.approx_views_quantiles(spark, sf001).collect():
        values = sorted(by_day[r["report_date"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50_views"), (0.9, "p90_views"), (0.99, "p99_views")):
            target = math.ceil(q * n)
            lo = values.index(r[col]) + 1
            hi = n - values[::-1].index(r[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_surrogate_keys_unique_unused_and_stable(spark, sf001):
    from tagmart.plans import from_tables as ft

    a = {r[0]: r[1] for r in ft.surrogate_keys(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r[0]: r[1] for r in ft.surrogate_keys(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(set(a.values())) == len(a)
    used = {r[0] for r in ft.tables.hashtag_dim(spark, sf001).select("hashtag_id").collect()}
    assert not used & set(a.values())


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    from tagmart.plans import from_tables as ft

    def run():
        return sorted(map(tuple, ft.batch_summary(spark, odd).collect()), key=repr), sorted(
            map(tuple, ft.late_arrival_profile(spark, odd).collect()), key=repr)

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        local = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local


def test_gate_day_raises_with_check_and_count(spark, odd, sf001):
    from tagmart.plans import from_tables as ft

    with pytest.raises(quality.QualityGateError) as err:
        ft.gate_day(spark, odd, D(2024, 3, 6))
    assert err.value.check_name in quality.CHECK_ORDER and err.value.observed > 0
    with pytest.raises(quality.QualityGateError, match="min_records = 0"):
        ft.gate_day(spark, sf001, D(2029, 1, 1))
