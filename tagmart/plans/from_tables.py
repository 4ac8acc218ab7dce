"""Jobs that read a warehouse snapshot folder and run one operation on it.

Each function takes a SparkSession and the folder holding the input tables
(`tag_feed`, `tag_catalog`, `hashtag_dim`, `tag_facts`, `tag_staging`) and returns
a lazy DataFrame. Keyword arguments carry the operation's parameters; the
defaults are the standard report days of the snapshot the tables describe.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.dates import as_date
from tagmart.functions.metrics import derived_engagement_rate, floor_metric, stable_key_hash
from tagmart.functions.names import normalize_name
from tagmart.operators import dedupe, dimensions, facts as fact_ops, merge, polls, profiling, quality, sketches, trends
from tagmart.operators.dimensions import as_python_date
from tagmart.plans import jobs, reports
from tagmart.session import new_work_dir
from tagmart.sources import feed as feed_ops
from tagmart.sources import tables, warehouse
from tagmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AS_OF = _dt.date(2024, 3, 9)
DS = _dt.date(2024, 3, 5)
RUN_TS = _dt.datetime(2024, 5, 2, 0, 0, 0)
PERIOD = (_dt.date(2024, 2, 25), _dt.date(2024, 3, 9))
GATE_RANGE = (_dt.date(2024, 2, 26), _dt.date(2024, 4, 30))
GRID_RANGE = (_dt.date(2024, 1, 1), _dt.date(2024, 3, 10))
RECONCILE_RANGE = (_dt.date(2024, 2, 10), _dt.date(2024, 3, 10))
STATUS_RANGE = (_dt.date(2024, 1, 1), _dt.date(2024, 4, 30))
FORECAST_FROM = _dt.date(2024, 3, 2)
YEAR = 2024


def _records(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.ingest(tables.feed(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return dedupe.latest_records(_records(spark, root))


# ------------------------------------------------------------------ the feed


def ingest_records(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid landed records typed as staging rows (see sources.feed.ingest).

    The others are written to quarantine_path, by default a new folder under the
    session's checkpoint folder, so every record of the feed ends up in one of the two.
    """
    quarantine_bad_records(spark, root, quarantine_path)
    return _records(spark, root)


def quarantine_bad_records(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write landed records that cannot be staged, with the first rule each breaks."""
    path = quarantine_path or new_work_dir(spark, "quarantine")
    log.info("quarantined records go to %s", path)
    return feed_ops.write_quarantine(tables.feed(spark, root), path)


def dedupe_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivery per (hashtag_name, report_date) with its delivery count."""
    return _latest(spark, root).select(
        "hashtag_name", "report_date", "batch_id", *schemas.UPDATE_COLUMNS, "extracted_at", "deliveries"
    )


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch: records, invalid, repeated and late records, time span."""
    return profiling.batch_summary(tables.feed(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many days after its report day each record arrives."""
    return profiling.late_arrival_profile(_records(spark, root))


def engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    """The rate the counters of each latest record give, for sources without one."""
    return _latest(spark, root).select(
        "hashtag_name",
        "report_date",
        derived_engagement_rate(F.col("likes"), F.col("shares"), F.col("comments"), F.col("views")).alias(
            "derived_rate"
        ),
    )


def floor_views(spark: SparkSession, root: str, floor: int = 100) -> DataFrame:
    """Latest records' views with the opt-in floor applied beside them."""
    return _latest(spark, root).select(
        "hashtag_name", "report_date", "views", floor_metric(F.col("views"), floor).cast("long").alias("floored_views")
    )


def key_hash(spark: SparkSession, root: str) -> DataFrame:
    """A stable 8-digit number per latest record's (hashtag_name, report_date)."""
    return _latest(spark, root).select(
        "hashtag_name", "report_date", stable_key_hash(F.col("hashtag_name"), F.col("report_date")).alias("key_hash")
    )


def rate_mismatch(spark: SparkSession, root: str, threshold: str = "0.0100") -> DataFrame:
    """Latest records whose stated rate disagrees with the counters' rate."""
    return profiling.rate_mismatch(_latest(spark, root), threshold)


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag days delivered with different counter values."""
    return profiling.restatement_audit(_records(spark, root))


def poll_gains(spark: SparkSession, root: str) -> DataFrame:
    """Views gained from poll to poll of each hashtag day."""
    return polls.poll_gains(_records(spark, root))


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value a hashtag day has had and the batches it was current for, written as a table."""
    path = new_work_dir(spark, "record-history")
    polls.record_history(_records(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def load_status(spark: SparkSession, root: str, start=STATUS_RANGE[0], end=STATUS_RANGE[1]) -> DataFrame:
    """How far the load of every report day got."""
    return reports.load_status(spark, _records(spark, root), tables.staging(spark, root), tables.facts(spark, root), start, end)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per report day of the latest records: hashtags, views, mean rate, null views."""
    return profiling.daily_summary(_latest(spark, root))


def approx_distinct_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hashtags per report day."""
    return sketches.approx_distinct_per_day(_records(spark, root))


def approx_views_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of the latest views per report day."""
    return sketches.views_quantiles_per_day(_latest(spark, root))


def heavy_hitter_hashtags(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Hashtags holding at least 1% of all landed records."""
    return sketches.heavy_hitters(tables.feed(spark, root), min_share)


def categorize_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Every landed name with its catalog category, else General."""
    names = _records(spark, root).select("hashtag_name").distinct()
    return dimensions.categorize(names, tables.catalog(spark, root))


def conform_to_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: records, and whether the calendar keeps them."""
    return profiling.conform_to_calendar(_records(spark, root))


def new_hashtags_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Names appearing for the first time per day that the dimension lacks."""
    return profiling.new_hashtags_per_day(_records(spark, root), tables.hashtag_dim(spark, root))


def hashtag_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names equal after folding case, spaces, invisibles and Unicode form."""
    names = (
        tables.hashtag_dim(spark, root).select("hashtag_name")
        .unionByName(tables.staging(spark, root).select("hashtag_name"))
        .unionByName(_records(spark, root).select("hashtag_name"))
    )
    return profiling.name_collisions(names, normalize_name)


# ----------------------------------------------------------- quality checks


def _day_frame(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.day_frame(tables.feed(spark, root))


def _days_frame(spark: SparkSession, root: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """`_day_frame` for a range of days, chosen on the raw text so that the scan can skip the others."""
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return feed_ops.day_frame(feed_ops.of_days(tables.feed(spark, root), days))


def dq_null_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: records without a hashtag name."""
    return quality.single_check(_day_frame(spark, root), "null_hashtag")


def dq_null_views(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: records without views."""
    return quality.single_check(_day_frame(spark, root), "null_views")


def dq_negative_views(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: records with negative views."""
    return quality.single_check(_day_frame(spark, root), "negative_views")


def dq_negative_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: records with a negative rate (a null rate passes)."""
    return quality.single_check(_day_frame(spark, root), "negative_engagement")


def dq_min_records(spark: SparkSession, root: str, start=GATE_RANGE[0], end=GATE_RANGE[1], min_records: int = 1) -> DataFrame:
    """Per requested day: records, and whether there are at least min_records."""
    return quality.min_records_check(spark, _days_frame(spark, root, start, end), start, end, min_records)


def dq_report(spark: SparkSession, root: str, start=GATE_RANGE[0], end=GATE_RANGE[1], min_records: int = 1) -> DataFrame:
    """The five checks per requested day with the first failure of each day."""
    return quality.quality_report(spark, _days_frame(spark, root, start, end), start, end, min_records)


def gate_day(spark: SparkSession, root: str, ds=DS, min_records: int = 1) -> DataFrame:
    """The quality report of one landed day; raises QualityGateError naming the first
    failed check and its count when the day fails."""
    report = quality.quality_report(spark, _days_frame(spark, root, ds, ds), ds, ds, min_records)
    quality.assert_gate(report)
    return report


def violations_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows whose required columns are null."""
    return quality.violations_not_null(
        [
            ("tag_staging", tables.staging(spark, root), "id", ["hashtag_name", "report_date"]),
            ("hashtag_dim", tables.hashtag_dim(spark, root), "hashtag_id", ["hashtag_name"]),
            ("tag_facts", tables.facts(spark, root), "fact_id", ["hashtag_id", "date_id"]),
        ]
    )


def violations_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by two or more warehouse rows."""
    return quality.violations_unique(
        [
            ("tag_staging", tables.staging(spark, root), [["id"], ["hashtag_name", "report_date"]]),
            ("hashtag_dim", tables.hashtag_dim(spark, root), [["hashtag_id"], ["hashtag_name"]]),
            ("tag_facts", tables.facts(spark, root), [["fact_id"], ["date_id", "hashtag_id"]]),
        ]
    )


def violations_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking a value constraint, one row per broken constraint."""
    return quality.violations_check(tables.facts(spark, root))


def violations_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Facts pointing at an unknown hashtag or a day off the calendar."""
    return quality.violations_foreign_key(tables.facts(spark, root), tables.hashtag_dim(spark, root))


def violations_width(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared width."""
    dim = tables.hashtag_dim(spark, root)
    return quality.violations_width(
        [
            ("tag_feed", tables.feed(spark, root), "hashtag", schemas.NAME_WIDTH),
            ("tag_staging", tables.staging(spark, root), "hashtag_name", schemas.NAME_WIDTH),
            ("hashtag_dim", dim, "hashtag_name", schemas.NAME_WIDTH),
            ("hashtag_dim", dim, "category", schemas.CATEGORY_WIDTH),
        ]
    )


def violations_rate_width(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Stated and derived rates that don't fit the rate column, counted.

    The records with such a rate are written to report_path, by default a new
    folder under the session's checkpoint folder.
    """
    path = report_path or new_work_dir(spark, "wide-rates")
    rates = quality.feed_rates(tables.feed(spark, root))
    rates.where("too_wide").drop("too_wide").write.parquet(path)
    log.info("records whose rate is too wide go to %s", path)
    return quality.rate_width_summary(rates)


def _input_tables(spark: SparkSession, root: str):
    return [(name, tables.read_table(spark, root, name)) for name in schemas.INPUT_TABLES]


def null_profile(spark: SparkSession, root: str, max_null_percent: float = 0.0) -> DataFrame:
    """Null share of every column of every input table."""
    return quality.null_profile(_input_tables(spark, root), max_null_percent)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each input table."""
    return profiling.table_counts(_input_tables(spark, root))


# --------------------------------------------------------- staging and dims


def build_dim_date(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The calendar dimension, 2020-01-01 to 2030-12-31."""
    return dimensions.calendar(spark)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All staged days rolled up per hashtag and day."""
    return fact_ops.daily_rollup(tables.staging(spark, root), tables.hashtag_dim(spark, root))


def lookup_hashtag_id(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with the dimension id of their exact name."""
    stg = tables.staging(spark, root).select("id", "hashtag_name", "report_date")
    dim = tables.hashtag_dim(spark, root).select(F.col("hashtag_name").alias("_n"), "hashtag_id")
    return stg.join(dim, stg["hashtag_name"] == dim["_n"], "inner").drop("_n")


def new_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Staged names the dimension lacks, with first day and staged rows."""
    return dimensions.first_seen(tables.staging(spark, root), tables.hashtag_dim(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """New stable ids for staged names the dimension lacks."""
    dim = tables.hashtag_dim(spark, root)
    names = dimensions.new_names(tables.staging(spark, root).select("hashtag_name").distinct(), dim)
    return merge.assign_ids(names, ["hashtag_name"], "hashtag_id", merge.max_id(dim, "hashtag_id"))


def fact_staging_reconcile(spark: SparkSession, root: str, start=RECONCILE_RANGE[0], end=RECONCILE_RANGE[1]) -> DataFrame:
    """Keys where the facts disagree with a fresh roll-up of staging."""
    return jobs.reconcile(tables.staging(spark, root), tables.hashtag_dim(spark, root), tables.facts(spark, root), start, end)


# ------------------------------------------------------------------ reports


def scan_day(spark: SparkSession, root: str, ds=DS) -> DataFrame:
    """One day of the fact table."""
    return reports.scan_day(tables.facts(spark, root), ds)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Facts with their hashtag and calendar attributes."""
    return reports.star_join(spark, tables.facts(spark, root), tables.hashtag_dim(spark, root))


def daily_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every fact ranked by views within its day."""
    return reports.daily_rank(tables.facts(spark, root))


def period_totals(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Views per hashtag over a period."""
    return reports.period_totals(tables.facts(spark, root), start, end)


def top_hashtags(spark: SparkSession, root: str, as_of=AS_OF, k: int = 10) -> DataFrame:
    """The day's ten most viewed hashtags."""
    return reports.top_hashtags(tables.facts(spark, root), tables.hashtag_dim(spark, root), as_of, k)


def engagement_trend(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Daily mean rate and views per hashtag for one year."""
    return reports.engagement_trend(spark, tables.facts(spark, root), tables.hashtag_dim(spark, root), year)


def week_over_week(spark: SparkSession, root: str, as_of=AS_OF, disjoint: bool = False) -> DataFrame:
    """Views this week against last week per hashtag."""
    return reports.week_over_week(tables.facts(spark, root), tables.hashtag_dim(spark, root), as_of, disjoint)


def category_week_over_week(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Last seven days against the seven before, per category."""
    return reports.category_week_over_week(tables.facts(spark, root), tables.hashtag_dim(spark, root), as_of)


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per landed batch and reason."""
    return profiling.quarantine_by_batch(feed_ops.quarantine(tables.feed(spark, root)))


def trend_14_day(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Daily views and mean rate per hashtag over the last 14 days."""
    return reports.trend(tables.facts(spark, root), tables.hashtag_dim(spark, root), as_of, 14)


def expected_grid(spark: SparkSession, root: str, start=GRID_RANGE[0], end=GRID_RANGE[1]) -> DataFrame:
    """Every dimension hashtag crossed with every day of a period."""
    return reports.expected_grid(tables.hashtag_dim(spark, root), start, end)


def completeness(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Share of expected days with a fact, per hashtag."""
    return reports.completeness(tables.facts(spark, root), tables.hashtag_dim(spark, root), start, end)


def overview_kpis(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """One-row overview of hashtags, categories and leaders."""
    return reports.overview_kpis(tables.facts(spark, root), tables.hashtag_dim(spark, root), start, end)


def category_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_daily_totals(tables.facts(spark, root), tables.hashtag_dim(spark, root))


def category_leaders(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_leaders(tables.facts(spark, root), tables.hashtag_dim(spark, root))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_totals(tables.facts(spark, root))


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_pattern(spark, tables.facts(spark, root), tables.hashtag_dim(spark, root))


def hashtag_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.hashtag_lifetime_stats(tables.facts(spark, root))


def hashtag_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive fact days per hashtag."""
    return reports.hashtag_streaks(tables.facts(spark, root))


def view_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a hashtag drew at least twice its usual views."""
    return trends.view_spikes(tables.facts(spark, root), tables.hashtag_dim(spark, root))


def forecast_views(spark: SparkSession, root: str, as_of=FORECAST_FROM) -> DataFrame:
    """Each hashtag's expected daily views for the week after as_of."""
    return trends.forecast_views(tables.facts(spark, root), tables.hashtag_dim(spark, root), as_of)


def hashtag_retention(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Share of a week's new hashtags that still have facts in each later week."""
    return trends.hashtag_retention(tables.facts(spark, root), tables.hashtag_dim(spark, root), as_of)


def rank_movers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.rank_movers(tables.facts(spark, root), as_of)


# ------------------------------------------------------- warehouse writes
#
# These copy the snapshot into a fresh warehouse under the session's checkpoint
# folder, run the job there and return the table it changed. The snapshot
# itself is only read.


SNAPSHOT_TABLES = (warehouse.STAGING, warehouse.HASHTAGS, warehouse.FACTS)


def snapshot_warehouse(spark: SparkSession, root: str, names=SNAPSHOT_TABLES, days=None) -> Warehouse:
    """A new warehouse with the calendar and the named tables of the snapshot.

    With `days`, only those days' facts are copied; new fact ids still start above all of the snapshot's.
    """
    wh = Warehouse(spark, new_work_dir(spark, "warehouse")).create()
    facts = tables.facts(spark, root) if warehouse.FACTS in names else None
    if facts is not None and days is not None:
        wh.reserve_ids(warehouse.FACTS, merge.max_id(facts, "fact_id"))
        wh.append(warehouse.FACTS, facts.where(F.col("date_id").isin(days)))
        facts = None
    return wh.import_snapshot(
        staging=tables.staging(spark, root) if warehouse.STAGING in names else None,
        hashtags=tables.hashtag_dim(spark, root) if warehouse.HASHTAGS in names else None,
        facts=facts,
        calendar=dimensions.calendar(spark),
    )


def staging_clear_day(spark: SparkSession, root: str, ds=DS) -> DataFrame:
    """Staging after deleting report day ds."""
    wh = snapshot_warehouse(spark, root, (warehouse.STAGING,))
    jobs.clear_staging_day(wh, ds)
    return wh.read(warehouse.STAGING)


def staging_append(spark: SparkSession, root: str, ds=DS, run_ts=RUN_TS) -> DataFrame:
    """Staging after appending day ds's ingested records with no key check."""
    wh = snapshot_warehouse(spark, root, (warehouse.STAGING,))
    day = feed_ops.ingest_days(tables.feed(spark, root), [as_python_date(ds)])
    jobs.append_staging(wh, day, run_ts)
    return wh.read(warehouse.STAGING)


def staging_upsert(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Staging after merging all latest records on (hashtag_name, report_date)."""
    wh = snapshot_warehouse(spark, root, (warehouse.STAGING,))
    jobs.upsert_staging(wh, _latest(spark, root), run_ts)
    return wh.read(warehouse.STAGING)


def insert_if_absent(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Staging after inserting the latest records of keys it did not hold."""
    wh = snapshot_warehouse(spark, root, (warehouse.STAGING,))
    jobs.insert_absent_staging(wh, _latest(spark, root), run_ts)
    return wh.read(warehouse.STAGING)


def fact_upsert(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Facts after merging a roll-up of all of staging, no constraint check."""
    wh = snapshot_warehouse(spark, root)
    new = fact_ops.daily_rollup(wh.read(warehouse.STAGING), wh.read(warehouse.HASHTAGS))
    jobs.upsert_facts(wh, new.drop("source_rows"), run_ts)
    return wh.read(warehouse.FACTS)


def load_dim_hashtag(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """The dimension after adding every staged name it lacked."""
    wh = snapshot_warehouse(spark, root, (warehouse.STAGING, warehouse.HASHTAGS))
    jobs.load_dim_hashtag(wh, tables.catalog(spark, root), run_ts)
    return wh.read(warehouse.HASHTAGS)


def seed_hashtags(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """An empty dimension after preloading the catalog."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse")).create()
    jobs.seed_hashtags(wh, tables.catalog(spark, root), run_ts)
    return wh.read(warehouse.HASHTAGS)


def warehouse_init(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Row counts of a newly initialised warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return jobs.init_warehouse(wh, tables.catalog(spark, root), run_ts)


def load_fact(spark: SparkSession, root: str, ds=DS, run_ts=RUN_TS) -> DataFrame:
    """Facts of day ds after loading it from staging (unchanged when the load fails)."""
    wh = snapshot_warehouse(spark, root, days=[as_python_date(ds)])
    try:
        result = jobs.load_facts(wh, [as_python_date(ds)], run_ts, fail_on_violation=True)
        for row in result["dropped"].collect():
            log.warning(
                "fact load %s dropped %d rows of unknown hashtags and %d rows outside the calendar",
                row["report_date"], row["unknown_hashtag_rows"], row["outside_calendar_rows"],
            )
    except jobs.ConstraintError as err:
        log.warning("%s", err)
    return wh.read(warehouse.FACTS).where(F.col("date_id") == as_date(ds))


def build_rank(spark: SparkSession, root: str, ds=DS) -> DataFrame:
    """The ranking of day ds after rebuilding it (empty when the rebuild fails)."""
    wh = snapshot_warehouse(spark, root, (warehouse.HASHTAGS, warehouse.FACTS), days=[as_python_date(ds)])
    try:
        jobs.rebuild_ranking(wh, [as_python_date(ds)], fail_on_violation=True)
    except jobs.ConstraintError as err:
        log.warning("%s", err)
        return wh.read(warehouse.RANKING).where(F.lit(False)).drop("rank_id")
    return wh.read(warehouse.RANKING).where(F.col("report_date") == as_date(ds)).drop("rank_id")


def rank_replace_day(spark: SparkSession, root: str, ds=DS) -> DataFrame:
    """The whole ranking table after ranking every fact day and then replacing day ds.

    Replacing a day rewrites only that day's partition; an empty result clears it.
    """
    wh = snapshot_warehouse(spark, root, (warehouse.HASHTAGS, warehouse.FACTS))
    days = jobs.distinct_days(wh.read(warehouse.FACTS), "date_id")
    jobs.rebuild_ranking(wh, days, fail_on_violation=False)
    try:
        jobs.rebuild_ranking(wh, [as_python_date(ds)], fail_on_violation=True)
    except jobs.ConstraintError as err:
        log.warning("%s", err)
    return wh.read(warehouse.RANKING).drop("rank_id")


def enforce_fact_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with the constraint it was rejected for, null for those that now are the fact table."""
    wh = snapshot_warehouse(spark, root, (warehouse.HASHTAGS,))
    rejected = jobs.enforce_constraints(wh, tables.facts(spark, root))
    return wh.read(warehouse.FACTS).withColumn("rejected_for", F.lit(None).cast("string")).unionByName(rejected)


def merge_hashtag_variants(spark: SparkSession, root: str) -> DataFrame:
    """The valid facts after merging hashtags whose names differ only in spelling form."""
    wh = snapshot_warehouse(spark, root, (warehouse.HASHTAGS,))
    jobs.enforce_constraints(wh, tables.facts(spark, root))
    jobs.merge_variants(wh)
    return wh.read(warehouse.FACTS)


def run_daily(spark: SparkSession, root: str, ds=DS, run_ts=RUN_TS) -> DataFrame:
    """Facts of day ds after the daily run, with name, category and rank."""
    wh = snapshot_warehouse(spark, root, days=[as_python_date(ds)])
    ranked = False
    try:
        records = feed_ops.ingest_days(tables.feed(spark, root), [as_python_date(ds)])
        result = jobs.run_daily(wh, records, tables.catalog(spark, root), ds, run_ts)
        ranked = bool(result["ranked"])
    except (jobs.EmptyBatchError, jobs.ConstraintError, quality.QualityGateError) as err:
        log.warning("daily run of %s failed: %s", ds, err)
    return jobs.daily_output(wh, ds, ranked)


def backfill(spark: SparkSession, root: str, start=GATE_RANGE[0], end=GATE_RANGE[1], run_ts=RUN_TS) -> DataFrame:
    """The fact table after backfilling every day of a range."""
    wh = snapshot_warehouse(spark, root)
    first, last = as_python_date(start), as_python_date(end)
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    records = feed_ops.ingest_days(tables.feed(spark, root), days)
    report = jobs.backfill(wh, records, tables.catalog(spark, root), start, end, run_ts)
    for row in report.where(F.col("status") == "failed").collect():
        log.warning("backfill %s failed at %s: %s", row["report_date"], row["stage"], row["check_name"])
    return wh.read(warehouse.FACTS)
