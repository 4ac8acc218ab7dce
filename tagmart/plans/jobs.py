"""Warehouse jobs: staging writes, the dimension load, the fact load, the ranking
rebuild, the daily run and the backfill, plus the fact/staging reconciliation.

Every job checks its new rows before it writes, writes only the days it touches,
and returns small reports (per-day lists and counts) rather than data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.functions.dates import as_date, as_timestamp_ntz, run_timestamp
from tagmart.functions.names import normalize_name
from tagmart.operators import dedupe
from tagmart.operators import facts as fact_ops
from tagmart.operators.constraints import judge_facts
from tagmart.operators.dimensions import (
    as_python_date,
    calendar,
    categorize,
    in_calendar,
    new_names,
    seed_rows,
)
from tagmart.operators.merge import assign_ids, insert_if_absent, upsert
from tagmart.operators.profiling import table_counts
from tagmart.operators.quality import FACT_CHECKS, assert_gate, broken_constraints, failed_days, quality_report
from tagmart.session import checkpointed
from tagmart.sources.warehouse import CALENDAR, FACTS, HASHTAGS, RANKING, STAGING, TABLES


def reconcile(staged: DataFrame, dim: DataFrame, facts: DataFrame, start, end) -> DataFrame:
    """Keys of [start, end] where facts and a fresh roll-up of staging disagree.

    status: 'missing_fact' (only in the roll-up), 'missing_staging' (only in the
    facts) or 'different' (values differ, null equal to null).
    """
    s, e = as_date(start), as_date(end)
    expected = fact_ops.daily_rollup(staged.where(F.col("report_date").between(s, e)), dim)
    actual = fact_ops.rollup_metrics(
        facts.where(F.col("date_id").between(s, e) & F.col("hashtag_id").isNotNull()),
        ["date_id", "hashtag_id"],
    )
    cols = list(schemas.UPDATE_COLUMNS)
    exp = expected.select("date_id", "hashtag_id", *[F.col(c).alias(f"_e_{c}") for c in cols], F.lit(True).alias("_in_e"))
    act = actual.select(
        F.col("date_id").alias("_a_date"), F.col("hashtag_id").alias("_a_id"),
        *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(True).alias("_in_a"),
    )
    joined = exp.join(
        act, (exp["date_id"] == act["_a_date"]) & (exp["hashtag_id"] == act["_a_id"]), "full_outer"
    )
    differs = None
    for c in cols:
        d = ~F.col(f"_e_{c}").eqNullSafe(F.col(f"_a_{c}"))
        differs = d if differs is None else (differs | d)
    status = (
        F.when(F.col("_in_a").isNull(), F.lit("missing_fact"))
        .when(F.col("_in_e").isNull(), F.lit("missing_staging"))
        .when(differs, F.lit("different"))
    )
    return joined.select(
        F.coalesce(F.col("date_id"), F.col("_a_date")).alias("date_id"),
        F.coalesce(F.col("hashtag_id"), F.col("_a_id")).alias("hashtag_id"),
        status.alias("status"),
        F.col("_e_views").alias("expected_views"),
        F.col("_a_views").alias("actual_views"),
    ).where(F.col("status").isNotNull())


# ----------------------------------------------------------------- job steps


class EmptyBatchError(RuntimeError):
    """A daily run found no records for its day; nothing was changed."""


class ConstraintError(RuntimeError):
    """New rows break a table constraint; the table was left unchanged."""


class DuplicateKeyError(ConstraintError):
    """New rows repeat a key; pick the latest per key first (see operators.dedupe)."""


def input_summary(frame: DataFrame, keys, day: str) -> tuple[int, list]:
    """Rows and distinct days of a job's input, in one small aggregation; raises DuplicateKeyError if a key occurs twice."""
    counts = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.agg(F.sum("_n"), F.max(F.struct("_n", *keys)), F.collect_set(day)).first()
    if found[0] and found[1]["_n"] > 1:
        raise DuplicateKeyError(f"key {tuple(found[1][k] for k in keys)} occurs {found[1]['_n']} times")
    return found[0] or 0, sorted(found[2])


def distinct_days(frame: DataFrame, column: str) -> list:
    """The distinct days of a frame (a short list: one entry per day)."""
    return sorted(r[0] for r in frame.select(column).distinct().collect() if r[0] is not None)


def staged_rows(wh, records: DataFrame, run_ts) -> DataFrame:
    """Latest records shaped as new staging rows with fresh ids, loaded at run_ts."""
    rows = checkpointed(records.select("hashtag_name", "report_date", *schemas.UPDATE_COLUMNS, "extracted_at"))
    with_ids = assign_ids(rows, ["hashtag_name", "report_date"], "id", wh.reserve_ids(STAGING, rows.count()))
    return with_ids.select(
        "id", "hashtag_name", "report_date", *schemas.UPDATE_COLUMNS, "extracted_at",
        as_timestamp_ntz(run_ts).alias("loaded_at"),
    )


def clear_staging_day(wh, ds) -> None:
    """Delete one report day from staging; other days are untouched."""
    wh.clear_day(STAGING, as_python_date(ds))


def append_staging(wh, records: DataFrame, run_ts=None) -> None:
    """Append records to staging with no key check (a plain append-only load).

    Each row, repeats included, gets a new id and loaded_at = run_ts. An empty
    input adds nothing; a failed job writes nothing.
    """
    run_ts = run_timestamp(run_ts)
    cols = ["hashtag_name", "report_date", *schemas.UPDATE_COLUMNS, "extracted_at"]
    copies = checkpointed(records.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    # One row per copy, told apart by its copy number, so ids stay unique and
    # independent of partitioning.
    each = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    start = wh.reserve_ids(STAGING, copies.agg(F.sum("_copies")).first()[0] or 0)
    with_ids = assign_ids(each, [*cols, "_copy"], "id", start)
    wh.append(STAGING, with_ids.drop("_copy").withColumn("loaded_at", as_timestamp_ntz(run_ts)))


def upsert_staging(wh, latest: DataFrame, run_ts=None) -> list:
    """Merge latest records into staging on (hashtag_name, report_date).

    Existing keys take the new counters, rate and extracted_at (nulls included)
    and keep id and loaded_at; new keys get a new id and loaded_at = run_ts.
    Only the days the input touches are rewritten. Returns those days.
    """
    run_ts = run_timestamp(run_ts)

    new = checkpointed(latest.select("hashtag_name", "report_date", *schemas.UPDATE_COLUMNS, "extracted_at"))
    rows, days = input_summary(new, ["hashtag_name", "report_date"], "report_date")
    if not days:
        return []
    old = wh.read(STAGING).where(F.col("report_date").isin(days))
    merged = upsert(
        old, new, ["hashtag_name", "report_date"],
        list(schemas.UPDATE_COLUMNS) + ["extracted_at"], "id", wh.reserve_ids(STAGING, rows),
        insert_defaults={"loaded_at": as_timestamp_ntz(run_ts)},
    )
    wh.replace_days(STAGING, merged, days, present_days=days)
    return days


def insert_absent_staging(wh, latest: DataFrame, run_ts=None) -> None:
    """Append records whose (hashtag_name, report_date) staging does not hold yet."""
    run_ts = run_timestamp(run_ts)
    staging = wh.read(STAGING)
    new = checkpointed(latest.select("hashtag_name", "report_date", *schemas.UPDATE_COLUMNS, "extracted_at"))
    rows = insert_if_absent(
        staging, new, ["hashtag_name", "report_date"], "id", wh.reserve_ids(STAGING, new.count()),
        defaults={"loaded_at": as_timestamp_ntz(run_ts)},
    )
    wh.append(STAGING, rows)


def seed_hashtags(wh, catalog: DataFrame, run_ts=None) -> None:
    """Preload catalog hashtags (id = catalog order); names already present are skipped."""
    run_ts = run_timestamp(run_ts)
    dim = wh.read(HASHTAGS)
    rows = insert_if_absent(dim, seed_rows(catalog, run_ts), ["hashtag_name"], None, 0)
    wh.append(HASHTAGS, rows)


def load_calendar(wh, start=schemas.CALENDAR_START, end=schemas.CALENDAR_END) -> None:
    """Fill the calendar; days already present are skipped."""
    existing = wh.read(CALENDAR)
    rows = insert_if_absent(existing, calendar(wh.spark, start, end), ["date_id"], None, 0)
    wh.append(CALENDAR, rows)


def init_warehouse(wh, catalog: DataFrame, run_ts=None, reset: bool = False) -> DataFrame:
    """Create the five tables if missing, fill the calendar, preload the catalog.

    Running it again changes no data; only `reset` empties the tables first.
    Returns each table's row count.
    """
    run_ts = run_timestamp(run_ts)

    wh.create(reset=reset)
    load_calendar(wh)
    seed_hashtags(wh, catalog, run_ts)
    return table_counts([(name, wh.read(name)) for name in TABLES])


def load_dim_hashtag(wh, catalog: DataFrame, run_ts=None, staged: DataFrame | None = None) -> None:
    """Append every staged name the dimension lacks: catalog category or General,
    active, created at run_ts, with a new stable id. Existing rows never change."""
    run_ts = run_timestamp(run_ts)

    dim = wh.read(HASHTAGS)
    staged = staged if staged is not None else wh.read(STAGING)
    staged_names = staged.select("hashtag_name").where(F.col("hashtag_name").isNotNull()).distinct()
    names = checkpointed(new_names(staged_names, dim))
    with_ids = assign_ids(names, ["hashtag_name"], "hashtag_id", wh.reserve_ids(HASHTAGS, names.count()))
    rows = categorize(with_ids, catalog).select(
        "hashtag_id", "hashtag_name", "category",
        as_timestamp_ntz(run_ts).alias("created_at"), F.lit(True).alias("is_active"),
    )
    wh.append(HASHTAGS, rows)


def fact_rows_for_days(wh, days) -> tuple[DataFrame, DataFrame]:
    """New fact rows of `days` rolled up from staging, and per-day dropped-row counts."""
    staged = wh.read(STAGING).where(F.col("report_date").isin(days))
    dim = wh.read(HASHTAGS)
    new = fact_ops.daily_rollup(staged, dim).drop("source_rows")
    known = dim.select(F.col("hashtag_name").alias("_known")).distinct()
    flagged = staged.join(known, staged["hashtag_name"] == known["_known"], "left")
    dropped = flagged.groupBy("report_date").agg(
        F.count_if(F.col("_known").isNull()).alias("unknown_hashtag_rows"),
        F.count_if(~in_calendar(F.col("report_date"))).alias("outside_calendar_rows"),
    )
    return new, dropped


def violating_days(new_facts: DataFrame) -> DataFrame:
    """Days whose new fact rows break a value constraint, with the broken constraint names."""
    return (
        new_facts.select("date_id", F.explode(broken_constraints()).alias("constraint_name"))
        .groupBy("date_id")
        .agg(F.sort_array(F.collect_set("constraint_name")).alias("constraints"), F.count(F.lit(1)).alias("rows"))
    )


def upsert_facts(wh, new_facts: DataFrame, run_ts=None) -> list:
    """Merge fact rows on (date_id, hashtag_id): replace metrics (nulls included),
    keep fact_id and created_at; new keys get a new fact_id and created_at = run_ts.
    Only the fact days the new rows touch are rewritten. Returns those days."""
    run_ts = run_timestamp(run_ts)
    new = checkpointed(new_facts.select("date_id", "hashtag_id", *schemas.UPDATE_COLUMNS))
    rows, days = input_summary(new, ["date_id", "hashtag_id"], "date_id")
    if not days:
        return []
    old = wh.read(FACTS).where(F.col("date_id").isin(days))
    merged = upsert(
        old, new, ["date_id", "hashtag_id"], list(schemas.UPDATE_COLUMNS), "fact_id", wh.reserve_ids(FACTS, rows),
        insert_defaults={"created_at": as_timestamp_ntz(run_ts)},
    )
    wh.replace_days(FACTS, merged, days, present_days=days)
    return days


def load_facts(wh, days, run_ts=None, fail_on_violation: bool = True) -> dict:
    """Load facts of `days` from staging, all or nothing per day.

    Days whose new rows break a constraint are not written: with
    `fail_on_violation` the job raises before writing anything, otherwise those
    days are skipped and reported. Returns {'loaded': days, 'failed': {day: names},
    'dropped': per-day dropped row counts}.
    """
    run_ts = run_timestamp(run_ts)
    new, dropped = fact_rows_for_days(wh, days)
    new = checkpointed(new)
    broken = constraint_summary(new)
    bad = {d: names for d, names in broken.items() if names}
    if bad and fail_on_violation:
        day, names = sorted(bad.items())[0]
        raise ConstraintError(f"new facts of {day} break {', '.join(names)}; facts unchanged")
    good = [d for d in broken if d not in bad]
    loaded = upsert_facts(wh, new.where(F.col("date_id").isin(good)), run_ts) if good else []
    return {"loaded": loaded, "failed": bad, "dropped": dropped}


def constraint_summary(new_facts: DataFrame) -> dict:
    """{day: names of the constraints its new fact rows break} for every day present.

    One aggregation of per-constraint counts per day (null values pass)."""
    counts = new_facts.groupBy("date_id").agg(
        *[F.count_if(~pred()).alias(name) for name, pred in FACT_CHECKS]
    )
    return {
        r["date_id"]: [name for name, _ in FACT_CHECKS if r[name] > 0] for r in counts.collect()
    }


def ranking_rows(wh, days) -> DataFrame:
    """Rank rows of `days` from the stored facts with a known hashtag."""
    facts = wh.read(FACTS).where(F.col("date_id").isin(days))
    ids = wh.read(HASHTAGS).select(F.col("hashtag_id").alias("_id")).distinct()
    known = facts.join(ids, facts["hashtag_id"] == ids["_id"], "inner").select("date_id", "hashtag_id", "views")
    ranked = fact_ops.competition_rank(known, ["date_id"], "views", "rank_by_views")
    return ranked.select(
        F.col("date_id").alias("report_date"), "hashtag_id",
        F.col("views").alias("total_views"), "rank_by_views",
    )


def rebuild_ranking(wh, days, fail_on_violation: bool = True) -> dict:
    """Replace the ranking of `days`; a day with a hashtag twice or negative views fails.

    An empty result clears the day. Returns {'loaded': days, 'failed': {day: reason}}.
    """

    rows = checkpointed(ranking_rows(wh, days))
    per_day = rows.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count(F.lit(1)) - F.count_distinct("hashtag_id")).alias("_dups"),
        F.count_if(F.col("total_views") < 0).alias("_neg"),
    ).collect()
    present = [r["report_date"] for r in per_day]
    bad = {
        r["report_date"]: ("duplicate_hashtag" if r["_dups"] > 0 else "negative_views")
        for r in per_day
        if r["_dups"] > 0 or r["_neg"] > 0
    }
    if bad and fail_on_violation:
        day, why = sorted(bad.items())[0]
        raise ConstraintError(f"ranking of {day} not rebuilt: {why}")
    good = [d for d in days if d not in bad]
    if good:
        keep = rows.where(F.col("report_date").isin(good))
        start = wh.reserve_ids(RANKING, sum(r["_rows"] for r in per_day))
        with_ids = assign_ids(keep, ["report_date", "hashtag_id"], "rank_id", start)
        wh.replace_days(RANKING, with_ids, good, present_days=[d for d in present if d in set(good)])
    return {"loaded": good, "failed": bad}


# --------------------------------------------------- repairing an existing table

REJECTED_FACTS = "rejected_facts"
MERGED_HASHTAGS = "merged_hashtags"


def enforce_constraints(wh, facts: DataFrame) -> DataFrame:
    """Make the rows of `facts` that break no constraint the fact table, and set the others aside.

    Returns the rejected rows with `rejected_for`, as kept under REJECTED_FACTS.
    Running it again on the new fact table rejects nothing.
    """
    judged = checkpointed(judge_facts(facts, wh.read(HASHTAGS)))
    rejected = wh.save(REJECTED_FACTS, judged.where(F.col("rejected_for").isNotNull()))
    kept = judged.where(F.col("rejected_for").isNull()).drop("rejected_for")
    days = distinct_days(kept, "date_id")
    wh.replace_days(FACTS, kept, {*days, *wh.days(FACTS)}, present_days=days)
    return rejected


def merge_variants(wh) -> list:
    """Merge hashtags whose names differ only in spelling form, and their facts and rankings.

    The least id of the variants stands for all. Facts of a day are summed, their
    rates averaged; the merged row keeps the id and creation time of the fact with
    the least id. The dimension stays as it is; which hashtag an id now belongs to
    is kept under MERGED_HASHTAGS. Only days that hold facts of a merged id are
    rewritten, so a second run changes nothing. Returns those days.
    """
    names = checkpointed(wh.read(HASHTAGS).select("hashtag_id", normalize_name(F.col("hashtag_name")).alias("_form")))
    shared = names.groupBy("_form").agg(F.min("hashtag_id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    variants = names.join(shared, "_form").where("hashtag_id != merged_into").select("hashtag_id", "merged_into")
    merged_ids = wh.save(MERGED_HASHTAGS, variants)
    days = distinct_days(wh.read(FACTS).join(merged_ids, "hashtag_id", "left_semi"), "date_id")
    if not days:
        return []
    facts = wh.read(FACTS).where(F.col("date_id").isin(days)).join(merged_ids, "hashtag_id", "left")
    facts = facts.withColumn("hashtag_id", F.coalesce("merged_into", "hashtag_id"))
    first = F.min(F.struct("fact_id", "created_at")).alias("_first")
    merged = fact_ops.rollup_metrics(facts, ["date_id", "hashtag_id"], first)
    wh.replace_days(FACTS, checkpointed(merged.select("*", "_first.*")), days, present_days=days)
    rebuild_ranking(wh, days, fail_on_violation=True)
    return days


# --------------------------------------------------------- daily run, backfill


def gate_report(wh, days, start, end, min_records: int = 1) -> DataFrame:
    """The quality report of the staged rows of `days`, for every date of [start, end]."""
    staged = wh.read(STAGING).where(F.col("report_date").isin(days))
    return quality_report(wh.spark, staged, start, end, min_records)


def run_daily(wh, records: DataFrame, catalog: DataFrame, ds, run_ts=None, min_records: int = 1) -> dict:
    """The idempotent daily run for report day `ds`.

    1. Take the latest record per hashtag of day ds from `records`; an empty batch
       fails the run before anything is changed.
    2. Replace staging day ds with the batch (new ids, loaded_at = run_ts).
    3. Gate the staged day with the record checks; a failure stops the run and
       leaves the staged rows for inspection.
    4. Add unseen hashtags of all of staging to the dimension.
    5. Upsert the day's facts, all or nothing.
    6. Rebuild the day's ranking.
    Raises EmptyBatchError, QualityGateError or ConstraintError on failure.
    """
    run_ts = run_timestamp(run_ts)
    day = as_python_date(ds)
    batch = dedupe.latest_records(records.where(F.col("report_date") == as_date(day)))
    staged = checkpointed(staged_rows(wh, batch, run_ts))
    if staged.isEmpty():
        raise EmptyBatchError(f"no records for {day}; nothing changed")
    wh.replace_days(STAGING, staged, [day], present_days=[day])
    assert_gate(gate_report(wh, [day], day, day, min_records))
    load_dim_hashtag(wh, catalog, run_ts)
    facts = load_facts(wh, [day], run_ts, fail_on_violation=True)
    ranks = rebuild_ranking(wh, [day], fail_on_violation=True)
    return {"day": day, "facts": facts["loaded"], "ranked": ranks["loaded"], "dropped": facts["dropped"]}


def daily_output(wh, ds, ranked: bool) -> DataFrame:
    """Facts of day ds with hashtag name and category, and the rank when it was rebuilt."""
    day = as_date(ds)
    facts = wh.read(FACTS).where(F.col("date_id") == day)
    dim = wh.read(HASHTAGS).select(F.col("hashtag_id").alias("_hid"), "hashtag_name", "category")
    out = facts.join(dim, facts["hashtag_id"] == dim["_hid"], "left")
    if ranked:
        ranks = wh.read(RANKING).where(F.col("report_date") == day).select(
            F.col("hashtag_id").alias("_rid"), "rank_by_views"
        )
        out = out.join(ranks, out["_hid"] == ranks["_rid"], "left")
    else:
        out = out.withColumn("rank_by_views", F.lit(None).cast("int"))
    return out.select(
        "hashtag_id", "hashtag_name", "category", *schemas.UPDATE_COLUMNS, "rank_by_views"
    )


def backfill(wh, records: DataFrame, catalog: DataFrame, start, end, run_ts=None, min_records: int = 1) -> DataFrame:
    """Run the daily load for every day of [start, end] at once, each day on its own.

    One set of jobs covers the whole range (no loop over days): staging days with
    records are replaced together, the gate runs for all days in one aggregation,
    the dimension is extended once, and the facts and rankings of the passing
    days are rewritten together. A day without records fails alone; a day that
    fails its gate keeps its staged rows and changes no facts or ranks; a day whose
    new facts break a constraint is not loaded. Days outside the range are untouched.

    The result equals daily runs in date order. In particular the dimension gets
    exactly the names those runs would add: each passing day's run loads all of
    staging as it stood then, so the union over passing days p is staging outside
    the replaced days, the replaced days' previous rows after the first passing
    day, and the new batches up to the last passing day.

    Returns one row per day of the range: report_date, status ('loaded' or
    'failed'), stage and check of the failure.
    """
    run_ts = run_timestamp(run_ts)
    first, last = as_python_date(start), as_python_date(end)
    all_days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    batch = dedupe.latest_records(records.where(F.col("report_date").between(as_date(first), as_date(last))))
    staged = checkpointed(staged_rows(wh, batch, run_ts))
    with_records = distinct_days(staged, "report_date")
    outcome = {d: ("failed", "extract", "empty_batch") for d in all_days if d not in set(with_records)}
    previous = checkpointed(
        wh.read(STAGING).where(F.col("report_date").isin(with_records)).select("hashtag_name", "report_date")
    )
    wh.replace_days(STAGING, staged, with_records, present_days=with_records)

    gate = failed_days(gate_report(wh, with_records, first, last, min_records)).collect()
    gated = {r["report_date"]: r["gate_failure"] for r in gate if r["report_date"] in set(with_records)}
    for d, check in gated.items():
        outcome[d] = ("failed", "gate", check)
    passing = [d for d in with_records if d not in gated]

    if passing:
        names = (
            wh.read(STAGING).where(~F.col("report_date").isin(with_records)).select("hashtag_name")
            .unionByName(previous.where(F.col("report_date") > as_date(min(passing))).select("hashtag_name"))
            .unionByName(staged.where(F.col("report_date") <= as_date(max(passing))).select("hashtag_name"))
        )
        load_dim_hashtag(wh, catalog, run_ts, staged=names)
    facts = load_facts(wh, passing, run_ts, fail_on_violation=False) if passing else {"failed": {}}
    for d, names_broken in facts["failed"].items():
        outcome[d] = ("failed", "load_fact", ",".join(names_broken))
    to_rank = [d for d in passing if d not in facts["failed"]]
    ranks = rebuild_ranking(wh, to_rank, fail_on_violation=False) if to_rank else {"failed": {}}
    for d, why in ranks["failed"].items():
        outcome[d] = ("failed", "build_rank", why)
    rows = [(d, *outcome.get(d, ("loaded", None, None))) for d in all_days]
    return wh.spark.createDataFrame(rows, "report_date date, status string, stage string, check_name string")
