"""Reference SQL (DuckDB dialect) stating what the table-level queries return.

Each constant computes one query's result directly from the input tables,
registered as views under their file names (`tag_feed`, `tag_catalog`,
`hashtag_dim`, `tag_facts`, `tag_staging`). They are written the plain way -
windows and row_number where the Spark jobs use map-side aggregates - so a
test comparing the two checks the Spark plan against an independent statement
of the rule. Parameters are those of the defaults in `from_tables`.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------------

# ISO-8601 instant with optional seconds, fraction and zone.
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|([+-])([0-9]{2}):([0-9]{2}))?$"


def _g(i: int) -> str:
    return f"regexp_extract(extracted_at, '{_ISO}', {i})"


_EXTRACTED_AT = (
    f"CASE WHEN regexp_full_match(extracted_at, '{_ISO}') THEN "
    f"TRY_CAST({_g(1)} AS TIMESTAMP) - INTERVAL 1 MINUTE * (CASE WHEN {_g(6)} = '' THEN 0 ELSE "
    f"(CASE WHEN {_g(5)} = '-' THEN -1 ELSE 1 END) * (CAST({_g(6)} AS INTEGER) * 60 + "
    f"COALESCE(TRY_CAST(NULLIF({_g(7)}, '') AS INTEGER), 0)) END) END"
)

_REPORT_DATE = (
    "CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END"
)

TYPED_FEED_CTE = f"""typed AS (
  SELECT batch_id, hashtag, report_date AS raw_report_date, views, likes, shares, comments,
         TRY_CAST(engagement_rate AS DECIMAL(10,4)) AS rate, extracted_at AS raw_extracted_at,
         {_REPORT_DATE} AS rd, {_EXTRACTED_AT} AS ts
  FROM tag_feed
),
day_frame AS (
  SELECT batch_id, hashtag AS hashtag_name, rd AS report_date, views, likes, shares, comments,
         rate AS engagement_rate, ts AS extracted_at
  FROM typed WHERE rd IS NOT NULL
),
records AS (
  SELECT * FROM day_frame WHERE hashtag_name IS NOT NULL AND length(hashtag_name) <= 255
)"""

LATEST_CTE = """latest AS (
  SELECT batch_id, hashtag_name, report_date, views, likes, shares, comments, engagement_rate,
         extracted_at, deliveries
  FROM (
    SELECT *, row_number() OVER w AS rn,
           count(*) OVER (PARTITION BY hashtag_name, report_date) AS deliveries
    FROM records
    WINDOW w AS (PARTITION BY hashtag_name, report_date ORDER BY extracted_at DESC NULLS LAST,
                 batch_id DESC NULLS LAST, views DESC NULLS LAST, likes DESC NULLS LAST,
                 shares DESC NULLS LAST, comments DESC NULLS LAST, engagement_rate DESC NULLS LAST)
  ) WHERE rn = 1
)"""


def _half_away(n: str, d: str, places: int) -> str:
    """round(n / d * 10^places) half away from zero, on integers: the signed units."""
    scale = 10**places
    an = f"abs(CAST({n} AS HUGEINT))"
    ad = f"abs(CAST({d} AS HUGEINT))"
    sign = f"(CASE WHEN (CAST({n} AS HUGEINT) < 0) <> (CAST({d} AS HUGEINT) < 0) THEN -1 ELSE 1 END)"
    units = f"({sign} * ((2 * {scale} * {an} + {ad}) // (2 * {ad})))"
    return f"(CASE WHEN {n} IS NOT NULL AND {d} IS NOT NULL AND {d} <> 0 THEN {units} END)"


def _rate_from_units(units: str) -> str:
    """A count of 1/10000 units as DECIMAL(10,4)."""
    return f"CAST(CAST({units} AS DOUBLE) / 10000 AS DECIMAL(10,4))"


def _mean_rate(col: str) -> str:
    """Unweighted mean of a DECIMAL(10,4) column, half away from zero to 4 places."""
    return _rate_from_units(_half_away(f"CAST(sum({col}) * 10000 AS HUGEINT)", f"(count({col}) * 10000)", 4))


CALENDAR_CTE = """calendar AS (
  SELECT CAST(d AS DATE) AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(isodow(d) % 7 AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         isodow(d) IN (6, 7) AS is_weekend
  FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Feed queries ------------------------------------------------------------------

INGEST_RECORDS_SQL = _with(TYPED_FEED_CTE) + "SELECT * FROM records"

QUARANTINE_BAD_RECORDS_SQL = _with(TYPED_FEED_CTE) + """
SELECT batch_id, hashtag, raw_report_date AS report_date, views, raw_extracted_at AS extracted_at,
       CASE WHEN hashtag IS NULL THEN 'null_hashtag'
            WHEN length(hashtag) > 255 THEN 'hashtag_too_long'
            ELSE 'bad_report_date' END AS reason
FROM typed
WHERE hashtag IS NULL OR length(hashtag) > 255 OR rd IS NULL"""

DEDUPE_LATEST_RECORDS_SQL = _with(TYPED_FEED_CTE, LATEST_CTE) + """
SELECT hashtag_name, report_date, batch_id, views, likes, shares, comments, engagement_rate,
       extracted_at, deliveries FROM latest"""

DAILY_SUMMARY_SQL = _with(TYPED_FEED_CTE, LATEST_CTE) + """
SELECT report_date, count(*) AS hashtags, CAST(sum(views) AS BIGINT) AS total_views,
       avg(CAST(engagement_rate AS DOUBLE)) AS mean_rate, count(*) FILTER (WHERE views IS NULL) AS null_views
FROM latest GROUP BY report_date"""

_DERIVED = _rate_from_units(
    "(CASE WHEN views IS NULL OR views = 0 OR likes IS NULL OR shares IS NULL OR comments IS NULL THEN NULL ELSE "
    + _half_away("(likes + shares + comments)", "views", 4)
    + " END)"
)

ENGAGEMENT_RATE_SQL = _with(TYPED_FEED_CTE, LATEST_CTE) + f"""
SELECT hashtag_name, report_date, {_DERIVED} AS derived_rate FROM latest"""

FLOOR_METRIC_SQL = _with(TYPED_FEED_CTE, LATEST_CTE) + """
SELECT hashtag_name, report_date, views,
       CASE WHEN views IS NULL THEN NULL WHEN views < 100 THEN 100 ELSE views END AS floored_views
FROM latest"""

RATE_MISMATCH_SQL = _with(TYPED_FEED_CTE, LATEST_CTE) + f"""
SELECT hashtag_name, report_date, stated_rate, derived_rate,
       CAST(stated_rate - derived_rate AS DECIMAL(10,4)) AS difference
FROM (SELECT hashtag_name, report_date, engagement_rate AS stated_rate, {_DERIVED} AS derived_rate FROM latest)
WHERE stated_rate IS NOT NULL AND derived_rate IS NOT NULL AND abs(stated_rate - derived_rate) > 0.0100"""

RESTATEMENT_AUDIT_SQL = _with(TYPED_FEED_CTE) + """
SELECT hashtag_name, report_date, count(*) AS deliveries,
       count(DISTINCT struct_pack(v := views, l := likes, s := shares, c := comments, r := engagement_rate)) AS distinct_values,
       min(views) AS min_views, max(views) AS max_views
FROM records GROUP BY hashtag_name, report_date
HAVING count(DISTINCT struct_pack(v := views, l := likes, s := shares, c := comments, r := engagement_rate)) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = _with(TYPED_FEED_CTE) + """
SELECT report_date, CAST(CAST(extracted_at AS DATE) - report_date AS INTEGER) AS lag_days,
       count(*) AS records, count(DISTINCT hashtag_name) AS hashtags
FROM records GROUP BY 1, 2"""

CONFORM_TO_CALENDAR_SQL = _with(TYPED_FEED_CTE) + """
SELECT report_date, count(*) AS records,
       report_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' AS in_calendar
FROM records GROUP BY report_date"""

CATEGORIZE_HASHTAGS_SQL = _with(TYPED_FEED_CTE) + """
SELECT n.hashtag_name, COALESCE(c.category, 'General') AS category
FROM (SELECT DISTINCT hashtag_name FROM records) n
LEFT JOIN tag_catalog c ON c.hashtag_name = n.hashtag_name"""

NEW_HASHTAGS_PER_DAY_SQL = _with(TYPED_FEED_CTE) + """,
firsts AS (
  SELECT hashtag_name, min(report_date) AS first_day FROM records
  WHERE hashtag_name NOT IN (SELECT hashtag_name FROM hashtag_dim WHERE hashtag_name IS NOT NULL)
  GROUP BY hashtag_name
)
SELECT f.first_day AS report_date, count(DISTINCT f.hashtag_name) AS new_hashtags, count(*) AS new_records
FROM firsts f JOIN records r ON r.hashtag_name = f.hashtag_name AND r.report_date = f.first_day
GROUP BY f.first_day"""

BATCH_SUMMARY_SQL = _with(TYPED_FEED_CTE) + """
SELECT batch_id, count(*) AS record_count,
       count(*) FILTER (WHERE hashtag IS NULL OR length(hashtag) > 255 OR rd IS NULL) AS invalid_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tag_feed f WHERE f.batch_id = t.batch_id)) AS repeated_count,
       count(*) FILTER (WHERE NOT (hashtag IS NULL OR length(hashtag) > 255 OR rd IS NULL)
                        AND CAST(ts AS DATE) - rd >= 2) AS late_count,
       min(ts) AS first_extracted_at, max(ts) AS last_extracted_at
FROM typed t GROUP BY batch_id"""

_DQ = _with(TYPED_FEED_CTE) + """
SELECT report_date, observed, observed = 0 AS passed
FROM (SELECT report_date, count(*) FILTER (WHERE @cond@) AS observed FROM day_frame GROUP BY report_date)"""

DQ_NULL_HASHTAG_SQL = _DQ.replace("@cond@", "hashtag_name IS NULL")
DQ_NULL_VIEWS_SQL = _DQ.replace("@cond@", "views IS NULL")
DQ_NEGATIVE_VIEWS_SQL = _DQ.replace("@cond@", "views < 0")
DQ_NEGATIVE_ENGAGEMENT_SQL = _DQ.replace("@cond@", "engagement_rate < 0")

_GATE_DAYS = """days AS (
  SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2024-02-26', DATE '2024-05-01', INTERVAL 1 DAY) t(d)
)"""

DQ_MIN_RECORDS_SQL = _with(TYPED_FEED_CTE, _GATE_DAYS) + """
SELECT d.report_date, count(f.report_date) AS observed, count(f.report_date) >= 1 AS passed
FROM days d LEFT JOIN day_frame f ON f.report_date = d.report_date GROUP BY d.report_date"""

DQ_REPORT_SQL = _with(TYPED_FEED_CTE, _GATE_DAYS) + """,
counts AS (
  SELECT d.report_date,
         count(*) FILTER (WHERE f.report_date IS NOT NULL AND f.hashtag_name IS NULL) AS null_hashtag,
         count(*) FILTER (WHERE f.views IS NULL AND f.report_date IS NOT NULL) AS null_views,
         count(*) FILTER (WHERE f.views < 0) AS negative_views,
         count(*) FILTER (WHERE f.engagement_rate < 0) AS negative_engagement,
         count(f.report_date) AS min_records
  FROM days d LEFT JOIN day_frame f ON f.report_date = d.report_date GROUP BY d.report_date
),
checks AS (
  SELECT report_date, 'null_hashtag' AS check_name, 1 AS check_order, null_hashtag AS observed, null_hashtag = 0 AS passed FROM counts
  UNION ALL SELECT report_date, 'null_views', 2, null_views, null_views = 0 FROM counts
  UNION ALL SELECT report_date, 'negative_views', 3, negative_views, negative_views = 0 FROM counts
  UNION ALL SELECT report_date, 'negative_engagement', 4, negative_engagement, negative_engagement = 0 FROM counts
  UNION ALL SELECT report_date, 'min_records', 5, min_records, min_records >= 1 FROM counts
)
SELECT c.report_date, c.check_name, CAST(c.check_order AS INTEGER) AS check_order, c.observed, c.passed,
       (SELECT c2.check_name FROM checks c2 WHERE c2.report_date = c.report_date AND NOT c2.passed
        ORDER BY c2.check_order LIMIT 1) AS gate_failure
FROM checks c"""

HEAVY_HITTER_HASHTAGS_SQL = """
SELECT hashtag, CAST(count(*) AS DOUBLE) AS record_estimate,
       count(*) / (SELECT count(*) FROM tag_feed) AS share_estimate
FROM tag_feed WHERE hashtag IS NOT NULL GROUP BY hashtag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM tag_feed)"""

# Staging, dimension and fact queries ---------------------------------------------

DAILY_ROLLUP_SQL = """
SELECT s.report_date AS date_id, d.hashtag_id,
       CAST(sum(s.views) AS BIGINT) AS views, CAST(sum(s.likes) AS BIGINT) AS likes,
       CAST(sum(s.shares) AS BIGINT) AS shares, CAST(sum(s.comments) AS BIGINT) AS comments,
       @mean@ AS engagement_rate,
       count(*) AS source_rows
FROM tag_staging s JOIN hashtag_dim d ON d.hashtag_name = s.hashtag_name
WHERE s.report_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY s.report_date, d.hashtag_id""".replace("@mean@", _mean_rate("s.engagement_rate"))

LOOKUP_HASHTAG_ID_SQL = """
SELECT s.id, s.hashtag_name, s.report_date, d.hashtag_id
FROM tag_staging s JOIN hashtag_dim d ON d.hashtag_name = s.hashtag_name"""

NEW_HASHTAGS_SQL = """
SELECT hashtag_name, min(report_date) AS first_report_date, count(*) AS staged_rows
FROM tag_staging s
WHERE NOT EXISTS (SELECT 1 FROM hashtag_dim d WHERE d.hashtag_name = s.hashtag_name)
GROUP BY hashtag_name"""

SCAN_DAY_SQL = "SELECT * FROM tag_facts WHERE date_id = DATE '2024-03-05'"

STAR_JOIN_SQL = _with(CALENDAR_CTE) + """
SELECT f.fact_id, f.date_id, d.hashtag_name, d.category, c.year, c.month, c.week_of_year,
       c.day_of_week, c.is_weekend, f.views, f.engagement_rate
FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id JOIN calendar c ON c.date_id = f.date_id"""

DAILY_RANK_SQL = """
SELECT fact_id, date_id, hashtag_id, views,
       CAST(rank() OVER (PARTITION BY date_id ORDER BY views DESC NULLS FIRST) AS INTEGER) AS rank_by_views
FROM tag_facts"""

PERIOD_TOTALS_SQL = """
SELECT hashtag_id, CAST(sum(views) AS BIGINT) AS total_views, count(*) AS fact_rows
FROM tag_facts WHERE date_id BETWEEN DATE '2024-02-25' AND DATE '2024-03-09' AND hashtag_id IS NOT NULL
GROUP BY hashtag_id"""

TOP_HASHTAGS_SQL = """
SELECT hashtag_name, total_views, rank_by_views FROM (
  SELECT d.hashtag_name, d.hashtag_id, f.views AS total_views,
         CAST(rank() OVER (ORDER BY f.views DESC NULLS FIRST) AS INTEGER) AS rank_by_views
  FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id
  WHERE f.date_id = DATE '2024-03-09'
) ORDER BY rank_by_views, hashtag_name, hashtag_id LIMIT 10"""

ENGAGEMENT_TREND_SQL = _with(CALENDAR_CTE) + """
SELECT f.date_id, d.hashtag_name, avg(CAST(f.engagement_rate AS DOUBLE)) AS avg_engagement,
       CAST(sum(f.views) AS BIGINT) AS total_views
FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id JOIN calendar c ON c.date_id = f.date_id
WHERE c.year = 2024 GROUP BY f.date_id, d.hashtag_name ORDER BY f.date_id DESC"""

_GROWTH = _half_away("((cur - prev) * 100)", "prev", 2)

WEEK_OVER_WEEK_SQL = f"""
SELECT hashtag_name, CAST(cur AS BIGINT) AS current_week, CAST(prev AS BIGINT) AS previous_week,
       CAST(CAST({_GROWTH} AS DOUBLE) / 100 AS DECIMAL(22,2)) AS growth_percent
FROM (
  SELECT hashtag_id, any_value(hashtag_name) AS hashtag_name,
         sum(views) FILTER (date_id >= DATE '2024-03-02') AS cur,
         sum(views) FILTER (date_id <= DATE '2024-03-02') AS prev
  FROM tag_facts JOIN hashtag_dim USING (hashtag_id)
  WHERE date_id >= DATE '2024-02-24'
  GROUP BY hashtag_id
  HAVING max(date_id) >= DATE '2024-03-02'
)
ORDER BY growth_percent DESC NULLS LAST"""

TREND_14_DAY_SQL = """
SELECT f.date_id, d.hashtag_name, CAST(sum(f.views) AS BIGINT) AS total_views,
       avg(CAST(f.engagement_rate AS DOUBLE)) AS avg_engagement
FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id
WHERE f.date_id BETWEEN DATE '2024-02-25' AND DATE '2024-03-09'
GROUP BY f.date_id, d.hashtag_name"""

EXPECTED_GRID_SQL = """
SELECT d.hashtag_id, CAST(t.day AS DATE) AS date_id
FROM hashtag_dim d, range(DATE '2024-01-01', DATE '2024-03-11', INTERVAL 1 DAY) t(day)"""

COMPLETENESS_SQL = """
SELECT d.hashtag_id, d.hashtag_name, CAST(14 AS BIGINT) AS days_expected,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS days_present, 100.0 * COALESCE(p.n, 0) / 14 AS completeness_pct
FROM hashtag_dim d LEFT JOIN (
  SELECT hashtag_id, count(DISTINCT date_id) AS n FROM tag_facts
  WHERE date_id BETWEEN DATE '2024-02-25' AND DATE '2024-03-09' GROUP BY hashtag_id
) p ON p.hashtag_id = d.hashtag_id"""

OVERVIEW_KPIS_SQL = """
WITH per AS (
  SELECT d.hashtag_name, sum(f.views) AS v, avg(f.engagement_rate) AS r, count(f.engagement_rate) AS rn
  FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id
  WHERE f.date_id BETWEEN DATE '2024-02-25' AND DATE '2024-03-09' GROUP BY d.hashtag_name
)
SELECT (SELECT count(*) FROM hashtag_dim) AS hashtags,
       (SELECT count(DISTINCT category) FROM hashtag_dim) AS categories,
       (SELECT CAST(sum(v) AS BIGINT) FROM per) AS total_views,
       (SELECT hashtag_name FROM per WHERE v IS NOT NULL ORDER BY v DESC, hashtag_name LIMIT 1) AS top_by_views,
       (SELECT hashtag_name FROM per WHERE rn > 0 ORDER BY CAST(r AS DOUBLE) DESC, hashtag_name LIMIT 1) AS top_by_engagement"""

CATEGORY_DAILY_TOTALS_SQL = """
SELECT f.date_id, d.category, CAST(sum(f.views) AS BIGINT) AS total_views,
       count(DISTINCT f.hashtag_id) AS hashtags, avg(CAST(f.engagement_rate AS DOUBLE)) AS avg_engagement
FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id GROUP BY f.date_id, d.category"""

CATEGORY_LEADERS_SQL = """
SELECT date_id, category, hashtag_name, views FROM (
  SELECT f.date_id, d.category, d.hashtag_name, f.views,
         row_number() OVER (PARTITION BY f.date_id, d.category ORDER BY f.views DESC, d.hashtag_name, f.fact_id) AS rn
  FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id WHERE f.views IS NOT NULL
) WHERE rn = 1"""

MONTHLY_TOTALS_SQL = """
SELECT hashtag_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(shares) AS BIGINT) AS total_shares, CAST(sum(comments) AS BIGINT) AS total_comments,
       count(DISTINCT date_id) AS fact_days
FROM tag_facts
WHERE hashtag_id IS NOT NULL AND date_id BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2, 3"""

WEEKDAY_PATTERN_SQL = _with(CALENDAR_CTE) + """
SELECT d.category, c.day_of_week, count(*) AS fact_rows, CAST(sum(f.views) AS BIGINT) AS total_views,
       CAST(sum(f.views) AS DOUBLE) / count(f.views) AS avg_views, avg(CAST(f.engagement_rate AS DOUBLE)) AS avg_engagement
FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id JOIN calendar c ON c.date_id = f.date_id
GROUP BY d.category, c.day_of_week"""

HASHTAG_LIFETIME_STATS_SQL = """
SELECT hashtag_id, min(date_id) AS first_date, max(date_id) AS last_date, count(DISTINCT date_id) AS active_days,
       CAST(sum(views) AS BIGINT) AS total_views, max(views) AS peak_views,
       min(date_id) FILTER (WHERE views = peak) AS peak_date
FROM (SELECT *, max(views) OVER (PARTITION BY hashtag_id) AS peak FROM tag_facts WHERE hashtag_id IS NOT NULL)
GROUP BY hashtag_id"""

RANK_MOVERS_SQL = """
WITH ranked AS (
  SELECT date_id, hashtag_id, rank() OVER (PARTITION BY date_id ORDER BY views DESC NULLS FIRST) AS r FROM tag_facts
), best AS (
  SELECT hashtag_id, min(r) FILTER (WHERE date_id = DATE '2024-03-09') AS today,
         min(r) FILTER (WHERE date_id = DATE '2024-03-08') AS yesterday
  FROM ranked WHERE hashtag_id IS NOT NULL GROUP BY hashtag_id
)
SELECT hashtag_id, CAST(today AS INTEGER) AS rank_today, CAST(yesterday AS INTEGER) AS rank_yesterday,
       CAST(yesterday - today AS INTEGER) AS rank_change
FROM best WHERE today IS NOT NULL AND yesterday IS NOT NULL"""

FACT_STAGING_RECONCILE_SQL = """
WITH expected AS (
  SELECT s.report_date AS date_id, d.hashtag_id, sum(s.views) AS views, sum(s.likes) AS likes,
         sum(s.shares) AS shares, sum(s.comments) AS comments,
         sum(s.engagement_rate) AS rs, count(s.engagement_rate) AS rn
  FROM tag_staging s JOIN hashtag_dim d ON d.hashtag_name = s.hashtag_name
  WHERE s.report_date BETWEEN DATE '2024-02-10' AND DATE '2024-03-10' GROUP BY 1, 2
), actual AS (
  SELECT date_id, hashtag_id, sum(views) AS views, sum(likes) AS likes, sum(shares) AS shares,
         sum(comments) AS comments, sum(engagement_rate) AS rs, count(engagement_rate) AS rn
  FROM tag_facts WHERE date_id BETWEEN DATE '2024-02-10' AND DATE '2024-03-10' AND hashtag_id IS NOT NULL
  GROUP BY 1, 2
), both_sides AS (
  SELECT COALESCE(e.date_id, a.date_id) AS date_id, COALESCE(e.hashtag_id, a.hashtag_id) AS hashtag_id,
         e.date_id IS NOT NULL AS in_e, a.date_id IS NOT NULL AS in_a, e.views AS ev, a.views AS av,
         e.views IS DISTINCT FROM a.views OR e.likes IS DISTINCT FROM a.likes
           OR e.shares IS DISTINCT FROM a.shares OR e.comments IS DISTINCT FROM a.comments
           OR (CASE WHEN e.rn > 0 THEN (2 * abs(CAST(e.rs * 10000 AS HUGEINT)) + e.rn) // (2 * e.rn) * sign(e.rs) END)
              IS DISTINCT FROM
              (CASE WHEN a.rn > 0 THEN (2 * abs(CAST(a.rs * 10000 AS HUGEINT)) + a.rn) // (2 * a.rn) * sign(a.rs) END) AS differs
  FROM expected e FULL OUTER JOIN actual a ON a.date_id = e.date_id AND a.hashtag_id = e.hashtag_id
)
SELECT date_id, hashtag_id,
       CASE WHEN NOT in_a THEN 'missing_fact' WHEN NOT in_e THEN 'missing_staging' ELSE 'different' END AS status,
       CAST(ev AS BIGINT) AS expected_views, CAST(av AS BIGINT) AS actual_views
FROM both_sides WHERE NOT in_a OR NOT in_e OR differs"""

# Constraint finders --------------------------------------------------------------

VIOLATIONS_NOT_NULL_SQL = """
SELECT 'tag_staging' AS table_name, id AS row_id, 'hashtag_name' AS column_name FROM tag_staging WHERE hashtag_name IS NULL
UNION ALL SELECT 'tag_staging', id, 'report_date' FROM tag_staging WHERE report_date IS NULL
UNION ALL SELECT 'hashtag_dim', hashtag_id, 'hashtag_name' FROM hashtag_dim WHERE hashtag_name IS NULL
UNION ALL SELECT 'tag_facts', fact_id, 'hashtag_id' FROM tag_facts WHERE hashtag_id IS NULL
UNION ALL SELECT 'tag_facts', fact_id, 'date_id' FROM tag_facts WHERE date_id IS NULL"""

VIOLATIONS_UNIQUE_SQL = """
SELECT 'tag_staging' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count
FROM tag_staging WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tag_staging', 'hashtag_name,report_date', hashtag_name || '|' || strftime(report_date, '%Y-%m-%d'), count(*)
FROM tag_staging WHERE hashtag_name IS NOT NULL AND report_date IS NOT NULL GROUP BY hashtag_name, report_date HAVING count(*) > 1
UNION ALL SELECT 'hashtag_dim', 'hashtag_id', CAST(hashtag_id AS VARCHAR), count(*)
FROM hashtag_dim WHERE hashtag_id IS NOT NULL GROUP BY hashtag_id HAVING count(*) > 1
UNION ALL SELECT 'hashtag_dim', 'hashtag_name', hashtag_name, count(*)
FROM hashtag_dim WHERE hashtag_name IS NOT NULL GROUP BY hashtag_name HAVING count(*) > 1
UNION ALL SELECT 'tag_facts', 'fact_id', CAST(fact_id AS VARCHAR), count(*)
FROM tag_facts WHERE fact_id IS NOT NULL GROUP BY fact_id HAVING count(*) > 1
UNION ALL SELECT 'tag_facts', 'date_id,hashtag_id', strftime(date_id, '%Y-%m-%d') || '|' || CAST(hashtag_id AS VARCHAR), count(*)
FROM tag_facts WHERE date_id IS NOT NULL AND hashtag_id IS NOT NULL GROUP BY date_id, hashtag_id HAVING count(*) > 1"""

VIOLATIONS_CHECK_SQL = """
SELECT fact_id, 'views_nonnegative' AS constraint_name, date_id, hashtag_id FROM tag_facts WHERE views < 0
UNION ALL SELECT fact_id, 'likes_nonnegative', date_id, hashtag_id FROM tag_facts WHERE likes < 0
UNION ALL SELECT fact_id, 'shares_nonnegative', date_id, hashtag_id FROM tag_facts WHERE shares < 0
UNION ALL SELECT fact_id, 'comments_nonnegative', date_id, hashtag_id FROM tag_facts WHERE comments < 0
UNION ALL SELECT fact_id, 'rate_in_range', date_id, hashtag_id FROM tag_facts WHERE engagement_rate < 0 OR engagement_rate > 1"""

VIOLATIONS_FOREIGN_KEY_SQL = """
SELECT fact_id, 'hashtag_id' AS column_name, CAST(hashtag_id AS VARCHAR) AS missing_value FROM tag_facts f
WHERE hashtag_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hashtag_dim d WHERE d.hashtag_id = f.hashtag_id)
UNION ALL
SELECT fact_id, 'date_id', strftime(date_id, '%Y-%m-%d') FROM tag_facts
WHERE date_id IS NOT NULL AND date_id NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'"""

VIOLATIONS_WIDTH_SQL = """
SELECT 'tag_feed' AS table_name, 'hashtag' AS column_name, hashtag AS value, CAST(length(hashtag) AS INTEGER) AS value_length, count(*) AS occurrences
FROM tag_feed WHERE length(hashtag) > 255 GROUP BY hashtag
UNION ALL SELECT 'tag_staging', 'hashtag_name', hashtag_name, CAST(length(hashtag_name) AS INTEGER), count(*)
FROM tag_staging WHERE length(hashtag_name) > 255 GROUP BY hashtag_name
UNION ALL SELECT 'hashtag_dim', 'hashtag_name', hashtag_name, CAST(length(hashtag_name) AS INTEGER), count(*)
FROM hashtag_dim WHERE length(hashtag_name) > 255 GROUP BY hashtag_name
UNION ALL SELECT 'hashtag_dim', 'category', category, CAST(length(category) AS INTEGER), count(*)
FROM hashtag_dim WHERE length(category) > 100 GROUP BY category"""

TABLE_COUNTS_SQL = """
SELECT 'hashtag_dim' AS table_name, count(*) AS row_count FROM hashtag_dim
UNION ALL SELECT 'tag_catalog', count(*) FROM tag_catalog
UNION ALL SELECT 'tag_facts', count(*) FROM tag_facts
UNION ALL SELECT 'tag_feed', count(*) FROM tag_feed
UNION ALL SELECT 'tag_staging', count(*) FROM tag_staging
ORDER BY table_name"""

BUILD_DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(isodow(d) % 7 AS INTEGER) AS day_of_week,
       isodow(d) IN (6, 7) AS is_weekend
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)"""

CATEGORY_WEEK_OVER_WEEK_SQL = """
WITH t AS (
  SELECT d.category,
         sum(f.views) FILTER (WHERE f.date_id BETWEEN DATE '2024-03-03' AND DATE '2024-03-09') AS cur,
         sum(f.views) FILTER (WHERE f.date_id BETWEEN DATE '2024-02-25' AND DATE '2024-03-02') AS prev
  FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id
  WHERE f.date_id BETWEEN DATE '2024-02-25' AND DATE '2024-03-09' GROUP BY d.category
)
SELECT category, CAST(cur AS BIGINT) AS current_week, CAST(prev AS BIGINT) AS previous_week,
       CAST(CAST(@growth@ AS DOUBLE) / 100 AS DECIMAL(22,2)) AS growth_percent
FROM t""".replace("@growth@", _GROWTH)

QUARANTINE_TREND_SQL = _with(TYPED_FEED_CTE) + """
SELECT batch_id, CASE WHEN hashtag IS NULL THEN 'null_hashtag' WHEN length(hashtag) > 255 THEN 'hashtag_too_long'
                      ELSE 'bad_report_date' END AS reason, count(*) AS records
FROM typed WHERE hashtag IS NULL OR length(hashtag) > 255 OR rd IS NULL GROUP BY 1, 2"""

HASHTAG_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT hashtag_id, date_id FROM tag_facts WHERE hashtag_id IS NOT NULL AND date_id IS NOT NULL),
runs AS (
  SELECT hashtag_id, min(date_id) AS s, max(date_id) AS e, count(*) AS n FROM (
    SELECT hashtag_id, date_id, date_id - CAST(row_number() OVER (PARTITION BY hashtag_id ORDER BY date_id) AS INTEGER) AS g FROM d
  ) GROUP BY hashtag_id, g
)
SELECT hashtag_id, longest_streak_days, streak_start, streak_end, fact_days FROM (
  SELECT hashtag_id, n AS longest_streak_days, s AS streak_start, e AS streak_end,
         sum(n) OVER (PARTITION BY hashtag_id) AS fact_days,
         row_number() OVER (PARTITION BY hashtag_id ORDER BY n DESC, s) AS rn
  FROM runs
) WHERE rn = 1"""

# Warehouse writes whose results carry no generated ids ------------------------------

_RANKABLE_DAYS = """known AS (
  SELECT f.date_id, f.hashtag_id, f.views FROM tag_facts f JOIN hashtag_dim d ON d.hashtag_id = f.hashtag_id
),
good_days AS (
  SELECT date_id FROM known GROUP BY date_id
  HAVING count(*) = count(DISTINCT hashtag_id) AND count(*) FILTER (WHERE views < 0) = 0
)"""

BUILD_RANK_SQL = _with(_RANKABLE_DAYS) + """
SELECT date_id AS report_date, hashtag_id, views AS total_views,
       CAST(rank() OVER (ORDER BY views DESC NULLS FIRST) AS INTEGER) AS rank_by_views
FROM known WHERE date_id = DATE '2024-03-05' AND date_id IN (SELECT date_id FROM good_days)"""

RANK_REPLACE_DAY_SQL = _with(_RANKABLE_DAYS) + """
SELECT date_id AS report_date, hashtag_id, views AS total_views,
       CAST(rank() OVER (PARTITION BY date_id ORDER BY views DESC NULLS FIRST) AS INTEGER) AS rank_by_views
FROM known WHERE date_id IN (SELECT date_id FROM good_days)"""

STAGING_CLEAR_DAY_SQL = "SELECT * FROM tag_staging WHERE report_date <> DATE '2024-03-05'"

SEED_HASHTAGS_SQL = """
SELECT CAST(catalog_order AS BIGINT) AS hashtag_id, hashtag_name, category,
       TIMESTAMP '2024-05-02 00:00:00' AS created_at, true AS is_active
FROM tag_catalog"""

WAREHOUSE_INIT_SQL = """
SELECT 'agg_hashtag_rank' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_date', 4018
UNION ALL SELECT 'dim_hashtag', (SELECT count(DISTINCT hashtag_name) FROM tag_catalog)
UNION ALL SELECT 'fact_hashtag_daily', 0
UNION ALL SELECT 'stg_hashtag_raw', 0
ORDER BY table_name"""

def _fold_md5(text: str) -> str:
    digest = f"md5({text})"
    acc = "CAST(0 AS HUGEINT)"
    for i in range(4):
        chunk = f"CAST(('0x' || substr({digest}, {8 * i + 1}, 8)) AS UBIGINT)"
        acc = f"(({acc} * 4294967296 + {chunk}) % 100000000)"
    return f"CAST({acc} AS BIGINT)"


STABLE_KEY_HASH_SQL = _with(TYPED_FEED_CTE, LATEST_CTE) + f"""
SELECT hashtag_name, report_date,
       {_fold_md5("hashtag_name || '_' || strftime(report_date, '%Y-%m-%d')")} AS key_hash
FROM latest"""


def _null_profile_sql() -> str:
    from tagmart import schemas

    parts = []
    for table, schema in schemas.INPUT_TABLES.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE \"{field.name}\" IS NULL) AS null_count FROM {table}"
            )
    union = "\nUNION ALL ".join(parts)
    return (
        "SELECT table_name, column_name, row_count, null_count, "
        "CASE WHEN row_count > 0 THEN 100.0 * null_count / row_count END AS null_percent, "
        "CASE WHEN row_count > 0 THEN 100.0 * null_count / row_count <= 0 END AS within_limit\n"
        f"FROM ({union})"
    )


NULL_PROFILE_SQL = _null_profile_sql()

POLL_GAINS_SQL = f"""WITH {TYPED_FEED_CTE},
polls AS (
  SELECT hashtag_name, report_date, extracted_at, views
  FROM records WHERE views IS NOT NULL AND extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hashtag_name, report_date, extracted_at
                             ORDER BY batch_id DESC, views DESC) = 1
)
SELECT *, lag(views) OVER w AS previous_views, views - coalesce(lag(views) OVER w, 0) AS gained_views
FROM polls WINDOW w AS (PARTITION BY hashtag_name, report_date ORDER BY extracted_at)"""

# The current record after a batch is the one with the greatest place in the order of all deliveries.
RECORD_HISTORY_SQL = f"""WITH {TYPED_FEED_CTE},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag_name, report_date
    ORDER BY extracted_at NULLS FIRST, batch_id, views NULLS FIRST, likes NULLS FIRST, shares NULLS FIRST,
             comments NULLS FIRST, engagement_rate NULLS FIRST) AS place
  FROM records
),
batches AS (
  SELECT DISTINCT hashtag_name, report_date, batch_id AS from_batch,
         max(place) OVER (PARTITION BY hashtag_name, report_date ORDER BY batch_id) AS place
  FROM placed
),
current AS (
  SELECT b.*, p.views, p.likes, p.shares, p.comments, p.engagement_rate,
         concat_ws('|', coalesce(p.views::text, '-'), coalesce(p.likes::text, '-'), coalesce(p.shares::text, '-'),
                   coalesce(p.comments::text, '-'), coalesce(p.engagement_rate::text, '-')) AS kept
  FROM batches b JOIN placed p USING (hashtag_name, report_date, place)
),
changes AS (
  SELECT * FROM current
  QUALIFY kept IS DISTINCT FROM lag(kept) OVER (PARTITION BY hashtag_name, report_date ORDER BY from_batch)
)
SELECT * EXCLUDE (place, kept),
       lead(from_batch) OVER (PARTITION BY hashtag_name, report_date ORDER BY from_batch) AS until_batch
FROM changes"""

LOAD_STATUS_SQL = f"""WITH {TYPED_FEED_CTE},
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS report_date),
counted AS (
  SELECT report_date,
         (SELECT count(*) FROM records r WHERE r.report_date = d.report_date) AS landed_records,
         (SELECT count(*) FROM tag_staging s WHERE s.report_date = d.report_date) AS staged_rows,
         (SELECT count(*) FROM tag_facts f WHERE f.date_id = d.report_date) AS fact_rows,
         (SELECT CASE WHEN bool_or(views IS NULL) THEN 'null_views' WHEN bool_or(views < 0) THEN 'negative_views'
                      WHEN bool_or(engagement_rate < 0) THEN 'negative_engagement' END
          FROM tag_staging s WHERE s.report_date = d.report_date) AS failed_check
  FROM days d
)
SELECT *, CASE WHEN fact_rows > 0 THEN 'loaded' WHEN failed_check IS NOT NULL THEN 'failed_check'
               WHEN staged_rows > 0 THEN 'staged' WHEN landed_records > 0 THEN 'landed' ELSE 'missing' END AS status
FROM counted"""

VIOLATIONS_RATE_WIDTH_SQL = """WITH rates AS (
  SELECT 'stated' AS rate_kind, engagement_rate AS rate FROM tag_feed
  UNION ALL
  SELECT 'derived', (likes + shares + comments) / nullif(views, 0)::DOUBLE FROM tag_feed
)
SELECT rate_kind, count(rate) AS records, count(*) FILTER (NOT isfinite(rate) OR abs(rate) >= 999999.99995) AS too_wide,
       min(rate) FILTER (isfinite(rate)) AS least_rate, max(rate) FILTER (isfinite(rate)) AS greatest_rate
FROM rates GROUP BY rate_kind"""

VIEW_SPIKES_SQL = """WITH daily AS (
  SELECT date_id, hashtag_id, hashtag_name, sum(views)::BIGINT AS views
  FROM tag_facts JOIN hashtag_dim USING (hashtag_id) WHERE views IS NOT NULL GROUP BY ALL
),
usual AS (
  SELECT d.*, count(*) AS baseline_days, sum(b.views) AS total
  FROM daily d JOIN daily b ON b.hashtag_id = d.hashtag_id AND b.date_id BETWEEN d.date_id - 7 AND d.date_id - 1
  GROUP BY ALL
)
SELECT * EXCLUDE total, total / baseline_days::DOUBLE AS baseline_views,
       views / (total / baseline_days::DOUBLE) AS spike_ratio
FROM usual WHERE total > 0 AND views * baseline_days >= 2 * total"""

HASHTAG_RETENTION_SQL = """WITH active AS (
  SELECT DISTINCT hashtag_id, date_trunc('week', date_id)::DATE AS week
  FROM tag_facts SEMI JOIN hashtag_dim USING (hashtag_id)
  WHERE date_id BETWEEN DATE '2020-01-01' AND DATE '2024-03-03'
),
firsts AS (SELECT hashtag_id, min(week) AS cohort_week FROM active GROUP BY hashtag_id),
cohorts AS (SELECT cohort_week, count(*) AS hashtags FROM firsts GROUP BY cohort_week),
grid AS (
  SELECT *, unnest(generate_series(cohort_week, DATE '2024-02-26', INTERVAL 7 DAY))::DATE AS week FROM cohorts
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, hashtags, active_hashtags,
       100.0::DOUBLE * active_hashtags / hashtags AS retention_pct
FROM (
  SELECT g.*, (SELECT count(*) FROM active a JOIN firsts f USING (hashtag_id)
               WHERE a.week = g.week AND f.cohort_week = g.cohort_week) AS active_hashtags
  FROM grid g
)"""

ENFORCE_FACT_CONSTRAINTS_SQL = """WITH judged AS (
  SELECT *, CASE WHEN hashtag_id IS NULL THEN 'null_hashtag'
                 WHEN hashtag_id NOT IN (SELECT hashtag_id FROM hashtag_dim) THEN 'unknown_hashtag'
                 WHEN date_id NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN 'bad_date'
                 WHEN least(views, likes, shares, comments) < 0 THEN 'negative_counter'
                 WHEN engagement_rate NOT BETWEEN 0 AND 1 THEN 'rate_range' END AS broken
  FROM tag_facts
)
SELECT * EXCLUDE broken,
       CASE WHEN broken IS NOT NULL THEN broken
            WHEN row_number() OVER (PARTITION BY date_id, hashtag_id, broken IS NULL ORDER BY created_at DESC, fact_id DESC) > 1
            THEN 'repeated_key' END AS rejected_for
FROM judged"""

# Query name -> reference SQL.
BY_QUERY = {
    "poll_gains": POLL_GAINS_SQL,
    "record_history": RECORD_HISTORY_SQL,
    "load_status": LOAD_STATUS_SQL,
    "violations_rate_width": VIOLATIONS_RATE_WIDTH_SQL,
    "view_spikes": VIEW_SPIKES_SQL,
    "hashtag_retention": HASHTAG_RETENTION_SQL,
    "enforce_fact_constraints": ENFORCE_FACT_CONSTRAINTS_SQL,
    "ingest_records": INGEST_RECORDS_SQL,
    "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
    "dedupe_latest_records": DEDUPE_LATEST_RECORDS_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "engagement_rate": ENGAGEMENT_RATE_SQL,
    "floor_metric": FLOOR_METRIC_SQL,
    "rate_mismatch": RATE_MISMATCH_SQL,
    "restatement_audit": RESTATEMENT_AUDIT_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "conform_to_calendar": CONFORM_TO_CALENDAR_SQL,
    "categorize_hashtags": CATEGORIZE_HASHTAGS_SQL,
    "new_hashtags_per_day": NEW_HASHTAGS_PER_DAY_SQL,
    "batch_summary": BATCH_SUMMARY_SQL,
    "dq_null_hashtag": DQ_NULL_HASHTAG_SQL,
    "dq_null_views": DQ_NULL_VIEWS_SQL,
    "dq_negative_views": DQ_NEGATIVE_VIEWS_SQL,
    "dq_negative_engagement": DQ_NEGATIVE_ENGAGEMENT_SQL,
    "dq_min_records": DQ_MIN_RECORDS_SQL,
    "dq_report": DQ_REPORT_SQL,
    "heavy_hitter_hashtags": HEAVY_HITTER_HASHTAGS_SQL,
    "lookup_hashtag_id": LOOKUP_HASHTAG_ID_SQL,
    "new_hashtags": NEW_HASHTAGS_SQL,
    "scan_day": SCAN_DAY_SQL,
    "star_join": STAR_JOIN_SQL,
    "daily_rank": DAILY_RANK_SQL,
    "period_totals": PERIOD_TOTALS_SQL,
    "top_hashtags": TOP_HASHTAGS_SQL,
    "engagement_trend": ENGAGEMENT_TREND_SQL,
    "week_over_week": WEEK_OVER_WEEK_SQL,
    "trend_14_day": TREND_14_DAY_SQL,
    "expected_grid": EXPECTED_GRID_SQL,
    "completeness": COMPLETENESS_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "category_daily_totals": CATEGORY_DAILY_TOTALS_SQL,
    "category_leaders": CATEGORY_LEADERS_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "weekday_pattern": WEEKDAY_PATTERN_SQL,
    "hashtag_lifetime_stats": HASHTAG_LIFETIME_STATS_SQL,
    "rank_movers": RANK_MOVERS_SQL,
    "fact_staging_reconcile": FACT_STAGING_RECONCILE_SQL,
    "violations_not_null": VIOLATIONS_NOT_NULL_SQL,
    "violations_unique": VIOLATIONS_UNIQUE_SQL,
    "violations_check": VIOLATIONS_CHECK_SQL,
    "violations_foreign_key": VIOLATIONS_FOREIGN_KEY_SQL,
    "violations_width": VIOLATIONS_WIDTH_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "category_week_over_week": CATEGORY_WEEK_OVER_WEEK_SQL,
    "quarantine_trend": QUARANTINE_TREND_SQL,
    "hashtag_streaks": HASHTAG_STREAKS_SQL,
    "daily_rollup": DAILY_ROLLUP_SQL,
    "stable_key_hash": STABLE_KEY_HASH_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "build_rank": BUILD_RANK_SQL,
    "rank_replace_day": RANK_REPLACE_DAY_SQL,
    "staging_clear_day": STAGING_CLEAR_DAY_SQL,
    "seed_hashtags": SEED_HASHTAGS_SQL,
    "warehouse_init": WAREHOUSE_INIT_SQL,
}
