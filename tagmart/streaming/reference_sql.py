"""Reference SQL (DuckDB dialect) for the incremental load's final staging table.

Registered views: the input tables under their file names. The statement leaves
out `id` and `loaded_at`, which the loader assigns.
"""

from __future__ import annotations

from tagmart.plans.reference_sql import TYPED_FEED_CTE

# Final staging: per key the greatest of the preloaded row and every valid feed
# row, by extraction time (null lowest), feed over preloaded, batch, counters.
INCREMENTAL_STAGING_SQL = "WITH " + TYPED_FEED_CTE + """,
candidates AS (
  SELECT hashtag_name, report_date, views, likes, shares, comments, engagement_rate, extracted_at,
         0 AS from_feed, NULL::BIGINT AS batch_id FROM tag_staging
  UNION ALL
  SELECT hashtag_name, report_date, views, likes, shares, comments, engagement_rate, extracted_at,
         1, batch_id FROM records
)
SELECT hashtag_name, report_date, views, likes, shares, comments, engagement_rate, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY hashtag_name, report_date ORDER BY extracted_at DESC NULLS LAST,
    from_feed DESC, batch_id DESC NULLS LAST, views DESC NULLS LAST, likes DESC NULLS LAST,
    shares DESC NULLS LAST, comments DESC NULLS LAST, engagement_rate DESC NULLS LAST) AS rn
  FROM candidates
) WHERE rn = 1"""
