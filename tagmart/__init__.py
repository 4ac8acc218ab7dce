"""tagmart: a daily hashtag-metrics warehouse built on Spark DataFrames.

Records landed by an extractor are typed and quarantined, de-duplicated to the
latest delivery, gated by data-quality checks and loaded into a date-partitioned
star schema (staging, hashtag and calendar dimensions, daily facts, daily ranking)
with idempotent upserts, backfills and a streaming incremental load. Reports read
the facts: daily top hashtags, engagement trends, week-over-week growth,
completeness and more.

Sub-packages:
    functions  column expressions (dates, exact ratios, hashes, name folding)
    sources    declared-schema readers, the feed ingest, the warehouse tables, JDBC
    operators  DataFrame-to-DataFrame building blocks (dedupe, quality, merge, ...)
    plans      reports and warehouse jobs composed from the operators
    streaming  the incremental loader on Structured Streaming
"""

__version__ = "0.1.0"
