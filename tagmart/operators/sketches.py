"""Cheap estimates that stay bounded at any volume.

Distinct counts use Spark's HyperLogLog++ (`approx_count_distinct`), quantiles
its Greenwald-Khanna summary (`percentile_approx`); both merge partial sketches
from every task, so no group is ever gathered in one place. Heavy hitters are
an exact grouped count, which costs the same as a sketch in Spark thanks to the
map-side combine, followed by a share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: the relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_day(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per report day: estimated number of distinct exact hashtag names."""
    return records.groupBy("report_date").agg(
        F.approx_count_distinct("hashtag_name", rsd).cast("double").alias("distinct_estimate")
    )


def views_quantiles_per_day(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per report day with views: exact count and approximate p50, p90, p99 of views."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        latest.where(F.col("views").isNotNull())
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "report_date",
            "n",
            F.col("_q")[0].cast("long").alias("p50_views"),
            F.col("_q")[1].cast("long").alias("p90_views"),
            F.col("_q")[2].cast("long").alias("p99_views"),
        )
    )


def heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hashtags holding at least `min_share` of all landed rows (null names count in the
    total but are never reported), with their row counts and shares."""
    counts = feed.groupBy("hashtag").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"), F.lit(1).alias("_one"))
    # The total is a single row: a bounded broadcast, joined on a constant key.
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "inner")
    share = F.col("_n") / F.col("_total")
    return joined.where(F.col("hashtag").isNotNull() & (share >= min_share)).select(
        "hashtag",
        F.col("_n").cast("double").alias("record_estimate"),
        share.alias("share_estimate"),
    )
