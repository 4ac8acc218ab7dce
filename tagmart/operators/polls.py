"""What successive polls and deliveries of a hashtag day tell: gains, and the history of its values.

Both first reduce the records per key with partial aggregation, so a window only
sees one row for each poll or batch of a hashtag day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.operators.dedupe import KEY, LATEST_ORDER


def poll_gains(records: DataFrame) -> DataFrame:
    """Views gained since the poll before, for each poll of a hashtag day.

    Records without views or extraction time are left out. Of several records of
    one poll the one of the latest batch counts, then the one with most views. The
    first poll gains all its views; corrections may make a gain negative. The
    gains of a hashtag day add up to the views of its last poll.
    """
    polled = records.where(F.col("views").isNotNull() & F.col("extracted_at").isNotNull())
    polls = polled.groupBy(*KEY, "extracted_at").agg(F.max(F.struct("batch_id", "views"))["views"].alias("views"))
    before = F.lag("views").over(Window.partitionBy(*KEY).orderBy("extracted_at"))
    gains = polls.withColumn("previous_views", before)
    return gains.withColumn("gained_views", F.col("views") - F.coalesce("previous_views", F.lit(0)))


def record_history(records: DataFrame) -> DataFrame:
    """Every value a hashtag day has had, with the batches during which it was current.

    After each batch the current record is the latest of all delivered so far, by
    the same order as in `dedupe.latest_records`. A version lasts as long as its
    counters and rate stay the same: from_batch is the first batch after which it
    is current, until_batch the one that ends it (null for the last version).
    """
    by_batch = Window.partitionBy(*KEY).orderBy("batch_id")
    delivered = records.groupBy(*KEY, "batch_id").agg(F.max(F.struct(*LATEST_ORDER)).alias("_latest"))
    latest = F.max("_latest").over(by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    current = delivered.select(*KEY, "batch_id", latest.alias("_latest"))
    values = F.struct(*[F.col(f"_latest.{c}").alias(c) for c in schemas.UPDATE_COLUMNS])
    current = current.select(*KEY, "batch_id", values.alias("_values"))
    changes = current.withColumn("_before", F.lag("_values").over(by_batch)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    return changes.select(
        *KEY, F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(by_batch).alias("until_batch"), "_values.*"
    )
