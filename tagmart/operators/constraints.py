"""Bring fact rows that were written without checks under the warehouse's constraints.

Every row is judged by the first rule it breaks, so a table splits into rows to
keep and rows to set aside with their reason. The last rule elects one row of each
key among those that break no other: the latest created, then the greatest id.
Keys held once, which are nearly all, need no election: only the winners of
repeated keys are joined back, and a key held by very many rows is reduced by
partial aggregation before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart import schemas
from tagmart.operators.dimensions import in_calendar

KEY = ("date_id", "hashtag_id")


def judge_facts(facts: DataFrame, dim: DataFrame, start=schemas.CALENDAR_START, end=schemas.CALENDAR_END) -> DataFrame:
    """The fact rows with `rejected_for`: null if kept, else the first rule broken.

    In order: null_hashtag, unknown_hashtag (not in the dimension), bad_date (not in
    the calendar), negative_counter, rate_range (outside 0 to 1) and repeated_key. A
    null counter or rate breaks no rule. Judging the kept rows again rejects none.
    """
    ids = dim.select(F.col("hashtag_id").alias("_known_id")).distinct()
    joined = facts.join(ids, facts["hashtag_id"] == ids["_known_id"], "left")
    negative = F.lit(False)
    for counter in schemas.METRICS:
        negative = negative | F.coalesce(F.col(counter) < 0, F.lit(False))
    broken = (
        F.when(F.col("hashtag_id").isNull(), "null_hashtag")
        .when(F.col("_known_id").isNull(), "unknown_hashtag")
        .when(~F.coalesce(in_calendar(F.col("date_id"), start, end), F.lit(False)), "bad_date")
        .when(negative, "negative_counter")
        .when(~F.col("engagement_rate").between(0, 1), "rate_range")
    )
    judged = joined.select(*[facts[c] for c in facts.columns], broken.alias("_broken"))
    election = judged.where(F.col("_broken").isNull()).groupBy(*[F.col(k).alias(f"_{k}") for k in KEY])
    winners = (
        election.agg(F.max(F.struct("created_at", "fact_id"))["fact_id"].alias("_winner"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    same_key = [judged[k] == winners[f"_{k}"] for k in KEY]
    lost = F.when(F.col("_winner") != F.col("fact_id"), "repeated_key")
    return judged.join(winners, same_key, "left").select(*facts.columns, F.coalesce("_broken", lost).alias("rejected_for"))
