"""Metric column functions: exact ratios, growth, floors and stable key hashes.

Ratios are rounded half away from zero in exact integer arithmetic (Spark's `div`
on decimal(38,0) operands), so no value is rounded twice and no binary float is
involved. Everything is a built-in expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator, rounded half away from zero to `places` decimals.

    Both sides must be exact numbers (integers or decimals already scaled to
    integers). Null when either side is null or the denominator is 0.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    abs_n, abs_d = F.abs(n), F.abs(d)
    units = F.call_function(
        "div", abs_n * F.lit(2 * 10**places) + abs_d, abs_d * F.lit(2)
    )
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed.cast(_WIDE) * F.lit(Decimal(1).scaleb(-places))
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), value)


def derived_engagement_rate(
    likes: Column, shares: Column, comments: Column, views: Column
) -> Column:
    """(likes + shares + comments) / views as decimal(10,4), half away from zero.

    Null when views is null or 0 or any counter is null, so 1/32 gives 0.0313.
    Dirty counters may give negative rates or rates above 1; they are kept.
    A value too wide for decimal(10,4) is null.
    """
    interactions = likes.cast(_WIDE) + shares.cast(_WIDE) + comments.cast(_WIDE)
    return round_ratio(interactions, views, 4).try_cast("decimal(10,4)")


def mean_rate(rate: Column) -> Column:
    """Aggregate: unweighted mean of the non-null decimal(10,4) rates, rounded half
    away from zero to 4 places; null when there is none.

    The sum of rates is exact at scale 4, so the mean is rounded once, exactly.
    """
    scaled_sum = F.sum(rate.cast("decimal(38,4)") * F.lit(10000))
    return round_ratio(scaled_sum, F.count(rate) * F.lit(10000), 4).try_cast("decimal(10,4)")


def growth_percent(current: Column, previous: Column) -> Column:
    """(current - previous) * 100 / previous as decimal(22,2), half away from zero.

    Null when previous is null or 0, or current is null.
    """
    change = (current.cast(_WIDE) - previous.cast(_WIDE)) * F.lit(100)
    return round_ratio(change, previous, 2).cast("decimal(22,2)")


def floor_metric(value: Column, floor: int) -> Column:
    """Raise values below `floor` to `floor`; null stays null.

    Opt-in only: applied implicitly it would hide negative-views failures.
    """
    return F.when(value.isNull(), F.lit(None)).when(value < floor, F.lit(floor)).otherwise(
        value
    )


def stable_key_hash(name: Column, report_date: Column) -> Column:
    """A stable number in [0, 99,999,999] per hashtag and day.

    The MD5 digest of the UTF-8 text `name_YYYY-MM-DD`, read as an unsigned 128-bit
    big-endian integer, modulo 10^8. The digest is folded 32 bits at a time so every
    step fits in a long: acc = (acc * 2^32 + chunk) mod 10^8.
    """
    digest = F.md5(F.concat(name, F.lit("_"), F.date_format(report_date, "yyyy-MM-dd")))
    modulus = 100_000_000
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(2**32) + chunk, F.lit(modulus))
    return acc.cast("long")
