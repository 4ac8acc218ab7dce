"""Merge operators for plain Parquet tables: upserts, insert-if-absent, new ids.

Spark on Parquet has no MERGE, so an upsert joins the existing rows of the touched
partitions with the new rows on the natural key, choosing each column by a match
flag, and adds the new rows that match none. `coalesce(new, old)` would be wrong: an
upsert replaces a value with null when the new value is null.

New surrogate ids are dense numbers above the current maximum. Numbering a
billion new keys with one global `row_number` would run in a single task, so keys
are hashed into a fixed number of buckets, numbered inside each bucket in
parallel, and offset by the running total of the bucket sizes (a table with one
row per bucket). The ids depend only on the keys, never on the partitioning,
so a re-run on the same input gives the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 1024


def max_id(frame: DataFrame, id_column: str) -> int:
    """The largest id held by the frame, 0 when it holds none (one scalar to the driver)."""
    value = frame.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(
    keys: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    start_after: int,
    buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Add a unique dense id above `start_after` to every row of `keys`.

    The rows must be distinct on `key_columns`. Ids depend only on the key values.
    """
    cols = list(key_columns)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).alias("_bucket")
    keyed = keys.select("*", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_bucket").alias("_ob"),
        F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    numbered = keyed.select("*", F.row_number().over(within).alias("_n"))
    # At most `buckets` rows: a bounded broadcast.
    joined = numbered.join(F.broadcast(offsets), numbered["_bucket"] == offsets["_ob"], "inner")
    new_id = (F.lit(start_after) + F.col("_offset") + F.col("_n")).cast("long")
    return joined.select(*[keys[c] for c in keys.columns], new_id.alias(id_column))


def upsert(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    id_column: str,
    next_id_after: int,
    insert_defaults: dict | None = None,
) -> DataFrame:
    """Merge `new` into `old` on `keys`; returns the merged rows in `old`'s columns.

    Keys in both: every matching old row takes the new values of `update_columns`,
    nulls included, and keeps its other columns. Keys only in new: inserted with a
    fresh id above `next_id_after` and `insert_defaults` (column -> Column) for
    columns the new rows lack. Keys only in old: unchanged. A key with a null part
    never matches, so such old rows stay as they are.
    `new` must be unique on `keys`.

    Only inserted rows are numbered, so the fresh ids are dense.
    """
    keys = list(keys)
    fresh = new.select(
        *[F.col(k).alias(f"_nk_{k}") for k in keys],
        *[F.col(c).alias(f"_new_{c}") for c in update_columns],
        F.lit(True).alias("_touched"),
    )
    joined = old.join(fresh, [old[k] == fresh[f"_nk_{k}"] for k in keys], "left")
    kept = joined.select(
        *[
            F.when(F.col("_touched"), F.col(f"_new_{c}")).otherwise(old[c]).alias(c) if c in update_columns else old[c]
            for c in old.columns
        ]
    )
    return kept.unionByName(insert_if_absent(old, new, keys, id_column, next_id_after, insert_defaults))


def insert_if_absent(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    id_column: str | None,
    next_id_after: int,
    defaults: dict | None = None,
) -> DataFrame:
    """Rows of `new` whose key `old` does not hold, shaped as `old`'s rows.

    Only these rows are to be appended; existing rows are never touched. New rows
    get a fresh id above `next_id_after` (when `id_column` is given) and
    `defaults` (column -> Column) for columns they lack. `new` must be unique on
    `keys`.
    """
    defaults = defaults or {}
    known = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    cond = [new[k] == known[f"_old_{k}"] for k in keys]
    absent = new.join(known, cond, "left_anti")
    if id_column is not None:
        absent = assign_ids(absent, keys, id_column, next_id_after)
    cols = []
    for field in old.schema.fields:
        c = field.name
        if c in defaults:
            cols.append(defaults[c].cast(field.dataType).alias(c))
        elif c in absent.columns:
            cols.append(F.col(c).cast(field.dataType).alias(c))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(c))
    return absent.select(*cols)
