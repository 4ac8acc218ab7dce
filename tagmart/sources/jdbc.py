"""Copy tables to and from a relational database over JDBC.

Writes go out in batches from every partition in parallel (`batchsize` rows per
round trip). To keep a failed write from leaving a partial table that looks
complete, rows are written to a loading table first and only renamed to the
target name once every partition has committed. Reads are split into ranges of a
numeric key (`partitionColumn` with bounds from one min/max query), so each
executor reads its own slice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _execute(spark: SparkSession, url: str, statement: str, properties: dict) -> None:
    """Run one DDL statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    rename_statement: str = "ALTER TABLE {loading} RENAME TO {target}",
) -> None:
    """Write `df` as a new table `table`, made visible only when complete.

    `rename_statement` is the database's rename DDL with `{loading}` and
    `{target}` placeholders.
    """
    properties = dict(properties or {})
    loading = f"{table}_loading_{uuid.uuid4().hex[:8]}"
    out = df.repartition(num_partitions) if num_partitions else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", loading)
        .option("batchsize", batchsize)
        .option("isolationLevel", "READ_COMMITTED")
        .options(**properties)
        .mode("errorifexists")
        .save()
    )
    _execute(df.sparkSession, url, rename_statement.format(loading=loading, target=table), properties)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read `table` in `num_partitions` parallel slices of `partition_column` ranges."""
    properties = dict(properties or {})
    base = spark.read.format("jdbc").option("url", url).options(**properties)
    bounds = (
        base.option("dbtable", table).load()
        .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
        .first()
    )
    lo, hi = bounds["lo"], bounds["hi"]
    reader = base.option("dbtable", table).option("fetchsize", fetchsize)
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def roundtrip(df: DataFrame, url: str, table: str, key: str, num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Write `df` to the database and read it back split by ranges of `key`."""
    write_table(df, url, table, properties)
    return read_table(df.sparkSession, url, table, key, num_partitions, properties).select(*df.columns)
