"""Read the input tables of a warehouse snapshot with their declared schemas.

A snapshot folder holds one Parquet file (or folder) per table: the landed feed
(`tag_feed`), the hashtag catalog (`tag_catalog`) and the dimension, fact and
staging tables as they stood before a run (`hashtag_dim`, `tag_facts`,
`tag_staging`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmart import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (never inferred)."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{str(root).rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_feed")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_catalog")


def hashtag_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hashtag_dim")


def facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_facts")


def staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_staging")
