"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last one returns the packed pieces. `run` writes every stage's
result as Parquet and reads it back as the next stage's input, so that a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm import line_dedup, near_dedup, packing, quality_classifier, secret_scan
from tagmart.llm.common import table
from tagmart.session import new_work_dir


def _set_apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, where no name that an operator uses can meet theirs."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document"))


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again; n_chars, if there is one, follows the text."""

    def column(name: str) -> Column:
        if name == "n_chars":
            return F.length("text").cast("long")
        return F.col(name if name in ("doc_id", "text") else f"document.`{name}`")

    return changed.select(*[column(name).alias(name) for name in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, rates poor or toxic."""
    model = quality_classifier.train_on_labels(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return _as_before(quality_classifier.rate(_set_apart(docs), model).filter("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each repeated line in one document; a document of which nothing is left goes."""
    left = line_dedup.dedup_lines(_set_apart(docs))
    return _as_before(left.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the text by a mask."""
    found = _set_apart(docs).withColumn("text", F.coalesce("text", F.lit("")))
    found = found.withColumn("secrets", secret_scan.secret_spans(F.col("text")))
    return _as_before(found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a snapshot folder."""
    work = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
