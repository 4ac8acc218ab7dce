"""Exact duplicates by deterministic block naming.

A text is cut into fixed-size blocks and every block gets an integer name; then
adjacent names are named in pairs, and those in pairs again, until one name is
left for the whole text. Equal texts get equal names by construction. That
different texts get different names is proved, not assumed: all blocks and pairs
of the corpus are gathered under their names. In a corpus so large that some name
stands for two different things, texts must also have equal digests to be equal.

Only DataFrame functions are used. Texts move between executors once, for the
proof, and copies are collapsed before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm.common import SPACE, checkpointed, id_and_text, table

BLOCK_CHARS = 4096


def integer_name(*parts: Column) -> Column:
    """The integer that names a block, or a pair of names."""
    return F.xxhash64(*parts)


def _name_pairs(names: Column) -> Column:
    """One {name, left, right} for each two neighbours; an odd last one stands alone."""
    starts = F.sequence(F.lit(0), F.size(names) - 1, F.lit(2))
    return F.transform(
        starts,
        lambda i: F.struct(
            integer_name(F.get(names, i), F.coalesce(F.get(names, i + 1), F.lit(0))).alias("name"),
            F.get(names, i).alias("left"),
            F.get(names, i + 1).alias("right"),
        ),
    )


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add blocks, block_names, pairs (every pair named on the way up) and name, the text's identity."""
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    named = texts.withColumn("blocks", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks))
    named = named.withColumn("block_names", F.transform("blocks", lambda b: integer_name(b)))
    levels = F.array_repeat(F.lit(0), F.ceil(F.log2(F.size("block_names"))).cast("int"))
    no_pairs = F.array().cast("array<struct<name:bigint,left:bigint,right:bigint>>")

    def next_level(done: Column, _: Column) -> Column:
        pairs = _name_pairs(done["names"])
        return F.struct(
            F.transform(pairs, lambda p: p["name"]).alias("names"), F.concat(done["pairs"], pairs).alias("pairs")
        )

    start = F.struct(F.col("block_names").alias("names"), no_pairs.alias("pairs"))
    tree = F.when(F.size("block_names") == 1, start).otherwise(F.aggregate(levels, start, next_level))
    named = named.withColumn("tree", tree)
    return named.select(*texts.columns, "blocks", "block_names", "tree.pairs", F.col("tree.names")[0].alias("name"))


def ambiguous_names(named: DataFrame) -> DataFrame:
    """Names that stand for more than one block or pair."""
    # explode would first filter by the arrays' sizes, and compute them again for it.
    blocks = (
        named.select(F.explode_outer(F.arrays_zip("block_names", "blocks")).alias("b"))
        .groupBy(F.col("b.block_names").alias("name"), F.col("b.blocks"))
        .agg(F.lit(1))
    )
    pairs = named.select(F.explode_outer("pairs").alias("p")).filter("p IS NOT NULL").select("p.*").distinct()
    meanings = blocks.select("name").unionAll(pairs.select("name"))
    return meanings.groupBy("name").count().filter("count > 1")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Returns a row per input row: doc_id, keep_id (the smallest doc_id of the
    group), group_size (its rows), kept, text_sha256 (of the normalised text).
    A missing text is an empty one, and empty texts equal each other. Rows that
    repeat a doc_id and its text are one document and are all kept or all
    dropped. A row without doc_id is kept only if no row of its group has one.
    Other columns are ignored.
    """
    texts = id_and_text(docs).withColumn("text", F.regexp_replace("text", f"{SPACE}+", " "))
    named = name_texts(texts, block_chars)
    identity = ["n_blocks", "name"]
    if not ambiguous_names(named).isEmpty():
        identity.append("text_sha256")
    documents = checkpointed(
        named.select(
            "doc_id", F.size("block_names").alias("n_blocks"), "name", F.sha2("text", 256).alias("text_sha256")
        )
    )
    groups = documents.groupBy(*identity).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = checkpointed(groups.filter("group_size > 1"))  # a table of its own, so that a hot group's join can be split
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return documents.join(groups, identity, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a snapshot folder."""
    return exact_duplicates(table(spark, folder, "documents"))


#: DuckDB SQL stating what duplicate_documents returns.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
