"""Removal of lines that repeat across documents, with levelled runs of line hashes.

LineRuns remembers which document first held each line. Every batch of documents
is anti-joined with the runs written so far and its new lines become another run,
sorted by hash. Once a level holds `fanout` runs they are merged into one run of
the next level, so the number of runs grows with the logarithm of the batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm.common import SPACE, checkpointed, id_and_text, lower_ascii, table
from tagmart.session import new_work_dir

MIN_CHARS = 10
BATCHES = 4
HASH = ["h1", "h2"]


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, text_hash, line number and 128-bit hash of every line long enough to be compared.

    A line's key is the line without white space at its ends, A-Z in lower case.
    Rows without doc_id have no lines here: they neither own lines nor lose any.
    """
    lines = (
        id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)))
    )
    key = lower_ascii(F.regexp_replace("col", f"^{SPACE}+|{SPACE}+$", ""))
    return (
        lines.select("doc_id", "text_hash", F.col("pos").alias("line"), key.alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


class LineRuns:
    """Which document first held each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark = spark
        self.folder = folder or new_work_dir(spark, "line-runs")
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def owners(self) -> DataFrame | None:
        """h1, h2, owner of every line seen; each hash stands in one run only."""
        runs = [self.spark.read.parquet(path) for level in self.levels for path in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch that no run holds; in a batch the smallest doc_id owns a line."""
        fresh = lines.groupBy(*HASH).agg(F.min("doc_id").alias("owner"))
        seen = self.owners()
        self._write(0, fresh if seen is None else fresh.join(seen, HASH, "left_anti"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = reduce(DataFrame.unionAll, [self.spark.read.parquet(p) for p in self.levels[level]])
            self._write(level + 1, merged.repartition(*HASH))
            self.levels[level] = []
            level += 1

    def _write(self, level: int, run: DataFrame) -> None:
        path = f"{self.folder}/run-{self._written}"
        run.sortWithinPartitions(*HASH).write.parquet(path)
        self._written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)


def drop_lines(docs: DataFrame, lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Replace text by its lines that the document owns; add n_lines and n_dropped."""
    lost = (
        lines.join(owners, HASH)
        .filter("owner <> doc_id")
        .groupBy(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"))
        .agg(F.collect_set("line").alias("lost"))
    )
    text = F.coalesce(docs["text"], F.lit(""))
    found = (docs["doc_id"] == lost["lost_id"]) & (F.xxhash64(text) == lost["lost_hash"])
    split = F.split(text, "\n", -1)
    gone = lost["lost"]
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    left = F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")
    return docs.join(lost, found, "left").select(
        *[docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")],
        F.when(gone.isNull(), text).otherwise(left).alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Keep each line of min_chars or more only in the smallest doc_id that holds it.

    The documents pass through LineRuns in `batches` ascending ranges of doc_id,
    so the first owner is the smallest. A document keeps its own repeats of a
    line that it owns. Returns every input row with its columns, the text
    shortened, and n_lines (before) and n_dropped; columns of those names are
    replaced. A missing text is one empty line. Rows without doc_id stay whole;
    rows that repeat a doc_id share what it owns.
    """
    lines = checkpointed(line_hashes(docs, min_chars))
    cuts = [c / batches for c in range(1, batches)]
    bounds = sorted(set(lines.approxQuantile("doc_id", cuts, 0.01))) if cuts else []
    runs = LineRuns(docs.sparkSession)
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = lines if low is None else lines.filter(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.filter(F.col("doc_id") <= high))
    return drop_lines(docs, lines, runs.owners())


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a snapshot folder: its lines, how many were dropped, and a digest of the rest."""
    kept = dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: DuckDB SQL stating what repeated_lines returns.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS line, unnest(parts) AS content
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(regexp_replace(content, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), marked AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
