"""Small helpers the text operators share.

White space means the six ASCII characters of SPACE and words are the runs
between them; letter case is folded for A-Z only, so every language is treated
alike and results do not depend on a locale.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagmart.session import checkpoint_root, new_work_dir

SPACE = r"[\x20\x09-\x0D]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = np.uint64(xxh3_64_intdigest(b"\n"))  # closes a text's tokens; no word holds a line end

BLANK_SIGNS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, a missing text being an empty one."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute a frame once into the session's checkpoint folder and cut its lineage."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Like checkpointed, as a compressed Parquet table: for wide rows and those read more than once."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


@contextmanager
def passing_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like stored, but the table is there for the with block only, and the shuffles behind it go as soon as it is written."""
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    try:
        with shuffles_released(spark):
            frame.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries run in the with block remove their shuffle files when they end, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, use) -> Column:
    """use(value) with value computed once per row, inside one expression."""
    return F.transform(F.array(value), use)[0]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a vocabulary file; folder defaults to TOKENIZER_DIR.

    The text travels inside the task closure, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def portions(batches: Iterator[pd.DataFrame], max_chars: int = 2_000_000, column: str = "text") -> Iterator[pd.DataFrame]:
    """The batches' rows in order, in frames of about max_chars characters, to bound a task's memory."""
    for batch in batches:
        if len(batch):
            part = batch[column].str.len().cumsum() // max_chars
            for _, rows in batch.groupby(part, sort=False):
                yield rows.reset_index(drop=True)


def tokens(texts: pd.Series, stem_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in lower case, each text closed by END, and where each text ends.

    With stem_bytes, ASCII punctuation separates words like white space, and only
    so many bytes from a word's start count.
    """
    blank = BLANK_SIGNS if stem_bytes else None
    words = [text.encode().translate(blank).lower().split() for text in texts]  # splits at SPACE and folds A-Z only
    sizes = np.array([len(row) for row in words], np.int64)
    ends = np.cumsum(sizes + 1)
    hashes = np.full(int(ends[-1]) if len(ends) else 0, END, np.uint64)
    inside = np.ones(len(hashes), bool)
    inside[ends - 1] = False
    each = (w[:stem_bytes] for row in words for w in row) if stem_bytes else chain.from_iterable(words)
    hashes[inside] = np.fromiter(map(xxh3_64_intdigest, each), np.uint64, int(sizes.sum()))
    return hashes, ends
