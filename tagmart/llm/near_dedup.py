"""Near-duplicate documents by one-permutation MinHash.

A document's set of word shingles is hashed once. The hash range is cut into bins,
each keeping its smallest hash, and an empty bin borrows from another bin chosen
by a fixed random order of its own ("optimal densification"). Groups of bins form
bands, and equal bands put documents in a bucket. A bucket of n documents yields
n - 1 candidate edges, from one centre to the others, never all pairs; each edge
is first judged by a sketch, a few bits of every bin, and what may be similar is
confirmed on the full shingle sets. Where the others of a bucket are then still in
different groups, all of them are compared across groups, block by block on their
full shingle sets, so no similar pair that shares a bucket is left out.

Intermediate tables are stored as Parquet, so the planner knows their true sizes
and shuffles neither texts nor buckets to join them with a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from tagmart.llm.common import id_and_text, portions, stored, table, tokens
from tagmart.llm.components import components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS = 32
BAND_BINS = 5  # a pair at 80 % similarity misses all 32 bands three times in a million
BINS = BANDS * BAND_BINS
SKETCH_BITS = 4  # of each bin
SKETCH_WORDS = -(-BINS // 64)  # 64-bit words that hold one bit of each bin
BLOCK_SHINGLES = 200_000  # of the texts on each side of a block of comparisons
TEXT_COST = 100  # shingles that a text counts for besides its own, to bound a block's texts
COLUMNS = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
BORROW = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    return (values ^ values >> np.uint64(29)) * MIX


def shingle_sets(texts: pd.Series, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, one without words has none."""
    hashes, ends = tokens(texts)
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    count = max(0, len(hashes) - words + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(words):
        rolled = _mixed(rolled + hashes[i : i + count])
    sets = []
    for start, end in zip(starts.tolist(), (ends - 1).tolist()):
        if end - start >= words:
            sets.append(np.unique(rolled[start : end - words + 1]))
        else:
            short = np.zeros(min(1, end - start), np.uint64)
            for value in hashes[start:end]:
                short = _mixed(short + value + np.uint64(1))
            sets.append(short)
    return sets


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set, empty bins filled from others."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    smallest = np.zeros(BINS, np.uint64)
    filled = np.zeros(BINS, bool)
    smallest[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    lenders = BORROW[empty]
    smallest[empty] = smallest[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    return smallest


def band_keys(minima: np.ndarray) -> np.ndarray:
    """A bucket key for each band of bins."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, BAND_BINS).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


def sketch(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of all bins: SKETCH_WORDS words with the first bit of each, then those with the second, ..."""
    bits = np.zeros((SKETCH_BITS, SKETCH_WORDS * 64), np.uint8)
    bits[:, :BINS] = minima >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two sketches differ in no more bins than those of similar sets do.

    The limit lies six binomial standard deviations above the number of differing
    bins expected at `percent` similarity. Sets of a few shingles spread somewhat
    wider, so a similar pair can be refused, though very rarely.
    """
    differing = F.lit(0)
    for word in range(SKETCH_WORDS):
        either = F.lit(0).cast("long")
        for i in range(word, SKETCH_BITS * SKETCH_WORDS, SKETCH_WORDS):
            either = either.bitwiseOR(left[i].bitwiseXOR(right[i]))
        differing += F.bit_count(either)
    same = percent / 100
    return differing <= BINS * (1 - same) + 6 * sqrt(BINS * same * (1 - same))


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit identity of the shingle set, its band keys and its sketch."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = shingle_sets(batch["text"], words)
            minima = [bin_minima(s) if len(s) else None for s in sets]
            names = np.array([divmod(xxh3_128_intdigest(s.tobytes()), 1 << 64) for s in sets], np.uint64).view(np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_high": names[:, 0],
                    "set_low": names[:, 1],
                    "bands": [None if m is None else band_keys(m) for m in minima],
                    "sketch": [None if m is None else sketch(m) for m in minima],
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, n_shingles long, set_high long, set_low long, bands array<long>, sketch array<long>"
    return texts.mapInPandas(sign, fields)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (node, root) whose shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found: list[bool] = []
        size = pd.DataFrame({"left": left, "right": right, "text": left + right})
        for part in portions(iter([size])):
            codes, distinct = pd.factorize(pd.concat([part["left"], part["right"]]))
            sets = shingle_sets(pd.Series(distinct), words)
            for a, b in zip(codes[: len(part)], codes[len(part) :]):
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                found.append(100 * common >= percent * (len(sets[a]) + len(sets[b]) - common))
        return pd.Series(found, dtype=bool)

    ends = pairs.select("node", "root", F.explode(F.array("node", "root")).alias("doc_id"))
    both = ends.join(texts, "doc_id").groupBy("node", "root")
    # one text on each side, unless rows repeat a doc_id with other texts
    both = both.agg(
        F.collect_set(F.when(F.col("doc_id") == F.col("node"), F.col("text"))).alias("nodes"),
        F.collect_set(F.when(F.col("doc_id") == F.col("root"), F.col("text"))).alias("roots"),
    )
    both = both.select("node", "root", "roots", F.explode("nodes").alias("left"))
    both = both.select("node", "root", "left", F.explode("roots").alias("right"))
    return both.filter(similar("left", "right")).select("node", "root")


def block_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """node and root for the texts connected by similar pairs of a left and a right text of different groups.

    Both sides hold node, group and shingles, the bytes of the sorted set.
    """
    both = pd.concat([left, right], ignore_index=True)
    sets = [np.frombuffer(value, np.uint64) for value in both["shingles"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets)), sizes)
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    on_left = row < len(left)
    shared = np.zeros((2, len(distinct)), bool)
    shared[0, column[on_left]] = shared[1, column[~on_left]] = True
    place = np.cumsum(shared.all(axis=0)) - 1
    used = shared.all(axis=0)[column]
    row, column = row[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    groups = pd.factorize(both["group"])[0]
    similar = (100 * common >= percent * union) & (groups[: len(left), None] != groups[None, len(left) :])
    label, nodes = pd.factorize(both["node"], sort=True)
    own = label.copy()
    one, other = np.nonzero(similar)
    other = other + len(left)
    while (label[one] != label[other]).any():
        least = np.minimum(label[one], label[other])
        np.minimum.at(label, one, least)
        np.minimum.at(label, other, least)
    moved = label < own
    return pd.DataFrame({"node": nodes[own[moved]], "root": nodes[label[moved]]})


def _all_links(placed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among all members of a bucket that are in different groups.

    placed holds bucket, node, group and size. Of two texts in different groups, one
    is outside the bucket's largest group, so only those are compared with all. A
    large bucket becomes many blocks, which are independent tasks.
    """
    cost = F.sum(F.col("size") + TEXT_COST)
    groups = placed.groupBy("bucket", "group").agg(cost.alias("cost"))
    buckets = groups.groupBy("bucket").agg(
        F.max_by("group", F.struct("cost", "group")).alias("largest"),
        F.ceil((F.sum("cost") - F.max("cost")) / BLOCK_SHINGLES).alias("n_left"),
        F.ceil(F.sum("cost") / BLOCK_SHINGLES).alias("n_right"),
    )
    mixed = stored(buckets.filter("n_left > 0"), "mixed-buckets")
    members = stored(placed.join(mixed, "bucket"), "mixed-members")

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = shingle_sets(batch["text"], words)
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": [s.tobytes() for s in sets]})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    compared = texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(compared.mapInPandas(shingled, f"node {id_type}, shingles binary"), "shingle-sets")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    left = members.filter("group <> largest").select(
        "bucket", "node", "group", F.lit(True).alias("is_left"), block("n_left").alias("i"), every("n_right").alias("j")
    )
    right = members.select(
        "bucket", "node", "group", F.lit(False).alias("is_left"), every("n_left").alias("i"), block("n_right").alias("j")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["is_left"]], rows[~rows["is_left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": rows["node"][:0], "root": rows["node"][:0]})
        return block_links(left, right, percent)

    blocks = left.unionAll(right).join(sets, "node").groupBy("bucket", "i", "j")
    return blocks.applyInPandas(compare, f"node {id_type}, root {id_type}").distinct()


def _links(members: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """node and root of every member of a bucket that is similar to members of another class, directly or not.

    members holds bucket, node and size of the set for each class of equal sets, and
    sketches holds node and sketch. Sets of too different sizes can't be similar and
    are not compared with the centre.
    """
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct("node", "size")).alias("centre"))
    members = stored(members.join(stored(shared.filter("n > 1"), "shared-buckets"), "bucket"), "bucket-members")
    compared = stored(members.select(F.col("node").alias("doc_id")).distinct(), "compared")
    texts = stored(texts.join(compared, "doc_id", "left_semi"), "compared-texts")
    pairs = (
        members.filter("node > centre.node")
        .filter(100 * F.least("size", "centre.size") >= percent * F.greatest("size", "centre.size"))
        .select("node", F.col("centre.node").alias("root"))
        .distinct()
    )
    likely = (
        pairs.join(sketches.withColumnRenamed("sketch", "node_sketch"), "node")
        .join(sketches.select(F.col("node").alias("root"), F.col("sketch").alias("root_sketch")), "root")
        .filter(may_be_similar(F.col("node_sketch"), F.col("root_sketch"), percent))
        .select("node", "root")
    )
    links = components(confirmed(stored(likely, "pairs"), texts, words, percent))
    others = members.filter("node > centre.node").join(links, "node", "left")
    placed = others.select("bucket", "node", "size", F.coalesce("root", "node").alias("group"))
    return components(links.unionAll(_all_links(placed, texts, words, percent)))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents that are linked by shingle sets of at least `percent` similarity.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (doc_id is component_id). Texts without
    words, or missing, link with nothing. Rows of one doc_id count as linked, and
    repeated rows are all kept or all dropped. Rows without doc_id are kept and
    have no component. Other columns are ignored.
    """
    texts = id_and_text(docs)
    signed = stored(signatures(texts, words), "signatures")
    same = ["set_high", "set_low"]
    usable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy(*same).agg(F.min("doc_id").alias("node")), "equal-sets")
    firsts = usable.join(classes.withColumnRenamed("node", "doc_id"), [*same, "doc_id"], "left_semi")
    firsts = firsts.withColumnRenamed("doc_id", "node")
    members = firsts.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("size"))
    sketches = stored(firsts.select("node", "sketch"), "sketches")
    links = _links(members, sketches, texts, words, percent)
    roots = stored(classes.join(links, "node", "left").select(*same, F.coalesce("root", "node").alias("root")), "roots")
    component = F.when(F.col("n_shingles") > 0, F.least("root", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(roots, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.when(F.col("doc_id").isNotNull(), component)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents of a snapshot folder, on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), words=4)
