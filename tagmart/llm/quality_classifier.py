"""Quality classifier: ordinal regression of graded ratings on hashed text.

All grades share one set of weights; ordered thresholds cut the resulting score
into grades (a cumulative-link model). Weights are never positive: a text starts
out good and each fault found lowers it, so that a long text cannot outweigh its
faults with harmless words. The model gives the expected grade and the
probability of reaching the grade that selection asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm.common import id_and_text, portions, table, tokens

SAMPLE_ROWS = 8_000
BITS = 18
MIN_DOCS = 4
STEPS = 80
PENALTY = 2e-4
GRADES = 3
SELECT_FROM = 2
MIN_CHANCE = 0.5
STEPS_PER_SHARE = 8
STEM_BYTES = 4
_STEM = np.uint64(0x2A5F3)  # keeps stems and words apart

SIGNS = np.zeros(256, np.uint8)
SIGNS[[*b"#*$%&<>@^~="]] = 1
SIGNS[[*b"!?"]] = 2
SIGNS[[*b"|"]] = 3
SIGNS[65:91] = 4
SIGNS[48:58] = 5


def text_features(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text as (text number, feature), sorted by text.

    Words and their stems are hashed; beside them stand the text's length class and how large a
    share of it repeats the word before, or is made of certain signs, of capitals
    or of digits, each in a few steps.
    """
    hashes, ends = tokens(texts)
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    sizes = ends - starts
    text = np.repeat(np.arange(len(texts)), sizes)
    found = [(text, (hashes >> np.uint64(64 - BITS)).astype(np.int64))]
    stems, stem_ends = tokens(texts, STEM_BYTES)
    stem_text = np.repeat(np.arange(len(texts)), np.diff(stem_ends, prepend=0))
    found.append((stem_text, (_STEM ^ stems >> np.uint64(64 - BITS)).astype(np.int64)))
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    shares = [np.bincount(text, same, len(texts)) / sizes]
    data = [text.encode() for text in texts]
    kinds = SIGNS[np.frombuffer(b"".join(data), np.uint8)]
    byte_text = np.repeat(np.arange(len(texts)), [len(d) for d in data])
    counts = np.bincount(byte_text * 6 + kinds, minlength=6 * len(texts)).reshape(-1, 6)
    shares += list((counts[:, 1:] / sizes[:, None]).T)
    each = np.arange(len(texts))
    steps = [np.minimum(np.ceil(share * STEPS_PER_SHARE), STEPS_PER_SHARE).astype(np.int64) for share in shares]
    steps.append(np.minimum(np.log2(sizes), 15).astype(np.int64))
    found += [(each, (1 << BITS) + 16 * k + step) for k, step in enumerate(steps)]
    pairs = np.concatenate([a << 32 | b for a, b in found])
    pairs = np.unique(pairs)
    return pairs >> 32, pairs & 0xFFFFFFFF


def sample_features(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """text_features of a whole sample, read in portions to spare the Spark driver's memory."""
    found, done = [], 0
    for part in portions(iter([texts.to_frame("text")])):
        text, feature = text_features(part["text"])
        found.append(np.stack([text + done, feature]).astype(np.int32))
        done += len(part)
    return tuple(np.concatenate(found, axis=1))


@dataclass(frozen=True)
class OrdinalModel:
    """Grade above k has the probability sigmoid(score - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pd.Series) -> np.ndarray:
        """Per text the probability of each grade from 1 up being reached."""
        text, feature = text_features(texts)
        score = np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds, -30, 30)))


def train(texts: pd.Series, grades: np.ndarray, n_grades: int = GRADES, steps: int = STEPS) -> OrdinalModel:
    """Fit by Adam on the cumulative-link likelihood; features in fewer than MIN_DOCS texts weigh nothing."""
    weights = np.zeros((1 << BITS) + 256)
    thresholds = np.linspace(-1, 1, n_grades - 1)
    if not len(texts):
        return OrdinalModel(weights, thresholds - 30)
    text, feature = sample_features(texts)
    common = np.bincount(feature, minlength=len(weights)) >= MIN_DOCS
    text, feature = text[common[feature]], feature[common[feature]]
    used, column = np.unique(feature, return_inverse=True)
    w, cuts = np.zeros(len(used)), thresholds.copy()
    m, v = np.zeros(len(used) + len(cuts)), np.zeros(len(used) + len(cuts))
    reached = grades[:, None] > np.arange(n_grades - 1)
    for step in range(1, steps + 1):
        score = np.bincount(text, w[column], len(texts))
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - np.concatenate([[-np.inf], cuts, [np.inf]]), -30, 30)))
        above[:, 0], above[:, -1] = 1, 0
        rows = np.arange(len(texts))
        high, low = above[rows, grades], above[rows, grades + 1]
        slope_high, slope_low = high * (1 - high), low * (1 - low)
        likely = np.maximum(high - low, 1e-9)
        by_score = -(slope_high - slope_low) / likely / len(texts)
        by_cut = np.zeros((len(texts), n_grades + 1))
        by_cut[rows, grades] += slope_high / likely / len(texts)
        by_cut[rows, grades + 1] -= slope_low / likely / len(texts)
        gradient = np.concatenate([np.bincount(column, by_score[text], len(used)) + PENALTY * w, by_cut.sum(0)[1:-1]])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w = np.minimum(w - move[: len(used)], 0)
        cuts = np.sort(cuts - move[len(used) :])
    weights[used] = w
    return OrdinalModel(weights, cuts)


def grade(quality: Column, toxic: Column) -> Column:
    """0 for toxic text, 1 for text that is merely poor, 2 for good text.

    Toxic words are few in a text, so they belong at the open end of the scale,
    where one of them can weigh as much as it needs.
    """
    return F.when(toxic == 1, 0).when(quality == 0, 1).otherwise(2)


def train_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most sample_rows labelled documents, chosen by a hash of their id."""
    rated = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    rated = rated.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "grade", "text").toPandas()
    return train(rows["text"], rows["grade"].to_numpy(np.int64))


def rate(docs: DataFrame, model: OrdinalModel, select_from: int = SELECT_FROM, min_chance: float = MIN_CHANCE) -> DataFrame:
    """Add expected_grade, chance (of reaching select_from) and kept to every row.

    A missing text counts as empty. Rows are rated one by one, so repeated rows
    and missing ids change nothing. Columns of the new names are replaced.
    """

    @F.pandas_udf("struct<expected_grade:double,chance:double>")
    def rated(texts: pd.Series) -> pd.DataFrame:
        parts = [model.chances(part["text"]) for part in portions(iter([texts.to_frame("text")]))]
        chances = np.concatenate(parts) if parts else np.zeros((0, len(model.thresholds)))
        return pd.DataFrame({"expected_grade": chances.sum(1), "chance": chances[:, select_from - 1]})

    others = [c for c in docs.columns if c not in ("expected_grade", "chance", "kept")]
    result = docs.select(F.struct(*others).alias("row"), rated(F.coalesce("text", F.lit(""))).alias("rating"))
    return result.select("row.*", "rating.*", (F.col("rating.chance") >= min_chance).alias("kept"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality ratings of all documents of a snapshot folder."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return rate(docs, train_on_labels(docs, table(spark, folder, "labels"))).drop("text")
