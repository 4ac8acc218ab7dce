"""Rule-based quality filter: a table of thresholds compiled into one projection.

THRESHOLDS names a measure and the range it must lie in. `verdict` turns the
table into a single Boolean expression, so all documents are judged in one pass
over their text, without user functions and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm.common import id_and_text, let, table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is for on was by this it "
    "der die das und in den von zu mit sich auf ist nicht ein eine dem "
    "le la les de des et en un une du que qui est pour dans sur "
    "el los las y en un una del que se por con para es no al"
).split()

#: measure: (smallest, largest) value of a document that stays; None is no bound.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "word_length": (2.0, 15.0),
    "symbols_per_word": (None, 0.1),
    "stop_word_share": (0.05, None),
    "echoed_word_share": (None, 0.2),
    "duplicate_line_share": (None, 0.4),
    "ellipsis_line_share": (None, 0.3),
    "bullet_line_share": (None, 0.9),
}


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside `window`-word passages that occur at least twice in the array."""

    def covered(positions: Column) -> Column:
        """Length of the union of the windows that start at the ascending positions."""
        steps = F.transform(
            positions, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(positions, i + 1) - p, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(passages: Column) -> Column:
        by_hash = F.array_sort(F.transform(passages, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(order: Column) -> Column:
            def has_twin(row: Column, k: Column) -> Column:
                before = F.when(k > 0, F.get(order, k - 1)["h"] == row["h"])
                return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(order, k + 1)["h"] == row["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(order, has_twin), lambda row: row["i"]))

        positions = let(by_hash, twins)
        return F.when(F.size(F.array_distinct(passages)) == F.size(passages), 0).otherwise(let(positions, covered))

    def passages(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - window + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= window, 0).otherwise(let(let(hashes, passages), repeats))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id with the counts that the thresholds are stated on."""
    split = id_and_text(docs).select(
        "doc_id",
        "text",
        F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS + [s.capitalize() for s in STOP_WORDS])))
        .cast("long")
        .alias("n_stop_words"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_echoed_words"),
        F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_ellipsis_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•‣]\s"))).cast("long").alias("n_bullet_lines"),
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


MEASURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "echoed_word_share": ("n_echoed_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
}


def verdict(thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """True where every measure lies within its bounds, which count as inside."""
    passed = F.lit(True)
    for measure, (low, high) in thresholds.items():
        value = _share(*MEASURES[measure])
        if low is not None:
            passed = passed & (value >= low)
        if high is not None:
            passed = passed & (value <= high)
    return passed


def judge(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """Counts and verdict for every row.

    base_failed marks texts under 20 words and texts with over 30 % of their
    words in repeated 8-word passages; kept is false for those and for documents
    outside a threshold. A missing text counts as empty and fails. Rows are
    judged one by one, so repeated rows and missing ids change nothing, and
    other columns are ignored. Passages are compared by 64-bit hashes.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(thresholds)).alias("kept"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all documents of a snapshot folder."""
    return judge(table(spark, folder, "documents"))
