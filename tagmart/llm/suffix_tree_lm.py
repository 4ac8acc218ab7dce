"""Language model scores from a probabilistic suffix tree over words.

The tree's states are contexts of up to DEPTH words. Next words that occur at least
REPEATED times after a context are counted, and the context stays if knowing it
changes the next word's distribution by more than its parameters cost. Each state's
distribution is smoothed with that of its suffix, down to single-word frequencies
at the root.

The tree grows with the corpus, so it is built by joins and kept as a table. A
token's log probability is a sum of one number for each run of words that ends at
it: a run's number holds what the tree says of its last word, and what it leaves to
shorter contexts where the run is a context itself. A text's score is therefore the
sum over its runs.

Runs travel in blocks: a task sorts what it found into buckets, whose number grows
with the corpus, and sends one binary row for each bucket. Tasks get two things of
bounded size, which only save work: the numbers of the most frequent runs, and a
bitmap that tells for most other runs that the table does not hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagmart.llm.common import END, id_and_text, passing_table, portions, stored, table

DEPTH = 2  # words of the longest context
REPEATED = 2  # times a word must follow a context to get a probability of its own there
SMOOTHING = 10.0  # weight of the shorter context, in tokens
FREQUENT = 1e-6  # share of all tokens from which a run's number is sent to the tasks: at most a million of each length
BITMAP_BITS = 28
SLICE_BITS = 15  # of the bitmaps that Spark aggregates
BUCKET_TOKENS = 4_000_000  # of the corpus for each bucket of runs
MIX = np.uint64(0x9E3779B97F4A7C15)
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # of the first n of eight bytes
LONG_WORD = 64  # bytes
HASHED_BYTES = 250_000  # at a time, so that they stay in a processor's cache


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in lower case, each text closed by END, and where each text ends.

    Words are hashed eight bytes at a time, all words of many texts at once.
    """
    found, sizes, held, held_bytes = [], [], [], 0
    for text in texts:
        held.append(text.encode().lower())  # folds A-Z only
        held_bytes += len(held[-1])
        if held_bytes > HASHED_BYTES:
            _hash_words(held, found, sizes)
            held, held_bytes = [], 0
    if held:
        _hash_words(held, found, sizes)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    values = (values ^ values >> np.uint64(29)) * MIX
    return values ^ values >> np.uint64(32)


def _hash_words(texts: list[bytes], found: list[np.ndarray], sizes: list[np.ndarray]) -> None:
    """Append the hashes of the texts' words and ends to found, and how many each text has to sizes."""
    data = np.frombuffer(b"\n".join([*texts, b"\n" * 7]), np.uint8)  # eight bytes can be read from every place of a text
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    edges = edges if blank[0] else np.append(0, edges)
    first, after = edges[::2], edges[1::2]  # the last byte is a line end, so every word has both
    length = after - first
    eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    words = _mixed((eight[first] & MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * MIX)
    for done in range(8, LONG_WORD, 8):
        rest = np.flatnonzero(length > done)
        words[rest] = _mixed(words[rest] + (eight[first[rest] + done] & MASKS[np.minimum(length[rest] - done, 8)]))
    for i in np.flatnonzero(length > LONG_WORD):
        words[i] = xxh3_64_intdigest(data[first[i] : after[i]])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    before = np.searchsorted(first, text_ends)  # words up to each text's end
    ends = before + np.arange(len(texts))
    hashes = np.full(len(words) + len(texts), END, np.uint64)
    inside = np.ones(len(hashes), bool)
    inside[ends] = False
    hashes[inside] = words
    found.append(hashes)
    sizes.append(np.diff(ends, prepend=-1))


def run_key(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Key of a run of words from those of the run without its last word and without its first."""
    mixed = (context ^ context >> np.uint64(32)) * MIX + shorter
    mixed = (mixed ^ mixed >> np.uint64(29)) * MIX
    return mixed ^ mixed >> np.uint64(32)


def runs(hashes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For two words and each greater length up to DEPTH + 1: (positions of the last words, contexts, shorter runs).

    A text starts behind an end, which is the first word of its first run; no run reaches further back.
    """
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    place = np.arange(len(hashes)) - np.repeat(starts, ends - starts)
    keys = hashes
    for words_before in range(DEPTH):
        context = np.concatenate([[END], keys])[:-1].astype(np.uint64)
        at = np.flatnonzero(place >= words_before)
        yield at, context[at], keys[at]
        keys = run_key(context, keys)


def bucket_count(total: int) -> int:
    return 64 + total // BUCKET_TOKENS


def in_blocks(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket of keys, holding the bytes of its part of every column."""
    bucket = ((keys >> np.uint64(24)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))  # short integers sort faster
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    cuts = list(zip(starts, [*starts[1:], len(order)]))
    blocks = {name: [values[order[a:b]].tobytes() for a, b in cuts] for name, values in columns.items()}
    return pd.DataFrame({"bucket": found.astype(np.int64), **blocks})


def _sum_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One (context, shorter, count) for each run of the parts."""
    context, shorter, count = map(np.concatenate, zip(*parts))
    keys = run_key(context, shorter)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return context[order[first]], shorter[order[first]], np.add.reduceat(count[order], first)


@dataclass(frozen=True)
class Bitmap:
    """Which keys a table may hold: a bit for the lowest bits of each."""

    data: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> Bitmap:
        at = F.col("run").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
        slices = keys.select(F.shiftright(at, SLICE_BITS).alias("slice"), at.bitwiseAND(F.lit((1 << SLICE_BITS) - 1)).alias("bit"))
        data = np.zeros((1 << BITMAP_BITS - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
        for row in slices.groupBy("slice").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
            data[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(data.ravel())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64((1 << BITMAP_BITS) - 1)
        return (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _run_counts(train: DataFrame, length: int, buckets: int, repeated: Bitmap | None = None) -> DataFrame:
    """run, context, shorter and count of the runs of so many words: all single words, longer runs that occur at least REPEATED times.

    Both shorter runs inside such a run occur as often; others than those of repeated are not counted.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches, 4_000_000):
            hashes, ends = tokens(batch["text"])
            if length == 1:
                context, shorter = np.full(len(hashes), END), hashes
            else:
                _, context, shorter = list(runs(hashes, ends))[length - 2]
            if repeated:
                possible = repeated.may_hold(context) & repeated.may_hold(shorter)
                context, shorter = context[possible], shorter[possible]
            if len(context):
                context, shorter, counts = _sum_up([(context, shorter, np.ones(len(context), np.int64))])
                order = np.argsort(context)  # equal neighbours compress well
                context, shorter, counts = context[order], shorter[order], counts[order]
                yield in_blocks(run_key(context, shorter), buckets, context=context, shorter=shorter, counts=counts)

    def kept(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        context, shorter, counts = _sum_up(parts)
        if length > 1:
            often = counts >= REPEATED
            context, shorter, counts = context[often], shorter[often], counts[often]
        keys = {"run": run_key(context, shorter) if length > 1 else shorter, "context": context, "shorter": shorter}
        return pd.DataFrame({name: values.view(np.int64) for name, values in keys.items()} | {"count": counts})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, parts, size, limit = None, [], 0, BUCKET_TOKENS
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.bucket != bucket:
                    if parts:
                        yield kept(parts)
                    bucket, parts, size, limit = row.bucket, [], 0, BUCKET_TOKENS
                counts = np.frombuffer(row.counts, np.int64)
                parts.append((np.frombuffer(row.context, np.uint64), np.frombuffer(row.shorter, np.uint64), counts))
                size += len(counts)
                if size > limit:  # the same frequent runs come from every task
                    parts = [_sum_up(parts)]
                    size = len(parts[0][0])
                    limit = max(BUCKET_TOKENS, 2 * size)
        if parts:
            yield kept(parts)

    parts = train.select("text").mapInPandas(count, "bucket long, context binary, shorter binary, counts binary")
    sorted_parts = parts.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_parts.mapInPandas(add_up, "run long, context long, shorter long, count long")


def _after_shorter(steps: DataFrame, lower: DataFrame) -> DataFrame:
    """Add the last word's probability after the shorter run, from lower, which has the runs one word shorter."""
    suffixes = lower.select(F.col("run").alias("shorter"), F.col("probability").alias("before"))
    return steps.join(suffixes, "shorter").drop("shorter")


def _with_contexts(steps: DataFrame, lower: DataFrame, total: int) -> DataFrame:
    """Judge the contexts of steps and give every run its last word's probability.

    A context whose next words diverge from those of its suffix is a state. It gets a
    weight, the share left to the suffix; after others the suffix decides alone. change
    is what a run adds to log10 of the suffix's probability, null if nothing. One run of
    each state also holds the state's key, size and weight.
    """
    nexts = Window.partitionBy("context")
    sums = {
        "n": F.count("*"),
        "counted": F.sum("count"),
        "all_before": F.sum("before"),
        "gain": F.sum(F.col("count") * F.log(F.col("count") / F.col("size") / F.col("before"))),
        "first_run": F.min("run"),
    }
    rest = F.greatest(F.col("size") - F.col("counted"), F.lit(0.5))
    rest_gain = rest * F.log(rest / F.col("size") / F.greatest(1 - F.col("all_before"), F.lit(1e-9)))
    is_state = F.col("gain") + rest_gain > 0.5 * float(np.log(max(1, total))) * F.col("n")
    weight = F.when(is_state, (F.col("size") - F.col("counted") + SMOOTHING) / (F.col("size") + SMOOTHING))
    own = F.col("count") / (F.col("size") + SMOOTHING) + F.col("weight") * F.col("before")
    names_state = F.col("weight").isNotNull() & (F.col("run") == F.col("first_run"))
    return (
        steps.join(lower.select(F.col("run").alias("context"), F.col("count").alias("size")), "context")
        .withColumns({name: value.over(nexts) for name, value in sums.items()})
        .withColumn("weight", weight)
        .withColumn("probability", F.coalesce(own, "before"))
        .select(
            "run",
            "count",
            "probability",
            F.log10(F.col("probability") / F.col("weight") / F.col("before")).alias("change"),
            *[F.when(names_state, F.col(name)).alias(to) for name, to in (("context", "state"), ("size", "size"), ("weight", "weight"))],
        )
    )


def _changes(level: DataFrame) -> DataFrame:
    """run, count, seen (0: no single word) and change: what its runs, and its states, add to log10 of the suffix's probability."""
    own = level.filter("change IS NOT NULL").select("run", "count", "change")
    states = level.filter("state IS NOT NULL").select("state", "size", F.log10("weight"))
    return own.union(states).select("run", "count", F.lit(0).cast("long").alias("seen"), "change")


def is_frequent(total: int) -> Column:
    return F.col("count") >= max(1, FREQUENT * total)


@dataclass(frozen=True)
class Places:
    """Finds keys in an array: a slot for the lowest bits of each, and further slots for those that share one."""

    keys: np.ndarray
    slots: list[tuple[np.uint64, np.ndarray]]

    @classmethod
    def of(cls, keys: np.ndarray) -> Places:
        slots, left, shift = [], np.arange(len(keys)), np.uint64(0)
        while len(left):
            places = np.full(1 << (8 * len(left)).bit_length(), -1, np.int32)
            slot = keys[left] >> shift & np.uint64(len(places) - 1)
            places[slot] = left
            slots.append((shift, places))
            left, shift = left[places[slot] != left], (shift + np.uint64(9)) % np.uint64(36)
        return cls(keys, slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 if it isn't there."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for shift, places in self.slots:
            asked = keys[left]
            at = places[asked >> shift & np.uint64(len(places) - 1)]
            hit = (self.keys[at] == asked) & (at >= 0)
            found[left[hit]] = at[hit]
            left = left[~hit & (at >= 0)]  # whoever finds its slot empty has no other
        return found


@dataclass(frozen=True)
class FrequentRuns:
    """Counts and changes of the most frequent runs, each with a 0 for all others at its end, and a bitmap of the others."""

    places: Places
    counts: np.ndarray
    changes: np.ndarray
    others: Bitmap

    @classmethod
    def of(cls, tree: DataFrame, total: int) -> FrequentRuns:
        frequent = is_frequent(total)
        sums = tree.filter(frequent).groupBy("run").agg(F.max("count").alias("count"), F.sum("change").alias("change"))
        rows = sums.toPandas()  # at most (DEPTH + 1) / FREQUENT
        numbers = np.append(rows["count"].to_numpy(np.int64), 0), np.append(rows["change"].to_numpy(float), 0)
        return cls(Places.of(rows["run"].to_numpy(np.int64).view(np.uint64)), *numbers, Bitmap.of(tree.filter(~frequent)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key's count and change, and which keys the table must be asked for."""
        at = self.places.find(keys)
        ask = np.flatnonzero(at < 0)
        return at, ask[self.others.may_hold(keys[ask])]


SUMS = "portion long, place int, document long, id string, tokens long, known long, base double, change double"
NO_DOCUMENT = {"document": 0, "id": None, "tokens": 0, "known": 0, "base": 0.0, "change": 0.0}


def _score_by_task(docs: DataFrame, frequent: FrequentRuns, norm: float, buckets: int) -> DataFrame:
    """Per document what a task can score alone, and blocks of the runs that the tree's table must be asked for.

    A block has the runs of one portion of documents and the place in the portion of
    each run's document, so that answers for documents read together return together.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_portion = TaskContext.get().partitionId() << 33
        for portion, batch in enumerate(portions(batches), first_portion):
            hashes, ends = tokens(batch["text"])
            starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
            places = np.arange(len(batch), dtype=np.int32)
            place = np.repeat(places, ends - starts)
            at, ask = frequent.find(hashes)
            counts, change = frequent.counts[at], frequent.changes[at]
            asked = [(hashes[ask], place[ask])]
            for last, context, shorter in runs(hashes, ends):
                keys = run_key(context, shorter)
                at, ask = frequent.find(keys)
                change[last] += frequent.changes[at]
                asked.append((keys[ask], place[last[ask]]))
            sums = {
                "tokens": ends - starts,
                "known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "base": np.add.reduceat(np.log10((counts + 0.1) / norm), starts),  # a word to be looked up: as if unseen
                "change": np.add.reduceat(change, starts),
            }
            own = batch[["document", "id"]].assign(bucket=places % buckets, runs=None, places=None)
            yield own.assign(portion=portion, place=places, **sums)
            keys, place = map(np.concatenate, zip(*asked))
            order = np.argsort(place, kind="stable")
            blocks = in_blocks(keys[order], buckets, runs=keys[order], places=place[order])
            yield blocks.assign(portion=portion, place=0, **NO_DOCUMENT)

    return docs.select("document", "id", "text").mapInPandas(score, f"bucket long, runs binary, places binary, {SUMS}")


def _by_key(keys: np.ndarray, *numbers: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order, and the sums of their numbers."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[first], *[np.add.reduceat(column[order], first) for column in numbers]]


HELD_ANSWERS = 500_000  # that a task adds up at once
ANSWER = {"place": np.int32, "known": np.int32, "base": np.float64, "change": np.float64}


def _with_answers(parts: DataFrame, tree: DataFrame, buckets: int) -> DataFrame:
    """The documents' rows of parts, with what the tree's table adds for the runs of the blocks.

    Each bucket's part of the table arrives before its questions. The answers of a
    bucket travel in blocks too, one for each portion of documents.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["run"].to_numpy(np.int64).view(np.uint64)
            numbers = {"seen": batch["seen"].to_numpy(np.int64), "changes": batch["change"].to_numpy(float)}
            yield in_blocks(keys, buckets, runs=keys, **numbers)

    def summed(found: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(found).groupby(["portion", "place"], as_index=False).sum()

    def in_portions(sums: pd.DataFrame) -> pd.DataFrame:
        blocks = [(name, b"".join(part[c].to_numpy(t).tobytes() for c, t in ANSWER.items())) for name, part in sums.groupby("portion")]
        return pd.DataFrame(blocks, columns=["portion", "sums"]).assign(place=0, **NO_DOCUMENT)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, blocks, held = None, [], None
        found, size = [], 0
        for batch in batches:
            own = batch["runs"].isna()
            yield batch.loc[own, ["portion", "place", *NO_DOCUMENT]].assign(sums=None)
            for row in batch[~own].itertuples(index=False):
                if row.bucket != bucket:
                    bucket, blocks, held = row.bucket, [], None
                keys = np.frombuffer(row.runs, np.uint64)
                if row.places is None:
                    blocks.append((keys, np.frombuffer(row.seen, np.int64), np.frombuffer(row.changes, float)))
                elif blocks:
                    if held is None:
                        held = _by_key(*map(np.concatenate, zip(*blocks)))
                    at = np.minimum(np.searchsorted(held[0], keys), len(held[0]) - 1)
                    hit = held[0][at] == keys
                    if not hit.any():
                        continue
                    seen, change, place = held[1][at[hit]], held[2][at[hit]], np.frombuffer(row.places, np.int32)[hit]
                    first = np.flatnonzero(np.diff(place, prepend=-1))
                    sums = {"known": (seen > 0).astype(np.int64), "base": np.log10((seen + 0.1) / 0.1), "change": change}
                    sums = {name: np.add.reduceat(values, first) for name, values in sums.items()}
                    found.append(pd.DataFrame({"portion": row.portion, "place": place[first], **sums}))
                    size += len(first)
                    if size > HELD_ANSWERS:  # a document has questions in most buckets
                        found = [summed(found)]
                        size = len(found[0])
                        if size > HELD_ANSWERS // 2:
                            yield in_portions(found[0])
                            found, size = [], 0
        if found:
            yield in_portions(summed(found))

    def with_sums(rows: pd.DataFrame) -> pd.DataFrame:
        """The documents of one portion, with the answers for them."""
        own = rows[rows["sums"].isna()].drop(columns="sums").sort_values("place")
        totals = {name: own[name].to_numpy(copy=True) for name in ("known", "base", "change")}
        for block in rows["sums"].dropna():
            size, start = len(block) // sum(np.dtype(t).itemsize for t in ANSWER.values()), 0
            for name, of_type in ANSWER.items():
                values = np.frombuffer(block, of_type, size, start)
                start += values.nbytes
                if name == "place":
                    place = values
                else:
                    totals[name][place] += values  # a block has each place once
        return own.assign(**totals)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            for portion, rows in batch.groupby("portion"):
                if held and held[0]["portion"].iloc[0] != portion:
                    yield with_sums(pd.concat(held))
                    held = []
                held.append(rows)
        if held:
            yield with_sums(pd.concat(held))

    table = tree.select("run", "seen", "change").mapInPandas(pack, "bucket long, runs binary, seen binary, changes binary")
    none = F.lit(None).cast("binary")
    rows = parts.withColumns({"seen": none, "changes": none}).unionByName(
        table, allowMissingColumns=True
    )
    rows = rows.repartition("bucket").sortWithinPartitions("bucket", F.col("seen").isNull())
    answers = rows.mapInPandas(answer, f"{SUMS}, sums binary")
    return answers.repartition("portion").sortWithinPartitions("portion").mapInPandas(add_up, SUMS)


def suffix_tree(train: DataFrame) -> tuple[DataFrame, int, float]:
    """The tree as a table of run, count, seen (count of a single word) and change, the number of tokens, and the divisor of single-word counts.

    It holds every word, and the longer runs whose context is a state or that are states
    themselves. A run has a row for each of these roles; their changes add up.
    """
    with ExitStack() as tables:
        most = train.agg(F.coalesce(F.sum(F.octet_length("text") / 2 + 1), F.lit(0))).first()[0]  # tokens that the texts can have
        counted = _run_counts(train, 1, bucket_count(int(most))).select("run", "count")
        words = tables.enter_context(passing_table(counted, "word-counts"))
        total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        norm = total + 0.1 * (distinct + 1)
        lower = words.withColumn("probability", (F.col("count") + 0.1) / norm)
        tree = words.select("run", "count", F.col("count").alias("seen"), F.lit(0.0).alias("change"))
        for length in range(2, DEPTH + 2):
            repeated = Bitmap.of(lower.filter(F.col("count") >= REPEATED))
            with ExitStack() as steps:
                with passing_table(_run_counts(train, length, bucket_count(total), repeated), "runs") as counted:
                    suffixed = steps.enter_context(passing_table(_after_shorter(counted, lower), "suffixes"))
                level = _with_contexts(suffixed, lower, total)
                if length > DEPTH:  # no longer runs will ask for the others
                    level = level.filter("change IS NOT NULL")
                lower = tables.enter_context(passing_table(level, "contexts"))
            tree = tree.unionAll(_changes(lower))
        return stored(tree, "suffix-tree"), total, norm


def score_documents(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Score every document of docs with a tree learned from train.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (log10 from single
    words) and score (from the tree). A missing or empty text is one end token.
    Rows that repeat a doc_id and its text give one row; missing ids count as one
    id. Without training texts every token is unseen. Words and runs are told apart
    by 64-bit hashes. Other columns are ignored.
    """
    tree, total, norm = suffix_tree(id_and_text(train))
    buckets = bucket_count(total)
    texts = id_and_text(docs).withColumns({"document": F.xxhash64("doc_id", "text"), "id": F.col("doc_id").cast("string")})
    parts = _score_by_task(texts, FrequentRuns.of(tree, total), norm, buckets)
    sums = _with_answers(parts, tree.filter(~is_frequent(total)), buckets).groupBy("document").agg(
        F.max("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        *[F.sum(name).alias(name) for name in ("tokens", "known", "base", "change")],
        F.count("*").alias("copies"),
    )

    def of_one(total_of_copies: Column) -> Column:
        return total_of_copies / F.col("copies")

    return sums.select(
        "doc_id",
        of_one(F.col("tokens")).cast("long").alias("n_tokens"),
        of_one(F.col("known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        of_one(F.col("base")).alias("base_score"),
        of_one(F.col("base") + F.col("change")).alias("score"),
    )


def held_out(doc_id: str = "doc_id"):
    """True for a tenth of the ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a snapshot folder, learned from those not held out."""
    docs = table(spark, folder, "documents")
    scores = score_documents(docs, docs.filter(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
