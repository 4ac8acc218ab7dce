"""Groups the spelling variants of a vocabulary: misspelt words under the frequent word one edit away.

Pairs of words one edit apart are found by composing finite-state machines: the
minimised acceptor of the vocabulary, a transducer that replaces or inserts one
letter, and the acceptor again. Every path through the composition is a pair.

The composition is taken apart by initial state. An edit leaves either the first or
the last half of a word alone, so words that share that half, hence the state the
acceptor is in after reading it, make a partition of their own. It holds the words
of two neighbouring lengths, and each pair lies in exactly one partition.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm.common import id_and_text, portions, stored, table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SLIPS = 97  # one in so many words of a document loses a letter
MIN_LETTERS = 5
MIN_COUNT = 3
HELD_WORDS = 400_000  # counted in a task before they are passed on
FINAL = 0  # the state in which a word is complete


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n of all letter runs, with A-Z in lower case and the slips of document_words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in portions(batches):
            for doc_id, text in zip(batch["id"], batch["text"]):
                for word, n in document_words(doc_id, text).items():
                    counts[word] += n
            if len(counts) > HELD_WORDS:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"n": "int64"})

    texts = id_and_text(docs).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def document_words(doc_id: str, text: str) -> Counter:
    """Words of a text and how often they occur.

    A word whose checksum together with the doc_id is divisible by SLIPS loses one
    letter, at the checksum modulo its length: typing slips that are the same in
    every run and whose right spelling is known.
    """
    counts: Counter = Counter()
    start = crc32(f"{doc_id}:".encode())
    for word, n in Counter(RUN.findall(text.encode().lower().decode())).items():  # bytes fold A-Z only
        check = crc32(word.encode(), start)
        if check % SLIPS == 0:
            at = check % len(word)
            word = word[:at] + word[at + 1 :]
        counts[word] += n
    return counts


class Acceptors:
    """Minimised acceptors of sets of words of one length each; equal states are shared between the sets.

    A state maps each letter to the next state and to the number of words that
    come before it, so a path spells a word and adds up to its place in the set.
    """

    def __init__(self):
        self.states: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self.known: dict[tuple, int] = {}

    def _state(self, edges: list[tuple[str, int]]) -> int:
        key = tuple(edges)
        found = self.known.get(key)
        if found is None:
            found = self.known[key] = len(self.states)
            state, size = {}, 0
            for letter, target in edges:
                state[letter] = target, size
                size += self.sizes[target]
            self.states.append(state)
            self.sizes.append(size)
        return found

    def add(self, words: list[str]) -> int:
        """The initial state of the acceptor of distinct, sorted words of one length."""
        length = len(words[0])
        edges: list[list[tuple[str, int]]] = [[] for _ in range(length)]
        for word, following in zip(words, [*words[1:], None]):
            common = 0
            if following is not None:
                while word[common] == following[common]:
                    common += 1
            target = FINAL
            for at in reversed(range(common, length)):
                edges[at].append((word[at], target))
                if at > common:
                    target = self._state(edges[at])
                    edges[at] = []
        return self._state(edges[0])

    def _same(self, p: int, i: int, q: int, j: int, but: str = "") -> Iterator[tuple[int, int]]:
        """Words accepted from both states, as their places; `but` can't be their first letter."""
        todo = [(p, i, q, j, but)]
        while todo:
            p, i, q, j, but = todo.pop()
            if p == q and not but:
                yield from zip(range(i, i + self.sizes[p]), range(j, j + self.sizes[p]))
                continue
            if p == q == FINAL:
                yield i, j
                continue
            other = self.states[q]
            for letter, (target, skipped) in self.states[p].items():
                if letter in other and letter != but:
                    todo.append((target, i + skipped, other[letter][0], j + other[letter][1], ""))

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Pairs of a set's words that differ in one letter."""
        todo = [(start, 0)]
        while todo:
            state, i = todo.pop()
            ways = [(target, i + skipped) for target, skipped in self.states[state].values()]
            for (p, left), (q, right) in combinations(ways, 2):
                yield from self._same(p, left, q, right)
            todo += [way for way in ways if self.sizes[way[0]] > 1]

    def inserted(self, start: int, longer: int) -> Iterator[tuple[int, int]]:
        """Pairs of a word and one of the longer set that has one letter more.

        In a run of equal letters only the last can be the inserted one, so that each pair is found once.
        """
        todo = [(start, 0, longer, 0)]
        while todo:
            p, i, q, j = todo.pop()
            here = self.states[p]
            for letter, (target, skipped) in self.states[q].items():
                yield from self._same(p, i, target, j + skipped, letter)
                if letter in here:
                    todo.append((here[letter][0], i + here[letter][1], target, j + skipped))


def _partitions(word: Column) -> Column:
    """The partitions a word belongs to: from which end it is read, the shared half, and whether it is of the longer length.

    The half is counted from the shorter length of a pair, so a word comes into
    partitions as the shorter (or equal) one and as the longer one.
    """
    length = F.length(word)
    found = []
    for longer in (0, 1):
        short = length - longer
        half = F.floor(short / 2).cast("int")
        for at_end, shared in ((False, F.left(word, half)), (True, F.right(word, short - half))):
            found.append(F.struct(short.alias("short"), F.lit(at_end).alias("at_end"), shared.alias("shared"), F.lit(longer == 1).alias("longer")))
    return F.filter(F.array(*found), lambda p: p["short"] >= MIN_LETTERS)


def one_edit_apart(words: list[str], longer: list[str], at_end: bool) -> Iterator[tuple[str, str]]:
    """The pairs of one partition: two of `words`, or one of them and one of `longer`.

    Of the partitions of words that share their last half, pairs that share their first half too are left out.
    """
    acceptors = Acceptors()
    half = len(words[0]) // 2
    cut = slice(None, half - len(words[0])) if at_end else slice(half, None)
    start = acceptors.add([word[cut] for word in words])
    yield from ((words[i], words[j]) for i, j in acceptors.replaced(start))
    if longer:
        for i, j in acceptors.inserted(start, acceptors.add([word[cut] for word in longer])):
            if not (at_end and words[i][:half] == longer[j][:half]):
                yield words[i], longer[j]


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two words one inserted, deleted or replaced letter apart, in both directions."""
    key = ["short", "at_end", "shared"]
    members = words.select("word", "n", F.inline(_partitions(F.col("word"))))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*[batch[c].tolist() for c in (*key, "longer", "word", "n")]))
        found: list[tuple] = []
        for (_, at_end, _), partition in groupby(rows, itemgetter(0, 1, 2)):
            counts: tuple[dict, dict] = {}, {}
            for _, _, _, is_longer, word, n in partition:
                counts[is_longer][word] = n
            if not counts[0] or len(counts[0]) + len(counts[1]) < 2:
                continue
            n_of = counts[0] | counts[1]
            for one, other in one_edit_apart(sorted(counts[0]), sorted(counts[1]), at_end):
                found += (one, n_of[one], other, n_of[other]), (other, n_of[other], one, n_of[one])
                if len(found) >= 20_000:
                    yield pd.DataFrame(found, columns=["word", "n", "near", "near_n"])
                    found = []
        yield pd.DataFrame(found, columns=["word", "n", "near", "near_n"]).astype({"n": "int64", "near_n": "int64"})

    ordered = members.repartition(*key).sortWithinPartitions(*key)
    return ordered.mapInPandas(pairs, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last word reached by following forms; each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = steps.join(further, "root", "left")
        moved = stored(joined.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return steps


def spelling_groups(counts: DataFrame) -> DataFrame:
    """Group words, given as word and n, under the frequent words they are variants of.

    Words of fewer than MIN_LETTERS letters or MIN_COUNT occurrences are left out.
    Returns word, form (its most frequent near word, the first in code-point order
    among equals, if that is at least twice as frequent; else null), root (the last
    word reached by following forms), n, n_near (number of near words) and form_n.
    """
    words = stored(counts.filter((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)).select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    found = found.select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents of a snapshot folder.

    Missing texts have no words, and rows without doc_id count like any other.
    """
    return spelling_groups(word_counts(table(spark, folder, "documents")))
