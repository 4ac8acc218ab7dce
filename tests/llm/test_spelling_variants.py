"""Spelling variants against comparing every two words."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from tagmart.llm import spelling_variants as sv


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter tells the words apart."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int]) -> list[tuple]:
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = []
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        found.append((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return sorted(found)


def test_equals_comparing_all_words(spark):
    """Made-up words over few letters, so that many are near, runs of equal letters included."""
    random = np.random.default_rng(4)
    counts = {}
    for _ in range(900):
        word = "".join(random.choice(list("abcé"), int(random.integers(4, 9))))
        counts[word] = int(2 ** random.integers(0, 12))
    counts |= {"aaaaa": 100, "aaaaaa": 200, "a" * 7: 400, "z" * 3000: 5, "z" * 2999: 50}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = sorted(tuple(row) for row in sv.spelling_groups(table).collect())
    assert found == plain_groups(counts)
    assert sum(row[4] for row in found) > 500 and any(row[1] != row[2] for row in found)


def test_words_of_documents(spark):
    rows = [(1, "Über ÜBER naïve x2y", "a"), (2, None, "b"), (None, "word", "c"), (3, "", "d"), (1, "Über ÜBER naïve x2y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    expected: dict[str, int] = {}
    for doc_id, words, times in ((1, ["Über", "Über", "naïve", "x", "y"], 2), ("", ["word"], 1)):
        for word in words:
            check = crc32(f"{doc_id}:{word}".encode())
            if check % 97 == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            expected[word] = expected.get(word, 0) + times
    assert {row["word"]: row["n"] for row in sv.word_counts(docs).collect()} == expected


def test_slips_lose_the_letter_that_the_checksum_names():
    word = next(w for n in range(10_000) if crc32(f"7:{(w := 'w' + chr(97 + n % 26) * (n // 26 + 1))}".encode()) % 97 == 0)
    at = crc32(f"7:{word}".encode()) % len(word)
    assert dict(sv.document_words("7", word.upper())) == {word[:at] + word[at + 1 :]: 1}


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sv.spelling_groups(sv.word_counts(empty)).count() == 0
