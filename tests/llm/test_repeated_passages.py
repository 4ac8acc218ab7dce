"""Cutting repeated passages against counting every string of 400 bytes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tagmart.llm import repeated_passages as rp

COLUMNS = "doc_id long, text string, key string, found string"


def plain_cut(texts: list[str | None]) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    count = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    found = []
    for d in data:
        removed = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if count[d[i : i + 400]] > 1:
                removed[i : i + 400] = True
        spans = int(np.diff(np.concatenate([[0], removed.astype(int)])).clip(0).sum())
        found.append((len(d), int(removed.sum()), spans, np.frombuffer(d, np.uint8)[~removed].tobytes()))
    return found


def cut(spark, texts: list[str | None]) -> list[tuple]:
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], COLUMNS).repartition(3)
    rows = sorted(rp.cut_repeats(docs).collect())
    assert [row["doc_id"] for row in rows] == list(range(len(texts)))
    return [(row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) for row in rows]


def made_up_texts() -> list[str | None]:
    """Passages of 380 to 1,200 bytes cut from a few sources, between words of their own; some copies, some slightly changed."""
    random = np.random.default_rng(6)

    def words(n: int) -> str:
        return " ".join("".join(random.choice(list("abcdeé"), 6)) for _ in range(n))

    sources = [words(400) for _ in range(4)]
    texts: list[str | None] = []
    for _ in range(120):
        parts = []
        for _ in range(int(random.integers(1, 4))):
            source = sources[int(random.integers(0, 4))]
            start = int(random.integers(0, len(source) - 380))
            parts += [words(int(random.integers(0, 30))), source[start : start + int(random.choice([380, 398, 400, 401, 430, 520, 1200]))]]
        texts.append("".join(parts))
    texts += texts[:10] + [text[:700] + "!" + text[700:] for text in texts[10:20]]
    return texts


@pytest.mark.parametrize(("run", "compared", "group"), [(400_000, 64, 2000), (300, 3, 4)])
def test_equals_counting_all_passages(spark, monkeypatch, run, compared, group):
    monkeypatch.setattr(rp, "RUN", run)
    monkeypatch.setattr(rp, "COMPARED", compared)
    monkeypatch.setattr(rp, "GROUP", group)
    texts = made_up_texts()
    expected = plain_cut(texts)
    assert cut(spark, texts) == expected
    assert len({row[2] for row in expected}) > 2


def test_odd_texts(spark):
    """Missing, empty and short texts, a repeat within one document, periodic text and equal texts."""
    line = "".join(chr(97 + i * i % 23) + str(i) for i in range(150))
    texts = [None, "", "short", line + line, "ab" * 700, "ab" * 199 + "a", "é" * 201, line[:399], line[:400] + "x", None]
    assert cut(spark, texts) == plain_cut(texts)


def test_no_documents(spark):
    assert rp.cut_repeats(spark.createDataFrame([], COLUMNS)).count() == 0


def test_merging_front_coded_runs():
    """Many equal prefixes and whole strings, some runs empty."""
    random = np.random.default_rng(2)
    for runs in (1, 2, 5, 9):
        strings = []
        for _ in range(runs):
            rows = random.integers(0, 2, (int(random.integers(0, 60)), rp.NAME)).astype(np.uint8)
            rows[:, 3:12] = 7
            strings.append(rows[np.lexsort(rows.T[::-1])])
        coded = [rp.front_decoded(*rp.front_coded(rows)) for rows in strings if len(rows)]
        if not coded:
            continue
        for (_, decoded), rows in zip(coded, [rows for rows in strings if len(rows)]):
            assert (decoded == rows).all()
        flat = [bytes(row) for _, rows in coded for row in rows]
        order, common = rp.merged(coded)
        assert [flat[i] for i in order] == sorted(flat)
        for a, b, n in zip(order, order[1:], common[1:]):
            assert flat[a][:n] == flat[b][:n] and (n == rp.NAME or flat[a][n] != flat[b][n])
