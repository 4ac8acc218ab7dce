"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tagmart.llm import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(rows) -> list[tuple]:
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    opened = {}
    for c, turns in own.items():
        taken = zlib.crc32(str(c).encode()) % 6
        opened[c] = own.get(c - c % 100, [])[:taken] + turns[taken:]
    members = defaultdict(list)
    for c, turns in opened.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = sorted(c for c in members[node] if len(opened[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        found.append((min(members[node]), len(node), above, len(members[node]), len(below[node]), leaves[node], saved[node], digest))
    return sorted(found, key=str)


def trie_of(spark, rows) -> list[tuple]:
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], COLUMNS).repartition(4)
    turns = conversation_trie.with_shared_openings(conversation_trie.conversation_turns(table))
    return sorted((tuple(row) for row in conversation_trie.prefix_trie(turns).collect()), key=str)


@pytest.mark.parametrize("block_bytes", [16, 200, 4_000_000])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, block_bytes):
    """Made-up turns from a tiny vocabulary, so that many conversations share openings, go on from others or are equal."""
    monkeypatch.setattr(conversation_trie, "BLOCK_BYTES", block_bytes)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    random = np.random.default_rng(3)
    rows = []
    for conv_id in range(0, 450, 1):
        for turn in range(int(random.integers(1, 7))):
            number = None if turn == 0 and conv_id % 7 == 0 else turn
            rows.append((conv_id, number, ("user", None)[turn % 2], ("hello", "no", "", None)[int(random.integers(0, 4))]))
    try:
        assert trie_of(spark, rows) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_conversations(spark):
    """A conversation whose opening is absent, repeated rows, a missing conv_id and a long conversation."""
    rows = [(700 + n, 1, "user", "short") for n in range(1, 9)] + [(3, 1, "user", "twice")] * 2
    rows += [(5, n, "user", str(n)) for n in range(3000)]
    assert trie_of(spark, [*rows, (None, 1, "user", "nobody's")]) == plain_trie(rows)
    assert trie_of(spark, rows[:1]) == plain_trie(rows[:1])


def test_no_conversations(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert conversation_trie.prefix_trie(conversation_trie.conversation_turns(empty)).count() == 0


def test_member_digests_over_several_parts(spark):
    ids = [1, 2, 1023, 1024, 5000, 70_000]
    ends = spark.createDataFrame([(bytearray(b"a"), i) for i in ids] + [(bytearray(b"b"), 9)], "path_id binary, conv_id long")
    found = {bytes(row["path_id"]): bytes(row["ends"]) for row in conversation_trie.member_digests(ends).collect()}
    assert found == {b"a": hashlib.sha256(b"1,2,1023,1024,5000,70000").digest(), b"b": hashlib.sha256(b"9").digest()}
