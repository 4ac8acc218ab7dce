"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A conversation is the sequence of its turns, a node of the trie a distinct sequence
of first turns. Conversations are sorted by the fingerprints of their turns, so a
node's members are neighbours. Blocks of the sorted order are worked on side by
side. In each, a sparse table answers the least common prefix of any range, and
every candidate prefix finds how far its members reach to the left and to the right
by two binary searches of its own, without a stack and in any order.

What a node needs from its members are sums and least values. Nodes that reach the
edge of a block are therefore added up over the blocks, with a small correction for
what two neighbouring blocks both count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmart.llm.common import portions, stored, table

KEY = 16  # bytes of a turn's fingerprint
BLOCK_BYTES = 4_000_000  # fingerprints of a block
SHARED = 100  # conversations whose numbers differ below this place open alike
IDS_A_PART = 1024  # conversation numbers joined into one text at a time

NODE = "node binary, parent binary, conv_id long, depth long, parent_conv_id long"
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = f"{NODE}, {', '.join(f'{c} long' for c in COUNTS)}, ends binary"
BORDER = "part int, first_path binary, first_chars array<int>, last_path binary"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """conv_id and turns, an array of key (the turn's fingerprint) and chars in turn order.

    A missing turn number comes first; turns of one number follow by role, then by
    the text's beginning. Missing roles and texts are empty. Rows without a
    conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(48)).alias("start"), key.alias("key"), F.length(text).alias("chars"))
    turns = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns"))


def with_shared_openings(conversations: DataFrame) -> DataFrame:
    """Replace up to five first turns by those of the conversation numbered conv_id - conv_id % 100."""
    base = F.col("conv_id") - F.col("conv_id") % SHARED
    openings = conversations.filter(base == F.col("conv_id")).select(
        F.col("conv_id").alias("base"), F.slice("turns", 1, 5).alias("opening")
    )
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6).cast("int")
    opening = F.coalesce(F.slice("opening", F.lit(1), taken), F.slice("turns", F.lit(1), F.lit(0)))
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))
    joined = conversations.withColumn("base", base).join(openings, "base", "left")
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


def member_digests(ends: DataFrame) -> DataFrame:
    """path_id and the SHA-256 of its ascending conv_ids, joined by commas, however many they are."""
    part = F.floor(F.col("conv_id") / IDS_A_PART).alias("part")
    ids = ends.groupBy("path_id", part).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, state = None, None
        for batch in batches:
            done = []
            for path_id, text in zip(batch["path_id"], batch["ids"]):
                if path_id == path:
                    state.update(b"," + text.encode())
                else:
                    if path is not None:
                        done.append((path, state.digest()))
                    path, state = path_id, sha256(text.encode())
            yield pd.DataFrame(done, columns=["path_id", "ends"])
        if path is not None:
            yield pd.DataFrame([(path, state.digest())], columns=["path_id", "ends"])

    return ids.repartition("path_id").sortWithinPartitions("path_id", "part").mapInPandas(digest, "path_id binary, ends binary")


def _with_columns(rows: pd.DataFrame, fields: str) -> pd.DataFrame:
    """The rows with the named fields, those they lack being null."""
    names = [field.split()[0] for field in fields.split(", ")]
    return rows.assign(**{name: None for name in names if name not in rows})[names]


class RangeMinimum:
    """Least values of any range of an array, by a table of ranges whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least value from first to last, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(values[first[at]], values[last[at] - 2**k + 1])
        return found

    def reach_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest i for each start such that all values after i up to start are at least `least`."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            step = at - 2**k
            fits = step >= 0
            fits[fits] = self.levels[k][step[fits] + 1] >= least[fits]
            at[fits] = step[fits]
        return at

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The largest i for each start such that all values after start up to i are at least `least`."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            fits = at + 2**k < len(self.levels[0])
            fits[fits] = self.levels[k][at[fits] + 1] >= least[fits]
            at[fits] += 2**k
        return at


def shared_turns(path: bytes, other: bytes) -> int:
    """Number of first turns that two conversations have in common."""
    size = min(len(path), len(other)) // KEY
    return next((d for d in range(size) if path[d * KEY : (d + 1) * KEY] != other[d * KEY : (d + 1) * KEY]), size)


def _node_ids(path: bytes, depth: int) -> list[bytes]:
    return [md5(path[: d * KEY]).digest() for d in range(depth + 1)]


def corrections(before: bytes, path: bytes, chars: np.ndarray) -> pd.DataFrame:
    """What to add to the nodes shared by the last conversation of a block and the first of the next.

    Both blocks count the nodes on the shared path: as children, in the texts to be
    kept once, and the last conversation as a leaf though the next one may go on from it.
    """
    depth = shared_turns(before, path)
    ids = _node_ids(path, depth)
    to_end = np.concatenate([np.cumsum(chars[:depth][::-1], dtype=np.int64)[::-1], [0]])  # characters from a turn to the last shared one
    goes_on = len(before) == depth * KEY
    rows = {
        "node": ids,
        "parent": [None, *ids[:-1]],
        "depth": range(depth + 1),
        "n_convs": 0,
        "n_children": [-1] * depth + [0],
        "n_leaves": -int(goes_on),
        "saved_tokens": np.concatenate([to_end[:1], to_end[:-1]]),
    }
    return _with_columns(pd.DataFrame(rows), PARTS)


def block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a block of sorted, distinct conversations; those that reach its edge carry a node id."""
    paths = block["path"].tolist()
    size = np.array([len(p) // KEY for p in paths], np.int64)
    n = len(paths)
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, KEY // 8)
    # A place for each conversation and depth, depth 0 included.
    first = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    conv = np.repeat(np.arange(n), size + 1)
    depth = np.arange(len(conv)) - first[conv]
    turn_at = np.flatnonzero(depth)  # the places of the turns, in order
    before = np.zeros(len(conv), np.int64)  # characters up to the depth
    before[turn_at] = np.concatenate([np.asarray(c, np.int64) for c in block["chars"]]) if len(turn_at) else 0
    chars = before.copy()
    running = np.cumsum(before)
    before = running - running[first[conv]]
    # Turns shared with the conversation before.
    other = np.maximum(conv - 1, 0)
    same = (conv > 0) & (depth <= size[other])
    turn_of = np.zeros(len(conv), np.int64)
    turn_of[turn_at] = np.arange(len(turn_at))
    check = np.flatnonzero(same & (depth > 0))
    same[check] = (turns[turn_of[check]] == turns[turn_of[first[other[check]] + depth[check]]]).all(axis=1)
    common = np.minimum.reduceat(np.where(same, size[conv] + 1, depth), first) - 1
    common[0] = 0

    shared = RangeMinimum(common)
    left, right = shared.reach_left(conv, depth), shared.reach_right(conv, depth)
    is_node = left == conv  # each node is kept once, as found by its first member
    node_at = first[left] + depth
    above = node_at[np.maximum(np.arange(len(conv)) - 1, 0)]  # of depth > 0
    children = np.bincount(above[is_node & (depth > 0)], minlength=len(conv))

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    copies = block["n_convs"].to_numpy(np.int64)
    length = before[first + size]
    own = length - before[first + common]  # characters not shared with the conversation before
    leaf = np.append(common[1:] < size[:-1], True)
    upper = before - chars  # characters above the node's last turn
    members = total(copies)
    kept_once = total(own) - own[left] + length[left] - upper
    saved = total(copies * length) - members * upper - kept_once
    least = RangeMinimum(block["conv_id"].to_numpy(np.int64)).of(left, right)

    at = np.flatnonzero(is_node)
    up = np.where(depth[at] > 0, above[at], -1)
    is_open = (left == 0) | (right == n - 1)
    ids: dict[int, bytes] = {}
    for edge in {0, n - 1}:
        for d, name in enumerate(_node_ids(paths[edge], int(size[edge]))):
            ids[int(node_at[first[edge] + d])] = name
    ends = block["ends"].to_numpy()
    return pd.DataFrame(
        {
            "node": [ids[i] if o else None for i, o in zip(at.tolist(), is_open[at].tolist())],
            "parent": [ids[i] if i >= 0 and is_open[i] else None for i in up.tolist()],
            "conv_id": least[at],
            "depth": depth[at],
            "parent_conv_id": pd.Series(least[up]).where((up >= 0) & ~is_open[up]).astype("Int64"),
            "n_convs": members[at],
            "n_children": children[at],
            "n_leaves": total(leaf.astype(np.int64))[at],
            "saved_tokens": saved[at],
            "ends": np.where(depth[at] == size[conv[at]], ends[conv[at]], None),
        }
    )


def _sorted_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one range of the sorted conversations, then a row with its first and last conversation."""
    fields = f"{PARTS}, {BORDER}"
    start = last = None
    for block in portions(batches, BLOCK_BYTES, "path"):
        path, chars = block["path"].iloc[0], np.asarray(block["chars"].iloc[0], np.int64)
        if last is None:
            start = path, chars
        else:
            yield _with_columns(corrections(last, path, chars), fields)
        last = block["path"].iloc[-1]
        yield _with_columns(block_nodes(block), fields)
    if start:
        border = {"part": [TaskContext.get().partitionId()], "first_path": [start[0]], "first_chars": [start[1]], "last_path": [last]}
        yield _with_columns(pd.DataFrame(border), fields)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of conversations given as conv_id and turns (see conversation_turns).

    One row per node: conv_id (its smallest member), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves, saved_tokens and ends_sha256, as
    in shared_openings. Conversations without turns are members of the root. No
    conversations give no nodes. One conversation's fingerprints (20 bytes a turn)
    are held in memory at a time; copies are merged before they are sorted.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    rows = conversations.select("conv_id", path.alias("path"), F.col("turns.chars").alias("chars"))
    rows = stored(rows.withColumn("path_id", F.unhex(F.md5("path"))), "conversations")
    paths = rows.groupBy("path_id").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("chars").alias("chars")
    )
    paths = paths.join(member_digests(rows.select("path_id", "conv_id")), "path_id").drop("path_id")
    ordered = paths.repartitionByRange("path").sortWithinPartitions("path")
    found = stored(ordered.mapInPandas(_sorted_nodes, f"{PARTS}, {BORDER}"), "trie-nodes")

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield corrections(row.before, row.first_path, np.asarray(row.first_chars, np.int64))

    nodes = found.filter("part IS NULL").drop(*[c.split()[0] for c in BORDER.split(", ")])
    borders = found.filter("part IS NOT NULL")  # one row for each partition
    borders = borders.withColumn("before", F.lag("last_path").over(Window.orderBy("part"))).filter("before IS NOT NULL")
    edges = nodes.filter("node IS NOT NULL").unionAll(borders.select("before", "first_path", "first_chars").mapInPandas(between, PARTS))
    edges = stored(
        edges.groupBy("node").agg(
            F.max("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.max("depth").alias("depth"),
            F.max("parent_conv_id").alias("parent_conv_id"),
            *[F.sum(c).alias(c) for c in COUNTS],
            F.max("ends").alias("ends"),
        ),
        "edge-nodes",
    )
    nodes = nodes.filter("node IS NULL").unionAll(edges)
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    below = nodes.filter("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("_above"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return nodes.filter("parent IS NULL").select(*columns).unionAll(below.select(*columns))


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of a snapshot folder's conversations, each hundred of which open alike.

    Per node: conv_id, depth and parent_conv_id name it by its smallest member;
    n_convs counts members, n_children and n_leaves the nodes below; saved_tokens
    is what one cache of the subtree saves, in characters; ends_sha256 is of the
    conversations that end here.
    """
    return prefix_trie(with_shared_openings(conversation_turns(table(spark, folder, "conversations"))))
