"""Best-fit packing of tokenised documents into sequences of fixed length.

Only lengths matter for packing, and there are at most `capacity` different ones,
so the instance is a histogram of lengths however large the corpus is. The
histogram is first shrunk by Martello and Toth's dominance reduction: small sets
that are at least as good as any other way to fill a sequence with their longest
member are fixed for good. Best fit, longest first, packs the rest. The resulting
pattern of sequences is sent to the tasks, where each piece finds its place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right, insort
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagmart.llm.common import checkpointed, id_and_text, table, tokenizer_file

CAPACITY = 2048
SALTS = 256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def _encoders(ranks: str, vocabulary: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
    return fast, Tokenizer.from_str(vocabulary)


def token_ids(text: str, ranks: str, vocabulary: str) -> np.ndarray:
    """Ids of a text. Both libraries agree; the slower one takes texts that the faster one's pattern can't."""
    fast, full = _encoders(ranks, vocabulary)
    try:
        return fast.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, with_ids: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Rows doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its ids followed by one id 0. One longer than capacity is cut
    so that all pieces but the first are full.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    fields = "piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:array<int>" * with_ids

    @F.pandas_udf(f"array<struct<{fields}>>")
    def pieces(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            ids = np.append(token_ids(text, ranks, vocabulary), 0).astype("<u4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            row = []
            for i, end in enumerate(ends):
                part = ids[max(0, end - capacity) if i else 0 : end]
                piece = {"piece": i, "start": end - len(part), "length": len(part), "ids_crc32": zlib.crc32(part)}
                row.append(piece | {"ids": part.astype(np.int32)} if with_ids else piece)
            rows.append(row)
        return pd.Series(rows, dtype=object)

    return id_and_text(docs).select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


class Histogram:
    """Number of pieces of each length, with the lengths in ascending order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.counts)

    def largest(self, limit: int, without: tuple[int, ...] = ()) -> int:
        """Largest length up to limit with a piece left once those in `without` are taken; 0 if none."""
        i = bisect_right(self.lengths, limit)
        while i and self.counts[self.lengths[i - 1]] <= without.count(self.lengths[i - 1]):
            i -= 1
        return self.lengths[i - 1] if i else 0

    def smallest(self, n: int, without: int) -> list[int]:
        """The n smallest pieces besides one of length `without`."""
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n - len(found), self.counts[length] - (length == without))
            if len(found) == n:
                break
        return found

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.remove(length)


#: (length, pieces of that length) for a sequence, and how many sequences look like that.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def dominant_set(left: Histogram, longest: int, capacity: int) -> tuple[int, ...] | None:
    """A set with `longest` that no other way to complete its sequence can beat, if one of up to three is found.

    One set dominates another if the other's pieces can be dealt to the first
    one's pieces without overfilling any.
    """
    room = capacity - longest
    small = left.smallest(3, longest)
    if not small or small[0] > room:
        return (longest,)
    first = left.largest(room, (longest,))
    if first == room or len(small) < 2 or small[0] + small[1] > room:
        return (longest, first)
    if len(small) == 3 and sum(small) <= room:
        return None
    second = left.largest(room - first, (longest, first))
    inner = left.largest(room // 2, (longest,))
    if second and inner <= second:
        return (longest, first, second)
    return None


def _pattern(lengths: tuple[int, ...]) -> tuple[tuple[int, int], ...]:
    return tuple((length, lengths.count(length)) for length in dict.fromkeys(lengths))


def reduce_by_dominance(left: Histogram, capacity: int) -> list[Pattern]:
    """Take all dominant sets out of the histogram, longest member first."""
    fixed: list[Pattern] = []
    for longest in sorted(left.counts, reverse=True):
        while longest in left.counts and (chosen := dominant_set(left, longest, capacity)):
            pattern = _pattern(chosen)
            copies = min(left.counts[length] // n for length, n in pattern)
            for length, n in pattern:
                left.take(length, n * copies)
            fixed.append((pattern, copies))
    return fixed


def best_fit(left: Histogram, capacity: int) -> list[Pattern]:
    """Best fit, longest first: a piece goes where the least room remains, else to a new sequence."""
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: tuple[tuple[int, int], ...], copies: int) -> None:
        if copies:
            if room not in open_by_room:
                insort(rooms, room)
            open_by_room.setdefault(room, []).append((pattern, copies))

    for length in reversed(left.lengths):
        n = left.counts[length]
        while n:
            i = bisect_right(rooms, length - 1)
            room = rooms[i] if i < len(rooms) else capacity
            pattern, copies = ((), n) if i == len(rooms) else open_by_room[room].pop()
            if i < len(rooms) and not open_by_room[room]:
                del open_by_room[room], rooms[i]
            each = min(room // length, n)
            used = min(copies, n // each)
            put(room, pattern, copies - used if pattern else 0)
            put(room - each * length, (*pattern, (length, each)), used)
            n -= each * used
    return [group for groups in open_by_room.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns of sequences that use up the histogram."""
    left = Histogram(counts)
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def _places(plan: list[Pattern]) -> np.ndarray:
    """Per length and pattern: length, number of its first piece, sequence, offset, pieces in each sequence."""
    rows, taken, sequence = [], {}, 0
    for pattern, copies in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, taken.get(length, 0), sequence, offset, each))
            taken[length] = taken.get(length, 0) + each * copies
            offset += length * each
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add number, which counts the pieces of each length from 0, over many tasks for a common length."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    rows = salted.withColumn("row", F.row_number().over(within) - 1)
    return rows.join(starts, ["length", "salt"]).withColumn("number", F.col("first") + F.col("row"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece, length and ids_crc32."""
    pieces = checkpointed(pieces)
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))  # grows with capacity, not with the pieces
    starts = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sizes, numbers = length.to_numpy(np.int64), number.to_numpy(np.int64)
        found = places[np.searchsorted(starts, sizes << 44 | numbers, side="right") - 1]
        sequence, nth = np.divmod(numbers - found[:, 1], found[:, 4])
        return pd.DataFrame({"sequence_id": found[:, 2] + sequence, "offset": found[:, 3] + nth * sizes})

    placed = _numbered(pieces).withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids: the packed pieces' ids joined in order; needs pieces made with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids: Column = F.flatten(F.transform(parts, lambda part: part["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; a row per piece with doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A missing or empty text is a piece of its closing id alone. Repeated rows are
    packed once for each row and rows without doc_id like others. Other columns
    are ignored.
    """
    return pack(token_pieces(docs, capacity, tokenizer_dir=tokenizer_dir), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a snapshot folder packed into sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"))
