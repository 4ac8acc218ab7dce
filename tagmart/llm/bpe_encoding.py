"""Byte-pair encoding and decoding that reuses chunks shared across documents.

Texts are cut where a rolling hash of the last eight bytes says so, hence at the
same places wherever a passage recurs. A chunk is encoded once in each Python
worker and found again by its bytes. Cuts can fall inside a word, and ids do not
join there; so a chunk keeps its two torn end words as text, and the word that
spans a join is put together and encoded anew. Merges never cross white space in
this vocabulary, which makes the result agree exactly with encoding whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagmart.llm.common import id_and_text, table, tokenizer_file

CHUNK_BYTES = 512
MIN_GAP = 16
STORED_BYTES = 48_000_000
PORTION_BYTES = 500_000  # encoded at a time

#: Text on which Python's own patterns and lower case agree with the tokenizer's: Latin letters, ASCII digits and signs.
SIMPLE = re.compile(r"[\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*")
#: The pieces into which the tokenizer splits such text before it merges; no merge crosses their ends.
PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class Store:
    """Values by key, bounded in bytes: once full, it drops what was not used since it was last full."""

    def __init__(self, max_bytes: int):
        self.half = max_bytes // 2
        self.recent: dict = {}
        self.older: dict = {}
        self.size = 0

    def find(self, keys: set) -> dict:
        """The keys that are stored, with their values."""
        found = {}
        for key in keys:
            value = self.recent.get(key)
            if value is None and (value := self.older.get(key)) is not None:
                self.put(key, value)
            if value is not None:
                found[key] = value
        return found

    def put(self, key: bytes | str, value) -> None:
        if self.size > self.half:
            self.recent, self.older, self.size = {}, self.recent, 0
        self.recent[key] = value
        self.size += 200 + 2 * len(key)


def cut_points(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Ends of the chunks of a text, about chunk_bytes apart."""
    if len(data) < 2 * MIN_GAP:
        return [len(data)]
    one = np.frombuffer(data, np.uint8).astype(np.uint64)
    two = one[:-1] << 8 | one[1:]
    four = two[:-2] << 16 | two[2:]
    window = four[:-4] << 32 | four[4:]
    found = np.flatnonzero(window * np.uint64(0x9E3779B97F4A7C15) < np.uint64(2**64 // chunk_bytes)) + 8
    found = found[np.diff(found, prepend=-MIN_GAP) >= MIN_GAP]
    return [*found[found < len(data)].tolist(), len(data)]


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering chunks and the pieces of words."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = Store(STORED_BYTES)
        self.chunks = Store(STORED_BYTES)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in coded]

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, simple ones put together from those of their pieces."""
        decoded = [text.decode() for text in texts]
        split = [PIECES.findall(x.lower()) if SIMPLE.fullmatch(x) and "<|" not in x else None for x in decoded]
        pieces = {piece for found in split if found for piece in found}
        ids = self.pieces.find(pieces)
        new = [piece for piece in pieces if piece not in ids]
        for piece, coded in zip(new, self._encode_whole(new)):
            ids[piece] = coded
            self.pieces.put(piece, coded)
        others = iter(self._encode_whole([x for x, found in zip(decoded, split) if found is None]))
        return [next(others) if found is None else b"".join([ids[piece] for piece in found]) for found in split]

    def _learn_chunks(self, chunks: set[bytes]) -> dict[bytes, tuple[bytes, bytes | None, bytes]]:
        """First torn word, ids of the whole words and last torn word of each chunk; ids are None without a blank."""
        known = self.chunks.find(chunks)
        new = [chunk for chunk in chunks if chunk not in known]
        ends = []
        for chunk in new:
            first = b"" if chunk[:1].isspace() or not chunk else chunk.split(None, 1)[0]
            last = b"" if chunk[-1:].isspace() or not chunk else chunk.rsplit(None, 1)[-1]
            ends.append((first, last))
        whole = self._ids([chunk[len(a) : max(len(a), len(chunk) - len(b))] for chunk, (a, b) in zip(new, ends)])
        for chunk, (first, last), ids in zip(new, ends, whole):
            known[chunk] = first, None if first == chunk else ids, last
            self.chunks.put(chunk, known[chunk])
        return known

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes."""
        cut: list[list[bytes]] = []
        for text in texts:
            data = text.encode()
            ends = cut_points(data)
            cut.append([data[a:b] for a, b in zip([0, *ends], ends)])
        chunks = self._learn_chunks({chunk for text in cut for chunk in text})
        joined: list[list[tuple[bytes, bytes]]] = []  # a word over a join, then the ids up to the next one
        for text in cut:
            torn, row = [], []
            for chunk in text:
                first, whole, last = chunks[chunk]
                torn.append(first)
                if whole is not None:
                    row.append((b"".join(torn), whole))
                    torn = [last]
            joined.append([*row, (b"".join(torn), b"")])
        spanning = list({word for row in joined for word, _ in row})
        words = dict(zip(spanning, self._ids(spanning)))
        return [b"".join([part for word, whole in row for part in (words[word], whole)]) for row in joined]


@cache
def encoder(vocabulary: str) -> ChunkEncoder:
    """The vocabulary's encoder, one in each Python process, which has one core to itself."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, text, ids and decoded (the text that the ids stand for) for every row.

    vocabulary is the content of a word-level tokenizer file. A missing or empty
    text has no ids. Rows are encoded one by one, so repeated rows and missing
    doc_ids change nothing; other columns are ignored. Ids stay in Arrow arrays,
    a few bytes each, however many a batch has.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in batches:
            size = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.flatnonzero(np.diff(np.cumsum(size) // PORTION_BYTES, append=-1)) + 1
            for start, end in zip([0, *ends], ends):
                part = batch.slice(start, end - start)
                coded = coder.encode(part["text"].to_pylist())
                offsets = np.cumsum([0, *map(len, coded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                decoded = [coder.tokenizer.decode(np.frombuffer(row, "<i4").tolist(), skip_special_tokens=False) for row in coded]
                columns = [part["doc_id"], part["text"], ids, pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "ids", "decoded"])

    texts = id_and_text(docs)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, text string, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and of the decoded text of all documents of a snapshot folder."""
    coded = encode_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
