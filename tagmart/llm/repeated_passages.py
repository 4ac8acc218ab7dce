"""Cuts passages that occur more than once, found by sorting suffixes of all documents.

A distributed merge sort brings equal suffixes together. Tasks sort the suffixes of
their documents into runs and exchange them front-coded: each without the bytes it
shares with the one before. Runs are merged by a loser tree that keeps for every
run how much its head shares with the last suffix taken; heads are compared only
where that doesn't decide, and then beyond what they are known to share.

Not every suffix is sorted, only those at anchors: places that the text around
them picks, at least one in ANCHOR_SPAN bytes, and the same ones wherever a passage
recurs. A suffix is written as two names, of the CORE bytes that follow the anchor
in any passage long enough, and of all passages that belong to the anchor. Two
suffixes that agree in both names have these passages in common.
Where only the core agrees, the passages around the anchors are compared byte by
byte, each different surrounding once, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagmart.llm.common import id_and_text, portions, stored, table

PASSAGE = 400  # bytes
ANCHOR_SPAN = 128  # every string of so many bytes holds an anchor
GRAM = 8  # bytes by which anchors are picked
BEFORE = ANCHOR_SPAN - GRAM  # a passage starts at most so far before its anchor
CORE = PASSAGE - BEFORE
NAME = 16  # bytes of a suffix's two names
RUN = 400_000  # suffixes sorted at a time
COMPARED = 64  # more than 2; suffixes of one core and run that take part in the merge; more are known to recur
GROUP = 2_000  # surroundings compared in one go
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))

SAME, DIFFERENT = 2, 1  # what is known of an anchor's surroundings: they recur, or only the core does


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:])


def gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes at each place."""
    grams = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] << np.uint64(8 * step) | grams[step:]
    grams = grams * FACTOR
    return grams ^ grams >> np.uint64(29)


def passage_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the PASSAGE bytes at each place: a polynomial over the hashes of their grams."""
    grams = gram_hashes(data) * FACTOR
    grams ^= grams >> np.uint64(32)
    width = PASSAGE - GRAM + 1
    sums = np.cumsum(np.append(np.uint64(0), grams * np.cumprod(np.full(len(grams), FACTOR))))
    sums = sums[width:] - sums[:-width]
    return sums * np.cumprod(np.full(len(sums), INVERSE))  # so that the place doesn't matter


def anchors(data: bytes) -> np.ndarray:
    """The anchors of a text: their places, and how far before each the first and the last of its passages start.

    A passage belongs to the place in its first ANCHOR_SPAN bytes whose next GRAM
    bytes have the least hash, the first one among equals; so equal passages have
    their anchor at the same distance.
    """
    passages = len(data) - PASSAGE + 1
    if passages < 1:
        return np.zeros((0, 3), np.int64)
    grams = gram_hashes(data)
    place = np.uint64(2**32 - 1)
    ranked = grams & ~place | np.arange(len(grams), dtype=np.uint64)  # the first among equals is the least
    at = (_least_of(ranked, BEFORE + 1)[:passages] & place).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(at)), passages - 1)
    first = np.append(0, last[:-1] + 1)
    return np.stack([at[first], at[first] - first, at[last] - last], axis=1)


def surroundings(data: bytes, at: int, first: int, last: int) -> bytes:
    """The bytes of all passages of an anchor."""
    return data[at - first : at - last + PASSAGE]


def packed_place(more: int, found: np.ndarray) -> np.ndarray:
    """18 bits that tell documents apart, the distances of the first and last passage, and the anchor's position."""
    return np.int64(more) << 46 | found[:, 1] << 39 | found[:, 2] << 32 | found[:, 0]


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Lengths of the prefixes that sorted strings (rows of bytes) share with the one before, and the other bytes."""
    differ = strings[1:] != strings[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    shared = np.concatenate([[0], shared]).astype(np.uint8)
    return shared.tobytes(), strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def front_decoded(shared: bytes, rest: bytes, width: int = NAME) -> tuple[np.ndarray, np.ndarray]:
    """The shared lengths and the strings of front_coded."""
    lengths = np.frombuffer(shared, np.uint8)
    given = np.arange(width) >= lengths[:, None]
    strings = np.zeros((len(lengths), width), np.uint8)
    strings[given] = np.frombuffer(rest, np.uint8)
    row = np.arange(len(lengths))
    for at in range(width):
        strings[:, at] = strings[np.maximum.accumulate(np.where(given[:, at], row, 0)), at]
    return lengths, strings


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The order of all strings of sorted runs, as places in their concatenation, and what each shares with the one before.

    A loser tree: a head that shares more with the last string taken is the
    smaller one, and what the loser shares with the winner is then known too.
    """
    flat = [strings.tobytes() for _, strings in runs]
    values = [[int.from_bytes(data[i : i + NAME], "big") for i in range(0, len(data), NAME)] for data in flat]
    shares = [lengths.tolist() for lengths, _ in runs]
    starts = np.cumsum([0, *map(len, values)]).tolist()
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    head = [run[0] if run else 0 for run in values] + [0] * (leaves - len(runs))
    known = [0 if run else -1 for run in values] + [-1] * (leaves - len(runs))  # shared with the last string taken; -1: no string left
    at = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        winner, loser = (a, b) if head[a] <= head[b] else (b, a)
        known[loser] = NAME - ((head[a] ^ head[b]).bit_length() + 7) // 8
        return winner, loser

    losers = [0] * leaves
    winners = list(range(leaves))
    level = leaves
    while level > 1:
        level //= 2
        for node in range(level):
            winners[node], losers[level + node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[0]
    order, common = [], []
    for _ in range(starts[-1]):
        order.append(starts[best] + at[best])
        common.append(known[best])
        at[best] += 1
        if at[best] < len(values[best]):
            head[best], known[best] = values[best][at[best]], shares[best][at[best]]
        else:
            known[best] = -1
        node = (leaves + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return np.array(order, np.int64), np.array(common, np.int64)


def _rank(values: np.ndarray) -> np.ndarray:
    """Place of each of the sorted rows among those equal to it."""
    first = np.append(True, (values[1:] != values[:-1]).reshape(len(values) - 1, -1).any(axis=1))
    row = np.arange(len(values))
    return row - np.maximum.accumulate(np.where(first, row, 0))


def sorted_runs(names: np.ndarray, owners: np.ndarray, ranges: int) -> pd.DataFrame:
    """A run of suffixes, cut by ranges of their names.

    names has core and surroundings, owners the document and the place of each
    suffix. Suffixes of which the run itself tells that they recur come in rows of
    their own, with `known` and without names, spread over all ranges.
    """
    order = np.lexsort((names[:, 1], names[:, 0]))
    names, owners = names[order], owners[order]
    known = np.where(_rank(names) > 1, SAME, 0)
    rest = np.flatnonzero(known == 0)  # of each pair of names two at most, so COMPARED of one core have different surroundings
    known[rest[_rank(names[rest, :1]) >= COMPARED]] = DIFFERENT
    place = np.where(known > 0, owners[:, 0].view(np.uint64), names[:, 0])
    part = (place >> np.uint64(33)).astype(np.int64) * ranges >> 31
    rows = []
    for kind in (0, SAME, DIFFERENT):
        at = np.flatnonzero(known == kind)
        at = at[np.argsort(part[at], kind="stable")]
        for piece in np.split(at, np.flatnonzero(np.diff(part[at])) + 1):
            if len(piece):
                shared, rest = (None, None) if kind else front_coded(names[piece].astype(">u8").view(np.uint8).reshape(-1, NAME))
                rows.append((int(part[piece[0]]), kind, shared, rest, owners[piece].tobytes()))
    return pd.DataFrame(rows, columns=["part", "known", "shared", "rest", "owners"])


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """key, place, known and compare of the suffixes of one range that recur."""
    found = [
        pd.DataFrame(np.frombuffer(row.owners, np.int64).reshape(-1, 2), columns=["key", "place"]).assign(
            known=row.known, compare=row.known == DIFFERENT
        )
        for row in runs[runs["known"] > 0].itertuples()
    ]
    runs = runs[runs["known"] == 0]
    if len(runs):
        order, common = merged([front_decoded(row.shared, row.rest) for row in runs.itertuples()])
        owners = np.concatenate([np.frombuffer(data, np.int64).reshape(-1, 2) for data in runs["owners"]])[order]
        core = np.cumsum(common < NAME // 2) - 1  # the first of all shares nothing
        around = np.cumsum(common < NAME) - 1
        of_core, of_around = np.bincount(core), np.bincount(around)
        first = common < NAME
        kinds = np.bincount(core[first])
        known = np.where(of_around[around] > 1, SAME, DIFFERENT)
        at = np.flatnonzero(of_core[core] > 1)
        compare = first & (kinds[core] > 1)
        found.append(pd.DataFrame({"key": owners[at, 0], "place": owners[at, 1], "known": known[at], "compare": compare[at]}))
    return pd.concat(found)


def recurring_suffixes(texts: DataFrame) -> DataFrame:
    """Suffixes at anchors whose core recurs: key, place, known, and whether to compare their surroundings.

    texts has key, more and text, the first two naming the document by 82 bits; for
    place see packed_place.
    """
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names: list[int] = []
        owners: list[np.ndarray] = []

        def run() -> pd.DataFrame:
            return sorted_runs(np.array(names, np.uint64).reshape(-1, 2), np.concatenate(owners), ranges)

        for batch in portions(batches):
            for key, more, text in zip(batch["key"], batch["more"], batch["text"]):
                data = text.encode()
                found = anchors(data)
                for at, first, last in found.tolist():
                    around = surroundings(data, at, first, last)
                    names += xxh3_64_intdigest(data[at : at + CORE]), xxh3_64_intdigest(around, first)
                owners.append(np.stack([np.full(len(found), key, np.int64), packed_place(more, found)], axis=1))
                if len(names) > 2 * RUN:
                    yield run()
                    names, owners = [], []
        if names:
            yield run()

    runs = texts.filter(F.octet_length("text") >= PASSAGE).mapInPandas(sort, "part int, known int, shared binary, rest binary, owners binary")
    return runs.groupBy("part").applyInPandas(merge_runs, "key long, place long, known int, compare boolean")


def _bits(column: str, start: int, count: int):
    return F.shiftright(column, start).bitwiseAND(F.lit((1 << count) - 1))


def _by_document(places: DataFrame, **fields) -> DataFrame:
    """key, more and `found`, an array of the position and the fields, of each document."""
    position = _bits("place", 0, 32).alias("position")
    found = F.struct(position, *[value.cast("int").alias(name) for name, value in fields.items()])
    return places.groupBy("key", F.shiftright("place", 46).cast("int").alias("more")).agg(F.collect_list(found).alias("found"))


def compare_surroundings(texts: DataFrame, places: DataFrame) -> DataFrame:
    """key, place, least and most: how far before the given anchors passages start that recur around others."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            rows = []
            for key, more, text, found in zip(batch["key"], batch["more"], batch["text"], batch["found"]):
                data = text.encode()
                for at, first, last in sorted({(p["position"], p["first"], p["last"]) for p in found}):
                    core = xxh3_64_intdigest(data[at : at + CORE]) - 2**63
                    place = int(packed_place(more, np.array([(at, first, last)], np.int64))[0])
                    rows.append((core, key, place, first, surroundings(data, at, first, last)))
            yield pd.DataFrame(rows, columns=["core", "key", "place", "first", "around"])

    fields = "core long, key long, place long, first int, around binary"
    places = _by_document(places, first=_bits("place", 39, 7), last=_bits("place", 32, 7))
    around = texts.join(places, ["key", "more"]).select("key", "more", "text", "found").mapInPandas(cut, fields)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                yield recurring_passages(batch[start : start + GROUP])

    ordered = around.repartition("core").sortWithinPartitions("core")
    found = stored(ordered.mapInPandas(compare, "core long, passage long, key long, place long, least int, most int"), "passages")
    # Passages that occur once among the surroundings compared in one go may recur among others of their core.
    single = found.filter("passage IS NOT NULL")
    recurring = single.groupBy("core", "passage").agg(F.count("*").alias("n")).filter("n > 1").select("core", "passage")
    single = single.filter("key IS NOT NULL").join(recurring, ["core", "passage"], "left_semi")
    found = found.filter("passage IS NULL").unionByName(single)
    return found.groupBy("key", "place").agg(F.min("least").alias("least"), F.max("most").alias("most"))


def recurring_passages(group: pd.DataFrame) -> pd.DataFrame:
    """Compare all passages around anchors, given in order of their cores, with those of the same core.

    Returns for each anchor the least and the greatest distance at which a passage
    starts before it that recurs in the group. The first and the last core may have
    more anchors elsewhere, so their passages are also returned by name: those that
    occur once with their anchor, the others without.
    """
    core = group["core"].to_numpy()
    sizes = group["around"].str.len().to_numpy(np.int64)
    passages = sizes - PASSAGE + 1
    row = np.repeat(np.arange(len(group)), passages)
    start = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
    names = passage_hashes(b"".join(group["around"]))[(np.cumsum(sizes) - sizes)[row] + start]
    distance = group["first"].to_numpy(np.int64)[row] - start
    order = np.argsort(names, kind="stable")  # passages of one name stay in order of their cores
    names, row, distance = names[order], row[order], distance[order]
    new = np.append(True, (names[1:] != names[:-1]) | (core[row[1:]] != core[row[:-1]]))
    once = new & np.append(new[1:], True)

    least, most = np.full(len(group), BEFORE + 1), np.full(len(group), -1)
    np.minimum.at(least, row[~once], distance[~once])
    np.maximum.at(most, row[~once], distance[~once])
    found = group[["core", "key", "place"]].assign(passage=None, least=least, most=most)[most >= 0]

    named = np.flatnonzero(new & ((core[row] == core[0]) | (core[row] == core[-1])))
    owners = group[["core", "key", "place"]].iloc[row[named]]
    owners = owners.assign(passage=names[named].view(np.int64), least=distance[named], most=distance[named])
    whole = {"passage": "Int64", "key": "Int64", "place": "Int64", "least": "Int32", "most": "Int32"}
    owners = owners.astype(whole)
    owners.loc[~once[named], ["key", "place", "least", "most"]] = pd.NA
    return pd.concat([found.astype(whole), owners])[["core", *whole]]


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of PASSAGE bytes that also starts anywhere else.

    Texts are UTF-8 bytes; repeats are judged on the input, overlapping ones
    count, and the same document can hold both. Returns a row per input row:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes, which may end within a character). A missing text is empty.
    Repeated rows repeat each other's text. Other columns are ignored.
    """
    texts = id_and_text(docs)
    texts = texts.withColumns({"key": F.xxhash64("text", "doc_id"), "more": F.shiftright(F.hash("doc_id", "text"), 14)})
    suffixes = stored(recurring_suffixes(texts), "suffixes")
    same = suffixes.filter(F.col("known") == SAME).select("key", "place", _bits("place", 32, 7).alias("least"), _bits("place", 39, 7).alias("most"))
    reach = same.unionAll(compare_surroundings(texts, suffixes.filter("compare")))
    covered = stored(_by_document(reach, least=F.col("least"), most=F.col("most")), "covered")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            rows = []
            for text, found in zip(batch["text"], batch["found"]):
                data = text.encode()
                ends = np.zeros(len(data) + 1, np.int64)
                for place in found if found is not None else ():
                    ends[place["position"] - place["most"]] += 1
                    ends[place["position"] - place["least"] + PASSAGE] -= 1
                removed = np.cumsum(ends)[:-1] > 0
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes() if spans else data
                rows.append((len(data), int(removed.sum()), spans, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield pd.concat([batch["doc_id"], out], axis=1)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    joined = texts.join(covered, ["key", "more"], "left").select("doc_id", "text", "found")
    return joined.mapInPandas(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents of a snapshot folder once repeated passages are cut, as a digest."""
    left = cut_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
