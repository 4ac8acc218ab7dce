"""Scan for secrets with a trigram inverted index.

Every rule's pattern is turned into a Boolean query over the trigrams that any
match must contain. Documents are indexed in segments: per segment, the posting
list of each trigram that some query asks for is built from the text's bytes, the
lists are united and intersected as the query says, and only the candidates left
are searched with the pattern. A rule whose pattern demands no trigram searches
every document. Segments are independent, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.llm.common import id_and_text, table

SEGMENT_CHARS = 4_000_000
MAX_STRINGS = 64
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """Matches of pattern count if the given group has at least min_chars characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    Rule("hex", r"[0-9a-f]{24,}"),  # the same as keeping runs of 24 or more, without a match for each short run
)
RULES = (
    *BASE_RULES,
    # Through the END line, or as far as lines or escaped lines of headers and base64 follow.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
        r"|(?:(?:\s|\\[nr])*(?:(?:Proc-Type|DEK-Info): [^\n]*|[A-Za-z0-9+/=]{16,}|[A-Za-z0-9+/]*=+))*)",
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"(?<![a-z])[a-z]{2,12}://[^\s/:@]+:[^\s/:@]{3,}@"),
)

#: A query is a set of alternatives, each a set of trigrams that must all occur; None matches every text.
Query = frozenset[frozenset[bytes]] | None


def _strings(nodes) -> set[str] | None:
    """All strings a parsed pattern can match, or None if there are too many."""
    found = {""}
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            part = {chr(code) for _, code in value}
        elif name == "SUBPATTERN":
            part = _strings(value[3])
        elif name == "BRANCH":
            options = [_strings(option) for option in value[1]]
            part = None if None in options else set().union(*options)
        elif name == "MAX_REPEAT" and value[1] == 1:
            once = _strings(value[2])
            part = once and once | ({""} if value[0] == 0 else set())
        elif name == "AT":
            part = {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return a if b is None else b
    joined = {x | y for x, y in product(a, b)}
    return frozenset(x for x in joined if not any(y < x for y in joined))


def _literal_query(strings: set[str]) -> Query:
    texts = [s.lower().encode() if s.isascii() else b"" for s in strings]
    if any(len(text) < 3 for text in texts):
        return None
    needed = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in texts}
    return frozenset(x for x in needed if not any(y < x for y in needed))


def _query(nodes) -> Query:
    """Trigrams that every match of a parsed pattern contains."""
    query, literal = None, []
    for node in [*nodes, None]:
        if node is not None and _strings([*literal, node]) is not None:
            literal.append(node)
            continue
        query = _both(query, _literal_query(_strings(literal)))
        literal = []
        if node is None:
            break
        op, value = str(node[0]), node[1]
        if _strings([node]) is not None:
            literal = [node]
        elif op == "SUBPATTERN":
            query = _both(query, _query(value[3]))
        elif op == "MAX_REPEAT" and value[0] > 0:
            query = _both(query, _query(value[2]))
        elif op == "BRANCH":
            options = [_query(option) for option in value[1]]
            if None not in options:
                query = _both(query, frozenset().union(*options))
    return query


def trigram_query(pattern: str) -> Query:
    """The Boolean trigram query of a pattern, on text with A-Z in lower case."""
    return _query(re._parser.parse(pattern))


FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class SegmentIndex:
    """Posting lists of the wanted trigrams over a segment of texts."""

    def __init__(self, texts: list[str], slots: np.ndarray, wanted: list[bytes]):
        encoded = [text.encode() for text in texts]
        ends = np.cumsum([len(text) for text in encoded])
        data = FOLD[np.frombuffer(b"".join(encoded), np.uint8)].astype(np.uint32)
        slot = slots[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(slot)
        text = np.searchsorted(ends, at, side="right")
        inside = at + 3 <= ends[text]
        at, text = at[inside], text[inside]
        self.size = len(texts)
        self.postings = {trigram: np.unique(text[slot[at] == i]) for i, trigram in enumerate(wanted, 1)}

    def candidates(self, query: Query) -> np.ndarray:
        if query is None:
            return np.arange(self.size)
        found = []
        for trigrams in query:
            lists = sorted((self.postings[t] for t in trigrams), key=len)
            common = lists[0]
            for postings in lists[1:]:
                common = np.intersect1d(common, postings, assume_unique=True)
            found.append(common)
        return np.unique(np.concatenate(found))


class Scanner:
    """Rules compiled for use inside a task."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.wanted = sorted({t for _, _, query in self.rules for option in query or () for t in option})
        if len(self.wanted) > 255:
            raise ValueError("the rules ask for more than 255 trigrams")
        self.slots = np.zeros(1 << 24, np.uint8)
        for i, trigram in enumerate(self.wanted, 1):
            self.slots[int.from_bytes(trigram, "big")] = i

    def scan(self, texts: list[str]) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in texts]
        index = SegmentIndex(texts, self.slots, self.wanted)
        for rule, pattern, query in self.rules:
            for i in index.candidates(query):
                for match in pattern.finditer(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.min_chars:
                        found[i].append({"kind": rule.kind, "start": match.start(), "end": match.end()})
        return [sorted(spans, key=lambda span: span["start"]) for spans in found]  # stable: then by order of the rules


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The rules' scanner, built once in each Python process."""
    return Scanner(rules)


def segments(texts: pd.Series, max_chars: int = SEGMENT_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most max_chars characters or one text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > max_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of all matches as an array of {kind, start, end}, by start and then by order of the rules."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([found for part in segments(texts) for found in scanner(rules).scan(part)], dtype=object)

    return spans(F.coalesce(text, F.lit("")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, text and secrets, the spans found, for every row.

    Positions count code points from 0 and ends are exclusive. A missing text is
    empty and holds none. Rows are scanned one by one, so repeated rows and
    missing ids change nothing; other columns are ignored.
    """
    return id_and_text(docs).withColumn("secrets", secret_spans(F.col("text"), rules))


def masked(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with every span replaced by the mask; overlapping spans share one."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(secrets, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) == 0, text).otherwise(rest)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of a snapshot folder, counted and listed as kind:start:end."""
    found = find_secrets(table(spark, folder, "documents"))
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
