"""Comparison helpers for tests: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

INPUT_TABLES = ("tag_feed", "tag_catalog", "hashtag_dim", "tag_facts", "tag_staging")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


class Approx:
    """A float compared within a relative tolerance."""

    __slots__ = ("v",)

    def __init__(self, v: float):
        self.v = v

    def __eq__(self, other):
        if not isinstance(other, Approx):
            return False
        if math.isnan(self.v) or math.isnan(other.v):
            return math.isnan(self.v) and math.isnan(other.v)
        return math.isclose(self.v, other.v, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"~{self.v!r}"

    def sort_key(self):
        return "nan" if math.isnan(self.v) else f"{self.v:.4g}"


def _norm(v):
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, x.sort_key() if isinstance(x, Approx) else repr(x)) for x in row)


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return normalize_rows([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(left, right, limit: int = 5):
    if len(left) == len(right) and all(a == b for a, b in zip(left, right)):
        return
    unmatched = list(right)
    only_l = []
    for r in left:
        for i, u in enumerate(unmatched):
            if u == r:
                del unmatched[i]
                break
        else:
            only_l.append(r)
    if not only_l and not unmatched:
        return
    raise AssertionError(
        f"{len(left)} vs {len(right)} rows differ\n spark only: {only_l[:limit]}\n sql only: {unmatched[:limit]}"
    )
