"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

TABLES = ("crashes", "trips", "geocode_responses", "route_responses", "route_vertices", "documents")


def table_folder(data_root: str, name: str) -> str:
    """A folder of test tables under data_root; the odd-rows copy is optional."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return Approx(v, digits)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


class Approx(float):
    """A float that equals another within a relative 1e-9; sorts by a rounded value."""

    def __new__(cls, v, digits):
        obj = super().__new__(cls, v)
        obj.key = float(f"{v:.9g}")
        return obj

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return hash(self.key)

    def __repr__(self):
        return repr(self.key)


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def assert_same(df, data_dir: str, sql: str, digits: int = 6):
    cols, want = duck(data_dir, sql)
    got = rows_of(df, digits)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in want), key=repr)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{str(g)[:600]} != {str(w)[:600]}"
