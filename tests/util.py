"""Helpers for tests: small event tables and a row comparison with DuckDB."""

from __future__ import annotations

import math

import duckdb

from tickframe.schema import EVENT_COLUMNS

TABLES = ["book_events", "instruments", "feed_records", "feed_files", "run_log", "signal_scores"]

EVENT_SCHEMA = ", ".join(
    f"{c} {'double' if c == 'mid_price' else 'string' if c in ('action', 'side') else 'smallint' if c == 'depth' else 'bigint'}"
    for c in EVENT_COLUMNS)


def events(spark, rows):
    """Book events from dicts; unspecified columns get plain defaults."""
    full = []
    for i, r in enumerate(rows):
        bid, ask = r.get("bid", 100), r.get("ask", 101)
        d = {c: 1 for c in EVENT_COLUMNS}
        d.update(seq=i, instrument_id=r.get("instrument_id", 1), ts_ns=r.get("ts", i),
                 bid_px_0=bid, ask_px_0=ask, bid_px_1=bid - 1, ask_px_1=ask + 1,
                 bid_px_2=bid - 2, ask_px_2=ask + 2, spread=r.get("spread", ask - bid),
                 mid_price=float(r.get("mid", (bid + ask) / 2)), action="A", side="B", depth=0,
                 bid_sz_0=r.get("bid_sz", 10), ask_sz_0=r.get("ask_sz", 10))
        full.append(tuple(d[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return abs(float(a) - float(b)) <= max(1e-9, 1e-6 * max(abs(float(a)), abs(float(b))))
    if isinstance(a, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def same_rows(df, sql: str, root: str) -> str | None:
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    res = duck(root).execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)
    if len(got) != len(want):
        return f"{len(got)} rows, SQL gives {len(want)}"
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            return f"{g} != {w}"
    return None
