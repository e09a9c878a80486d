"""Means and centred cross products per group, for correlations and linear fits.

Each task multiplies its rows' centred values with NumPy and keeps one matrix per group
it saw.  These partial results are merged on the executors in two steps, so that no task
receives more than a bounded number of them, however many tasks read the rows.  Centring
each part on its own mean keeps the sums exact where a column's mean is far larger than
its spread.  The rows are read once, and what needs the matrices runs beside them, one
group at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MERGE_PARTS = 64


class Moments(NamedTuple):
    """Row count, column means and centred cross products of some rows."""

    n: int
    mean: np.ndarray
    cross: np.ndarray

    def merge(self, other: Moments) -> Moments:
        n, d = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + d * (other.n / n),
                       self.cross + other.cross + np.outer(d, d) * (self.n * other.n / n))


def moments_of(x: np.ndarray) -> Moments:
    """Moments of a non-empty matrix; the spread of a constant column is exactly zero."""
    d = x - x[0]
    mean = d.mean(axis=0)
    d -= mean
    return Moments(len(x), x[0] + mean, d.T @ d)


def column_moments(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group: ``_n`` and, per column, mean ``_m_c`` and population std ``_s_c``."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    return df.groupBy(*by).agg(*aggs)


def moments(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Partial moments of ``cols`` per group: at most ``MERGE_PARTS`` rows (*by, part, n, mean, cross)."""
    by, cols = list(by), list(cols)
    schema = StructType([df.schema[c] for c in by] + StructType.fromDDL(
        "part int, n long, mean array<double>, cross array<double>").fields)
    arrow = to_arrow_schema(schema)

    def rows(found: dict[tuple, Moments], part: int) -> pa.Table:
        return pa.Table.from_pylist(
            [{**dict(zip(by, key)), "part": part, "n": m.n, "mean": m.mean, "cross": m.cross.ravel()}
             for key, m in found.items()], schema=arrow)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Moments] = {}
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in cols])
            keys = batch.select(by).to_pandas()
            for key, at in keys.groupby(by, sort=False, dropna=False).indices.items():
                key = tuple(batch.column(b)[int(at[0])].as_py() for b in by)
                m = moments_of(x[at])
                found[key] = found[key].merge(m) if key in found else m
        yield from rows(found, TaskContext.get().partitionId() % MERGE_PARTS).to_batches()

    def merged(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        return rows({tuple(first[b] for b in by): _merge(table.to_pylist())}, first["part"])

    parts = df.select(*by, *cols).mapInArrow(partial, schema)
    return parts.groupBy(*by, "part").applyInArrow(merged, schema)


def _merge(rows: Iterable[dict]) -> Moments:
    size = lambda r: len(r["mean"])
    return reduce(Moments.merge, (Moments(r["n"], np.array(r["mean"]), np.reshape(r["cross"], (size(r), size(r))))
                                  for r in rows))


def per_group(parts: DataFrame, by: Sequence[str], role: str | None, schema: str,
              work: Callable[[dict[Any, Moments]], Iterable[tuple]]) -> DataFrame:
    """Run ``work`` on the executors for each ``by`` group of :func:`moments`.

    ``work`` gets the group's moments by value of the column ``role`` (under None if there
    is no such column) and returns rows of ``schema``, to which the group's key is added.
    """
    by = list(by)
    out = StructType([parts.schema[c] for c in by] + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(out)

    def run(table: pa.Table) -> pa.Table:
        split: dict[Any, list[dict]] = {}
        for r in table.to_pylist():
            split.setdefault(r[role] if role else None, []).append(r)
        key = tuple(table.column(b)[0].as_py() for b in by)
        made = [dict(zip(arrow.names, key + tuple(row))) for row in work({k: _merge(v) for k, v in split.items()})]
        return pa.Table.from_pylist(made, schema=arrow)

    return parts.groupBy(*by).applyInArrow(run, out)


def correlations(m: Moments) -> np.ndarray:
    """Pearson correlations of all columns; NaN where a column is constant."""
    spread = np.sqrt(np.diag(m.cross))
    spread = np.where(spread > 0, spread, np.nan)
    return m.cross / np.outer(spread, spread)
