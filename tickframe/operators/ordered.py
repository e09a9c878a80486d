"""Ordered work over per-instrument series without one task per instrument.

``Window.partitionBy('instrument_id')`` would put a whole instrument on one
task, and one instrument may hold a third of all rows.  The helpers here keep
every window partition bounded:

* :func:`add_row_index` numbers rows densely per series.  Rows are first
  numbered inside bounded time blocks (one hour by default, whose size is set
  by market activity, not by how much history is stored), then shifted by the
  running total of the earlier blocks, taken from a small per-block count
  table.
* :func:`chunked` cuts each series into chunks of a fixed number of rows and
  copies the ``before`` rows preceding and the ``after`` rows following each
  chunk into it, so lags and leads up to those depths are exact inside the
  chunk.  Windows then run per ``(series, chunk)``; :func:`own_rows` drops the
  copies.  The overlap is counted in rows, never in time, so it holds across
  quiet periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.sources.tables import stored

HOUR_NS = 3_600_000_000_000

# A chunk is one task's least work: small enough that one busy series keeps many tasks at work, and
# far longer than the few dozen neighbours copied into it.
DEFAULT_CHUNK_ROWS = 1 << 16

IDX = "_idx"
CHUNK = "_chunk"
OWN = "_own"


def add_position(df: DataFrame, by: Sequence[str], order: Sequence, block: Column,
                 name: str = IDX, running: dict[str, str] | None = None) -> DataFrame:
    """Add a 0-based dense position per ``by`` group in ``order``, and running sums.

    ``block`` must be non-decreasing in ``order`` (a time bucket, or a block
    from :func:`value_blocks`).  Rows are numbered inside each
    ``(group, block)`` and shifted by the totals of earlier blocks, read from a
    table with one row per block.  ``running`` maps output names to columns
    whose inclusive running sum in ``order`` is wanted.
    """
    by = list(by)
    running = running or {}
    blk, local = "_blk", "_local"
    blocked = df.withColumn(blk, block)
    w = Window.partitionBy(*by, blk).orderBy(*order)
    d = blocked.withColumn(local, F.row_number().over(w) - 1)
    for out, src in running.items():
        d = d.withColumn(f"_rs_{out}", F.sum(src).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Block totals come from the rows before the window, so this aggregate and
    # the window read one shuffle on (group, block).
    counts = blocked.groupBy(*by, blk).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(src).alias(f"_tot_{o}") for o, src in running.items()])
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, blk, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("bigint").alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_offs_{o}")
          for o in running])
    d = (d.join(offsets, [*by, blk])
         .withColumn(name, (F.col("_off") + F.col(local)).cast("bigint")))
    for o in running:
        d = d.withColumn(o, F.col(f"_offs_{o}") + F.col(f"_rs_{o}"))
    drop = [blk, local, "_off"] + [f"_offs_{o}" for o in running] + [f"_rs_{o}" for o in running]
    return d.drop(*drop)


def add_row_index(df: DataFrame, by: Sequence[str] = ("instrument_id",),
                  order: Sequence[str] = ("ts_ns", "seq"), time_col: str = "ts_ns",
                  block_ns: int = HOUR_NS, name: str = IDX) -> DataFrame:
    """Add a 0-based dense row index per ``by`` group in ``order``.

    The first ordering column must be ``time_col`` (an integer clock), so that
    the bounded time blocks respect the order.
    """
    return add_position(df, by, order, F.expr(f"{time_col} div {int(block_ns)}"), name)


def chunked(df: DataFrame, before: int, after: int,
            chunk_rows: int = DEFAULT_CHUNK_ROWS, idx: str = IDX) -> DataFrame:
    """Assign rows to fixed-size chunks and copy the neighbours each chunk needs.

    Adds ``_chunk`` and ``_own`` (False on the copied rows).  Requires an
    index column from :func:`add_row_index`.
    """
    if chunk_rows <= max(before, after):
        raise ValueError("chunk_rows must exceed the overlap")
    c = F.expr(f"{idx} div {int(chunk_rows)}")
    r = F.expr(f"{idx} % {int(chunk_rows)}")
    targets = F.array(F.struct(c.alias("c"), F.lit(True).alias("own")))
    if before > 0:
        targets = F.when(r >= chunk_rows - before,
                         F.array_append(targets, F.struct((c + 1).alias("c"),
                                                          F.lit(False).alias("own")))
                         ).otherwise(targets)
    if after > 0:
        targets = F.when(r < after,
                         F.array_append(targets, F.struct((c - 1).alias("c"),
                                                          F.lit(False).alias("own")))
                         ).otherwise(targets)
    return (df.withColumn("_t", F.explode(targets))
            .withColumn(CHUNK, F.col("_t.c")).withColumn(OWN, F.col("_t.own"))
            .drop("_t").filter(F.col(CHUNK) >= 0))


def chunk_window(by: Sequence[str] = ("instrument_id",), idx: str = IDX):
    """The window over one chunk of one series, in index order."""
    return Window.partitionBy(*by, CHUNK).orderBy(idx)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the neighbour copies made by :func:`chunked` and its columns."""
    return df.filter(F.col(OWN)).drop(CHUNK, OWN)


def series_counts(df: DataFrame, by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Row count per series; one row per group, so bounded by the number of series."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("_n"))


def value_blocks(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_vb``, a block number that never falls in the order of ``by`` and ``order``.

    Rows are range-partitioned on all these columns, so blocks hold about equally many
    rows however large a group is, and there are as many as shuffle partitions.  Equal
    values can lie in different blocks if a later ordering column tells them apart.  The
    numbered rows are written once: whoever reads them again sees the same blocks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *by, *order)
    return stored(ranged.withColumn("_vb", F.spark_partition_id()), "value_blocks")
