"""Regular-clock sampling, as-of lookups and time ordering of book events.

The sampling clock of a series starts at its first event time ``t0`` and ticks
every ``interval_ns`` while the tick is before the last event time ``tmax``.
Each tick picks the last event at or before it (ties on time go to the later
``seq``).  :func:`sample_snapshots` gets the distinct picked events without
building the clock: the event a tick picks is the greatest ``(ts_ns, seq)`` in
the bucket ``(tick - interval, tick]``, so one grouped ``max_by`` per bucket
does the work with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.ordered import HOUR_NS, add_row_index

INTERVAL_NS = 50_000_000
GRID_CHUNK_TICKS = 100_000


def series_span(events: DataFrame, by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """First and last event time per series (one row per series)."""
    return events.groupBy(*by).agg(F.min("ts_ns").alias("_t0"), F.max("ts_ns").alias("_tmax"))


def bucket_of(interval_ns: int) -> Column:
    """Index of the first tick at or after the event: ceil((ts - t0) / interval)."""
    return F.expr(f"(ts_ns - _t0 + {int(interval_ns) - 1}) div {int(interval_ns)}")


def sample_snapshots(events: DataFrame, interval_ns: int = INTERVAL_NS,
                     by: Sequence[str] = ("instrument_id",), clocks: DataFrame | None = None) -> DataFrame:
    """The distinct events picked by each series' sampling clock, unchanged.

    The per-series span table has one row per series (bounded by the
    instrument universe) and is broadcast.  ``clocks`` gives the start ``_t0`` of clocks
    that began before ``events``; the others start at their first event.
    """
    by = list(by)
    cols = events.columns
    span = series_span(events, by)
    if clocks is not None:
        started = clocks.select(*by, F.col("_t0").alias("_began"))
        span = span.join(started, by, "left").select(*by, F.coalesce("_began", "_t0").alias("_t0"), "_tmax")
    d = (events.join(F.broadcast(span), by)
         .withColumn("_b", bucket_of(interval_ns))
         .filter(F.col("_t0") + F.col("_b") * F.lit(int(interval_ns)) < F.col("_tmax")))
    picked = d.groupBy(*by, "_b").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("ts_ns", "seq")).alias("_e"))
    return picked.select(*[F.col("_e")[c].alias(c) for c in cols])


def time_grid(events: DataFrame, interval_ns: int = INTERVAL_NS,
              by: Sequence[str] = ("instrument_id",),
              chunk_ticks: int = GRID_CHUNK_TICKS) -> DataFrame:
    """Every tick ``t0 + k * interval < tmax`` of each series.

    Ticks are generated in two steps, chunk starts then ticks, with a
    repartition between, so a long history never expands inside one task.
    """
    by = list(by)
    iv = int(interval_ns)
    span = (series_span(events, by)
            .withColumn("_n", F.expr(f"greatest(_tmax - _t0 + {iv - 1}, 0) div {iv}"))
            .filter(F.col("_n") > 0))
    chunks = (span.withColumn("_c", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.expr(f"(_n - 1) div {int(chunk_ticks)}"))))
        .repartition(*by, "_c"))
    ticks = chunks.withColumn("_k", F.explode(F.sequence(
        F.col("_c") * F.lit(int(chunk_ticks)),
        F.least(F.col("_n"), (F.col("_c") + 1) * F.lit(int(chunk_ticks))) - 1)))
    return ticks.select(*by, (F.col("_t0") + F.col("_k") * F.lit(iv)).alias("tick_ns"))


def asof_lookup(left: DataFrame, right: DataFrame, left_time: str, payload: Sequence[str],
                direction: str = "backward", by: Sequence[str] = ("instrument_id",),
                right_time: str = "ts_ns", right_tie: str = "seq",
                chunk_ns: int = HOUR_NS, out: str = "_match") -> DataFrame:
    """As-of lookup of one ``right`` row per ``left`` row, with no tolerance.

    ``backward``: the right row with the greatest ``(time, tie)`` whose time is
    at or before the left time.  ``forward``: the least ``(time, tie)`` at or
    after it.  The match is the struct column ``out`` of ``payload`` plus the
    right time and tie (NULL when nothing qualifies).

    Left and right rows are unioned and filled with a running ``last`` inside
    ``(series, time chunk)`` partitions.  Left rows whose chunk holds no
    qualifying right row take the carry of the nearest non-empty chunk, found
    on a table with one row per chunk.
    """
    by = list(by)
    back = direction == "backward"
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    lcols = left.columns
    chunk = f"_t - pmod(_t, {int(chunk_ns)})"
    r = right.select(*by, F.col(right_time).alias("_t"), F.col(right_tie).alias("_tie"),
                     F.struct(*[F.col(c) for c in payload], F.col(right_time).alias("_time"),
                              F.col(right_tie).alias("_tiev")).alias("_r"))
    r = r.withColumn("_c", F.expr(chunk)).withColumn("_k", F.lit(0))
    l_ = (left.withColumn("_t", F.col(left_time)).withColumn("_c", F.expr(chunk))
          .withColumn("_k", F.lit(1)))
    u = l_.unionByName(r, allowMissingColumns=True)
    if back:
        order = [F.col("_t").asc(), F.col("_k").asc(), F.col("_tie").asc_nulls_last()]
    else:
        order = [F.col("_t").desc(), F.col("_k").asc(), F.col("_tie").desc_nulls_last()]
    w = Window.partitionBy(*by, "_c").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = (u.withColumn("_in", F.last("_r", ignorenulls=True).over(w))
              .filter(F.col("_k") == 1))
    # Carry across chunks: one row per non-empty right chunk and per left chunk.
    pick = F.max_by if back else F.min_by
    edge = r.groupBy(*by, "_c").agg(pick("_r", F.struct("_t", "_tie")).alias("_edge"))
    lchunks = l_.select(*by, "_c").distinct()
    cu = (edge.withColumn("_k", F.lit(0))
          .unionByName(lchunks.withColumn("_k", F.lit(1)), allowMissingColumns=True))
    corder = [F.col("_c").asc(), F.col("_k").desc()] if back else \
        [F.col("_c").desc(), F.col("_k").desc()]
    cw = Window.partitionBy(*by).orderBy(*corder).rowsBetween(Window.unboundedPreceding, 0)
    carry = (cu.withColumn("_carry", F.last("_edge", ignorenulls=True).over(cw))
             .filter(F.col("_k") == 1).select(*by, "_c", "_carry"))
    return (filled.join(carry, [*by, "_c"], "left")
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
            .select(*lcols, out))


def asof_backward(grid: DataFrame, events: DataFrame,
                  by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """For every tick, the last event at or before it (later ``seq`` wins ties)."""
    m = asof_lookup(grid, events, "tick_ns", [], "backward", by)
    return m.select(*by, "tick_ns", F.col("_match._tiev").alias("seq"),
                    F.col("_match._time").alias("ts_ns"))


def order_by_time(events: DataFrame, by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Dense 0-based row index per instrument in ``(ts_ns, seq)`` order."""
    return (add_row_index(events.select("seq", *by, "ts_ns"), by, name="row_index")
            .select("seq", *by, "ts_ns", "row_index"))


def preview(events: DataFrame, n: int = 5, by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """First and last ``n`` events of each instrument in time order.

    Two top-k rankings whose per-partition state is ``n`` rows (Spark plans a
    window group limit), so a hot instrument costs a scan, not a sort.
    """
    by = list(by)
    base = events.select(*by, "seq", "ts_ns")
    head_w = Window.partitionBy(*by).orderBy(F.col("ts_ns").asc(), F.col("seq").asc())
    tail_w = Window.partitionBy(*by).orderBy(F.col("ts_ns").desc(), F.col("seq").desc())
    head = (base.withColumn("position", F.row_number().over(head_w))
            .filter(F.col("position") <= n).withColumn("end", F.lit("head")))
    tail = (base.withColumn("position", F.row_number().over(tail_w))
            .filter(F.col("position") <= n).withColumn("end", F.lit("tail")))
    return head.unionByName(tail).select(
        *by, "end", F.col("position").cast("bigint").alias("position"), "seq", "ts_ns")


def hash_key(seed: int, *cols: str) -> Column:
    """A seeded 64-bit hash of key columns: the sampling order of a row."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, n: int = 1_000_000, seed: int = 42,
                key: Sequence[str] = ("seq",), margin: float = 1.2) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement, reproducible from ``seed``.

    Rows are ordered by a seeded hash of their key (ties by the key itself) and
    the first ``n`` are kept, so every row has the same chance and the choice
    does not depend on partitioning.  Hashes are uniform, so rows whose hash
    falls in the lowest ``margin * n / count`` share are kept first; the final
    top-``n`` then sorts only about ``n`` rows.  If the prefilter keeps fewer
    than ``n`` rows (a rare tail event) the whole table is ranked instead.
    """
    h = df.withColumn("_h", hash_key(seed, *key))
    total = df.count()
    if total <= n:
        return df
    share = min(1.0, margin * n / total + 1e-6)
    # Signed 64-bit hashes, shifted to [0, 1).
    u = (F.col("_h").cast("double") + 9.223372036854775808e18) / 1.8446744073709551616e19
    pre = h.filter(u < share)
    if share >= 1.0 or pre.count() < n:
        pre = h
    return pre.orderBy("_h", *key).limit(int(n)).drop("_h")


# ---- The same steps in plain SQL over book_events (used as tests) ----

ORDER_BY_TIME_SQL = """
SELECT seq, instrument_id, ts_ns,
       row_number() OVER (PARTITION BY instrument_id ORDER BY ts_ns, seq) - 1 AS row_index
FROM book_events
"""

PREVIEW_SQL = """
SELECT instrument_id, 'head' AS "end", k AS position, seq, ts_ns FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY ts_ns, seq) AS k FROM book_events)
WHERE k <= 5
UNION ALL
SELECT instrument_id, 'tail', k, seq, ts_ns FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY ts_ns DESC, seq DESC) AS k
  FROM book_events)
WHERE k <= 5
"""

# Cleaned events, then the events each 50 ms clock tick picks.
SAMPLED_CTE_SQL = """
uncrossed AS (
  SELECT * FROM book_events WHERE bid_px_0 < ask_px_0
), bounds AS (
  SELECT instrument_id, round(quantile_cont(spread, 0.001), 3) AS lo,
         round(quantile_cont(spread, 0.999), 3) AS hi
  FROM uncrossed GROUP BY instrument_id
), cleaned AS (
  SELECT u.* FROM uncrossed u JOIN bounds b USING (instrument_id)
  WHERE u.spread BETWEEN b.lo AND b.hi
), span AS (
  SELECT instrument_id, min(ts_ns) AS t0, max(ts_ns) AS tmax FROM cleaned GROUP BY instrument_id
), bucketed AS (
  SELECT c.*, (c.ts_ns - s.t0 + 49999999) // 50000000 AS b, s.t0, s.tmax
  FROM cleaned c JOIN span s USING (instrument_id)
), picked AS (
  SELECT * EXCLUDE (rn, b, t0, tmax) FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, b ORDER BY ts_ns DESC, seq DESC) AS rn
    FROM bucketed WHERE t0 + b * 50000000 < tmax) WHERE rn = 1
)"""

SAMPLE_SNAPSHOTS_SQL = "WITH " + SAMPLED_CTE_SQL + "\nSELECT * FROM picked\n"
