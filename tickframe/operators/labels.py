"""Forward-return labels on sampled snapshots.

Labels count sampled rows, not clock time: on a 50 ms clock the 200 ms return
is the log-mid change four sampled rows later, however long those rows take.
:func:`forward_returns_asof` gives the clock-time version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.book import log_mid, with_price_scale
from tickframe.operators.ordered import (DEFAULT_CHUNK_ROWS, IDX, add_row_index, chunk_window,
                                         chunked, own_rows)
from tickframe.operators.sampling import INTERVAL_NS, asof_lookup, sample_snapshots
from tickframe.schema import HORIZONS_MS, LABELS, SNAPSHOT_COLUMNS


def label_name(h_ms: int) -> str:
    return f"return_{h_ms}ms"


def horizon_rows(horizons_ms: Sequence[int], interval_ms: int) -> dict[int, int]:
    """Rows ahead for each horizon: ``h // interval``."""
    return {h: h // interval_ms for h in horizons_ms}


def forward_returns(snapshots: DataFrame, horizons_ms: Sequence[int] = HORIZONS_MS,
                    interval_ms: int = 50, by: Sequence[str] = ("instrument_id",),
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``log_mid`` and ``return_{h}ms = log_mid[+k] - log_mid`` per series.

    NULL when fewer than ``k`` rows follow.  Leads run over bounded chunks of
    each series with the next ``max(k)`` rows copied in.
    """
    by = list(by)
    ks = horizon_rows(horizons_ms, interval_ms)
    d = chunked(add_row_index(snapshots, by), before=0, after=max(ks.values()), chunk_rows=chunk_rows)
    d = d.withColumn("log_mid", log_mid())
    w = chunk_window(by)
    d = d.withColumns({label_name(h): F.lead("log_mid", k).over(w) - F.col("log_mid")
                       for h, k in ks.items()})
    return own_rows(d).drop(IDX)


def label_snapshots(cleaned: DataFrame, instruments: DataFrame,
                    interval_ns: int = INTERVAL_NS, horizons_ms: Sequence[int] = HORIZONS_MS,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS,
                    keep_incomplete: bool = False) -> DataFrame:
    """Sample cleaned events on the clock and label each snapshot.

    Adds ``mid_price_usd`` (mid over the instrument's price scale) and
    ``log_mid`` (log of the unscaled mid).  Rows lacking any label (the last
    ``max(k)`` of each series) are dropped unless ``keep_incomplete``.
    """
    labelled = label_sampled(sample_snapshots(cleaned, interval_ns), instruments, interval_ns,
                             horizons_ms, chunk_rows)
    return labelled if keep_incomplete else labelled.dropna(subset=[label_name(h) for h in horizons_ms])


def label_sampled(snaps: DataFrame, instruments: DataFrame, interval_ns: int = INTERVAL_NS,
                  horizons_ms: Sequence[int] = HORIZONS_MS,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Prices in dollars, ``log_mid`` and forward returns of rows that are already sampled."""
    labelled = forward_returns(snaps, horizons_ms, interval_ns // 1_000_000,
                               chunk_rows=chunk_rows)
    labelled = with_price_scale(labelled, instruments).withColumn(
        "mid_price_usd", F.col("mid_price") / F.col("price_scale"))
    labels = [label_name(h) for h in horizons_ms]
    return labelled.select(*[c for c in SNAPSHOT_COLUMNS if c not in LABELS], *labels)


def forward_returns_asof(cleaned: DataFrame, horizons_ms: Sequence[int] = HORIZONS_MS,
                         by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Clock-time forward returns: to the first event at or after ``ts + h``.

    One forward as-of lookup serves all horizons: each event becomes one probe
    per horizon, and the probes are folded back per event.
    """
    by = list(by)
    ev = cleaned.select("seq", *by, "ts_ns", log_mid().alias("log_mid"))
    hs = F.array(*[F.lit(int(h)) for h in horizons_ms])
    probes = (ev.withColumn("_h", F.explode(hs))
              .withColumn("_target", F.col("ts_ns") + F.col("_h") * F.lit(1_000_000)))
    m = asof_lookup(probes, ev, "_target", ["log_mid"], "forward", by)
    m = m.withColumn("_ret", F.col("_match.log_mid") - F.col("log_mid"))
    return m.groupBy("seq", *by, "ts_ns").agg(*[
        F.max(F.when(F.col("_h") == h, F.col("_ret"))).alias(f"return_{h}ms_asof")
        for h in horizons_ms])


# ---- The same steps in plain SQL over book_events and instruments (used as tests) ----

def _sampled_cte() -> str:
    from tickframe.operators.sampling import SAMPLED_CTE_SQL
    return SAMPLED_CTE_SQL


RETURNS_CTE_SQL = _sampled_cte() + """, returns AS (
  SELECT *,
         lead(log_mid, 1) OVER w - log_mid AS return_50ms,
         lead(log_mid, 2) OVER w - log_mid AS return_100ms,
         lead(log_mid, 4) OVER w - log_mid AS return_200ms,
         lead(log_mid, 10) OVER w - log_mid AS return_500ms
  FROM (SELECT *, CASE WHEN mid_price > 0 THEN ln(mid_price) END AS log_mid FROM picked)
  WINDOW w AS (PARTITION BY instrument_id ORDER BY ts_ns, seq)
), labelled AS (
  SELECT r.seq, r.instrument_id, r.ts_ns, r.mid_price, r.spread,
         r.bid_px_0, r.bid_sz_0, r.ask_px_0, r.ask_sz_0, r.bid_px_1, r.bid_sz_1, r.ask_px_1,
         r.ask_sz_1, r.bid_px_2, r.bid_sz_2, r.ask_px_2, r.ask_sz_2,
         r.mid_price / i.price_scale AS mid_price_usd, r.log_mid,
         r.return_50ms, r.return_100ms, r.return_200ms, r.return_500ms
  FROM returns r JOIN instruments i USING (instrument_id)
  WHERE r.return_50ms IS NOT NULL AND r.return_100ms IS NOT NULL
    AND r.return_200ms IS NOT NULL AND r.return_500ms IS NOT NULL
)"""

FORWARD_RETURNS_SQL = ("WITH " + RETURNS_CTE_SQL + """
SELECT seq, instrument_id, log_mid, return_50ms, return_100ms, return_200ms, return_500ms
FROM returns
""")

LABEL_SNAPSHOTS_SQL = "WITH " + RETURNS_CTE_SQL + "\nSELECT * FROM labelled\n"

SIGN_DISTRIBUTION_SQL = "WITH " + RETURNS_CTE_SQL + """, v AS (
  SELECT instrument_id, 'return_50ms' AS label, return_50ms AS x FROM labelled
  UNION ALL SELECT instrument_id, 'return_100ms', return_100ms FROM labelled
  UNION ALL SELECT instrument_id, 'return_200ms', return_200ms FROM labelled
  UNION ALL SELECT instrument_id, 'return_500ms', return_500ms FROM labelled
), c AS (
  SELECT instrument_id, label, count(*) AS n, count(*) FILTER (WHERE x = 0) AS n_zero,
         count(*) FILTER (WHERE x > 0) AS n_up, count(*) FILTER (WHERE x < 0) AS n_down
  FROM v GROUP BY instrument_id, label
)
SELECT *, n_zero / n AS zero_share, n_up / n AS up_share, n_down / n AS down_share,
       CASE WHEN n_up + n_down = 0 THEN 0.0 ELSE n_up / (n_up + n_down) END AS up_share_nonzero
FROM c
"""

LABEL_STATS_SQL = "WITH " + RETURNS_CTE_SQL + """, valid AS (
  SELECT instrument_id, 'return_50ms' AS label, count(return_50ms) AS n_valid FROM returns GROUP BY 1
  UNION ALL SELECT instrument_id, 'return_100ms', count(return_100ms) FROM returns GROUP BY 1
  UNION ALL SELECT instrument_id, 'return_200ms', count(return_200ms) FROM returns GROUP BY 1
  UNION ALL SELECT instrument_id, 'return_500ms', count(return_500ms) FROM returns GROUP BY 1
), v AS (
  SELECT instrument_id, 'return_50ms' AS label, return_50ms AS x FROM labelled
  UNION ALL SELECT instrument_id, 'return_100ms', return_100ms FROM labelled
  UNION ALL SELECT instrument_id, 'return_200ms', return_200ms FROM labelled
  UNION ALL SELECT instrument_id, 'return_500ms', return_500ms FROM labelled
), s AS (
  SELECT instrument_id, label, count(x) AS n, avg(x) * 10000 AS mean_bps,
         stddev_samp(x) * 10000 AS std_bps
  FROM v GROUP BY instrument_id, label
)
SELECT valid.instrument_id, valid.label, valid.n_valid, coalesce(s.n, 0) AS n, s.mean_bps, s.std_bps
FROM valid LEFT JOIN s USING (instrument_id, label)
"""

FORWARD_RETURNS_ASOF_SQL = """
WITH """ + _sampled_cte().split(", span AS")[0] + """, ev AS (
  SELECT seq, instrument_id, ts_ns, CASE WHEN mid_price > 0 THEN ln(mid_price) END AS log_mid
  FROM cleaned
), h AS (SELECT * FROM (VALUES (50), (100), (200), (500)) t(h)),
probe AS (
  SELECT e.seq, e.instrument_id, e.ts_ns, e.log_mid, h.h,
         (SELECT f.log_mid FROM ev f
          WHERE f.instrument_id = e.instrument_id AND f.ts_ns >= e.ts_ns + h.h * 1000000
          ORDER BY f.ts_ns, f.seq LIMIT 1) AS fut
  FROM ev e CROSS JOIN h
)
SELECT seq, instrument_id, ts_ns,
       max(fut - log_mid) FILTER (WHERE h = 50) AS return_50ms_asof,
       max(fut - log_mid) FILTER (WHERE h = 100) AS return_100ms_asof,
       max(fut - log_mid) FILTER (WHERE h = 200) AS return_200ms_asof,
       max(fut - log_mid) FILTER (WHERE h = 500) AS return_500ms_asof
FROM probe GROUP BY seq, instrument_id, ts_ns
"""
