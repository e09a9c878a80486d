"""Does top-of-book imbalance predict the next moves, day by day?

A fixed signal ``p = 1e-5 * imbalance_0`` against the 200 ms label, scored per
instrument and UTC day with rank correlation and R².  It needs no model, so it
is the quickest end-to-end check of cleaning, sampling and labelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.features import EPS
from tickframe.functions.stats import avg_rank_in_group, pearson, r2_score
from tickframe.operators.book import utc_day

SIGNAL_SCALE = 1e-5
MIN_DAY_ROWS = 10


def imbalance_signal(labelled: DataFrame, label: str = "return_200ms") -> DataFrame:
    """``(instrument_id, day, y, p)`` with the fixed imbalance signal."""
    bid, ask = F.col("bid_sz_0").cast("double"), F.col("ask_sz_0").cast("double")
    imb = (bid - ask) / (bid + ask + F.lit(EPS))
    return labelled.select("instrument_id", utc_day().alias("day"),
                           F.col(label).alias("y"), (F.lit(SIGNAL_SCALE) * imb).alias("p"))


def daily_imbalance_ic(labelled: DataFrame, min_rows: int = MIN_DAY_ROWS) -> DataFrame:
    """One row per instrument and day with more than ``min_rows`` labelled snapshots.

    Snapshots sit on the 50 ms clock, one per tick at most, so an instrument's
    day holds at most 1,728,000 rows however much history is stored.  That
    bound lets each day be ranked as one window partition: the rank windows
    and the per-day aggregate share a single shuffle on (instrument, day).
    """
    by = ["instrument_id", "day"]
    ranked = imbalance_signal(labelled).select(
        *by, "y", "p", avg_rank_in_group(by, "y").alias("_ry"),
        avg_rank_in_group(by, "p").alias("_rp"))
    return (ranked.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                    pearson("_ry", "_rp").alias("ic"),
                                    r2_score("y", "p").alias("r2"))
            .filter(F.col("n") > min_rows).select(*by, "n", "ic", "r2"))


# The same result in plain SQL over book_events and instruments, as a test
# of the whole chain: clean, sample, label, score.
DAILY_IMBALANCE_IC_SQL = """
WITH uncrossed AS (
  SELECT * FROM book_events WHERE bid_px_0 < ask_px_0
), bounds AS (
  SELECT instrument_id,
         round(quantile_cont(spread, 0.001), 3) AS lo,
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
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, b ORDER BY ts_ns DESC, seq DESC) AS rn
    FROM bucketed WHERE t0 + b * 50000000 < tmax) WHERE rn = 1
), labelled AS (
  SELECT p.*,
         CASE WHEN mid_price > 0 THEN ln(mid_price) END AS log_mid
  FROM picked p
), returns AS (
  SELECT instrument_id, ts_ns, bid_sz_0, ask_sz_0,
         lead(log_mid, 1) OVER w - log_mid AS r50,
         lead(log_mid, 2) OVER w - log_mid AS r100,
         lead(log_mid, 4) OVER w - log_mid AS r200,
         lead(log_mid, 10) OVER w - log_mid AS r500
  FROM labelled
  WINDOW w AS (PARTITION BY instrument_id ORDER BY ts_ns, seq)
), scored AS (
  SELECT instrument_id,
         CAST(to_timestamp(ts_ns // 1000000000) AT TIME ZONE 'UTC' AS DATE) AS day,
         r200 AS y,
         1e-5 * ((CAST(bid_sz_0 AS DOUBLE) - ask_sz_0) / (CAST(bid_sz_0 AS DOUBLE) + ask_sz_0 + 1e-10)) AS p
  FROM returns
  WHERE r50 IS NOT NULL AND r100 IS NOT NULL AND r200 IS NOT NULL AND r500 IS NOT NULL
), ranked AS (
  SELECT *,
         rank() OVER (PARTITION BY instrument_id, day ORDER BY y)
           + (count(*) OVER (PARTITION BY instrument_id, day, y) - 1) / 2.0 AS ry,
         rank() OVER (PARTITION BY instrument_id, day ORDER BY p)
           + (count(*) OVER (PARTITION BY instrument_id, day, p) - 1) / 2.0 AS rp
  FROM scored
)
SELECT instrument_id, day, count(*) AS n,
       CASE WHEN stddev_pop(ry) = 0 OR stddev_pop(rp) = 0 THEN NULL
            ELSE covar_pop(ry, rp) / (stddev_pop(ry) * stddev_pop(rp)) END AS ic,
       CASE WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM ranked
GROUP BY instrument_id, day
HAVING count(*) > 10
"""

# The same result computed from the decoded feed records instead of the stored events.
UNIVERSE_DAILY_IC_SQL = DAILY_IMBALANCE_IC_SQL.replace(
    "SELECT * FROM book_events WHERE bid_px_0 < ask_px_0",
    "SELECT * FROM (SELECT seq, instrument_id, ts_ns, levels[1].bid_px AS bid_px_0, "
    "levels[1].bid_sz AS bid_sz_0, levels[1].ask_px AS ask_px_0, levels[1].ask_sz AS ask_sz_0, "
    "CASE WHEN levels[1].ask_px::HUGEINT - levels[1].bid_px BETWEEN -9223372036854775808 "
    "AND 9223372036854775807 THEN CAST(levels[1].ask_px::HUGEINT - levels[1].bid_px AS BIGINT) END "
    "AS spread, (CAST(levels[1].bid_px AS DOUBLE) + CAST(levels[1].ask_px AS DOUBLE)) / 2 AS mid_price "
    "FROM feed_records WHERE rtype = 'mbp-10' AND len(levels) >= 3) WHERE bid_px_0 < ask_px_0")
