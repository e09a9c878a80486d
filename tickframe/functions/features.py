"""The 30 order-book features as Column builders over one ordered window.

``x[-k]`` is ``lag(x, k)`` over the snapshot rows of the same instrument in
``(ts_ns, seq)`` order.  Rolling statistics are guarded to need a full frame
(Spark would otherwise evaluate partial frames at the start of a series).
Windows count rows, never reset at day boundaries and never cross
instruments.  The deepest look-back is 21 rows (``volatility_20`` and
``price_acceleration``), which is the overlap :func:`add_features` copies
into each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickframe.operators.book import log_mid, with_price_scale
from tickframe.operators.ordered import (DEFAULT_CHUNK_ROWS, IDX, add_row_index, chunk_window,
                                         chunked, own_rows)
from tickframe.schema import (ELECTIVE_FEATURES, FEATURE_GROUPS, FEATURE_TABLE_COLUMNS, FEATURES,
                              LEVELS)

EPS = 1e-10
LOOKBACK_ROWS = 21


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _rolling(f: Callable[[Column], Column], x: str, w: WindowSpec, lo: int, hi: int) -> Column:
    """``f(x)`` over rows ``lo..hi``, NULL unless every row of the frame has ``x``."""
    frame = w.rowsBetween(lo, hi)
    return F.when(F.count(x).over(frame) == (hi - lo + 1), f(F.col(x)).over(frame))


def _imbalance(bid: Column, ask: Column) -> Column:
    return (bid - ask) / (bid + ask + F.lit(EPS))


# Dividing by the mid: a zero or missing mid gives NULL rather than an error.
def _over_mid(x: Column) -> Column:
    return F.try_divide(x, F.col("mid_price_usd"))


def book_shape_columns() -> dict[str, Column]:
    """Row-wise features; needs ``*_usd`` prices and ``mid_price_usd``."""
    B = _d("bid_sz_0") + _d("bid_sz_1") + _d("bid_sz_2")
    A = _d("ask_sz_0") + _d("ask_sz_1") + _d("ask_sz_2")
    cols = {
        "spread_bps": _over_mid(F.col("ask_px_0_usd") - F.col("bid_px_0_usd")) * F.lit(10000.0),
        "imbalance_0": _imbalance(_d("bid_sz_0"), _d("ask_sz_0")),
        "imbalance_1": _imbalance(_d("bid_sz_1"), _d("ask_sz_1")),
        "imbalance_2": _imbalance(_d("bid_sz_2"), _d("ask_sz_2")),
        "cumulative_imbalance": (B - A) / (B + A + F.lit(EPS)),
        "bid_slope": _over_mid(F.col("bid_px_0_usd") - F.col("bid_px_2_usd")),
        "ask_slope": _over_mid(F.col("ask_px_2_usd") - F.col("ask_px_0_usd")),
        "total_depth": B + A,
    }
    return cols


def momentum_volatility_columns(w: WindowSpec) -> list[dict[str, Column]]:
    """Lagged momentum, rolling volatility and flow, in dependency layers."""
    lm = F.col("log_mid")
    first = {
        "momentum_5": lm - F.lag(lm, 5).over(w),
        "momentum_10": lm - F.lag(lm, 10).over(w),
        "momentum_20": lm - F.lag(lm, 20).over(w),
        "_r": F.lag(lm, 1).over(w) - F.lag(lm, 2).over(w),
        "microprice_mom": F.lag("mid_price_usd", 1).over(w) - F.lag("mid_price_usd", 6).over(w),
        "flow_0": ((F.lag(_d("bid_sz_0"), 1).over(w) - F.lag(_d("bid_sz_0"), 2).over(w))
                   - (F.lag(_d("ask_sz_0"), 1).over(w) - F.lag(_d("ask_sz_0"), 2).over(w))),
    }
    second = {
        "volatility_10": _rolling(F.stddev_samp, "_r", w, -9, 0),
        "volatility_20": _rolling(F.stddev_samp, "_r", w, -19, 0),
    }
    return [first, second]


def elective_columns(w: WindowSpec) -> dict[str, Column]:
    eps = F.lit(EPS)
    return {
        "imbalance_change": F.lag("imbalance_0", 1).over(w) - F.lag("imbalance_0", 6).over(w),
        "persistent_imbalance": _rolling(F.avg, "imbalance_0", w, -20, -1),
        "spread_change": F.lag("spread_bps", 1).over(w) - F.lag("spread_bps", 6).over(w),
        "spread_vol_ratio": F.col("spread_bps") / (F.col("volatility_20") * 10000.0 + eps),
        "vol_ratio": F.col("volatility_10") / (F.col("volatility_20") + eps),
        "imb_vol_interaction": F.col("imbalance_0") * F.col("volatility_10"),
        "spread_mom_interaction": F.col("spread_bps") * F.abs(F.col("momentum_10")),
    }


def research_columns(w: WindowSpec) -> dict[str, Column]:
    eps = F.lit(EPS)
    depth_11 = F.lag("total_depth", 11).over(w)
    return {
        "ofi_simple": F.col("flow_0") / (F.col("total_depth") + eps),
        "spread_volatility": _rolling(F.stddev_samp, "spread_bps", w, -20, -1),
        "spread_depth_ratio": F.col("spread_bps") / (F.col("total_depth") + eps),
        "effective_spread": F.col("spread_bps") / (F.col("volatility_10") * 10000.0 + eps),
        "price_acceleration": F.col("momentum_10") - F.lag("momentum_10", 11).over(w),
        "volume_acceleration": (F.col("total_depth") - depth_11) / (depth_11 + eps),
        "momentum_alignment": (F.signum("momentum_5") + F.signum("momentum_10")
                               + F.signum("momentum_20")) / F.lit(3.0),
    }


def usd_price_columns() -> dict[str, Column]:
    return {f"{side}_px_{k}_usd": _d(f"{side}_px_{k}") / F.col("price_scale")
            for k in LEVELS for side in ("bid", "ask")}


def add_features(snapshots: DataFrame, instruments: DataFrame,
                 by: Sequence[str] = ("instrument_id",),
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All 30 features (and the six dollar prices) on every snapshot row.

    No row is dropped.  Windows run per ``(instrument, chunk)`` of
    ``chunk_rows`` rows with the 21 preceding rows copied in, so a hot
    instrument is spread over many tasks and every value equals the one a
    whole-series window would give.
    """
    by = list(by)
    d = with_price_scale(snapshots, instruments)
    # What one row tells by itself is added after the shuffles, which then carry less.
    d = chunked(add_row_index(d, by), before=LOOKBACK_ROWS, after=0, chunk_rows=chunk_rows)
    if "mid_price_usd" not in d.columns:
        d = d.withColumn("mid_price_usd", F.col("mid_price") / F.col("price_scale"))
    if "log_mid" not in d.columns:
        d = d.withColumn("log_mid", log_mid())
    d = d.withColumns(usd_price_columns())
    d = d.withColumns(book_shape_columns())
    w = chunk_window(by)
    for layer in momentum_volatility_columns(w):
        d = d.withColumns(layer)
    d = d.withColumns(elective_columns(w))
    d = d.withColumns(research_columns(w))
    keep = [c for c in FEATURE_TABLE_COLUMNS if c in d.columns]
    extra = [c for c in snapshots.columns if c not in keep]
    return own_rows(d).select(*keep, *extra)


def feature_table(labelled: DataFrame, instruments: DataFrame,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Features on labelled snapshots, then drop every row with a NULL anywhere.

    Infinities stay.  A series of ``n`` labelled rows keeps ``max(0, n - 21)``.
    """
    full = add_features(labelled, instruments, chunk_rows=chunk_rows).select(*FEATURE_TABLE_COLUMNS)
    complete = F.lit(True)
    for c in FEATURE_TABLE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return full.filter(complete)


def feature_group(name: str) -> str:
    """Group ('core', 'elective' or 'research') of a feature."""
    for g, names in FEATURE_GROUPS.items():
        if name in names:
            return g
    raise KeyError(name)


def manifest_position(name: str) -> int:
    """1-based position of a feature in manifest order."""
    return FEATURES.index(name) + 1


# ---- The same features in plain SQL over book_events and instruments (used as tests) ----

def _rolling_sql(fn: str, x: str, lo: int, hi: int) -> str:
    frame = (f"(PARTITION BY instrument_id ORDER BY ts_ns, seq ROWS BETWEEN {lo} PRECEDING AND "
             + ("CURRENT ROW)" if hi == 0 else f"{hi} PRECEDING)"))
    n = lo - hi + 1
    return f"CASE WHEN count({x}) OVER {frame} = {n} THEN {fn}({x}) OVER {frame} END"


FEATURE_LAYERS_SQL = """, f0 AS (
  SELECT l.*, CAST(i.price_scale AS DOUBLE) AS s FROM labelled l JOIN instruments i USING (instrument_id)
), f1 AS (
  SELECT *, bid_px_0 / s AS bid_px_0_usd, ask_px_0 / s AS ask_px_0_usd,
         bid_px_1 / s AS bid_px_1_usd, ask_px_1 / s AS ask_px_1_usd,
         bid_px_2 / s AS bid_px_2_usd, ask_px_2 / s AS ask_px_2_usd,
         CAST(bid_sz_0 AS DOUBLE) + bid_sz_1 + bid_sz_2 AS bb,
         CAST(ask_sz_0 AS DOUBLE) + ask_sz_1 + ask_sz_2 AS aa
  FROM f0
), f2 AS (
  SELECT *, (ask_px_0_usd - bid_px_0_usd) / mid_price_usd * 10000 AS spread_bps,
         (CAST(bid_sz_0 AS DOUBLE) - ask_sz_0) / (CAST(bid_sz_0 AS DOUBLE) + ask_sz_0 + 1e-10) AS imbalance_0,
         (CAST(bid_sz_1 AS DOUBLE) - ask_sz_1) / (CAST(bid_sz_1 AS DOUBLE) + ask_sz_1 + 1e-10) AS imbalance_1,
         (CAST(bid_sz_2 AS DOUBLE) - ask_sz_2) / (CAST(bid_sz_2 AS DOUBLE) + ask_sz_2 + 1e-10) AS imbalance_2,
         (bb - aa) / (bb + aa + 1e-10) AS cumulative_imbalance,
         (bid_px_0_usd - bid_px_2_usd) / mid_price_usd AS bid_slope,
         (ask_px_2_usd - ask_px_0_usd) / mid_price_usd AS ask_slope,
         bb + aa AS total_depth
  FROM f1
), f3 AS (
  SELECT *, log_mid - lag(log_mid, 5) OVER w AS momentum_5,
         log_mid - lag(log_mid, 10) OVER w AS momentum_10,
         log_mid - lag(log_mid, 20) OVER w AS momentum_20,
         lag(log_mid, 1) OVER w - lag(log_mid, 2) OVER w AS r,
         lag(mid_price_usd, 1) OVER w - lag(mid_price_usd, 6) OVER w AS microprice_mom,
         (CAST(lag(bid_sz_0, 1) OVER w AS DOUBLE) - lag(bid_sz_0, 2) OVER w)
           - (CAST(lag(ask_sz_0, 1) OVER w AS DOUBLE) - lag(ask_sz_0, 2) OVER w) AS flow_0,
         lag(imbalance_0, 1) OVER w - lag(imbalance_0, 6) OVER w AS imbalance_change,
         """ + _rolling_sql("avg", "imbalance_0", 20, 1) + """ AS persistent_imbalance,
         lag(spread_bps, 1) OVER w - lag(spread_bps, 6) OVER w AS spread_change,
         """ + _rolling_sql("stddev_samp", "spread_bps", 20, 1) + """ AS spread_volatility,
         (total_depth - lag(total_depth, 11) OVER w) / (lag(total_depth, 11) OVER w + 1e-10)
           AS volume_acceleration
  FROM f2 WINDOW w AS (PARTITION BY instrument_id ORDER BY ts_ns, seq)
), f4 AS (
  SELECT *, """ + _rolling_sql("stddev_samp", "r", 9, 0) + """ AS volatility_10,
         """ + _rolling_sql("stddev_samp", "r", 19, 0) + """ AS volatility_20,
         momentum_10 - lag(momentum_10, 11) OVER w AS price_acceleration
  FROM f3 WINDOW w AS (PARTITION BY instrument_id ORDER BY ts_ns, seq)
), feat AS (
  SELECT *, spread_bps / (volatility_20 * 10000 + 1e-10) AS spread_vol_ratio,
         volatility_10 / (volatility_20 + 1e-10) AS vol_ratio,
         imbalance_0 * volatility_10 AS imb_vol_interaction,
         spread_bps * abs(momentum_10) AS spread_mom_interaction,
         flow_0 / (total_depth + 1e-10) AS ofi_simple,
         spread_bps / (total_depth + 1e-10) AS spread_depth_ratio,
         spread_bps / (volatility_10 * 10000 + 1e-10) AS effective_spread,
         (sign(momentum_5) + sign(momentum_10) + sign(momentum_20)) / 3.0 AS momentum_alignment
  FROM f4
), ftable AS (
  SELECT """ + ", ".join(FEATURE_TABLE_COLUMNS) + """ FROM feat
  WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_TABLE_COLUMNS) + """
)"""


def _with_features(select: str) -> str:
    from tickframe.operators.labels import RETURNS_CTE_SQL
    return "WITH " + RETURNS_CTE_SQL + FEATURE_LAYERS_SQL + "\n" + select + "\n"


FEATURE_TABLE_SQL = _with_features("SELECT * FROM ftable")

BOOK_SHAPE_FEATURES_SQL = _with_features(
    "SELECT seq, spread_bps, mid_price_usd, imbalance_0, imbalance_1, imbalance_2, "
    "cumulative_imbalance, bid_slope, ask_slope, total_depth, spread_depth_ratio FROM feat")

MOMENTUM_VOLATILITY_FEATURES_SQL = _with_features(
    "SELECT seq, momentum_5, momentum_10, momentum_20, volatility_10, volatility_20, "
    "microprice_mom, flow_0 FROM feat")

ELECTIVE_FEATURES_SQL = _with_features("SELECT seq, " + ", ".join(ELECTIVE_FEATURES) + " FROM feat")

RESEARCH_FEATURES_SQL = _with_features(
    "SELECT seq, ofi_simple, spread_volatility, effective_spread, price_acceleration, "
    "volume_acceleration, momentum_alignment FROM feat")

DESIGN_MATRIX_SQL = _with_features(
    "SELECT seq, instrument_id, [" + ", ".join(FEATURES) + "] AS features, return_200ms AS label "
    "FROM ftable")

DOWNCAST_FLOATS_SQL = _with_features(
    "SELECT " + ", ".join(f"CAST({c} AS FLOAT) AS {c}" if c not in (
        "seq", "instrument_id", "ts_ns", "spread", "bid_px_0", "bid_sz_0", "ask_px_0", "ask_sz_0",
        "bid_px_1", "bid_sz_1", "ask_px_1", "ask_sz_1", "bid_px_2", "bid_sz_2", "ask_px_2",
        "ask_sz_2") else c for c in FEATURE_TABLE_COLUMNS) + " FROM ftable")

_INDEXED = ("SELECT instrument_id, seq, ts_ns, row_number() OVER (PARTITION BY instrument_id "
            "ORDER BY ts_ns, seq) - 1 AS k, count(*) OVER (PARTITION BY instrument_id) AS n FROM ftable")

TIME_SPLIT_SQL = _with_features(
    "SELECT instrument_id, seq, CASE WHEN k < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split "
    "FROM (" + _INDEXED + ")")

TRAIN_VAL_TEST_SPLIT_SQL = _with_features(
    "SELECT instrument_id, seq, CASE WHEN k < floor(n * 0.7) THEN 'train' "
    "WHEN k < floor(n * 0.7) + floor((n - floor(n * 0.7)) * (1 - 0.2 / 0.3)) THEN 'val' "
    "ELSE 'test' END AS split FROM (" + _INDEXED + ")")

WALK_FORWARD_FOLDS_SQL = _with_features(
    "SELECT instrument_id, CAST(fold AS BIGINT) AS fold, seq, "
    "CASE WHEN k >= n - (3 - fold) * (n // 4) AND k < n - (2 - fold) * (n // 4) THEN 'validate' "
    "ELSE 'train' END AS role "
    "FROM (" + _INDEXED + "), range(0, 3) t(fold) WHERE k < n - (2 - fold) * (n // 4)")


def _long_features(src: str) -> str:
    """SQL rows ``(instrument_id, seq, pos, feature, value)`` of the features of ``src``."""
    items = ", ".join(f"({i}, '{c}', {c})" for i, c in enumerate(FEATURES))
    return (f"SELECT instrument_id, seq, t.pos, t.feature, t.value FROM {src}, "
            f"LATERAL (VALUES {items}) t(pos, feature, value)")


IMBALANCE_RESPONSE_SQL = _with_features("""
SELECT instrument_id, count(*) FILTER (WHERE imbalance_0 > 0.1) AS n_up,
       count(*) FILTER (WHERE imbalance_0 < -0.1) AS n_down,
       avg(return_50ms) FILTER (WHERE imbalance_0 > 0.1) AS mean_up,
       avg(return_50ms) FILTER (WHERE imbalance_0 < -0.1) AS mean_down,
       NOT (avg(return_50ms) FILTER (WHERE imbalance_0 > 0.1)
            > avg(return_50ms) FILTER (WHERE imbalance_0 < -0.1)) AS inverted,
       CASE WHEN stddev_pop(imbalance_0) = 0 OR stddev_pop(return_50ms) = 0 THEN NULL
            ELSE covar_pop(imbalance_0, return_50ms)
                 / (stddev_pop(imbalance_0) * stddev_pop(return_50ms)) END AS correlation
FROM ftable GROUP BY instrument_id""")

_PAIRS = """, lf AS (""" + _long_features("ftable") + """)
, pairs AS (
  SELECT a.instrument_id, a.feature AS feature_a, b.feature AS feature_b,
         CASE WHEN stddev_pop(a.value) = 0 OR stddev_pop(b.value) = 0 THEN NULL
              ELSE covar_pop(a.value, b.value) / (stddev_pop(a.value) * stddev_pop(b.value)) END
           AS corr
  FROM lf a JOIN lf b ON a.instrument_id = b.instrument_id AND a.seq = b.seq AND a.pos < b.pos
  GROUP BY a.instrument_id, a.feature, b.feature
)"""

def _with_pairs(select: str) -> str:
    from tickframe.operators.labels import RETURNS_CTE_SQL
    return "WITH " + RETURNS_CTE_SQL + FEATURE_LAYERS_SQL + _PAIRS + "\n" + select + "\n"


CORRELATION_MATRIX_SQL = _with_pairs("SELECT * FROM pairs")

COLLINEAR_PAIRS_SQL = _with_pairs("SELECT * FROM pairs WHERE abs(corr) > 0.9")

TARGET_CORRELATIONS_SQL = _with_features("""
, lf AS (""" + _long_features("ftable").replace("seq, t.pos", "seq, return_200ms, t.pos") + """)
, c AS (
  SELECT instrument_id, pos, feature,
         CASE WHEN stddev_pop(value) = 0 OR stddev_pop(return_200ms) = 0 THEN NULL
              ELSE covar_pop(value, return_200ms) / (stddev_pop(value) * stddev_pop(return_200ms))
              END AS corr
  FROM lf GROUP BY instrument_id, pos, feature
)
SELECT instrument_id, rank, feature, corr FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id
                               ORDER BY abs(corr) DESC NULLS LAST, pos) AS rank FROM c)
WHERE rank <= 20""".lstrip())

STANDARDIZE_SQL = _with_features("""
, tr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY ts_ns, seq) - 1 AS k,
                        count(*) OVER (PARTITION BY instrument_id) AS n FROM ftable)
  WHERE k < floor(n * 0.8)
), lf AS (""" + _long_features("tr") + """)
SELECT instrument_id, feature, avg(value) AS mean,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM lf GROUP BY instrument_id, feature""".lstrip())

DROP_INCOMPLETE_SQL = _with_features("""
SELECT r.seq, r.instrument_id,
       CASE WHEN r.return_50ms IS NULL OR r.return_100ms IS NULL OR r.return_200ms IS NULL
                 OR r.return_500ms IS NULL THEN 'label'
            WHEN f.seq IS NULL THEN 'feature' ELSE 'kept' END AS dropped_for
FROM returns r LEFT JOIN ftable f USING (seq)""")


def _from_feed(sql: str) -> str:
    """The same statement with the book events extracted from the feed records."""
    from tickframe.operators.book import FEED_TO_BOOK_EVENTS_SQL
    src = "SELECT * FROM book_events WHERE bid_px_0 < ask_px_0"
    assert src in sql
    return sql.replace(src, "SELECT * FROM (" + FEED_TO_BOOK_EVENTS_SQL + ") WHERE bid_px_0 < ask_px_0")


FEED_FEATURE_TABLE_SQL = _from_feed(FEATURE_TABLE_SQL)
