"""Book events: from decoded feed records to cleaned, priced book rows.

All of these are per-row projections and filters, except the spread bounds,
which are one partial aggregation per instrument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.schema import EVENT_COLUMNS, LEVELS

# Spread quantiles that bound a clean book, per instrument.
TRIM_LOW_Q = 0.001
TRIM_HIGH_Q = 0.999

NS_PER_DAY = 86_400_000_000_000


def select_records(feed: DataFrame, rtype: str = "mbp-10",
                   instrument_ids: Sequence[int] | None = None) -> DataFrame:
    """Keep records of one exact ``rtype`` and, if given, of the listed instruments."""
    cond = F.col("rtype") == F.lit(rtype)
    if instrument_ids is not None:
        cond = cond & F.col("instrument_id").isin(list(instrument_ids))
    return feed.filter(cond)


def level_field(k: int, field: str) -> Column:
    """Field of entry ``k`` of ``levels``; NULL if the list is NULL or too short."""
    return F.get(F.col("levels"), k).getField(field)


def flat_level_columns(depth: int = 3) -> list[Column]:
    """``{bid,ask}_{px,sz}_k`` for k < depth and the level-0 order counts."""
    cols = []
    for k in range(depth):
        cols += [level_field(k, "bid_px").alias(f"bid_px_{k}"),
                 level_field(k, "bid_sz").alias(f"bid_sz_{k}"),
                 level_field(k, "ask_px").alias(f"ask_px_{k}"),
                 level_field(k, "ask_sz").alias(f"ask_sz_{k}")]
    cols += [level_field(0, "bid_ct").alias("bid_ct_0"),
             level_field(0, "ask_ct").alias("ask_ct_0")]
    return cols


def flatten_levels(feed: DataFrame, depth: int = 3) -> DataFrame:
    """One row per record with its top ``depth`` levels as flat columns."""
    return feed.select("seq", *flat_level_columns(depth), "action", "side")


def spread_of(bid: Column, ask: Column) -> Column:
    """Integer spread ``ask - bid``; NULL when the difference overflows."""
    return F.try_subtract(ask, bid)


def mid_of(bid: Column, ask: Column) -> Column:
    """Mid price in fixed-point units, computed in double."""
    return (bid.cast("double") + ask.cast("double")) / F.lit(2.0)


def quote_metrics(feed: DataFrame) -> DataFrame:
    """Spread and mid from level 0 of each feed record."""
    bid, ask = level_field(0, "bid_px"), level_field(0, "ask_px")
    return feed.select("seq", spread_of(bid, ask).alias("spread"),
                       mid_of(bid, ask).alias("mid_price"))


def feed_to_events(feed: DataFrame, rtype: str = "mbp-10",
                   instrument_ids: Sequence[int] | None = None) -> DataFrame:
    """The extractor: flat top-three-level book events from decoded records.

    Keeps records of ``rtype`` (and the listed instruments) with at least three
    levels; retransmits stay as rows of their own.
    """
    kept = select_records(feed, rtype, instrument_ids).filter(F.size("levels") >= 3)
    flat = kept.select("seq", "instrument_id", "ts_ns", *flat_level_columns(3),
                       "action", "side", "depth", "sequence")
    return flat.select(
        *EVENT_COLUMNS[:17],
        spread_of(F.col("bid_px_0"), F.col("ask_px_0")).alias("spread"),
        mid_of(F.col("bid_px_0"), F.col("ask_px_0")).alias("mid_price"),
        "action", "side", F.col("depth").cast("smallint").alias("depth"), "sequence",
    )


def is_crossed() -> Column:
    """Crossed or locked book: best bid at or above best ask."""
    return F.col("bid_px_0") >= F.col("ask_px_0")


def drop_crossed(events: DataFrame) -> DataFrame:
    """Keep rows whose best bid is strictly below the best ask."""
    return events.filter(F.col("bid_px_0") < F.col("ask_px_0"))


def spread_bounds(uncrossed: DataFrame, lo_q: float = TRIM_LOW_Q, hi_q: float = TRIM_HIGH_Q,
                  by: Sequence[str] = ("instrument_id",), digits: int = 3) -> DataFrame:
    """Per-instrument spread bounds: exact quantiles, rounded to ``digits``.

    ``percentile`` keeps a map of distinct value to count and combines it
    map-side; spreads live on the tick grid, so the map stays small however
    many rows an instrument has.  Rounding both bounds keeps a bound that
    lands between two equal spreads from excluding them.
    """
    q = F.percentile(F.col("spread"), F.array(F.lit(lo_q), F.lit(hi_q)))
    return (uncrossed.groupBy(*by).agg(q.alias("_q"))
            .select(*by, F.round(F.col("_q")[0], digits).alias("lo"),
                    F.round(F.col("_q")[1], digits).alias("hi")))


def trim_spread(uncrossed: DataFrame, bounds: DataFrame,
                by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Keep rows with ``lo <= spread <= hi``; instruments without bounds keep nothing.

    ``bounds`` has one row per instrument, bounded by the instrument universe,
    so it is broadcast.
    """
    return (uncrossed.join(F.broadcast(bounds.select(*by, "lo", "hi")), list(by))
            .filter(F.col("spread").between(F.col("lo"), F.col("hi")))
            .select(*uncrossed.columns))


def clean_events(events: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Drop crossed and locked books, then trim spreads outside the bounds.

    Bounds default to the 0.1% and 99.9% spread quantiles of each instrument's
    uncrossed rows.
    """
    uncrossed = drop_crossed(events)
    if bounds is None:
        bounds = spread_bounds(uncrossed)
    return trim_spread(uncrossed, bounds)


def with_price_scale(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach ``price_scale`` (as double) from the fixed instrument universe."""
    scales = instruments.select("instrument_id",
                                F.col("price_scale").cast("double").alias("price_scale"))
    return df.join(F.broadcast(scales), "instrument_id")


def log_mid() -> Column:
    """Natural log of the unscaled mid; NULL at or below zero."""
    m = F.col("mid_price")
    return F.when(m > 0, F.ln(m))


def scale_prices(events: DataFrame, instruments: DataFrame) -> DataFrame:
    """Dollar prices per the instrument's scale, and the log of the unscaled mid."""
    d = with_price_scale(events, instruments)
    s = F.col("price_scale")
    cols = [F.col("seq"),
            (F.col("mid_price") / s).alias("mid_price_usd"),
            (F.col("spread").cast("double") / s).alias("spread_usd")]
    for k in LEVELS:
        for side in ("bid", "ask"):
            cols.append((F.col(f"{side}_px_{k}").cast("double") / s).alias(f"{side}_px_{k}_usd"))
    cols.append(log_mid().alias("log_mid"))
    return d.select(*cols)


def utc_day(ts_ns: str = "ts_ns") -> Column:
    """UTC calendar date of an epoch-nanosecond column, by integer division."""
    return F.expr(f"date_from_unix_date(cast(({ts_ns} - pmod({ts_ns}, {NS_PER_DAY})) "
                  f"div {NS_PER_DAY} as int))")


# ---- The same steps in plain SQL over the stored tables (used as tests) ----

FLAT_EVENTS_SQL = """
SELECT seq, instrument_id, ts_ns,
       levels[1].bid_px AS bid_px_0, levels[1].bid_sz AS bid_sz_0,
       levels[1].ask_px AS ask_px_0, levels[1].ask_sz AS ask_sz_0,
       levels[2].bid_px AS bid_px_1, levels[2].bid_sz AS bid_sz_1,
       levels[2].ask_px AS ask_px_1, levels[2].ask_sz AS ask_sz_1,
       levels[3].bid_px AS bid_px_2, levels[3].bid_sz AS bid_sz_2,
       levels[3].ask_px AS ask_px_2, levels[3].ask_sz AS ask_sz_2,
       levels[1].bid_ct AS bid_ct_0, levels[1].ask_ct AS ask_ct_0,
       CASE WHEN levels[1].ask_px::HUGEINT - levels[1].bid_px
                 BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(levels[1].ask_px::HUGEINT - levels[1].bid_px AS BIGINT) END AS spread,
       (CAST(levels[1].bid_px AS DOUBLE) + CAST(levels[1].ask_px AS DOUBLE)) / 2 AS mid_price,
       action, side, depth, sequence
FROM feed_records
"""

FEED_TO_BOOK_EVENTS_SQL = FLAT_EVENTS_SQL + "WHERE rtype = 'mbp-10' AND len(levels) >= 3\n"

STREAM_CLEAN_QUOTES_SQL = ("SELECT * FROM (" + FEED_TO_BOOK_EVENTS_SQL
                           + ") WHERE bid_px_0 < ask_px_0\n")

CONCAT_EVENTS_SQL = (
    "SELECT 'feed' AS source, " + ", ".join(EVENT_COLUMNS) + " FROM (" + FEED_TO_BOOK_EVENTS_SQL
    + ") UNION ALL SELECT 'book', " + ", ".join(EVENT_COLUMNS) + " FROM book_events")

SELECT_RECORDS_SQL = "SELECT * FROM feed_records WHERE rtype = 'mbp-10'"

FLATTEN_LEVELS_SQL = """
SELECT seq, bid_px_0, bid_sz_0, ask_px_0, ask_sz_0, bid_px_1, bid_sz_1, ask_px_1, ask_sz_1,
       bid_px_2, bid_sz_2, ask_px_2, ask_sz_2, bid_ct_0, ask_ct_0, action, side
FROM (""" + FLAT_EVENTS_SQL + ")"

QUOTE_METRICS_SQL = "SELECT seq, spread, mid_price FROM (" + FLAT_EVENTS_SQL + ")"

DROP_CROSSED_SQL = "SELECT * FROM book_events WHERE bid_px_0 < ask_px_0"

CLEAN_BOOK_EVENTS_SQL = """
WITH uncrossed AS (
  SELECT * FROM book_events WHERE bid_px_0 < ask_px_0
), bounds AS (
  SELECT instrument_id,
         round(quantile_cont(spread, 0.001), 3) AS lo,
         round(quantile_cont(spread, 0.999), 3) AS hi
  FROM uncrossed GROUP BY instrument_id
)
SELECT u.* FROM uncrossed u JOIN bounds b USING (instrument_id)
WHERE u.spread BETWEEN b.lo AND b.hi
"""

TRIM_SPREAD_SQL = CLEAN_BOOK_EVENTS_SQL

SCALE_PRICES_SQL = """
SELECT e.seq, e.mid_price / i.price_scale AS mid_price_usd,
       CAST(e.spread AS DOUBLE) / i.price_scale AS spread_usd,
       CAST(e.bid_px_0 AS DOUBLE) / i.price_scale AS bid_px_0_usd,
       CAST(e.ask_px_0 AS DOUBLE) / i.price_scale AS ask_px_0_usd,
       CAST(e.bid_px_1 AS DOUBLE) / i.price_scale AS bid_px_1_usd,
       CAST(e.ask_px_1 AS DOUBLE) / i.price_scale AS ask_px_1_usd,
       CAST(e.bid_px_2 AS DOUBLE) / i.price_scale AS bid_px_2_usd,
       CAST(e.ask_px_2 AS DOUBLE) / i.price_scale AS ask_px_2_usd,
       CASE WHEN e.mid_price > 0 THEN ln(e.mid_price) END AS log_mid
FROM book_events e JOIN instruments i USING (instrument_id)
"""
