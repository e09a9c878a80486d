"""Market structure: liquidity through the day, costs and impact of trades, lead and lag, and a backtest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.operators.book import (CLEAN_BOOK_EVENTS_SQL, clean_events, level_field, log_mid, mid_of, select_records,
                                      spread_of, utc_day)
from tickframe.operators.ordered import add_row_index, chunk_window, chunked, own_rows
from tickframe.schema import LEVELS

EMPTY_PRICE = (1 << 63) - 1  # of a book level that holds no order
MINUTE_NS = 60_000_000_000
HALF_HOUR_NS = 1_800_000_000_000
MATCH_BLOCK_NS = 300_000_000_000


def intraday_liquidity(cleaned: DataFrame) -> DataFrame:
    """Per instrument and half hour of the UTC day: quotes weighted by how long they stood.

    A quote stands until the instrument's next event of the same date.  Standing time is
    split where it crosses a half hour.  ``vol_bps`` is the root of the mean daily sum of
    squared log-mid changes.
    """
    size = sum((F.col(f"{side}_sz_{k}").cast("double") for k in LEVELS for side in ("bid", "ask")), F.lit(0.0))
    rows = cleaned.select(
        "instrument_id", "seq", "ts_ns", utc_day().alias("day"), log_mid().alias("log_mid"), size.alias("depth"),
        F.try_divide(F.col("spread") * F.lit(10000.0), F.col("mid_price")).alias("spread_bps"))
    rows = chunked(add_row_index(rows), before=1, after=1)
    w = chunk_window()
    same_day = lambda f: f("day").over(w) == F.col("day")
    rows = own_rows(rows.withColumns({
        "until": F.when(same_day(F.lead), F.lead("ts_ns").over(w)).otherwise(F.col("ts_ns")),
        "change": F.when(same_day(F.lag), F.col("log_mid") - F.lag("log_mid").over(w))}))
    # Half hours are numbered from the epoch; a quote's own one comes first.
    first = F.expr(f"ts_ns div {HALF_HOUR_NS}")
    last = F.greatest(first, F.expr(f"(until - 1) div {HALF_HOUR_NS}"))
    parts = rows.withColumn("first", first).withColumn("slot", F.explode(F.sequence("first", last)))
    own = F.col("slot") == F.col("first")
    start = F.greatest("ts_ns", F.col("slot") * HALF_HOUR_NS)
    end = F.least("until", (F.col("slot") + 1) * HALF_HOUR_NS)
    slots = parts.withColumn("stood", (end - start) / F.lit(1e9)).groupBy("instrument_id", "slot").agg(
        F.count_if(own).alias("n_events"), F.sum("stood").alias("seconds"),
        F.sum(F.col("stood") * F.col("spread_bps")).alias("spread"), F.sum(F.col("stood") * F.col("depth")).alias("depth"),
        F.sum(F.when(own, F.col("change") * F.col("change"))).alias("squares"))
    return (slots.groupBy("instrument_id", F.pmod("slot", F.lit(48)).cast("bigint").alias("half_hour")).agg(
        F.sum("n_events").alias("n_events"), F.count("*").alias("n_days"), F.sum("seconds").alias("seconds"),
        F.try_divide(F.sum("spread"), F.sum("seconds")).alias("spread_bps"),
        F.try_divide(F.sum("depth"), F.sum("seconds")).alias("depth"),
        (F.sqrt(F.coalesce(F.sum("squares"), F.lit(0.0)) / F.count("*")) * 10000.0).alias("vol_bps")))


SIGNALS = ("imbalance_0", "momentum_10")
RESPONSE = "return_200ms"
_MOMENTS = ["y", "yy", "y_lo", "y_hi"] + [f"{m}_{k}" for k in range(len(SIGNALS)) for m in ("x", "xx", "xy", "lo", "hi")]


def _pair_moments(out: pa.Schema):
    """Sums over the matches of every leader and follower in one stretch of time."""
    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.sort_by([("instrument_id", "ascending"), ("ts_ns", "ascending"), ("seq", "ascending")])
        ids, ts = (rows.column(c).to_numpy() for c in ("instrument_id", "ts_ns"))
        x = np.stack([rows.column(c).to_numpy() for c in SIGNALS])
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        own = ~rows.column("carried").to_numpy(zero_copy_only=False)
        if not own.any():
            return
        who, when, y = ids[own], ts[own], rows.column(RESPONSE).to_numpy()[own]
        for a, b in zip(starts, np.r_[starts[1:], len(ids)]):
            at = np.searchsorted(ts[a:b], when, "right") - 1
            good = (at >= 0) & (who != ids[a])
            if not good.any():
                continue
            f, yy, xx = who[good], y[good], x[:, a:b][:, at[good]]
            cut = np.flatnonzero(np.r_[True, f[1:] != f[:-1]])
            add = lambda v: np.add.reduceat(v, cut)
            low, high = (lambda v: np.minimum.reduceat(v, cut)), (lambda v: np.maximum.reduceat(v, cut))
            made = [np.full(len(cut), ids[a]), f[cut], np.diff(np.r_[cut, len(f)]), add(yy), add(yy * yy), low(yy), high(yy)]
            for v in xx:
                made += [add(v), add(v * v), add(v * yy), low(v), high(v)]
            yield pa.RecordBatch.from_arrays([pa.array(m, t) for m, t in zip(made, out.types)], schema=out)

    def whole(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(run(rows), schema=out)

    return whole


def cross_instrument_signal(features: DataFrame, min_matches: int = 10,
                            block_ns: int = MATCH_BLOCK_NS) -> DataFrame:
    """Correlate each instrument's latest signals with every other instrument's next return.

    Each row of a follower is matched with the leader's latest row of the same UTC date at
    or before it.  Matching runs in stretches of ``block_ns``.  Every instrument's last row
    before a stretch is carried into it, so a task holds one stretch, which the sampling
    clock bounds, and matched rows are summed at once instead of stored.
    """
    day_ns = 86_400_000_000_000
    rows = features.select("instrument_id", "ts_ns", "seq", *SIGNALS, RESPONSE).withColumns({
        "day": F.expr(f"ts_ns div {day_ns}"), "block": F.expr(f"ts_ns div {int(block_ns)}")})
    columns = ["instrument_id", "ts_ns", "seq", *SIGNALS, RESPONSE]
    ends = rows.groupBy("instrument_id", "day", "block").agg(
        F.max_by(F.struct(*columns), F.struct("ts_ns", "seq")).alias("row"))
    following = F.lead("block").over(Window.partitionBy("instrument_id", "day").orderBy("block"))
    day_end = F.expr(f"((day + 1) * {day_ns} - 1) div {int(block_ns)}")
    later = (ends.withColumn("to", F.coalesce(following, day_end)).where("block < to")
             .withColumn("block", F.explode(F.sequence(F.col("block") + 1, "to"))))
    carried = (later.join(rows.select("block").distinct(), "block", "left_semi")
               .select("row.*", "day", "block", F.lit(True).alias("carried")))
    every = rows.withColumn("carried", F.lit(False)).unionByName(carried)
    schema = StructType.fromDDL("leader_id long, follower_id long, n long, " + ", ".join(f"{m} double" for m in _MOMENTS))
    parts = every.groupBy("day", "block").applyInArrow(_pair_moments(to_arrow_schema(schema)), schema)
    total = {m: (F.min if m.endswith("lo") or "lo_" in m else F.max if m.endswith("hi") or "hi_" in m else F.sum)(m)
             for m in _MOMENTS}
    sums = parts.groupBy("leader_id", "follower_id").agg(
        F.sum("n").alias("n"), *[c.alias(m) for m, c in total.items()]).where(F.col("n") > min_matches)

    def correlation(k: int):
        n, (x, xx, xy, lo, hi) = F.col("n"), (F.col(f"{m}_{k}") for m in ("x", "xx", "xy", "lo", "hi"))
        both = F.sqrt((n * xx - x * x) * (n * F.col("yy") - F.col("y") * F.col("y")))
        return F.when((lo < hi) & (F.col("y_lo") < F.col("y_hi")), (n * xy - x * F.col("y")) / both)

    return sums.select("leader_id", "follower_id", "n", correlation(0).alias("imbalance_corr"),
                       correlation(1).alias("momentum_corr"))


def price_impact(cleaned: DataFrame) -> DataFrame:
    """How far order flow at the best quotes moves the price, per instrument.

    Each event is compared with the one before it on the same UTC date.  Flow counts shares
    added at the bid or taken from the ask, less those taken from the bid or added at the ask.
    A line through the minutes' sums gives ``impact_bps`` per 100 shares and ``r2``.  Both are
    NULL for constant flow, and ``r2`` also for a price that moved equally in every minute.
    """
    quotes = ["bid_px_0", "bid_sz_0", "ask_px_0", "ask_sz_0"]
    rows = cleaned.select("instrument_id", "seq", "ts_ns", utc_day().alias("day"), log_mid().alias("log_mid"), *quotes)
    rows, w = chunked(add_row_index(rows), before=1, after=0), chunk_window()
    past = F.lag(F.struct("day", "log_mid", *quotes)).over(w)
    rows = own_rows(rows.withColumn("past", past)).where("past.day = day")

    def shares(when: str, size: str) -> Column:
        return F.when(F.expr(when), F.col(size).cast("double")).otherwise(0.0)

    flow = (shares("bid_px_0 >= past.bid_px_0", "bid_sz_0") - shares("bid_px_0 <= past.bid_px_0", "past.bid_sz_0")
            - shares("ask_px_0 <= past.ask_px_0", "ask_sz_0") + shares("ask_px_0 >= past.ask_px_0", "past.ask_sz_0"))
    minutes = rows.groupBy("instrument_id", F.expr(f"ts_ns div {MINUTE_NS}").alias("minute")).agg(
        F.sum(flow).alias("flow"), (F.sum(F.col("log_mid") - F.col("past.log_mid")) * 10000.0).alias("move"))
    flows, moves = (F.min(c) < F.max(c) for c in ("flow", "move"))
    return minutes.groupBy("instrument_id").agg(
        F.count("*").alias("n_minutes"), F.when(flows, F.regr_slope("move", "flow") * 100.0).alias("impact_bps"),
        F.when(flows & moves, F.pow(F.corr("move", "flow"), F.lit(2.0))).alias("r2"))


ORDER_SIZES = (100, 1_000, 10_000)


def sweep_cost(feed: DataFrame, order_sizes: Sequence[int] = ORDER_SIZES) -> DataFrame:
    """What buying or selling at once through all levels of the book costs, per order size.

    Books are cleaned as stored events are, and one-sided ones left out.  ``cost_bps`` is
    the mean distance from the mid price over the books that fill the whole order.  Every
    book is read once for all orders.
    """
    bid, ask = level_field(0, "bid_px"), level_field(0, "ask_px")
    books = select_records(feed).where(F.size("levels") >= 3).select(
        "instrument_id", "levels", bid.alias("bid_px_0"), ask.alias("ask_px_0"), spread_of(bid, ask).alias("spread"))
    books = clean_events(books).where((F.col("bid_px_0") != EMPTY_PRICE) & (F.col("ask_px_0") != EMPTY_PRICE))
    books = books.withColumn("mid", mid_of(F.col("bid_px_0"), F.col("ask_px_0")))

    def sweep(side: str, size: int) -> Column:
        """Shares filled, and their summed distance from the mid."""
        def take(done: Column, level: Column) -> Column:
            px, offered = level[f"{side}_px"], level[f"{side}_sz"]
            some = px.isNotNull() & (px != EMPTY_PRICE) & (offered > 0)
            n = F.when(some, F.least(offered, F.lit(size) - done["filled"])).otherwise(0)
            away = F.when(n > 0, n * (px.cast("double") - F.col("mid"))).otherwise(0.0)
            return F.struct((done["filled"] + n).alias("filled"), (done["away"] + away).alias("away"))

        start = F.struct(F.lit(0).cast("bigint").alias("filled"), F.lit(0.0).alias("away"))
        return F.aggregate("levels", start, take)

    orders = [(name, side, size) for name, side in (("buy", "ask"), ("sell", "bid")) for size in order_sizes]
    swept = books.select("instrument_id", "mid", *[sweep(side, n).alias(f"{name}_{n}") for name, side, n in orders])
    sums = []
    for name, _, n in orders:
        full = F.col(f"{name}_{n}.filled") == n
        cost = F.try_divide(F.col(f"{name}_{n}.away") * (10000.0 / n), F.col("mid")) * (1 if name == "buy" else -1)
        sums.append(F.struct(F.lit(name).alias("side"), F.lit(n).cast("bigint").alias("order_size"),
                             F.count("*").alias("n_books"), F.avg(full.cast("double")).alias("filled_share"),
                             F.avg(F.when(full, cost)).alias("cost_bps")))
    return swept.groupBy("instrument_id").agg(F.array(*sums).alias("orders")).select("instrument_id", F.inline("orders"))


def position_backtest(scored: DataFrame, threshold_bps: float = 2.0, cost_bps: float = 0.5) -> DataFrame:
    """Round trips of a strategy that holds its position until the signal turns.

    ``scored`` holds predictions ``p`` with each row's dollar quotes.  A signal above the
    threshold asks for a long position, one below its negative for a short one.  Every UTC date
    starts flat, and its last row only closes.  Buying costs the ask, selling brings the bid.
    One date of one instrument is traded in order by one task; the sampling clock bounds it.
    """
    signal = F.round(F.nanvl(F.col("p"), F.lit(0.0)) * 10000.0, 6)
    wanted = F.when(signal > threshold_bps, 1).when(signal < -threshold_bps, -1)
    order = Window.partitionBy("instrument_id", "day").orderBy("ts_ns", "seq")
    rows = scored.select("instrument_id", "seq", "ts_ns", utc_day().alias("day"), wanted.alias("wanted"),
                         *[F.col(f"{c}_usd").alias(c) for c in ("bid_px_0", "ask_px_0", "mid_price")])
    held = F.when(F.lead("seq").over(order).isNull(), 0).otherwise(
        F.coalesce(F.last("wanted", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    turns = rows.withColumn("held", held).withColumn("before", F.lag("held", 1, 0).over(order)).where("held != before")
    after = F.lead(F.struct("seq", "bid_px_0", "ask_px_0", "mid_price")).over(order)
    trips = turns.withColumn("exit", after).where("held != 0")
    long = F.col("held") > 0
    trips = trips.withColumns({
        "entry_usd": F.when(long, F.col("ask_px_0")).otherwise(F.col("bid_px_0")),
        "exit_usd": F.when(long, F.col("exit.bid_px_0")).otherwise(F.col("exit.ask_px_0"))})
    gain = lambda out, into: 10000.0 * (F.try_divide(F.col(out), F.col(into)) - 1.0) * F.col("held")
    return trips.select(
        "instrument_id", F.col("seq").alias("entry_seq"), F.col("exit.seq").alias("exit_seq"), "day",
        F.when(long, "long").otherwise("short").alias("side"), "entry_usd", "exit_usd",
        gain("exit.mid_price", "mid_price").alias("gross_bps"), (gain("exit_usd", "entry_usd") - cost_bps).alias("net_bps"))


# ---- The same reports in plain SQL (used as tests) ----

PRICE_IMPACT_SQL = "WITH cleaned AS (" + CLEAN_BOOK_EVENTS_SQL + """), e AS (
  SELECT *, lag(bid_px_0) OVER w AS b, lag(bid_sz_0) OVER w AS bs, lag(ask_px_0) OVER w AS a, lag(ask_sz_0) OVER w AS sz,
         ln(mid_price) - lag(ln(mid_price)) OVER w AS change
  FROM cleaned WINDOW w AS (PARTITION BY instrument_id, ts_ns // 86400000000000 ORDER BY ts_ns, seq)
), m AS (
  SELECT instrument_id, ts_ns // 60000000000 AS minute, 10000 * sum(change) AS move,
         CAST(sum(CASE WHEN bid_px_0 >= b THEN bid_sz_0 ELSE 0 END - CASE WHEN bid_px_0 <= b THEN bs ELSE 0 END
             - CASE WHEN ask_px_0 <= a THEN ask_sz_0 ELSE 0 END + CASE WHEN ask_px_0 >= a THEN sz ELSE 0 END) AS DOUBLE) AS flow
  FROM e WHERE b IS NOT NULL GROUP BY ALL
)
SELECT instrument_id, count(*) AS n_minutes,
       CASE WHEN min(flow) < max(flow) THEN 100 * regr_slope(move, flow) END AS impact_bps,
       CASE WHEN min(flow) < max(flow) AND min(move) < max(move) THEN corr(move, flow) ** 2 END AS r2
FROM m GROUP BY instrument_id
"""

SWEEP_COST_SQL = """
WITH uncrossed AS (
  SELECT seq, instrument_id, levels, levels[1].bid_px AS bid, levels[1].ask_px AS ask,
         levels[1].ask_px::HUGEINT - levels[1].bid_px AS spread
  FROM feed_records WHERE rtype = 'mbp-10' AND len(levels) >= 3 AND levels[1].bid_px < levels[1].ask_px
), bounds AS (
  SELECT instrument_id, round(quantile_cont(spread::DOUBLE, 0.001), 3) AS lo, round(quantile_cont(spread::DOUBLE, 0.999), 3) AS hi
  FROM uncrossed GROUP BY instrument_id
), books AS (
  SELECT u.*, (bid::DOUBLE + ask::DOUBLE) / 2 AS mid FROM uncrossed u JOIN bounds USING (instrument_id)
  WHERE spread BETWEEN lo AND hi AND bid <> 9223372036854775807 AND ask <> 9223372036854775807
), numbered AS (
  SELECT seq, instrument_id, mid, unnest(levels) AS l, unnest(range(len(levels))) AS k FROM books
), offers AS (
  SELECT seq, instrument_id, mid, k, 'buy' AS side, l.ask_px AS px, l.ask_sz AS sz FROM numbered
  UNION ALL SELECT seq, instrument_id, mid, k, 'sell', l.bid_px, l.bid_sz FROM numbered
), usable AS (
  SELECT *, CASE WHEN px IS NULL OR px = 9223372036854775807 THEN 0 ELSE coalesce(sz, 0) END AS n FROM offers
), depth AS (
  SELECT *, sum(n) OVER (PARTITION BY seq, side ORDER BY k) - n AS before FROM usable
), fills AS (
  SELECT seq, instrument_id, side, order_size, mid, sum(greatest(0, least(n, order_size - before))) AS filled,
         sum(CASE WHEN n > 0 AND before < order_size THEN least(n, order_size - before) * (px - mid) ELSE 0 END) AS away
  FROM depth, (SELECT unnest([100, 1000, 10000]) AS order_size) GROUP BY ALL
)
SELECT instrument_id, side, order_size, count(*) AS n_books, avg(CASE WHEN filled = order_size THEN 1.0 ELSE 0.0 END) AS filled_share,
       avg(CASE WHEN filled = order_size THEN 10000 * away / order_size / mid * CASE side WHEN 'buy' THEN 1 ELSE -1 END END) AS cost_bps
FROM fills GROUP BY instrument_id, side, order_size
"""

INTRADAY_LIQUIDITY_SQL = "WITH cleaned AS (" + CLEAN_BOOK_EVENTS_SQL + """), e AS (
  SELECT *, ts_ns // 86400000000000 AS day, spread * 10000.0 / mid_price AS sp,
         bid_sz_0 + ask_sz_0 + bid_sz_1 + ask_sz_1 + bid_sz_2 + ask_sz_2 AS dp
  FROM cleaned
), q AS (
  SELECT *, lead(ts_ns) OVER w AS until, ln(mid_price) - lag(ln(mid_price)) OVER w AS change
  FROM e WINDOW w AS (PARTITION BY instrument_id, day ORDER BY ts_ns, seq)
), slots AS (
  SELECT instrument_id, day, h, ts_ns, until, sp, dp, change,
         day * 86400000000000 + h * 1800000000000 AS h0,
         ts_ns % 86400000000000 // 1800000000000 = h AS own
  FROM q, (SELECT unnest(range(48)) AS h)
), s AS (
  SELECT *, greatest(0, least(coalesce(until, ts_ns), h0 + 1800000000000) - greatest(ts_ns, h0)) / 1e9 AS secs
  FROM slots
), p AS (
  SELECT instrument_id, h AS half_hour, day, count(*) FILTER (WHERE own) AS n_events, sum(secs) AS seconds,
         sum(secs * sp) AS sp, sum(secs * dp) AS dp, coalesce(sum(change * change) FILTER (WHERE own), 0) AS sq
  FROM s WHERE own OR secs > 0 GROUP BY ALL
)
SELECT instrument_id, half_hour, sum(n_events) AS n_events, count(*) AS n_days, sum(seconds) AS seconds,
       CASE WHEN sum(seconds) > 0 THEN sum(sp) / sum(seconds) END AS spread_bps,
       CASE WHEN sum(seconds) > 0 THEN sum(dp) / sum(seconds) END AS depth,
       10000 * sqrt(sum(sq) / count(*)) AS vol_bps
FROM p GROUP BY instrument_id, half_hour
"""


def cross_instrument_signal_sql(feature_table_sql: str) -> str:
    """The pair correlations over any statement that gives the feature table."""
    return "WITH f AS MATERIALIZED (SELECT *, ts_ns // 86400000000000 AS day FROM (" + feature_table_sql + """)), l AS (
  SELECT DISTINCT ON (instrument_id, ts_ns) * FROM f ORDER BY instrument_id, ts_ns, seq DESC
), ids AS (SELECT DISTINCT instrument_id AS leader_id FROM f), m AS (
  SELECT p.leader_id, p.instrument_id AS follower_id, p.return_200ms AS y, l.imbalance_0 AS a, l.momentum_10 AS b
  FROM (SELECT * FROM f JOIN ids ON leader_id <> instrument_id) p
  ASOF JOIN l ON p.leader_id = l.instrument_id AND p.day = l.day AND p.ts_ns >= l.ts_ns
)
SELECT leader_id, follower_id, count(*) AS n,
       CASE WHEN min(a) < max(a) AND min(y) < max(y) THEN corr(a, y) END AS imbalance_corr,
       CASE WHEN min(b) < max(b) AND min(y) < max(y) THEN corr(b, y) END AS momentum_corr
FROM m GROUP BY leader_id, follower_id HAVING count(*) > 10
"""
