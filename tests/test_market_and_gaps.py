"""Feed gaps, liquidity through the day and lead-lag signals on small tables."""

import random

import numpy as np
import pytest
from util import events

from tickframe.plans import market
from tickframe.sources.gaps import feed_gap_report

DAY = 86_400_000_000_000
SECOND = 1_000_000_000


def test_gaps_repeats_and_late_records(spark, monkeypatch):
    # two blocks of numbers and of rows, so that gaps and late records cross a border
    monkeypatch.setattr("tickframe.sources.gaps.SEQUENCE_BLOCK", 8)
    monkeypatch.setattr("tickframe.sources.gaps.INGEST_BLOCK", 3)
    files = spark.createDataFrame([(1, 7, None), (2, 7, None), (3, 8, None)],
                                  "file_id long, channel smallint, session_date date")
    sequence, times = [5, 6, 6, 9, 11], [10, 30, 20, 30, 29]
    rows = [(1, n, s, t) for n, (s, t) in enumerate(zip(sequence, times))] + [(2, 9, 4, 1), (99, 10, 1, 1)]
    records = spark.createDataFrame(rows, "file_id long, seq long, sequence long, ts_ns long")
    got = {r.file_id: tuple(r)[3:] for r in feed_gap_report(files, records).collect()}
    assert got == {1: (5, 1, 3, 2, 2), 2: (1, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0)}


def test_quotes_are_weighted_by_standing_time(spark):
    # 1 bps wide for 10 s, then 4 bps for 20 s; the last quote of the date stands for no time
    start = 3 * DAY
    rows = [{"ts": start, "spread": 1, "mid": 10_000}, {"ts": start + 10 * SECOND, "spread": 4, "mid": 10_000},
            {"ts": start + 30 * SECOND, "spread": 90, "mid": 10_000}, {"ts": start + DAY, "spread": 7, "mid": 20_000}]
    [r] = market.intraday_liquidity(events(spark, rows)).collect()
    assert (r.half_hour, r.n_events, r.n_days, r.seconds, r.vol_bps) == (0, 4, 2, 30.0, 0.0)
    assert r.spread_bps == pytest.approx(3.0)


def test_a_quote_is_split_at_half_hours(spark):
    rows = [{"ts": 1790 * SECOND, "spread": 2, "mid": 10_000}, {"ts": 3610 * SECOND, "spread": 9, "mid": 10_000}]
    got = {r.half_hour: r for r in market.intraday_liquidity(events(spark, rows)).collect()}
    assert {h: (r.n_events, r.seconds) for h, r in got.items()} == {0: (1, 10.0), 1: (0, 1800.0), 2: (1, 10.0)}


def test_leaders_match_a_search_over_all_rows(spark):
    draw = random.Random(2)
    rows = [(draw.randint(1, 4), draw.randint(0, 40) * SECOND + draw.choice([0, DAY]), n, draw.random(),
             float(draw.randint(0, 3)), draw.gauss(0, 1)) for n in range(300)]
    df = spark.createDataFrame(rows, "instrument_id long, ts_ns long, seq long, imbalance_0 double, "
                                     "momentum_10 double, return_200ms double")
    want = {}
    for leader in range(1, 5):
        for follower in range(1, 5):
            found = []
            for r in rows:
                past = [x for x in rows if x[0] == leader and x[1] <= r[1] and x[1] // DAY == r[1] // DAY]
                if r[0] == follower and leader != follower and past:
                    found.append((max(past, key=lambda x: x[1:3]), r))
            if len(found) > 10:
                y = [r[5] for _, r in found]
                want[leader, follower] = [len(found), *(np.corrcoef([m[k] for m, _ in found], y)[0, 1] for k in (3, 4))]
    got = market.cross_instrument_signal(df, block_ns=7 * SECOND).collect()
    assert len(got) == len(want) == 12
    for r in got:
        assert [r.n, r.imbalance_corr, r.momentum_corr] == pytest.approx(want[r.leader_id, r.follower_id])


def test_flow_counts_shares_at_the_best_quotes(spark):
    # The bid grows from 100 to 300 shares, then the ask rises; a minute each.
    minute = 60 * SECOND
    rows = [{"ts": 0, "bid_sz": 100}, {"ts": minute, "bid_sz": 300},
            {"ts": 2 * minute, "bid_sz": 300, "ask": 103}, {"ts": DAY, "bid_sz": 900}]
    [r] = market.price_impact(events(spark, rows)).collect()
    move = 1e4 * np.log(101.5 / 100.5)
    # flows are 200 and 10 (the ask's old size), moves 0 and the change of the mid price
    assert (r.n_minutes, r.impact_bps, r.r2) == (2, pytest.approx(100 * move / (10 - 200)), pytest.approx(1))
    [still] = market.price_impact(events(spark, rows[:2])).collect()
    assert (still.n_minutes, still.impact_bps, still.r2) == (1, None, None)


def test_orders_walk_through_the_levels(spark):
    empty = market.EMPTY_PRICE
    asks, bids = [(1001, 100), (None, 5), (1003, 900), (empty, 10**6)], [(999, 50), (998, None), (997, 0), (990, 50)]
    levels = [(b, a, bn, an, 1, 1) for (a, an), (b, bn) in zip(asks, bids)]
    one_sided = [(999, empty, 10, 0, 1, 0)] * 3
    df = spark.createDataFrame(
        [("mbp-10", 1, levels), ("mbp-10", 1, levels), ("mbp-10", 2, one_sided), ("trade", 1, levels), ("mbp-10", 1, None)],
        "rtype string, instrument_id long, levels array<struct<bid_px long, ask_px long, bid_sz long, ask_sz long, "
        "bid_ct long, ask_ct long>>")
    got = {(r.side, r.order_size): (r.n_books, r.filled_share, r.cost_bps) for r in market.sweep_cost(df, (100, 200, 2000)).collect()}
    assert got == {("buy", 100): (2, 1.0, pytest.approx(10)), ("buy", 200): (2, 1.0, pytest.approx(20)),
                   ("buy", 2000): (2, 0.0, None), ("sell", 100): (2, 1.0, pytest.approx(55)),
                   ("sell", 200): (2, 0.0, None), ("sell", 2000): (2, 0.0, None)}


def test_positions_are_held_until_the_signal_turns(spark):
    signals = [3, 1, -3, 0]
    rows = [(1, n, day * DAY + n, s / 1e4, 10.0 + n, 10.2 + n, 10.1 + n)
            for day, start in ((0, 0), (1, 4)) for n, s in enumerate(signals, start)] + [(2, 9, 9, 1.0, 1.0, 1.2, 1.1)]
    df = spark.createDataFrame(rows, "instrument_id long, seq long, ts_ns long, p double, bid_px_0_usd double, "
                                     "ask_px_0_usd double, mid_price_usd double")
    trips = sorted(market.position_backtest(df).collect(), key=lambda r: r.entry_seq)
    assert [(r.entry_seq, r.exit_seq, r.side) for r in trips] == [(0, 2, "long"), (2, 3, "short"), (4, 6, "long"), (6, 7, "short")]
    assert (trips[0].entry_usd, trips[0].exit_usd, trips[1].entry_usd, trips[1].exit_usd) == (10.2, 12.0, 12.0, 13.2)
    assert trips[0].net_bps == pytest.approx(1e4 * (12 / 10.2 - 1) - 0.5)
    assert trips[1].gross_bps == pytest.approx(-1e4 * (13.1 / 12.1 - 1))
