"""Keep a stored feature table up to date, one trading day at a time.

Features look 21 rows back and labels 10 rows ahead, so a new day needs only the last rows
of each series, not its history.  After every day the store keeps, per instrument, the
spread bounds, the start of the sampling clock, the last event, the last 21 labelled rows
and the up to 10 rows whose labels still wait for later rows.  The next day continues from
these and adds exactly the rows that a full build would have more than before.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.features import FEED_FEATURE_TABLE_SQL, feature_table
from tickframe.operators.book import FEED_TO_BOOK_EVENTS_SQL, NS_PER_DAY, drop_crossed, spread_bounds, trim_spread
from tickframe.operators.continued import continue_features, series_tail
from tickframe.operators.labels import label_sampled
from tickframe.operators.sampling import sample_snapshots
from tickframe.schema import EVENT_COLUMNS, FEATURE_TABLE_COLUMNS, LABELS
from tickframe.sources.tables import finished_stages, stored, write_stage


class FeatureStore:
    """A feature table in one part per added day, with what the next day needs to continue.

    A day is committed when its ``clocks`` part is complete, which is written last.  A
    stopped update leaves parts that no reader looks at, and the next try writes new ones.
    """

    def __init__(self, spark: SparkSession, folder: str, instruments: DataFrame):
        self.spark, self.folder, self.instruments = spark, folder.rstrip("/"), instruments

    def _parts(self) -> dict[date, str]:
        """The committed part of each day; if two updates of a day finished, the first by name."""
        found: dict[date, str] = {}
        for name in finished_stages(self.spark, f"{self.folder}/clocks"):
            found.setdefault(date.fromisoformat(name[:10]), name)
        return found

    def days(self) -> list[date]:
        """The days added so far; the first stands for all history up to it."""
        return sorted(self._parts())

    def _read(self, kind: str, day: date) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{kind}/{self._parts()[day]}")

    def added(self, day: date) -> DataFrame:
        """The feature rows that one day's update added."""
        return self._read("features", day).select(*FEATURE_TABLE_COLUMNS)

    def features(self) -> DataFrame:
        """The whole feature table."""
        return self.spark.read.parquet(
            *[f"{self.folder}/features/{p}" for p in self._parts().values()]).select(*FEATURE_TABLE_COLUMNS)

    def begin(self, events: DataFrame, last_day: date) -> None:
        """Build the table from all events up to ``last_day``; their spreads set the bounds for good."""
        uncrossed = drop_crossed(events).select(*EVENT_COLUMNS)
        bounds = stored(spread_bounds(uncrossed), "spread_bounds")
        cleaned = stored(trim_spread(uncrossed, bounds), "cleaned")
        series = stored(label_sampled(sample_snapshots(cleaned), self.instruments), "sampled")
        clocks = bounds.join(_ends(cleaned), "instrument_id", "left")
        self._commit(last_day, feature_table(series.dropna(subset=LABELS), self.instruments), series_tail(series), clocks)

    def add_day(self, events: DataFrame, day: date) -> bool:
        """Add one later day; False, with nothing written, if that day or a later one is there."""
        last = self.days()[-1]
        if day <= last:
            return False
        clocks, tail = self._read("clocks", last), self._read("tails", last)
        cleaned = stored(trim_spread(drop_crossed(events).select(*EVENT_COLUMNS), clocks), "cleaned")
        # The last event of a series waits for a later one before the clock can pick it.
        waiting = clocks.filter("last is not null").select("last.*").select(*EVENT_COLUMNS)
        sampled = sample_snapshots(cleaned.unionByName(waiting), clocks=clocks)
        rows, tail = continue_features(tail, sampled, self.instruments)
        new = _ends(cleaned).select("instrument_id", F.col("_t0").alias("_new_t0"), F.col("last").alias("_new_last"))
        clocks = clocks.join(new, "instrument_id", "left").select(
            "instrument_id", "lo", "hi", F.coalesce("_t0", "_new_t0").alias("_t0"),
            F.coalesce("_new_last", "last").alias("last"))
        self._commit(day, rows, tail, clocks)
        return True

    def _commit(self, day: date, features: DataFrame, tail: DataFrame, clocks: DataFrame) -> None:
        part = f"{day.isoformat()}.{uuid4().hex[:12]}"
        write_stage(features.select(*FEATURE_TABLE_COLUMNS), f"{self.folder}/features/{part}")
        write_stage(tail, f"{self.folder}/tails/{part}")
        write_stage(clocks, f"{self.folder}/clocks/{part}")


def _ends(cleaned: DataFrame) -> DataFrame:
    """First event time and whole last event of each instrument."""
    return cleaned.groupBy("instrument_id").agg(
        F.min("ts_ns").alias("_t0"),
        F.max_by(F.struct(*EVENT_COLUMNS), F.struct("ts_ns", "seq")).alias("last"))


def _daily_feature_update_sql() -> str:
    events = "FROM (" + FEED_TO_BOOK_EVENTS_SQL + ")"
    earlier = f"ts_ns // {NS_PER_DAY} < (SELECT max(ts_ns // {NS_PER_DAY}) {events})"
    bounds = "FROM uncrossed GROUP BY instrument_id"
    full = FEED_FEATURE_TABLE_SQL.replace(bounds, f"FROM uncrossed WHERE {earlier} GROUP BY instrument_id")
    old = FEED_FEATURE_TABLE_SQL.replace("WHERE bid_px_0 < ask_px_0", f"WHERE bid_px_0 < ask_px_0 AND {earlier}")
    return f"SELECT * FROM ({full}) ANTI JOIN ({old}) USING (seq)"


# The same rows in plain SQL: all features, less those of the earlier dates (used as a test).
DAILY_FEATURE_UPDATE_SQL = _daily_feature_update_sql()
