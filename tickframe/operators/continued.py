"""Continue a series of labelled feature rows from its last rows.

A feature looks 21 labelled rows back and a label 10 sampled rows ahead.  New snapshots
therefore need only the *tail* of what came before: the last 21 labelled rows, and the up
to 10 rows after them whose labels wait for later rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.features import LOOKBACK_ROWS, feature_table
from tickframe.operators.labels import label_sampled
from tickframe.schema import HORIZONS_MS, LABELS, LEVEL_COLUMNS, SNAPSHOT_COLUMNS
from tickframe.sources.tables import stored

AHEAD_ROWS = max(HORIZONS_MS) // 50
SAMPLED_COLUMNS = ["seq", "instrument_id", "ts_ns", "mid_price", "spread", *LEVEL_COLUMNS]


def _labelled() -> Column:
    return reduce(and_, (F.col(c).isNotNull() for c in LABELS))


def continue_features(tail: DataFrame, sampled: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feature rows that ``sampled`` completes, and the tail for the snapshots after it."""
    settled = tail.filter(_labelled())
    waiting = tail.filter(~_labelled()).select(*SAMPLED_COLUMNS)
    fresh = stored(label_sampled(waiting.unionByName(sampled.select(*SAMPLED_COLUMNS)), instruments), "labelled")
    rows = feature_table(settled.unionByName(fresh.filter(_labelled())), instruments)
    return rows.join(settled.select("seq"), "seq", "left_anti"), series_tail(settled.unionByName(fresh))


def series_tail(series: DataFrame) -> DataFrame:
    """The rows of each labelled series that later rows look back on or that wait for later rows."""
    newest = Window.partitionBy("instrument_id").orderBy(F.desc("ts_ns"), F.desc("seq"))

    def last(rows: DataFrame, n: int) -> DataFrame:
        return rows.withColumn("_k", F.row_number().over(newest)).filter(F.col("_k") <= n).drop("_k")

    series = series.select(*SNAPSHOT_COLUMNS)
    return last(series.filter(_labelled()), LOOKBACK_ROWS).unionByName(last(series, AHEAD_ROWS).filter(~_labelled()))
