"""Chronological splits of feature rows: never shuffled, per instrument.

Each instrument's rows are numbered in ``(ts_ns, seq)`` order with the
bounded-block index, over those three columns only.  The rows at the cut points
(one table row per instrument, broadcast) then split the full rows by comparison,
so wide rows are neither sorted nor shuffled.  Cut points use IEEE double
arithmetic so 100 rows give 70/9/21 in the three-way split.  Repeated rows with the
same ``(ts_ns, seq)`` always fall on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.ordered import HOUR_NS, IDX, add_position, add_row_index, series_counts

CUTS = "_cuts"


def with_cuts(df: DataFrame, by: Sequence[str], places: Sequence[Column]) -> DataFrame:
    """Add ``_cuts``: the ``(ts_ns, seq)`` at each 0-based place of the row's series.

    ``places`` are expressions of ``_n``, the series length; a place past the end gives NULL.
    """
    by = list(by)
    keys = add_row_index(df.select(*by, "ts_ns", "seq"), by)
    keys = keys.join(F.broadcast(series_counts(df, by)), by)
    cuts = keys.groupBy(*by).agg(F.array(*[
        F.max(F.when(F.col(IDX) == p, F.struct("ts_ns", "seq"))) for p in places]).alias(CUTS))
    return df.join(F.broadcast(cuts), by)


def before(cut: Column) -> Column:
    """Whether a row comes before a cut; every row comes before the end (NULL)."""
    return cut.isNull() | (F.struct("ts_ns", "seq") < cut)


def time_split(df: DataFrame, test_size: float = 0.2,
               by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Add ``split``: the first ``floor(n * (1 - test_size))`` rows train, the rest test."""
    cut = F.floor(F.col("_n").cast("double") * F.lit(1.0 - test_size))
    d = with_cuts(df, by, [cut])
    return d.withColumn("split", F.when(before(F.get(CUTS, F.lit(0))), "train").otherwise("test")).drop(CUTS)


def train_val_test_split(df: DataFrame, val_test: float = 0.3, test_share: float = 0.2,
                         by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Add ``split``: about 70/10/20 in time order, as two successive time splits."""
    n_train = F.floor(F.col("_n").cast("double") * F.lit(1.0 - val_test))
    m = F.col("_n") - n_train
    n_val = F.floor(m.cast("double") * F.lit(1.0 - test_share / val_test))
    d = with_cuts(df, by, [n_train, n_train + n_val])
    return (d.withColumn("split", F.when(before(F.get(CUTS, F.lit(0))), "train")
                         .when(before(F.get(CUTS, F.lit(1))), "val").otherwise("test"))
            .drop(CUTS))


def walk_forward_folds(df: DataFrame, k: int = 3,
                       by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Expanding folds: fold ``i`` validates a block of ``n div (k+1)`` rows, trains before it.

    One output row per (fold, row) that has a role in that fold.
    """
    m = F.expr(f"_n div {k + 1}")
    d = with_cuts(df, by, [F.col("_n") - F.lit(k - i) * m for i in range(k + 1)])
    d = d.withColumn("fold", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint"))))
    fold = F.col("fold").cast("int")
    role = (F.when(before(F.get(CUTS, fold)), "train")
            .when(before(F.get(CUTS, fold + 1)), "validate"))
    return d.withColumn("role", role).filter(F.col("role").isNotNull()).drop(CUTS)


def walk_forward_blocks(df: DataFrame, k: int = 3, by: Sequence[str] = ("instrument_id",)) -> DataFrame:
    """Add ``block``: fold ``i`` of :func:`walk_forward_folds` validates block ``i + 1`` and trains before it."""
    m = F.expr(f"_n div {k + 1}")
    d = with_cuts(df, by, [F.col("_n") - F.lit(k - i) * m for i in range(k)])
    passed = [(~before(F.get(CUTS, F.lit(i)))).cast("int") for i in range(k)]
    return d.withColumn("block", sum(passed, F.lit(0))).drop(CUTS)


def shared_time_cut(df: DataFrame, share: float = 0.8) -> int | None:
    """Smallest row time with at least ``share`` of all rows strictly before it.

    If only a time after the last row qualifies, that is one more than the last.

    Works on distinct times with their counts and a running count built over
    hour blocks; only the cut time reaches the driver.
    """
    counts = (df.groupBy("ts_ns").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_all", F.lit(0)))
    total = counts.agg(F.sum("_c")).first()[0]
    if not total:
        return None
    cum = add_position(counts, ["_all"], ["ts_ns"], F.expr(f"ts_ns div {HOUR_NS}"), "_p",
                       running={"_cum": "_c"})
    t = cum.filter(F.col("_cum") >= F.lit(float(share)) * F.lit(total)).agg(F.min("ts_ns")).first()[0]
    if t is None:
        return None
    later = counts.filter(F.col("ts_ns") > F.lit(t)).agg(F.min("ts_ns")).first()[0]
    return int(t) + 1 if later is None else int(later)
