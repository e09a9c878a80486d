"""Aggregate building blocks: safe correlation, R², ranks and exact quantiles.

Spark runs with ANSI mode on, where ``corr`` of a constant column and integer
division by zero raise; these helpers return NULL instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.ordered import add_position, value_blocks


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL if either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy))


def r2_score(y: str, p: str) -> Column:
    """``1 - SSE/SST`` about the group's own mean of ``y``.

    A constant ``y`` gives 1 when every prediction is exact, else 0.
    """
    sse = F.sum((F.col(y) - F.col(p)) * (F.col(y) - F.col(p)))
    sst = F.var_pop(y) * F.count(y)
    return (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))


def distinct_positions(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Distinct values per group with their count ``_c`` and running count ``_end``.

    ``_end`` is the number of rows with a value at or below this one.  The
    running count is built over value blocks, so no group's distinct values
    are sorted in one task.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    keyed = by if by else ["_all"]
    if not by:
        counts = counts.withColumn("_all", F.lit(0))
    blocked = value_blocks(counts, keyed, [value])
    out = add_position(blocked, keyed, [value], F.col("_vb"), "_pos", running={"_end": "_c"})
    return out.drop("_vb", "_pos", *([] if by else ["_all"]))


def with_avg_rank(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the 1-based rank of ``value`` within ``by``, ties averaged.

    Ranks come from the distinct values with their counts, so heavily tied
    values (tick-quantised returns are mostly exact zeros) collapse to one row
    before anything is ordered; the ranks are joined back on the value.
    """
    by = list(by)
    ranks = distinct_positions(df, by, value).select(
        *by, value, (F.col("_end") - (F.col("_c") - 1) / 2.0).cast("double").alias(out))
    return df.join(ranks, [*by, value])


def spearman_frame(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """``df`` with average ranks ``_rx`` and ``_ry`` of ``x`` and ``y`` within ``by``."""
    return with_avg_rank(with_avg_rank(df, by, x, "_rx"), by, y, "_ry")


def spearman(df: DataFrame, by: Sequence[str], x: str, y: str, out: str = "ic") -> DataFrame:
    """Rank correlation with average ranks per group; NULL if either side is constant."""
    r = spearman_frame(df, by, x, y)
    return r.groupBy(*by).agg(pearson("_rx", "_ry").alias(out))


def avg_rank_in_group(by: Sequence[str], value: str) -> Column:
    """1-based rank of ``value`` within ``by``, ties averaged, as a window expression.

    For groups whose size has a fixed bound only: the whole group is one
    window partition.  Both windows partition on ``by`` (the ties window on a
    superset of it), so together with a later grouping on ``by`` they share one
    shuffle.
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_first())
    ties = Window.partitionBy(*by, value)
    return (F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).cast("double")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    qs: Sequence[float], out: str = "value") -> DataFrame:
    """Linearly interpolated quantiles at position ``q * (n - 1)``, per group.

    Works on the distinct values of each group with their counts and running
    counts (see :func:`distinct_positions`).  Returns ``(*by, q, out)``.  NULL
    values are ignored.
    """
    by = list(by)
    if not by:
        raise ValueError("exact_quantiles needs at least one grouping column")
    runs = (distinct_positions(df.filter(F.col(value).isNotNull()), by, value)
            .withColumn("_start", F.col("_end") - F.col("_c")))
    totals = runs.groupBy(*by).agg(F.sum("_c").alias("_n"))
    qtab = F.explode(F.array(*[F.lit(float(q)) for q in qs]))
    targets = (totals.withColumn("q", qtab)
               .withColumn("_pos", F.col("q") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos").cast("bigint"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    vals = runs.select(*by, "_start", "_end", F.col(value).cast("double").alias("_v"))

    def at(pos: str, name: str) -> DataFrame:
        # Each target position falls in exactly one distinct value's run of rows.
        # The targets have one row per group and quantile.  Adaptive execution
        # broadcasts them if they turn out small, and splits hot groups if not.
        cond = (F.col("_start") <= F.col(pos)) & (F.col(pos) < F.col("_end"))
        return (vals.join(targets, by).filter(cond)
                .select(*by, "q", F.col("_v").alias(name), "_frac"))

    lo = at("_lo", "_vlo")
    hi = at("_hi", "_vhi").drop("_frac")
    res = lo.join(hi, [*by, "q"])
    return res.select(*by, "q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
                      .alias(out))


def histogram(df: DataFrame, by: Sequence[str], value: str, bins: int = 100) -> DataFrame:
    """Equal-width bins from min to max per group, every bin present.

    Bin ``i`` (1..bins) covers ``[lo, hi)``; the last also holds the maximum.
    A constant group uses the range ``[v - 0.5, v + 0.5]``.
    """
    by = list(by)
    rng = (df.groupBy(*by).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
           .withColumn("_a", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5)
                       .otherwise(F.col("_mn")))
           .withColumn("_z", F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5)
                       .otherwise(F.col("_mx")))
           .select(*by, "_a", "_z"))
    width = (F.col("_z") - F.col("_a")) / F.lit(float(bins))
    binned = (df.join(rng, by)
              .withColumn("bin", F.least(F.lit(bins).cast("bigint"),
                                         (F.floor((F.col(value) - F.col("_a")) / width) + 1)
                                         .cast("bigint")))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("_cnt")))
    all_bins = rng.withColumn("bin", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                          F.lit(bins).cast("bigint"))))
    return (all_bins.join(binned, [*by, "bin"], "left")
            .select(*by, "bin",
                    (F.col("_a") + (F.col("bin") - 1) * (F.col("_z") - F.col("_a")) / bins).alias("lo"),
                    (F.col("_a") + F.col("bin") * (F.col("_z") - F.col("_a")) / bins).alias("hi"),
                    F.coalesce(F.col("_cnt"), F.lit(0)).cast("bigint").alias("count")))
