"""Data-quality and profiling reports over book events, labels and features.

Every report is one or two grouped aggregations.  Column-wise reports unpivot
to long form first so one ``groupBy('column')`` serves every column, with
integer columns kept as integers so distinct counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickframe.functions.features import FEATURE_LAYERS_SQL, feature_group, manifest_position
from tickframe.functions.moments import Moments, correlations, moments, per_group
from tickframe.functions.stats import exact_quantiles, pearson
from tickframe.operators.book import drop_crossed, is_crossed, utc_day
from tickframe.operators.ordered import add_row_index, chunk_window, chunked, own_rows, IDX
from tickframe.schema import FEATURES, LABELS, LEVELS

SPREAD_QS = (0.001, 0.01, 0.5, 0.99, 0.999)
SEQ_BLOCK = 1 << 24


def spread_quantiles(events: DataFrame, qs: Sequence[float] = SPREAD_QS) -> DataFrame:
    """Exact spread quantiles per instrument over uncrossed rows (long form)."""
    q = F.percentile(F.col("spread"), F.array(*[F.lit(float(x)) for x in qs]))
    agg = drop_crossed(events).groupBy("instrument_id").agg(q.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("_q").alias("v"))
    return (agg.select("instrument_id", F.explode(pairs).alias("_p"))
            .select("instrument_id", F.col("_p.q").alias("q"), F.col("_p.v").alias("spread_q")))


def price_ranges(events: DataFrame) -> DataFrame:
    """Row count and range of spread and mid per instrument, all rows as they are."""
    return events.groupBy("instrument_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("spread").alias("min_spread"), F.max("spread").alias("max_spread"),
        F.min("mid_price").alias("min_mid_price"), F.max("mid_price").alias("max_mid_price"))


def backward_steps(events: DataFrame, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(*by, _back)``: whether each row's time is below the previous row's in seq order.

    The previous row comes from a chunked window over a dense seq-order index,
    so no series is sorted in one task.
    """
    by = list(by)
    d = add_row_index(events.select(*by, "seq", "ts_ns", *keep), by, order=("seq",),
                      time_col="seq", block_ns=SEQ_BLOCK)
    d = chunked(d, before=1, after=0)
    w = chunk_window(by)
    d = d.withColumn("_back", F.coalesce(F.col("ts_ns") < F.lag("ts_ns", 1).over(w), F.lit(False)))
    return own_rows(d).drop(IDX)


def check_monotonic(events: DataFrame) -> DataFrame:
    """Per instrument: rows, rows whose time goes backwards in arrival order, verdict."""
    steps = backward_steps(events, ["instrument_id"])
    return (steps.groupBy("instrument_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.count_if("_back").cast("bigint").alias("n_backward"))
            .withColumn("monotonic", F.col("n_backward") == 0))


def count_crossed(events: DataFrame) -> DataFrame:
    """Per instrument: rows, crossed or locked rows, and their share."""
    return (events.groupBy("instrument_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.count_if(is_crossed()).cast("bigint").alias("n_crossed"))
            .withColumn("crossed_share", F.col("n_crossed") / F.col("n")))


def time_coverage(events: DataFrame) -> DataFrame:
    """First and last event time, span in seconds and hours, and event count."""
    return (events.groupBy("instrument_id")
            .agg(F.min("ts_ns").alias("start_ns"), F.max("ts_ns").alias("end_ns"),
                 F.count(F.lit(1)).cast("bigint").alias("events"))
            .withColumn("seconds", (F.col("end_ns") - F.col("start_ns")).cast("double") / 1e9)
            .withColumn("hours", F.col("seconds") / 3600.0)
            .select("instrument_id", "start_ns", "end_ns", "seconds", "hours", "events"))


def nonfinite_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, NaNs (not counted as NULL), +inf and -inf; one scan."""
    x = F.col("value")
    return _long(df, cols).groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(x.isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.isnan(x)).cast("bigint").alias("n_nan"),
        F.count_if(x == F.lit(float("inf"))).cast("bigint").alias("n_pos_inf"),
        F.count_if(x == F.lit(float("-inf"))).cast("bigint").alias("n_neg_inf"))


def _long(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into ``(column, value)`` rows, values cast to one type."""
    d = df.select(*[F.col(c).cast(value_type).alias(c) for c in cols])
    return d.unpivot([], list(cols), "column", "value")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max over non-NULL, non-NaN values."""
    long = _long(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = (exact_quantiles(long, ["column"], "value", (0.25, 0.5, 0.75), "v")
          .groupBy("column").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("v")))
    qs = qs.toDF("column", "q25", "q50", "q75")
    return moments.join(qs, "column", "left").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


# Values that one task tells apart at most, so that its memory does not grow with the table.
DISTINCT_TASK_VALUES = 1 << 21


def distinct_counts(df: DataFrame, cols: Sequence[str], value_type: str, n_rows: int) -> DataFrame:
    """Exact number of distinct non-NULL values per column of a table of ``n_rows`` rows.

    Each batch of rows sends every value once, so a frequent value does not pile up anywhere.
    The values are told apart after the shuffle, in as many tasks as their number asks for.
    """
    cols = list(cols)
    schema = T.StructType.fromDDL(f"column string, value {value_type}")
    arrow = to_arrow_schema(schema)

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(cols, batch.columns):
                values = column.unique().drop_null()
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(values)), values], schema=arrow)

    tasks = max(1, -(-n_rows * len(cols) // DISTINCT_TASK_VALUES))
    values = df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).mapInArrow(once, schema)
    return (values.repartition(tasks, "column", "value").groupBy("column", "value").agg(F.lit(1).alias("_one"))
            .groupBy("column").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct")))


def column_profile(df: DataFrame, distinct: bool = True) -> DataFrame:
    """Per column: type, NULLs, zeros, exact distinct count, and moments if numeric.

    Integer columns are profiled in a BIGINT long table and floating columns in
    a DOUBLE one, so large integers never collide when counted.  Distinct
    counts (:func:`distinct_counts`) shuffle the values, so ``distinct=False`` leaves them out and only tells in
    ``constant`` whether a column has at most one value.
    """
    fields = df.schema.fields
    groups = {
        "bigint": [f.name for f in fields if isinstance(f.dataType, _INTEGRAL)],
        "double": [f.name for f in fields if isinstance(f.dataType, (T.FloatType, T.DoubleType,
                                                                     T.DecimalType))],
        "string": [f.name for f in fields if not isinstance(f.dataType, _NUMERIC)],
    }
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)],
        "column string, data_type string, _pos int")
    n_rows = df.count() if distinct else 0
    parts = []
    for vtype, cols in groups.items():
        if not cols:
            continue
        long = _long(df, cols, vtype)
        v = F.col("value")
        numeric = vtype != "string"
        stats = long.groupBy("column").agg(
            F.count(F.lit(1)).cast("bigint").alias("_rows"),
            F.count(v).cast("bigint").alias("non_null"),
            (F.count_if(v == F.lit(0).cast(vtype)) if numeric else F.lit(0)).cast("bigint")
            .alias("n_zero"),
            (F.min(v).cast("double") if numeric else F.lit(None).cast("double")).alias("min"),
            (F.max(v).cast("double") if numeric else F.lit(None).cast("double")).alias("max"),
            F.min(v).eqNullSafe(F.max(v)).alias("constant"),
            (F.avg(v) if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.stddev_samp(v) if numeric else F.lit(None).cast("double")).alias("std"))
        if not distinct:
            parts.append(stats)
            continue
        parts.append(stats.join(distinct_counts(df, cols, vtype, n_rows), "column", "left"))
    prof = parts[0]
    for p in parts[1:]:
        prof = prof.unionByName(p)
    n = F.col("_rows")
    return (types.join(prof, "column").orderBy("_pos").select(
        "column", "data_type", "non_null", (n - F.col("non_null")).alias("n_null"),
        F.try_divide((n - F.col("non_null")).cast("double"), n.cast("double")).alias("null_share"),
        "n_zero", F.try_divide(F.col("n_zero").cast("double"), n.cast("double")).alias("zero_share"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct") if distinct else "constant",
        "min", "max", "mean", "std"))


def quality_flags(df: DataFrame, zero_pct: float = 90.0) -> DataFrame:
    """Flag columns with NULL or NaN, mostly zeros, one value, or infinities."""
    prof = column_profile(df, distinct=False)
    dbl = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if dbl:
        nf = nonfinite_counts(df, dbl).select(
            "column", (F.col("n_nan") > 0).alias("_nan"),
            ((F.col("n_pos_inf") + F.col("n_neg_inf")) > 0).alias("_inf"))
    else:
        nf = df.sparkSession.createDataFrame([], "column string, _nan boolean, _inf boolean")
    out = prof.join(nf, "column", "left").select(
        "column",
        ((F.col("n_null") > 0) | F.coalesce("_nan", F.lit(False))).alias("has_null"),
        (F.round(F.col("zero_share") * 100.0, 2) > zero_pct).alias("mostly_zero"),
        "constant",
        F.coalesce("_inf", F.lit(False)).alias("has_inf"))
    return out.withColumn("flagged", F.col("has_null") | F.coalesce("mostly_zero", F.lit(False))
                          | F.col("constant") | F.col("has_inf"))


def schema_report(df: DataFrame, depth: int = 3) -> DataFrame:
    """Column names, Spark types, 1-based positions, and whether every level is complete."""
    names = set(df.columns)
    complete = all(f"{s}_{k_}_{i}" in names for i in range(depth)
                   for s in ("bid", "ask") for k_ in ("px", "sz"))
    rows = [(f.name, f.dataType.simpleString(), i + 1, complete)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "column string, data_type string, position bigint, levels_complete boolean")


def size_audit(events: DataFrame) -> DataFrame:
    """Per instrument and size column: count, min, max, mean and zeros.

    Adds ``imbalance_0_raw``, the top-of-book imbalance in signed double
    arithmetic without the epsilon (NULL where both sizes are 0).
    """
    sizes = [f"{s}_sz_{k}" for k in LEVELS for s in ("bid", "ask")]
    bid, ask = F.col("bid_sz_0").cast("double"), F.col("ask_sz_0").cast("double")
    d = events.select("instrument_id", *[F.col(c).cast("double").alias(c) for c in sizes],
                      F.try_divide(bid - ask, bid + ask).alias("imbalance_0_raw"))
    long = d.unpivot(["instrument_id"], sizes + ["imbalance_0_raw"], "column", "value")
    v = F.col("value")
    return long.groupBy("instrument_id", "column").agg(
        F.count(v).cast("bigint").alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), F.count_if(v == 0).cast("bigint").alias("n_zero"))


def label_stats(sampled: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per instrument and label: labels present before the tail drop, then n, mean, std in bps."""
    valid = (sampled.unpivot(["instrument_id"], LABELS, "label", "value")
             .groupBy("instrument_id", "label").agg(F.count("value").cast("bigint").alias("n_valid")))
    after = (labelled.unpivot(["instrument_id"], LABELS, "label", "value")
             .groupBy("instrument_id", "label").agg(
                 F.count("value").cast("bigint").alias("n"),
                 (F.avg("value") * 10000.0).alias("mean_bps"),
                 (F.stddev_samp("value") * 10000.0).alias("std_bps")))
    return (valid.join(after, ["instrument_id", "label"], "left")
            .select("instrument_id", "label", "n_valid",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_bps", "std_bps"))


def sign_distribution(labelled: DataFrame) -> DataFrame:
    """Per instrument and label: zero, up and down counts and shares."""
    long = labelled.unpivot(["instrument_id"], LABELS, "label", "value")
    v = F.col("value")
    d = long.groupBy("instrument_id", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(v == 0).cast("bigint").alias("n_zero"),
        F.count_if(v > 0).cast("bigint").alias("n_up"),
        F.count_if(v < 0).cast("bigint").alias("n_down"))
    n = F.col("n").cast("double")
    return d.select("instrument_id", "label", "n", "n_zero", "n_up", "n_down",
                    (F.col("n_zero") / n).alias("zero_share"), (F.col("n_up") / n).alias("up_share"),
                    (F.col("n_down") / n).alias("down_share"),
                    F.coalesce(F.try_divide(F.col("n_up").cast("double"),
                                            (F.col("n_up") + F.col("n_down")).cast("double")),
                               F.lit(0.0)).alias("up_share_nonzero"))


def imbalance_response(features: DataFrame, threshold: float = 0.1,
                       label: str = "return_50ms") -> DataFrame:
    """Mean label after bid-heavy and ask-heavy books, and their correlation."""
    imb, y = F.col("imbalance_0"), F.col(label)
    return (features.groupBy("instrument_id").agg(
        F.count_if(imb > threshold).cast("bigint").alias("n_up"),
        F.count_if(imb < -threshold).cast("bigint").alias("n_down"),
        F.avg(F.when(imb > threshold, y)).alias("mean_up"),
        F.avg(F.when(imb < -threshold, y)).alias("mean_down"),
        pearson("imbalance_0", label).alias("correlation"))
        .withColumn("inverted", ~(F.col("mean_up") > F.col("mean_down")))
        .select("instrument_id", "n_up", "n_down", "mean_up", "mean_down", "inverted",
                "correlation"))


def correlation_matrix(features: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every feature pair ``a`` before ``b``, per instrument, long form.

    NULL if either is constant.  One pass over the rows; the correlations are read off
    each instrument's cross products on the executors.
    """
    cols = list(cols)

    def pairs(found: dict[None, Moments]) -> Iterator[tuple]:
        corr = correlations(found[None])
        for i, j in zip(*np.triu_indices(len(cols), 1)):
            yield cols[i], cols[j], None if np.isnan(corr[i, j]) else float(corr[i, j])

    return per_group(moments(features, ["instrument_id"], cols), ["instrument_id"], None,
                     "feature_a string, feature_b string, corr double", pairs)


def feature_screening(features: DataFrame, labels: Sequence[str] = LABELS, threshold: float = 0.90) -> DataFrame:
    """Features ranked by their signed correlation with each label, per instrument.

    The strongest positive one comes first and the strongest negative one last; constant
    features follow.  ``n_collinear`` counts the other features that nearly duplicate one.
    """
    p = len(FEATURES)

    def rank(found: dict[None, Moments]) -> Iterator[tuple]:
        corr = correlations(found[None])
        alike = (np.abs(corr[:p, :p]) > threshold).sum(axis=1) - (np.abs(np.diag(corr)[:p]) > threshold)
        for k, label in enumerate(labels):
            own = corr[:p, p + k]
            order = sorted(range(p), key=lambda i: (np.isnan(own[i]), -np.nan_to_num(own[i]), FEATURES[i]))
            for place, i in enumerate(order, 1):
                yield (label, FEATURES[i], feature_group(FEATURES[i]), None if np.isnan(own[i]) else float(own[i]),
                       place, int(alike[i]))

    return per_group(moments(features, ["instrument_id"], [*FEATURES, *labels]), ["instrument_id"], None,
                     "label string, feature string, feature_group string, corr double, signed_rank long, "
                     "n_collinear long", rank)


def collinear_pairs(corr: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Pairs with ``|corr| > threshold``; NULL correlations never qualify."""
    return corr.filter(F.abs("corr") > threshold)


def target_correlations(features: DataFrame, target: str = "return_200ms", k: int = 20,
                        cols: Sequence[str] = FEATURES) -> DataFrame:
    """Features ranked by ``|corr|`` with the target per instrument; ties by manifest order."""
    wide = features.groupBy("instrument_id").agg(
        *[pearson(c, target).alias(c) for c in cols])
    long = wide.unpivot(["instrument_id"], list(cols), "feature", "corr")
    pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(manifest_position(c)))])
    w = Window.partitionBy("instrument_id").orderBy(
        F.abs("corr").desc_nulls_last(), pos[F.col("feature")].asc())
    return (long.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k).select("instrument_id", "rank", "feature", "corr"))


def feed_quality_by_day(events: DataFrame) -> DataFrame:
    """Per instrument and UTC day: order breaks, crossed rows, spread range, coverage."""
    d = events.withColumn("day", utc_day())
    steps = backward_steps(d, ["instrument_id", "day"], ["spread", "bid_px_0", "ask_px_0"])
    return (steps.groupBy("instrument_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if("_back").cast("bigint").alias("n_backward"),
        F.count_if(is_crossed()).cast("bigint").alias("n_crossed"),
        F.min("spread").alias("min_spread"), F.max("spread").alias("max_spread"),
        F.min("ts_ns").alias("start_ns"), F.max("ts_ns").alias("end_ns")))


def features_by_sql(labelled: DataFrame, instruments: DataFrame) -> DataFrame:
    """The feature table from one plain SQL statement over labelled snapshots.

    It states the 30 formulas a second time and shares nothing with the feature builders.
    Its windows take each instrument whole, so it suits checks, not daily production.
    """
    statement = FEATURE_LAYERS_SQL.lstrip(", ").replace("FROM labelled l JOIN instruments i", "FROM {labelled} l JOIN {instruments} i")
    return labelled.sparkSession.sql("WITH " + statement + " SELECT * FROM ftable", labelled=labelled, instruments=instruments)


def compare_feature_tables(table: DataFrame, by_sql: DataFrame) -> DataFrame:
    """Per instrument and feature: rows on both sides or one, and values that differ.

    Rows match by ``seq``.  Values differ if they are further apart than
    ``1e-12 + 1e-6 * |SQL value|``; equal infinities agree.
    """
    pack = lambda df, name: df.select("seq", F.col("instrument_id").alias(f"id_{name}"), F.struct(*FEATURES).alias(name))
    both = pack(table, "a").join(pack(by_sql, "b"), "seq", "full").withColumn("instrument_id", F.coalesce("id_a", "id_b"))

    def counts(feature: str):
        a, b = F.col("a")[feature], F.col("b")[feature]
        apart = ~a.eqNullSafe(b) & ~F.coalesce(F.abs(a - b) <= F.lit(1e-12) + F.abs(b) * 1e-6, F.lit(False))
        return F.struct(F.lit(feature).alias("feature"),
                        F.count_if(F.col("id_a").isNotNull() & F.col("id_b").isNotNull() & apart).alias("n_different"),
                        F.max(F.abs(b)).alias("max_abs"))

    found = both.groupBy("instrument_id").agg(
        F.count_if(F.col("id_a").isNotNull() & F.col("id_b").isNotNull()).alias("n_matched"),
        F.count_if(F.col("id_b").isNull()).alias("n_only_table"), F.count_if(F.col("id_a").isNull()).alias("n_only_sql"),
        F.array(*[counts(f) for f in FEATURES]).alias("f"))
    return found.withColumn("f", F.explode("f")).select(
        "instrument_id", "f.feature", "n_matched", "n_only_table", "n_only_sql", "f.n_different", "f.max_abs")


# ---- The same reports in plain SQL over the stored tables (used as tests) ----

SPREAD_QUANTILES_SQL = """
WITH a AS (
  SELECT instrument_id,
         quantile_cont(spread, [0.001, 0.01, 0.5, 0.99, 0.999]::DOUBLE[]) AS v
  FROM book_events WHERE bid_px_0 < ask_px_0 GROUP BY instrument_id
)
SELECT instrument_id, ([0.001, 0.01, 0.5, 0.99, 0.999]::DOUBLE[])[i] AS q,
       CAST(v[i] AS DOUBLE) AS spread_q
FROM a, range(1, 6) t(i)
"""

PRICE_RANGES_SQL = """
SELECT instrument_id, count(*) AS n, min(spread) AS min_spread, max(spread) AS max_spread,
       min(mid_price) AS min_mid_price, max(mid_price) AS max_mid_price
FROM book_events GROUP BY instrument_id
"""

CHECK_MONOTONIC_SQL = """
WITH s AS (
  SELECT instrument_id,
         ts_ns < lag(ts_ns) OVER (PARTITION BY instrument_id ORDER BY seq) AS back
  FROM book_events
)
SELECT instrument_id, count(*) AS n, count(*) FILTER (WHERE back) AS n_backward,
       count(*) FILTER (WHERE back) = 0 AS monotonic
FROM s GROUP BY instrument_id
"""

COUNT_CROSSED_SQL = """
SELECT instrument_id, count(*) AS n,
       count(*) FILTER (WHERE bid_px_0 >= ask_px_0) AS n_crossed,
       count(*) FILTER (WHERE bid_px_0 >= ask_px_0) / count(*) AS crossed_share
FROM book_events GROUP BY instrument_id
"""

TIME_COVERAGE_SQL = """
SELECT instrument_id, min(ts_ns) AS start_ns, max(ts_ns) AS end_ns,
       CAST(max(ts_ns) - min(ts_ns) AS DOUBLE) / 1e9 AS seconds,
       CAST(max(ts_ns) - min(ts_ns) AS DOUBLE) / 1e9 / 3600 AS hours,
       count(*) AS events
FROM book_events GROUP BY instrument_id
"""

NONFINITE_COUNTS_SQL = """
SELECT 'y' AS "column", count(*) AS n, count(*) FILTER (WHERE y IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(y)) AS n_nan,
       count(*) FILTER (WHERE y = 'inf'::DOUBLE) AS n_pos_inf,
       count(*) FILTER (WHERE y = '-inf'::DOUBLE) AS n_neg_inf
FROM signal_scores
UNION ALL
SELECT 'p', count(*), count(*) FILTER (WHERE p IS NULL), count(*) FILTER (WHERE isnan(p)),
       count(*) FILTER (WHERE p = 'inf'::DOUBLE), count(*) FILTER (WHERE p = '-inf'::DOUBLE)
FROM signal_scores
"""

DESCRIBE_COLUMNS_SQL = """
WITH v AS (
  SELECT 'y' AS "column", y AS x FROM signal_scores WHERE y IS NOT NULL AND NOT isnan(y)
  UNION ALL
  SELECT 'p', p FROM signal_scores WHERE p IS NOT NULL AND NOT isnan(p)
)
SELECT "column", count(*) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY "column"
"""

SIZE_AUDIT_SQL = """
WITH v AS (
  SELECT instrument_id, 'bid_sz_0' AS "column", CAST(bid_sz_0 AS DOUBLE) AS x FROM book_events
  UNION ALL SELECT instrument_id, 'ask_sz_0', CAST(ask_sz_0 AS DOUBLE) FROM book_events
  UNION ALL SELECT instrument_id, 'bid_sz_1', CAST(bid_sz_1 AS DOUBLE) FROM book_events
  UNION ALL SELECT instrument_id, 'ask_sz_1', CAST(ask_sz_1 AS DOUBLE) FROM book_events
  UNION ALL SELECT instrument_id, 'bid_sz_2', CAST(bid_sz_2 AS DOUBLE) FROM book_events
  UNION ALL SELECT instrument_id, 'ask_sz_2', CAST(ask_sz_2 AS DOUBLE) FROM book_events
  UNION ALL SELECT instrument_id, 'imbalance_0_raw',
         CASE WHEN CAST(bid_sz_0 AS DOUBLE) + ask_sz_0 <> 0
              THEN (CAST(bid_sz_0 AS DOUBLE) - ask_sz_0) / (CAST(bid_sz_0 AS DOUBLE) + ask_sz_0) END
  FROM book_events
)
SELECT instrument_id, "column", count(x) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean,
       count(*) FILTER (WHERE x = 0) AS n_zero
FROM v GROUP BY instrument_id, "column"
"""

FEED_QUALITY_BY_DAY_SQL = """
WITH e AS (
  SELECT instrument_id, seq, ts_ns, levels[1].bid_px AS b, levels[1].ask_px AS a,
         CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day
  FROM feed_records WHERE rtype = 'mbp-10' AND len(levels) >= 3
), g AS (
  SELECT instrument_id, day, ts_ns,
         CASE WHEN a::HUGEINT - b BETWEEN -9223372036854775808 AND 9223372036854775807
              THEN CAST(a::HUGEINT - b AS BIGINT) END AS spread,
         b >= a AS crossed,
         ts_ns < lag(ts_ns) OVER (PARTITION BY instrument_id, day ORDER BY seq) AS back
  FROM e
)
SELECT instrument_id, day, count(*) AS n, count(*) FILTER (WHERE back) AS n_backward,
       count(*) FILTER (WHERE crossed) AS n_crossed, min(spread) AS min_spread,
       max(spread) AS max_spread, min(ts_ns) AS start_ns, max(ts_ns) AS end_ns
FROM g GROUP BY instrument_id, day
"""
