"""Signal validation over scored rows ``(run_id, instrument_id, ts_ns, seq, split, y, p)``.

The reports need no model: any table of realised returns ``y`` and
predictions ``p`` can be judged.  "Scored rows" are the rows of one split
whose ``y`` and ``p`` are both present and not NaN, each ``(run_id, seq)``
once.  bps means times 10,000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.normal import norm_ppf
from tickframe.functions.stats import exact_quantiles, histogram, pearson, r2_score, spearman
from tickframe.operators.book import utc_day
from tickframe.operators.ordered import (add_position, add_row_index, chunk_window, chunked,
                                         own_rows, value_blocks)
from tickframe.operators.sampling import hash_key
from tickframe.sources.tables import stored

BPS = 10000.0
RUN = ["run_id"]

# Grading thresholds; comparisons are strict and the first match wins.
R2_GRADES = [(0.02, "very strong"), (0.01, "meaningful"), (0.005, "modest")]
DIRECTION_GRADES = [(0.55, "strong"), (0.52, "meaningful"), (0.50, "slight")]


def scored_rows(scores: DataFrame, split: str | None = "test") -> DataFrame:
    """Rows of ``split`` with usable ``y`` and ``p``, one per ``(run_id, seq)``."""
    d = scores if split is None else scores.filter(F.col("split") == F.lit(split))
    d = d.filter(F.col("y").isNotNull() & F.col("p").isNotNull()
                 & ~F.isnan("y") & ~F.isnan("p"))
    return d.dropDuplicates(["run_id", "seq"])


def regression_metrics(scored: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """n, R², MAE and RMSE in bps, Pearson correlation and share of zero labels."""
    err = F.col("y") - F.col("p")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        r2_score("y", "p").alias("r2"),
        (F.avg(F.abs(err)) * BPS).alias("mae_bps"),
        (F.sqrt(F.avg(err * err)) * BPS).alias("rmse_bps"),
        pearson("y", "p").alias("correlation"),
        (F.count_if(F.col("y") == 0) / F.count(F.lit(1))).alias("pct_zeros"))


def direction_accuracy(scored: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Share of rows whose predicted sign matches the realised sign; and over moves only."""
    same = F.signum("y") == F.signum("p")
    nz = F.col("y") != 0
    return (scored.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(nz).cast("bigint").alias("n_nonzero"),
        (F.count_if(same) / F.count(F.lit(1))).alias("acc_all"),
        F.try_divide(F.count_if(same & nz).cast("double"), F.count_if(nz).cast("double"))
        .alias("acc_nonzero")))


def dead_zone_accuracy(scored: DataFrame, dead_zone_bps: float = 0.5,
                       by: Sequence[str] = RUN) -> DataFrame:
    """Direction accuracy over moves beyond the dead zone, overall, up and down."""
    move = F.abs(F.col("y")) * BPS > dead_zone_bps
    same = F.signum("y") == F.signum("p")
    up, down = move & (F.col("y") > 0), move & (F.col("y") < 0)

    def share(num: Column, den: Column) -> Column:
        return F.try_divide(F.count_if(num).cast("double"), F.count_if(den).cast("double"))

    return (scored.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(move).cast("bigint").alias("n_moves"),
        share(move & same, move).alias("acc_all"),
        share(up & same, up).alias("acc_up"),
        share(down & same, down).alias("acc_down"))
        .withColumn("move_share", F.col("n_moves") / F.col("n"))
        .select(*by, "n", "n_moves", "move_share", "acc_all", "acc_up", "acc_down"))


def information_coefficient(scored: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Spearman rank correlation of ``y`` and ``p`` with average ranks for ties."""
    n = scored.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return n.join(spearman(scored, by, "y", "p"), list(by)).select(*by, "n", "ic")


def daily_metrics(scored: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per run and UTC day with more than ``min_rows`` rows: n, ic and R²."""
    d = scored.withColumn("day", utc_day())
    by = ["run_id", "day"]
    fit = (d.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                              r2_score("y", "p").alias("r2"))
           .filter(F.col("n") > min_rows))
    kept = d.join(fit.select(*by), by, "left_semi")
    return fit.join(spearman(kept, by, "y", "p"), by).select(*by, "n", "ic", "r2")


def ic_stability(daily: DataFrame) -> DataFrame:
    """Mean, population std, extremes, t-statistic and positive share of daily ic."""
    d = daily.filter(F.col("ic").isNotNull())
    return (d.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.avg("ic").alias("ic_mean"), F.stddev_pop("ic").alias("ic_std"),
        F.min("ic").alias("ic_min"), F.max("ic").alias("ic_max"),
        F.count_if(F.col("ic") > 0).cast("bigint").alias("positive_days"),
        F.avg("r2").alias("mean_r2"))
        .withColumn("t_stat", F.when(F.col("ic_std") != 0, F.col("ic_mean")
                                     / (F.col("ic_std") / F.sqrt(F.col("n_days")))))
        .withColumn("positive_share", F.col("positive_days") / F.col("n_days"))
        .select("run_id", "n_days", "ic_mean", "ic_std", "ic_min", "ic_max", "t_stat",
                "positive_days", "positive_share", "mean_r2"))


def trading_days(scores: DataFrame) -> DataFrame:
    """Time unit judged from the largest absolute time, then distinct UTC dates per run."""
    unit = (scores.groupBy("run_id").agg(F.max(F.abs("ts_ns")).alias("_m"))
            .withColumn("unit", F.when(F.col("_m") >= 1e17, "ns").when(F.col("_m") >= 1e14, "us")
                        .when(F.col("_m") >= 1e11, "ms").otherwise("s"))
            .withColumn("_per_day", F.when(F.col("unit") == "ns", F.lit(86_400_000_000_000))
                        .when(F.col("unit") == "us", F.lit(86_400_000_000))
                        .when(F.col("unit") == "ms", F.lit(86_400_000))
                        .otherwise(F.lit(86_400)).cast("bigint")))
    t = F.col("ts_ns")
    day = F.expr("date_from_unix_date(cast((ts_ns - pmod(ts_ns, _per_day)) div _per_day as int))")
    d = scores.select("run_id", t).join(unit.select("run_id", "unit", "_per_day"), "run_id")
    dates = d.select("run_id", "unit", day.alias("day")).distinct()
    return dates.groupBy("run_id", "unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def prediction_moments(scored: DataFrame) -> DataFrame:
    """Mean and population std of ``p`` and ``y`` in bps."""
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col("p") * BPS).alias("mean_p_bps"), F.stddev_pop(F.col("p") * BPS).alias("std_p_bps"),
        F.avg(F.col("y") * BPS).alias("mean_y_bps"), F.stddev_pop(F.col("y") * BPS).alias("std_y_bps"))


CALIBRATION_QS = (0.01, 0.05, 0.10, 0.90, 0.95, 0.99)


def calibration_quantiles(scored: DataFrame, qs: Sequence[float] = CALIBRATION_QS) -> DataFrame:
    """Exact quantiles of ``p`` and ``y`` in bps per run."""
    d = scored.select("run_id", (F.col("p") * BPS).alias("p_bps"), (F.col("y") * BPS).alias("y_bps"))
    qp = exact_quantiles(d, RUN, "p_bps", qs, "p_bps")
    qy = exact_quantiles(d, RUN, "y_bps", qs, "y_bps")
    return qp.join(qy, ["run_id", "q"]).select("run_id", "q", "p_bps", "y_bps")


LATENCIES_MS = (0, 10, 20, 50, 100, 200)


def latency_decay(scored: DataFrame, latencies_ms: Sequence[int] = LATENCIES_MS,
                  step_ms: int = 200) -> DataFrame:
    """Quality when the signal arrives late: ``y`` paired with ``p`` shifted back.

    ``shift = latency // step_ms`` rows within each run and instrument in time
    order; one lag per distinct shift over chunked windows.
    """
    shifts = {lat: lat // step_ms for lat in latencies_ms}
    ks = sorted(set(shifts.values()))
    by = ["run_id", "instrument_id"]
    d = add_row_index(scored.select(*by, "seq", "ts_ns", "y", "p"), by)
    d = chunked(d, before=max(ks), after=0)
    w = chunk_window(by)
    d = own_rows(d.withColumns({f"_p{k}": F.lag("p", k).over(w) if k else F.col("p") for k in ks}))
    lat = F.explode(F.array(*[F.struct(F.lit(int(a)).cast("bigint").alias("latency_ms"),
                                       F.lit(int(s)).cast("bigint").alias("shift"),
                                       F.col(f"_p{s}").alias("pl")) for a, s in shifts.items()]))
    pairs = (d.select("run_id", "y", lat.alias("_l"))
             .select("run_id", "y", "_l.latency_ms", "_l.shift", F.col("_l.pl").alias("p"))
             .filter(F.col("p").isNotNull()))
    n_run = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("_nrun"))
    by2 = ["run_id", "latency_ms", "shift"]
    fit = pairs.groupBy(*by2).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                  r2_score("y", "p").alias("r2"),
                                  pearson("y", "p").alias("correlation"))
    ic = spearman(pairs, by2, "y", "p")
    return (fit.join(ic, by2).join(n_run, "run_id").filter(F.col("shift") < F.col("_nrun"))
            .select("run_id", "latency_ms", "shift", "n", "r2", "ic", "correlation"))


def threshold_pnl(scored: DataFrame, threshold_bps: float = 2.0, cost_bps: float = 0.5) -> DataFrame:
    """One unit long or short whenever ``p`` clears the threshold; net P&L per trade."""
    pb = F.col("p") * BPS
    pos = F.when(pb > threshold_bps, 1.0).when(pb < -threshold_bps, -1.0)
    d = scored.withColumn("_pnl", pos * F.col("y") * BPS - F.lit(cost_bps)).withColumn("day", utc_day())
    pnl = F.col("_pnl")
    return (d.groupBy("run_id").agg(
        F.count(pnl).cast("bigint").alias("n_trades"),
        F.count_distinct("day").cast("bigint").alias("n_days"),
        F.try_divide(F.count_if(pnl > 0).cast("double"), F.count(pnl).cast("double")).alias("win_rate"),
        F.avg(pnl).alias("mean_pnl_bps"), F.stddev_pop(pnl).alias("std_pnl_bps"),
        F.sum(pnl).alias("total_pnl_bps"))
        .withColumn("trades_per_day", F.col("n_trades") / F.col("n_days"))
        .select("run_id", "n_trades", "n_days", "trades_per_day", "win_rate", "mean_pnl_bps",
                "std_pnl_bps", "total_pnl_bps"))


def scatter_sample(scored: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows per run in seeded-hash order (a per-run top-k).

    Rows are first counted per run and leading 16 bits of the hash.  Only the ranges that
    hold the first ``n`` rows go on to be ranked, so no task sorts a whole run.
    """
    hashed = (scored.withColumn("_h", hash_key(seed, "run_id", "seq"))
              .withColumn("_range", F.shiftright("_h", 48)))
    earlier = Window.partitionBy("run_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (hashed.groupBy("run_id", "_range").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
              .filter(F.col("_before") < n)
              .select(F.col("run_id").alias("_run"), F.col("_range").alias("_wanted")))
    w = Window.partitionBy("run_id").orderBy("_h", "seq")
    return (hashed.join(wanted, F.col("run_id").eqNullSafe(F.col("_run"))
                        & (F.col("_range") == F.col("_wanted")), "left_semi")
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .select("run_id", "seq", (F.col("y") * BPS).alias("y_bps"),
                    (F.col("p") * BPS).alias("p_bps")))


def residual_histogram(scored: DataFrame, bins: int = 100) -> DataFrame:
    """100 equal-width bins of ``(y - p)`` in bps per run."""
    d = scored.select("run_id", ((F.col("y") - F.col("p")) * BPS).alias("v"))
    return histogram(d, RUN, "v", bins)


def return_histograms(scored: DataFrame, bins: int = 100) -> DataFrame:
    """Histograms of ``p``, ``y`` and ``|p|`` in bps, each on its own range."""
    d = scored.select("run_id", (F.col("p") * BPS).alias("p"), (F.col("y") * BPS).alias("y"),
                      (F.abs("p") * BPS).alias("abs_p"))
    long = d.unpivot(["run_id"], ["p", "y", "abs_p"], "series", "v")
    return histogram(long, ["run_id", "series"], "v", bins).select(
        "run_id", "series", "bin", "lo", "hi", "count")


def residual_qq(scored: DataFrame) -> DataFrame:
    """Sorted residuals in bps against normal quantiles at Filliben's positions."""
    d = scored.select("run_id", "seq", ((F.col("y") - F.col("p")) * BPS).alias("residual_bps"))
    d = value_blocks(d, RUN, ["residual_bps", "seq"])
    d = add_position(d, RUN, ["residual_bps", "seq"], F.col("_vb"), "_i").drop("_vb")
    n = d.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    i = F.col("_i") + 1
    nn = F.col("_n").cast("double")
    m_last = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    m = (F.when(i == F.col("_n"), m_last).when(i == 1, F.lit(1.0) - m_last)
         .otherwise((i - F.lit(0.3175)) / (nn + F.lit(0.365))))
    q = (d.join(n, "run_id").withColumn("theoretical", norm_ppf(m))
         .select("run_id", i.cast("bigint").alias("i"), "residual_bps", "theoretical"))
    line = q.groupBy("run_id").agg(F.regr_slope("residual_bps", "theoretical").alias("slope"),
                                   F.regr_intercept("residual_bps", "theoretical").alias("intercept"))
    return q.join(line, "run_id")


STRENGTH_EDGES = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)


def ic_by_strength(scored: DataFrame, edges: Sequence[float] = STRENGTH_EDGES,
                   min_rows: int = 10) -> DataFrame:
    """IC within quantile bands of ``|p|``; band ``b`` is ``[edge_b, edge_b+1)``."""
    d = scored.withColumn("_s", F.abs("p"))
    q = exact_quantiles(d, RUN, "_s", edges, "_e")
    wide = q.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("q", "_e"))).alias("_edges"))
    # One row of band edges per run, stored so that the bands, counts and ranks
    # below do not each repeat the quantile plan.
    wide = stored(wide, "band_edges")
    nb = len(edges) - 1
    band = F.lit(None).cast("bigint")
    for b in range(nb, 0, -1):
        lo, hi = F.col("_edges")[b - 1]["_e"], F.col("_edges")[b]["_e"]
        band = F.when((F.col("_s") >= lo) & (F.col("_s") < hi), F.lit(b).cast("bigint")).otherwise(band)
    banded = d.join(wide, "run_id").withColumn("band", band).filter(F.col("band").isNotNull())
    banded = (banded.withColumn("lo", F.col("_edges")[F.col("band") - 1]["_e"])
              .withColumn("hi", F.col("_edges")[F.col("band")]["_e"]))
    by = ["run_id", "band"]
    n = (banded.groupBy(*by, "lo", "hi").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
         .filter(F.col("n") > min_rows))
    kept = banded.join(n.select(*by), by, "left_semi")
    return n.join(spearman(kept, by, "y", "p"), by).select("run_id", "band", "lo", "hi", "n", "ic")


def sorted_cumulative_return(scored: DataFrame) -> DataFrame:
    """Running sum of ``y`` in bps with rows in rising ``p`` (ties by seq)."""
    d = scored.select("run_id", "seq", "p", (F.col("y") * BPS).alias("_yb"))
    d = value_blocks(d, RUN, ["p", "seq"])
    d = add_position(d, RUN, ["p", "seq"], F.col("_vb"), "_pos", running={"cum_y_bps": "_yb"})
    return d.select("run_id", "seq", (F.col("_pos") + 1).cast("bigint").alias("position"),
                    (F.col("p") * BPS).alias("p_bps"), "cum_y_bps")


def validation_tables(scored: DataFrame) -> DataFrame:
    """Every table of this module in one long form: (run_id, table_name, day, point, metric, value).

    ``day`` is set for daily metrics.  ``point`` is the quantile, delay in milliseconds or
    band of the tables that have one.
    """
    daily = stored(daily_metrics(scored), "daily_metrics")
    tables = {
        "regression_metrics": (regression_metrics(scored), None),
        "information_coefficient": (information_coefficient(scored), None),
        "direction_accuracy": (direction_accuracy(scored), None),
        "dead_zone_accuracy": (dead_zone_accuracy(scored), None),
        "daily_metrics": (daily, None),
        "ic_stability": (ic_stability(daily), None),
        "prediction_moments": (prediction_moments(scored), None),
        "calibration_quantiles": (calibration_quantiles(scored), "q"),
        "latency_decay": (latency_decay(scored), "latency_ms"),
        "threshold_pnl": (threshold_pnl(scored), None),
        "ic_by_strength": (ic_by_strength(scored), "band"),
    }
    out = None
    for name, (table, point) in tables.items():
        metrics = [c for c in table.columns if c not in ("run_id", "day", point)]
        place = [F.col("day") if "day" in table.columns else F.lit(None).cast("date").alias("day"),
                 (F.col(point) if point else F.lit(None)).cast("double").alias("point")]
        wide = table.select("run_id", F.lit(name).alias("table_name"), *place, *[F.col(c).cast("double") for c in metrics])
        long = wide.unpivot(["run_id", "table_name", "day", "point"], metrics, "metric", "value")
        out = long if out is None else out.unionByName(long)
    return out


def _grade(x: Column, grades: list[tuple[float, str]], default: str) -> Column:
    out = None
    for t, g in grades:
        out = F.when(x > t, g) if out is None else out.when(x > t, g)
    return out.otherwise(default)


def signal_report(scored: DataFrame) -> DataFrame:
    """One graded row per run: fit, ic, direction beyond the dead zone, stability, P&L."""
    fit = regression_metrics(scored).select("run_id", "n", "r2")
    ic = information_coefficient(scored).select("run_id", "ic")
    dz = dead_zone_accuracy(scored).select("run_id", F.col("acc_all").alias("dead_zone_accuracy"))
    st = ic_stability(daily_metrics(scored)).select(
        "run_id", "ic_mean", "ic_std", F.col("positive_share").alias("positive_day_share"))
    pnl = threshold_pnl(scored).select("run_id", "mean_pnl_bps")
    d = (fit.join(ic, "run_id", "left").join(dz, "run_id", "left").join(st, "run_id", "left")
         .join(pnl, "run_id", "left"))
    share, std = F.col("positive_day_share"), F.col("ic_std")
    stability = (F.when((share > 0.7) & (std < 0.1), "excellent")
                 .when((share > 0.6) & (std < 0.15), "good").when(share > 0.5, "moderate")
                 .otherwise("poor"))
    econ = F.when(F.col("mean_pnl_bps") > 0.5, "positive").when(F.col("mean_pnl_bps") > 0, "marginal") \
        .otherwise("negative")
    r2, icc = F.col("r2"), F.col("ic")
    overall = (F.when((r2 > 0.015) & (icc > 0.05), "strong")
               .when((r2 > 0.008) & (icc > 0.03), "meaningful").when(r2 > 0.003, "modest")
               .otherwise("insufficient"))
    return d.select("run_id", "n", "r2", "ic", "dead_zone_accuracy", "ic_mean", "ic_std",
                    "positive_day_share", "mean_pnl_bps",
                    _grade(r2, R2_GRADES, "weak").alias("r2_grade"),
                    stability.alias("stability_grade"),
                    _grade(F.col("dead_zone_accuracy"), DIRECTION_GRADES, "no edge")
                    .alias("direction_grade"),
                    econ.alias("economics_grade"), overall.alias("overall_grade"))


def split_metrics(scored_all: DataFrame) -> DataFrame:
    """Regression and direction metrics per run and split, in long form."""
    by = ["run_id", "split"]
    reg = regression_metrics(scored_all, by)
    acc = direction_accuracy(scored_all, by).select(
        *by, F.col("acc_all").alias("direction_acc_all"),
        F.col("acc_nonzero").alias("direction_acc_nonzero"))
    return reg.join(acc, by)


def run_record(scores: DataFrame, run_log: DataFrame) -> DataFrame:
    """One wide record per scored run: sizes and metrics of every split, plus its log entry."""
    scored = scored_rows(scores, None)
    m = split_metrics(scored)
    metrics = ["r2", "mae_bps", "rmse_bps", "direction_acc_all", "direction_acc_nonzero",
               "correlation", "pct_zeros"]
    splits = ["train", "val", "test"]
    wide = m.groupBy("run_id").pivot("split", splits).agg(
        F.first("n").alias("n"), *[F.first(c).alias(c) for c in metrics])
    runs = scores.select("run_id").distinct()
    log = run_log.select("run_id", "phase", "model", "horizon").dropDuplicates(["run_id"])
    out = runs.join(wide, "run_id", "left").join(log, "run_id", "left")
    cols = [F.col("run_id"), "phase", "model", "horizon"]
    cols += [F.coalesce(F.col(f"{s}_n"), F.lit(0)).cast("bigint").alias(f"n_{s}") for s in splits]
    cols += [F.col(f"{s}_{c}").alias(f"{s}_{c}") for s in splits for c in metrics]
    return out.select(*cols)


# ---- The same reports in plain SQL over signal_scores (used as tests) ----

SCORED_ROWS_SQL = """
scored AS (
  SELECT DISTINCT ON (run_id, seq) *
  FROM signal_scores
  WHERE split = 'test' AND y IS NOT NULL AND p IS NOT NULL AND NOT isnan(y) AND NOT isnan(p)
)"""

REGRESSION_METRICS_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT run_id, count(*) AS n,
       CASE WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       avg(abs(y - p)) * 10000 AS mae_bps, sqrt(avg((y - p) * (y - p))) * 10000 AS rmse_bps,
       CASE WHEN stddev_pop(y) = 0 OR stddev_pop(p) = 0 THEN NULL
            ELSE covar_pop(y, p) / (stddev_pop(y) * stddev_pop(p)) END AS correlation,
       count(*) FILTER (WHERE y = 0) / count(*) AS pct_zeros
FROM scored GROUP BY run_id
"""

DIRECTION_ACCURACY_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE y <> 0) AS n_nonzero,
       count(*) FILTER (WHERE sign(y) = sign(p)) / count(*) AS acc_all,
       CASE WHEN count(*) FILTER (WHERE y <> 0) > 0
            THEN count(*) FILTER (WHERE y <> 0 AND sign(y) = sign(p))
                 / count(*) FILTER (WHERE y <> 0) END AS acc_nonzero
FROM scored GROUP BY run_id
"""

DEAD_ZONE_ACCURACY_SQL = "WITH" + SCORED_ROWS_SQL + """, m AS (
  SELECT *, abs(y) * 10000 > 0.5 AS mv, sign(y) = sign(p) AS ok FROM scored
)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE mv) AS n_moves,
       count(*) FILTER (WHERE mv) / count(*) AS move_share,
       CASE WHEN count(*) FILTER (WHERE mv) > 0
            THEN count(*) FILTER (WHERE mv AND ok) / count(*) FILTER (WHERE mv) END AS acc_all,
       CASE WHEN count(*) FILTER (WHERE mv AND y > 0) > 0
            THEN count(*) FILTER (WHERE mv AND y > 0 AND ok) / count(*) FILTER (WHERE mv AND y > 0)
            END AS acc_up,
       CASE WHEN count(*) FILTER (WHERE mv AND y < 0) > 0
            THEN count(*) FILTER (WHERE mv AND y < 0 AND ok) / count(*) FILTER (WHERE mv AND y < 0)
            END AS acc_down
FROM m GROUP BY run_id
"""

_RANKED = """, ranked AS (
  SELECT *,
         rank() OVER (PARTITION BY {g} ORDER BY y)
           + (count(*) OVER (PARTITION BY {g}, y) - 1) / 2.0 AS ry,
         rank() OVER (PARTITION BY {g} ORDER BY p)
           + (count(*) OVER (PARTITION BY {g}, p) - 1) / 2.0 AS rp
  FROM {src}
)"""

_IC = """CASE WHEN stddev_pop(ry) = 0 OR stddev_pop(rp) = 0 THEN NULL
            ELSE covar_pop(ry, rp) / (stddev_pop(ry) * stddev_pop(rp)) END"""

_R2 = """CASE WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END"""

INFORMATION_COEFFICIENT_SQL = ("WITH" + SCORED_ROWS_SQL + _RANKED.format(g="run_id", src="scored")
                               + f"\nSELECT run_id, count(*) AS n, {_IC} AS ic FROM ranked GROUP BY run_id\n")

_DAILY = ("WITH" + SCORED_ROWS_SQL + """, d AS (
  SELECT *, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day FROM scored
), big AS (
  SELECT * FROM d WHERE (run_id, day) IN (
    SELECT (run_id, day) FROM d GROUP BY run_id, day HAVING count(*) > 10)
)""" + _RANKED.format(g="run_id, day", src="big") + f""", daily AS (
  SELECT run_id, day, count(*) AS n, {_IC} AS ic, {_R2} AS r2 FROM ranked GROUP BY run_id, day
)""")

DAILY_METRICS_SQL = _DAILY + "\nSELECT * FROM daily\n"

IC_STABILITY_SQL = _DAILY + """
SELECT run_id, count(*) AS n_days, avg(ic) AS ic_mean, stddev_pop(ic) AS ic_std,
       min(ic) AS ic_min, max(ic) AS ic_max,
       CASE WHEN stddev_pop(ic) <> 0 THEN avg(ic) / (stddev_pop(ic) / sqrt(count(*))) END AS t_stat,
       count(*) FILTER (WHERE ic > 0) AS positive_days,
       count(*) FILTER (WHERE ic > 0) / count(*) AS positive_share, avg(r2) AS mean_r2
FROM daily WHERE ic IS NOT NULL GROUP BY run_id
"""

TRADING_DAYS_SQL = """
WITH u AS (
  SELECT run_id,
         CASE WHEN max(abs(ts_ns)) >= 1e17 THEN 'ns' WHEN max(abs(ts_ns)) >= 1e14 THEN 'us'
              WHEN max(abs(ts_ns)) >= 1e11 THEN 'ms' ELSE 's' END AS unit
  FROM signal_scores GROUP BY run_id
), d AS (
  SELECT s.run_id, u.unit,
         DATE '1970-01-01' + CAST(s.ts_ns //
           CASE u.unit WHEN 'ns' THEN 86400000000000 WHEN 'us' THEN 86400000000
                       WHEN 'ms' THEN 86400000 ELSE 86400 END AS INTEGER) AS day
  FROM signal_scores s JOIN u USING (run_id)
)
SELECT run_id, unit, count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM d GROUP BY run_id, unit
"""

PREDICTION_MOMENTS_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT run_id, count(*) AS n, avg(p * 10000) AS mean_p_bps, stddev_pop(p * 10000) AS std_p_bps,
       avg(y * 10000) AS mean_y_bps, stddev_pop(y * 10000) AS std_y_bps
FROM scored GROUP BY run_id
"""

CALIBRATION_QUANTILES_SQL = "WITH" + SCORED_ROWS_SQL + """, a AS (
  SELECT run_id,
         quantile_cont(p * 10000, [0.01, 0.05, 0.10, 0.90, 0.95, 0.99]::DOUBLE[]) AS qp,
         quantile_cont(y * 10000, [0.01, 0.05, 0.10, 0.90, 0.95, 0.99]::DOUBLE[]) AS qy
  FROM scored GROUP BY run_id
)
SELECT run_id, ([0.01, 0.05, 0.10, 0.90, 0.95, 0.99]::DOUBLE[])[i] AS q, qp[i] AS p_bps, qy[i] AS y_bps
FROM a, range(1, 7) t(i)
"""

THRESHOLD_PNL_SQL = "WITH" + SCORED_ROWS_SQL + """, t AS (
  SELECT run_id, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS day,
         CASE WHEN p * 10000 > 2 THEN 1.0 WHEN p * 10000 < -2 THEN -1.0 END * y * 10000 - 0.5 AS pnl
  FROM scored
)
SELECT run_id, count(pnl) AS n_trades, count(DISTINCT day) AS n_days,
       count(pnl) / count(DISTINCT day) AS trades_per_day,
       CASE WHEN count(pnl) > 0 THEN count(*) FILTER (WHERE pnl > 0) / count(pnl) END AS win_rate,
       avg(pnl) AS mean_pnl_bps, stddev_pop(pnl) AS std_pnl_bps, sum(pnl) AS total_pnl_bps
FROM t GROUP BY run_id
"""

_HIST = """, r AS (
  SELECT {g}, min(v) AS mn, max(v) AS mx FROM vals GROUP BY {g}
), rr AS (
  SELECT {g}, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS a,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS z FROM r
), b AS (
  SELECT {g}, least(100, CAST(floor((v - a) / ((z - a) / 100.0)) AS BIGINT) + 1) AS bin, count(*) AS c
  FROM vals JOIN rr USING ({g}) GROUP BY ALL
)
SELECT g.*, coalesce(b.c, 0) AS count FROM (
  SELECT {g}, i AS bin, a + (i - 1) * (z - a) / 100 AS lo, a + i * (z - a) / 100 AS hi
  FROM rr, range(1, 101) t(i)
) g LEFT JOIN b USING ({g}, bin)
"""

RESIDUAL_HISTOGRAM_SQL = ("WITH" + SCORED_ROWS_SQL
                          + ", vals AS (SELECT run_id, (y - p) * 10000 AS v FROM scored)"
                          + _HIST.format(g="run_id"))

RETURN_HISTOGRAMS_SQL = ("WITH" + SCORED_ROWS_SQL + """, vals AS (
  SELECT run_id, 'p' AS series, p * 10000 AS v FROM scored
  UNION ALL SELECT run_id, 'y', y * 10000 FROM scored
  UNION ALL SELECT run_id, 'abs_p', abs(p) * 10000 FROM scored
)""" + _HIST.format(g="run_id, series"))

SORTED_CUMULATIVE_RETURN_SQL = "WITH" + SCORED_ROWS_SQL + """
SELECT run_id, seq, row_number() OVER w AS position, p * 10000 AS p_bps,
       sum(y * 10000) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_y_bps
FROM scored
WINDOW w AS (PARTITION BY run_id ORDER BY p, seq)
"""

LATENCY_DECAY_SQL = "WITH" + SCORED_ROWS_SQL + """, lat AS (
  SELECT * FROM (VALUES (0, 0), (10, 0), (20, 0), (50, 0), (100, 0), (200, 1)) v(latency_ms, shift)
), o AS (
  SELECT run_id, instrument_id, y, p,
         row_number() OVER (PARTITION BY run_id, instrument_id ORDER BY ts_ns, seq) AS k
  FROM scored
), pairs0 AS (
  SELECT a.run_id, l.latency_ms, l.shift, a.y, b.p
  FROM o a CROSS JOIN lat l
  JOIN o b ON b.run_id = a.run_id AND b.instrument_id = a.instrument_id AND b.k = a.k - l.shift
), pairs AS (
  SELECT * FROM pairs0
)""" + _RANKED.format(g="run_id, latency_ms", src="pairs") + f"""
SELECT run_id, CAST(latency_ms AS BIGINT) AS latency_ms, CAST(shift AS BIGINT) AS shift,
       count(*) AS n, {_R2} AS r2, {_IC} AS ic,
       CASE WHEN stddev_pop(y) = 0 OR stddev_pop(p) = 0 THEN NULL
            ELSE covar_pop(y, p) / (stddev_pop(y) * stddev_pop(p)) END AS correlation
FROM ranked
WHERE shift < (SELECT count(*) FROM scored s WHERE s.run_id = ranked.run_id)
GROUP BY run_id, latency_ms, shift
"""

IC_BY_STRENGTH_SQL = "WITH" + SCORED_ROWS_SQL + """, e AS (
  SELECT run_id, quantile_cont(abs(p), [0, 0.25, 0.5, 0.75, 0.9, 1]::DOUBLE[]) AS q
  FROM scored GROUP BY run_id
), banded AS (
  SELECT s.run_id, s.y, s.p, i AS band, e.q[i] AS lo, e.q[i + 1] AS hi
  FROM scored s JOIN e USING (run_id), range(1, 6) t(i)
  WHERE abs(s.p) >= e.q[i] AND abs(s.p) < e.q[i + 1]
), big AS (
  SELECT * FROM banded WHERE (run_id, band) IN (
    SELECT (run_id, band) FROM banded GROUP BY run_id, band HAVING count(*) > 10)
)""" + _RANKED.format(g="run_id, band", src="big") + f"""
SELECT run_id, CAST(band AS BIGINT) AS band, lo, hi, count(*) AS n, {_IC} AS ic
FROM ranked GROUP BY run_id, band, lo, hi
"""
