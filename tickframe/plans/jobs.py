"""Runnable jobs: each reads the tables under ``root`` and returns a DataFrame.

``root`` is a folder holding ``{table}.parquet`` for book_events, instruments,
feed_records, feed_files, run_log and signal_scores.  Jobs that build
pipeline stages write them to a fresh run folder under the shared stage
folder (see :mod:`tickframe.sources.tables`) and return the stage read back.
"""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.features import add_features
from tickframe.operators import book, labels, sampling, splits
from tickframe.functions.stats import r2_score
from tickframe.plans import daily, imbalance, linear, market, quality, runs, trees, validation
from tickframe.plans.pipeline import (Stages, book_to_features, clean_job, events_job,
                                      feature_job, label_job, materialize, new_stages, stage_code)
from tickframe.schema import (ELECTIVE_FEATURES, EVENT_COLUMNS, FEATURE_TABLE_COLUMNS, FEATURES,
                              LABELS, RUN_LOG_COLUMNS, SNAPSHOT_COLUMNS, ddl)
from tickframe.sources.gaps import feed_gap_report
from tickframe.sources.ingest import ingest_report
from tickframe.streaming import features as streaming_features
from tickframe.streaming import quotes as streaming_quotes
from tickframe.streaming import snapshots as streaming_snapshots
from tickframe.sources.runlog import log_runs, logged_runs, read_results, write_results
from tickframe.sources.manifest import write_feature_manifest
from tickframe.sources.models import load_model, save_model, save_trees
from tickframe.sources.tables import (fingerprint, publish, read_table, stage_exists, stage_root,
                                     stored, table_shape)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _events(spark, root):
    return _t(spark, root, "book_events")


def _instruments(spark, root):
    return _t(spark, root, "instruments")


def _stage(spark, root, level: str) -> DataFrame:
    """A book-pipeline stage (cleaned, sampled, labelled, features) for the tables under ``root``.

    Stages are shared between jobs: each is published once under a name
    derived from the input files and the code that builds it, and later jobs
    on the same inputs read it instead of recomputing it.
    """
    key = fingerprint(spark, [f"{root}/book_events.parquet", f"{root}/instruments.parquet"],
                      stage_code())
    final = f"{stage_root(spark)}/shared/book-{key}/{level}"
    if stage_exists(spark, final):
        return spark.read.parquet(final)
    run = new_stages(spark, level)
    if level == "cleaned":
        clean_job(spark, _events(spark, root), run)
        names = ["cleaned"]
    elif level in ("sampled", "labelled"):
        label_job(spark, _stage(spark, root, "cleaned"), _instruments(spark, root), run)
        names = ["sampled", "labelled"]
    elif level == "features":
        feature_job(spark, _stage(spark, root, "labelled"), _instruments(spark, root), run)
        names = ["features"]
    else:
        raise ValueError(level)
    for name in names:
        publish(spark, run.path(name), final.rsplit("/", 1)[0] + "/" + name)
    return spark.read.parquet(final)


def _labelled(spark, root, stages: Stages | None = None) -> DataFrame:
    return _stage(spark, root, "labelled").select(*SNAPSHOT_COLUMNS)


def _features(spark, root, stages: Stages | None = None) -> DataFrame:
    return _stage(spark, root, "features").select(*FEATURE_TABLE_COLUMNS)


def _cleaned(spark, root, stages: Stages | None = None) -> DataFrame:
    return _stage(spark, root, "cleaned").select(*EVENT_COLUMNS)


def _scored(spark, root, split="test"):
    return validation.scored_rows(_t(spark, root, "signal_scores"), split)


# ---- book events: profiling ------------------------------------------------

def spread_quantiles_job(spark, root):
    return quality.spread_quantiles(_events(spark, root))


def price_ranges_job(spark, root):
    return quality.price_ranges(_events(spark, root))


def check_monotonic_job(spark, root):
    return quality.check_monotonic(_events(spark, root))


def count_crossed_job(spark, root):
    return quality.count_crossed(_events(spark, root))


def time_coverage_job(spark, root):
    return quality.time_coverage(_events(spark, root))


def schema_report_job(spark, root):
    return quality.schema_report(_events(spark, root))


def size_audit_job(spark, root):
    return quality.size_audit(_events(spark, root))


def drop_crossed_job(spark, root):
    return book.drop_crossed(_events(spark, root))


def trim_spread_job(spark, root):
    uncrossed = book.drop_crossed(_events(spark, root))
    return book.trim_spread(uncrossed, book.spread_bounds(uncrossed))


def scale_prices_job(spark, root):
    return book.scale_prices(_events(spark, root), _instruments(spark, root))


def order_by_time_job(spark, root):
    return sampling.order_by_time(_events(spark, root))


def preview_job(spark, root):
    return sampling.preview(_events(spark, root))


def sample_rows_job(spark, root):
    return sampling.sample_rows(_events(spark, root), 1_000_000, 42)


# ---- feed records ------------------------------------------------------------

def select_records_job(spark, root):
    return book.select_records(_t(spark, root, "feed_records"))


def flatten_levels_job(spark, root):
    return book.flatten_levels(_t(spark, root, "feed_records"))


def quote_metrics_job(spark, root):
    return book.quote_metrics(_t(spark, root, "feed_records"))


def _feed_folder(spark, root) -> Stages:
    """The folder of the jobs on this feed: a job that was stopped finds its finished parts there."""
    key = fingerprint(spark, [f"{root}/{t}.parquet" for t in ("feed_records", "feed_files", "instruments")],
                      stage_code())
    return Stages(f"{stage_root(spark)}/shared/feed-{key}")


def feed_to_book_events_job(spark, root):
    stages = _feed_folder(spark, root)
    return events_job(spark, _t(spark, root, "feed_records"), _t(spark, root, "feed_files"), stages)


def ingest_report_job(spark, root):
    return ingest_report(_t(spark, root, "feed_files"), _t(spark, root, "feed_records"))


def feed_gap_report_job(spark, root):
    return feed_gap_report(_t(spark, root, "feed_files"), _t(spark, root, "feed_records"))


def feed_table_shape_job(spark, root):
    return table_shape(_t(spark, root, "feed_records"), "file_id")


def concat_events_job(spark, root):
    feed = book.feed_to_events(_t(spark, root, "feed_records")).withColumn("source", F.lit("feed"))
    stored = _events(spark, root).withColumn("source", F.lit("book"))
    return feed.unionByName(stored).select("source", *EVENT_COLUMNS)


def feed_quality_by_day_job(spark, root):
    return quality.feed_quality_by_day(book.feed_to_events(_t(spark, root, "feed_records")))


def _feed_stages(spark, root, until: str):
    stages = _feed_folder(spark, root)
    events = events_job(spark, _t(spark, root, "feed_records"), _t(spark, root, "feed_files"), stages)
    return book_to_features(spark, events, _instruments(spark, root), stages, until)


def feed_feature_table_job(spark, root):
    return _feed_stages(spark, root, "features")


def daily_feature_update_job(spark, root):
    """Add the newest date of the feed to a feature table that holds all earlier dates."""
    events = book.feed_to_events(_t(spark, root, "feed_records")).withColumn("day", book.utc_day())
    store = daily.FeatureStore(spark, _feed_folder(spark, root).path("feature_store"), _instruments(spark, root))
    newest = events.agg(F.max("day")).first()[0]
    if newest is None:
        return spark.createDataFrame([], ddl(FEATURE_TABLE_COLUMNS))
    if not store.days():
        store.begin(events.filter(F.col("day") < F.lit(newest)), newest - timedelta(days=1))
    store.add_day(events.filter(F.col("day") == F.lit(newest)), newest)
    return store.added(newest)


def universe_daily_ic_job(spark, root):
    return imbalance.daily_imbalance_ic(_feed_stages(spark, root, "labelled"))


# ---- cleaning, sampling, labels, features --------------------------------------

def clean_book_events_job(spark, root):
    return _cleaned(spark, root)


def cleaning_report_job(spark, root):
    """Clean the stored events and return the report written beside them."""
    stages = new_stages(spark, "cleaning")
    clean_job(spark, _events(spark, root), stages)
    report = spark.read.parquet(stages.path("clean_report"))
    return report.select("instrument_id", F.col("n").alias("rows_in"), F.col("n_crossed").alias("crossed"),
                         F.col("n_trimmed").alias("trimmed"), F.col("n_kept").alias("kept"))


def label_snapshots_job(spark, root):
    return _labelled(spark, root)


def feature_table_job(spark, root):
    return _features(spark, root)


def daily_imbalance_ic_job(spark, root):
    return imbalance.daily_imbalance_ic(_labelled(spark, root))


def sample_snapshots_job(spark, root):
    return sampling.sample_snapshots(_cleaned(spark, root))


def time_grid_job(spark, root):
    return sampling.time_grid(_cleaned(spark, root))


def asof_backward_job(spark, root):
    cleaned = _cleaned(spark, root)
    return sampling.asof_backward(sampling.time_grid(cleaned), cleaned)


def forward_returns_job(spark, root):
    snaps = sampling.sample_snapshots(_cleaned(spark, root))
    return labels.forward_returns(snaps).select("seq", "instrument_id", "log_mid", *LABELS)


def forward_returns_asof_job(spark, root):
    return labels.forward_returns_asof(_cleaned(spark, root))


def drop_incomplete_job(spark, root):
    sampled = _stage(spark, root, "sampled")
    full = add_features(sampled.dropna(subset=LABELS), _instruments(spark, root))
    complete = F.lit(True)
    for c in FEATURE_TABLE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    feat = full.select("seq", complete.alias("_ok"))
    has_labels = F.lit(True)
    for c in LABELS:
        has_labels = has_labels & F.col(c).isNotNull()
    return (sampled.select("seq", "instrument_id", has_labels.alias("_lab"))
            .join(feat, "seq", "left")
            .select("seq", "instrument_id",
                    F.when(~F.col("_lab"), "label").when(~F.col("_ok"), "feature")
                    .otherwise("kept").alias("dropped_for")))


def _feature_group_job(spark, root, cols):
    labelled = _labelled(spark, root)
    return add_features(labelled, _instruments(spark, root)).select("seq", *cols)


def book_shape_features_job(spark, root):
    cols = ["spread_bps", "mid_price_usd", "imbalance_0", "imbalance_1", "imbalance_2",
            "cumulative_imbalance", "bid_slope", "ask_slope", "total_depth", "spread_depth_ratio"]
    return _feature_group_job(spark, root, cols)


def momentum_volatility_features_job(spark, root):
    return _feature_group_job(spark, root, ["momentum_5", "momentum_10", "momentum_20",
                                            "volatility_10", "volatility_20", "microprice_mom",
                                            "flow_0"])


def elective_features_job(spark, root):
    return _feature_group_job(spark, root, ELECTIVE_FEATURES)


def research_features_job(spark, root):
    return _feature_group_job(spark, root, ["ofi_simple", "spread_volatility", "effective_spread",
                                            "price_acceleration", "volume_acceleration",
                                            "momentum_alignment"])


def label_stats_job(spark, root):
    return quality.label_stats(_stage(spark, root, "sampled"), _labelled(spark, root))


def sign_distribution_job(spark, root):
    return quality.sign_distribution(_labelled(spark, root))


def imbalance_response_job(spark, root):
    return quality.imbalance_response(_features(spark, root))


def correlation_matrix_job(spark, root):
    return quality.correlation_matrix(_features(spark, root))


def collinear_pairs_job(spark, root):
    return quality.collinear_pairs(quality.correlation_matrix(_features(spark, root)))


def feature_screening_job(spark, root):
    """Features ranked against every horizon; the manifest that explains them is written beside."""
    write_feature_manifest(spark, new_stages(spark, "feature_screening").path("feature_manifest"))
    return quality.feature_screening(_features(spark, root))


def feature_table_sql_job(spark, root):
    """Check the feature table against one plain SQL statement over the same snapshots."""
    return quality.compare_feature_tables(
        _features(spark, root), quality.features_by_sql(_labelled(spark, root), _instruments(spark, root)))


def target_correlations_job(spark, root):
    return quality.target_correlations(_features(spark, root))


def column_profile_job(spark, root):
    return quality.column_profile(_features(spark, root))


def quality_flags_job(spark, root):
    return quality.quality_flags(_features(spark, root))


def time_split_job(spark, root):
    return splits.time_split(_features(spark, root).select("instrument_id", "seq", "ts_ns")) \
        .select("instrument_id", "seq", "split")


def train_val_test_split_job(spark, root):
    return splits.train_val_test_split(
        _features(spark, root).select("instrument_id", "seq", "ts_ns")).select(
        "instrument_id", "seq", "split")


def walk_forward_folds_job(spark, root):
    return splits.walk_forward_folds(
        _features(spark, root).select("instrument_id", "seq", "ts_ns")).select(
        "instrument_id", "fold", "seq", "role")


def design_matrix_job(spark, root):
    f = _features(spark, root)
    return f.select("seq", "instrument_id", F.array(*[F.col(c) for c in FEATURES]).alias("features"),
                    F.col("return_200ms").alias("label"))


def downcast_floats_job(spark, root):
    f = _features(spark, root)
    return f.select(*[F.col(c).cast("float").alias(c) if t == "double" else F.col(c)
                      for c, t in f.dtypes])


def intraday_liquidity_job(spark, root):
    return market.intraday_liquidity(_cleaned(spark, root))


def cross_instrument_signal_job(spark, root):
    return market.cross_instrument_signal(_features(spark, root))


def price_impact_job(spark, root):
    return market.price_impact(_cleaned(spark, root))


def sweep_cost_job(spark, root):
    return market.sweep_cost(_t(spark, root, "feed_records"))


def position_backtest_job(spark, root):
    """Trade every instrument's ridge signal on its test rows."""
    d, coefs = _fit(spark, root, ("ridge",))
    return market.position_backtest(linear.score(d.filter(F.col("split") == "test"), coefs, ["instrument_id"]))


# ---- scored rows ---------------------------------------------------------------

def nonfinite_counts_job(spark, root):
    return quality.nonfinite_counts(_t(spark, root, "signal_scores"), ["y", "p"])


def describe_columns_job(spark, root):
    return quality.describe_columns(_t(spark, root, "signal_scores"), ["y", "p"])


def regression_metrics_job(spark, root):
    return validation.regression_metrics(_scored(spark, root))


def direction_accuracy_job(spark, root):
    return validation.direction_accuracy(_scored(spark, root))


def dead_zone_accuracy_job(spark, root):
    return validation.dead_zone_accuracy(_scored(spark, root))


def information_coefficient_job(spark, root):
    return validation.information_coefficient(_scored(spark, root))


def daily_metrics_job(spark, root):
    return validation.daily_metrics(_scored(spark, root))


def ic_stability_job(spark, root):
    return validation.ic_stability(validation.daily_metrics(_scored(spark, root)))


def trading_days_job(spark, root):
    return validation.trading_days(_t(spark, root, "signal_scores"))


def prediction_moments_job(spark, root):
    return validation.prediction_moments(_scored(spark, root))


def calibration_quantiles_job(spark, root):
    return validation.calibration_quantiles(_scored(spark, root))


def latency_decay_job(spark, root):
    return validation.latency_decay(_scored(spark, root))


def threshold_pnl_job(spark, root):
    return validation.threshold_pnl(_scored(spark, root))


def scatter_sample_job(spark, root):
    return validation.scatter_sample(_scored(spark, root))


def residual_histogram_job(spark, root):
    return validation.residual_histogram(_scored(spark, root))


def return_histograms_job(spark, root):
    return validation.return_histograms(_scored(spark, root))


def residual_qq_job(spark, root):
    return validation.residual_qq(_scored(spark, root))


def ic_by_strength_job(spark, root):
    return validation.ic_by_strength(_scored(spark, root))


def sorted_cumulative_return_job(spark, root):
    return validation.sorted_cumulative_return(_scored(spark, root))


def signal_report_job(spark, root):
    return validation.signal_report(_scored(spark, root))


def run_record_job(spark, root):
    return validation.run_record(_t(spark, root, "signal_scores"), _t(spark, root, "run_log"))


# ---- run log -------------------------------------------------------------------

def overfit_gap_job(spark, root):
    return runs.overfit_gap(_t(spark, root, "run_log"))


def baseline_lift_job(spark, root):
    return runs.baseline_lift(_t(spark, root, "run_log"))


def leaderboard_job(spark, root):
    return runs.leaderboard(_t(spark, root, "run_log"))


def concat_results_job(spark, root):
    log = _t(spark, root, "run_log")
    rec = validation.run_record(_t(spark, root, "signal_scores"), log)
    rec = rec.select(*[c for c in rec.columns if c in RUN_LOG_COLUMNS])
    out = log.select(*RUN_LOG_COLUMNS).unionByName(rec, allowMissingColumns=True)
    types = dict(log.dtypes)
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in RUN_LOG_COLUMNS])


# ---- linear models ---------------------------------------------------------------

def _split_features(spark, root, stages: Stages | None = None):
    """Feature rows with the chronological 80/20 ``split`` column."""
    return splits.time_split(_features(spark, root, stages))


def _fit(spark, root, models=("ols",)):
    """Split feature rows and the models fitted per instrument on the training rows."""
    d = _split_features(spark, root)
    return d, linear.fit_linear(d.filter(F.col("split") == "train"), ["instrument_id"], models)


def standardize_job(spark, root):
    d = _split_features(spark, root).filter(F.col("split") == "train")
    scaler = linear.scaler_stats(d, ["instrument_id"], FEATURES, [])
    return linear.standardize_table(scaler, ["instrument_id"])


def _coefficients_job(spark, root, model):
    _, coefs = _fit(spark, root, (model,))
    out = linear.long_coefficients(coefs, ["instrument_id"])
    return out.join(coefs.select("instrument_id", "objective"), "instrument_id") if model == "lasso" else out


def fit_ols_job(spark, root):
    return _coefficients_job(spark, root, "ols")


def fit_ridge_job(spark, root):
    return _coefficients_job(spark, root, "ridge")


def fit_lasso_job(spark, root):
    return _coefficients_job(spark, root, "lasso")


def predict_job(spark, root):
    d, coefs = _fit(spark, root)
    test = d.filter(F.col("split") == "test")
    return linear.score(test, coefs, ["instrument_id"]).select(
        "instrument_id", "seq", "ts_ns", F.col(linear.TARGET).alias("y"), "p")


def feature_importance_job(spark, root):
    _, coefs = _fit(spark, root)
    return linear.importance(linear.long_coefficients(coefs, ["instrument_id"]))


def horizon_sweep_job(spark, root):
    """One split and one scaling per instrument; a ridge fit per label."""
    return linear.horizon_r2(_split_features(spark, root))


def cross_validate_job(spark, root):
    """Walk-forward folds; scaler and least squares refitted on each fold's training rows."""
    return linear.walk_forward_r2(splits.walk_forward_blocks(_features(spark, root)))


def feature_ablation_job(spark, root):
    return linear.feature_ablation(_split_features(spark, root))


def _linear_records(d, coefs, by):
    """One run record per group and model, with metrics of the train and test rows."""
    # Several coefficient rows per group: one read of the feature rows
    # scores every model, and one aggregate gives all their metrics.
    scored = linear.score(d, coefs, by, carry=["model"]).withColumn("y", F.col(linear.TARGET))
    met = linear.split_fit_metrics(scored, by + ["model", "split"])
    allm = met.join(coefs.select(*by, "model", F.col("secs").alias("train_time_sec")), by + ["model"])
    metrics = ["r2", "mae_bps", "rmse_bps", "direction_acc_all", "direction_acc_nonzero",
               "correlation", "pct_zeros"]
    wide = allm.groupBy(*by, "model", "train_time_sec").pivot("split", ["train", "test"]) \
        .agg(F.first("n").alias("n"), *[F.first(c).alias(c) for c in metrics])
    return wide.select(
        *by, "model", F.lit(linear.TARGET).alias("horizon"),
        F.lit(len(FEATURES)).cast("bigint").alias("n_features"),
        F.col("train_n").alias("n_train"), F.col("test_n").alias("n_test"), "train_time_sec",
        *[F.col(f"train_{c}") for c in metrics], *[F.col(f"test_{c}") for c in metrics])


def linear_phase_job(spark, root):
    """OLS, ridge and lasso per instrument; metrics per split, run log and saved models."""
    stages, started = new_stages(spark, "linear_phase"), datetime.now(timezone.utc)
    by = ["instrument_id"]
    d, coefs = _fit(spark, root, ("ols", "ridge", "lasso"))
    for m in ("ols", "ridge", "lasso"):
        save_model(coefs.filter(F.col("model") == m), f"linear/{m}")
    out = _linear_records(d, coefs, by)
    out = materialize(spark, out, stages.path("metrics"))
    log_runs(out, "linear", started)
    return out


def pooled_ols_fit_job(spark, root):
    """One least-squares model over all instruments, split at one shared time."""
    f = _features(spark, root)
    cut = splits.shared_time_cut(f, 0.8)
    d = f.withColumn("_all", F.lit(0).cast("bigint")).withColumn(
        "split", F.when(F.col("ts_ns") < F.lit(cut), "train").otherwise("test"))
    by = ["_all"]
    coefs = linear.fit_linear(d.filter(F.col("split") == "train"), by)
    test = linear.score(d.filter(F.col("split") == "test"), coefs, by).withColumn(
        "y", F.col(linear.TARGET))
    r2 = test.agg(r2_score("y", "p").alias("test_r2"))
    counts = d.groupBy().agg(F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
                             F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"))
    terms = linear.long_coefficients(coefs, by).drop("_all")
    return (terms.crossJoin(F.broadcast(counts.crossJoin(r2)))
            .select("term", "coefficient", F.lit(cut).cast("bigint").alias("cut_ns"),
                    "n_train", "n_test", "test_r2"))


def model_roundtrip_job(spark, root):
    """Fit OLS per instrument, save it with its scaler, reload, and score test rows twice."""
    d, coefs = _fit(spark, root)
    save_model(coefs, "roundtrip/ols")
    loaded = load_model(spark, "roundtrip/ols")
    test = d.filter(F.col("split") == "test").select("instrument_id", "seq", *FEATURES)
    before = linear.score(test, coefs, ["instrument_id"], out="p_before")
    after = linear.score(test, loaded, ["instrument_id"], out="p_after").select("seq", "p_after")
    return before.join(after, "seq").select("instrument_id", "seq", "p_before", "p_after")


def run_log_roundtrip_job(spark, root):
    """Write each phase's runs as a CSV log of the columns it fills, read all back by name."""
    stages = new_stages(spark, "run_logs")
    log = _t(spark, root, "run_log")
    schema = dict(log.dtypes)
    filled = log.groupBy("phase").agg(*[F.count(c).alias(c) for c in RUN_LOG_COLUMNS if c != "phase"])
    paths = []
    for row in filled.collect():
        phase = row["phase"]
        cols = [c for c in RUN_LOG_COLUMNS if c == "phase" or row[c] > 0]
        path = stages.path(f"run_log/{phase}")
        write_results(log.filter(F.col("phase") == phase).select(*cols), path, "overwrite")
        paths.append(path)
    paths.append(stages.path("run_log/never_written"))
    return read_results(spark, paths, schema)


# ---- tree models -------------------------------------------------------------------

def _tree_data(spark, root, stages: Stages | None = None):
    """Pooled design rows with the shared-time 70/10/20 split, cached for the fits."""
    d = trees.fit_rows(trees.pooled_splits(_features(spark, root, stages)))
    return d, d.filter(F.col("split") == "train"), d.filter(F.col("split") == "val")


def _forest_attrs(fitted, extra=None):
    attrs = {"phase": "forest", "model": "random_forest", "horizon": trees.TARGET,
             "n_features": len(FEATURES), "train_time_sec": fitted.secs,
             "max_depth": trees.FOREST["maxDepth"], "n_estimators": trees.FOREST["numTrees"]}
    attrs.update(extra or {})
    return attrs


def fit_forest_job(spark, root):
    """The 200-tree forest on the training split: its feature importances."""
    d, train, _ = _tree_data(spark, root)
    fitted = trees.fit_forest(train)
    rows = [(r, f, i, fitted.secs) for r, f, i in trees.feature_importances(fitted.model)]
    return spark.createDataFrame(rows, "rank bigint, feature string, importance double, "
                                       "train_time_sec double")


def oob_score_job(spark, root):
    d, train, _ = _tree_data(spark, root)
    r2, n = trees.oob_score(train)
    return spark.createDataFrame([(train.count(), n, r2, trees.FOREST["numTrees"])],
                                 "n_train bigint, n_scored bigint, oob_r2 double, n_trees bigint")


def tree_depth_stats_job(spark, root):
    d, train, _ = _tree_data(spark, root)
    depths = trees.tree_depths(trees.fit_forest(train).model)
    df = spark.createDataFrame([(x,) for x in depths], "depth int")
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_trees"), F.avg("depth").alias("mean_depth"),
                  F.max("depth").cast("bigint").alias("max_depth"),
                  F.min("depth").cast("bigint").alias("min_depth"),
                  F.median("depth").alias("median_depth"))


def forest_phase_job(spark, root):
    """Forest fit, out-of-bag score, metrics per split; logged and saved."""
    stages, started = new_stages(spark, "forest_phase"), datetime.now(timezone.utc)
    d, train, _ = _tree_data(spark, root, stages)
    fitted = trees.fit_bagged_forest(train)
    oob, _ = trees.oob_score(train, forest=fitted.model)
    fitted.model.write().overwrite().save(stages.path("models/random_forest"))
    rec = trees.run_row(spark, trees.fit_metrics(fitted.model, d),
                        _forest_attrs(fitted, {"oob_score": oob}))
    log_runs(rec, "forest", started)
    return rec


def _boost_attrs(fitted, model="hist_boosting", phase="hist_boosting", params=trees.BOOSTING):
    return {"phase": phase, "model": model, "horizon": trees.TARGET, "n_features": len(FEATURES),
            "train_time_sec": fitted.secs, "max_depth": params["maxDepth"],
            "n_estimators": fitted.best_round, "learning_rate": params["stepSize"],
            "stopped_early": fitted.stopped_early}


def fit_boosted_job(spark, root):
    """Histogram boosting on the training split, stopped on the validation split."""
    d, train, val = _tree_data(spark, root)
    fitted = trees.fit_boosted(train, val)
    return trees.run_row(spark, trees.fit_metrics(fitted.model, d), _boost_attrs(fitted))


def boosting_phase_job(spark, root):
    stages, started = new_stages(spark, "boosting_phase"), datetime.now(timezone.utc)
    d, train, val = _tree_data(spark, root, stages)
    fitted = trees.fit_boosted(train, val)
    fitted.model.write().overwrite().save(stages.path("models/hist_boosting"))
    rec = trees.run_row(spark, trees.fit_metrics(fitted.model, d), _boost_attrs(fitted))
    log_runs(rec, "hist_boosting", started)
    return rec


def _sweep_configs():
    return [(name, params, trees.SWEEP_PATIENCE) for name, params in trees.sweep_configs()]


def _sweep(spark, root, stages=None):
    d, train, val = _tree_data(spark, root, stages)
    return d, trees.fit_boosted_configs(train, val, _sweep_configs())


def early_stopping_job(spark, root):
    """For the boosting preset and each sweep preset: rounds trained, best round, stopped or not."""
    d, train, val = _tree_data(spark, root)
    configs = [("hist_boosting", trees.BOOSTING, trees.BOOSTING_PATIENCE), *_sweep_configs()]
    fits = trees.fit_boosted_configs(train, val, configs)
    rows = [(name, params["maxIter"], patience, f.rounds, f.best_round, f.stopped_early)
            for (name, params, patience), (_, _, f) in zip(configs, fits)]
    return spark.createDataFrame(rows, "config string, max_rounds bigint, patience bigint, "
                                       "rounds_trained bigint, best_round bigint, stopped_early boolean")


def fit_boosted_sweep_job(spark, root):
    d, fits = _sweep(spark, root)
    recs = [trees.run_row(spark, trees.fit_metrics(f.model, d),
                          _boost_attrs(f, name, "boosting_sweep", p)) for name, p, f in fits]
    out = recs[0]
    for r in recs[1:]:
        out = out.unionByName(r)
    return out


def boosting_sweep_phase_job(spark, root):
    """Three presets; keep and save the best by test R²; lift over the least-squares baseline."""
    stages, started = new_stages(spark, "boosting_sweep_phase"), datetime.now(timezone.utc)
    d, fits = _sweep(spark, root, stages)
    recs = [trees.run_row(spark, trees.fit_metrics(f.model, d),
                          _boost_attrs(f, name, "boosting_sweep", p)) for name, p, f in fits]
    out = recs[0]
    for r in recs[1:]:
        out = out.unionByName(r)
    out = out.cache()
    best = out.orderBy(F.col("test_r2").desc_nulls_last(), "model").first()["model"]
    dict((n, f) for n, _, f in fits)[best].model.write().overwrite().save(
        stages.path(f"models/{best}"))
    base = (runs.baseline_lift(_t(spark, root, "run_log")).select("horizon", "baseline_r2")
            .dropDuplicates(["horizon"]))
    res = (out.join(F.broadcast(base), "horizon", "left")
           .withColumn("abs_gain", F.col("test_r2") - F.col("baseline_r2"))
           .withColumn("rel_gain", F.when(F.col("baseline_r2") == 0, 0.0)
                       .otherwise(F.col("abs_gain") / F.col("baseline_r2")))
           .withColumn("to_target", F.lit(trees.TARGET_R2) - F.col("test_r2"))
           .withColumn("saved", F.col("model") == best))
    log_runs(res.drop("saved"), "boosting_sweep", started)
    return res


def _every_tree_model(train, val):
    """Fit the forest, the boosted model and the boosted presets at the same time; each comes with its run attributes.

    Boosting leaves cores idle that the forest can use.
    """
    configs = [("hist_gbt", trees.BOOSTING, trees.BOOSTING_PATIENCE), *_sweep_configs()]
    with ThreadPoolExecutor(max_workers=1) as pool:
        growing = pool.submit(trees.fit_forest, train)
        (_, _, boosted), *sweep = trees.fit_boosted_configs(train, val, configs)
        forest = growing.result()
    yield forest, _forest_attrs(forest)
    yield boosted, _boost_attrs(boosted, "hist_gbt")
    for name, params, fitted in sweep:
        yield fitted, _boost_attrs(fitted, f"boost_{name}", "boosting_sweep", params)


def tree_feature_importance_job(spark, root):
    """All features of every tree model, ranked by their share in the reduction of squared error."""
    d, train, val = _tree_data(spark, root)
    n_train = train.count()
    rows = [(attrs["model"], feature, share, rank, n_train) for fitted, attrs in _every_tree_model(train, val)
            for rank, feature, share in trees.ranked_importances(fitted.model)]
    d.unpersist()
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank bigint, n_train bigint")


def phase_comparison_job(spark, root):
    """Train every kind of model on the same time cuts, log the runs and rank them from the log.

    Linear models train up to the last cut, tree models up to the first one, and boosting
    stops on the rows between.  Linear models, the forest, the boosted model and the best
    preset by test R² are stored.
    """
    started = datetime.now(timezone.utc)
    rows = trees.pooled_splits(_features(spark, root))
    d = trees.fit_rows(rows)
    train, val = (d.filter(F.col("split") == s) for s in ("train", "val"))

    by = ["_all"]
    seen = rows.withColumns({"_all": F.lit(0), "split": F.when(F.col("split") == "test", "test").otherwise("train")})
    coefs = linear.fit_linear(seen.filter(F.col("split") == "train"), by, ("ols", "ridge", "lasso"))
    save_model(coefs, "comparison/linear")
    log_runs(_linear_records(seen, coefs, by).drop(*by), "linear", started)

    def log(fitted, attrs):
        record = stored(trees.run_row(spark, trees.fit_metrics(fitted.model, d), attrs), "run_record")
        log_runs(record, attrs["phase"], started)
        return record.first()["test_r2"]

    best, best_r2 = None, None
    for fitted, attrs in _every_tree_model(train, val):
        r2 = log(fitted, attrs)
        if attrs["phase"] != "boosting_sweep":
            save_trees(spark, fitted.model, f"comparison/{attrs['model']}")
        elif best is None or r2 is not None and (best_r2 is None or r2 > best_r2):
            best, best_r2 = fitted, r2
    save_trees(spark, best.model, "comparison/boost_best")
    d.unpersist()
    return stored(runs.phase_comparison(logged_runs(spark).filter(F.col("started_at") >= F.lit(started))), "comparison")


def _score_stored(spark, root) -> DataFrame:
    """Fit and store each instrument's ridge model, then score its test rows with the stored one."""
    d, coefs = _fit(spark, root, ("ridge",))
    save_model(coefs, "signal/ridge")
    return linear.score(d.filter(F.col("split") == "test"), load_model(spark, "signal/ridge"), ["instrument_id"]).select(
        F.col("instrument_id").alias("run_id"), "instrument_id", "ts_ns", "seq", F.col(linear.TARGET).alias("y"), "p")


def validation_tables_job(spark, root):
    """Every validation table of the stored models' signals, in long form."""
    return validation.validation_tables(stored(_score_stored(spark, root), "scored")).withColumnRenamed(
        "run_id", "instrument_id")


def model_validation_report_job(spark, root):
    """The validation tables with the graded summary of each instrument's signal as one more."""
    scored = stored(_score_stored(spark, root), "scored")
    graded = validation.signal_report(scored)
    grades = graded.unpivot("run_id", [c for c in graded.columns if c.endswith("_grade")], "metric", "grade").select(
        "run_id", F.lit("signal_report").alias("table_name"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("double").alias("point"), "metric", F.lit(None).cast("double").alias("value"), "grade")
    return (validation.validation_tables(scored).withColumn("grade", F.lit(None).cast("string"))
            .unionByName(grades).withColumnRenamed("run_id", "instrument_id"))


# ---- streaming -------------------------------------------------------------------

def stream_clean_quotes_job(spark, root):
    """Drain the feed records through the streaming cleaner and read the event table."""
    stages = new_stages(spark, "stream_quotes")
    q = streaming_quotes.start_clean_quotes(spark, f"{root}/feed_records.parquet",
                                            stages.path("events"), stages.path("checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(stages.path("events")).select(*EVENT_COLUMNS)


def _stream_inputs(spark, root, stages) -> tuple[DataFrame, DataFrame]:
    """Cleaning bounds and clocks from the stored history, one row per instrument each."""
    events = _events(spark, root)
    bounds = materialize(spark, book.spread_bounds(book.drop_crossed(events)), stages.path("bounds"))
    on_time = streaming_snapshots.mark_late(events, streaming_snapshots.DEFAULT_LATENESS_NS).filter("not _late")
    cleaned = book.trim_spread(book.drop_crossed(on_time.drop("_late")), bounds)
    return bounds, materialize(spark, streaming_snapshots.clock_table(cleaned), stages.path("clocks"))


def _drain(spark, root, stream, stages) -> None:
    """Run a stream over all book events; late ones are set aside, and a warning gives their number.

    The files of a stored table were written together, so their times do not tell their order.
    They make up one batch, in which ``seq`` orders the events.  Taken one by one, files in the
    wrong order would make events late, and each would cost the tasks of a whole batch.
    """
    stream.start(f"{root}/book_events.parquet", stages.path("checkpoint"), files_per_batch=None).awaitTermination()
    stream.flush()
    n_late = stream.late_events().count()
    if n_late:
        warnings.warn(f"{n_late} late events set aside in {stream.root}/late")


def stream_snapshots_job(spark, root):
    """Drain book events through the streaming sampler."""
    stages = new_stages(spark, "stream_snapshots")
    stream = streaming_snapshots.SnapshotStream(spark, stages.path("stream"), *_stream_inputs(spark, root, stages))
    _drain(spark, root, stream, stages)
    return stream.snapshots()


def stream_features_labels_job(spark, root):
    """Drain book events through the streaming feature job."""
    stages = new_stages(spark, "stream_features")
    stream = streaming_features.FeatureStream(
        spark, stages.path("stream"), *_stream_inputs(spark, root, stages), _instruments(spark, root))
    _drain(spark, root, stream, stages)
    return stream.features()
