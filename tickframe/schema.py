"""Column layouts shared by every stage.

Spark tables have no row order, so order is data: every stage keeps
``instrument_id``, the event time ``ts_ns`` (epoch nanoseconds) and ``seq``,
the unique ingest ordinal that breaks ties between equal times.
"""

from __future__ import annotations

# Price of an empty book level in the fixed-point feed.
EMPTY_PX = 9223372036854775807

LEVELS = (0, 1, 2)

EVENT_COLUMNS = [
    "seq", "instrument_id", "ts_ns",
    "bid_px_0", "bid_sz_0", "ask_px_0", "ask_sz_0",
    "bid_px_1", "bid_sz_1", "ask_px_1", "ask_sz_1",
    "bid_px_2", "bid_sz_2", "ask_px_2", "ask_sz_2",
    "bid_ct_0", "ask_ct_0", "spread", "mid_price",
    "action", "side", "depth", "sequence",
]

LEVEL_COLUMNS = [
    f"{side}_{kind}_{k}" for k in LEVELS for side, kind in
    (("bid", "px"), ("bid", "sz"), ("ask", "px"), ("ask", "sz"))
]

# Horizon in milliseconds of each forward-return label.
HORIZONS_MS = (50, 100, 200, 500)
LABELS = [f"return_{h}ms" for h in HORIZONS_MS]

SNAPSHOT_COLUMNS = (
    ["seq", "instrument_id", "ts_ns", "mid_price", "spread"]
    + LEVEL_COLUMNS
    + ["mid_price_usd", "log_mid"]
    + LABELS
)

USD_PRICE_COLUMNS = [f"{side}_px_{k}_usd" for k in LEVELS for side in ("bid", "ask")]

# The model features in manifest order: core, elective, research.
CORE_FEATURES = [
    "spread_bps", "mid_price_usd", "imbalance_0", "cumulative_imbalance",
    "momentum_5", "momentum_10", "momentum_20", "volatility_10", "volatility_20",
    "microprice_mom", "flow_0", "bid_slope", "ask_slope", "total_depth",
]
ELECTIVE_FEATURES = [
    "imbalance_change", "persistent_imbalance", "spread_change",
    "spread_vol_ratio", "vol_ratio", "imb_vol_interaction", "spread_mom_interaction",
]
RESEARCH_FEATURES = [
    "imbalance_1", "imbalance_2", "ofi_simple", "spread_volatility",
    "spread_depth_ratio", "effective_spread", "price_acceleration",
    "volume_acceleration", "momentum_alignment",
]
FEATURE_GROUPS = {
    "core": CORE_FEATURES,
    "elective": ELECTIVE_FEATURES,
    "research": RESEARCH_FEATURES,
}
FEATURES = CORE_FEATURES + ELECTIVE_FEATURES + RESEARCH_FEATURES

# Stored order of the feature table: snapshot columns, dollar prices, then the
# features as they are built (mid_price_usd is already a snapshot column).
FEATURE_TABLE_COLUMNS = SNAPSHOT_COLUMNS + USD_PRICE_COLUMNS + [
    "spread_bps", "imbalance_0", "cumulative_imbalance",
    "momentum_5", "momentum_10", "momentum_20", "volatility_10", "volatility_20",
    "microprice_mom", "flow_0", "bid_slope", "ask_slope", "total_depth",
] + ELECTIVE_FEATURES + RESEARCH_FEATURES


def ddl(columns: list[str]) -> str:
    """The schema text of event, snapshot or feature columns."""
    types = {"mid_price": "double", "action": "string", "side": "string", "depth": "smallint"}
    whole = {*EVENT_COLUMNS, *LEVEL_COLUMNS}
    return ", ".join(f"{c} {types.get(c, 'bigint' if c in whole else 'double')}" for c in columns)


# Columns of one model run record, in log order.
SPLIT_METRICS = [
    "r2", "mae_bps", "rmse_bps", "direction_acc_all",
    "direction_acc_nonzero", "correlation", "pct_zeros",
]
# Columns of the run log that do not hold a DOUBLE.
RUN_LOG_TYPES = {
    "run_id": "bigint", "phase": "string", "model": "string", "horizon": "string",
    "n_features": "bigint", "n_train": "bigint", "n_test": "bigint", "max_depth": "bigint",
    "n_estimators": "bigint", "stopped_early": "boolean", "started_at": "timestamp",
}
RUN_LOG_COLUMNS = (
    ["run_id", "phase", "model", "horizon", "n_features", "n_train", "n_test", "train_time_sec"]
    + [f"{s}_{m}" for s in ("train", "val", "test") for m in SPLIT_METRICS]
    + ["val_directional_accuracy", "test_directional_accuracy", "max_depth",
       "n_estimators", "learning_rate", "baseline_r2", "oob_score", "stopped_early",
       "started_at"]
)
