"""The feature manifest: which features exist, in which group and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.schema import FEATURE_GROUPS, FEATURES

# One-line description of each feature, in manifest order.
DESCRIPTIONS = {
    "spread_bps": "best ask minus best bid over the mid, in basis points",
    "mid_price_usd": "mid price in dollars",
    "imbalance_0": "top-of-book size imbalance",
    "cumulative_imbalance": "size imbalance over levels 0-2",
    "momentum_5": "log-mid change over 5 snapshots",
    "momentum_10": "log-mid change over 10 snapshots",
    "momentum_20": "log-mid change over 20 snapshots",
    "volatility_10": "sample std of the lagged return over 10 snapshots",
    "volatility_20": "sample std of the lagged return over 20 snapshots",
    "microprice_mom": "dollar mid change from 6 to 1 snapshots back",
    "flow_0": "lagged change of bid minus ask size at the touch",
    "bid_slope": "bid price drop from level 0 to 2 over the mid",
    "ask_slope": "ask price rise from level 0 to 2 over the mid",
    "total_depth": "resting size over levels 0-2, both sides",
    "imbalance_change": "imbalance change from 6 to 1 snapshots back",
    "persistent_imbalance": "mean imbalance over the previous 20 snapshots",
    "spread_change": "spread change from 6 to 1 snapshots back",
    "spread_vol_ratio": "spread over 20-snapshot volatility",
    "vol_ratio": "10-snapshot over 20-snapshot volatility",
    "imb_vol_interaction": "imbalance times 10-snapshot volatility",
    "spread_mom_interaction": "spread times absolute 10-snapshot momentum",
    "imbalance_1": "size imbalance at level 1",
    "imbalance_2": "size imbalance at level 2",
    "ofi_simple": "lagged flow over current depth",
    "spread_volatility": "sample std of the spread over the previous 20 snapshots",
    "spread_depth_ratio": "spread over total depth",
    "effective_spread": "spread over 10-snapshot volatility",
    "price_acceleration": "10-snapshot momentum change over 11 snapshots",
    "volume_acceleration": "relative depth change over 11 snapshots",
    "momentum_alignment": "mean sign of the three momenta",
}

# Features dropped from the set, with the reason.
REMOVED = {
    "microprice": "says the same as mid_price_usd",
    "depth_asymmetry": "says the same as cumulative_imbalance",
}

# Published work that the research features follow.
CITATIONS = {
    "ofi_simple": "Cont et al. (2014), Journal of Financial Econometrics",
    "effective_spread": "Hasbrouck (2009), Journal of Finance",
    "price_acceleration": "Zhang et al. (2019), IEEE Transactions",
    "volume_acceleration": "Cartea and Jaimungal (2015), Cambridge University Press",
}


def feature_manifest(spark: SparkSession) -> DataFrame:
    """One-row manifest: groups, ordered feature list, count, descriptions, removals, citations."""
    row = {
        "n_features": len(FEATURES),
        "features": FEATURES,
        "groups": FEATURE_GROUPS,
        "descriptions": DESCRIPTIONS,
        "removed": REMOVED,
        "citations": CITATIONS,
    }
    return spark.createDataFrame([row]).select(
        F.col("n_features").cast("bigint"), "features", "groups", "descriptions", "removed", "citations")


def write_feature_manifest(spark: SparkSession, path: str) -> None:
    feature_manifest(spark).coalesce(1).write.mode("overwrite").json(path)
