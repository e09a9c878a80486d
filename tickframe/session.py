"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# UTC days, adaptive re-planning (runtime broadcast of small sides, skew
# splits, partition coalescing) and Arrow transfer for the pandas paths.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark
