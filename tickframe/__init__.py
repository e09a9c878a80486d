"""tickframe: limit-order-book research as composable Spark DataFrame jobs.

Book updates for any number of instruments are cleaned, sampled on a regular
clock, labelled with forward returns, turned into a 30-feature table, fitted
with linear and tree models, and judged with signal-quality tables.  Every
step is a ``DataFrame -> DataFrame`` function, so they compose with
``df.transform`` and leave physical planning to Catalyst.
"""

__all__ = ["schema"]
