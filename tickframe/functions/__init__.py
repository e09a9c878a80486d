"""Column builders and aggregate helpers: features, ranks, quantiles, fit metrics."""
