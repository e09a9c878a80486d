"""Reading and writing tables: feed records, stages, run logs, manifests, models."""
