"""Relational building blocks: book cleaning, sampling, labels, splits, ordering."""
