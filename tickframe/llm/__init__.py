"""Operators that turn raw text, pages and conversations into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the stored tables.  Null texts count as empty throughout.
"""
