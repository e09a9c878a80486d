"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage reads what the one before it kept.  All but the last return the columns
of the documents table.  Null and empty texts count as empty documents, which the quality
rules reject; repeated rows and very long texts are handled as the operators say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, contamination, quality, repeats, simhash
from tickframe.llm.batches import free_name, store
from tickframe.llm.queries import word_vocabulary
from tickframe.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the adaptive quality rules reject."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.keep_one(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document with no text left goes."""
    return repeats.without_repeats(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = free_name(docs, "leaks")
    found = contamination.add_leaks(docs, read_table(spark, root, "benchmark"), into=leaks)
    return found.where(F.size(leaks) == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text and decode it again, which gives the text as a model sees it.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    return bpe.encode_decode(docs, word_vocabulary()).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
