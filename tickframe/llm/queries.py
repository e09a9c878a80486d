"""The text operators applied to the stored tables.

Each function takes the session and the folder that holds ``{table}.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (align, bpe, contamination, hmm, licenses, lines, pages, periodic, quality, repeats,
                           simhash)
from tickframe.sources.tables import read_table


def word_vocabulary() -> str:
    """The JSON text of the lower-casing word BPE in the folder ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the adaptive rules keep it."""
    return quality.quality_verdicts(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and their decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_decode(docs, word_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and texts found in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def sequence_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a language model trained on six sevenths of them."""
    docs = read_table(spark, root, "documents")
    return hmm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id and both overlaps."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.add_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.item_id", F.col("leak.question").alias("question_overlap"),
        F.col("leak.answer").alias("answer_overlap"))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    found = align.align_tokens(
        read_table(spark, root, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (folder / "piece_bpe_32k.model").read_bytes(),
        summary=lambda groups: F.when(groups != "", F.sha2(groups, 256)).otherwise(""))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold."""
    found = lines.drop_common_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def repetitive_stretches(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the strongest one and digests.

    The strongest run holds its period most often; ties go to the earlier start, then to
    the shorter period.
    """
    found = periodic.find_runs(docs.select("doc_id", "text"))

    def stronger(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        earlier = F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])
        return F.when(left > right, -1).when(left < right, 1).when(earlier, -1).otherwise(1)

    best = F.get(F.array_sort("runs", stronger), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), "runs", "collapsed").select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
