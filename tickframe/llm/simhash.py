"""Near-duplicate detection by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most two bits share at least six of their
eight bytes.  The inverted index therefore has one posting list for every choice of
six byte positions and their values: two fingerprints meet in a list exactly if they
reach that count.  A list leaves two bytes open, so it never holds more than 65,536
fingerprints, and its members are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickframe.llm.batches import add_columns, store
from tickframe.llm.components import components

MAX_BITS = 2
SEED = 42
PAIRWISE = 64
_STEP = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's lower-cased word shingles, as an unsigned integer.

    A text shorter than one shingle counts as a single one; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _STEP):
        h = np.array([digest(joined[a:b], SEED) for a, b in
                      zip(starts[at:min(n, at + _STEP)].tolist(), last[at:at + _STEP].tolist())], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, source: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``simhash``, the fingerprint's 64 bits as a long."""
    return add_columns(df, source, StructType([StructField("simhash", LongType())]), lambda: lambda rows: [
        np.array([fingerprint(t, shingle) for t in rows], np.uint64).view(np.int64).tolist()])


def linked(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a posting list, the least one it is connected to inside the list."""
    n = len(members)
    if n <= PAIRWISE:
        near = [np.flatnonzero(np.bitwise_count(members ^ m) <= max_bits) for m in members]
        a, b = np.repeat(np.arange(n), [len(x) for x in near]), np.concatenate(near)
    else:  # few bits are open: look up every value within reach
        free = np.bitwise_or.reduce(members ^ members[0])
        bits = [np.uint64(1 << i) for i in range(64) if int(free) >> i & 1]
        order = np.argsort(members)
        ranked, pairs = members[order], []
        for k in range(1, max_bits + 1):
            for mask in combinations(bits, k):
                wanted = members ^ np.bitwise_or.reduce(np.array(mask, np.uint64))
                at = np.minimum(np.searchsorted(ranked, wanted), n - 1)
                hit = np.flatnonzero(ranked[at] == wanted)
                pairs.append((hit, order[at[hit]]))
        a, b = map(np.concatenate, zip(*pairs))
    root = members.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        if (least == root).all():
            return root
        root = least


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_bits`` of each other."""
    bytes_kept = [np.array([0 if k in pair else 255 for k in range(8)], np.uint8)
                  for pair in combinations(range(8), 2)]
    positions = [int(b.view("<i8")[0]) for b in bytes_kept]
    postings = prints.select("simhash", F.posexplode(F.array(
        *[F.col("simhash").bitwiseAND(F.lit(m)) for m in positions])).alias("positions", "bytes"))
    lists = (postings.groupBy("positions", "bytes").agg(F.collect_list("simhash").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            values = column.flatten().to_numpy().view(np.uint64)
            roots = np.concatenate([linked(values[a:b], max_bits) for a, b in zip(ends[:-1], ends[1:])]) \
                if len(ends) > 1 else values
            apart = roots != values
            yield pa.RecordBatch.from_arrays([pa.array(x[apart].view(np.int64)) for x in (values, roots)], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, key: str = "doc_id",
                    source: str = "text") -> DataFrame:
    """(key, simhash, component_id) of every row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` (two or fewer)
    bits; the component is named by the smallest id that links lead to.  Texts without
    words, null ones included, have fingerprint 0 and are linked like any other.  Rows
    without an id get the smallest id of the others, or null if there is none.
    """
    if max_bits > 2:
        raise ValueError("six shared bytes are guaranteed for at most two differing bits")
    marked = store(add_fingerprints(docs.select(key, source), source, shingle).select(key, "simhash"), "simhash")
    prints = store(marked.groupBy("simhash").agg(F.min(key).alias("first")), "distinct-simhash")
    roots = components(near_pairs(prints, max_bits))
    rooted = (prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left")
              .withColumn("root", F.coalesce("root", "simhash")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("simhash", "component_id"), "simhash").select(key, "simhash", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their component; rows sharing an id stay together."""
    gone = (near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id")
            .select("doc_id").distinct())
    return docs.join(store(gone, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
