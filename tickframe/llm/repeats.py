"""Removing passages that an earlier document already holds, byte by byte.

A byte is removed when it lies in a 50-byte string that also starts in a document
with a smaller id.  In the suffix order of all documents such strings stand next to
each other, and the nearest entry of an earlier document (the longest-previous-factor
array) tells whether a string has been seen.  To build that order in pieces:

1. Every 50-byte string has an anchor: the 20-byte piece in it whose hash is least.
   Equal strings have equal anchors, so strings are compared anchor by anchor.
   Neighbouring strings mostly share their anchor; together they are its context.
2. Contexts are compared by hash across the corpus.  If an earlier document holds the
   same context, all strings in it are repeats.
3. Where one anchor occurs in different contexts, only parts of them can be repeats.
   These contexts alone are sorted into suffix order, string by string.

Documents are grouped into blocks of a few megabytes of text, and anchors into buckets; both
grow in number, not in size, with the corpus.  Each block sends a context once,
however many copies it holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, LongType, StringType, StructField, StructType)

LENGTH = 50
PIECE = 20
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
CHUNK_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max

_POSITION = np.uint64((1 << 28) - 1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        p = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        p[0] = 1
        known = _powers[base] = np.multiply.accumulate(p)
    return known[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Contexts:
    """Anchor contexts in text order; string starts run from ``first`` to ``last``."""

    doc: np.ndarray      # index of the text
    first: np.ndarray    # within the text
    last: np.ndarray
    anchor: np.ndarray   # hash of the anchor piece
    context: np.ndarray  # hash of the whole context and the anchor's place in it


def contexts(texts: list[bytes]) -> Contexts:
    """The anchor contexts of all 50-byte strings of the texts."""
    parts, held, size = [], [], 0
    for i, t in enumerate(texts):
        if len(t) < LENGTH:
            continue
        if held and size + len(t) > CHUNK_BYTES:
            parts.append(_chunk_contexts(texts, held))
            held, size = [], 0
        held.append(i)
        size += len(t)
    if held:
        parts.append(_chunk_contexts(texts, held))
    if not parts:
        return Contexts(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    return Contexts(*map(np.concatenate, zip(*parts)))


def _chunk_contexts(texts: list[bytes], held: list[int]) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join([texts[i] for i in held]), np.uint8)
    n = len(data)
    ends = np.cumsum([len(texts[i]) for i in held])
    starts = np.concatenate(([0], ends[:-1]))
    back = _power(pow(_BASE, -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=sums[1:])
    piece = _mix((sums[PIECE:] - sums[:-PIECE]) * back[: n - PIECE + 1])
    least = (piece & ~_POSITION) | np.arange(len(piece), dtype=np.uint64)
    width, wanted = 1, LENGTH - PIECE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & _POSITION).astype(np.int64)
    inside = np.ones(len(at), bool)
    for e in ends[:-1]:
        inside[max(0, e - LENGTH + 1):e] = False
    start = np.flatnonzero(inside)
    new = np.ones(len(start), bool)
    new[1:] = (at[start[1:]] != at[start[:-1]]) | (np.diff(start) > 1)
    opens = np.flatnonzero(new)
    first, last = start[opens], start[np.concatenate((opens[1:], [len(start)])) - 1]
    at = at[first]
    whole = (sums[last + LENGTH] - sums[first]) * back[first]
    place = ((at - first) * 128 + (last - first)).astype(np.uint64)
    doc = np.searchsorted(ends, first, "right")
    return (np.asarray(held)[doc], first - starts[doc], last - starts[doc], piece[at],
            _mix(whole ^ _mix(place + np.uint64(1))))


def planes(ids: np.ndarray) -> bytes:
    """Integers stored byte by byte, so that compression drops their unused high bytes."""
    return np.ascontiguousarray(ids.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


MESSAGE = StructType([StructField("bucket", LongType()), StructField("block", LongType()),
                      StructField("anchors", BinaryType()), StructField("contexts", BinaryType()),
                      StructField("docs", BinaryType()), StructField("strings", BinaryType())])
REPLY = StructType([StructField("block", LongType()), StructField("bucket", LongType()),
                    StructField("stage", LongType()), StructField("places", BinaryType()),
                    StructField("docs", BinaryType()), StructField("sizes", BinaryType())])


def _table(rows: list[tuple], schema: StructType) -> pa.Table:
    types = [pa.binary() if isinstance(f.dataType, BinaryType) else pa.int64() for f in schema]
    columns = list(zip(*rows)) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)


class Block:
    """The documents of one block and their distinct contexts, in bucket order."""

    def __init__(self, table: pa.Table, key: str, source: str, n_buckets: int):
        self.texts = [x or b"" for x in table.column(source).cast(pa.binary()).to_pylist()]
        self.ids = np.array([NO_ID if x is None else x for x in table.column(key).to_pylist()], np.int64)
        c = self.found = contexts(self.texts)
        docs = self.ids[c.doc]
        bucket = (c.anchor % np.uint64(n_buckets)).astype(np.int64)
        order = np.lexsort((docs, c.context, c.anchor, bucket))
        new = np.ones(len(order), bool)
        a, b = order[1:], order[:-1]
        new[1:] = (c.anchor[a] != c.anchor[b]) | (c.context[a] != c.context[b])
        self.one = order[new]                       # one occurrence of each distinct context
        self.entry = np.empty(len(order), np.int64)  # of each occurrence
        self.entry[order] = np.cumsum(new) - 1
        self.first = docs[self.one]
        self.anchor, self.context = c.anchor[self.one], c.context[self.one]
        buckets = bucket[self.one]
        edges = np.concatenate(([0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)])) \
            if len(buckets) else np.zeros(1, np.int64)
        self.spans = {int(buckets[a]): (int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])}

    def string(self, entry: int) -> bytes:
        i, c = self.one[entry], self.found
        return self.texts[c.doc[i]][c.first[i]:c.last[i] + LENGTH]

    def learn(self, replies: pa.Table) -> np.ndarray:
        """Take over the first documents found elsewhere; return which contexts are mixed."""
        mixed = np.zeros(len(self.one), bool)
        for r in replies.to_pylist():
            if r["stage"] == 1:
                at = self.spans[r["bucket"]][0] + np.frombuffer(r["places"], "<u4").astype(np.int64)
                self.first[at] = unplanes(r["docs"])
                mixed[at] = np.frombuffer(r["sizes"], np.uint8) > 0
        return mixed


def _send_contexts(n_buckets: int, key: str, source: str):
    def send(table: pa.Table) -> pa.Table:
        block, own = Block(table, key, source, n_buckets), table.column("_block")[0].as_py()
        return _table([(bucket, own, (block.anchor[a:b] // np.uint64(n_buckets)).astype("<u4").tobytes(),
                        block.context[a:b].tobytes(), planes(block.first[a:b]), b"")
                       for bucket, (a, b) in block.spans.items()], MESSAGE)

    return send


def _first_documents(table: pa.Table) -> pa.Table:
    """For each context of a bucket its first document, and whether its anchor has other contexts.

    Only what the sending block cannot know is sent back.
    """
    rows = table.to_pylist()
    anchor = np.concatenate([np.frombuffer(r["anchors"], "<u4") for r in rows])
    context = np.concatenate([np.frombuffer(r["contexts"], "<u8") for r in rows])
    doc = np.concatenate([unplanes(r["docs"]) for r in rows])
    order = np.lexsort((doc, context, anchor))
    a, b = order[1:], order[:-1]
    new_anchor = np.concatenate(([True], anchor[a] != anchor[b]))
    new = new_anchor | np.concatenate(([True], context[a] != context[b]))
    first = np.empty_like(doc)
    first[order] = doc[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    group = np.cumsum(new_anchor) - 1
    mixed = np.empty(len(doc), bool)
    mixed[order] = (np.bincount(group, new) > 1)[group]
    out, start = [], 0
    for r in rows:
        part = slice(start, start := start + len(r["anchors"]) // 4)
        told = np.flatnonzero((first[part] < doc[part]) | mixed[part])
        if len(told):
            out.append((r["block"], r["bucket"], 1, told.astype("<u4").tobytes(),
                        planes(first[part][told]), mixed[part][told].astype(np.uint8).tobytes()))
    return _table(out, REPLY)


def _send_mixed(n_buckets: int, key: str, source: str):
    def send(_, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return _table([], MESSAGE)
        block, own = Block(table, key, source, n_buckets), table.column("_block")[0].as_py()
        mixed = block.learn(replies)
        out = []
        for bucket, (a, b) in block.spans.items():
            at = np.flatnonzero(mixed[a:b])
            if len(at):
                strings = [block.string(a + i) for i in at]
                out.append((bucket, own, at.astype("<u4").tobytes(),
                            np.array([len(s) for s in strings], "<u4").tobytes(),
                            planes(block.first[a + at]), b"".join(strings)))
        return _table(out, MESSAGE)

    return send


def first_in_suffix_order(data: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each 50-byte string, the first document that holds it.

    The strings are sorted, equal ones by document.  A string whose neighbour before
    it is equal has an earlier match there; the head of the run is the earliest.
    """
    strings = np.lib.stride_tricks.sliding_window_view(data + np.uint8(1), LENGTH)[starts]
    strings = np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel()  # no byte of UTF-8 is 255
    by_doc = np.argsort(docs, kind="stable")
    order = by_doc[np.argsort(strings[by_doc], kind="stable")]
    ranked = strings[order]
    head = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    first = np.empty_like(docs)
    first[order] = docs[order[np.flatnonzero(head)]][np.cumsum(head) - 1]
    return first


def _match_strings(table: pa.Table) -> pa.Table:
    """The first document of every string in the contexts whose anchors are shared."""
    rows = table.to_pylist()
    sizes = np.concatenate([np.frombuffer(r["contexts"], "<u4") for r in rows]).astype(np.int64)
    docs = np.concatenate([unplanes(r["docs"]) for r in rows])
    data = np.frombuffer(b"".join([r["strings"] for r in rows]), np.uint8)
    counts = sizes - LENGTH + 1
    begins = np.concatenate(([0], np.cumsum(counts)))
    offset = np.cumsum(sizes) - sizes
    starts = np.arange(begins[-1]) + np.repeat(offset - begins[:-1], counts)
    own = np.repeat(docs, counts)
    first = first_in_suffix_order(data, starts, own)
    earlier = np.add.reduceat(first < own, begins[:-1]) > 0
    out, start = [], 0
    for r in rows:
        part = slice(start, start := start + len(r["anchors"]) // 4)
        told = np.flatnonzero(earlier[part])
        if len(told):
            at = np.concatenate([first[begins[part][i]:begins[part][i] + counts[part][i]] for i in told])
            out.append((r["block"], r["bucket"], 2,
                        np.frombuffer(r["anchors"], "<u4")[told].tobytes(), planes(at),
                        counts[part][told].astype("<u4").tobytes()))
    return _table(out, REPLY)


def _remove(n_buckets: int, key: str, source: str, kept: list[str], schema: pa.Schema, as_text: bool):
    def remove(_, table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        block = Block(table, key, source, n_buckets)
        block.learn(replies)
        c, ids = block.found, block.ids
        ends = np.cumsum([len(t) + 1 for t in block.texts])
        begins = ends - [len(t) + 1 for t in block.texts]
        change = np.zeros(int(ends[-1]) + 1, np.int32)
        whole = np.flatnonzero(block.first[block.entry] < ids[c.doc])
        np.add.at(change, begins[c.doc[whole]] + c.first[whole], 1)
        np.add.at(change, begins[c.doc[whole]] + c.last[whole] + LENGTH, -1)
        occurrences = np.argsort(block.entry, kind="stable")
        bounds = np.searchsorted(block.entry[occurrences], np.arange(len(block.one) + 1))
        for r in replies.to_pylist():
            if r["stage"] != 2:
                continue
            firsts, at = unplanes(r["docs"]), 0
            for place, n in zip(np.frombuffer(r["places"], "<u4"), np.frombuffer(r["sizes"], "<u4")):
                e, seen = block.spans[r["bucket"]][0] + int(place), firsts[at:at + n]
                at += int(n)
                for i in occurrences[bounds[e]:bounds[e + 1]]:
                    s = begins[c.doc[i]] + c.first[i] + np.flatnonzero(seen < ids[c.doc[i]])
                    np.add.at(change, s, 1)
                    np.add.at(change, s + LENGTH, -1)
        gone = np.cumsum(change) > 0
        rest, spans = [], []
        for text, a in zip(block.texts, begins):
            inside = gone[a:a + len(text)]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])))).reshape(-1, 2)
            spans.append([{"start": int(x), "end": int(y)} for x, y in edges])
            rest.append(np.frombuffer(text, np.uint8)[~inside].tobytes() if len(edges) else text)
        return pa.table([table.column(k) for k in kept]
                        + [pa.array([r.decode("utf-8", "ignore") for r in rest]) if as_text else pa.array(rest, pa.binary()),
                           pa.array(spans, schema.field("removed").type)],
                        schema=schema)

    return remove


def remove_repeats(docs: DataFrame, key: str = "doc_id", source: str = "text",
                   as_text: bool = False) -> DataFrame:
    """Add ``rest`` (the bytes left) and ``removed`` (the spans taken out) to every row.

    Spans are byte offsets, end excluded, and as long as possible.  Matches never cross
    documents, and are judged on the input texts.  A null text counts as empty.  Rows
    with the same id do not remove each other's text; a null id comes after all others.
    A cut can run through a UTF-8 character, so ``rest`` is binary; with ``as_text`` it is a
    string without such broken characters.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    docs = docs.drop("rest", "removed")
    size = docs.agg(F.sum(F.octet_length(source))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each block writes at most one row per bucket, so there are fewer buckets than blocks.
    n = max(math.ceil(size / BUCKET_BYTES), tasks // 2, 1)
    blocks = docs.withColumn("_block", F.pmod(F.xxhash64(key, source),
                                              F.lit(max(math.ceil(size / BLOCK_BYTES), tasks))))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    out = StructType(docs.schema.fields + [StructField("rest", StringType() if as_text else BinaryType()),
                                           StructField("removed", ArrayType(span))])
    # All three passes read one shuffle of the documents.
    seen = (blocks.groupBy("_block").applyInArrow(_send_contexts(n, key, source), MESSAGE)
            .groupBy("bucket").applyInArrow(_first_documents, REPLY))
    parts = (blocks.groupBy("_block").cogroup(seen.groupBy("block"))
             .applyInArrow(_send_mixed(n, key, source), MESSAGE)
             .groupBy("bucket").applyInArrow(_match_strings, REPLY))
    return (blocks.groupBy("_block").cogroup(seen.unionByName(parts).groupBy("block"))
            .applyInArrow(_remove(n, key, source, docs.columns, to_arrow_schema(out), as_text), out))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; those with none left are dropped.

    ``n_chars``, where present, follows the new text.  Documents that were empty before stay as they are.
    """
    row = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("whole"), F.struct("*").alias("row"))
    found = remove_repeats(row, "id", "whole", as_text=True)
    cut = F.size("removed") > 0
    kept = found.withColumn("text", F.when(cut, F.col("rest")).otherwise(F.col("whole"))).where(
        ~cut | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("row.n_chars"))
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
