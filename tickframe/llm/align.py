"""Align the tokens of two tokenizers over the same bytes.

Byte offsets where tokens of both end cut a text into groups.  Inside a group, every pair
of tokens that share a byte is a link, and links are counted over the whole corpus: they
tell which token of one vocabulary stands for which of the other.

A long text is cut into parts, each tokenizer at its own first safe place after a border.
A part gives a fragment: an open start, closed groups and an open end.  Joining fragments
is associative, so a tree of Spark tasks composes them in any bracketing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickframe.llm.batches import slices, store, texts
from tickframe.llm.bpe import byte_letters

# How a byte-level BPE tokenizer splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A run of letters or digits ends here, whatever lies before or after.
WORD_END = regex.compile(r"\p{L}(?=[\p{P}\p{N}\s])|\p{N}(?=[\p{P}\p{L}\s])")
FANOUT = 8
BLOCK_BYTES = 1 << 20  # texts aligned at once; their tokens take about a hundred times as much memory


class ByteTokens:
    """A byte-level BPE vocabulary, from a tokenizer's JSON text, whose ids follow its merges."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, special = spec["model"], {t["id"] for t in spec["added_tokens"]}
        value = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(value[c] for c in t): i for t, i in model["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    def encode(self, parts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(p, disallowed_special=()) for p in parts]

    def cut(self, text: str, at: int) -> int:
        """The first place from ``at`` on where the text can be encoded in two parts."""
        found = WORD_END.search(text, at)
        return found.end() if found else len(text)


class PieceTokens:
    """A sentence-piece BPE model that puts a space before a text and falls back to bytes."""

    def __init__(self, source: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=source)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(names)]
        self.joined = "".join({p[i - 1] for p in names for i in range(1, len(p)) if p[i] == "▁"} | {"▁", " "})
        self.before_space = regex.compile(f"[^{regex.escape(self.joined)}](?= [^ ])")

    def encode(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of texts that all start with a space, which the model itself adds."""
        return [np.array(x, np.int64) for x in self.model.encode([p[1:] for p in parts], num_threads=1)]

    def cut(self, text: str, at: int) -> int:
        """As for :class:`ByteTokens`: before a space and more, where no piece joins the two sides."""
        found = self.before_space.search(text, at)
        return found.end() if found else len(text)


class Groups(NamedTuple):
    """Closed groups: their text, where each ends in it, links as ``a * size of b + b``, and where each ends in them."""

    text: np.ndarray
    text_ends: np.ndarray
    links: np.ndarray
    link_ends: np.ndarray


class Tables:
    """Byte lengths and decimal digits of the token ids of both vocabularies."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.lengths = [np.array([len(p) for p in side], np.int64) for side in (a, b)]
        self.size = len(b)
        n = max(len(a), len(b))
        self.digits = np.array([list(str(i).ljust(len(str(n)), "0").encode()) for i in range(n)], np.uint8)
        self.width = np.array([len(str(i)) for i in range(n)], np.int64)

    def close(self, a: np.ndarray, b: np.ndarray) -> Groups:
        """The groups of two token sequences that start and end at the same bytes."""
        if not len(a):
            none = np.empty(0, np.int64)
            return Groups(none.astype(np.uint8), none, none, none)
        ends = [np.cumsum(n[x]) for n, x in zip(self.lengths, (a, b))]
        ends_here = np.zeros((2, ends[0][-1] + 1), bool)
        for row, e in zip(ends_here, ends):
            row[e] = True
        cuts = np.flatnonzero(ends_here[0] | ends_here[1])
        in_a, in_b = ends_here[0][cuts], ends_here[1][cuts]
        # Between two neighbouring ends of either kind lies one token of each.
        links = a[np.cumsum(in_a) - in_a].astype(np.int64) * self.size + b[np.cumsum(in_b) - in_b]
        both = in_a & in_b
        group = np.cumsum(both) - both
        group_a, group_b = group[in_a], group[in_b]
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        at_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
        at_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
        ids = np.empty(len(a) + len(b), np.int64)
        ids[at_a], ids[at_b] = a, b
        after = np.cumsum(n_a + n_b) - 1
        mark = np.full(len(ids), ord(","), np.uint8)
        mark[after - n_b], mark[after] = ord("|"), ord(";")
        width = self.width[ids]
        stops = np.cumsum(width + 1)
        text = np.empty(stops[-1], np.uint8)
        for k in range(self.digits.shape[1]):
            has = width > k
            text[(stops - width - 1)[has] + k] = self.digits[ids[has], k]
        text[stops - 1] = mark
        return Groups(text, stops[after], links, np.flatnonzero(both) + 1)


class Fragment(NamedTuple):
    """What is known of a stretch of a text; tokens are rows of ids and of end offsets.

    Without a common end (``cut``) all tokens are in ``start``.  Otherwise ``start`` ends
    at the first common end, and ``end`` holds the tokens after the last.
    """

    start: tuple[np.ndarray, np.ndarray]
    cut: bool
    text: bytes
    n_groups: int
    links: np.ndarray
    end: tuple[np.ndarray, np.ndarray]

    def pack(self) -> list:
        tokens = [np.ascontiguousarray(x, np.int64).tobytes() for x in (*self.start, *self.end)]
        return [*tokens, self.cut, self.text, self.n_groups, self.links.tobytes()]

    @staticmethod
    def unpack(row: dict) -> Fragment:
        a, b, c, d = (np.frombuffer(row[n], np.int64).reshape(2, -1) for n in ("start_a", "start_b", "end_a", "end_b"))
        return Fragment((a, b), row["cut"], row["closed"], row["n_groups"], np.frombuffer(row["closed_links"], np.int64), (c, d))


_NO_TOKENS = np.empty((2, 0), np.int64)


def fragment(tables: Tables, a: np.ndarray, b: np.ndarray) -> Fragment:
    """The fragment of two token sequences over one stretch, or over stretches that overlap."""
    common = np.intersect1d(a[1], b[1], assume_unique=True)
    if not len(common):
        return Fragment((a, b), False, b"", 0, np.empty(0, np.int64), (_NO_TOKENS, _NO_TOKENS))
    (a0, a1), (b0, b1) = (np.searchsorted(x[1], common[[0, -1]], "right") for x in (a, b))
    inner = tables.close(a[0, a0:a1], b[0, b0:b1])
    return Fragment((a[:, :a0], b[:, :b0]), True, inner.text.tobytes(), len(inner.text_ends), inner.links,
                    (a[:, a1:], b[:, b1:]))


def _nothing(tables: Tables) -> Fragment:
    return fragment(tables, _NO_TOKENS, _NO_TOKENS)


def join(tables: Tables, f: Fragment, g: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    left = f.end if f.cut else f.start
    middle = fragment(tables, *(np.concatenate(x, axis=1) for x in zip(left, g.start)))
    if not f.cut and not g.cut:
        return middle
    text, n, links = middle.text, middle.n_groups, middle.links
    start, end = middle.start, middle.end
    if f.cut:  # the middle starts at a common end, so its first group is closed
        if middle.cut:
            first = tables.close(start[0][0], start[1][0])
            text, n, links = first.text.tobytes() + text, n + len(first.text_ends), np.r_[first.links, links]
        else:
            end = start
        start, text, n, links = f.start, f.text + text, f.n_groups + n, np.r_[f.links, links]
    if g.cut:
        end, text, n, links = g.end, text + g.text, n + g.n_groups, np.r_[links, g.links]
    return Fragment(start, True, text, n, links, end)


def _same_bytes(pieces: list[bytes], ids: np.ndarray, text: bytes) -> bool:
    return b"".join(map(pieces.__getitem__, ids.tolist())) == text


Setup = Callable[[], tuple[ByteTokens, PieceTokens, Tables]]


def _deltas(places: np.ndarray) -> bytes:
    """Sorted small numbers as steps, low bytes first and high bytes last, so that they compress well."""
    steps = np.diff(np.sort(places), prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _places(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4")[:, 0],
                     dtype=np.int64)


def _block(ids: pa.Array, counts: list[np.ndarray], groups: list[bytes], links: np.ndarray, link_ends: np.ndarray,
           schema: pa.Schema) -> pa.RecordBatch:
    """Result rows that share one list of distinct linked pairs, which the first row holds."""
    pairs, place, n = np.unique(links, return_inverse=True, return_counts=True)
    bounds = np.r_[0, link_ends]
    rows = len(ids)
    own = [_deltas(place[s:e]) for s, e in zip(bounds, bounds[1:])]
    only_first = lambda x: pa.array([x, *[None] * (rows - 1)], pa.list_(pa.int64()))
    made = [ids, *counts, np.diff(bounds), [g[:-1].decode() for g in groups],
            [uuid4().int >> 65] * rows, own, only_first(pairs), only_first(n)]
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, schema.types)], schema=schema)


def _align_short(setup: Setup, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, tables = setup()
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                raw = [b" " + t if t else b"" for t in texts(part.column("text"))]
                full = [t.decode() for t in raw]
                ids_a, ids_b = (_encode_full(x, full) for x in (a, b))
                good = [_same_bytes(a.pieces, x, t) and _same_bytes(b.pieces, y, t)
                        for x, y, t in zip(ids_a, ids_b, raw)]
                ids_a, ids_b = ([x if g else x[:0] for x, g in zip(ids, good)] for ids in (ids_a, ids_b))
                all_a, all_b = np.concatenate(ids_a), np.concatenate(ids_b)
                g = tables.close(all_a, all_b)
                # A text ends where the bytes of its tokens end, and so does a group.
                size = np.cumsum([len(t) if ok else 0 for t, ok in zip(raw, good)])
                stop = np.cumsum(tables.lengths[0][all_a])
                n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
                ends_b = np.cumsum(tables.lengths[1][all_b])
                last = np.searchsorted(np.intersect1d(stop, ends_b, assume_unique=True), size, "right")
                text_ends, link_ends = (np.r_[0, x][last] for x in (g.text_ends, g.link_ends))
                text = g.text.tobytes()
                groups = [text[s:e] for s, e in zip([0, *text_ends.tolist()], text_ends.tolist())]
                yield _block(part.column("id"), [n_a, n_b, np.diff(last, prepend=0)], groups, g.links, link_ends, schema)
    return run


def _encode_full(tokens: ByteTokens | PieceTokens, full: list[str]) -> list[np.ndarray]:
    """Ids of whole texts with a space before them; empty texts have none."""
    found = iter(tokens.encode([t for t in full if t]))
    return [next(found) if t else np.empty(0, np.int64) for t in full]


def _cut_long(setup: Setup, schema: pa.Schema, part_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, _ = setup()
        for batch in batches:
            for row in range(batch.num_rows):
                text, key = " " + batch.column("text")[row].as_py(), uuid4().hex
                borders = range(part_chars, len(text), part_chars)
                cuts = [[0, *(t.cut(text, at) for at in borders), len(text)] for t in (a, b)]
                offsets = [0, 0]
                for k in range(len(borders) + 1):
                    parts = [text[c[k]:c[k + 1]] for c in cuts]
                    own = [batch.column("id").slice(row, 1), [key], [k], *[[p] for p in parts], *[[n] for n in offsets]]
                    offsets = [n + len(p.encode()) for n, p in zip(offsets, parts)]
                    yield pa.RecordBatch.from_arrays(
                        [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(own, schema.types)], schema=schema)
    return run


def _align_parts(setup: Setup, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, tables = setup()
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch.column(c)[row].as_py() for c in batch.schema.names if c != "id"}
                sides, good = [], True
                for tokens, text, offset in ((a, r["text_a"], r["offset_a"]), (b, r["text_b"], r["offset_b"])):
                    ids = _encode_full(tokens, [text])[0].astype(np.int64)
                    good &= _same_bytes(tokens.pieces, ids, text.encode())
                    ends = offset + np.cumsum([len(tokens.pieces[i]) for i in ids.tolist()], dtype=np.int64)
                    sides.append(np.stack([ids, ends]))
                found = fragment(tables, *sides) if good else _nothing(tables)
                counts = [x.shape[1] for x in sides]
                yield _fragment_row(batch.column("id").slice(row, 1), [r["key"], r["part"], good, *counts], found, schema)
    return run


def _fragment_row(ids: pa.Array, head: list, found: Fragment, schema: pa.Schema) -> pa.RecordBatch:
    made = [ids, *[pa.array([x], t) for x, t in zip(head + found.pack(), schema.types[1:])]]
    return pa.RecordBatch.from_arrays(made, schema=schema)


def _join_parts(setup_tables: Callable[[], Tables], schema: pa.Schema):
    def run(group: pa.Table) -> pa.Table:
        tables = setup_tables()
        rows = group.drop_columns(["id"]).sort_by("part").to_pylist()
        good = all(r["good"] for r in rows)
        parts = map(Fragment.unpack, rows if good else [])
        found = reduce(partial(join, tables), parts) if good else _nothing(tables)
        head = [rows[0]["key"], rows[0]["part"] // FANOUT, good,
                sum(r["n_a"] for r in rows), sum(r["n_b"] for r in rows)]
        return pa.Table.from_batches([_fragment_row(group.column("id").combine_chunks().slice(0, 1), head, found, schema)])
    return run


def _finish(setup_tables: Callable[[], Tables], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = setup_tables()
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch.column(c)[row].as_py() for c in batch.schema.names if c != "id"}
                f = Fragment.unpack(r)
                first = tables.close(f.start[0][0], f.start[1][0]) if r["good"] else None
                n = [r["n_a"], r["n_b"], f.n_groups + len(first.text_ends)] if first else [0, 0, 0]
                text = first.text.tobytes() + f.text if first else b""
                links = np.r_[first.links, f.links] if first else np.empty(0, np.int64)
                yield _block(batch.column("id").slice(row, 1), [[x] for x in n], [text], links, np.array([len(links)]), schema)
    return run


def _once(make: Callable) -> Callable:
    """``make`` called once a task, on first use."""
    held: list = []

    def get():
        if not held:
            held.append(make())
        return held[0]
    return get


def align_tokens(df: DataFrame, byte_vocabulary: str, piece_model: bytes, id_column: str = "doc_id",
                 source: str = "text", part_chars: int = 1 << 18,
                 summary: Callable[[Column], Column] | None = None) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, one row per text.

    Tokenizer A (``byte_vocabulary``, JSON text of a byte-level BPE) encodes each text with a
    space before it, as B (``piece_model``) does by itself; strings of special tokens are
    plain text.  ``groups`` lists ids as ``a1,a2|b1;a3|b2``.  ``n_best`` counts the links
    whose pair is the most frequent one of its B token in all texts, ties included, and
    ``count_sum`` adds up the pair counts over the links.

    ``groups`` takes several times the room of the text; ``summary`` may turn it into what is
    needed of it, such as a digest, before anything is stored.

    Null and empty texts, and texts whose bytes either tokenizer changes, have no tokens,
    zero counts and empty ``groups``.  Repeated rows each give a row and count each time.
    Texts over ``part_chars`` characters are encoded in parts by several tasks.  Only the id
    column is carried over, so other columns cannot clash.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))

    def setup():
        a, b = ByteTokens(shared.value[0]), PieceTokens(shared.value[1])
        return a, b, Tables(a.pieces, b.pieces)

    setup = _once(setup)
    tables = lambda: setup()[2]
    rows = df.select(F.col(id_column).alias("id"), F.col(source).alias("text"))
    own = rows.schema["id"]
    result = _schema(own, "n_a long, n_b long, n_groups long, n_links long, groups string, "
                          "block long, places binary, pairs array<long>, pair_counts array<long>")
    cut = _schema(own, "key string, part int, text_a string, text_b string, offset_a long, offset_b long")
    pieces = _schema(own, "key string, part int, good boolean, n_a long, n_b long, start_a binary, start_b binary, "
                          "end_a binary, end_b binary, cut boolean, closed binary, n_groups long, closed_links binary")
    arrow = to_arrow_schema
    long = F.char_length("text") > part_chars
    short = rows.where(~long | F.col("text").isNull()).mapInArrow(_align_short(setup, arrow(result)), result)
    parts = store(rows.where(long).mapInArrow(_cut_long(setup, arrow(cut), part_chars), cut), "text-parts")
    last = parts.agg(F.max("part")).first()[0]
    found = short
    if last is not None:
        open_parts = store(parts.repartition("key", "part").mapInArrow(_align_parts(setup, arrow(pieces)), pieces), "fragments")
        while last:
            open_parts = store(open_parts.groupBy("key", F.expr(f"part div {FANOUT}"))
                               .applyInArrow(_join_parts(tables, arrow(pieces)), pieces), "fragments")
            last //= FANOUT
        found = short.unionByName(open_parts.mapInArrow(_finish(tables, arrow(result)), result))
    if summary:
        found = found.withColumn("groups", summary(F.col("groups")))
    return _count_links(store(found, "alignments"), len(PieceTokens(piece_model).pieces)).withColumnRenamed("id", id_column)


def _schema(own: StructField, rest: str) -> StructType:
    return StructType([own, *StructType.fromDDL(rest).fields])


def _count_links(found: DataFrame, b_size: int) -> DataFrame:
    """Add the corpus-wide counts of the linked pairs to the results of :func:`align_tokens`.

    Rows were written in blocks with one list of distinct pairs each, so that a pair is
    looked up once a block, not once a text.
    """
    pairs = found.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "pair_counts")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.pair_counts").alias("n"))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    b = F.pmod("pair", F.lit(b_size))
    # One row per token of B: bounded by its vocabulary.
    best = counts.groupBy(b.alias("b")).agg(F.max("total").alias("most"))
    counts = counts.join(F.broadcast(best), b == F.col("b")).select(
        "pair", "total", (F.col("total") == F.col("most")).alias("best"))
    looked = pairs.join(counts, "pair").select("block", "place", "total", "best")
    out = _schema(found.schema["id"], "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long")
    out.add(found.schema["groups"])
    arrow = to_arrow_schema(out)

    def add_up(texts_: pa.Table, counted: pa.Table) -> pa.Table:
        total, best = np.zeros(counted.num_rows, np.int64), np.zeros(counted.num_rows, np.int64)
        place = counted.column("place").to_numpy()
        total[place], best[place] = counted.column("total").to_numpy(), counted.column("best").to_numpy()
        own = [_places(x) for x in texts_.column("places").to_pylist()]
        made = {"n_best": pa.array([int(best[x].sum()) for x in own], pa.int64()),
                "count_sum": pa.array([int(total[x].sum()) for x in own], pa.int64())}
        return pa.table([made[n] if n in made else texts_.column(n) for n in arrow.names], schema=arrow)

    rows = found.select("id", "n_a", "n_b", "n_groups", "n_links", "groups", F.col("block").alias("own"), "places")
    return rows.groupBy("own").cogroup(looked.groupBy("block")).applyInArrow(add_up, out)
