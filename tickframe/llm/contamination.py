"""Finding benchmark items inside training documents.

Test items are cut into chunks of up to 32 words and indexed with BM25 weights.  Every
document is read in overlapping 64-word passages, so each chunk that a document holds
lies whole in some passage.  Each passage is a query; block-max WAND finds all chunks
that reach the threshold without scoring the others.  The items found are then verified
word by word, question and answer apart.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tickframe.llm.batches import add_columns
from tickframe.llm.licenses import fold

CHUNK = 32
PASSAGE = 2 * CHUNK
K1, B = 1.2, 0.75
# Share of a chunk's own score that a passage must reach, and of an item's five-word
# shingles that the document must hold.
MIN_SCORE = 0.8
MIN_OVERLAP = 0.8
SHINGLE = 5
POSTING_BLOCK = 32
RANGES = 64
SHARD_BYTES = 4 << 20


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and of its answer, which is its last line or sentence."""
    body = text.strip()
    for mark in ("\n", ". ", "? "):
        cut = body.rfind(mark)
        if cut > 0 and fold(body[cut:].encode()) and fold(body[:cut].encode()):
            return fold(body[:cut].encode()), fold(body[cut:].encode())
    return fold(body.encode()), []


def shingles(words: list[bytes]) -> set[bytes]:
    """Runs of five words; a shorter text is one run."""
    if not words:
        return set()
    return {b" ".join(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


class Postings:
    """The chunks that hold a term, by number, with their weights and block maxima."""

    def __init__(self, entries: list[tuple[int, float]]):
        self.chunks = [c for c, _ in entries]
        self.weights = [w for _, w in entries]
        self.most = max(self.weights)
        blocks = range(0, len(entries), POSTING_BLOCK)
        self.block_most = [max(self.weights[i:i + POSTING_BLOCK]) for i in blocks]
        self.block_last = [self.chunks[min(i + POSTING_BLOCK, len(entries)) - 1] for i in blocks]


class ItemIndex:
    """An inverted index of test items; weights are shares of each chunk's own score."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(text) for _, text in items]
        self.owner, chunks = [], []
        for i, (question, answer) in enumerate(self.parts):
            words = question + answer
            if len(words) < SHINGLE:
                continue
            n = math.ceil(len(words) / CHUNK)
            for k in range(n):
                self.owner.append(i)
                chunks.append(Counter(words[len(words) * k // n:len(words) * (k + 1) // n]))
        seen = Counter(w for c in chunks for w in c)
        mean = sum(map(Counter.total, chunks)) / max(1, len(chunks))
        lists = defaultdict(list)
        for number, c in enumerate(chunks):
            norm = K1 * (1 - B + B * c.total() / mean)
            scores = {w: math.log(1 + (len(chunks) - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in c.items()}
            own = sum(scores.values())
            for w, s in scores.items():
                lists[w].append((number, s / own))
        self.term = {w: i for i, w in enumerate(lists)}
        self.postings = [Postings(x) for x in lists.values()]
        # The largest weight of each term within each of a few equal ranges of chunks.
        self.most = np.zeros((len(self.postings), RANGES), np.float32)
        for t, p in enumerate(self.postings):
            np.maximum.at(self.most[t], np.array(p.chunks) * RANGES // len(chunks), p.weights)

    def search(self, terms: list[int]) -> set[int]:
        """All chunks whose score for these distinct terms reaches ``MIN_SCORE``."""
        found, least = set(), MIN_SCORE - 1e-9
        cursors = [[p.chunks[0], 0, p] for p in (self.postings[t] for t in terms)]

        def advance(cursor: list, to: int) -> None:
            cursor[1] = bisect_left(cursor[2].chunks, to, cursor[1])
            cursor[0] = cursor[2].chunks[cursor[1]] if cursor[1] < len(cursor[2].chunks) else math.inf

        while True:
            cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, c in enumerate(cursors):
                bound += c[2].most
                if bound >= least:
                    pivot = c[0]
                    break
            if pivot is None:
                return found
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            ahead = cursors[:k + 1]
            blocks = [(c[2], bisect_left(c[2].block_last, pivot)) for c in ahead]
            inside = [(p, b) for p, b in blocks if b < len(p.block_last)]
            if sum(p.block_most[b] for p, b in inside) >= least:
                for c in ahead:
                    if c[0] < pivot:
                        advance(c, pivot)
                if sum(c[2].weights[c[1]] for c in ahead if c[0] == pivot) >= least:
                    found.add(pivot)
                to = pivot + 1
            else:  # nothing up to the end of the nearest block can reach the threshold
                to = min(p.block_last[b] for p, b in inside) + 1
                if k + 1 < len(cursors):
                    to = min(to, cursors[k + 1][0])
            for c in ahead:
                if c[0] < to:
                    advance(c, to)

    def leaks(self, text: bytes) -> list[dict]:
        """Items that the text holds, with the overlap of question and answer."""
        words = fold(text)
        if len(words) < SHINGLE or not self.term:
            return []
        get = self.term.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return []
        # Each word lies in two passages; a term counts once in each.
        half, terms = at // CHUNK, len(self.postings)
        keys = np.unique(np.concatenate((half, half + 1)) * terms + np.tile(ids[at], 2))
        passage, term = keys // terms, keys % terms
        begins = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
        bound = np.add.reduceat(self.most[term], begins).max(1)
        ends, found = np.append(begins[1:], len(term)), set()
        for p in np.flatnonzero(bound >= MIN_SCORE - 1e-4):
            found |= self.search(term[begins[p]:ends[p]].tolist())
        if not found:
            return []
        held, out = shingles(words), {}
        for item in sorted({self.owner[c] for c in found}):
            question, answer = self.parts[item]
            shares = []
            for part in (question, answer):
                wanted = shingles(part)
                shares.append(len(wanted & held) / len(wanted) if len(part) >= SHINGLE or not part and wanted
                              else float(not part or b" " + b" ".join(part) + b" " in b" " + b" ".join(words) + b" "))
            best = out.get(self.ids[item], {"question": 0.0, "answer": 0.0})
            if min(shares) >= max(MIN_OVERLAP, min(best["question"], best["answer"])):
                out[self.ids[item]] = {"item_id": self.ids[item], "question": shares[0], "answer": shares[1]}
        return [out[i] for i in sorted(out)]


LEAK = StructType([StructField("item_id", LongType()), StructField("question", DoubleType()),
                   StructField("answer", DoubleType())])


def add_leaks(docs: DataFrame, benchmark: DataFrame, source: str = "text", into: str = "leaks") -> DataFrame:
    """Add the column ``into``: the benchmark items found in each document.

    ``benchmark`` has item_id and text.  It is indexed in shards of about 4 MB of text,
    so that an index fits in every task; each document is matched with every shard.
    Items of fewer than five words say too little and match nothing.  Null texts count
    as empty.  Every text of a repeated item id is searched; the best match stands for the id.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / SHARD_BYTES))
    added = StructType([StructField("_found", ArrayType(LEAK))])
    docs = docs.withColumn(into, F.array().cast(ArrayType(LEAK)))
    for shard in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == shard).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def kernel(shared=shared):
            index = ItemIndex(shared.value)
            return lambda texts: [[index.leaks(t) for t in texts]]

        docs = (add_columns(docs, source, added, kernel)
                .withColumn(into, F.concat(into, "_found")).drop("_found"))
    return docs
