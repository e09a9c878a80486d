"""Byte-pair encoding by longest matches with backtracking, and decoding.

A word's encoding is the only sequence of tokens in which no merge crosses a
token boundary earlier than the merges that formed the tokens beside it.  The
encoder takes the longest token at each position (an Aho-Corasick automaton
finds them all in one pass), checks each neighbouring pair against that rule,
and steps back to shorter tokens where the rule fails.  A word takes time in
proportion to its length, however many merges it needs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tickframe.llm.batches import add_columns

# Unicode white space, without the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
CACHED_WORDS = 300_000
CACHED_PAIRS = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, read from a tokenizer's JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") \
            if self.special else None
        self.pieces = regex.compile(
            next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                 if p["type"] == "Split"))
        self._build_tables(ids, model["merges"])
        self._build_decoder(ids)
        self.cache: dict[str, bytes] = {}

    def _symbols(self, token: str) -> str:
        """A token with its word end folded into the last character."""
        if not token.endswith(self.suffix) or token == self.suffix:
            return token
        body = token[: -len(self.suffix)]
        return body[:-1] + chr(ord(body[-1]) + 0x1000)

    def _build_tables(self, ids: dict[str, int], merges: list) -> None:
        id_of = {self._symbols(t): i for t, i in ids.items()}
        self.pair_rank: dict[int, int] = {}
        self.formed: list[tuple[int, int, int]] = [(-1, 0, 0)] * (max(ids.values()) + 1)
        usable = {s for s in id_of if len(s) == 1}
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            b = self._symbols(b)
            self.pair_rank[id_of[a] << 32 | id_of[b]] = rank
            if a + b not in usable:
                usable.add(a + b)
                self.formed[id_of[a + b]] = (rank, id_of[a], id_of[b])
        self.finder = ahocorasick.Automaton()
        self.length = [0] * len(self.formed)
        self.shorter = [-1] * len(self.formed)
        for s in usable:
            i = id_of[s]
            self.finder.add_word(s, (i, len(s) - 1))
            self.length[i] = len(s)
            self.shorter[i] = next((id_of[s[:k]] for k in range(len(s) - 1, 0, -1)
                                    if s[:k] in usable), -1)
        self.finder.make_automaton()
        self.fits: dict[int, bool] = {}

    def _build_decoder(self, ids: dict[str, int]) -> None:
        """All token texts end to end, each followed by a space, and where each starts."""
        size = max([*ids.values(), *self.special.values()]) + 1
        texts = [b""] * size
        for t, i in [*ids.items(), *self.special.items()]:
            texts[i] = t.encode() + b" "
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the boundary between two neighbouring tokens unmerged.

        Undo the merges beside the boundary, latest first.  If the two pieces then
        facing each other have a merge that comes before the one just undone, BPE
        would have joined them across the boundary.  Equal merges run left to right.
        """
        before = float("inf")
        while self.pair_rank.get(left << 32 | right, before) >= before:
            a, b = self.formed[left], self.formed[right]
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                before, left = a[0], a[2]
            else:
                before, right = b[0] + 1, b[1]
        return False

    def _fit(self, left: int, right: int) -> bool:
        """``compatible``, remembered for the pairs met so far."""
        key = left << 32 | right
        good = self.fits.get(key)
        if good is None:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            good = self.fits[key] = self.compatible(left, right)
        return good

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as byte letters without its end mark."""
        s = word[:-1] + chr(ord(word[-1]) + 0x1000)
        longest = [0] * len(s)
        for end, (token, before) in self.finder.iter(s):  # ends rise, so the last is longest
            longest[end - before] = token
        length, chosen, blocked = self.length, [], set()
        at, token = 0, longest[0]
        while True:
            end = at + length[token]
            if end not in blocked and (not chosen or self._fit(chosen[-1], token)):
                chosen.append(token)
                if end == len(s):
                    return chosen
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                blocked.add(at)
                token = chosen.pop()
                at -= length[token]

    def _chunk(self, chunk: str) -> bytes:
        out = array("I")
        for piece in self.pieces.findall(chunk):
            out.extend(self.encode_word("".join([self.letters[b] for b in piece.encode()])))
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.specials and "<" in text:
            parts = self.specials.split(text)
            return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else self._plain(p)
                            for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = text.split() if _SEPARATORS.isdisjoint(text) else _CHUNK.findall(text)
        cache = self.cache
        out = []
        for c in chunks:
            ids = cache.get(c)
            if ids is None:
                ids = self._chunk(c)
                if len(cache) >= CACHED_WORDS:
                    cache.clear()
                if len(c) <= 64:
                    cache[c] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts joined by spaces, gathered through the offset table."""
        i = np.frombuffer(ids, "<u4")
        if not len(i):
            return b""
        starts, ends = self.offsets[i], self.offsets[i + 1]
        lengths = ends - starts
        shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        return self.token_bytes[np.arange(lengths.sum()) + shift][:-1].tobytes()


_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")
_CHUNK = re.compile(f"[^{SPACE}]+")


def encode_decode(df: DataFrame, vocabulary: str, source: str = "text",
                  decoded: bool = True) -> DataFrame:
    """Add each text's token ids, their number and, if asked, the decoded text.

    ``vocabulary`` is the JSON text of a word-end BPE tokenizer.  ``token_ids``
    holds little-endian unsigned 32-bit integers.  Null and empty texts give no
    tokens and an empty decoded text; repeated rows are encoded each on their own.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    added = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
    if decoded:
        added.append(StructField("decoded", StringType()))

    def kernel():
        bpe = WordBpe(shared.value)  # per task, so that idle workers hold no caches

        def apply(rows: list[bytes]) -> list:
            ids = [bpe.encode(t.decode("utf-8", "replace")) for t in rows]
            made = [pa.array(ids, pa.binary()), [len(x) // 4 for x in ids]]
            if decoded:
                made.append(pa.array([bpe.decode(x) for x in ids], pa.binary()).cast(pa.string()))
            return made

        return apply

    return add_columns(df, source, StructType(added), kernel)
