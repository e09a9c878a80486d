"""Finding licence texts inside documents.

The licence templates form one generalised suffix automaton over their words.
Walking a document through it gives, at every word, the longest run of words
ending there that occurs in some template.  Long runs are chained into spans, and
the share of a template that its best chain covers is the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from tickframe.llm.batches import add_columns
from tickframe.llm.license_texts import PHRASES, TEMPLATES

MIN_RUN = 4
MAX_GAP = 20
MIN_COVERED = 0.8

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
              b + 32 if chr(b).isupper() else 32 for b in range(256))


def fold(text: bytes) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


@dataclass
class State:
    """A class of word runs that end at the same template positions."""

    length: int = 0
    link: int = -1
    step: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)


class TemplateMatcher:
    def __init__(self, templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        texts = [fold(text.encode()) for _, text in templates]
        self.sizes = [len(t) for t in texts]
        self.word_id = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.states = [State()]
        for k, words in enumerate(texts):
            last = 0
            for at, w in enumerate(words):
                last = self._extend(last, self.word_id[w])
                self.states[last].ends.add((k, at))
        for s in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[s.link].ends |= s.ends

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the template being read and return the state of its prefix."""
        states = self.states
        if word in states[last].step:
            known = states[last].step[word]
            return known if states[known].length == states[last].length + 1 \
                else self._split(last, word, known)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            known = states[at].step[word]
            states[new].link = known if states[known].length == states[at].length + 1 \
                else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Part the shorter runs of a state from its longer ones."""
        states = self.states
        old = states[known]
        states.append(State(states[at].length + 1, old.link, dict(old.step), set(old.ends)))
        copy = old.link = len(states) - 1
        while at >= 0 and states[at].step.get(word) == known:
            states[at].step[word] = copy
            at = states[at].link
        return copy

    def runs(self, ids: list[int], offset: int = 0) -> list[tuple[int, int, int]]:
        """Matches of at least ``MIN_RUN`` words that cannot grow to the right.

        Each is (state, length, position of its last word).
        """
        states, found = self.states, []
        at = length = 0
        for i, w in enumerate(ids):
            follow = states[at].step.get(w)
            if follow is None:
                if length >= MIN_RUN:
                    found.append((at, length, offset + i - 1))
                while at and w not in states[at].step:
                    at = states[at].link
                    length = states[at].length
                follow = states[at].step.get(w, 0)
            at, length = follow, (length + 1 if follow else 0)
        if length >= MIN_RUN:
            found.append((at, length, offset + len(ids) - 1))
        return found

    def spans(self, words: list[bytes]) -> list[tuple[float, str, int, int]]:
        """The best chain of each template found: (share covered, label, first, last word)."""
        get = self.word_id.get
        ids = np.fromiter((get(w, -1) for w in words), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        best: dict[int, tuple[float, str, int, int]] = {}
        # per template: covered words, last template word, first and last document word
        chains: dict[int, list[int]] = {}
        for a, b in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2)).ravel() >= MIN_RUN]:
            for state, length, end in self.runs(ids[a:b].tolist(), int(a)):
                for k, last in self.states[state].ends:
                    chain = chains.get(k)
                    start = end - length + 1
                    if chain and last > chain[1] and start - chain[3] <= MAX_GAP:
                        chain[0] += min(length, last - chain[1])
                        chain[1], chain[3] = last, end
                    else:
                        chain = chains[k] = [length, last, start, end]
                    share = chain[0] / self.sizes[k]
                    if k not in best or share > best[k][0]:
                        best[k] = (share, self.labels[k], chain[2], chain[3])
        return sorted(best.values(), reverse=True)


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Where the known licence names stand as consecutive words: (first word, label)."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, counted, spaces = line.find(wanted), 0, 0
        while at >= 0:
            spaces += line.count(b" ", counted, at)
            counted = at
            found.append((spaces, label))
            at = line.find(wanted, at + 1)
    return found


SCANNED = StructType([
    StructField("n_words", LongType()), StructField("n_base", LongType()),
    StructField("first_word", LongType()), StructField("last_word", LongType()),
    StructField("base_labels", StringType()), StructField("labels", StringType()),
    StructField("score", DoubleType()),
    StructField("spans", ArrayType(StructType([
        StructField("share", DoubleType()), StructField("label", StringType()),
        StructField("first", LongType()), StructField("last", LongType())])))])


def scan_licenses(df: DataFrame, source: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add licence names, template spans and a score between 0 and 1 to every row.

    ``labels`` holds the names found as phrases and those of templates covered to at
    least ``MIN_COVERED``.  Null and empty texts give zero counts, null positions,
    empty labels and score 0.
    """
    def kernel():
        matcher = TemplateMatcher(templates)

        def scan(text: bytes) -> tuple:
            words = fold(text)
            places = phrase_places(words)
            spans = matcher.spans(words) if words else []
            base = {label for _, label in places}
            more = {label for share, label, _, _ in spans if share >= MIN_COVERED}
            at = [p for p, _ in places]
            return (len(words), len(places), min(at, default=None), max(at, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | more)),
                    max(1.0 if base else 0.0, spans[0][0] if spans else 0.0),
                    [dict(zip(("share", "label", "first", "last"), s)) for s in spans
                     if s[0] >= MIN_COVERED])

        return lambda rows: [list(c) for c in zip(*map(scan, rows))]

    return add_columns(df, source, SCANNED, kernel)
