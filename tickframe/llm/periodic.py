"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal)
that neither neighbour extends.  Every run repeats a Lyndon word, and in one of two
opposite word orders that word is the longest Lyndon word at its place.  The grouping
phase of a linear-time suffix sorter gives these words for all places at once; each
candidate is then extended to both sides as far as words ``q`` apart agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickframe.llm.batches import add_columns

PRUNING_ROUNDS = 8
RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes are kept in groups, sorted by the Lyndon word found so far at their start.
    Groups are taken from the highest down.  Each member extends the word of the nearest
    earlier suffix in a lower group, which then moves to a new group just above its old
    one.  A group is named by where it starts in ``order``.  Takes linear time after the
    first sort by symbols.
    """
    n = len(ranks)
    by_rank = np.argsort(ranks, kind="stable")
    fresh = np.flatnonzero(np.r_[True, np.diff(ranks[by_rank]) != 0]) if n else by_rank
    sizes = np.diff(np.r_[fresh, n])
    group = np.empty(n, np.int64)
    group[by_rank] = np.repeat(fresh, sizes)
    size = np.zeros(n + 1, np.int64)
    size[fresh] = sizes
    place = np.empty(n, np.int64)
    place[by_rank] = np.arange(n)
    order, group, size, place = by_rank.tolist(), group.tolist(), size.tolist(), place.tolist()
    length, lower = [1] * n, [-1] * n
    top = n
    while top:
        first = group[order[top - 1]]
        members = sorted(order[first:top])
        word, top = length[members[0]], first
        hits: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                hits[j] = hits.get(j, 0) + 1
        by_count: dict[int, list[int]] = {}
        for j, k in hits.items():
            by_count.setdefault(k, []).append(j)
        for k in sorted(by_count, reverse=True):
            left: dict[int, list[int]] = {}
            for j in by_count[k]:
                length[j] += k * word
                g = group[j]
                size[g] -= 1
                end, at = g + size[g], place[j]
                other = order[end]
                order[at], order[end] = other, j
                place[other], place[j] = at, end
                left.setdefault(g, []).append(j)
            for g, moved in left.items():
                new = g + size[g]
                size[new] = len(moved)
                for j in moved:
                    group[j] = new
    return np.array(length, np.int64)


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays share."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        other = a[at:min(n, at + step)] != b[at:min(n, at + step)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 4
    return n


def runs_in(words: np.ndarray, times: int, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs that hold their period at least ``times`` times."""
    found = set()
    places = np.arange(len(words))
    for ranks in (words, -words):
        period = lyndon_lengths(ranks)
        # Such a run holds its Lyndon word at least times - 1 times in a row.
        good = places + (times - 1) * period <= len(words)
        for k in range(1, times - 1):
            good[good] = period[places[good] + k * period[good]] == period[good]
        seen: dict[int, int] = {}
        for i, p in zip(places[good].tolist(), period[good].tolist()):
            if i + p <= seen.get(p, 0):
                continue
            right = _agreement(words[i:], words[i + p:])
            left = _agreement(words[:i][::-1], words[:i + p][::-1])
            length = left + p + right
            if length >= max(min_length, times * p):
                seen[p] = i + p + right
                found.add((i - left, length, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def recurring(words: np.ndarray, text: np.ndarray, times: int, min_length: int) -> np.ndarray:
    """Bounds of the stretches that may hold runs, as rows (start, end).

    Every word of a run occurs at least ``times`` times in it, so a word that is rarer in
    its stretch splits the stretch.  Few words of ordinary prose are left after some
    rounds.  ``text`` tells which text each word is from.
    """
    at, part = np.arange(len(words)), text
    for _ in range(PRUNING_ROUNDS):
        _, which, count = np.unique(part * (int(words.max(initial=0)) + 1) + words[at],
                                    return_inverse=True, return_counts=True)
        keep = count[which] >= times
        at, part = at[keep], part[keep]
        cut = np.r_[True, (np.diff(at) != 1) | (np.diff(part) != 0)][:len(at)]
        part = np.cumsum(cut) - 1
        long = np.bincount(part, minlength=1)[part] >= min_length if len(at) else keep[:0]
        if keep.all() and long.all():
            break
        at, part = at[long], part[long]
    if not len(at):
        return np.empty((0, 2), np.int64)
    first = np.flatnonzero(np.r_[True, np.diff(part) != 0])
    last = np.r_[first[1:], len(at)] - 1
    return np.stack([at[first], at[last] + 1], axis=1)


def _process(rows: list[bytes], times: int, min_length: int) -> tuple[list, list]:
    split = [t.split() for t in rows]
    starts = np.cumsum([0] + [len(w) for w in split])
    flat = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    words = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(rows)), np.diff(starts))
    runs: list[list] = [[] for _ in rows]
    for start, end in recurring(words, text, times, min_length).tolist():
        n = int(text[start])
        shift = start - int(starts[n])
        local = np.unique(words[start:end], return_inverse=True)[1]
        runs[n] += [(shift + s, length, p) for s, length, p in runs_in(local, times, min_length)]
    kept = []
    for own, found in zip(split, runs):
        drop = np.zeros(len(own), bool) if found else None
        for s, length, p in found:
            drop[s + p:s + length] = True
        kept.append(b" ".join(own if drop is None else [w for w, d in zip(own, drop.tolist()) if not d]))
    return [[dict(zip(RUN.names, r)) for r in found] for found in runs], kept


def find_runs(df: DataFrame, source: str = "text", times: int = 4, min_length: int = 6) -> DataFrame:
    """Add ``runs`` and ``collapsed``: each run's start, length and period in words, and the text without repeats.

    Words are separated by ASCII white space and numbered from 0.  A run holds its period
    at least ``times`` (two or more) times and ``min_length`` words.  ``collapsed`` keeps
    the first period of every run and all words outside runs, joined by one space.  Null,
    empty and blank texts have no runs and an empty ``collapsed``.  Repeated rows are each
    processed on their own.  A text is held whole by one task, in memory proportional to
    its length.  Own columns named ``runs`` or ``collapsed`` are replaced.
    """
    if times < 2:
        raise ValueError("a run holds its period at least twice")
    added = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def kernel():
        def apply(rows: list[bytes]) -> list:
            runs, kept = _process(rows, times, min_length)
            return [runs, pa.array(kept, pa.binary()).cast(pa.string())]

        return apply

    return add_columns(df, source, added, kernel)
