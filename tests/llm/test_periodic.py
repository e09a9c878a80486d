"""Runs of repeated words against a search over all starts and periods."""

import random

import numpy as np
import pytest

from tickframe.llm import periodic


def plain_runs(w, times, least):
    found = []
    for q in range(1, len(w) // times + 1):
        s = 0
        while s + q < len(w):
            e = s
            while e + q < len(w) and w[e] == w[e + q]:
                e += 1
            length = e + q - s
            root = w[s:s + q]
            primitive = not any(q % d == 0 and root == root[:d] * (q // d) for d in range(1, q))
            if e > s and length >= max(least, times * q) and primitive:
                found.append((s, length, q))
            s = e + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw, size):
    words = []
    while len(words) < size:
        root = [draw.choice("abcd") for _ in range(draw.randint(1, 5))]
        part = root * draw.choice([1, 1, 2, 4, 7])
        words += part[:draw.randint(1, len(part))]
    return words[:size]


def test_lyndon_words_are_the_longest():
    draw = random.Random(1)
    for size in [0, 1, 2, 3, 7, 20, 40] * 5:
        w = [draw.randint(0, 2) for _ in range(size)]
        want = [max(k for k in range(1, size - i + 1)
                    if all(w[i:i + k] < w[i + c:i + k] for c in range(1, k))) for i in range(size)]
        assert periodic.lyndon_lengths(np.array(w, np.int64)).tolist() == want


@pytest.mark.parametrize("times", [2, 3, 4])
def test_runs_match_a_search_over_all_periods(spark, times):
    draw = random.Random(times)
    texts = [" ".join(made_up(draw, draw.randint(0, 60))) for _ in range(250)]
    texts += [None, "", " \t\n ", "a", "a " * 5, "a " * 6, "\x0bno  no\rno\x0c no no no", "é É é É é É é É é É"]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(0, texts[0], "own"), (None, "b b b b b b b", None)]
    df = spark.createDataFrame(rows, "id long, text string, runs string")
    got = periodic.find_runs(df, times=times).collect()
    assert len(got) == len(rows)
    text_of = dict((i, t) for i, t, _ in rows)
    for r in got:
        w = (text_of[r.id] or "").encode().split()
        want = plain_runs(w, times, 6)
        assert [tuple(x) for x in r.runs] == want
        gone = {k for s, length, q in want for k in range(s + q, s + length)}
        assert r.collapsed == b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    assert periodic.find_runs(df.limit(0)).count() == 0


def test_a_very_long_run_takes_linear_time():
    got = periodic._process([b"x y z " * 100_000, b"w " * 200_000], 4, 6)[0]
    assert got == [[{"start": 0, "length": 300_000, "period": 3}], [{"start": 0, "length": 200_000, "period": 1}]]
