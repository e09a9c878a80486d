"""Shared lines against plain counting, and the levels of the stored runs."""

import random
from collections import Counter

from tickframe.llm import lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def made_up_rows():
    draw = random.Random(8)
    common = ["Home", " home\t", "HOME", "É", "é ", "cookie notice", "", " ", "x", "　x"]
    texts = ["\n".join(draw.choice([draw.choice(common), f"own {draw.randint(0, 60)}"])
                       for _ in range(draw.randint(1, 9))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", texts[0], texts[0], "cookie notice\n" * 3000 + "end"]
    return [(i % 100 if i != 50 else None, t, i, "own") for i, t in enumerate(texts)]


def plain(rows, min_docs, min_chars):
    held = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    out = []
    for _, text, n, _ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < min_chars or held[key(x)] < min_docs]
        out.append((n, "\n".join(kept), len(own), len(own) - len(kept)))
    return out


def test_common_lines_go_everywhere(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, n long, kept string")
    for min_docs, min_chars, batches in [(10, 1, 4), (3, 2, 5), (1, 0, 1)]:
        got = lines.drop_common_lines(df, min_docs=min_docs, min_chars=min_chars, batches=batches)
        assert got.columns == ["doc_id", "text", "n", "kept", "n_lines", "n_dropped"]
        found = sorted((r.n, r.kept, r.n_lines, r.n_dropped) for r in got.collect())
        assert found == plain(rows, min_docs, min_chars)
    assert lines.drop_common_lines(df.limit(0)).count() == 0


def test_runs_merge_into_levels_and_last(spark, tmp_path):
    folder = str(tmp_path / "runs")
    for k in range(9):
        batch = spark.createDataFrame([(1, 1), (2, k), (1, 1)], "a long, b long")
        lines.LineRuns(spark, folder, min_docs=5, fanout=2).add(batch)
    runs = lines.LineRuns(spark, folder, min_docs=5, fanout=2)
    assert runs.live() == [(0, 7), (8, 8)]
    assert [tuple(r) for r in runs.common().collect()] == [(1, 1)]
    counts = {(r.a, r.b): r.docs for r in runs._read(runs.live()).collect()}
    assert counts == {(1, 1): 6, **{(2, k): 1 for k in range(9)}}  # counting (1, 1) stopped at the limit
