"""Token alignment against the public tokenizers and plain loops over bytes."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tickframe.llm import align

FOLDER = Path(os.environ["TOKENIZER_DIR"])
JSON = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")
MODEL = (FOLDER / "piece_bpe_32k.model").read_bytes()


def plain(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups of each text, token by token."""
    a = Tokenizer.from_str(JSON)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    pieces_a, pieces_b = align.ByteTokens(JSON).pieces, align.PieceTokens(MODEL).pieces
    spans, groups = [], []
    for t in texts:
        ids = [a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)] if t else [[], []]
        joined = [b"".join(p[i] for i in x) for p, x in zip((pieces_a, pieces_b), ids)]
        if joined != [(" " + t).encode()] * 2 if t else True:
            ids = [[], []]
        ends = [np.cumsum([len(p[i]) for i in x]).tolist() for p, x in zip((pieces_a, pieces_b), ids)]
        spans.append([list(zip([0, *e], e, x)) for e, x in zip(ends, ids)])
        found, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            found.append("|".join(",".join(str(i) for s, e, i in side if start <= s < end) for side in spans[-1]))
            start = end
        groups.append(found)
    links = [[(i, j) for s, e, i in x for u, v, j in y if s < v and u < e] for x, y in spans]
    count = Counter(p for own in links for p in own)
    most = {}
    for (_, j), n in count.items():
        most[j] = max(n, most.get(j, 0))
    return [(len(x), len(y), len(g), len(own), sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own), ";".join(g))
            for (x, y), g, own in zip(spans, groups, links)]


def made_up(draw, size):
    words = ["the", " ", "  ", "\n", "don't", "naïve", "東京都、", "12345", "!?", "<|endoftext|>", "x" * 9, "Üb", "\t", "…", "🙂", "<s>", "(a)"]
    return "".join(draw.choice(words) + draw.choice(["", " "]) for _ in range(size))


def test_alignments_match_plain_loops_in_one_part_and_in_many(spark):
    draw = random.Random(4)
    texts = [made_up(draw, draw.randint(1, 60)) for _ in range(60)]
    texts += [None, "", " ", "a", "has ▁ inside", texts[0], "x" * 300, "nul \0 and \x7f", "long ▁" + "word " * 40]
    rows = [(i if i else None, t, "own") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, n_a string")
    want = plain(texts)
    for size in (1 << 18, 25):
        got = align.align_tokens(df, JSON, MODEL, part_chars=size)
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
        found = {r.doc_id or 0: tuple(r)[1:] for r in got.collect()}
        assert [found[i] for i in range(len(texts))] == want
    assert align.align_tokens(df.limit(0), JSON, MODEL).count() == 0


def test_joining_fragments_is_associative():
    draw = random.Random(9)
    tables = align.Tables([b"x" * (i % 4 + 1) for i in range(20)], [b"x" * (i % 3 + 1) for i in range(20)])

    def tokens(side, stop):
        ids, ends = [], []
        while (ends or [0])[-1] < stop:
            ids.append(draw.randrange(20))
            ends.append((ends or [0])[-1] + int(tables.lengths[side][ids[-1]]))
        return np.array([ids, ends], np.int64)

    same = lambda f, g: [x if isinstance(x, (bytes, int)) else bytes(x) for x in f.pack()] == [
        x if isinstance(x, (bytes, int)) else bytes(x) for x in g.pack()]
    for _ in range(200):
        whole = [tokens(side, 40) for side in (0, 1)]
        cuts = [[0, *sorted(draw.randint(0, x.shape[1]) for _ in range(2)), x.shape[1]] for x in whole]
        f, g, h = (align.fragment(tables, *(x[:, c[k]:c[k + 1]] for x, c in zip(whole, cuts))) for k in range(3))
        left = align.join(tables, align.join(tables, f, g), h)
        assert same(left, align.join(tables, f, align.join(tables, g, h)))
        assert same(left, align.fragment(tables, *whole))
