"""The text operators against plain versions over small made-up rows."""

import os
import random
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tickframe.llm import (bpe, contamination, hmm, licenses, pages, quality, repeats, simhash,
                           toolcalls, urls)


def test_repeats_match_a_table_of_all_strings(spark):
    draw = random.Random(5)
    para = lambda n: " ".join(draw.choice(["the", "of", "naïve", "x", "löwe", "passage"]) for _ in range(n))
    shared = [para(20) for _ in range(4)] + ["a" * 130, "ab" * 60]
    docs = [(i, "\n".join(draw.choice([para(draw.randint(0, 30)), draw.choice(shared),
                                       draw.choice(shared)[:draw.randint(1, 90)]]) for _ in range(draw.randint(0, 6))))
            for i in range(60)]
    docs += [(200, docs[3][1]), (201, None), (202, ""), (5, docs[7][1]), (None, docs[9][1])]
    rank = lambda i: 10**18 if i is None else i
    first = {}
    for i, t in docs:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(first.get(b[p:p + 50], 10**19), rank(i))
    want = []
    for i, t in docs:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < rank(i):
                gone[p:p + 50] = b"\1" * 50
        want.append((i, bytes(x for x, g in zip(b, gone) if not g)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = [(r.doc_id, bytes(r.rest)) for r in repeats.remove_repeats(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_fingerprints_and_groups(spark):
    def plain(t):
        w = t.encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    for t in ["", "a", "A b", "a b c É", "x y z x y z x y z"]:
        assert simhash.fingerprint(t.encode()) == plain(t)

    draw, values = random.Random(3), {0}
    for k in range(8):
        x = draw.getrandbits(64)
        for _ in range(90):
            for _ in range(draw.randint(0, 2)):
                x ^= 1 << draw.randrange(64 if k % 2 else 12)
            values.add(x)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    root = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    found = simhash.components(simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "simhash long")))
    got = {r.node: r.root for r in found.collect()}
    assert {v: got.get(v, v) for v in signed} == root


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(str(path)), bpe.WordBpe(path.read_text(encoding="utf-8"))
    draw = random.Random(1)
    odd = [chr(c) for c in [*range(0x250), 0x3A3, 0x130, 0x301, 0x2028, 0x3000, 0x4E2D, 0x1F600, 0xFB01]]
    texts = ["", "a" * 3000, "ΑΣ.", "<|startoftext|>It's<|endoftext|> 12x <|end", "Internationalisation!?"]
    texts += ["".join(draw.choices(odd, k=draw.randint(0, 40))) for _ in range(1500)]
    for t in texts:
        want = library.encode(t, add_special_tokens=False).ids
        ids = own.encode(t)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == want
        assert own.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_model_beats_single_counts_on_held_out_texts(spark):
    draw = random.Random(2)
    tongues = [["red", "green", "blue", "grey"], ["uno", "due", "tre", "otto"]]
    rows = [(i, " ".join(draw.choices(tongues[i % 2], k=30))) for i in range(120)] + [(500, None), (501, "Unseen")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in hmm.score_texts(df, F.col("doc_id") % 5 == 0, states=2).collect()}
    held = [r for r in got.values() if r.held_out and r.n_known == r.n_tokens and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + len(held)
    assert (got[500].n_tokens, got[501].n_tokens) == (1, 2)
    assert all(r.score < 0 for r in got.values())


def test_rare_words_follow_their_own_states(spark, monkeypatch):
    # Two made-up tongues; all words but two of each are rare, and all rare ones have one shape.
    monkeypatch.setattr(hmm, "FREQUENT", 6)
    draw = random.Random(5)
    tongues = [(["red", "green"], ["abc", "abd", "abe", "abf"]), (["uno", "due"], ["xyz", "xyy", "xyw", "xyv"])]
    rows = [(i, " ".join(draw.choices(common, k=20) + draw.choices(rare, k=4)))
            for i in range(200) for common, rare in [tongues[i % 2]]]
    held = [(500, "red green abc abd"), (505, "red green xyz xyy"), (510, "red green new new")]
    df = spark.createDataFrame(rows + held, "doc_id long, text string")
    mix_words, made = hmm.mix_words, []
    monkeypatch.setattr(hmm, "mix_words", lambda *args: made.append(mix_words(*args)) or made[0])
    got = {r.doc_id: r for r in hmm.score_texts(df, F.col("doc_id") % 5 == 0, states=2).collect()}
    assert [got[i].n_known for i in (500, 505, 510)] == [5, 5, 3]
    assert got[500].score > got[505].score + 1 > got[510].score
    # One shape's words and one unseen word share out all of each state's draws.
    [mix] = made
    n, share = mix.read(np.array([r.code for r in mix.words.collect()]))
    assert len(n) == 8 and n.min() > 10
    shape = hmm.shape(b"abc")
    assert np.allclose(((n[:, None] + 1) * share).sum(0) + mix.unseen[shape], mix.total[shape], rtol=1e-12)


def test_scores_without_training_texts(spark):
    schema = "doc_id long, text string"
    assert hmm.score_texts(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    unseen = spark.createDataFrame([(1, "never seen"), (2, None)], schema)
    got = {r.doc_id: r for r in hmm.score_texts(unseen, F.lit(True)).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2)] == [(3, 0, 0), (1, 0, 0)]
    assert got[1].score < got[2].score < 0


def test_quality_counts_and_group_limits(spark):
    assert quality.text_counts(b"a b c a b c\n\nx #\nx #") == (10, 10, 2, 3, 1, 6)
    clean = " ".join(f"word{i}" for i in range(80))
    junk = " ".join(f"word{i}###" for i in range(80))
    rows = [(i, "en", "s", clean) for i in range(30)] + [(90, "en", "s", junk), (91, None, None, clean), (92, "en", "s", None)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(df).collect()}
    assert kept == {**{i: True for i in range(30)}, 90: False, 91: True, 92: False}
    assert sorted(r.doc_id for r in quality.keep_good(df).collect()) == [*range(30), 91]


def test_junk_does_not_raise_the_limits_of_its_source(spark):
    # made-up texts: "half" and "most" are flooded with symbols, "code" uses them throughout
    text = lambda i, end: " ".join(f"word{i}x{k}{end}" for k in range(60))
    rows = [("plain", False, text(i, "")) for i in range(900)]
    rows += [("half", i % 5 < 2, text(i, "###" if i % 5 < 2 else "")) for i in range(300)]
    rows += [("most", i % 5 > 0, text(i, "###" if i % 5 else "")) for i in range(300)]
    rows += [("code", False, text(i, "&")) for i in range(300)]
    df = spark.createDataFrame([(i, "en", *r) for i, r in enumerate(rows)],
                               "doc_id long, lang string, source string, junk boolean, text string")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(df).collect()}
    assert kept == {i: not junk for i, (_, junk, _) in enumerate(rows)}


def test_article_text_without_the_parts_beside_it():
    # made-up pages
    page = ("<html><head><title>x</title></head><body><nav><a>Menu</a></nav><script>var t='</p>';</script>"
            "<article><h1>Title &amp; more</h1><p><b>One<br>two<p>Three  four</p><div class='comments'>Nice!</div></article>"
            "<footer>&copy;</footer>")
    assert [t for _, _, t in pages.page_blocks(page)] == ["Title & more", "One two", "Three four"]
    assert pages.page_blocks("") == [] and pages.page_blocks("plain <b") [0][2] == "plain"


def test_template_branches_of_a_site_are_cut(spark):
    rows = [(i, f"http://a.org/{i}", f"<body><div class='x'>Same words</div><p>Story {i}</p></body>") for i in range(12)]
    df = spark.createDataFrame(rows + [(99, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.main_text(df).collect()} == {**{i: f"Story {i}" for i in range(12)}, 99: ""}


def test_template_branches_inside_the_article_are_cut(spark):
    # made-up pages
    page = "<body><main><div class='x'>Same words</div><article><p>Story {}</p><div class='y'>Buy now</div></article></main></body>"
    df = spark.createDataFrame([(i, f"http://a.org/{i}", page.format(i)) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.main_text(df).collect()} == {i: f"Story {i}" for i in range(12)}


def test_copies_of_a_page_keep_their_text(spark):
    # made-up pages: a.org holds one page eight times, b.org one article 80 times among others
    page = "<body><div class='x'>Same words</div><p>Story {}</p></body>"
    rows = [(i, f"http://a.org/{i}", "<body><p>Only story</p></body>") for i in range(8)]
    rows += [(100 + i, f"http://b.org/{i}", page.format(max(0, i - 79))) for i in range(100)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.main_text(df).collect()} == {
        **{i: "Only story" for i in range(8)}, **{100 + i: f"Story {max(0, i - 79)}" for i in range(100)}}


def test_leaked_items_are_found_whole(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(draw.choices(words, k=45)) + ".\nThe answer is " + draw.choice(words)) for i in range(70)]
    docs = [(i, " ".join(draw.choices(words, k=150)) + (f" {items[i][1].upper()} end" if i % 3 == 0 else "")) for i in range(60)]
    df = spark.createDataFrame(docs + [(100, None)], "doc_id long, text string")
    found = contamination.add_leaks(df, spark.createDataFrame(items + [(None, "x"), (900, None)], "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {
        **{i: [i] if i % 3 == 0 else [] for i in range(60)}, 100: []}


def test_licence_names_and_texts():
    matcher = licenses.TemplateMatcher(licenses.TEMPLATES)
    words = licenses.fold(("start " + licenses.TEMPLATES[1][1] + " MIT-License, cc by").encode())
    assert matcher.spans(words)[0][:2] == (1.0, "isc")
    n = 1 + len(licenses.fold(licenses.TEMPLATES[1][1].encode()))
    assert sorted(licenses.phrase_places(words)) == [(n, "mit"), (n + 2, "cc-by")]
    assert licenses.phrase_places([]) == [] and not matcher.spans([b"software"])


def test_calls_are_ordered_validated_and_written_once(spark):
    # made-up tool calls
    calls = [(1, f"c{i}", i, "find", '{"q":"x","n":1}', f"c{i - 1}" if i else None) for i in range(9)]
    calls += [(2, "a", 0, "find", '{"n":"1"}', "b"), (2, "b", 1, "none", "[", "a"), (None, "z", 0, "find", None, None), calls[0]]
    df = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, parent_id string")
    results = spark.createDataFrame([(1, "c0", 1, "ok"), (1, "c0", 2, "late")], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)],
                                    "tool string, field string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in toolcalls.link_calls(df, results, schemas).collect()}
    assert [got[1, f"c{i}"].step for i in range(9)] == list(range(9)) and len(got) == 12
    assert got[1, "c0"].record == '{"arguments":{"n":1,"q":"x"},"id":"c0","result":"ok","tool":"find"}'
    assert got[2, "a"].step is None and got[2, "a"].problems == ["missing q", "wrong type n"]
    assert got[2, "b"].problems == ["unknown tool"]


def test_rules_come_before_the_list(spark):
    df = spark.createDataFrame([(1, "http://WWW.Bad.net/a/?utm_x=1#f"), (2, "http://x.org/a"), (3, None), (4, "http://bad.net/b"),
                                (5, "http://s.x.org/a/b")], "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/a",), ("http://x.org/a",), (None,)], "url string")
    rules = [("allow", "org", "/"), ("block", "x.org", "/a/")]
    got = {r.page_id: (r.verdict, r.rule) for r in urls.judge_urls(df, listed, rules).collect()}
    assert got == {1: ("block", None), 2: ("allow", "org/"), 3: ("allow", None), 4: ("allow", None), 5: ("block", "x.org/a/")}
