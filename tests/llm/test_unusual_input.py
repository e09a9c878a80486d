"""Clashing column names, repeated ids, unclosed tags and rare end marks; made-up rows throughout."""

import random

from tickframe.llm import contamination, hmm, pages, repeats, urls


def test_own_columns_survive(spark):
    rows = spark.createDataFrame([(1, "http://a.com/x", "b", "s")], "page_id long, url string, block string, site string")
    listed = spark.createDataFrame([("http://a.com/x",)], "url string")
    [r] = urls.judge_urls(rows, listed, []).collect()
    assert (r.verdict, r.block, r.site) == ("block", "b", "s")
    page = rows.selectExpr("*", "'<p>Hi&amp;</p>' AS html", "1 AS cut")
    [r] = pages.main_text(page).collect()
    assert (r.text, r.block, r.site, r.cut) == ("Hi&", "b", "s", 1)
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, 9, "r", "m"), (2, passage + " more", 9, "r", "m")],
                                 "doc_id long, text string, n_chars int, rest string, removed string")
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert repeats.without_repeats(docs).columns == docs.columns
    assert (got[2].text, got[2].n_chars, got[2].rest, got[2].removed) == (" more", 5, "r", "m") and got[1].n_chars == 9


def test_both_texts_of_a_repeated_item_are_found(spark):
    texts = ["which metal is liquid at room temperature? mercury is the answer here",
             "name the largest planet of the solar system. it is called jupiter by everyone"]
    items = spark.createDataFrame([(7, t) for t in texts], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so {t} indeed") for i, t in enumerate(texts)] + [(2, "nothing of the kind")],
                                 "doc_id long, text string")
    found = contamination.add_leaks(docs, items, into="held").collect()
    assert {r.doc_id: [x.item_id for x in r.held] for r in found} == {0: [7], 1: [7], 2: []}


def test_the_index_search_finds_all_that_scoring_every_chunk_finds():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    index = contamination.ItemIndex([(i, " ".join(draw.choices(words, k=draw.randint(5, 90)))) for i in range(80)])
    hits = 0
    for _ in range(300):
        terms = sorted(draw.sample(range(len(index.postings)), draw.randint(1, 50)))
        scores = {}
        for t in terms:
            for chunk, weight in zip(index.postings[t].chunks, index.postings[t].weights):
                scores[chunk] = scores.get(chunk, 0) + weight
        want = {c for c, s in scores.items() if s >= contamination.MIN_SCORE - 1e-9}
        assert index.search(terms) == want
        hits += len(want)
    assert hits > 100


def test_page_texts_keep_the_article_and_take_linear_time():
    text = lambda page: [b["text"] for b in pages.parse(page)[1]]
    assert text("<div>" * 100_000 + "end") == ["end"]
    assert text('<a title="x>' * 1000) == []
    assert text("<p class=it's>one</p><p>two's</p>") == ["one", "two's"]
    article = ("<article><div class='related-work'>a</div><p class='side-effects'>b</p>"
               "<div class='related-links'>c</div><div class='big side'>d</div></article>")
    assert text(article) == ["a", "b"]


def test_the_end_of_a_text_has_its_own_count(spark, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 3)
    docs = spark.createDataFrame([("a a a b b b c c c " * 5,)] * 2, "text string")
    counts = hmm.count_words(docs, "text")
    ends = counts.filter(counts.word == hmm.END).first().n
    assert ends == 2 and 2 in hmm.vocabulary(counts).counts.tolist()
