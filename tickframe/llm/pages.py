"""Main text of web pages, by the page's elements and by a style tree per site.

The pages of one host share templates.  Their element branches are merged into one
tree; a branch whose text and layout hardly differ from page to page carries little
information (low entropy) and is cut from every page.  Elements that never hold the
article, such as menus and scripts, go at once.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType)

from tickframe.llm.batches import add_columns, store
from tickframe.llm.urls import ascii_lower, url_part

# Elements whose content is never text to read.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# A start tag of the key's kind ends an open element of the listed kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

BESIDE = {"nav", "aside", "footer", "form", "menu", "button", "select", "dialog", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog"}
# Words in a class or id that name such a part of the page.  They end the name, or a word
# for a part of a layout follows: "side-bar" is such a part, "side-effects" is not.
NAMES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|"
                   r"sidebar|side|footer|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
                   r"comments?|comment-?list|replies|disqus|share|sharing|social|related|recommended)"
                   r"(?:[_-](?:area|articles|bar|block|box|buttons?|container|content|form|inner|items?|links?|list|"
                   r"menu|module|nav|notice|panel|posts?|section|slot|stories|thread|top|bottom|unit|widget|wrap|wrapper|\d+))*"
                   r"(?:$|\s)", re.I)

# Branches on at least this many pages of a host, with less entropy than this share of
# the most possible, are cut.
MIN_PAGES = 8
MIN_IMPORTANCE = 0.3

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


def beside_article(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a part of the page that never belongs to the article."""
    if tag in BESIDE or (tag == "header" and not in_article):
        return True
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "hidden" or (value.lower() in ROLES if name.lower() == "role" else NAMES.search(value)):
            return tag not in ("html", "body", "article", "main")
    return False


def page_blocks(page: str) -> list[tuple[int, bool, str]]:
    """(branch, inside an article, text) for every block of text, in page order.

    A branch is a hash of the block elements around the text.  Time and memory grow in
    proportion to the page, also where tags are never closed.
    """
    blocks: list[tuple[int, bool, str]] = []
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # tag, beside, in article, branch
    opened: Counter[str] = Counter()
    pieces: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1][3], stack[-1][2], text))

    def innermost(tag: str) -> int | None:
        if not opened[tag]:
            return None
        return next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)

    def close(depth: int) -> None:
        if any(s[0] in BLOCKS for s in stack[depth:]):
            flush()
        opened.subtract(s[0] for s in stack[depth:])
        del stack[depth:]

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() < at:
            continue
        if not stack[-1][1]:
            pieces.append(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            depth = innermost(tag)
            if depth:
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not stack[-1][1]:
                pieces.append(" ")
            continue
        if tag in BLOCKS:
            depth = innermost("p")
            if depth:
                close(depth)
            flush()
        if tag in CLOSES and stack[-1][0] in CLOSES[tag]:
            close(len(stack) - 1)
        _, beside, inside, branch = stack[-1]
        attributes = m[3]
        beside = beside or beside_article(tag, attributes, inside)
        if tag in BLOCKS:
            style = next(("".join(v) for n, *v in _ATTRIBUTE.findall(attributes) if n.lower() == "class"), "") \
                if attributes else ""
            branch = digest(f"{branch}/{tag}.{style}")
        opened[tag] += 1
        stack.append((tag, beside, inside or tag in ("article", "main"), branch))
    if not stack[-1][1]:
        pieces.append(page[at:])
    flush()
    return blocks


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


BLOCK = StructType([StructField("branch", LongType()), StructField("text", StringType())])
BRANCH = StructType([StructField("branch", LongType()), StructField("content", LongType()),
                     StructField("layout", LongType())])
PARSED = StructType([StructField("_article", BooleanType()), StructField("_blocks", ArrayType(BLOCK)),
                     StructField("_branches", ArrayType(BRANCH))])


def parse(page: str) -> tuple[bool, list[dict], list[dict]]:
    """The blocks to keep so far, and each branch's content and layout for the site's tree.

    A page that marks its article keeps only that, less the template parts inside it.
    """
    blocks = page_blocks(page)
    marked = any(inside for _, inside, _ in blocks)
    kept = [(b, t) for b, inside, t in blocks if inside or not marked]
    texts: dict[int, list[str]] = {}
    for b, t in kept:
        texts.setdefault(b, []).append(t)
    return (marked, [{"branch": b, "text": t} for b, t in kept],
            [{"branch": b, "content": digest("\n".join(t)), "layout": len(t)} for b, t in texts.items()])


def unimportant_branches(parsed: DataFrame) -> DataFrame:
    """(_cut_site, _cut): per host the branches whose content and layout barely vary.

    Importance is the larger of the two entropies over the host's pages, as a share of
    the entropy of all pages being different.  Pages of a host with the same text count
    once, so copies of an article do not make it look like a template.
    """
    nodes = (parsed.select("_site", F.xxhash64("_branches").alias("page"), F.explode("_branches").alias("b"))
             .select("_site", "page", "b.*").distinct())
    found = None
    for value in ("content", "layout"):
        counts = nodes.groupBy("_site", "branch", value).agg(F.count("*").alias("n"))
        entropy = counts.groupBy("_site", "branch").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s")).where(F.col("pages") >= MIN_PAGES).select(
            "_site", "branch", "pages", (1 - F.col("s") / F.col("pages") / F.log("pages")).alias(value))
        found = entropy if found is None else found.join(entropy.drop("pages"), ["_site", "branch"])
    return (found.where(F.greatest("content", "layout") < MIN_IMPORTANCE)
            .groupBy(F.col("_site").alias("_cut_site")).agg(F.collect_list("branch").alias("_cut")))


def main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Replace the HTML of every page by its main text in column ``text``.

    Blocks stand in page order, one per line, with character references decoded and
    white space turned into single spaces.  Null and empty pages, and pages without an
    article, have an empty text.  Pages without a host form one site.
    """
    parsed = store(add_columns(
        pages.drop("text").withColumn("_site", ascii_lower(url_part(F.col(url), 1))), source, PARSED,
        lambda: lambda rows: [list(c) for c in zip(*(parse(t.decode("utf-8", "replace")) for t in rows))])
        .drop(source), "page-blocks")
    cut = store(unimportant_branches(parsed), "cut-branches")
    kept = F.when(F.col("_cut").isNull(), F.col("_blocks")).otherwise(
        F.filter("_blocks", lambda b: ~F.array_contains("_cut", b["branch"])))
    return (parsed.join(cut, F.col("_site") == F.col("_cut_site"), "left")
            .withColumn("text", F.array_join(F.transform(kept, lambda b: b["text"]), "\n"))
            .drop("_site", "_article", "_blocks", "_branches", "_cut_site", "_cut"))
