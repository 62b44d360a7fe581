"""Main text of web pages by the best-scoring stretch of words and tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Element names of HTML. Each has its own learned cost; all other names share one, so the number of costs is bounded.
ELEMENTS = frozenset(
    "a abbr address area article aside audio b base bdi bdo blockquote body br button canvas caption center cite code col colgroup data "
    "datalist dd del details dfn dialog div dl dt em embed fieldset figcaption figure font footer form h1 h2 h3 h4 h5 h6 head header hgroup "
    "hr html i iframe img input ins kbd label legend li link main map mark menu meta meter nav object ol optgroup option output p picture "
    "pre progress q rp rt ruby s samp search section select slot small source span strong sub summary sup svg table tbody td tfoot th thead "
    "time tr track tt u ul var video wbr".split())
OTHER = "other"
UNKNOWN_COST = 1.0
#: Whatever is still open at the end of the page ends there, as in a browser, so no place is scanned twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)(?=[\s/>]|\Z).*?(?:</\1(?=[\s/>]|\Z)[^>]*(?:>|\Z)|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)", re.S | re.I)
#: Elements that never hold main text.
OUTSIDE_TAGS = frozenset("nav header footer aside button select menu iframe svg dialog head".split())
#: Class, id and role names of elements without main text: what the name ends in says what the element is, so "share-buttons" is side
#: content and "share-price" is not. Wrappers of whole pages have such names too, like "has-sidebar".
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-]+(?:area|articles?|bar|block|body|bottom|box|buttons?|card|column|consent|container|content|form|group|icons?|inner|items?|left|links?"
    r"|list|main|media|outer|overlay|panel|posts?|right|section|sign-?up|slot|stories|text|thread|title|top|unit|wrap|wrapper|\d\w*))*[_-]*(?=$|\s)", re.I)
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = ("article", "main")
#: An element with more than this share of the page's text, links aside, is a wrapper whatever its name.
WRAPPER_SHARE = 0.75


@lru_cache(10_000)
def _hidden_or_named(attributes: str) -> tuple[bool, bool]:
    return bool(HIDDEN.search(attributes)), any(OUTSIDE_NAMES.search(a or b or c) for a, b, c in NAMES.findall(attributes))


def _outside(tokens: list[tuple[str, str]], starts: set[int]) -> list[bool]:
    """Whether each token is in an element that starts at one of the places."""
    flags, seen, shut, depth = [], False, "", 0
    for i, (name, closing) in enumerate(tokens):
        if name:
            if not seen and name in ARTICLE_TAGS:
                seen, shut = True, ""  # what is open before the first article was never closed
            if not shut and i in starts:
                shut, depth = name, 0
            if name == shut:
                depth += -1 if closing else 1
                if not depth:
                    shut = ""
                    flags.append(True)
                    continue
        flags.append(shut != "")
    return flags


def _wrappers(tokens: list[tuple[str, str]], hard: set[int], named: set[int]) -> set[int]:
    """Those of the named elements that hold most of the page's text."""
    names = {tokens[i][0] for i in named}
    opened, spans, size, link = {name: [] for name in names}, [], 0, False
    for i, ((name, text), outside) in enumerate(zip(tokens, _outside(tokens, hard), strict=True)):
        if not name:
            size += 0 if outside or link else len(text.strip())
            continue
        if name == "a":
            link = not text
        if name in names:
            if not text:
                opened[name].append((i, size))
            elif opened[name]:
                start, before = opened[name].pop()
                spans.append((start, size - before))
    spans += [(start, size - before) for rest in opened.values() for start, before in rest]
    return {start for start, held in spans if start in named and held > WRAPPER_SHARE * size}


def page_tokens(page: str) -> list[tuple[str, str, bool]]:
    """Texts and tags in order, as ("", text, outside) or (tag name, "" or "/", outside)."""
    tokens, hard, named, end = [], set(), set(), 0
    inner, depth, article = set(), 0, False  # named elements in articles
    for m in TOKEN.finditer(page):
        if m.start() > end:
            tokens.append(("", page[end:m.start()]))
        end = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), m[2]
        if name in ARTICLE_TAGS:
            depth += -1 if closing else 1
            article = True
        if not closing and name not in EMPTY_TAGS:
            hidden, says = _hidden_or_named(m[4]) if m[4] else (False, False)
            if hidden or name in OUTSIDE_TAGS:
                hard.add(len(tokens))
            elif name == "form" or says and name not in ("body", "html", "main"):
                named.add(len(tokens))
                if depth > 0:
                    inner.add(len(tokens))
        tokens.append((name, closing))
    if end < len(page):
        tokens.append(("", page[end:]))
    doubtful = inner if article else named  # beside an article nothing else wraps the main text
    outside = _outside(tokens, hard | named - _wrappers(tokens, hard | named - doubtful, doubtful) if doubtful else hard | named)
    if doubtful and not any(not name and not out and text.strip() for (name, text), out in zip(tokens, outside, strict=True)):
        outside = _outside(tokens, hard | named - doubtful)  # names that leave no text say nothing
    return [(*token, out) for token, out in zip(tokens, outside, strict=True)]


def article_spans(tokens: list[tuple[str, str, bool]]) -> Iterator[tuple[int, int]]:
    """First and last token of each outermost article element; one that is never closed ends with the page."""
    depth = opened = 0
    for i, (name, closing, outside) in enumerate(tokens):
        if name in ARTICLE_TAGS and not outside:
            if not closing:
                opened, depth = (opened, depth + 1) if depth else (i, 1)
            elif depth:
                depth -= 1
                if not depth:
                    yield opened, i
    if depth:
        yield opened, len(tokens) - 1


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The main text of one page.

    A word scores one point, and a tag, or a word outside the main text, costs some.
    One scan finds the stretch of highest sum. It grows to hold every article element
    that it meets, and ends with them if they have most of its words.
    """
    tokens = page_tokens(page or "")
    best, first, last, total, start = 0.0, 0, -1, 0.0, 0
    for i, (name, text, outside) in enumerate(tokens):
        if name:
            total -= costs.get(name if name in ELEMENTS else OTHER, UNKNOWN_COST)
        else:
            total += len(text.split()) * (-1 if outside else 1)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i
    met = [(opened, closed) for opened, closed in article_spans(tokens) if opened <= last and first <= closed]
    if met:
        words = lambda lo, hi: sum(len(text.split()) for name, text, outside in tokens[lo:hi + 1] if not name and not outside)
        if 2 * sum(words(max(first, opened), min(last, closed)) for opened, closed in met) > words(first, last):
            first, last = met[0][0], met[-1][1]
        else:
            first, last = min(first, met[0][0]), max(last, met[-1][1])
    parts = []
    for name, text, outside in tokens[first:last + 1]:
        if not name and not outside:
            parts.append(html.unescape(text))
        elif name and name not in INLINE_TAGS:
            parts.append(" ")
    return " ".join("".join(parts).split())


def tag_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """What each tag costs, learned from the pages that label their main text with an article element.

    A tag that stands outside the labelled text as often as inside costs one point;
    one that stands only inside costs little, one that stands only outside much.
    Names that are not HTML's are counted together as ``other``.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for frame in frames:
            for page in frame.iloc[:, 0]:
                depth = 0
                tags = [(n, c, o) for n, c, o in page_tokens(page or "") if n]
                if not any(n in ARTICLE_TAGS for n, _, _ in tags):
                    continue
                for name, closing, shut in tags:
                    if name in ARTICLE_TAGS:
                        depth += -1 if closing else 1
                    (inside if depth > 0 and not shut else outside)[name if name in ELEMENTS else OTHER] += 1
        yield pd.DataFrame([(n, inside[n], outside[n]) for n in {*inside, *outside}], columns=["tag", "inside", "outside"])

    counts = pages.select(html_col).mapInPandas(count, "tag string, inside long, outside long")
    sums = counts.groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    cost = F.lit(0.1) + F.lit(1.8) * F.col("outside") / (F.col("inside") + F.col("outside"))
    return {r.tag: r.cost for r in sums.select("tag", cost.alias("cost")).collect()}


def extract_text(page: Column, costs: dict[str, float]) -> Column:
    """:func:`main_text` of a column; null and empty pages give an empty text."""
    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: main_text(p, costs))
    return extract(page)
