"""The main text of web pages: the best-scoring run of words and tags, with weights learned from labelled pages."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

SAMPLE_PAGES = 500
SAMPLE_BYTES = 100_000
PASSES = 20

# Elements without readable text, taken whole up to their end tag.
RAW = "script|style|noscript|template|svg|textarea|select|iframe|object|canvas|title|button|math"
# What follows a tag's name. Outside quotes it ends at the next "<", so a page of unclosed tags is still read in one pass.
ATTRIBUTES = r"""(?>(?:[^<>"']|"[^"]*"|'[^']*')*)"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>|<[a-z/!?][^<>]*(?:>|(?=<)|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the next of their kind ends, and a paragraph, which any block ends.
FOLLOWED = frozenset("li dt dd tr td th p".split())
# Elements beside the main text, by name and by words in their class, id or role.
ASIDE = frozenset("nav aside footer menu dialog".split())
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner banners sponsored sponsor promo promotion nav navigation navbar menu menubar breadcrumb "
    "breadcrumbs sidebar footer cookie cookies consent gdpr popup modal newsletter subscribe subscription signup login sharing toolbar pagination pager contentinfo".split()
)
# Words that also name parts of an article; within one they mean nothing.
OUTSIDE_WORDS = frozenset("discussion notice notices alert share social related recommended widget search complementary".split())
WORD = "word"


class Element:
    """A tag's place in the page: from token ``start`` up to ``end``, and whether its own end tag closed it."""

    __slots__ = ("name", "start", "end", "words", "closed")

    def __init__(self, name: str, start: int, attributes: str):
        marks = " ".join("".join(m) for m in MARKS.findall(attributes)) if "=" in attributes else ""
        self.name, self.start, self.end, self.closed = name, start, start, False
        self.words = frozenset(re.split(r"[^a-z]+", marks.lower())) if marks else frozenset()


def parse(page: str) -> tuple[list[tuple[str, str]], list[Element]]:
    """A page as tokens, a tag's name (ends with a slash before) or ``word`` with a stretch of text, and its elements by start."""
    out: list[tuple[str, str]] = []
    elements: list[Element] = []
    stack: list[Element] = []
    opened: Counter[str] = Counter()

    def close() -> Element:
        top = stack.pop()
        opened[top.name] -= 1
        top.end = len(out)
        return top

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            out.append((WORD, page[at : m.start()]))
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if m["end"]:
            out.append(("/" + name, ""))
            if opened[name]:
                while (last := close()).name != name:
                    pass
                last.closed = True
        else:
            if stack and stack[-1].name in FOLLOWED and (name == stack[-1].name or stack[-1].name == "p" and name in BLOCKS):
                close().closed = True
            if name not in VOID:
                stack.append(Element(name, len(out), m["attributes"]))
                elements.append(stack[-1])
                opened[name] += 1
            out.append((name, ""))
    if at < len(page):
        out.append((WORD, page[at:]))
    while stack:
        close()
    return out, elements


def tokens(page: str) -> tuple[list[tuple[str, str, bool]], list[Element]]:
    """A page's tokens and elements; texts beside the main text are blank, and ``labelled`` is true within an article or main element.

    Comments always stand beside it, even as articles. Other elements do by
    their name or marks, unless they wrap the text itself: an article or
    most of the page's words. One without an end tag only counts as far as
    its first block.
    """
    parts, elements = parse(page)
    words = [0, *accumulate(len(text.split()) for _, text in parts)]
    whole = [e for e in elements if e.name in ("article", "main") and not e.words & COMMENT_WORDS]
    starts = [e.start for e in whole]
    hidden, marked = bytearray(len(parts)), bytearray(len(parts))
    covered, article = 0, 0  # the ends of the last hidden element and the last article
    for e in elements:
        if e.start < covered:
            continue
        comment, inside = bool(e.words & COMMENT_WORDS), e.start < article
        if e.name in ("article", "main") and not comment:
            if e.end > article:
                marked[max(e.start, article) : e.end] = b"\1" * (e.end - max(e.start, article))
                article = e.end
            continue
        if not comment:
            if e.name in ("html", "body") or not (e.name in ASIDE or e.name == "form" or e.words & ASIDE_WORDS or not inside and (e.name == "header" or e.words & OUTSIDE_WORDS)):
                continue
            at = bisect_left(starts, e.start)
            wraps = at < len(starts) and starts[at] < e.end
            if wraps or e.name not in ASIDE and 2 * (words[e.end] - words[e.start]) > words[-1]:
                continue
        end = e.end if e.closed else next((i for i in range(e.start + 1, e.end) if parts[i][0].lstrip("/") in BLOCKS), e.end)
        hidden[e.start : end] = b"\1" * (end - e.start)
        covered = end
    return [(kind, "" if h else text, bool(m and not h)) for (kind, text), h, m in zip(parts, hidden, marked, strict=True)], elements


def widened(start: int, end: int, elements: list[Element]) -> tuple[int, int]:
    """The run from ``start`` to ``end`` with the rest of the article around it, or else of the closest element that holds it all."""
    around = [e for e in elements if e.start <= start and end <= e.end and e.name not in ("html", "body")]
    articles = [e for e in around if e.name in ("article", "main")]
    return ((articles or around)[-1].start, (articles or around)[-1].end) if around else (start, end)


def best_run(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, in one pass; the first of equals, (0, 0) if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def _score(token: tuple[str, str, bool], weights: dict[str, float]) -> float:
    if token[0] == WORD:
        return weights[WORD] * len(token[1].split())
    return weights.get(token[0], weights[""])


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Weights of words (positive) and tags (never positive), from pages whose main text is in an article or main element.

    Starts from equal tags and, as long as a page's best run isn't its
    labelled one, moves the weights of what the two don't share. To leave a
    margin for other pages, words count a quarter inside the labelled text
    and fourfold outside it. The key "" holds the weight of unknown tags:
    the mean of the known ones.
    """
    weights = {WORD: 1.0, "": -2.0}
    samples = [t for t, _ in map(tokens, pages) if any(x[2] for x in t)]
    for _ in range(PASSES):
        wrong = 0
        for sample in samples:
            start, end = best_run(_score(t, weights) * ((0.25 if t[2] else 4.0) if t[0] == WORD else 1.0) for t in sample)
            change: Counter[str] = Counter()
            for i, (kind, text, labelled) in enumerate(sample):
                if kind != WORD and labelled != (start <= i < end):
                    change[kind] += 1 if labelled else -1
                elif kind == WORD and text.strip() and labelled != (start <= i < end):
                    wrong += 1
            for kind, n in change.items():
                weights[kind] = min(-0.01, weights.get(kind, weights[""]) + 0.5 * n)
        if not wrong:
            break
    known = [w for kind, w in weights.items() if kind not in (WORD, "")]
    return weights | ({"": sum(known) / len(known)} if known else {})


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best run and the element around it: blocks in page order, two line ends between them, white space within a block as one space."""
    parts, elements = tokens(page or "")
    start, end = best_run(_score(t, weights) for t in parts)
    if start < end:
        start, end = widened(start, end, elements)
    blocks, own = [], []
    for kind, text, _ in [*parts[start:end], ("p", "", False)]:
        if kind == WORD:
            own.append(unescape(text))
        elif kind == "br":
            own.append(" ")
        elif kind.lstrip("/") in BLOCKS:
            if block := " ".join("".join(own).split()):
                blocks.append(block)
            own = []
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``, from its whole html.

    Weights are learned from at most ``sample`` pages of up to
    ``SAMPLE_BYTES`` that mark their main text with an article or main
    element, chosen by the hash of their ids;
    without any, all tags count alike. Pages are then read where they are,
    without a shuffle. A null or empty html, or one without words, gives an
    empty text; repeated rows stay.
    """
    short = F.octet_length("html") <= SAMPLE_BYTES
    marked = pages.filter(short & F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id")
    chosen = stored(marked.distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample), "extraction")
    labelled = pages.filter(short).select("page_id", "html").join(chosen, "page_id").dropDuplicates(["page_id"]).collect()
    weights = learn_weights(row.html for row in sorted(labelled, key=lambda row: row.page_id))

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, weights) for h in html], dtype=object)

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
