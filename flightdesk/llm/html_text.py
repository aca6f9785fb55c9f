"""Main text of web pages: boosted trees judge every DOM node, and a decoding over the tree makes the choices agree.

The trees learn from page layouts that are put together here, so the truth of every node is known and
no page of the input is needed to fit them.
"""

from __future__ import annotations

import random
import re
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightdesk.llm.boosting import BoostedTrees

# A head without an end tag is read element by element: all that may stand in it is skipped anyway.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<head(?=[\s/>])(?:(?!<body[\s/>]).)*?</head\s*>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s"}
INLINE |= {"samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# A start tag in the value closes an open element of the key.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog"}
MAIN_TAGS = {"article", "main"}
ASIDE_WORDS = set("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pager popup promo related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
MAIN_WORDS = set("article body content entry main post story text".split())

SPLIT_COST = 0.5
ROWS_AT_ONCE = 200


class Page:
    """The elements of a page in document order, and its pieces of text with the element that each stands in."""

    def __init__(self, html: str):
        self.tags, self.parents, self.words, self.pieces = ["body"], [-1], [()], []
        at, here = 0, 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                self.pieces.append((here, html[at : m.start()]))
            at = m.end()
            name = (m[3] or m[1] or "").lower()
            if not m[3]:
                continue
            if m[2]:
                here = self._close(here, name)
            elif name in VOID or name in ("html", "head", "body"):
                if name not in INLINE:
                    self.pieces.append((here, None))
                continue
            else:
                if name not in INLINE:
                    here = self._close_paragraph(here)
                if self.tags[here] in CLOSED_BY and name in CLOSED_BY[self.tags[here]]:
                    here = self.parents[here]
                found = ATTRIBUTES.findall(m[4]) if m[4] else ()
                self.tags.append(name)
                self.parents.append(here)
                self.words.append(tuple(w for f in found for w in re.split(r"[^a-z]+", "".join(f).lower())))
                here = len(self.tags) - 1
            if name not in INLINE:
                self.pieces.append((here, None))
        if at < len(html):
            self.pieces.append((here, html[at:]))

    def _close(self, here: int, name: str) -> int:
        node = here
        while node > 0 and self.tags[node] != name:
            node = self.parents[node]
        return self.parents[node] if node > 0 else here

    def _close_paragraph(self, here: int) -> int:
        """A block ends an open paragraph, even if inline elements in it are still open."""
        node = here
        while node > 0 and self.tags[node] in INLINE:
            node = self.parents[node]
        return self.parents[node] if node > 0 and self.tags[node] == "p" else here


def node_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Features of every node, and the characters of text directly in it."""
    n = len(page.tags)
    parents, own, links, marks = np.array(page.parents), np.zeros(n), np.zeros(n), np.zeros(n)
    for node, piece in page.pieces:
        if piece:
            size = len(piece.strip())
            own[node] += size
            marks[node] += piece.count(".") + piece.count(",")
    aside, main, depth, linked = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n, bool)
    for i, (tag, words) in enumerate(zip(page.tags, page.words)):
        up = page.parents[i]
        aside[i] = (tag in ASIDE_TAGS) + sum(w in ASIDE_WORDS for w in words)
        main[i] = (tag in MAIN_TAGS) + sum(w in MAIN_WORDS for w in words)
        linked[i] = tag == "a"
        if up >= 0:
            depth[i] = depth[up] + 1
            linked[i] |= linked[up]
    links = own * linked
    text, nodes, paragraphs = own.copy(), np.ones(n), np.array([float(t == "p") for t in page.tags])
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        text[up] += text[i]
        links[up] += links[i]
        marks[up] += marks[i]
        nodes[up] += nodes[i]
        paragraphs[up] += paragraphs[i]
    above_aside, above_main, order = aside.copy(), main.copy(), np.zeros(n)
    children = np.bincount(parents[1:], minlength=n)
    seen = [0] * n
    for i in range(1, n):
        up = page.parents[i]
        above_aside[i] += above_aside[up]
        above_main[i] += above_main[up]
        order[i] = seen[up] / children[up]
        seen[up] += 1
    up = np.maximum(parents, 0)
    return np.stack([
        np.log1p(text), links / np.maximum(text, 1), text / nodes, marks / np.maximum(text, 1), np.log1p(paragraphs), depth,
        aside, main, np.minimum(above_aside, 3), np.minimum(above_main, 3), text / np.maximum(text[up], 1), order, children[up],
        text / max(text[0], 1), np.arange(n) / n,
    ], 1), own


def _layout(rng: random.Random) -> str:
    """A page with known truth: words of its main text begin with "m", all others with "x"."""
    def words(kind: str, n: int) -> str:
        return " ".join(kind + "a" * rng.randint(0, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))

    def box(names: list[str], inner: str) -> str:
        name = rng.choice(names)
        tag, _, mark = name.partition(".")
        return f"<{tag} {rng.choice(['class', 'id'])}='{mark}'>{inner}</{tag}>" if mark else f"<{tag}>{inner}</{tag}>"

    menu = lambda: "<ul>" + "".join(f"<li><a href='/'>{words('x', rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 12))) + "</ul>"
    prose = lambda kind: "".join(f"<p>{words(kind, rng.randint(1, 80))}</p>" for _ in range(rng.randint(1, 6)))
    noise = {
        "menu": lambda: box(["nav", "div.menu", "div.navigation", "nav.navbar", "div.breadcrumb"], menu()),
        "header": lambda: box(["header", "div.header", "div.masthead"], f"<div>{words('x', rng.randint(1, 20))}</div>"),
        "ad": lambda: box(["div.ad", "div.ads", "aside.promo", "div.sponsored", "div.banner"], words("x", rng.randint(1, 60))),
        "notice": lambda: box(["div.cookie-notice", "div.alert", "div.notice", "dialog"], f"<p>{words('x', rng.randint(3, 60))}</p>"),
        "sidebar": lambda: box(["aside", "div.sidebar", "aside.widget", "div.related"], rng.choice([menu(), prose("x")])),
        "form": lambda: box(["form", "form.login", "div.newsletter"], f"<label>{words('x', rng.randint(1, 30))}</label><button>{words('x', 2)}</button>"),
        "comments": lambda: box(["section.comments", "div.comments", "div.comment-list", "ol.comment"], "".join(box(["div.comment", "div.reply"], prose("x")) for _ in range(rng.randint(1, 4)))),
        "footer": lambda: box(["footer", "div.footer"], words("x", rng.randint(3, 60))),
    }
    body = [f"<h1>{words('m', rng.randint(1, 15))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 16])):
        text = words("m", rng.choice([1, 3, 10, 40, 100]))
        body.append(rng.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<ul><li>{text}</li></ul>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>", f"<p><a href='/'>{text}</a></p>"]))
        if rng.random() < 0.06:
            body.append(noise[rng.choice(["ad", "form", "sidebar", "notice"])]())
    article = box(["article", "article", "main", "div.content", "div.post", "div.article-body", "section.entry", "div.story", "div"], "".join(body))
    if rng.random() < 0.3:
        article = box(["main", "div", "div.container", "div.content"], article + (noise["comments"]() if rng.random() < 0.5 else ""))
    pick = lambda names, most: "".join(noise[k]() for k in rng.sample(names, rng.randint(0, most)))
    return "<body>" + pick(["menu", "header", "ad", "notice", "form"], 4) + article + pick(["comments", "sidebar", "ad", "menu", "form"], 3) + (noise["footer"]() if rng.random() < 0.8 else "")


@cache
def node_model(layouts: int = 600, seed: int = 1) -> BoostedTrees:
    """Trees fitted to the nodes with text of ``layouts`` pages, weighed by the root of their length."""
    rng, rows, labels, weights = random.Random(seed), [], [], []
    for _ in range(layouts):
        page = Page(_layout(rng))
        features, own = node_features(page)
        main = np.zeros(len(own))
        for node, piece in page.pieces:
            if piece and piece.strip():
                main[node] += len(piece.strip()) if piece.strip()[0] == "m" else 0
        filled = own > 0
        rows.append(features[filled])
        labels.append(main[filled] > own[filled] / 2)
        weights.append(np.sqrt(own[filled]))
    return BoostedTrees(np.concatenate(rows), np.concatenate(labels).astype(float), np.concatenate(weights) / 5)


def choose(page: Page, log_odds: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which nodes' own text is kept: for each subtree all, nothing, or, at a cost, a choice made below.

    So an element never goes against most of what stands in it, as single judgements could.
    """
    gain = np.where(own > 0, np.clip(log_odds, -6, 6) * np.sqrt(own), 0.0)
    whole, below = gain.copy(), np.abs(gain) - SPLIT_COST
    best = np.zeros(len(own))
    for i in range(len(own) - 1, -1, -1):
        best[i] = max(abs(whole[i]), below[i])
        if i:
            whole[page.parents[i]] += whole[i]
            below[page.parents[i]] += best[i]
    state = np.zeros(len(own), np.int8)  # 1: all of it stays, -1: all of it goes, 0: each part has its own choice
    for i in range(len(own)):
        above = state[page.parents[i]] if i else 0
        state[i] = above or (0 if below[i] > abs(whole[i]) else 1 if whole[i] > 0 else -1)
    return np.where(state == 0, gain > 0, state > 0)


def extract(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page: blocks in page order, joined by one space, with single spaces inside."""
    parsed = [Page(html) for html in pages]
    features = [node_features(page) for page in parsed]
    if not parsed:
        return []
    odds = np.split(model.log_odds(np.concatenate([f for f, _ in features])), np.cumsum([len(f) for f, _ in features])[:-1])
    out = []
    for page, (_, own), chance in zip(parsed, features, odds):
        kept = choose(page, chance, own)
        out.append(" ".join(unescape("".join(" " if piece is None else piece for node, piece in page.pieces if piece is None or kept[node])).split()))
    return out


def main_text(html: Column | str) -> Column:
    """The main text of a page; empty for a null or empty page, or one without any."""
    model = node_model()

    @F.arrow_udf(StringType())
    def text(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(column), ROWS_AT_ONCE):
            out += extract([html or "" for html in column.slice(at, ROWS_AT_ONCE).to_pylist()], model)
        return pa.array(out, pa.string())

    return text.asNondeterministic()(html)  # so that it runs once, however often it is used


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, ready to join a text corpus, and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
