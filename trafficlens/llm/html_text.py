"""Main text of web pages by tag-path ratios.

Text nodes that share a root-to-leaf tag path have the same role on a page:
paragraphs of an article are long and punctuated, menu entries are short links.
Length, punctuation and link share are summed per path, smoothed with the paths
next to it in page order, fused into one score and compared with a threshold
taken from the page itself. The content is what lies in the article or main
element with most of the text above the threshold. A page without one keeps all
that is neither marked as surroundings nor, below the threshold, mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The page's end closes an open comment or tag, and nothing is read twice to find that out.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                   r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that do not interrupt a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "img", "wbr"}
#: Elements that never hold article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "head", "noscript", "template", "svg", "canvas", "object",
         "audio", "video", "dialog", "menu", "map", "math", *RAW}
#: Elements that end an open element of the listed kinds, up to the nearest of the others.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"})}
#: Words in a class, id or role that mark what surrounds an article.
MARKS = set("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs byline comment
comments complementary consent contentinfo cookie cookies disqus footer form gdpr login masthead menu menubar modal nav
navbar navigation newsletter notice notices notification outbrain overlay pager pagination paywall popup promo promotion
recommended related replies reply responses search share sharing sidebar signup skip social sponsor sponsored subscribe
subscription taboola toolbar tags warning widget widgets alert""".split())
#: The same for elements that may also open an article.
HEADS = {"header", "head", "top", "topbar"}
SHARE_IN_ARTICLE = 0.75


@dataclass
class Path:
    """One tag path of a page and what its text nodes add up to."""

    parent: int
    tag: str
    aside: bool
    length: int = 0
    marks: int = 0
    linked: int = 0
    blocks: int = 0
    inside: float = 0.0


@dataclass
class Page:
    """Text blocks of a page in order, each with the number of its path."""

    paths: list[Path] = field(default_factory=lambda: [Path(0, "", False)])
    texts: list[str] = field(default_factory=list)
    at: list[int] = field(default_factory=list)


def _is_aside(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether an element is no content, and its class for the path."""
    if tag in ASIDE:
        return True, ""
    if tag == "header" and not in_article:
        return True, ""
    if not attributes or attributes.isspace():
        return False, ""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" \
            or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", "")):
        return True, ""
    label = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()))
    if tag in ("html", "body", "main", "article"):
        # Page-wide classes such as "has-sidebar" describe the layout.
        return tag == "article" and bool(words & {"comment", "comments", "reply", "ad", "promo", "related"}), ""
    return bool(words & MARKS) or (not in_article and bool(words & HEADS)), found.get("class", "")


def read_page(html: str) -> Page:
    """Cut a page into text blocks; text that cannot be content is left out."""
    page, known = Page(), {}
    stack, articles = [0], 0
    opened: Counter[str] = Counter()  # open elements by tag
    pieces: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            path = page.paths[stack[-1]]
            path.length += len(text)
            path.marks += len(PUNCTUATION.findall(text))
            path.linked += min(linked, len(text))
            path.blocks += 1
            page.texts.append(text)
            page.at.append(stack[-1])
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal articles, in_link
        flush()
        closed = [page.paths[p].tag for p in stack[depth:]]
        articles -= sum(tag in ("article", "main") for tag in closed)
        opened.subtract(closed)
        del stack[depth:]
        in_link = 0

    def open_at(tags: set[str], upto: set[str] = frozenset()) -> int:
        if not any(opened[tag] for tag in tags):
            return 0
        for depth in range(len(stack) - 1, 0, -1):
            name = page.paths[stack[depth]].tag
            if name in tags:
                return depth
            if name in upto:
                break
        return 0

    at = 0
    while match := TOKEN.match(html, at):
        at = match.end()
        tag = match[2]
        if tag is None:
            if match[0][:1] != "<" or match[0] == "<":
                if not page.paths[stack[-1]].aside:
                    pieces.append(match[0])
                    linked += len(match[0]) if in_link else 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            aside = not match[1] and tag not in VOID and match[3] and _is_aside(tag, match[3], articles > 0)[0]
            if not aside:
                in_link = (not match[1]) if tag == "a" else in_link
                continue
        if match[1]:
            if depth := open_at({tag}):
                close(depth)
            continue
        if tag in VOID:
            pieces.append(" ")
            continue
        if tag not in INLINE:
            if depth := open_at({"p"}):
                close(depth)
            if tag in ENDS and (depth := open_at(*ENDS[tag])):
                close(depth)
        flush()
        above = page.paths[stack[-1]]
        aside, label = (True, "") if above.aside else _is_aside(tag, match[3], articles > 0)
        key = (stack[-1], tag, label, aside)
        if key not in known:
            known[key] = len(page.paths)
            page.paths.append(Path(stack[-1], tag, aside))
        stack.append(known[key])
        opened[tag] += 1
        articles += tag in ("article", "main")
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            close(len(stack) - 1)
    flush()
    return page


def path_scores(page: Page) -> np.ndarray:
    """Fused score of every path: length and punctuation a block, without links."""
    own = np.array([(p.length - p.linked) / max(p.blocks, 1) * (1 + p.marks / max(p.blocks, 1))
                    for p in page.paths])
    order = np.array(page.at)
    line = own[order]
    # Smoothing in page order lifts a short heading or caption among paragraphs.
    near = np.convolve(np.pad(line, 2, "edge"), [0.1, 0.2, 0.4, 0.2, 0.1], "valid")
    smooth = np.bincount(order, near, len(own)) / np.maximum(np.bincount(order, minlength=len(own)), 1)
    return np.sqrt(own * smooth)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space.

    Character references are decoded and white space inside a block becomes
    one space. A page without such text gives an empty string.
    """
    page = read_page(html or "")
    if not page.texts:
        return ""
    scores = path_scores(page)
    strong = scores >= min(scores.std(), scores.max())
    for p in range(len(page.paths) - 1, 0, -1):  # a path's number is above its parent's
        path = page.paths[p]
        path.inside += (path.length - path.linked) * strong[p]
        page.paths[path.parent].inside += path.inside
    enough = SHARE_IN_ARTICLE * page.paths[0].inside
    top = next((p for p, path in enumerate(page.paths) if path.tag in ("article", "main") and path.inside >= enough > 0), 0)
    within = [p == top for p in range(len(page.paths))]
    for p in range(1, len(page.paths)):
        within[p] |= within[page.paths[p].parent]
    keep = [inside and (2 * p.linked <= p.length or bool(strong[i]))
            for i, (p, inside) in enumerate(zip(page.paths, within))]
    return " ".join(t for t, p in zip(page.texts, page.at) if keep[p])


def main_texts(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the main text of the page in ``html_col``, never null."""

    @F.pandas_udf("string")
    def extract(htmls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in htmls:
            yield series.map(main_text)

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col).cast("string"), F.lit(""))))
