"""The main text of web pages, by a decision tree over flat blocks of text.

A page is read once, tag by tag, into blocks: runs of text between tags that break
a line.  A block is described by its number of words and its share of linked words,
by those of its neighbours, and by what it lies in: a heading, a part of the page
that is named as something other than content, an article.  A small decision tree,
grown from the labelled blocks in ``block_examples.csv``, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = Path(__file__).with_name("block_examples.csv")

_RAW = r"script|style|noscript|template|svg|math|iframe|object|canvas|audio|video|textarea|select|title"
# comments, elements whose content is no text (nothing follows a self-closed one), tags, and text; a lone < is text
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:{_RAW})\b(?:[^>\"'/]|/(?!>)|\"[^\"]*+\"|'[^']*+')*+/>"
    rf"|<(?P<raw>{_RAW})\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-z][a-z0-9:-]*+)[^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# names like has-sidebar and no-sidebar tell what the page looks like, not what the part is
_OTHER_THAN_CONTENT = re.compile(
    r"(?<![a-z])(?<!\bhas[-_])(?<!\bno[-_])(?<!\bwith[-_])(?<!\bwithout[-_])(?:ads?|advert\w*|banner|breadcrumbs?|byline-links|comments?|commentlist|complementary|contentinfo|cookies?|"
    r"consent|copyright|disclaimer|disqus\w*|dialog|footer|header|hidden|legal|login|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|overlay|pagination|popup|promo\w*|recommend\w*|related|replies|reply|respond|search|share|sharing|sidebar|"
    r"signup|skip|social|sponsor\w*|subscribe|tags|toolbar|widget)(?![a-z])", re.IGNORECASE)

_NAMED_AS_CONTENT = re.compile(r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])", re.IGNORECASE)

_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_PARTS = set("article aside blockquote body button dialog div dl fieldset figure footer form header main menu nav ol section "
             "table td ul".split())
_NO_CONTENT = set("aside button dialog fieldset footer menu nav".split())
#: A form around more than this share of a page's own words is the page's frame, not a form to fill in.
_FRAME = 0.5
_HEADINGS = {f"h{i}" for i in range(1, 7)}


@dataclass(frozen=True)
class Block:
    text: str
    words: int
    links: float
    heading: bool
    boilerplate: bool
    article: bool


def _closed_parts(pieces: list[re.Match[str]]) -> set[int]:
    """The numbers of the tags that open a part other than content which is closed again."""
    open_ones: dict[str, list[int]] = {}
    closed = set()
    for number, piece in enumerate(pieces):
        tag = (piece["tag"] or piece["tag2"] or "").lower()
        if tag in _NO_CONTENT or tag == "form":
            if not (piece["close"] or piece["close2"]):
                open_ones.setdefault(tag, []).append(number)
            elif open_ones.get(tag):
                closed.add(open_ones[tag].pop())
    return closed


def blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, with white space made single spaces.

    A menu, footer or the like that is never closed says nothing about what follows it, and a form around most of the
    page's words is no form; their blocks are judged by their own looks.
    """
    found: list[Block] = []
    in_form: list[bool] = []
    pieces = list(_PIECE.finditer(page))
    closed = _closed_parts(pieces)
    # open parts: tag, not content, in an article, not content by its tag or that of a part around it, in a form
    parts: list[tuple[str, bool, bool, bool, bool]] = [("", False, False, False, False)]
    texts: list[str] = []
    linked, in_link, heading, own = 0, False, False, False

    def finish() -> None:
        nonlocal linked
        if texts:
            words = "".join(texts).split()
            if words:
                found.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), heading,
                                   parts[-1][1] or own, parts[-1][2]))
                in_form.append(parts[-1][4])
            texts.clear()
        linked = 0

    for number, piece in enumerate(pieces):
        if (text := piece["text"]) is not None:
            text = html.unescape(text) if "&" in text else text
            texts.append(text)
            if in_link:
                linked += len(text.split())
            continue
        tag = (piece["tag"] or piece["tag2"] or "").lower()
        closing = bool(piece["close"] or piece["close2"])
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                texts.append(" ")
            continue
        if not tag:
            continue
        finish()
        heading, own, in_link = tag in _HEADINGS and not closing, False, False
        names = "" if closing else " ".join(_NAMED.findall(piece["attributes"] or ""))
        other = bool(names and _OTHER_THAN_CONTENT.search(names))
        if tag not in _PARTS:
            own = other
        elif closing:
            open_tags = [p[0] for p in parts]
            if tag in open_tags:
                del parts[len(parts) - 1 - open_tags[::-1].index(tag):]
        else:
            article = parts[-1][2] or tag in ("article", "main") or bool(tag != "body" and _NAMED_AS_CONTENT.search(names))
            by_tag = parts[-1][3] or (tag in _NO_CONTENT and number in closed) or (tag == "header" and not article)
            # an article within a part that is only named as something else is content, unless it is named so too
            by_name = parts[-1][1] and other if tag in ("article", "main") else parts[-1][1] or (other and tag != "body")
            parts.append((tag, by_tag or by_name, article, by_tag, parts[-1][4] or (tag == "form" and number in closed)))
    finish()
    own_words = [0 if b.boilerplate else b.words for b in found]
    if sum(n for n, form in zip(own_words, in_form, strict=True) if form) > _FRAME * sum(own_words):
        return found
    return [replace(b, boilerplate=True) if form else b for b, form in zip(found, in_form, strict=True)]


def _features(page: list[Block]) -> np.ndarray:
    """One row for each block; on a page without an article, ``article`` is half true for all of them."""
    size = np.array([(b.words, b.links) for b in page], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    rest = np.array([(b.heading, b.boilerplate, b.article) for b in page], dtype=float).reshape(-1, 3)
    if not any(b.article and not b.boilerplate for b in page):
        rest[:, 2] = 0.5
    return np.hstack([size, np.vstack([edge, size[:-1]]), np.vstack([size[1:], edge]), rest])


@dataclass(frozen=True)
class Tree:
    """A node: rows with ``feature`` at most ``cut`` go to ``low``, others to ``high``; a leaf has a verdict only."""

    verdict: bool
    feature: int = 0
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.verdict)
        return np.where(rows[:, self.feature] <= self.cut, self.low.predict(rows), self.high.predict(rows))


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree by Gini impurity; ties go to the first feature and the lowest cut."""
    verdict = bool(main.mean() >= 0.5) if len(main) else False
    best = (2 * main.mean() * (1 - main.mean()) * len(main) - 1e-9 if len(main) else 0.0, -1, 0.0)
    for feature in range(rows.shape[1]) if depth else ():
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(2 * m.mean() * (1 - m.mean()) * len(m) for m in (main[low], main[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, float(cut))
    if best[1] < 0:
        return Tree(verdict)
    low = rows[:, best[1]] <= best[2]
    return Tree(verdict, best[1], best[2], grow_tree(rows[low], main[low], depth - 1), grow_tree(rows[~low], main[~low], depth - 1))


def trained_tree(examples: str | Path = EXAMPLES) -> Tree:
    """The tree grown from a table of labelled blocks, whose last column says whether a block is main text."""
    table = pd.read_csv(examples).to_numpy(dtype=float)
    return grow_tree(table[:, :-1], table[:, -1] == 1)


def extract_main_text(pages: DataFrame, tree: Tree | None = None, result: str = "text") -> DataFrame:
    """``pages`` with the main text of the column ``html``: its blocks in page order, one on each line.

    Character references are decoded and white space within a block becomes one space.  A page that
    is null or empty, or has no main text, gives an empty string.
    """
    tree = tree or trained_tree()

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        out = []
        for page in column:
            found = blocks(page) if page else []
            keep = tree.predict(_features(found)) if found else []
            out.append("\n".join(b.text for b, k in zip(found, keep, strict=True) if k))
        return pd.Series(out, dtype=object)

    return pages.withColumn(result, extract("html"))
