"""The main text of web pages, by the ratio of text to tags.

A page is read once, as a stream of parser events. Block-level tags end a line, so a line
is what a browser would set as one block, whatever the source's own line breaks. Parts
that are never the article are left out as they are met: scripts, forms, menus, page
headers, footers, sidebars, notices, adverts and reader comments, known by their tag,
role, or the words of their class or id.

Each remaining line has a ratio: its characters for each tag in it. The ratios are
smoothed with a Gaussian curve over neighbouring lines, so a short paragraph between long
ones counts as text and a long link within a menu doesn't. Lines whose ratio reaches the
standard deviation of all of them form the text cluster. The smallest element that holds
nearly all of the cluster's characters is the content region; an ``article`` is taken
whole. All lines of the region are returned, but for those below the threshold that are
links only.

Null and empty pages, and pages without such text, give an empty text. Plain text without
any tag is one line. Unclosed and misplaced tags are closed as browsers do it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Tags within a line; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Tags whose contents are never part of an article.
LEFT_OUT = frozenset("applet aside audio button canvas datalist dialog footer form iframe math menu nav noframes noscript "
                     "object script select style svg template textarea title video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
                  "toolbar".split())

#: Words in a class or id that mark such parts.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup "
                  "promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
                  "widget".split())
#: A class such as with-sidebar or no-ads says what lies beside the text.
BESIDE = frozenset("has no with without".split())

#: An open element of the first group is closed by a new one of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
#: Elements that keep outer ones from being closed by what is inside them.
SCOPES = frozenset("ul ol dl table article section div main aside nav blockquote body".split())

#: Elements that can be the content region; those of the second group even if they hold a single line.
SECTIONS, OWN_SECTIONS = frozenset("body div section td".split()), frozenset("article main".split())

#: Width of the smoothing curve in lines, and the share of the cluster's characters that the region holds.
SMOOTHING_LINES, REGION_SHARE = 1.0, 0.8

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_left_out(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name in ("class", "id") and value and tag not in ("html", "body", "main"):
            for part in value.split():
                words = {w.lower() for w in _WORD.findall(part)}
                if words & MARKS and not words & BESIDE:
                    return True
    return False


class _PageReader(HTMLParser):
    """Collects lines as [text, tags, characters outside links, number of the element they are in]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.parents, self.tags = [-1], ["html"]
        self._open: list[tuple[str, int]] = []  # tag, number of its element (-1 for inline ones)
        self._element, self._links, self._articles, self._dropped_at = 0, 0, 0, None
        self._begin_line()

    def _begin_line(self) -> None:
        self._text, self._tag_count, self._unlinked = [], 0, 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append([text, max(1, self._tag_count), self._unlinked, self._element])
        self._begin_line()

    def _pop(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        for tag, number in reversed(self._open[depth:]):
            self._links -= tag == "a"
            self._articles -= tag == "article"
            if number >= 0:
                self._end_line()
                self._element = self.parents[number]
        del self._open[depth:]
        if self._dropped_at is not None and self._dropped_at >= depth:
            self._dropped_at = None
            self._begin_line()

    def _close_implied(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            other = self._open[depth][0]
            if other == "p" or tag in CLOSED_BY.get(other, ()):
                self._pop(depth)
                break
            if other in SCOPES:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tag_count += 1
        if tag not in INLINE:
            self._close_implied(tag)
            if self._dropped_at is None:
                self._end_line()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        number = -1
        if tag not in INLINE and self._dropped_at is None:
            number = len(self.parents)
            self.parents.append(self._element)
            self.tags.append(tag)
            self._element = number
        if self._dropped_at is None and _is_left_out(tag, attrs, self._articles > 0):
            self._dropped_at = len(self._open)
        self._links += tag == "a"
        self._articles += tag == "article"
        self._open.append((tag, number))

    def handle_endtag(self, tag: str) -> None:
        self._tag_count += 1
        for depth in range(len(self._open) - 1, -1, -1):
            other = self._open[depth][0]
            if other == tag:
                self._pop(depth)
                break
            if tag in INLINE and other not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self._dropped_at is None:
            self._text.append(data)
            if not self._links:
                self._unlinked += len(data.strip())

    def finish(self) -> None:
        self.close()
        self._pop(0)
        self._end_line()


def smoothed(ratios: np.ndarray, width: float = SMOOTHING_LINES) -> np.ndarray:
    """Each value's mean with its neighbours, weighted by a Gaussian curve; at the ends only by those that exist."""
    reach = int(np.ceil(3 * width))
    curve = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * width * width))
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, curve)[middle] / np.convolve(np.ones(len(ratios)), curve)[middle]


def _content_region(chars: np.ndarray, elements: list[int], parents: list[int], tags: list[str]) -> list[bool]:
    """For each element, whether it lies in the smallest one that holds nearly all ``chars`` (or is that one)."""
    held, lines = np.zeros(len(parents)), np.zeros(len(parents), int)
    np.add.at(held, elements, chars)
    np.add.at(lines, elements, 1)
    for number in range(len(parents) - 1, 0, -1):
        held[parents[number]] += held[number]
        lines[parents[number]] += lines[number]
    # Elements are numbered in page order. At most one child of an element holds enough.
    region, around, least = 0, 0, held[0] * REGION_SHARE
    for number in range(1, len(parents)):
        if parents[number] == around and held[number] >= least:
            around = number
            if tags[number] in OWN_SECTIONS or (tags[number] in SECTIONS and lines[number] > 1):
                region = number
            if tags[number] == "article":
                break
    inside = [False] * len(parents)
    for number in range(region, len(parents)):
        inside[number] = number == region or inside[parents[number]]
    return inside


def main_text(html: str | None) -> str:
    """The article of one page, a line for each block."""
    reader = _PageReader()
    reader.feed(html or "")
    reader.finish()
    if not reader.lines:
        return ""
    texts, tag_counts, unlinked, elements = zip(*reader.lines)
    lengths = np.array([len(text) for text in texts], float)
    ratios = smoothed(lengths / np.array(tag_counts))
    is_text = ratios >= ratios.std()
    inside = _content_region(np.where(is_text, lengths, 0), list(elements), reader.parents, reader.tags)
    return "\n".join(text for text, dense, own, element in zip(texts, is_text, unlinked, elements)
                     if inside[element] and (dense or own))


@F.pandas_udf(StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    """The article of each page."""
    return pd.Series([main_text(html) for html in pages], dtype=object)
