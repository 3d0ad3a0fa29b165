"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides
blocks by the part of the page they stand in, by the share of their text that
is links, and by their length, which works for text in any language.  The share of stop
words tells running text with many links from lists of links.  Short blocks
are left open, and then take the label of the nearest decided blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A block with few links is text from this length on; shorter ones stay open.
SHORT_CHARS = 70
#: Most share of text in links.
LINK_DENSITY = 0.4

_BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1
    h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
# Elements whose text never belongs to the main text.
_SKIPPED_TAGS = frozenset(
    """
    aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg
    template textarea title video
    """.split()
)
# Words in a class, id or role that mark a part of the page beside the main text.
_SKIPPED_NAMES = frozenset(
    """
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus footer form gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices overlay pagination popup promo promotion recommended related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
    """.split()
)
_REMARKS = frozenset("comment comments disqus replies reply ad ads advert sponsored related".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


#: Running text with many links is text up to this share of links, if this share of its words are stop words.
RUNNING_LINK_DENSITY = 0.8
STOP_WORD_DENSITY = 0.3

# Frequent short words of running text in English, German, French and Spanish.
_STOP_WORDS = frozenset(
    """
    a and are as at be but by for from had have he his in is it not of on or she that the they this to was were which with
    auf das dem den der die ein eine er es für ist mit nicht sich sie und von war wie zu
    au ce dans des du elle est et il la le les ne pas pour qui sur un une
    al como con del el en los más no para por que se su una y
    """.split()
)

#: An element whose names mark it as standing beside the main text is kept if it holds more than this share of the page.
WRAPPER_SHARE = 0.9


@dataclass
class Block:
    text: str
    link_chars: int
    in_article: bool
    marked: tuple[int, ...]

    @property
    def is_links(self) -> bool:
        """Mostly links, and no running text around them."""
        if self.link_chars <= LINK_DENSITY * len(self.text):
            return False
        words = self.text.lower().split()
        running = len(self.text) >= SHORT_CHARS and sum(word in _STOP_WORDS for word in words) >= STOP_WORD_DENSITY * len(words)
        return not running or self.link_chars > RUNNING_LINK_DENSITY * len(self.text)


class _Blocks(HTMLParser):
    """Collects the blocks of a page outside its skipped parts.

    ``open`` holds the open elements as tag, whether their text is skipped,
    whether they are part of an article, and the numbers of the elements around them whose names
    mark them as standing beside the main text.  An element left open ends with the one around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [("", False, False, ())]
        self.marks = 0
        self.counts: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars, self.in_link = 0, False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.link_chars, *self.open[-1][2:]))
        self.parts, self.link_chars, self.in_link = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        self.in_link |= tag == "a"
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self.open[-1][0] == "p" or self.open[-1][0] == tag == "li":
                self.leave(self.open[-1][0])
        names = {name: value or "" for name, value in attrs}
        marked = names.keys() & {"class", "id", "role", "hidden", "aria-hidden", "style"}
        known = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or self.counts[tag]
        if tag in _VOID_TAGS or not (marked or known):
            return
        _, skipped, in_article, marks = self.open[-1]
        if tag in ("article", "main"):
            skipped, in_article = skipped and not self.counts["form"], True
        if self.named_beside(tag, names):
            self.marks += 1
            marks += (self.marks,)
        self.open.append((tag, skipped or self.beside(tag, names, in_article), in_article, marks))
        self.counts[tag] += 1

    @staticmethod
    def beside(tag: str, names: dict[str, str], in_article: bool) -> bool:
        """Whether an element is hidden, or its tag is one for what stands beside the main text."""
        hidden = "display:none" in names.get("style", "").replace(" ", "") or names.get("aria-hidden") == "true"
        return tag in _SKIPPED_TAGS or tag == "header" and not in_article or hidden or "hidden" in names

    @staticmethod
    def named_beside(tag: str, names: dict[str, str]) -> bool:
        """Whether the class, id or role of an element names a part beside the main text."""
        marks = re.split(r"[^a-z]+", " ".join(names.get(key, "") for key in ("class", "id", "role")).lower())
        wanted = _REMARKS if tag in ("article", "main", "body", "html") else _SKIPPED_NAMES
        return not wanted.isdisjoint(marks)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over ``<![...]>`` like a comment, whatever it holds."""
        return self.parse_bogus_comment(i)

    def leave(self, tag: str) -> None:
        while self.counts[tag]:
            last = self.open.pop()[0]
            self.counts[last] -= 1
            if last == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self.in_link &= tag != "a"
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            self.link_chars += len(data) * self.in_link


def _decide(block: Block, around: list[Block], in_article: bool) -> bool | None:
    """First pass: whether a block is main text, or None if the rules leave it open.

    In an article, a block of links is only decided beside another one.
    """
    if block.is_links:
        return None if in_article and not any(other.is_links for other in around) else False
    return True if len(block.text) >= SHORT_CHARS else None


def _chars(blocks: list[Block]) -> int:
    """Characters outside links."""
    return sum(len(block.text) - block.link_chars for block in blocks)


def _beside_marked(blocks: list[Block]) -> list[Block]:
    """Leave out blocks in elements named as beside the main text, unless such an element wraps most of the page."""
    held: Counter[int] = Counter()
    for block in blocks:
        held.update(dict.fromkeys(block.marked, _chars([block])))
    wrappers = {mark for mark, chars in held.items() if chars > WRAPPER_SHARE * _chars(blocks)}
    return [block for block in blocks if wrappers.issuperset(block.marked)]


def _inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: open blocks take the label of the nearest decided block, and either good one wins a tie.

    A page without any block decided as text keeps its open blocks.
    """
    if True not in labels:
        return [label is None for label in labels]
    distance, nearest = [len(labels) + 1] * len(labels), list(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last, away = None, 0
        for i in order:
            last, away = (labels[i], 0) if labels[i] is not None else (last, away + 1)
            if last is not None and (away < distance[i] or away == distance[i] and last):
                nearest[i], distance[i] = last, away
    return nearest


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line ends."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = _beside_marked(parser.blocks)
    article = [block for block in blocks if block.in_article]
    in_article = bool(article) and 2 * _chars(article) >= _chars(blocks)  # else articles are teasers beside the text
    blocks = article if in_article else blocks
    around = [blocks[max(0, i - 1) : i] + blocks[i + 1 : i + 2] for i in range(len(blocks))]
    labels = _inherit([_decide(block, beside, in_article) for block, beside in zip(blocks, around)])
    return "\n".join(block.text for block, good in zip(blocks, labels) if good)


def main_text_column(html: Column) -> Column:
    """Main text of a column of web pages; empty for null, empty or text-free pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
