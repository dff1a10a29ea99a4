"""Main text of web pages by scoring the element tree.

Every text block passes points for its length and its commas to the elements
around it, halved from the parent to the grandparent and reduced by the share
of its text that stands in links. The element with the most points is the main
container; siblings that score well beside it belong to the text too. Menus,
page headers and footers, sidebars, notices, adverts, forms, scripts and reader
comments are told by their elements and class names and never count. A name of
several words, such as no-sidebar, may as well describe what stands around the
article; such an element counts if it holds most of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "source", "track"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
APART = {"nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "head"}
APART_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "widget"}
READERS = {"comment", "comments", "disqus"}
FRAMES = {"html", "body", "main", "article"}  # whatever their names say, the article is in them
# Elements that a start tag of the same group closes when their end tag is left out.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIBLING_SHARE = 0.2


def set_apart(tag: str, attributes: str, inside_article: bool) -> tuple[bool, set[str]]:
    """Whether an element holds something else than the article, and else the parts of its names that hint at it."""
    if tag in APART or tag == "header" and not inside_article:
        return True, set()
    if tag in FRAMES or "=" not in attributes:
        return False, set()
    names = " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes)).lower()
    telling = APART_NAMES if inside_article else APART_NAMES | {"header"}
    return not telling.isdisjoint(names.split()), telling.intersection(re.split(r"[^a-z]+", names))


class Page:
    """Elements (parent, tag) of a page and its text blocks (element, text, link characters)."""

    def __init__(self, source: str):
        self.parents, self.tags = [-1], [""]
        self.blocks: list[tuple[int, str, int]] = []
        self.hints: dict[int, set[str]] = {}  # elements that may be set apart, with the parts of names that say so
        stack = [(0, "", False, False)]  # element, tag, set apart, inside an article
        open_tags = Counter()
        text: list[str] = []
        links = at = 0
        in_link = False

        def close_block():
            nonlocal links
            if text:
                words = " ".join(html.unescape("".join(text)).split())
                if words and not stack[-1][2]:
                    self.blocks.append((stack[-1][0], words, min(links, len(words))))
                text.clear()
            links = 0

        while True:
            found = TAG.search(source, at)
            piece = source[at:found.start() if found else len(source)]
            if piece:
                text.append(piece)
                links += len(piece) * in_link
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
            if not tag:
                continue
            if tag in RAW and not closing:
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag == "br":
                text.append(" ")
            elif tag in INLINE:
                in_link = (not closing) if tag == "a" else in_link
            elif tag in VOID:
                close_block()
            elif closing:
                close_block()
                while open_tags[tag]:
                    last = stack.pop()[1]
                    open_tags[last] -= 1
                    if last == tag:
                        break
            else:
                close_block()
                while len(stack) > 1 and stack[-1][1] in SELF_CLOSING.get(tag, ()):
                    open_tags[stack.pop()[1]] -= 1
                parent, _, apart, article = stack[-1]
                self.parents.append(parent)
                self.tags.append(tag)
                if not apart:
                    apart, hints = set_apart(tag, attributes, article)
                    if hints and not apart:
                        self.hints[len(self.tags) - 1] = hints
                stack.append((len(self.tags) - 1, tag, apart, article or tag in ("article", "main")))
                open_tags[tag] += 1
        close_block()
        if self.hints:
            self.blocks = self.without_hinted() or self.blocks

    def without_hinted(self) -> list[tuple[int, str, int]]:
        """The blocks outside hinted elements; those that hold <main>, or most of the text and no comments, stay."""
        held, has_main = self.own_lengths(), [tag == "main" for tag in self.tags]
        for e in range(len(self.tags) - 1, 0, -1):
            held[self.parents[e]] += held[e]
            has_main[self.parents[e]] |= has_main[e]
        apart = {e for e, hints in self.hints.items()
                 if not has_main[e] and (2 * held[e] <= held[0] or not READERS.isdisjoint(hints))}
        inside = self.within(apart)
        return [b for b in self.blocks if not inside[b[0]]]

    def own_lengths(self) -> list[int]:
        """Characters outside links in each element's own blocks."""
        out = [0] * len(self.tags)
        for element, text, links in self.blocks:
            out[element] += len(text) - links
        return out

    def within(self, chosen: set[int]) -> list[bool]:
        """For every element, whether it or one around it is chosen."""
        out: list[bool] = []
        for e, parent in enumerate(self.parents):
            out.append(e in chosen or parent >= 0 and out[parent])
        return out

    def main_blocks(self) -> list[str]:
        """Texts of the blocks that belong to the main container and its good siblings."""
        if not self.blocks:
            return []
        points = [0.0] * len(self.tags)
        for element, text, links in self.blocks:
            score = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
            # A paragraph's own element is no container; its points go to the two above it.
            holder = self.parents[element] if self.tags[element] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre",
                                                                     "blockquote", "td") else element
            if holder >= 0:
                points[holder] += score
                if self.parents[holder] >= 0:
                    points[self.parents[holder]] += score / 2
        best = max(range(len(points)), key=lambda e: (points[e], e))
        parent, least = self.parents[best], points[best] * SIBLING_SHARE
        around = self.above(best)
        article = [e for e in around if self.tags[e] in ("article", "main")]
        if article:  # the page itself says where the article begins and ends
            kept = {article[-1]}
        else:
            kept = {best} | {e for e in range(len(points)) if self.parents[e] == parent >= 0 and points[e] >= least > 0}
            kept |= self.sections_beside(best)
            if parent >= 0:  # headings and paragraphs that stand beside the container
                kept |= {e for e, text, links in self.blocks
                         if self.parents[e] == parent and links * 4 < len(text)}
        inside = self.within(kept)
        return [text for element, text, _ in self.blocks if inside[element]]

    def sections_beside(self, best: int) -> set[int]:
        """Short parts of an article cut into equal elements: siblings of the best one's kind that are not mostly links."""
        parent, tag = self.parents[best], self.tags[best]
        if parent < 0 or tag != "section" and self.tags[parent] in ("", "html", "body"):
            return set()
        beside = {e for e in range(len(self.tags)) if self.parents[e] == parent and self.tags[e] == tag}
        plain, linked = Counter(), Counter()
        for element, text, links in self.blocks:
            while element > parent and element not in beside:
                element = self.parents[element]
            plain[element] += len(text) - links
            linked[element] += links
        return {e for e in beside if plain[e] > 3 * linked[e]}

    def above(self, element: int) -> list[int]:
        """An element and all around it, innermost first."""
        out = []
        while element >= 0:
            out.append(element)
            element = self.parents[element]
        return out


def main_text(source: str | None) -> str:
    """The article of one page; its blocks are parted by empty lines."""
    return "\n\n".join(Page(source or "").main_blocks())


def extract(batches):
    """Add the main text to batches of pages."""
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays([
            batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
            pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of pages(page_id, url, html): page_id, url, text and n_chars.

    Character references are decoded and white space within a block becomes one
    space. A null or empty page, or one without text, has an empty text. Every
    row is treated alone, repeated rows too; other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
