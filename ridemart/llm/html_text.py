"""Main text of raw web pages.

The parser's events are cut into lines, one per block element.  Lines with much text for
their tags, smoothed over their neighbours, mark where the content is; the element that
holds this region gives the text, without the parts that its markup sets apart, such as
menus, adverts and comments.  Names of classes and ids only hint at such parts: an element
that holds the main text itself stays, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.words import small_chunks

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the page's main text.
APART = frozenset("head title script style noscript template nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
REGIONS = frozenset("html body main article section div td table center".split())
#: Words of class, id or role that name such parts.
APART_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|"
    r"footer|masthead|comments?|disqus|repl(?:y|ies)|related|recommended|share|sharing|social|newsletter|subscribe|login|signup|search|"
    r"pagination|pager|toolbar|widget|complementary|contentinfo|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those of them whose parts may have more text than the story; the others often name wrappers around it.
LONG_PARTS = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|disqus|repl(?:y|ies)|related|recommended|newsletter", re.IGNORECASE)
SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)
#: Share of the content that the chosen element must hold.
MOST_CONTENT = 0.7
ALMOST_ALL = 0.95


class Lines(HTMLParser):
    """Collects (pieces of text, tags, region) for each block that may be content.

    Elements are numbered as they open.  Element m lies in n if n <= m <= last[n], so one
    number says where a text stands, however deep that is.  region is the innermost element
    of REGIONS; a piece is its innermost marked element and its text.  marked has the words
    in the class or id of each such element.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int, int]] = []  # name, number, apart, marked element, region
        self.blocks: list[int] = []  # depths of the open elements that are not inline
        self.count: Counter[str] = Counter()  # open elements of each name
        self.names: list[str] = []
        self.last: list[int] = []
        self.marked: dict[int, set[str]] = {}
        self.articles: set[int] = set()
        self.lines: list[tuple[list[tuple[int, str]], int, int]] = []
        self.text: list[tuple[int, str]] = []
        self.tags = 0

    def end_line(self) -> None:
        if any(text and not text.isspace() for _, text in self.text):
            self.lines.append((self.text, self.tags, self.open[-1][4] if self.open else -1))
        self.text, self.tags = [], 0

    def finish(self) -> None:
        self.close()
        self.end_line()
        self._close(0)

    def _close(self, depth: int) -> None:
        for name, number, *_ in self.open[depth:]:
            self.last[number] = len(self.names) - 1
            self.count[name] -= 1
        del self.open[depth:]
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            if self.blocks:  # a new block ends an open paragraph, and an item the one before
                name = self.open[self.blocks[-1]][0]
                if name == "p" or name == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    self._close(self.blocks[-1])
        elif tag == "br":
            self.text.append((-1, " "))
        self.tags += 1
        if tag in VOID:
            return
        inside, marks, region = self.open[-1][2:] if self.open else (False, -1, -1)
        apart = inside or tag in APART or tag == "header" and not (self.count["article"] or self.count["main"])
        number = len(self.names)
        words = {w.strip().strip("-_").lower() for key, value in attrs if value and key in ("class", "id") for w in APART_WORDS.findall(value)}
        if tag in ("article", "main"):
            if not any(map(LONG_PARTS.fullmatch, words)):
                self.articles.add(number)
        elif not apart and attrs and tag not in ("html", "body"):
            apart = any(key == "hidden" or key == "role" and value and APART_WORDS.search(value) for key, value in attrs)
            if words:
                self.marked[number] = words
                marks = number
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.names.append(tag)
        self.last.append(number)
        self.count[tag] += 1
        self.open.append((tag, number, apart, marks, number if tag in REGIONS else region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open and self.open[-1][0] == tag and tag in ("svg", "iframe"):
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if not self.count[tag]:
            return
        least = self.blocks[-1] + 1 if tag in INLINE and self.blocks else 0
        for depth in range(len(self.open) - 1, least - 1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append((self.open[-1][3] if self.open else -1, data))

    def within(self, elements: Iterable[int]) -> np.ndarray:
        """For each element, and at the end for none, whether it is or lies in one of these."""
        change = np.zeros(len(self.names) + 1, np.int64)
        for n in elements:
            change[n] += 1
            change[self.last[n] + 1] -= 1
        change = np.cumsum(change) > 0
        change[-1] = False
        return change

    def sums(self, places: list[int], sizes: list[float]) -> np.ndarray:
        """For each element the sum of the sizes whose places are in it."""
        each = np.bincount(np.array(places, np.int64) + 1, sizes, len(self.names) + 1)
        total = np.cumsum(each)
        return total[np.array(self.last, np.int64) + 1] - total[: len(self.names)]


def dense(lengths: list[int], tags: list[int]) -> np.ndarray:
    """The length of each line that has much text for its tags, also next to it; 0 for others."""
    length = np.array(lengths, float)
    ratio = np.convolve(np.pad(length / np.maximum(tags, 1), 2, mode="edge"), SMOOTHING / SMOOTHING.sum(), "valid")
    return length * (ratio >= min(ratio.std(), ratio.max()))


def parts_apart(page: Lines) -> set[int]:
    """The marked elements that do not hold the main text.

    The main text is dense text in article or main elements, or any if they have none.  A
    marked element stays if it holds most of that, alone or with others of the same word;
    one that may be long, such as comments, only if hardly anything is left without it.
    """
    weights = dense([sum(len(text) for _, text in pieces) for pieces, _, _ in page.lines], [tags for _, tags, _ in page.lines])
    in_article = page.within(page.articles)
    found = [(mark, len(text), in_article[region]) for w, (pieces, _, region) in zip(weights, page.lines) if w for mark, text in pieces if text.strip()]
    inside = [x for x in found if x[2]] or found

    def held(pieces: list[tuple[int, int, bool]]) -> tuple[np.ndarray, int]:
        return page.sums([x[0] for x in pieces], [x[1] for x in pieces]), sum(x[1] for x in pieces)

    long = {n for n, words in page.marked.items() if any(map(LONG_PARTS.fullmatch, words))}
    (by_found, total), (by_inside, total_inside) = held(found), held(inside)
    seen = {n for n in page.marked if by_inside[n] > 0}
    stay = {n for n in seen & long if by_inside[n] > ALMOST_ALL * total_inside and 2 * by_found[n] > total}
    gone = page.within(long - stay)
    by_inside, total_inside = held([x for x in inside if not gone[x[0]]])
    stay |= {n for n in seen - long if 2 * by_inside[n] > total_inside}
    by_word: dict[str, list[int]] = {}
    for n in sorted(seen - long - stay):
        for word in page.marked[n]:
            by_word.setdefault(word, []).append(n)
    for word in sorted(by_word):
        same, size, end = [n for n in by_word[word] if n not in stay], 0.0, -1
        for n in same:
            if n > end:  # else it lies in one that is counted
                size, end = size + by_inside[n], page.last[n]
        if 2 * size > total_inside:
            stay.update(same)
    return page.marked.keys() - stay


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none.

    Character references are decoded and white space within a block becomes one blank.
    Broken and truncated markup is read as far as it goes.  The work grows with the length
    of the page, however deep its elements lie in each other.
    """
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.finish()
    apart = page.within(parts_apart(page) if page.lines and page.marked else ())
    lines = [(" ".join("".join(text for mark, text in pieces if not apart[mark]).split()), tags, region) for pieces, tags, region in page.lines]
    lines = [x for x in lines if x[0]]
    if not lines:
        return ""
    content = dense([len(text) for text, _, _ in lines], [tags for _, tags, _ in lines]).tolist()
    held = page.sums([region for _, _, region in lines], content)
    enough = [n for n in np.flatnonzero(held >= MOST_CONTENT * sum(content)).tolist() if page.names[n] in REGIONS]
    if not enough:
        return "\n".join(text for text, _, _ in lines)
    best = max(enough)  # elements are numbered as they open, so this is the innermost
    article = next((n for n, name in enumerate(page.names[: best + 1]) if name in ("article", "main") and page.last[n] >= best), None)
    if article is not None:
        return "\n".join(text for text, _, region in lines if article <= region <= page.last[article])
    # The text may go on beside the region, in elements that are mostly dense too.
    blocks: dict[int, float] = {}
    for weight, (text, _, region) in zip(content, lines):
        blocks[region] = blocks.get(region, 0.0) + weight - len(text) / 2
    chosen = [i for i, (_, _, region) in enumerate(lines) if best <= region <= page.last[best] or blocks[region] >= 0]
    return "\n".join(text for text, _, _ in lines[chosen[0] : chosen[-1] + 1])


def extract_text(pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The named columns of pages, text (main_text of the whole html) and n_chars, its code points.

    A null or empty page has an empty text.  Every row is read by itself, so repeated rows
    give the same text again and an empty table gives none.  Other columns are left out.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], [*columns, "text", "n_chars"])

    kept = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in columns)
    return pages.select(*(F.col(f"`{c}`") for c in columns), "html").mapInArrow(batches, f"{kept}text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
