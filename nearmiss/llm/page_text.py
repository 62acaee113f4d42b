"""Main text of web pages: markup where it is telling, repetition where it is not.

Scripts, menus, footers and the like go by their tags. A class name such as
"sidebar" is weaker evidence, because it may sit on an element around the whole
article: text is judged by how many such names surround it, and the text of the
article is what has the fewest. What markup leaves in doubt (headers inside an
article, and every block of a page that marks no article) is compared within
the host, however many pages it has: runs of words that several of its pages
share are found by their codes, and doubtful blocks that such runs cover go as
boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.words import blocks
from nearmiss.sources.workspace import written

#: Elements that never hold main text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside form button select textarea "
    "dialog menu".split()
)
#: Words in class names, ids and roles of elements around the main text.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|menu|nav\w*|footer|"
    r"breadcrumbs?|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|"
    r"disqus|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: The same for headers, which an article can have of its own.
HEADERS = re.compile(r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:banner|header|masthead)(?:$|[\s_-])", re.IGNORECASE)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())


class Place(NamedTuple):
    """Where a block lies: in dropped elements, in suspicious ones, in headers, in <main> and in <article>, each counted."""

    dropped: int = 0
    suspicious: int = 0
    headers: int = 0
    mains: int = 0
    articles: int = 0


class BlockParser(HTMLParser):
    """Collects the text blocks of a page and where they lie."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place]] = []
        self.place = Place()
        self.blocks: list[tuple[Place, str]] = []
        self.pieces: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.place, text))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if tag not in ("html", "body") else ""
        header = tag == "header" or bool(HEADERS.search(names))
        suspicious = bool(SURROUNDINGS.search(names))
        if tag in INLINE and not suspicious and not header:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in CLOSED_BY_NEXT and (tag == self.open[-1][0] or self.open[-1][0] == "p"):
            self.place = self.open.pop()[1]
        self.open.append((tag, self.place))
        own = (tag in DROPPED, suspicious, header, tag == "main", tag == "article")
        self.place = Place(*(n + more for n, more in zip(self.place, own, strict=True)))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.end_block()
                self.place = self.open[depth][1]
                del self.open[depth:]
                return
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.place.dropped:
            self.pieces.append(data)


def page_blocks(html: str) -> list[tuple[bool, str]]:
    """The blocks of a page's article, or else of the whole page, each with whether it is in doubt.

    An element is only left out for its class name if the article lies
    elsewhere: the text with the fewest suspicious elements around it counts.
    Where an article has more of them than other text of the page, the longer
    of the two does.
    """
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()

    def least_suspicious(blocks: list[tuple[Place, str]]) -> list[tuple[Place, str]]:
        least = min((place.suspicious for place, _ in blocks), default=0)
        return [(place, text) for place, text in blocks if place.suspicious == least]

    def outweighs(blocks: list[tuple[Place, str]], others: list[tuple[Place, str]]) -> bool:
        return not others or sum(len(text) for _, text in blocks) > sum(len(text) for _, text in others)

    article = least_suspicious([b for b in parser.blocks if b[0].articles])
    marked = least_suspicious([b for b in parser.blocks if b[0].articles or b[0].mains])
    page = [b for b in least_suspicious(parser.blocks) if not b[0].headers]
    if article and article[0][0].suspicious > marked[0][0].suspicious and outweighs(article, marked):
        marked = article
    if marked and (marked[0][0].suspicious == min(b[0].suspicious for b in parser.blocks) or not outweighs(page, marked)):
        return [(place.headers > 0, text) for place, text in marked]
    return [(True, text) for _, text in page]


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Codes of all runs of ``length`` words, with the host and content code of their page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["doubtful"]):
                first, codes = block.windows(length)
                rows = pa.array(block.first + block.row[first])
                yield pa.record_batch(
                    [batch["host"].take(rows), batch["content"].take(rows), pa.array(codes.view(np.int64))],
                    ["host", "content", "run"],
                )

    return run


def unshared_lines(text: str, shared: list[int], length: int, covered: float) -> list[bool]:
    """For each line of a text, whether shared runs cover less than a part of ``covered`` of it."""
    words = next(blocks(pa.array([text])))
    first, codes = words.windows(length)
    found = first[np.isin(codes.view(np.int64), shared)]
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + length, -1)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    keep, at = [], 0
    for line in text.split("\n"):
        end = at + len(line.split())
        keep.append(bool(sums[end] - sums[at] < covered * max(end - at, 1)))
        at = end
    return keep


def _unique_text(length: int, covered: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def kept(text: str, doubts: str, doubtful: str | None, shared: list[int] | None) -> str:
        if not shared:
            return text
        fate = iter(unshared_lines(doubtful, shared, length, covered))
        return "\n".join(line for line, doubt in zip(text.split("\n"), doubts, strict=True) if doubt == "0" or next(fate))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("text", "doubts", "doubtful", "shared"))
            texts = pa.array([kept(*page) for page in zip(*columns, strict=True)], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return run


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(h or "") for h in batch["html"].to_pylist()]
        columns = (
            ["\n".join(text for _, text in page) for page in pages],
            ["".join("1" if doubt else "0" for doubt, _ in page) for page in pages],
            ["\n".join(text for doubt, text in page if doubt) or None for page in pages],
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *(pa.array(c, pa.string()) for c in columns)],
            ["page_id", "url", "text", "doubts", "doubtful"],
        )


def page_texts(pages: DataFrame, *, length: int = 8, covered: float = 0.8) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per page: ``page_id``, ``url``, ``text`` (its blocks
    joined by line ends, empty if there are none) and ``n_chars``.

    A block in doubt is boilerplate if runs of ``length`` or more words that
    other pages of the host have in doubt too cover ``covered`` of it. In doubt
    are headers inside an article, and all blocks of a page without any text in
    an article or main element.

    Null and empty pages give an empty text. Pages with equal doubtful text
    count as one, so copies of a page don't mark each other as boilerplate.
    Pages without a host are compared with each other. Very long pages are
    read whole. Columns other than ``page_id``, ``url`` and ``html`` are not read.
    """
    host = F.coalesce(F.regexp_extract("url", "^[A-Za-z]+://([^/?#]+)", 1), F.lit(""))
    parsed = written(
        pages.select("page_id", "url", "html")
        .mapInArrow(_parse, "page_id long, url string, text string, doubts string, doubtful string")
        .withColumns({"host": host, "content": F.xxhash64("doubtful")}),
        "parsed-pages",
    )
    sure, doubted = parsed.where("doubtful is null"), parsed.where("doubtful is not null")
    runs = doubted.select("host", "content", "doubtful").mapInArrow(_runs(length), "host string, content long, run long")
    repeated = runs.groupBy("host", "run").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b")
    shared = runs.join(repeated, ["host", "run"], "left_semi").groupBy("host", "content").agg(
        F.collect_set("run").alias("shared")
    )
    found = doubted.join(shared, ["host", "content"], "left").select("page_id", "url", "text", "doubts", "doubtful", "shared")
    texts = found.mapInArrow(_unique_text(length, covered), "page_id long, url string, text string")
    return sure.select("page_id", "url", "text").union(texts).withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table, one row per page."""
    return page_texts(spark.read.parquet(f"{source_dir}/pages.parquet"))
