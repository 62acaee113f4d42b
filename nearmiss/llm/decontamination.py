"""Benchmark passages in documents, found by one Aho-Corasick automaton.

The automaton holds every window of the benchmark items as a sequence of word
numbers. A document word that no item contains ends any match, so only runs of
known words are fed to the automaton, each exactly once. Matches come back as
word positions, which lead to offsets in the original text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.words import Block, blocks

#: Bytes of words after lower-casing: digits, a-z and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Passages:
    """Windows of benchmark items: an automaton over word numbers, and the words it knows."""

    def __init__(self, items: pa.Table, size: int):
        windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        rows = []
        for block in blocks(items["text"], lower=True, word_bytes=WORD_BYTES):
            rows += [
                (str(items["item_id"][block.first + i].as_py()), block.code[a:b])
                for i, (a, b) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True))
                if b > a
            ]
        self.known = np.unique(np.concatenate([c for _, c in rows])) if rows else np.zeros(0, np.uint64)
        for item, codes in rows:
            numbers = (np.searchsorted(self.known, codes) + 1).tolist()
            for i in range(max(1, len(numbers) - size + 1)):
                windows[tuple(numbers[i : i + size])].add(item)
        self.shortest = min(map(len, windows), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, found in windows.items():
            self.automaton.add_word(window, (len(window), frozenset(found)))
        self.automaton.make_automaton()

    def scan(self, block: Block) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words of a block lie in a benchmark window, and the items found in each row."""
        hit, items = np.zeros(len(block.start) + 1, np.int64), defaultdict(set)
        if not len(self.known) or not len(block.start):
            return hit[:-1] > 0, items
        at = np.minimum(np.searchsorted(self.known, block.code), len(self.known) - 1)
        known = np.append(self.known[at] == block.code, False)
        opens = known[:-1].copy()
        opens[1:] &= ~known[:-2] | (block.row[1:] != block.row[:-1])
        starts = np.flatnonzero(opens)
        gaps = np.append(np.flatnonzero(~known[:-1]), len(block.start))
        ends = np.minimum(gaps[np.searchsorted(gaps, starts)], np.append(starts[1:], len(block.start)))
        long = ends - starts >= self.shortest
        for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            for last, (length, found) in self.automaton.iter(tuple((at[a:b] + 1).tolist())):
                hit[a + last - length + 1] += 1
                hit[a + last + 1] -= 1
                items[int(block.row[a])] |= found
        return np.cumsum(hit)[:-1] > 0, items


def _spans(block: Block, hit: np.ndarray) -> list[list[dict[str, int]]]:
    """Runs of hit words in each row, as offsets in code points of the original text."""
    spans: list[list[dict[str, int]]] = [[] for _ in range(block.n_rows)]
    if hit.any():
        points = block.code_points()
        edge = np.zeros(len(hit), bool)
        edge[1:] = block.row[1:] != block.row[:-1]
        before, after = np.roll(hit, 1), np.roll(hit, -1)
        before[0] = after[-1] = False
        first, last = np.flatnonzero(hit & (~before | edge)), np.flatnonzero(hit & (~after | np.roll(edge, -1)))
        for a, b in zip(first, last, strict=True):
            start = points[block.offsets[block.row[a]]]
            span = {"start": points[block.start[a]] - start, "end": points[block.end[b]] - start}
            spans[block.row[a]].append(span)
    return spans


def contamination(documents: DataFrame, benchmark: DataFrame, *, size: int = 13, share: int = 20) -> DataFrame:
    """Find benchmark windows of ``size`` words in every document.

    An item of fewer words is one window. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``n_items``, ``items_sha256`` (of the sorted item ids, comma-joined),
    ``contaminated`` (at least one word in ``share`` is hit) and ``spans`` of
    the hit runs in code points.

    Null and empty texts have no words. Repeated items count once by id; an
    item without an id goes by ``None``. Other columns are not read. The
    benchmark is a published test set and is held in memory by every task:
    about 1 kB for each distinct window.
    """
    passages: list[Passages] = []
    items = benchmark.select("item_id", "text").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not passages:
            passages.append(Passages(shared.value, size))
        for batch in batches:
            for block in blocks(batch["text"], lower=True, word_bytes=WORD_BYTES):
                hit, found = passages[0].scan(block)
                names = [",".join(sorted(found.get(i, ()))) for i in range(block.n_rows)]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(block.first, block.n_rows),
                        pa.array(block.n_words),
                        pa.array(block.count(block.row[hit])),
                        pa.array([len(found.get(i, ())) for i in range(block.n_rows)], pa.int64()),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in names]),
                        pa.array(_spans(block, hit), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                    ],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "spans"],
                )

    columns = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string"
    found = documents.select("doc_id", "text").mapInArrow(run, f"{columns}, spans array<struct<start: long, end: long>>")
    hit = (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", hit.alias("contaminated"), "spans")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table, one row per document."""
    return contamination(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
