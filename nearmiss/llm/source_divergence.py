"""How far the sources of a corpus differ in their words, from an index built in one pass.

1. Each task collects postings (term, source, occurrences, documents) in memory.
   When memory fills it spills them as a run: sorted by term, cut into chunks and
   dealt to shards by the term's hash. Runs go into Spark's shuffle, so a lost
   executor costs no more than its own.
2. Each shard merges its runs with a heap. Chunks come sorted by their first
   term, so only those that overlap the current term are open.
3. Sources are compared in pairs. Terms that neither source has add the same
   amount each, which is taken for all terms at once; the postings then stream
   by once and correct the sum for the terms that one of the two does have.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearmiss.llm.words import Block, blocks
from nearmiss.sources.workspace import written

#: Bytes of terms after lower-casing: a-z and everything outside ASCII.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SCALE = 1_000_000_000
CHUNK = "shard int, first binary, terms binary, sizes binary, places binary, counts binary, docs binary"
CHUNK_TERMS = 5_000
TABLE_CELLS = 1_000_000


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each value over equal keys."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of each span as one Arrow binary column."""
    length = end - start
    ends = np.cumsum(length)
    body = data[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - length), length)]
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(body)])


class Postings:
    """Postings of the texts seen since the last spill."""

    def __init__(self, n_places: int, shards: int):
        self.n_places, self.shards = n_places, shards
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.terms: list[pa.Array] = []
        self.bytes = 0

    def add(self, block: Block, place: np.ndarray) -> None:
        """Count the terms of a block whose rows belong to the given places."""
        if not len(block.code):
            return
        codes, first, term = np.unique(block.code, return_index=True, return_inverse=True)
        pair, n = np.unique(term * np.int64(block.n_rows) + block.row, return_counts=True)
        term, row = np.divmod(pair, block.n_rows)
        key, counts, docs = _summed(term * self.n_places + place[row], n, np.ones_like(n))
        self.parts.append((codes, key // self.n_places, key % self.n_places, counts, docs))
        self.terms.append(_slices(block.data, block.start[first], block.end[first]))
        self.bytes += sum(x.nbytes for x in self.parts[-1]) + self.terms[-1].nbytes

    def spill(self) -> Iterator[pa.RecordBatch]:
        """The postings as chunks sorted by term within each shard; forgets them."""
        if not self.parts:
            return
        codes, first, term = np.unique(
            np.concatenate([p[0] for p in self.parts]), return_index=True, return_inverse=True
        )
        offsets = np.cumsum([0, *(len(p[0]) for p in self.parts)])
        local = np.concatenate([p[1] + low for p, low in zip(self.parts, offsets, strict=False)])
        place, counts, docs = (np.concatenate([p[k] for p in self.parts]) for k in (2, 3, 4))
        terms = pa.concat_arrays(self.terms).take(pa.array(first))
        shard = (codes % np.uint64(self.shards)).astype(np.int32)
        order = pc.sort_indices(
            pa.table({"shard": shard, "term": terms}), [("shard", "ascending"), ("term", "ascending")]
        ).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        key, counts, docs = _summed(rank[term[local]] * self.n_places + place, counts, docs)
        at, place = key // self.n_places, (key % self.n_places).astype(np.int32)
        names, shard = terms.take(pa.array(order)).to_pylist(), shard[order]
        edges = np.flatnonzero(np.diff(shard)) + 1
        for a, b in zip([0, *edges], [*edges, len(names)], strict=True):
            for low in range(a, b, CHUNK_TERMS):
                high = min(b, low + CHUNK_TERMS)
                i, j = np.searchsorted(at, [low, high])
                sizes = np.bincount(at[i:j] - low, minlength=high - low).astype(np.int32)
                row = [b" ".join(names[low:high]), *(x.tobytes() for x in (sizes, place[i:j], counts[i:j], docs[i:j]))]
                columns = [pa.array([shard[low]], pa.int32()), *(pa.array([x], pa.binary()) for x in (names[low], *row))]
                yield pa.record_batch(columns, ["shard", "first", "terms", "sizes", "places", "counts", "docs"])
        self.__init__(self.n_places, self.shards)


def _runs(n_places: int, shards: int, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = Postings(n_places, shards)
        for batch in batches:
            places = batch["place"].to_numpy(zero_copy_only=False).astype(np.int64)
            for block in blocks(batch["text"], lower=True, word_bytes=TERM_BYTES):
                postings.add(block, places[block.first : block.first + block.n_rows])
                if postings.bytes > limit:
                    yield from postings.spill()
        yield from postings.spill()

    return run


def _entries(chunk: dict) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """The terms of one chunk with their places, counts and documents."""
    ends = np.cumsum(np.frombuffer(chunk["sizes"], np.int32)).tolist()
    place, counts, docs = (
        np.frombuffer(chunk[c], t) for c, t in (("places", np.int32), ("counts", np.int64), ("docs", np.int64))
    )
    for term, low, high in zip(chunk["terms"].split(b" "), [0, *ends], ends, strict=False):
        yield term, place[low:high], counts[low:high], docs[low:high]


def merged_runs(chunks: Iterator[dict]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Entries of all chunks in order of their terms; chunks come by shard and first term."""
    heap, turn, shard = [], count(), None

    def step(until: bytes | None) -> Iterator[tuple]:
        while heap and (until is None or heap[0][0] < until):
            _, i, entry, rest = heap[0]
            yield entry
            entry = next(rest, None)
            if entry is None:
                heapq.heappop(heap)
            else:
                heapq.heapreplace(heap, (entry[0], i, entry, rest))

    for chunk in chunks:
        yield from step(chunk["first"] if chunk["shard"] == shard else None)
        shard = chunk["shard"]
        rest = _entries(chunk)
        entry = next(rest)
        heapq.heappush(heap, (entry[0], next(turn), entry, rest))
    yield from step(None)


def _frequencies(lang_of: np.ndarray, min_docs: int, batch_terms: int = 20_000):
    """Merge runs into one row per language and kept term, with its occurrences in each place."""
    n_places = len(lang_of)

    def rows(terms: list[bytes], entries: list[tuple]) -> pa.RecordBatch:
        at = np.repeat([e[0] for e in entries], [len(e[1]) for e in entries]).astype(np.int64)
        place, counts, docs = (np.concatenate([e[k] for e in entries]) for k in (1, 2, 3))
        # Places are numbered language by language, so the places of a language stay together.
        key, counts, docs = _summed(at * n_places + place, counts, docs)
        at, place = key // n_places, key % n_places
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (lang_of[place[1:]] != lang_of[place[:-1]])))
        keep = np.add.reduceat(docs, first) >= min_docs
        sizes = np.diff(np.append(first, len(at)))
        chosen = np.repeat(keep, sizes)
        offsets = pa.array(np.append(0, np.cumsum(sizes[keep])), pa.int32())
        return pa.record_batch(
            [
                pa.array(lang_of[place[first[keep]]], pa.int32()),
                pa.array([terms[i].decode() for i in at[first[keep]]], pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(place[chosen], pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(counts[chosen], pa.int64())),
            ],
            ["lang_id", "term", "places", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, entries = [], []
        for term, *posting in merged_runs(row for batch in batches for row in batch.to_pylist()):
            if not terms or terms[-1] != term:
                if len(terms) >= batch_terms:
                    yield rows(terms, entries)
                    terms, entries = [], []
                terms.append(term)
            entries.append((len(terms) - 1, *posting))
        if terms:
            yield rows(terms, entries)

    return run


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * counts / total)`` without overflow: long division by three digits at a time."""
    out, rest = np.zeros(np.broadcast(counts, total).shape, np.int64), counts
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _corrections(lang_of: np.ndarray, totals: np.ndarray):
    """Per pair of places: how far their kept terms move the sum from that of terms that neither has."""
    ends = np.searchsorted(lang_of, np.arange(lang_of.max(initial=-1) + 2))
    absent = shares(np.int64(2), np.maximum(totals, 1))

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Terms of one language at a time, few enough for a table of all its places."""
        langs = batch["lang_id"].to_numpy()
        for lang in np.unique(langs).tolist():
            part = batch.filter(pa.array(langs == lang))
            step = max(1, TABLE_CELLS // int(ends[lang + 1] - ends[lang]))
            for low in range(0, len(part), step):
                yield lang, part.slice(low, step)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang, part in pieces(batch):
                low, high = ends[lang], ends[lang + 1]
                size = part["places"].value_lengths().to_numpy()
                term = np.repeat(np.arange(len(size)), size)
                place = part["places"].flatten().to_numpy() - low
                p = np.tile(absent[low:high], (len(size), 1))
                has = np.zeros(p.shape, bool)
                p[term, place] = shares(part["counts"].flatten().to_numpy() + 2, totals[low + place])
                has[term, place] = True
                total = sums.setdefault(lang, np.zeros((high - low, high - low), np.int64))
                for a in range(high - low):
                    at = has[:, a]
                    moved = difference(p[at, a][:, None], p[at]) - difference(absent[low + a], absent[low:high])
                    both = has[at]
                    # A term that only one of the two has is met once, in the pass of that place.
                    total[a] += moved.sum(axis=0)
                    total[:, a] += np.where(both, 0, moved).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.nonzero(total)
            low = ends[lang]
            yield pa.record_batch(
                [pa.array(a + low, pa.int32()), pa.array(b + low, pa.int32()), pa.array(total[a, b])], ["a", "b", "moved"]
            )

    return run


def source_divergence(
    documents: DataFrame, *, min_docs: int = 10, top_terms: int = 10, shards: int = 512, run_bytes: int = 64_000_000
) -> DataFrame:
    """Compare the words of the sources of each language with each other and with the language.

    A language keeps the terms that occur in at least ``min_docs`` of its
    documents. Each source gives each kept term a smoothed share in billionths.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, by the sum over all
      kept terms of the squared difference of shares over their sum;
    * part ``term``: the ``top_terms`` terms that the source uses more than its
      language does, by the same measure.

    Equal values are ranked by item. Null texts, languages and sources count as
    empty ones; repeated rows count each time. An empty table gives no rows.
    Other columns are not read. The result has a row for every pair of sources
    in a language, so their names and totals, which are far fewer, are held in
    every task.
    """
    spark = documents.sparkSession
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    named = sorted(map(tuple, texts.select("lang", "source").distinct().collect()))
    if not named:
        return spark.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    langs = sorted({lang for lang, _ in named})
    lang_of = np.array([langs.index(lang) for lang, _ in named])
    places = spark.createDataFrame(
        [(i, int(lang_of[i]), *names) for i, names in enumerate(named)], "place int, lang_id int, lang string, source string"
    )

    placed = texts.join(F.broadcast(places), ["lang", "source"]).select("place", "text")
    runs = placed.mapInArrow(_runs(len(named), shards, run_bytes), CHUNK)
    terms = written(
        runs.repartition("shard").sortWithinPartitions("shard", "first")
        .mapInArrow(_frequencies(lang_of, min_docs), "lang_id int, term string, places array<int>, counts array<long>"),
        "terms",
    )

    postings = terms.select("lang_id", "term", F.explode(F.arrays_zip("places", "counts")).alias("p")).select(
        "lang_id", "term", F.col("p.places").alias("place"), F.col("p.counts").alias("n")
    )
    kept = dict(map(tuple, terms.groupBy("lang_id").agg(F.count(F.lit(1))).collect()))
    seen = dict(map(tuple, postings.groupBy("place").agg(F.sum("n")).collect()))
    n_kept = np.array([kept.get(i, 0) for i in range(len(langs))], np.int64)
    n_seen = np.array([seen.get(i, 0) for i in range(len(named))], np.int64)
    totals = n_seen + 2 * n_kept[lang_of]
    lang_totals = 2 * n_kept
    np.add.at(lang_totals, lang_of, n_seen)

    return _pairs(terms, places, lang_of, totals, n_kept).unionByName(
        _terms(terms, places, lang_of, totals, lang_totals, top_terms)
    )


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def _pairs(terms: DataFrame, places: DataFrame, lang_of: np.ndarray, totals: np.ndarray, n_kept: np.ndarray) -> DataFrame:
    """Every source next to every other one of its language."""
    absent = shares(np.int64(2), np.maximum(totals, 1)).tolist()
    base = places.sparkSession.createDataFrame(
        [(i, p, int(n_kept[lang_of[i]])) for i, p in enumerate(absent)], "place int, absent long, n_kept long"
    )
    sides = places.join(base, "place")
    one = sides.select(F.col("place").alias("a"), "lang_id", "lang", "source", F.col("absent").alias("p"), "n_kept")
    other = sides.select(F.col("place").alias("b"), "lang_id", F.col("source").alias("item"), F.col("absent").alias("q"))
    moved = terms.select("lang_id", "places", "counts").mapInArrow(
        _corrections(lang_of, totals), "a int, b int, moved long"
    )
    moved = moved.groupBy("a", "b").agg(F.sum("moved").alias("moved"))
    value = F.expr("n_kept * ((p - q) * (p - q) div (p + q))") + F.coalesce("moved", F.lit(0))
    pairs = one.join(other, "lang_id").where("a <> b").join(moved, ["a", "b"], "left")
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")))


def _terms(terms, places, lang_of, totals, lang_totals, top: int) -> DataFrame:
    """The terms that a source uses more than its language, those that stand out most first."""
    sizes = places.sparkSession.createDataFrame(
        [(i, int(t), int(lang_totals[lang_of[i]])) for i, t in enumerate(totals)], "place int, total long, lang_total long"
    )
    entries = terms.select(
        "term", F.expr("aggregate(counts, 0L, (s, n) -> s + n)").alias("lang_n"),
        F.explode(F.arrays_zip("places", "counts")).alias("entry"),
    ).select("term", "lang_n", F.col("entry.places").alias("place"), F.col("entry.counts").alias("n"))
    share = "1 + cast({0} as decimal(20)) * {1}BD div {2}"
    scored = (
        entries.join(F.broadcast(places.join(sizes, "place")), "place")
        .withColumn("p", F.expr(share.format("(n + 2)", SCALE, "total")))
        .withColumn("q", F.expr(share.format("(lang_n + 2)", SCALE, "lang_total")))
        .where("p > q")
    )
    ranked = _ranked(
        scored.select(
            "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
            F.expr("(p - q) * (p - q) div (p + q)").alias("value"),
        )
    )
    return ranked.where(F.col("rank") <= top)


def diverging_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of the whole ``documents`` table differ, per language."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
