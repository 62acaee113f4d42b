"""How much closer each document is to a target domain than to the whole corpus.

Two bigram models share one vocabulary: one of the target texts, one of all
texts. A document's score is its mean loss per word under the target model
minus that under the background model. Low scores mark texts that are typical
of the target and not just of language in general.

Both models know every word and every word pair, so they grow with the corpus
and no machine holds them whole. Documents are dealt into chunks. A chunk sends
its distinct words and pairs to be counted, each to the part of the model that
its code falls in, and gets back the counts of just those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.words import blocks

CHUNK_BYTES = 8_000_000


def _packed(numbers: np.ndarray) -> bytes:
    """Compress numbers with their bytes grouped by rank, as most high bytes are zero."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Chunk:
    """Words and word pairs of some texts.

    ``keys`` has the distinct codes in order: even ones are words, odd ones
    pairs. ``word`` and ``pair`` give the place in ``keys`` of each word, and of
    each pair; ``second`` is the position of a pair's second word.
    """

    def __init__(self, texts: pa.ChunkedArray):
        words, pairs, rows, second = ([np.zeros(0, kind)] for kind in (np.uint64, np.uint64, np.int64, np.int64))
        before = 0
        for block in blocks(texts, lower=True):
            first, codes = block.windows(2)
            words.append(block.code & ~np.uint64(1))
            pairs.append(codes | np.uint64(1))
            rows.append(block.first + block.row)
            second.append(before + first + 1)
            before += len(block.row)
        self.row, self.second = np.concatenate(rows), np.concatenate(second)
        self.keys, place = np.unique(np.concatenate(words + pairs), return_inverse=True)
        self.word, self.pair = place[:before], place[before:]
        self.n_words = np.bincount(self.row, minlength=len(texts))

    def counts(self, target: np.ndarray) -> np.ndarray:
        """How often each key occurs in target texts, and in all."""
        place, rows = np.concatenate([self.word, self.pair]), np.concatenate([self.row, self.row[self.second]])
        return np.stack([np.bincount(p, minlength=len(self.keys)) for p in (place[target[rows]], place)])

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word, and each pair, occurs in its own text."""
        found = []
        for place, rows in ((self.word, self.row), (self.pair, self.row[self.second])):
            _, same, n = np.unique(rows * len(self.keys) + place, return_inverse=True, return_counts=True)
            found.append(n[same])
        return found[0], found[1]

    def losses(self, counts: np.ndarray, totals: np.ndarray, distinct: int, target: np.ndarray, trust: float) -> np.ndarray:
        """Mean loss per word of each text under both models, in nats, each text's own words left out of the counts."""
        own_word, own_pair = self.own_counts()
        means = []
        for count, total, counted in zip(counts, totals, (target, np.ones_like(target)), strict=True):
            inside = counted[self.row]
            word = count[self.word] - own_word * inside
            chance = (word + 0.5) / (total - (self.n_words * counted)[self.row] + 0.5 * distinct)
            pair = count[self.pair] - own_pair * inside[self.second]
            given = pair / np.maximum(word[self.second - 1], 1)
            chance[self.second] = trust * given + (1 - trust) * chance[self.second]
            means.append(np.bincount(self.row, -np.log(chance), len(self.n_words)) / np.maximum(self.n_words, 1))
        return np.stack(means)


def _opened(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a chunk, and which of them are target documents."""
    is_mark = rows["is_mark"].to_numpy()
    documents, marked = rows.filter(pa.array(~is_mark)), rows.filter(pa.array(is_mark))["doc_id"]
    ids = documents["doc_id"]
    known = ids.is_valid().to_numpy()
    return documents, known & np.isin(ids.fill_null(0).to_numpy(), marked.to_numpy())


def _asked(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Cut a chunk's keys, as gaps from key to key, and their counts by the part of the model that each key falls in."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def run(rows: pa.Table) -> pa.Table:
        documents, target = _opened(rows)
        chunk = Chunk(documents["text"])
        cuts = [0, *np.searchsorted(chunk.keys, edges), len(chunk.keys)]
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        gaps = [_packed(np.diff(chunk.keys[a:b], prepend=np.uint64(0))) for a, b in spans]
        counts = [[_packed(c[a:b]) for a, b in spans] for c in chunk.counts(target)]
        return pa.table(
            {
                "part": pa.array(range(parts), pa.int64()),
                "chunk": pa.array([rows["chunk"][0].as_py()] * parts, pa.int64()),
                **{name: pa.array(s, pa.binary()) for name, s in zip(("gaps", "n_target", "n_all"), (gaps, *counts), strict=True)},
            }
        )

    return run


def _answered(asked: pa.Table) -> pa.Table:
    """Add up one part of the model, and give each chunk the sums of its keys in their order."""
    sent = [np.cumsum(_unpacked(g, np.uint64), dtype=np.uint64) for g in asked["gaps"].to_pylist()]
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    ends = np.cumsum([len(k) for k in sent])[:-1]
    is_word = keys & np.uint64(1) == 0
    columns = {"chunk": asked["chunk"], "part": asked["part"], "n_words": pa.array([int(is_word.sum())] * len(sent), pa.int64())}
    for name in ("n_target", "n_all"):
        counts = np.concatenate([_unpacked(c, np.int64) for c in asked[name].to_pylist()])
        sums = np.bincount(place, counts, len(keys)).astype(np.int64)
        columns[name] = pa.array([_packed(s) for s in np.split(sums[place], ends)], pa.binary())
        columns[f"{name}_words"] = pa.array([int(sums[is_word].sum())] * len(sent), pa.int64())
    return pa.table(columns)


def _scored(trust: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the documents of a chunk with the counts that came back for it."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        documents, target = _opened(rows)
        chunk = Chunk(documents["text"])
        answers = answers.sort_by("part")
        names = ("n_target", "n_all")
        counts = np.stack([np.concatenate([_unpacked(c, np.int64) for c in answers[n].to_pylist()]) for n in names])
        totals = np.array([answers[f"{n}_words"].to_numpy().sum() for n in names])
        losses = chunk.losses(counts, totals, answers["n_words"].to_numpy().sum(), target, trust)
        losses = [pa.array(x, mask=chunk.n_words == 0) for x in losses]
        return pa.table([documents["doc_id"], pa.array(chunk.n_words), *losses], ["doc_id", "n_words", "target_loss", "background_loss"])

    return run


def domain_scores(
    documents: DataFrame, target_ids: DataFrame, *, trust: float = 0.7, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Score every document by the difference of its losses under a target and a background model.

    ``target_ids`` names the documents of the target domain by ``doc_id``. The
    target model counts all of them, the background model every document. A
    document is scored by the counts of the others: else the rare words of a
    target document would be typical of the target by their own count.
    ``chunk_bytes`` is about how much text a task holds at once; scores don't
    depend on it.
    Returns one row per document: ``doc_id``, ``n_words``, ``target_loss``,
    ``background_loss`` (nats per word) and ``difference``.

    A null or empty text has no loss: these three are null. Without target
    documents the target model is flat. Repeated rows are counted and scored
    each. Other columns are not read.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = size // chunk_bytes + 1
    marks = target_ids.select("doc_id").where("doc_id is not null").distinct()
    rows = documents.select("doc_id", "text", F.lit(False).alias("is_mark")).union(
        marks.select("doc_id", F.lit(None).cast("string"), F.lit(True))
    )
    code = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = rows.withColumn("chunk", F.pmod(code, F.lit(chunks))).repartition(chunks, "chunk")

    asked = rows.groupBy("chunk").applyInArrow(
        _asked(chunks // 2 + 1), "part long, chunk long, gaps binary, n_target binary, n_all binary"
    )
    answers = asked.groupBy("part").applyInArrow(
        _answered,
        "chunk long, part long, n_words long, n_target binary, n_target_words long, n_all binary, n_all_words long",
    )
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scored(trust), "doc_id long, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def good_text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closeness of the whole ``documents`` table to the documents labelled good and not toxic."""
    documents, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return domain_scores(documents, labels.where("quality = 1 and toxic = 0"))
