"""Resample a corpus towards a target distribution of words and word pairs.

Every run of one to two words of a text is a feature, hashed into one of a
fixed number of buckets by the CRC-32 of its bytes. A bucket gains weight when
the target texts use it more than the corpus does. A document's weight is the
mean gain of its features; random Gumbel noise on top turns "take the highest
scores" into sampling without replacement by those weights.

Checksums are computed for whole blocks of text at once: distinct features of
equal length form the rows of a matrix of bytes, and all their checksums move
on one column at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearmiss.llm.words import Block, blocks
from nearmiss.sources.workspace import written

#: Bytes of words after lower-casing: digits, a-z and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _crc_steps() -> np.ndarray:
    """What each byte value does to a reflected CRC-32, by its polynomial 0xEDB88320."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320) ^ (steps >> 1), steps >> 1)
    return steps


CRC_STEPS = _crc_steps()


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes in each span ``[start, end)``, worked out per length for all spans at once."""
    length = end - start
    out = np.zeros(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order])) + 1
    for group in np.split(order, cuts):
        if len(group):
            matrix = data[start[group][:, None] + np.arange(length[group[0]])]
            crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
            for column in matrix.T:
                crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
            out[group] = ~crc
    return out


def single_spaced(block: Block) -> tuple[Block, np.ndarray, np.ndarray]:
    """The words of a block with exactly one space after each, and where they start and end there."""
    length = block.end - block.start
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    if len(ends):
        at = np.arange(len(data))
        inside = np.ones(len(data), bool)
        inside[ends] = False
        data[inside] = block.data[(at + np.repeat(block.start - starts, length + 1))[inside]]
    return Block(0, data, np.array([0, len(data)]), WORD_BYTES), starts, ends


def feature_buckets(block: Block, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``size`` consecutive words, repeats included."""
    spaced, starts, ends = single_spaced(block)
    first, last = [], []
    for n in range(1, size + 1):
        at = np.arange(max(0, len(starts) - n + 1))
        at = at[block.row[at] == block.row[at + n - 1]]
        first.append(at)
        last.append(at + n - 1)
    a, b = np.concatenate(first), np.concatenate(last)
    _, once, which = np.unique(spaced.span_codes(starts[a], ends[b]), return_index=True, return_inverse=True)
    crcs = span_crcs(spaced.data, starts[a[once]], ends[b[once]])
    return block.row[a], (crcs % np.uint32(buckets)).astype(np.int64)[which]


def bucket_counts(documents: DataFrame, size: int, buckets: int) -> DataFrame:
    """Features of all texts by bucket: ``bucket``, ``n``. Each task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch["text"], lower=True, word_bytes=WORD_BYTES):
                total += np.bincount(feature_buckets(block, size, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = documents.select("text").mapInArrow(run, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, size: int, buckets: int) -> np.ndarray:
    """Per bucket: 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    corpus, wanted = np.zeros(buckets), np.zeros(buckets)
    for counts, texts in ((corpus, documents), (wanted, target)):
        for bucket, n in bucket_counts(texts, size, buckets).collect():
            counts[bucket] = n
    shares = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(shares)).astype(np.int64)


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    *,
    percent: int = 25,
    min_words: int = 20,
    size: int = 2,
    buckets: int = 10_000,
    seed: str = "7",
) -> DataFrame:
    """Draw ``percent`` of the documents so that their words resemble those of ``target``.

    Returns one row per document: ``doc_id``, ``n_features``, ``weight`` (mean
    gain of its features), ``score`` (weight plus noise fixed by ``seed`` and
    the id) and ``rank``, which numbers the drawn documents from the highest
    score on. Equal scores go by id. Only texts of ``min_words`` words or more
    can be drawn; all others have a null rank.

    Null and empty texts have no features and weight 0. Repeated rows are
    scored and drawn on their own. Only ``doc_id`` and ``text`` are read. With
    an empty target or corpus every weight follows from the other side alone.
    Texts are read twice, which is cheaper than storing their features.
    """
    gains = bucket_gains(documents, target, size, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], lower=True, word_bytes=WORD_BYTES):
                row, bucket = feature_buckets(block, size, buckets)
                n, total = block.count(row), np.zeros(block.n_rows, np.int64)
                np.add.at(total, row, gains[bucket])
                ids = batch["doc_id"].slice(block.first, block.n_rows)
                columns = [block.n_words, n, total // np.maximum(n, 1)]
                yield pa.record_batch([ids, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    weighted = documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(weighted.withColumn("score", F.col("weight") + noise), "scores")
    return _ranked(scored, percent, min_words).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank`` to the highest scores.

    Scores are whole numbers in a range that the number of buckets fixes, so a
    table of counts by score stays small however many documents there are. It
    says how many documents lie above each score; the rest of the order is
    settled among the few that share one.
    """
    can = F.col("n_words") >= min_words
    counts = scored.where(can).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score"))
    counts = counts.select(
        "score",
        (F.sum("n").over(above) - F.col("n")).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    place = F.row_number().over(Window.partitionBy("score", can).orderBy("doc_id"))
    return (
        scored.withColumn("place", place)
        .join(F.broadcast(counts), "score", "left")
        .withColumn("rank", F.when(can, F.col("before") + F.col("place")))
        .withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    )


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn towards the language of the ``benchmark`` table."""
    return importance_sample(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
