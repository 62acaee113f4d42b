"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

1. Every document becomes its set of distinct five-word shingles. Documents
   with equal sets form a class; only one document of a class goes on.
2. Bands of MinHash values put likely neighbours into common buckets, and
   buckets that share members form clusters.
3. Inside a cluster, signatures are compared a batch of values at a time.
   After each batch a pair is dropped once the posterior probability that its
   similarity reaches the threshold is below ``miss``.
4. Pairs that are left are confirmed on their full shingle sets, unless links
   already found connect them, and linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.components import components
from nearmiss.llm.words import Block, blocks, mix
from nearmiss.sources.workspace import written

BANDS, BAND_VALUES = 20, 5
N_VALUES = BANDS * BAND_VALUES
_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, (2, N_VALUES), dtype=np.uint32)
_SEEDS[1] |= 1


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each distinct shingle, by row; a text of fewer words is one shingle."""
    at, codes = block.windows(size)
    rows, parts = [block.row[at]], [codes]
    for short in range(1, size):
        if (block.n_words == short).any():
            at, codes = block.windows(short)
            whole = block.n_words[block.row[at]] == short
            rows.append(block.row[at][whole])
            parts.append(codes[whole])
    row, code = np.concatenate(rows), np.concatenate(parts)
    key = code ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    first = np.ones(len(key), bool)
    first[1:] = key[order][1:] != key[order][:-1]
    kept = np.sort(order[first]) if len(rows) == 1 else order[first][np.argsort(row[order[first]], kind="stable")]
    return row[kept], code[kept]


def signatures(code: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of the non-empty runs of codes that begin at ``starts``."""
    out = np.empty((len(starts), N_VALUES), np.uint32)
    short = (code >> np.uint64(32)).astype(np.uint32)
    if len(starts):
        for k, (flip, factor) in enumerate(_SEEDS.T):
            out[:, k] = np.minimum.reduceat((short ^ flip) * factor, starts)
    return out


def _binary(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """An Arrow binary column: the bytes of each signature at the filled rows, null elsewhere."""
    values = np.full(len(filled), None, object)
    values[filled] = [r.tobytes() for r in rows]
    return pa.array(values, pa.binary())


def _prints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], lower=True):
                row, code = shingles(block, size)
                n = np.bincount(row, minlength=block.n_rows)
                filled = n > 0
                starts = np.searchsorted(row, np.flatnonzero(filled))
                sums = np.zeros((2, block.n_rows), np.uint64)
                if len(starts):
                    sums[0, filled] = np.add.reduceat(code, starts)
                    sums[1, filled] = np.add.reduceat(mix(code + np.uint64(5)), starts)
                ids = batch["doc_id"].slice(block.first, block.n_rows)
                yield pa.record_batch(
                    [ids, pa.array(n), *map(pa.array, sums.view(np.int64)), _binary(signatures(code, starts), filled)],
                    ["doc_id", "n_shingles", "code_a", "code_b", "signature"],
                )

    return run


@cache
def fewest_matches(seen: int, percent: int, miss: float) -> int:
    """Equal values out of ``seen`` below which similarity hardly reaches the threshold.

    With all similarities alike likely beforehand, the posterior chance of at
    least ``percent`` after m matches is P(Binomial(seen + 1, percent) <= m).
    """
    p, total = percent / 100, 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * p**m * (1 - p) ** (seen + 1 - m)
        if total >= miss:
            return m
    return seen


def candidate_pairs(
    values: np.ndarray, sizes: np.ndarray, allowed: np.ndarray, percent: int, miss: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that survive every batch of signature values, likeliest first."""
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    left, right = np.nonzero(np.triu(allowed & (100 * small >= percent * large), 1))
    matches = np.zeros(len(left), np.int64)
    for low in range(0, N_VALUES, BANDS):
        batch = np.ascontiguousarray(values[:, low : low + BANDS].T)
        for column in batch:
            matches += column[left] == column[right]
        likely = matches >= fewest_matches(low + BANDS, percent, miss)
        left, right, matches = left[likely], right[likely], matches[likely]
    order = np.argsort(-matches, kind="stable")
    return left[order], right[order]


def _confirm(percent: int, miss: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class_id")
        ids, part = rows["class_id"].to_numpy(), rows["part"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["codes"]]
        sizes = np.array([len(s) for s in sets])
        values = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, N_VALUES)
        one_part = rows["low"].iloc[0] == rows["high"].iloc[0]
        allowed = np.ones((len(ids), len(ids)), bool) if one_part else part[:, None] != part[None, :]
        root = list(range(len(ids)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links = []
        for i, j in zip(*map(np.ndarray.tolist, candidate_pairs(values, sizes, allowed, percent, miss)), strict=True):
            a, b = top(i), top(j)
            if a != b:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[a] = b
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], lower=True):
                row, code = shingles(block, size)
                filled = np.bincount(row, minlength=block.n_rows) > 0
                starts = np.searchsorted(row, np.arange(block.n_rows + 1))
                codes = [np.sort(code[i:j]).tobytes() for i, j in zip(starts[:-1], starts[1:], strict=True)]
                rest = [batch[c].slice(block.first, block.n_rows) for c in ("cluster", "class_id", "parts")]
                yield pa.record_batch(
                    [*rest, pa.array(codes, pa.binary()), _binary(signatures(code, starts[:-1][filled]), filled)],
                    ["cluster", "class_id", "parts", "codes", "signature"],
                )

    return run


def near_duplicates(
    documents: DataFrame, *, size: int = 5, percent: int = 85, miss: float = 1e-5, part_rows: int = 400
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that id).

    A null or empty text has no shingles and is linked with nothing. Repeated
    rows are copies of each other. A row without an id joins its copies and is
    kept only if it has none. Columns other than ``doc_id`` and ``text`` are
    not read. Clusters of over ``part_rows`` classes are compared part by part
    in separate tasks.
    """
    texts = documents.select("doc_id", "text")
    prints = written(
        texts.mapInArrow(
            _prints(size), "doc_id long, n_shingles long, code_a long, code_b long, signature binary"
        ).withColumn("code_a", F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id")).otherwise(F.col("code_a"))),
        "prints",
    )
    same = ["n_shingles", "code_a", "code_b"]
    classes = prints.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    members = written(
        prints.join(classes, same).select(
            "doc_id", "n_shingles", "class_id", F.expr("if(doc_id = class_id, signature, null)").alias("signature")
        ),
        "members",
    )

    width = 4 * BAND_VALUES
    bands = F.array(
        *(F.xxhash64(F.lit(b), F.expr(f"substring(signature, {b * width + 1}, {width})")) for b in range(BANDS))
    )
    banded = members.where("signature is not null").select("class_id", F.explode(bands).alias("band"))
    shared = (
        banded.groupBy("band").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last"))
        .where("first <> last").drop("last")
    )
    near = components(banded.join(shared, "band").select("class_id", "first"))
    parts = near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"))
    clusters = written(
        near.join(parts, "component").select(
            F.col("node").alias("class_id"), F.col("component").alias("cluster"), "parts"
        ),
        "clusters",
    )

    cells = (
        texts.join(clusters, F.col("doc_id") == F.col("class_id"))
        .mapInArrow(_sets(size), "cluster long, class_id long, parts int, codes binary, signature binary")
        .withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    links = cells.groupBy("cluster", "low", "high").applyInPandas(_confirm(percent, miss), "a long, b long")
    linked = components(links).toDF("class_id", "linked_id")
    component = F.coalesce("linked_id", "class_id")
    return members.drop("signature").join(linked, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, one row per document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
