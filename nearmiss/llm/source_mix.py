"""Sample a corpus so that sources, languages and topics take up their target shares.

Tokens are counted per source, language and topic. Iterative proportional
fitting then scales the sampling probability of these cells, one margin after
the other, until the expected tokens meet every target. A document is drawn
with the probability of its cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearmiss.llm.words import blocks
from nearmiss.sources.workspace import written

MARGINS = ("source", "lang", "topic")
TOPIC_AXES = 32


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and word profile of each text: signed counts of hashed words, scaled to length one."""
    for batch in batches:
        for block in blocks(batch["text"], lower=True):
            slot = block.row * TOPIC_AXES + (block.code >> np.uint64(59)).astype(np.int64)
            sign = 1.0 - 2.0 * (block.code & np.uint64(1)).astype(float)
            profile = np.bincount(slot, sign, block.n_rows * TOPIC_AXES).reshape(-1, TOPIC_AXES)
            profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
            flat = pa.array(profile.ravel().astype(np.float32))
            keys = [batch[c].slice(block.first, block.n_rows) for c in ("doc_id", "source", "lang")]
            offsets = pa.array(np.arange(block.n_rows + 1, dtype=np.int32) * TOPIC_AXES)
            yield pa.record_batch(
                [*keys, pa.array(block.n_words), pa.ListArray.from_arrays(offsets, flat)],
                ["doc_id", "source", "lang", "n_words", "profile"],
            )


def with_topics(documents: DataFrame, topics: int, seed: int) -> DataFrame:
    """``doc_id, source, lang, n_words, topic``: topics are k-means clusters of the word profiles."""
    profiles = written(
        documents.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text").mapInArrow(
            _profiles, "doc_id long, source string, lang string, n_words long, profile array<float>"
        ),
        "profiles",
    )
    vectors = profiles.withColumn("features", array_to_vector("profile")).drop("profile")
    if profiles.isEmpty():
        return vectors.withColumn("topic", F.lit(0)).drop("features")
    model = KMeans(k=topics, seed=seed, maxIter=10, initSteps=1, predictionCol="topic").fit(vectors)
    return model.transform(vectors).drop("features")


def _with_targets(cells: DataFrame, margin: str, wanted: Mapping[str, float], evenness: float) -> DataFrame:
    """Add the share of all sampled tokens that each value of a margin should get."""
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("tokens"))
    weight: Column = F.col("tokens") ** evenness
    if wanted:
        given = F.create_map(*(F.lit(x) for pair in wanted.items() for x in pair))
        weight = F.coalesce(F.try_element_at(given, F.col("value").cast("string")), F.lit(0.0))
    sums = sums.select("value", weight.alias("weight"))
    total = sums.agg(F.sum("weight").alias("total"))
    shares = sums.crossJoin(total).select("value", (F.col("weight") / F.col("total")).alias(f"{margin}_share"))
    return cells.join(shares, F.equal_null(margin, "value")).drop("value")


def rake(cells: DataFrame, total: float, sweeps: int) -> DataFrame:
    """Fit ``probability`` of each cell to the ``*_share`` targets of its margins.

    Every step is a sum over the cells that share a value, so the cells never
    meet in one place. Probabilities stop at one: a value with fewer tokens
    than its target is taken whole.
    """
    for _ in range(sweeps):
        for margin in MARGINS:
            got = F.sum(F.col("probability") * F.col("tokens")).over(Window.partitionBy(margin))
            scaled = F.col("probability") * F.col(f"{margin}_share") * total / F.greatest(got, F.lit(1e-9))
            cells = cells.withColumn("probability", F.least(F.lit(1.0), scaled))
    return cells


def mix_sources(
    documents: DataFrame,
    *,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    keep_share: float = 0.5,
    evenness: float = 0.5,
    topics: int = 8,
    sweeps: int = 6,
    seed: int = 17,
) -> DataFrame:
    """Decide for every document whether it is in a sample with the target shares.

    ``targets`` gives relative weights by margin (``source``, ``lang``,
    ``topic``) and value; values that a given margin leaves out get none. A
    margin without targets gets its token counts to the power ``evenness``,
    which lifts small values over large ones. The sample has ``keep_share`` of
    all words at most.

    Returns one row per document: ``doc_id``, the margins, ``n_words``,
    ``probability`` and ``kept``. Null sources and languages are values of
    their own. Texts without words follow their cell too. The draw depends on
    ``doc_id`` and ``seed`` only, so repeated rows share their fate. Columns
    other than ``doc_id``, ``text``, ``source`` and ``lang`` are not read.
    """
    rows = written(with_topics(documents, topics, seed), "topics")
    cells = rows.groupBy(*MARGINS).agg(F.greatest(F.sum("n_words"), F.lit(1)).cast("double").alias("tokens"))
    for margin in MARGINS:
        cells = _with_targets(cells, margin, (targets or {}).get(margin, {}), evenness)
    cells = written(cells.withColumn("probability", F.lit(keep_share)), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    fitted = written(rake(cells, keep_share * total, sweeps), "fitted").select(
        *(F.col(m).alias(f"cell_{m}") for m in MARGINS), "probability"
    )
    same_cell = F.equal_null(MARGINS[0], f"cell_{MARGINS[0]}")
    for margin in MARGINS[1:]:
        same_cell = same_cell & F.equal_null(margin, f"cell_{margin}")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    return rows.join(fitted, same_cell).select(
        "doc_id", *MARGINS, "n_words", "probability", (draw < F.col("probability")).alias("kept")
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling decisions for the whole ``documents`` table, one row per document."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
