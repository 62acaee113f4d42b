"""Near-duplicate vectors: binary codes decide which pairs are worth an exact cosine.

1. Equal vectors form a class; one vector of each class goes on.
2. Signs of random projections put likely neighbours into common buckets, in as
   many rounds as it takes to miss a pair at the threshold only rarely.
3. Every vector is turned by one random rotation. The signs of the result are
   its code, stored with a correction factor that makes the inner product with
   another rotated vector an unbiased estimate of their cosine. A pair whose
   estimate lies too far below the threshold to reach it is dropped, so buckets
   are compared without the vectors themselves.
4. The vectors of the pairs that are left join their bucket, and the exact
   cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.components import components
from nearmiss.sources.workspace import written

BUCKET = ["size", "round", "bucket", "low", "high"]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of doubles; null if a component is missing, or all are zero."""
    for batch in batches:
        lists = batch["embedding"]
        flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) + 0.0
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        rows = np.split(flat, np.cumsum(lengths)[:-1]) if len(lengths) else []
        vectors = [x.tobytes() if np.isfinite(x).all() and x.any() else None for x in rows]
        yield pa.record_batch([batch["vec_id"], pa.array(vectors, pa.binary())], ["vec_id", "vector"])


def unit(vectors: list[bytes]) -> np.ndarray:
    """Vectors of one length as rows, scaled to length 1."""
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of this size, padded to whole 64-bit words."""
    width = -(-size // 64) * 64
    return np.linalg.qr(np.random.Generator(np.random.PCG64(size)).standard_normal((width, width)))[0][:size]


@lru_cache(maxsize=8)
def _directions(size: int, n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([size, n])).standard_normal((size, n))


class Codes:
    """Binary codes of rotated vectors, their correction factors, and the rotated vectors in 8-bit steps."""

    def __init__(self, signs: np.ndarray, factor: np.ndarray, steps: np.ndarray, step: np.ndarray):
        self.signs, self.factor, self.steps, self.step = signs, factor, steps, step

    @classmethod
    def of(cls, rows: np.ndarray) -> Codes:
        turned = rows @ _rotation(rows.shape[1])
        step = np.abs(turned).max(axis=1) / 127
        factor = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
        return cls(turned > 0, factor, np.rint(turned / step[:, None]).astype(np.int8), step)

    def estimates(self) -> np.ndarray:
        """Estimated cosine of the vector in each row's code with the vector of each column."""
        width = self.signs.shape[1]
        inner = np.where(self.signs, np.float32(1), np.float32(-1)) @ self.steps.astype(np.float32).T
        return inner * (self.step / math.sqrt(width)) / self.factor[:, None]

    def slack(self, cosine: float, miss: float) -> np.ndarray:
        """How far below ``cosine`` the estimate of a pair that reaches it may fall, but for a chance of ``miss``.

        Across random rotations the error of an estimate behaves like one
        coordinate of a random direction, scaled by what the code leaves out.
        """
        lost = np.sqrt(np.maximum(0, 1 - self.factor**2)) / self.factor
        rounding = self.step.max() / math.sqrt(12) / self.factor
        error = np.hypot(lost * math.sqrt(1 - cosine**2) / math.sqrt(self.signs.shape[1] - 1), rounding)
        return NormalDist().inv_cdf(1 - miss) * error

    def promising(self, cosine: float, miss: float) -> np.ndarray:
        """Which pairs may reach ``cosine`` by the estimate from either side."""
        likely = self.estimates() >= (cosine - self.slack(cosine, miss))[:, None]
        return likely | likely.T


def rounds_and_bits(n: int, cosine: float, miss: float, bucket_rows: int) -> tuple[int, int]:
    """Rounds and signs per round that leave ``bucket_rows`` in a bucket and miss a pair with chance ``miss``."""
    bits = min(62, max(0, math.ceil(math.log2(max(n, 1) / bucket_rows))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return (1 if bits == 0 else math.ceil(math.log(miss) / math.log1p(-together))), bits


def _encoded(rounds: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.array(batch["vector"].to_pylist(), object)
            sizes = np.array([len(v) // 8 for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                rows = unit(vectors[at].tolist())
                codes = Codes.of(rows)
                signs = (rows @ _directions(int(size), rounds * bits) > 0).reshape(len(at), rounds, bits)
                columns = [np.packbits(codes.signs, axis=1), codes.factor, codes.steps, codes.step]
                yield pa.record_batch(
                    [
                        batch["class_id"].take(pa.array(at)),
                        pa.array(np.full(len(at), size, np.int32)),
                        pa.array((signs @ weights).tolist(), pa.list_(pa.int64())),
                        pa.array([b"".join(c[i].tobytes() for c in columns) for i in range(len(at))], pa.binary()),
                    ],
                    ["class_id", "size", "buckets", "code"],
                )

    return run


def _decoded(codes: pd.Series, size: int) -> Codes:
    width = -(-size // 64) * 64
    kind = [("signs", np.uint8, width // 8), ("factor", np.float64), ("steps", np.int8, width), ("step", np.float64)]
    rows = np.frombuffer(b"".join(codes), np.dtype(kind))
    return Codes(np.unpackbits(rows["signs"], axis=1).astype(bool), rows["factor"], rows["steps"], rows["step"])


def _parts_apart(rows: pd.DataFrame) -> np.ndarray:
    """Which pairs this group has to judge: all within one part, or those across its two parts."""
    part = rows["part"].to_numpy()
    if rows["low"].iloc[0] == rows["high"].iloc[0]:
        return ~np.eye(len(rows), dtype=bool)
    return part[:, None] != part[None, :]


def _promising(cosine: float, miss: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        likely = _decoded(rows["code"], int(rows["size"].iloc[0])).promising(cosine, miss) & _parts_apart(rows)
        return rows.loc[likely.any(axis=1), ["class_id", "part", *BUCKET]]

    return run


def _trees(near: np.ndarray) -> np.ndarray:
    """For each row, the first row that it reaches over true cells of a symmetric matrix."""
    root = np.arange(len(near))
    while True:
        least = np.minimum(root, np.where(near, root[None, :], len(near)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _exact(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(rows["vector"].tolist())
        near = (vectors @ vectors.T >= cosine) & _parts_apart(rows)
        left, right = np.nonzero(near)
        buckets = np.stack(rows["buckets"].to_list())[:, : rows["round"].iloc[0]]
        fresh = np.ones(len(left), bool)
        for column in buckets.T:
            fresh &= column[left] != column[right]
        ids = rows["class_id"].to_numpy()
        links = np.bincount(left[fresh], rows["copies"].to_numpy()[right[fresh]], len(rows))
        return pd.DataFrame({"class_id": ids, "linked_id": ids[_trees(near)], "n": links.astype(np.int64)})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, *, cosine: float = 0.9, miss: float = 1e-3, bucket_rows: int = 700, part_rows: int = 1500
) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more, and group them by their links.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    to it), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (true for that id).

    No link lies below the threshold. A pair right at it is missed with a
    chance of about ``miss``, one above it less often. Only vectors of equal
    length are compared. Vectors that are null, empty or zero, or that hold
    null, NaN or infinity, are linked with nothing, and so are rows without an
    id. Repeated rows are linked with each other. Only ``vec_id`` and
    ``embedding`` are read.

    Buckets of over ``part_rows`` vectors are compared part by part in separate
    tasks. Equal vectors count as one there. Vectors that are all near each
    other yet all different take work that grows with the square of their number.
    """
    given = written(
        vectors.select("vec_id", "embedding").mapInArrow(_usable, "vec_id long, vector binary")
        .withColumn("code_a", F.xxhash64("vector"))
        .withColumn("code_b", F.xxhash64(F.lit(1), "vector")),
        "vectors",
    )
    same = ["code_a", "code_b"]
    classes = written(
        given.where("vec_id is not null and vector is not null").groupBy(same)
        .agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "classes",
    )
    rounds, bits = rounds_and_bits(classes.count(), cosine, miss, bucket_rows)
    coded = written(
        classes.mapInArrow(_encoded(rounds, bits), "class_id long, size int, buckets array<long>, code binary"), "codes"
    )
    placed = coded.select("class_id", "size", F.posexplode("buckets").alias("round", "bucket"))
    key = ["size", "round", "bucket"]
    crowded = (
        placed.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")).where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    cells = (
        coded.select("class_id", "size", "code", F.posexplode("buckets").alias("round", "bucket"))
        .join(crowded, key, "left")
        .withColumn("part", F.pmod(F.xxhash64("class_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    chosen = "class_id long, part int, size int, round int, bucket long, low int, high int"
    likely = written(cells.select("class_id", "code", "part", *BUCKET).groupBy(BUCKET).applyInPandas(
        _promising(cosine, miss), chosen), "likely")
    exact = (
        likely.join(classes.select("class_id", "copies", "vector"), "class_id")
        .join(coded.select("class_id", "buckets"), "class_id")
        .groupBy(BUCKET).applyInPandas(_exact(cosine), "class_id long, linked_id long, n long")
    )
    exact = written(exact, "links")
    counts = exact.groupBy("class_id").agg(F.sum("n").alias("n"))
    grouped = components(exact.select("class_id", "linked_id")).toDF("class_id", "component")
    per_class = (
        classes.select(*same, "class_id", "copies").join(counts, "class_id", "left").join(grouped, "class_id", "left")
        .select(
            *same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "class_id").alias("component"),
        )
    )
    alone = F.col("vec_id").isNull() | F.col("vector").isNull()
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component"))
    return given.join(per_class, same, "left").select(
        "vec_id",
        F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.equal_null("vec_id", component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all rows of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
