"""Text quality from how well good and bad examples help to compress a text.

Two Zstandard dictionaries hold labelled text, one good and one bad. A text is
compressed with each of them, piece by piece, and the difference in size
relative to the text's length tells which examples it resembles. How far the
text shrinks at all shows repetition. A logistic model, fitted on labelled
texts that are in neither dictionary, turns both figures into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.labelled import fit_logistic, fold, probability, training_texts

PIECE_BYTES = 4_000


@dataclass
class CompressionModel:
    """Dictionary contents of both classes and the weights of the calibration."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Zstandard's own tables for this level index only the last megabyte.
            log = min(max(17, len(content).bit_length()), 27)
            dictionary.precompute_compress(
                compression_params=zstandard.ZstdCompressionParameters.from_level(
                    3, dict_size=len(content), window_log=max(21, log), hash_log=log, chain_log=log
                )
            )
            found.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        return found

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Per text: size with the bad minus size with the good examples, and the log of the smaller, per byte."""
        bad, good = self._compressors()
        frame = len(bad.compress(b""))
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            if text:
                pieces = [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]
                with_bad = sum(len(bad.compress(p)) - frame for p in pieces) / len(text)
                with_good = sum(len(good.compress(p)) - frame for p in pieces) / len(text)
                out[i] = 10 * (with_bad - with_good), np.log(max(min(with_bad, with_good), 1e-4))
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        return probability(self.measure(texts), self.weights)


def fit_compression_model(texts: pa.Table) -> CompressionModel:
    """Build the dictionaries from half of the labelled texts, each text whole, and calibrate on the other half."""
    rows = [((t or "").encode(), y) for t, y in zip(*(texts[c].to_pylist() for c in ("text", "label")), strict=True)]
    contents = [b"\n".join(t for t, y in rows[::2] if t and y == label) for label in (0, 1)]
    model = CompressionModel(*contents, np.zeros(3))
    rest = [r for r in rows[1::2] if r[0]]
    label = np.array([y for _, y in rest], float)
    if 0 < label.sum() < len(label):
        model.weights = fit_logistic(model.measure([t for t, _ in rest]), label)
    return model


def compression_quality(documents: DataFrame, labels: DataFrame, *, per_class: int = 1500) -> DataFrame:
    """Score the quality of every document from 0 (bad) to 1 (good).

    Returns one row per document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted``. Documents in fold 1 of 3 are held out: their labels are
    never read. At most ``per_class`` labelled texts of each class are used.

    A null or empty text gets the score of a text that neither set of examples
    helps to compress. Without labels of both classes every score is 0.5.
    Repeated rows get equal scores. Only ``doc_id`` and ``text`` of the
    documents are read.
    """
    texts = training_texts(documents, labels, "quality", fold(3) != 1, per_class)
    model = documents.sparkSession.sparkContext.broadcast(fit_compression_model(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            yield pa.record_batch([batch["doc_id"], pa.array(model.value.score(texts))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of the whole ``documents`` table, one row per document."""
    return compression_quality(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
