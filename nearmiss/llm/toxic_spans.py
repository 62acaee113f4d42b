"""Toxic passages, tagged by a linear-chain conditional random field.

Every word is toxic or clean. A word speaks through its beginnings of several
lengths, and neighbouring tags influence each other. The forward-backward pass
gives each word its probability of being toxic. These marginals yield the
offending offsets and, through a logistic model, the score of the document.

Labels mark whole documents. Words of toxic documents count as toxic in
training if one of their beginnings occurs mostly in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.labelled import fit_logistic, fold, probability, training_texts
from nearmiss.llm.words import Block, blocks

SEQUENCE_WORDS = 64
PREFIX_BYTES = (4, 5, 6, 7, 8, 9)
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS

#: Log-likelihood ratio above which a beginning counts as tied to toxic texts; chance reaches it once in two million.
MIN_SURPRISE = 25.0


def word_features(block: Block) -> np.ndarray:
    """For each word, a weight slot for each of its beginnings and for the whole word."""
    spans = [np.minimum(block.start + n, block.end) for n in PREFIX_BYTES] + [block.end]
    return np.stack([(block.span_codes(block.start, e) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for e in spans], 1)


def sequences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into runs of ``SEQUENCE_WORDS`` words: word positions by run and step, and which are filled."""
    within = np.arange(len(block.start)) - np.repeat(block.bounds[:-1], block.n_words)
    first = np.flatnonzero(within % SEQUENCE_WORDS == 0)
    length = np.diff(np.append(first, len(block.start)))
    steps = np.arange(SEQUENCE_WORDS)
    filled = steps < length[:, None]
    return np.where(filled, first[:, None] + steps, 0), filled


def marginals(toxic: np.ndarray, filled: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and expected tag pairs (2 x 2), by forward-backward.

    ``toxic`` is each word's score for the toxic tag over the clean one, by run
    and step; ``chain[i, j]`` is the score for tag j after tag i. Runs are
    filled from the left. With two tags it is enough to carry the odds of the
    toxic one, given the words before (``ahead``) and after (``behind``).
    """
    own = np.exp(np.clip(np.where(filled, toxic, 0), -30, 30)).T
    link = np.exp(np.clip(chain, -30, 30))
    ahead, behind = own.copy(), np.ones_like(own)
    follows = filled.T[1:]
    for t in range(1, len(own)):
        last = ahead[t - 1]
        ahead[t] *= (link[0, 1] + last * link[1, 1]) / (link[0, 0] + last * link[1, 0])
    for t in range(len(own) - 2, -1, -1):
        later = own[t + 1] * behind[t + 1]
        odds = (link[1, 0] + later * link[1, 1]) / (link[0, 0] + later * link[0, 1])
        behind[t] = np.where(follows[t], odds, 1)
    left, right = ahead[:-1][follows], (own * behind)[1:][follows]
    pairs = link[:, :, None] * np.array([[np.ones_like(left), right], [left, left * right]])
    pairs = (pairs / pairs.sum((0, 1))).sum(2)
    odds = (ahead * behind).T
    return odds / (1 + odds), pairs


@dataclass
class ToxicTagger:
    """Weights of the field, by feature slot and tag pair, and of the document score."""

    slots: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    chain: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    bias: float = 0.0
    document: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def tag(self, block: Block) -> np.ndarray:
        """Probability of being toxic for every word of a block."""
        out = np.zeros(len(block.start), np.float32)
        if len(out):
            at, filled = sequences(block)
            scores = self.slots[word_features(block)].sum(1) + self.bias
            out[at[filled]] = marginals(scores[at], filled, self.chain)[0][filled]
        return out

    @staticmethod
    def summary(block: Block, tagged: np.ndarray) -> np.ndarray:
        """Per text: expected toxic words, their share, and the log-odds of the likeliest one."""
        expected = np.bincount(block.row, weights=tagged, minlength=block.n_rows)
        most = np.zeros(block.n_rows)
        np.maximum.at(most, block.row, tagged)
        most = np.clip(most, 1e-4, 1 - 1e-4)
        share = expected / np.maximum(block.n_words, 1)
        return np.column_stack([np.log1p(expected), 20 * np.sqrt(share), np.log(most / (1 - most)) / 4])


def _toxic_words(features: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic texts with a beginning that occurs mostly in toxic texts."""
    counts = np.zeros((2, SLOTS))
    pairs = np.unique(row[:, None] * SLOTS + features)
    np.add.at(counts, (toxic[pairs // SLOTS], pairs % SLOTS), 1)
    expected = counts.sum(0) * (np.bincount(toxic, minlength=2) / len(toxic))[:, None]
    surprise = 2 * (counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    marks = (surprise > MIN_SURPRISE) & (counts[1] > 2 * expected[1])
    return marks[features].any(1) & (toxic[row] == 1)


def fit_tagger(texts: pa.Table, steps: int = 25, rate: float = 0.5) -> ToxicTagger:
    """Fit the field by gradient steps on its likelihood, and the document score on texts it has not seen."""
    tagger = ToxicTagger()
    halves = [texts.take(pa.array(np.arange(k, len(texts), 2))) for k in (0, 1)]
    label, unseen_label = (np.array(h["label"].to_pylist(), np.int64) for h in halves)
    if not (0 < label.sum() < len(label) and 0 < unseen_label.sum() < len(unseen_label)):
        return tagger
    block, unseen = (next(blocks(h["text"], lower=True, limit=1 << 40)) for h in halves)
    features = word_features(block)
    target = _toxic_words(features, block.row, label)
    at, filled = sequences(block)
    seen, place = np.unique(features, return_inverse=True)
    place = place.reshape(features.shape)
    wanted = np.zeros((2, 2))
    follows = filled[:, 1:]
    np.add.at(wanted, (target[at[:, :-1]][follows].astype(int), target[at[:, 1:]][follows].astype(int)), 1)
    weights, past = np.zeros(len(seen) + 5), np.full(len(seen) + 5, 1e-2)
    weights[len(seen)] = np.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6))
    tagged = np.zeros(len(target))
    for _ in range(steps):
        scores = weights[place].sum(1) + weights[len(seen)]
        chances, pairs = marginals(scores[at], filled, weights[len(seen) + 1 :].reshape(2, 2))
        tagged[at[filled]] = chances[filled]
        missing = target - tagged
        slope = np.zeros(len(weights))
        for column in place.T:
            slope[: len(seen)] += np.bincount(column, weights=missing, minlength=len(seen))
        slope[len(seen)] = missing.sum()
        slope[len(seen) + 1 :] = (wanted - pairs).ravel()
        slope[: len(seen)] -= weights[: len(seen)]
        past += slope**2
        weights += rate * slope / np.sqrt(past)
    tagger.slots[seen] = weights[: len(seen)]
    tagger.bias, tagger.chain = float(weights[len(seen)]), weights[len(seen) + 1 :].reshape(2, 2)
    tagger.document = fit_logistic(tagger.summary(unseen, tagger.tag(unseen)), unseen_label.astype(float), ridge=0.1)
    return tagger


def _spans(block: Block, toxic: np.ndarray) -> list[list[dict[str, int]]]:
    """Runs of toxic words in each row, as offsets in code points."""
    spans: list[list[dict[str, int]]] = [[] for _ in range(block.n_rows)]
    at = np.flatnonzero(toxic)
    if len(at):
        points = block.code_points()
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(block.row[at]) > 0)
        first, last = at[new], at[np.append(new[1:], True)]
        base = points[block.offsets[block.row[first]]]
        places = zip(points[block.start[first]] - base, points[block.end[last]] - base, strict=True)
        for row, (start, end) in zip(block.row[first], places, strict=True):
            spans[row].append({"start": start, "end": end})
    return spans


def toxic_spans(documents: DataFrame, labels: DataFrame, *, per_class: int = 1500) -> DataFrame:
    """Score every document for toxicity from 0 to 1 and locate the offending words.

    Returns one row per document: ``doc_id``, ``held_out``, ``score``,
    ``predicted`` and ``spans`` in code points. Documents in fold 0 of 5 are
    held out: their labels are never read. At most ``per_class`` labelled texts
    of each class are used.

    A null or empty text has no toxic words and scores as such. Without labels
    of both classes every score is 0.5. Repeated rows get equal scores. Only
    ``doc_id`` and ``text`` of the documents are read.
    """
    texts = training_texts(documents, labels, "toxic", fold(5) != 0, per_class)
    tagger = documents.sparkSession.sparkContext.broadcast(fit_tagger(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], lower=True):
                tagged = tagger.value.tag(block)
                score = probability(tagger.value.summary(block, tagged), tagger.value.document)
                ids = batch["doc_id"].slice(block.first, block.n_rows)
                spans = pa.array(_spans(block, tagged >= 0.5), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))
                yield pa.record_batch([ids, pa.array(score), spans], ["doc_id", "score", "spans"])

    found = documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: long, end: long>>"
    )
    return found.select(
        "doc_id",
        F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, one row per document."""
    return toxic_spans(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
