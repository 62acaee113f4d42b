"""Quality rules whose limits come from the corpus itself.

Each document gets a few measures of its shape. Mergeable quantile sketches of
those measures are kept per language and source, and merged per language. They
say how far the documents of a group usually spread, and a document is rejected
when a measure lies far beyond that. No limit is chosen per feed. A short text
shows a measure less surely than a long one, so its sampling error counts in
its favour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.llm.words import NOT_SPACE, Block, blocks, mix
from nearmiss.sources.workspace import written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: What is measured for each document, and how many observations the measure rests on.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", "n_symbols"),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", "n_dup_lines"),
    "word_length": ("word_chars / greatest(n_words, 1)", "n_words"),
}


def repeats(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over codes: those that occur again in their row, and those that occurred before."""
    key = codes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | before, before


def count_block(block: Block) -> dict[str, np.ndarray]:
    """The counts of every row of a block."""
    data = block.data
    at, codes = block.windows(3)
    twice, _ = repeats(codes, block.row[at])
    covered = np.zeros(len(block.start) + 2, bool)
    for k in range(3):
        covered[at[twice] + k] = True

    line_edge = np.zeros(len(data) + 1, bool)
    line_edge[1:] = data == 10
    line_edge[block.offsets[:-1]] = True
    starts = np.flatnonzero(line_edge[:-1])
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 10)) if len(ends) else ends
    with_word = np.searchsorted(block.start, ends) > np.searchsorted(block.start, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_row = block.row_of(starts)
    _, copy = repeats(block.span_codes(starts, ends), line_row)

    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(NOT_SPACE[data] & ((data & 0xC0) != 0x80), out=letters[1:])
    symbols = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_SYMBOL[data], out=symbols[1:])
    return {
        "n_words": block.n_words,
        "word_chars": np.diff(letters[block.offsets]),
        "n_symbols": np.diff(symbols[block.offsets]),
        "n_dup_lines": block.count(line_row[copy]),
        "n_repeat_words": block.count(block.row[np.flatnonzero(covered[: len(block.start)])]),
        "n_lines": block.count(line_row),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            keys = [batch[c].slice(block.first, block.n_rows) for c in ("doc_id", "lang", "source")]
            counts = count_block(block)
            yield pa.record_batch([*keys, *map(pa.array, counts.values())], ["doc_id", "lang", "source", *counts])


def _limit(measure: str, reach: float) -> Column:
    """Upper quartile plus ``reach`` times the spread of a group.

    The spread is the distance between quartiles. Where most documents show
    nothing at all, as with symbols, the mean tells more and its distance from
    the median counts instead.
    """
    low, middle, high = (F.expr(f"kll_sketch_get_quantile_double({measure}, {q}D)") for q in (0.25, 0.5, 0.75))
    mean = F.col(f"{measure}_sum") / F.col("n")
    return high + reach * F.greatest(high - low, F.abs(mean - middle))


def quality_rules(
    documents: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    reach: float = 2.0,
    errors: float = 2.0,
    group_rows: int = 100,
) -> DataFrame:
    """Measure every document and decide which ones to keep.

    Returns one row per input row: ``doc_id``, the counts in ``COUNTS``,
    ``base_failed`` (under ``min_words`` words, or over ``max_repeat_percent``
    of the words in repeated three-word windows), ``kept`` and the measures
    with their limits. The limit of a measure is the upper quartile of its
    language and source plus ``reach`` times their spread; sources with under
    ``group_rows`` documents of the language go by the whole language. A
    document is over the limit if its measure still is after taking off
    ``errors`` standard errors.

    A null text counts as empty and fails. Null languages and sources are
    groups of their own. Repeated rows are judged alike. Only ``doc_id``,
    ``text``, ``lang`` and ``source`` are read.
    """
    names = ", ".join(f"{c} long" for c in (*COUNTS, "n_lines"))
    counted = documents.select(
        "doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text"
    ).mapInArrow(_count, f"doc_id long, lang string, source string, {names}")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = written(
        counted.withColumn("base_failed", failed).withColumns({m: F.expr(e) for m, (e, _) in MEASURES.items()}),
        "measures",
    )
    sums = [F.sum(m).alias(f"{m}_sum") for m in MEASURES]
    by_source = written(
        measured.where("not base_failed").groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"))
        .agg(F.count(F.lit(1)).alias("n"), *sums, *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)),
        "sketches",
    )
    by_lang = by_source.groupBy(F.col("of_lang").alias("any_lang")).agg(
        F.sum("n").alias("n"), *(F.sum(f"{m}_sum").alias(f"{m}_sum") for m in MEASURES),
        *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES),
    )
    own = by_source.select("of_lang", "of_source", "n", *(_limit(m, reach).alias(f"{m}_own") for m in MEASURES))
    whole = by_lang.select("any_lang", *(_limit(m, reach).alias(f"{m}_all") for m in MEASURES))
    limits = own.join(whole, F.equal_null("of_lang", "any_lang")).select(
        "of_lang", "of_source",
        *(F.when(F.col("n") >= group_rows, F.col(f"{m}_own")).otherwise(F.col(f"{m}_all")).alias(f"{m}_limit") for m in MEASURES),
    )
    within = [
        F.coalesce(F.col(m) * (1 - errors / F.sqrt(F.greatest(F.col(seen), F.lit(1)))) <= F.col(f"{m}_limit"), F.lit(True))
        for m, (_, seen) in MEASURES.items()
    ]
    return measured.join(
        limits, F.equal_null("lang", "of_lang") & F.equal_null("source", "of_source"), "left"
    ).select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & within[0] & within[1] & within[2]).alias("kept"),
        *(c for m in MEASURES for c in (m, f"{m}_limit")),
    )


def quality_rule_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdicts for the whole ``documents`` table, one row per document."""
    return quality_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
