"""A corpus cleaning pipeline: from raw documents to a deduplicated, clean and balanced sample.

Every stage takes the documents that the one before it kept and returns them
with the same columns. Between stages the documents are stored as Parquet, so
a lost executor never costs more than the running stage.

Documents leave a stage by ``doc_id``. Rows without an id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmiss.llm.decontamination import contamination
from nearmiss.llm.near_duplicates import near_duplicates
from nearmiss.llm.quality_rules import quality_rules
from nearmiss.llm.secrets import find_secrets, redact_secrets
from nearmiss.llm.source_mix import mix_sources
from nearmiss.sources.workspace import written


def _without(documents: DataFrame, rejected: DataFrame, *, share_of_all: bool = False) -> DataFrame:
    """The documents whose id is not among the rejected rows.

    The ids are stored first, so that Spark knows their size when it chooses
    between sending them to all tasks and shuffling the documents.
    ``share_of_all`` says that a good part of all documents goes, so the ids
    grow with the corpus and are always shuffled.
    """
    ids = written(rejected.select("doc_id").distinct(), "rejected")
    return documents.join(ids.hint("merge") if share_of_all else ids, "doc_id", "left_anti").select(*documents.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language and source."""
    return _without(docs, quality_rules(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: texts that share four fifths of their shingles."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"), share_of_all=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a good part is benchmark text."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return redact_secrets(docs, written(find_secrets(docs).where("spans <> ''"), "secrets"))


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics take up their target shares."""
    return _without(docs, mix_sources(docs).where("not kept"), share_of_all=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("source mix", balance_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the documents that are left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
