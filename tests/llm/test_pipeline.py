"""The documents, the benchmark item and the credential in these tests are made up."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, sentence

SHORT, COPY, LEAKED, SECRET, NO_TEXT = range(100, 105)


def corpus(spark, folder):
    rng = random.Random(12)
    texts = {i: sentence(rng, 150) for i in range(60)}
    item = sentence(rng, 30)
    texts |= {
        SHORT: "too short",
        COPY: texts[3] + " end",
        LEAKED: f"{sentence(rng, 60)} {item} {sentence(rng, 60)}",
        SECRET: f"{sentence(rng, 100)} password=hunter22hunter {sentence(rng, 50)}",
        NO_TEXT: None,
    }
    rows = [(i, t, "en", f"s{i % 2}", None if t is None else len(t), "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_acts_on_its_own_documents(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    everything = {r.doc_id for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        rows = {r.doc_id: r.text for r in left.collect()}
        gone[name] = everything - set(rows)
        if name == "secret scan":
            assert "hunter22" not in rows[SECRET]
    assert {SHORT, NO_TEXT} <= gone["quality rules"]
    assert gone["near duplicates"] == {COPY}
    assert gone["benchmark decontamination"] == {LEAKED}
    assert gone["secret scan"] == set()


def test_whole_run_keeps_columns_and_drops_what_stages_reject(spark, tmp_path):
    docs = corpus(spark, tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in result.collect()}
    assert result.columns[: len(docs.columns)] == docs.columns
    assert left and not left & {SHORT, COPY, LEAKED, NO_TEXT}


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
