"""Texts and labels in these tests are made up; "grub" and "sludge" stand in for insults."""

import math
import random
from collections import Counter

from nearmiss.llm.compression_quality import compression_quality
from nearmiss.llm.domain_scores import domain_scores
from nearmiss.llm.source_mix import mix_sources
from nearmiss.llm.toxic_spans import toxic_spans
from tests.llm.rows import documents, empty, odd_texts, sentence


def accuracy(rows, truth):
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def labelled(spark, make):
    rng = random.Random(9)
    truth = {i: rng.randrange(2) for i in range(400)}
    docs = documents(spark, [make(rng, truth[i]) for i in range(400)] + odd_texts())
    labels = spark.createDataFrame([(i, y, y) for i, y in truth.items()], "doc_id long, quality int, toxic int")
    return docs, labels, truth


def test_toxic_spans_on_held_out_documents(spark):
    def make(rng, toxic):
        words = sentence(rng, 80).split()
        if toxic:
            for word in ("grub", "sludge!", "grub"):
                words[rng.randrange(80)] = word
        return " ".join(words)

    docs, labels, truth = labelled(spark, make)
    rows = toxic_spans(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, truth) > 0.95
    texts = {r.doc_id: r.text for r in docs.collect()}
    marked = [texts[r.doc_id][s.start : s.end] for r in rows if truth.get(r.doc_id) for s in r.spans]
    assert marked and all("grub" in m or "sludge" in m for m in marked)
    assert {r.score for r in toxic_spans(docs, labels.limit(0)).collect()} == {0.5}


def test_compression_quality_on_held_out_documents(spark):
    def make(rng, good):
        text = sentence(rng, 80)
        return text if good else text.replace(" ", "%% ")

    docs, labels, truth = labelled(spark, make)
    rows = compression_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, truth) > 0.95
    assert compression_quality(empty(spark), labels).count() == 0


def test_compression_quality_reads_examples_to_their_end(spark):
    rng = random.Random(3)
    endings = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(60)] for _ in range(2)]
    docs, labels, truth = labelled(spark, lambda rng, good: sentence(rng, 400) + " " + " ".join(rng.choices(endings[good], k=80)))
    assert accuracy(compression_quality(docs, labels).collect(), truth) > 0.95


def test_domain_scores_favour_the_target(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 60) if i % 2 else " ".join(f"law{rng.randrange(30)}" for _ in range(60)) for i in range(200)]
    target = spark.createDataFrame([(i,) for i in range(0, 100, 2)], "doc_id long")
    rows = {r.doc_id: r for r in domain_scores(documents(spark, [*texts, None, ""]), target).collect()}
    law, other = ([rows[i].difference for i in range(k, 200, 2)] for k in (0, 1))
    assert max(law) < min(other)
    assert rows[200].n_words == 0 and rows[200].difference is None and rows[201].difference is None
    assert domain_scores(empty(spark), target).count() == 0


def test_domain_scores_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(40)) for _ in range(60)] + [None, "one"]
    target = spark.createDataFrame([(i,) for i in range(0, 62, 3)], "doc_id long")
    words = [(t or "").split() for t in texts]
    count = lambda ids: Counter(k for i in ids for k in (*words[i], *zip(words[i], words[i][1:])))
    distinct = len({w for ws in words for w in ws})

    def loss(i, ids):
        seen = count(set(ids) - {i})
        total, losses = sum(n for k, n in seen.items() if isinstance(k, str)), []
        for before, word in zip([None, *words[i]], words[i]):
            chance = (seen[word] + 0.5) / (total + 0.5 * distinct)
            if before:
                chance = 0.7 * seen[before, word] / max(seen[before], 1) + 0.3 * chance
            losses.append(-math.log(chance))
        return sum(losses) / len(losses)

    for size in (1_000, 1_000_000):
        rows = domain_scores(documents(spark, texts), target, chunk_bytes=size).collect()
        assert sorted(r.doc_id for r in rows) == list(range(62))
        for r in rows:
            assert r.n_words == len(words[r.doc_id])
            if r.n_words:
                assert math.isclose(r.target_loss, loss(r.doc_id, range(0, 62, 3)), rel_tol=1e-9)
                assert math.isclose(r.background_loss, loss(r.doc_id, range(62)), rel_tol=1e-9)


def test_domain_scores_know_every_word(spark):
    docs = spark.range(180_000).selectExpr("id as doc_id", "concat('w', id % 60000) as text")
    target = spark.range(0, 60_000, 2).toDF("doc_id")
    rows = domain_scores(docs, target).where("doc_id >= 60000").collect()
    even, odd = ([r.difference for r in rows if r.doc_id % 2 == k] for k in (0, 1))
    assert max(even) < min(odd)


def test_domain_scores_count_every_target_document(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('w', id % 7, ' v', id % 11) as text")
    assert all(abs(r.difference) < 1e-12 for r in domain_scores(docs, docs).collect())


def test_source_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40), "en" if i % 4 else None, "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix_sources(docs, targets={"source": {"big": 3, "small": 1}}, keep_share=0.3, topics=2).collect()
    expected = {s: sum(r.n_words * r.probability for r in mixed if r.source == s) for s in ("big", "small")}
    assert len(mixed) == 2000
    assert abs(expected["small"] / sum(expected.values()) - 0.25) < 0.02
    assert abs(sum(r.kept for r in mixed) / 2000 - 0.3) < 0.05
    assert mix_sources(empty(spark)).count() == 0
