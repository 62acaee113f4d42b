import random
import re

from nearmiss.llm.components import components
from nearmiss.llm.near_duplicates import fewest_matches, near_duplicates
from tests.llm.rows import documents, empty, odd_texts, sentence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(texts, size=5, percent=85):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(12):
        words = sentence(rng, 150).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    assert found(near_duplicates(documents(spark, texts))) == expected(texts)


def test_large_clusters_are_compared_in_parts(spark):
    rng = random.Random(4)
    words = sentence(rng, 100).split()
    texts = [" ".join([*words[:k], "new", *words[k:]]) for k in range(60)]
    assert found(near_duplicates(documents(spark, texts), part_rows=10)) == expected(texts)


def test_rows_without_id_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(df).collect())
    assert rows == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True)]


def test_empty_table(spark):
    assert near_duplicates(empty(spark)).count() == 0


def test_bayesian_bound_keeps_true_pairs():
    assert fewest_matches(100, 85, 1e-5) < 75 < fewest_matches(100, 85, 0.5) <= 86


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "x long, y long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
