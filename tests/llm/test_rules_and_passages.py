import hashlib
import random
import re
from collections import Counter

from nearmiss.llm.decontamination import contamination
from nearmiss.llm.quality_rules import COUNTS, quality_rules
from tests.llm.rows import documents, empty, odd_texts, sentence


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(spark):
    texts = [*odd_texts(), "a b\na b\n\n \na b", "a\n a\na"]
    rows = quality_rules(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r[c] for c in COUNTS) for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(1)
    texts = [sentence(rng, 200) for _ in range(40)] + [sentence(rng, 200).replace(" ", "### ")]
    for lang in ("en", None):
        kept = {r.doc_id: r.kept for r in quality_rules(documents(spark, texts, lang=lang, source=None)).collect()}
        assert kept == {i: i < 40 for i in range(41)}
    assert quality_rules(empty(spark)).count() == 0


def test_limits_follow_the_habits_of_each_source(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = sentence(rng, 100).split()
        often = 0.3 if i % 2 else 0.02
        marked = [w + "#" if rng.random() < often else w for w in words]
        rows.append((i, " ".join(marked), "en", "code" if i % 2 else "prose", 0, "x"))
    # The same text is usual in one source and far off in the other.
    odd = " ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(sentence(rng, 400).split()))
    rows += [(1000, odd, "en", "prose", 0, "x"), (1001, odd, "en", "code", 0, "x"), (1002, odd, "en", "small", 0, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, of_lang int, n string")
    found = quality_rules(table).toPandas().set_index("doc_id")
    assert not found.kept[1000] and found.kept[1001] and found.kept.loc[range(600)].all()
    for source, at in (("prose", 0), ("code", 1)):
        shares = found.symbol_share[[r[0] for r in rows if r[3] == source]]
        low, middle, high = (shares.quantile(q) for q in (0.25, 0.5, 0.75))
        exact = high + 2 * max(high - low, abs(shares.mean() - middle))
        assert abs(found.symbol_share_limit[at] - exact) < 0.1 * exact


def test_passages_equal_a_plain_search(spark):
    rng = random.Random(2)
    item, short = sentence(rng, 20), "Two words"
    texts = [f"é Start, {item.upper()}! " + sentence(rng, 30), sentence(rng, 500) + " two--WORDS", item[: len(item) // 3], None, ""]
    items = [(7, item), (7, item), (10, short), (11, None), (None, "of nobody")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination(documents(spark, texts), benchmark).collect()}
    assert [got[i].n_hit for i in range(5)] == [20, 2, 0, 0, 0]
    assert [got[i].contaminated for i in range(5)] == [True, False, False, False, False]
    assert got[0].items_sha256 == hashlib.sha256(b"7").hexdigest()
    assert got[3].items_sha256 == hashlib.sha256(b"").hexdigest()
    span = got[0].spans[0]
    assert texts[0][span.start : span.end] == item.upper()
    assert contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(empty(spark), benchmark).count() == 0
