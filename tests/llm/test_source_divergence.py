import random
import re
from collections import Counter, defaultdict

import numpy as np

from nearmiss.llm.source_divergence import shares, source_divergence
from tests.llm.rows import SCHEMA, empty, odd_texts, sentence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_docs, top=10):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []

    def ranked(lang, source, part, values, limit):
        order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
        out.extend((lang, source, part, item, value, i) for i, (item, value) in enumerate(order[:limit], 1))

    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        places = {s: c for (at, s), c in counts.items() if at == lang}

        def share(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        p = {s: share(c) for s, c in places.items()}
        q = share(sum(places.values(), Counter()))
        for s in places:
            f = {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept) for o in places if o != s}
            ranked(lang, s, "pair", f, None)
            more = [t for t in kept if places[s][t] and p[s][t] > q[t]]
            ranked(lang, s, "term", {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in more}, top)
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 60)) + " Ünï x-y_z9a" for _ in range(150)]
    langs, sources = ["en", "de", None, "", "xx"], ["a", "b", "c", None, "é", ""]
    rows = [(i, t, rng.choice(langs[:3]), rng.choice(sources), None, "x") for i, t in enumerate(texts)]
    return rows + [(900, None, "xx", "a", 0, "x"), (901, "", "xx", "b", 0, "x"), (902, None, "en", "nothing", 0, "x")]


def test_equals_a_plain_computation(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "value").repartition(3)
    assert sorted(map(tuple, source_divergence(table).collect())) == expected(rows, 10)
    # Little memory: many runs, merged in each shard.
    assert sorted(map(tuple, source_divergence(table, min_docs=3, shards=2, run_bytes=1).collect())) == expected(rows, 3)


def test_empty_table(spark):
    assert source_divergence(empty(spark)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, totals = np.array([7 * 10**14, 2, 10**15]), np.array([9 * 10**14 + 1, 10**15, 10**15])
    assert shares(counts, totals).tolist() == [1 + 10**9 * c // t for c, t in zip(counts.tolist(), totals.tolist(), strict=True)]
