import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from nearmiss.llm.importance_sampling import importance_sample, span_crcs
from tests.llm.rows import documents, empty, odd_texts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def expected(texts, target):
    def buckets(text):
        return [zlib.crc32(f.encode()) % 10_000 for f in features(text)[1]]

    s, t = (Counter(b for x in side for b in buckets(x)) for side in (texts, target))
    total = [sum(c.values()) + 10_000 for c in (s, t)]
    rows, able = {}, []
    for i, text in enumerate(texts):
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if len(features(text)[0]) >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: 25 * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def found(df):
    return {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in df.collect()}


def test_equals_a_plain_computation(spark):
    texts = odd_texts() * 3 + ["A-b_c 9x Ünï" * 9, "x" * 3000 + " y " * 30]
    target = ["ka lo mi ne ru ta vo shi", None, "", "Same same SAME one two"]
    columns = documents(spark, texts).withColumnRenamed("extra", "score")
    rows = found(importance_sample(columns, documents(spark, target)))
    assert rows == expected(texts, target)
    assert sum(r[3] is not None for r in rows.values()) > 3


def test_checksums_of_spans():
    data = np.frombuffer("a bb é ccc bb".encode(), np.uint8)
    start, end = np.array([0, 2, 5, 8, 0, 3]), np.array([1, 4, 7, 11, 14, 3])
    assert span_crcs(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


def test_empty_tables(spark):
    assert importance_sample(empty(spark), documents(spark, ["one two"])).count() == 0
    rows = found(importance_sample(documents(spark, ["one two " * 20] * 8), empty(spark)))
    assert sorted(r[3] for r in rows.values() if r[3]) == [1, 2]
