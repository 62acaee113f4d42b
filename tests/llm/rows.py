"""Small document tables for the tests, with null, empty, repeated and odd texts. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
SYLLABLES = "ka lo mi ne ru ta vo shi en dar pel gor".split()


def sentence(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n))


def documents(spark, texts, **columns):
    rows = [
        (i, t, columns.get("lang", "en"), columns.get("source", f"s{i % 2}"), None if t is None else len(t), "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    rng = random.Random(5)
    base = sentence(rng, 120)
    return [
        base, base, base.upper(), base.replace(" ", "\n", 3), base + " end", None, "", "   ", "one", "One two",
        sentence(rng, 300), "é𝒳ñ " * 40, sentence(rng, 4000), "same same same same " * 30, "# $ % " * 60,
    ]


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
