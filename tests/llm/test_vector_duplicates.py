import numpy as np

from nearmiss.llm.vector_duplicates import Codes, near_duplicate_vectors, rounds_and_bits, unit

SCHEMA = "vec_id long, embedding array<float>, part string, bucket long"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, "x", 1) for i, v in zip(ids, vectors, strict=True)], SCHEMA)


def made_up_vectors(groups, size, rng):
    """Random vectors, and groups of noisy copies that range from clearly near to just apart."""
    rows = [rng.standard_normal(size) for _ in range(300)]
    for n in groups:
        base = rng.standard_normal(size)
        rows += [(base + rng.uniform(0.1, 0.45) * rng.standard_normal(size)) * rng.uniform(0.1, 9) for _ in range(n)]
    return [[float(x) for x in row.astype(np.float32)] for row in rows]


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all() and any(v)


def expected(vectors, cosine=0.9):
    near = {i: set() for i in range(len(vectors))}
    for size in {len(v) for v in vectors if usable(v)}:
        at = [i for i, v in enumerate(vectors) if usable(v) and len(v) == size]
        rows = np.array([vectors[i] for i in at], np.float32).astype(np.float64)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(rows @ rows.T >= cosine), strict=True):
            if a != b:
                near[at[a]].add(at[b])
    root = {}
    for i in near:
        if i not in root:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in root:
                    root[j] = i
                    todo += near[j]
    return {i: (len(near[i]), root[i], root[i] == i) for i in near}


def found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_equals_brute_force(spark):
    vectors = made_up_vectors([2, 3, 30, 90], 64, np.random.default_rng(3))
    vectors += [vectors[0], vectors[0], vectors[310], [-x for x in vectors[1]], None, [], [0.0] * 64, [1.0, None] * 32]
    vectors += [[float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], [2.0, 4.0], [2.0, -1.0], [1e-30] * 64, [3e38] * 64]
    want = expected(vectors)
    assert found(near_duplicate_vectors(table(spark, vectors))) == want
    # Small buckets and parts: several rounds, and crowded buckets over several tasks.
    assert found(near_duplicate_vectors(table(spark, vectors), bucket_rows=60, part_rows=20, miss=1e-6)) == want


def test_no_ids_and_no_rows(spark):
    rows = {r.vec_id: r for r in near_duplicate_vectors(table(spark, [[1.0], [1.0], [2.0]], [None, 4, 7])).collect()}
    assert (rows[None].n_links, rows[4].n_links, rows[7].component_id) == (0, 1, 4)
    assert near_duplicate_vectors(table(spark, [])).count() == 0


def test_estimates_are_unbiased_and_their_bounds_hold():
    rng = np.random.default_rng(8)
    one = rng.standard_normal((2000, 128))
    other = 0.9 * one / np.linalg.norm(one, axis=1, keepdims=True) + 0.436 * unit([r.tobytes() for r in rng.standard_normal((2000, 128))])
    rows = unit([r.tobytes() for r in np.concatenate([one, other])])
    codes = Codes.of(rows)
    cosines, estimates = (rows[:2000] * rows[2000:]).sum(axis=1), np.diagonal(codes.estimates()[:2000, 2000:])
    assert abs((estimates - cosines).mean()) < 0.003
    low = estimates < cosines - codes.slack(0.9, 0.05)[:2000]
    assert 0.01 < low.mean() < 0.08


def test_more_rows_take_more_rounds():
    assert rounds_and_bits(500, 0.9, 1e-3, 700) == (1, 0)
    assert rounds_and_bits(10**9, 0.9, 1e-3, 700)[1] == 21
