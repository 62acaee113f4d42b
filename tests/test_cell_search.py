import datetime as dt

import numpy as np
import pyarrow as pa

from nearmiss.operators import cell_search


def _cell(seed, n_queries=300, n_sites=90):
    rnd = np.random.default_rng(seed)

    def points(n, prefix):
        # Few distinct places, so that many distances tie.
        return {f"{prefix}lat": 40 + rnd.integers(0, 12, n) / 100, f"{prefix}lon": -74 + rnd.integers(0, 12, n) / 100}

    def times(n):
        return pa.array([dt.datetime(2016, 3, 1) + dt.timedelta(minutes=int(m)) for m in rnd.integers(0, 1440, n)])

    queries = pa.table({"qid": np.arange(n_queries), **points(n_queries, "q"), "qtime": times(n_queries)})
    ids = rnd.permutation(n_sites)
    sites = pa.table({"site_id": ids, **points(n_sites, "s"), "stime": times(n_sites), "injured": pa.array([None if i % 5 == 0 else int(i) for i in ids])})
    return queries, sites


def _expected(query, sites, k, use_time):
    near = []
    for s in sites:
        if not use_time or s["stime"] <= query["qtime"]:
            miles = cell_search._miles(*(np.array([v]) for v in (query["qlat"], query["qlon"], s["slat"], s["slon"])))[0]
            near.append((round(float(miles), 6), s["site_id"], s["injured"]))
    near.sort(key=lambda n: n[:2])
    return [(*n, i, 1 + sum(m[0] < n[0] for m in near)) for i, n in enumerate(near[:k], 1)]


def test_nearest_in_cell_equals_sorting_all_sites(monkeypatch):
    monkeypatch.setattr(cell_search, "_PAIRS_AT_ONCE", 1000)
    for use_time, n_sites in ((False, 90), (True, 90), (False, 3), (True, 3), (False, 0)):
        queries, sites = _cell(3, n_sites=n_sites)
        found = cell_search.nearest_in_cell(5, ["injured"], use_time, ["qid"])(queries, sites).to_pylist()
        assert [r["qid"] for r in found] == list(range(300))
        for query, row in zip(queries.to_pylist(), found):
            got = [(n["dr"], n["site_id"], n["injured"], n["slot"], n["rank"]) for n in row["top"]]
            assert got == _expected(query, sites.to_pylist(), 5, use_time)


def test_sites_out_of_reach_are_ruled_out_for_many_queries_at_once():
    rnd = np.random.default_rng(5)
    points, places = (np.stack(cell_search._on_sphere(40.7 + a, -74 + b), axis=1) for a, b in (rnd.random((2, 200)) / 1000, rnd.random((2, 5000)) / 5))
    reached = cell_search._in_reach(points, places, 5, None)
    nearest = np.argsort(((points[:, None] - places) ** 2).sum(axis=2), axis=1)[:, :5]
    assert set(nearest.ravel()) <= set(reached) and len(reached) < 100
