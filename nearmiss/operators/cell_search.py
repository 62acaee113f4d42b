"""The nearest sites of many query points in one cell, compared as whole arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from nearmiss.functions.geo import EARTH_RADIUS_MILES

# Distances held at once, so that memory does not grow with a cell.
_PAIRS_AT_ONCE = 1_000_000
# The most queries that are compared together with the sites in their reach.
_LOT = 256
# Sites this much farther (miles) than the k-th may still tie with it after rounding to 6 decimals.
_TIE_MILES = 4e-6


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> list[np.ndarray]:
    phi, lmb = np.radians(lat), np.radians(lon)
    return [np.cos(phi) * np.cos(lmb), np.cos(phi) * np.sin(lmb), np.sin(phi)]


def _miles(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """As :func:`nearmiss.functions.geo.haversine_miles`."""
    h = np.sin(np.radians(lat2 - lat1) / 2.0) ** 2
    h += np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lon2 - lon1) / 2.0) ** 2
    return 2.0 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _close_together(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points that puts near ones side by side, and where each lot of them starts and the last ends."""
    lots, done, ends = [np.arange(len(points))], [], [0]
    while lots:
        lot = lots.pop()
        if len(lot) <= _LOT:
            done.append(lot)
            ends.append(ends[-1] + len(lot))
            continue
        own = points[lot]
        widest, half = np.ptp(own, axis=0).argmax(), len(lot) // 2
        order = np.argpartition(own[:, widest], half)
        lots += [lot[order[:half]], lot[order[half:]]]
    return np.concatenate(done), np.array(ends)


def _in_reach(points: np.ndarray, places: np.ndarray, k: int, times: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """The sites that may be among the k nearest of any of the points, found from the middle of the points.

    Each point has k sites no farther than the k-th from the middle plus its own
    way there, so none of its k nearest is farther from the middle than that and
    twice the longest way. ``times`` are those of the points and of the sites.
    """
    middle = points.mean(axis=0)
    way = np.sqrt(((points - middle) ** 2).sum(axis=1).max())
    far = np.sqrt(((places - middle) ** 2).sum(axis=1))
    known = far
    if times:
        far = np.where(times[1] <= times[0].max(), far, np.inf)
        known = far[times[1] <= times[0].min()]
    reach = 5.0 if len(known) <= k else np.partition(known, k - 1)[k - 1] + 2 * way + _TIE_MILES / EARTH_RADIUS_MILES
    return np.flatnonzero(far <= reach)


def nearest_in_cell(k: int, payload: list[str], use_time: bool, columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that adds ``top`` to the ``columns`` of a cell's queries: the k nearest of the cell's sites.

    For grouping both sides by cell and applying it to each pair of groups.
    Queries near each other are compared together, and only with the sites in
    their reach, so a cell may be large. Straight lines through the globe, which
    need no trigonometry per pair, say which sites can be among the k nearest;
    only those get an exact distance. With ``use_time`` a site counts if its
    ``stime`` isn't after ``qtime``.
    """

    def search(queries: pa.Table, sites: pa.Table) -> pa.Table:
        slat, slon, ids = (sites[c].to_numpy() for c in ("slat", "slon", "site_id"))
        found = [[np.empty(0, t) for t in (np.int64, np.int64, float, float, np.int32, np.int32)]]
        if queries.num_rows and sites.num_rows:
            places = np.stack(_on_sphere(slat, slon), axis=1)
            points = np.stack(_on_sphere(queries["qlat"].to_numpy(), queries["qlon"].to_numpy()), axis=1)
            near = points
            if use_time:
                qtime, stime = queries["qtime"].to_numpy(), sites["stime"].to_numpy()
                # A day counts as much as the width of the cell.
                day = (qtime - qtime.min()) / np.timedelta64(1, "D")
                near = np.column_stack([points, day * np.ptp(points, axis=0).max()])
            order, ends = _close_together(near)
            points, qlat, qlon = points[order], queries["qlat"].to_numpy()[order], queries["qlon"].to_numpy()[order]
            qtime = qtime[order] if use_time else None
            for start, end in zip(ends, ends[1:]):
                reached = _in_reach(points[start:end], places, k, (qtime[start:end], stime) if use_time else None)
                step = max(1, _PAIRS_AT_ONCE // max(len(reached), 1))
                for first in range(start, end, step):
                    part = slice(first, min(first + step, end))
                    gap = sum((p[:, None] - s) ** 2 for p, s in zip(points[part].T, places[reached].T))
                    if use_time:
                        gap[qtime[part, None] < stime[reached]] = np.inf
                    # No two points are 5 apart, so this keeps all but the sites of a later time.
                    limit = np.full(len(gap), 5.0)
                    if len(reached) > k:
                        kth = np.sqrt(np.partition(gap, k - 1, axis=1)[:, k - 1])
                        limit = np.minimum(limit, (kth + _TIE_MILES / EARTH_RADIUS_MILES) ** 2)
                    query, site = np.nonzero(gap <= limit[:, None])
                    query, site = query + first, reached[site]
                    miles = _miles(qlat[query], qlon[query], slat[site], slon[site])
                    rounded = np.round(miles, 6)
                    by_distance = np.lexsort((ids[site], rounded, query))
                    query, site, miles, rounded = (a[by_distance] for a in (query, site, miles, rounded))
                    at, own = np.arange(len(query)), np.searchsorted(query, query)
                    tied = (at > own) & (rounded == np.roll(rounded, 1))
                    slot, rank = at - own + 1, np.maximum.accumulate(np.where(tied, 0, at)) - own + 1
                    kept = slot <= k
                    slot, rank = slot.astype(np.int32), rank.astype(np.int32)
                    found.append([a[kept] for a in (order[query], site, rounded, miles, slot, rank)])
        query, site, rounded, miles, slot, rank = (np.concatenate(a) for a in zip(*found))
        by_query = np.argsort(query, kind="stable")
        query, site, rounded, miles, slot, rank = (a[by_query] for a in (query, site, rounded, miles, slot, rank))
        chosen = sites.select(["site_id", *payload]).take(pa.array(site)).combine_chunks()
        fields = {"dr": pa.array(rounded), "site_id": None, "distance": pa.array(miles), **dict.fromkeys(payload)}
        fields = {c: v if v is not None else pa.concat_arrays(chosen[c].chunks or [pa.array([], chosen[c].type)]) for c, v in fields.items()}
        fields |= {"slot": pa.array(slot), "rank": pa.array(rank)}
        ends = np.searchsorted(query, np.arange(queries.num_rows + 1)).astype(np.int32)
        top = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))
        return queries.select(columns).append_column("top", top)

    return search
