"""Trips and their nearby same-day accidents.

Two families of operators live here:

* **Pair operators** (``same_day_pairs``, ``pair_distances``,
  ``ranked_pairs``, ``nearest_pairs_with_ties``) return one row per trip and
  same-day accident.  Their output *is* every pair of a day, so they are as
  large as that product; they broadcast the accidents when their size allows
  and otherwise shuffle on ``(day, salt)``, with as many salt buckets per day
  as that day's trips need, so one hot day is spread over many tasks.
* **Feature operators** (``nearest_accident_features`` and variants) return
  one row per trip.  They use the grid search of :mod:`nearmiss.operators.knn`,
  which never forms the full set of pairs, and join its per-point result back
  to the trips.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearmiss.functions.geo import MILES_PER_DEGREE, haversine_miles, usable_point
from nearmiss.functions.temporal import add_minutes, minute_of_day
from nearmiss.operators.cells import cell_by_reach, cells_by_reach
from nearmiss.operators.knn import (
    SearchOptions,
    SiteIndex,
    build_site_index,
    nearest_sites,
    open_site_index,
    search_sites,
)
from nearmiss.operators.partitioning import day_salts, split_hot_keys, task_count
from nearmiss.sources.feeds import TRIP_COLUMNS
from nearmiss.sources.workspace import Workspace, written

# Neighbours per trip used by the features.
NEIGHBOURS = 5

MEASURES = ("number_of_persons_killed", "number_of_persons_injured")

ACCIDENT_PAIR_COLUMNS = [
    "accident_id",
    "accident_timestamp",
    "latitude",
    "longitude",
    "number_of_persons_injured",
    "number_of_persons_killed",
]


def located_accidents(accidents: DataFrame) -> DataFrame:
    """Accidents that can be matched: both coordinates and a parsed date.

    0.0, far-off points and NaN count as located, since only a missing value
    says that nobody recorded a place. An accident at NaN has no distance to
    anything, so it is never anybody's neighbour.
    """
    known = "latitude is not null and longitude is not null and accident_timestamp is not null"
    return accidents.where(known).select(*ACCIDENT_PAIR_COLUMNS)


# ---------------------------------------------------------------------------
# Pair operators
# ---------------------------------------------------------------------------


def _pair_join(
    trips: DataFrame,
    located: DataFrame,
    how: str,
    *,
    day_col: str = "pickup_datetime",
    broadcast_rows: int = 500_000,
    trips_per_task: int = 50_000,
) -> DataFrame:
    """Trips joined to the located accidents of the same calendar day.

    Accidents are broadcast when their (checked) count allows; otherwise both
    sides shuffle on ``(day, salt)`` with a per-day number of salt buckets.
    Adds ``_day`` and ``_salt``; windows over ``(_day, _salt, trip_id)`` then
    reuse the join's partitioning, so pairs are never shuffled a second time.
    """
    t = trips.withColumn("_day", F.to_date(F.col(day_col)))
    a = located.withColumn("_aday", F.to_date("accident_timestamp"))
    n = a.count()
    # Each trip fans out to a day's accidents, so size tasks by trips.
    n_parts = task_count(trips.sparkSession, trips.count(), trips_per_task)
    if n <= broadcast_rows:
        t = t.repartition(n_parts, "trip_id").withColumn("_salt", F.lit(0))
        a = F.broadcast(a.withColumn("_asalt", F.lit(0)))
    else:
        # Each day gets as many salt buckets as its trips need; accidents are
        # copied once per bucket of their day.
        salts = day_salts(t.select("_day"), "_day", trips_per_task)
        t = t.join(F.broadcast(salts), t["_day"] == salts["_salt_day"], "left").drop("_salt_day")
        t = t.withColumn("_salt", F.pmod(F.xxhash64("trip_id"), F.coalesce(F.col("_salts"), F.lit(1)))).drop("_salts")
        a = a.join(F.broadcast(salts), a["_aday"] == salts["_salt_day"], "inner").drop("_salt_day")
        a = a.withColumn("_asalt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
        t = t.repartition(n_parts, "_day", "_salt")
        a = a.repartition(n_parts, "_aday", "_asalt").hint("merge")
    cond = (t["_day"] == a["_aday"]) & (t["_salt"] == a["_asalt"])
    return t.join(a, cond, how).drop("_aday", "_asalt")


def same_day_pairs(trips: DataFrame, accidents: DataFrame, *, broadcast_rows: int = 500_000) -> DataFrame:
    """Every trip with every located accident of its pickup date (left join).

    Time of day and the pickup point play no part; a trip with no accident
    that day keeps one row with null accident columns.
    """
    located = located_accidents(accidents)
    pairs = _pair_join(trips, located, "left", broadcast_rows=broadcast_rows)
    return pairs.select("trip_id", *TRIP_COLUMNS, *ACCIDENT_PAIR_COLUMNS)


def _scored_pairs(trips: DataFrame, accidents: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    located = located_accidents(accidents)
    pairs = _pair_join(trips, located, "inner", broadcast_rows=broadcast_rows)
    return pairs.withColumn(
        "pickup_to_accident",
        haversine_miles("pickup_latitude", "pickup_longitude", "latitude", "longitude"),
    )


PAIR_COLUMNS = ["trip_id", "pickup_datetime", "pickup_latitude", "pickup_longitude", "accident_id", "pickup_to_accident"]


def pair_distances(trips: DataFrame, accidents: DataFrame) -> DataFrame:
    """Each same-day pair with the great-circle miles from pickup to accident."""
    return _scored_pairs(trips, accidents).select(*PAIR_COLUMNS)


def ranked_pairs(
    trips: DataFrame,
    accidents: DataFrame,
    ties: bool = False,
    max_rank: int | None = None,
    *,
    broadcast_rows: int = 500_000,
) -> DataFrame:
    """Same-day pairs with a distance, numbered per trip by rounded distance.

    ``ties=False``: ``rank`` is the position by (rounded distance, accident
    id), 1..n without gaps.  ``ties=True``: ``rank`` is 1 + the number of
    the trip's pairs strictly nearer, so equal distances share a rank and
    leave gaps.  ``max_rank`` keeps ranks up to that value; the filter sits
    directly on the window so Spark applies it per partition before sorting
    everything (``WindowGroupLimit``).
    """
    scored = _scored_pairs(trips, accidents, broadcast_rows).where(F.col("pickup_to_accident").isNotNull())
    scored = scored.withColumn("_dr", F.round("pickup_to_accident", 6))
    part = ["_day", "_salt", "trip_id"]
    if ties:
        w = Window.partitionBy(*part).orderBy("_dr")
        ranked = scored.withColumn("rank", F.rank().over(w))
    else:
        w = Window.partitionBy(*part).orderBy("_dr", "accident_id")
        ranked = scored.withColumn("rank", F.row_number().over(w))
    if max_rank is not None:
        ranked = ranked.where(F.col("rank") <= max_rank)
    return ranked.select(*PAIR_COLUMNS, F.col("rank").cast("int").alias("rank"))


def nearest_pairs_with_ties(
    trips: DataFrame,
    accidents: DataFrame,
    k: int = NEIGHBOURS,
    *,
    index: Callable[[], SiteIndex] | None = None,
    pair_budget: int = 100_000_000,
) -> DataFrame:
    """Each trip's accidents up to shared rank k; a tie across rank k keeps them all.

    Up to ``pair_budget`` same-day pairs are ranked as they are, which is
    quickest. Beyond it the grid search finds the k nearest, and only accidents
    about as near as the k-th are looked at for ties. ``index`` gives a prebuilt
    :func:`accident_index` of ``accidents``; it is called if the search is used.
    """
    pairs = daily_pair_fanout(trips, accidents).agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    if pairs <= pair_budget:
        return ranked_pairs(trips, accidents, ties=True, max_rank=k)
    keyed, neighbours = _searched_pickups(trips, accidents, Workspace(trips.sparkSession), k, index and index())
    key = ["day", "qlat", "qlon"]
    nearest = neighbours.select(*key, "copies", F.explode("neighbours").alias("n")).select(
        *key, "copies", F.col("n.site_id").alias("accident_id"), F.col("n.distance").alias("pickup_to_accident"), "n.rank"
    )
    last = F.element_at("neighbours", -1)
    edges = neighbours.where(F.size("neighbours") == k).select(
        *key, "copies", last["dr"].alias("edge"), last["site_id"].alias("last_id"), last["rank"].alias("rank")
    )
    edges = edges.withColumn("cell", cell_by_reach("qlat", "qlon", F.col("edge") + 0.001)).select("*", "cell.*").drop("cell")
    sites = located_accidents(accidents).where(usable_point("latitude", "longitude")).select(
        F.to_date("accident_timestamp").alias("day"), "accident_id", "latitude", "longitude",
        F.inline(cells_by_reach("latitude", "longitude")),
    )
    edges, sites, cell = split_hot_keys(edges, sites, ["day", "size", "cy", "cx"], "qlat", 50_000)
    tied = edges.join(sites, cell).withColumn("pickup_to_accident", haversine_miles("qlat", "qlon", "latitude", "longitude"))
    tied = tied.where((F.round("pickup_to_accident", 6) == F.col("edge")) & (F.col("accident_id") > F.col("last_id")))
    rows = nearest.unionByName(tied.select(*nearest.columns))
    return _join_points(keyed, rows, key, "inner").select(*PAIR_COLUMNS, F.col("rank").cast("int").alias("rank"))


def daily_pair_fanout(trips: DataFrame, accidents: DataFrame) -> DataFrame:
    """Per day: trips, located accidents and the pairs they make.

    Sizes the neighbour join and exposes its skewed days without forming any
    pair: two small aggregates and a full outer join on the day.
    """
    t = trips.groupBy(F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    t = t.where(F.col("day").isNotNull())
    a = (
        located_accidents(accidents)
        .groupBy(F.to_date("accident_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("located_accidents"))
    )
    j = t.join(a, "day", "full")
    trips_n = F.coalesce(F.col("trips"), F.lit(0)).cast("long")
    acc_n = F.coalesce(F.col("located_accidents"), F.lit(0)).cast("long")
    return j.select("day", trips_n.alias("trips"), acc_n.alias("located_accidents"), (trips_n * acc_n).alias("pairs"))


# ---------------------------------------------------------------------------
# Feature operators (grid search)
# ---------------------------------------------------------------------------


def slot_columns(prefix: str = "pickup_to_accident", k: int = NEIGHBOURS, with_ids: bool = False) -> list[str]:
    """Names of the 3k (or 4k with ids) feature columns, in table order."""
    cols = [f"accident_id_{i}" for i in range(1, k + 1)] if with_ids else []
    cols += [f"{prefix}_{i}" for i in range(1, k + 1)]
    for m in MEASURES:
        cols += [f"{m}_{i}" for i in range(1, k + 1)]
    return cols


def _sites(accidents: DataFrame, use_time: bool) -> DataFrame:
    located = located_accidents(accidents) if not use_time else accidents.where(
        usable_point("latitude", "longitude") & F.col("accident_timestamp").isNotNull()
    )
    cols = {
        "day": F.to_date("accident_timestamp"),
        "slat": F.col("latitude"),
        "slon": F.col("longitude"),
        "site_id": F.col("accident_id"),
        "number_of_persons_killed": F.col("number_of_persons_killed"),
        "number_of_persons_injured": F.col("number_of_persons_injured"),
    }
    if use_time:
        cols["stime"] = add_minutes("accident_timestamp", minute_of_day("time"))
    return located.select(*[v.alias(k) for k, v in cols.items()])


def _pivot(neighbours: DataFrame, key: list[str], prefix: str, k: int, ties: bool, with_ids: bool) -> DataFrame:
    """One wide row per query point; no aggregation, the list is already sorted.

    Without ties, slot i is the i-th entry.  With ties, slot i is the first
    (lowest id) entry whose shared rank is i, or null when a tie skipped it;
    those k entries are found in one pass over the list.
    """
    if ties:
        nb = F.col("neighbours")
        slots = F.transform(
            F.sequence(F.lit(1), F.lit(k)),
            lambda i: F.try_element_at(F.filter(nb, lambda x: x["rank"] == i), F.lit(1)),
        )
    else:
        slots = F.col("neighbours")
    rows = neighbours.select(*key, slots.alias("_slots"))

    def entry(i: int) -> F.Column:
        return F.try_element_at(F.col("_slots"), F.lit(i))

    cols = []
    if with_ids:
        cols += [entry(i)["site_id"].alias(f"accident_id_{i}") for i in range(1, k + 1)]
    cols += [entry(i)["distance"].alias(f"{prefix}_{i}") for i in range(1, k + 1)]
    for m in MEASURES:
        cols += [entry(i)[m].alias(f"{m}_{i}") for i in range(1, k + 1)]
    return rows.select(*key, *cols)


def _join_points(trips: DataFrame, results: DataFrame, key: list[str], how: str, broadcast_rows: int = 500_000) -> DataFrame:
    """Join trips to the stored result of their point, with busy points spread over tasks.

    A taxi stand can hold a large part of all trips. ``results`` says in
    ``copies`` how many tasks the trips of a point need; its row is copied as
    often, and each trip meets one copy. Trips without a usable point match
    nothing and are spread evenly.
    """
    busy = results.where("copies > 1").select(*key, "copies").distinct()
    n_busy = busy.count()
    share = F.lit(0)
    if n_busy:
        trips = trips.join(F.broadcast(busy) if n_busy <= broadcast_rows else busy, key, "left")
        share = F.pmod(F.xxhash64("trip_id"), F.coalesce("copies", F.lit(1))).cast("int")
        results = results.withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    else:
        results = results.withColumn("_share", F.lit(0))
    trips = trips.withColumn("_share", F.when(usable_point(key[1], key[2]), share).otherwise(F.hash("trip_id")))
    return trips.drop("copies").join(results.drop("copies"), [*key, "_share"], how)


def nearest_accident_features(
    trips: DataFrame,
    accidents: DataFrame,
    workspace: Workspace,
    *,
    k: int = NEIGHBOURS,
    ties: bool = False,
    end: str = "pickup",
    before_event: bool = False,
    with_ids: bool = False,
    options: SearchOptions | None = None,
    index: SiteIndex | None = None,
) -> DataFrame:
    """One row per trip: its k nearest same-day located accidents as columns.

    ``{end}_to_accident_i`` is the distance in miles to the i-th nearest
    accident, ``number_of_persons_killed_i`` / ``_injured_i`` its counts.
    Accidents are ordered by distance rounded to 6 decimals, then id.  Empty
    slots are null; a trip with no usable point has all slots null.

    * ``ties=True``: equal rounded distances share a rank and leave a gap,
      slot i holding the lowest-id accident of rank i.
    * ``end="dropoff"``: search from the drop-off point on the drop-off date.
    * ``before_event=True``: only accidents whose date plus ``time`` is at or
      before the trip's timestamp count (no look-ahead).
    * ``with_ids=True``: also return ``accident_id_i``.
    * ``index``: a prebuilt :func:`accident_index` of ``accidents`` (same k
      and ``before_event``), reused instead of preparing the accidents again.
    """
    ts_col = f"{end}_datetime"
    lat_col, lon_col = f"{end}_latitude", f"{end}_longitude"
    prefix = f"{end}_to_accident"
    key = ["day", "qlat", "qlon", *(["qtime"] if before_event else [])]
    keyed = trips.withColumns(
        {"day": F.to_date(ts_col), "qlat": F.col(lat_col), "qlon": F.col(lon_col)}
        | ({"qtime": F.col(ts_col)} if before_event else {})
    )
    if index is None:
        neighbours = nearest_sites(
            keyed.select(*key),
            _sites(accidents, before_event),
            k,
            workspace,
            payload=list(MEASURES),
            use_time=before_event,
            options=options,
        )
    else:
        neighbours = search_sites(keyed.select(*key), index, workspace)
    wide = _pivot(neighbours, [*key, "copies"], prefix, k, ties, with_ids)
    cols = ["trip_id", *TRIP_COLUMNS, *slot_columns(prefix, k, with_ids)]
    return _join_points(keyed, wide, key, "left").select(*cols)


def accident_index(
    accidents: DataFrame,
    workspace: Workspace,
    *,
    k: int = NEIGHBOURS,
    before_event: bool = False,
    options: SearchOptions | None = None,
    path: str | None = None,
) -> SiteIndex:
    """Prepare located accidents once for many neighbour searches.

    With ``path`` the index is stored there (once) and reopened on later
    calls, so every job over the same accidents shares it.
    """
    sites = _sites(accidents, before_event)
    if path is None:
        return build_site_index(sites, k, workspace, payload=list(MEASURES), use_time=before_event, options=options)
    if not workspace.exists(f"{path}/_SUCCESS"):
        built = build_site_index(sites, k, workspace, payload=list(MEASURES), use_time=before_event, options=options)
        workspace.publish(built.path, path)
    return open_site_index(accidents.sparkSession, path, k, payload=list(MEASURES), use_time=before_event, options=options)


def _searched_pickups(
    trips: DataFrame, accidents: DataFrame, workspace: Workspace, k: int, index: SiteIndex | None
) -> tuple[DataFrame, DataFrame]:
    """Trips with the key of their pickup (``day``, ``qlat``, ``qlon``), and the neighbours found for each key."""
    keyed = trips.withColumns(
        {"day": F.to_date("pickup_datetime"), "qlat": F.col("pickup_latitude"), "qlon": F.col("pickup_longitude")}
    )
    points = keyed.select("day", "qlat", "qlon")
    if index is None:
        return keyed, nearest_sites(points, _sites(accidents, False), k, workspace, payload=list(MEASURES))
    return keyed, search_sites(points, index, workspace)


def nearest_accident_rows(
    trips: DataFrame, accidents: DataFrame, workspace: Workspace, k: int = NEIGHBOURS, index: SiteIndex | None = None
) -> DataFrame:
    """Each trip's k nearest same-day accidents as rows, ``rank`` 1..k."""
    keyed, neighbours = _searched_pickups(trips, accidents, workspace, k, index)
    key = ["day", "qlat", "qlon"]
    rows = neighbours.select(*key, "copies", F.explode("neighbours").alias("n"))
    return _join_points(keyed, rows, key, "inner").select(
        "trip_id",
        "pickup_datetime",
        "pickup_latitude",
        "pickup_longitude",
        F.col("n.site_id").alias("accident_id"),
        F.col("n.distance").alias("pickup_to_accident"),
        F.col("n.slot").alias("rank"),
    )


def rank_pivot(
    trips: DataFrame, accidents: DataFrame, workspace: Workspace, k: int = NEIGHBOURS, index: SiteIndex | None = None
) -> DataFrame:
    """Wide rows of shared-rank neighbours, only for trips with a candidate."""
    feats = nearest_accident_features(trips, accidents, workspace, k=k, ties=True, index=index)
    return feats.where(F.col("pickup_to_accident_1").isNotNull()).select("trip_id", *slot_columns(k=k))


def neighbour_counts(features: DataFrame, k: int = NEIGHBOURS, prefix: str = "pickup_to_accident") -> DataFrame:
    """How many trips have 0..k distance slots filled (every value present)."""
    filled = sum(F.when(F.col(f"{prefix}_{i}").isNotNull(), 1).otherwise(0) for i in range(1, k + 1))
    counts = features.groupBy(filled.cast("int").alias("neighbours")).agg(F.count(F.lit(1)).alias("trips"))
    spark = features.sparkSession
    levels = spark.range(0, k + 1).select(F.col("id").cast("int").alias("neighbours"))
    return levels.join(F.broadcast(counts), "neighbours", "left").select(
        "neighbours", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


#: Cell width of rows that reach a pole: wide enough for one column.
_WHOLE_ROW = 1e9


def _cell_width(row: F.Column, cell_lat: float) -> F.Column:
    """Degrees of longitude that a circle of radius ``cell_lat`` degrees spans to either side.

    Taken at the most poleward latitude of the row, ``row`` being latitude
    divided by ``cell_lat`` and rounded down.
    """
    poleward = F.greatest(F.abs(row), F.abs(row + 1)) * cell_lat
    reach = math.sin(math.radians(min(cell_lat, 90.0))) / F.cos(F.radians(poleward))
    narrow = (poleward + cell_lat < 90.0) & (reach < 1.0)
    width = F.degrees(F.asin(F.when(narrow, reach))) * 1.0001
    return F.when(width < 90.0, width).otherwise(_WHOLE_ROW)


def accidents_within_radius(
    trips: DataFrame,
    accidents: DataFrame,
    radius: float = 2.0,
    *,
    broadcast_rows: int = 500_000,
    salt: int = 8,
    points_per_task: int = 20_000,
) -> DataFrame:
    """Per trip: same-day located accidents within ``radius`` miles, and the
    people they injured and killed.

    Accidents are first summed per day and exact point, then copied to a 3x3
    block of cells at least ``radius`` wide, and each distinct pickup point is
    joined to its own cell only; no pair beyond the block is formed. Every row
    of cells has its own width in longitude, so points near a pole widen only
    their own rows.
    """
    cell_lat = radius / MILES_PER_DEGREE * 1.0001
    points = (
        located_accidents(accidents)
        .where(usable_point("latitude", "longitude"))
        .groupBy(F.to_date("accident_timestamp").alias("day"), F.col("latitude").alias("slat"), F.col("longitude").alias("slon"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("number_of_persons_injured").alias("inj"),
            F.sum("number_of_persons_killed").alias("kil"),
        )
    )
    width = _cell_width(F.col("cy"), cell_lat)
    lon = F.pmod(F.col("slon") + 180.0, F.lit(360.0))
    # Accidents near the antimeridian also get a copy on its other side. It
    # lies at least three columns from the original, so no block holds both.
    other_side = F.when(lon < 2 * width, lon + 360.0).when(lon > 360.0 - 2 * width, lon - 360.0)
    sides = F.when((width < _WHOLE_ROW) & other_side.isNotNull(), F.array(lon, other_side)).otherwise(F.array(lon))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    sx = (
        points.withColumn("dy", F.explode(offsets))
        .withColumn("cy", F.floor(F.col("slat") / cell_lat) + F.col("dy"))
        .withColumn("side", F.explode(sides))
        .withColumn("dx", F.explode(offsets))
        .select("day", "cy", (F.floor(F.col("side") / width) + F.col("dx")).alias("cx"), "slat", "slon", "n", "inj", "kil")
    )
    q = (
        trips.select(F.to_date("pickup_datetime").alias("day"), F.col("pickup_latitude").alias("qlat"), F.col("pickup_longitude").alias("qlon"))
        .where(F.col("day").isNotNull() & usable_point("qlat", "qlon"))
        .groupBy("day", "qlat", "qlon")
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(points_per_task)).cast("int").alias("copies"))
        .withColumn("cy", F.floor(F.col("qlat") / cell_lat))
        .withColumn("cx", F.floor(F.pmod(F.col("qlon") + 180.0, F.lit(360.0)) / width))
    )
    n_points = points.count()
    if n_points * 9 <= broadcast_rows:
        joined = q.join(F.broadcast(sx), ["day", "cy", "cx"], "left")
    else:
        # Per-day salt buckets by query point, at least ``salt``; accident
        # points are copied once per bucket of their day.
        salts = day_salts(q.select("day"), "day", points_per_task).withColumn(
            "_salts", F.greatest(F.col("_salts"), F.lit(salt))
        )
        q = q.join(F.broadcast(salts), q["day"] == salts["_salt_day"], "left").drop("_salt_day")
        q = q.withColumn("salt", F.pmod(F.xxhash64("qlat", "qlon"), F.coalesce(F.col("_salts"), F.lit(salt)))).drop("_salts")
        sx = sx.join(F.broadcast(salts), sx["day"] == salts["_salt_day"], "inner").drop("_salt_day")
        sx = sx.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
        joined = q.join(sx, ["day", "cy", "cx", "salt"], "left")
    near = F.round(haversine_miles("qlat", "qlon", "slat", "slon"), 6) <= radius
    per_point = joined.groupBy("day", "qlat", "qlon", "copies").agg(
        F.sum(F.when(near, F.col("n")).otherwise(0)).cast("long").alias("accidents_within_r"),
        F.sum(F.when(near, F.coalesce(F.col("inj"), F.lit(0))).otherwise(0)).cast("long").alias("injured_within_r"),
        F.sum(F.when(near, F.coalesce(F.col("kil"), F.lit(0))).otherwise(0)).cast("long").alias("killed_within_r"),
    )
    keyed = trips.withColumns(
        {"day": F.to_date("pickup_datetime"), "qlat": F.col("pickup_latitude"), "qlon": F.col("pickup_longitude")}
    )
    out = _join_points(keyed, written(per_point, "radius-counts"), ["day", "qlat", "qlon"], "left", broadcast_rows)
    zero = F.lit(0).cast("long")
    return out.select(
        "trip_id",
        *TRIP_COLUMNS,
        *[
            F.when(usable_point("pickup_latitude", "pickup_longitude"), F.coalesce(F.col(c), zero)).alias(c)
            for c in ("accidents_within_r", "injured_within_r", "killed_within_r")
        ],
    )


def pivot_by_rank(
    rows: DataFrame,
    key: str | list[str],
    measures: list[str],
    k: int = NEIGHBOURS,
    rank_col: str = "rank",
    order_col: str | None = None,
) -> DataFrame:
    """Long ranked rows to one wide row per key: ``{measure}_{i}`` for i = 1..k.

    Slots are fixed and in numeric order, so the schema does not depend on
    the data.  When several rows share rank i, the one with the lowest
    ``order_col`` (if given) fills the slot; a rank that does not occur gives
    nulls.  One aggregate, no label-discovery pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.col(rank_col)
    aggs = []
    for m in measures:
        for i in range(1, k + 1):
            if order_col is None:
                value = F.max(F.when(rank == i, F.col(m)))
            else:
                value = F.min_by(F.col(m), F.when(rank == i, F.col(order_col)))
            aggs.append(value.alias(f"{m}_{i}"))
    return rows.where(rank <= k).groupBy(*keys).agg(*aggs)
