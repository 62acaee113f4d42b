"""Exact k-nearest-neighbour search keyed by day, on a multi-level grid.

Joining every query point to every site of its day is quadratic per day; on a
dense day at full scale that is far more pairs than any cluster can sort.  This
operator finds exactly the same neighbours while scoring only nearby pairs:

1. **Deduplicate queries.**  Queries sharing day and point (a taxi stand holds
   a few percent of all trips) have identical neighbours, so each distinct
   ``(day, lat, lon[, time])`` is searched once.
2. **Prune sites.**  Sites at one exact point are always equally far from any
   query, so only the ``k`` lowest ids of each ``(day, point[, time])`` can
   ever be chosen; the rest are dropped before any pair is formed.
3. **Search a grid, level by level.**  At level ``L`` each day has square-ish
   cells of ``base * factor**L`` degrees (``base`` set per day from that day's
   site density).  Every site is copied to its own and the 8 surrounding
   cells, and each query pairs only with the sites copied to its cell.  Any
   site outside that 3x3 block is provably farther than a radius ``r_q``
   (great-circle lower bounds along latitude and to the bounding meridians,
   including across the antimeridian), so a query whose k-th candidate is
   nearer than ``r_q`` is final.  The others move to the next, coarser level.
   The last level pairs the remaining queries with all sites of their day.
   Days with few sites are a single cell on the first level (a block would be
   the whole day anyway), and the grid stops early once the open queries times the
   densest day's sites fit a pair budget.

Each distinct query point carries a stored integer id; the join, the windowed
top-k and the packing aggregate are all keyed on it, so the only exchange of a
level is the one that distributes the queries.  Each level's outcome is
written once to a scratch folder under the shared checkpoint directory, which
cuts the lineage and keeps retries cheap; the counts that plan the next step
are gathered during those writes.  The prepared sites (a :class:`SiteIndex`)
can be stored once and searched many times.

Few sites are broadcast and joined to the queries.  With more, queries and
sites are grouped by cell and compared as arrays, so that no pair becomes a row.

Ordering is by distance rounded to 6 decimals, then by site id, so results do
not depend on the last bits of trigonometric functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmiss.functions.geo import EARTH_RADIUS_MILES, haversine_miles, usable_point
from nearmiss.operators.cell_search import nearest_in_cell
from nearmiss.operators.partitioning import session_settings, split_hot_keys, task_count
from nearmiss.sources.workspace import Workspace

# Margin (miles) between the k-th distance and the proof radius, covering
# rounding to 6 decimals and floating-point error in the distance itself.
_MARGIN_MILES = 2e-6

# Pairs that can be compared as arrays in the time that a join takes for one: most
# sites are ruled out for hundreds of queries at once.
_ARRAY_GAIN = 500
# The first level for grouped cells, which cost more than the pairs in them.
_ARRAY_LEVEL = 3


@dataclass
class SearchOptions:
    """Tuning knobs of :func:`nearest_sites`; the defaults suit city-scale data.

    ``target_per_block`` is the number of sites a 3x3 block should hold on an
    average day (times k); ``factor`` the growth of the cell size per level;
    ``max_cell_deg`` the coarsest grid before the whole-day level;
    ``broadcast_rows`` the most site copies that may be broadcast (above it both
    sides are grouped by day and cell, and a cell with many open queries is split
    into shares, at least ``salt``, so that it spreads over several tasks);
    ``queries_per_task`` and ``pairs_per_task`` size partitions and shares;
    ``direct_max_sites`` the most (pruned) sites
    a day may have for its queries to skip the grid and pair with the whole
    day at once, where a block could not be much smaller than the day anyway;
    ``pair_budget`` the most pairs the whole-day level may form for the queries
    still open after a grid level (below it the remaining levels are skipped);
    it and ``pairs_per_task`` are for joined pairs, grouped cells may have more;
    ``rows_per_copy`` the rows at one query point that may share a copy of its
    result when they are joined back.
    """

    target_per_block: float = 4.0
    factor: float = 2.0
    min_cell_deg: float = 1e-4
    max_base_deg: float = 1.0
    max_cell_deg: float = 45.0
    broadcast_rows: int = 500_000
    salt: int = 1
    queries_per_task: int = 100_000
    pairs_per_task: int = 10_000_000
    direct_max_sites: int = 64
    pair_budget: int = 20_000_000
    rows_per_copy: int = 500_000


def _query_key(use_time: bool) -> list[str]:
    return ["day", "qlat", "qlon", *(["qtime"] if use_time else [])]


def _proof_radius(cell_lat: F.Column, cell_lon: F.Column) -> F.Column:
    """Lower bound (miles) on the distance from the query to any site outside
    its 3x3 block: along latitude ``R * cell_lat`` and, to the meridians that
    bound the block, ``R * asin(cos(lat) * sin(w))`` with ``w`` the longitude
    margin, cut at the antimeridian."""
    lat_part = F.lit(EARTH_RADIUS_MILES) * F.radians(cell_lat)
    w = F.least(cell_lon, F.lit(180.0) - F.abs(F.col("qlon")))
    w = F.greatest(F.least(w, F.lit(90.0)), F.lit(0.0))
    lon_part = F.lit(EARTH_RADIUS_MILES) * F.asin(
        F.least(F.lit(1.0), F.abs(F.cos(F.radians(F.col("qlat")))) * F.sin(F.radians(w)))
    )
    return F.least(lat_part, lon_part)


def _day_cells(sites: DataFrame, k: int, opts: SearchOptions) -> DataFrame:
    """Per day: base cell height (degrees of latitude) and longitude stretch.

    The grid is sized so that an average 3x3 block holds about
    ``target_per_block * k`` sites of that day.  One row per day with sites,
    so the table is bounded by the number of calendar days.
    """
    stats = sites.agg(
        F.percentile_approx("slat", [0.05, 0.95], 1000).alias("plat"),
        F.percentile_approx("slon", [0.05, 0.95], 1000).alias("plon"),
        F.avg("slat").alias("mlat"),
    )
    per_day = sites.groupBy("day").agg(F.count(F.lit(1)).alias("n_day"))
    area = F.greatest(F.col("plat")[1] - F.col("plat")[0], F.lit(1e-3)) * F.greatest(
        F.col("plon")[1] - F.col("plon")[0], F.lit(1e-3)
    )
    density = F.col("n_day") / area
    base = F.sqrt(F.lit(opts.target_per_block * k / 9.0) / density)
    stretch = F.lit(1.0) / F.greatest(F.cos(F.radians(F.coalesce(F.col("mlat"), F.lit(0.0)))), F.lit(0.2))
    # ``stats`` is a single row of global figures attached to every day.
    return per_day.crossJoin(F.broadcast(stats)).select(
        "day",
        "n_day",
        F.least(F.greatest(base, F.lit(opts.min_cell_deg)), F.lit(opts.max_base_deg)).alias("base_deg"),
        stretch.alias("stretch"),
    )


def prune_sites(sites: DataFrame, k: int, use_time: bool, payload: list[str]) -> DataFrame:
    """Usable sites, keeping only the k lowest ids at each day and exact point."""
    key = ["day", "slat", "slon", *(["stime"] if use_time else [])]
    usable = sites.where(F.col("day").isNotNull() & usable_point("slat", "slon"))
    if use_time:
        usable = usable.where(F.col("stime").isNotNull())
    w = Window.partitionBy(*key).orderBy("site_id")
    return (
        usable.select(*key, "site_id", *payload)
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= k)
        .drop("_n")
    )


@dataclass
class SiteIndex:
    """Sites prepared for searching: pruned, with each day's grid size.

    Built once by :func:`build_site_index` and stored under the workspace, it
    can serve any number of searches (for example one per streaming
    micro-batch) without preparing the sites again.
    """

    path: str
    k: int
    use_time: bool
    payload: list[str]
    options: SearchOptions
    n_sites: int
    smallest_grid_base: float | None
    densest_day: int | None


def build_site_index(
    sites: DataFrame,
    k: int,
    workspace: Workspace,
    *,
    payload: list[str] = (),
    use_time: bool = False,
    options: SearchOptions | None = None,
    path: str | None = None,
) -> SiteIndex:
    """Prune ``sites`` to k per exact point and attach each day's grid size.

    ``sites`` has ``day, slat, slon, site_id`` (and ``stime``) plus the
    ``payload`` columns.  One write; the counts that plan the search are
    gathered during it.
    """
    opts = options or SearchOptions()
    payload = list(payload)
    path = path or workspace.scratch("sites")
    pruned = prune_sites(sites, k, use_time, payload)
    cells = _day_cells(pruned, k, opts)
    n_sites, smallest_base, densest_day = _write_observed(
        pruned.join(F.broadcast(cells), "day"),
        path,
        F.count(F.lit(1)),
        F.min(F.when(_grid_day(k, opts), F.col("base_deg"))),
        F.max("n_day"),
    )
    return SiteIndex(path, k, use_time, payload, opts, n_sites or 0, smallest_base, densest_day)


def open_site_index(
    spark,
    path: str,
    k: int,
    *,
    payload: list[str] = (),
    use_time: bool = False,
    options: SearchOptions | None = None,
) -> SiteIndex:
    """A site index stored earlier by :func:`build_site_index` at ``path``.

    The planning figures are read back with one small aggregate.
    """
    opts = options or SearchOptions()
    stats = (
        spark.read.parquet(path)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.when(_grid_day(k, opts), F.col("base_deg"))).alias("b"),
            F.max("n_day").alias("d"),
        )
        .first()
    )
    return SiteIndex(path, k, use_time, list(payload), opts, stats["n"] or 0, stats["b"], stats["d"])


def _grid_day(k: int, opts: SearchOptions) -> F.Column:
    """Days dense enough for the grid; the others pair with the whole day."""
    return F.col("n_day") > F.lit(max(opts.direct_max_sites, k - 1))


def search_sites(queries: DataFrame, index: SiteIndex, workspace: Workspace) -> DataFrame:
    """The k nearest indexed sites of each distinct query point of each day.

    ``queries`` has ``day, qlat, qlon`` (and ``qtime`` when the index was
    built with ``use_time``; a site then counts only if ``stime <= qtime``).
    Rows with a null day or a null/NaN coordinate are not searched.

    Returns one row per query point with at least one candidate: the query
    key, ``copies`` (over how many tasks the point's rows should be spread when
    they are joined back) and ``neighbours``, an array of at most k structs sorted by rounded
    distance then site id, each with ``dr`` (distance rounded to 6 decimals),
    ``site_id``, ``distance``, the payload, ``slot`` (1..k) and ``rank``
    (1 + number of candidates strictly nearer after rounding).
    """
    with session_settings(queries.sparkSession, _SEARCH_SETTINGS):
        return _search(queries, index, workspace)


def _search(queries: DataFrame, index: SiteIndex, workspace: Workspace) -> DataFrame:
    opts, k, payload, use_time = index.options, index.k, index.payload, index.use_time
    spark = queries.sparkSession
    key = _query_key(use_time)
    run = workspace.scratch("knn")
    if not index.n_sites:
        return _empty_result(spark, key, payload, spark.read.parquet(index.path))

    q_all = queries.where(F.col("day").isNotNull() & usable_point("qlat", "qlon"))
    if use_time:
        q_all = q_all.where(F.col("qtime").isNotNull())
    # Each distinct query point gets a stored 64-bit ``qid``: windows and
    # aggregates key on it, never on the (float) coordinates.
    copies = F.ceil(F.count(F.lit(1)) / F.lit(opts.rows_per_copy)).cast("int").alias("copies")
    distinct = q_all.groupBy(*key).agg(copies).withColumn("qid", F.monotonically_increasing_id())
    key = [*key, "copies"]
    n_queries = _write_observed(distinct, f"{run}/queries", F.count(F.lit(1)))[0]
    q_all = spark.read.parquet(f"{run}/queries")
    n_parts = task_count(spark, n_queries, opts.queries_per_task)

    # Days with few sites (fewer than k, or no more than ``direct_max_sites``)
    # are a single cell; only dense days are cut by the grid.
    s = spark.read.parquet(index.path).withColumn("whole_day", ~_grid_day(k, opts))
    cell_cols = ["n_day", "base_deg", "stretch", "whole_day"]
    # One row per calendar day that has sites: small by construction.
    days = s.select("day", *cell_cols).dropDuplicates(["day"])
    pending = q_all.join(F.broadcast(days), "day")

    broadcast = index.n_sites * 9 <= opts.broadcast_rows
    level_outputs = []
    smallest_base = index.smallest_grid_base
    # Pairs that the open queries would make with their whole day.
    level, unresolved, open_pairs = 0, n_queries, n_queries * (index.densest_day or 0)
    pair_budget = opts.pair_budget
    if not broadcast:
        level, pair_budget = _ARRAY_LEVEL, pair_budget * _ARRAY_GAIN
        # Sites of other days would only make cells without queries.
        asked = q_all.select("day").distinct()
        s = s.join(F.broadcast(asked), "day", "left_semi")
    while smallest_base is not None and smallest_base * opts.factor**level <= opts.max_cell_deg:
        out_path = f"{run}/level={level}"
        cell_lat = F.col("base_deg") * F.lit(opts.factor**level)
        found = _search_level(pending, s, k, key, payload, cell_lat, broadcast, opts, n_parts, open_pairs)
        is_open = ~F.col("resolved")
        unresolved, open_pairs = _write_observed(
            found, out_path, F.count(F.when(is_open, 1)), F.sum(F.when(is_open, F.col("n_day")))
        )
        n_parts = task_count(spark, unresolved, opts.queries_per_task)
        level_outputs.append(out_path)
        pending = (
            spark.read.parquet(out_path)
            .where(~F.col("resolved"))
            .select("qid", *key)
            .join(F.broadcast(days), "day")
        )
        level += 1
        # Few open queries: pairing them with their whole day is cheaper
        # than another grid level.
        if (open_pairs or 0) <= pair_budget:
            break

    if unresolved or not level_outputs:
        out_path = f"{run}/level=final"
        pairs_per_task = opts.pairs_per_task * (1 if broadcast else _ARRAY_GAIN)
        n_parts = max(n_parts, task_count(spark, open_pairs or 0, pairs_per_task))
        _search_level(pending, s, k, key, payload, None, broadcast, opts, n_parts, open_pairs).write.parquet(out_path)
        level_outputs.append(out_path)

    parts = [spark.read.parquet(p).where(F.col("resolved")).select(*key, "top") for p in level_outputs]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.where(F.size("top") > 0).select(*key, F.col("top").alias("neighbours"))


def nearest_sites(
    queries: DataFrame,
    sites: DataFrame,
    k: int,
    workspace: Workspace,
    *,
    payload: list[str] = (),
    use_time: bool = False,
    options: SearchOptions | None = None,
) -> DataFrame:
    """Build a site index for ``sites`` and search it with ``queries``.

    See :func:`build_site_index` and :func:`search_sites`.  Each query's
    candidate list is packed by an object hash aggregate; its default
    fallback to sorting after 128 groups per task would sort the rows again,
    so the fallback is raised while the search runs (per task the memory is
    bounded by its queries times k).
    """
    with session_settings(queries.sparkSession, _SEARCH_SETTINGS):
        index = build_site_index(sites, k, workspace, payload=payload, use_time=use_time, options=options)
        return _search(queries, index, workspace)


_SEARCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1000000"}


def _write_observed(df: DataFrame, path: str, *metrics: F.Column) -> list:
    """Write ``df`` to Parquet and return ``metrics`` gathered during the write."""
    obs = Observation(f"knn-{uuid.uuid4().hex[:8]}")
    df.observe(obs, *[m.alias(f"m{i}") for i, m in enumerate(metrics)]).write.parquet(path)
    values = obs.get
    return [values.get(f"m{i}") for i in range(len(metrics))]


def _empty_result(spark, key, payload, s: DataFrame) -> DataFrame:
    schema = "day date, qlat double, qlon double" + (", qtime timestamp_ntz" if "qtime" in key else "")
    fields = "dr: double, site_id: bigint, distance: double"
    for p in payload:
        fields += f", {p}: {dict(s.dtypes)[p]}"
    fields += ", slot: int, rank: int"
    return spark.createDataFrame([], schema + f", copies int, neighbours array<struct<{fields}>>")


def _search_level(
    pending: DataFrame,
    sites: DataFrame,
    k: int,
    key: list[str],
    payload: list[str],
    cell_lat: F.Column | None,
    broadcast: bool,
    opts: SearchOptions,
    n_parts: int,
    open_pairs: int,
) -> DataFrame:
    """Pair pending queries with the sites of their 3x3 block, keep the k best
    per query and decide which queries are final.  Queries of a ``whole_day``,
    or all without ``cell_lat``, meet every site of their day."""
    use_time = "qtime" in key
    if cell_lat is None:
        pending, sites = (df.withColumn("whole_day", F.lit(True)) for df in (pending, sites))
        cell_lat = F.lit(1.0)
    whole, first = F.col("whole_day"), F.lit(0).cast("long")
    cl = cell_lat
    cw = cell_lat * F.col("stretch")
    q = pending.withColumns(
        {
            "cy": F.when(whole, first).otherwise(F.floor(F.col("qlat") / cl)),
            "cx": F.when(whole, first).otherwise(F.floor(F.col("qlon") / cw)),
            "r_q": F.when(whole, F.lit(float("inf"))).otherwise(_proof_radius(cl, cw)),
        }
    )
    offsets = F.when(whole, F.array(F.lit(0))).otherwise(F.array(*[F.lit(d) for d in (-1, 0, 1)]))
    sx = (
        sites.withColumn("dy", F.explode(offsets))
        .withColumn("dx", F.explode(offsets))
        .withColumns(
            {
                "cy": F.when(whole, first).otherwise(F.floor(F.col("slat") / cl) + F.col("dy")),
                "cx": F.when(whole, first).otherwise(F.floor(F.col("slon") / cw) + F.col("dx")),
            }
        )
    )
    site_cols = ["slat", "slon", "site_id", *(["stime"] if use_time else []), *payload]
    sx = sx.select("day", "cy", "cx", *site_cols)
    q = q.select("qid", *key, "n_day", "cy", "cx", "r_q")

    cell = ["day", "cy", "cx"]
    if not broadcast:
        top = _search_cells(q, sx, cell, k, key, payload, opts, n_parts, open_pairs)
        return _with_proof(top, k, key)
    # Partition the queries by their id, so the per-query window and
    # aggregate below reuse that partitioning and no pair is shuffled.
    q, sx = q.repartition(n_parts, "qid"), F.broadcast(sx)
    q = q.alias("q")
    sx = sx.alias("s")
    cond = [F.col(f"q.{c}") == F.col(f"s.{c}") for c in cell]
    if use_time:
        cond.append(F.col("s.stime") <= F.col("q.qtime"))
    # Only sites nearer than the proof radius can make a query final. The others
    # are dropped while joining, before anything is sorted.
    dist = haversine_miles(F.col("qlat"), F.col("qlon"), F.col("slat"), F.col("slon"))
    cond.append((F.col("r_q") == F.lit(float("inf"))) | (dist <= F.col("r_q")))
    joined = q.join(sx, cond, "left").select("q.*", *[F.col(f"s.{c}") for c in site_cols])

    # Per query point: a window keeps the k nearest candidates (Spark applies
    # the limit per partition while sorting, as a WindowGroupLimit), then an
    # aggregate packs those at most k rows into a sorted list.  Both are keyed
    # on integer columns that the join's partitioning already clusters, so no
    # pair is shuffled.
    part = [*cell, "qid"]
    order = Window.partitionBy(*part).orderBy(F.col("dr").asc_nulls_last(), F.col("site_id").asc_nulls_last())
    by_distance = Window.partitionBy(*part).orderBy(F.col("dr").asc_nulls_last())
    # ``slot`` is the position by (distance, id); ``rank`` is 1 + the number of
    # candidates strictly nearer.  Every strictly nearer candidate of a kept row
    # is kept too, so ranking the kept rows is exact, and the rows are already
    # sorted for it.
    entry = F.struct(
        F.col("dr"),
        F.col("site_id"),
        F.col("distance"),
        *[F.col(c) for c in payload],
        F.col("_n").cast("int").alias("slot"),
        F.col("_rank").cast("int").alias("rank"),
    )
    top = (
        joined.withColumn("distance", dist)
        .withColumn("dr", F.round("distance", 6))
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= k)
        .withColumn("_rank", F.rank().over(by_distance))
        .groupBy(*part)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("site_id").isNotNull(), entry))).alias("top"),
            *[F.max(c).alias(c) for c in [*key[1:], "n_day", "r_q"]],
        )
    )
    return _with_proof(top, k, key)


def _with_proof(top: DataFrame, k: int, key: list[str]) -> DataFrame:
    """Say which queries are final: all k are nearer than any site outside the block can be."""
    kth = F.try_element_at(F.col("top"), F.lit(k))["dr"]
    proven = (F.size("top") >= k) & (kth + F.lit(_MARGIN_MILES) < F.col("r_q") * F.lit(1.0 - 1e-9))
    resolved = (F.col("r_q") == F.lit(float("inf"))) | proven
    return top.select("qid", *key, "n_day", resolved.alias("resolved"), "top")


def _search_cells(
    q: DataFrame,
    sx: DataFrame,
    cell: list[str],
    k: int,
    key: list[str],
    payload: list[str],
    opts: SearchOptions,
    n_parts: int,
    open_pairs: int,
) -> DataFrame:
    """Group queries and site copies by cell and find each query's k nearest as ``top``.

    No pair becomes a row. A cell is split by query point if it has many queries
    or could make many pairs with the sites of its day.
    """
    pairs_per_task = opts.pairs_per_task * _ARRAY_GAIN
    if open_pairs > pairs_per_task or opts.salt > 1:
        # A query counts for so many pairs at least that no share has too many queries.
        least = pairs_per_task // opts.queries_per_task
        q = q.withColumn("_pairs", F.greatest(F.col("n_day"), F.lit(least)))
        q, sx, cell = split_hot_keys(q, sx, cell, "qid", pairs_per_task, "_pairs", opts.salt)
    # With fewer partitions than Spark's setting, grouping would shuffle again.
    n_parts = max(n_parts, int(q.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    columns = ["qid", *key, "n_day", "r_q"]
    entry = T.StructType(
        [
            T.StructField("dr", T.DoubleType()),
            sx.schema["site_id"],
            T.StructField("distance", T.DoubleType()),
            *(sx.schema[c] for c in payload),
            T.StructField("slot", T.IntegerType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )
    schema = T.StructType([*(q.schema[c] for c in columns), T.StructField("top", T.ArrayType(entry))])
    queries, sites = (df.repartition(n_parts, *cell).groupBy(*cell) for df in (q, sx))
    return queries.cogroup(sites).applyInArrow(nearest_in_cell(k, payload, "qtime" in key, columns), schema)
