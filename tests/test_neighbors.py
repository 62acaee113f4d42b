import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nearmiss.functions.temporal import parse_month_day_year
from nearmiss.operators import neighbors as N
from nearmiss.operators.knn import SearchOptions

TRIP_SCHEMA = (
    "trip_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, trip_distance double"
)
ACC_SCHEMA = (
    "accident_id long, date string, time string, latitude double, longitude double, "
    "number_of_persons_injured int, number_of_persons_killed int"
)


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def _accidents(spark, rows):
    df = spark.createDataFrame(rows, ACC_SCHEMA)
    return df.withColumn("accident_timestamp", parse_month_day_year("date"))


@pytest.fixture()
def hand_case(spark):
    """Four trips and seven accidents covering ties, empty days, missing points and bad dates."""
    t = dt.datetime.fromisoformat
    trips = _trips(
        spark,
        [
            (1, t("2016-01-03 10:00:00"), t("2016-01-03 10:30:00"), -74.0, 40.0, -74.0, 40.0, 1.0),
            (2, t("2016-01-04 10:00:00"), t("2016-01-04 10:30:00"), -74.0, 40.0, -74.0, 40.0, 1.0),
            (3, t("2016-01-03 11:00:00"), t("2016-01-03 11:30:00"), -74.0, None, -74.0, 40.0, 1.0),
            (4, t("2016-01-05 23:59:59"), t("2016-01-06 00:30:00"), -74.0, 40.0, -74.0, 40.0, 1.0),
        ],
    )
    accidents = _accidents(
        spark,
        [
            (10, "01/03/2016", "9:05", 40.01, -74.0, 1, 0),
            (11, "01/03/2016", "23:30", 40.01, -74.0, 2, 1),
            (12, "01/03/2016", "8:00", 40.02, -74.0, 0, 0),
            (13, "01/03/2016", "8:00", 40.05, -74.0, 3, 0),
            (14, "01/03/2016", "8:00", None, -74.0, 9, 9),
            (15, "1/5/2016", "0:00", 40.1, -74.0, None, 0),
            (16, "junk", "8:00", 40.0, -74.0, 9, 9),
        ],
    )
    return trips, accidents


def _slots(row, prefix, measure, k=3):
    return [row[f"{prefix}_{i}"] if measure is None else row[f"{measure}_{i}"] for i in range(1, k + 1)]


def test_hand_written_neighbours(hand_case, workspace):
    trips, accidents = hand_case
    out = {r.trip_id: r for r in N.nearest_accident_features(trips, accidents, workspace, k=3).collect()}

    def d(r):
        return [None if v is None else round(v, 6) for v in _slots(r, "pickup_to_accident", None)]

    assert d(out[1]) == [0.690976, 0.690976, 1.381952]
    assert _slots(out[1], None, "number_of_persons_injured") == [1, 2, 0]
    assert _slots(out[1], None, "number_of_persons_killed") == [0, 1, 0]
    assert d(out[2]) == [None, None, None]
    assert d(out[3]) == [None, None, None]
    assert d(out[4]) == [6.909759, None, None]
    assert _slots(out[4], None, "number_of_persons_injured") == [None, None, None]
    assert _slots(out[4], None, "number_of_persons_killed") == [0, None, None]


def test_hand_written_shared_ranks(hand_case, workspace):
    trips, accidents = hand_case
    out = {r.trip_id: r for r in N.nearest_accident_features(trips, accidents, workspace, k=3, ties=True).collect()}
    d = [None if v is None else round(v, 6) for v in _slots(out[1], "pickup_to_accident", None)]
    assert d == [0.690976, None, 1.381952]
    assert _slots(out[1], None, "number_of_persons_injured") == [1, None, 0]
    assert _slots(out[1], None, "number_of_persons_killed") == [0, None, 0]


def test_before_pickup_excludes_later_accidents(hand_case, workspace):
    trips, accidents = hand_case
    out = {r.trip_id: r for r in N.nearest_accident_features(trips, accidents, workspace, k=3, before_event=True).collect()}
    # Accident 11 happens at 23:30, after trip 1's pickup at 10:00.
    assert [round(v, 6) for v in _slots(out[1], "pickup_to_accident", None)] == [0.690976, 1.381952, 3.454879]
    assert _slots(out[1], None, "number_of_persons_injured") == [1, 0, 3]
    # Accident 15 happens at midnight, before trip 4's pickup at 23:59:59.
    assert round(out[4]["pickup_to_accident_1"], 6) == 6.909759


def _random_case(spark, seed, n_trips=400, n_acc=160):
    rnd = random.Random(seed)
    days = [dt.datetime(2016, 3, d) for d in (1, 2, 3)]
    spots = [(40.7, -74.0), (89.95, 20.0), (-89.9, -100.0), (0.0, 179.99), (0.0, -179.98), (10.0, 0.0)]

    def point():
        r = rnd.random()
        if r < 0.3:
            lat, lon = rnd.choice(spots)
            return lat + rnd.choice([0.0, 0.001, -0.002]), lon
        if r < 0.35:
            return None, rnd.uniform(-180, 180)
        return rnd.uniform(-90, 90) if rnd.random() < 0.2 else rnd.uniform(40.5, 40.9), rnd.uniform(-74.3, -73.7)

    trips = []
    for i in range(n_trips):
        lat, lon = point()
        day = rnd.choice(days)
        start = day + dt.timedelta(seconds=rnd.randrange(86400))
        trips.append((i, start, start + dt.timedelta(minutes=10), lon, lat, lon, lat, 1.0))
    accs = []
    for j in range(n_acc):
        lat, lon = point()
        day = rnd.choice(days + [dt.datetime(2016, 3, 4)])
        accs.append((1000 + j, day.strftime("%m/%d/%Y"), f"{rnd.randrange(24)}:{rnd.randrange(60):02d}", lat, lon, rnd.randrange(3), rnd.randrange(2)))
    # Several accidents at one exact point make distance ties and exercise pruning.
    for j in range(12):
        accs.append((5000 + j, "03/01/2016", "8:00", 40.75, -73.99, 1, 0))
    return _trips(spark, trips), _accidents(spark, accs)


def _brute_force(trips, accidents, k, ties):
    ranked = N.ranked_pairs(trips, accidents, ties=ties)
    return {(r.trip_id, r.rank, r.accident_id): r.pickup_to_accident for r in ranked.collect()}


@pytest.mark.parametrize(
    "options",
    [
        SearchOptions(),
        SearchOptions(direct_max_sites=0, pair_budget=0),
        SearchOptions(target_per_block=0.05, factor=3.0, min_cell_deg=1e-3, max_base_deg=1e-3, direct_max_sites=0, pair_budget=0),
        SearchOptions(target_per_block=0.2, factor=4.0, broadcast_rows=0, salt=3, direct_max_sites=0, pair_budget=0),
    ],
)
def test_grid_search_equals_brute_force(spark, workspace, options):
    trips, accidents = _random_case(spark, seed=7)
    k = 5
    got = N.nearest_accident_features(trips, accidents, workspace, k=k, with_ids=True, options=options).collect()
    pairs = N.ranked_pairs(trips, accidents).where(F.col("rank") <= k).collect()
    want = {}
    for r in pairs:
        want.setdefault(r.trip_id, {})[r.rank] = (r.accident_id, round(r.pickup_to_accident, 6))
    assert len(got) == trips.count()
    for row in got:
        slots = {
            i: (row[f"accident_id_{i}"], round(row[f"pickup_to_accident_{i}"], 6))
            for i in range(1, k + 1)
            if row[f"accident_id_{i}"] is not None
        }
        assert slots == want.get(row.trip_id, {}), row.trip_id
        dists = [row[f"pickup_to_accident_{i}"] for i in range(1, k + 1) if row[f"pickup_to_accident_{i}"] is not None]
        assert dists == sorted(dists)


def test_shared_ranks_equal_brute_force(spark, workspace):
    trips, accidents = _random_case(spark, seed=11)
    k = 5
    grid = SearchOptions(direct_max_sites=0, target_per_block=0.5, pair_budget=0)
    feats = N.nearest_accident_features(trips, accidents, workspace, k=k, ties=True, options=grid)
    got = {r.trip_id: r for r in feats.collect()}
    ranked = N.nearest_pairs_with_ties(trips, accidents, k).collect()
    first = {}
    for r in sorted(ranked, key=lambda r: r.accident_id):
        first.setdefault((r.trip_id, r.rank), r)
    for tid, row in got.items():
        for i in range(1, k + 1):
            exp = first.get((tid, i))
            val = row[f"pickup_to_accident_{i}"]
            assert (exp is None and val is None) or round(val, 6) == round(exp.pickup_to_accident, 6)


def test_a_tie_across_the_last_rank_is_kept_whole(spark):
    trips, accidents = _random_case(spark, seed=12)
    # Seven more reports of each accident's place.
    accidents = accidents.withColumn("accident_id", F.expr("explode(transform(sequence(0, 7), i -> accident_id + 100000 * i))"))
    ranked, searched = (N.nearest_pairs_with_ties(trips, accidents, pair_budget=b).collect() for b in (10**9, 0))
    rows = [sorted((r.trip_id, r["rank"], r.accident_id, round(r.pickup_to_accident, 6)) for r in found) for found in (ranked, searched)]
    assert rows[0] == rows[1]
    assert max(Counter(r[0] for r in rows[0]).values()) >= 8


def test_same_day_pairs_keep_unmatched_trips(hand_case):
    trips, accidents = hand_case
    rows = N.same_day_pairs(trips, accidents).collect()
    per_trip = {}
    for r in rows:
        per_trip.setdefault(r.trip_id, []).append(r.accident_id)
    # Trip 1 and 3 share day 2016-01-03 with four located accidents; trip 2 has none.
    assert sorted(per_trip[1]) == [10, 11, 12, 13]
    assert sorted(per_trip[3]) == [10, 11, 12, 13]
    assert per_trip[2] == [None]
    assert per_trip[4] == [15]


def test_neighbour_counts_cover_all_levels(hand_case, workspace):
    trips, accidents = hand_case
    feats = N.nearest_accident_features(trips, accidents, workspace)
    counts = {r.neighbours: r.trips for r in N.neighbour_counts(feats).collect()}
    assert counts == {0: 2, 1: 1, 2: 0, 3: 0, 4: 1, 5: 0}


def test_accidents_within_radius(hand_case):
    trips, accidents = hand_case
    out = {r.trip_id: r for r in N.accidents_within_radius(trips, accidents, radius=2.0).collect()}
    assert (out[1].accidents_within_r, out[1].injured_within_r, out[1].killed_within_r) == (3, 3, 1)
    assert (out[2].accidents_within_r, out[2].injured_within_r) == (0, 0)
    assert out[3].accidents_within_r is None
    assert out[4].accidents_within_r == 0


def test_time_filtered_search_same_through_grid_and_whole_day(spark, workspace):
    trips, accidents = _random_case(spark, seed=5)
    grid = SearchOptions(direct_max_sites=0, target_per_block=0.5, factor=3.0, pair_budget=0)
    whole_day = SearchOptions(direct_max_sites=10**9)
    a = N.nearest_accident_features(trips, accidents, workspace, before_event=True, with_ids=True, options=grid)
    b = N.nearest_accident_features(trips, accidents, workspace, before_event=True, with_ids=True, options=whole_day)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_time_filtered_search_same_through_grouped_cells(spark, workspace):
    trips, accidents = _random_case(spark, seed=6)
    joined, grouped = (
        N.nearest_accident_features(
            trips, accidents, workspace, before_event=True, with_ids=True, options=SearchOptions(broadcast_rows=rows, direct_max_sites=20)
        ).collect()
        for rows in (500_000, 0)
    )

    def rounded(rows):
        return sorted((r.trip_id, *(round(v, 6) if isinstance(v, float) else v for c, v in r.asDict().items() if "_accident_" in c or "accident_id" in c)) for r in rows)

    assert str(rounded(joined)) == str(rounded(grouped))


def test_radius_counts_equal_brute_force(spark):
    trips, accidents = _random_case(spark, seed=13)
    for radius in (2.0, 150.0):
        got = {r.trip_id: r for r in N.accidents_within_radius(trips, accidents, radius=radius).collect()}
        pairs = N.pair_distances(trips, accidents).where(F.col("pickup_to_accident").isNotNull()).collect()
        located = {r.accident_id: r for r in N.located_accidents(accidents).collect()}
        want = {}
        for p in pairs:
            if round(p.pickup_to_accident, 6) <= radius:
                n, inj, kil = want.get(p.trip_id, (0, 0, 0))
                a = located[p.accident_id]
                want[p.trip_id] = (n + 1, inj + (a.number_of_persons_injured or 0), kil + (a.number_of_persons_killed or 0))
        for tid, row in got.items():
            if row.accidents_within_r is None:
                continue
            assert (row.accidents_within_r, row.injured_within_r, row.killed_within_r) == want.get(tid, (0, 0, 0)), tid


def test_pivot_by_rank_fixed_numeric_slots(spark):
    rows = spark.createDataFrame(
        [(1, 1, 10, 0.5), (1, 1, 9, 0.7), (1, 3, 11, 1.0), (1, 12, 12, 9.0), (2, 2, 5, 2.0)],
        "trip_id long, rank int, accident_id long, d double",
    )
    out = {r.trip_id: r for r in N.pivot_by_rank(rows, "trip_id", ["d"], k=3, order_col="accident_id").collect()}
    assert [c for c in N.pivot_by_rank(rows, "trip_id", ["d"], k=3).columns] == ["trip_id", "d_1", "d_2", "d_3"]
    assert (out[1].d_1, out[1].d_2, out[1].d_3) == (0.7, None, 1.0)
    assert (out[2].d_1, out[2].d_2, out[2].d_3) == (None, 2.0, None)


def test_feature_coverage_by_month(spark):
    from nearmiss.operators.summary import feature_coverage

    rows = [
        (1, dt.datetime(2016, 1, 3), 1.0, 2.0, 3.0, 4.0, 5.0),
        (2, dt.datetime(2016, 1, 9), None, None, None, None, None),
        (3, dt.datetime(2016, 1, 20), 3.0, None, None, None, None),
        (4, dt.datetime(2016, 2, 1), 0.5, 1.0, 1.0, 2.0, 2.5),
        (5, None, 9.0, 9.0, 9.0, 9.0, 9.0),
    ]
    schema = "trip_id long, pickup_datetime timestamp_ntz, " + ", ".join(f"pickup_to_accident_{i} double" for i in range(1, 6))
    out = {r.month: r for r in feature_coverage(spark.createDataFrame(rows, schema)).collect()}
    jan, feb = out[dt.date(2016, 1, 1)], out[dt.date(2016, 2, 1)]
    assert (jan.trips, jan.full_neighbours, jan.no_neighbours, jan.mean_nearest_miles) == (3, 1, 1, 2.0)
    assert (feb.trips, feb.full_neighbours, feb.no_neighbours, feb.mean_nearest_miles) == (1, 1, 0, 0.5)
    assert len(out) == 2


def test_salted_pair_join_equals_broadcast(spark):
    trips, accidents = _random_case(spark, seed=17)
    a = N.ranked_pairs(trips, accidents, ties=True, max_rank=5)
    b = N.ranked_pairs(trips, accidents, ties=True, max_rank=5, broadcast_rows=0)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    c = N.same_day_pairs(trips, accidents, broadcast_rows=0)
    d = N.same_day_pairs(trips, accidents)
    assert c.count() == d.count() and c.exceptAll(d).count() == 0


def test_radius_counts_same_through_shuffle(spark):
    trips, accidents = _random_case(spark, seed=19)
    a = N.accidents_within_radius(trips, accidents, radius=5.0)
    b = N.accidents_within_radius(trips, accidents, radius=5.0, broadcast_rows=0, salt=3)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_busy_points_are_spread_without_changing_results(spark, workspace):
    trips, accidents = _random_case(spark, seed=23)
    stand = trips.limit(1)
    more = spark.range(10_000, 10_040).withColumnRenamed("id", "trip_id")
    trips = trips.unionByName(stand.drop("trip_id").crossJoin(more))
    one = N.nearest_accident_features(trips, accidents, workspace, with_ids=True)
    spread = N.nearest_accident_features(
        trips, accidents, workspace, with_ids=True, options=SearchOptions(rows_per_copy=1)
    )
    assert one.count() == spread.count() == trips.count()
    assert one.exceptAll(spread).count() == 0


def test_stored_index_gives_same_features(spark, tiny, workspace):
    from nearmiss.plans import queries as Q
    from nearmiss.plans.tables import Sources

    s = Sources(spark, tiny)
    fresh = N.nearest_accident_features(s.trips(), s.accidents(), workspace, before_event=True)
    stored = Q.nearest_accidents_before_pickup(spark, tiny)
    again = Q.nearest_accidents_before_pickup(spark, tiny)
    assert fresh.count() == stored.count() == again.count()
    assert fresh.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0
