"""Plain-SQL statements of what several jobs return, for checking them.

Each constant is a DuckDB query over the raw feeds registered as views under
their table names (``yellow_trips``, ``green_trips``, ``collisions``,
``feed_layouts``).  They spell out the result by brute force (every same-day
pair is scored), which is fine for small test folders and is exactly what the
Spark jobs must agree with.  Trip ids match those of feeds that Spark reads as
one partition each: the feed's number above bit 33, the row's position below.
"""

from __future__ import annotations

TRIPS = """
trips AS (
  SELECT (0::BIGINT << 33) + (row_number() OVER () - 1) AS trip_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trip_distance
  FROM yellow_trips
  UNION ALL
  SELECT (1::BIGINT << 33) + (row_number() OVER () - 1) AS trip_id,
         lpep_pickup_datetime, lpep_dropoff_datetime,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trip_distance
  FROM green_trips
)"""

ACCIDENTS = """
accidents AS (
  SELECT unique_key AS accident_id, date, time, latitude, longitude,
         CASE WHEN number_of_persons_injured = round(number_of_persons_injured)
              THEN CAST(number_of_persons_injured AS INTEGER) END AS number_of_persons_injured,
         CASE WHEN number_of_persons_killed = round(number_of_persons_killed)
              THEN CAST(number_of_persons_killed AS INTEGER) END AS number_of_persons_killed,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(date, '%m/%d/%Y') END AS accident_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY unique_key) AS copy_no FROM collisions)
  WHERE copy_no = 1
),
located AS (
  SELECT accident_id, accident_timestamp, latitude, longitude,
         number_of_persons_injured, number_of_persons_killed
  FROM accidents
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND accident_timestamp IS NOT NULL
)"""


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"2 * 3959.0 * asin(sqrt(least(1.0, {h})))"


def _slots(prefix: str, k: int = 5, ties: bool = False) -> str:
    cond = "rnk = {i} AND rn = rnk" if ties else "rn = {i}"
    cols = [f"max(CASE WHEN {cond.format(i=i)} THEN d END) AS {prefix}_{i}" for i in range(1, k + 1)]
    for m in ("number_of_persons_killed", "number_of_persons_injured"):
        cols += [f"max(CASE WHEN {cond.format(i=i)} THEN {m} END) AS {m}_{i}" for i in range(1, k + 1)]
    return ",\n         ".join(cols)


def _slot_names(prefix: str, k: int = 5) -> str:
    names = [f"{prefix}_{i}" for i in range(1, k + 1)]
    for m in ("number_of_persons_killed", "number_of_persons_injured"):
        names += [f"{m}_{i}" for i in range(1, k + 1)]
    return ", ".join(f"n.{c}" for c in names)


TRIP_COLUMNS_SQL = (
    "t.trip_id, t.pickup_datetime, t.dropoff_datetime, t.pickup_longitude, t.pickup_latitude, "
    "t.dropoff_longitude, t.dropoff_latitude, t.trip_distance"
)


MOMENT = (
    "a.accident_timestamp + to_minutes(CAST(split_part(a.time, ':', 1) AS INTEGER) * 60"
    " + CAST(split_part(a.time, ':', 2) AS INTEGER))"
)


def nearest_features_sql(end: str = "pickup", ties: bool = False, before: bool = False, with_ids: bool = False) -> str:
    """Brute-force k = 5 nearest same-day accidents per trip, pivoted."""
    prefix = f"{end}_to_accident"
    d = haversine(f"t.{end}_latitude", f"t.{end}_longitude", "a.latitude", "a.longitude")
    timing = ""
    if before:
        timing = (
            "\n    AND regexp_full_match(a.time, '([01]?[0-9]|2[0-3]):([0-5][0-9])')"
            f"\n    AND {MOMENT} <= t.pickup_datetime"
        )
    located = "accidents" if before else "located"
    return f"""
WITH {TRIPS}, {ACCIDENTS},
pairs AS (
  SELECT t.trip_id, a.accident_id, a.number_of_persons_killed, a.number_of_persons_injured, {d} AS d
  FROM trips t JOIN {located} a
    ON CAST(t.{end}_datetime AS DATE) = CAST(a.accident_timestamp AS DATE)
  WHERE t.{end}_latitude IS NOT NULL AND t.{end}_longitude IS NOT NULL
    AND NOT isnan(t.{end}_latitude) AND NOT isnan(t.{end}_longitude)
    AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND NOT isnan(a.latitude) AND NOT isnan(a.longitude)
    AND a.accident_timestamp IS NOT NULL{timing}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY round(d, 6), accident_id) AS rn,
            rank() OVER (PARTITION BY trip_id ORDER BY round(d, 6)) AS rnk
  FROM pairs
),
wide AS (
  SELECT trip_id,{_id_slots() if with_ids else ""}
         {_slots(prefix, ties=ties)}
  FROM ranked WHERE rn <= 5 GROUP BY trip_id
)
SELECT {TRIP_COLUMNS_SQL}, {_id_names() if with_ids else ""}{_slot_names(prefix)}
FROM trips t LEFT JOIN wide n ON t.trip_id = n.trip_id
"""


def _id_slots(k: int = 5) -> str:
    return "".join(f"\n         max(CASE WHEN rn = {i} THEN accident_id END) AS accident_id_{i}," for i in range(1, k + 1))


def _id_names(k: int = 5) -> str:
    return "".join(f"n.accident_id_{i}, " for i in range(1, k + 1))


NEAREST_ACCIDENT_FEATURES = nearest_features_sql()
NEAREST_ACCIDENT_FEATURES_RANK_TIES = nearest_features_sql(ties=True)
NEAREST_ACCIDENTS_DROPOFF = nearest_features_sql(end="dropoff")
NEAREST_ACCIDENTS_BEFORE_PICKUP = nearest_features_sql(before=True)
APPROX_NEAREST_ACCIDENT_FEATURES = nearest_features_sql(with_ids=True)

LOAD_TRIP_FEEDS = f"WITH {TRIPS} SELECT * FROM trips"

LOAD_COLLISIONS = f"""WITH {ACCIDENTS}
SELECT accident_id, date, time, latitude, longitude, number_of_persons_injured,
       number_of_persons_killed, accident_timestamp
FROM accidents"""

LOCATED_ACCIDENTS = f"WITH {ACCIDENTS} SELECT * FROM located"

DAILY_TRIP_VOLUME = f"""WITH {TRIPS}
SELECT CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) AS window_start, count(DISTINCT trip_id) AS count_distinct
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1"""

DAILY_ACCIDENT_VOLUME = f"""WITH {ACCIDENTS}
SELECT CAST(CAST(accident_timestamp AS DATE) AS TIMESTAMP) AS window_start, count(DISTINCT accident_id) AS count_distinct
FROM accidents WHERE accident_timestamp IS NOT NULL GROUP BY 1"""

CALENDAR_FEATURES = f"""WITH {TRIPS}
SELECT t.*,
  CAST(isodow(pickup_datetime) AS INTEGER) AS pickup_datetime_day_of_week,
  CAST(hour(pickup_datetime) AS INTEGER) AS pickup_datetime_hour_of_day,
  CAST(month(pickup_datetime) AS INTEGER) AS pickup_datetime_month_of_year,
  CAST(isodow(dropoff_datetime) AS INTEGER) AS dropoff_datetime_day_of_week,
  CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_datetime_hour_of_day,
  CAST(month(dropoff_datetime) AS INTEGER) AS dropoff_datetime_month_of_year
FROM trips t"""

TRIP_DURATION = f"""WITH {TRIPS}
SELECT t.*, CAST(floor(epoch(dropoff_datetime)) AS BIGINT) - CAST(floor(epoch(pickup_datetime)) AS BIGINT) AS label
FROM trips t"""

HAVERSINE_MILES = f"""WITH {TRIPS}
SELECT t.*, CASE WHEN NOT (isnan(pickup_latitude) OR isnan(pickup_longitude) OR isnan(dropoff_latitude) OR isnan(dropoff_longitude))
  THEN {haversine('pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude')} END AS great_circle_miles
FROM trips t"""

ROW_COUNT = """
SELECT 'yellow_trips' AS table_name, count(*) AS rows FROM yellow_trips
UNION ALL SELECT 'green_trips', count(*) FROM green_trips
UNION ALL SELECT 'collisions', count(*) FROM collisions"""

DAILY_PAIR_FANOUT = f"""WITH {TRIPS}, {ACCIDENTS},
t AS (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS trips FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(accident_timestamp AS DATE) AS day, count(*) AS located_accidents FROM located GROUP BY 1)
SELECT coalesce(t.day, a.day) AS day, coalesce(trips, 0) AS trips, coalesce(located_accidents, 0) AS located_accidents,
       coalesce(trips, 0) * coalesce(located_accidents, 0) AS pairs
FROM t FULL OUTER JOIN a ON t.day = a.day"""

TRIP_NEIGHBOUR_COUNTS = f"""WITH f AS ({NEAREST_ACCIDENT_FEATURES}),
c AS (SELECT (CASE WHEN pickup_to_accident_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN pickup_to_accident_2 IS NULL THEN 0 ELSE 1 END
  + CASE WHEN pickup_to_accident_3 IS NULL THEN 0 ELSE 1 END + CASE WHEN pickup_to_accident_4 IS NULL THEN 0 ELSE 1 END
  + CASE WHEN pickup_to_accident_5 IS NULL THEN 0 ELSE 1 END) AS neighbours FROM f)
SELECT CAST(g.n AS INTEGER) AS neighbours, count(c.neighbours) AS trips
FROM range(0, 6) g(n) LEFT JOIN c ON c.neighbours = g.n GROUP BY g.n"""

PARSE_ACCIDENT_DATE = """
SELECT DISTINCT date AS date_text,
  CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y') END AS accident_timestamp
FROM collisions WHERE date IS NOT NULL"""

BAD_COLLISION_DATES = f"""WITH {ACCIDENTS}
SELECT accident_id, date, CASE WHEN date IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM accidents WHERE accident_timestamp IS NULL"""

UNION_FEEDS = """
SELECT VendorID AS vendorid, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
  passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID AS ratecodeid, store_and_fwd_flag,
  dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, source_file
FROM yellow_trips
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude,
  pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount,
  extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, source_file
FROM green_trips"""


def _pairs_sql(end: str = "pickup") -> str:
    d = haversine(f"t.{end}_latitude", f"t.{end}_longitude", "a.latitude", "a.longitude")
    return f"""
WITH {TRIPS}, {ACCIDENTS},
pairs AS (
  SELECT t.trip_id, t.pickup_datetime, t.pickup_latitude, t.pickup_longitude, a.accident_id,
         CASE WHEN NOT (isnan(t.pickup_latitude) OR isnan(t.pickup_longitude)) THEN {d} END AS pickup_to_accident
  FROM trips t JOIN located a ON CAST(t.pickup_datetime AS DATE) = CAST(a.accident_timestamp AS DATE)
)"""


SAME_DAY_JOIN = f"""
WITH {TRIPS}, {ACCIDENTS}
SELECT {TRIP_COLUMNS_SQL}, a.accident_id, a.accident_timestamp, a.latitude, a.longitude,
       a.number_of_persons_injured, a.number_of_persons_killed
FROM trips t LEFT JOIN located a ON CAST(t.pickup_datetime AS DATE) = CAST(a.accident_timestamp AS DATE)"""

PAIR_DISTANCE = _pairs_sql() + "\nSELECT * FROM pairs"

DISTANCE_RANK = _pairs_sql() + """
SELECT *, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY round(pickup_to_accident, 6), accident_id) AS INTEGER) AS rank
FROM pairs WHERE pickup_to_accident IS NOT NULL"""

NEAREST_TOPK = f"SELECT * FROM ({DISTANCE_RANK}) WHERE rank <= 5"

NEAREST_TOPK_TIES = _pairs_sql() + """
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY trip_id ORDER BY round(pickup_to_accident, 6)) AS INTEGER) AS rank
  FROM pairs WHERE pickup_to_accident IS NOT NULL
) WHERE rank <= 5"""

RANK_PIVOT = f"""
SELECT trip_id, {", ".join(
    [f"pickup_to_accident_{i}" for i in range(1, 6)]
    + [f"number_of_persons_killed_{i}" for i in range(1, 6)]
    + [f"number_of_persons_injured_{i}" for i in range(1, 6)]
)}
FROM ({NEAREST_ACCIDENT_FEATURES_RANK_TIES}) WHERE pickup_to_accident_1 IS NOT NULL"""

ACCIDENTS_WITHIN_RADIUS = f"""
WITH {TRIPS}, {ACCIDENTS},
near AS (
  SELECT t.trip_id, count(*) AS n, sum(a.number_of_persons_injured) AS inj, sum(a.number_of_persons_killed) AS kil
  FROM trips t JOIN located a ON CAST(t.pickup_datetime AS DATE) = CAST(a.accident_timestamp AS DATE)
  WHERE round({haversine("t.pickup_latitude", "t.pickup_longitude", "a.latitude", "a.longitude")}, 6) <= 2.0
  GROUP BY t.trip_id
)
SELECT {TRIP_COLUMNS_SQL},
  CASE WHEN t.pickup_latitude IS NOT NULL AND t.pickup_longitude IS NOT NULL AND NOT isnan(t.pickup_latitude)
       AND NOT isnan(t.pickup_longitude) THEN coalesce(n.n, 0) END AS accidents_within_r,
  CASE WHEN t.pickup_latitude IS NOT NULL AND t.pickup_longitude IS NOT NULL AND NOT isnan(t.pickup_latitude)
       AND NOT isnan(t.pickup_longitude) THEN coalesce(n.inj, 0) END AS injured_within_r,
  CASE WHEN t.pickup_latitude IS NOT NULL AND t.pickup_longitude IS NOT NULL AND NOT isnan(t.pickup_latitude)
       AND NOT isnan(t.pickup_longitude) THEN coalesce(n.kil, 0) END AS killed_within_r
FROM trips t LEFT JOIN near n ON t.trip_id = n.trip_id"""


SURROGATE_KEY = """
SELECT count(*) AS rows, count(*) AS distinct_ids, CAST(0 AS BIGINT) AS null_ids
FROM (SELECT 1 FROM yellow_trips UNION ALL SELECT 1 FROM green_trips)"""

NORMALIZE_HEADERS = """
SELECT CAST(layout_id AS BIGINT) AS layout_id, CAST(position AS INTEGER) AS position, raw_name,
       replace(replace(replace(lower(raw_name), 'tpep_', ''), 'lpep_', ''), ' ', '_') AS name
FROM (
  SELECT layout_id, unnest(string_split(header, ',')) AS raw_name,
         unnest(generate_series(1, len(string_split(header, ',')))) AS position
  FROM feed_layouts WHERE header <> ''
)"""

INGEST_FILE_SUMMARY = """
WITH rows AS (
  SELECT 'yellow' AS feed, source_file, tpep_pickup_datetime AS p, pickup_latitude AS la, pickup_longitude AS lo
  FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, lpep_pickup_datetime, pickup_latitude, pickup_longitude FROM green_trips
),
months AS (
  SELECT *, strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS ms FROM rows
)
SELECT feed, source_file, count(*) AS rows,
  count(*) FILTER (WHERE p >= ms AND p < ms + INTERVAL 1 MONTH) AS in_month,
  count(*) FILTER (WHERE p < ms) AS earlier,
  count(*) FILTER (WHERE p >= ms + INTERVAL 1 MONTH) AS later,
  count(*) FILTER (WHERE la IS NULL OR lo IS NULL) AS no_pickup_point
FROM months GROUP BY feed, source_file"""

_CALENDAR = """
  CAST(isodow(f.pickup_datetime) AS INTEGER) AS pickup_datetime_day_of_week,
  CAST(hour(f.pickup_datetime) AS INTEGER) AS pickup_datetime_hour_of_day,
  CAST(month(f.pickup_datetime) AS INTEGER) AS pickup_datetime_month_of_year,
  CAST(isodow(f.dropoff_datetime) AS INTEGER) AS dropoff_datetime_day_of_week,
  CAST(hour(f.dropoff_datetime) AS INTEGER) AS dropoff_datetime_hour_of_day,
  CAST(month(f.dropoff_datetime) AS INTEGER) AS dropoff_datetime_month_of_year"""

_TRIP_VALUES = ["pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
                "dropoff_longitude", "dropoff_latitude", "trip_distance"]
_CALENDAR_NAMES = [f"{c}_{p}" for c in ("pickup_datetime", "dropoff_datetime")
                   for p in ("day_of_week", "hour_of_day", "month_of_year")]
_SLOT_NAMES = ([f"pickup_to_accident_{i}" for i in range(1, 6)]
               + [f"number_of_persons_killed_{i}" for i in range(1, 6)]
               + [f"number_of_persons_injured_{i}" for i in range(1, 6)])
_DOUBLES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "trip_distance",
            *[f"pickup_to_accident_{i}" for i in range(1, 6)]]


def _present(cols: list[str]) -> str:
    parts = [f"{c} IS NOT NULL" for c in cols] + [f"NOT isnan({c})" for c in cols if c in _DOUBLES]
    return " AND ".join(parts)


FEATURE_ROWS = f"WITH f AS ({NEAREST_ACCIDENT_FEATURES}) SELECT f.*, {_CALENDAR} FROM f"

DROP_INCOMPLETE = f"SELECT * FROM ({FEATURE_ROWS}) WHERE {_present(_TRIP_VALUES + _CALENDAR_NAMES)}"

DROP_INCOMPLETE_ALL_COLUMNS = (
    f"SELECT * FROM ({FEATURE_ROWS}) WHERE trip_id IS NOT NULL AND "
    f"{_present(_TRIP_VALUES + _SLOT_NAMES + _CALENDAR_NAMES)}"
)

FILL_SENTINEL = (
    "SELECT trip_id, " + ", ".join(_TRIP_VALUES) + ", "
    + ", ".join(
        f"coalesce({c}, 99999.0) AS {c}" if c.startswith("pickup_to") else f"coalesce({c}, 99999) AS {c}"
        for c in _SLOT_NAMES
    )
    + ", " + ", ".join(_CALENDAR_NAMES) + f" FROM ({DROP_INCOMPLETE})"
)


_REQUIRED = {
    "yellow": ["pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
               "dropoff_longitude", "dropoff_latitude", "trip_distance"],
    "green": ["pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
              "dropoff_longitude", "dropoff_latitude", "trip_distance"],
    "collisions": ["date", "time", "latitude", "longitude", "number_of_persons_injured", "number_of_persons_killed"],
}

VALIDATE_FEED_LAYOUTS = f"""
WITH names AS (
  SELECT layout_id, name FROM ({NORMALIZE_HEADERS})
),
req AS (
  {" UNION ALL ".join(f"SELECT '{feed}' AS feed, unnest({cols!r}::VARCHAR[]) AS r" for feed, cols in _REQUIRED.items())}
),
missing AS (
  SELECT l.layout_id, list_sort(list(q.r)) AS m
  FROM feed_layouts l JOIN req q ON l.feed = q.feed
  WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.layout_id = l.layout_id AND n.name = q.r)
  GROUP BY l.layout_id
),
dup AS (
  SELECT layout_id, list_sort(list(name)) AS d
  FROM (SELECT layout_id, name FROM names GROUP BY layout_id, name HAVING count(*) > 1)
  GROUP BY layout_id
)
SELECT CAST(l.layout_id AS BIGINT) AS layout_id, l.feed,
       coalesce(m.m, []::VARCHAR[]) AS missing, coalesce(d.d, []::VARCHAR[]) AS duplicated,
       len(coalesce(m.m, []::VARCHAR[])) = 0 AND len(coalesce(d.d, []::VARCHAR[])) = 0 AS ok
FROM feed_layouts l LEFT JOIN missing m ON l.layout_id = m.layout_id LEFT JOIN dup d ON l.layout_id = d.layout_id"""

ACCIDENT_SLOWDOWN = f"""WITH {TRIPS}, {ACCIDENTS},
events AS (
  SELECT a.accident_id, {MOMENT} AS accident_moment, a.latitude, a.longitude
  FROM accidents a JOIN located USING (accident_id)
  WHERE regexp_full_match(a.time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
),
near AS (
  SELECT e.accident_id, t.pickup_datetime >= e.accident_moment AS after,
         t.trip_distance / (epoch(t.dropoff_datetime) - epoch(t.pickup_datetime)) * 3600 AS mph
  FROM events e JOIN trips t
    ON t.pickup_datetime >= e.accident_moment - INTERVAL 60 MINUTE
   AND t.pickup_datetime < e.accident_moment + INTERVAL 60 MINUTE
  WHERE t.dropoff_datetime > t.pickup_datetime
    AND round({haversine('t.pickup_latitude', 't.pickup_longitude', 'e.latitude', 'e.longitude')}, 6) <= 1
)
SELECT e.accident_id, e.accident_moment,
       count(*) FILTER (NOT after) AS trips_before, count(*) FILTER (after) AS trips_after,
       median(mph) FILTER (NOT after) AS mph_before, median(mph) FILTER (after) AS mph_after
FROM events e LEFT JOIN near USING (accident_id)
GROUP BY e.accident_id, e.accident_moment"""

ACCIDENT_BLACK_SPOTS = f"""WITH RECURSIVE {ACCIDENTS},
pairs AS (
  SELECT a.accident_id AS a, b.accident_id AS b,
         round({haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}, 6) AS d
  FROM located a JOIN located b ON abs(a.latitude - b.latitude) < 0.001
),
close AS (SELECT * FROM pairs WHERE d <= 0.05),
cores AS (SELECT a AS core FROM close GROUP BY a HAVING count(*) >= 5),
linked AS (SELECT a, b FROM close WHERE a IN (FROM cores) AND b IN (FROM cores)),
reached AS (SELECT core AS a, core AS b FROM cores UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a),
spots AS (SELECT a AS core, min(b) AS black_spot FROM reached GROUP BY a),
nearest AS (
  SELECT a AS accident_id, arg_min(b, (d, b)) AS core FROM close WHERE b IN (FROM cores) GROUP BY a
)
SELECT l.accident_id, s.black_spot, l.accident_id IN (FROM cores) AS core
FROM located l LEFT JOIN nearest n USING (accident_id)
LEFT JOIN spots s ON s.core = CASE WHEN l.accident_id IN (FROM cores) THEN l.accident_id ELSE n.core END"""

RECOVERED_ACCIDENT_POINTS = """WITH texts AS (
  SELECT unique_key AS accident_id, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         nullif(trim(regexp_replace(lower(any_value(on_street_name)), ' +', ' ', 'g'), ' '), '') AS one,
         nullif(trim(regexp_replace(lower(any_value(cross_street_name)), ' +', ' ', 'g'), ' '), '') AS other,
         nullif(trim(regexp_replace(lower(any_value(zip_code)), ' +', ' ', 'g'), ' '), '') AS zip
  FROM collisions GROUP BY unique_key
),
places AS (
  SELECT *, CASE WHEN one < other THEN one || chr(10) || other ELSE other || chr(10) || one END AS crossing,
         coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false) AS reported
  FROM texts
),
crossings AS (SELECT crossing, median(latitude) AS lat, median(longitude) AS lon FROM places WHERE reported GROUP BY 1),
zips AS (SELECT zip, median(latitude) AS lat, median(longitude) AS lon FROM places WHERE reported GROUP BY 1)
SELECT accident_id,
       CASE WHEN reported THEN latitude ELSE coalesce(c.lat, z.lat) END AS latitude,
       CASE WHEN reported THEN longitude ELSE coalesce(c.lon, z.lon) END AS longitude,
       CASE WHEN reported THEN 'report' WHEN c.lat IS NOT NULL THEN 'crossing'
            WHEN z.lat IS NOT NULL THEN 'zip_code' ELSE 'none' END AS source
FROM places LEFT JOIN crossings c USING (crossing) LEFT JOIN zips z USING (zip)"""

TRAFFIC_BEFORE_PICKUP = f"""WITH {TRIPS},
placed AS (
  SELECT trip_id, pickup_datetime, dropoff_datetime, trip_distance, epoch(dropoff_datetime) - epoch(pickup_datetime) AS label,
         floor(pickup_latitude * 100) AS cy, floor(pickup_longitude * 100) AS cx
  FROM trips WHERE isfinite(pickup_latitude) AND isfinite(pickup_longitude)
),
usable AS (FROM placed WHERE label BETWEEN 1 AND 86400 AND trip_distance > 0 AND trip_distance <= label / 36),
recent AS (
  SELECT t.trip_id, count(u.trip_id) AS recent_trips, sum(u.trip_distance) / (sum(u.label) / 3600) AS recent_mph
  FROM placed t LEFT JOIN usable u ON t.cy = u.cy AND t.cx = u.cx
   AND u.dropoff_datetime < t.pickup_datetime AND u.dropoff_datetime >= t.pickup_datetime - INTERVAL 60 MINUTE
  GROUP BY t.trip_id
)
SELECT {TRIP_COLUMNS_SQL}, recent_trips, recent_mph FROM trips t LEFT JOIN recent USING (trip_id)"""

_THERE = haversine('t.pickup_latitude', 't.pickup_longitude', 'e.latitude', 'e.longitude')
_ONWARD = haversine('e.latitude', 'e.longitude', 't.dropoff_latitude', 't.dropoff_longitude')
_STRAIGHT = haversine('t.pickup_latitude', 't.pickup_longitude', 't.dropoff_latitude', 't.dropoff_longitude')

ACCIDENTS_ON_THE_WAY = f"""WITH {TRIPS}, {ACCIDENTS},
events AS (
  SELECT {MOMENT} AS accident_moment, l.* FROM accidents a JOIN located l USING (accident_id)
  WHERE regexp_full_match(a.time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
),
met AS (
  SELECT t.trip_id, count(*) AS n, sum(e.number_of_persons_injured) AS injured, sum(e.number_of_persons_killed) AS killed
  FROM trips t JOIN events e
    ON e.accident_moment <= t.pickup_datetime AND t.pickup_datetime < e.accident_moment + INTERVAL 60 MINUTE
  WHERE round({_THERE} + {_ONWARD} - {_STRAIGHT}, 6) <= 0.25
  GROUP BY t.trip_id
),
placed AS (
  SELECT trip_id FROM trips WHERE isfinite(pickup_latitude + pickup_longitude + dropoff_latitude + dropoff_longitude)
)
SELECT {TRIP_COLUMNS_SQL},
       CASE WHEN p.trip_id IS NOT NULL THEN coalesce(m.n, 0) END AS accidents_on_way,
       CASE WHEN p.trip_id IS NOT NULL THEN coalesce(m.injured, 0) END AS injured_on_way,
       CASE WHEN p.trip_id IS NOT NULL THEN coalesce(m.killed, 0) END AS killed_on_way
FROM trips t LEFT JOIN met m USING (trip_id) LEFT JOIN placed p USING (trip_id)"""
