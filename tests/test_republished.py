"""Trip files that are published again. All rows are made up."""

import os

import pytest

from nearmiss.sources import feeds
from nearmiss.sources.republished import TripFiles

HEADER = "tpep_pickup_datetime,tpep_dropoff_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,trip_distance"
OTHER = "Trip_Distance,lpep_pickup_datetime,lpep_dropoff_datetime,pickup_latitude,pickup_longitude,dropoff_latitude,dropoff_longitude"


def publish(folder, name, miles, header=HEADER):
    """A file whose rows differ in their distance only."""
    os.makedirs(folder, exist_ok=True)
    times = "2016-01-02 03:04:05,2016-01-02 03:14:05"
    lines = [f"{times},-74.0,40.7,-73.9,40.8,{m}" if header == HEADER else f"{m},{times},40.7,-74.0,40.8,-73.9" for m in miles]
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join([header, *lines]) + "\n")


def ids(files):
    out = {}
    for r in files.rows().collect():
        assert r.pickup_latitude == 40.7
        out.setdefault(r.source_file, []).append((r.trip_id, r.trip_distance))
    return {name: sorted(rows) for name, rows in out.items()}


def miles(rows):
    return sorted(m for _, m in rows)


def test_exactly_the_rows_of_a_changed_file_are_replaced(spark, tmp_path):
    yellow, green, table = (str(tmp_path / x) for x in ("yellow", "green", "table"))
    publish(yellow, "y-01.csv", [1, 1, 2])
    publish(yellow, "y-02.csv", [3])
    publish(green, "g-01.csv", [4, 5], OTHER)
    assert TripFiles(spark, table).rows().count() == 0
    assert TripFiles(spark, table).update([yellow, green]) == ["g-01.csv", "y-01.csv", "y-02.csv"]
    before = ids(TripFiles(spark, table))
    assert {n: miles(r) for n, r in before.items()} == {"y-01.csv": [1, 1, 2], "y-02.csv": [3], "g-01.csv": [4, 5]}

    assert TripFiles(spark, table).update([yellow, green]) == []
    publish(yellow, "y-01.csv", [2, 1, 1])
    os.utime(f"{yellow}/y-01.csv", (1, 1))
    assert TripFiles(spark, table).update([yellow, green]) == []
    assert ids(TripFiles(spark, table)) == before

    publish(yellow, "y-01.csv", [9, 9, 9, 8])
    publish(yellow, "y-03.csv", [6])
    open_before = TripFiles(spark, table).rows()
    assert TripFiles(spark, table).update([yellow, green]) == ["y-01.csv", "y-03.csv"]
    after = ids(TripFiles(spark, table))
    assert miles(after["y-01.csv"]) == [8, 9, 9, 9] and miles(after["y-03.csv"]) == [6]
    assert all(after[n] == before[n] for n in ("y-02.csv", "g-01.csv"))
    assert len({i for rows in after.values() for i, _ in rows}) == 8
    assert not {i for i, _ in after["y-01.csv"]} & {i for rows in before.values() for i, _ in rows}
    # Someone who reads while a run ends still sees one whole version.
    assert open_before.count() == 6

    publish(yellow, "y-02.csv", [])
    assert TripFiles(spark, table).update([yellow, green]) == ["y-02.csv"]
    assert "y-02.csv" not in ids(TripFiles(spark, table))


def test_a_run_that_died_leaves_no_trace(spark, tmp_path):
    folder, table = str(tmp_path / "files"), str(tmp_path / "table")
    publish(folder, "a.csv", [1])
    TripFiles(spark, table).update([folder])
    publish(folder, "a.csv", [2, 3])
    files = TripFiles(spark, table)
    files._store([folder], ["a.csv"], "00000002-died", 5)
    assert miles(ids(files)["a.csv"]) == [1]
    files.update([folder])
    assert miles(ids(files)["a.csv"]) == [2, 3]


def test_csv_folders_without_files_or_headers(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        feeds.read_csv_by_name(spark, str(tmp_path), feeds.conform_trips)
    (tmp_path / "empty.csv").write_text("")
    publish(str(tmp_path), "a.csv", [1, 2], OTHER)
    assert feeds.read_csv_by_name(spark, str(tmp_path), feeds.conform_trips).count() == 2
