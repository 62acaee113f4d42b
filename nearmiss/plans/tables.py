"""The project's staged tables over a folder of raw feeds.

A *source folder* holds the raw feeds as Parquet: ``yellow_trips``,
``green_trips``, ``collisions`` and ``feed_layouts``.  The typed ``trips``
and ``accidents`` tables are built from them once and stored in the
workspace, keyed by the source folder, so trip ids are assigned once and every
later job reads the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmiss.sources import feeds
from nearmiss.sources.workspace import Workspace, source_tag

RAW_TABLES = ("yellow_trips", "green_trips", "collisions", "feed_layouts")


class Sources:
    """Raw feeds of one source folder and the tables staged from them."""

    def __init__(self, spark: SparkSession, source_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.workspace = workspace or Workspace(spark)
        self.tag = source_tag(spark, *[self.raw_path(t) for t in RAW_TABLES[:3]])

    def raw_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(name))

    def staged(self, name: str) -> str:
        return f"{name}-{self.tag}"

    def trips(self) -> DataFrame:
        """Both trip feeds, typed, with a stored 64-bit ``trip_id``."""
        return self.workspace.stage(
            self.staged("trips"),
            lambda: feeds.load_trips([self.raw("yellow_trips"), self.raw("green_trips")]),
        )

    def accidents(self) -> DataFrame:
        """Collisions, one row per report number, with the parsed date."""
        return self.workspace.stage(self.staged("accidents"), lambda: feeds.load_accidents(self.raw("collisions")))

    @classmethod
    def from_csv(cls, spark: SparkSession, trips_dir: str, accidents_dir: str) -> Sources:
        """Tables loaded from folders of raw CSV files, matched by column name in each file."""
        return _CsvSources(spark, trips_dir, accidents_dir)

    def bad_dates(self) -> DataFrame:
        """Side table of accidents whose date is missing or unreadable."""
        return self.workspace.stage(self.staged("bad-dates"), lambda: feeds.bad_dates(self.accidents()))

    def accident_index(self, before_event: bool = False, k: int = 5):
        """The located accidents prepared for searches of k neighbours, stored once."""
        from nearmiss.operators.neighbors import accident_index

        name = self.staged(f"accident-index{'-timed' if before_event else ''}-k{k}")
        return accident_index(
            self.accidents(), self.workspace, k=k, before_event=before_event, path=self.workspace.path("tables", name)
        )


class _CsvSources(Sources):
    def __init__(self, spark: SparkSession, trips_dir: str, accidents_dir: str):
        super().__init__(spark, trips_dir)
        self.folders = trips_dir, accidents_dir
        self.tag = source_tag(spark, *self.folders)

    def trips(self) -> DataFrame:
        return self.workspace.stage(
            self.staged("trips"),
            lambda: feeds.with_row_ids(feeds.read_csv_by_name(self.spark, self.folders[0], feeds.conform_trips)).select(
                "trip_id", *feeds.TRIP_COLUMNS
            ),
        )

    def accidents(self) -> DataFrame:
        columns = ["unique_key", *feeds.COLLISION_COLUMNS]
        return self.workspace.stage(
            self.staged("accidents"),
            lambda: feeds.load_accidents(
                feeds.read_csv_by_name(self.spark, self.folders[1], lambda rows: rows.select(*columns))
            ),
        )
