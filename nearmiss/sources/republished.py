"""Stored trips of monthly files that may be published again with corrections.

A file counts by its name. The *record* says which version of each file is
current: the size and time of the landed file, a checksum of its rows, and the
folder that holds its typed rows. A run stores the rows of new and changed
files beside the old ones and then adds a record that points to them. Nothing
is rewritten, so readers see either all of a run or none of it, and a run that
dies leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.sources.feeds import TRIP_COLUMNS, TRIP_SCHEMA, conform_trips, read_csv_by_name
from nearmiss.sources.workspace import Workspace

RECORD = "source_file string, size long, changed timestamp, rows_sum string, version string, last_id long"
ROWS = "trip_id long, " + ", ".join(f"{name} {kind}" for name, kind in TRIP_SCHEMA) + ", version string, source_file string"


class TripFiles:
    """A table of trips that follows the files of some folders, one current version of each file."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table.rstrip("/")
        self.files = Workspace(spark, self.table)

    def _records(self) -> list[str]:
        return [n for n in self.files.names(f"{self.table}/record") if not n.startswith(("_", "."))]

    def record(self) -> DataFrame:
        """The current version of every stored file."""
        names = self._records()
        if not names:
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(f"{self.table}/record/{names[-1]}")

    def rows(self) -> DataFrame:
        """All current trips: ``trip_id``, the trip columns and ``source_file``."""
        if not self._records():
            return self.spark.createDataFrame([], ROWS).drop("version")
        stored = self.spark.read.schema(ROWS).parquet(f"{self.table}/rows")
        current = F.broadcast(self.record().select("version", "source_file"))
        return stored.join(current, ["version", "source_file"], "left_semi").select("trip_id", *TRIP_COLUMNS, "source_file")

    def _landed(self, folders: Sequence[str]) -> DataFrame:
        """Name, size and time of the files in the folders, as the file system lists them."""
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(list(folders))
        return files.select(
            F.col("_metadata.file_name").alias("source_file"), F.col("length").alias("size"),
            F.col("modificationTime").alias("changed"),
        )

    def _row_sums(self, folders: Sequence[str], names: list[str]) -> dict[str, str]:
        """A checksum of the lines of each named file that doesn't depend on their order."""
        lines = self.spark.read.option("pathGlobFilter", "*.csv").text(list(folders))
        lines = lines.select("value", F.col("_metadata.file_name").alias("name")).where(F.col("name").isin(names))
        code = F.xxhash64("value").cast("decimal(38,0)")
        sums = lines.groupBy("name").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(code)).alias("sum"))
        return {r["name"]: r["sum"] for r in sums.collect()}

    def update(self, folders: Sequence[str]) -> list[str]:
        """Store new files and replace the rows of files with new content; returns their names.

        Only files whose size or time changed are read. A file with the same
        rows as before, in any order, keeps its stored rows and their ids.
        Other files are never touched, and a file that is gone keeps its rows.
        New rows get ids above all that were ever given.
        """
        known = {r.source_file: r for r in self.record().collect()}
        landed = {}
        for r in self._landed(folders).collect():
            if r.source_file in landed:
                raise ValueError(f"two files are named {r.source_file}")
            landed[r.source_file] = r
        touched = [n for n, r in landed.items() if n not in known or (r.size, r.changed) != tuple(known[n][1:3])]
        if not touched:
            return []
        sums = self._row_sums(folders, touched)
        fresh = sorted(n for n in touched if n not in known or sums.get(n) != known[n].rows_sum)
        number = len(self._records()) + 1
        version = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        last_id = max((r.last_id for r in known.values()), default=-1)
        if fresh:
            last_id = self._store(folders, fresh, version, last_id)
        record = {n: tuple(r) for n, r in known.items()}
        for n in touched:
            at = version if n in fresh else known[n].version
            record[n] = (n, landed[n].size, landed[n].changed, sums.get(n), at, last_id)
        unfinished = f"{self.table}/record/_{version}"
        self.spark.createDataFrame(list(record.values()), RECORD).coalesce(1).write.parquet(unfinished)
        if not self.files.publish(unfinished, f"{self.table}/record/{number:08d}"):
            raise RuntimeError(f"another run updated {self.table} at the same time; run this one again")
        return fresh

    def _store(self, folders: Sequence[str], names: list[str], version: str, last_id: int) -> int:
        """Write the rows of some files as a new version; returns the highest id given."""
        for folder in folders:
            here = set(names) & set(self.files.names(folder))
            if here:
                rows = read_csv_by_name(
                    self.spark, folder, lambda rows: conform_trips(rows, ["source_file"]), here
                ).withColumn("trip_id", F.monotonically_increasing_id() + last_id + 1)
                path = f"{self.table}/rows/version={version}"
                rows.select("trip_id", *TRIP_COLUMNS, "source_file").write.mode("append").partitionBy("source_file").parquet(path)
                highest = self.spark.read.schema("trip_id long").parquet(path).agg(F.max("trip_id")).first()[0]
                last_id = last_id if highest is None else highest
        return last_id
