"""Where staged tables and intermediate results live.

Every job writes its durable intermediates (the trips table with its ids, the
accidents table, the stored feature table, per-level neighbour results) under
one shared root.  By default that root is the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage; nothing
is ever written to a machine-local temporary folder by the library.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    A session without one gets a fresh local folder if it runs on this machine
    only; on a cluster the setting is required, because executors and the
    driver share no local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nearmiss-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage "
            "(it holds staged tables and intermediate results)"
        )
    return root.rstrip("/")


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def written(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write rows to a fresh folder under the checkpoint directory and read them back.

    Cuts the lineage: later steps read the stored rows, also after executors
    are lost. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/nearmiss/written/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A folder of staged Parquet tables plus fresh scratch folders.

    ``stage(name, build)`` writes ``build()`` once and afterwards always
    returns the stored rows, so generated ids and random draws are fixed once
    written and every later step sees the same values.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/nearmiss").rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, path: str) -> bool:
        return _fs_exists(self.spark, path)

    def stored(self, name: str) -> bool:
        return self.exists(self.path("tables", name, "_SUCCESS"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("tables", name))

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``build()`` under ``tables/name`` unless already stored; read it back.

        The rows are written to a fresh folder and renamed into place, so a
        reader never sees a half-written table and two jobs staging the same
        table at once both end up reading one complete copy.
        """
        if not self.stored(name):
            final = self.path("tables", name)
            tmp = self.path("tables", f"_{name}-{uuid.uuid4().hex[:12]}")
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(tmp)
            self.publish(tmp, final)
        return self.read(name)

    def publish(self, tmp: str, final: str) -> bool:
        """Rename a folder written in this call into place; if another job got
        there first, keep its copy, remove ours and return false."""
        ours = self._rename(tmp, final)
        if not ours:
            self._delete(tmp)
        return ours

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if there is no such folder."""
        fs, jpath = self._fs(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _rename(self, src: str, dst: str) -> bool:
        fs, jsrc = self._fs(src)
        _, jdst = self._fs(dst)
        if fs.exists(jdst):
            return False
        return bool(fs.rename(jsrc, jdst))

    def _delete(self, path: str) -> None:
        """Remove a folder this workspace wrote itself in the current call."""
        fs, jpath = self._fs(path)
        fs.delete(jpath, True)

    def scratch(self, prefix: str) -> str:
        """A new, unused folder path for one run's intermediates.

        It lies in a folder of this application, which goes when the application ends.
        """
        folder = self.path("scratch", self.spark.sparkContext.applicationId)
        fs, jpath = self._fs(folder)
        if not fs.exists(jpath):
            fs.mkdirs(jpath)
            fs.deleteOnExit(jpath)
        return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


def source_tag(spark: SparkSession, *paths: str) -> str:
    """Short tag for the present state of some input paths, to key staged tables by source.

    It covers each path's full name, size, number of files and time of change,
    as the file system reports them, so changed data get a new tag on any store.
    """
    state = []
    for path in paths:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        state.append(fs.makeQualified(jpath).toString())
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            changed = fs.getFileStatus(jpath).getModificationTime()
            state.append(f"{summary.getLength()}:{summary.getFileCount()}:{changed}")
    return hashlib.sha1("\n".join(state).encode()).hexdigest()[:12]
