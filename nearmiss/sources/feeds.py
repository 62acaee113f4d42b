"""Trip and collision feeds: scans, header normalisation, typed tables.

The feeds arrive as files whose headers differ in order, case, prefixes and
spacing.  Columns are always matched by their normalised *name*, never by
position, and every declared column is converted from text with ``try_cast``
style expressions, so one bad cell becomes null instead of turning the whole
column into text or failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmiss.functions.temporal import parse_month_day_year
from nearmiss.functions.text import normalize_name, normalize_name_col, whole_number_int

# Declared trip columns, in declared order, and their types.
TRIP_SCHEMA: list[tuple[str, str]] = [
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("trip_distance", "double"),
]
TRIP_COLUMNS = [name for name, _ in TRIP_SCHEMA]

# Declared collision columns, in declared order, and their types.
COLLISION_SCHEMA: list[tuple[str, str]] = [
    ("date", "string"),
    ("time", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("number_of_persons_injured", "int"),
    ("number_of_persons_killed", "int"),
]
COLLISION_COLUMNS = [name for name, _ in COLLISION_SCHEMA]

# Columns each feed must provide after normalisation.
REQUIRED_COLUMNS = {
    "yellow": TRIP_COLUMNS,
    "green": TRIP_COLUMNS,
    "collisions": COLLISION_COLUMNS,
}

ACCIDENT_COLUMNS = [
    "accident_id",
    "date",
    "time",
    "latitude",
    "longitude",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "accident_timestamp",
]


class LayoutError(ValueError):
    """A feed's header lacks a declared column or has colliding names."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name in one projection.

    Raises :class:`LayoutError` when two columns normalise to the same name,
    since picking either would silently drop data.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise LayoutError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def require_columns(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise LayoutError(f"declared columns missing after normalising: {missing}")


def _typed(df: DataFrame, name: str, target: str) -> Column:
    """Column ``name`` as ``target``; text is parsed so a bad cell becomes null."""
    source = df.schema[name].dataType
    c = F.col(name)
    if target == "int":
        return whole_number_int(c).alias(name)
    if isinstance(source, T.StringType) and target != "string":
        return c.try_cast(target).alias(name)
    return c.cast(target).alias(name)


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Keep the declared columns, in declared order, with their declared types."""
    require_columns(df, [n for n, _ in schema])
    return df.select(*[_typed(df, n, t) for n, t in schema])


def conform_trips(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trip columns of a normalised feed (text or typed), plus ``keep``."""
    keep = list(keep or [])
    require_columns(df, [*TRIP_COLUMNS, *keep])
    return df.select(*[_typed(df, n, t) for n, t in TRIP_SCHEMA], *keep)


def conform_collisions(df: DataFrame) -> DataFrame:
    """Typed collision columns of a normalised feed (text or typed)."""
    return conform(df, COLLISION_SCHEMA)


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file of ``folder`` as one table of text columns.

    The header row names the columns; no types are inferred (inference is an
    extra pass over the data and turns a column with one bad cell into text
    anyway).  Empty fields are null.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("pathGlobFilter", "*.csv")
        .option("mode", "PERMISSIVE")
        .csv(folder)
    )


def csv_headers(spark: SparkSession, folder: str) -> dict[str, tuple[str, str]]:
    """File name and header line of every ``*.csv`` file of ``folder``, by path; only first lines are read.

    A large file may be a folder of parts, ``name.csv/*.csv``, as Spark writes
    it. Then each part is listed, under the name of the file.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def listed(within) -> list:
        return list(fs.globStatus(jvm.org.apache.hadoop.fs.Path(within, "*.csv")) or [])

    headers = {}
    for found in listed(path):
        for file in listed(found.getPath()) if found.isDirectory() else [found]:
            stream = fs.open(file.getPath())
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            headers[file.getPath().toString()] = found.getPath().getName(), reader.readLine() or ""
            reader.close()
    return headers


def read_csv_by_name(
    spark: SparkSession,
    folder: str,
    conformed: Callable[[DataFrame], DataFrame],
    only: Collection[str] | None = None,
) -> DataFrame:
    """Every ``*.csv`` file of ``folder``, matched by column name in each file.

    Files are grouped by their header line, so files with the columns in
    another order or spelling are read with their own names. ``conformed``
    brings each group, with normalised names, to the common columns. Columns
    without a name are dropped; ``source_file`` is always the file's name, also
    for the parts of a file.
    ``only`` names the files to read. Without any file to read this is an
    error, since no columns are known then. Files without a header are skipped.
    """
    groups: dict[tuple[str, bool], list[str]] = {}
    for path, (name, header) in csv_headers(spark, folder).items():
        if header and (only is None or name in only):
            groups.setdefault((header, path.endswith(f"/{name}")), []).append(path)
    if not groups:
        raise FileNotFoundError(f"no CSV file with a header in {folder}")
    parts = []
    for (_, whole), files in sorted(groups.items()):
        raw = spark.read.option("header", True).csv(files)
        named = [c for c in raw.columns if not re.fullmatch(r"_c\d+", c) and normalize_name(c) != "source_file"]
        name = F.col("_metadata.file_name")
        if not whole:
            # Paths come with %20 for a space and so on, but with a plain "+".
            file = F.element_at(F.split("_metadata.file_path", "/"), -2)
            name = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
        rows = normalize_columns(raw.select(*named, name.alias("source_file")))
        parts.append(conformed(rows))
    return reduce(DataFrame.unionByName, parts)


def with_row_ids(trips: DataFrame) -> DataFrame:
    """Add a distinct 64-bit ``trip_id`` to every row.

    The id numbers the partition and the row in it, which needs no shuffle and
    has no limit on files. Store the result once, so that later jobs and
    retried tasks read the same ids.
    """
    return trips.withColumn("trip_id", F.monotonically_increasing_id())


def load_trips(feeds: list[DataFrame], keep: list[str] | None = None) -> DataFrame:
    """One typed trips table from several feeds, with a 64-bit ``trip_id``.

    Each feed is normalised and conformed on its own, the feeds are stacked by
    name, and all rows get their ids before any sample is drawn.
    """
    keep = list(keep or [])
    typed = [conform_trips(normalize_columns(feed), keep) for feed in feeds]
    return with_row_ids(reduce(DataFrame.unionByName, typed)).select("trip_id", *TRIP_COLUMNS, *keep)


def load_accidents(collisions: DataFrame, key: str = "unique_key") -> DataFrame:
    """Typed accidents keyed by report number, with the date parsed to midnight.

    Rows repeated with the same report number are copies and count once.
    Counts written as ``1.0`` become integers; unreadable dates give a null
    ``accident_timestamp`` but the row is kept (see :func:`bad_dates`).
    """
    norm = normalize_columns(collisions)
    require_columns(norm, [key, *COLLISION_COLUMNS])
    typed = norm.select(
        F.col(key).cast("long").alias("accident_id"),
        *[_typed(norm, n, t) for n, t in COLLISION_SCHEMA],
    ).dropDuplicates(["accident_id"])
    return typed.withColumn("accident_timestamp", parse_month_day_year("date")).select(*ACCIDENT_COLUMNS)


def union_feeds(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Stack two feeds by normalised column name over the names both share.

    Column order follows the first feed; values are matched by name, never
    position, and duplicates are kept (``UNION ALL``).
    """
    y = normalize_columns(yellow)
    g = normalize_columns(green)
    shared = [c for c in y.columns if c in set(g.columns)]
    g_types = dict(g.dtypes)
    y_types = dict(y.dtypes)
    g_cols = [F.col(c).cast(y_types[c]).alias(c) if g_types[c] != y_types[c] else F.col(c) for c in shared]
    return y.select(*shared).unionByName(g.select(*g_cols))


def layout_names(layouts: DataFrame) -> DataFrame:
    """One row per layout and 1-based header position: raw and normalised name."""
    fields = F.when(F.col("header") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("header"), ",", -1)
    )
    return (
        layouts.select("layout_id", "feed", F.posexplode(fields).alias("pos", "raw_name"))
        .select(
            F.col("layout_id").cast("long").alias("layout_id"),
            "feed",
            (F.col("pos") + 1).cast("int").alias("position"),
            "raw_name",
            normalize_name_col("raw_name").alias("name"),
        )
    )


def normalize_headers(layouts: DataFrame) -> DataFrame:
    return layout_names(layouts).select("layout_id", "position", "raw_name", "name")


def validate_layouts(layouts: DataFrame) -> DataFrame:
    """Per layout: required names that are missing, names that collide, and ok."""
    names = layout_names(layouts)
    dup = (
        names.groupBy("layout_id", "name")
        .count()
        .where(F.col("count") > 1)
        .groupBy("layout_id")
        .agg(F.array_sort(F.collect_list("name")).alias("duplicated"))
    )
    present = names.groupBy("layout_id").agg(F.collect_set("name").alias("names"))
    required = F.create_map(
        *[x for feed, cols in REQUIRED_COLUMNS.items() for x in (F.lit(feed), F.array(*[F.lit(c) for c in cols]))]
    )
    base = layouts.select(F.col("layout_id").cast("long").alias("layout_id"), "feed")
    joined = base.join(present, "layout_id", "left").join(dup, "layout_id", "left")
    req = F.coalesce(F.element_at(required, F.col("feed")), F.array().cast("array<string>"))
    have = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    missing = F.array_sort(F.filter(req, lambda r: ~F.array_contains(have, r)))
    duplicated = F.coalesce(F.col("duplicated"), F.array().cast("array<string>"))
    return joined.select(
        "layout_id",
        "feed",
        missing.alias("missing"),
        duplicated.alias("duplicated"),
        ((F.size(missing) == 0) & (F.size(duplicated) == 0)).alias("ok"),
    )


def bad_dates(accidents: DataFrame) -> DataFrame:
    """Accidents whose date is missing or unreadable, with the reason."""
    return accidents.where(F.col("accident_timestamp").isNull()).select(
        "accident_id",
        "date",
        F.when(F.col("date").isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )


def distinct_date_parses(collisions: DataFrame) -> DataFrame:
    """Each distinct non-null date text with its parsed midnight (or null)."""
    norm = normalize_columns(collisions)
    return (
        norm.select(F.col("date").alias("date_text"))
        .where(F.col("date_text").isNotNull())
        .distinct()
        .withColumn("accident_timestamp", parse_month_day_year("date_text"))
    )
