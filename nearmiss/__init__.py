"""nearmiss: trip-duration features from nearby road collisions, on Spark.

The package turns raw taxi-trip and collision feeds into typed tables, finds
for every trip the nearest same-day collisions to its pickup point, spreads
them into feature columns, adds calendar features and a duration label, and
trains and scores a gradient-boosted duration model.

Layout:

* ``functions``  -- Column -> Column helpers (great-circle distance, calendar
  parts, date/time parsing, header normalisation, whole-number casts).
* ``sources``    -- feed scans, schema conformance, staged tables.
* ``operators``  -- DataFrame -> DataFrame operators (neighbour search, joins,
  ranking, sampling, null handling, summaries).
* ``ml``         -- feature assembly, category indexing, boosted trees.
* ``streaming``  -- incremental file ingest and stream enrichment.
* ``plans``      -- whole jobs over a folder of staged Parquet feeds.
"""

__version__ = "0.1.0"
