"""Weekly disease-surveillance analytics on Apache Spark.

The package turns landed weekly case bulletins into a tidy fact table, profiles
its quality, aligns it with weather and search-interest series, derives model
features and scores per-prefecture forecasts.  Every job is a lazy DataFrame
plan, so Catalyst prunes columns, pushes filters into the Parquet scans and
picks join strategies from the sizes it sees at run time.

Sub-packages:

* ``functions``  -- column expressions (labels, calendar, seasons, JSON).
* ``sources``    -- readers and writers: bulletin and archive decoding, stored
  pages and search responses, table sinks.
* ``operators``  -- reusable DataFrame operators (unpivot, nearest-date join,
  resampling, fills, rolling features, model-input tensors, scoring).
* ``plans``      -- the jobs, one function per job taking
  ``(spark, tables_dir)``.
* ``streaming``  -- incremental ingestion of newly landed bulletins.
"""

__version__ = "0.1.0"
