"""dockstat: profiling and demand modelling of bike-share tables on Spark.

The package is a set of plain functions over DataFrames and MLlib models:

* ``sources``   read tables and raw daily export lines, write sinks and models.
* ``functions`` column expressions (code rebasing, products, calendars, parsing).
* ``operators`` reusable DataFrame operators (dedup, profiling, box plots,
  encoding, regression, tuning, model selection, roll-ups, validation).
* ``plans``     end-to-end jobs, each a function ``(spark, base_dir) -> DataFrame``.
* ``streaming`` Structured Streaming and restartable incremental merges.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
