"""stationlens: transit ridership and neighbourhood census analytics on Spark.

The package turns six differently shaped ridership feeds into one table of
average daily boardings per station, places every station in its census tract,
derives demographic indicators for the tract, builds ranked and imputed model
features and trains a classifier of above-median ridership. Every step is a
DataFrame-to-DataFrame function so that Catalyst plans whole jobs at once.

Subpackages:
  functions  -- Column -> Column expressions (lenient parsing, indicator math, geometry)
  sources    -- readers and writers for the raw inputs and outputs
  operators  -- reusable relational building blocks (dedup, ranks, medians, splits, metrics)
  plans      -- the jobs: per-agency station ridership, census, features, model, reports
  streaming  -- Structured Streaming versions of the hourly and daily aggregations
"""

__version__ = "0.1.0"
