"""trapcast: spatio-temporal enrichment and risk scoring of mosquito-trap samples on Spark.

The library cleans a raw daily weather feed into one reading per station and day, assigns every
located, dated observation its nearest station, attaches that station's readings on or around the
observation date, encodes and scales the features, fits MLlib classifiers, evaluates them and
writes scores. Every step is a DataFrame -> DataFrame function, so the whole job stays one lazy
Catalyst plan until a statistic, a model fit or a sink needs an action.

Sub-packages:

* ``functions`` - column expressions (cell cleaning, dates, planar distance, species bits, scores).
* ``operators`` - DataFrame operators (quality checks, readings, enrichment, encoding, features,
  ordering, metrics, models).
* ``sources`` - readers for the project tables and typed scans of the raw feed.
* ``plans`` - the end-to-end jobs and reports, each a function of ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
