"""matchlake: a Spark-native pipeline for football match feeds.

Nested JSON snapshots of a match feed are landed in a date-partitioned raw
zone, flattened and validated into Parquet, loaded into a warehouse table and
built into a staging view, a results table, a match fact table and a ranked
league table, with reusable data-quality checks.  Everything is expressed with
Spark's DataFrame API and catalog so Catalyst plans and executors run the work.

Subpackages:

* ``functions`` - column expressions (kick-off parsing, results, points, ...)
* ``operators`` - DataFrame -> DataFrame building blocks (flatten, latest
  state, league tables, history, quality checks, profiles, ratings)
* ``sources``   - readers and writers (raw zone, processed zone, catalog)
* ``plans``     - compositions: the models, the cleaning job, the daily load
* ``streaming`` - Structured Streaming versions of the current-state jobs
* ``ml``        - the match outcome model
* ``jobs``      - one function per published job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
