"""txnscore: fraud scoring of bank transfers as Spark DataFrame jobs.

The package reads, validates and cleans transfer tables, makes repeatable
train/holdout splits, trains tree ensembles with Spark ML, stores and reloads
them by name, scores whole tables (in batch or as a stream) and reports
accuracy, fraud shares and activity by hour of day.

Layout:

* ``sources``    -- reading and writing tables: Parquet, CSV, the label table.
* ``functions``  -- column expressions (type codes, label words, time parsing).
* ``operators``  -- DataFrame-to-DataFrame building blocks (validation,
  projection, splitting, de-duplication, reports).
* ``ml``         -- model settings, fitting, the model store and scoring.
* ``plans``      -- end-to-end jobs that take ``(spark, source_dir)``.
* ``streaming``  -- the same jobs over Structured Streaming sources.
"""

__version__ = "0.1.0"
