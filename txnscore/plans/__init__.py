"""End-to-end batch jobs. Each is ``job(spark, source_dir) -> DataFrame`` over
the tables of one input folder (transfers, fraud_reports, pickups,
labelled_points, model_catalog)."""
