"""Batch jobs taking ``(spark, data_dir)``: over stored results, raw records and
the archive, the summary tables and the dashboard views."""
