"""Column expressions: everything here builds ``pyspark.sql.Column`` objects
that run inside Spark's code-generated projections, with no Python UDFs."""
