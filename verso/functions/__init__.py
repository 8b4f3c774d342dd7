"""Column-level building blocks. Every function returns a ``pyspark.sql.Column``."""
