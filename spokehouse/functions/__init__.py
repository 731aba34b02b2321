"""Column-level helpers, implemented as native Spark expressions with no Python UDFs."""
