"""End-to-end jobs: each takes ``(spark, root)`` where ``root`` is a folder of
Parquet tables, and returns a lazy DataFrame."""
