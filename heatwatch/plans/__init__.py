"""Named jobs over a folder of stored tables; each takes ``(spark, base_dir)``."""
