"""Whole jobs over a folder of tables: each is ``f(spark, tables_dir) -> DataFrame``."""
