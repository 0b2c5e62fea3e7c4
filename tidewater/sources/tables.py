"""Locating tables inside a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan gives too few tasks.

    Raw text is parsed row by row in the scan stage.  A table stored as a
    few large unsplittable files (one row group each) would parse in a few
    tasks, so such inputs are redistributed round-robin first; inputs of
    many files keep their scan partitioning and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df
