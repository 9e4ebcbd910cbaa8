"""Loading the standard tables by name from a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def load(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(table_dir, name))
