"""Reading the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into the
scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
