"""Readers of stored tables by path or catalog name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickmart.schema import BRONZE_SCHEMA


def read_layer(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A stored layer: a catalog table by name, or a Parquet folder by path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze event rows; the schema is fixed so no inference job runs."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)
