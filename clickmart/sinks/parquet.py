"""Writers of Parquet layers.

Every writer replaces its target in one Spark job.  A partitioned table is
rebalanced on its partition columns first, so each partition gets a few
evenly sized files instead of one file per task and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import scratch_path
from clickmart.sinks import fs


def write_layer(df: DataFrame, path: str, files: int | None = None) -> str:
    """Overwrite a Parquet table; ``files`` caps the file count with a repartition.

    A repartition, unlike coalesce, leaves the upstream stage's parallelism alone.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str] | tuple[str, ...]) -> str:
    """Overwrite a Parquet table partitioned by ``by``."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )
    return path


def replace_partitions(df: DataFrame, path: str, by: list[str] | tuple[str, ...]) -> str:
    """Overwrite only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    return path


def append_layer(df: DataFrame, path: str) -> str:
    df.write.mode("append").parquet(path)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table written by a committed Spark job carries a _SUCCESS marker."""
    return fs.exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_complete(spark: SparkSession, path: str) -> DataFrame:
    """Read a table only if its last write committed."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, for results that several steps read."""
    path = write_layer(df, scratch_path(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
