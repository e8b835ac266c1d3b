"""Running totals in value order without one task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sinks.parquet import staged


def running_totals(rows: DataFrame, keys: list[str], value: str, counts: list[str]) -> DataFrame:
    """``rows`` with ``<count>_below`` for each of ``counts``: its sum over smaller values of the same keys.

    Takes one row per keys and value.  Rows are cut into ranges by value; each range
    is summed by itself, on top of what the ranges before it hold.
    """
    ranged = staged(rows.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()), "value-ranges")
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*keys, "part").agg(*(F.sum(c).alias(c) for c in counts))
    offsets = parts.select(*keys, "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in counts))
    within = Window.partitionBy(*keys, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # At most one row of offsets for each range and each group of keys.
    return ranged.join(F.broadcast(offsets), [*keys, "part"]).select(
        *rows.columns, *((F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"{c}_before")).alias(f"{c}_below") for c in counts)
    )
