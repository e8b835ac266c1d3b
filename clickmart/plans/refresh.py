"""Bringing published tables up to date with the loads that came since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.operators.refine import to_silver
from clickmart.plans.catalog import TABLES, changed_rows, finish_purges, publish_table, register_catalog
from clickmart.plans.incremental import reload_silver_partitions
from clickmart.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from clickmart.session import configure
from clickmart.sinks import fs
from clickmart.sinks.parquet import append_layer, staged

REPORT = "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint"


def _stored(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A published table's rows; none where a stopped job left it without files."""
    path = f"{root.rstrip('/')}/{name}"
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def refresh_catalog(spark: SparkSession, events: DataFrame, root: str, since: dt.datetime) -> DataFrame:
    """Take the rows of ``events`` loaded after ``since`` into every published table below ``root``.

    ``events`` are all bronze rows, ``since`` is the last load the tables hold.
    Bronze gets the rows it lacks, silver new partitions for the event dates that
    these touch, and gold tables and training sets are built from silver again.

    Every step works out what is missing from what is stored, so a refresh that was
    stopped anywhere is completed by running it again with the same ``since``.  Its
    report then covers what the second run did.  Without later loads nothing is written.

    Returns table_name, rows_before, rows_after, and rows_removed and rows_added,
    which count rows without an equal one on the other side, matched one to one.
    """
    configure(spark)
    finish_purges(spark, root)
    later = F.col("ingestion_date") > F.lit(since).cast("timestamp")
    loads = events.select(*BRONZE_SCHEMA.names).where(later)
    outdated = not loads.isEmpty()
    report = []

    def layer_sizes() -> list[int]:
        return [_stored(spark, root, name, schema).count() for name, schema in (("bronze", BRONZE_SCHEMA), ("silver", SILVER_SCHEMA))]

    # Both layers only ever gain rows here, so their sizes tell what was added.
    before = layer_sizes()
    if outdated:
        append_layer(loads.exceptAll(_stored(spark, root, "bronze", BRONZE_SCHEMA).where(later)), f"{root.rstrip('/')}/bronze")
        typed = to_silver(_stored(spark, root, "bronze", BRONZE_SCHEMA))
        reload_silver_partitions(spark, typed, f"{root.rstrip('/')}/silver", since)
    for name, old, new in zip(("bronze", "silver"), before, layer_sizes()):
        report.append((name, old, new, 0, new - old))

    silver = _stored(spark, root, "silver", SILVER_SCHEMA)
    for name, table in TABLES.items():
        if table.layer != "gold":
            continue
        built = table.build(silver)
        old = _stored(spark, root, name, built.schema)
        if outdated:
            new = staged(built, f"refreshed-{name}")
            change = changed_rows(old, new).first()
            publish_table(new, name, root)
            rows_after = change.rows_before - change.rows_removed + change.rows_added
            report.append((name, change.rows_before, rows_after, change.rows_removed, change.rows_added))
        else:
            size = old.count()
            report.append((name, size, size, 0, 0))
    register_catalog(spark, root)
    return spark.createDataFrame(report, REPORT)
