"""Incremental loads and key merges driven by load times.

``since`` is the load time up to which a table is known to be current: rows
(or landing files) stamped after it are new.  Each job recomputes exactly
the keys that new rows touch, from all rows of those keys, so distinct
counts stay exact across loads, and writes them with a replace-by-key merge.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.measures import revenue
from clickmart.operators import facts
from clickmart.schema import RAW_COLUMNS
from clickmart.session import configure
from clickmart.sinks import fs
from clickmart.sinks.merge import merge_by_key
from clickmart.sinks.parquet import replace_partitions
from clickmart.sources import landing


def _after(column: str, since: dt.datetime) -> Column:
    return F.col(column) > F.lit(since).cast("timestamp")


def _restrict_to(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) is among ``keys``.

    The key set is a distinct projection, so it holds one row per key; a
    semi join never multiplies rows.
    """
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns]).distinct()
    condition = None
    for c in columns:
        term = df[c].eqNullSafe(renamed[f"_key_{c}"])
        condition = term if condition is None else condition & term
    return df.join(renamed, condition, "left_semi")


# ---------------------------------------------------------------------------
# Landing files.

MANIFEST = "path string, modification_time timestamp, loaded_at timestamp, member string, status string, load_id string"


def new_landing_files(files: DataFrame, since: dt.datetime) -> DataFrame:
    """Landing files that arrived after ``since``."""
    return files.where(_after("modification_time", since))


def landing_incremental_rows(files: DataFrame, since: dt.datetime, ingested_at: dt.datetime) -> DataFrame:
    """Bronze rows of the files that arrived after ``since``, stamped ``ingested_at``."""
    return landing.landing_to_bronze(new_landing_files(files, since), ingested_at)


def load_landing_incremental(
    spark: SparkSession,
    files: DataFrame,
    bronze_path: str,
    manifest_path: str,
    since: dt.datetime,
    ingested_at: dt.datetime,
) -> DataFrame:
    """Append the new files' rows to bronze and record their sources.

    Each load first stores its plan, the paths it takes, under an id of its own;
    then it writes its bronze partition, then its manifest rows.  A load that was
    stopped is finished first, from its plan, so no row is lost or repeated,
    whatever files have come since.  The manifest has one row per source, a plain
    file or an archive member.  A ``refused`` source keeps no other member of its
    archive out of bronze; it is tried again by loads for which its file is new,
    as a corrected one is.  Refused sources and records are listed with their load
    in ``<manifest_path>-problems``.
    Returns the manifest rows of all loads done in this run.
    """
    configure(spark)
    plans = f"{manifest_path.rstrip('/')}-plans"
    stopped = []
    if fs.child_dirs(spark, plans):
        left = spark.read.parquet(plans).select("load_id").distinct().join(_manifest(spark, manifest_path), "load_id", "left_anti")
        stopped = sorted(str(r.load_id) for r in left.collect())  # loads that were stopped: none or one
    done = []
    for load_id in stopped:
        _finish_load(spark, files, plans, bronze_path, manifest_path, load_id)
        done.append(load_id)

    tried = _manifest(spark, manifest_path).groupBy("path", "member").agg(F.bool_or(F.col("status") != "refused").alias("settled"))
    settled = tried.groupBy("path").agg(F.bool_and("settled").alias("settled")).where("settled")
    fresh = new_landing_files(files, since).join(settled, "path", "left_anti")
    load_id = f"load-{uuid.uuid4().hex}"
    plan = fresh.select("path", "modification_time", F.lit(ingested_at).cast("timestamp").alias("loaded_at"), F.lit(load_id).alias("load_id"))
    replace_partitions(plan, plans, ["load_id"])
    if load_id in {name.removeprefix("load_id=") for name in fs.child_dirs(spark, plans)}:
        _finish_load(spark, files, plans, bronze_path, manifest_path, load_id)
        done.append(load_id)
    return _manifest(spark, manifest_path).where(F.col("load_id").isin(done))


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    """The stored manifest; without rows before the first load."""
    return spark.read.schema(MANIFEST).parquet(path) if fs.child_dirs(spark, path) else spark.createDataFrame([], MANIFEST)


def _finish_load(spark: SparkSession, files: DataFrame, plans: str, bronze_path: str, manifest_path: str, load_id: str) -> None:
    """Write the bronze partition and the manifest rows of a planned load; doing so again changes nothing."""
    plan = spark.read.parquet(plans).where(F.col("load_id") == load_id)
    ingested_at = F.lit(plan.first().loaded_at)
    taken = files.join(plan.select("path"), "path", "left_semi")
    loaded = _manifest(spark, manifest_path).where((F.col("status") == "loaded") & (F.col("load_id") != load_id))
    loaded = loaded.join(plan.select("path"), "path", "left_semi").select(F.col("path").alias("_path"), F.col("member").alias("_member"))

    def not_loaded(table: DataFrame) -> DataFrame:
        # Only archives that are tried again have loaded members, so these are few.
        same = (F.col("path") == F.col("_path")) & F.col("member").eqNullSafe(F.col("_member"))
        return table.join(F.broadcast(loaded), same, "left_anti")

    sources = not_loaded(landing.landing_sources(taken)).select("path", "member", "status")
    status = F.when(F.col("status") == "rejected", "refused").otherwise("loaded")
    marked = plan.join(sources, "path", "left").withColumn("status", status)
    rows = not_loaded(landing.landing_rows(taken))
    rows = rows.select(*RAW_COLUMNS, ingested_at.cast("timestamp").alias("ingestion_date"), F.lit(load_id).alias("load_id"))
    problems = landing.landing_problems(taken).withColumn("load_id", F.lit(load_id))
    replace_partitions(problems, f"{manifest_path.rstrip('/')}-problems", ["load_id"])
    replace_partitions(rows, bronze_path, ["load_id"])
    replace_partitions(marked, manifest_path, ["load_id"])


# ---------------------------------------------------------------------------
# Silver partitions.


def affected_dates(silver: DataFrame, since: dt.datetime) -> DataFrame:
    """Distinct event dates (NULL included) of rows loaded after ``since``."""
    return silver.where(_after("ingestion_date", since)).select("event_date").distinct()


def incremental_silver(silver: DataFrame, since: dt.datetime) -> DataFrame:
    """All typed rows, old and new, of the event dates that new loads touch."""
    # One row a day: the dates go to the events, not the events to them.
    dates = F.broadcast(affected_dates(silver, since).withColumnRenamed("event_date", "_date"))
    return silver.join(dates, silver["event_date"].eqNullSafe(dates["_date"]), "left_semi")


def reload_silver_partitions(
    spark: SparkSession, silver: DataFrame, silver_path: str, since: dt.datetime
) -> str:
    """Overwrite only the touched event_date partitions of a stored silver table.

    ``silver`` is the typed view of all of bronze; reruns with the same
    ``since`` write the same partitions with the same rows.
    """
    configure(spark)
    return replace_partitions(incremental_silver(silver, since), silver_path, ["event_date"])


# ---------------------------------------------------------------------------
# Gold merges.


def daily_kpi_changes(silver: DataFrame, since: dt.datetime) -> DataFrame:
    """daily_kpi rows of every day touched after ``since``, over all loads."""
    return facts.daily_kpi(incremental_silver(silver, since))


def merge_daily_kpi(spark: SparkSession, silver: DataFrame, table_path: str, since: dt.datetime) -> int:
    """Replace the touched days of a stored daily_kpi and add new ones."""
    return merge_by_key(spark, daily_kpi_changes(silver, since), table_path, ["date_key"])


def touched_users(silver: DataFrame, since: dt.datetime) -> DataFrame:
    return silver.where(_after("ingestion_date", since)).select("user_id").distinct()


def dim_users_changes(silver: DataFrame, since: dt.datetime) -> DataFrame:
    """dim_users rows of every user touched after ``since``, over all loads."""
    touched = _restrict_to(silver, touched_users(silver, since), ["user_id"])
    return touched.groupBy("user_id").agg(
        F.min("event_date").alias("first_seen_date"),
        revenue().alias("total_lifetime_revenue"),
    )


def merge_dim_users(spark: SparkSession, silver: DataFrame, table_path: str, since: dt.datetime) -> int:
    return merge_by_key(spark, dim_users_changes(silver, since), table_path, ["user_id"])


def user_metrics_upsert(stored: DataFrame, silver: DataFrame, since: dt.datetime) -> DataFrame:
    """The full user fact after new loads, from the stored fact and the new rows.

    Touched users are recomputed from all their rows; the others keep their
    stored counts.  Recency is refreshed for everyone against the latest
    event date of all rows, which new loads may have moved.
    """
    touched = touched_users(silver, since)
    recomputed = facts.fact_user_metrics(_restrict_to(silver, touched, ["user_id"])).drop("recency_days")
    kept = stored.drop("recency_days").join(
        touched.select(F.col("user_id").alias("_key")),
        stored["user_id"].eqNullSafe(F.col("_key")),
        "left_anti",
    )
    merged = kept.unionByName(recomputed)
    latest = silver.agg(F.max("event_date").alias("max_date"))
    # One-row aggregate: broadcasting it is bounded by construction.
    return merged.crossJoin(F.broadcast(latest)).select(
        *[c for c in merged.columns],
        F.datediff(F.col("max_date"), F.col("last_event_date")).alias("recency_days"),
    )


def merge_user_metrics(
    spark: SparkSession, stored: DataFrame, silver: DataFrame, table_path: str, since: dt.datetime
) -> int:
    """Write the upserted user fact as the table's next snapshot."""
    updated = user_metrics_upsert(stored, silver, since)
    return merge_by_key(spark, updated, table_path, ["user_id"])
