"""Batch jobs: landing → bronze → silver → gold, and the training sets.

Each stage reads its predecessor from storage, so stages share nothing but
committed tables: lineage is cut at every layer, a lost executor costs at
most one stage's tasks, and rerunning a stage replaces its output whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import audits, dimensions, facts, features, models
from clickmart.operators.refine import dedup_events, split_quarantine, to_silver
from clickmart.schema import RAW_COLUMNS
from clickmart.session import configure
from clickmart.sinks.parquet import read_complete, write_layer, write_partitioned
from clickmart.sources import exports, landing
from clickmart.sources.tables import read_bronze

# Gold tables in build order, with the builder of each.
GOLD_BUILDERS = {
    "dim_date": dimensions.dim_date,
    "dim_categories": dimensions.dim_categories,
    "dim_products": dimensions.dim_products,
    "dim_brands": dimensions.dim_brands,
    "dim_users": dimensions.dim_users,
    "daily_kpi": facts.daily_kpi,
    "fact_product_daily": facts.fact_product_daily,
    "fact_user_metrics": facts.fact_user_metrics,
    "fact_hourly_traffic": facts.fact_hourly_traffic,
}


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def load_landing(
    spark: SparkSession,
    files: DataFrame,
    bronze_path: str,
    ingested_at: dt.datetime,
    on_rejected: str = "report",
) -> str:
    """Load every CSV source of the landing listing into bronze, replacing it.

    Whatever can't be loaded is left out and listed in a table of problems beside
    bronze, at ``<bronze_path>_problems``, which is written first and replaced too.
    With ``on_rejected="fail"`` the job stops before writing anything if a whole
    source is refused, and names the sources.
    """
    configure(spark)
    if on_rejected == "fail" and (refused := landing.rejected_sources(files)):
        raise landing.RejectedSourceError(refused)
    write_layer(landing.landing_problems(files), f"{bronze_path.rstrip('/')}_problems")
    return write_layer(landing.landing_to_bronze(files, ingested_at), bronze_path)


def load_csv_exports(
    spark: SparkSession, folder: str, bronze_path: str, ingested_at: dt.datetime, split_bytes: int = exports.SPLIT_BYTES
) -> str:
    """Load plain CSV exports of any size into bronze, replacing it.

    Files whose header lacks one of the nine columns, and records whose fields don't
    fit their header, are left out and listed at ``<bronze_path>_problems``.
    """
    records, refused = exports.read_exports(spark, folder, split_bytes)
    checked = Observation("csv exports")
    watched = records.observe(checked, F.count_if("faulty").alias("faulty"))
    stamp = F.lit(ingested_at).cast("timestamp").alias("ingestion_date")
    write_layer(watched.where("NOT faulty").select(*RAW_COLUMNS, stamp), bronze_path)
    problems = refused.select("path", F.lit("header").alias("problem"))
    if checked.get["faulty"]:
        problems = problems.unionByName(records.where("faulty").select("path", F.lit("fields").alias("problem")))
    write_layer(problems, f"{bronze_path.rstrip('/')}_problems")
    return bronze_path


def type_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> str:
    """Type bronze into silver, partitioned by event_date, replacing it."""
    configure(spark)
    silver = to_silver(read_bronze(spark, bronze_path))
    return write_partitioned(silver, silver_path, ["event_date"])


def type_silver_with_quarantine(
    spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str
) -> tuple[str, str]:
    """Typed good rows to silver, raw bad rows with a reason to a quarantine table."""
    configure(spark)
    good, bad = split_quarantine(read_bronze(spark, bronze_path))
    write_partitioned(good, silver_path, ["event_date"])
    write_layer(bad, quarantine_path)
    return silver_path, quarantine_path


def build_gold(
    spark: SparkSession, silver: DataFrame, gold_dir: str, bronze: DataFrame | None = None
) -> dict[str, str]:
    """Rebuild all five dimensions and four facts from silver, then reconcile them.

    The hourly fact is partitioned by date_key.  After writing, the checks of
    :func:`audits.gold_reconciliation` run over the stored tables and the
    job fails if any does not pass.
    """
    configure(spark)
    paths = {}
    for name, build in GOLD_BUILDERS.items():
        path = _join(gold_dir, name)
        table = build(silver)
        if name == "fact_hourly_traffic":
            write_partitioned(table, path, ["date_key"])
        else:
            write_layer(table, path)
        paths[name] = path
    stored = {name: read_complete(spark, path) for name, path in paths.items()}
    checks = audits.gold_reconciliation(
        bronze if bronze is not None else silver,
        silver,
        stored["dim_users"],
        stored["daily_kpi"],
        stored["fact_product_daily"],
        stored["fact_user_metrics"],
        stored["fact_hourly_traffic"],
    )
    audits.assert_reconciled(checks)
    return paths


def build_training_sets(
    spark: SparkSession,
    silver: DataFrame,
    out_dir: str,
    window: features.LabelWindow = features.MONTHLY_WINDOW,
) -> dict[str, str]:
    """Write the churn and propensity training sets for one label window."""
    configure(spark)
    churn = write_layer(features.churn_training_set(silver, window), _join(out_dir, "churn_training_set"))
    propensity = write_layer(
        features.propensity_training_set(silver, window), _join(out_dir, "propensity_training_set")
    )
    return {"churn_training_set": churn, "propensity_training_set": propensity}


def build_windowed_training_sets(
    spark: SparkSession, silver: DataFrame, windows: DataFrame, out_path: str
) -> str:
    """One training table for every configured window, partitioned by window_name."""
    configure(spark)
    table = features.training_sets_by_window(silver, windows)
    return write_partitioned(table, out_path, ["window_name"])


def full_refresh(
    spark: SparkSession, files: DataFrame, root: str, ingested_at: dt.datetime
) -> dict[str, str]:
    """Landing → bronze → silver → gold → training sets, each stage from storage.

    Every stage overwrites its tables, so rerunning after a stop at any
    point leaves all tables complete and consistent with the landing area.
    """
    bronze_path = load_landing(spark, files, _join(root, "bronze"), ingested_at)
    silver_path = type_silver(spark, bronze_path, _join(root, "silver"))
    silver = read_complete(spark, silver_path)
    bronze = read_complete(spark, bronze_path)
    paths = {"bronze": bronze_path, "silver": silver_path}
    paths.update(build_gold(spark, silver, _join(root, "gold"), bronze=bronze))
    paths.update(build_training_sets(spark, silver, _join(root, "training")))
    return paths


def table_summary(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """(table, path, rows) for written tables, read back from storage."""
    parts = [
        read_complete(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, path in paths.items()
    ]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def write_dedup_silver(spark: SparkSession, silver: DataFrame, out_path: str) -> str:
    """Silver with one row per distinct event, partitioned by event_date."""
    configure(spark)
    return write_partitioned(dedup_events(silver), out_path, ["event_date"])


def build_user_daily(spark: SparkSession, silver: DataFrame, out_path: str) -> str:
    """The per-user, per-day activity fact, partitioned by date_key."""
    configure(spark)
    return write_partitioned(facts.fact_user_daily(silver), out_path, ["date_key"])


def backtest_models(spark: SparkSession, silver: DataFrame, windows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the windowed training sets, each window's scores from earlier windows, and how good they are."""
    configure(spark)
    training = build_windowed_training_sets(spark, silver, windows, _join(out_dir, "training_sets_by_window"))
    scores = write_layer(models.model_backtest(read_complete(spark, training), windows), _join(out_dir, "model_backtest"))
    quality = write_layer(models.backtest_quality(read_complete(spark, scores)), _join(out_dir, "model_backtest_quality"))
    return {"training_sets_by_window": training, "model_backtest": scores, "model_backtest_quality": quality}
