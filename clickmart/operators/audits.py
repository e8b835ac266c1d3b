"""Data-quality audits of bronze and silver, and gold reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.casts import parse_event_time, parse_long, parse_price, utc_date
from clickmart.functions.measures import ratio
from clickmart.schema import RAW_COLUMNS, RECOGNISED_EVENT_TYPES

_TYPED_FIELDS = {
    "event_time": parse_event_time,
    "product_id": parse_long,
    "category_id": parse_long,
    "price": parse_price,
    "user_id": parse_long,
}


def bronze_cast_audit(bronze: DataFrame) -> DataFrame:
    """Per load: rows, and values present as text that fail to type, per field."""
    bad = [
        F.count_if(F.col(name).isNotNull() & parse(F.col(name)).isNull()).alias(f"bad_{name}")
        for name, parse in _TYPED_FIELDS.items()
    ]
    return bronze.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"), *bad)


def event_type_counts(silver: DataFrame) -> DataFrame:
    """Rows, users and date range per exact event-type text."""
    grouped = silver.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    recognised = F.coalesce(F.col("event_type").isin(*RECOGNISED_EVENT_TYPES), F.lit(False))
    return grouped.withColumn("recognised", recognised)


def late_arrival_report(silver: DataFrame) -> DataFrame:
    """Rows per load and days between event date and load date."""
    lateness = F.datediff(utc_date(F.col("ingestion_date")), F.col("event_date"))
    return silver.groupBy("ingestion_date", lateness.alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def duplicate_load_report(bronze: DataFrame) -> DataFrame:
    """Raw rows loaded more than once: copies, distinct loads, first and last load."""
    # Copies are brought together once; counting their loads then moves no row again.
    grouped = bronze.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingestion_date").alias("loads"),
        F.min("ingestion_date").alias("first_load"),
        F.max("ingestion_date").alias("last_load"),
    )
    return grouped.where(F.col("copies") > 1)


def product_category_conflicts(silver: DataFrame) -> DataFrame:
    """Products seen under two or more category codes, with first and latest code."""
    known = silver.where(
        F.col("product_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("category_code").isNotNull()
    )
    stamped = F.struct("event_time", "category_code")
    grouped = known.groupBy("product_id").agg(
        F.count_distinct("category_code").alias("codes"),
        F.min(stamped)["category_code"].alias("first_code"),
        F.max(stamped)["category_code"].alias("latest_code"),
    )
    return grouped.where(F.col("codes") >= 2)


RECONCILIATION_CHECKS = (
    "silver_rows",
    "daily_events",
    "product_events",
    "user_events",
    "hourly_events",
    "product_revenue",
    "user_revenue",
    "dim_user_revenue",
    "hourly_carts",
)


def gold_reconciliation(
    bronze: DataFrame,
    silver: DataFrame,
    dim_users: DataFrame,
    daily_kpi: DataFrame,
    fact_product_daily: DataFrame,
    fact_user_metrics: DataFrame,
    fact_hourly_traffic: DataFrame,
) -> DataFrame:
    """One row per cross-table check: actual, expected and whether they agree.

    Each table contributes a one-row total; the totals are combined by
    broadcast cross joins of single rows, so the checks cost one scan each.
    """

    def total(df: DataFrame, **sums) -> DataFrame:
        return df.agg(
            *[
                F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,2)").alias(name)
                if col != "*"
                else F.count(F.lit(1)).cast("decimal(38,2)").alias(name)
                for name, col in sums.items()
            ]
        )

    parts = [
        total(bronze, bronze_rows="*"),
        total(silver, silver_rows="*"),
        total(daily_kpi, daily_events="total_events", daily_revenue="total_revenue"),
        total(
            fact_product_daily,
            product_events="total_events",
            product_revenue="total_revenue",
            product_carts="carts",
        ),
        total(fact_user_metrics, user_events="total_events", user_revenue="total_spent"),
        total(dim_users, dim_user_revenue="total_lifetime_revenue"),
        total(fact_hourly_traffic, hourly_events="total_events", hourly_carts="carts"),
    ]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(F.broadcast(part))
    pairs = {
        "silver_rows": ("silver_rows", "bronze_rows"),
        "daily_events": ("daily_events", "silver_rows"),
        "product_events": ("product_events", "silver_rows"),
        "user_events": ("user_events", "silver_rows"),
        "hourly_events": ("hourly_events", "silver_rows"),
        "product_revenue": ("product_revenue", "daily_revenue"),
        "user_revenue": ("user_revenue", "daily_revenue"),
        "dim_user_revenue": ("dim_user_revenue", "daily_revenue"),
        "hourly_carts": ("hourly_carts", "product_carts"),
    }
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                F.col(actual).alias("actual"),
                F.col(expected).alias("expected"),
            )
            for name, (actual, expected) in pairs.items()
        ]
    )
    return row.select(F.explode(checks).alias("c")).select(
        "c.check_name",
        "c.actual",
        "c.expected",
        (F.col("c.actual") == F.col("c.expected")).alias("passed"),
    )


class ReconciliationError(RuntimeError):
    """Raised when a gold rebuild fails one of its cross-table checks."""


def assert_reconciled(checks: DataFrame) -> DataFrame:
    """Fail when any check does not pass; the check table has one row per check."""
    failed = [r.check_name for r in checks.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise ReconciliationError(f"gold reconciliation failed: {', '.join(sorted(failed))}")
    return checks


def null_rates_by_load(bronze: DataFrame) -> DataFrame:
    """Per load and raw text column: rows, missing values and their share."""
    counts = bronze.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS))
    columns = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in RAW_COLUMNS))).alias("c")
    return counts.select("ingestion_date", "rows", columns).select(
        "ingestion_date", "c.column_name", "rows", "c.nulls", ratio(F.col("c.nulls"), F.col("rows")).alias("null_rate")
    )
