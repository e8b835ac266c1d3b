"""Every query as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the warehouse inputs as Parquet tables:
``event_rows`` (bronze event rows), ``landing_files`` (a binary listing of
the landing area) and ``feature_windows`` (label windows).  Each function
types bronze the same way and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import audits, cohorts, customers, dimensions, drift, facts, features, models, related, reports, session_repair, sessions
from clickmart.operators.refine import dedup_events, quarantine, to_silver, with_category_levels
from clickmart.plans import catalog, incremental, jobs, refresh
from clickmart.session import scratch_path
from clickmart.sinks.parquet import read_complete
from clickmart.sources import landing
from clickmart.sources.tables import read_bronze, read_table, table_path


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bronze(spark, table_path(tables_dir, "event_rows"))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_silver(bronze(spark, tables_dir))


def bronze_to_silver(spark, tables_dir):
    return silver(spark, tables_dir)


def dim_date(spark, tables_dir):
    return dimensions.dim_date(silver(spark, tables_dir))


def dim_categories(spark, tables_dir):
    return dimensions.dim_categories(silver(spark, tables_dir))


def dim_products(spark, tables_dir):
    return dimensions.dim_products(silver(spark, tables_dir))


def dim_brands(spark, tables_dir):
    return dimensions.dim_brands(silver(spark, tables_dir))


def dim_users(spark, tables_dir):
    return dimensions.dim_users(silver(spark, tables_dir))


def dim_product_enriched(spark, tables_dir):
    return dimensions.dim_product_enriched(silver(spark, tables_dir))


def dim_products_keyed(spark, tables_dir):
    return dimensions.dim_products_keyed(silver(spark, tables_dir))


def dim_users_keyed(spark, tables_dir):
    return dimensions.dim_users_keyed(silver(spark, tables_dir))


def daily_kpi(spark, tables_dir):
    return facts.daily_kpi(silver(spark, tables_dir))


def daily_kpi_extended(spark, tables_dir):
    return facts.daily_kpi(silver(spark, tables_dir), extended=True)


def approx_daily_kpi(spark, tables_dir):
    return facts.approx_daily_kpi(silver(spark, tables_dir))


def fact_product_daily(spark, tables_dir):
    return facts.fact_product_daily(silver(spark, tables_dir))


def fact_product_daily_extended(spark, tables_dir):
    return facts.fact_product_daily(silver(spark, tables_dir), extended=True)


def approx_product_daily_reach(spark, tables_dir):
    return facts.approx_product_daily_reach(silver(spark, tables_dir))


def fact_user_metrics(spark, tables_dir):
    return facts.fact_user_metrics(silver(spark, tables_dir))


def fact_hourly_traffic(spark, tables_dir):
    return facts.fact_hourly_traffic(silver(spark, tables_dir))


def fact_user_daily(spark, tables_dir):
    return facts.fact_user_daily(silver(spark, tables_dir))


def user_features(spark, tables_dir):
    return features.user_features(silver(spark, tables_dir))


def churn_training_set(spark, tables_dir):
    return features.churn_training_set(silver(spark, tables_dir))


def propensity_training_set(spark, tables_dir):
    return features.propensity_training_set(silver(spark, tables_dir))


def training_sets_by_window(spark, tables_dir):
    windows = read_table(spark, tables_dir, "feature_windows")
    return features.training_sets_by_window(silver(spark, tables_dir), windows)


def daily_revenue_trend(spark, tables_dir):
    events = silver(spark, tables_dir)
    return reports.daily_revenue_trend(facts.fact_product_daily(events), dimensions.dim_date(events))


def top_categories_by_views(spark, tables_dir):
    events = silver(spark, tables_dir)
    return reports.top_categories_by_views(
        facts.fact_product_daily(events), dimensions.dim_product_enriched(events)
    )


def events_with_category_levels(spark, tables_dir):
    return with_category_levels(silver(spark, tables_dir))


def category_drilldown(spark, tables_dir):
    return reports.category_drilldown(silver(spark, tables_dir))


def funnel_by_day(spark, tables_dir):
    return reports.funnel_by_day(silver(spark, tables_dir))


def funnel_by_category(spark, tables_dir):
    return reports.funnel_by_category(silver(spark, tables_dir))


def category_view_share(spark, tables_dir):
    return reports.category_view_share(silver(spark, tables_dir))


def revenue_by_category_day(spark, tables_dir):
    return reports.revenue_by_category_day(silver(spark, tables_dir))


def daily_top_categories(spark, tables_dir):
    return reports.daily_top_categories(silver(spark, tables_dir))


def purchase_price_quantiles(spark, tables_dir):
    return reports.purchase_price_quantiles(silver(spark, tables_dir))


def product_performance(spark, tables_dir):
    return reports.product_performance(silver(spark, tables_dir))


def brand_funnel(spark, tables_dir):
    return reports.brand_funnel(silver(spark, tables_dir))


def top_products_by_views(spark, tables_dir):
    return reports.top_products_by_views(silver(spark, tables_dir))


def top_brands_by_revenue(spark, tables_dir):
    return reports.top_brands_by_revenue(silver(spark, tables_dir))


def top_spenders(spark, tables_dir):
    return reports.top_spenders(silver(spark, tables_dir))


def brand_revenue_by_month(spark, tables_dir):
    return reports.brand_revenue_by_month(silver(spark, tables_dir))


def product_price_range(spark, tables_dir):
    return reports.product_price_range(silver(spark, tables_dir))


def conversion_by_hour(spark, tables_dir):
    return reports.conversion_by_hour(silver(spark, tables_dir))


def hourly_traffic_profile(spark, tables_dir):
    return reports.hourly_traffic_profile(silver(spark, tables_dir))


def weekday_kpi(spark, tables_dir):
    return reports.weekday_kpi(silver(spark, tables_dir))


def monthly_kpi(spark, tables_dir):
    return reports.monthly_kpi(silver(spark, tables_dir))


def missing_event_days(spark, tables_dir):
    return reports.missing_event_days(silver(spark, tables_dir))


def rolling_7day_active_users(spark, tables_dir):
    return reports.rolling_7day_active_users(silver(spark, tables_dir))


def user_activity_buckets(spark, tables_dir):
    return reports.user_activity_buckets(silver(spark, tables_dir))


def user_event_count_quantiles(spark, tables_dir):
    return reports.user_event_count_quantiles(silver(spark, tables_dir))


def session_summary(spark, tables_dir):
    return sessions.session_summary(silver(spark, tables_dir))


def session_funnel_by_day(spark, tables_dir):
    return sessions.session_funnel_by_day(silver(spark, tables_dir))


def cart_abandonment_by_day(spark, tables_dir):
    return sessions.cart_abandonment_by_day(silver(spark, tables_dir))


def session_user_conflicts(spark, tables_dir):
    return sessions.session_user_conflicts(silver(spark, tables_dir))


def new_vs_returning_daily(spark, tables_dir):
    return cohorts.new_vs_returning_daily(silver(spark, tables_dir))


def cohort_retention_weekly(spark, tables_dir):
    return cohorts.cohort_retention_weekly(silver(spark, tables_dir))


def cohort_revenue_monthly(spark, tables_dir):
    return cohorts.cohort_revenue_monthly(silver(spark, tables_dir))


def repeat_purchase_rate(spark, tables_dir):
    return cohorts.repeat_purchase_rate(silver(spark, tables_dir))


def user_first_purchase(spark, tables_dir):
    return cohorts.user_first_purchase(silver(spark, tables_dir))


def bronze_cast_audit(spark, tables_dir):
    return audits.bronze_cast_audit(bronze(spark, tables_dir))


def silver_quarantine(spark, tables_dir):
    return quarantine(bronze(spark, tables_dir))


def silver_dedup(spark, tables_dir):
    return dedup_events(silver(spark, tables_dir))


def event_type_counts(spark, tables_dir):
    return audits.event_type_counts(silver(spark, tables_dir))


def late_arrival_report(spark, tables_dir):
    return audits.late_arrival_report(silver(spark, tables_dir))


def duplicate_load_report(spark, tables_dir):
    return audits.duplicate_load_report(bronze(spark, tables_dir))


def product_category_conflicts(spark, tables_dir):
    return audits.product_category_conflicts(silver(spark, tables_dir))


def daily_active_users_by_category(spark, tables_dir):
    return reports.daily_active_users_by_category(silver(spark, tables_dir))


def brand_category_matrix(spark, tables_dir):
    return reports.brand_category_matrix(silver(spark, tables_dir))


def price_change_log(spark, tables_dir):
    return reports.price_change_log(silver(spark, tables_dir))


def daily_kpi_restatements(spark, tables_dir):
    return reports.daily_kpi_restatements(silver(spark, tables_dir))


def dim_product_history(spark, tables_dir):
    return dimensions.dim_product_history(silver(spark, tables_dir))


def session_length_histogram(spark, tables_dir):
    return sessions.session_length_histogram(silver(spark, tables_dir))


def related_products(spark, tables_dir):
    return related.related_products(silver(spark, tables_dir))


def null_rates_by_load(spark, tables_dir):
    return audits.null_rates_by_load(bronze(spark, tables_dir))


# ---------------------------------------------------------------------------
# Landing area, jobs that write, and incremental loads.

# Load stamp of the batch landing load, fixed so that reruns are repeatable.
LANDING_LOAD_TIME = dt.datetime(2020, 1, 15, tzinfo=dt.timezone.utc)
# Files that arrived after this time count as new for the incremental landing load.
LANDING_SINCE = dt.datetime(2019, 12, 2, 0, 1, 30, tzinfo=dt.timezone.utc)
# Bronze loads after this time count as new for the incremental silver and gold jobs.
SILVER_SINCE = dt.datetime(2019, 12, 1, tzinfo=dt.timezone.utc)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def landing_to_bronze(spark, tables_dir):
    return landing.landing_to_bronze(landing_files(spark, tables_dir), LANDING_LOAD_TIME)


def landing_member_audit(spark, tables_dir):
    return landing.landing_member_audit(landing_files(spark, tables_dir))


def landing_load_problems(spark, tables_dir):
    return landing.landing_problems(landing_files(spark, tables_dir))


def landing_incremental_load(spark, tables_dir):
    return incremental.landing_incremental_rows(
        landing_files(spark, tables_dir), LANDING_SINCE, LANDING_LOAD_TIME
    )


def gold_reconciliation(spark, tables_dir):
    raw = bronze(spark, tables_dir)
    events = to_silver(raw)
    return audits.gold_reconciliation(
        raw,
        events,
        dimensions.dim_users(events),
        facts.daily_kpi(events),
        facts.fact_product_daily(events),
        facts.fact_user_metrics(events),
        facts.fact_hourly_traffic(events),
    )


def silver_to_gold(spark, tables_dir):
    """Type silver once into a stored table, then rebuild gold from it.

    Both land in a fresh folder under the session's checkpoint folder; the
    nine gold writes scan typed, date-partitioned Parquet instead of typing
    bronze nine times.
    """
    out = scratch_path(spark, "gold")
    silver_path = jobs.type_silver(spark, table_path(tables_dir, "event_rows"), f"{out}/silver")
    stored = read_complete(spark, silver_path)
    paths = jobs.build_gold(spark, stored, f"{out}/gold", bronze=bronze(spark, tables_dir))
    return jobs.table_summary(spark, paths)


def full_refresh(spark, tables_dir):
    """Landing area to training sets, into a fresh folder under the checkpoint folder."""
    out = scratch_path(spark, "warehouse")
    paths = jobs.full_refresh(spark, landing_files(spark, tables_dir), out, LANDING_LOAD_TIME)
    return jobs.table_summary(spark, paths)


def publish_catalog(spark, tables_dir):
    """Every layer as catalog tables, stored in a fresh folder under the checkpoint folder."""
    return catalog.publish_catalog(spark, bronze(spark, tables_dir), scratch_path(spark, "catalog"))


# The account of the crawler that makes up a tenth of the traffic.
CRAWLER = 487000017


def purge_users(spark, tables_dir, user_ids=(CRAWLER,)):
    """Publish every layer into a fresh folder, then purge accounts from it."""
    root = scratch_path(spark, "catalog")
    catalog.publish_catalog(spark, bronze(spark, tables_dir), root)
    return catalog.purge_users(spark, root, user_ids)


def nightly_refresh(spark, tables_dir):
    """Publish what was loaded up to a day into a fresh folder, then take in all later loads."""
    root = scratch_path(spark, "catalog")
    events = bronze(spark, tables_dir)
    later = F.coalesce(F.col("ingestion_date") > F.lit(SILVER_SINCE).cast("timestamp"), F.lit(False))
    catalog.publish_catalog(spark, events.where(~later), root)
    return refresh.refresh_catalog(spark, events, root, SILVER_SINCE)


def session_id_repair(spark, tables_dir):
    return session_repair.repair_session_ids(silver(spark, tables_dir))


def rfm_segments(spark, tables_dir):
    return customers.rfm_segments(silver(spark, tables_dir))


def open_carts(spark, tables_dir):
    return customers.open_carts(silver(spark, tables_dir))


def purchase_journeys(spark, tables_dir):
    return customers.purchase_journeys(silver(spark, tables_dir))


def incremental_silver_load(spark, tables_dir):
    return incremental.incremental_silver(silver(spark, tables_dir), SILVER_SINCE)


def daily_kpi_merge(spark, tables_dir):
    return incremental.daily_kpi_changes(silver(spark, tables_dir), SILVER_SINCE)


def dim_users_upsert(spark, tables_dir):
    return incremental.dim_users_changes(silver(spark, tables_dir), SILVER_SINCE)


def user_metrics_upsert(spark, tables_dir):
    """The user fact as stored before the new loads, upserted with them."""
    events = silver(spark, tables_dir)
    since = F.lit(SILVER_SINCE).cast("timestamp")
    stored = facts.fact_user_metrics(events.where(F.col("ingestion_date") <= since))
    return incremental.user_metrics_upsert(stored, events, SILVER_SINCE)


# ---------------------------------------------------------------------------
# Models.


def churn_model_scores(spark, tables_dir):
    return models.model_scores(churn_training_set(spark, tables_dir), "churn_probability")


def propensity_model_scores(spark, tables_dir):
    return models.model_scores(propensity_training_set(spark, tables_dir), "purchase_probability")


def next_month_churn_scores(spark, tables_dir):
    return models.next_month_churn_scores(silver(spark, tables_dir))


def feature_drift_by_window(spark, tables_dir, baseline_window="oct_nov_monthly"):
    return drift.feature_drift(training_sets_by_window(spark, tables_dir), baseline_window)


def model_backtest(spark, tables_dir):
    """Backtest into a fresh folder under the checkpoint folder; its scores."""
    windows = read_table(spark, tables_dir, "feature_windows")
    paths = jobs.backtest_models(spark, silver(spark, tables_dir), windows, scratch_path(spark, "backtest"))
    return read_complete(spark, paths["model_backtest"])
