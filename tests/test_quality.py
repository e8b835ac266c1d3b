"""Laws for queries without an exact statement: tolerances, keys, models, plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickmart.operators import facts, reports
from clickmart.plans import from_tables


def test_approx_daily_kpi_within_five_percent(spark, sf001):
    exact = {r.date_key: r for r in from_tables.daily_kpi(spark, sf001).collect()}
    approx = {r.date_key: r for r in from_tables.approx_daily_kpi(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        for col in ("unique_users", "total_sessions"):
            assert abs(a[col] - e[col]) <= 0.05 * e[col]
        assert (a.total_events, a.views, a.total_revenue) == (e.total_events, e.views, e.total_revenue)


def test_approx_reach_within_five_percent(spark, sf001):
    exact = from_tables.fact_product_daily_extended(spark, sf001).select(
        "product_id", "date_key", "unique_users", "total_sessions"
    )
    approx = from_tables.approx_product_daily_reach(spark, sf001)
    joined = approx.alias("a").join(
        exact.alias("e"),
        F.col("a.product_id").eqNullSafe(F.col("e.product_id")) & F.col("a.date_key").eqNullSafe(F.col("e.date_key")),
    )
    bad = joined.where(
        (F.abs(F.col("a.unique_users") - F.col("e.unique_users")) > 0.05 * F.col("e.unique_users"))
        | (F.abs(F.col("a.total_sessions") - F.col("e.total_sessions")) > 0.05 * F.col("e.total_sessions"))
    )
    assert joined.count() == approx.count() == exact.count()
    assert bad.count() == 0


def _rank_ok(values, got, q, slack):
    values = sorted(values)
    n = len(values)
    k = max(1, math.ceil(q * n))
    positions = [j + 1 for j, v in enumerate(values) if v == got]
    return any(abs(j - k) <= slack * n + 1 for j in positions)


def test_user_event_count_quantiles(spark, sf001):
    events = from_tables.silver(spark, sf001)
    counts = [r.n for r in events.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("n")).collect()]
    got = {r.quantile: r.events for r in reports.user_event_count_quantiles(events).collect()}
    assert got[1.0] == max(counts)
    for q in (0.5, 0.9, 0.99, 0.999):
        assert _rank_ok(counts, got[q], q, 0.001)


def test_purchase_price_quantiles(spark, sf001):
    events = from_tables.silver(spark, sf001)
    got = from_tables.purchase_price_quantiles(spark, sf001).collect()
    products = from_tables.dim_product_enriched(spark, sf001).select("product_id", "category_level_1")
    values = (
        events.where("event_type = 'purchase' AND price IS NOT NULL AND product_id IS NOT NULL")
        .join(products, "product_id")
        .groupBy("category_level_1")
        .agg(F.collect_list("price").alias("v"))
    )
    by_level = {r.category_level_1: r.v for r in values.collect()}
    assert len(got) == len(by_level)
    for row in got:
        prices = by_level[row.category_level_1]
        assert row.purchases == len(prices)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(prices, row[name], q, 0.01)


def test_surrogate_keys_are_distinct_and_stable(spark, sf001, sf0001):
    big = from_tables.dim_products_keyed(spark, sf001)
    small = from_tables.dim_products_keyed(spark, sf0001)
    assert big.select("product_key").distinct().count() == big.count()
    joined = big.join(small.withColumnRenamed("product_key", "k2"), "product_id")
    assert joined.where(F.col("product_key") != F.col("k2")).count() == 0
    users = from_tables.dim_users_keyed(spark, sf001)
    assert users.select("user_key").distinct().count() == users.count()
    assert users.where(F.col("user_key").isNull() | F.col("user_id").isNull()).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_as_take_ordered(spark, sf0001):
    plan = _plan(from_tables.top_products_by_views(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_only_landing_runs_python(spark, sf0001):
    assert "PythonMapInArrow" in _plan(from_tables.landing_to_bronze(spark, sf0001)) or "MapInArrow" in _plan(
        from_tables.landing_to_bronze(spark, sf0001)
    )
    for name in ("daily_kpi", "churn_training_set", "category_drilldown", "session_summary"):
        plan = _plan(getattr(from_tables, name)(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(from_tables.dim_brands(spark, sf0001))
    assert "ReadSchema: struct<brand:string>" in plan


def test_facts_reconcile(spark, sf001):
    checks = from_tables.gold_reconciliation(spark, sf001)
    assert checks.where(~F.col("passed")).count() == 0
    assert facts.fact_user_metrics is not None
