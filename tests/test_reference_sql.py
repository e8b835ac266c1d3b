"""Every query with a reference statement returns exactly its rows."""

from __future__ import annotations

import pytest

from clickmart.operators.reference_sql import available, reference_sql
from clickmart.plans import from_tables
from tests.compare import assert_same

# Queries whose row order is part of the result.
ORDERED = {"dim_users", "daily_revenue_trend", "top_categories_by_views", "top_products_by_views",
           "top_brands_by_revenue", "top_spenders"}
NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    df = getattr(from_tables, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd_rows(spark, odd_dir, name):
    df = getattr(from_tables, name)(spark, odd_dir)
    assert_same(df, odd_dir, reference_sql(name), ordered=name in ORDERED)
