"""Text typing rules, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickmart.functions.casts import parse_event_time, parse_long, parse_price
from clickmart.operators import dimensions, facts
from clickmart.operators.refine import to_silver
from tests.edge_rows import edge_bronze

PRICES = {
    "100.00": Decimal("100.00"),
    "131072.01": Decimal("131072.01"),
    "12.345": Decimal("12.35"),
    "12.344": Decimal("12.34"),
    "-12.345": Decimal("-12.35"),
    "7": Decimal("7.00"),
    "007.5": Decimal("7.50"),
    "99999999.994": Decimal("99999999.99"),
    "99999999.995": None,
    "123456789.00": None,
    "1,299.00": None,
    "$5.00": None,
    "oops": None,
    "5.": None,
    ".5": None,
    " 5.00": None,
    "1e3": None,
    "123456789012345678901234567890": None,
}
IDS = {"12": 12, "-1": -1, "0012": 12, "x": None, "N/A": None, "10O1": None, " 5": None,
       "+5": None, "12.0": None, "9223372036854775807": 9223372036854775807,
       "9223372036854775808": None}
TIMES = {
    "2019-10-01 00:45:20 UTC": dt.datetime(2019, 10, 1, 0, 45, 20),
    "2019-10-01 00:45:20": dt.datetime(2019, 10, 1, 0, 45, 20),
    "2020-02-29 23:59:59 UTC": dt.datetime(2020, 2, 29, 23, 59, 59),
    "2019-02-29 00:00:00 UTC": None,
    "2019-13-45 25:61:00 UTC": None,
    "2019-10-01T00:45:20": None,
    "2019-10-01 00:45:20 UTC ": None,
    "2019-1-01 00:45:20": None,
    "1570000000": None,
    "NaT": None,
    "--": None,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def _typed(spark, parse, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(parse(F.col("t"))).collect()]


def test_prices(spark, ansi):
    assert _typed(spark, parse_price, list(PRICES)) == list(PRICES.values())


def test_ids(spark, ansi):
    assert _typed(spark, parse_long, list(IDS)) == list(IDS.values())


def test_times_ignore_session_zone(spark, ansi):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(v,) for v in TIMES], "t string")
        epochs = [r[0] for r in df.select(F.unix_seconds(parse_event_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = [
        int(t.replace(tzinfo=dt.timezone.utc).timestamp()) if t else None for t in TIMES.values()
    ]
    assert epochs == expected


def test_edge_rows_type_into_silver(spark, ansi):
    silver = to_silver(edge_bronze(spark))
    rows = silver.collect()
    assert len(rows) == 13
    assert sum(r.event_time is None for r in rows) == 1
    assert sum(r.product_id is None for r in rows) == 1
    assert sum(r.price is None for r in rows) == 1
    assert any(r.price == Decimal("131072.01") for r in rows)
    assert silver.schema["price"].dataType.simpleString() == "decimal(10,2)"


def test_edge_dimension_counts(spark, ansi):
    silver = to_silver(edge_bronze(spark))
    assert dimensions.dim_date(silver).count() == 58
    assert dimensions.dim_categories(silver).count() == 5
    assert dimensions.dim_products(silver).count() == 5
    assert dimensions.dim_brands(silver).count() == 3
    assert dimensions.dim_users(silver).count() == 6
    kpi = {r.date_key: r for r in facts.daily_kpi(silver).collect()}
    assert len(kpi) == 8 and None in kpi
    first = kpi[20191005]
    assert (first.total_events, first.unique_users, first.views, first.purchases) == (3, 1, 1, 1)
    assert first.total_revenue == Decimal("100.00") and first.conversion_rate == 1.0
    mixed = kpi[20191007]
    assert (mixed.total_events, mixed.unique_users, mixed.total_sessions, mixed.views) == (4, 2, 2, 3)
    assert mixed.avg_price == Decimal("23.500000") and mixed.conversion_rate == 0.0
    assert kpi[20191031].conversion_rate is None
    hourly = {(r.date_key, r.hour): r for r in facts.fact_hourly_traffic(silver).collect()}
    assert hourly[(20191005, 11)].carts == 1
    products = {r.product_id: r for r in dimensions.dim_product_enriched(silver).collect()}
    assert products[10].category_code == "gadgets.phone"
    assert products[20].category_level_4 == "gas"


def test_line_end_behind_a_value_gives_null(spark):
    row = spark.createDataFrame([("12\n", "1.50\n", "2019-10-05 06:00:00 UTC\n")], "a string, b string, c string")
    typed = row.select(parse_long(F.col("a")), parse_price(F.col("b")), parse_event_time(F.col("c")))
    assert tuple(typed.first()) == (None, None, None)
