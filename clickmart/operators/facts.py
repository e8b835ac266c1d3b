"""Gold facts: daily KPIs, product-day, user lifetime, hourly traffic, user-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.measures import (
    avg_price,
    carts,
    date_key,
    event_hour,
    purchases,
    ratio,
    revenue,
    views,
)

DAILY_KPI_COLUMNS = (
    "date_key",
    "total_events",
    "unique_users",
    "total_sessions",
    "views",
    "purchases",
    "total_revenue",
    "avg_price",
    "conversion_rate",
)


def _kpi_measures(distinct=F.count_distinct):
    return [
        F.count(F.lit(1)).alias("total_events"),
        distinct("user_id").alias("unique_users"),
        distinct("user_session").alias("total_sessions"),
        views().alias("views"),
        carts().alias("carts"),
        purchases().alias("purchases"),
        revenue().alias("total_revenue"),
        avg_price().alias("avg_price"),
    ]


def _approx_distinct(column: str):
    # Sketches of 2^14 registers are off by under 1% and count small groups exactly.
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14))


def daily_kpi_by(silver: DataFrame, extended: bool = False, approximate: bool = False) -> DataFrame:
    """Daily KPIs, with event_date kept in front for joins and merges."""
    distinct = _approx_distinct if approximate else F.count_distinct
    daily = silver.groupBy("event_date").agg(*_kpi_measures(distinct))
    daily = daily.withColumns(
        {
            "date_key": date_key(F.col("event_date")),
            "conversion_rate": ratio(F.col("purchases"), F.col("views")),
        }
    )
    columns = list(DAILY_KPI_COLUMNS) + (["carts"] if extended else [])
    return daily.select("event_date", *columns)


def daily_kpi(silver: DataFrame, extended: bool = False) -> DataFrame:
    """One row per event day (NULL day included): events, exact distinct users
    and sessions, funnel counts, revenue, mean price and purchases / views.

    ``extended`` appends the cart count.  ``date_key`` is computed from the
    date rather than looked up in the calendar: the calendar covers every
    non-NULL date, so the join would only cost a shuffle.
    """
    return daily_kpi_by(silver, extended=extended).drop("event_date")


def approx_daily_kpi(silver: DataFrame) -> DataFrame:
    """Daily KPIs with HyperLogLog++ distinct users and sessions."""
    return daily_kpi_by(silver, approximate=True).drop("event_date")


PRODUCT_DAILY_COLUMNS = (
    "product_id",
    "date_key",
    "total_events",
    "views",
    "carts",
    "purchases",
    "total_revenue",
    "avg_price",
)


def fact_product_daily(silver: DataFrame, extended: bool = False) -> DataFrame:
    """Per product and event day: events, funnel counts, revenue, mean price.

    ``extended`` appends distinct users and sessions, which do not add up
    across products or days.  Events are then dealt out by product and day first:
    counted where they are read, a task would hold every id that it reads.
    """
    measures = [
        F.count(F.lit(1)).alias("total_events"),
        views().alias("views"),
        carts().alias("carts"),
        purchases().alias("purchases"),
        revenue().alias("total_revenue"),
        avg_price().alias("avg_price"),
    ]
    extra = []
    if extended:
        measures += [
            F.size(F.collect_set("user_id")).cast("bigint").alias("unique_users"),
            F.size(F.collect_set("user_session")).cast("bigint").alias("total_sessions"),
        ]
        extra = ["unique_users", "total_sessions"]
        silver = silver.repartition("product_id", "event_date")
    facts = silver.groupBy("product_id", "event_date").agg(*measures)
    return facts.select(
        "product_id",
        date_key(F.col("event_date")).alias("date_key"),
        *PRODUCT_DAILY_COLUMNS[2:],
        *extra,
    )


def approx_product_daily_reach(silver: DataFrame) -> DataFrame:
    """Per product and day: events, distinct users and distinct sessions.

    The distinct counts come from sketches, so each group is one row per task
    before the shuffle, however many ids it holds.
    """
    reach = silver.groupBy("product_id", "event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        _approx_distinct("user_id").alias("unique_users"),
        _approx_distinct("user_session").alias("total_sessions"),
    )
    return reach.select(
        "product_id",
        date_key(F.col("event_date")).alias("date_key"),
        "total_events",
        "unique_users",
        "total_sessions",
    )


def fact_user_metrics(silver: DataFrame) -> DataFrame:
    """Per user over all history, with recency to the table's latest date.

    The latest date is a one-row global aggregate joined back by broadcast:
    its size is one row by construction.
    """
    users = silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_date").alias("active_days"),
        purchases().alias("purchases"),
        revenue().alias("total_spent"),
        F.max("event_date").alias("last_event_date"),
    )
    latest = silver.agg(F.max("event_date").alias("max_date"))
    return users.crossJoin(F.broadcast(latest)).select(
        "user_id",
        "total_events",
        "active_days",
        "purchases",
        "total_spent",
        "last_event_date",
        F.datediff(F.col("max_date"), F.col("last_event_date")).alias("recency_days"),
    )


def fact_hourly_traffic(silver: DataFrame) -> DataFrame:
    """Per event day and UTC hour: events and funnel counts; empty hours have no row."""
    hourly = silver.groupBy("event_date", event_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("total_events"),
        views().alias("views"),
        carts().alias("carts"),
        purchases().alias("purchases"),
    )
    return hourly.select(
        date_key(F.col("event_date")).alias("date_key"),
        "hour",
        "total_events",
        "views",
        "carts",
        "purchases",
    )


def fact_user_daily(silver: DataFrame) -> DataFrame:
    """Per user and event day: events, sessions, funnel counts and spend."""
    daily = silver.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_session").alias("sessions"),
        views().alias("views"),
        carts().alias("carts"),
        purchases().alias("purchases"),
        revenue().alias("revenue"),
    )
    return daily.select(
        "user_id",
        date_key(F.col("event_date")).alias("date_key"),
        "total_events",
        "sessions",
        "views",
        "carts",
        "purchases",
        "revenue",
    )
