"""Report queries over the event log and the gold star schema.

Reports that place a product in a category first aggregate per product (or
per product and day), carrying the product's latest category in the same
aggregation, and only then group by category.  A hot product therefore
collapses to one row before any join or category grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.measures import (
    carts,
    category_level,
    category_levels,
    date_key,
    event_hour,
    funnel_counts,
    funnel_rates,
    is_type,
    is_weekend,
    month_key,
    purchases,
    ratio,
    revenue,
    views,
)
from clickmart.operators.dimensions import calendar, date_bounds, product_attributes
from clickmart.schema import PURCHASE, VIEW


# ---------------------------------------------------------------------------
# The two sample reports over gold tables.


def daily_revenue_trend(fact_product_daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar day from the product-day fact, in date order."""
    # The calendar has one row for each day, some hundred a year.
    joined = fact_product_daily.join(F.broadcast(dim_date.select("date_key", "event_date")), "date_key")
    trend = joined.groupBy("event_date").agg(
        F.sum("total_revenue").cast("decimal(32,2)").alias("revenue")
    )
    return trend.orderBy("event_date")


def top_categories_by_views(
    fact_product_daily: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The k top-level categories with the most views; ties by name, NULL last."""
    joined = fact_product_daily.join(products.select("product_id", "category_level_1"), "product_id")
    totals = joined.groupBy("category_level_1").agg(F.sum("views").cast("bigint").alias("total_views"))
    return totals.orderBy(
        F.col("total_views").desc(), F.col("category_level_1").asc_nulls_last()
    ).limit(k)


# ---------------------------------------------------------------------------
# Category-attributed reports.


def per_product(silver: DataFrame, measures: list[Column], by: tuple[str, ...] = ()) -> DataFrame:
    """Measures per non-NULL product (and ``by`` keys) with its latest category.

    Both sides of the join are aggregates, so a hot product is a few rows.
    """
    products = silver.where(F.col("product_id").isNotNull())
    finer = products.groupBy("product_id", *by).agg(*measures)
    attributes = product_attributes(silver).select("product_id", "category_code")
    return finer.join(attributes, "product_id")


def _level_1() -> Column:
    return category_level(F.col("category_code"), 1).alias("category_level_1")


def category_drilldown(silver: DataFrame) -> DataFrame:
    """Funnel counts and revenue at every depth 0..4 of the category hierarchy.

    ``grouping_id`` tells a subtotal (level rolled up) from a real NULL level.
    """
    measures = [
        views().alias("views"),
        carts().alias("carts"),
        purchases().alias("purchases"),
        revenue().alias("revenue"),
    ]
    products = per_product(silver, measures).select(
        "views", "carts", "purchases", "revenue", *category_levels(F.col("category_code"))
    )
    levels = [f"category_level_{n}" for n in range(1, 5)]
    rolled = products.rollup(*levels).agg(
        F.grouping_id().alias("gid"),
        F.sum("views").cast("bigint").alias("views"),
        F.sum("carts").cast("bigint").alias("carts"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast("decimal(32,2)").alias("revenue"),
    )
    return rolled.select(
        (F.lit(4) - F.bit_count("gid")).cast("int").alias("depth"),
        *levels,
        "views",
        "carts",
        "purchases",
        "revenue",
    )


def funnel_by_category(silver: DataFrame) -> DataFrame:
    products = per_product(silver, funnel_counts())
    grouped = products.groupBy(_level_1()).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("views", "carts", "purchases")]
    )
    return grouped.withColumns(funnel_rates())


def category_view_share(silver: DataFrame) -> DataFrame:
    """Each top-level category's views and share of all views."""
    products = per_product(silver, [views().alias("views")])
    grouped = products.groupBy(_level_1()).agg(F.sum("views").cast("bigint").alias("views"))
    # The total is a one-row aggregate, so broadcasting it is bounded by construction.
    total = grouped.agg(F.sum("views").alias("all_views"))
    return grouped.crossJoin(F.broadcast(total)).select(
        "category_level_1", "views", ratio(F.col("views"), F.col("all_views")).alias("view_share")
    )


def top_categories_by_views_direct(silver: DataFrame, k: int = 5) -> DataFrame:
    """Same result as :func:`top_categories_by_views`, straight from silver."""
    products = per_product(silver, [views().alias("views")])
    totals = products.groupBy(_level_1()).agg(F.sum("views").cast("bigint").alias("total_views"))
    return totals.orderBy(
        F.col("total_views").desc(), F.col("category_level_1").asc_nulls_last()
    ).limit(k)


def revenue_by_category_day(silver: DataFrame) -> DataFrame:
    measures = [purchases().alias("purchases"), revenue().alias("revenue")]
    rows = per_product(silver, measures, by=("event_date",))
    grouped = rows.groupBy("event_date", _level_1()).agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return grouped


def daily_top_categories(silver: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the k top-level categories with the most views."""
    dated = silver.where(F.col("event_date").isNotNull())
    rows = per_product(dated, [views().alias("views")], by=("event_date",))
    grouped = rows.groupBy("event_date", _level_1()).agg(F.sum("views").cast("bigint").alias("views"))
    rank_order = Window.partitionBy("event_date").orderBy(
        F.col("views").desc(), F.col("category_level_1").asc_nulls_last()
    )
    ranked = grouped.where(F.col("views") > 0).withColumn(
        "category_rank", F.row_number().over(rank_order).cast("int")
    )
    return ranked.where(F.col("category_rank") <= k).select(
        "event_date", "category_rank", "category_level_1", "views"
    )


def purchase_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase price per top-level category.

    ``percentile_approx`` returns observed values with rank error at most
    n / accuracy; it aggregates partially, so no category is gathered whole.
    """
    bought = silver.where(is_type(PURCHASE) & F.col("price").isNotNull() & F.col("product_id").isNotNull())
    attributes = product_attributes(silver).select("product_id", "category_code")
    placed = bought.select("product_id", "price").join(attributes, "product_id")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    grouped = placed.groupBy(_level_1()).agg(F.count(F.lit(1)).alias("purchases"), q.alias("q"))
    return grouped.select(
        "category_level_1",
        "purchases",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def product_performance(silver: DataFrame) -> DataFrame:
    """Whole-history funnel, revenue and conversion per product with its attributes."""
    buyers = F.count_distinct(F.when(is_type(PURCHASE), F.col("user_id")))
    products = (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            *funnel_counts(),
            revenue().alias("revenue"),
            buyers.alias("unique_buyers"),
        )
        .join(product_attributes(silver), "product_id")
    )
    return products.select(
        "product_id",
        "category_code",
        _level_1(),
        "brand",
        "total_events",
        "views",
        "carts",
        "purchases",
        "revenue",
        "unique_buyers",
        ratio(F.col("purchases"), F.col("views")).alias("conversion_rate"),
    )


# ---------------------------------------------------------------------------
# Funnels, rankings and calendars.


def funnel(silver: DataFrame, by: tuple[str, ...] | list) -> DataFrame:
    """View, cart and purchase counts with step ratios per ``by`` group."""
    return silver.groupBy(*by).agg(*funnel_counts()).withColumns(funnel_rates())


def funnel_by_day(silver: DataFrame) -> DataFrame:
    return funnel(silver, ["event_date"])


def brand_funnel(silver: DataFrame) -> DataFrame:
    grouped = silver.groupBy("brand").agg(*funnel_counts(), revenue().alias("revenue"))
    return grouped.withColumn("conversion_rate", ratio(F.col("purchases"), F.col("views")))


def top_products_by_views(silver: DataFrame, k: int = 10) -> DataFrame:
    products = silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        views().alias("views")
    )
    return products.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(k)


def top_brands_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    brands = silver.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        revenue().alias("revenue"), purchases().alias("purchases")
    )
    return brands.orderBy(F.col("revenue").desc_nulls_last(), F.col("brand").asc()).limit(k)


def top_spenders(silver: DataFrame, k: int = 100) -> DataFrame:
    users = silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        revenue().alias("revenue"),
        purchases().alias("purchases"),
        F.count_distinct("event_date").alias("active_days"),
    )
    return users.orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id").asc()).limit(k)


def brand_revenue_by_month(silver: DataFrame) -> DataFrame:
    dated = silver.where(F.col("event_date").isNotNull())
    return dated.groupBy("brand", month_key(F.col("event_date")).alias("month_key")).agg(
        purchases().alias("purchases"), revenue().alias("revenue")
    )


def product_price_range(silver: DataFrame) -> DataFrame:
    purchase_price = F.when(is_type(PURCHASE), F.col("price"))
    return silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("price").alias("distinct_prices"),
        purchases().alias("purchases"),
        F.avg(purchase_price).cast("decimal(14,6)").alias("avg_purchase_price"),
    )


def conversion_by_hour(silver: DataFrame) -> DataFrame:
    timed = silver.where(F.col("event_time").isNotNull())
    hourly = timed.groupBy(event_hour().alias("hour")).agg(
        views().alias("views"), purchases().alias("purchases")
    )
    return hourly.withColumn("conversion_rate", ratio(F.col("purchases"), F.col("views")))


def hourly_traffic_profile(silver: DataFrame) -> DataFrame:
    """Traffic per UTC hour over all days, with mean events per calendar day."""
    timed = silver.where(F.col("event_time").isNotNull())
    hourly = timed.groupBy(event_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("total_events"), *funnel_counts()
    )
    span = date_bounds(timed).select((F.datediff("hi", "lo") + 1).alias("days"))
    return hourly.crossJoin(F.broadcast(span)).select(
        "hour",
        "total_events",
        "views",
        "carts",
        "purchases",
        ratio(F.col("total_events"), F.col("days")).alias("avg_events_per_day"),
    )


def weekday_kpi(silver: DataFrame) -> DataFrame:
    dated = silver.where(F.col("event_date").isNotNull())
    day = F.col("event_date")
    grouped = dated.groupBy(
        F.date_format(day, "EEEE").alias("weekday"), is_weekend(day).alias("is_weekend")
    ).agg(
        F.count_distinct("event_date").alias("days"),
        F.count(F.lit(1)).alias("total_events"),
        views().alias("views"),
        purchases().alias("purchases"),
        revenue().alias("total_revenue"),
    )
    return grouped.withColumn("avg_daily_events", ratio(F.col("total_events"), F.col("days")))


def monthly_kpi(silver: DataFrame) -> DataFrame:
    """Monthly KPIs; distinct users and sessions are counted over the month."""
    monthly = silver.groupBy(month_key(F.col("event_date")).alias("month_key")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("user_session").alias("total_sessions"),
        *funnel_counts(),
        revenue().alias("total_revenue"),
        F.avg("price").cast("decimal(14,6)").alias("avg_price"),
    )
    return monthly.withColumn("conversion_rate", ratio(F.col("purchases"), F.col("views")))


def missing_event_days(silver: DataFrame) -> DataFrame:
    """Calendar days inside the data's span that have no event."""
    days = calendar(date_bounds(silver))
    seen = silver.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    gaps = days.join(seen, "event_date", "left_anti")
    return gaps.select("event_date", date_key(F.col("event_date")).alias("date_key"))


def rolling_7day_active_users(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per calendar day, distinct users active that day and over the last ``days`` days.

    Each distinct (user, day) pair is spread to the days whose trailing window
    contains it; counting distinct users per day is then an exact grouping.
    """
    known = silver.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    pairs = known.select("user_id", "event_date").distinct()
    bounds = date_bounds(known)
    spread = pairs.crossJoin(F.broadcast(bounds)).select(
        "user_id",
        F.col("event_date").alias("active_date"),
        F.explode(
            F.sequence(
                F.col("event_date"),
                F.least(F.date_add("event_date", days - 1), F.col("hi")),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("event_date"),
    )
    weekly = spread.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("weekly_users"),
        F.count_if(F.col("active_date") == F.col("event_date")).alias("daily_users"),
    )
    return (
        calendar(bounds)
        .join(weekly, "event_date", "left")
        .select(
            "event_date",
            F.coalesce("daily_users", F.lit(0)).cast("bigint").alias("daily_users"),
            F.coalesce("weekly_users", F.lit(0)).cast("bigint").alias("weekly_users"),
        )
    )


def user_activity_buckets(silver: DataFrame) -> DataFrame:
    """Histogram of users by lifetime event count."""
    counts = silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    n = F.col("n")
    bucket = (
        F.when(n == 1, "1")
        .when(n <= 5, "2-5")
        .when(n <= 20, "6-20")
        .when(n <= 100, "21-100")
        .when(n <= 1000, "101-1000")
        .otherwise("1001+")
    )
    return counts.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("events"), F.max("n").alias("max_events")
    )


USER_COUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def user_event_count_quantiles(silver: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of events per user; the 1.0 quantile is the exact maximum."""
    counts = silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    summary = counts.agg(
        F.percentile_approx("n", list(USER_COUNT_QUANTILES), accuracy).alias("q"),
        F.max("n").alias("top"),
    )
    pairs = [
        F.struct(F.lit(q).alias("quantile"), F.col("q")[i].alias("events"))
        for i, q in enumerate(USER_COUNT_QUANTILES)
    ] + [F.struct(F.lit(1.0).alias("quantile"), F.col("top").alias("events"))]
    return summary.select(F.explode(F.array(*pairs)).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"), F.col("p.events").cast("bigint").alias("events")
    )


def daily_active_users_by_category(silver: DataFrame) -> DataFrame:
    """Distinct users per day and top-level category; products stand in their latest category on all days."""
    active = silver.where(F.col("product_id").isNotNull()).select("event_date", "product_id", "user_id").distinct()
    placed = active.join(product_attributes(silver).select("product_id", "category_code"), "product_id")
    return placed.groupBy("event_date", _level_1()).agg(F.count_distinct("user_id").alias("active_users"))


def brand_category_matrix(silver: DataFrame) -> DataFrame:
    """Views and revenue per brand and top-level category, each product under its latest of both."""
    products = silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(views().alias("views"), revenue().alias("revenue"))
    return products.join(product_attributes(silver), "product_id").groupBy("brand", _level_1()).agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )


def price_change_log(silver: DataFrame) -> DataFrame:
    """Each day on which a product's last price differs from that of its latest earlier day with a price."""
    priced = silver.where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull() & F.col("price").isNotNull())
    # Reduced by hashing first; the price of the latest time is then picked among few rows.
    last_seen = priced.groupBy("product_id", "event_date", "price").agg(F.max("event_time").alias("event_time"))
    days = last_seen.groupBy("product_id", "event_date").agg(F.max(F.struct("event_time", "price"))["price"].alias("new_price"))
    by_day = Window.partitionBy("product_id").orderBy("event_date")
    compared = days.withColumns({"previous_date": F.lag("event_date").over(by_day), "old_price": F.lag("new_price").over(by_day)})
    return compared.where(F.col("new_price") != F.col("old_price")).select("product_id", "event_date", "previous_date", "old_price", "new_price")


def daily_kpi_restatements(silver: DataFrame) -> DataFrame:
    """Each day's events, users, purchases and revenue as they stood after every load that brought rows for it.

    A user counts at the first load that brings them for a day, so running sums
    over loads give exact distinct counts.
    """
    keys = ["event_date", "ingestion_date"]
    brought = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.lit(0).cast("bigint").alias("users"), purchases().alias("purchases"), revenue().alias("revenue"))
    first = silver.where(F.col("user_id").isNotNull()).groupBy("event_date", "user_id").agg(F.min("ingestion_date").alias("ingestion_date"))
    new_users = first.groupBy(*keys).agg(F.lit(0).cast("bigint").alias("events"), F.count(F.lit(1)).alias("users"), F.lit(0).cast("bigint").alias("purchases"), F.lit(None).cast("decimal(22,2)").alias("revenue"))
    loads = brought.unionByName(new_users).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("events", "users", "purchases", "revenue")))
    so_far = Window.partitionBy("event_date").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.select(
        date_key(F.col("event_date")).alias("date_key"),
        "ingestion_date",
        F.sum("events").over(so_far).alias("total_events"),
        F.sum("users").over(so_far).alias("unique_users"),
        F.sum("purchases").over(so_far).alias("purchases"),
        F.sum("revenue").over(so_far).cast("decimal(22,2)").alias("total_revenue"),
    )
