"""Gold dimensions: calendar, categories, products, brands and users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.measures import category_levels, date_key, is_weekend, revenue


def calendar(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every day from ``lo`` to ``hi`` inclusive, from a one-row bounds frame.

    The bounds stay in the plan (no collect); NULL bounds give no rows.
    """
    return bounds.select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("event_date")
    )


def date_bounds(silver: DataFrame) -> DataFrame:
    """One row: least and greatest non-NULL event_date."""
    return silver.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar dimension over the data's whole date span, gaps included."""
    day = F.col("event_date")
    return calendar(date_bounds(silver)).select(
        date_key(day).alias("date_key"),
        day.alias("event_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.date_format(day, "EEEE").alias("weekday"),
        is_weekend(day).alias("is_weekend"),
    )


def dim_categories(silver: DataFrame) -> DataFrame:
    """Each distinct category code with its first four levels.

    The split runs after the distinct, so it is done once per code rather
    than once per event.
    """
    codes = silver.select("category_code").distinct()
    return codes.select("category_code", *category_levels(F.col("category_code")))


def dim_products(silver: DataFrame) -> DataFrame:
    """Distinct product ids, NULL included."""
    return silver.select("product_id").distinct()


def dim_brands(silver: DataFrame) -> DataFrame:
    """Distinct brand texts, compared exactly, NULL included."""
    return silver.select("brand").distinct()


def user_lifetime(silver: DataFrame) -> DataFrame:
    """Per-user lifetime aggregate shared by the user dimension and user fact."""
    return silver.groupBy("user_id").agg(
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        revenue().alias("total_revenue"),
    )


def dim_users(silver: DataFrame) -> DataFrame:
    """First-seen date and lifetime revenue per user, highest revenue first.

    The order holds for the returned frame; a Parquet read promises none.
    """
    users = silver.groupBy("user_id").agg(
        F.min("event_date").alias("first_seen_date"),
        revenue().alias("total_lifetime_revenue"),
    )
    return users.orderBy(
        F.col("total_lifetime_revenue").desc_nulls_last(), F.col("user_id").asc_nulls_last()
    )


def latest_non_null(value: str, order: str = "event_time") -> Column:
    """Aggregate: the value of the latest row by ``order`` among rows where both
    are non-NULL; equal times go to the greatest value."""
    both = F.col(order).isNotNull() & F.col(value).isNotNull()
    return F.max(F.when(both, F.struct(F.col(order), F.col(value))))[value]


def product_attributes(silver: DataFrame) -> DataFrame:
    """Per non-NULL product: latest known category code and brand, chosen independently.

    Events are first reduced to the latest time of each combination, by hashing;
    picking texts by time needs a sort, which then sees only those few rows.
    """
    return (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "category_code", "brand")
        .agg(F.max("event_time").alias("event_time"))
        .groupBy("product_id")
        .agg(
            latest_non_null("category_code").alias("category_code"),
            latest_non_null("brand").alias("brand"),
        )
    )


def dim_product_enriched(silver: DataFrame) -> DataFrame:
    """Product dimension with current category path, its four levels and brand."""
    return product_attributes(silver).select(
        "product_id", "category_code", "brand", *category_levels(F.col("category_code"))
    )


def surrogate_key(natural: Column) -> Column:
    """Stable text key of a natural id: the same id gets the same key in any run.

    A SHA-256 digest of the id's decimal text needs no global sort or
    sequence, so keys never change as new rows arrive.
    """
    return F.sha2(natural.cast("string"), 256)


def dim_products_keyed(silver: DataFrame) -> DataFrame:
    products = silver.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.select("product_id", surrogate_key(F.col("product_id")).alias("product_key"))


def dim_users_keyed(silver: DataFrame) -> DataFrame:
    users = silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("event_date").alias("first_seen_date"),
        revenue().alias("total_lifetime_revenue"),
    )
    return users.select(
        "user_id",
        surrogate_key(F.col("user_id")).alias("user_key"),
        "first_seen_date",
        "total_lifetime_revenue",
    )


def dim_product_history(silver: DataFrame) -> DataFrame:
    """One row per product and period in which it kept one category code.

    A day's code is that of its latest event having one; days without a code
    belong to the period around them.  Periods of a product follow each other
    without gaps from its first event on, so an event falls in exactly one.
    """
    dated = silver.where(F.col("product_id").isNotNull() & F.col("event_date").isNotNull())
    last_seen = dated.groupBy("product_id", "event_date", "category_code").agg(F.max("event_time").alias("event_time"))
    days = last_seen.groupBy("product_id", "event_date").agg(latest_non_null("category_code").alias("category_code"))
    whole = Window.partitionBy("product_id")
    by_day = whole.orderBy("event_date")
    before = F.last("category_code", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    first_day = F.min("event_date").over(whole)
    marked = days.withColumns({"before": before, "first_day": first_day, "coded": F.count("category_code").over(whole) > 0})
    opens = F.col("category_code").isNotNull() & ~F.col("category_code").eqNullSafe(F.col("before"))
    periods = marked.where(opens | ~F.col("coded") & (F.col("event_date") == F.col("first_day")))
    periods = periods.withColumn("valid_from", F.when(F.col("before").isNull(), F.col("first_day")).otherwise(F.col("event_date")))
    following = F.lead("valid_from").over(whole.orderBy("valid_from"))
    return periods.select(
        "product_id",
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
        "category_code",
        *category_levels(F.col("category_code")),
    )
