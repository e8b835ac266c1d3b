"""User lifecycle reports: new and returning users, cohorts, first purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.casts import utc_date
from clickmart.functions.measures import is_type, month_key, purchase_value, ratio
from clickmart.schema import PURCHASE


def _known_users(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())


def new_vs_returning_daily(silver: DataFrame) -> DataFrame:
    """Per day: active users split into first-seen-today and returning."""
    pairs = _known_users(silver).select("user_id", "event_date").distinct()
    first_seen = F.min("event_date").over(Window.partitionBy("user_id"))
    flagged = pairs.withColumn("first_seen_date", first_seen)
    daily = flagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("event_date") == F.col("first_seen_date")).alias("new_users"),
    )
    return daily.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def cohort_retention_weekly(silver: DataFrame) -> DataFrame:
    """Share of each Monday-week cohort active 0, 1, 2, ... weeks after first seen."""
    weeks = _known_users(silver).select(
        "user_id", F.trunc("event_date", "week").alias("week")
    ).distinct()
    cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    offsets = cohort.withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    active = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        ratio(F.col("active_users"), F.col("cohort_size")).alias("retention"),
    )


def cohort_revenue_monthly(silver: DataFrame) -> DataFrame:
    """Active users, buyers and revenue per first-seen-month cohort and month."""
    months = _known_users(silver).groupBy(
        "user_id", month_key(F.col("event_date")).alias("month_key")
    ).agg(
        F.sum(purchase_value()).alias("revenue"),
        F.max(is_type(PURCHASE)).alias("bought"),
    )
    cohort = months.withColumn(
        "cohort_month", F.min("month_key").over(Window.partitionBy("user_id"))
    )
    return cohort.groupBy("cohort_month", "month_key").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.coalesce(F.col("bought"), F.lit(False))).alias("buyers"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def repeat_purchase_rate(silver: DataFrame) -> DataFrame:
    """Per month: buyers, and the share who bought on two or more days."""
    bought = _known_users(silver).where(is_type(PURCHASE))
    per_user = bought.groupBy("user_id", month_key(F.col("event_date")).alias("month_key")).agg(
        F.count_distinct("event_date").alias("days")
    )
    monthly = per_user.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("days") >= 2).alias("repeat_buyers")
    )
    return monthly.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))


def user_first_purchase(silver: DataFrame) -> DataFrame:
    """Per buying user: first seen, first purchase, days to convert, events before it.

    Events are first counted per user and day.  Only those of the day of the
    first purchase are looked at one by one, so a user with very many events
    never has all of them in one task.
    """
    timed = silver.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    days = timed.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(is_type(PURCHASE), F.col("event_time"))).alias("bought"),
    )
    firsts = days.groupBy("user_id").agg(
        F.min("event_date").alias("first_seen_date"), F.min("bought").alias("first_purchase_time")
    ).where(F.col("first_purchase_time").isNotNull())
    buying_day = firsts.select("user_id", "first_purchase_time", utc_date(F.col("first_purchase_time")).alias("event_date"))
    earlier_days = days.join(buying_day.withColumnRenamed("event_date", "buying_date"), "user_id").where("event_date < buying_date").select("user_id", "events")
    same_day = timed.select("user_id", "event_date", "event_time").join(buying_day, ["user_id", "event_date"]).groupBy("user_id").agg(
        F.count_if(F.col("event_time") < F.col("first_purchase_time")).alias("events")
    )
    before = earlier_days.unionByName(same_day).groupBy("user_id").agg(F.sum("events").alias("events_before"))
    first_date = utc_date(F.col("first_purchase_time"))
    return firsts.join(before, "user_id").select(
        "user_id",
        "first_seen_date",
        "first_purchase_time",
        first_date.alias("first_purchase_date"),
        F.datediff(first_date, F.col("first_seen_date")).alias("days_to_first_purchase"),
        "events_before",
    )
