"""Session-level reports; sessions are the ids supplied in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.measures import funnel_counts, is_type, purchases, ratio, revenue
from clickmart.schema import CART, PURCHASE, VIEW


def session_summary(silver: DataFrame) -> DataFrame:
    """One row per supplied session id: user, span, event mix, revenue, conversion."""
    sessions = silver.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        *funnel_counts(),
        revenue().alias("revenue"),
    )
    return sessions.select(
        "user_session",
        "user_id",
        "session_start",
        "session_end",
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("duration_seconds"),
        "events",
        "views",
        "carts",
        "purchases",
        "revenue",
        (F.col("purchases") > 0).alias("converted"),
    )


def session_state(silver: DataFrame) -> DataFrame:
    """Running per-session totals: user, first and last event, events, purchases, revenue."""
    return silver.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        purchases().alias("purchases"),
        revenue().alias("revenue"),
    )


def _session_days(silver: DataFrame) -> DataFrame:
    """Per (session, day): whether the session viewed, carted and purchased that day."""
    return silver.where(F.col("user_session").isNotNull()).groupBy("user_session", "event_date").agg(
        F.max(is_type(VIEW)).alias("viewed"),
        F.max(is_type(CART)).alias("carted"),
        F.max(is_type(PURCHASE)).alias("bought"),
    )


def session_funnel_by_day(silver: DataFrame) -> DataFrame:
    """Per day: sessions that viewed, carted and purchased, and the viewing share that bought."""
    days = _session_days(silver.where(F.col("event_date").isNotNull()))
    funnel = days.groupBy("event_date").agg(
        F.count_if("viewed").alias("view_sessions"),
        F.count_if("carted").alias("cart_sessions"),
        F.count_if("bought").alias("purchase_sessions"),
    )
    return funnel.withColumn(
        "session_conversion", ratio(F.col("purchase_sessions"), F.col("view_sessions"))
    )


def cart_abandonment_by_day(silver: DataFrame) -> DataFrame:
    """Per day: sessions that carted, and those of them that never purchased at all.

    The per-session purchase flag is a window over the already aggregated
    (session, day) rows, so no raw event is gathered per session.
    """
    days = _session_days(silver)
    whole_session = Window.partitionBy("user_session")
    flagged = days.withColumn("ever_bought", F.max("bought").over(whole_session))
    carted = flagged.where(F.col("carted") & F.col("event_date").isNotNull())
    daily = carted.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(~F.coalesce(F.col("ever_bought"), F.lit(False))).alias("abandoned_sessions"),
    )
    return daily.withColumn(
        "abandonment_rate", ratio(F.col("abandoned_sessions"), F.col("cart_sessions"))
    )


def session_user_conflicts(silver: DataFrame) -> DataFrame:
    """Session ids carried by two or more distinct user ids."""
    sessions = silver.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )
    return sessions.where(F.col("users") >= 2)


def _bucket(value: Column, bounds: tuple[tuple[int, str], ...], above: str) -> Column:
    """The name of the first bound that a number does not exceed; NULL for NULL."""
    named = F.when(value.isNull(), F.lit(None).cast("string"))
    for most, name in bounds:
        named = named.when(value <= most, name)
    return named.otherwise(above)


DURATIONS = ((0, "0"), (60, "1-60"), (600, "61-600"), (1800, "601-1800"), (3600, "1801-3600"))
SESSION_EVENTS = ((1, "1"), (5, "2-5"), (20, "6-20"), (100, "21-100"), (1000, "101-1000"))


def session_length_histogram(silver: DataFrame) -> DataFrame:
    """Sessions and their events by duration in seconds and by event count.

    Events without a session id form a row of their own with both buckets NULL, so
    that all traffic adds up.
    """
    sessions = session_summary(silver).groupBy(
        _bucket(F.col("duration_seconds"), DURATIONS, "3601+").alias("duration_bucket"),
        _bucket(F.col("events"), SESSION_EVENTS, "1001+").alias("events_bucket"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"))
    loose = silver.where(F.col("user_session").isNull()).agg(F.count(F.lit(1)).alias("events")).where("events > 0")
    none = F.lit(None).cast("string")
    return sessions.unionByName(loose.select(none.alias("duration_bucket"), none.alias("events_bucket"), F.lit(0).cast("bigint").alias("sessions"), "events"))
