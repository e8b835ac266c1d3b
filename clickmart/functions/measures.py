"""Aggregate and scalar expressions that several marts share.

Keeping one definition of each measure keeps the facts consistent with one
another: revenue, for instance, is the same expression in every table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.casts import utc_hour
from clickmart.schema import CART, PURCHASE, VIEW


def is_type(name: str, column: str = "event_type") -> Column:
    """Exact event-type match; a NULL type matches nothing."""
    return F.col(column) == F.lit(name)


def count_type(name: str) -> Column:
    return F.count_if(is_type(name))


def views() -> Column:
    return count_type(VIEW)


def carts() -> Column:
    return count_type(CART)


def purchases() -> Column:
    return count_type(PURCHASE)


def purchase_value() -> Column:
    """Per-row revenue contribution: the price of a purchase, 0 otherwise.

    A purchase with a NULL price contributes NULL, so a group's revenue is
    NULL only when every one of its events is such a purchase.
    """
    return F.when(is_type(PURCHASE), F.col("price")).otherwise(F.lit(0))


def revenue(precision: int = 22) -> Column:
    """Sum of purchase prices of the group, as decimal(precision, 2)."""
    return F.sum(purchase_value()).cast(f"decimal({precision},2)")


def avg_price() -> Column:
    """Mean non-NULL price over events of every type; Spark rounds half up to 6 places."""
    return F.avg("price").cast("decimal(14,6)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def date_key(date: Column) -> Column:
    """A date as the integer yyyymmdd; NULL for a NULL date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_key(date: Column) -> Column:
    """A date's month as the integer yyyymm; NULL for a NULL date."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (Spark's dayofweek: Sunday = 1, Saturday = 7)."""
    return F.dayofweek(date).isin(1, 7)


def event_hour() -> Column:
    """UTC hour of the event time."""
    return utc_hour(F.col("event_time"))


def category_level(code: Column, n: int) -> Column:
    """The n-th (1-based) '.'-separated piece of a category code.

    NULL past the last piece and for a NULL code; empty pieces stay ''.
    """
    return F.get(F.split(code, r"\."), n - 1)


def category_levels(code: Column, depth: int = 4) -> list[Column]:
    return [category_level(code, n).alias(f"category_level_{n}") for n in range(1, depth + 1)]


def funnel_counts() -> list[Column]:
    return [views().alias("views"), carts().alias("carts"), purchases().alias("purchases")]


def funnel_rates() -> dict[str, Column]:
    """Step ratios of unordered event counts; they may exceed 1."""
    return {
        "cart_rate": ratio(F.col("carts"), F.col("views")),
        "purchase_rate": ratio(F.col("purchases"), F.col("carts")),
        "conversion_rate": ratio(F.col("purchases"), F.col("views")),
    }
