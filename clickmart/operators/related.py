"""Products viewed together, counted over sessions of any length.

Sessions of few products give their pairs.  A long session would give the square
of its products, so products are first grouped by the long sessions they stand in:
products of one group share equally many of them with any other product.  Only
groups are paired, and of each group only its smallest ids can reach a ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.measures import is_type
from clickmart.schema import VIEW
from clickmart.sinks.parquet import staged

# Sessions of more products than this count as long.
LONG_SESSION = 50


def _best(rows: DataFrame, by: str, count: int, *order) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= count)


def related_products(silver: DataFrame, count: int = 10, long_session: int = LONG_SESSION) -> DataFrame:
    """For each product the ``count`` others viewed in the most common sessions, ties to the smaller id."""
    seen = silver.where(is_type(VIEW) & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
    seen = seen.select(F.col("user_session").alias("session"), F.col("product_id").alias("product")).distinct()
    # A session has at most one row for each product here, so counting them in place holds little.
    products = F.count(F.lit(1)).over(Window.partitionBy("session"))
    seen = staged(seen.withColumn("long", products > long_session), "viewed-products")

    # Two checksums over its long sessions tell a product's group, which is named by its smallest product.
    in_long = seen.where("long").drop("long")
    sums = [F.bit_xor(F.xxhash64(F.lit(k), "session")) for k in (1, 2)]
    told = in_long.groupBy("product").agg(F.count(F.lit(1)).alias("sessions"), *(c.alias(f"sum_{k}") for k, c in enumerate(sums)))
    keys = ["sessions", "sum_0", "sum_1"]
    groups = staged(told.join(told.groupBy(*keys).agg(F.min("product").alias("group")), keys).select("product", "group"), "product-groups")
    spans = in_long.join(groups, "product").select("group", "session").distinct()
    other_spans = spans.select(F.col("group").alias("other_group"), "session")
    common = staged(spans.join(other_spans, "session").groupBy("group", "other_group").agg(F.count(F.lit(1)).alias("long")), "common-sessions")

    # One more than asked for, as a product may itself be among its group's best.
    smallest = _best(groups, "group", count + 1, "product").select(F.col("group").alias("other_group"), F.col("product").alias("other"))
    near = _best(common, "group", count + 1, F.desc("long"), "other_group").drop("place")
    best = _best(near.join(smallest, "other_group"), "group", count + 1, F.desc("long"), "other").select("group", "other", "long")
    by_long = groups.join(best, "group").where("product != other").select("product", "other", F.col("long").alias("together"))

    # Products take their group along into pairs, which are far more; one that is in no long session is its own group.
    short = seen.where("NOT long").join(groups, "product", "left")
    member = F.struct("product", F.coalesce("group", "product").alias("group"))
    short = short.groupBy("session").agg(F.collect_list(member).alias("members"))
    pairs = short.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b")).select(
        F.col("a.product").alias("low"), F.col("b.product").alias("high"), F.col("a.group").alias("group"), F.col("b.group").alias("other_group")
    )
    pairs = pairs.where("low < high").groupBy("low", "high", "group", "other_group").agg(F.count(F.lit(1)).alias("short"))

    # Pairs of short sessions get what their groups share on top, and then count for both products.
    exact = pairs.join(common, ["group", "other_group"], "left").withColumn("together", F.col("short") + F.coalesce("long", F.lit(0)))
    sides = F.array(F.struct(F.col("low").alias("product"), F.col("high").alias("other")), F.struct(F.col("high").alias("product"), F.col("low").alias("other")))
    exact = exact.select(F.explode(sides).alias("pair"), "together").select("pair.*", "together")
    # A pair that is not among these has enough better ones, whatever its long sessions alone would give.
    exact = _best(exact, "product", count, F.desc("together"), "other").drop("place")
    together = exact.unionByName(by_long).groupBy("product", "other").agg(F.max("together").alias("together"))
    return _best(together, "product", count, F.desc("together"), "other").select(
        F.col("product").alias("product_id"), F.col("place").cast("int").alias("related_rank"), F.col("other").alias("related_product_id"), F.col("together").alias("sessions_together")
    )
