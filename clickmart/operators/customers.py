"""What single customers did and left open: segments of buyers, paths to purchases, carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.measures import is_type
from clickmart.functions.running import running_totals
from clickmart.schema import CART, PURCHASE, VIEW
from clickmart.sinks.parquet import staged

REMOVE_FROM_CART = "remove_from_cart"

SCORES = 5


def rfm_segments(silver: DataFrame) -> DataFrame:
    """Each buyer's recency, frequency and spend, scored from 1 to 5 by the share of buyers who do worse.

    Equal values get equal scores.  A score is the number of thresholds that a value
    reaches, so ranking all buyers takes no sort of them in one task.
    """
    latest = silver.agg(F.max("event_date").alias("latest_date"))
    bought = silver.where(is_type(PURCHASE) & F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    buyers = bought.groupBy("user_id").agg(
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
    )
    recency = F.date_diff("latest_date", "last_date").alias("recency_days")
    buyers = staged(buyers.crossJoin(F.broadcast(latest)).select("user_id", recency, "purchases", "total_spent"), "buyers")

    better = {"recency": -F.col("recency_days"), "frequency": F.col("purchases"), "monetary": F.col("total_spent")}
    better = {name: value.cast("decimal(22,2)") for name, value in better.items()}
    measured = buyers.select(F.explode(F.array(*(F.struct(F.lit(n).alias("measure"), v.alias("value")) for n, v in better.items()))).alias("m"))
    values = measured.groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("buyers"))
    worse = running_totals(values, ["measure"], "value", ["buyers"])

    total = buyers.agg(F.count(F.lit(1)).alias("total"))
    thresholds = worse.crossJoin(F.broadcast(total)).agg(*(
        F.min(F.when((F.col("measure") == name) & (SCORES * F.col("buyers_below") >= k * F.col("total")), F.col("value"))).alias(f"{name}_{k}")
        for name in better for k in range(1, SCORES)
    ))

    def score(name: str):
        reached = [F.coalesce((better[name] >= F.col(f"{name}_{k}")).cast("int"), F.lit(0)) for k in range(1, SCORES)]
        return sum(reached, F.lit(1)).cast("int").alias(f"{name}_score")

    return buyers.crossJoin(F.broadcast(thresholds)).select(*buyers.columns, *map(score, better))


def _identified(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())


def open_carts(silver: DataFrame) -> DataFrame:
    """Products whose latest cart event of a user put them into the cart, with their price then and now.

    At equal times a purchase outranks a removal, and that an addition.
    """
    events = _identified(silver)
    rank = F.when(is_type(CART), 0).when(is_type(REMOVE_FROM_CART), 1).when(is_type(PURCHASE), 2).alias("rank")
    # Reduced by hashing first; the latest event is then picked among few rows.
    seen = events.select("user_id", "product_id", rank, "price", "event_time").where("rank IS NOT NULL")
    seen = seen.groupBy("user_id", "product_id", "rank", "price").agg(F.max("event_time").alias("event_time"))
    last = seen.groupBy("user_id", "product_id").agg(F.max(F.struct("event_time", "rank", "price")).alias("last"))
    carts = last.where(F.col("last.rank") == 0)

    prices = events.where("price IS NOT NULL").groupBy("product_id", "price").agg(F.max("event_time").alias("event_time"))
    current = prices.groupBy("product_id").agg(F.max(F.struct("event_time", "price"))["price"].alias("latest_price"))
    return carts.join(current, "product_id", "left").select(
        "user_id", "product_id", F.col("last.event_time").alias("carted_at"), F.col("last.price").alias("cart_price"), "latest_price"
    )


def purchase_journeys(silver: DataFrame) -> DataFrame:
    """What each user did with a product between one purchase of it and the next: views, carts, sessions, time taken."""
    kind = F.when(F.col("event_type").isin(VIEW, CART, PURCHASE), F.col("event_type")).alias("kind")
    events = _identified(silver).select("user_id", "product_id", "event_time", kind, "user_session").distinct()

    def at(name: str):
        return F.when(F.col("kind") == name, F.col("event_time"))

    # Events of the purchase's own time belong to it, as the default frame takes in equal times.
    onwards = Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_time"))
    journeys = events.withColumn("purchase_time", F.min(at(PURCHASE)).over(onwards)).where("purchase_time IS NOT NULL")
    paths = journeys.groupBy("user_id", "product_id", "purchase_time").agg(
        F.min(at(VIEW)).alias("first_view_time"),
        F.max(at(CART)).alias("last_cart_time"),
        F.count_distinct(at(VIEW)).alias("views"),
        F.count_distinct("user_session").alias("sessions"),
    )
    return paths.withColumn("seconds_to_purchase", F.unix_seconds("purchase_time") - F.unix_seconds("first_view_time"))
