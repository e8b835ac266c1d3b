"""How far each label window's features and labels have moved from a baseline window's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.running import running_totals
from clickmart.operators.features import FEATURE_COLUMNS
from clickmart.sinks.parquet import staged

MEASURED = (*FEATURE_COLUMNS, "churn_label", "propensity_label")


def feature_drift(training: DataFrame, baseline_window: str) -> DataFrame:
    """Users, mean and drift per window and column of the windowed training sets.

    Drift is the greatest difference between the shares of users up to any value, in
    the window and in the baseline (the Kolmogorov-Smirnov distance); NULL if either has no value.
    """
    known = training.where("user_id IS NOT NULL")
    columns = F.array(*(F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("double").alias("value")) for c in MEASURED))
    values = known.select("window_name", F.explode(columns).alias("f")).groupBy("window_name", "f.feature_name", "f.value")
    # One row per distinct value: later steps no longer depend on how many users share one.
    values = staged(values.agg(F.count(F.lit(1)).alias("users")), "feature-values")

    keys = ["window_name", "feature_name"]
    present = F.col("value").isNotNull()
    users = F.coalesce(F.sum(F.when(present, F.col("users"))), F.lit(0))
    summary = values.groupBy(*keys).agg(
        users.alias("users"), F.try_divide(F.sum(F.col("value") * F.col("users")), users.cast("double")).alias("mean_value")
    )

    windows = values.select("window_name").distinct()
    baseline = values.where(present & (F.col("window_name") == baseline_window)).drop("window_name")
    # Window names are configuration: a handful of rows.
    expected = baseline.crossJoin(F.broadcast(windows)).select(*keys, "value", F.lit(0).cast("bigint").alias("own"), F.col("users").alias("base"))
    own = values.where(present).select(*keys, "value", F.col("users").alias("own"), F.lit(0).cast("bigint").alias("base"))
    both = own.unionByName(expected).groupBy(*keys, "value").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))

    totals = summary.select(*keys, F.col("users").alias("own_total"))
    base_totals = summary.where(F.col("window_name") == baseline_window).select("feature_name", F.col("users").alias("base_total"))
    shares = running_totals(both, keys, "value", ["own", "base"]).join(totals, keys).join(base_totals, "feature_name")
    up_to = [F.try_divide((F.col(c) + F.col(f"{c}_below")).cast("double"), F.col(f"{c}_total").cast("double")) for c in ("own", "base")]
    drift = shares.groupBy(*keys).agg(F.max(F.abs(up_to[0] - up_to[1])).alias("drift"))
    return summary.join(drift, keys, "left").select(*keys, "users", "mean_value", "drift")
