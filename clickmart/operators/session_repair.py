"""Session ids for events that lack one.

A user's time is cut into spans as long as the greatest allowed gap.  The nearest
event with an id then lies in the same span or is the last or first one of a span
next to it, so an account of any size is searched span by span, and only spans
around events without an id are searched at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sinks.parquet import staged

# Seconds without an event after which a session counts as ended.
GAP = 1800


def _moments_around_loose(timed: DataFrame, gap: int) -> DataFrame:
    """Each user's seconds with events, their least id and whether an id is missing, in spans that lack one or lie next to one that does."""
    second = F.unix_seconds("event_time")
    events = timed.select("user_id", F.floor(second / gap).alias("span"), second.alias("second"), F.col("user_session").alias("id"))
    around = F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1)).alias("span")
    searched = events.where(F.col("id").isNull()).select("user_id", "span").distinct().select("user_id", around).distinct()
    return events.join(searched, ["user_id", "span"], "left_semi").groupBy("user_id", "span", "second").agg(
        F.min("id").alias("id"), F.bool_or(F.col("id").isNull()).alias("loose")
    )


def _nearest_ids(moments: DataFrame, gap: int) -> DataFrame:
    """The moments with events that lack an id, each with the nearest id at most ``gap`` seconds away as ``near``."""
    point = F.struct("second", "id")
    ends = moments.where(F.col("id").isNotNull()).groupBy("user_id", "span").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    lent = F.array(
        F.struct((F.col("span") - 1).alias("span"), F.col("first").alias("point")),
        F.struct((F.col("span") + 1).alias("span"), F.col("last").alias("point")),
    )
    lent = ends.select("user_id", F.explode(lent).alias("end")).select("user_id", "end.span", "end.point.*", F.lit(False).alias("loose"))

    known = F.when(F.col("id").isNotNull(), point)
    span = Window.partitionBy("user_id", "span")
    to_here = (Window.unboundedPreceding, Window.currentRow)
    found = moments.unionByName(lent).withColumns({
        "before": F.last(known, ignorenulls=True).over(span.orderBy("second").rowsBetween(*to_here)),
        "after": F.last(known, ignorenulls=True).over(span.orderBy(F.desc("second")).rowsBetween(*to_here)),
    })
    back, ahead = F.col("second") - F.col("before.second"), F.col("after.second") - F.col("second")
    near = F.when((back <= gap) & (ahead.isNull() | (back <= ahead)), F.col("before.id")).when(ahead <= gap, F.col("after.id"))
    return found.where("loose").select("user_id", "second", "span", near.alias("near"))


def _derived_starts(left: DataFrame, gap: int) -> DataFrame:
    """For each user and span of ``left`` the second at which its session began.

    Moments of one span are never further apart than the gap, so only its first can
    begin a session.  A user has at most one row for each span of time.
    """
    spans = left.groupBy("user_id", "span").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    timeline = Window.partitionBy("user_id").orderBy("span")
    pause = F.col("first") - F.lag("last").over(timeline)
    begins = spans.withColumn("begins", F.when(pause <= gap, F.lit(None)).otherwise(F.col("first")))
    return begins.select("user_id", "span", F.last("begins", ignorenulls=True).over(timeline).alias("start"))


def repair_session_ids(silver: DataFrame, gap: int = GAP) -> DataFrame:
    """Every event with ``session_id`` and ``session_source``, which says where the id comes from.

    * ``supplied``: the event's own id.
    * ``nearest``: that of the same user's nearest event with an id, at most ``gap``
      seconds away; ties go to the earlier event, then to the least id.
    * ``derived``: what is left of a user's events forms new sessions, which end
      where the next such event is more than ``gap`` seconds later.  Their id is the
      user's id and the first event's time in seconds since 1970, as in ``42-1570000000``.

    Both columns are NULL where neither a session id nor both user and time are known.
    """
    second = F.unix_seconds("event_time")
    timed = silver.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    moments = staged(_moments_around_loose(timed, gap), "user-moments")
    loose = staged(_nearest_ids(moments, gap), "loose-moments")
    starts = _derived_starts(loose.where(F.col("near").isNull()), gap)
    found = loose.join(starts, ["user_id", "span"], "left").select(
        F.col("user_id").alias("_user"),
        F.col("second").alias("_second"),
        F.coalesce("near", F.concat_ws("-", "user_id", "start")).alias("session_id"),
        F.when(F.col("near").isNotNull(), "nearest").otherwise("derived").alias("session_source"),
    )
    supplied = silver.where(F.col("user_session").isNotNull()).select("*", F.col("user_session").alias("session_id"), F.lit("supplied").alias("session_source"))
    without = silver.where(F.col("user_session").isNull())
    repaired = without.join(found, (F.col("user_id") == F.col("_user")) & (second == F.col("_second")), "left")
    return supplied.unionByName(repaired.select(*supplied.columns))
