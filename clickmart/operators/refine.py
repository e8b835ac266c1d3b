"""Bronze and silver refinement: load stamp, typing, quarantine and dedup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.casts import parse_event_time, parse_long, parse_price, utc_date
from clickmart.functions.measures import category_levels
from clickmart.schema import RAW_COLUMNS, SILVER_COLUMNS

# Typing rule of each silver column, from the bronze column of the same name.
# Text columns pass unchanged: no trimming and no case change.
EVENT_MAPPING: tuple[tuple[str, str, str], ...] = (
    ("event_time", "event_time", "timestamp"),
    ("event_type", "event_type", "string"),
    ("product_id", "product_id", "bigint"),
    ("category_id", "category_id", "bigint"),
    ("category_code", "category_code", "string"),
    ("brand", "brand", "string"),
    ("price", "price", "decimal(10,2)"),
    ("user_id", "user_id", "bigint"),
    ("user_session", "user_session", "string"),
    ("ingestion_date", "ingestion_date", "timestamp"),
)

_PARSERS = {
    "timestamp": parse_event_time,
    "bigint": parse_long,
    "decimal(10,2)": parse_price,
}


def typed(source: Column, type_name: str, already_typed: bool = False) -> Column:
    """Type one text column by the rules of :data:`EVENT_MAPPING`."""
    if already_typed or type_name == "string":
        return source
    parser = _PARSERS.get(type_name)
    return parser(source) if parser else source.try_cast(type_name)


def to_bronze(raw: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Append the load stamp: one timestamp for the whole load.

    Pass ``ingested_at`` for a repeatable run; otherwise the query start time
    is used.
    """
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at else F.current_timestamp()
    return raw.select(*[F.col(c) for c in RAW_COLUMNS], stamp.alias("ingestion_date"))


def apply_mapping(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and type columns from a declarative (source, target, type) list.

    Columns that the mapping does not name are left out.  Timestamp source
    columns (such as the load stamp) pass through as they are.
    """
    types = dict(df.dtypes)
    return df.select(
        *[
            typed(F.col(src), kind, already_typed=types.get(src) == kind).alias(dst)
            for src, dst, kind in mapping
        ]
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Type bronze rows into the silver event log, one row per input row.

    Nothing is dropped or deduplicated; text that does not parse gives NULL.
    ``event_date`` is the UTC date of ``event_time``.
    """
    typed_rows = apply_mapping(bronze, EVENT_MAPPING)
    return typed_rows.withColumn("event_date", utc_date(F.col("event_time")))


def with_category_levels(silver: DataFrame) -> DataFrame:
    """Silver events with category_level_1..4 split from each row's own code."""
    return silver.select(*SILVER_COLUMNS, *category_levels(F.col("category_code")))


# Order in which a bad row's reason is reported.
QUARANTINE_REASONS = ("event_time", "product_id", "user_id", "price")


def with_quarantine_reason(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``reason``: the first field that makes the row unusable.

    A row is unusable when its time, product or user does not type, or when
    its price text is present but does not type.  Good rows get a NULL reason.
    """
    failing = {
        "event_time": parse_event_time(F.col("event_time")).isNull(),
        "product_id": parse_long(F.col("product_id")).isNull(),
        "user_id": parse_long(F.col("user_id")).isNull(),
        "price": F.col("price").isNotNull() & parse_price(F.col("price")).isNull(),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(QUARANTINE_REASONS):
        reason = F.when(failing[name], F.lit(name)).otherwise(reason)
    return bronze.withColumn("reason", reason)


def quarantine(bronze: DataFrame) -> DataFrame:
    """Raw bad rows with their reason, repeats kept."""
    return with_quarantine_reason(bronze).where(F.col("reason").isNotNull())


def split_quarantine(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, raw bad rows with reason); each input row lands in one."""
    flagged = with_quarantine_reason(bronze)
    good = to_silver(flagged.where(F.col("reason").isNull()).drop("reason"))
    return good, flagged.where(F.col("reason").isNotNull())


EVENT_IDENTITY: Sequence[str] = tuple(c for c in SILVER_COLUMNS if c != "ingestion_date")


def dedup_events(silver: DataFrame) -> DataFrame:
    """One row per distinct event, kept with the earliest load time of its copies.

    Events are equal when every typed column but the load time is equal,
    NULL matching NULL (grouping treats NULLs as equal).  Few events repeat, so
    they are dealt out before they are grouped: grouping them in place first
    would hold almost every event of a task in memory and make none fewer.
    """
    return (
        silver.repartition(*EVENT_IDENTITY)
        .groupBy(*EVENT_IDENTITY)
        .agg(F.min("ingestion_date").alias("ingestion_date"))
        .select(*SILVER_COLUMNS)
    )
