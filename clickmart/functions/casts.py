"""Exact, session-independent typing of raw event text.

Every function maps a text column to a typed column and gives NULL, never an
error, for text that does not parse, whatever ``spark.sql.ansi.enabled`` says.
All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS', optionally followed by ' UTC'.  \z ends the text; $ would allow a line end behind it.
EVENT_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?\z"
# An optional '-' and digits.
INTEGER_TEXT = r"^-?\d+\z"
# An optional '-', digits, and optionally '.' followed by digits.
DECIMAL_TEXT = r"^(-?)(\d+)(?:\.(\d+))?\z"

# Prices are decimal(10,2): the rounded absolute value must stay below 10^8,
# that is below 10^10 cents.
PRICE_CENT_LIMIT = 10**10


def parse_event_time(text: Column) -> Column:
    """Text time read as UTC; invalid calendar times (month 13, Feb 30) give NULL.

    The strict pattern guards the format; the appended 'Z' makes the cast
    read the text as UTC whatever the session time zone is.
    """
    stamp = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_TEXT), stamp.try_cast("timestamp"))


def parse_long(text: Column) -> Column:
    """'-'? digits within the signed 64-bit range; anything else gives NULL.

    The pattern guard rejects what a cast would accept but the text rule does
    not: surrounding spaces, a leading '+', or a fraction.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Plain decimal text rounded half away from zero to two places.

    Rounding works on the digits, so no binary float is involved and
    '131072.01' stays 131072.01.  NULL when the rounded absolute value
    reaches 10^8 or the text is not a plain decimal.  One pattern test
    validates the text; the parts are then cut with plain string functions,
    and ``try_`` arithmetic keeps any overflow NULL.
    """
    negative = text.startswith("-")
    body = F.when(negative, F.substring(text, 2, 1 << 30)).otherwise(text)
    whole = F.substring_index(body, ".", 1).try_cast("bigint")
    fraction = F.when(body.contains("."), F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    first_two = F.rpad(fraction, 2, "0").try_cast("bigint")
    round_up = F.when(F.substring(fraction, 3, 1) >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    cents = F.try_add(F.try_multiply(whole, F.lit(100)), first_two + round_up)
    signed = F.when(negative, -cents).otherwise(cents)
    value = (signed.try_cast("decimal(18,0)") * F.lit(Decimal("0.01"))).try_cast("decimal(10,2)")
    return F.when(text.rlike(DECIMAL_TEXT) & (cents < F.lit(PRICE_CENT_LIMIT)), value)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour 0..23 of a timestamp, whatever the session time zone."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")
