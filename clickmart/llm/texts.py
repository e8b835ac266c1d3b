"""Running a function over whole texts, a bounded number of characters at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.session import scratch_path

# Texts are handed to a function in groups of about so many characters, so a
# batch of very long documents does not multiply a worker's memory.
GROUP_CHARS = 4_000_000


def groups(frame: pd.DataFrame, text: str = "text") -> Iterator[pd.DataFrame]:
    """Consecutive slices of ``frame`` holding about ``GROUP_CHARS`` characters each."""
    ends = frame[text].str.len().fillna(0).cumsum() // GROUP_CHARS
    for _, part in frame.groupby(ends.to_numpy(), sort=False):
        yield part


def map_texts(
    docs: DataFrame, make: Callable[[], Callable[[list, list[str]], pd.DataFrame]], schema: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply ``make()(ids, texts)`` to whole texts; a null text reaches it as None.

    Only the id and text columns are read.  ``make`` runs once per task, so it
    may build tables there.  Every row of the input is passed on, in any order.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apply = make()
        for frame in frames:
            for part in groups(frame):
                yield apply(part["doc_id"], [t if isinstance(t, str) else None for t in part["text"]])

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInPandas(run, schema)


class Recent(dict):
    """Values made when first asked for; of more than ``size``, those not asked for lately are forgotten."""

    def __init__(self, make: Callable, size: int) -> None:
        self.make, self.size, self.before = make, size, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size // 2:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


def made_once(shared: Broadcast, make: Callable):
    """``make(source)`` for a broadcast ``{"source": ...}``, kept with it: later tasks of a worker find it there."""
    held = shared.value
    if "made" not in held:
        held["made"] = make(held["source"])
    return held["made"]


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``: a stable split into parts (null keys: part 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % divisor, F.lit(0))


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read back, so that later steps never compute it anew."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def sent_if_small(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``keys``, one number a row, marked to be sent to every task if they are ``most`` rows or fewer, so that texts joined with them stay where they are."""
    return F.broadcast(keys) if keys.count() <= most else keys
