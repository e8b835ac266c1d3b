"""Fill-in-the-middle examples, made and undone by rotating blocks of a text in place.

A text is cut twice at word borders into prefix, middle and suffix.  Each part
gets its marker in front, in one buffer, and then two neighbouring blocks are
exchanged by three reversals: the buffer's order becomes prefix, suffix, middle
(``psm``) or suffix, prefix, middle (``spm``).  The same rotation the other way
round, and dropping the markers, gives back the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import groups

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SCHEMA = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(data: bytes) -> np.ndarray:
    """Where each word of UTF-8 text ends, with the blanks before it; blanks behind the last word are a unit too."""
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == 32) | (codes >= 9) & (codes <= 13)
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and blank[-1] else ends


def exchange(buffer: bytearray, first: int, border: int, last: int) -> None:
    """Swap the neighbouring blocks before and behind ``border``: reverse each, then both together."""
    for start, end in ((first, border), (border, last), (first, last)):
        buffer[start:end] = buffer[start:end][::-1]


def arrange(data: bytes, first: int, second: int, form: str) -> bytearray:
    """The text cut at two byte positions, with markers, in the order of ``form``."""
    buffer = bytearray(data)
    for at, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = marker
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`arrange` was given.  It held no marker, so each marker stands once."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    border = buffer.index(MIDDLE if form == PSM else PREFIX)
    exchange(buffer, buffer.index(SUFFIX), border, len(buffer))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(marker)
        del buffer[at : at + len(marker)]
    return bytes(buffer)


def rearrange(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text with its parts in a new order: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Of 100 texts about ``share`` are rearranged, and ``suffix_first`` of 100 of
    those begin with the suffix; the others stay ``plain``, as do empty texts and
    texts that hold a marker.  All choices follow from ``seed`` and the id, so a
    repeated id is treated alike and null ids share one choice.  ``n`` counts the
    units between which a text can be cut, and lengths are in characters, null
    for plain texts.  A null text counts as empty.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in groups(frame):
                yield pd.DataFrame([example(key, text) for key, text in zip(part["doc_id"], part["text"])], columns=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    def example(key: str | None, text: str) -> tuple:
        data = text.encode()
        ends = unit_ends(data)
        digest = hashlib.sha256(f"{seed}:{key or ''}".encode()).digest()
        one, two, chosen, order = (int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))
        if not data or chosen % 100 >= share or any(marker in data for marker in (PREFIX, MIDDLE, SUFFIX)):
            return key, len(ends), PLAIN, None, None, text
        borders = np.append(0, ends)
        first, second = sorted((int(borders[one % len(borders)]), int(borders[two % len(borders)])))
        form = SPM if order % 100 < suffix_first else PSM
        return key, len(ends), form, len(data[:first].decode()), len(data[first:second].decode()), arrange(data, first, second, form).decode()

    # Ids travel as text, so that nulls among them don't turn others into rounded numbers.
    picked = docs.select(F.col(id_col).cast("long").cast("string").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return picked.mapInPandas(run, SCHEMA).withColumn("doc_id", F.col("doc_id").cast("long"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of each row of :func:`rearrange`, from its output and form alone."""

    def texts(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o.encode(), f).decode() for o, f in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(texts, "string")(output, form)
