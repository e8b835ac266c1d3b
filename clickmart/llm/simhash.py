"""Near-duplicates by SimHash fingerprints, matched with Golay codes.

Fingerprints of 64 bits link at two or fewer differing bits.  They are cut into
three segments, so at least one segment of a linked pair is the same in both.
Of the segment behind it, every word within one bit is decoded to its codeword
in the perfect binary Golay code; that gives one or six codewords a segment, and
two segments up to two bits apart always share one.  Fingerprints that meet
under such a key are candidates.

Candidates are verified without forming pairs: two of them link exactly if some
64-bit number lies within one bit of both, and at most 65 fingerprints lie
around one number.  So a group of a million near copies costs no more for each
fingerprint than a group of two.
"""

from __future__ import annotations

import uuid
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import connected_components
from clickmart.llm.texts import map_texts, stored

SEED = 42
SHINGLES = 100_000  # hashed at once
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
GOLAY = 0b101011100011  # generator polynomial of the [23, 12] code


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 bits, how many of the hashes have it set."""
    rows = np.concatenate((hashes, np.zeros(-len(hashes) % 255, np.uint64))).reshape(-1, 255)
    ones = np.uint64(0x0101010101010101)  # one counter in each byte, which 255 rows can't overflow
    counts = np.stack([((rows >> np.uint64(k)) & ones).sum(axis=1) for k in range(8)], axis=1)
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.ravel()


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """SimHash over word shingles: a bit is set if it is in over half of the shingles' XXH64; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes: lowers A-Z and splits at ASCII blanks only
    count = max(len(words) - words_each + 1, 1 if words else 0)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES):
        part = words[at : at + SHINGLES + words_each - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words_each)))) if len(words) >= words_each else (b" ".join(words),)
        votes += bit_votes(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64))
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words by the generator, and the error of up to three bits that each remainder stands for."""
    remainder = np.zeros(1 << 23, np.int16)
    for bit in range(23):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GOLAY << (high - 11)
        remainder[1 << bit : 2 << bit] = remainder[: 1 << bit] ^ value
    error = np.zeros(1 << 11, np.int64)
    for size in range(4):
        for bits in combinations(range(23), size):
            word = sum(1 << b for b in bits)
            error[remainder[word]] = word
    return remainder, error


def search_keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) of every key: a whole segment and a codeword near the next one."""
    remainder, error = tables
    rows, keys = [], []
    parts = [(prints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1 for first, width in SEGMENTS]
    for k in range(3):
        beside = (k + 1) % 3
        flips = np.concatenate(([0], 1 << np.arange(SEGMENTS[beside][1])))
        near = parts[beside][:, None] ^ flips
        codewords = np.sort((near ^ error[remainder[near]]) >> 11, axis=1)
        row, column = np.nonzero(np.diff(codewords, axis=1, prepend=-1))
        rows.append(row)
        keys.append((k << 23 | parts[k][row]) << 12 | codewords[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def with_keys(frames):
    tables = decoder()
    for frame in frames:
        prints = frame["print"].to_numpy()
        row, key = search_keys(prints.view(np.uint64), tables)
        yield pd.DataFrame({"key": key, "print": prints[row]})


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) of distinct 64-bit fingerprints (``print``, as signed numbers) that connect all within two bits of each other."""
    keys = prints.mapInPandas(with_keys, "key long, print long")
    shared = stored(keys.groupBy("key").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most").select("key"), "keys")
    candidates = stored(keys.join(shared, "key").select("print").distinct(), "candidates")
    around = F.array(F.col("print"), *(F.col("print").bitwiseXOR(F.lit((1 << b) - (1 << 64 if b == 63 else 0))) for b in range(64)))
    met = candidates.select("print", F.explode(around).alias("middle")).groupBy("middle").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
    return met.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a > b")


def near_duplicates(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``text_hash`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, null where all of
    them are null.  Rows with one id each keep their own fingerprint.  Null texts
    and texts without words have fingerprint zero and link like any other.
    """

    def make():
        def digest(ids, texts):
            values = np.array([fingerprint(t, words_each) for t in texts], np.uint64).view(np.int64)
            same = [42 if t is None else xxhash.xxh64_intdigest(t.encode(), 42) for t in texts]  # what xxhash64() gives
            return pd.DataFrame({"doc_id": ids.to_numpy(), "print": values, "text_hash": np.array(same, np.uint64).view(np.int64)})

        return digest

    marked = stored(map_texts(docs, make, "doc_id long, print long, text_hash long", id_col, text_col), "fingerprints")
    first = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-ids")
    roots = connected_components(link_fingerprints(first.select("print")))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(rooted.join(smallest, "root").select("print", "component_id"), "fingerprint-components")
    return marked.join(labels, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def one_of_each(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id of each group of near-duplicates.

    Of rows with one id and one text, one stays; different texts of that smallest
    id stay together.  Rows with null ids stay, but for repeated texts among them.
    """
    found = near_duplicates(docs, words_each, id_col, text_col)
    same = f"_text_{uuid.uuid4().hex}"
    others = found.where("doc_id != component_id").select(F.col("doc_id").alias(id_col), F.col("text_hash").alias(same)).distinct()
    return docs.withColumn(same, F.xxhash64(text_col)).join(others, [id_col, same], "left_anti").dropDuplicates([id_col, same]).select(docs.columns)
