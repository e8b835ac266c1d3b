"""Passages that repeat within and across documents, found with suffix arrays.

A byte repeats where a string of ``size`` bytes covers it that also starts
earlier: in a document with a smaller id, or further up in the same one.

1.  Each start of such a string belongs to the 24-byte part of the string that
    has the smallest hash.  Neighbouring starts mostly share it and form a run.
    Equal strings have equal hashes, so only runs of one hash need to be
    compared, and no string stands twice in one run.
2.  Runs are sorted by hash and content over the cluster.  An exact copy of an
    earlier run repeats as a whole; a hash that holds one content is done with.
3.  The text of the runs left is cut into shards in hash order.  Each shard gets
    a suffix array and the common prefixes of neighbours in it, and strings with
    a common prefix of ``size`` are the same.
4.  A shard's first and last hash may go on in the next shard, however many runs
    share it.  Strings of such a run that start close together have most bytes in
    common, so only where these also stand in another shard are the strings
    themselves merged across shards, by binary search.

Rows with one id and one text count as one document and get one result.
Different texts of one id are ordered by a hash of the text, and null ids come
first.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.llm.texts import groups, stored

PART = 24  # bytes hashed together
SLICE = 1 << 18  # starts handled at once; two slices have fewer positions than PLACE has numbers
PLACE = np.uint64((1 << 20) - 1)
SHARD = 1 << 21  # bytes of a suffix array
NEAR = 8  # neighbouring starts that are looked up in other shards at once
KEY = ["id", "tie", "start"]
RUNS = "hash long, content long, id long, tie long, start long, length int, core int"
FOUND = "id long, tie long, start long, length int, core int, hash long, whole boolean"
PIECES = "hash long, id long, tie long, start long, core int, text binary"
STRINGS = "common string, shard long, text binary, id long, tie long, start long, length long"


def windows(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number, in text order; behind the end come zeros."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(text),), (1,)).astype(np.uint64)


def smallest_hashes(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts, and for each start of ``size`` bytes the position of the smallest inside, the first of equals."""
    part = min(PART, size)
    eight, count = windows(text), len(text) - part + 1
    hashed = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, part, 8):
        at = min(at, max(0, part - 8))
        hashed ^= hashed >> np.uint64(29)
        hashed += eight[at : at + count]
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    # The lowest bits give way to the position, so that a minimum tells where it stands.
    least = (hashed & ~PLACE) | np.arange(count, dtype=np.uint64)
    width, span = size - part + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: len(least) - width + span], least[width - span :])
    return hashed, (least & PLACE).astype(np.int64)


def runs_of(slices: list[tuple[int, int, int, bytes]], size: int) -> pd.DataFrame:
    """Runs of the slices (id, tie, offset in the document, bytes), of at least ``size`` bytes each."""
    joined = b"".join(s[3] for s in slices)
    ends = np.cumsum([len(s[3]) for s in slices])
    begins = np.concatenate(([0], ends[:-1]))
    hashed, least = smallest_hashes(np.frombuffer(joined, np.uint8), size)
    cut = np.concatenate(([True], least[1:] != least[:-1]))
    cut[begins] = True
    cut[ends[:-1] - size + 1] = True
    first = np.flatnonzero(cut)
    count = np.diff(np.concatenate((first, [len(least)])))
    owner = np.searchsorted(begins, first, "right") - 1
    inside = first <= ends[owner] - size
    first, count, owner = first[inside], count[inside], owner[inside]
    digest, view, last = xxhash.xxh3_64_intdigest, memoryview(joined), first + count + size - 1
    content = np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
    ids, ties, offsets = (np.array([s[k] for s in slices], np.int64) for k in range(3))
    return pd.DataFrame(
        {"hash": hashed[least[first]].view(np.int64), "content": content.view(np.int64), "id": ids[owner], "tie": ties[owner],
         "start": first - begins[owner] + offsets[owner], "length": (last - first).astype(np.int32), "core": (least[first] - first).astype(np.int32)}
    )


def cut_into_runs(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    waiting, held = [], 0
    for frame in frames:
        for key, tie, text in zip(frame["id"], frame["tie"], frame["text"]):
            data = text.encode()
            for at in range(0, len(data) - size + 1, SLICE):
                waiting.append((key, tie, at, data[at : at + SLICE + size - 1]))
                held += len(waiting[-1][3])
                if held >= SLICE:
                    yield runs_of(waiting, size)
                    waiting, held = [], 0
    if waiting:
        yield runs_of(waiting, size)


def compare_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted runs: copies of earlier ones (``whole``), and those that share their hash with other contents.

    The partition's first and last hash may also stand in other partitions, so
    they count as shared.
    """
    last, shared = None, True  # the latest new content, and whether the one before it had its hash
    for frame in frames:
        frame = frame if last is None else pd.concat((last, frame), ignore_index=True)
        if not len(frame):
            continue
        hashes, contents = frame["hash"].to_numpy(), frame["content"].to_numpy()
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (contents[1:] != contents[:-1])))
        at = np.flatnonzero(new)
        origin = frame[KEY].to_numpy()[at[np.cumsum(new) - 1]]
        copies = frame[(frame[KEY].to_numpy() != origin).any(axis=1)]
        same = hashes[at][1:] == hashes[at][:-1]
        before, after = np.concatenate(([shared], same)), np.concatenate((same, [False]))
        open_ones = frame.iloc[at[:-1][(before | after)[:-1]]]
        yield pd.concat((copies.assign(whole=True), open_ones.assign(whole=False)))[["id", "tie", "start", "length", "core", "hash", "whole"]]
        last, shared = frame.iloc[at[-1:]], bool(before[-1])
    if last is not None:
        yield last.assign(whole=False)[["id", "tie", "start", "length", "core", "hash", "whole"]]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by at least ``depth`` bytes from each on.

    Larsson and Sadakane's refinement: a group of equal beginnings is sorted by
    the ranks that stand as far behind, which doubles the depth, and groups of
    one are left alone.
    """
    size, eight = len(text), windows(text)
    order = np.argsort(eight)
    eight = eight[order]
    new = np.concatenate(([True], eight[1:] != eight[:-1]))
    rank = np.zeros(size + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    known = 8
    while known < depth:
        tied = np.flatnonzero(~(new & np.concatenate((new[1:], [True]))))
        if not len(tied):
            break
        who = order[tied]
        key = rank[who] * (size + 1) + rank[np.minimum(who + known, size)]
        by = np.argsort(key)
        who, key = who[by], key[by]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        order[tied], new[tied] = who, fresh
        rank[who] = tied[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] + 1
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, begins: np.ndarray, most: int) -> np.ndarray:
    """For each position, how many bytes it shares with the one sorted before it.

    Kasai's rule: where both move on by one byte, they share one byte less.  So
    only positions whose neighbour jumps, and those in ``begins``, are compared
    byte by byte, up to ``most``.
    """
    size, eight = len(text), np.concatenate((windows(text), np.zeros(most + 8, np.uint64)))
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    jumps = np.concatenate(([True], before[1:] != before[:-1] + 1))
    jumps[begins] = True
    jumps[order[0]] = True
    if order[0] + 1 < size:
        jumps[order[0] + 1] = True
    compared = np.flatnonzero(jumps)
    shared = np.zeros(len(compared), np.int64)
    going = np.flatnonzero(before[compared] >= 0)
    for done in range(0, most, 8):
        differ = eight[compared[going] + done] ^ eight[before[compared[going]] + done]
        equal = differ == 0
        ended = differ[~equal]
        shared[going[~equal]] += sum((ended < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        going = going[equal]
        shared[going] += 8
        if not len(going):
            break
    latest = np.cumsum(jumps) - 1
    return np.maximum(0, shared[latest] - (np.arange(size) - compared[latest]))


def repeated_strings(shard: pd.DataFrame, size: int) -> pd.DataFrame:
    """Starts in a shard whose string stands earlier in it, and blocks of the other strings of its first and last hash."""
    edges = shard["hash"].iloc[[0, -1]].to_numpy()
    shard = shard.sort_values(KEY)  # an earlier place then has a smaller position
    pieces = shard["text"].tolist()
    text = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    begins = np.cumsum(lengths) - lengths
    order = suffix_array(text, size)
    shared = common_prefixes(text, order, begins, int(lengths.max()) + 8)
    owner = np.repeat(np.arange(len(pieces)), lengths)
    whole = np.arange(len(text)) + size <= (begins + lengths)[owner]
    group = np.cumsum(shared[order] < size) - 1
    group, order = group[whole[order]], order[whole[order]]
    earliest = np.full(group.max() + 1, len(text))
    np.minimum.at(earliest, group, order)
    repeats = np.zeros(len(text), bool)
    repeats[order] = order != earliest[group]

    ids, ties, starts = (shard[c].to_numpy() for c in KEY)
    place = lambda at: {"id": ids[owner[at]], "tie": ties[owner[at]], "start": starts[owner[at]] + at - begins[owner[at]]}
    # Neighbouring starts make one span.
    inner = np.ones(len(text), bool)
    inner[begins] = False
    first = np.flatnonzero(repeats & ~(np.concatenate(([False], repeats[:-1])) & inner))
    last = np.flatnonzero(repeats & ~(np.concatenate((repeats[1:], [False])) & np.concatenate((inner[1:], [False]))))
    spans = pd.DataFrame({"common": None, "shard": 0, "text": None, **place(first), "length": last - first + size})
    going_on = np.flatnonzero(whole & ~repeats & np.isin(shard["hash"].to_numpy(), edges)[owner])
    # Equal strings have their hashed part, the core, at the same place, so they fall into the same block of places.
    core = (begins + shard["core"].to_numpy())[owner[going_on]]
    block = (core - going_on) // NEAR
    new = np.ones(len(going_on), bool)
    new[1:] = (np.diff(going_on) != 1) | (core[1:] != core[:-1]) | (block[1:] != block[:-1])
    at = np.flatnonzero(new)
    first, last = going_on[at], going_on[np.concatenate((at[1:], [len(going_on)]))[: len(at)] - 1]
    data = text.tobytes()
    # All strings of a block hold the bytes from its nearest start to its farthest end.
    common = [f"{k}-{xxhash.xxh3_128_hexdigest(data[c - k * NEAR : c + size - (k + 1) * NEAR + 1])}" for c, k in zip(core[at].tolist(), block[at].tolist())]
    number = xxhash.xxh3_64_intdigest(shard[KEY].iloc[0].to_numpy(np.int64).tobytes() + edges.tobytes()) >> 1
    blocks = {"common": common, "shard": number, "text": [data[a : b + size] for a, b in zip(first.tolist(), last.tolist())], **place(first), "length": last - first + size}
    return pd.concat((spans, pd.DataFrame(blocks)))


def search_shards(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    waiting, held = [], 0
    for frame in frames:
        sizes = frame["text"].map(len).cumsum()
        for _, part in frame.groupby((sizes // SHARD).to_numpy(), sort=False):
            waiting.append(part)
            held += int(part["text"].map(len).sum())
            if held >= SHARD:
                yield repeated_strings(pd.concat(waiting), size)
                waiting, held = [], 0
    if waiting:
        yield repeated_strings(pd.concat(waiting), size)


def single_strings(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The digest and place of every string in blocks of them."""
    for frame in frames:
        count = frame["length"].to_numpy() - size + 1
        row = np.repeat(np.arange(len(frame)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        strings = [xxhash.xxh3_128_hexdigest(text[k : k + size]) for text, n in zip(frame["text"], count.tolist()) for k in range(n)]
        placed = frame[KEY].iloc[row].reset_index(drop=True)
        yield placed.assign(string=strings, start=placed["start"] + step, length=size)


def merge_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted strings from all shards, those that are not the first of their kind."""
    last = b""
    for frame in frames:
        strings = frame["string"].to_numpy().astype("S32")
        first = np.searchsorted(strings, strings)
        yield frame[(first != np.arange(len(strings))) | (strings == last)][[*KEY, "length"]]
        last = strings[-1] if len(strings) else last


def mark_repeats(docs: DataFrame, size: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``repeats``: an array of (start, length) of repeated bytes, null if none.

    An older column of that name is replaced.  Spans may overlap and stand in any order.  ``size`` must be at least 24.
    Intermediate tables are written to the shared checkpoint folder.
    """
    if size < PART:
        raise ValueError(f"size must be at least {PART}")
    named = {"id": F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))), "tie": F.xxhash64(F.col(text_col))}
    texts = docs.where(F.octet_length(text_col) >= size).select(*(c.alias(n) for n, c in named.items()), F.col(text_col).alias("text"))
    order = ["hash", "content", *KEY]
    runs = texts.mapInPandas(lambda frames: cut_into_runs(frames, size), RUNS).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(runs.mapInPandas(compare_runs, FOUND), "runs")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in groups(frame):
                rows = []
                for key, tie, text, wanted in zip(part["id"], part["tie"], part["text"], part["runs"]):
                    data = text.encode()
                    rows += [(r["hash"], key, tie, r["start"], r["core"], data[r["start"] : r["start"] + r["length"]]) for r in wanted]
                yield pd.DataFrame(rows, columns=["hash", *KEY, "core", "text"])

    by_text = found.where("not whole").groupBy("id", "tie").agg(F.collect_list(F.struct("hash", "start", "length", "core")).alias("runs"))
    pieces = stored(texts.join(by_text, ["id", "tie"]).mapInPandas(cut, PIECES), "run-texts").dropDuplicates(["hash", *KEY])
    shards = pieces.repartitionByRange("hash", *KEY).sortWithinPartitions("hash", *KEY)
    strings = stored(shards.mapInPandas(lambda frames: search_shards(frames, size), STRINGS), "strings")
    blocks = strings.where("common is not null")
    shared = stored(blocks.groupBy("common").agg(F.min("shard").alias("least"), F.max("shard").alias("most")).where("least < most").select("common"), "shared-blocks")
    single = blocks.join(shared, "common").select(*KEY, "length", "text").mapInPandas(lambda frames: single_strings(frames, size), "string string, id long, tie long, start long, length long")
    across = single.repartition("string").sortWithinPartitions("string", *KEY).mapInPandas(merge_shards, "id long, tie long, start long, length long")
    spans = found.where("whole").select(*KEY, F.col("length").cast("long")).unionByName(strings.where("common is null").select(*KEY, "length")).unionByName(across)
    repeats = spans.groupBy("id", "tie").agg(F.collect_list(F.struct("start", "length")).alias("repeats"))
    own = {n: f"_{n}_{uuid.uuid4().hex}" for n in named}
    others = [c for c in docs.columns if c != "repeats"]
    matched = docs.select(*others, *(c.alias(own[n]) for n, c in named.items())).join(repeats.withColumnsRenamed(own), list(own.values()), "left")
    return matched.select(*others, "repeats")


def remove_repeats(docs: DataFrame, size: int = 100, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts, in the same columns; ``length_col``, if there, is counted anew.

    Rows whose text was nothing but repeats and blanks go, and so does an older column ``repeats``.
    """
    left = without_repeats(F.col(text_col), F.col("repeats"))
    cut = mark_repeats(docs, size, id_col, text_col).withColumn(text_col, F.when(F.col("repeats").isNull(), F.col(text_col)).otherwise(left))
    cut = cut.where(F.col("repeats").isNull() | F.col(text_col).rlike(r"\S"))
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        cut = cut.withColumn(length_col, F.when(F.col("repeats").isNull(), F.col(length_col)).otherwise(F.length(text_col)).cast(kind))
    return cut.drop("repeats")


def kept_parts(data: bytes, repeats) -> tuple[list[bytes], int]:
    """What is left of a text without its repeats, and how many stretches were taken out."""
    if repeats is None or not len(repeats):
        return [data], 0
    parts, spans, end = [], 0, 0
    for first, length in sorted((r["start"], r["length"]) for r in repeats):
        if first > end or not spans:
            spans += 1
            parts.append(data[end:first])
        end = max(end, first + length)
    return [*parts, data[end:]], spans


@F.pandas_udf(T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept_sha256", T.StringType()))
def removal_digest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Sizes and the digest of what is left of each text; a null text counts as empty."""
    rows = []
    for text, spans in zip(texts, repeats):
        data = (text or "").encode()
        parts, count = kept_parts(data, spans)
        kept = b"".join(parts)
        rows.append((len(data), len(data) - len(kept), count, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@F.pandas_udf(T.StringType())
def without_repeats(texts: pd.Series, repeats: pd.Series) -> pd.Series:
    """Each text without its repeats; characters that were cut through are dropped."""
    return pd.Series([None if text is None else b"".join(kept_parts(text.encode(), spans)[0]).decode(errors="ignore") for text, spans in zip(texts, repeats)], dtype=object)
