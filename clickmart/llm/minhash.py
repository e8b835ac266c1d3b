"""Near-duplicates by circulant MinHash, confirmed by exact Jaccard similarity.

A document is the set of its word shingles.  One permutation scatters shingles
over a circle, and a second one gives every place a value.  Turning the second
by one place after another yields all coordinates of the signature: coordinate k
is the smallest value k places behind any shingle.  Coordinates are banded, and
sets that share a band are candidates.

Sets that are joined by shared bands form a cluster.  Most clusters are settled by
comparing every set with one leader.  In the others, sets are reduced to what they
differ in from a base that most of them hold, which is little for near copies.
The set closest to the base leads next, and sets that are still apart are compared
block by block, as products of small matrices.  So no link between groups is lost,
however large a cluster is, and pairs of sets are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import connected_components
from clickmart.llm.texts import map_texts, sent_if_small, stored

SEED = 42
CIRCLE = 1 << 20
# At a similarity of 0.85, one link in four million shares no band.
BANDS, ROWS = 32, 6
SHINGLES = 4_096  # looked up at once
# Sets compared at once hold up to so many items, counting each set as some more; and how many distinct items at once.
BLOCK_WEIGHT, SET_WEIGHT, COLUMNS = 200_000, 100, 4_096


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; of the whole sequence if it has fewer words."""
    words = (text or "").encode().lower().split()  # of bytes: lowers A-Z and splits at ASCII blanks only
    shingles = map(b" ".join, zip(*(words[k:] for k in range(words_each)))) if len(words) >= words_each else (b" ".join(words),) if words else ()
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64))


class Signatures:
    """Signatures of shingle sets from two permutations."""

    def __init__(self, size: int = BANDS * ROWS) -> None:
        draw = np.random.default_rng(SEED)
        self.places = draw.permutation(CIRCLE)
        values = draw.permutation(CIRCLE).astype(np.int32)
        # Row i holds the values at places i, i + 1, ...: what turning the circle brings to place i.
        self.turned = np.lib.stride_tricks.sliding_window_view(np.concatenate((values, values[: size - 1])), size)
        self.factors = draw.integers(1, 1 << 63, (BANDS, size // BANDS), np.uint64) | np.uint64(1)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        places = self.places[shingles % np.uint64(CIRCLE)]
        return np.minimum.reduce([self.turned[places[at : at + SHINGLES]].min(axis=0) for at in range(0, len(places), SHINGLES)])

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band."""
        values = self.sign(shingles).reshape(self.factors.shape).astype(np.uint64)
        return ((values + np.uint64(1)) * self.factors).sum(axis=1, dtype=np.uint64).view(np.int64)


def digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def compare_with_leader(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (part, node, size, items, base, led, root) with items reduced to their differences from the base, the part's ``leader``, and whether they are ``similar`` to it.

    Two sets keep their distance when both are reduced by one base.  They are
    similar if ``(100 + percent) * differing <= (100 - percent) * (size1 + size2)``.
    """
    more, less = 100 + percent, 100 - percent
    reduced = stored(sets.withColumn("items", F.concat(F.array_except("items", "base"), F.array_except("base", "items"))).drop("base"), "set-differences")
    closest = reduced.groupBy("part").agg(F.min(F.struct(more * F.size("items") - less * F.col("size"), "node")).alias("l")).select("part", F.col("l.node").alias("node"))
    leader = reduced.join(closest, ["part", "node"]).select("part", F.col("node").alias("leader"), F.col("size").alias("leader_size"), F.col("items").alias("leader_items"))
    differing = F.size("items") + F.size("leader_items") - 2 * F.size(F.array_intersect("items", "leader_items"))
    compared = reduced.join(leader, "part").withColumn("similar", more * differing <= less * (F.col("size") + F.col("leader_size")))
    return stored(compared.drop("leader_size", "leader_items"), "compared-sets")


def still_apart(compared: DataFrame) -> DataFrame:
    """The sets of parts that are in several groups yet, each with its group's ``root``.

    A part has two groups at most that leaders have connected, the earlier one
    (``led``) and the new one, and they are one if they have a set in common.
    """
    one = compared.groupBy("part").agg(F.bool_or(F.col("led") & F.col("similar")).alias("one"))
    joined = F.col("similar") | F.col("led") & F.col("one")
    rooted = compared.join(one, "part").withColumn("root", F.when(joined, F.col("leader")).otherwise(F.col("root"))).withColumn("led", joined)
    mixed = rooted.groupBy("part").agg(F.bool_and("led").alias("done")).where("not done").select("part")
    return stored(rooted.join(mixed, "part").select("part", "node", "size", "items", "led", "root"), "sets-apart")


def common_items(x: np.ndarray, x_sets: np.ndarray, y: np.ndarray, y_sets: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How many items each set of one block shares with each of another, from items and the sets they stand in."""
    counts = np.zeros(shape, np.float32)
    both = np.intersect1d(x, y)
    sides = []
    for items, sets in ((x, x_sets), (y, y_sets)):
        at = np.minimum(np.searchsorted(both, items), max(len(both) - 1, 0))
        kept = both[at] == items if len(both) else np.zeros(len(items), bool)
        sides.append((at[kept], sets[kept]))
    for first in range(0, len(both), COLUMNS):
        flags = []
        for (at, sets), size in zip(sides, shape):
            here = (at >= first) & (at < first + COLUMNS)
            held = np.zeros((size, min(COLUMNS, len(both) - first)), np.float32)
            held[sets[here], at[here] - first] = 1
            flags.append(held)
        counts += flags[0] @ flags[1].T
    return counts


def compare_blocks(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links between the groups of two blocks' sets, as few as connect them."""
    for frame in frames:
        for row in frame.itertuples():
            of = lambda lengths: np.repeat(np.arange(len(lengths)), lengths)
            common = common_items(row.items, of(row.lengths), row.other_items, of(row.other_lengths), (len(row.lengths), len(row.other_lengths)))
            differing = row.lengths[:, None] + row.other_lengths - 2 * common
            similar = (100 + percent) * differing <= (100 - percent) * (row.sizes[:, None] + row.other_sizes)
            x, y = np.nonzero(similar & (row.roots[:, None] != row.other_roots))
            up: dict[int, int] = {}
            links = []
            for pair in np.unique(np.stack((row.roots[x], row.other_roots[y]), axis=1), axis=0).tolist():
                a, b = pair
                while a in up:
                    a = up[a]
                while b in up:
                    b = up[b]
                if a != b:
                    up[max(a, b)] = min(a, b)
                    links.append((max(pair), min(pair)))
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def similar_sets(clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each cluster, from rows (part, node, size, items)."""
    first = clusters.groupBy("part").agg(F.min("node").alias("node"))
    base = clusters.join(first, ["part", "node"]).select("part", F.col("items").alias("base"))
    once = compare_with_leader(clusters.join(base, "part").withColumns({"led": F.lit(False), "root": F.col("node")}), percent)
    apart = still_apart(once)

    held = apart.select("part", F.explode("items").alias("item")).groupBy("part", "item").agg(F.count("*").alias("times")).where("times > 1")
    common = held.join(apart.groupBy("part").agg(F.count("*").alias("sets")), "part").where("2 * times > sets").groupBy("part").agg(F.collect_list("item").alias("base"))
    twice = compare_with_leader(apart.join(common, "part", "left").withColumn("base", F.coalesce("base", F.array().cast("array<long>"))), percent)
    apart = still_apart(twice)
    links = once.unionByName(twice).where("similar and node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))

    # Blocks of about equal weight, dealt by a hash, so that no part has to pass through one task.
    weight = F.sum(F.size("items") + SET_WEIGHT)
    counts = apart.groupBy("part").agg(F.ceil(weight / BLOCK_WEIGHT).alias("blocks"))
    dealt = apart.join(counts, "part").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    sets = F.collect_list(F.struct("node", "size", "root", "items")).alias("sets")
    blocks = dealt.groupBy("part", "block").agg(F.first("blocks").alias("blocks"), sets, F.min("root").alias("least"), F.max("root").alias("most"))
    parts = {"sizes": "sets.size", "roots": "sets.root", "lengths": "transform(sets, s -> bigint(size(s.items)))", "items": "flatten(sets.items)"}
    blocks = stored(blocks.select("part", "block", "blocks", "least", "most", *(F.expr(e).alias(n) for n, e in parts.items())), "set-blocks")
    other = blocks.select("part", *(F.col(c).alias(f"other_{c}") for c in ("block", "least", "most", *parts)))
    met = blocks.withColumn("other_block", F.explode(F.sequence("block", F.col("blocks") - 1))).join(other, ["part", "other_block"])
    met = met.where("least(least, other_least) < greatest(most, other_most)").select(*parts, *(f"other_{n}" for n in parts))
    return links.unionByName(met.mapInPandas(lambda frames: compare_blocks(frames, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link where their shingle sets share ``percent`` of 100 of all they
    hold; ``component_id`` is the smallest id reachable over links.  Null texts
    and texts without words have no shingles and link with nothing, not even with
    each other.  Rows with one id are judged by their own texts; null ids don't
    count as smallest, so a component of null ids alone has none.  Sets are told
    apart by 64-bit digests.
    """

    def make_marks():
        signatures = Signatures()

        def mark(ids, texts):
            sets = [shingle_set(t, words_each) for t in texts]
            held = np.array([digest(s) for s in sets], np.uint64).view(np.int64)
            return pd.DataFrame({"doc_id": ids.to_numpy(), "node": held, "size": [len(s) for s in sets], "bands": [signatures.bands(s) if len(s) else None for s in sets]})

        return mark

    def make_sets():
        def items(ids, texts):
            sets = [shingle_set(t, words_each) for t in texts]
            return pd.DataFrame({"node": np.array([digest(s) for s in sets], np.uint64).view(np.int64), "items": [s.view(np.int64) for s in sets]})

        return items

    marked = stored(map_texts(docs, make_marks, "doc_id long, node long, size long, bands array<long>", id_col, text_col), "shingle-marks")
    banded = marked.where("size > 0").select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("band", "least"), "shared-bands")
    met = banded.join(shared, "band").where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    joined = stored(connected_components(met), "clusters")
    clusters = joined.unionByName(joined.select(F.col("root").alias("node"), "root").distinct())
    first = stored(marked.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first")), "set-ids")
    # One document of each set in a cluster is read again; most documents are in none.
    candidates = stored(clusters.join(first, "node"), "candidates")
    wanted = docs.join(sent_if_small(candidates.select("first").distinct()), F.col(id_col).cast("long").eqNullSafe(F.col("first")), "left_semi")
    sets = map_texts(wanted, make_sets, "node long, items array<long>", id_col, text_col).join(candidates.select("node", F.col("root").alias("part")), "node")
    sets = stored(sets.dropDuplicates(["node"]).select("part", "node", F.size("items").alias("size"), "items"), "shingle-sets")
    roots = connected_components(similar_sets(sets, percent))
    rooted = first.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    labels = stored(rooted.join(smallest, "root").select("node", "component"), "set-components")
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return marked.join(labels, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
