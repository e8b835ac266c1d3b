"""The tree of turns that conversations begin with in common.

Conversations are compared several turns at a time: each block of turns has one
digest, and conversations with the same blocks so far form a group.  Most turns
lie in blocks that a whole group shares, and one conversation then speaks for all.
Only where siblings go apart inside a block are its single turns compared, again
by one conversation of each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.texts import stored

BLOCK = 4  # turns compared at once
NODE = ["depth", "d1", "d2"]


def _placed(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each turn's depth, size and two 64-bit digests of depth, role and text; a turn of depth 0 stands before every conversation."""
    said = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))), F.lit(1).alias("said"))
    ids = said.select("conv") if conversations is None else said.select("conv").unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")))
    begun = ids.distinct().select("conv", F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).alias("said"))
    order = Window.partitionBy("conv").orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    rows = said.unionByName(begun).where("conv is not null").withColumn("depth", F.row_number().over(order) - 1)
    # Digests of single turns are joined by exclusive or; each holds its depth, so the order counts.
    digests = [F.when(F.col("depth") > 0, F.xxhash64(F.lit(k), "depth", "role", "text")).otherwise(0).alias(f"h{k}") for k in (1, 2)]
    return rows.select("conv", "depth", F.floor(F.col("depth") / BLOCK).alias("block"), F.octet_length("text").cast("long").alias("bytes"), *digests)


def _digest_of_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which come in order; a node may span many frames."""
    node, state = None, None
    for frame in frames:
        rows = []
        for key, part in frame.groupby(NODE, sort=False):
            ids = ",".join(map(str, part["conv"].tolist())).encode()
            if key == node:
                state.update(b"," + ids)
                continue
            if node is not None:
                rows.append((*node, state.hexdigest()))
            node, state = key, hashlib.sha256(ids)
        yield pd.DataFrame(rows, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``conv_id`` and ``depth`` name a node: the smallest conversation that begins
    so, and the number of turns.  ``parent_conv_id`` is null for the root.
    ``n_convs`` counts the conversations that begin so, ``n_children`` the turns
    that follow, ``n_leaves`` the ends below.  ``saved_tokens`` is how many bytes of
    text need not be repeated if each node's last text is kept once, summed over
    all below.  ``ends_sha256`` digests the ids of the conversations that end here.

    Turns are ordered by turn, nulls first, then by role and text; a repeated row is
    a turn of its own.  Null roles and texts count as empty, and rows without a
    conversation id are left out.  ``conversations`` may name conversations without
    turns.  Without any conversation the result is empty.
    """
    placed = _placed(turns, conversations, conv_col, turn_col, role_col, text_col)
    placed = stored(placed, "placed-turns")
    so_far = Window.partitionBy("conv").orderBy("block")
    blocks = placed.groupBy("conv", "block").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.sum("bytes").alias("bytes"), F.max("depth").alias("depth"))
    blocks = blocks.select("conv", "block", "h1", "h2", "depth", F.bit_xor("h1").over(so_far).alias("d1"), F.bit_xor("h2").over(so_far).alias("d2"), F.sum("bytes").over(so_far).alias("read"), F.sum("bytes").over(Window.partitionBy("conv")).alias("total"), F.lead("block").over(so_far).isNull().alias("last"))
    blocks = stored(blocks, "turn-blocks")

    # One conversation speaks for all that have the same blocks up to here.
    before = [F.col(f"d{k}").bitwiseXOR(F.col(f"h{k}")).alias(f"b{k}") for k in (1, 2)]
    groups = blocks.groupBy("block", *NODE, *before).agg(F.min("conv").alias("conv"), F.count("*").alias("n"), F.sum("total").alias("total"))
    siblings = groups.groupBy("block", "b1", "b2").agg((F.count("*") > 1).alias("apart"))
    groups = groups.join(siblings, ["block", "b1", "b2"]).select("block", "conv", "apart", "n", "total", "b1", "b2", *(F.col(c).alias(f"group_{c}") for c in NODE))
    inside = Window.partitionBy("conv", "block").orderBy("depth")
    running = [F.bit_xor(f"h{k}").over(inside).bitwiseXOR(F.col(f"b{k}")).alias(f"d{k}") for k in (1, 2)]
    spoken = stored(groups.join(placed, ["conv", "block"]).select("*", *running), "spoken-turns")

    # Where siblings go apart, groups share some turns of the block.
    kept = ["conv", "n", "total", "h1", "h2", "bytes"]
    shared = spoken.where("apart").groupBy(*NODE).agg(F.min("conv").alias("conv"), F.sum("n").alias("n"), F.sum("total").alias("total"), *(F.min(c).alias(c) for c in ("h1", "h2", "bytes")))
    nodes = stored(shared.unionByName(spoken.where("not apart").select(*NODE, *kept)), "tree-nodes")
    parent = [(F.col("depth") - 1).alias("depth"), *(F.col(f"d{k}").bitwiseXOR(F.col(f"h{k}")).alias(f"d{k}") for k in (1, 2))]
    children = nodes.where("depth > 0").select(*parent).groupBy(*NODE).agg(F.count("*").alias("children"))
    path = Window.partitionBy("conv").orderBy("depth")
    nodes = stored(nodes.join(children, NODE, "left").withColumn("owned", F.sum("bytes").over(path) - F.col("bytes")), "tree-nodes")

    # A node belongs to its smallest conversation, so what lies below a node is what its conversations own,
    # but for what its own one owns above it.
    owners = nodes.groupBy("conv").agg(F.sum("bytes").alias("own"), F.count_if(F.col("children").isNull()).alias("leaf"))
    of_group = blocks.join(owners, "conv").groupBy(*(F.col(c).alias(f"group_{c}") for c in NODE)).agg(F.sum("own").alias("own"), F.sum("leaf").alias("leaves"))
    below = spoken.select(*NODE, *(f"group_{c}" for c in NODE)).join(of_group, [f"group_{c}" for c in NODE]).groupBy(*NODE).agg(F.sum("own").alias("own"), F.sum("leaves").alias("leaves"))
    above = placed.select("conv", "depth", (F.sum("bytes").over(path) - F.col("bytes")).alias("above")).join(owners.select("conv"), "conv")
    ends = blocks.where("last").select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
    ends = ends.mapInPandas(_digest_of_ids, "depth int, d1 long, d2 long, ends_sha256 string")

    up = nodes.select((F.col("depth") + 1).alias("depth"), F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv").alias("parent_conv_id"))
    at = nodes.withColumn("p1", F.col("d1").bitwiseXOR(F.col("h1"))).withColumn("p2", F.col("d2").bitwiseXOR(F.col("h2")))
    full = at.join(up, ["depth", "p1", "p2"], "left").join(below, NODE, "left").join(above, ["conv", "depth"]).join(ends, NODE, "left")
    saved = F.col("total") - F.col("n") * F.col("above") - (F.coalesce("own", F.lit(0)) - F.col("owned"))
    return full.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"), F.coalesce("children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("leaves", F.lit(0)).alias("n_leaves"), saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
