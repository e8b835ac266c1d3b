import hashlib
import random
from collections import defaultdict

from clickmart.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, n string"


def plain_tree(talks):
    members, children, leaves, saved = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += path not in children
    rows = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        above = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), above, len(convs), len(children.get(path, ())), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_equals_plain_prefixes(spark):
    # Made-up chat turns: few texts, so that conversations part at every depth, some of them inside a block.
    draw = random.Random(11)
    opening = [("user", f"hello {k} é") for k in range(9)]
    talks = {}
    for conv in range(300):
        kept = opening[: draw.choice((0, 1, 3, 4, 5, 8, 9))]
        talks[conv] = kept + [(draw.choice(("user", "assistant", "")), draw.choice(("", "yes", "no", "ab"))) for _ in range(draw.randrange(5))]
    talks |= {500: opening * 20, 501: opening * 20 + [("user", "")], 502: []}
    rows = [(c, k - 1 if k else None, role or None, text or None, 3, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert {tuple(r) for r in found} == plain_tree(talks)
    assert len(found) == len(plain_tree(talks))


def test_odd_rows(spark):
    # Repeated rows are turns of their own, tied turns are ordered by role and text, rows without an id are left out.
    rows = [(1, 0, "b", "x", 1, ""), (1, 0, "a", "y", 1, ""), (1, 0, "a", "y", 1, ""), (None, 0, "a", "z", 1, "")]
    found = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_tree({1: [("a", "y"), ("a", "y"), ("b", "x")]})
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
