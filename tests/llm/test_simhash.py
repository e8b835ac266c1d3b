import random
import re

import numpy as np
import xxhash

from clickmart.llm import simhash
from clickmart.llm.components import connected_components
from tests.llm.rows import odd_texts, prose, table


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_groups_equal_brute_force(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None and i < 13]
    rows += [(50 + k, prose(1, 400).replace(" ", "  ", k) + " x" * (k % 3)) for k in range(20)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:  # as often as the longest chain could need
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_two_bits_apart_always_share_a_key():
    draw, tables = random.Random(4), simhash.decoder()
    ones = [draw.getrandbits(64) for _ in range(500)]
    others = [x ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for x in ones]
    keys = [set(zip(*(c.tolist() for c in simhash.search_keys(np.array(x, np.uint64), tables)))) for x in (ones, others)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


def test_one_row_of_each_group_stays(spark):
    docs = table(spark, odd_texts())
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and 2 not in ids and ids.count(13) == 1 and ids.count(None) == 2
    assert simhash.one_of_each(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (7, 7), (99, 100)], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(1, 41)} | {(100, 99)}
