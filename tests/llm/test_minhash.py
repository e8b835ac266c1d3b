import random
import re

import pytest

from clickmart.llm import minhash
from tests.llm.rows import odd_texts, prose, table


def plain_groups(rows, words_each=5, percent=85):
    """Components of all pairs of documents whose shingle sets are similar."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + words_each]) for k in range(max(1, len(words) - words_each + 1))} if words else set()
    similar = {a: [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    group = {i: i for i in sets}
    changed = True
    while changed:
        before = dict(group)
        for a in sets:
            group[a] = min([group[a], *(group[b] for b in similar[a])])
        changed = group != before
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(words, edits, draw):
    """A made-up near copy: some words replaced, dropped or doubled."""
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at] = draw.choice(("", f"new{draw.randrange(10**6)}", words[at] + " again"))
    return " ".join(words)


# Small blocks make the sets of one cluster meet over several of them.
@pytest.mark.parametrize("weight", [200_000, 2_000])
def test_groups_equal_brute_force(spark, monkeypatch, weight):
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", weight)
    draw = random.Random(9)
    base = prose(30, 150).split()
    rows = [(i, t) for i, t in odd_texts() if i is not None and i < 13]
    # Edits of edits: chains in which neighbours are similar and ends are not, and copies that hardly reach the limit.
    rows += [(100 + k, edited(base, draw.choice((1, 2, 3, 4, 5)), draw)) for k in range(120)]
    chain = base
    for k in range(40):
        chain = edited(chain, 2, draw).split()
        rows.append((300 + k, " ".join(chain)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(table(spark, rows)).collect()}
    assert found == plain_groups(rows)


def test_odd_rows(spark):
    found = minhash.near_duplicates(table(spark, odd_texts())).collect()
    assert len(found) == len(odd_texts())
    assert sorted(r["component_id"] for r in found if r["doc_id"] == 13) == [1, 1, 13]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None, None]
    assert minhash.near_duplicates(table(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    draw = random.Random(2)
    signatures = minhash.Signatures()
    items = [draw.getrandbits(64) for _ in range(1_100)]
    one, two = (signatures.sign(minhash.np.array(part, minhash.np.uint64)) for part in (items[:1_000], items[100:]))
    assert abs((one == two).mean() - 900 / 1_100) < 0.1
