import hashlib

from clickmart.llm import repeats
from tests.llm.rows import odd_texts, prose, table


def left_over(rows, size=100):
    """What stays of each text, by looking at every string of ``size`` bytes in turn."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        data, covered = (text or "").encode(), set()
        for at in range(len(data) - size + 1):
            if data[at : at + size] in seen:
                covered.update(range(at, at + size))
            seen.add(data[at : at + size])
        out[key] = (len(data), len(covered), sum(p - 1 not in covered for p in covered), hashlib.sha256(bytes(b for p, b in enumerate(data) if p not in covered)).hexdigest())
    return out


def measured(docs):
    marked = repeats.mark_repeats(docs).select("doc_id", repeats.removal_digest("text", "repeats").alias("left"))
    return [(r["doc_id"], tuple(r["left"])) for r in marked.collect()]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", 5_000)  # many small shards, so that hashes go on across them
    rows = [(i, t) for i, t in odd_texts() if i is not None and i < 13]
    line = prose(9, 14)  # a passage in many places, each between other words
    rows += [(100 + i, f"{prose(200 + i, 15)} {line} {prose(300 + i, 15)}") for i in range(60)]
    assert dict(measured(table(spark, rows))) == left_over(rows)


def test_rows_of_one_id_and_text_count_once(spark):
    text = prose(1)
    found = sorted(n for _, (_, n, _, _) in measured(table(spark, [(1, text), (1, text), (2, text), (None, None)])))
    assert found == [0, 0, 0, len(text.encode())]


def test_removal_keeps_columns_and_drops_emptied_texts(spark):
    text = prose(1)
    docs = table(spark, [(1, text), (2, text), (3, text + " and more"), (4, None), (5, "")]).drop("repeats")
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: text, 3: " and more", 4: None, 5: ""}


def test_empty_table(spark):
    assert measured(table(spark, [])) == []
