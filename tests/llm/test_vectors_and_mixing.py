import numpy as np
import pytest

from clickmart.llm import mixing, neighbours
from tests.llm.rows import table


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((3_000, 32)).round(3)
    vectors[7] = vectors[8] = vectors[9]  # ties
    odd = [(None, [1.0] * 32), (9_001, None), (9_002, [0.0] * 32), (9_003, [float("nan")] * 32), (9_004, [None] * 32), (9_005, []), (9_006, [1.0, 2.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in neighbours.nearest(table, table.where("vec_id % 100 = 0 or vec_id > 9000"), 10).collect()}
    hits = 0
    for query in range(0, 3_000, 100):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3_000), -scores))[:10]
        mine = [found[query, rank] for rank in range(1, 11)]
        assert all(score == scores[vector] for vector, score in mine)
        hits += len(set(best.tolist()) & {vector for vector, _ in mine})
    assert hits >= 0.9 * 300 and len(found) == 300


def test_rates_reach_targets(spark):
    kinds = {"sea": "wave salt tide boat", "wood": "tree leaf moss bark"}
    draw = np.random.default_rng(6)
    texts = [(kind, " ".join(draw.choice(words.split(), 12))) for kind, words in kinds.items() for _ in range(40 if kind == "sea" else 120)]
    labelled = spark.createDataFrame(texts, "domain string, text string")
    docs = table(spark, [*enumerate(t for _, t in texts), (900, None), (901, "")])
    rated = mixing.document_rates(docs, labelled, {"sea": 0.5, "wood": 0.5})
    rows = [r["mixing"] for r in rated.collect()]
    total = sum(r["tokens"] for r in rows)
    assert len(rows) == 162 and min(r["rate"] for r in rows) >= 0
    assert all(abs(sum(r["tokens"] * r["rate"] * r["shares"][k] for r in rows) / total - 0.5) < 0.01 for k in range(2))
    assert set(mixing.mixed(rated).columns) == set(docs.columns) - {"mixing"}


def test_small_domains_reach_their_own_targets(spark):
    draw = np.random.default_rng(8)
    shares = draw.dirichlet([6.0, 1.0, 0.5], 400)
    members = spark.createDataFrame([(50, s) for s in shares.tolist()], "tokens int, shares array<double>")
    targets = {"sea": 0.87, "wood": 0.12, "sand": 0.01}
    rates = mixing.fitted_rates(shares, *mixing.fit_rates(members, targets))
    assert np.allclose(rates @ shares / 400, list(targets.values()), rtol=0.011, atol=0) and rates.min() >= 0


def test_targets_out_of_reach_are_reported(spark):
    members = spark.createDataFrame([(50, [0.5, 0.5])] * 20, "tokens int, shares array<double>")
    with pytest.warns(UserWarning, match="sea.*wood"):
        mixing.fit_rates(members, {"sea": 0.9, "wood": 0.1})


def test_mixing_without_rows_or_labels(spark):
    labelled = spark.createDataFrame([], "domain string, text string")
    assert mixing.document_rates(table(spark, []), labelled, {"a": 1.0, "b": 1.0}).count() == 0
    assert {r["mixing"]["rate"] for r in mixing.document_rates(table(spark, [(1, "x y")]), labelled, {"a": 1.0, "b": 1.0}).collect()} == {1.0}
