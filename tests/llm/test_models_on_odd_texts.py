import time

from clickmart.llm import language, licenses, quality, toxicity
from tests.llm.rows import table


def test_languages_with_short_or_repeated_texts_are_learned(spark):
    # Made-up languages: one text 3,000 times, three short texts, and prose with many different texts.
    rows = [("xa", "zoka miru tapo selu " * 5)] * 3_000 + [("xb", w) for w in ("quam quod erat", "quae sunt mala", "qui non habet")] + [("xc", f"der die das {k} und nicht ein haus " * 3) for k in range(800)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert set(learned) == {"xa", "xb", "xc"}
    docs = table(spark, [(1, "miru tapo selu zoka miru tapo"), (2, "quae sunt mala quam quod erat qui non habet"), (3, "und nicht ein haus der die das"), (4, "12 3"), (5, None)])
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, learned).collect()}
    assert found == {1: "xa", 2: "xb", 3: "xc", 4: "und", 5: "und"}


def test_hits_inside_exceptions_don_t_count():
    matcher = toxicity.Matcher({"trash ": 2.0, "clow": 1.0}, ("trash can", "clown fish", "fish trash can"))
    assert matcher.features("trash can, TR4SH clown fish trash can clowns") == (2, 3.0, 8)
    started = time.perf_counter()
    assert matcher.features("trash can trash " * 40_000) == (40_000, 80_000.0, 120_000)
    assert time.perf_counter() - started < 10


def test_empty_tables(spark):
    docs, labels = table(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    assert language.learn_dictionaries(docs) == {}
    assert language.identify_languages(docs, {}).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn(labels, docs)).count() == 0
    assert licenses.scan_licenses(docs).count() == 0 and quality.judge(docs).count() == 0
