"""Toxicity by a weighted lexicon, learned from labelled texts.

Texts are folded first: look-alike letters of other scripts and digits or
signs that stand for letters become plain letters.  One Aho-Corasick pass over
the folded text finds every lexicon entry; an entry is a whole word or the
beginning of words.  Hits inside exception phrases do not count.  The weight of
the hits is set against the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import groups, map_texts

# Labelled texts that the lexicon is learned from, at most about so many of each label.
SAMPLE_PER_LABEL = 4_000
LEXICON_SIZE = 3_000
# Texts of the toxic label that must hold an entry, as a share and as a number.
LEAST_SHARE, LEAST_TEXTS = 0.004, 3
PREFIXES = (4, 5, 6)
SCHEMA = "doc_id long, score double, hits long"

# Each letter with the digits, signs, Cyrillic and Greek letters that are drawn like it.
LOOKALIKES = {
    "a": "4@аαＡａ", "b": "8", "c": "сϲ", "e": "3еε", "h": "һ", "i": "1!іιı", "j": "ј", "k": "кκ", "o": "0оο",
    "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "υ", "x": "хχ", "y": "уү",
}
#: Phrases in which an entry is meant otherwise.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "circus clown")
ALIKE = str.maketrans({other: letter for letter, others in LOOKALIKES.items() for other in others})
# Everything in ASCII that is no letter parts words.
PARTS = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalpha()})


class Model(NamedTuple):
    """Entries with their weights ("word " or "beginning"), and the logistic curve over hits and length."""

    lexicon: dict[str, float]
    curve: tuple[float, float, float]


def fold(text: str) -> str:
    """Lower-case words between single blanks; look-alikes become letters, other signs part words."""
    return " " + " ".join(text.lower().translate(ALIKE).translate(PARTS).split()) + " "


class Matcher:
    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> None:
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(" " + entry, (len(entry.rstrip()), weight))
        for phrase in exceptions:
            folded = fold(phrase)
            self.automaton.add_word(folded, (len(folded) - 2, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: str) -> tuple[int, float, int]:
        """Hit words, their summed weight and the number of words."""
        folded = fold(text)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            if weight is None:
                excused.append((end - size - 1, end))
                continue
            start = end - size - (folded[end] == " ")  # of the blank before the word
            best[start] = max(weight, best.get(start, 0.0))
        # Both lists are walked once, by rising place.
        spans, last, weights = iter(sorted(excused)), -1, []
        span = next(spans, None)
        for at in sorted(best):
            while span is not None and span[0] <= at:
                last, span = max(last, span[1]), next(spans, None)
            if at >= last:
                weights.append(best[at])
        return len(weights), sum(weights), max(1, folded.count(" ") - 1)


def inputs(weight: float, words: int) -> tuple[float, float, float]:
    """What the logistic curve sees: a constant, the hits' weight, and their weight by length."""
    return 1.0, math.log1p(weight), math.log1p(100.0 * weight / (words + 20.0))


def _sample(labelled: DataFrame, documents: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Texts with labels: at most about ``SAMPLE_PER_LABEL`` of either label, picked by a hash of the id."""
    labels = labelled.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_PER_LABEL / max(1, counts.get(1, 0))).otherwise(SAMPLE_PER_LABEL / max(1, counts.get(0, 0)))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(picked), "doc_id")  # a few thousand ids and labels


def _lexicon(counted: DataFrame, clean: str, toxic: str, totals: Counter) -> dict[str, float]:
    """Entries and weights from the numbers of texts that hold a term, given as two expressions."""
    counts = counted.select("term", F.expr(clean).alias("clean"), F.expr(toxic).alias("toxic"))
    weight = F.log((F.col("toxic") + 0.5) / (totals[1] + 1) / ((F.col("clean") + 0.5) / (totals[0] + 1)))
    # Likelier in toxic texts by a factor of 20, or never seen in others.
    telling = (F.col("weight") > math.log(20)) | (F.col("clean") == 0) & (F.col("weight") > 1)
    useful = counts.withColumn("weight", weight).where((F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * totals[1])) & telling)
    entries = {r["term"]: (r["weight"], r["toxic"]) for r in useful.orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(LEXICON_SIZE).collect()}
    # The beginning of words is left out where a single whole word makes up most of it.
    words = [(t, n) for t, (_, n) in entries.items() if t.endswith(" ")]
    narrow = {w[:n] for w, held in words for n in PREFIXES if len(w) > n + 1 and w[:n] in entries and held >= 0.9 * entries[w[:n]][1]}
    return {t: w for t, (w, _) in entries.items() if t not in narrow}


def learn(labelled: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn a lexicon and the curve that turns hits into a score from a bounded sample of labelled texts.

    An entry's weight is the logarithm of how much likelier it stands in a text
    of label 1.  The curve is fitted on half of the sample, with a lexicon of
    the other half, so that it sees hits as new texts have them; the lexicon
    returned is that of the whole sample.  Without labels of both kinds every
    text scores 0.
    """
    sample = _sample(labelled, documents, id_col, text_col, label_col).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int"))
    totals = Counter({(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()})
    first, both = (Counter({k: sum(totals[h, k] for h in halves) for k in (0, 1)}) for halves in ((0,), (0, 1)))
    if not both[0] or not both[1]:
        return Model({}, (-20.0, 0.0, 0.0))

    def count(frames):
        for frame in frames:
            for part in groups(frame):
                found: dict[str, list[int]] = {}
                for text, toxic, half in zip(part["text"], part["toxic"], part["half"]):
                    terms = set()
                    for word in set(fold(text).split()):
                        terms.add(word + " ")
                        terms.update(word[:n] for n in PREFIXES if len(word) > n)
                    for term in terms:
                        found.setdefault(term, [0, 0, 0, 0])[2 * half + toxic] += 1
                yield pd.DataFrame([(t, *c) for t, c in found.items()], columns=["term", "c0", "t0", "c1", "t1"])

    sums = [F.sum(c).alias(c) for c in ("c0", "t0", "c1", "t1")]
    counted = sample.select("text", "toxic", "half").mapInPandas(count, "term string, c0 long, t0 long, c1 long, t1 long").groupBy("term").agg(*sums)
    counted = counted.where(F.col("t0") + F.col("t1") >= LEAST_TEXTS).persist()
    trial, lexicon = _lexicon(counted, "c0", "t0", first), _lexicon(counted, "c0 + c1", "t0 + t1", both)
    counted.unpersist()

    def measured(frames):
        matcher = Matcher(trial)
        for frame in frames:
            rows = [(toxic, *inputs(*matcher.features(text)[1:])) for text, toxic in zip(frame["text"], frame["toxic"])]
            yield pd.DataFrame(rows, columns=["toxic", "one", "total", "density"])

    rows = sample.where("half = 1").select("text", "toxic").mapInPandas(measured, "toxic int, one double, total double, density double").toPandas()
    return Model(lexicon, fit_curve(rows[["one", "total", "density"]].to_numpy(), rows["toxic"].to_numpy(float)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small penalty; both labels weigh as they occur."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return tuple(w.tolist())


def score_toxicity(docs: DataFrame, model: Model, exceptions: tuple[str, ...] = EXCEPTIONS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 (higher: more toxic) and ``hits`` of every whole text, one row per row; null texts count as empty."""

    def make():
        matcher = Matcher(model.lexicon, exceptions)

        def score(ids, texts):
            rows = []
            for text in texts:
                hits, weight, words = matcher.features(text or "")
                z = sum(a * b for a, b in zip(model.curve, inputs(weight, words)))
                rows.append((1 / (1 + math.exp(-max(-30.0, min(30.0, z)))), hits))
            return pd.DataFrame(rows, columns=["score", "hits"]).assign(doc_id=ids.to_numpy())

        return score

    return map_texts(docs, make, SCHEMA, id_col, text_col)
