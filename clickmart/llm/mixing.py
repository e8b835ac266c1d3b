"""Mixing documents so that domains reach target weights.

A classifier learned from labelled texts gives each document a probability for
every domain, so a document may belong to several in part.  Each document then
gets a rate, how often it is to be used.  Rates start at one and are moved by
projected gradient steps with momentum until the tokens expected of each domain
fit its target, and no rate falls below zero.  Where no rates reach the targets,
they fit in the least-squares sense, and a warning names the domains that miss.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import stored

SAMPLE = 4_000  # labelled texts that the classifier is fitted on, about
FEATURES = 1 << 12
STEPS = 200
CLOSE = 0.01  # share of its own target by which a domain may miss it
PATIENCE = 20  # steps without a better fit after which none is expected


def learn_domains(labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "domain") -> PipelineModel | None:
    """A classifier of texts, fitted on about ``SAMPLE`` of the labelled rows; None if fewer than two domains are labelled."""
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), (F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1).cast("double").alias("domain"))
    rows = rows.where("domain >= 0")
    total = rows.count()
    picked = stored(rows.where(F.pmod(F.xxhash64("text", "domain"), F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE / max(1, total))), "labelled-texts")
    if picked.select("domain").distinct().count() < 2:
        return None
    steps = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\x20\x09-\x0D]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES, binary=True),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="domain", family="multinomial", regParam=1e-3, maxIter=20),
    ]
    return Pipeline(stages=steps).fit(picked)


def fitted_rates(shares: np.ndarray, steps: list[tuple[list[float], float]], size: float) -> np.ndarray:
    """Rates of documents after these steps (residuals, momentum), from their shares of each domain."""
    rates = before = np.ones(len(shares))
    for residual, momentum in steps:
        moved = np.maximum(0.0, rates - size * (shares @ np.asarray(residual)))
        rates, before = np.maximum(0.0, moved + momentum * (moved - before)), moved
    return rates


def fit_rates(members: DataFrame, targets: dict[str, float]) -> tuple[list[tuple[list[float], float]], float]:
    """The gradient steps that bring domains to ``targets``, which sum to one, from rows (tokens, shares).

    Each step reads all documents and brings back one sum for each domain.  A
    document's rate follows from its shares and the steps so far, so no rates are
    stored in between.
    """
    weights = np.array(list(targets.values()))
    size = len(weights)

    def sums(table: DataFrame) -> np.ndarray:
        return np.array([x or 0.0 for x in table.agg(*(F.sum(f"s{k}") for k in range(len(table.columns)))).first()])

    def gram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shares, tokens = np.stack(frame["shares"].to_numpy()), frame["tokens"].to_numpy(float)
            yield pd.DataFrame([np.concatenate(([tokens.sum()], ((shares * tokens[:, None]).T @ shares).ravel()))], columns=[f"s{k}" for k in range(size * size + 1)])

    found = sums(members.mapInPandas(gram, ", ".join(f"s{k} double" for k in range(size * size + 1))))
    total = found[0]
    if not total:
        return [], 0.0
    # Differences count relative to a domain's size and target, so that small domains are not the last to fit.
    products = found[1:].reshape(size, size) / total
    own = np.sqrt(np.maximum(products.sum(axis=1), 1e-6) * np.maximum(weights, 1e-6))
    # The steepest curve of the squared differences bounds the step.
    step = 1.0 / float(np.linalg.eigvalsh(products / np.sqrt(np.outer(own, own)))[-1])
    steps: list[tuple[list[float], float]] = []
    fits: list[float] = []
    misses: list[np.ndarray] = []
    pace = 1.0
    for _ in range(STEPS):
        done = list(steps)

        def expected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                shares, tokens = np.stack(frame["shares"].to_numpy()), frame["tokens"].to_numpy(float)
                yield pd.DataFrame([(fitted_rates(shares, done, step) * tokens) @ shares], columns=[f"s{k}" for k in range(size)])

        residual = sums(members.mapInPandas(expected, ", ".join(f"s{k} double" for k in range(size)))) / total - weights
        if (np.abs(residual) <= CLOSE * weights).all():
            return steps, step
        misses.append(residual)
        fits.append(float((residual**2 / own).sum()))
        if len(fits) > PATIENCE and min(fits[-PATIENCE:]) > 0.999 * min(fits[:-PATIENCE]):
            break
        # Momentum grows from step to step, and starts anew where it has led to a worse fit.
        last = 1.0 if len(fits) > 1 and fits[-1] > fits[-2] else pace
        pace = (1 + (1 + 4 * last**2) ** 0.5) / 2
        steps.append(((residual / own).tolist(), (last - 1) / pace))
    best = int(np.argmin(fits))
    reached = {name: (round(float(w + miss), 6), w) for (name, w), miss in zip(targets.items(), misses[best]) if abs(miss) > CLOSE * w}
    warnings.warn(f"domains miss their targets; share of all tokens reached and wanted: {reached}", stacklevel=2)
    return steps[:best], step


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with a new column ``mixing``: tokens (words), shares of the domains in the order of ``targets``, and rate.

    ``labelled`` holds texts with their ``domain``.  Targets are scaled to a sum
    of one.  Null texts have no tokens and share what the classifier gives an
    empty text; without labels of two domains, shares are those of the targets.
    """
    domains, whole = list(targets), sum(targets.values())
    weights = [targets[d] / whole for d in domains]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    model = learn_domains(labelled, domains)
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))  # apart, so that no column's name clashes
    words = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    if model is None:
        shared = rows.select("row", words.alias("tokens"), F.array(*map(F.lit, weights)).alias("shares"))
    else:
        # The classifier may know fewer domains, where the last ones have no labelled text.
        known = vector_to_array("probability")
        shared = model.transform(rows).select("row", words.alias("tokens"), F.concat(known, F.array_repeat(F.lit(0.0), len(domains) - model.stages[-1].numClasses)).alias("shares"))
    members = stored(shared, "domain-shares")
    steps, step = fit_rates(members.select("tokens", "shares"), dict(zip(domains, weights)))

    def rated(shares: pd.Series) -> pd.Series:
        return pd.Series(fitted_rates(np.stack(shares.to_numpy()), steps, step) if len(shares) else [], dtype=float)

    rate = F.pandas_udf(rated, "double")("shares")
    return members.withColumn("rate", rate).select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "mixing"), F.struct("tokens", "shares", "rate").alias("mixing"))


def mixed(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row as often as its rate says: the whole part, and once more by chance for the rest, drawn from a hash of id and text."""
    chance = F.pmod(F.xxhash64(id_col, text_col, F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("mixing.rate") + chance).cast("int")
    return rated.withColumn("mixing", F.explode(F.array_repeat(F.lit(1), copies))).drop("mixing")
