"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is an expression over the text, its words and its lines, made of
Spark's own functions.  A rule names a measure and the range it must lie in.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that for with was are "
    "der die das und ist von mit ein eine nicht zu "
    "le la les de des et est un une que pour "
    "el los las del en una por con para"
).split()


class Rule(NamedTuple):
    """A text fails where ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_chars", 2, 30),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.005, None),
    Rule("dup_line_ratio", None, 0.3),
)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def measure(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``MEASURES`` of every whole text; a null text counts as empty.

    Windows of five words are compared by the hash of their words' hashes.
    Only texts that repeat a window get their (hash, position) pairs sorted:
    equal windows then lie side by side, and each covers the words from its
    position to that of the next repeated one, five at most.
    """
    kept = [F.col(c) for c in keep]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = docs.select(
        *kept,
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Several references to a column keep Spark from computing it anew for each element of a lambda.
    at = lambda i, k: F.get(F.col("hashes"), i + k)
    starts = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    rest = [c for c in counted.columns if c != "hashes"]
    windowed = counted.select(*rest, F.transform(starts, lambda i: F.xxhash64(*(at(i, k) for k in range(WINDOW)))).alias("windows"))
    paired = windowed.select(
        *rest,
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("pairs"),
    )
    same = lambda p, i, k: F.coalesce(F.get(F.col("pairs"), i + k)["h"] == p["h"], F.lit(False))
    repeated = F.filter("pairs", lambda p, i: same(p, i, 1) | same(p, i, -1))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda p: p["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda held, i: F.struct((held["n"] + F.least(i - held["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda held: held["n"],
    )
    measured = paired.select(*kept, F.struct(*(c for c in rest if c in MEASURES), F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).alias("m"))
    # A later filter on a measure must not be pushed below these steps: it would repeat their lambdas inside
    # one another, once for each word.  Filters do not pass a generator, here of one row for each row.
    return measured.select(*kept, F.inline(F.array("m")))


def ratios() -> dict[str, Column]:
    """What rules can name, besides ``MEASURES``; texts without words or lines have ratio 0."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {name: F.col(name) for name in MEASURES} | {
        "repeat_ratio": share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"),
        # A few lines or words say nothing about their mix.
        "dup_line_ratio": F.when(F.col("n_lines") < 10, 0.0).otherwise(share("n_dup_lines", "n_lines")),
        "stop_word_ratio": F.when(F.col("n_words") < 100, 1.0).otherwise(share("n_stop_words", "n_words")),
    }


def failed(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a measured text breaks any of the rules."""
    values, broken = ratios(), F.lit(False)
    for name, least, most in rules:
        if least is not None:
            broken = broken | (values[name] < least)
        if most is not None:
            broken = broken | (values[name] > most)
    return broken


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measures with ``base_failed`` (too short or too repetitive) and ``kept`` (breaks no rule), one row per row.

    ``base_failed`` texts are never kept, whatever ``rules`` holds.
    """
    # Whole numbers, so that a text exactly at the border passes.
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs, text_col, keep).select("*", base.alias("base_failed"), (~(base | failed(rules))).alias("kept"))
