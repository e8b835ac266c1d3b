"""Small made-up documents, odd ones included: nulls, empty texts, repeated rows, ties and columns with clashing names."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, n_words long, repeats string, mixing int, hash long"


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 9))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = prose(1)
    return [
        (1, base), (2, base), (3, base + " end"), (4, "Start " + base[20:]), (5, None), (6, ""), (7, " \n\t"), (8, "one"),
        (9, "ab " * 400), (10, prose(2) + "\n" + base[100:330] + prose(3)), (11, "é" * 300), (12, prose(4, 30_000)),
        (13, base), (13, base), (13, prose(5)), (None, prose(6)), (None, None), (14, "THE " + base[:150].upper()),
    ]


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, None, 7, "x", None, 1) for i, t in rows], SCHEMA)
