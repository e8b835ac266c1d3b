"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is compressed
with every one of them, in blocks that each start from the dictionary alone,
and belongs to the language whose dictionary makes it smallest.  Where the two
smallest sizes lie close together, the answer is marked as rejected.
"""

from __future__ import annotations

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import map_texts

# The sample that dictionaries are made of: at most so many documents a
# language and so many characters in a row of each, about 100 kB a dictionary.
SAMPLE_DOCS = 100
SAMPLE_CHARS = 1_000
BLOCK = 8_192
LEVEL = 3
NARROW = 0.02
SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"
LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, bytes]:
    """Raw-content dictionaries by language, from a bounded sample of labelled texts.

    Languages are sampled at rates that give each about ``SAMPLE_DOCS`` different
    texts, so a rare one is as well covered as one with most of the rows, and one
    with much repeated or only short texts is covered by what there is.  Of a long
    text, a stretch from any place is taken, as openings are often alike.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and length(trim(text)) > 0")
    texts_each = F.approx_count_distinct(F.xxhash64("text")).alias("count")
    counts = {r["lang"]: max(1, r["count"]) for r in rows.groupBy("lang").agg(texts_each).collect()}
    if not counts:
        return {}
    sampled = None
    for lang, count in sorted(counts.items()):
        share = min(1.0, 2 * SAMPLE_DOCS / count)
        of_lang = (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
        sampled = of_lang if sampled is None else sampled | of_lang
    places = F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text", F.lit("place")), places).cast("int") + 1
    kept = rows.where(sampled).select("lang", F.substring("text", start, SAMPLE_CHARS).alias("text")).distinct()
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in kept.orderBy(F.xxhash64("text")).limit(8 * SAMPLE_DOCS * len(counts)).collect():
        texts[row["lang"]].append(row["text"])
    # Longer stretches first: they tell more of a language.  A dictionary takes 8 bytes at least.
    longest = {lang: sorted(held, key=lambda t: (-len(t), t))[:SAMPLE_DOCS] for lang, held in texts.items() if held}
    return {lang: "\n".join(held).encode().ljust(8) for lang, held in longest.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text, one row per row of ``docs``.

    ``lang_pred`` is ``und`` for a null text, one without a letter, and where no
    dictionary is given.  ``score`` grows from 0 to 1 with the share of the size
    that the best language saves over the second.  ``rejected`` marks narrow
    margins and ``und``; ties go to the language first in the alphabet.
    """

    def make():
        compressors = []
        for lang, held in sorted(dictionaries.items()):
            content = zstandard.ZstdCompressionDict(held, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False).compress))

        def identify(ids, texts):
            rows = []
            for text in texts:
                if not text or not compressors or not LETTER.search(text):
                    rows.append(("und", 0.0, True))
                    continue
                data = text.encode()
                blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
                sizes = sorted((sum(len(compress(b)) for b in blocks), lang) for lang, compress in compressors)
                margin = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], min(1.0, margin / (margin + NARROW)), margin < NARROW))
            return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"]).assign(doc_id=ids.to_numpy())

        return identify

    return map_texts(docs, make, SCHEMA, id_col, text_col)
