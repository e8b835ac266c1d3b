"""From raw documents to token ids: rules, near-duplicates, repeated passages, mixing, encoding.

Each stage is a function of (spark, docs, tables_dir).  Its result is written to
the shared checkpoint folder and read again as the next stage's documents.  All
but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import bpe, mixing, quality, repeats, simhash
from clickmart.llm.queries import DOMAIN_WEIGHTS, documents, labelled_domains, read_vocabulary
from clickmart.llm.texts import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.judge(rows, keep=("row",)).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that stand earlier; texts that leave nothing go."""
    return repeats.remove_repeats(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their rate says, so that domains reach their weights."""
    return mixing.mixed(mixing.document_rates(docs, labelled_domains(spark, tables_dir), DOMAIN_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text and the text they decode to, with their count and digests of both."""
    return bpe.round_trips(docs, read_vocabulary(), whole=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("domain mixture", mix_domains),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
