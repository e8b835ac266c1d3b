"""Every operator of this package as a function of (spark, tables_dir).

``tables_dir`` holds Parquet tables: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding).  Models learn from one part of the rows, told by a checksum of the
id, so that the held-out part shows how well they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import bpe, infill, language, licenses, minhash, mixing, neighbours, quality, repeats, simhash, token_files, toxicity
from clickmart.llm.texts import remainder, stored
from clickmart.session import scratch_path
from clickmart.sources.tables import read_table

#: Shares of all tokens that a mixture aims at.
DOMAIN_WEIGHTS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def read_vocabulary(path: str | None = None) -> str:
    with open(path or bpe.vocabulary_path(), encoding="utf-8") as source:
        return source.read()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is never learned from."""
    docs, held_out = documents(spark, tables_dir), remainder(F.col("doc_id"), 4) == 2
    model = toxicity.learn(read_table(spark, tables_dir, "labels").where(~held_out), docs.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "hits")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in token-id files written to the shared checkpoint folder and read back."""
    folder = scratch_path(spark, "token-ids")
    token_files.write_token_files(documents(spark, tables_dir), folder, read_vocabulary())
    return token_files.read_token_files(spark, folder)


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the ``labels`` table with their domain, toxic, poor or good: about ``mixing.SAMPLE`` of them, picked by a hash of the id."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain")).where("domain is not null")
    share = min(1.0, mixing.SAMPLE / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # A few thousand ids go to the texts, not the texts to them.
    return stored(documents(spark, tables_dir).select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "domain"), "labelled-texts")


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, its share of each domain, and the rate at which to use it to reach ``DOMAIN_WEIGHTS``."""
    rated = mixing.document_rates(documents(spark, tables_dir).select("doc_id", "text"), labelled_domains(spark, tables_dir), DOMAIN_WEIGHTS)
    shares = [F.col("mixing.shares")[k].alias(f"p_{name}") for k, name in enumerate(DOMAIN_WEIGHTS)]
    return rated.select("doc_id", F.col("mixing.tokens").alias("tokens"), *shares, F.col("mixing.rate").alias("rate"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is never learned from."""
    docs, held_out = documents(spark, tables_dir), remainder(F.col("doc_id"), 5) == 0
    found = language.identify_languages(docs, language.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier."""
    marked = repeats.mark_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return marked.select("doc_id", repeats.removal_digest("text", "repeats").alias("left")).select("doc_id", "left.*")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def bpe_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.round_trips(documents(spark, tables_dir), read_vocabulary())


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document among those whose word shingles are mostly the same, and whether it is the one to keep."""
    found = minhash.near_duplicates(documents(spark, tables_dir))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text restored from it."""
    made = infill.rearrange(documents(spark, tables_dir))
    digests = (F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
