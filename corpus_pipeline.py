"""A text corpus in five steps: good text, known language, no near-duplicates, balanced languages, token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns of
``documents``; the last returns token ids and a digest of their text. ``run`` writes each stage's result to the shared working
folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import bpe, language, mixing, quality, queries, simhash
from basketflow.llm.tables import kept
from basketflow.session import table_path

#: Languages that the corpus keeps.
LANGUAGES = {"de", "en", "es", "fr"}
#: The smallest share of its words that a text must have in its language. Good texts kept from training score
#: 0.417 or more, so they stay; texts whose words belong to several languages alike go.
CLEAR = 0.4


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, written down so that every use sees the same numbers."""
    return kept(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores as good; null and empty texts get the score of a text without features."""
    scored = quality.score_quality(docs, queries.quality_model(spark, sf_dir), score="_quality")
    return scored.where(F.col("_quality") >= queries.GOOD).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a wanted language, with at least ``CLEAR`` of their words in it; text without letters goes."""
    labelled = language.identify_language(docs.select(F.struct("*").alias("doc"), "text"), queries.language_model(spark, sf_dir))
    return labelled.where(F.col("lang_pred").isin(LANGUAGES) & (F.col("score") >= CLEAR)).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the smallest id's, or one without an id if the group has no other.

    Rows are told apart by their own number, so different texts that share an id or have none all count.
    """
    docs = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = simhash.near_duplicates(docs.select(order.alias("place"), "text"), key="place")
    first = groups.where("place.row = component_id.row").select(F.col("place.row").alias("_row"))
    return docs.join(first, "_row", "left_semi").drop("_row")


def balanced_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that rarer languages weigh more; every document stays at least once."""
    docs = _numbered(docs)
    members = kept(mixing.with_membership(docs, mixing.label_words(docs, "lang"), key="_row"), "membership")
    rate, _, _ = mixing.fit_rates(members, least=1.0)
    copies = mixing.with_copies(members, rate, key="_row").select("_row", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return docs.join(copies, "_row").drop("_row", "_copy")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, and the digest of the text that they decode to; null and empty texts have no ids."""
    ranks = queries.read_ranks()
    return bpe.encode(docs, ranks, decoded="decoded").withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality", good_text),
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("mixing", balanced_languages),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name)
    return docs
