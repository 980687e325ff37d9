"""The operators applied to a folder of tables: each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import bpe, divergence, language, licenses, mixing, pages, phrases, pieces, quality, search, simhash, sketch
from basketflow.session import table_path

RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: Scores from here on count as good quality.
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id, is kept from training."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train_quality(_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, and the decision at ``GOOD``."""
    scored = quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text"), quality_model(spark, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    return language.train_language(_table(spark, folder, "documents").where(~_held_out()))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language and the share of its words in it."""
    labelled = language.identify_language(_table(spark, folder, "documents").select("doc_id", "text"), language_model(spark, folder))
    return labelled.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The multilingual rank file, from the folder in TOKENIZER_DIR unless a path is given."""
    return bpe.read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    tokens = bpe.encode(_table(spark, folder, "documents"), read_ranks(), decoded="decoded")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels and the places of the base phrases."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and its text with the last half replaced by the next document's start.

    ``near_edited`` and ``near_next`` estimate how much the document's shingles have in common with
    those of the edited text and of the next document.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = sketch.next_values(sketch.with_sketch(sketch.in_ranges(documents), "text", "own"), ["text", "own"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = sketch.with_sketch(rows.withColumn("edited", edited).drop("text", "next_text"), "edited", "changed")
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       sketch.as_text(F.col("own")).alias("fingerprint"), sketch.as_text(F.col("changed")).alias("edited_fingerprint"),
                       sketch.resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                       sketch.resemblance(F.col("own"), F.col("next_own")).alias("near_next"))


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and copies that shift the documents' languages towards each other without losing a document."""
    documents = _table(spark, folder, "documents")
    return mixing.mix(documents, mixing.label_words(documents, "lang"), least=1.0)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    found = pages.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"), pages.train_pages())
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 20, itself included."""
    return search.search(_table(spark, folder, "documents"), F.col("doc_id") % 20 == 0)


def piece_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode every document in SentencePiece ids and decode it again; digests of the ids and of the decoded text.

    The model comes from the folder in TOKENIZER_DIR unless a path is given.
    """
    model = pieces.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    tokens = pieces.encode(_table(spark, folder, "documents"), model, decoded="decoded")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that occur together most exclusively."""
    return phrases.collocations(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from its language's other sources, and its ten most typical terms."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
