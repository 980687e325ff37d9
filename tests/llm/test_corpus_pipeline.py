"""Stages of the corpus pipeline on small rows with known results."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketflow.llm import language, queries

#: Words of three wanted languages and of one that the corpus doesn't keep.
WORDS = {"en": "the and this house went that town with them".split(), "de": "der und diesem haus ging nicht einer stadt ich".split(),
         "es": "los pero esta casa fue hacia ciudad con ellos".split(), "fi": "joka mutta talo meni siihen kaupunkiin kanssa he".split()}


def test_language_stage_follows_the_model(spark, monkeypatch):
    rng = random.Random(3)
    known = [(i, " ".join(rng.choices(WORDS[lang], k=12)), lang) for i, lang in enumerate([*WORDS] * 40)]
    model = language.train_language(spark.createDataFrame(known, "doc_id long, text string, lang string"), steps=80)
    monkeypatch.setattr(queries, "language_model", lambda spark, folder: model)
    mixed = " ".join(word for lang in ("en", "de", "es") for word in WORDS[lang])
    rows = [(1, " ".join(WORDS["en"])), (2, " ".join(WORDS["fi"])), (3, mixed), (4, "12 34"), (5, None), (None, " ".join(WORDS["de"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {r.doc_id for r in found} == {1, None} and len(found) == 2


def test_near_duplicate_stage_keeps_rows_without_an_id_of_their_own(spark):
    one, two, three, four = (" ".join(f"{x}{i}" for i in range(300)) for x in "abcd")
    rows = [(None, one), (None, two), (7, three), (7, four), (7, four), (3, four), (None, three)]
    found = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, one), (0, two), (3, four), (7, three)]


def test_token_stage_decodes_its_ids(spark, monkeypatch):
    monkeypatch.setattr(queries, "read_ranks", lambda: {bytes([i]): i for i in range(256)})
    texts = {1: "One, zwei é", 2: "", 3: None}
    found = corpus_pipeline.token_ids(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_mixing_stage_keeps_every_row(spark):
    rows = [(i % 50 or None, " ".join(WORDS[lang]), lang) for i, lang in enumerate(["en"] * 90 + ["de"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.balanced_languages(spark, docs, "")
    assert found.columns == docs.columns and {tuple(r) for r in found.collect()} == set(rows)
    assert found.where("lang = 'en'").count() == 90 and found.where("lang = 'de'").count() > 10


def test_stages_with_clashing_columns_and_without_rows(spark, monkeypatch, small_dir):
    monkeypatch.setattr(queries, "read_ranks", lambda: {bytes([i]): i for i in range(256)})
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("*", *[F.lit(i).alias(c) for i, c in enumerate(
        ["copies", "score", "rate", "lang_pred", "tokens", "membership", "label", "key"])])
    for docs in (rows, rows.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small_dir)
            assert kept.columns == docs.columns, name
            assert kept.count() >= 0 if docs is rows else kept.count() == 0, name
        assert corpus_pipeline.token_ids(spark, docs, small_dir).count() == docs.count()


def test_run_chains_all_stages(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns == ["doc_id", "ids", "decoded_sha256"]
    assert 0 < found.select("doc_id").distinct().count() < spark.read.parquet(f"{small_dir}/documents.parquet").count()
