"""Phrases, source differences and SentencePiece ids against plain versions on small invented tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from basketflow.llm import divergence, phrases, pieces, wordwise

SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_rows(n: int = 160, seed: int = 3) -> list[tuple]:
    """Invented rows: few words, so phrases repeat, with odd separators, missing values and repeated rows."""
    rng = random.Random(seed)
    words = ["Red", "fox", "ÉTÉ", "été", "a1b", "\x01x", "the", "of", "THE", "日本", "don't", "x"]
    rows = [(0, None, None, None), (1, "", "en", "s0"), (2, " .,\t\n!", "en", None), (2, " .,\t\n!", "en", None)]
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for _ in range(rng.randint(1, 60)))
        rows.append((i + 3, text * (40 if i == 7 else 1), rng.choice(["en", "en", "fr", None]), rng.choice(["s0", "s1", "S2", None])))
    return rows


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, top):
    counts, total = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        heavy = {p: n for p, n in own.items() if n >= least and len(p) > 1}
        covered = {q[i:i + k] for q, n in heavy.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * n >= 80 * own[q[i:i + k]]}
        best = []
        for p, a in heavy.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def plain_divergence(rows, least, top):
    langs = {}
    for _, text, lang, source in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        sources, docs = langs.setdefault(lang or "", ({}, Counter()))
        sources.setdefault(source or "", Counter()).update(found)
        docs.update(found.keys())
    out = []
    for lang, (sources, docs) in langs.items():
        terms = [t for t in docs if docs[t] >= least]

        def shares(counts):
            n = sum(counts[t] for t in terms)
            return {t: 1 + 10**9 * (counts[t] + 2) // (n + 2 * len(terms)) for t in terms}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms), other.encode()) for other, q in own.items() if other != source]
            best = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in terms if sources[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes, common", [(1 << 20, 10_000), (600, 12)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, block_bytes, common):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "COMMON", common)
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({"words": F.lit(1), "n": F.lit("clash")})
    found = phrases.collocations(documents, least=6, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 6, 40)


def test_runs_of_four_words_are_added_up_once(spark, capsys):
    paths = spark.createDataFrame([(1, [1, 2, 3, 4, 0])], "weight long, words array<int>")
    phrases._phrases(paths, 1).explain("formatted")
    fours = re.findall(r"HashAggregate\n.*\nKeys \[3\]: \[part#\d+, a#\d+L?, b#\d+L?\]", capsys.readouterr().out)
    assert 1 <= len(fours) <= 2


def test_no_text_gives_no_phrases(spark):
    rows = [(1, None, None, None), (2, " . ", "en", "s")]
    assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("least, top", [(10, 10), (3, 2), (1000, 10)])
def test_divergence_equals_a_plain_count(spark, least, top):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({"term": F.lit(1), "value": F.lit("clash")})
    found = divergence.source_divergence(documents, least_documents=least, top=top)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, least, top)


def test_no_documents_have_no_divergence(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.read_model(os.path.join(folder, "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, monkeypatch, model):
    monkeypatch.setattr(wordwise, "BLOCK_BYTES", 900)
    texts = ["", None, " ", "   ", "a", " a", "a ", "a   b  ", "▁", "a▁b ▁ c", "\ta\r\n b\x00", "🤖 ﬁ é ﻿ <s> </s>", "x" * 3_000,
             "word " * 4_000, *[r[1] for r in made_up_rows()]]
    rows = [(i // 2, t) for i, t in enumerate(texts)]
    tokens = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string"), model, decoded="decoded")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    wanted = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in rows]
    assert sorted(map(tuple, tokens.collect())) == sorted(wanted)
    again = pieces.decode(tokens.drop("decoded"), model)
    assert sorted(map(tuple, again.collect())) == sorted(wanted)


def test_no_documents_have_no_pieces(spark, model):
    assert pieces.encode(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
