"""Language identification with a linear-chain conditional random field over words.

Each word's hashed affixes, character n-grams and whole form (its lexicon entry) speak for the
languages, learned transitions say how readily text switches between them, and forward-backward
gives every word its language probabilities. A document's language is the one with the largest
expected number of words; its score is that language's share.

Defined results: a text without letters (null, empty, digits only) is ``und`` with score 0. Texts
are read whole, whatever their length. Repeated rows are labelled alike, one output row for each
input row. Input columns that share a name with an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow.llm.words import Grams, coded, slices, totals

BUCKETS = 1 << 15
GRAMS = (1, 4)
NOT_LETTERS = r"[^\pL\pM]+"
UNKNOWN = "und"
#: Bytes of text labelled at a time; each word takes some hundred bytes of memory then.
SLICE_BYTES = 2 << 20
#: Steps between two rescalings of the messages; word weights of at least exp(-30) keep them in range.
RESCALE = 8


@dataclass
class LanguageModel:
    """``emissions``: feature by language; ``switches``: log weights of going from row to column."""

    languages: list[str]
    emissions: np.ndarray
    switches: np.ndarray


def forward_backward(weights: np.ndarray, first: np.ndarray, switches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many texts laid end to end.

    ``weights`` holds each word's positive weight for each label and ``first`` marks the words that
    start a text. Both passes run over equal blocks of the chain side by side: products of step
    matrices carry the messages from block to block, so no text is cut or approximated.
    """
    n, k = weights.shape
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    psi = np.ones((blocks * length, k))
    psi[:n] = weights
    start = np.ones(blocks * length, bool)
    start[:n] = first
    # Step by step, the blocks lie next to each other in memory.
    psi = np.ascontiguousarray(psi.reshape(blocks, length, k).transpose(1, 0, 2))
    start = np.ascontiguousarray(start.reshape(blocks, length).T)
    some = start.any(1)

    product = np.tile(np.eye(k), (blocks, 1, 1))
    for t in range(length):
        moved = (product.reshape(-1, k) @ switches).reshape(blocks, k, k)
        if some[t]:
            moved[start[t]] = product[start[t]].sum(2, keepdims=True)
        product = np.multiply(moved, psi[t][:, None, :], out=moved)
        if t % RESCALE == 0 or t == length - 1:
            product /= product.max((1, 2), keepdims=True)
    ahead, behind = np.empty((blocks, k)), np.empty((blocks, k))
    a, b = np.full(k, 1 / k), np.full(k, 1 / k)
    for i in range(blocks):
        ahead[i], a = a, a @ product[i]
        a /= a.sum()
    for i in reversed(range(blocks)):
        behind[i], b = b, product[i] @ b
        b /= b.sum()

    alpha, beta = np.empty_like(psi), np.empty_like(psi)
    for t in range(length):
        moved = ahead @ switches
        if some[t]:
            moved[start[t]] = 1
        ahead = np.multiply(moved, psi[t], out=alpha[t])
        if t % RESCALE == 0:
            ahead /= ahead.sum(1, keepdims=True)
    for t in reversed(range(length)):
        beta[t] = behind
        behind = (psi[t] * behind) @ switches.T
        if some[t]:
            behind[start[t]] = 1
        if t % RESCALE == 0:
            behind /= behind.sum(1, keepdims=True)
    return tuple(x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (alpha, beta))


def _positive(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))


def _letters(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    return coded(pc.split_pattern_regex(pc.fill_null(texts, ""), NOT_LETTERS))


def train_language(documents: DataFrame, *, max_per_language: int = 400, window: int = 48, steps: int = 300,
                   batch: int = 48, rate: float = 0.05, seed: int = 11) -> LanguageModel:
    """Fit the field on ``documents(doc_id, text, lang)``; rows without text or language are left out.

    Per language, the ``max_per_language`` rows with the smallest hash of their id give one stretch
    of ``window`` words each. Half of the training sequences join stretches of two documents, which
    teaches the transitions where text changes its language.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.where("lang is not null and text is not null and doc_id is not null")
              .select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= max_per_language).select("doc_id", "lang").distinct())

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, words, starts = _letters(part["text"])
            kept = []
            for a, b, key in zip(starts, starts[1:], part["key"].to_pylist()):
                a += key % max(1, b - a - window)
                kept.append([w for w in words.take(pa.array(codes[a:min(b, a + window)])).to_pylist() if w])
            yield pa.record_batch([part["lang"], part["key"], pa.array(kept, pa.list_(pa.string()))],
                                  names=["lang", "key", "words"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("lang", F.expr("pmod(xxhash64(doc_id, text), 1000003)").alias("key"), "text")
            .mapInArrow(stretches, "lang string, key long, words array<string>").where("size(words) > 0").toArrow())
    rows = rows.sort_by([("lang", "ascending"), ("key", "ascending")]).combine_chunks()
    languages = sorted(set(rows["lang"].to_pylist()))
    k = len(languages)
    theta, switches = np.zeros((BUCKETS, k)), 2.0 * np.eye(k)
    if k < 2:
        return LanguageModel(languages, theta, switches)
    codes, words, starts = coded(rows["words"].combine_chunks() if isinstance(rows["words"], pa.ChunkedArray) else rows["words"])
    label = np.searchsorted(languages, rows["lang"].to_pylist())
    grams = Grams(words, *GRAMS, BUCKETS)
    order = np.argsort(grams.owner, kind="stable")
    ids, firsts = grams.ids[order], np.searchsorted(grams.owner[order], np.arange(grams.n_words + 1))
    rng = np.random.default_rng(seed)
    for step in range(steps):
        picked = rng.integers(0, len(label), batch)
        own = np.concatenate([codes[starts[i]:starts[i + 1]] for i in picked])
        sizes = starts[picked + 1] - starts[picked]
        truth = np.repeat(label[picked], sizes)
        first = np.zeros(len(own), bool)
        first[(np.cumsum(sizes) - sizes)[np.arange(batch) % 4 != 1]] = True
        counts = firsts[own + 1] - firsts[own]
        ends = np.cumsum(counts)
        flat = ids[np.arange(ends[-1]) + np.repeat(firsts[own] - (ends - counts), counts)]
        psi, moves = _positive(np.add.reduceat(theta[flat], ends - counts)), np.exp(switches)
        alpha, beta = forward_backward(psi, first, moves)
        gamma = alpha * beta
        gamma /= gamma.sum(1, keepdims=True)
        gamma[np.arange(len(own)), truth] -= 1
        later = np.flatnonzero(~first)
        pairs = alpha[later - 1][:, :, None] * moves * (psi[later] * beta[later])[:, None, :]
        expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        np.subtract.at(expected, (truth[later - 1], truth[later]), 1)
        pace = rate * (1 - step / steps)
        gradient = np.stack([np.bincount(flat, np.repeat(gamma[:, j], counts), BUCKETS) for j in range(k)], 1)
        theta -= pace * gradient / np.sqrt(batch)
        switches -= pace * expected / batch
    return LanguageModel(languages, theta, switches)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text", *,
                      spans: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score``, and with ``spans`` the stretches of words of one language.

    ``spans`` is an array of ``(lang, first_word, n_words)`` over the text's letter sequences.
    """
    added = "lang_pred string, score double" + ", spans array<struct<lang:string,first_word:int,n_words:int>>" * spans
    added = StructType.fromDDL(added)
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.emissions, model.switches))

    def labelled(texts: pa.Array) -> Iterator[pa.StructArray]:
        languages, emissions, switches = shared.value
        names = pa.array([*languages, UNKNOWN], pa.string())
        k, moves = len(languages), np.exp(switches)
        for part in slices([pa.record_batch([texts], names=["text"])], "text", SLICE_BYTES):
            codes, words, starts = _letters(part["text"])
            # Marks alone, as in some symbols, are no word.
            filled = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)[codes]
            codes, starts = codes[filled], np.concatenate([[0], np.cumsum(filled)])[starts]
            sizes = np.diff(starts)
            best, score = np.full(len(sizes), k), np.zeros(len(sizes))
            chosen = np.zeros(0, np.int64)
            if len(codes) and k:
                grams = Grams(words, *GRAMS, BUCKETS)
                psi = _positive(np.stack([grams.sums(emissions[:, j]) for j in range(k)], 1))[codes]
                first = np.zeros(len(codes), bool)
                first[starts[:-1][sizes > 0]] = True
                alpha, beta = forward_backward(psi, first, moves)
                alpha *= beta
                alpha /= alpha.sum(1, keepdims=True)
                shares = np.stack([totals(alpha[:, j], starts) for j in range(k)], 1) / np.maximum(sizes, 1)[:, None]
                best = np.where(sizes > 0, shares.argmax(1), k)
                score = np.clip(np.where(sizes > 0, shares.max(1), 0), 0, 1)
                chosen = alpha.argmax(1)
            columns = [names.take(pa.array(best)), pa.array(score)]
            if spans:
                columns.append(_runs(chosen, starts, names))
            yield pa.StructArray.from_arrays(columns, added.names)

    # Only texts go to Python and only labels come back; the other columns stay where they are.
    @F.arrow_udf(added)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(labelled(texts))

    result = documents.drop(*added.names).withColumn("_found", found(text))
    return result.select("*", "_found.*").drop("_found")


def _runs(labels: np.ndarray, starts: np.ndarray, names: pa.StringArray) -> pa.ListArray:
    edge = np.ones(len(labels) + 1, bool)
    edge[1:-1] = labels[1:] != labels[:-1]
    edge[starts] = True
    edges = np.flatnonzero(edge)
    begin = edges[:-1] if len(labels) else edges[:0]
    doc = np.searchsorted(starts, begin, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [names.take(pa.array(labels[begin])), pa.array(begin - starts[doc], pa.int32()),
         pa.array(np.diff(edges)[: len(begin)], pa.int32())], ["lang", "first_word", "n_words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, starts), pa.int32()), runs)
