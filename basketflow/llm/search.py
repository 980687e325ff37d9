"""Exact BM25 top-k search over an inverted index, shard by shard, many queries at a time.

A shard is one partition of the indexed table. Its postings are scored with the whole corpus's
document frequencies and mean length, so the shards' best rows merge into the exact best of all.
Queries with the same most frequent words are scored together: words that many of them share with
many documents are added up by a matrix product, the others from their lists of documents.

A query's repeated words count once. Documents that share no word with a query are never results; a
null or empty text has no words, finds nothing and is never found. Equal scores rank by smaller key.
Queries with equal keys are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import kept
from basketflow.llm.words import coded, slices

K1, B = 1.2, 0.75
#: The share of a shard's documents from which on a word also has a row of all documents' weights.
FREQUENT = 1 / 32
#: The share of pairs of a query and a document that hold a word from which on a matrix product is faster than its list.
DENSE = 0.003
#: Scores computed at a time, and documents of which only the best sets the mark for the ``k`` best.
CELLS, DEPTH = 1 << 20, 16
NOT_WORDS = r"[^\pL\pN]+"


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words, as 64-bit hashes, with their counts."""
    for part in slices(batches, "text"):
        codes, words, starts = coded(pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(part["text"], "")), NOT_WORDS))
        hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False)).view(np.int64) if len(words) else np.zeros(0, np.int64)
        doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
        filled = (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)[codes] if len(words) else np.zeros(0, bool)
        pairs, counts = np.unique(doc[filled] * max(1, len(words)) + codes[filled], return_counts=True)
        doc, code = np.divmod(pairs, max(1, len(words)))
        offsets = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32())
        yield pa.record_batch([part["key"], pa.ListArray.from_arrays(offsets, pa.array(hashes[code], pa.int64())),
                               pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], names=["key", "terms", "counts"])


class Shard:
    """An inverted index of some documents with the BM25 weight, but for the word's rarity, of each posting."""

    def __init__(self, keys: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, mean: float):
        self.keys, self.n = keys, len(keys)
        doc = np.repeat(np.arange(self.n), sizes)
        lengths = np.bincount(doc, counts, self.n)
        weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[doc] / mean))
        order = np.argsort(terms, kind="stable")
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(self.starts, len(terms))
        self.docs, self.weights = doc[order].astype(np.int32), weights[order].astype(np.float32)
        self.sizes = np.diff(self.starts)
        frequent = np.flatnonzero(self.sizes > FREQUENT * self.n)
        self.row = np.full(len(self.terms) + 1, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.full = np.zeros((len(frequent), -(-self.n // DEPTH) * DEPTH), np.float32)
        for i, term in enumerate(frequent):
            span = slice(self.starts[term], self.starts[term + 1])
            self.full[i, self.docs[span]] = self.weights[span]

    def best(self, query: np.ndarray, terms: np.ndarray, rarity: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, key and score of the ``k`` best documents for each of ``n`` queries.

        Every word of a query has an entry: the query's number, the word's position in ``self.terms`` and its rarity.
        """
        width = self.full.shape[1]
        asked = np.bincount(terms, minlength=len(self.terms))
        dense = (self.row[terms] >= 0) & (asked[terms] * self.sizes[terms] > DENSE * n * self.n)
        rows, column = np.unique(self.row[terms[dense]], return_inverse=True)
        shares, full = np.zeros((n, len(rows)), np.float32), self.full[rows]
        shares[query[dense], column] = rarity[dense]
        first, size = self.starts[terms[~dense]], self.sizes[terms[~dense]]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)
        listed = np.bincount(np.repeat(query[~dense] * width, size) + self.docs[at],
                             self.weights[at] * np.repeat(rarity[~dense].astype(np.float64), size), n * width)
        score = shares @ full
        score += listed.reshape(n, width)
        # The k-th best of some documents is a mark that the k best of all reach; the margin covers single precision.
        some = score.reshape(n, DEPTH, -1).max(1)
        some = some if some.shape[1] >= k else score
        mark = np.partition(some, -k, 1)[:, -k] if some.shape[1] >= k else np.zeros(n, np.float32)
        found = np.flatnonzero((score >= np.maximum(mark * (1 - 1e-4) - 1e-3, 1e-30)[:, None]).ravel())
        query, doc = np.divmod(found, width)
        total = listed[found]
        by_doc = np.ascontiguousarray(full.T)
        for a in range(0, len(found), 4096):
            part = slice(a, a + 4096)
            total[part] += np.einsum("ij,ij->i", shares[query[part]], by_doc[doc[part]], dtype=np.float64)
        total = np.round(total, 4)
        order = np.lexsort((self.keys[doc], -total, query))
        query = query[order]
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        return found[order] // width, self.keys[doc[order]], total[order]


def search(documents: DataFrame, is_query: Column, *, key: str = "doc_id", text: str = "text", k: int = 10,
           queries_at_once: int = 8_000) -> DataFrame:
    """``query``, ``rank`` from 1, ``match`` and ``score``: the ``k`` best rows for every row where ``is_query`` holds.

    Keys are longs. Queries are sent to the shards in blocks of about ``queries_at_once``, so their number has no limit.
    """
    spark = documents.sparkSession
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    terms = kept(rows.mapInArrow(_term_rows, "key long, terms array<long>, counts array<int>"), "terms")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    total, mean = terms.agg(F.count("*"), F.avg(size)).first()
    asked = terms.where(F.size("terms") > 0).join(documents.where(is_query).select(F.col(key).alias("key")).distinct(), "key", "left_semi")
    asked = kept(asked.select("key", F.monotonically_increasing_id().alias("number"), "terms"), "queries")
    spread = terms.select(F.explode("terms").alias("term")).groupBy("term").count()
    words = asked.select("key", "number", F.explode("terms").alias("term")).join(spread, "term")
    weighted = words.groupBy("number", "key").agg(F.sort_array(F.collect_list(F.struct("count", "term")), False).alias("words"))
    weighted = kept(weighted.select("number", "key", F.col("words.term").alias("terms"), F.col("words.count").alias("spread")), "weights")
    blocks = max(1, -(-weighted.count() // queries_at_once))
    parts = []
    for block in range(blocks):
        # Queries with the same most frequent words, as those of one language, become neighbours.
        part = weighted.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).orderBy(F.slice("terms", 1, 3)).toArrow().combine_chunks()
        lists = part["terms"].combine_chunks() if isinstance(part["terms"], pa.ChunkedArray) else part["terms"]
        spreads = part["spread"].combine_chunks() if isinstance(part["spread"], pa.ChunkedArray) else part["spread"]
        starts = lists.offsets.to_numpy() if len(part) else np.zeros(1, np.int64)
        counts = spreads.flatten().to_numpy() if len(part) else np.zeros(0, np.int64)
        rarity = np.log(1 + (total - counts + 0.5) / (counts + 0.5)).astype(np.float32)
        hashes = lists.flatten().to_numpy() if len(part) else np.zeros(0, np.int64)
        shared = spark.sparkContext.broadcast((part["number"].to_numpy(), part["key"].to_numpy(), starts - starts[0], hashes, rarity))
        parts.append(kept(terms.select("key", "terms", "counts").mapInArrow(
            _searcher(shared, mean, k), "number long, query long, match long, score double"), "matches"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = Window.partitionBy("number").orderBy(F.desc("score"), "match")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "match", "score"))


def _searcher(shared, mean: float, k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lists, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        shard = Shard(table["key"].to_numpy(), lists.flatten().to_numpy(), counts.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), mean or 1.0)
        numbers, keys, starts, hashes, rarity = shared.value
        at = np.minimum(np.searchsorted(shard.terms, hashes), max(0, len(shard.terms) - 1))
        known = shard.terms[at] == hashes if len(shard.terms) else np.zeros(len(hashes), bool)
        at_once = max(1, CELLS // max(1, shard.full.shape[1]))
        for a in range(0, len(numbers), at_once):
            bounds = starts[a:a + at_once + 1]
            own = np.flatnonzero(known[bounds[0]:bounds[-1]]) + bounds[0]
            if len(own):
                query = np.searchsorted(bounds, own, "right") - 1
                query, matches, scores = shard.best(query, at[own], rarity[own], len(bounds) - 1, k)
                yield pa.record_batch([pa.array(numbers[a + query]), pa.array(keys[a + query]), pa.array(matches), pa.array(scores)],
                                      names=["number", "query", "match", "score"])
    return searched
