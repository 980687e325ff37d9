"""How far a language's sources differ in their words, and by which words.

Each source of a language, and the language as a whole, gives every term that the language keeps a
smoothed share of its words, in billionths. Two shares p and q of a term differ by
(p - q)^2 / (p + q). Sources are compared with each other over all terms, and with their language
term by term.

A term's difference from the language depends on two counts only: how often the source has it and
how often the language has it. So terms with equal counts form one cell, which is evaluated once.
Cells of a source are ranked by value with the number of terms before them, equal values count as
one, and only the cells that reach the top are turned back into terms.

Null texts, languages and sources are read as empty. A source without terms has the shares that
smoothing alone gives, and the value 0 where its language keeps no term. Repeated rows count each
time. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import kept
from basketflow.llm.words import coded, lower_table, slices, translated

#: ASCII characters that separate terms.
SEPARATORS = "".join(map(chr, [*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Shares count in parts of this number.
UNIT = 1_000_000_000
#: Bytes of text that a task counts at a time.
BLOCK_BYTES = 24 << 20


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents with the term, for every source and term."""
    table = lower_table({SEPARATORS: " "})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            codes, terms, starts = coded(pc.split_pattern(translated(batch["text"], table), " "))
            size = np.int64(max(len(terms), 1))
            lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            # Each document's distinct terms and how often it has them, then the same for each group.
            own, times = np.unique(np.repeat(np.arange(len(group)), np.diff(starts)) * size + codes, return_counts=True)
            pairs, at = np.unique(group[own // size] * size + own % size, return_inverse=True)
            group = pairs // size
            yield pa.record_batch([
                lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                terms.take(pa.array(pairs % size)), pa.array(np.bincount(at, times, len(pairs)).astype(np.int64)),
                pa.array(np.bincount(at, minlength=len(pairs)))], names=["lang", "source", "term", "n", "docs"])

    found = documents.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    return found.where("term != ''").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of ``total`` words, in billionths, where ``terms`` terms are kept."""
    return F.expr(f"1 + cast({count} + 2 as decimal(28,0)) * {UNIT} div cast({total} + 2 * {terms} as decimal(28,0))")


def difference(p: str, q: str) -> Column:
    """How far two shares differ; both are at most a little over a billion, so their square fits."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _between_sources(own: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the differences of two sources, summed over all terms of their language.

    A term's shares in all sources form one row of a matrix, so a task sends only its sums for each
    two sources, however many terms it has.
    """
    frames = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "zero"))).alias("zeros"))
    rows = (own.groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
            .join(frames, "lang").select("lang", "places", "shares", F.col("zeros.zero").alias("zeros")))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.take(pa.array(np.flatnonzero(langs.indices.to_numpy() == code)))
                zeros = part["zeros"][0].values.to_numpy()
                shares = np.tile(zeros, (len(part), 1))
                places = part["places"]
                term = np.repeat(np.arange(len(part)), np.diff(places.offsets.to_numpy()))
                shares[term, places.flatten().to_numpy()] = part["shares"].flatten().to_numpy()
                for a in range(len(zeros) - 1):
                    p, q = shares[:, a:a + 1], shares[:, a + 1:]
                    yield pa.record_batch([
                        pa.array([lang] * q.shape[1], pa.string()), pa.array(np.full(q.shape[1], a), pa.int32()),
                        pa.array(np.arange(a + 1, len(zeros)), pa.int32()), pa.array(((p - q) ** 2 // (p + q)).sum(axis=0))],
                        names=["lang", "a", "b", "value"])

    sums = rows.mapInArrow(summed, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    left = groups.select("lang", "source", F.col("place").alias("own"))
    right = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    return (left.join(right, "lang").where("own != other")
            .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
            .join(sums, ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))


def _from_language(own: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value``: terms that a source has more often than its language, the ``top`` values of each."""
    cells = own.groupBy("lang", "source", "n", "total").agg(F.first("p").alias("p"), F.first("q").alias("q"), F.count("*").alias("terms"))
    cells = cells.where("p > q").withColumn("value", difference("p", "q"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    # Every value has a term, so no more than ``top`` values can matter.
    values = values.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= top)
    before = F.sum("terms").over(ranked.rowsBetween(Window.unboundedPreceding, -1))
    values = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < top)
    reached = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"])
    terms = own.join(reached.select("lang", "source", "n", "total", "value"), ["lang", "source", "n", "total"])
    return terms.select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(documents: DataFrame, *, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the language's other sources by their difference over all terms. Part
    ``term`` ranks the ``top`` terms that the source has more often than its language. Equal values
    rank in the items' byte order. A language keeps the terms of at least ``least_documents`` of its documents.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = kept(term_counts(documents), "term_counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    found = kept(counts.join(terms.drop("docs"), ["lang", "term"]).drop("docs"), "kept_terms")
    languages = (found.groupBy("lang", "term").agg(F.first("total").alias("total"))
                 .groupBy("lang").agg(F.sum("total").alias("all_words"), F.count("*").alias("terms")))
    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (documents.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
              .withColumns({"words": F.coalesce("words", F.lit(0)), "place": place}).withColumn("zero", share("0", "words", "terms")))
    groups = kept(groups, "sources")
    own = (found.join(groups, ["lang", "source"])
           .select("lang", "source", "term", "n", "total", "place", share("n", "words", "terms").alias("p"), share("total", "all_words", "terms").alias("q")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    pairs = _between_sources(own, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    best = _from_language(own, top).select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top)
    return pairs.unionByName(best)
