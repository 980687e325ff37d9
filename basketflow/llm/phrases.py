"""Phrases whose words keep company, counted through a graph of overlapping word runs.

Texts are cut into pieces at punctuation and line ends. An edge is a run of up to four words, and
leads from its first three words to its last three. Every word of a piece starts one edge; the last
three start shorter ones, which account for the piece's end. Then the count of a shorter phrase is
the flow out of its node: the sum of the edges that begin with it.

A phrase is rare if one of its words is, so rare words cut the pieces further and the graph holds
frequent words only. Texts go into blocks; each adds up its equal edges and sends chains of edges
with one weight, as repeated and unique passages give them, as one path of words. Edges are then
added up over all blocks by their first three words.

Null texts are empty and null languages are ``und``. Repeated rows count each time, empty texts and
pieces add nothing, and a language without frequent phrases has no rows. Counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import kept
from basketflow.llm.words import coded, lower_table, slices, translated

LONGEST = 4
#: ASCII characters that end a piece, and one that stands for all of them.
ENDS, END = ".,;:!?\n\v\f\r", "\n"
#: Bytes of text in a block, which one Python task holds at a time.
BLOCK_BYTES = 11 << 20
#: This bit marks the numbers of words that make up more than one in ``COMMON`` of all words; there are fewer than ``COMMON``.
COMMON_BIT, COMMON = 1 << 30, 10_000
#: Edges that begin with two common words are dealt into so many parts by their third word.
PARTS = 64


def _blocks(documents: DataFrame) -> DataFrame:
    """``block, codes, words``: texts as numbers of their block's distinct words, counted from 1; 0 ends a piece."""
    table = lower_table({ENDS: END, "\t": " "})

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            texts = pc.binary_join_element_wise(translated(batch["text"], table), END, "")
            codes, words, starts = coded(pc.split_pattern(pc.replace_substring(texts, END, f" {END} "), " "))
            lang = batch["lang"].dictionary_encode()
            owner = np.repeat(lang.indices.to_numpy(), np.diff(starts)).astype(np.int64)
            marks = pc.index_in(pa.array(["", END]), words).to_pylist()
            used = codes != (-1 if marks[0] is None else marks[0])
            codes, owner, ends = codes[used], owner[used], codes[used] == marks[1]
            known, numbers, n = np.unique((owner * len(words) + codes)[~ends], return_inverse=True, return_counts=True)
            codes = np.zeros(len(codes), np.int32)
            codes[~ends] = numbers + 1
            entries = pa.StructArray.from_arrays([
                lang.dictionary.take(pa.array(known // len(words))), words.take(pa.array(known % len(words))), pa.array(n)], ["lang", "word", "n"])
            yield pa.record_batch([
                pa.array([(batch["part"][0].as_py() << 32) + block]), pa.array([zstandard.compress(codes.tobytes())], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(entries)], pa.int32()), entries)], names=["block", "codes", "words"])

    rows = documents.select(F.spark_partition_id().alias("part"), F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(numbered, "block long, codes binary, words array<struct<lang:string,word:string,n:long>>")


def _vocabulary(places: DataFrame, least: int) -> DataFrame:
    """``lang, word, n, id``: words with at least ``least`` occurrences, numbered from 1 without gaps but for ``COMMON_BIT``."""
    words = places.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # The upper bits of these numbers are the partition's, the lower 33 count within it.
    words = kept(words.withColumn("_row", F.monotonically_increasing_id()), "vocabulary").withColumn("_part", F.shiftright("_row", 33))
    before = F.coalesce(F.sum("size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = words.groupBy("_part").agg(F.count("*").alias("size")).select("_part", before.alias("first"))
    number = F.col("first") + F.col("_row") - F.shiftleft("_part", 33) + 1
    total = words.agg(F.sum("n")).first()[0] or 0
    common = F.when(F.col("n") * COMMON > total, COMMON_BIT).otherwise(0)
    return kept(words.join(starts, "_part").select("lang", "word", "n", (number + common).cast("int").alias("id")), "numbered_words")


def _paths(block: pa.Table, frequent: pa.Table) -> pa.Table:
    """``weight, words``: the block's edges, each once with its number of occurrences, in chains of equal weight.

    The chain's words are followed by those that its last edge still covers, zeros after a piece's end.
    """
    codes = np.frombuffer(zstandard.decompress(block["codes"][0].as_py()), np.int32)
    number = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
    number[frequent["place"].to_numpy() + 1] = frequent["id"].to_numpy()
    words = np.concatenate([number[codes], np.zeros(LONGEST, np.int32)])
    own = np.where(words > 0, np.concatenate([codes, np.zeros(LONGEST, np.int32)]), 0).astype(np.int64)
    ahead, locals_ = [words[:-LONGEST]], [own[:-LONGEST]]
    for k in range(1, LONGEST):
        inside = ahead[-1] > 0
        ahead.append(np.where(inside, words[k:k - LONGEST], 0))
        locals_.append(np.where(inside, own[k:k - LONGEST], 0))
    at = np.flatnonzero(ahead[0] > 0)
    size = np.int64(len(number))
    _, left = np.unique(locals_[0][at] * size + locals_[1][at], return_inverse=True)
    right_pairs, right = np.unique(locals_[2][at] * size + locals_[3][at], return_inverse=True)
    _, first, weight = np.unique(left * np.int64(max(len(right_pairs), 1)) + right, return_index=True, return_counts=True)
    order = np.argsort(first)
    at, weight = at[first[order]], weight[order]
    # A chain goes on while the next edge starts one word later and weighs the same.
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(weight) != 0)
    begin = np.flatnonzero(new)
    last = np.concatenate([begin[1:], [len(at)]])[:len(begin)] - 1
    offsets = np.concatenate([[0], np.cumsum(last - begin + LONGEST)])
    path = np.zeros(offsets[-1], np.int32)
    path[np.arange(len(at)) + (LONGEST - 1) * (np.cumsum(new) - 1)] = ahead[0][at]
    for k in range(1, LONGEST):
        path[offsets[1:] - LONGEST + k] = ahead[k][at[last]]
    return pa.table({"weight": pa.array(weight[begin]), "words": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(path))})


def _phrases(paths: DataFrame, least: int) -> DataFrame:
    """``a, b, n``: phrases of two to four words with at least ``least`` occurrences.

    ``a`` holds the numbers of the first two words, ``b`` those of the next two or zeros.
    """
    def word(k: int) -> str:
        return f"words[i + {k}]"

    edges = (paths.select("weight", "words", F.explode(F.sequence(F.lit(0), F.size("words") - LONGEST)).alias("i"))
             .where(f"{word(1)} > 0")
             .selectExpr(f"if({word(0)} & {word(1)} & {COMMON_BIT} > 0, 1 + {word(2)} % {PARTS}, 0) as part",
                         f"shiftleft(cast({word(0)} as bigint), 32) + {word(1)} as a",
                         f"shiftleft(cast({word(2)} as bigint), 32) + {word(3)} as b", "weight"))
    # Dealt like this, edges, their first three words and most first two are added up without another exchange. Each
    # length is added up from the edges themselves, since shorter phrases make far fewer groups. All of them read the
    # column b, also where any value will do, so that the exchange is the same and made once for all lengths.
    edges = edges.repartition("part", "a")
    fours = edges.groupBy("part", "a", "b").agg(F.sum("weight").alias("n"))
    threes = edges.groupBy("part", "a", F.expr("shiftright(b, 32)").alias("c")).agg(F.sum("weight").alias("n"))
    twos = edges.groupBy("part", "a").agg(F.sum(F.expr("if(b >= 0, weight, 0)")).alias("n"))
    common = twos.where("if(part > 0, n, 0) > 0").groupBy("a").agg(F.sum("n").alias("n"))
    return (twos.where(f"if(part = 0, n, 0) >= {least}").selectExpr("a", "0L as b", "n")
            .unionByName(common.where(F.col("n") >= least).selectExpr("a", "0L as b", "n"))
            .unionByName(threes.where(f"if(c > 0, n, 0) >= {least}").selectExpr("a", "shiftleft(c, 32) as b", "n"))
            .unionByName(fours.where(f"if(b & 4294967295 > 0, n, 0) >= {least}").selectExpr("a", "b", "n")))


def collocations(documents: DataFrame, *, least: int = 30, top: int = 2_000, covered: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to four words.

    A phrase has at least ``least`` occurrences ``a``. Of all ways to cut it in two, the one counts
    whose parts, with ``l`` and ``r`` occurrences, give the lowest score 2,000,000 a / (l + r). A phrase
    goes if a longer one that holds it has ``covered`` percent of its occurrences. ``n`` is the
    language's number of words. Equal scores rank by ``a`` and by the phrase's bytes.
    """
    blocks = kept(_blocks(documents), "word_blocks")
    places = blocks.select("block", F.posexplode("words").alias("place", "entry")).select("block", "place", "entry.*")
    vocabulary = _vocabulary(places, least)
    frequent = places.join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).select(F.col("block").alias("of"), "place", "id")
    paths = (blocks.drop("words").groupBy("block").cogroup(frequent.groupBy("of"))
             .applyInArrow(_paths, "weight long, words array<int>"))
    phrases = kept(_phrases(paths, least), "phrases")

    ids = F.filter(F.array(*[F.expr(f"cast({x} as int)") for x in ("shiftright(a, 32)", "a & 4294967295", "shiftright(b, 32)", "b & 4294967295")]),
                   lambda x: x > 0)
    runs = phrases.select(ids.alias("ids"), "n")
    parts = vocabulary.select(F.array("id").alias("ids"), "n").unionByName(runs)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size))))
    longer = runs.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "n").groupBy("ids").agg(F.max("n").alias("most"))
    candidates = runs.join(longer, "ids", "left").where(F.coalesce(100 * F.col("most") < covered * F.col("n"), F.lit(True)))

    cuts = candidates.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("ids", F.lit(1), F.col("k")), "rest": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
    cuts = (cuts.join(parts.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first")
            .join(parts.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest")
            .withColumn("score", F.expr("2000000 * cast(a as decimal(28,0)) div (cast(l as decimal(28,0)) + r)")))
    scored = cuts.groupBy("ids").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    spelled = (scored.select("ids", "cut", F.posexplode("ids").alias("place", "id")).join(vocabulary.select("id", "lang", "word"), "id")
               .groupBy("ids").agg(F.first("cut").alias("cut"), F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("lang", F.array_join("words.word", " ").alias("phrase"), "cut.*"))
    totals = places.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
