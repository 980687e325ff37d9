"""Near-duplicate groups by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is the majority vote of the XXH64 hashes of a text's word shingles. Pairs come
from an inverted index over the fingerprints' bytes by position: within ``d`` differing bits at
most ``d`` of the eight bytes differ, so two fingerprints share at least ``8 - d`` positional bytes.
Candidates from the index are kept if their tally of shared bytes reaches that minimum, and are
then verified bit by bit. Links run between distinct fingerprints, so exact copies cost nothing.

A text without words has fingerprint zero and is linked like any other. Texts are read whole.
Repeated rows share their fingerprint and so their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected
from basketflow.llm.tables import kept
from basketflow.llm.words import slices

SEED = 42
#: Shingles whose bits are counted at a time, which bounds the memory that a very long text takes.
AT_ONCE = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> bytes:
    """The fingerprint's eight bytes, most significant first. ``bytes.lower`` changes only A-Z."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    runs = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[x] for x in words]
    votes, count = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*runs)), repeat(SEED)))
    for start in range(0, len(hashes), 8 * AT_ONCE):
        part = np.frombuffer(hashes[start:start + 8 * AT_ONCE], np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * votes > count).tobytes()


def fingerprints(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and the fingerprint of each row's text as a signed 64-bit number ``code``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes = b"".join(simhash(x or b"", shingle) for x in part["text"].cast(pa.binary()).to_pylist())
            yield pa.record_batch([part["key"], pa.array(np.frombuffer(codes, ">i8").astype(np.int64))], names=["key", "code"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"key {kind}, code long").withColumnRenamed("key", key)


def _bytes_of(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two codes within ``distance`` bits share whole.

    The bytes fall into ``distance + 2`` stretches; at least two of them hold no differing bit.
    """
    stretches = np.array_split(np.arange(8), distance + 2)
    return [tuple(int(i) for x in pair for i in x) for pair in combinations(stretches, 2)]


def _byte(code: str, position: int) -> F.Column:
    return F.shiftrightunsigned(code, 8 * position).bitwiseAND(F.lit(255))


def links(codes: DataFrame, distance: int = 2, dense: int = 64) -> DataFrame:
    """Links ``(node, other)`` that join all distinct ``code`` values within ``distance`` bits.

    Buckets of the index with at most ``dense`` codes give their pairs. In fuller ones the number of
    pairs would grow with the square of the bucket, so their codes meet at common neighbours
    instead: codes within ``distance`` bits share a neighbour half-way, and all that share one are linked through
    the smallest of them, checked bit by bit.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    postings = F.array(*(
        F.struct(F.lit(i).alias("positions"), F.xxhash64(*(_byte("code", p) for p in places)).alias("bytes"))
        for i, places in enumerate(_bytes_of(distance))))
    index = kept(codes.select("code", F.explode(postings).alias("key")).select("code", "key.*"), "postings")
    full = kept(index.groupBy("positions", "bytes").count().where(F.col("count") > dense), "buckets")
    sparse = index.join(full, ["positions", "bytes"], "left_anti")
    shared = sum((_byte("node", p) == _byte("other", p)).cast("int") for p in range(8))
    pairs = (sparse.withColumnRenamed("code", "node").join(sparse.withColumnRenamed("code", "other"), ["positions", "bytes"])
             .where(F.col("node") > F.col("other"))
             .where(shared >= 8 - distance)
             .where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= distance).select("node", "other"))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    crowded = index.join(full, ["positions", "bytes"], "left_semi").select("code").distinct()
    near = crowded.select("code", F.explode(flips if distance else F.slice(flips, 1, 1)).alias("flip"))
    near = near.withColumn("middle", F.col("code").bitwiseXOR(F.col("flip")))
    # A middle has 65 neighbours at most, so these groups stay small. Two codes at one bit from a
    # middle lie within two bits; for distance 1 only the middle itself may link.
    if distance == 1:
        met = near.where("flip <> 0").select(F.col("code").alias("node"), F.col("middle").alias("other")).join(
            crowded.withColumnRenamed("code", "other"), "other", "left_semi")
    else:
        met = near.groupBy("middle").agg(F.min("code").alias("other"), F.collect_list("code").alias("codes")).select(
            F.explode("codes").alias("node"), "other")
    return pairs.union(met.where("node <> other").select("node", "other"))


def near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (hex) and ``component_id``, its group's smallest key."""
    codes = kept(fingerprints(documents, key=key, text=text, shingle=shingle), "fingerprints")
    distinct = kept(codes.groupBy("code").agg(F.min(key).alias("first")), "codes")
    roots = connected(links(distinct.select("code"), distance)).withColumnRenamed("node", "code")
    members = kept(roots.union(roots.select(F.col("root").alias("code"), "root").distinct()), "members")
    groups = (members.join(distinct, "code").groupBy("root").agg(F.min("first").alias("component_id"))
              .join(members, "root").select("code", "component_id"))
    # Read from a table, so that the planner can split a text with very many copies over several tasks.
    owners = kept(distinct.join(groups, "code", "left").select("code", F.coalesce("component_id", "first").alias("component_id")), "owners")
    return codes.join(owners, "code").select(
        key, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
