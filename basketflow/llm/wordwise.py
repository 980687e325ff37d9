"""Token ids of texts whose parts can be encoded apart, each distinct part once.

Texts are cut into chunks that the tokenizer encodes independently. They go into blocks that hold
their distinct chunks once and the texts as chunk numbers. The distinct chunks of all blocks are dealt
by chunk into shares, where each is encoded once; the ids go back to the blocks and take their places
in the texts by position. A chunk that fills the corpus travels once for each block. Blocks hold a
fixed number of bytes, so a task needs no more memory when the corpus grows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from basketflow.llm.words import slices

#: This byte occurs in no UTF-8 text.
BETWEEN = b"\xff"
#: Bytes of text in a block, which one Python task holds at a time.
BLOCK_BYTES = 24 << 20
#: Rows in a batch that leaves a task.
OUT_ROWS = 2_000


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed after their low, middle and high bytes are put together."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpacked(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(content), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def encode_chunks(documents: DataFrame, cut: Callable[[str], list[str]], encoder: Callable[[], Callable[[list[str]], list[list[int]]]],
                  key: str, text: str, decoder: Callable[[], Callable[[list[int]], object]] | None = None,
                  decoded: StructField | None = None) -> DataFrame:
    """``key`` and ``ids`` of each row's text, and with ``decoded`` that column of what ``decoder`` makes of the ids.

    ``cut`` gives the chunks of a text that isn't empty. ``encoder`` and ``decoder`` are called once in each
    task for the functions that encode many chunks and decode one text's ids.
    """
    spark = documents.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.spark_partition_id().alias("part"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            found = [np.fromiter(map(numbers.__getitem__, cut(t) if t else ()), np.int32) for t in batch["text"].to_pylist()]
            chunks = [c.encode() for c in numbers]
            share = np.fromiter((zlib.crc32(c) % shares for c in chunks), np.int32, len(chunks))
            order = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[order], np.arange(shares + 1))
            sent = [{"share": i, "chunks": zstandard.compress(BETWEEN.join(chunks[j] for j in order[a:b]))}
                    for i, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if a < b]
            yield pa.record_batch([
                pa.array([(batch["part"][0].as_py() << 32) + block]), pa.array([batch["key"].to_pylist()], pa.list_(batch["key"].type)),
                pa.array([_packed(np.fromiter(map(len, found), np.int32, len(found)))]), pa.array([_packed(np.concatenate(found))]),
                pa.array([_packed(share)]), pa.array([sent], pa.list_(pa.struct([("share", pa.int32()), ("chunks", pa.binary())])))],
                names=["block", "keys", "sizes", "codes", "shares", "sent"])

    def distinct(block: pa.Table) -> pa.Table:
        sent = block["sent"].combine_chunks().flatten()
        return pa.table({"of": pa.array([block["block"][0].as_py()] * len(sent), pa.int64()), "share": sent.field("share"), "chunks": sent.field("chunks")})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoder(), {}
        for batch in batches:
            answers = []
            for content in batch["chunks"]:
                chunks = zstandard.decompress(content.as_py()).split(BETWEEN)
                new = [c for c in chunks if c not in known]
                known.update(zip(new, encode([c.decode() for c in new])))
                ids = [known[c] for c in chunks]
                answers.append(_packed(np.concatenate([[len(ids)], np.fromiter(map(len, ids), np.int32, len(ids)), *ids])))
            yield pa.record_batch([batch["of"], batch["share"], pa.array(answers, pa.binary())], names=["of", "share", "ids"])

    def rejoined(block: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, codes, share = (_unpacked(block[c][0].as_py()) for c in ("sizes", "codes", "shares"))
        counts, values = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for i in np.argsort(answers["share"].to_numpy()):
            answer = _unpacked(answers["ids"][i].as_py())
            counts.append(answer[1:answer[0] + 1])
            values.append(answer[answer[0] + 1:])
        # Ids come by share; a chunk's number leads to its place in that order.
        place = np.empty(len(share), np.int64)
        place[np.argsort(share, kind="stable")] = np.arange(len(share))
        starts, values = np.concatenate([[0], np.cumsum(np.concatenate(counts))]), np.concatenate(values)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        decode = decoder() if decoded else None
        keys, parts = block["keys"].combine_chunks().flatten(), []
        for a in range(0, len(sizes), OUT_ROWS):
            b = min(a + OUT_ROWS, len(sizes))
            at = place[codes[ends[a]:ends[b]]]
            length = starts[at + 1] - starts[at]
            before = np.concatenate([[0], np.cumsum(length)])
            flat = values[np.arange(before[-1]) + np.repeat(starts[at] - before[:-1], length)]
            ids = pa.ListArray.from_arrays(pa.array(before[ends[a:b + 1] - ends[a]], pa.int32()), pa.array(flat, pa.int32()))
            columns = [keys.slice(a, b - a), ids]
            if decode:
                columns.append(pa.array([decode(x.tolist()) for x in ids.to_numpy(zero_copy_only=False)]))
            parts.append(pa.table(columns, names=out.names))
        return pa.concat_tables(parts)

    out = StructType([StructField("key", kind), StructField("ids", ArrayType(IntegerType())), *([decoded] if decoded else [])])
    blocks = rows.mapInArrow(numbered, StructType([
        StructField("block", LongType()), StructField("keys", ArrayType(kind)), *[StructField(c, BinaryType()) for c in ("sizes", "codes", "shares")],
        StructField("sent", ArrayType(StructType([StructField("share", IntegerType()), StructField("chunks", BinaryType())])))])).groupBy("block")
    # Both uses of the blocks read one exchange.
    answers = blocks.applyInArrow(distinct, "of long, share int, chunks binary").groupBy("share").applyInArrow(encoded, "of long, share int, ids binary")
    return blocks.cogroup(answers.groupBy("of")).applyInArrow(rejoined, out).withColumnRenamed("key", key)
