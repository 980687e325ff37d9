"""Byte-level BPE over a corpus that encodes each distinct word once.

Texts are cut into pre-tokens at white space, which no token crosses. Decoding looks ids up in the
table of token bytes.

A null or empty text gives no ids. Texts are encoded whole; one result row for each input row,
repeated keys included. Special tokens have no meaning here: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from basketflow.llm.wordwise import encode_chunks

#: How the rank files' tokenizers split text; every match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Stretches of text that no match of PATTERN crosses.
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(documents: DataFrame, ranks: dict[bytes, int], *, key: str = "doc_id", text: str = "text", decoded: str | None = None) -> DataFrame:
    """``key`` and ``ids``, the token ids of each row's text as the tokenizer's library gives them.

    With ``decoded``, a column of that name holds the bytes that the ids stand for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def words() -> Callable[[list[str]], list[list[int]]]:
        # The library's batch call starts a task for each word, which costs more than encoding it.
        one = _encoder(shared.value).encode_ordinary
        return lambda chunks: list(map(one, chunks))

    return encode_chunks(documents, WORD.findall, words, key, text,
                         lambda: _decoder(shared.value), StructField(decoded, BinaryType()) if decoded else None)


def _decoder(ranks: dict[bytes, int]) -> Callable[[list[int]], bytes]:
    table = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda ids: b"".join(map(table, ids))


def decode(tokens: DataFrame, ranks: dict[bytes, int], *, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for as column ``decoded``; null ids give null bytes."""
    tokens = tokens.drop(decoded)
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = _decoder(shared.value)
        for batch in batches:
            lists = batch[ids]
            at, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            texts = [joined(flat[a:b].tolist()) for a, b in zip(at, at[1:])]
            column = pc.if_else(lists.is_valid(), pa.array(texts, pa.binary()), None)
            yield pa.record_batch([*batch.columns, column], names=[*batch.schema.names, decoded])

    return tokens.mapInArrow(looked_up, StructType([*tokens.schema.fields, StructField(decoded, BinaryType())]))
