"""SentencePiece encoding that segments each distinct word once.

No piece of the models read here holds text on both sides of a word start, so a text can be cut
before each run of space markers and its chunks segmented apart.

A null or empty text gives no ids and decodes to an empty text. Texts are encoded whole; one
result row for each input row, repeated keys included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from basketflow.llm.wordwise import encode_chunks

#: The character that stands for a space in pieces.
MARK = "▁"
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


def read_model(path: str) -> bytes:
    """A model file's content, checked to let chunks be segmented apart."""
    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    crossing = re.compile(f"[^{MARK}]{MARK}")
    if any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that go on after a word's end")
    if model.encode(" a  b", out_type=str) != model.encode(f"{MARK}a{MARK}{MARK}b", out_type=str):
        raise ValueError(f"{path} changes white space before it segments a text")
    return content


def _chunks(text: str) -> list[str]:
    """The text cut before each run of markers, with the marker that the library puts before every text."""
    return CHUNK.findall(MARK + text.replace(" ", MARK))


def _segmented(model: sentencepiece.SentencePieceProcessor, chunks: list[str]) -> list[list[int]]:
    """The ids of chunks; the library itself adds the marker that each begins with."""
    alone = [model.piece_to_id(MARK)]
    return [ids or alone for ids in model.encode([c[1:] for c in chunks], num_threads=1)]


def encode(documents: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text", decoded: str | None = None) -> DataFrame:
    """``key`` and ``ids``, the ids that the library gives each row's text, without begin or end.

    With ``decoded``, a column of that name holds the text that the library decodes from the ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def library() -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=shared.value)

    return encode_chunks(documents, _chunks, lambda: partial(_segmented, library()), key, text,
                         lambda: library().decode, StructField(decoded, StringType()) if decoded else None)


def decode(tokens: DataFrame, model: bytes, *, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the library decodes from ``ids``, in place of a column of that name; null ids give a null text."""
    tokens = tokens.drop(decoded)
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            found = [None if x is None else library.decode(x) for x in batch[ids].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, decoded])

    return tokens.mapInArrow(texts, StructType([*tokens.schema.fields, StructField(decoded, StringType())]))
