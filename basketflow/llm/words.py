"""Words of Arrow text columns and their hashed character n-grams, shared by the text models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``size`` bytes of ``column``.

    This bounds the memory of a Python task. A single longer text stays whole.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def coded(lists: pa.ListArray) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """Each word's number in a table of distinct words, that table, and where each text's words start."""
    offsets = lists.offsets.to_numpy()
    flat = lists.flatten().dictionary_encode()
    return flat.indices.to_numpy(zero_copy_only=False), flat.dictionary, offsets - offsets[0]


class Grams:
    """Hashed features of distinct words: the character n-grams of ``<word>`` and the word itself.

    ``ids`` holds feature numbers below ``buckets``, ``owner`` the word that each belongs to.
    N-grams run over UTF-8 bytes; those at the markers are the word's affixes.
    """

    def __init__(self, words: pa.StringArray, low: int, high: int, buckets: int):
        self.n_words = len(words)
        mark = [pa.scalar(x, pa.large_string()) for x in ("<", ">", "")]
        marked = pc.binary_join_element_wise(mark[0], words.cast(pa.large_string()), mark[1], mark[2])
        _, offsets, data = marked.buffers()
        offsets = np.frombuffer(offsets, np.int64)[marked.offset:marked.offset + len(marked) + 1]
        size = int(offsets[-1] - offsets[0]) if len(words) else 0
        raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[0] + size].astype(np.uint32) if size else np.zeros(0, np.uint32)
        starts = offsets - offsets[0]
        owner = np.repeat(np.arange(self.n_words, dtype=np.int32), np.diff(starts))
        left = starts[1:][owner] - np.arange(size) if size else np.zeros(0, np.int64)
        ids, owners = [], []
        code = np.zeros(size, np.uint32)
        for n in range(1, high + 1):
            code[: max(0, size - n + 1)] = code[: max(0, size - n + 1)] * np.uint32(16777619) ^ raw[n - 1:]
            if n >= low:
                whole = left >= n
                ids.append(_spread(code[whole] + np.uint32(n), buckets))
                owners.append(owner[whole])
        if size:
            place = np.arange(size, dtype=np.int64) - starts[:-1][owner]
            mixed = (raw + 1).astype(np.uint64) * (2 * place.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) ** 2
            ids.append(_spread((np.add.reduceat(mixed, starts[:-1]) >> np.uint64(17)).astype(np.uint32), buckets))
            owners.append(np.arange(self.n_words, dtype=np.int32))
        self.ids = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, np.int32)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per word, the sum of its features' weights."""
        return np.bincount(self.owner, weights=weights[self.ids], minlength=self.n_words)

    def sizes(self) -> np.ndarray:
        """Per word, its number of features."""
        return np.bincount(self.owner, minlength=self.n_words)


def _spread(code: np.ndarray, buckets: int) -> np.ndarray:
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return ((code ^ (code >> np.uint32(13))) % np.uint32(buckets)).astype(np.int32)


def totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; an empty stretch gives 0."""
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[starts[1:]] - running[starts[:-1]]


def translated(texts: pa.StringArray, table: np.ndarray) -> pa.StringArray:
    """Texts with each UTF-8 byte replaced by its entry in ``table``, which keeps bytes from 128 on; null gives an empty text."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    changed = table[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(changed)], offset=texts.offset)


def lower_table(replaced: dict[str, str]) -> np.ndarray:
    """A table for ``translated`` that lowers A-Z and turns the characters of each key into its value."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for characters, value in replaced.items():
        table[list(characters.encode())] = ord(value)
    return table
