"""Flat numpy views of text columns, shared by the operators.

Text arrives in Arrow batches. The helpers here read a batch's UTF-8 bytes
without making a Python string for every word: words become 64-bit hashes
in one array, with the position where each text's words begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; one longer text is taken whole.
BLOCK_BYTES = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

#: Upper-case ASCII letters lowered, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x + _MIX
    x = (x ^ (x >> np.uint64(30))) * _FIRST
    x = (x ^ (x >> np.uint64(27))) * _SECOND
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets where each text begins
    (one more than there are rows). A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def blocks(batches: Iterator[pa.RecordBatch], text: str,
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``text``,
    so that memory does not follow the length of the texts in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def word_hashes(column: pa.Array, separator: np.ndarray,
                piece: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, ASCII letters lowered.

    ``separator`` says for each of the 256 byte values whether it stands
    between words. Returns the hashes in text order and, for each row, the
    index of its first word (one more entry than rows).
    """
    data, starts = text_bytes(column)
    base, end = int(starts[0]), int(starts[-1])
    part = LOWER[data[base:end]]
    inside = np.zeros(len(part) + 1, bool)
    inside[:-1] = ~separator[part]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = (starts[:-1] - base)[starts[:-1] < end]
    begins[edges] = inside[edges]  # words never run from one text into the next
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    # In pieces of whole words, as this takes many times the memory of the bytes.
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, len(part), piece)), len(first)))
    hashes = np.empty(len(first), np.uint64)
    for low, high in zip(cuts[:-1], cuts[1:]):
        words = first[low:high]
        stop = first[high] if high < len(first) else len(part)
        letter = inside[words[0]:stop]
        place = np.arange(words[0], stop) - np.repeat(words, np.diff(np.append(words, stop)))
        longest = int(place[letter].max()) + 1
        powers = np.cumprod(np.full(longest, _FIRST | np.uint64(1)))
        values = np.where(letter, _BYTE_VALUES[part[words[0]:stop]]
                          * powers[np.minimum(place, longest - 1)], np.uint64(0))
        hashes[low:high] = np.add.reduceat(values, words - words[0])
    return mixed(hashes), np.searchsorted(first, starts - base)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; with fewer words, of the whole
    sequence; of no words, nothing."""
    if not len(words):
        return words
    take = min(length, len(words))
    out = words[:len(words) - take + 1] + np.uint64(take)
    for k in range(1, take):
        out = out * _SECOND + words[k:len(words) - take + 1 + k]
    return mixed(out)
