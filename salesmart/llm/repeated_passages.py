"""Passages that documents share, found by content-defined chunking.

A gear rolling hash over the last 16 bytes gives each gap between words a
value. Where text has no white space, as in Chinese or Thai, short groups of
characters stand for words. The text is cut where a gap's value is the least
among its neighbours, so the cuts depend on the words around them only: what is
inserted elsewhere doesn't shift them, and a shared passage has the same chunks
wherever it stands.

Short phrases recur in ordinary text, so single chunks say little. Runs of chunks
are compared, by digest: from each chunk on, and back from each chunk, the shortest
run that has enough words. Together these runs cover a shared passage to its last
whole chunk. A run that an earlier document has too stays there and is cut out of
the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.arrays import blocks, mixed, text_bytes

#: Gaps on either side that a cut is compared with; chunks have 7 words on average.
REACH = 3

#: Words of a run of chunks. The chunks at both ends of a passage hold words from
#: outside, so that a passage of over 50 words has whole chunks of this many words.
LEAST_WORDS = 20

#: Bytes without white space from which on text is divided between characters, into
#: groups of 3 on average.
LONGEST_WORD = 30

_GEAR = mixed(np.arange(256, dtype=np.uint64) + np.uint64(77))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2 ** 64))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """For each byte, a hash of the 16 bytes that end with it."""
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8):
        older = rolling[:-width] << np.uint64(width)
        rolling = np.concatenate((rolling[:width], rolling[width:] + older))
    return rolling


def least_nearby(values: np.ndarray, reach: int) -> np.ndarray:
    """Whether each value is the least among ``reach`` neighbours on either side."""
    least = np.ones(len(values), bool)
    for k in range(1, reach + 1):
        least[k:] &= values[k:] <= values[:-k]
        least[:-k] &= values[:-k] <= values[k:]
    return least


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of one text (UTF-8 bytes) begin, or what stands for them."""
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    sizes = np.diff(np.flatnonzero(np.append(space, True)), prepend=-1)  # with the space after
    if sizes.max() <= LONGEST_WORD:
        return starts
    inside = np.repeat(sizes > LONGEST_WORD, sizes)[:len(data)] & ~space & ((data & 0xC0) != 0x80)
    gaps = np.flatnonzero(inside[1:]) + 1
    return np.union1d(starts, gaps[least_nearby(mixed(~rolling_hash(data)[gaps - 1]), 1)])


def chunk_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the chunks of one text begin, the first at 0."""
    values = mixed(rolling_hash(data)[starts - 1])
    return np.concatenate(([0], starts[least_nearby(values, REACH)]))


def digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit digests of the chunks."""
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _ODD))
    return mixed(np.add.reduceat(_GEAR[data] * powers[place], starts))


def _each(column: pa.Array) -> Iterator[np.ndarray]:
    data, starts = text_bytes(column)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield data[a:b]


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of one text: first chunk, the one after the last, and digest."""
    words = word_starts(data) if len(data) else np.zeros(0, np.int64)
    if len(words) + 1 < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = chunk_starts(data, words)
    before = np.append(np.searchsorted(words, starts), len(words)) + 1  # words before each edge
    before[0] = 0
    onward = np.searchsorted(before, before + LEAST_WORDS)
    back = np.searchsorted(before, before - LEAST_WORDS, side="right") - 1
    edges = np.arange(len(before))
    ahead = onward < len(before)
    other = (back >= 0) & (onward[back] != edges)  # the rest are the same runs
    first = np.concatenate((edges[ahead], back[other]))
    end = np.concatenate((onward[ahead], edges[other]))
    powers = np.cumprod(np.full(len(starts), _ODD))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digests(data, starts) * powers)))
    shifts = np.cumprod(np.full(len(starts), _INVERSE))
    return first, end, mixed((sums[end] - sums[first]) * shifts[first])


def all_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, first, end`` (chunk numbers in the text) and ``digest`` for all runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            found = [runs(data) for data in _each(part.column(1))]
            sizes = [len(first) for first, _, _ in found]
            first, end, digest = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                 pa.array(first, pa.int32()), pa.array(end, pa.int32()), pa.array(digest.view(np.int64))],
                ["doc_id", "first", "end", "digest"])

    return docs.mapInArrow(run, "doc_id long, first int, end int, digest long")


def covered(data: np.ndarray, repeated: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Byte spans that ``repeated`` runs cover."""
    edges = np.append(chunk_starts(data, word_starts(data)), len(data))
    depth = np.zeros(len(edges), np.int64)
    np.add.at(depth, [run["first"] for run in repeated], 1)
    np.add.at(depth, [run["end"] for run in repeated], -1)
    turns = np.diff((depth.cumsum() > 0).astype(np.int8), prepend=0)
    return list(zip(edges[turns == 1].tolist(), edges[turns == -1].tolist()))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with each text less the passages that
    a document with a smaller doc_id has too, and two more columns: n_removed
    (characters) and spans, where they stood in the original text (start and end in
    characters).

    A passage counts from about 50 words on, or 150 characters without white space;
    shorter ones go where at least 20 words fill whole chunks. One earlier document has
    to hold all of these words in a row. Repetition inside one document is left alone. A
    null text stays null, an empty one empty, and a row without a doc_id as it is.
    Columns with the new names are replaced.
    """
    docs = docs.drop("n_removed", "spans")
    own = F.col("doc_id").cast("long")
    found = all_runs(docs.where("doc_id is not null and text is not null")
                     .select(own.alias("doc_id"), "text"))
    shared = (found.groupBy("digest").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
              .where("earliest < latest").select("digest", "earliest"))
    later = (found.join(shared, "digest").where("doc_id > earliest")
             .groupBy(F.col("doc_id").alias("repeated in"))
             .agg(F.collect_set(F.struct("first", "end")).alias("repeated runs")))
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            texts, removed, places = [], [], []
            for text, data, repeated in zip(part.column(place), _each(part.column(place)),
                                            part.columns[-1].to_pylist()):
                cut = covered(data, repeated) if repeated else []
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80))) if cut else []
                edges = [0, *(x for span in cut for x in span), len(data)]
                texts.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                             .decode() if cut else text.as_py())
                places.append([{"start": int(letters[a]), "end": int(letters[b])} for a, b in cut])
                removed.append(sum(s["end"] - s["start"] for s in places[-1]))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            columns = part.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, pa.int64()), pa.array(places, pa.list_(span))],
                [*part.schema.names[:-1], "n_removed", "spans"])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(
        "n_removed long, spans array<struct<start: long, end: long>>")])
    return (docs.join(later, own == later["repeated in"], "left").drop("repeated in")
            .mapInArrow(run, schema))
