"""Byte-pair encoding of texts, and their decoding.

A text is cut into pieces (words, numbers, signs, white space), and nothing is
merged across them. The symbols of a piece, at first its bytes, form a doubly
linked list. A queue holds the pairs that the vocabulary can merge, the earliest
rule first; an entry whose symbols have been merged otherwise since is skipped.
Long pieces thus take time in proportion to n log n. Texts repeat their pieces,
so a task remembers what it has encoded.

Decoding joins the strings of the vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.arrays import blocks

VOCABULARY = "byte_bpe_50k.json"

#: How the vocabulary cuts text.
PIECE = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct pieces whose ids a task remembers.
REMEMBERED = 600_000


def byte_letters() -> list[str]:
    """The letter by which the vocabulary writes each byte: itself where it can be
    seen, else the next one from 256 on."""
    seen = [chr(b).isprintable() and b != ord(" ") for b in range(256)]
    hidden = np.cumsum(~np.array(seen)) - 1
    return [chr(b) if seen[b] else chr(256 + int(hidden[b])) for b in range(256)]


class Vocabulary:
    """Tokens, merge rules and special tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, letters = content["model"]["vocab"], byte_letters()
        self.byte_ids = [ids[letter] for letter in letters]
        merges = content["model"]["merges"]
        #: Rank of the rule that merges two neighbouring tokens, and each rule's result.
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.results = [ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.strings = {k: bytes(map(byte_of.__getitem__, token)) for token, k in ids.items()}
        self.strings |= {k: token.encode() for token, k in self.special.items()}

    def merged(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        symbols: list[int | None] = [*map(self.byte_ids.__getitem__, piece), None]
        end, rank_of = len(piece), self.ranks.get  # the last symbol, None, merges with nothing
        before, after = list(range(-1, end)), list(range(1, end + 1))
        queue = [rank << 32 | left for left, rank in enumerate(map(rank_of, zip(symbols, symbols[1:])))
                 if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if rank_of((symbols[left], symbols[right])) != rank:
                continue
            token = symbols[left] = self.results[rank]
            symbols[right] = None
            after[left] = following = after[right]
            before[following] = left
            rank = rank_of((token, symbols[following]))
            if rank is not None:
                heappush(queue, rank << 32 | left)
            rank = rank_of((symbols[before[left]], token))
            if rank is not None:
                heappush(queue, rank << 32 | before[left])
        return [s for s in symbols if s is not None]


def as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Token ids of pieces as little-endian unsigned 32-bit numbers, each encoded
    when it is first met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.recent = vocabulary, ByteLevel(add_prefix_space=False)
        marks = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = as_bytes(self.vocabulary.merged(piece.encode()))
        return found

    def _plain(self, text: str) -> bytes:
        if not text.isascii() and "Cn" in map(category, set(text)):
            # Versions of Unicode class recent characters differently; the vocabulary's
            # own library decides about them.
            pieces = [text[a:b] for _, (a, b) in self.recent.pre_tokenize_str(text)]
        else:
            pieces = PIECE.findall(text)
        return b"".join(map(self.__getitem__, pieces))

    def ids(self, text: str) -> bytes:
        """The ids of a text. The name of a special token has that token's id."""
        if len(self) > REMEMBERED:
            self.clear()
        if self.marks is None or not self.marks.search(text):
            return self._plain(text)
        return b"".join(
            as_bytes([self.vocabulary.special[part]]) if k % 2 else self._plain(part)
            for k, part in enumerate(self.marks.split(text)))


def _path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text; other columns are not read):
    doc_id, n_tokens and ids (little-endian unsigned 32-bit), one row for each row.

    A null or empty text has no tokens. ``path`` is the vocabulary file (default:
    the byte-level one in the folder that TOKENIZER_DIR names).
    """
    path = _path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(path))
        for part in blocks(batches, "text"):
            ids = [encoder.ids(text.as_py() or "") for text in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary")


def decoded(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` (doc_id, n_tokens, ids, as ``encoded`` returns them) with their text.

    Ids that the vocabulary lacks are left out. Bytes that are no UTF-8, as at the
    ends of a cut list, become replacement characters. Null ids have a null text.
    """
    path = _path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = Vocabulary(path).strings
        for batch in batches:
            texts = [None if ids is None else
                     b"".join([strings.get(k, b"") for k in np.frombuffer(ids, "<u4").tolist()])
                     .decode("utf-8", "replace")
                     for ids in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids", "text"])

    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, text string")
