"""Training sequences of documents that read alike.

Documents are tokenised and packed in shards. A shard has a BM25 inverted index
of its documents' tokens. A window starts with a document; the unused documents
nearest to it by BM25 follow, best first, and whole ones before the one that
has to be cut at the window's end. The cut document's rest starts the next
window, so windows are full; what is left at the end of a shard is cut into
lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.arrays import blocks

WINDOW = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"

#: How the vocabulary cuts text in lower case.
PART = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+")

#: Distinct words, and parts of them, whose ids a task remembers.
REMEMBERED = 600_000

#: Bytes of text in a shard.
SHARD_BYTES = 4_000_000

#: A token is kept in a dense row if more than one in this many of a shard's documents
#: has it. Such rows take at most 64 times the room of their entries.
DENSE = 16

#: BM25 constants.
K1, B = 1.2, 0.75


class PartIds(dict):
    """Token ids of parts of text as little-endian unsigned 32-bit numbers, each
    encoded when it is first met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.letters = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, part: str) -> bytes:
        letters = part
        if not (part.isascii() and part.isprintable()):  # others have stand-ins for their bytes
            (letters, _), = self.letters.pre_tokenize_str(part)
        found = self[part] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(letters))
        return found


class WordIds(dict):
    """Token ids of words, likewise.

    The vocabulary cuts a word into parts, runs of letters or of signs, and merges
    nothing across. Words with a control mark, or with a character that versions of
    Unicode may class differently, are left to the tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = regex.compile("|".join(
            regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.parts = PartIds(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if self.marks.search(word) or not word.isascii() and "Cn" in map(category, word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        else:
            letters = word if word.isascii() else normalize("NFC", word).replace("Σ", "σ")
            found = b"".join(map(self.parts.__getitem__, PART.findall(letters.lower())))
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        """The ids of a text; white space between its words has none."""
        for known in (self, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Neighbours:
    """BM25 inverted index of one shard's documents, given by the tokens of all and
    the number of each one's."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        total = len(sizes)
        keys = np.sort(tokens.astype(np.int64) * total + np.repeat(np.arange(total), sizes))
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        often = np.diff(first, append=len(keys))
        term, self.docs = np.divmod(keys[first], total)
        spread = np.bincount(term)  # documents with each token
        self.starts = np.concatenate(([0], np.cumsum(spread)))
        rare = np.log(1 + (total - spread + 0.5) / (spread + 0.5))
        length = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        self.weights = rare[term] * often * (K1 + 1) / (often + length[self.docs])
        # Tokens that many documents have are added up by a matrix product.
        often_met = spread > total / DENSE
        row = np.cumsum(often_met) - 1
        held = often_met[term]
        self.dense = np.zeros((int(often_met.sum()), total), np.float32)
        self.dense[row[term[held]], self.docs[held]] = self.weights[held]
        # The other query tokens of each document, all that another one has too.
        shared = np.flatnonzero((spread[term] > 1) & ~held)
        order = shared[np.argsort(self.docs[shared], kind="stable")]
        first = np.searchsorted(self.docs[order], np.arange(1, total))
        self.queries = np.split(term[order], first)

    def of(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a token with ``doc``, best first."""
        terms = self.queries[doc]
        lists = [slice(a, b) for a, b in zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist())]
        score = (self.dense[:, doc] > 0).astype(np.float32) @ self.dense
        if lists:
            score = score + np.bincount(np.concatenate([self.docs[s] for s in lists]),
                                        np.concatenate([self.weights[s] for s in lists]), len(unused))
        found = np.flatnonzero(unused & (score > 0))
        return found[np.argsort(-score[found], kind="stable")]


def packed(lengths: np.ndarray, index: Neighbours) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, sequence, offset`` that cover each
    document of ``lengths`` tokens once."""
    unused = np.ones(len(lengths), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence, offset, upcoming, rest = 0, 0, 0, None

    def put(doc: int, start: int) -> int | None:
        """Place what fits of a document; return where its rest starts."""
        nonlocal sequence, offset
        take = min(int(lengths[doc]) - start, WINDOW - offset)
        pieces.append((doc, start, take, sequence, offset))
        offset += take
        if offset == WINDOW:
            sequence, offset = sequence + 1, 0
        return start + take if start + take < lengths[doc] else None

    while True:
        if rest is None:
            while upcoming < len(lengths) and not unused[upcoming]:
                upcoming += 1
            if upcoming == len(lengths):
                break
            rest = (upcoming, 0)
            unused[upcoming] = False
        seed, start = rest
        after = put(seed, start)
        rest = None if after is None else (seed, after)
        if rest or not offset:
            continue
        cut = None
        near = index.of(seed, unused)
        least = np.minimum.accumulate(lengths[near][::-1])[::-1]  # of each one and those after it
        for doc, shortest in zip(near.tolist(), least.tolist()):
            if shortest > WINDOW - offset:
                cut = doc if cut is None else cut
                break
            if lengths[doc] <= WINDOW - offset:
                unused[doc] = False
                put(doc, 0)
                if not offset:
                    break
            elif cut is None:
                cut = doc
        if offset and cut is not None:
            unused[cut] = False
            rest = (cut, put(cut, 0))
    return _tail_cut(pieces, sequence, offset)


def _tail_cut(pieces: list[tuple[int, int, int, int, int]], last: int,
              total: int) -> list[tuple[int, int, int, int, int]]:
    """Cut the unfinished sequence ``last`` into powers of two, largest first."""
    done = [p for p in pieces if p[3] < last]
    open_pieces = pieces[len(done):]
    edges = np.cumsum([0] + [1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1])
    for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        for doc, start, length, _, offset in open_pieces:
            low, high = max(a, offset), min(b, offset + length)
            if low < high:
                done.append((doc, start + low - offset, high - low, last + k, low - a))
    return done


def sequences(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text; others are not read) into sequences of 2048
    tokens. Returns one row for each piece of a document: doc_id, start (its
    tokens before the piece), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset in the sequence.

    Each document ends with token 1; a null or empty text has this token only.
    Rows that repeat a doc_id are packed each. ``folder`` has the vocabulary
    (default: the folder in TOKENIZER_DIR). A shard is a run of rows of one
    partition, so nothing is shuffled and a lost task packs the same again.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # nothing here forms cycles, and searching all remembered words for them is slow
        encode, sequence = WordIds(path).of, TaskContext.get().partitionId() << 36
        for part in blocks(batches, "text", SHARD_BYTES):
            ids = [encode(text.as_py() or "") + end for text in part.column(1)]
            lengths = np.array([len(x) // 4 for x in ids])
            pieces = packed(lengths, Neighbours(np.frombuffer(b"".join(ids), "<u4"), lengths))
            doc, start, length, number, offset = np.array(pieces, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
                 pa.array(lengths[doc]), pa.array(sequence + number), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(number.max()) + 1
        gc.enable()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long")
