"""Language identification with unigram pieces, all segmentations summed.

Each language has a probability for every piece of a fixed public
vocabulary. A word's likelihood is the sum over all ways to cut it into
pieces, found by the forward algorithm. It gives the word's share for each
language; a text belongs to the language with the largest mean share, so that
a mixed text gets the language of most of its words. The probabilities are learned by expectation maximisation from the
words of labelled texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.arrays import blocks
from salesmart.llm.fitting import first_of_each, fitted
from salesmart.llm.words import WordValues

#: Runs of letters; a longer run counts in parts of this length.
LETTERS = regex.compile(r"\p{L}{1,64}")

UNKNOWN = "und"

#: Longest piece in characters, with the mark that begins a word.
LONGEST = 8
START = "▁"
VOCABULARY = "piece_bpe_32k.model"

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Each character is weighted up by this factor, so that products over long
#: words stay within the range of doubles.
_LIFT = np.exp(4.0)


def vocabulary(folder: str | None = None) -> list[str]:
    """Lower-case pieces of letters of the public vocabulary in ``folder``
    (default: the folder in TOKENIZER_DIR)."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = (model.id_to_piece(k).lower() for k in range(model.get_piece_size()))
    return sorted({p for p in pieces
                   if 0 < len(p) <= LONGEST and p.removeprefix(START).isalpha() or p == START})


def _hashed(piece: str) -> int:
    return sum(ord(c) * int(_BASE) ** k for k, c in enumerate(reversed(piece))) % 2 ** 64


class Cuts:
    """All pieces within a list of words, by their last character.

    ``steps`` has for each position the number of words that reach it and, for
    each piece length, the place of the piece in ``keys``, or one past the end.
    The words are taken by falling length, so each position's words come first.
    """

    def __init__(self, words: list[str], keys: np.ndarray):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        flat = np.frombuffer("".join(START + words[k] for k in self.order).encode("utf-32-le"),
                             np.uint32)
        begins = np.cumsum(self.lengths) - self.lengths
        powers = _BASE ** np.arange(LONGEST, dtype=np.uint64)
        codes, self.steps = [], []
        for j in range(int(self.lengths[0])):
            n = int(np.searchsorted(-self.lengths, -j, side="left"))  # longer than j
            codes.append(flat[begins[:n] + j].astype(np.uint64))
            value, places = np.zeros(n, np.uint64), []
            for k in range(min(LONGEST, j + 1)):
                value = value + codes[j - k][:n] * powers[k]
                at = np.searchsorted(keys, value)
                at[at == len(keys)] = 0
                places.append(np.where(keys[at] == value, at, len(keys)))
            self.steps.append((n, places))


@dataclass
class PieceModel:
    """Languages, sorted piece hashes, and probabilities by piece (and a last
    row for what is not in the vocabulary) and language."""

    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray
    sizes: np.ndarray

    def weights(self) -> np.ndarray:
        return self.chances * (_LIFT ** self.sizes)[:, None]

    def forward(self, cuts: Cuts, weights: np.ndarray) -> list[np.ndarray]:
        """For each position, the sum over all segmentations up to it."""
        sums = [np.ones((len(cuts.lengths), len(self.languages)))]
        for j, (n, places) in enumerate(cuts.steps):
            now = np.zeros((n, len(self.languages)))
            for k, at in enumerate(places):
                part = sums[j - k][:n] * weights[at]
                if k:  # only single characters may be outside the vocabulary
                    part[at == len(self.keys)] = 0
                now += part
            sums.append(now)
        return sums

    def ends(self, cuts: Cuts, sums: list[np.ndarray]) -> np.ndarray:
        out = np.empty((len(cuts.lengths), len(self.languages)))
        for j, (n, _) in enumerate(cuts.steps):
            after = cuts.steps[j + 1][0] if j + 1 < len(cuts.steps) else 0
            out[after:n] = sums[j + 1][after:n]
        return out

    def shares(self, words: list[str]) -> np.ndarray:
        """One row for each word, one column for each language: its share in the
        word's likelihood."""
        if not words:
            return np.zeros((0, len(self.languages)))
        cuts = Cuts(words, self.keys)
        found = self.ends(cuts, self.forward(cuts, self.weights()))
        out = np.empty_like(found)
        out[cuts.order] = found / found.sum(1, keepdims=True)
        return out


def learned(words: list[str], counts: np.ndarray, languages: list[str], pieces: list[str],
            rounds: int = 5) -> PieceModel:
    """Fit piece probabilities to ``counts`` (by word and language)."""
    keys = np.array([_hashed(p) for p in pieces], np.uint64)
    order = np.argsort(keys)
    sizes = np.append(np.array([len(p) for p in pieces])[order], 1)
    model = PieceModel(languages, keys[order],
                       np.full((len(pieces) + 1, len(languages)), 1 / len(pieces)), sizes)
    cuts = Cuts(words, model.keys)
    counts = counts[cuts.order]
    for _ in range(rounds):
        weights = model.weights()
        sums = model.forward(cuts, weights)
        total = model.ends(cuts, sums)
        seen = np.full(model.chances.shape, 0.05)
        back = [np.zeros_like(x) for x in sums]
        for j in range(len(cuts.steps) - 1, -1, -1):
            n, places = cuts.steps[j]
            after = cuts.steps[j + 1][0] if j + 1 < len(cuts.steps) else 0
            back[j + 1][after:n] = 1
            for k, at in enumerate(places):
                part = weights[at] * back[j + 1][:n]
                if k:
                    part[at == len(model.keys)] = 0
                back[j - k][:n] += part
                share = counts[:n] * sums[j - k][:n] * part / total[:n]
                for x in range(len(languages)):
                    seen[:, x] += np.bincount(at, share[:, x], len(seen))
        seen[-1] = seen[:-1].sum(0) * 1e-6  # the same for each language
        model.chances = seen / seen.sum(0)
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` over the texts of ``docs`` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            found: dict[str, Counter] = {}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found.setdefault(lang, Counter()).update(LETTERS.findall((text or "").lower()))
            for lang, own in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.string()),
                     pa.array(own.values(), pa.int64())], ["lang", "word", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """``most`` rows of ``counts`` (lang, word, n): the most frequent words of each
    language, as many of one as of another as far as it has them."""
    return (first_of_each(counts, "lang", "word", most, F.desc("n"))
            .orderBy("place", "lang").limit(most).drop("place"))


def fit(labelled: DataFrame, sample: int = 1500, distinct: int = 150_000,
        folder: str | None = None) -> PieceModel | None:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or lang
    are passed over, and without any others there is no model (None).

    Of each language, ``sample`` texts are read, chosen by a hash of their id,
    and of their words the most frequent ones of each language, ``distinct`` in all.
    """
    known = labelled.where("text is not null and lang is not null")
    chosen = (first_of_each(known.select("doc_id", "lang"), "lang", "doc_id", sample)
              .select("doc_id").distinct())
    rows = frequent_words(word_counts(known.join(chosen, "doc_id", "left_semi")), distinct)
    pieces = vocabulary(folder)

    def learn(rows: pd.DataFrame) -> dict:
        table = rows.pivot_table(index="word", columns="lang", values="n", fill_value=0)
        return vars(learned(list(table.index), table.to_numpy(float), list(table.columns), pieces))

    model = fitted(rows, learn)
    return PieceModel(**model) if model else None


def identify(docs: DataFrame, model: PieceModel | None,
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row for each row of ``docs`` (text): its columns ``keep``, lang_pred and
    score, the mean share of the language in its words.

    Whole texts count. A text that is null or has no letter, or any text
    without a model, is ``und`` with score 0. Equal shares go to the language that
    comes first by name. Kept columns with the new names are replaced.
    """
    kept = docs.select(*[c for c in keep if c not in ("lang_pred", "score")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(model.shares) if model else None
        for part in blocks(batches, "text read"):
            names, scores = [], []
            words = [LETTERS.findall((text or "").lower()) for text in part.column(0).to_pylist()]
            for shares in values.of(words) if values else [()] * len(words):
                if not len(shares):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                share = shares.mean(0)
                names.append(model.languages[int(share.argmax())])
                scores.append(float(share.max()))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*part.schema.names[1:], "lang_pred", "score"])

    schema = StructType([*kept.schema.fields, *StructType.fromDDL("lang_pred string, score double")])
    return docs.select(F.col("text").alias("text read"), *kept.columns).mapInArrow(run, schema)
