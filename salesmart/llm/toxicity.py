"""Toxicity from bags of subword vectors.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt or inflected word that was never seen shares most of them. The
vectors of a passage are averaged and go through a linear softmax; a text
is as toxic as its most toxic passage. Vectors and softmax are trained
together, with labels for whole texts only: a text's loss falls on the
passage that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import blocks, mixed
from salesmart.llm.fitting import first_of_each, fitted
from salesmart.llm.words import WordValues

WORD = re.compile(r"\w{1,64}")

#: Words of a passage; passages begin at each half of this length.
PASSAGE = 32

#: Hashed n-grams, their lengths, and the length of their vectors.
BUCKETS, GRAMS, WIDTH = 1 << 18, (3, 4, 5), 8


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words and the number of the word that each
    belongs to, in word order for each length. A word has its end marks; it
    counts as a whole too."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    flat = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"),
                         np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    values, found, owners = mixed(flat), [], []
    for n in range(2, max(GRAMS) + 1):
        if len(flat) < n:
            break
        values = mixed(values[:-1] * np.uint64(3) + flat[n - 1:])
        if n in GRAMS:
            inside = np.arange(n, len(flat) + 1) <= ends[owner[:len(values)]]
            found.append(values[inside])
            owners.append(owner[:len(values)][inside])
    whole = np.add.reduceat(mixed(flat + (np.arange(len(flat)) - np.repeat(ends - lengths, lengths))
                                  .astype(np.uint64) * np.uint64(0x1F123BB5)), ends - lengths)
    found.append(whole)
    owners.append(np.arange(len(words)))
    return ((np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32),
            np.concatenate(owners).astype(np.int32))


def passages(n: int) -> np.ndarray:
    """First word of each passage of a text of ``n`` words; the last passage
    ends with the text."""
    if n <= PASSAGE:
        return np.zeros(1, np.int64)
    return np.append(np.arange(0, n - PASSAGE, PASSAGE // 2), n - PASSAGE)


def _passage_means(values: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=float)))
    first = passages(len(values))
    last = np.minimum(first + PASSAGE, len(values))
    return (sums[last] - sums[first]) / max(1, min(PASSAGE, len(values)))


@dataclass
class ToxicityModel:
    """N-gram vectors, and weights and bias of the softmax over (clean, toxic)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self, words: list[str]) -> np.ndarray:
        """A word's share in the difference of the two classes."""
        if not words:
            return np.zeros(0)
        grams, owner = subwords(words)
        each = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])  # of each n-gram
        return np.bincount(owner, each[grams], len(words)) / np.bincount(owner, None, len(words))

    def score(self, margins: np.ndarray) -> float:
        """Probability of class toxic for a text, by its words' margins."""
        top = _passage_means(margins).max() if len(margins) else 0.0
        return float(1 / (1 + np.exp(-np.clip(top + self.bias[1] - self.bias[0], -50, 50))))


def trained(texts: list[str], labels: np.ndarray, rounds: int = 120, rate: float = 1.0,
            seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by gradient descent with momentum.

    A step's length is set for all vectors at once. An n-gram therefore moves
    as far as the texts agree on it, and words of single texts hardly move.
    """
    places: dict[str, int] = {}
    parts: list[np.ndarray] = []
    starts, docs = [0], []
    for k, text in enumerate(texts):
        ids = np.fromiter((places.setdefault(w, len(places)) for w in WORD.findall(text.lower())),
                          np.int32)
        if len(ids):
            parts += [ids[first:first + PASSAGE] for first in passages(len(ids))]
            starts.append(len(parts))
            docs.append(k)
    y = labels[docs].astype(float)
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    sizes, word_of = np.array([len(p) for p in parts]), np.concatenate(parts)
    begins = np.cumsum(sizes) - sizes
    grams, gram_word = subwords(list(places))
    per_word = np.bincount(gram_word, None, len(places))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, WIDTH))
    weights = rng.normal(0, 10, (WIDTH, 2))
    bias = np.zeros(2)
    speeds = [np.zeros_like(vectors), np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(rounds):
        axis = weights[:, 1] - weights[:, 0]
        side = np.bincount(gram_word, (vectors @ axis)[grams], len(places)) / per_word
        means = np.add.reduceat(side[word_of], begins) / sizes
        top = np.array([a + int(means[a:b].argmax()) for a, b in zip(starts[:-1], starts[1:])])
        chance = 1 / (1 + np.exp(-np.clip(means[top] + bias[1] - bias[0], -50, 50)))
        loss = (chance - y) * share
        inside = np.concatenate([parts[p] for p in top])
        pull = np.bincount(inside, np.repeat(loss / sizes[top], sizes[top]), len(places))
        by_gram = np.bincount(grams, (pull / per_word)[gram_word], BUCKETS)
        turn = by_gram @ vectors
        for x, speed, step, length in (
                (vectors, speeds[0], by_gram[:, None] * axis[None, :], rate),
                (weights, speeds[1], np.stack((-turn, turn), 1), rate),
                (bias, speeds[2], np.array([-loss.sum(), loss.sum()]), rate / 10)):
            speed *= 0.8
            speed += step
            x -= length * min(1.0, abs(loss).sum() * 4) * speed / (abs(speed).max() + 1e-12)
    return ToxicityModel(vectors, weights, bias)


def fit(labelled: DataFrame, sample: int = 1500, longest: int = 50_000) -> ToxicityModel | None:
    """Learn from ``labelled`` (doc_id, text, toxic 0 or 1); rows without text
    or label are passed over. ``sample`` toxic texts and twice as many clean
    ones are read, chosen by a hash of their id, none of more than ``longest``
    characters. With one class only there is no model (None)."""
    known = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)
                           & (F.length("text") <= longest))
    chosen = (first_of_each(known.select("doc_id", "toxic"), "toxic", "doc_id",
                            sample * (2 - F.col("toxic"))).select("doc_id").distinct())

    def learn(rows: pd.DataFrame) -> dict | None:
        rows = rows.sort_values(["doc_id", "toxic", "text"])
        if rows["toxic"].nunique() < 2:
            return None
        return vars(trained(list(rows["text"]), rows["toxic"].to_numpy()))

    model = fitted(known.join(chosen, "doc_id", "left_semi").select("doc_id", "text", "toxic"), learn)
    return ToxicityModel(**model) if model else None


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text; others are not read):
    doc_id and score, from 0 to 1. All passages of a text count. A text that is
    null or has no word gets the score of the bias alone; without a model each
    text has score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(model.margins) if model else None
        for part in blocks(batches, "text"):
            words = [WORD.findall((text or "").lower()) for text in part.column(1).to_pylist()]
            scores = [model.score(x) for x in values.of(words)] if values else [0.0] * len(words)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
