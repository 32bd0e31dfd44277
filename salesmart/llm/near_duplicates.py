"""Near-duplicate documents by MinHash.

A document is the set of its distinct runs of a few words (shingles). Two
documents are linked when the sets' intersection is at least ``percent``
per cent of their union; linked documents form groups, directly or through
others.

1. One pass over the texts takes 180 universal-hash minima of each set, and
   from them 36 band keys and a signature, one byte of each minimum. Documents
   with equal sets form a class, which takes part once, however many copies it has.
2. Classes that share a band key are candidates. Each is joined to the first
   one with its key, and what hangs together forms a cluster.
3. Signatures are compared within each cluster, which falls apart into smaller
   ones; most candidates end here, without their texts being read again.
4. The full sets of what is left are compared, and links become groups by
   large-star and small-star steps.

For both comparisons a cluster is dealt out in blocks of bounded size. A task takes
two blocks and returns for each document one link at most, so no pairs are listed.

Two documents of similarity 0.8 share no band key with a probability of less than
one in a million, and fail the comparison of signatures with a smaller one; more
similar documents are still safer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import blocks, mixed, shingle_hashes, word_hashes
from salesmart.llm.star_components import components
from salesmart.session import shared_dir

BANDS, ROWS = 36, 5

#: Documents of a block, and shingles that are counted at a time.
BLOCK, COLUMNS = 256, 8192

#: Words are separated by ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIERS = mixed(np.arange(BANDS * ROWS, dtype=np.uint64)) | np.uint64(1)
_BAND_NUMBERS = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(1000))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingle hashes."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 512):
        values = np.multiply.outer(_MULTIPLIERS, shingles[first:first + 512])
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = _BAND_NUMBERS.copy()
    for part in mixed(least).reshape(BANDS, ROWS).T:
        keys = mixed(keys ^ part)
    return keys


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_shingles, a digest of the
    shingle set, its band keys and its signature. Without words the set is empty,
    and the last three are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            hashes, first = word_hashes(part.column(1), SPACE)
            sizes, digests, keys, marks = [], [], [], []
            for k in range(part.num_rows):
                shingles = np.unique(shingle_hashes(hashes[first[k]:first[k + 1]], words))
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    keys.append(None)
                    marks.append(None)
                    continue
                least = minima(shingles)
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(band_keys(least).view(np.int64))
                marks.append(mixed(least).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "signature"])

    return docs.mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary")


def first_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is linked
    with, directly or through others."""
    np.fill_diagonal(near, True)
    least = np.arange(len(near))
    while True:
        now = np.where(near, least[None, :], len(near)).min(1)
        if (now == least).all():
            return least
        least = now


def alike(signatures: list[bytes], percent: int) -> np.ndarray:
    """For each signature, the first one that it is linked with. Signatures are linked
    unless sets of the wanted similarity would differ as much less than once in ten
    million times (six standard deviations)."""
    places = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1).T
    share = percent / 100
    enough = len(places) * share - 6 * np.sqrt(len(places) * share * (1 - share))
    equal = np.zeros((len(signatures), len(signatures)), np.uint8)
    for place in places:
        equal += place[:, None] == place[None, :]
    return first_linked(equal >= enough)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with, directly or through
    others."""
    shingles = np.concatenate(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, often = np.unique(shingles, return_inverse=True, return_counts=True)
    common = often[column] > 1
    order = np.argsort(column[common], kind="stable")
    column, owner = column[common][order], owner[common][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)  # without gaps
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        has[owner[part], column[part] - first] = 1
        both += has @ has.T
    return first_linked(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))


def links(clusters: DataFrame, values: DataFrame,
          first: Callable[[pa.ChunkedArray], np.ndarray]) -> DataFrame:
    """``a, b``: links that join what belongs together within each cluster (node,
    component). ``values`` has a doc_id and one more column, from which ``first``
    finds for each row the first one that it is linked with."""
    value = values.columns[1]

    def compare(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        least = first(members[value])
        moved = np.flatnonzero(least != np.arange(len(least)))
        nodes = members["node"].to_numpy()
        return pa.table({"a": nodes[least[moved]], "b": nodes[moved]})

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (clusters.join(sizes, "component").join(values, F.col("node") == F.col("doc_id"))
             .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "node", value))
    return dealt.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text; other columns are not
    read) and return one row for each row of it: doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether the row
    is the one to keep).

    A text of fewer words than a shingle is a single shingle. A null text, or
    one without words, has no shingles and stands alone. Rows that repeat a
    doc_id are judged each by its own text. A row without a doc_id is kept and has no group.
    An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seen = signatures(docs, words).checkpoint()
    full = seen.where("digest is not null and doc_id is not null")
    classes = full.groupBy("digest").agg(F.min("doc_id").alias("node"))
    posts = (full.join(classes, [full["digest"] == classes["digest"],
                                 full["doc_id"] == classes["node"]], "left_semi")
             .select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")))
    buckets = (posts.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
               .where("first < last").select("band", "first"))
    clusters = components(posts.join(buckets, "band").where("node != first").select("first", "node"))

    def by_shingles(texts: pa.ChunkedArray) -> np.ndarray:
        hashes, first = word_hashes(texts, SPACE)
        return similar([np.unique(shingle_hashes(hashes[a:b], words))
                        for a, b in zip(first[:-1], first[1:])], percent)

    verified = components(links(clusters, full.select("doc_id", "signature"),
                                lambda column: alike(column.to_pylist(), percent)))
    groups = components(links(verified, docs, by_shingles))

    named = (full.select("doc_id", "n_shingles", "digest").join(classes, "digest")
             .join(groups, "node", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    alone = (seen.where("digest is null or doc_id is null")
             .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return named.union(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
