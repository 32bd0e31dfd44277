"""Tokens against the vocabulary's own library, clusters and codes against plain
versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm import bpe, centroid_clusters, jobs, vector_codes

VECTORS = "vec_id long, embedding array<double>, label string, distance int"  # distance clashes


def odd_texts() -> list[str | None]:
    draw = random.Random(4)
    texts = [None, "", " ", "a  b\n\n c’s É <|endoftext|> x<|endoftext|>y  ", "x" * 30000, " \t\n  ", "ab" * 9000,
             "it's we'll I'M ½² 日本語 🙂👍🏽", "\U0001346b's Ᲊ \U0001cc00x", "the the", "the the"]
    signs = [*" \n\t'.1aé語", " the", "'s", "<|endoftext|>", "\x00", "͸", "\U0001346b", " "]
    return texts + ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(400)]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rows = bpe.decoded(bpe.encoded(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert (r.n_tokens, r.text) == (len(ids), text)
    assert bpe.encoded(docs.limit(0)).isEmpty()


def test_cut_token_lists_decode_as_in_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    ids = library.encode("日本語 🙂 é", add_special_tokens=False).ids
    cuts = [ids[a:b] for a in range(len(ids)) for b in range(a, len(ids) + 1)]
    rows = [(k, len(c), bytearray(np.array([*c, 10 ** 6], "<u4").tobytes())) for k, c in enumerate(cuts)]
    got = bpe.decoded(spark.createDataFrame([*rows, (-1, 0, None)], "doc_id long, n_tokens long, ids binary"))
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts.pop(-1) is None
    assert texts == {k: library.decode(c, skip_special_tokens=False) for k, c in enumerate(cuts)}


def vectors(width: int, number: int) -> list[tuple]:
    """Clumps of vectors with copies and near ties, and some that take no part."""
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(12, width))
    rows = [(int(k), (np.round(centres[k % 12] * 8 + draw.normal(size=width) * (k % 3)) / 64).tolist(),
             [None, "a", "b"][k % 3], 1) for k in draw.permutation(number)]
    rows += [(number + k, [0.25] * width, "c", 1) for k in range(number // 3)]
    rows += [(-1, None, "a", 1), (-2, [float("nan")] * width, "a", 1), (-3, [None] * width, None, 1),
             (-4, [float("inf")] + [0.0] * (width - 1), "a", 1), (-5, [0.5], "a", 1), (-6, [], "a", 1),
             (-7, [1e30] * width, "a", 1)]
    return rows


def plain_lloyd(points: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    for k in range(rounds + 1):
        far = ((points[:, None] - centroids[None]) ** 2).sum(2)
        nearest = far.argmin(1)
        if k < rounds:
            for c in set(nearest.tolist()):
                own = points[nearest == c]
                centroids[c] = own.sum(0) // len(own)
    return nearest, far.min(1), centroids


def fine(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    kept = sorted((r for r in rows if r[0] >= 0), key=lambda r: r[0])
    return [r[0] for r in kept], np.floor(1024 * np.array([r[1] for r in kept])).astype(int)


def test_clusters_equal_a_plain_version(spark, monkeypatch):
    rows = vectors(64, 500)
    table = spark.createDataFrame(rows, VECTORS)
    ids, points = fine(rows)
    first = sorted(range(len(ids)), key=lambda k: sha256(f"3:{ids[k]}".encode()).hexdigest())[:8]
    cluster, far, centroids = plain_lloyd(points, points[first].copy(), 10)
    monkeypatch.setattr(jobs, "table", lambda *_: table)
    got = {r.vec_id: r for r in jobs.vector_clusters(spark, "").collect()}
    assert sorted(got) == ids
    for k, vec_id in enumerate(ids):
        own = cluster[k]
        assert tuple(got[vec_id])[1:] == (
            own, far[k], far[cluster == own].sum(), far.sum(),
            sha256(",".join(map(str, centroids[own])).encode()).hexdigest())


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame(vectors(64, 3), VECTORS)
    found = centroid_clusters.clusters(table)
    assert len(found.centroids) == 4 and found.inertia == [0] * 4 and found.members.count() == 4
    assert len(vector_codes.codes(table).codebooks[0]) == 4
    for part in (table.limit(0), table.where("vec_id < 0 and vec_id > -5")):
        found = centroid_clusters.clusters(part)
        assert found.centroids == found.inertia == [] and found.members.isEmpty()
        assert vector_codes.codes(part).members.isEmpty()


def test_codes_equal_a_plain_version(spark, monkeypatch):
    rows = vectors(16, 2500)
    table = spark.createDataFrame(rows, VECTORS).coalesce(2)
    ids, points = fine(rows)
    labels = {r[0]: r[2] for r in rows}
    code, error, numbers = [], 0, []
    for part in np.split(points, 4, axis=1):
        entry, far, book = plain_lloyd(part, part[:256].copy(), 4)
        code.append(entry)
        error = error + far
        numbers += book.ravel().tolist()
    by_label = {}
    for vec_id, far in zip(ids, error):
        by_label[labels[vec_id]] = by_label.get(labels[vec_id], 0) + far
    monkeypatch.setattr(jobs, "table", lambda *_: table)
    got = {r.vec_id: r for r in jobs.compressed_vectors(spark, "").collect()}
    assert sorted(got) == ids
    digest = sha256(",".join(map(str, numbers)).encode()).hexdigest()
    for k, vec_id in enumerate(ids):
        assert tuple(got[vec_id])[1:] == (
            "".join(f"{c[k]:02x}" for c in code), error[k], by_label[labels[vec_id]], digest)


def test_trees_assign_whole_runs():
    draw = np.random.default_rng(3)
    centres = draw.integers(-9000, 9000, (20, 6))
    points = np.repeat(centres, 100, axis=0) + draw.integers(-20, 20, (2000, 6))
    tree = vector_codes.cover_tree(points)
    runs, entry = vector_codes.assigned(points, tree, centres)
    assert len(runs) < 60
    places = tree[0][vector_codes._numbers(runs)]
    assert sorted(places) == list(range(2000))
    want = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    assert (np.repeat(entry, runs[:, 1] - runs[:, 0]) == want[places]).all()
