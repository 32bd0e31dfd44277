"""Short codes for vectors: each of a few parts becomes the number of the nearest
entry in that part's codebook.

Codebooks are learned by Lloyd's rounds over cover trees. A block of vectors has one
tree for each part. A node covers a run of the block's vectors in the tree's order:
all lie within its radius of its centre. When the entry nearest to the centre is
nearer than the second nearest by more than twice the radius, the triangle inequality
gives the whole run to it, and the sum of the run is a difference of two cumulative
sums. Otherwise the node's children are looked at, down to single comparisons.

Trees are built once and stored. A round returns one row of sums for each block, part
and entry; Spark adds them up, so the session's driver sees the codebooks only.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.whole_vectors import as_list, measurable, on_grid
from salesmart.session import shared_dir

#: Vectors of a tree, and those of a node that is not split further.
BLOCK, LEAF = 2048, 8

#: Order of the vectors; for each node its centre, radius, run and children.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Codes:
    """``members`` has the columns kept, code (a byte for each part) and error (the
    squared distance to the decoded vector); ``codebooks`` lists each part's entries."""

    members: DataFrame
    codebooks: list[list[list[int]]]


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``points`` from all ``others``."""
    if not len(points) or not len(others):
        return np.zeros((len(points), len(others)), np.int64)
    widest = int(max(abs(points).max(), abs(others).max()))
    if 4 * points.shape[1] * widest ** 2 < 2 ** 53:  # floating point is exact, and faster
        points, others = points.astype(float), others.astype(float)
    return ((points ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * (points @ others.T)).astype(np.int64)


def cover_tree(points: np.ndarray) -> Tree:
    """A cover tree over whole-number points, top down.

    The children of a node cover it within the largest power of two below its radius,
    and their centres lie further than that from each other. The first child has the
    node's own centre.
    """
    order = np.arange(len(points))
    runs, children, radii = [(0, len(points))], [], []
    for first, end in runs:  # grows below
        members = order[first:end].copy()
        radius = float(np.sqrt(((points[members] - points[members[0]]) ** 2).sum(1).max()))
        radii.append(radius)
        children.append((len(runs), len(runs)))
        if end - first <= LEAF or not radius:
            continue
        reach = 4 ** (np.ceil(np.log2(radius)) - 1)  # squared
        while len(members):
            near = ((points[members] - points[members[0]]) ** 2).sum(1) <= reach
            covered = members[near]
            order[first:first + len(covered)] = covered
            runs.append((first, first + len(covered)))
            first, members = first + len(covered), members[~near]
        children[-1] = (children[-1][0], len(runs))
    runs = np.array(runs)
    return order, order[runs[:, 0]], np.array(radii), runs, np.array(children)


def _numbers(spans: np.ndarray) -> np.ndarray:
    """All whole numbers of half-open spans."""
    sizes = spans[:, 1] - spans[:, 0]
    return np.arange(sizes.sum()) + np.repeat(spans[:, 0] - np.cumsum(sizes) + sizes, sizes)


def assigned(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of the tree's order that share their nearest entry, and that entry, the
    first of equally near ones. Together the runs hold every point once."""
    order, centres, radii, runs, children = tree
    found, nodes = [], np.arange(1)
    while len(nodes):
        far = squared(points[centres[nodes]], entries)
        nearest = far.argmin(1)
        two = np.sqrt(np.partition(far, min(1, len(entries) - 1), axis=1)[:, :2])
        gap = two[:, -1] - two[:, 0] if len(entries) > 1 else np.full(len(nodes), np.inf)
        sure = (radii[nodes] == 0) | (gap > 2 * radii[nodes] * (1 + 1e-9) + 1e-6)
        found.append((runs[nodes[sure]], nearest[sure]))
        nodes = nodes[~sure]
        last = children[nodes, 0] == children[nodes, 1]
        single = _numbers(runs[nodes[last]])
        found.append((np.stack((single, single + 1), 1),
                      squared(points[order[single]], entries).argmin(1)))
        nodes = _numbers(children[nodes[~last]])
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def planted(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of vectors with their trees. The other columns are kept as lists."""
    kept = [(name, kind) for name, kind in vectors.dtypes if name != "embedding"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                block = batch.slice(first, BLOCK)
                pieces = np.split(on_grid(block.column(len(kept)), width), parts, axis=1)
                trees = pickle.dumps([(points, cover_tree(points)) for points in pieces])
                yield pa.RecordBatch.from_arrays(
                    [*[as_list(block.column(k)) for k in range(len(kept))], pa.array([trees], pa.binary())],
                    [*[name for name, _ in kept], "trees"])

    columns = [f"`{name}` array<{kind}>" for name, kind in kept]
    return vectors.select(*[name for name, _ in kept], "embedding").mapInArrow(
        run, ", ".join([*columns, "trees binary"]))


def _sums(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """part, entry, n and sums of the vectors' parts for each entry in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees in batch.column(0):
                for part, (points, tree) in enumerate(pickle.loads(trees.as_py())):
                    runs, entry = assigned(points, tree, codebooks[part])
                    before = np.concatenate((np.zeros_like(points[:1]), points[tree[0]].cumsum(0)))
                    total = np.zeros_like(codebooks[part])
                    np.add.at(total, entry, before[runs[:, 1]] - before[runs[:, 0]])
                    number = np.zeros(len(total), np.int64)
                    np.add.at(number, entry, runs[:, 1] - runs[:, 0])
                    used = np.flatnonzero(number)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), part), pa.int32()), pa.array(used, pa.int32()),
                         pa.array(number[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                        ["part", "entry", "n", "sums"])

    sums = F.array(*[F.sum(F.col("sums")[k]) for k in range(codebooks.shape[2])])
    return (blocks.select("trees").mapInArrow(run, "part int, entry int, n long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), sums.alias("sums")))


def codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codes:
    """Learn codebooks for ``vectors`` (vec_id, embedding; other columns are carried
    along) and encode every vector.

    Components are rounded down to multiples of 1/1024 and counted in these steps, and
    vectors are cut into ``parts`` equal parts. A codebook of at most 256 ``entries``
    starts with that part of the vectors with the smallest vec_ids. A round assigns each
    part to the nearest entry, the first of equally near ones, and moves every entry to
    the mean of its parts, rounded down; one without parts stays. At the end parts are
    assigned once more.

    Vectors that are null or hold a null, a value that is not finite, or one too large
    to measure are left out, as are those of another length than most (of the lengths
    that can be cut into equal parts). Rows that repeat a vec_id count each. With fewer
    vectors than ``entries`` the codebooks are shorter; without any they are empty.
    """
    shared_dir(vectors.sparkSession)
    size = F.size("embedding")
    widths = (vectors.where((size > 0) & (size % parts == 0)).groupBy(size.alias("width")).count()
              .orderBy(F.desc("count"), "width").limit(1).collect())
    width = widths[0]["width"] if widths else parts
    vectors = measurable(vectors, width)
    drawn = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select(
        "embedding").toArrow()
    codebooks = on_grid(drawn["embedding"], width).reshape(-1, parts, width // parts).swapaxes(0, 1).copy()
    blocks = planted(vectors, parts, width).checkpoint()
    for _ in range(rounds if codebooks.size else 0):
        for part, entry, n, sums in _sums(blocks, codebooks).collect():
            codebooks[part, entry] = [value // n for value in sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                kept = [column[row].values for column in batch.columns[:-1]]
                code, error = np.zeros((len(kept[0]), parts), np.uint8), np.zeros(len(kept[0]), np.int64)
                for part, (points, tree) in enumerate(pickle.loads(batch.columns[-1][row].as_py())):
                    runs, entry = assigned(points, tree, codebooks[part])
                    places = tree[0][_numbers(runs)]
                    code[places, part] = np.repeat(entry, runs[:, 1] - runs[:, 0])
                    error += ((points - codebooks[part][code[:, part]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                    [*batch.schema.names[:-1], "code", "error"])

    columns = [f"`{name}` {kind}" for name, kind in vectors.dtypes if name != "embedding"]
    return Codes(blocks.mapInArrow(run, ", ".join([*columns, "code binary", "error long"])),
                 codebooks.tolist())
