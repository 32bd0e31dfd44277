"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots. Each vector is described by the order in which
the pivots lie near it, and is posted in the lists of its nearest ones. A query
visits the lists of its own nearest pivots, ranks what is posted there by the
footrule distance of the two orders (the sum of the differences in place), and
compares the best with the original vectors.

Lists and queries are dealt out in blocks of bounded size, so a list with a
large share of all vectors is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import shared_dir

#: Pivots at most; lists that a vector is posted in, and that a query visits.
PIVOTS, POSTED, VISITED = 128, 2, 48

#: Vectors of a block that are compared with a query after ranking.
RERANKED = 64

#: Vectors and queries of a block.
BLOCK, QUERIES = 8192, 1024


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows whose vector has a direction."""
    fine = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
            & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists("embedding", lambda x: x != 0))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(fine)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Of length 1; the largest component goes first to avoid overflow."""
    vectors = vectors / abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the place of every pivot in the order of nearness."""
    order = np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return out


def _posted(vectors: DataFrame, pivots: np.ndarray, lists: int) -> DataFrame:
    """Each vector once for each of its ``lists`` nearest pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, pivot = np.nonzero(places(matrix(batch.column(1)), pivots) < lists)
                chosen = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pivot, pa.int32()), *chosen.columns], ["pivot", "vec_id", "embedding"])

    kind = dict(vectors.dtypes)["embedding"]
    return vectors.mapInArrow(run, f"pivot int, vec_id long, embedding {kind}")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, in double
    precision, without the query's own id: query_id, rank (from 1), vec_id and
    score. Equal scores are ranked by vec_id.

    Both tables have vec_id and embedding; other columns are not read. A vector
    that is null, zero, or holds a null or a value that is not finite takes no
    part, nor does one of another length than most. Rows that repeat a vec_id are
    found once. If there are fewer than ``k`` others, all are found.
    """
    shared_dir(vectors.sparkSession)
    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(
        F.desc("count"), "size").limit(1).collect()
    width, number = sizes[0] if sizes else (0, 0)
    vectors = vectors.where(F.size("embedding") == width)
    queries = queries.where(F.size("embedding") == width)
    drawn = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS)
             .select("embedding").toPandas()["embedding"])
    different = list({tuple(map(float, v)): None for v in drawn})
    pivots = _unit(np.array(different[:max(16, min(PIVOTS, number // 8))], float)
                   .reshape(-1, max(1, width))) if different else np.zeros((0, 1))

    posts = _posted(vectors, pivots, POSTED)
    asked = _posted(queries, pivots, VISITED)
    blocks = (posts.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
              .join(asked.groupBy("pivot").agg(F.ceil(F.count("*") / QUERIES).cast("int")
                                               .alias("rounds")), "pivot")).checkpoint()
    small = F.broadcast(blocks)  # one row for each pivot
    own = F.xxhash64("vec_id")
    left = (posts.join(small, "pivot")
            .withColumn("block", F.pmod(own, "blocks").cast("int"))
            .withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
            .select("pivot", "block", "round", "vec_id", "embedding"))
    right = (asked.join(small, "pivot")
             .withColumn("round", F.pmod(own, "rounds").cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pivot", "block", "round", "vec_id", "embedding"))

    def search(posted: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if posted.num_rows and asking.num_rows:
            posted = posted.sort_by("vec_id")
            ids, values = posted["vec_id"].to_numpy(), matrix(posted["embedding"])
            order, units = places(values, pivots), _unit(values)
            wanted = matrix(asking["embedding"])
            for query, own_order, unit in zip(asking["vec_id"].to_numpy(), places(wanted, pivots),
                                              _unit(wanted)):
                far = np.abs(order - own_order).sum(1, dtype=np.int64)
                far = far * len(ids) + np.arange(len(ids))  # smaller ids first
                far[ids == query] = np.iinfo(np.int64).max
                best = np.argpartition(far, RERANKED)[:RERANKED] if len(far) > RERANKED else \
                    np.arange(len(far))
                best = best[ids[best] != query]
                scores = (units[best] * unit).sum(1)
                best = best[np.lexsort((ids[best], -scores))[:k]]
                found.append((np.full(len(best), query), ids[best], (units[best] * unit).sum(1)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                         "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    key = ["pivot", "block", "round"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
