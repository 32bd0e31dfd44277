"""Model fits in one task of the cluster, on bounded samples.

The driver keeps its memory, and a fit whose executor is lost runs again on
another one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a class that are ranked by themselves first.
PARTS = 64


def first_of_each(rows: DataFrame, kind: str, key: str, most: int | Column,
                  *before: Column) -> DataFrame:
    """The first ``most`` rows of each ``kind``, ordered by ``before`` and then by a hash
    of ``key``, with their place. Parts of a kind are cut to ``most`` rows before they
    are ranked together, so that no task sorts a whole kind."""
    order = [*before, F.xxhash64(key), F.col(key)]
    for group in ([kind, F.pmod(F.hash(key), F.lit(PARTS))], [kind]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        rows = rows.withColumn("place", place).where(F.col("place") <= most)
    return rows


def fitted(sample: DataFrame, learn: Callable[[pd.DataFrame], dict | None]) -> dict | None:
    """``learn`` applied to all rows of ``sample``, which has to be bounded; without
    rows, None. It returns plain values and arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        found = learn(pa.Table.from_batches(rows).to_pandas()) if rows else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else None
