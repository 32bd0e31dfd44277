"""Join helpers.

Dimension-sized relations (equipment scope, allowed sets, role scopes) are
broadcast so the large fact side never shuffles for the join; a hot key
on the fact side then costs nothing extra. A broadcast is only requested
when the optimised plan's size estimate is below a bound; above it the
plain join is returned and the planner picks a shuffle join (with AQE
splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated size up to which a relation is sent to every task.
BROADCAST_BYTES = 256 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Size of ``df`` by the optimiser's statistics; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` is estimated at ``max_bytes`` or less, else
    ``df``. The estimate is taken anew each time, so a table that has grown is
    no longer broadcast."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def distinct_rows(df: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Keep each identical row once. Partial aggregation collapses copies
    before the shuffle, so a row repeated many times does not make a hot
    partition."""
    return df if already_distinct else df.dropDuplicates()
