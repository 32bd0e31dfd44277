"""Row fingerprints for de-duplicating streams.

A stream that must keep each identical row once holds every row it has
seen in its state. Keeping a 32-byte SHA-256 digest of the row instead of
the row itself shrinks that state by an order of magnitude. The digest is
taken over an unambiguous encoding of all columns: each value is written
as ``<length>:<text>`` (NULL as ``N``), so different rows never encode to
the same text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Binary SHA-256 of the row's values in ``columns``."""
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit("N")))
    return F.unhex(F.sha2(F.concat_ws("|", *parts), 256))
