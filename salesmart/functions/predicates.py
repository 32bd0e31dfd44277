"""Row predicates shared by the call reports.

All predicates are plain Column expressions so Catalyst can push them to
the Parquet scan. Codes are compared exactly (case and trailing blanks
matter), and SQL three-valued logic applies: a NULL never passes an
equality or an IN test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Call categories: sales projection and equipment enquiry.
SALES = "PE"
ENQUIRY = "EQ"

# Call status codes by pipeline stage.
LEAD_STATUSES = ("O", "A", "I", "QG")
QUOTED_STATUS = "QS"
CLOSED_STATUS = "CO"
# Statuses that end a projection: closed, and the other terminal codes.
NOT_OPEN_STATUSES = ("CO", "WC", "OD", "CC")

WON = "1"
LOST = "0"

# Call type of a forced closure, left out of most win/loss reports.
FORCED_CLOSURE = "FCLOSURE"

# Equipment id and type standing for "unknown equipment".
UNKNOWN = "ZZZ"

# Organogram level of dealer staff; every call report reads this level only.
DEALER_LEVEL = 4

# category_type_link rows that list reportable categories and types.
REPORTABLE_LINK = "EC"

DEFAULT_AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def ntz(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal (local wall-clock, independent of session zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_year_of(col: str | Column, as_of: datetime) -> Column:
    """Half-open range on the calendar year of ``as_of``.

    Written as a range rather than ``year(col) = y`` so that both bounds
    reach the Parquet scan as pushed filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = datetime(as_of.year, 1, 1)
    end = datetime(as_of.year + 1, 1, 1)
    return (c >= ntz(start)) & (c < ntz(end))


def dealer_level() -> Column:
    return F.col("organogram_level_no") == F.lit(DEALER_LEVEL).cast("tinyint")


def not_forced_closure() -> Column:
    """call_type present and not a forced closure (NULL type fails)."""
    return F.col("call_type") != F.lit(FORCED_CLOSURE)


def opt_eq(col: str | Column, value, default) -> Column:
    """Optional filter: no filter when ``value`` is None; else
    ``coalesce(col, default) = value`` (a NULL column matches ``default``).

    When ``value`` differs from ``default`` this is the plain equality,
    which Parquet can push down.
    """
    c = F.col(col) if isinstance(col, str) else col
    if value is None:
        return F.lit(True)
    if value != default:
        return c == F.lit(value)
    return F.coalesce(c, F.lit(default)) == F.lit(value)
