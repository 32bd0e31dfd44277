"""Derived labels: warranty text, month keys and names, outcome class,
ageing buckets, lead-source display values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.predicates import ntz

IN_WARRANTY = "In-Warranty"
OUT_OF_WARRANTY = "Out of Warranty"

# English month abbreviations, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Ageing buckets: upper bound in days (inclusive) and label; older than the
# last bound is 'Three+ Yr'. Dates in the future fall in the first bucket.
AGE_BUCKETS = [(90, "Three Mo"), (180, "Six Mo"), (365, "One Yr"),
               (730, "One+ Yr"), (1095, "Two+ Yr")]
OLDEST_BUCKET = "Three+ Yr"
BUCKET_ORDER = [label for _, label in AGE_BUCKETS] + [OLDEST_BUCKET]

# Outcome classes of a call in the revenue report.
NOT_PROGRESSED_STATUSES = ("O", "A", "QG")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def warranty_label(flag: str | Column) -> Column:
    """'In-Warranty' when the flag is true, else (false or NULL) 'Out of Warranty'."""
    return F.when(_c(flag), F.lit(IN_WARRANTY)).otherwise(F.lit(OUT_OF_WARRANTY))


def warranty_label_of_key(key: Column) -> Column:
    """Label of a grouped flag kept as text ('true'/'false'/NULL)."""
    return F.when(key == F.lit("true"), F.lit(IN_WARRANTY)).otherwise(F.lit(OUT_OF_WARRANTY))


def year_month_key(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp, the group value of month-wise summaries."""
    return F.date_format(_c(ts), "yyyy-MM")


def year_month_name(key: Column) -> Column:
    """Display name of a 'yyyy-MM' key, e.g. '2025Mar'."""
    return F.date_format(F.to_date(key, "yyyy-MM"), "yyyyMMM")


def month_key(ts: str | Column) -> Column:
    """Month number '1'..'12' as text."""
    return F.month(_c(ts)).cast("string")


def month_name(key: Column) -> Column:
    """'Jan'..'Dec' of a month number key."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, key.cast("int"))


def month_number(name: str | None) -> int | None:
    """Month number of an exact abbreviation; anything else means no month filter."""
    if name in MONTH_NAMES:
        return MONTH_NAMES.index(name) + 1
    return None


def outcome_class(status: str | Column = "call_status",
                  won_lost: str | Column = "won_lost_indicator") -> Column:
    """Lead stages -> Not Progressed, quoted -> Quoted, otherwise Won/Lost by
    the indicator ('1' won, anything else lost)."""
    s = _c(status)
    return (F.when(s.isin(*NOT_PROGRESSED_STATUSES), F.lit("Not Progressed"))
            .when(s == F.lit("QS"), F.lit("Quoted"))
            .when(_c(won_lost) == F.lit("1"), F.lit("Won"))
            .otherwise(F.lit("Lost")))


def age_days(ref_ts: str | Column, as_of: datetime) -> Column:
    """Calendar-day boundaries from the date of ``ref_ts`` to the date of
    ``as_of`` (time of day ignored; negative for future dates)."""
    return F.datediff(F.to_date(ntz(as_of)), F.to_date(_c(ref_ts)))


def age_bucket(days: Column) -> Column:
    expr = None
    for bound, label in AGE_BUCKETS:
        expr = (F.when(days <= bound, F.lit(label)) if expr is None
                else expr.when(days <= bound, F.lit(label)))
    return expr.otherwise(F.lit(OLDEST_BUCKET))


def bucket_rank(bucket: Column) -> Column:
    """1..6 in bucket order, youngest first."""
    order = F.array(*[F.lit(b) for b in BUCKET_ORDER])
    return F.array_position(order, bucket).cast("int")


def blank_source_as_unknown(source: str | Column = "udf_char_4") -> Column:
    """'' becomes 'ZZZ'; NULL stays NULL; anything else as stored."""
    s = _c(source)
    return F.when(s == F.lit(""), F.lit("ZZZ")).otherwise(s)
