"""Multi-mode summaries in one aggregation.

A report offers several summary modes (by location, by dealer, by
warranty, by month, ...). All modes of a report are computed in a single
aggregation over one scan: each input row is expanded once per mode it
takes part in (``inline`` of an array of (mode, key) structs, the same
shape as a GROUPING SETS expansion), partially aggregated before the
shuffle, and merged per (tenant, mode, value[, series]).

A mode may carry its own row filter (for example the current-year filter
that applies to all modes but the month-wise one), so one pass serves
modes with different post-filters.

Group values are text and a NULL key is a group of its own. Display names
(``summary_name``) are derived from the aggregated value, so two raw
values with the same label (a NULL and a false warranty flag) stay two
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import whole_thousands

TENANT = ["company_id", "country_code"]


@dataclass(frozen=True)
class Mode:
    """One summary mode.

    name:  value of ``summary_by``
    key:   per-row group key (cast to text)
    label: display name computed from the group value (default: the value)
    where: rows this mode counts (default: all rows)
    """

    name: str
    key: Column
    label: Callable[[Column], Column] | None = None
    where: Column | None = None


def expand_modes(rows: DataFrame, modes: Sequence[Mode],
                 carry: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (input row, mode it takes part in) with columns
    company_id, country_code, summary_by, group_value and ``carry``."""
    entries = F.array(*[
        F.struct(F.lit(m.name).alias("summary_by"),
                 m.key.cast("string").alias("group_value"),
                 (m.where if m.where is not None else F.lit(True)).alias("_in"))
        for m in modes
    ])
    kept = F.filter(entries, lambda e: e["_in"])
    return rows.select(*TENANT, *carry, F.inline(kept)).drop("_in")


def summarize(rows: DataFrame, modes: Sequence[Mode], measure: Column,
              series: Column | None = None, series_col: str = "series_name",
              carry: Sequence[str | Column] = ()) -> DataFrame:
    """All ``modes`` in one aggregation.

    ``measure`` is an aggregate over the input rows (it may read the
    columns named in ``carry``). Output: company_id, country_code,
    summary_by, group_value, summary_name, [series_col], value.
    """
    extra = list(carry)
    if series is not None:
        extra.append(series.alias(series_col))
    expanded = expand_modes(rows, modes, extra)
    keys = TENANT + ["summary_by", "group_value"] + ([series_col] if series is not None else [])
    agg = expanded.groupBy(*keys).agg(measure.alias("value"))
    return agg.select(*TENANT, "summary_by", "group_value",
                      summary_name(modes).alias("summary_name"),
                      *([series_col] if series is not None else []), "value")


def summary_name(modes: Sequence[Mode]) -> Column:
    """Display name of each group value, by mode; the value itself by default."""
    expr = None
    gv = F.col("group_value")
    for mode in modes:
        if mode.label is None:
            continue
        hit = F.col("summary_by") == F.lit(mode.name)
        expr = F.when(hit, mode.label(gv)) if expr is None else expr.when(hit, mode.label(gv))
    return gv if expr is None else expr.otherwise(gv)


# ------------------------------------------------------------ report specs

COUNT = "count"          # value = number of rows
THOUSANDS = "thousands"  # value = sum of amounts / 1000, truncated toward zero, 0 if none
SHARE = "share"          # value = percent of the rows of the same mode value, 2 decimals


@dataclass(frozen=True)
class SummarySpec:
    """A summary report: its rows, modes, measure and optional series.

    The same spec gives the report itself and its additive measures for
    the report mart (row count ``n`` and exact amount sum ``amount``), from
    which every value kind is derived: counts and sums add up across row
    sets, so a mart can be refreshed by adding the measures of new rows.
    """

    name: str
    rows: Callable
    modes: Callable
    measure: str = COUNT
    amount: Callable[[], Column] | None = None
    series: Callable[[], Column] | None = None
    series_label: Callable[[Column], Column] | None = None
    series_col: str = "series_name"


def spec_measures(spec: SummarySpec, rows: DataFrame, as_of) -> DataFrame:
    """company_id, country_code, summary_by, group_value, summary_name,
    series_value, n, amount for every mode of ``spec`` in one aggregation."""
    modes = spec.modes(as_of)
    carry = []
    if spec.amount is not None:
        carry.append(spec.amount().alias("_amount"))
    series = spec.series() if spec.series is not None else F.lit(None).cast("string")
    expanded = expand_modes(rows, modes, carry + [series.alias("series_value")])
    amount = (F.sum("_amount") if spec.amount is not None
              else F.lit(None).cast("decimal(38,4)"))
    agg = expanded.groupBy(*TENANT, "summary_by", "group_value", "series_value").agg(
        F.count(F.lit(1)).alias("n"), amount.cast("decimal(38,4)").alias("amount"))
    return agg.select(*TENANT, "summary_by", "group_value",
                      summary_name(modes).alias("summary_name"), "series_value", "n", "amount")


def measure_value(kind: str, partition: Sequence[str]) -> Column:
    """Report value from additive measures ``n`` and ``amount``."""
    if kind == COUNT:
        return F.col("n").cast("bigint")
    if kind == THOUSANDS:
        return F.coalesce(whole_thousands(F.col("amount")), F.lit(0).cast("bigint"))
    if kind == SHARE:
        total = F.sum("n").over(Window.partitionBy(*partition))
        return F.round(F.lit(100.0) * F.col("n") / total, 2)
    raise ValueError(f"unknown measure {kind!r}")


def spec_summary(spec: SummarySpec, rows: DataFrame, as_of) -> DataFrame:
    """The report of ``spec``: company_id, country_code, summary_by,
    group_value, summary_name, [series column], value."""
    m = spec_measures(spec, rows, as_of)
    value = measure_value(spec.measure, TENANT + ["summary_by", "group_value"])
    cols = [*TENANT, "summary_by", "group_value", "summary_name"]
    if spec.series is not None:
        label = spec.series_label(F.col("series_value")) if spec.series_label else F.col("series_value")
        cols.append(label.alias(spec.series_col))
    return m.select(*cols, value.alias("value"))
