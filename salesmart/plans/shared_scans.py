"""The rows of all call reports from three scans of the calls.

Most calls belong to several reports: a lead counts in the lead report, by lead
source and in the shares. Reports that match calls to equipment in the same way
are read together here. Each call is matched once and then marked with all
reports that it belongs to, one row for each, with the report's series and
amount. What follows (summary modes, drill path, scopes) is one aggregation for
all reports.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import LOST, WON
from salesmart.operators.equipment import MATCH_KEY, attach_models
from salesmart.operators.legs import amount_legs
from salesmart.operators.summary import Mode, SummarySpec
from salesmart.plans import call_base as B
from salesmart.plans import call_reports as CR
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

Calls = dict[str, Callable[[datetime], Column]]

# The calls of each report, by the way they are matched to equipment.
LEFT_MATCHED: Calls = {
    CR.LEAD_COUNT.name: lambda as_of: B.lead_calls(),
    CR.LEAD_BY_SOURCE.name: lambda as_of: B.lead_calls(),
    CR.LEAD_SOURCE_SHARE.name: lambda as_of: B.lead_calls(),
    CR.OPPORTUNITY_COUNT.name: lambda as_of: B.opportunity_calls(),
    CR.OPPORTUNITY_VALUE.name: lambda as_of: B.opportunity_value_calls(),
    CR.WIN_COUNT.name: lambda as_of: B.closed_calls(WON, as_of),
    CR.WIN_VALUE.name: lambda as_of: B.closed_calls(WON, as_of),
    CR.LOST_COUNT.name: lambda as_of: B.closed_calls(LOST, as_of),
    CR.LOST_VALUE.name: lambda as_of: B.closed_calls(LOST, as_of),
}
ANY_MATCHED: Calls = {
    CR.WIN_VS_LOST_COUNT.name: B.won_or_lost_calls,
    CR.WIN_VS_LOST_VALUE.name: B.won_or_lost_calls,
}
INNER_MATCHED: Calls = {CR.PROJECTION_COUNT.name: B.open_projection_calls}
LEG_REPORTS: Calls = {
    CR.PROJECTION_VALUE.name: B.revenue_calls,
    CR.LEAD_SOURCE_VALUE.name: B.lead_source_revenue_calls,
    CR.LEAD_SOURCE_COUNT.name: B.lead_source_revenue_calls,
}
SPECS: dict[str, SummarySpec] = {spec.name: spec for spec in CR.CALL_SUMMARIES}

# Columns that summary modes, drill path and scopes are made of.
KEPT = [*TENANT, "company_location_code", "organogram_level_no", "organogram_level_code",
        "call_mapped_to_employee_id", "asset_in_warranty_ind", "created_on_date", "call_status",
        "won_lost_indicator", "udf_char_4", "equipment_type"]
AMOUNT = "decimal(38,4)"


def _calls(reports: Calls, as_of: datetime) -> dict[str, Column]:
    return {name: calls(as_of) for name, calls in reports.items()}


def _marked(rows: DataFrame, calls: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Each row once for every report whose condition it meets."""
    entries = []
    for name, inside in calls.items():
        spec = SPECS[name]
        entries.append(F.struct(
            F.lit(name).alias("report"),
            (spec.series() if spec.series else F.lit(None)).cast("string").alias("series_value"),
            (spec.amount() if spec.amount else F.lit(None)).cast(AMOUNT).alias("amount"),
            inside.alias("_in")))
    found = F.filter(F.array(*entries), lambda entry: entry["_in"])
    return rows.select(*KEPT, *keep, F.inline(found)).drop("_in")


# Matched rows, and for each report the condition that its rows meet.
Matched = tuple[DataFrame, dict[str, Column]]


def _left_matched(t: Tables, as_of: datetime, **match) -> Matched:
    calls = _calls(LEFT_MATCHED, as_of)
    return B.left_matched_calls(t, reduce(or_, calls.values()), **match), calls


def _any_matched(t: Tables, as_of: datetime, **match) -> Matched:
    calls = _calls(ANY_MATCHED, as_of)
    return B.any_matched_calls(t, reduce(or_, calls.values()), **match), calls


def _inner_matched(match: Callable[[Column], DataFrame], as_of: datetime) -> Matched:
    """Open projections count calls, the other reports the amount legs of calls."""
    whole, legs = _calls(INNER_MATCHED, as_of), _calls(LEG_REPORTS, as_of)
    rows = match(reduce(or_, [*whole.values(), *legs.values()]))
    leg = F.col("charge_type").isNotNull()
    return amount_legs(rows, whole_call=True), (
        {name: ~leg & inside for name, inside in whole.items()}
        | {name: leg & inside for name, inside in legs.items()})


def matched_calls(t: Tables, as_of: datetime, **match) -> list[Matched]:
    """The calls of all 15 reports, matched to equipment in each of the three ways."""
    return [_left_matched(t, as_of, **match), _any_matched(t, as_of, **match),
            _inner_matched(lambda calls: B.inner_matched_calls(t, calls, **match), as_of)]


def any_matched_rows(t: Tables, as_of: datetime, **match) -> DataFrame:
    return _marked(*_any_matched(t, as_of, **match))


def rows_with_models(t: Tables, as_of: datetime) -> DataFrame:
    """The rows of all call reports before anyone's reportable sets are applied, with
    ``models``: category and type of every equipment row that the call may match. The
    equipment type is still null, but for the reports that need no sets; these have no
    models."""
    calls = _calls(LEFT_MATCHED, as_of)

    def unmatched(rows: DataFrame) -> DataFrame:
        return rows.withColumn("equipment_type", F.lit(None).cast("string"))

    left = _marked(unmatched(attach_models(B.distinct_calls(t, reduce(or_, calls.values())), t.equipment(),
                                           ["equipment_id"], "left")), calls, ["models"])
    inner = _marked(*_inner_matched(lambda cond: unmatched(attach_models(
        B.distinct_calls(t, cond), t.equipment(), MATCH_KEY, "inner")), as_of), ["models"])
    either = any_matched_rows(t, as_of).withColumn("models", F.lit(None).cast(left.schema["models"].dataType))
    return left.unionByName(inner).unionByName(either)


def report_rows(t: Tables, as_of: datetime, **match) -> DataFrame:
    """The rows of all 15 call reports: ``report``, ``series_value``, ``amount`` and
    the call's columns. ``match`` goes to the equipment match."""
    return reduce(DataFrame.unionByName, [_marked(*matched) for matched in matched_calls(t, as_of, **match)])


def by_report(value: Callable[[SummarySpec], Column], specs: Iterable[SummarySpec]) -> Column:
    """``value`` of the spec that a row's ``report`` names."""
    return F.coalesce(*[F.when(F.col("report") == spec.name, value(spec)) for spec in specs])


def modes_alike(specs: Iterable[SummarySpec], as_of: datetime) -> list[tuple[Mode, list[str]]]:
    """The different summary modes of ``specs``, each with the reports that have it.
    Most modes are the same in all reports, which keeps the plan small."""
    found: dict[str, tuple[Mode, list[str]]] = {}
    for spec in specs:
        for mode in spec.modes(as_of):
            label = mode.label(F.col("group_value")) if mode.label else None
            same = f"{mode.name} {mode.key} {mode.where} {label}"
            found.setdefault(same, (mode, []))[1].append(spec.name)
    return list(found.values())


def expand_all_modes(rows: DataFrame, as_of: datetime, specs: Iterable[SummarySpec],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Each report row once for every summary mode of its report that it takes part
    in: tenant, ``keep``, report, summary_by, group_value, series_value and amount."""
    modes = []
    for mode, reports in modes_alike(specs, as_of):
        inside = F.col("report").isin(*reports)
        modes.append(F.struct(F.lit(mode.name).alias("summary_by"),
                              mode.key.cast("string").alias("group_value"),
                              (inside if mode.where is None else inside & mode.where).alias("_in")))
    kept = F.filter(F.array(*modes), lambda mode: mode["_in"])
    return rows.select(*TENANT, *keep, "report", "series_value", "amount", F.inline(kept)).drop("_in")


def group_name(specs: Iterable[SummarySpec], as_of: datetime) -> Column:
    """Display name of a group value, by report and mode; the value itself by default."""
    value, name = F.col("group_value"), F
    for mode, reports in modes_alike(specs, as_of):
        if mode.label:
            name = name.when((F.col("summary_by") == mode.name) & F.col("report").isin(*reports),
                             mode.label(value))
    return value if name is F else name.otherwise(value)


def _told_apart(calls: dict[str, Column], value: Callable[[SummarySpec], Callable[[], Column] | None],
                ) -> dict[str, tuple[Column, list[str]]]:
    """The different values (series or amounts) of the reports in ``calls``, each with
    the reports that have it."""
    found: dict[str, tuple[Column, list[str]]] = {}
    for name in calls:
        if value(SPECS[name]) is not None:
            column = value(SPECS[name])()
            found.setdefault(str(column), (column, []))[1].append(name)
    return found


def _sums_by_report(rows: DataFrame, calls: dict[str, Column], as_of: datetime) -> DataFrame:
    """Row counts and amounts of the reports in ``calls``. Reports have most of their rows
    and modes in common, so each row is summed once for a mode, under the set of reports
    that count it there (a bit for each); only the sums are then given to every report."""
    bits: dict[str, int] = dict.fromkeys(calls, 0)
    conditions: dict[str, tuple[int, Column]] = {}
    modes: dict[str, tuple[Mode, int]] = {}
    for name, inside in calls.items():
        for mode in SPECS[name].modes(as_of):
            bit, _ = conditions.setdefault(f"{name} {mode.where}", (
                1 << len(conditions), inside if mode.where is None else inside & mode.where))
            bits[name] |= bit
            same = f"{mode.name} {mode.key}"
            modes[same] = mode, modes.get(same, (mode, 0))[1] | bit

    def counted(names: Iterable[str]) -> Column:
        return F.col("_in").bitwiseAND(F.lit(reduce(or_, [bits[name] for name in names])).cast("long")) != 0

    series = _told_apart(calls, lambda spec: spec.series)
    amounts = _told_apart(calls, lambda spec: spec.amount)
    rows = rows.withColumn("_in", reduce(add, [
        F.when(inside, F.lit(bit)).otherwise(F.lit(0)).cast("long") for bit, inside in conditions.values()]))
    rows = rows.select(
        *TENANT, "_in", *[mode.key.cast("string").alias(f"_key{i}") for i, (mode, _) in enumerate(modes.values())],
        *[F.when(counted(names), column.cast("string")).alias(f"_series{i}")
          for i, (column, names) in enumerate(series.values())],
        *[F.when(counted(names), column).alias(f"_amount{i}")
          for i, (column, names) in enumerate(amounts.values())])
    values = [F.col(f"_series{i}") for i in range(len(series))]
    entries = [F.struct(F.lit(mode.name).alias("summary_by"), F.col(f"_key{i}").alias("group_value"),
                        F.col("_in").bitwiseAND(F.lit(bit).cast("long")).alias("_reports"))
               for i, (mode, bit) in enumerate(modes.values())]
    # A condition after the generator is compiled; a filter function on the array is not.
    sums = (rows.select(*TENANT, *values, *[f"_amount{i}" for i in range(len(amounts))],
                        F.inline(F.array(*entries))).where(F.col("_reports") != 0)
            .groupBy(*TENANT, "summary_by", "group_value", F.col("_reports").alias("_in"), *values)
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(f"_amount{i}").cast(AMOUNT).alias(f"_amount{i}") for i in range(len(amounts))]))

    def of(name: str, found: dict[str, tuple[Column, list[str]]], column: str, kind: str) -> Column:
        at = [i for i, (_, names) in enumerate(found.values()) if name in names]
        return (F.col(f"{column}{at[0]}") if at else F.lit(None)).cast(kind)

    reports = F.array(*[F.struct(F.lit(name).alias("report"),
                                 of(name, series, "_series", "string").alias("series_value"),
                                 of(name, amounts, "_amount", AMOUNT).alias("amount"),
                                 counted([name]).alias("_counted")) for name in calls])
    return sums.select(*TENANT, "summary_by", "group_value", "n", F.inline(reports)).where("_counted")


def call_measures(t: Tables, as_of: datetime) -> DataFrame:
    """The additive measures of all 15 call reports: report, tenant, summary_by,
    group_value, summary_name, series_value, row count ``n`` and exact ``amount``."""
    sums = reduce(DataFrame.unionByName, [_sums_by_report(rows, calls, as_of)
                                          for rows, calls in matched_calls(t, as_of)])
    sums = (sums.groupBy("report", *TENANT, "summary_by", "group_value", "series_value")
            .agg(F.sum("n").alias("n"), F.sum("amount").cast(AMOUNT).alias("amount")))
    return sums.select("report", *TENANT, "summary_by", "group_value",
                       group_name(SPECS.values(), as_of).alias("summary_name"),
                       "series_value", "n", "amount")


def detail_lines(t: Tables, as_of: datetime, line: Callable[[dict[str, Column]], Column]) -> DataFrame:
    """The detail rows of all 15 call reports as text: report, tenant and ``line``, made of
    the detail's columns by name. The calls are read and matched as for the summaries."""
    found = []
    for rows, calls in matched_calls(t, as_of):
        shown, entries = [], []
        for name, inside in calls.items():
            detail = CR.CALL_DETAILS[name]
            columns = [F.col(c) if isinstance(c, str) else c for c in detail.columns()]
            text = line(dict(zip(rows.select(*columns).columns, columns)))
            shown.append((inside if detail.where is None else inside & detail.where(as_of)).alias(f"_in_{name}"))
            entries.append(F.struct(F.lit(name).alias("report"),
                                    F.when(F.col(f"_in_{name}"), text).alias("line")))
        # The conditions are columns of their own: in one expression with the texts, the
        # compiled method would be too long for the JVM to optimise.
        found.append(rows.select("*", *shown).select(*TENANT, F.inline(F.array(*entries)))
                     .where(F.col("line").isNotNull()))
    return reduce(DataFrame.unionByName, found)
