"""JSON export of report rows for the report screens.

Summary rows become objects with the keys the screens read:
``summary_by`` (the group value), ``summary_name``, optionally
``series_by`` and ``series_name``, and ``count`` (the value as text).
Detail rows become one object per row with every detail column. NULL
values are written as JSON null, never dropped, and text is escaped by
the JSON writer. Lines are written as text files partitioned by report,
kind, mode and tenant, so each screen reads only its own slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import DEFAULT_AS_OF
from salesmart.operators.summary import SHARE, spec_summary
from salesmart.plans.ageing import MACHINE_AGEING
from salesmart.plans.mart import MART_SUMMARIES, mart_values, report_measures, staged
from salesmart.plans.request import MACHINE_REPORT, REPORTS
from salesmart.plans.shared_scans import call_measures, detail_lines
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Column titles the report screens show for detail fields.
DETAIL_TITLES = {
    "call_ref_no": "Call #",
    "call_type": "Type",
    "asset_id": "Machine #",
    "equipment_id": "Model Id",
    "org_lvl_code": "Dealer Code",
    "comp_loc": "Company Location",
}


def titled(detail: DataFrame, titles: dict[str, str] | None = None) -> DataFrame:
    """Detail rows with their fields renamed to screen titles (fields
    without a title keep their name)."""
    titles = DETAIL_TITLES if titles is None else titles
    return detail.select(*[F.col(c).alias(titles.get(c, c)) for c in detail.columns])


def summary_json(summary: DataFrame, series_col: str | None = None) -> DataFrame:
    """company_id, country_code, summary_by (the mode), json."""
    fields = [F.col("group_value").alias("summary_by"), F.col("summary_name")]
    if series_col:
        fields += [F.col(series_col).alias("series_by"), F.col(series_col).alias("series_name")]
    fields.append(F.col("value").cast("string").alias("count"))
    return summary.select(*TENANT, F.col("summary_by").alias("mode"),
                          F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


def _columns(detail: DataFrame) -> dict[str, Column]:
    return {name: F.col(name) for name in detail.columns}


def _detail_object(columns: Mapping[str, Column], titles: dict[str, str] | None = None) -> Column:
    shown = [column.alias((titles or {}).get(name, name)) for name, column in columns.items()
             if name not in TENANT]
    return F.to_json(F.struct(*shown), JSON_OPTIONS)


def detail_json(detail: DataFrame, titles: dict[str, str] | None = None) -> DataFrame:
    """company_id, country_code, json (every other column, under its
    title when ``titles`` names one)."""
    return detail.select(*TENANT, _detail_object(_columns(detail), titles).alias("json"))


def write_report(t: Tables, report: str, out: str, as_of: datetime = DEFAULT_AS_OF,
                 titles: dict[str, str] | None = None) -> None:
    """Write the summary (all modes) and detail JSON lines of ``report``
    under ``out``. With ``titles`` (for example ``DETAIL_TITLES``) detail
    fields are written under their screen titles."""
    spec = REPORTS[report]
    summary = spec.summary.rows(t, as_of)
    s = spec_summary(spec.summary, summary, as_of)
    series = spec.summary.series_col if spec.summary.series is not None else None
    s_json = summary_json(s, series).withColumn("kind", F.lit("summary"))
    d_json = (detail_json(spec.detail(t, as_of), titles).withColumn("mode", F.lit("detail"))
              .withColumn("kind", F.lit("detail")))
    lines = s_json.unionByName(d_json)
    lines.select("kind", "mode", *TENANT, "json").write.partitionBy(
        "kind", "mode", *TENANT).text(f"{out}/report={report}")


def _read_lines(t: Tables, path: str, *folders: str) -> DataFrame:
    """Written lines with the names of their folders as text, so that a tenant code
    like '007' comes back as written."""
    names = ["value", *folders, "kind", "mode", *TENANT]
    return t.spark.read.schema(", ".join(f"{name} string" for name in names)).text(path)


def export_report(t: Tables, report: str, out: str, as_of: datetime = DEFAULT_AS_OF,
                  titles: dict[str, str] | None = None) -> DataFrame:
    """Write one report (see ``write_report``) and return its lines as (report,
    kind, mode, company_id, country_code, json)."""
    write_report(t, report, out, as_of, titles)
    back = _read_lines(t, f"{out}/report={report}")
    return back.select(F.lit(report).alias("report"), "kind", "mode", *TENANT,
                       F.col("value").alias("json"))


def _by_summary(name: Callable[[str], str]) -> Column:
    """``name`` of the report id whose summary a row's ``report`` names."""
    pairs = [(report.summary.name, name(report_id)) for report_id, report in REPORTS.items()]
    return F.create_map(*[F.lit(text) for pair in pairs for text in pair])[F.col("report")].alias("report")


def summary_lines(t: Tables, as_of: datetime) -> DataFrame:
    """The summary rows of all reports as JSON lines (report, kind, mode, tenant, json).
    The calls are read three times for all of them (see ``shared_scans``)."""
    shares = [s.name for s in MART_SUMMARIES if s.measure == SHARE]
    series = [s.name for s in MART_SUMMARIES if s.series is not None]
    values = mart_values(call_measures(t, as_of).unionByName(report_measures(MACHINE_AGEING, t, as_of)))
    report, value = F.col("report"), F.col("value")
    count = F.when(report.isin(*shares), value.cast("string")).otherwise(
        value.cast("long").cast("string"))
    fields = [F.col("group_value").alias("summary_by"), F.col("summary_name")]
    by_series = [F.col("series_name").alias("series_by"), F.col("series_name")]
    json = F.when(report.isin(*series), F.to_json(F.struct(*fields, *by_series, count.alias("count")),
                                                  JSON_OPTIONS)).otherwise(
        F.to_json(F.struct(*fields, count.alias("count")), JSON_OPTIONS))
    return values.select(_by_summary(lambda name: name), F.lit("summary").alias("kind"),
                         F.col("summary_by").alias("mode"), *TENANT, json.alias("json"))


def export_all(t: Tables, out: str, as_of: datetime = DEFAULT_AS_OF,
               titles: dict[str, str] | None = None) -> DataFrame:
    """Write every report under ``out``, each in its own partition, and return the
    lines of all. Calls and machines are stored once as distinct rows first, under
    ``out/_staged``, which readers of the export ignore. The details of all call reports
    share three scans of the calls, as the summaries do."""
    t = staged(t, f"{out}/_staged")
    calls = detail_lines(t, as_of, lambda columns: _detail_object(columns, titles))
    machines = detail_json(REPORTS[MACHINE_REPORT].detail(t, as_of), titles)
    details = (calls.select(_by_summary(lambda name: name), *TENANT, F.col("line").alias("json"))
               .unionByName(machines.select(F.lit(MACHINE_REPORT).alias("report"), *TENANT, "json")))
    lines = summary_lines(t, as_of).unionByName(details.select(
        "report", F.lit("detail").alias("kind"), F.lit("detail").alias("mode"), *TENANT, "json"))
    lines.write.mode("append").partitionBy("report", "kind", "mode", *TENANT).text(out)
    return _read_lines(t, out, "report").select("report", "kind", "mode", *TENANT,
                                                F.col("value").alias("json"))


# Fields that a report specification can ask for.
DETAIL_FIELDS = (
    "call_ref_no", "asset_id", "asset_status", "summary_name", "equipment_id", "equipment_category",
    "equipment_type", "call_status", "charge_type", "charge_amount", "projection_type", "lead_source",
    "ageing_period", "org_lvl_code", "comp_loc", "mapped_to_employee", "customer_name",
    "contact_person_1_mobile_no")

# The fields that screens show unless a specification names others, with their titles.
SHOWN_FIELDS = [("call_ref_no", "Call #"), ("asset_id", "Machine #"), ("equipment_id", "Model Id"),
                ("org_lvl_code", "Dealer Code"), ("comp_loc", "Company Location")]


def _specified_object(columns: Mapping[str, Column], fields: Sequence[tuple[str, str]]) -> Column:
    shown = [columns[name].cast("string").alias(title) for name, title in fields if name in columns]
    return F.to_json(F.struct(*shown), JSON_OPTIONS) if shown else F.lit("{}")


def specified_lines(detail: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """company_id, country_code and ``line``: a JSON object with the listed fields that
    ``detail`` has, in the order of the list, under their titles. Values are text."""
    return detail.select(*TENANT, _specified_object(_columns(detail), fields).alias("line"))


def export_specified(t: Tables, out: str, fields: Sequence[tuple[str, str]] = tuple(SHOWN_FIELDS),
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write all reports for the screens: the summaries under ``out/summary`` and under
    ``out/detail`` every detail row with the ``fields`` (name and title) of a report
    specification, in files for each report and tenant. Returns the detail lines:
    tenant, report (the name of the detail) and line."""
    unknown = [name for name, _ in fields if name not in DETAIL_FIELDS]
    if unknown or len({title for _, title in fields}) < len(fields):
        raise ValueError(f"unknown fields {unknown} or repeated titles in {list(fields)}")
    t = staged(t, f"{out}/_staged")
    summary_lines(t, as_of).write.partitionBy("report", "kind", "mode", *TENANT).text(f"{out}/summary")
    calls = detail_lines(t, as_of, lambda columns: _specified_object(columns, fields))
    machines = REPORTS[MACHINE_REPORT].detail
    details = (calls.select(_by_summary(lambda name: REPORTS[name].detail.__name__), *TENANT, "line")
               .unionByName(specified_lines(machines(t, as_of), fields).withColumn(
                   "report", F.lit(machines.__name__))))
    details.write.partitionBy("report", *TENANT).text(f"{out}/detail")
    schema = ", ".join(f"{name} string" for name in ("value", "report", *TENANT))
    return t.spark.read.schema(schema).text(f"{out}/detail").select(
        *TENANT, "report", F.col("value").alias("line"))
