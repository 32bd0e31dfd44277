"""The report mart: every summary of every report, for all tenants.

All call reports are aggregated together over three scans of the calls, and the
machine report over one of the machines. The mart stores additive measures per
(report, tenant, mode, group value, series): the row count ``n`` and the
exact amount sum ``amount``. Report values are derived on read: counts,
thousands truncated toward zero, or percent shares within a mode value.
Because counts and sums add up over disjoint row sets, newly arrived calls
are merged by aggregating only those rows and adding their measures
(``refresh_mart``), which equals a full rebuild.

Layout: ``<mart>/report=<name>/company_id=<c>/country_code=<k>/``. Each
report is written once and committed on its own, so a build that stops
part way resumes with the reports still missing. A refresh writes a new
mart folder and never changes the one it read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.predicates import DEFAULT_AS_OF
from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.summary import (
    COUNT, SHARE, THOUSANDS, SummarySpec, measure_value, spec_measures,
)
from salesmart.plans import ageing as AG
from salesmart.plans import call_base as B
from salesmart.plans import call_reports as CR
from salesmart.plans.shared_scans import SPECS, call_measures
from salesmart.session import shared_dir
from salesmart.sources.loaders import is_complete, write_once
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

MART_SUMMARIES: list[SummarySpec] = CR.CALL_SUMMARIES + [AG.MACHINE_AGEING]
# Reports built at the same time by one mart build.
PARALLEL_REPORTS = 4
GROUP = ["report", *TENANT, "summary_by", "group_value", "summary_name", "series_value"]


def report_measures(spec: SummarySpec, t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Additive measures of one report for all tenants."""
    return spec_measures(spec, spec.rows(t, as_of), as_of).select(
        F.lit(spec.name).alias("report"), *GROUP[1:], "n", "amount")


def staged(t: Tables, folder: str) -> Tables:
    """Tables whose calls and machines are each stored once under
    ``folder``, so the reports that follow skip their own de-duplication:
    one shuffle of the call table instead of one per report. Calls that no
    report counts and the remarks, which none reads, are not stored. The
    reports read all tenants, so the calls are not sorted by tenant."""
    if not t.calls_distinct:
        calls = write_once(B.distinct_calls(t, B.reported_calls()), f"{folder}/call_register")
        t = t.with_frame("call_register", calls, distinct=True)
    if not t.assets_distinct:
        assets = write_once(t.asset_master().dropDuplicates(), f"{folder}/asset_master", TENANT)
        t = t.with_frame("asset_master", assets.select(*t.asset_master().columns))
        t = Tables(t.spark, t.root, t.paths, t.calls_distinct, True, t.frames)
    return t


def build_mart(t: Tables, out: str, as_of: datetime = DEFAULT_AS_OF,
               reports: list[SummarySpec] | None = None) -> DataFrame:
    """Write the measures of every report under ``out`` (skipping reports
    already complete there) and return the mart's measures. Raw tables are
    first staged as distinct rows under ``out/_staged`` (ignored by readers
    of the mart)."""
    specs = [spec for spec in reports or MART_SUMMARIES
             if not is_complete(t.spark, f"{out}/report={spec.name}")]
    if specs:
        t = staged(t, f"{out}/_staged")
    # Several call reports share three scans of the calls; their measures are stored
    # together, and each report is then committed from there.
    together = {spec.name for spec in specs} & set(SPECS)
    shared = write_once(call_measures(t, as_of), f"{out}/_measures") if len(together) > 1 else None

    def write(spec: SummarySpec) -> None:
        measures = (shared.where(F.col("report") == spec.name) if shared is not None
                    and spec.name in together else report_measures(spec, t, as_of))
        write_once(measures.select(*GROUP[1:], "n", "amount"), f"{out}/report={spec.name}", TENANT)

    # Submitted from a few threads, the remaining small jobs share the cluster instead
    # of running one by one. A stopped build resumes with the reports still missing.
    with ThreadPoolExecutor(max_workers=PARALLEL_REPORTS) as pool:
        list(pool.map(write, specs))
    return read_mart(t.spark, out)


MART_SCHEMA = ("company_id string, country_code string, summary_by string, group_value string, "
               "summary_name string, series_value string, n bigint, amount decimal(38,4), "
               "report string")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*GROUP, "n", "amount")


def mart_values(measures: DataFrame) -> DataFrame:
    """Report values from mart measures: report, company_id, country_code,
    summary_by, group_value, summary_name, series_value, series_name
    (display name of the series), value (double)."""
    kinds = {s.name: s.measure for s in MART_SUMMARIES}
    partition = ["report", *TENANT, "summary_by", "group_value"]
    value = None
    for kind in (COUNT, THOUSANDS, SHARE):
        names = [n for n, k in kinds.items() if k == kind]
        if not names:
            continue
        hit = F.col("report").isin(*names)
        v = measure_value(kind, partition).cast("double")
        value = F.when(hit, v) if value is None else value.when(hit, v)
    series_name = F.col("series_value")
    for spec in MART_SUMMARIES:
        if spec.series_label is not None:
            series_name = F.when(F.col("report") == spec.name,
                                 spec.series_label(F.col("series_value"))).otherwise(series_name)
    return measures.select("report", *TENANT, "summary_by", "group_value", "summary_name",
                           "series_value", series_name.alias("series_name"), value.alias("value"))


def new_distinct_calls(t: Tables, arrived: DataFrame) -> DataFrame:
    """Arrived call rows that are not already in the call table, each once.

    Only the tenants present in ``arrived`` are compared: the existing
    calls are cut to those tenants with a broadcast semi-join, which prunes
    a tenant-partitioned call table to the affected partitions."""
    tenants = bounded_broadcast(arrived.select(*TENANT).dropDuplicates())
    existing = t.call_register().join(tenants, on=TENANT, how="left_semi")
    return arrived.select(*existing.columns).subtract(existing)


def refresh_mart(t: Tables, arrived: DataFrame, mart_in: str, out: str,
                 as_of: datetime = DEFAULT_AS_OF,
                 published_as_of: datetime | None = None) -> DataFrame:
    """Merge newly arrived calls into the mart at ``mart_in`` and write the
    result at ``out``. ``published_as_of`` is the reporting date of that mart
    (default: ``as_of``). When the year has changed, the sums of the current year
    start anew and every report is built again; when only the date has moved, the
    machine report is, as machines have aged.

    Only the new distinct rows are aggregated (so only their tenants, and
    within month modes only their months, change); their measures are added
    to the published ones. Machine reports do not read calls and carry
    over unchanged."""
    # The new rows feed every call report; materialise them once in the
    # shared checkpoint folder so the comparison with existing calls runs once.
    shared_dir(t.spark)
    delta_rows = new_distinct_calls(t, arrived).checkpoint()
    before = published_as_of or as_of
    if before.year != as_of.year:
        calls = t.call_register().unionByName(delta_rows)
        return build_mart(t.with_frame("call_register", calls, distinct=t.calls_distinct), out, as_of)
    published = read_mart(t.spark, mart_in)
    if before != as_of:
        published = published.where(F.col("report") != AG.MACHINE_AGEING.name).unionByName(
            report_measures(AG.MACHINE_AGEING, t, as_of))
    delta_tables = t.with_frame("call_register", delta_rows, distinct=True)
    merged = (published.unionByName(call_measures(delta_tables, as_of))
              .groupBy(*GROUP).agg(F.sum("n").alias("n"),
                                   F.sum("amount").cast("decimal(38,4)").alias("amount")))
    # One job writes every report's partitions, so the delta is aggregated once.
    write_once(merged, out, ["report", *TENANT])
    return read_mart(t.spark, out)
