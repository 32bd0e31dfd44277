"""Answer one report request: tenant, employee, report, summary mode or
detail, and optional filters.

A request names a report by its report id (for example
``sales_projection_count_lead``), either one summary mode
(``company_location``, ``org_lvl_code``, ``asset_status``, ``month``,
``month_wise``, ``equipment_type``, ``call_status``, ``lead_source``,
``ageing_period``) or the detail rows, and optional filters. The asking
employee's role limits the rows (see ``scope``); a location or dealer
given in the request takes the place of the role's own, as the report
screens allow.

Filters on call columns become predicates on the call table itself, so
they reach the Parquet scan; equipment category and type narrow the
equipment match (in the lead, opportunity, win and loss reports a
filtered-out model turns the call into unknown equipment rather than
dropping it, and a type narrows the month-wise counts to that type); the
machine report applies its filters to the staged machines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import IN_WARRANTY, OUT_OF_WARRANTY, bucket_rank, month_number
from salesmart.functions.predicates import DEFAULT_AS_OF, UNKNOWN, opt_eq
from salesmart.operators.lookups import attach_engineer
from salesmart.operators.summary import SummarySpec, spec_summary
from salesmart.plans import ageing as AG
from salesmart.plans import call_reports as CR
from salesmart.plans import scope as SC
from salesmart.sources.tables import Tables


@dataclass(frozen=True)
class Report:
    """A report id's summary spec and detail rows. ``left_match``: the
    equipment filters narrow the match (month modes then keep the requested
    type only), and type 'ZZZ' asks for calls of unknown equipment;
    ``typed_detail``: its detail keeps the requested type only; ``by_month`` and
    ``by_source``: it takes a month or a lead source."""

    summary: SummarySpec
    detail: Callable[..., DataFrame]
    left_match: bool = False
    typed_detail: bool = False
    by_month: bool = False
    by_source: bool = False


# Report ids as the report screens name them.
REPORTS: dict[str, Report] = {
    "sales_projection_count": Report(CR.PROJECTION_COUNT, CR.projection_count_detail),
    "sales_projection_count_lead": Report(CR.LEAD_COUNT, CR.lead_detail, True, True),
    "sales_projection_count_opper": Report(CR.OPPORTUNITY_COUNT, CR.opportunity_detail, True),
    "sales_projection_count_win": Report(CR.WIN_COUNT, CR.win_detail, True, by_month=True),
    "sales_projection_value_opper": Report(CR.OPPORTUNITY_VALUE, CR.opportunity_value_detail, True),
    "sales_projection_value_win": Report(CR.WIN_VALUE, CR.win_value_detail, True,
                                         by_month=True),
    "sales_projection_count_lost": Report(CR.LOST_COUNT, CR.lost_detail, True, by_month=True),
    "sales_projection_value_lost": Report(CR.LOST_VALUE, CR.lost_value_detail, True,
                                          by_month=True),
    "sales_projection_value": Report(CR.PROJECTION_VALUE, CR.projection_value_detail),
    "sales_projection_leadsource": Report(CR.LEAD_SOURCE_VALUE, CR.lead_source_value_detail,
                                          by_source=True),
    "sales_projection_leadsource_count": Report(CR.LEAD_SOURCE_COUNT, CR.lead_source_count_detail,
                                                by_source=True),
    "sales_projection_win_vs_lost_count": Report(CR.WIN_VS_LOST_COUNT,
                                                 CR.win_vs_lost_count_detail, True,
                                                 by_month=True),
    "sales_projection_value_win_vs_lost_value": Report(CR.WIN_VS_LOST_VALUE,
                                                       CR.win_vs_lost_value_detail, True,
                                                       by_month=True),
    "sales_projection_count_lead_leadsource": Report(CR.LEAD_BY_SOURCE,
                                                     CR.lead_by_source_detail, True, True),
    "sales_projection_count_lead_leadsourcep": Report(CR.LEAD_SOURCE_SHARE,
                                                      CR.lead_source_share_detail, True, True),
    "machine_ageing_count": Report(AG.MACHINE_AGEING, AG.machine_ageing_detail),
}
MACHINE_REPORT = "machine_ageing_count"
# Location value that stands for the asking employee's own location.
HOME = "HOME"
# Scope kinds from most to least restrictive.
SCOPE_ORDER = ["ENGINEER", "DEALER", "LOCATION", "ALL"]


@dataclass(frozen=True)
class Filters:
    """Optional request filters; None means no filter."""

    location: str | None = None
    org_level_no: int | None = None
    org_level_code: str | None = None
    warranty: str | None = None            # 'In-Warranty' or 'Out of Warranty'
    mapped_to_employee: str | None = None
    equipment_category: str | None = None
    equipment_type: str | None = None
    month: str | None = None               # 'Jan'..'Dec'; anything else: no filter
    lead_source: str | None = None
    ageing_period: str | None = None
    no_rows: bool = False                  # set when the home location is unknown
    strict_type: bool = False              # drop calls of other types instead of showing them as unknown


@dataclass(frozen=True)
class ReportRequest:
    company_id: str
    country_code: str
    employee_id: str
    report: str
    summary_by: str | None = None          # None asks for the detail rows
    filters: Filters = Filters()
    role: str | None = None                # user_group_id of the login, if known


def _warranty(flag: Column, label: str | None) -> Column:
    if label == IN_WARRANTY:
        return flag
    if label == OUT_OF_WARRANTY:
        return ~F.coalesce(flag, F.lit(False))
    return F.lit(True)


def role_filters(t: Tables, req: ReportRequest) -> Filters:
    """Filters implied by the employee's role; request values win. The
    employee's scope rows are looked up on the cluster and only that one
    employee's rows (one per role) reach the driver."""
    mine = SC.employee_scope(t).where((F.col("company_id") == req.company_id)
                                      & (F.col("country_code") == req.country_code)
                                      & (F.col("employee_id") == req.employee_id))
    if req.role is not None:
        mine = mine.where(F.col("user_group_id") == req.role)
    # Without a named role, an employee with several roles gets the most
    # restrictive one.
    strictness = F.array_position(F.array(*[F.lit(k) for k in SCOPE_ORDER]), F.col("scope_kind"))
    scopes = mine.orderBy(strictness, "user_group_id").limit(1).collect()
    f = req.filters
    if f.location == HOME:
        home = (t.employee().where((F.col("company_id") == req.company_id)
                                   & (F.col("country_code") == req.country_code)
                                   & (F.col("employee_id") == req.employee_id))
                .select("location_code").limit(1).collect())
        resolved = home[0].location_code if home else None
        f = replace(f, location=resolved, no_rows=resolved is None)
    if not scopes:
        return f
    s = scopes[0]
    if s.scope_kind == "DEALER":
        return replace(f, org_level_no=f.org_level_no if f.org_level_no is not None else s.level_no,
                       org_level_code=f.org_level_code or s.level_code)
    if s.scope_kind == "LOCATION":
        return replace(f, location=f.location or s.location)
    if s.scope_kind == "ENGINEER":
        return replace(f, mapped_to_employee=f.mapped_to_employee or s.mapped_employee)
    return f


def product_scope(t: Tables, req: ReportRequest) -> dict:
    """For a product-scoped role (RPM), the reportable categories and types
    cut to those mapped to the employee, as replacements of the tenant's
    sets in the equipment match; empty for other roles."""
    roles = (t.users().where((F.col("company_id") == req.company_id)
                             & (F.col("country_code") == req.country_code)
                             & (F.col("employee_id") == req.employee_id)))
    if req.role is not None:
        roles = roles.where(F.col("user_group_id") == req.role)
    if roles.where(F.col("user_group_id") == SC.PRODUCT_SCOPED_ROLE).limit(1).count() == 0:
        return {}
    mine = SC.rpm_product_scope(t).where(F.col("employee_id") == req.employee_id)

    def kind(k: str, col: str) -> DataFrame:
        return mine.where(F.col("kind") == k).select("company_id", "country_code",
                                                     F.col("value").alias(col))
    return {"allowed_categories": kind("CATEGORY", "_allowed_category"),
            "allowed_types": kind("TYPE", "_allowed_type")}


def call_filter(req: ReportRequest, f: Filters) -> Column:
    """The request's filters as far as its report takes them."""
    report = REPORTS[req.report]
    cond = ((F.col("company_id") == req.company_id) & (F.col("country_code") == req.country_code)
            & opt_eq("company_location_code", f.location, "")
            & opt_eq("organogram_level_no", f.org_level_no, 0)
            & opt_eq("organogram_level_code", f.org_level_code, "")
            & _warranty(F.col("asset_in_warranty_ind"), f.warranty)
            & opt_eq("call_mapped_to_employee_id", f.mapped_to_employee, "")
            & (opt_eq("udf_char_4", f.lead_source, "") if report.by_source else F.lit(True)))
    n = month_number(f.month) if report.by_month else None
    if n is not None:
        cond = cond & (F.month("created_on_date") == F.lit(n))
    if f.equipment_type == UNKNOWN and report.left_match:
        cond = cond & (F.col("equipment_id") == UNKNOWN)
    if f.no_rows:
        cond = cond & F.lit(False)
    return cond


def machine_filter(req: ReportRequest, f: Filters) -> Column:
    flag = F.col("in_warranty")
    return ((F.col("company_id") == req.company_id) & (F.col("country_code") == req.country_code)
            & opt_eq("company_location_code", f.location, "")
            & opt_eq("servicing_org_level_no", f.org_level_no, 0)
            & opt_eq("servicing_org_level_code", f.org_level_code, "")
            & _warranty(flag, f.warranty)
            & opt_eq("equipment_type", f.equipment_type, "")
            & opt_eq("ageing_period", f.ageing_period, "") & F.lit(not f.no_rows))


def answer(t: Tables, req: ReportRequest, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Typed rows answering ``req``: the summary of one mode, or details."""
    if req.report not in REPORTS:
        raise ValueError(f"unknown report {req.report!r}")
    report = REPORTS[req.report]
    f = role_filters(t, req)
    match = {"category": f.equipment_category, "equipment_type": f.equipment_type,
             **product_scope(t, req)}
    if req.report == MACHINE_REPORT:
        where = machine_filter(req, f)
        sets = {k: v for k, v in match.items() if k.startswith("allowed_")}
        if req.summary_by is None:
            out = AG.machine_ageing_detail(t, as_of, where=where, category=f.equipment_category,
                                           **sets)
            return out.where(opt_eq("mapped_to_employee", f.mapped_to_employee, ""))
        rows = AG.machine_ageing_rows(t, as_of, category=f.equipment_category, **sets).where(where)
        if f.mapped_to_employee:
            rows = attach_engineer(rows, t.dealer_mapping_to_employee()).where(
                F.col("mapped_to_employee") == f.mapped_to_employee)
        return _one_mode(report.summary, rows, req, as_of)
    scoped = t.with_frame("call_register", t.call_register().where(call_filter(req, f)),
                          distinct=t.calls_distinct)
    if req.summary_by is None:
        out = report.detail(scoped, as_of, **match)
        if f.equipment_type and (report.typed_detail or (report.left_match and f.strict_type)):
            out = out.where(F.col("equipment_type") == f.equipment_type)
        return out
    rows = report.summary.rows(scoped, as_of, **match)
    if (report.left_match and f.equipment_type
            and (f.strict_type or req.summary_by in ("month", "month_wise"))):
        rows = rows.where(F.col("equipment_type") == f.equipment_type)
    return _one_mode(report.summary, rows, req, as_of)


def _one_mode(spec: SummarySpec, rows: DataFrame, req: ReportRequest, as_of) -> DataFrame:
    modes = [m for m in spec.modes(as_of) if m.name == req.summary_by]
    if not modes:
        raise ValueError(f"report {req.report!r} has no summary mode {req.summary_by!r}")
    one = replace(spec, modes=lambda _as_of: modes)
    out = spec_summary(one, rows, as_of)
    # Screens list months in calendar order and age buckets youngest first;
    # the sort runs on the few aggregated rows only.
    if req.summary_by == "month":
        return out.orderBy(F.col("group_value").cast("int"))
    if req.summary_by == "month_wise":
        return out.orderBy("group_value")
    if req.summary_by == "ageing_period":
        return out.orderBy(bucket_rank(F.col("group_value")))
    return out
