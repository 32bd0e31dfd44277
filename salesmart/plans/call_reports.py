"""Call reports: summaries and detail rows of the sales pipeline.

Each summary returns every mode of its report in one pass:
company_id, country_code, summary_by, group_value, summary_name,
[series_name,] value. Detail functions return the typed rows behind a
report. ``as_of`` is the reporting time; "current year" is its calendar
year.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import MONEY_TYPE, row_count, thousands
from salesmart.functions.labels import blank_source_as_unknown, warranty_label
from salesmart.functions.predicates import DEFAULT_AS_OF, LEAD_STATUSES, LOST, UNKNOWN, WON, in_year_of
from salesmart.operators.legs import amount_legs
from salesmart.operators.summary import (
    SHARE, THOUSANDS, Mode, SummarySpec, spec_measures, spec_summary, summarize,
)
from salesmart.plans import call_base as B
from salesmart.sources.tables import Tables

REVENUE = "Revenue"


def run_spec(spec: SummarySpec, t: Tables, as_of: datetime) -> DataFrame:
    """The summary report of ``spec`` over the tables ``t``."""
    return spec_summary(spec, spec.rows(t, as_of), as_of)


@dataclass(frozen=True)
class DetailSpec:
    """Detail rows of a report: their columns and, where the detail shows only some of
    the report's rows, a condition. Both read the matched rows of the report, so one
    scan can serve the details of several reports."""

    columns: Callable[[], list[Column | str]]
    where: Callable[[datetime], Column] | None = None

    def of(self, rows: DataFrame, as_of: datetime) -> DataFrame:
        shown = rows if self.where is None else rows.where(self.where(as_of))
        return shown.select(*self.columns())


# ------------------------------------------------------------ open projections

def projection_count_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return B.inner_matched_calls(t, B.open_projection_calls(as_of), **match)


def projection_stage():
    """Stage of an open call: lead statuses are 'Not Progressed', any other
    open status is 'Quoted'."""
    return (F.when(F.col("call_status").isin(*LEAD_STATUSES), F.lit("Not Progressed"))
            .otherwise(F.lit("Quoted")))


PROJECTION_COUNT = SummarySpec(
    "projection_count_summary", projection_count_rows,
    lambda as_of: [B.location_mode(), B.dealer_mode(), B.warranty_mode(),
                   B.equipment_type_mode(), B.call_status_mode(projection_stage())])


def projection_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open projections of the current year by location, dealer, warranty,
    equipment type (as stored) and stage ('Not Progressed' or 'Quoted')."""
    return run_spec(PROJECTION_COUNT, t, as_of)


def _projection_count_columns() -> list[Column | str]:
    label = warranty_label("asset_in_warranty_ind")
    return ["company_id", "country_code", "call_ref_no", "asset_id",
            label.alias("asset_status"), label.alias("summary_name"),
            "equipment_id", "call_status", "equipment_type",
            F.col("organogram_level_code").alias("org_lvl_code"),
            F.col("company_location_code").alias("comp_loc")]


PROJECTION_COUNT_DETAIL = DetailSpec(_projection_count_columns)


def projection_count_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return PROJECTION_COUNT_DETAIL.of(projection_count_rows(t, as_of, **match), as_of)


# ------------------------------------------------------------ leads, opportunities

CALL_DETAIL = DetailSpec(B.call_detail_columns)


def lead_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return B.left_matched_calls(t, B.lead_calls(), **match)


def _pipeline_modes(month) -> list:
    return [B.location_mode(), B.dealer_mode(), B.warranty_mode(), month,
            B.equipment_type_mode()]


def _month_wise_modes(as_of: datetime) -> list:
    return _pipeline_modes(B.month_wise_mode())


def _month_modes(as_of: datetime) -> list:
    return _pipeline_modes(B.month_mode())


LEAD_COUNT = SummarySpec("lead_count_summary", lead_rows, _month_wise_modes)


def lead_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leads of all years by location, dealer, warranty, year-month, type."""
    return run_spec(LEAD_COUNT, t, as_of)


def lead_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return CALL_DETAIL.of(lead_rows(t, as_of, **match), as_of)


def lead_count_unknown_equipment(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The lead report asked for equipment type 'ZZZ': leads recorded
    against the unknown-equipment id, matched only to equipment rows whose
    type is 'ZZZ'."""
    cond = B.lead_calls() & (F.col("equipment_id") == UNKNOWN)
    rows = B.left_matched_calls(t, cond, equipment_type=UNKNOWN)
    return summarize(rows, _pipeline_modes(B.month_wise_mode()), row_count())


def lead_month_wise_for_type(t: Tables, equipment_type: str = "OIL-FREE-SCREW",
                             as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leads by year-month for one requested equipment type. The type
    narrows the equipment match, so only matched rows of that type count."""
    rows = lead_rows(t, as_of, equipment_type=equipment_type).where(
        F.col("equipment_type") == F.lit(equipment_type))
    out = summarize(rows, [B.month_wise_mode()], row_count())
    return out.select("company_id", "country_code", "group_value", "summary_name", "value")


def opportunity_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return B.left_matched_calls(t, B.opportunity_calls(), **match)


OPPORTUNITY_COUNT = SummarySpec("opportunity_count_summary", opportunity_rows, _month_wise_modes)


def opportunity_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(OPPORTUNITY_COUNT, t, as_of)


def opportunity_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return CALL_DETAIL.of(opportunity_rows(t, as_of, **match), as_of)


def opportunity_value_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return B.left_matched_calls(t, B.opportunity_value_calls(), **match)


OPPORTUNITY_VALUE = SummarySpec(
    "opportunity_value_summary", opportunity_value_rows,
    lambda as_of: [B.location_mode(), B.month_wise_mode(), B.dealer_mode(),
                   B.warranty_mode(), B.equipment_type_mode()],
    THOUSANDS, amount=lambda: F.col("proforma_net_amount"))


def opportunity_value_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Proforma value (thousands) of quoted opportunities without charges."""
    return run_spec(OPPORTUNITY_VALUE, t, as_of)


def _value_columns(charge_type: Column, amount: Column) -> list[Column | str]:
    return ["company_id", "country_code", "call_ref_no", "asset_id", "call_status",
            warranty_label("asset_in_warranty_ind").alias("asset_status"),
            charge_type.alias("charge_type"), amount.cast(MONEY_TYPE).alias("charge_amount"),
            "equipment_id", "equipment_type",
            F.col("company_location_code").alias("comp_loc"),
            F.col("organogram_level_code").alias("org_lvl_code")]


OPPORTUNITY_VALUE_DETAIL = DetailSpec(lambda: _value_columns(F.lit(REVENUE), F.col("proforma_net_amount")))


def opportunity_value_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return OPPORTUNITY_VALUE_DETAIL.of(opportunity_value_rows(t, as_of, **match), as_of)


# ------------------------------------------------------------ wins and losses

def win_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, month: int | None = None,
             **match) -> DataFrame:
    cond = B.closed_calls(WON, as_of)
    if month is not None:
        cond = cond & (F.month("created_on_date") == F.lit(month))
    return B.left_matched_calls(t, cond, **match)


def lost_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return B.left_matched_calls(t, B.closed_calls(LOST, as_of), **match)


WIN_COUNT = SummarySpec("win_count_summary", win_rows, _month_modes)


def win_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(WIN_COUNT, t, as_of)


def win_count_for_month(t: Tables, month: str = "Mar",
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current-year wins of one named month ('Jan'..'Dec'; any other text
    means every month) by location, dealer, warranty and type."""
    from salesmart.functions.labels import month_number
    rows = win_rows(t, as_of, month_number(month))
    modes = [B.location_mode(), B.dealer_mode(), B.warranty_mode(), B.equipment_type_mode()]
    return summarize(rows, modes, row_count())


def win_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return CALL_DETAIL.of(win_rows(t, as_of, **match), as_of)


WIN_VALUE = SummarySpec(
    "win_value_summary", win_rows, _month_modes, THOUSANDS,
    amount=lambda: F.coalesce("charges_net_amount", F.lit(0).cast(MONEY_TYPE)))


def win_value_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Charges (thousands) of current-year wins; missing charges count as 0."""
    return run_spec(WIN_VALUE, t, as_of)


WIN_VALUE_DETAIL = DetailSpec(lambda: _value_columns(
    F.lit(REVENUE), F.coalesce("charges_net_amount", F.lit(0).cast(MONEY_TYPE))))


def win_value_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return WIN_VALUE_DETAIL.of(win_rows(t, as_of, **match), as_of)


LOST_COUNT = SummarySpec("lost_count_summary", lost_rows, _month_modes)


def lost_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(LOST_COUNT, t, as_of)


def lost_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return CALL_DETAIL.of(lost_rows(t, as_of, **match), as_of)


LOST_VALUE = SummarySpec("lost_value_summary", lost_rows, _month_modes, THOUSANDS,
                         amount=lambda: F.col("charges_net_amount"))


def lost_value_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(LOST_VALUE, t, as_of)


LOST_VALUE_DETAIL = DetailSpec(lambda: _value_columns(F.lit(REVENUE), F.col("charges_net_amount")))


def lost_value_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return LOST_VALUE_DETAIL.of(lost_rows(t, as_of, **match), as_of)


# ------------------------------------------------------------ won versus lost

def won_lost_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    """Current-year won and lost calls matched to equipment of any tenant
    without reportable sets; forced closures included."""
    return B.any_matched_calls(t, B.won_or_lost_calls(as_of), **match)


def _won_lost_label(won: str, lost: str):
    return F.when(F.col("won_lost_indicator") == WON, F.lit(won)).otherwise(F.lit(lost))


WIN_VS_LOST_COUNT = SummarySpec("win_vs_lost_count_summary", won_lost_rows, _month_modes,
                                series=lambda: _won_lost_label("Won", "Lost"))


def win_vs_lost_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(WIN_VS_LOST_COUNT, t, as_of)


WIN_VS_LOST_COUNT_DETAIL = DetailSpec(lambda: [
    "company_id", "country_code", "call_ref_no", "asset_id", "call_status",
    warranty_label("asset_in_warranty_ind").alias("asset_status"),
    "equipment_id", "equipment_type",
    F.col("company_location_code").alias("comp_loc"),
    _won_lost_label("Won", "Lost").alias("projection_type"),
    F.col("organogram_level_code").alias("org_lvl_code")])


def win_vs_lost_count_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return WIN_VS_LOST_COUNT_DETAIL.of(won_lost_rows(t, as_of, **match), as_of)


def _won_lost_amount():
    """Win amounts default to 0; loss amounts stay NULL when missing."""
    return F.when(F.col("won_lost_indicator") == WON,
                  F.coalesce("charges_net_amount", F.lit(0).cast(MONEY_TYPE))
                  ).otherwise(F.col("charges_net_amount"))


WIN_VS_LOST_VALUE = SummarySpec("win_vs_lost_value_summary", won_lost_rows, _month_modes,
                                THOUSANDS, amount=lambda: _won_lost_amount(),
                                series=lambda: _won_lost_label("Win", "Lost"))


def win_vs_lost_value_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(WIN_VS_LOST_VALUE, t, as_of)


WIN_VS_LOST_VALUE_DETAIL = DetailSpec(
    lambda: _value_columns(_won_lost_label("Win", "Lost"), _won_lost_amount()),
    lambda as_of: _won_lost_amount() != 0)


def win_vs_lost_value_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return WIN_VS_LOST_VALUE_DETAIL.of(won_lost_rows(t, as_of, **match), as_of)


# ------------------------------------------------------------ revenue legs

def revenue_leg_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return amount_legs(B.inner_matched_calls(t, B.revenue_calls(as_of), **match))


PROJECTION_VALUE = SummarySpec(
    "projection_value_summary", revenue_leg_rows,
    lambda as_of: [B.location_mode(), B.dealer_mode(), B.call_status_mode(B.outcome()),
                   B.warranty_mode(), B.equipment_type_mode()],
    THOUSANDS, amount=lambda: F.col("charge_amount"))


def projection_value_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current-year revenue (thousands) over the four amount legs by
    location, dealer, outcome class, warranty and type."""
    return run_spec(PROJECTION_VALUE, t, as_of)


def _has_amount(as_of: datetime) -> Column:
    return F.col("charge_amount") != 0


def _projection_value_columns() -> list[Column | str]:
    label = warranty_label("asset_in_warranty_ind")
    return ["company_id", "country_code", "call_ref_no", B.outcome().alias("call_status"),
            "asset_id", label.alias("asset_status"), label.alias("summary_name"),
            F.lit(REVENUE).alias("charge_type"), "charge_amount", "equipment_id",
            "equipment_type", F.col("organogram_level_code").alias("org_lvl_code"),
            F.col("company_location_code").alias("comp_loc")]


PROJECTION_VALUE_DETAIL = DetailSpec(_projection_value_columns, _has_amount)


def projection_value_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return PROJECTION_VALUE_DETAIL.of(revenue_leg_rows(t, as_of, **match), as_of)


def projection_value_warranty_filter(t: Tables, warranty: str = "In-Warranty",
                                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue legs of machines in ('In-Warranty') or out of warranty
    (anything else: false or unknown flag) by location and outcome class."""
    flag = F.col("asset_in_warranty_ind")
    keep = flag if warranty == "In-Warranty" else ~F.coalesce(flag, F.lit(False))
    rows = revenue_leg_rows(t, as_of).where(keep)
    modes = [B.location_mode(), B.call_status_mode(B.outcome())]
    out = summarize(rows, modes, thousands("charge_amount"), carry=["charge_amount"])
    return out.select("company_id", "country_code", "summary_by", "group_value", "value")


def lead_source_leg_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return amount_legs(B.inner_matched_calls(t, B.lead_source_revenue_calls(as_of), **match))


def _lead_source_modes(as_of: datetime) -> list:
    return [B.location_mode(), B.dealer_mode(), B.lead_source_mode(),
            B.warranty_mode(), B.equipment_type_mode()]


LEAD_SOURCE_VALUE = SummarySpec("lead_source_value_summary", lead_source_leg_rows,
                                _lead_source_modes, THOUSANDS,
                                amount=lambda: F.col("charge_amount"))
LEAD_SOURCE_COUNT = SummarySpec("lead_source_count_summary", lead_source_leg_rows,
                                _lead_source_modes)


def lead_source_value_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return run_spec(LEAD_SOURCE_VALUE, t, as_of)


def lead_source_count_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Amount legs counted, so a call in two legs counts twice."""
    return run_spec(LEAD_SOURCE_COUNT, t, as_of)


def _lead_source_columns() -> list[Column | str]:
    return ["company_id", "country_code", F.col("udf_char_4").alias("lead_source"),
            "charge_type", "charge_amount", "equipment_id", "equipment_type",
            F.col("organogram_level_code").alias("org_lvl_code"),
            F.col("company_location_code").alias("comp_loc")]


LEAD_SOURCE_VALUE_DETAIL = DetailSpec(_lead_source_columns, _has_amount)
LEAD_SOURCE_COUNT_DETAIL = DetailSpec(_lead_source_columns)


def lead_source_value_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return LEAD_SOURCE_VALUE_DETAIL.of(lead_source_leg_rows(t, as_of, **match), as_of)


def lead_source_count_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return LEAD_SOURCE_COUNT_DETAIL.of(lead_source_leg_rows(t, as_of, **match), as_of)


# ------------------------------------------------------------ leads by source

def _lead_by_source_modes(as_of: datetime) -> list:
    location = Mode("company_location", F.col("company_location_code"),
                    lambda gv: F.coalesce(gv, F.lit(UNKNOWN)))
    return [location, B.dealer_mode(), B.warranty_mode(), B.month_wise_mode(),
            B.equipment_type_mode()]


LEAD_BY_SOURCE = SummarySpec("lead_by_source_summary", lead_rows, _lead_by_source_modes,
                             series=blank_source_as_unknown,
                             series_label=lambda v: F.coalesce(v, F.lit(UNKNOWN)))


def lead_by_source_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leads of all years per lead source within each mode value. A blank
    source shows as 'ZZZ'; a NULL source is its own series, also named
    'ZZZ'. A NULL location is named 'ZZZ'."""
    m = spec_measures(LEAD_BY_SOURCE, lead_rows(t, as_of), as_of)
    return m.select("company_id", "country_code", "summary_by", "group_value",
                    "summary_name", "series_value",
                    F.coalesce("series_value", F.lit(UNKNOWN)).alias("series_name"),
                    F.col("n").alias("value"))


def _lead_by_source_columns() -> list[Column | str]:
    src = F.col("udf_char_4")
    return ["company_id", "country_code", "call_ref_no", "asset_id", "call_status",
            warranty_label("asset_in_warranty_ind").alias("asset_status"),
            "equipment_id", "equipment_type",
            F.coalesce("company_location_code", F.lit(UNKNOWN)).alias("comp_loc"),
            F.coalesce("organogram_level_code", F.lit(UNKNOWN)).alias("org_lvl_code"),
            F.when(src.isNull() | (src == ""), F.lit(UNKNOWN)).otherwise(src).alias("lead_source")]


LEAD_BY_SOURCE_DETAIL = DetailSpec(_lead_by_source_columns)


def lead_by_source_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return LEAD_BY_SOURCE_DETAIL.of(lead_rows(t, as_of, **match), as_of)


def _share_modes(as_of: datetime) -> list:
    this_year = in_year_of("created_on_date", as_of)
    return [B.location_mode(this_year), B.dealer_mode(this_year),
            B.warranty_mode(this_year), B.month_wise_mode(),
            B.equipment_type_mode(this_year)]


LEAD_SOURCE_SHARE = SummarySpec("lead_source_share_summary", lead_rows, _share_modes, SHARE,
                                series=blank_source_as_unknown)


def lead_source_share_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Percent share of each lead source among the leads of a mode value.
    Current-year leads in every mode but month-wise, which spans all years."""
    return run_spec(LEAD_SOURCE_SHARE, t, as_of)


LEAD_SOURCE_SHARE_DETAIL = DetailSpec(
    lambda: [*B.call_detail_columns(), blank_source_as_unknown().alias("lead_source")],
    lambda as_of: in_year_of("created_on_date", as_of))


def lead_source_share_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    return LEAD_SOURCE_SHARE_DETAIL.of(lead_rows(t, as_of, **match), as_of)


# Every summary report over calls, in report order; the report mart runs these.
CALL_SUMMARIES = [
    PROJECTION_COUNT, LEAD_COUNT, OPPORTUNITY_COUNT, WIN_COUNT, OPPORTUNITY_VALUE,
    WIN_VALUE, LOST_COUNT, LOST_VALUE, PROJECTION_VALUE, LEAD_SOURCE_VALUE,
    LEAD_SOURCE_COUNT, WIN_VS_LOST_COUNT, WIN_VS_LOST_VALUE, LEAD_BY_SOURCE,
    LEAD_SOURCE_SHARE,
]

# The detail rows of each report, by the name of its summary.
CALL_DETAILS = {
    PROJECTION_COUNT.name: PROJECTION_COUNT_DETAIL,
    LEAD_COUNT.name: CALL_DETAIL,
    OPPORTUNITY_COUNT.name: CALL_DETAIL,
    WIN_COUNT.name: CALL_DETAIL,
    OPPORTUNITY_VALUE.name: OPPORTUNITY_VALUE_DETAIL,
    WIN_VALUE.name: WIN_VALUE_DETAIL,
    LOST_COUNT.name: CALL_DETAIL,
    LOST_VALUE.name: LOST_VALUE_DETAIL,
    PROJECTION_VALUE.name: PROJECTION_VALUE_DETAIL,
    LEAD_SOURCE_VALUE.name: LEAD_SOURCE_VALUE_DETAIL,
    LEAD_SOURCE_COUNT.name: LEAD_SOURCE_COUNT_DETAIL,
    WIN_VS_LOST_COUNT.name: WIN_VS_LOST_COUNT_DETAIL,
    WIN_VS_LOST_VALUE.name: WIN_VS_LOST_VALUE_DETAIL,
    LEAD_BY_SOURCE.name: LEAD_BY_SOURCE_DETAIL,
    LEAD_SOURCE_SHARE.name: LEAD_SOURCE_SHARE_DETAIL,
}
