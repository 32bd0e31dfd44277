"""Base relations of the call reports.

Every call report starts from the same steps: keep the report's calls
(filters pushed to the scan), count each identical source row once, and
match the calls to reportable equipment. This module builds those
relations; ``call_reports`` turns them into summaries and details.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import predicates as P
from salesmart.functions.labels import (
    month_key, month_name, outcome_class, warranty_label, warranty_label_of_key,
    year_month_key, year_month_name,
)
from salesmart.operators.equipment import (
    left_match_any_tenant, match_any_equipment, match_equipment, models_by_id,
    scoped_equipment, tenant_sets,
)
from salesmart.operators.joins import distinct_rows
from salesmart.operators.summary import Mode
from salesmart.sources.tables import Tables

UNKNOWN = P.UNKNOWN


# ---------------------------------------------------------------- filters

def reported_calls() -> Column:
    """What every call report asks of its calls: dealer level and an equipment id."""
    return P.dealer_level() & F.col("equipment_id").isNotNull()


def lead_calls() -> Column:
    """Leads: dealer-level sales calls in a lead stage with an equipment id."""
    return (P.dealer_level() & (F.col("call_category") == P.SALES)
            & F.col("call_status").isin(*P.LEAD_STATUSES)
            & F.col("equipment_id").isNotNull())


def opportunity_calls() -> Column:
    """Quoted opportunities."""
    return (P.dealer_level() & (F.col("call_category") == P.SALES)
            & (F.col("call_status") == P.QUOTED_STATUS)
            & F.col("equipment_id").isNotNull())


def opportunity_value_calls() -> Column:
    """Quoted opportunities that carry no charges (NULL charges excluded)."""
    return opportunity_calls() & (F.col("charges_net_amount") == 0)


def closed_calls(indicator: str, as_of: datetime) -> Column:
    """Current-year closed sales calls won ('1') or lost ('0'), forced
    closures and calls without a call type left out."""
    return (P.dealer_level() & (F.col("call_category") == P.SALES)
            & (F.col("call_status") == P.CLOSED_STATUS)
            & (F.col("won_lost_indicator") == indicator)
            & F.col("call_type").isNotNull() & P.not_forced_closure()
            & F.col("equipment_id").isNotNull()
            & P.in_year_of("created_on_date", as_of))


def won_or_lost_calls(as_of: datetime) -> Column:
    """Current-year closed sales calls with an outcome; call type not filtered."""
    return (P.dealer_level() & (F.col("call_category") == P.SALES)
            & (F.col("call_status") == P.CLOSED_STATUS)
            & F.col("won_lost_indicator").isin(P.WON, P.LOST)
            & F.col("equipment_id").isNotNull()
            & P.in_year_of("created_on_date", as_of))


def open_projection_calls(as_of: datetime) -> Column:
    """Current-year sales and equipment calls not yet closed, on known equipment."""
    return (P.dealer_level() & F.col("call_category").isin(P.SALES, P.ENQUIRY)
            & F.col("call_status").isNotNull()
            & ~F.col("call_status").isin(*P.NOT_OPEN_STATUSES)
            & F.col("equipment_id").isNotNull()
            & (F.col("equipment_id") != UNKNOWN)
            & P.in_year_of("created_on_date", as_of))


def revenue_calls(as_of: datetime | None) -> Column:
    """Calls whose amount legs make up revenue: dealer level, not a forced
    closure, known equipment; current year when ``as_of`` is given."""
    cond = (P.dealer_level() & F.col("call_type").isNotNull() & P.not_forced_closure()
            & F.col("equipment_id").isNotNull() & (F.col("equipment_id") != UNKNOWN))
    if as_of is not None:
        cond = cond & P.in_year_of("created_on_date", as_of)
    return cond


def lead_source_revenue_calls(as_of: datetime) -> Column:
    """Revenue calls that name a lead source."""
    return (revenue_calls(as_of) & F.col("udf_char_4").isNotNull()
            & (F.col("udf_char_4") != ""))


# ---------------------------------------------------------------- relations

def distinct_calls(t: Tables, cond: Column) -> DataFrame:
    """Calls passing ``cond``, each identical source row once.

    The filter runs before the de-duplication (it only reads row values,
    so the two commute) and is pushed into the Parquet scan. No report
    reads the free-text remarks, so copies are recognised by every other
    column and a SHA-256 digest of the remarks (NULL stays NULL): the
    de-duplication shuffle carries 32 bytes instead of the text. The
    returned rows have no ``remarks`` column.
    """
    calls = t.call_register().where(cond)
    if t.calls_distinct:
        return calls.drop("remarks")
    keyed = calls.withColumn("_remarks_digest", F.sha2(F.col("remarks"), 256)).drop("remarks")
    return distinct_rows(keyed).drop("_remarks_digest")


def left_matched_calls(t: Tables, cond: Column, *, equipment_type: str | None = None,
                       category: str | None = None,
                       allowed_categories: DataFrame | None = None,
                       allowed_types: DataFrame | None = None,
                       own_tenant_only: bool = False) -> DataFrame:
    """Calls paired with every reportable equipment row of their id, of any
    tenant (only their own with ``own_tenant_only``); unmatched calls stay
    once. Adds ``equipment_category`` and ``equipment_type`` (coalesced to
    'ZZZ')."""
    models = models_by_id(t.equipment(), category=category, equipment_type=equipment_type)
    sets = tenant_sets(t.category_type_link(), allowed_categories=allowed_categories,
                       allowed_types=allowed_types)
    rows = left_match_any_tenant(distinct_calls(t, cond), models, sets,
                                 own_tenant_only=own_tenant_only)
    return rows.withColumn("equipment_type", F.coalesce("equipment_type", F.lit(UNKNOWN)))


def any_matched_calls(t: Tables, cond: Column, *, equipment_type: str | None = None,
                      category: str | None = None, **reportable_set_options) -> DataFrame:
    """Calls paired with every equipment row of their id; unmatched calls
    stay once with type 'ZZZ'. Optional category and type filters narrow
    the equipment side. These reports do not use reportable sets, so
    options that replace or narrow them (``reportable_set_options``) have
    no effect here."""
    eq = t.equipment().where(P.opt_eq("equipment_category", category, "")
                             & P.opt_eq("equipment_type", equipment_type, ""))
    rows = match_any_equipment(distinct_calls(t, cond), eq)
    return rows.withColumn("equipment_type", F.coalesce("equipment_type", F.lit(UNKNOWN)))


def inner_matched_calls(t: Tables, cond: Column, *, equipment_type: str | None = None,
                        category: str | None = None,
                        allowed_categories: DataFrame | None = None,
                        allowed_types: DataFrame | None = None) -> DataFrame:
    """Calls joined to reportable equipment of their own tenant; the
    equipment type is kept as stored."""
    scoped = scoped_equipment(t.equipment(), t.category_type_link(),
                              category=category, equipment_type=equipment_type,
                              allowed_categories=allowed_categories,
                              allowed_types=allowed_types)
    return match_equipment(distinct_calls(t, cond), scoped, "inner")


# ---------------------------------------------------------------- modes

def location_mode(where: Column | None = None) -> Mode:
    return Mode("company_location", F.col("company_location_code"), where=where)


def dealer_mode(where: Column | None = None) -> Mode:
    return Mode("org_lvl_code", F.col("organogram_level_code"), where=where)


def warranty_mode(where: Column | None = None) -> Mode:
    return Mode("asset_status", F.col("asset_in_warranty_ind"), warranty_label_of_key, where)


def month_wise_mode(where: Column | None = None) -> Mode:
    return Mode("month_wise", year_month_key("created_on_date"), year_month_name, where)


def month_mode(where: Column | None = None) -> Mode:
    return Mode("month", month_key("created_on_date"), month_name, where)


def equipment_type_mode(where: Column | None = None) -> Mode:
    return Mode("equipment_type", F.col("equipment_type"), where=where)


def lead_source_mode(where: Column | None = None) -> Mode:
    return Mode("lead_source", F.col("udf_char_4"), where=where)


def call_status_mode(key: Column | None = None) -> Mode:
    return Mode("call_status", key if key is not None else F.col("call_status"))


# ---------------------------------------------------------------- detail columns

def call_detail_columns() -> list[Column]:
    """Columns of the call-level detail rows."""
    return [
        F.col("company_id"), F.col("country_code"), F.col("call_ref_no"),
        F.col("asset_id"), F.col("call_status"),
        warranty_label("asset_in_warranty_ind").alias("asset_status"),
        F.col("equipment_id"), F.col("equipment_type"),
        F.col("company_location_code").alias("comp_loc"),
        F.col("organogram_level_code").alias("org_lvl_code"),
    ]


def outcome() -> Column:
    return outcome_class("call_status", "won_lost_indicator")
