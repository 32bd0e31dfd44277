"""Entry points: one function per job, each taking a session and the folder
that holds the source tables, and returning the result DataFrame.

These are what a scheduler or notebook calls. Parameterised jobs use a
documented default for their parameter; call the underlying plan function
for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import accounts as AC
from salesmart.plans import ageing as AG
from salesmart.plans import call_reports as CR
from salesmart.plans import checks as CK
from salesmart.plans import combined as CB
from salesmart.plans import export as EX
from salesmart.plans import forecast as FC
from salesmart.plans import mart as MT
from salesmart.plans import profiles as PR
from salesmart.plans import request as RQ
from salesmart.plans import scope as SC
from salesmart.plans import scoped_mart as SM
from salesmart.plans import status_history as SH
from salesmart.plans import win_model as WM
from salesmart.session import run_dir
from salesmart.sources import loaders as LD
from salesmart.streaming import calls as ST
from salesmart.streaming import status_changes as CH
from salesmart.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---- open projections (sales and equipment calls not yet closed)

def projection_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year open projections by location, dealer, warranty, type and status."""
    return CR.projection_count_summary(_tables(spark, root))


def projection_count_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows behind the open projection counts."""
    return CR.projection_count_detail(_tables(spark, root))


# ---- leads and opportunities (all years)

def lead_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Leads by location, dealer, warranty, year-month and equipment type."""
    return CR.lead_count_summary(_tables(spark, root))


def lead_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per lead and equipment match."""
    return CR.lead_detail(_tables(spark, root))


def lead_count_unknown_equipment(spark: SparkSession, root: str) -> DataFrame:
    """Leads recorded against unknown equipment ('ZZZ')."""
    return CR.lead_count_unknown_equipment(_tables(spark, root))


def lead_month_wise_for_type(spark: SparkSession, root: str) -> DataFrame:
    """Leads by year-month for equipment type 'OIL-FREE-SCREW'."""
    return CR.lead_month_wise_for_type(_tables(spark, root), "OIL-FREE-SCREW")


def opportunity_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quoted opportunities by location, dealer, warranty, year-month and type."""
    return CR.opportunity_count_summary(_tables(spark, root))


def opportunity_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per quoted opportunity and equipment match."""
    return CR.opportunity_detail(_tables(spark, root))


def opportunity_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Proforma value in thousands of quoted opportunities without charges."""
    return CR.opportunity_value_summary(_tables(spark, root))


def opportunity_value_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with the proforma value of quoted opportunities without charges."""
    return CR.opportunity_value_detail(_tables(spark, root))


# ---- wins and losses (current year)

def win_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year wins by location, dealer, warranty, month and type."""
    return CR.win_count_summary(_tables(spark, root))


def win_count_for_month(spark: SparkSession, root: str) -> DataFrame:
    """Current-year wins created in March by location, dealer, warranty and type."""
    return CR.win_count_for_month(_tables(spark, root), "Mar")


def win_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of current-year wins."""
    return CR.win_detail(_tables(spark, root))


def win_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charges in thousands of current-year wins."""
    return CR.win_value_summary(_tables(spark, root))


def win_value_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with charges of current-year wins."""
    return CR.win_value_detail(_tables(spark, root))


def lost_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year losses by location, dealer, warranty, month and type."""
    return CR.lost_count_summary(_tables(spark, root))


def lost_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of current-year losses."""
    return CR.lost_detail(_tables(spark, root))


def lost_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Charges in thousands of current-year losses."""
    return CR.lost_value_summary(_tables(spark, root))


def lost_value_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with charges of current-year losses."""
    return CR.lost_value_detail(_tables(spark, root))


def win_vs_lost_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year wins and losses side by side (series Won / Lost)."""
    return CR.win_vs_lost_count_summary(_tables(spark, root))


def win_vs_lost_count_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of current-year wins and losses labelled Won or Lost."""
    return CR.win_vs_lost_count_detail(_tables(spark, root))


def win_vs_lost_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year charges in thousands, series Win / Lost."""
    return CR.win_vs_lost_value_summary(_tables(spark, root))


def win_vs_lost_value_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with non-zero charges of current-year wins and losses."""
    return CR.win_vs_lost_value_detail(_tables(spark, root))


# ---- revenue legs

def projection_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year revenue in thousands over the four amount legs."""
    return CR.projection_value_summary(_tables(spark, root))


def projection_value_detail(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero current-year revenue legs with outcome class."""
    return CR.projection_value_detail(_tables(spark, root))


def projection_value_warranty_filter(spark: SparkSession, root: str) -> DataFrame:
    """Current-year revenue of machines in warranty, by location and outcome."""
    return CR.projection_value_warranty_filter(_tables(spark, root), "In-Warranty")


def lead_source_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year quoted and invoiced amounts in thousands for calls with a lead source."""
    return CR.lead_source_value_summary(_tables(spark, root))


def lead_source_value_detail(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero quoted and invoiced legs of current-year calls with a lead source."""
    return CR.lead_source_value_detail(_tables(spark, root))


def lead_source_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current-year count of quoted and invoiced legs for calls with a lead source."""
    return CR.lead_source_count_summary(_tables(spark, root))


def lead_source_count_detail(spark: SparkSession, root: str) -> DataFrame:
    """All quoted and invoiced legs of current-year calls with a lead source."""
    return CR.lead_source_count_detail(_tables(spark, root))


# ---- lead sources

def lead_by_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Leads of all years per lead source within each mode value."""
    return CR.lead_by_source_summary(_tables(spark, root))


def lead_by_source_detail(spark: SparkSession, root: str) -> DataFrame:
    """Leads of all years with their lead source, unknowns as 'ZZZ'."""
    return CR.lead_by_source_detail(_tables(spark, root))


def lead_source_share_summary(spark: SparkSession, root: str) -> DataFrame:
    """Percent share of each lead source among leads of a mode value."""
    return CR.lead_source_share_summary(_tables(spark, root))


def lead_source_share_detail(spark: SparkSession, root: str) -> DataFrame:
    """Current-year leads with their lead source."""
    return CR.lead_source_share_detail(_tables(spark, root))


# ---- installed base

def machine_ageing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Machines by location, dealer, warranty in force, type and ageing bucket."""
    return AG.machine_ageing_summary(_tables(spark, root))


def machine_ageing_detail(spark: SparkSession, root: str) -> DataFrame:
    """One row per machine with bucket, dealer, engineer, warranty and one contact."""
    return AG.machine_ageing_detail(_tables(spark, root))


def machine_ageing_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Machines older than three years on compressors, per servicing dealer."""
    return AG.machine_ageing_filtered(_tables(spark, root), "Three+ Yr", "COMPRESSOR")


def installed_base_age_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Machines per servicing dealer and ageing bucket."""
    return AG.installed_base_age_by_dealer(_tables(spark, root))


def asset_age_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Age in days and ageing bucket of every installed machine."""
    return AG.asset_age_bucket(_tables(spark, root))


def dealer_primary_location(spark: SparkSession, root: str) -> DataFrame:
    """One location per dealer, with the number of locations it is mapped to."""
    return AG.dealer_primary_location(_tables(spark, root))


def asset_service_engineer(spark: SparkSession, root: str) -> DataFrame:
    """The service engineer of each machine, 'ALL' as a wildcard."""
    return AG.asset_service_engineer(_tables(spark, root))


def asset_warranty_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Whether each machine has an in-warranty contract in force."""
    return AG.asset_warranty_in_force(_tables(spark, root))


def asset_customer_contact(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one customer name and number per machine."""
    return AG.asset_customer_contact(_tables(spark, root))


def warranty_expiry_targets(spark: SparkSession, root: str) -> DataFrame:
    """Machines whose warranty ends within 90 days, with one contact each."""
    return AG.warranty_expiry_targets(_tables(spark, root))


def customer_contact_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers with several rows or without a complete contact."""
    return AG.customer_contact_check(_tables(spark, root))


# ---- role scope

def employee_scope(spark: SparkSession, root: str) -> DataFrame:
    """The scope (dealer, location, engineer or all) each employee's role grants."""
    return SC.employee_scope(_tables(spark, root))


def rpm_product_scope(spark: SparkSession, root: str) -> DataFrame:
    """Categories and types each regional product manager may see."""
    return SC.rpm_product_scope(_tables(spark, root))


def scoped_lead_counts_all_employees(spark: SparkSession, root: str) -> DataFrame:
    """Leads by location for every employee, each within their scope."""
    return SC.scoped_lead_counts_all_employees(_tables(spark, root))


def projection_count_home_location(spark: SparkSession, root: str) -> DataFrame:
    """Open projections in each employee's home location, by call status."""
    return SC.projection_count_home_location(_tables(spark, root))


# ---- combined views

def sales_funnel_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Leads, opportunities, wins and losses per location, with the win rate."""
    return CB.sales_funnel_by_location(_tables(spark, root))


def dealer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: pipeline counts, won value and installed machines."""
    return CB.dealer_scorecard(_tables(spark, root))


def lead_source_pivot_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Leads per location with one count per lead source."""
    return CB.lead_source_pivot_by_location(_tables(spark, root))


def lead_drill_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All levels of the month, zone, dealer, assignee drill path for leads."""
    return CB.lead_drill_rollup(_tables(spark, root))


def call_report_drill_down(spark: SparkSession, root: str) -> DataFrame:
    """The drill path month, zone, dealer, assignee of all 15 call reports."""
    return CB.call_report_drill_down(_tables(spark, root))


def win_rate_by_equipment_type(spark: SparkSession, root: str) -> DataFrame:
    """Current-year wins, losses and win rate per equipment type."""
    return CB.win_rate_by_equipment_type(_tables(spark, root))


# ---- loads (write clean tables into a fresh folder of the shared work folder)

def call_register_load(spark: SparkSession, root: str) -> DataFrame:
    """Validated, de-duplicated call table per tenant, bad rows quarantined."""
    return LD.load_call_register(_tables(spark, root), run_dir(spark, "call_register_load"))


def asset_base_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct machines with their in-warranty contract count, per tenant."""
    return LD.load_asset_base(_tables(spark, root), run_dir(spark, "asset_base_load"))


def dimension_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Dimension tables published with declared schemas; rows read and kept."""
    return LD.load_dimensions(_tables(spark, root), run_dir(spark, "dimension_tables_load"))


# ---- calls through their status changes, and accounts

def open_call_followup(spark: SparkSession, root: str) -> DataFrame:
    """Open sales calls with the days since their last progress and the assignee's name."""
    return SH.open_call_followup(_tables(spark, root))


def lead_conversion_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Shares of each creation month's leads that were quoted, won and lost."""
    return SH.lead_conversion_by_cohort(_tables(spark, root))


def pipeline_month_end_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Open sales calls and their quoted value at every past month's end."""
    return SH.pipeline_month_end_snapshot(_tables(spark, root))


def customer_account_overview(spark: SparkSession, root: str) -> DataFrame:
    """Installed base, open leads and quotes, and won value of every machine owner."""
    return AC.customer_account_overview(_tables(spark, root))


# ---- data profiles

def approx_distinct_assets_by_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Calls and approximate distinct machines per dealer."""
    return PR.approx_distinct_assets_by_dealer(_tables(spark, root))


def approx_amount_quantiles_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of proforma amounts per location."""
    return PR.approx_amount_quantiles_by_location(_tables(spark, root))


def frequent_dealers(spark: SparkSession, root: str) -> DataFrame:
    """Dealers carrying at least 1 % of their tenant's calls."""
    return PR.frequent_dealers(_tables(spark, root))


def customer_contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer records linked through shared contact numbers."""
    return PR.customer_contact_clusters(_tables(spark, root))


# ---- streams (run over the files present, then return the maintained table)

def call_register_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Call register files loaded as a restartable stream into a clean table."""
    work = run_dir(spark, "call_register_stream_load")
    ST.load_call_stream(ST.read_call_stream(spark, root), f"{work}/out", f"{work}/checkpoint").wait()
    return ST.read_clean_calls(spark, f"{work}/out")


def lead_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lead counts per location and month, maintained from the call stream."""
    work = run_dir(spark, "lead_count_stream")
    agg = ST.lead_counts(ST.read_call_stream(spark, root), _tables(spark, root))
    ST.maintain(agg, f"{work}/out", f"{work}/checkpoint").wait()
    return ST.read_latest(spark, f"{work}/out",
                          ["company_id", "country_code", "company_location_code", "month"])


def win_loss_stream(spark: SparkSession, root: str) -> DataFrame:
    """Won and lost sales calls per dealer and month, maintained from the call stream."""
    work = run_dir(spark, "win_loss_stream")
    ST.maintain(ST.win_loss_counts(ST.read_call_stream(spark, root)),
                f"{work}/out", f"{work}/checkpoint").wait()
    return ST.read_latest(spark, f"{work}/out",
                          ["company_id", "country_code", "organogram_level_code", "month"])


def revenue_stream_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Revenue legs per location and month, maintained from the call stream."""
    work = run_dir(spark, "revenue_stream_by_location")
    agg = ST.revenue_by_location(ST.read_call_stream(spark, root), _tables(spark, root))
    ST.maintain(agg, f"{work}/out", f"{work}/checkpoint").wait()
    return ST.read_latest(spark, f"{work}/out",
                          ["company_id", "country_code", "company_location_code", "month"])


def call_status_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """The call table with each call's present status, merged from the stream of changes."""
    work = run_dir(spark, "call_status_stream_merge")
    CH.follow_changes(CH.read_changes(spark, root), f"{work}/changes", f"{work}/checkpoint").wait()
    return CH.merge_changes(_tables(spark, root), CH.present_changes(spark, f"{work}/changes"), f"{work}/out")


# ---- models

def opportunity_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Win probability of every open quoted opportunity (model saved with its hold-out AUC)."""
    return WM.train_and_score(_tables(spark, root), run_dir(spark, "opportunity_win_model")).scores


def lead_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lead forecast per tenant and location for the next six months."""
    return FC.forecast(_tables(spark, root))


# ---- mart, export and single requests

def report_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Every summary of every report for all tenants, written as one mart."""
    measures = MT.build_mart(_tables(spark, root), run_dir(spark, "report_mart_build"))
    return MT.mart_values(measures)


def scoped_report_mart(spark: SparkSession, root: str) -> DataFrame:
    """Every summary of every report for every employee scope, written as one mart."""
    return SM.scoped_report_mart(_tables(spark, root), run_dir(spark, "scoped_report_mart"))


def report_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Every report's summaries and details as JSON lines per tenant."""
    return EX.export_all(_tables(spark, root), run_dir(spark, "report_json_export"))


def report_spec_export(spark: SparkSession, root: str) -> DataFrame:
    """Every report for the screens, details with the usual fields and titles."""
    return EX.export_specified(_tables(spark, root), run_dir(spark, "report_spec_export"))


def report_request(spark: SparkSession, root: str) -> DataFrame:
    """Leads by location as the first location-scoped user (by tenant and
    employee id) sees them."""
    t = _tables(spark, root)
    users = (t.users().where(F.col("user_group_id").isin(*SC.LOCATION_ROLES))
             .orderBy("company_id", "country_code", "employee_id").limit(1).collect())
    if not users:
        users = t.users().orderBy("company_id", "country_code", "employee_id").limit(1).collect()
    u = users[0]
    req = RQ.ReportRequest(u.company_id, u.country_code, u.employee_id,
                           "sales_projection_count_lead", "company_location")
    return RQ.answer(t, req)


def machine_ageing_by_engineer(spark: SparkSession, root: str) -> DataFrame:
    """Installed machines per service engineer and ageing bucket."""
    return AG.machine_ageing_by_engineer(_tables(spark, root))


# ---- checks and repairs of the source tables

def table_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys that find no row in the table they refer to, counted for each tenant and column."""
    return CK.table_reference_check(_tables(spark, root), run_dir(spark, "table_reference_check"))


def call_warranty_audit(spark: SparkSession, root: str) -> DataFrame:
    """Calls whose warranty flag disagrees with the machine's contracts at that time."""
    return CK.call_warranty_audit(_tables(spark, root))


def customer_master_merge(spark: SparkSession, root: str) -> DataFrame:
    """One record for each customer who was entered several times, machines moved to it."""
    return AC.customer_master_merge(_tables(spark, root), run_dir(spark, "customer_master_merge"))


def call_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long sales calls stay in each stage, for each dealer."""
    return SH.call_stage_durations(_tables(spark, root))
