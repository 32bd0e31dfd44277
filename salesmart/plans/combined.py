"""Reports that combine several report definitions in one pass.

Instead of running each underlying report and joining the results, the
union of their filters is scanned once, each row is classified, and
conditional aggregates give every measure. Inputs with different grains
(calls and machines) are combined by a union of partial results followed
by one aggregation, which keeps NULL group keys together and needs no
full outer join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import MONEY_TYPE, row_count, whole_thousands
from salesmart.functions.labels import OLDEST_BUCKET, year_month_key
from salesmart.functions.predicates import DEFAULT_AS_OF, UNKNOWN, WON
from salesmart.operators.summary import SummarySpec, measure_value
from salesmart.plans import ageing as AG
from salesmart.plans import call_base as B
from salesmart.plans import call_reports as CR
from salesmart.plans import shared_scans
from salesmart.sources.tables import Tables

TENANT = ["company_id", "country_code"]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _rate(won: Column, lost: Column) -> Column:
    total = won + lost
    return F.when(total > 0, F.round(won.cast("double") / total, 4))


def pipeline_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leads, opportunities (all years), wins and losses (current year) in
    one left-matched relation with boolean stage columns."""
    lead, opp = B.lead_calls(), B.opportunity_calls()
    won, lost = B.closed_calls("1", as_of), B.closed_calls("0", as_of)
    rows = B.left_matched_calls(t, lead | opp | won | lost)
    return rows.select("*", lead.alias("_lead"), opp.alias("_opp"),
                       won.alias("_won"), lost.alias("_lost"))


def sales_funnel_by_location(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leads, opportunities, wins and losses per location, with the win rate."""
    out = pipeline_rows(t, as_of).groupBy(*TENANT, "company_location_code").agg(
        _count_if(F.col("_lead")).alias("leads"), _count_if(F.col("_opp")).alias("opportunities"),
        _count_if(F.col("_won")).alias("wins"), _count_if(F.col("_lost")).alias("losses"))
    return out.withColumn("win_rate", _rate(F.col("wins"), F.col("losses")))


def dealer_scorecard(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per dealer: leads, opportunities, wins, won value (thousands),
    losses, installed machines and machines unchecked for over three years."""
    zero = F.lit(0).cast("bigint")
    won_amount = F.when(F.col("_won"), F.coalesce("charges_net_amount",
                                                  F.lit(0).cast(MONEY_TYPE)))
    calls = (pipeline_rows(t, as_of)
             .groupBy(*TENANT, F.col("organogram_level_code").alias("dealer"))
             .agg(_count_if(F.col("_lead")).alias("leads"),
                  _count_if(F.col("_opp")).alias("opportunities"),
                  _count_if(F.col("_won")).alias("wins"),
                  F.sum(won_amount).alias("_won_sum"),
                  _count_if(F.col("_lost")).alias("losses"))
             .select(*TENANT, "dealer", "leads", "opportunities", "wins", "_won_sum", "losses",
                     zero.alias("machines"), zero.alias("machines_three_plus")))
    machines = (AG.ageing_base(t, as_of)
                .groupBy(*TENANT, F.col("servicing_org_level_code").alias("dealer"))
                .agg(row_count().alias("machines"),
                     _count_if(F.col("ageing_period") == OLDEST_BUCKET).alias("machines_three_plus"))
                .select(*TENANT, "dealer", zero.alias("leads"), zero.alias("opportunities"),
                        zero.alias("wins"), F.lit(None).cast("decimal(24,4)").alias("_won_sum"),
                        zero.alias("losses"), "machines", "machines_three_plus"))
    both = calls.unionByName(machines).groupBy(*TENANT, "dealer").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("leads", "opportunities", "wins")],
        F.sum("_won_sum").alias("_won_sum"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("losses", "machines", "machines_three_plus")])
    value_k = F.coalesce(whole_thousands(F.col("_won_sum")), zero)
    return both.select(*TENANT, "dealer", "leads", "opportunities", "wins",
                       value_k.alias("win_value_k"), "losses", "machines", "machines_three_plus")


def lead_source_pivot_by_location(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leads per location with a map of lead source -> count (NULL and blank
    sources both under 'ZZZ'), as the stacked lead-source chart draws it.
    The map holds one entry per distinct source of the location."""
    src = F.col("udf_char_4")
    source = F.when(src.isNull() | (src == ""), F.lit(UNKNOWN)).otherwise(src)
    per_source = (CR.lead_rows(t)
                  .groupBy(*TENANT, F.col("company_location_code").alias("group_value"),
                           source.alias("series_name"))
                  .agg(row_count().alias("n")))
    return (per_source.groupBy(*TENANT, "group_value")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("series_name", "n"))))
                 .alias("by_source"),
                 F.sum("n").cast("bigint").alias("total"))
            .select(*TENANT, "group_value",
                    F.coalesce("group_value", F.lit(UNKNOWN)).alias("summary_name"),
                    "by_source", "total"))


DRILL_PATH = ["month", "zone", "dealer", "assignee"]


def lead_drill_rollup(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every level of the drill path month -> zone -> dealer -> assignee for
    leads, in one ROLLUP-style aggregation per tenant. Level k groups by the
    first k+1 path columns; deeper columns are NULL."""
    rows = CR.lead_rows(t).select(
        *TENANT, year_month_key("created_on_date").alias("month"),
        F.col("company_location_code").alias("zone"),
        F.col("organogram_level_code").alias("dealer"),
        F.col("call_mapped_to_employee_id").alias("assignee"))
    sets = [TENANT + DRILL_PATH[: k + 1] for k in range(len(DRILL_PATH))]
    agg = rows.groupingSets(sets, *TENANT, *DRILL_PATH).agg(
        row_count().alias("n"),
        *[F.grouping(c).alias(f"_g_{c}") for c in DRILL_PATH])
    level = sum((1 - F.col(f"_g_{c}")) for c in DRILL_PATH) - 1
    return agg.select(*TENANT, level.cast("int").alias("level"), *DRILL_PATH, "n")


def call_report_drill_down(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every level of the drill path for all 15 call reports, from the rows of their
    location summaries. Level k groups by the first k + 1 path columns; deeper columns
    are NULL. Shares are of the rows of the same group.

    Rows are summed once for the deepest level, and the other levels add up those
    sums."""
    specs = shared_scans.SPECS.values()

    def in_location_mode(spec: SummarySpec) -> Column:
        where = next(m.where for m in spec.modes(as_of) if m.name == "company_location")
        return F.lit(True) if where is None else where

    rows = shared_scans.report_rows(t, as_of)
    deepest = (rows.where(shared_scans.by_report(in_location_mode, specs))
               .groupBy(*TENANT, "report", year_month_key("created_on_date").alias("month"),
                        F.col("company_location_code").alias("zone"),
                        F.col("organogram_level_code").alias("dealer"),
                        F.col("call_mapped_to_employee_id").alias("assignee"),
                        F.col("series_value").alias("series"))
               .agg(row_count().alias("n"), F.sum("amount").alias("amount")))
    levels = deepest.withColumn("level", F.explode(F.array(*map(F.lit, range(len(DRILL_PATH))))))
    path = [F.when(F.col("level") >= k, F.col(c)).alias(c) for k, c in enumerate(DRILL_PATH)]
    sums = (levels.groupBy(*TENANT, "report", "level", *path, "series")
            .agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(38,4)").alias("amount")))
    group = [*TENANT, "report", "level", *DRILL_PATH]
    value = shared_scans.by_report(lambda spec: measure_value(spec.measure, group).cast("double"), specs)
    return sums.select(*group, "series", value.alias("value"))


def win_rate_by_equipment_type(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current-year wins and losses per equipment type and the win rate."""
    won = F.col("won_lost_indicator") == WON
    out = CR.won_lost_rows(t, as_of).groupBy(*TENANT, "equipment_type").agg(
        _count_if(won).alias("won"), _count_if(~won).alias("lost"))
    return out.withColumn("win_rate", _rate(F.col("won"), F.col("lost")))
