"""Algebraic checks over the sf0.01 tables: every mode of a count report
adds up to the same total, shares add up to 100, a role never sees more
than the unrestricted view, and the ageing detail has one row per
machine."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.plans import ageing as AG
from salesmart.plans import call_reports as CR
from salesmart.plans import scope as SC
from salesmart.sources.tables import Tables


def _totals(df):
    totals = defaultdict(dict)
    for r in df.groupBy("company_id", "country_code", "summary_by").agg(
            F.sum("value").alias("total")).collect():
        totals[(r.company_id, r.country_code)][r.summary_by] = r.total
    return totals


def test_every_mode_adds_up_to_the_base_rows(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    for report in (CR.lead_count_summary, CR.opportunity_count_summary, CR.win_count_summary,
                   CR.lost_count_summary, CR.projection_count_summary,
                   CR.lead_source_count_summary, CR.win_vs_lost_count_summary):
        for tenant, by_mode in _totals(report(t)).items():
            assert len(set(by_mode.values())) == 1, (report.__name__, tenant, by_mode)
    base = CR.lead_rows(t).groupBy("company_id", "country_code").count().collect()
    lead_totals = _totals(CR.lead_count_summary(t))
    assert {(r.company_id, r.country_code): r["count"] for r in base} == {
        k: v["company_location"] for k, v in lead_totals.items()}


def test_shares_add_up_to_hundred(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    sums = (CR.lead_source_share_summary(t)
            .groupBy("company_id", "country_code", "summary_by", "group_value")
            .agg(F.sum("value").alias("s")).collect())
    assert sums and all(abs(r.s - 100) <= 0.01 * 20 for r in sums)


def test_a_role_never_sees_more_than_everything(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    scoped = SC.scoped_lead_counts_all_employees(t).collect()
    everything = {(r.company_id, r.country_code, r.group_value): r.value
                  for r in CR.lead_count_summary(t).where("summary_by = 'company_location'").collect()}
    assert scoped
    for r in scoped:
        assert r.n <= everything[(r.company_id, r.country_code, r.company_location_code)]


def test_ageing_detail_one_row_per_machine(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    detail = AG.machine_ageing_detail(t)
    machines = AG.machine_ageing_rows(t).where(F.col("company_location_code").isNotNull())
    assert detail.count() == machines.count()
    assert detail.select("company_id", "country_code", "asset_id").distinct().count() == detail.count()


def test_drill_levels_sum_to_their_parent(spark, data_dir):
    from salesmart.plans import combined as CB
    t = Tables(spark, str(data_dir / "sf0.01"))
    rows = CB.lead_drill_rollup(t).collect()
    path = ["month", "zone", "dealer", "assignee"]
    by_level = defaultdict(dict)
    for r in rows:
        key = (r.company_id, r.country_code) + tuple(r[c] for c in path[: r.level + 1])
        by_level[r.level][key] = r.n
    for level in (1, 2, 3):
        sums = defaultdict(int)
        for key, n in by_level[level].items():
            sums[key[:-1]] += n
        assert sums == by_level[level - 1]


def test_pivot_totals_equal_leads_per_location(spark, data_dir):
    from salesmart.plans import combined as CB
    t = Tables(spark, str(data_dir / "sf0.01"))
    pivot = {(r.company_id, r.country_code, r.group_value): (r.total, sum(r.by_source.values()))
             for r in CB.lead_source_pivot_by_location(t).collect()}
    leads = {(r.company_id, r.country_code, r.group_value): r.value
             for r in CR.lead_count_summary(t).where("summary_by = 'company_location'").collect()}
    assert {k: v[0] for k, v in pivot.items()} == leads
    assert all(total == by_source for total, by_source in pivot.values())
