"""Reports on the status history, shared scans, the mart for every scope and the export
with chosen fields. All calls, machines and employees are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import call, multiset, rows, small_tables
from salesmart.functions.predicates import DEFAULT_AS_OF
from salesmart.operators.summary import spec_measures
from salesmart.plans import call_base as B
from salesmart.plans import call_reports as CR
from salesmart.plans import combined as CB
from salesmart.plans import export as EX
from salesmart.plans import scoped_mart as SM
from salesmart.plans import shared_scans
from salesmart.plans import status_history as SH
from salesmart.plans.request import REPORTS, ReportRequest, answer
from salesmart.streaming import calls as ST
from salesmart.streaming import status_changes as CH

TENANT = {"company_id": "acme", "country_code": "in"}


def change(call_ref_no: str, change_no: int, status: str | None, day: datetime, outcome=None) -> dict:
    return dict(TENANT, call_ref_no=call_ref_no, change_no=change_no, call_status=status,
                won_lost_indicator=outcome, changed_on_date=day)


# A was lost, opened again and won; B's later change carries an earlier time; C is blank.
CALLS = [call(call_ref_no="A", call_status="CO", won_lost_indicator="1", created_on_date=datetime(2026, 1, 5)),
         call(call_ref_no="B", call_status="QS", proforma_net_amount=None, created_on_date=datetime(2026, 1, 9)),
         call(call_ref_no=" ", call_status="O", created_on_date=datetime(2026, 1, 9))]
HISTORY = [change("A", 1, "O", datetime(2026, 1, 5)), change("A", 2, "CO", datetime(2026, 2, 3), "0"),
           change("A", 3, "QS", datetime(2026, 4, 1)), change("A", 4, "CO", datetime(2026, 5, 2), "1"),
           change("A", 3, "QS", datetime(2026, 4, 1)), change("B", 1, "O", datetime(2026, 3, 9)),
           change("B", 2, "QS", datetime(2026, 2, 1)), change("B", 3, None, datetime(2026, 6, 29)),
           change(" ", 1, "CO", datetime(2026, 2, 1), "1"), change("Z", 1, "O", datetime(2026, 2, 1))]


def history_tables(spark, scratch, **more):
    return small_tables(spark, scratch, call_register=CALLS, call_status_history=HISTORY, **more)


def test_reopened_leads_count_as_won_and_lost(spark, scratch):
    row, = SH.lead_conversion_by_cohort(history_tables(spark, scratch)).collect()
    assert (row.month, row.leads, row.quoted, row.won, row.lost) == ("2026-01", 3, 2, 1, 1)
    assert row.won_share == pytest.approx(1 / 3)


def test_month_ends_follow_the_highest_change_known_by_then(spark, scratch):
    found = SH.pipeline_month_end_snapshot(history_tables(spark, scratch)).collect()
    assert sorted((r.month, r.stage, r.calls, r.amount) for r in found) == [
        ("2026-01", "Not Progressed", 1, 1000), ("2026-02", "Quoted", 1, 0), ("2026-03", "Quoted", 1, 0),
        ("2026-04", "Quoted", 2, 1000), ("2026-05", "Quoted", 1, 0)]


def test_followup_ignores_changes_after_the_reporting_date(spark, scratch):
    names = [dict(TENANT, employee_id="P1", employee_name="Asha")]
    t = history_tables(spark, scratch, employee=names)
    now = {r.call_ref_no: r for r in SH.open_call_followup(t).collect()}
    assert {k: r.no_of_days for k, r in now.items()} == {"B": 1, " ": 172}
    assert {r.emp_name for r in now.values()} == {"Asha"}
    earlier = SH.open_call_followup(t, datetime(2026, 3, 1, 8)).collect()
    assert {r.call_ref_no: r.last_change for r in earlier} == {
        "B": datetime(2026, 2, 1), " ": datetime(2026, 1, 9)}


def test_merged_statuses_do_not_depend_on_order_or_restarts(spark, scratch):
    found = []
    for name, batches in {"one": [HISTORY], "late": [HISTORY[5:], HISTORY[:6], HISTORY[2:4]]}.items():
        source = Path(scratch, "changes", name)
        for k, batch in enumerate(batches):
            rows(spark, "call_status_history", batch).write.parquet(f"{source}/in/call_status_history{k}.parquet")
            CH.follow_changes(CH.read_changes(spark, f"{source}/in"), f"{source}/latest", f"{source}/ck").wait()
        t = history_tables(spark, scratch)
        merged = CH.merge_changes(t, CH.present_changes(spark, f"{source}/latest"), f"{source}/out")
        unknown = spark.read.parquet(f"{source}/out/changes_of_unknown_calls")
        assert [r.call_ref_no for r in unknown.collect()] == ["Z"]
        found.append(multiset(merged.toPandas()))
        assert CR.win_count_summary(CH.current_tables(t, merged)).where("summary_by = 'month'").first().value == 1
    assert found[0] == found[1]
    assert {(r.call_ref_no, r.call_status, r.won_lost_indicator, r.status_changed_on) for r in merged.collect()} == {
        ("A", "CO", "1", datetime(2026, 5, 2)), ("B", None, None, datetime(2026, 6, 29))}


def test_snapshot_and_later_batches_are_read_together(spark, scratch):
    def write(batch: int, values: dict[str, int]) -> None:
        spark.createDataFrame([(k, n, batch) for k, n in values.items()], f"k string, n int, {ST.BATCH} long"
                              ).write.mode("append").partitionBy(ST.BATCH).parquet(f"{scratch}/counts")
    write(0, {"a": 1, "b": 1})
    write(1, {"b": 2})
    ST.compact(spark, f"{scratch}/counts", ["k"], f"{scratch}/counts-snapshot")
    write(2, {"a": 5, "c": 1})
    both = ST.read_latest(spark, f"{scratch}/counts", ["k"], f"{scratch}/counts-snapshot")
    assert {r.k: r.n for r in both.collect()} == {"a": 5, "b": 2, "c": 1}


# ------------------------------------------------------------ all reports at once

LINKS = [dict(TENANT, link_type="EC", category_code_value="PUMP", type_code_value=kind) for kind in ("P", "Q")]
MODELS = [dict(TENANT, equipment_id="E1", equipment_category="PUMP", equipment_type="P"),
          dict(TENANT, equipment_id="E2", equipment_category="PUMP", equipment_type="Q"),
          dict(TENANT, company_id="beta", equipment_id="E1", equipment_category="PUMP", equipment_type="Q")]
STAGES = [dict(call_status="O"), dict(call_status="QS"), dict(call_status="CO", won_lost_indicator="1"),
          dict(call_status="CO", won_lost_indicator="0", charges_net_amount=None),
          dict(call_category="EQ", call_status="O", udf_float_2=1500.5)]
MANY = [call(call_ref_no=f"{k}-{n}", equipment_id=model, company_location_code=place, organogram_level_code=dealer,
             call_mapped_to_employee_id=person, udf_char_4=source, **stage)
        for k, stage in enumerate(STAGES) for n, (model, place, dealer, person, source) in enumerate([
            ("E1", "NORTH", "D1", "P1", "WEB"), ("E2", "NORTH", "D2", "P2", ""), ("E9", None, None, None, None),
            ("E2", "SOUTH", "D1", "P1", "FAIR"), ("E1", "NORTH", "D1", None, "FAIR")])]
MACHINES = [dict(TENANT, asset_id=f"M{k}", equipment_id=model, servicing_org_level_no=4,
                 servicing_org_level_code=dealer, installation_date=datetime(2020 + k, 1, 1))
            for k, (model, dealer) in enumerate([("E1", "D1"), ("E2", "D1"), ("E2", "D2"), ("E1", None)])]
ROLES = {"P1": "OEM_SENGG", "P2": "RM", "P3": "SCOORD-DLR", "P4": "RPM", "P5": "GM", "P6": "RSM", "P7": "RPM"}


def mapping(dealer: str, purpose: str, employee: str, kind: str) -> dict:
    return dict(TENANT, dealer_id=dealer, mapping_purpose_code=purpose, employee_id=employee,
                equipment_category="PUMP" if purpose.startswith("RPM") else "ALL", equipment_type=kind)


@pytest.fixture(scope="module")
def company(spark, scratch):
    return small_tables(
        spark, scratch, call_register=MANY + MANY[:3], category_type_link=LINKS, equipment=MODELS,
        asset_master=MACHINES,
        dealer_company_location_mapping=[dict(TENANT, dealer_id="D1", company_location_code=c) for c in ("NORTH", "WEST")],
        employee=[dict(TENANT, employee_id=e, location_code=None if e == "P6" else "NORTH", organogram_level_no=4,
                       organogram_level_code="D1") for e in ROLES],
        users=[dict(TENANT, user_id=e, employee_id=e, user_group_id=role) for e, role in ROLES.items()],
        dealer_mapping_to_employee=[mapping("D1", "OEMSEMAPPING", "P1", "ALL"),
                                    mapping("D1", "RPMDLRPRODMAPPING", "P4", "Q")])


def test_shared_scans_equal_each_report_by_itself(company):
    found = shared_scans.call_measures(company, DEFAULT_AS_OF).toPandas()
    for spec in CR.CALL_SUMMARIES:
        alone = spec_measures(spec, spec.rows(company, DEFAULT_AS_OF), DEFAULT_AS_OF).toPandas()
        assert len(alone)
        assert multiset(found[found.report == spec.name][list(alone.columns)]) == multiset(alone)


def test_details_of_all_reports_come_from_three_scans(company, monkeypatch):
    def line(columns):
        return F.to_json(F.struct(*[column.alias(name) for name, column in columns.items()]))

    reads = []
    distinct_calls = B.distinct_calls
    monkeypatch.setattr(B, "distinct_calls", lambda t, calls: reads.append(calls) or distinct_calls(t, calls))
    found = shared_scans.detail_lines(company, DEFAULT_AS_OF, line).toPandas()
    assert len(reads) == 3
    assert found.report.nunique() > 10
    for report in REPORTS.values():
        if report.summary in CR.CALL_SUMMARIES:
            alone = report.detail(company, DEFAULT_AS_OF)
            alone = alone.select(line({name: F.col(name) for name in alone.columns}).alias("line")).toPandas()
            assert multiset(found[found.report == report.summary.name][["line"]]) == multiset(alone)


def test_exports_read_the_stored_calls_three_times_for_all_details(company, scratch, monkeypatch):
    reads = []
    distinct_calls = B.distinct_calls
    monkeypatch.setattr(B, "distinct_calls", lambda t, calls: reads.append(calls) or distinct_calls(t, calls))
    EX.export_all(company, f"{scratch}/few-scans")
    # Once to store them, three times for the summaries and three times for the details.
    assert len(reads) == 7


def test_each_scope_sees_what_a_request_answers(company, scratch):
    mart = SM.scoped_report_mart(company, f"{scratch}/scoped-mart").toPandas()
    assert set(zip(mart.scope_kind, mart.scope_value)) == {
        ("ENGINEER", "P1"), ("LOCATION", "NORTH"), ("DEALER", "D1"), ("RPM", "P4"), ("RPM", "P7"), ("ALL", None)}
    scope_of = {"P1": "ENGINEER", "P2": "LOCATION", "P3": "DEALER", "P4": "RPM", "P5": "ALL"}
    for employee, kind in scope_of.items():
        seen = mart[(mart.scope_kind == kind) & (mart.scope_value != "P7")]
        for name in ("sales_projection_count_lead", "sales_projection_value", "machine_ageing_count",
                     "sales_projection_count_lead_leadsourcep"):
            want = answer(company, ReportRequest("acme", "in", employee, name, "equipment_type")).toPandas()
            own = seen[(seen.report == REPORTS[name].summary.name) & (seen.summary_by == "equipment_type")]
            own = own.rename(columns={"series": "series_name"})[list(want.columns)]
            assert multiset(own) == multiset(want), (employee, name)


def test_employees_who_see_the_same_products_are_served_together(spark, company, scratch):
    more = [f"Q{k}" for k in range(20)]
    place = dict(TENANT, location_code="NORTH", organogram_level_no=4, organogram_level_code="D1")
    t = company.with_frame("employee", company.employee().union(
        rows(spark, "employee", [dict(place, employee_id=e) for e in more])))
    t = t.with_frame("users", t.users().union(
        rows(spark, "users", [dict(TENANT, user_id=e, employee_id=e, user_group_id="RPM") for e in more])))
    views = {tuple(sorted(r.employees)): (r._cats, r._types) for r in SM.product_scopes(t).collect()}
    assert views == {("P4",): (["PUMP"], ["Q"]), ("P7", *sorted(more)): ([], [])}
    sums = SM.product_scope_sums(t, DEFAULT_AS_OF).toPandas()
    each = [multiset(part.drop(columns="scope_value")) for name, part in sums.groupby("scope_value") if name != "P4"]
    assert len(each) == 21 and all(part == each[0] for part in each)


def test_counts_of_a_drill_level_add_up_and_shares_to_a_hundred(company):
    found = CB.call_report_drill_down(company).toPandas()
    assert set(found.report) == {spec.name for spec in CR.CALL_SUMMARIES}
    counts = found[found.report.str.contains("count|by_source")]
    for _, levels in counts.groupby("report"):
        assert levels.groupby("level").value.sum().nunique() == 1
    shares = found[found.report == "lead_source_share_summary"]
    groups = shares.groupby(["level", "month", "zone", "dealer", "assignee"], dropna=False).value.sum()
    assert groups.to_numpy() == pytest.approx(100, abs=0.03)
    null_zone = found[(found.level == 1) & found.zone.isna() & (found.report == "lead_count_summary")]
    assert null_zone.value.tolist() == [1]


def test_specified_fields_keep_their_order_titles_and_text(spark, scratch):
    odd = dict(TENANT, company_id="007")
    t = small_tables(spark, scratch, call_register=[
        call(**odd, call_ref_no='Ü "1"\\\n', asset_id=None, charges_net_amount=Decimal("2.5000"),
             call_status="CO", won_lost_indicator="1")])
    fields = [("charge_amount", "Amount"), ("asset_id", "Machine"), ("call_ref_no", "Call")]
    lines = EX.export_specified(t, f"{scratch}/specified", fields).collect()
    found = {r.report: r.line for r in lines}
    assert {r.company_id for r in lines} == {"007"}
    assert found == {
        "win_detail": '{"Machine":null,"Call":"Ü \\"1\\"\\\\\\n"}',
        "win_value_detail": '{"Amount":"2.5000","Machine":null,"Call":"Ü \\"1\\"\\\\\\n"}',
        "win_vs_lost_count_detail": '{"Machine":null,"Call":"Ü \\"1\\"\\\\\\n"}',
        "win_vs_lost_value_detail": '{"Amount":"2.5000","Machine":null,"Call":"Ü \\"1\\"\\\\\\n"}'}
    summary = spark.read.text(f"{scratch}/specified/summary").where("report = 'sales_projection_count_win'")
    assert {"summary_by": "NORTH", "summary_name": "NORTH", "count": "1"} in [
        json.loads(r.value) for r in summary.collect()]
    for wrong in ([("call_ref", "Call")], [("asset_id", "X"), ("comp_loc", "X")]):
        with pytest.raises(ValueError):
            EX.export_specified(t, f"{scratch}/wrong", wrong)
