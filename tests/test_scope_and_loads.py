"""Role scopes, request filters and the loaders, on small tables built here."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from frames import call, small_tables
from salesmart.plans import request as RQ
from salesmart.plans import scope as SC
from salesmart.sources import loaders as LD
from salesmart.sources.tables import Tables

LINKS = [dict(link_type="EC", company_id="acme", country_code="in",
              category_code_value="COMPRESSOR", type_code_value="SCREW")]
EQUIPMENT = [dict(equipment_id="E1", company_id="acme", country_code="in",
                  equipment_category="COMPRESSOR", equipment_type="SCREW")]


def emp(eid, loc=None, lvl=4, code=None):
    return dict(employee_id=eid, company_id="acme", country_code="in", employee_name=f"n{eid}",
                location_code=loc, organogram_level_no=lvl, organogram_level_code=code)


def user(uid, eid, role):
    return dict(user_id=uid, company_id="acme", country_code="in", employee_id=eid,
                user_group_id=role, active_ind=True)


PEOPLE = dict(
    employee=[emp("E1", code="D1"), emp("E2", loc="NORTH"), emp("E3"), emp("E4", loc="SOUTH")],
    users=[user("u1", "E1", "DLRCORDASQ"), user("u2", "E2", "RSM"), user("u3", "E3", "OEM_SENGG"),
           user("u4", "E4", "GM"), user("u5", "E2", "CCMGR"), user("u6", "E9", "RM")])

CALLS = [call(call_ref_no="a", organogram_level_code="D1", company_location_code="NORTH",
              call_mapped_to_employee_id="E3"),
         call(call_ref_no="b", organogram_level_code="D2", company_location_code="NORTH"),
         call(call_ref_no="c", organogram_level_code="D1", company_location_code=None),
         call(call_ref_no="d", organogram_level_code="D3", company_location_code="SOUTH",
              call_mapped_to_employee_id="E3"),
         call(call_ref_no="x", company_id="beta")]


def test_employee_scope_one_row_per_role(spark, scratch):
    t = small_tables(spark, scratch, **PEOPLE)
    got = {(r.employee_id, r.user_group_id): (r.scope_kind, r.level_no, r.level_code, r.location,
                                              r.mapped_employee)
           for r in SC.employee_scope(t).collect()}
    assert got == {("E1", "DLRCORDASQ"): ("DEALER", 4, "D1", None, None),
                   ("E2", "RSM"): ("LOCATION", None, None, "NORTH", None),
                   ("E3", "OEM_SENGG"): ("ENGINEER", None, None, None, "E3"),
                   ("E4", "GM"): ("ALL", None, None, None, None),
                   ("E2", "CCMGR"): ("ALL", None, None, None, None),
                   ("E9", "RM"): ("LOCATION", None, None, None, None)}


def test_scoped_lead_counts_for_all_employees(spark, scratch):
    t = small_tables(spark, scratch, call_register=CALLS, category_type_link=LINKS,
                     equipment=EQUIPMENT, **PEOPLE)
    got = {(r.employee_id, r.user_group_id, r.company_location_code): r.n
           for r in SC.scoped_lead_counts_all_employees(t).collect()}
    assert got == {("E1", "DLRCORDASQ", "NORTH"): 1, ("E1", "DLRCORDASQ", None): 1,
                   ("E2", "RSM", "NORTH"): 2,
                   ("E3", "OEM_SENGG", "NORTH"): 1, ("E3", "OEM_SENGG", "SOUTH"): 1,
                   ("E4", "GM", "NORTH"): 2, ("E4", "GM", None): 1, ("E4", "GM", "SOUTH"): 1,
                   ("E2", "CCMGR", "NORTH"): 2, ("E2", "CCMGR", None): 1,
                   ("E2", "CCMGR", "SOUTH"): 1}


def test_rpm_product_scope_null_matches_nothing(spark, scratch):
    def m(cat, typ, emp_id="E5"):
        return dict(dealer_id="D1", company_id="acme", country_code="in",
                    mapping_purpose_code="RPMDLRPRODMAPPING", employee_id=emp_id,
                    equipment_category=cat, equipment_type=typ)
    t = small_tables(spark, scratch, users=[user("u", "E5", "RPM"), user("v", "E6", "RM")],
                     category_type_link=LINKS + [dict(link_type="EC", company_id="acme",
                                                      country_code="in", category_code_value="ALL",
                                                      type_code_value="FAN")],
                     dealer_mapping_to_employee=[m("COMPRESSOR", None), m(None, "SCREW"),
                                                 m("ALL", "ALL"), m("COMPRESSOR", "SCREW", "E6")])
    got = sorted((r.employee_id, r.kind, r.value) for r in SC.rpm_product_scope(t).collect())
    assert got == [("E5", "CATEGORY", "ALL"), ("E5", "CATEGORY", "COMPRESSOR"),
                   ("E5", "TYPE", "SCREW")]
    # With NOT IN semantics a NULL mapping keeps every reportable value.
    wide = sorted((r.employee_id, r.kind, r.value)
                  for r in SC.rpm_product_scope(t, null_keeps_all=True).collect())
    assert wide == [("E5", "CATEGORY", "ALL"), ("E5", "CATEGORY", "COMPRESSOR"),
                    ("E5", "TYPE", "FAN"), ("E5", "TYPE", "SCREW")]


def test_request_applies_role_and_explicit_filters(spark, scratch):
    t = small_tables(spark, scratch, call_register=CALLS, category_type_link=LINKS,
                     equipment=EQUIPMENT, **PEOPLE)

    def ask(eid, mode="company_location", **filters):
        req = RQ.ReportRequest("acme", "in", eid, "sales_projection_count_lead", mode,
                               RQ.Filters(**filters))
        return {r.group_value: r.value for r in RQ.answer(t, req).collect()}

    assert ask("E1") == {"NORTH": 1, None: 1}            # dealer D1
    assert ask("E2") == {"NORTH": 2}                      # most restrictive of E2's roles
    req = RQ.ReportRequest("acme", "in", "E2", "sales_projection_count_lead", "company_location",
                           role="CCMGR")
    assert {r.group_value: r.value for r in RQ.answer(t, req).collect()} == {
        "NORTH": 2, None: 1, "SOUTH": 1}
    assert ask("E4") == {"NORTH": 2, None: 1, "SOUTH": 1}
    assert ask("E4", location="SOUTH") == {"SOUTH": 1}
    assert ask("E4", location="HOME") == {"SOUTH": 1}     # E4 lives in SOUTH
    assert ask("E3", location="HOME") == {}               # no home location: nothing
    ordered = RQ.answer(t, RQ.ReportRequest("acme", "in", "E4", "sales_projection_count_lead",
                                            "month_wise")).collect()
    assert [r.group_value for r in ordered] == sorted(r.group_value for r in ordered)
    detail = RQ.answer(t, RQ.ReportRequest("acme", "in", "E1", "sales_projection_count_lead"))
    assert sorted(r.call_ref_no for r in detail.collect()) == ["a", "c"]
    with pytest.raises(ValueError):
        RQ.answer(t, RQ.ReportRequest("acme", "in", "E1", "no_such_report", "company_location"))
    with pytest.raises(ValueError):
        RQ.answer(t, RQ.ReportRequest("acme", "in", "E1", "sales_projection_count_lead", "ageing_period"))


def test_call_loader_quarantines_dedupes_and_flags(spark, scratch):
    # Made-up rows: blank and missing identifiers, exact copies, reused numbers.
    rows = [call(call_ref_no="A"), call(call_ref_no="A"), call(call_ref_no="A", remarks="other"),
            call(call_ref_no="B"), call(call_ref_no="  "), call(call_ref_no=None),
            call(call_ref_no="C", company_id=" "), call(call_ref_no="D", country_code=None)]
    t = small_tables(spark, scratch, call_register=rows)
    out = f"{scratch}/load-calls"
    first = LD.load_call_register(t, out)
    got = sorted(((r.call_ref_no, r.remarks or "", r.dup_key) for r in first.collect()))
    assert got == [("A", "", True), ("A", "other", True), ("B", "", False)]
    assert spark.read.parquet(f"{out}/call_register_quarantine").count() == 4
    again = LD.load_call_register(t, out)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert sorted(p.name for p in Path(out, "call_register").iterdir()
                  if p.name.startswith("company_id=")) == ["company_id=acme"]


def test_asset_loader_counts_exact_iw_contracts(spark, scratch):
    def a(aid):
        return dict(asset_id=aid, company_id="acme", country_code="in")

    def c(no, aid, ctype, start=datetime(2026, 1, 1), end=datetime(2025, 1, 1)):
        return dict(contract_no=no, company_id="acme", country_code="in", asset_id=aid,
                    contract_type=ctype, effective_from_date=start, effective_to_date=end)
    t = small_tables(spark, scratch, asset_master=[a("M1"), a("M1"), a("M2"), a(None)],
                     asset_service_contract=[c("1", "M1", "IW"), c("1", "M1", "IW"),
                                             c("2", "M1", "iw"), c("3", "M1", "IW "),
                                             c("4", "M2", "AMC")])
    out = LD.load_asset_base(t, f"{scratch}/load-assets")
    assert sorted((r.asset_id, r.iw_contracts) for r in out.collect()) == [("M1", 1), ("M2", 0)]


def test_dimension_load_reports_rows(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    got = {r.table_name: (r.rows_read, r.rows_published)
           for r in LD.load_dimensions(t, f"{scratch}/dims").collect()}
    assert set(got) == set(LD.DIMENSIONS)
    assert all(read >= kept > 0 for read, kept in got.values())


def test_json_export_keeps_nulls(spark, data_dir, scratch):
    from salesmart.plans import export as EX
    t = Tables(spark, str(data_dir / "sf0.001"))
    lines = EX.export_report(t, "sales_projection_count_lead", f"{scratch}/json")
    summary = [json.loads(r.json) for r in lines.where("kind = 'summary'").collect()]
    assert summary and all(set(s) == {"summary_by", "summary_name", "count"} for s in summary)
    detail = [json.loads(r.json) for r in lines.where("kind = 'detail'").collect()]
    assert detail and all("comp_loc" in d for d in detail)


def test_json_export_holds_every_report(spark, data_dir):
    from salesmart.plans import ageing as AG
    from salesmart.plans import catalog
    root = str(data_dir / "sf0.001")
    lines = catalog.report_json_export(spark, root)
    found = {(r.report, r.kind): r["count"] for r in lines.groupBy("report", "kind").count().collect()}
    assert set(found) == {(report, kind) for report in RQ.REPORTS for kind in ("summary", "detail")}
    assert found[RQ.MACHINE_REPORT, "detail"] == AG.machine_ageing_detail(Tables(spark, root)).count()


def test_product_scoped_role_sees_only_mapped_products(spark, scratch):
    links = LINKS + [dict(link_type="EC", company_id="acme", country_code="in",
                          category_code_value="COMPRESSOR", type_code_value="PISTON")]
    equipment = EQUIPMENT + [dict(equipment_id="E2", company_id="acme", country_code="in",
                                  equipment_category="COMPRESSOR", equipment_type="PISTON")]
    mapping = [dict(dealer_id="D1", company_id="acme", country_code="in",
                    mapping_purpose_code="RPMDLRPRODMAPPING", employee_id="E7",
                    equipment_category="COMPRESSOR", equipment_type="PISTON")]
    t = small_tables(spark, scratch, call_register=[call(call_ref_no="a"),
                                                    call(call_ref_no="b", equipment_id="E2")],
                     category_type_link=links, equipment=equipment,
                     employee=[emp("E7", loc="NORTH"), emp("E8", loc="NORTH")],
                     users=[user("u7", "E7", "RPM"), user("u8", "E8", "RM")],
                     dealer_mapping_to_employee=mapping)

    def types(eid):
        req = RQ.ReportRequest("acme", "in", eid, "sales_projection_count_lead", "equipment_type")
        return {r.group_value: r.value for r in RQ.answer(t, req).collect()}
    # Outside the mapped products the lead stays, as unknown equipment.
    assert types("E7") == {"PISTON": 1, "ZZZ": 1}
    assert types("E8") == {"PISTON": 1, "SCREW": 1}


def test_request_filters_and_unrestricted_view(spark, data_dir):
    from salesmart.plans import ageing as AG
    from salesmart.plans import call_reports as CR
    t = Tables(spark, str(data_dir / "sf0.01"))
    everyone = (t.users().join(SC.employee_scope(t).where("scope_kind = 'ALL'"),
                               ["company_id", "country_code", "employee_id", "user_group_id"], "left_semi")
                .orderBy("company_id", "country_code", "employee_id").first())
    if everyone is None:
        pytest.skip("no unrestricted user in these tables")
    co, cc, eid = everyone.company_id, everyone.country_code, everyone.employee_id

    def ask(report, mode, **filters):
        req = RQ.ReportRequest(co, cc, eid, report, mode, RQ.Filters(**filters), role=everyone.user_group_id)
        return {r.group_value: r.value for r in RQ.answer(t, req).collect()}

    full = {r.group_value: r.value for r in CR.lead_count_summary(t).where(
        f"summary_by = 'company_location' AND company_id = '{co}' AND country_code = '{cc}'").collect()}
    assert ask("sales_projection_count_lead", "company_location") == full
    warranty = ask("sales_projection_count_lead", "asset_status", warranty="Out of Warranty")
    assert set(warranty) <= {"false", None} and warranty
    months = ask("sales_projection_count_win", "month", month="Mar")
    assert set(months) <= {"3"}
    sources = ask("sales_projection_leadsource", "lead_source", lead_source="WEB")
    assert set(sources) <= {"WEB"}
    unknown = ask("sales_projection_count_lead", "equipment_type", equipment_type="ZZZ")
    assert set(unknown) <= {"ZZZ"}
    ages = ask("machine_ageing_count", "ageing_period", ageing_period="Three+ Yr")
    every_age = {r.group_value: r.value for r in AG.machine_ageing_summary(t).where(
        f"summary_by = 'ageing_period' AND company_id = '{co}' AND country_code = '{cc}'").collect()}
    assert ages == {"Three+ Yr": every_age["Three+ Yr"]}
