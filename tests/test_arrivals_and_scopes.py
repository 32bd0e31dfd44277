"""Tables stored as folders, scopes in requests, restarts and reporting dates."""

from __future__ import annotations

import decimal
from datetime import datetime
from pathlib import Path

import pytest

from salesmart.operators.joins import bounded_broadcast
from salesmart.plans import ageing as AG
from salesmart.plans import mart as MT
from salesmart.plans import win_model as WM
from salesmart.plans.request import Filters, ReportRequest, answer
from salesmart.sources.loaders import write_once
from salesmart.streaming import calls as ST
from frames import call, rows, small_tables

TENANT = {"company_id": "acme", "country_code": "in"}
EQUIPMENT = {**TENANT, "equipment_id": "E1", "equipment_category": "PUMP", "equipment_type": "P"}
LINK = {**TENANT, "link_type": "EC", "category_code_value": "PUMP", "type_code_value": "P"}


def machine(asset: str, dealer: str) -> dict:
    return {**TENANT, "asset_id": asset, "equipment_id": "E1", "servicing_org_level_no": 4,
            "servicing_org_level_code": dealer, "installation_date": datetime(2024, 1, 1)}


def engineer(dealer: str, employee: str) -> dict:
    return {**TENANT, "dealer_id": dealer, "mapping_purpose_code": "OEMSEMAPPING",
            "employee_id": employee, "equipment_category": "ALL", "equipment_type": "ALL"}


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    source = Path(scratch, "folder-shaped")
    arrived = rows(spark, "call_register", [call(call_ref_no=str(k)) for k in range(8)])
    arrived.repartition(4).write.parquet(f"{source}/call_register.parquet")
    # Rows that an earlier load set aside.
    arrived.write.parquet(f"{source}/call_register_quarantine")
    ST.load_call_stream(ST.read_call_stream(spark, str(source)), f"{scratch}/folder-out",
                        f"{scratch}/folder-checkpoint").wait()
    assert ST.read_clean_calls(spark, f"{scratch}/folder-out").count() == 8


def test_stream_reads_every_extract_but_the_quarantine_table(spark, scratch):
    source = Path(scratch, "extract-names")
    names = ["", "2", "_1", "_q1", "_", "_quarter", "_quarantine_2", "_quarantine"]
    for k, name in enumerate(names):
        end = "" if name == "_quarantine" else ".parquet"
        rows(spark, "call_register", [call(call_ref_no=str(k))]).write.parquet(
            f"{source}/call_register{name}{end}")
    ST.load_call_stream(ST.read_call_stream(spark, str(source)), f"{scratch}/names-out",
                        f"{scratch}/names-checkpoint").wait()
    found = {names[int(r.call_ref_no)] for r in ST.read_clean_calls(spark, f"{scratch}/names-out").collect()}
    assert found == set(names[:-1])


def test_machine_without_a_type_gets_the_engineer_for_all(spark, scratch):
    t = small_tables(spark, scratch, asset_master=[machine("M1", "D1")],
                     equipment=[{**EQUIPMENT, "equipment_type": None}],
                     dealer_mapping_to_employee=[engineer("D1", "X1")])
    assert [r.mapped_to_employee for r in AG.asset_service_engineer(t).collect()] == ["X1"]


def test_engineer_sees_own_machines_only(spark, scratch):
    t = small_tables(
        spark, scratch, asset_master=[machine("M1", "D1"), machine("M2", "D2")],
        equipment=[EQUIPMENT], category_type_link=[LINK],
        dealer_mapping_to_employee=[engineer("D1", "X1"), engineer("D2", "X2")],
        dealer_company_location_mapping=[{**TENANT, "dealer_id": d, "company_location_code": "NORTH"}
                                         for d in ("D1", "D2")],
        employee=[{**TENANT, "employee_id": "X1"}],
        users=[{**TENANT, "user_id": "u", "employee_id": "X1", "user_group_id": "OEM_SENGG"}])
    ask = ReportRequest("acme", "in", "X1", "machine_ageing_count")
    assert [r.asset_id for r in answer(t, ask).collect()] == ["M1"]
    by_dealer = ReportRequest("acme", "in", "X1", "machine_ageing_count", "org_lvl_code")
    assert [(r.group_value, r.value) for r in answer(t, by_dealer).collect()] == [("D1", 1)]


def test_reports_take_their_own_filters_only(spark, scratch):
    t = small_tables(spark, scratch, call_register=[call()], equipment=[EQUIPMENT],
                     category_type_link=[LINK])
    ask = ReportRequest("acme", "in", "X1", "sales_projection_count_lead",
                        filters=Filters(month="Jan", lead_source="FAIR"))
    assert answer(t, ask).count() == 1  # leads have no month or source filter


def test_stopped_write_starts_again(spark, scratch):
    path = Path(scratch, "stopped")
    (path / "_temporary").mkdir(parents=True)
    assert write_once(spark.range(3), str(path)).count() == 3
    half = Path(scratch, "half")
    spark.range(2).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError):
        write_once(spark.range(3), str(half))


def test_refresh_in_a_new_year_equals_a_full_build(spark, scratch):
    old = [call(call_ref_no=str(k), call_status="CO", won_lost_indicator="1",
                created_on_date=datetime(2025, 5, 1 + k)) for k in range(3)]
    new = call(call_ref_no="N", call_status="CO", won_lost_indicator="1",
               created_on_date=datetime(2026, 2, 1))
    t = small_tables(spark, scratch, call_register=old, equipment=[EQUIPMENT], category_type_link=[LINK],
                     asset_master=[machine("M1", "D1")])
    before, after = datetime(2025, 12, 31), datetime(2026, 6, 30)
    MT.build_mart(t, f"{scratch}/year-old", before)
    got = MT.refresh_mart(t, rows(spark, "call_register", [new]), f"{scratch}/year-old",
                          f"{scratch}/year-new", after, before)
    whole = t.with_frame("call_register", rows(spark, "call_register", [*old, new]))
    want = MT.build_mart(whole, f"{scratch}/year-full", after)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_grown_table_is_no_longer_broadcast(spark):
    def plan(n: int) -> str:
        small = bounded_broadcast(spark.range(n), 8_000)
        return small._jdf.queryExecution().analyzed().toString()

    assert "broadcast" in plan(1_000)
    assert "broadcast" not in plan(1_001)


def test_zero_quote_has_features(spark):
    zero = call(proforma_net_amount=decimal.Decimal("0.0000"))
    assert WM.features(rows(spark, "call_register", [zero])).first().charge_ratio == 0
