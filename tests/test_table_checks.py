"""Checks of the source tables, merged customers and stage durations. All calls, machines
and customers are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from frames import call, small_tables
from salesmart.plans import accounts as AC
from salesmart.plans import checks as CK
from salesmart.plans import status_history as SH
from salesmart.session import run_dir

TENANT = {"company_id": "acme", "country_code": "in"}


def machine(asset_id: str, **more) -> dict:
    return dict(TENANT, asset_id=asset_id, **more)


def contract(number: str, asset_id: str, begin: datetime, end: datetime | None, kind: str = "IW") -> dict:
    return dict(TENANT, contract_no=number, asset_id=asset_id, contract_type=kind,
                effective_from_date=begin, effective_to_date=end)


def customer(customer_id: str, name: str | None, number: str | None) -> dict:
    return dict(TENANT, customer_id=customer_id, customer_name=name, contact_person_1_mobile_no=number)


def change(number: int, status: str, day: datetime, call_ref_no: str = "A") -> dict:
    return dict(TENANT, call_ref_no=call_ref_no, change_no=number, call_status=status, changed_on_date=day)


def test_warranty_is_judged_at_the_time_of_the_call(spark, scratch):
    at = datetime(2026, 3, 5, 10, 0)
    calls = [call(call_ref_no="covered", asset_id="M1", asset_in_warranty_ind=None),
             call(call_ref_no="covered", asset_id="M1", asset_in_warranty_ind=None),
             call(call_ref_no="fine", asset_id="M1"),
             call(call_ref_no="open end", asset_id="M2"),
             call(call_ref_no="no machine", asset_id="M9")]
    t = small_tables(spark, scratch, call_register=calls, asset_master=[machine("M1"), machine("M2")],
                     asset_service_contract=[
                         contract("K1", "M1", at, at), contract("K2", "M1", datetime(2026, 1, 1), at),
                         contract("K3", "M2", datetime(2026, 1, 1), None),
                         contract("K4", "M2", datetime(2026, 1, 1), datetime(2027, 1, 1), "AMC")])
    found = {r.call_ref_no: (r.covered, r.contract_no) for r in CK.call_warranty_audit(t).collect()}
    assert found == {"covered": (True, "K1"), "open end": (False, None)}
    assert CK.call_warranty_audit(t).count() == 2


def test_unmatched_keys_are_counted_and_written(spark, scratch):
    machines = [machine("M1", equipment_id="ZZZ", customer_id="C1"), machine("M2", equipment_id="", customer_id="c1"),
                machine("M3", customer_id="c1"), machine("M3", customer_id="c1")]
    t = small_tables(spark, scratch, asset_master=machines, customer_master=[customer("C1", "Ann", None)])
    out = run_dir(spark, "reference_test")
    found = {r.column_name: tuple(r)[4:] for r in CK.table_reference_check(t, out).collect()}
    assert found == {"equipment_id": (3, 2, 1, 1), "customer_id": (3, 0, 2, 1),
                     "servicing_org_level_code": (3, 3, 0, 0)}
    written = spark.read.parquet(f"{out}/state=unmatched")
    assert {(r.value, r.n_rows) for r in written.collect()} == {("", 1), ("c1", 2)}


def test_references_are_counted_without_sorting_or_joining(spark, scratch):
    t = small_tables(spark, scratch, call_register=[
        call(), call(), call(udf_float_2=-0.0), call(remarks="again"), call(asset_id=None)])
    values = CK.reference_values(t)
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
    found = {r.value: r.n_rows for r in values.where("column_name = 'asset_id'").collect()}
    assert found == {"M1": 2, None: 1}


def test_no_rows_no_references(spark, scratch):
    assert not CK.table_reference_check(small_tables(spark, scratch), run_dir(spark, "reference_test")).collect()


def test_customers_with_a_common_number_become_one(spark, scratch):
    customers = [customer("C2", " ", "98765 43210"), customer("C3", "Bo", "+91 9876543210"),
                 customer("C3", None, "1112223334"), customer("C1", None, "111-222-3334"),
                 customer("C4", "Cy", None), customer("C4", "Cy", None)]
    machines = [machine("M1", customer_id="C3"), machine("M1", customer_id="C3"), machine("M2", customer_id="C2"),
                machine("M3", customer_id="X"), machine("M4")]
    out = run_dir(spark, "merge_test")
    t = small_tables(spark, scratch, customer_master=customers, asset_master=machines)
    found = sorted(tuple(r)[2:] for r in AC.customer_master_merge(t, out).collect())
    assert found == [("C1", "Bo", "+91 9876543210", 3, 2), ("C4", "Cy", None, 1, 0)]
    moved = {r.asset_id: r.customer_id for r in spark.read.parquet(f"{out}/machines").collect()}
    assert moved == {"M1": "C1", "M2": "C1", "M3": "X", "M4": None}


def test_stays_end_with_the_next_change(spark, scratch):
    changes = [change(1, "O", datetime(2026, 1, 1)), change(1, "O", datetime(2026, 1, 1)),
               change(2, "O", datetime(2026, 1, 2, 12)), change(3, "O", datetime(2026, 1, 12, 12)),
               change(4, "QS", datetime(2026, 1, 12)), change(1, "QS", datetime(2026, 2, 1), " ")]
    calls = [call(call_ref_no="A", organogram_level_code=None), call(call_ref_no=" ")]
    t = small_tables(spark, scratch, call_register=calls, call_status_history=changes)
    found = sorted(tuple(r)[2:] for r in SH.call_stage_durations(t).collect())
    assert found == [(None, "O", 2, 5.75, 10.0, 0), (None, "QS", 0, None, None, 1)]
