"""Machine reports on small tables built here: bucket edges, warranty in
force, engineer wildcards, one contact per machine, dealer locations."""

from __future__ import annotations

from datetime import datetime, timedelta

from frames import small_tables
from salesmart.plans import ageing as AG

AS_OF = datetime(2026, 6, 30, 12, 0)
LINKS = [dict(link_type="EC", company_id="acme", country_code="in",
              category_code_value="COMPRESSOR", type_code_value="SCREW")]
EQUIPMENT = [dict(equipment_id="E1", company_id="acme", country_code="in",
                  equipment_category="COMPRESSOR", equipment_type="SCREW"),
             dict(equipment_id="E2", company_id="acme", country_code="in",
                  equipment_category="GENERATOR", equipment_type="SCREW")]


def asset(asset_id, **kw):
    base = dict(asset_id=asset_id, company_id="acme", country_code="in", equipment_id="E1",
                customer_id="K1", servicing_org_level_no=4, servicing_org_level_code="D1",
                installation_date=datetime(2020, 1, 1), lastcheck_date=None, lastcheck_value=None)
    base.update(kw)
    return base


def test_age_bucket_edges_use_calendar_days(spark, scratch):
    days = [90, 91, 180, 181, 365, 366, 730, 731, 1095, 1096, -5]
    assets = [asset(f"M{d}", lastcheck_date=datetime(2026, 6, 30, 23, 59) - timedelta(days=d))
              for d in days]
    assets.append(asset("Mnever", installation_date=datetime(2026, 6, 1, 0, 0)))
    assets.append(asset("Mnoinstall", installation_date=None, lastcheck_date=datetime(2026, 1, 1)))
    t = small_tables(spark, scratch, asset_master=assets)
    got = {r.asset_id: (r.age_days, r.ageing_period, r.bucket_rank)
           for r in AG.asset_age_bucket(t, AS_OF).collect()}
    assert got == {
        "M90": (90, "Three Mo", 1), "M91": (91, "Six Mo", 2), "M180": (180, "Six Mo", 2),
        "M181": (181, "One Yr", 3), "M365": (365, "One Yr", 3), "M366": (366, "One+ Yr", 4),
        "M730": (730, "One+ Yr", 4), "M731": (731, "Two+ Yr", 5), "M1095": (1095, "Two+ Yr", 5),
        "M1096": (1096, "Three+ Yr", 6), "M-5": (-5, "Three Mo", 1), "Mnever": (29, "Three Mo", 1)}


def test_warranty_in_force(spark, scratch):
    def contract(no, asset_id, ctype, start, end):
        return dict(contract_no=no, company_id="acme", country_code="in", asset_id=asset_id,
                    contract_type=ctype, effective_from_date=start, effective_to_date=end)
    t = small_tables(
        spark, scratch,
        asset_master=[asset("two"), asset("lower"), asset("open"), asset("edge"), asset("none")],
        asset_service_contract=[
            contract("c1", "two", "IW", datetime(2026, 1, 1), datetime(2026, 12, 31)),
            contract("c2", "two", "IW", datetime(2025, 1, 1), datetime(2027, 3, 1)),
            contract("c3", "lower", "iw", datetime(2026, 1, 1), datetime(2026, 12, 31)),
            contract("c4", "open", "IW", datetime(2026, 1, 1), None),
            contract("c5", "edge", "IW", datetime(2026, 6, 30, 12, 0), datetime(2026, 6, 30, 12, 0)),
            contract("c6", "none", "AMC", datetime(2026, 1, 1), datetime(2026, 12, 31))])
    got = {r.asset_id: (r.in_warranty, r.n_in_force, r.covered_until)
           for r in AG.asset_warranty_in_force(t, AS_OF).collect()}
    assert got == {"two": (True, 2, datetime(2027, 3, 1)), "lower": (False, 0, None),
                   "open": (False, 0, None), "edge": (True, 1, datetime(2026, 6, 30, 12, 0)),
                   "none": (False, 0, None)}


def test_engineer_wildcards_prefer_specific_mapping(spark, scratch):
    def mapping(emp, cat, typ, dealer="D1", purpose="OEMSEMAPPING"):
        return dict(dealer_id=dealer, company_id="acme", country_code="in",
                    mapping_purpose_code=purpose, employee_id=emp,
                    equipment_category=cat, equipment_type=typ)
    t = small_tables(
        spark, scratch, equipment=EQUIPMENT,
        asset_master=[asset("A1"), asset("A2", equipment_id="E2"), asset("A3", servicing_org_level_code=None)],
        dealer_mapping_to_employee=[
            mapping("P01", "ALL", "ALL"), mapping("P09", "COMPRESSOR", "SCREW"),
            mapping("P05", "COMPRESSOR", "ALL"), mapping("P07", None, "SCREW"),
            mapping("P08", "ALL", "ALL", purpose="RPMDLRPRODMAPPING"),
            mapping("P02", "ALL", "ALL", dealer="D2")])
    got = {r.asset_id: (r.mapped_to_employee, r.n_matches)
           for r in AG.asset_service_engineer(t).collect()}
    assert got == {"A1": ("P09", 3), "A2": ("P01", 1), "A3": (None, 0)}


def test_one_contact_per_machine_from_one_customer_row(spark, scratch):
    def cust(cid, name, number, city=None):
        return dict(customer_id=cid, company_id="acme", country_code="in", customer_name=name,
                    contact_person_1_mobile_no=number, city=city,
                    created_on_date=datetime(2020, 1, 1))
    t = small_tables(
        spark, scratch,
        asset_master=[asset("A1"), asset("A2", customer_id="K2"), asset("A3", customer_id=None),
                      asset("A4", customer_id="K9"), asset("A1")],
        customer_master=[cust("K1", "Zed Works", "+91 900"), cust("K1", "Alpha Co", None),
                         cust("K1", "Zed Works", "+91 900"), cust("K2", None, "98-1"),
                         cust("K2", "Beta", "98-2")])
    got = {r.asset_id: (r.customer_name, r.contact_person_1_mobile_no, r.n_candidates)
           for r in AG.asset_customer_contact(t).collect()}
    # Rows with a name and a number win; name and number always come from one row.
    assert got == {"A1": ("Zed Works", "+91 900", 2), "A2": ("Beta", "98-2", 2),
                   "A3": (None, None, 0), "A4": (None, None, 0)}
    check = {r.customer_id: (r.n_rows, r.n_names, r.n_numbers, r.n_assets, r.problem)
             for r in AG.customer_contact_check(t).collect()}
    assert check == {"K1": (2, 2, 1, 1, "DUPLICATE"), "K2": (2, 1, 2, 1, "DUPLICATE")}


def test_ageing_detail_has_one_row_per_machine(spark, scratch):
    def cust(cid, name):
        return dict(customer_id=cid, company_id="acme", country_code="in", customer_name=name,
                    contact_person_1_mobile_no="1", created_on_date=datetime(2020, 1, 1))
    t = small_tables(
        spark, scratch, equipment=EQUIPMENT, category_type_link=LINKS,
        asset_master=[asset("A1"), asset("A2", servicing_org_level_code="D7"),
                      asset("A3", equipment_id="E2")],
        customer_master=[cust("K1", "One"), cust("K1", "Two")],
        dealer_company_location_mapping=[
            dict(dealer_id="D1", company_id="acme", country_code="in", company_location_code="WEST"),
            dict(dealer_id="D1", company_id="acme", country_code="in", company_location_code="EAST")],
        dealer_mapping_to_employee=[
            dict(dealer_id="D1", company_id="acme", country_code="in",
                 mapping_purpose_code="OEMSEMAPPING", employee_id=e,
                 equipment_category="ALL", equipment_type="ALL") for e in ("P1", "P2")])
    rows = AG.machine_ageing_detail(t, AS_OF).collect()
    # A2's dealer has no location and A3's category is not reportable.
    assert [(r.asset_id, r.comp_loc, r.mapped_to_employee, r.customer_name) for r in rows] == [
        ("A1", "EAST", "P1", "One")]
    summary = AG.machine_ageing_summary(t, AS_OF).collect()
    by_mode = {(r.summary_by, r.group_value): r.value for r in summary}
    assert by_mode == {("company_location", "EAST"): 1, ("org_lvl_code", "D1"): 1,
                       ("org_lvl_code", "D7"): 1, ("asset_status", "0"): 2,
                       ("equipment_type", "SCREW"): 2, ("ageing_period", "Three+ Yr"): 2}


def test_dealer_primary_location(spark, scratch):
    def loc(dealer, code):
        return dict(dealer_id=dealer, company_id="acme", country_code="in", company_location_code=code)
    t = small_tables(spark, scratch, dealer_company_location_mapping=[
        loc("D1", "WEST"), loc("D1", "EAST"), loc("D1", "EAST"), loc("D2", None), loc("d1", "NORTH")])
    got = {r.dealer_id: (r.company_location_code, r.n_locations)
           for r in AG.dealer_primary_location(t).collect()}
    assert got == {"D1": ("EAST", 2), "D2": (None, 0), "d1": ("NORTH", 1)}


def test_warranty_expiry_targets(spark, scratch):
    def contract(asset_id, end):
        return dict(contract_no=f"c-{asset_id}", company_id="acme", country_code="in",
                    asset_id=asset_id, contract_type="IW",
                    effective_from_date=datetime(2025, 1, 1), effective_to_date=end)
    t = small_tables(
        spark, scratch,
        asset_master=[asset("soon"), asset("later"), asset("gone")],
        asset_service_contract=[contract("soon", datetime(2026, 9, 1, 8, 0)),
                                contract("later", datetime(2026, 12, 1)),
                                contract("gone", datetime(2026, 6, 1))])
    rows = AG.warranty_expiry_targets(t, AS_OF).collect()
    assert [(r.asset_id, r.days_left) for r in rows] == [("soon", 63)]
