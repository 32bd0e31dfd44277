"""Call report behaviour on small tables built here, including odd rows:
copies, NULL keys, model codes shared across tenants, filtered-out
equipment, zero and NULL amounts, and year boundaries."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from frames import call, small_tables
from salesmart.plans import call_reports as CR

LINKS = [dict(link_type="EC", company_id="acme", country_code="in",
              category_code_value="COMPRESSOR", type_code_value="SCREW"),
         dict(link_type="EC", company_id="acme", country_code="in",
              category_code_value="COMPRESSOR", type_code_value="PISTON"),
         dict(link_type="SC", company_id="acme", country_code="in",
              category_code_value="BLOWER", type_code_value="FAN")]
EQUIPMENT = [dict(equipment_id="E1", company_id="acme", country_code="in",
                  equipment_category="COMPRESSOR", equipment_type="SCREW"),
             # Same model code in another tenant: it also matches acme's calls.
             dict(equipment_id="E1", company_id="beta", country_code="in",
                  equipment_category="COMPRESSOR", equipment_type="PISTON"),
             # Not reportable for acme (category only listed under another link type).
             dict(equipment_id="E2", company_id="acme", country_code="in",
                  equipment_category="BLOWER", equipment_type="FAN")]


def tables(spark, scratch, calls):
    return small_tables(spark, scratch, call_register=calls, category_type_link=LINKS,
                        equipment=EQUIPMENT)


def values(df, mode):
    return {r.group_value: r.value for r in df.where(df.summary_by == mode).collect()}


def test_lead_pairs_with_every_reportable_model_row_of_any_tenant(spark, scratch):
    t = tables(spark, scratch, [call(call_ref_no="A"), call(call_ref_no="B", equipment_id="E2"),
                                call(call_ref_no="C", equipment_id="E9")])
    out = CR.lead_count_summary(t)
    # A matches two equipment rows; B (not reportable) and C (unknown id) stay once as ZZZ.
    assert values(out, "equipment_type") == {"SCREW": 1, "PISTON": 1, "ZZZ": 2}
    assert values(out, "company_location") == {"NORTH": 4}
    detail = CR.lead_detail(t).collect()
    assert sorted((r.call_ref_no, r.equipment_type) for r in detail) == [
        ("A", "PISTON"), ("A", "SCREW"), ("B", "ZZZ"), ("C", "ZZZ")]


def test_identical_rows_count_once_but_rows_differing_anywhere_count_each(spark, scratch):
    t = tables(spark, scratch, [call(), call(), call(remarks="second visit")])
    out = CR.lead_count_summary(t)
    assert values(out, "company_location") == {"NORTH": 4}  # 2 distinct rows x 2 matches


def test_null_and_false_warranty_are_two_groups_with_the_same_label(spark, scratch):
    t = tables(spark, scratch, [call(call_ref_no="A", asset_in_warranty_ind=None),
                                call(call_ref_no="B", asset_in_warranty_ind=False),
                                call(call_ref_no="C", asset_in_warranty_ind=True)])
    rows = CR.lead_count_summary(t).where("summary_by = 'asset_status'").collect()
    got = sorted(((r.group_value or "-"), r.summary_name, r.value) for r in rows)
    assert got == [("-", "Out of Warranty", 2), ("false", "Out of Warranty", 2),
                   ("true", "In-Warranty", 2)]


def test_null_location_is_a_group(spark, scratch):
    t = tables(spark, scratch, [call(company_location_code=None), call(call_ref_no="B")])
    assert values(CR.lead_count_summary(t), "company_location") == {None: 2, "NORTH": 2}


def test_month_modes(spark, scratch):
    t = tables(spark, scratch, [call(created_on_date=datetime(2025, 3, 9)),
                                call(call_ref_no="B", call_status="QS",
                                     created_on_date=datetime(2024, 12, 1))])
    lead = CR.lead_count_summary(t).where("summary_by = 'month_wise'").collect()
    assert [(r.group_value, r.summary_name) for r in lead] == [("2025-03", "2025Mar")]
    won = tables(spark, scratch, [call(call_status="CO", won_lost_indicator="1",
                                       created_on_date=datetime(2026, 11, 2))])
    rows = CR.win_count_summary(won).where("summary_by = 'month'").collect()
    assert [(r.group_value, r.summary_name) for r in rows] == [("11", "Nov")]


def test_current_year_bounds(spark, scratch):
    won = dict(call_status="CO", won_lost_indicator="1")
    t = tables(spark, scratch, [
        call(call_ref_no="in1", created_on_date=datetime(2026, 1, 1, 0, 0, 0), **won),
        call(call_ref_no="in2", created_on_date=datetime(2026, 12, 31, 23, 59, 59, 999999), **won),
        call(call_ref_no="out1", created_on_date=datetime(2025, 12, 31, 23, 59, 59, 999999), **won),
        call(call_ref_no="out2", created_on_date=datetime(2027, 1, 1), **won)])
    assert sorted(r.call_ref_no for r in CR.win_detail(t).collect()) == ["in1", "in1", "in2", "in2"]


def test_win_filters_forced_closure_and_missing_type_but_won_vs_lost_keeps_them(spark, scratch):
    won = dict(call_status="CO", won_lost_indicator="1", equipment_id="E2")
    t = tables(spark, scratch, [call(call_ref_no="ok", **won),
                                call(call_ref_no="forced", call_type="FCLOSURE", **won),
                                call(call_ref_no="untyped", call_type=None, **won),
                                call(call_ref_no="lost", call_status="CO", won_lost_indicator="0",
                                     equipment_id="E2")])
    assert [r.call_ref_no for r in CR.win_detail(t).collect()] == ["ok"]
    wl = CR.win_vs_lost_count_detail(t).collect()
    # No reportable-set check here: E2 matches as it is stored.
    assert sorted((r.call_ref_no, r.projection_type, r.equipment_type) for r in wl) == [
        ("forced", "Won", "FAN"), ("lost", "Lost", "FAN"), ("ok", "Won", "FAN"),
        ("untyped", "Won", "FAN")]


def test_zero_charge_sales_call_gives_two_legs(spark, scratch):
    t = tables(spark, scratch, [call(call_status="CO", won_lost_indicator="1",
                                     created_on_date=datetime(2026, 2, 1),
                                     proforma_net_amount=Decimal("2500.5000"),
                                     charges_net_amount=Decimal("0.0000"))])
    counts = CR.lead_source_count_summary(t)
    assert values(counts, "lead_source") == {"WEB": 2}
    legs = sorted((r.charge_type, r.charge_amount) for r in CR.lead_source_count_detail(t).collect())
    assert legs == [("Invoiced", Decimal("0.0000")), ("Quoted", Decimal("2500.5000"))]
    assert [r.charge_type for r in CR.lead_source_value_detail(t).collect()] == ["Quoted"]


def test_enquiry_legs_and_float_amounts_at_four_decimals(spark, scratch):
    t = tables(spark, scratch, [call(call_category="EQ", call_status="QG",
                                     created_on_date=datetime(2026, 2, 1),
                                     udf_float_2=1234.56789, udf_float_3=0.0)])
    legs = sorted((r.charge_type, r.charge_amount) for r in CR.lead_source_count_detail(t).collect())
    assert legs == [("Invoiced", Decimal("0.0000")), ("Quoted", Decimal("1234.5679"))]


def test_thousands_truncate_toward_zero(spark, scratch):
    won = dict(call_status="CO", won_lost_indicator="1", created_on_date=datetime(2026, 5, 1))
    t = tables(spark, scratch, [
        call(call_ref_no="a", company_location_code="L1", charges_net_amount=Decimal("999.9999"), **won),
        call(call_ref_no="b", company_location_code="L2", charges_net_amount=Decimal("1999.9999"), **won),
        call(call_ref_no="c", company_location_code="L3", charges_net_amount=Decimal("-1500.0000"), **won),
        call(call_ref_no="d", company_location_code="L4", charges_net_amount=None, **won)])
    # Each call matches two equipment rows, so every amount counts twice.
    assert values(CR.win_value_summary(t), "company_location") == {"L1": 1, "L2": 3, "L3": -3, "L4": 0}
    lost = tables(spark, scratch, [call(call_status="CO", won_lost_indicator="0",
                                        created_on_date=datetime(2026, 5, 1),
                                        charges_net_amount=None)])
    assert values(CR.lost_value_summary(lost), "company_location") == {"NORTH": 0}


def test_lead_source_share_adds_to_hundred_and_keeps_null_series(spark, scratch):
    srcs = ["WEB", "WEB", "", None, "Web", "WEB "]
    t = tables(spark, scratch, [call(call_ref_no=f"c{i}", udf_char_4=s, equipment_id="E9",
                                     created_on_date=datetime(2026, 4, 1))
                                for i, s in enumerate(srcs)])
    rows = CR.lead_source_share_summary(t).where("summary_by = 'company_location'").collect()
    shares = {r.series_name: r.value for r in rows}
    assert shares == {"WEB": 33.33, "ZZZ": 16.67, None: 16.67, "Web": 16.67, "WEB ": 16.67}
    assert abs(sum(shares.values()) - 100) < 0.05


def test_lead_by_source_null_and_blank_are_two_series_named_zzz(spark, scratch):
    t = tables(spark, scratch, [call(call_ref_no="a", udf_char_4="", equipment_id="E9"),
                                call(call_ref_no="b", udf_char_4=None, equipment_id="E9",
                                     company_location_code=None)])
    rows = CR.lead_by_source_summary(t).where("summary_by = 'company_location'").collect()
    got = sorted(((r.group_value or "-"), r.summary_name, r.series_value or "-", r.series_name)
                 for r in rows)
    assert got == [("-", "ZZZ", "-", "ZZZ"), ("NORTH", "NORTH", "ZZZ", "ZZZ")]


def test_requested_type_narrows_the_match_not_the_calls(spark, scratch):
    t = tables(spark, scratch, [call(call_ref_no="A"), call(call_ref_no="B", equipment_id="E9")])
    out = CR.lead_month_wise_for_type(t, "PISTON").collect()
    assert [(r.group_value, r.value) for r in out] == [("2026-03", 1)]


def test_unknown_equipment_report(spark, scratch):
    eq = EQUIPMENT + [dict(equipment_id="ZZZ", company_id="acme", country_code="in",
                           equipment_category="COMPRESSOR", equipment_type="SCREW")]
    t = small_tables(spark, scratch, category_type_link=LINKS, equipment=eq,
                     call_register=[call(call_ref_no="A", equipment_id="ZZZ"),
                                    call(call_ref_no="B")])
    out = CR.lead_count_unknown_equipment(t)
    # Only the ZZZ call counts; its equipment row is not of type ZZZ, so it stays once.
    assert values(out, "equipment_type") == {"ZZZ": 1}


def test_win_count_for_month_names(spark, scratch):
    won = dict(call_status="CO", won_lost_indicator="1")
    t = tables(spark, scratch, [call(call_ref_no="m", created_on_date=datetime(2026, 3, 3), **won),
                                call(call_ref_no="a", created_on_date=datetime(2026, 4, 3), **won)])
    assert values(CR.win_count_for_month(t, "Mar"), "company_location") == {"NORTH": 2}
    assert values(CR.win_count_for_month(t, "March"), "company_location") == {"NORTH": 4}


def test_outcome_classes_in_revenue_report(spark, scratch):
    base = dict(created_on_date=datetime(2026, 2, 2), charges_net_amount=Decimal("5000.0000"))
    t = tables(spark, scratch, [
        call(call_ref_no="np", call_status="A", **base),
        call(call_ref_no="q", call_status="QS", **base),
        call(call_ref_no="w", call_status="CO", won_lost_indicator="1", **base),
        call(call_ref_no="l", call_status="I", won_lost_indicator=None, **base)])
    assert values(CR.projection_value_summary(t), "call_status") == {
        "Not Progressed": 5, "Quoted": 5, "Won": 5, "Lost": 5}


def test_open_projection_status_classes(spark, scratch):
    base = dict(created_on_date=datetime(2026, 2, 2))
    t = tables(spark, scratch, [call(call_ref_no="o", call_status="O", **base),
                                call(call_ref_no="i", call_status="I", **base),
                                call(call_ref_no="q", call_status="QS", **base),
                                call(call_ref_no="c", call_status="CO", **base),
                                call(call_ref_no="n", call_status=None, **base)])
    assert values(CR.projection_count_summary(t), "call_status") == {
        "Not Progressed": 2, "Quoted": 1}


def test_own_tenant_only_match_stops_cross_tenant_fan_out(spark, scratch):
    from salesmart.plans import call_base as B
    t = tables(spark, scratch, [call(call_ref_no="A")])
    rows = B.left_matched_calls(t, B.lead_calls(), own_tenant_only=True).collect()
    assert [(r.call_ref_no, r.equipment_type) for r in rows] == [("A", "SCREW")]
