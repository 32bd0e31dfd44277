"""Property check: for random small call registers, lead counts by
location equal a brute-force count of the equipment match."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import call, small_tables
from salesmart.plans import call_reports as CR

EQUIPMENT = [("acme", "E1", "COMPRESSOR", "SCREW"), ("beta", "E1", "COMPRESSOR", None),
             ("acme", "E2", "BLOWER", "FAN"), ("beta", "E3", "GENERATOR", "SKID"),
             ("acme", "ZZZ", "COMPRESSOR", "SCREW")]
SETS = {("acme", "in"): ({"COMPRESSOR", "GENERATOR"}, {"SCREW", "", "SKID"}),
        ("beta", "in"): ({"COMPRESSOR", "BLOWER"}, {"FAN", "SCREW"})}

calls_strategy = st.lists(st.fixed_dictionaries({
    "company_id": st.sampled_from(["acme", "beta"]),
    "equipment_id": st.sampled_from(["E1", "E2", "E3", "E9", "ZZZ", None]),
    "call_status": st.sampled_from(["O", "A", "QS", "CO", None]),
    "company_location_code": st.sampled_from(["NORTH", "SOUTH", None]),
    "organogram_level_no": st.sampled_from([4, 3]),
    "call_ref_no": st.sampled_from(["C1", "C2", "C3"]),
}), min_size=0, max_size=25)


def brute_force(records):
    expected = Counter()
    seen = set()
    for r in records:
        row = tuple(sorted(r.items(), key=lambda kv: kv[0]))
        if row in seen:
            continue
        seen.add(row)
        if not (r["organogram_level_no"] == 4 and r["call_status"] in ("O", "A", "I", "QG")
                and r["equipment_id"] is not None):
            continue
        cats, types = SETS[(r["company_id"], "in")]
        matches = [e for e in EQUIPMENT if e[1] == r["equipment_id"]
                   and (e[2] or "") in cats and (e[3] or "") in types]
        expected[(r["company_id"], r["company_location_code"])] += max(1, len(matches))
    return expected


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(records=calls_strategy)
def test_lead_counts_match_brute_force(spark, scratch, records):
    links = [dict(link_type="EC", company_id=co, country_code=cc, category_code_value=c,
                  type_code_value=t)
             for (co, cc), (cats, types) in SETS.items() for c in cats for t in types]
    equipment = [dict(company_id=co, country_code="in", equipment_id=i, equipment_category=c,
                      equipment_type=t) for co, i, c, t in EQUIPMENT]
    calls = [call(**r) for r in records]
    t = small_tables(spark, scratch, call_register=calls, category_type_link=links,
                     equipment=equipment)
    got = Counter({(r.company_id, r.group_value): r.value
                   for r in CR.lead_count_summary(t).where("summary_by = 'company_location'").collect()})
    assert got == brute_force(records)


legs_strategy = st.lists(st.fixed_dictionaries({
    "call_category": st.sampled_from(["PE", "EQ", "SC", "pe", None]),
    "proforma_net_amount": st.sampled_from([None, 0, 1500, -20]),
    "charges_net_amount": st.sampled_from([None, 0, 700]),
    "udf_float_2": st.sampled_from([None, 0.0, 12.34567]),
    "udf_float_3": st.sampled_from([None, 0.0, 99.5]),
}), min_size=0, max_size=20)


def brute_force_legs(records):
    legs = []
    for i, r in enumerate(records):
        if r["call_category"] == "PE":
            if r["charges_net_amount"] == 0:
                legs.append((i, "Quoted", r["proforma_net_amount"]))
            legs.append((i, "Invoiced", r["charges_net_amount"]))
        if r["call_category"] == "EQ":
            if r["udf_float_3"] == 0:
                legs.append((i, "Quoted", None if r["udf_float_2"] is None else round(r["udf_float_2"], 4)))
            legs.append((i, "Invoiced", r["udf_float_3"]))
    return sorted((i, k, None if a is None else round(float(a), 4)) for i, k, a in legs)


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(records=legs_strategy)
def test_amount_legs_match_brute_force(spark, records):
    from decimal import Decimal

    from frames import rows
    from salesmart.operators.legs import amount_legs

    calls = []
    for i, r in enumerate(records):
        money = {k: (None if r[k] is None else Decimal(r[k]))
                 for k in ("proforma_net_amount", "charges_net_amount")}
        calls.append(call(call_ref_no=str(i), call_category=r["call_category"],
                          udf_float_2=r["udf_float_2"], udf_float_3=r["udf_float_3"], **money))
    got = sorted((int(x.call_ref_no), x.charge_type,
                  None if x.charge_amount is None else round(float(x.charge_amount), 4))
                 for x in amount_legs(rows(spark, "call_register", calls)).collect())
    assert got == brute_force_legs(records)
