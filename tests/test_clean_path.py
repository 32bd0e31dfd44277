"""Loading every table once and reporting from the clean, tenant-partitioned
copies gives the same reports as reporting from the raw extract; the
ageing detail is only published when every customer resolves to one row;
detail exports can carry screen titles."""

from __future__ import annotations

import json

import pytest

from frames import multiset
from salesmart.plans import ageing as AG
from salesmart.plans import call_reports as CR
from salesmart.plans import export as EX
from salesmart.sources import loaders as LD
from salesmart.sources.tables import Tables


@pytest.fixture(scope="module")
def raw_and_clean(spark, data_dir, scratch):
    raw = Tables(spark, str(data_dir / "sf0.01"))
    clean = LD.load_all(raw, f"{scratch}/clean").tables
    return raw, clean


@pytest.mark.parametrize("report", [CR.lead_count_summary, CR.win_value_summary,
                                    CR.projection_value_summary, CR.lead_source_share_summary,
                                    AG.machine_ageing_summary, AG.machine_ageing_detail])
def test_reports_from_clean_tables_equal_reports_from_raw(raw_and_clean, report):
    raw, clean = raw_and_clean
    assert clean.calls_distinct and clean.assets_distinct
    # The clean call table leaves out the quarantined rows (no tenant or call number).
    good = raw.with_frame("call_register", raw.call_register().where(~LD.bad_call_rows()))
    assert multiset(report(clean).toPandas()) == multiset(report(good).toPandas())


def test_ageing_detail_publication_checks_customers(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.01"))
    assert AG.customer_contact_check(t).where("problem = 'DUPLICATE'").count() > 0
    with pytest.raises(AG.DuplicateCustomerError):
        AG.publish_machine_ageing_detail(t, f"{scratch}/ageing-blocked")
    published = AG.publish_machine_ageing_detail(t, f"{scratch}/ageing-published",
                                                 allow_duplicates=True)
    assert published.count() == AG.machine_ageing_detail(t).count()


def test_detail_export_with_screen_titles(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.001"))
    lines = EX.export_report(t, "sales_projection_count_lead", f"{scratch}/titled",
                             titles=EX.DETAIL_TITLES)
    detail = [json.loads(r.json) for r in lines.where("kind = 'detail'").limit(5).collect()]
    assert detail and all({"Call #", "Machine #", "Model Id", "Dealer Code",
                           "Company Location"} <= set(d) for d in detail)
    titled = EX.titled(CR.lead_detail(t))
    assert "Call #" in titled.columns and "call_status" in titled.columns
