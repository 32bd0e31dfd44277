"""Report mart (full build, resumed build, incremental refresh), the win
model's held-out quality, the forecast, and the shape of the physical
plans (one fact scan, pushed year range, no nested-loop joins)."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import call, multiset, small_tables
from salesmart.functions.predicates import ntz
from salesmart.plans import call_reports as CR
from salesmart.plans import catalog
from salesmart.plans import forecast as FC
from salesmart.plans import mart as MT
from salesmart.plans import win_model as WM
from salesmart.sources.tables import Tables


def test_refresh_equals_full_rebuild(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    t = Tables(spark, root)
    calls = t.call_register()
    cut = F.col("created_on_date") >= ntz(datetime(2025, 9, 1))
    published = calls.where(~cut)
    # New arrivals plus a re-sent slice of already published rows.
    arrived = calls.where(cut).unionByName(published.where(F.col("organogram_level_code") == "D00017"))
    before = t.with_frame("call_register", published)
    MT.build_mart(before, f"{scratch}/mart-a")
    refreshed = MT.mart_values(MT.refresh_mart(before, arrived, f"{scratch}/mart-a", f"{scratch}/mart-b"))
    full = MT.mart_values(MT.build_mart(t, f"{scratch}/mart-full"))
    assert multiset(refreshed.toPandas()) == multiset(full.toPandas())


def test_mart_values_equal_each_report(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    t = Tables(spark, root)
    values = MT.mart_values(MT.build_mart(t, f"{scratch}/mart-check"))
    for spec in (CR.LEAD_COUNT, CR.WIN_VALUE, CR.LEAD_SOURCE_SHARE):
        report = getattr(CR, spec.name)(t).toPandas()
        mart = (values.where(F.col("report") == spec.name)
                .select("company_id", "country_code", "summary_by", "group_value", "summary_name",
                        *(["series_name"] if spec.series is not None else []), "value").toPandas())
        assert multiset(mart) == multiset(report)


def test_build_resumes_without_rewriting(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = f"{scratch}/mart-resume"
    t = Tables(spark, root)
    MT.build_mart(t, out, reports=[CR.LEAD_COUNT])
    first = sorted(p.name for p in Path(out, "report=lead_count_summary").rglob("*.parquet"))
    MT.build_mart(t, out)
    again = sorted(p.name for p in Path(out, "report=lead_count_summary").rglob("*.parquet"))
    assert first == again
    reports = {r.report for r in MT.read_mart(spark, out).select("report").distinct().collect()}
    assert reports == {s.name for s in MT.MART_SUMMARIES}


@pytest.mark.slow
def test_win_model_holdout_auc(spark, data_dir, scratch):
    t = Tables(spark, str(data_dir / "sf0.1"))
    run = WM.train_and_score(t, f"{scratch}/win-model")
    assert run.holdout_rows >= 1000
    assert run.holdout_auc >= 0.60
    stats = run.scores.agg(F.min("win_probability"), F.max("win_probability"),
                           F.count(F.lit(1)), F.count("win_probability")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == stats[3] > 0
    quoted = WM.open_opportunities(t).count()
    assert stats[2] == quoted


def test_forecast_of_a_steady_series(spark, scratch):
    calls = [call(call_ref_no=f"c{y}{m}{i}", equipment_id="E9",
                  created_on_date=datetime(y, m, 10))
             for y in (2024, 2025, 2026) for m in range(1, 13) for i in range(3)
             if datetime(y, m, 10) <= datetime(2026, 6, 30)]
    t = small_tables(spark, scratch, call_register=calls)
    got = sorted((r.month, r.forecast_leads) for r in FC.forecast(t).collect())
    assert got == [(f"2026-{m:02d}", 3.0) for m in range(7, 13)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spec", CR.CALL_SUMMARIES, ids=lambda s: s.name)
def test_each_call_summary_scans_the_fact_once(spark, data_dir, spec):
    df = CR.run_spec(spec, Tables(spark, str(data_dir / "sf0.001")), datetime(2026, 6, 30, 12))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert len(re.findall(r"FileScan parquet [^\n]*call_register", plan)) == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_current_year_range_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = CR.win_count_summary(Tables(spark, str(data_dir / "sf0.001")))
        df.write.format("noop").mode("overwrite").save()
        scan = [ln for ln in _plan(df).splitlines() if "call_register" in ln][0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(created_on_date" in scan and "LessThan(created_on_date" in scan


BATCH_JOBS = [n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
              and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
              and n not in {"opportunity_win_model", "call_register_stream_load", "lead_count_stream",
                            "win_loss_stream", "revenue_stream_by_location"}]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_nested_loop_or_cartesian_joins(spark, data_dir, name):
    df = getattr(catalog, name)(spark, str(data_dir / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_forecast_beats_same_month_last_year_on_held_out_months(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.1"))
    result = FC.backtest(t).first()
    assert result.points > 100
    assert result.model_mae <= result.same_month_last_year_mae
