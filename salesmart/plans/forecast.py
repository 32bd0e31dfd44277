"""Monthly lead forecast per tenant and location.

History: leads as the lead report counts them (one row per call and
reportable equipment match, all years), per (tenant, location, month), with
months without leads filled as 0 between a series' first month and the
reporting month. Model per series, fitted with Spark SQL aggregates:

* trend: least-squares line (``regr_slope`` / ``regr_intercept``) over the
  last ``TREND_MONTHS`` months of history;
* season: for each calendar month, the mean count of that month divided by
  the series mean (1 when the series has no history for it).

forecast = max(0, trend at the month) * seasonal index. Every step is an
aggregation or an equi-join over per-series monthly rows, so the work is
spread over series and no series' history is collected in one place.
``backtest`` refits on history that ends ``horizon`` months earlier and
reports the mean absolute error against what happened and against a
same-month-last-year forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import DEFAULT_AS_OF
from salesmart.plans import call_reports as CR
from salesmart.sources.tables import Tables

SERIES = ["company_id", "country_code", "company_location_code"]
HORIZON = 6
TREND_MONTHS = 24


def _month_index(month_start: Column) -> Column:
    """Months since 1970-01 (a linear time axis)."""
    return (F.year(month_start) - 1970) * 12 + F.month(month_start) - 1


def monthly_leads(t: Tables, until: datetime) -> DataFrame:
    """Leads per series and month start, up to the month of ``until``,
    with empty months filled as 0."""
    last = datetime(until.year, until.month, 1)
    rows = CR.lead_rows(t).where(F.col("created_on_date") < F.lit(
        datetime(last.year + (last.month // 12), last.month % 12 + 1, 1).strftime("%Y-%m-%d"))
        .cast("timestamp_ntz"))
    counts = (rows.groupBy(*SERIES, F.trunc(F.to_date("created_on_date"), "month").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("leads")))
    spans = counts.groupBy(*SERIES).agg(F.min("month_start").alias("first"))
    grid = spans.select(*SERIES, F.explode(F.sequence(
        "first", F.lit(last.strftime("%Y-%m-%d")).cast("date"), F.expr("interval 1 month")))
        .alias("month_start"))
    filled = _null_safe_join(grid, counts, SERIES + ["month_start"], "left")
    return filled.withColumn("leads", F.coalesce("leads", F.lit(0).cast("bigint")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def fit(history: DataFrame, until: datetime) -> tuple[DataFrame, DataFrame]:
    """Per series: trend slope and intercept, and a seasonal index per
    calendar month."""
    last_idx = (until.year - 1970) * 12 + until.month - 1
    h = history.withColumn("t", _month_index(F.col("month_start")))
    trend = (h.where(F.col("t") > F.lit(last_idx - TREND_MONTHS))
             .groupBy(*SERIES)
             .agg(F.regr_slope("leads", "t").alias("slope"),
                  F.regr_intercept("leads", "t").alias("intercept"),
                  F.avg("leads").alias("recent_mean")))
    mean = h.groupBy(*SERIES).agg(F.avg("leads").alias("mean"))
    by_month = h.groupBy(*SERIES, F.month("month_start").alias("cal_month")).agg(
        F.avg("leads").alias("month_mean"))
    season = _null_safe_join(by_month, mean, SERIES, "inner").select(
        *SERIES, "cal_month",
        F.when(F.col("mean") > 0, F.col("month_mean") / F.col("mean")).otherwise(F.lit(1.0))
        .alias("season"))
    return trend, season


def forecast(t: Tables, as_of: datetime = DEFAULT_AS_OF, horizon: int = HORIZON) -> DataFrame:
    """Lead forecast for the ``horizon`` months after the month of ``as_of``:
    company_id, country_code, company_location_code, month ('yyyy-MM'),
    forecast_leads."""
    history = monthly_leads(t, as_of)
    return _predict(history, as_of, horizon)


def _predict(history: DataFrame, until: datetime, horizon: int) -> DataFrame:
    trend, season = fit(history, until)
    last_idx = (until.year - 1970) * 12 + until.month - 1
    ahead = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ahead = ahead.withColumn("t", F.lit(last_idx) + F.col("step"))
    ahead = ahead.withColumn("month_start", F.add_months(
        F.lit(datetime(until.year, until.month, 1).strftime("%Y-%m-%d")).cast("date"), F.col("step")))
    ahead = ahead.withColumn("cal_month", F.month("month_start"))
    level = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("recent_mean"))
    joined = _null_safe_join(ahead, season, SERIES + ["cal_month"], "left")
    value = F.greatest(level, F.lit(0.0)) * F.coalesce(F.col("season"), F.lit(1.0))
    return joined.select(*SERIES, F.date_format("month_start", "yyyy-MM").alias("month"),
                         F.round(value, 2).alias("forecast_leads"))


def backtest(t: Tables, as_of: datetime = DEFAULT_AS_OF, horizon: int = HORIZON) -> DataFrame:
    """Refit on history ending ``horizon`` months before the month of
    ``as_of`` and compare with the leads that followed: mean absolute
    error of the model and of the same-month-last-year forecast."""
    full = monthly_leads(t, as_of)
    m = as_of.month - horizon
    cut = datetime(as_of.year + (m - 1) // 12, (m - 1) % 12 + 1, 1)
    train = full.where(F.col("month_start") <= F.lit(cut.strftime("%Y-%m-%d")).cast("date"))
    pred = _predict(train, cut, horizon)
    actual = full.select(*SERIES, F.date_format("month_start", "yyyy-MM").alias("month"), "leads",
                         F.date_format(F.add_months("month_start", 12), "yyyy-MM").alias("next_year"))
    last_year = actual.select(*SERIES, F.col("next_year").alias("month"),
                              F.col("leads").alias("naive"))
    scored = _null_safe_join(_null_safe_join(pred, actual.drop("next_year"), SERIES + ["month"], "inner"),
                             last_year, SERIES + ["month"], "left")
    return scored.agg(
        F.avg(F.abs(F.col("forecast_leads") - F.col("leads"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce("naive", F.lit(0)) - F.col("leads"))).alias("same_month_last_year_mae"),
        F.count(F.lit(1)).alias("points"))
