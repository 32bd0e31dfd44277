"""Reports that follow calls through their status changes.

``call_status_history`` has one row for each change, in the order of
``change_no``; copies of a row change nothing. It belongs to calls by tenant
and call number. A call whose number is blank has no history, and register
rows that share a number share its history.

The history is the larger table, so it is reduced to one row for each call, or
for each call and month, before it meets the calls. Both steps use the same
key, and partial aggregation keeps a call with very many changes small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import predicates as P
from salesmart.functions.labels import year_month_key
from salesmart.functions.predicates import DEFAULT_AS_OF, ntz
from salesmart.operators.joins import bounded_broadcast
from salesmart.plans import call_base as B
from salesmart.plans.call_reports import projection_stage
from salesmart.sources.loaders import CALL_KEY
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

AMOUNT_TYPE = "decimal(24,4)"

# Stages a call has been in, one bit each.
LEAD, QUOTED, WON, LOST = 1, 2, 4, 8

# Microseconds.
DAY = 86_400_000_000


def sales_calls() -> Column:
    return P.dealer_level() & (F.col("call_category") == P.SALES)


def open_status() -> Column:
    return F.col("call_status").isNotNull() & ~F.col("call_status").isin(*P.NOT_OPEN_STATUSES)


def with_history(calls: DataFrame, per_call: DataFrame) -> DataFrame:
    """Calls with the columns of ``per_call`` (one row for each tenant and call
    number), which are NULL for calls without history or number."""
    number = F.when(F.trim("call_ref_no") != "", F.col("call_ref_no"))
    found = per_call.withColumnRenamed("call_ref_no", "_number")
    return (calls.withColumn("_number", number).join(found, on=[*TENANT, "_number"], how="left")
            .drop("_number"))


def open_call_followup(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open sales calls created by ``as_of`` with the time of their last change
    until then (their creation, if none), the calendar days since, and the
    assignee's name."""
    calls = B.distinct_calls(t, sales_calls() & open_status()
                             & (F.col("created_on_date") <= ntz(as_of)))
    latest = (t.call_status_history().where(F.col("changed_on_date") <= ntz(as_of))
              .groupBy(*CALL_KEY).agg(F.max("changed_on_date").alias("_changed")))
    names = (t.employee().groupBy(*TENANT, F.col("employee_id").alias("call_mapped_to_employee_id"))
             .agg(F.min("employee_name").alias("emp_name")))
    rows = with_history(calls, latest).join(
        bounded_broadcast(names), on=[*TENANT, "call_mapped_to_employee_id"], how="left")
    last = F.coalesce("_changed", "created_on_date")
    return rows.select(
        *TENANT, "call_ref_no", "call_type", "call_status", last.alias("last_change"),
        F.datediff(F.to_date(ntz(as_of)), F.to_date(last)).alias("no_of_days"),
        "asset_id", "equipment_id", F.col("organogram_level_code").alias("org_lvl_code"),
        "emp_name", F.col("company_location_code").alias("comp_loc"))


def stage_bits() -> Column:
    """The stage that a status and its outcome stand for, as one of the bits."""
    status, outcome = F.col("call_status"), F.col("won_lost_indicator")
    closed = status == P.CLOSED_STATUS
    return (F.when(status.isin(*P.LEAD_STATUSES), F.lit(LEAD))
            .when(status == P.QUOTED_STATUS, F.lit(QUOTED))
            .when(closed & (outcome == P.WON), F.lit(WON))
            .when(closed & (outcome == P.LOST), F.lit(LOST)).otherwise(F.lit(0)))


def lead_conversion_by_cohort(t: Tables) -> DataFrame:
    """Leads of each creation month and location, and how many of them were ever
    quoted, won and lost. A call counts in every stage it has been in, so one that
    was closed, opened again and closed anew can be both won and lost."""
    passed = (t.call_status_history().where(stage_bits() != 0)
              .groupBy(*CALL_KEY).agg(F.bit_or(stage_bits()).alias("_passed")))
    rows = with_history(B.distinct_calls(t, sales_calls()), passed).withColumn(
        "_stages", stage_bits().bitwiseOR(F.coalesce("_passed", F.lit(0))))

    def was(stage: int) -> Column:
        return F.col("_stages").bitwiseAND(F.lit(stage)) != 0

    counts = (rows.where(was(LEAD))
              .groupBy(*TENANT, "company_location_code", year_month_key("created_on_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("leads"), F.count_if(was(QUOTED)).alias("quoted"),
                   F.count_if(was(WON)).alias("won"), F.count_if(was(LOST)).alias("lost")))
    return counts.select("*", *[(F.col(c) / F.col("leads")).alias(f"{c}_share")
                                for c in ("quoted", "won", "lost")])


def month_number(ts: Column) -> Column:
    """Months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def open_spells(t: Tables, as_of: datetime) -> DataFrame:
    """Spans of months at whose ends a call was open in one status: tenant,
    call_ref_no, call_status, first month and the month after the last (NULL while
    it lasts). Only changes before the month of ``as_of`` count.

    The status at a month's end is that of the highest change number known by then.
    Changes can be dated before earlier ones, so a change stands from its own month
    until the first month with a higher number."""
    begin = datetime(as_of.year, as_of.month, 1)
    monthly = (t.call_status_history().where(F.col("changed_on_date") < ntz(begin))
               .groupBy(*CALL_KEY, month_number(F.col("changed_on_date")).alias("first"))
               .agg(F.max(F.struct("change_no", "call_status")).alias("_top")))
    higher = (Window.partitionBy(*CALL_KEY).orderBy(F.desc("_top.change_no"))
              .rowsBetween(Window.unboundedPreceding, -1))
    spells = monthly.withColumn("after", F.min("first").over(higher))
    return (spells.select(*CALL_KEY, F.col("_top.call_status").alias("call_status"), "first", "after")
            .where(open_status() & (F.col("after").isNull() | (F.col("first") < F.col("after")))))


def pipeline_month_end_snapshot(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open sales calls and their quoted value at every past month's end, by
    location and stage.

    A call that stays open is not repeated for each month: a spell adds to its first
    month and subtracts after its last, and running totals over these few sums give
    every month."""
    calls = B.distinct_calls(t, sales_calls()).select(
        *CALL_KEY, "company_location_code",
        F.coalesce("proforma_net_amount", F.lit(0)).cast(AMOUNT_TYPE).alias("_amount"))
    spells = open_spells(t, as_of).withColumn("stage", projection_stage())
    number_given = F.trim("call_ref_no") != ""
    changes = (calls.where(number_given).join(spells.where(number_given), on=CALL_KEY).select(
        *TENANT, "company_location_code", "stage", F.inline(F.array(
            F.struct(F.col("first").alias("month"), F.lit(1).alias("calls"), F.col("_amount").alias("amount")),
            F.struct(F.col("after").alias("month"), F.lit(-1).alias("calls"),
                     (-F.col("_amount")).alias("amount")))))
        .where(F.col("month").isNotNull()))
    group = [*TENANT, "company_location_code", "stage"]
    sums = changes.groupBy(*group, "month").agg(F.sum("calls").alias("calls"),
                                                F.sum("amount").alias("amount"))
    by_month = Window.partitionBy(*group).orderBy("month")
    until = F.coalesce(F.lead("month").over(by_month), F.lit(as_of.year * 12 + as_of.month - 1))
    totals = sums.select(
        *group, F.sum("calls").over(by_month).alias("calls"),
        F.sum("amount").over(by_month).cast(AMOUNT_TYPE).alias("amount"), "month",
        until.alias("until")).where(F.col("calls") > 0)
    months = totals.select(*group, "calls", "amount",
                           F.explode(F.sequence("month", F.col("until") - 1)).alias("_month"))
    month = F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1)
    return months.select(
        *TENANT, "company_location_code", month.alias("month"), "stage", "calls", "amount")


def microseconds(begin: Column, end: Column) -> Column:
    """Time between two local timestamps, whatever the session's time zone."""
    gap = end - begin
    hours = F.extract(F.lit("DAY"), gap).cast("long") * 24 + F.extract(F.lit("HOUR"), gap)
    seconds = (hours * 60 + F.extract(F.lit("MINUTE"), gap)) * 60 + F.extract(F.lit("SECOND"), gap)
    return (seconds * 1_000_000).cast("long")


def call_stage_durations(t: Tables) -> DataFrame:
    """How long sales calls stay in each open stage, for each dealer: the number of
    stays, their median and 90th percentile in days, and the calls still waiting.

    A stay lasts from one change to the next; one that would end before it begins is
    left out. Percentiles are exact: stays are counted for each length, then for each
    whole day, so ranks within a dealer of any size are found a day at a time."""
    number_given = F.trim("call_ref_no") != ""
    by_call = Window.partitionBy(*CALL_KEY).orderBy("change_no")
    length = microseconds(F.col("changed_on_date"), F.lead("changed_on_date").over(by_call))
    stays = (t.call_status_history().where(number_given).dropDuplicates().withColumn("length", length)
             .where(F.col("call_status").isin(*P.LEAD_STATUSES, P.QUOTED_STATUS)
                    & (F.col("length").isNull() | (F.col("length") >= 0)))
             .select(*CALL_KEY, "call_status", "length"))
    calls = (B.distinct_calls(t, sales_calls() & number_given)
             .groupBy(*CALL_KEY, "organogram_level_code").agg(F.count(F.lit(1)).alias("calls")))

    # Calls that wait have no length and count as day -1.
    group = F.struct(*TENANT, "organogram_level_code", "call_status").alias("group")
    day = F.coalesce(F.floor(F.col("length") / DAY), F.lit(-1)).alias("day")
    lengths = (calls.join(stays, CALL_KEY).groupBy(group, day, "length")
               .agg(F.sum("calls").alias("calls")))
    ended = F.when(F.col("length").isNotNull(), F.col("calls")).otherwise(0)
    whole = Window.partitionBy("group")
    days = (lengths.groupBy("group", "day").agg(F.sum(ended).alias("ended"))
            .select("group", "day", F.sum("ended").over(whole).alias("stays"),
                    (F.sum("ended").over(whole.orderBy("day")) - F.col("ended")).alias("before")))
    reached = F.col("before") + F.sum(ended).over(Window.partitionBy("group", "day").orderBy("length"))
    ranked = lengths.join(days, ["group", "day"]).withColumn("reached", reached)

    def shortest(enough: Column) -> Column:
        return F.min(F.when(enough, F.col("length"))) / DAY

    middle = (shortest(2 * F.col("reached") >= F.col("stays"))
              + shortest(2 * F.col("reached") > F.col("stays"))) / 2
    return (ranked.groupBy("group", "stays").agg(
        middle.alias("median_days"),
        shortest(10 * F.col("reached") >= 9 * F.col("stays")).alias("p90_days"),
        F.sum(F.when(F.col("length").isNull(), F.col("calls")).otherwise(0)).alias("waiting"))
        .select("group.*", "stays", "median_days", "p90_days", "waiting"))
