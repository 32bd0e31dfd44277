"""The scoped report mart: every summary of every report for every employee scope.

Screens read the numbers of a role from this table without touching calls again.
Report rows are summed once at the finest grain that a scope can tell apart (dealer
level and code, location, engineer). Each sum is then added to the scopes that may
see it, and scopes that no employee has are dropped before the shuffle. The work
follows the calls and the number of scope kinds, not the number of employees.

Product-scoped employees (role RPM) see their own location, matched to the equipment
mapped to them in place of the tenant's reportable sets. Report rows are summed once for
each location and the models that their calls may match; only these sums meet the
employees, and employees who see the same are served together. What is left to grow with
their number is the result itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import DEFAULT_AS_OF, UNKNOWN
from salesmart.operators.equipment import MATCH_KEY, attach_models, match_equipment, scoped_equipment
from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.lookups import attach_dealer_location, attach_engineer
from salesmart.operators.summary import SummarySpec, measure_value
from salesmart.plans import ageing as AG
from salesmart.plans import scope as SC
from salesmart.plans.mart import staged
from salesmart.plans.shared_scans import (
    AMOUNT, ANY_MATCHED, LEFT_MATCHED, SPECS, by_report, expand_all_modes, group_name, report_rows,
    rows_with_models,
)
from salesmart.sources.loaders import write_once
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

ALL_SPECS = [*SPECS.values(), AG.MACHINE_AGEING]
SCOPE = ["scope_kind", "level_no", "scope_value"]
GROUP = ["report", "summary_by", "group_value", "series_value"]

# What each kind of scope is told by: level number and value.
GRAIN = {"DEALER": ("level_no", "level_code"), "LOCATION": (None, "location"),
         "ENGINEER": (None, "engineer"), "ALL": (None, None)}


def scopes(t: Tables) -> DataFrame:
    """The distinct scopes of all employees but the product-scoped ones."""
    value = F.coalesce("level_code", "location", "mapped_employee")
    return (SC.employee_scope(t).where(F.col("user_group_id") != SC.PRODUCT_SCOPED_ROLE)
            .select(*TENANT, "scope_kind", "level_no", value.alias("scope_value")).distinct())


def _sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*TENANT, *keys, *GROUP).agg(
        F.sum("n").alias("n"), F.sum("amount").cast(AMOUNT).alias("amount"))


def roll_up(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Sums of report rows for every existing scope that may see them."""
    finest = _sums(rows, ["level_no", "level_code", "location", "engineer"])

    def text(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None).cast("string")

    kinds = F.array(*[
        F.struct(F.lit(kind).alias("scope_kind"), text(level).cast("tinyint").alias("level_no"),
                 text(value).alias("scope_value"),
                 (text(value).isNotNull() if value else F.lit(True)).alias("_seen"))
        for kind, (level, value) in GRAIN.items()])
    seen = finest.select(*TENANT, *GROUP, "n", "amount",
                         F.inline(F.filter(kinds, lambda k: k["_seen"]))).alias("seen")
    same = [F.col(f"seen.{c}").eqNullSafe(F.col(f"scope.{c}")) for c in [*TENANT, *SCOPE]]
    return _sums(seen.join(bounded_broadcast(existing).alias("scope"), same, "left_semi"), SCOPE)


def _entries(rows: DataFrame, as_of: datetime, specs: list[SummarySpec], level_no: str, level_code: str,
             engineer: str) -> DataFrame:
    """One row for each report row and summary mode, with what scopes are told by."""
    grain = {"level_no": level_no, "level_code": level_code, "location": "company_location_code",
             "engineer": engineer}
    rows = rows.select("*", *[F.col(column).alias(name) for name, column in grain.items()])
    return expand_all_modes(rows, as_of, specs, list(grain)).withColumn("n", F.lit(1))


def call_entries(rows: DataFrame, as_of: datetime) -> DataFrame:
    return _entries(rows, as_of, [*SPECS.values()], "organogram_level_no", "organogram_level_code",
                    "call_mapped_to_employee_id")


def machine_rows(machines: DataFrame) -> DataFrame:
    """Machines as rows of their report."""
    return machines.select("*", F.lit(AG.MACHINE_AGEING.name).alias("report"),
                           F.lit(None).cast("string").alias("series_value"), F.lit(None).cast(AMOUNT).alias("amount"))


def machine_entries(machines: DataFrame, as_of: datetime, engineer: str) -> DataFrame:
    return _entries(machine_rows(machines), as_of, [AG.MACHINE_AGEING], "servicing_org_level_no",
                    "servicing_org_level_code", engineer)


def located_machines(t: Tables, as_of: datetime) -> DataFrame:
    """Installed machines with location, warranty and age, not yet matched to equipment."""
    machines = attach_dealer_location(AG.installed_assets(t), t.dealer_company_location_mapping())
    return AG.with_age(AG.with_warranty(machines, t, as_of), as_of)


def scope_sums(t: Tables, as_of: datetime) -> DataFrame:
    """Sums of report rows for every scope but the product-scoped ones. A machine's
    engineer is the first by number of those mapped to its dealer, category and type."""
    machines = match_equipment(located_machines(t, as_of),
                               scoped_equipment(t.equipment(), t.category_type_link()), "inner")
    machines = attach_engineer(machines, t.dealer_mapping_to_employee(), most_specific=False)
    return roll_up(call_entries(report_rows(t, as_of), as_of).unionByName(
        machine_entries(machines, as_of, "mapped_to_employee")), scopes(t))


def product_scopes(t: Tables) -> DataFrame:
    """The different views of product-scoped employees: location, equipment categories
    and types, and all ``employees`` who share them."""
    kind = F.col("kind")
    sets = SC.rpm_product_scope(t).groupBy(*TENANT, "employee_id").agg(*[
        F.array_sort(F.collect_set(F.when(kind == name, F.col("value")))).alias(column)
        for name, column in (("CATEGORY", "_cats"), ("TYPE", "_types"))])
    none = F.array().cast("array<string>")
    return (SC.employee_scope(t).where(F.col("user_group_id") == SC.PRODUCT_SCOPED_ROLE)
            .where(F.col("location").isNotNull()).join(sets, [*TENANT, "employee_id"], "left")
            .groupBy(*TENANT, F.col("location").alias("company_location_code"),
                     F.coalesce("_cats", none).alias("_cats"), F.coalesce("_types", none).alias("_types"))
            .agg(F.collect_list("employee_id").alias("employees")))


def product_scope_sums(t: Tables, as_of: datetime) -> DataFrame:
    """Sums of report rows for every product-scoped employee."""
    machines = machine_rows(attach_models(located_machines(t, as_of), t.equipment(), MATCH_KEY, "inner")
                            .withColumn("equipment_type", F.lit(None).cast("string")))
    place = ["company_location_code", "models"]
    entries = (expand_all_modes(rows_with_models(t, as_of), as_of, [*SPECS.values()], place)
               .unionByName(expand_all_modes(machines, as_of, [AG.MACHINE_AGEING], place)))
    # A call with one model at most counts once in a left match, whatever its model is.
    by_type = F.col("summary_by") == "equipment_type"
    left, either = F.col("report").isin(*LEFT_MATCHED), F.col("report").isin(*ANY_MATCHED)
    needed = by_type | ~left | (F.size("models") > 1)
    sums = _sums(entries.withColumn("models", F.when(needed, F.col("models"))).withColumn("n", F.lit(1)), place)

    def seen(model: Column) -> Column:
        return (F.array_contains("_cats", F.coalesce(model["equipment_category"], F.lit("")))
                & F.array_contains("_types", F.coalesce(model["equipment_type"], F.lit(""))))

    types = F.transform(F.filter("models", seen), lambda model: model["equipment_type"])
    known = F.transform(types, lambda kind: F.coalesce(kind, F.lit(UNKNOWN)))
    matched = (F.when(either, F.array("group_value"))
               .when(left, F.when(F.size(known) > 0, known).otherwise(F.array(F.lit(UNKNOWN)))).otherwise(types))
    viewed = (sums.join(bounded_broadcast(product_scopes(t)), [*TENANT, "company_location_code"])
              .withColumn("_type", F.explode(matched))
              .withColumn("group_value", F.when(by_type, F.col("_type")).otherwise(F.col("group_value"))))
    return _sums(viewed, ["employees"]).select(
        *TENANT, F.lit(SC.PRODUCT_SCOPED_ROLE).alias("scope_kind"), F.lit(None).cast("tinyint").alias("level_no"),
        F.explode("employees").alias("scope_value"), *GROUP, "n", "amount")


def scoped_report_mart(t: Tables, out: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the values of every summary for every scope at ``out``, by tenant and kind
    of scope, and return them. Scopes that see nothing are absent; an employee without
    the dealer, location or level that their role is limited to sees nothing. Calls and
    machines are stored once as distinct rows first, under ``out/_staged``, which
    readers of the mart ignore."""
    t = staged(t, f"{out}/_staged")
    sums = scope_sums(t, as_of).unionByName(product_scope_sums(t, as_of))
    share_of = [*TENANT, *SCOPE, "report", "summary_by", "group_value"]
    value = by_report(lambda spec: measure_value(spec.measure, share_of).cast("double"), ALL_SPECS)
    mart = sums.select(*TENANT, *SCOPE, "report", "summary_by", "group_value", group_name(ALL_SPECS, as_of).alias("summary_name"),
                       F.col("series_value").alias("series"), value.alias("value"))
    return write_once(mart, out, [*TENANT, "scope_kind"]).select(*mart.columns)
