"""Row-level scope: what each employee's role lets them see.

Roles map to four scope kinds:

  DEALER    ('DLRCORDASQ', 'SCOORD-DLR')      calls of their organogram level and dealer code
  LOCATION  ('SM-OEM', 'RM', 'RSM', 'RPM')     calls of their location
  ENGINEER  ('OEM_SENGG')                      calls mapped to them
  ALL       any other role                     every call of their tenant

RPM users are further limited to the equipment categories and types
mapped to them for dealer products.

Scoped reports for every employee are built in one job: the report rows
are first aggregated on the scope keys (dealer, location, engineer), and
those small aggregates are joined to the scope table. The fact rows are
never joined to employees, so the work does not grow with the number of
users.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import row_count
from salesmart.functions.predicates import DEFAULT_AS_OF, REPORTABLE_LINK
from salesmart.operators.joins import bounded_broadcast
from salesmart.plans import call_reports as CR
from salesmart.sources.tables import Tables

TENANT = ["company_id", "country_code"]

# Roles and the scope kind they grant.
DEALER_ROLES = ("DLRCORDASQ", "SCOORD-DLR")
LOCATION_ROLES = ("SM-OEM", "RM", "RSM", "RPM")
ENGINEER_ROLES = ("OEM_SENGG",)
PRODUCT_SCOPED_ROLE = "RPM"
PRODUCT_MAPPING = "RPMDLRPRODMAPPING"


def employee_scope(t: Tables) -> DataFrame:
    """One row per (tenant, employee, role) with the scope it grants:
    scope_kind and the columns that kind uses (others NULL)."""
    users = t.users().select(*TENANT, "employee_id", "user_group_id").dropDuplicates()
    emp = t.employee().dropDuplicates(TENANT + ["employee_id"]).select(
        *TENANT, "employee_id", "location_code", "organogram_level_no", "organogram_level_code")
    rows = users.join(emp, on=TENANT + ["employee_id"], how="left")
    role = F.col("user_group_id")
    kind = (F.when(role.isin(*DEALER_ROLES), F.lit("DEALER"))
            .when(role.isin(*LOCATION_ROLES), F.lit("LOCATION"))
            .when(role.isin(*ENGINEER_ROLES), F.lit("ENGINEER"))
            .otherwise(F.lit("ALL")))
    rows = rows.withColumn("scope_kind", kind)
    return rows.select(
        *TENANT, "employee_id", "user_group_id", "scope_kind",
        F.when(F.col("scope_kind") == "DEALER", F.col("organogram_level_no")).alias("level_no"),
        F.when(F.col("scope_kind") == "DEALER", F.col("organogram_level_code")).alias("level_code"),
        F.when(F.col("scope_kind") == "LOCATION", F.col("location_code")).alias("location"),
        F.when(F.col("scope_kind") == "ENGINEER", F.col("employee_id")).alias("mapped_employee"))


def rpm_product_scope(t: Tables, null_keeps_all: bool = False) -> DataFrame:
    """Categories and types each RPM user may see: the tenant's reportable
    sets cut to those mapped to the user for dealer products. A NULL in the
    mapping matches nothing; 'ALL' is an ordinary value here. With
    ``null_keeps_all`` a user with a NULL among their mapped categories
    (types) keeps all of the tenant's categories (types), as a NOT IN
    test against a list holding NULL removes nothing."""
    rpm = (t.users().where(F.col("user_group_id") == F.lit(PRODUCT_SCOPED_ROLE))
           .select(*TENANT, "employee_id").dropDuplicates())
    ec = t.category_type_link().where(F.col("link_type") == F.lit(REPORTABLE_LINK))
    mapped = (t.dealer_mapping_to_employee()
              .where(F.col("mapping_purpose_code") == F.lit(PRODUCT_MAPPING))
              .join(rpm, on=TENANT + ["employee_id"], how="left_semi"))
    parts = []
    for kind, link_col, map_col in (("CATEGORY", "category_code_value", "equipment_category"),
                                    ("TYPE", "type_code_value", "equipment_type")):
        allowed = ec.select(*TENANT, F.col(link_col).alias("value")).distinct()
        mine = mapped.select(*TENANT, "employee_id", F.col(map_col).alias("value")).distinct()
        cut = mine.join(allowed, on=TENANT + ["value"], how="left_semi")
        if null_keeps_all:
            widened = mine.where(F.col("value").isNull()).select(*TENANT, "employee_id")
            cut = (cut.join(widened, on=TENANT + ["employee_id"], how="left_anti")
                   .unionByName(widened.join(allowed, on=TENANT, how="inner")))
        parts.append(cut.select(*TENANT, "employee_id", F.lit(kind).alias("kind"), "value"))
    return parts[0].unionByName(parts[1])


def _scope_keys(kind: Column, k1: Column, k2: Column) -> Column:
    return F.struct(kind.alias("scope_kind"), k1.cast("string").alias("k1"),
                    k2.cast("string").alias("k2"))


def _scoped_counts(rows: DataFrame, scopes: DataFrame, out_keys: list[str]) -> DataFrame:
    """Counts of ``rows`` per employee, role and ``out_keys`` under each
    employee's scope, in one pass.

    ``rows`` are aggregated on the scope keys first; each aggregate row is
    then expanded into the four keys a scope can match it by (dealer level
    and code, location, engineer, tenant only) and joined once to the scope
    table on (tenant, kind, key). A NULL key never matches, as in the
    scope's own filter."""
    blank = F.lit("")
    base = (rows.groupBy(*TENANT, "organogram_level_no", "organogram_level_code",
                         "company_location_code", "call_mapped_to_employee_id", *out_keys)
            .agg(row_count().alias("n")))
    keyed = base.select(*TENANT, *out_keys, "n", F.inline(F.array(
        _scope_keys(F.lit("DEALER"), F.col("organogram_level_no"), F.col("organogram_level_code")),
        _scope_keys(F.lit("LOCATION"), F.col("company_location_code"), blank),
        _scope_keys(F.lit("ENGINEER"), F.col("call_mapped_to_employee_id"), blank),
        _scope_keys(F.lit("ALL"), blank, blank))))
    # One row for each scope key and output key, whatever else the calls differ in.
    keyed = keyed.groupBy(*TENANT, "scope_kind", "k1", "k2", *out_keys).agg(F.sum("n").alias("n"))
    kind = F.col("scope_kind")
    scope_keys = scopes.select(
        *TENANT, "employee_id", "user_group_id", "scope_kind",
        F.when(kind == "DEALER", F.col("level_no").cast("string"))
        .when(kind == "LOCATION", F.col("location"))
        .when(kind == "ENGINEER", F.col("mapped_employee"))
        .otherwise(blank).alias("k1"),
        F.when(kind == "DEALER", F.col("level_code")).otherwise(blank).alias("k2"))
    joined = keyed.join(bounded_broadcast(scope_keys), on=TENANT + ["scope_kind", "k1", "k2"])
    return joined.groupBy(*TENANT, "employee_id", "user_group_id", *out_keys).agg(
        F.sum("n").cast("bigint").alias("n"))


def scoped_lead_counts_all_employees(t: Tables) -> DataFrame:
    """Leads by location for every employee and role at once, each limited
    to the role's scope within the employee's own tenant."""
    leads = CR.lead_rows(t)
    out = _scoped_counts(leads, employee_scope(t), ["company_location_code"])
    return out.select(*TENANT, "employee_id", "user_group_id", "company_location_code", "n")


def projection_count_home_location(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current-year open projections in each employee's own location
    (NULL call location compared as ''), by call status."""
    rows = CR.projection_count_rows(t, as_of)
    counts = (rows.groupBy(*TENANT, F.coalesce("company_location_code", F.lit("")).alias("_loc"),
                           "call_status")
              .agg(row_count().alias("n")))
    emp = t.employee().select(*TENANT, "employee_id", "location_code").dropDuplicates()
    joined = counts.join(emp, (counts["company_id"] == emp["company_id"])
                         & (counts["country_code"] == emp["country_code"])
                         & (counts["_loc"] == emp["location_code"]), "inner")
    # Each employee row meets each (location, status) count at most once.
    return joined.select(emp["company_id"], emp["country_code"], emp["employee_id"],
                         counts["call_status"], counts["n"])
