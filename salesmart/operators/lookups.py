"""Lookups that attach one value per machine: dealer location, service
engineer, warranty in force, customer contact.

Each lookup first reduces the looked-up table to at most one row per join
key (an aggregation with partial, map-side combine) and then joins it to
the machines with an equi-join, so a machine row never multiplies and no
correlated per-row subquery or nested-loop join is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import ntz
from salesmart.operators.joins import bounded_broadcast

TENANT = ["company_id", "country_code"]

# Service-engineer mappings and the wildcard they use for category and type.
ENGINEER_MAPPING = "OEMSEMAPPING"
WILDCARD = "ALL"
# Contract type of an in-warranty contract (exact text).
IN_WARRANTY_CONTRACT = "IW"


def dealer_locations(dealer_location_mapping: DataFrame) -> DataFrame:
    """One row per (tenant, dealer_id): ``n_locations`` distinct non-null
    locations and ``company_location_code``, the smallest of them (NULL
    when there is none)."""
    return (dealer_location_mapping.dropDuplicates()
            .groupBy(*TENANT, "dealer_id")
            .agg(F.min("company_location_code").alias("company_location_code"),
                 F.countDistinct("company_location_code").alias("n_locations")))


def attach_dealer_location(machines: DataFrame, dealer_location_mapping: DataFrame,
                           dealer_col: str = "servicing_org_level_code") -> DataFrame:
    """Adds ``company_location_code`` of the machine's dealer."""
    loc = dealer_locations(dealer_location_mapping).select(
        *TENANT, F.col("dealer_id").alias(dealer_col), "company_location_code")
    return machines.join(bounded_broadcast(loc), on=TENANT + [dealer_col], how="left")


def engineer_candidates(keys: DataFrame, mappings: DataFrame,
                        most_specific: bool = True) -> DataFrame:
    """Service engineers for each distinct (tenant, dealer, category, type).

    A mapping matches when it is an engineer mapping of the same tenant and
    dealer whose category equals the key's or is 'ALL', and whose type
    equals the key's or is 'ALL', which matches a NULL too. The pick prefers
    the most specific mapping (unless told otherwise), then the smallest
    employee id.
    Output: the key columns, ``mapped_to_employee``, ``n_matches``.
    """
    m = (mappings.where(F.col("mapping_purpose_code") == F.lit(ENGINEER_MAPPING))
         .select(*TENANT, F.col("dealer_id").alias("servicing_org_level_code"),
                 F.col("equipment_category").alias("_m_category"),
                 F.col("equipment_type").alias("_m_type"), "employee_id"))
    joined = keys.join(bounded_broadcast(m), on=TENANT + ["servicing_org_level_code"], how="inner")
    cat_ok = (F.col("_m_category") == F.col("equipment_category")) | (F.col("_m_category") == WILDCARD)
    type_ok = (F.col("_m_type") == F.col("equipment_type")) | (F.col("_m_type") == WILDCARD)
    specificity = ((F.col("_m_category") == WILDCARD).cast("int")
                   + (F.col("_m_type") == WILDCARD).cast("int")) if most_specific else F.lit(0)
    key_cols = TENANT + ["servicing_org_level_code", "equipment_category", "equipment_type"]
    return (joined.where(cat_ok & type_ok)
            .groupBy(*key_cols)
            .agg(F.min_by("employee_id", F.struct(specificity, F.col("employee_id")))
                 .alias("mapped_to_employee"),
                 F.countDistinct("employee_id").alias("n_matches")))


def attach_engineer(machines: DataFrame, mappings: DataFrame,
                    most_specific: bool = True) -> DataFrame:
    """Adds ``mapped_to_employee`` and ``n_matches`` to machines that carry
    servicing_org_level_code, equipment_category and equipment_type.

    The wildcard match runs on the distinct (dealer, category, type)
    combinations only, then joins back on those keys; a machine without a
    category or type keeps the engineer that an 'ALL' mapping gives it."""
    key_cols = TENANT + ["servicing_org_level_code", "equipment_category", "equipment_type"]
    keys = machines.select(*key_cols).dropDuplicates()
    found = engineer_candidates(keys, mappings, most_specific)
    picked = found.select(*[F.col(c).alias(f"_{c}") for c in key_cols],
                          "mapped_to_employee", "n_matches")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key_cols]
    out = machines.join(bounded_broadcast(picked), on=same, how="left").drop(
        *[f"_{c}" for c in key_cols])
    return out.withColumn("n_matches", F.coalesce("n_matches", F.lit(0).cast("bigint")))


def warranty_in_force(contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Machines with an in-warranty contract in force at ``as_of``: one row
    per (tenant, asset_id) with ``n_in_force`` (distinct contract numbers)
    and ``covered_until`` (latest end). Bounds are inclusive; a NULL bound
    never holds."""
    at = ntz(as_of)
    return (contracts
            .where((F.col("contract_type") == F.lit(IN_WARRANTY_CONTRACT))
                   & (F.col("effective_from_date") <= at) & (F.col("effective_to_date") >= at))
            .groupBy(*TENANT, "asset_id")
            .agg(F.countDistinct("contract_no").alias("n_in_force"),
                 F.max("effective_to_date").alias("covered_until")))


def customer_candidates(customers: DataFrame) -> DataFrame:
    """One row per (tenant, customer_id): name and number taken together
    from one distinct customer row and ``n_candidates``, the number of
    distinct rows. The pick prefers a row with a name, then one with a
    number, then the smallest name and number."""
    rows = customers.select(*TENANT, "customer_id", "customer_name",
                            "contact_person_1_mobile_no", "city", "created_on_date").dropDuplicates()
    name, number = F.col("customer_name"), F.col("contact_person_1_mobile_no")
    preference = F.struct(name.isNull(), number.isNull(),
                          F.coalesce(name, F.lit("")), F.coalesce(number, F.lit("")))
    pick = F.min_by(F.struct(name, number), preference)
    return (rows.groupBy(*TENANT, "customer_id")
            .agg(pick.alias("_pick"), F.count(F.lit(1)).alias("n_candidates"))
            .select(*TENANT, "customer_id",
                    F.col("_pick.customer_name").alias("customer_name"),
                    F.col("_pick.contact_person_1_mobile_no").alias("contact_person_1_mobile_no"),
                    "n_candidates"))


def attach_customer(machines: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds customer_name, contact_person_1_mobile_no and n_candidates
    (0 when the machine has no customer row). A shuffle join on
    (tenant, customer_id); each customer is one row, so machines never
    multiply."""
    found = customer_candidates(customers)
    out = machines.join(found, on=TENANT + ["customer_id"], how="left")
    return out.withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0).cast("bigint")))
