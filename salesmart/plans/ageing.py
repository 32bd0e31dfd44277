"""Installed-base reports: machine ageing, warranty, engineers, contacts.

A machine's age is the number of calendar days from its last service
check (or its installation, when never checked) to the reporting date,
grouped in six buckets. The ageing report keeps machines with an
installation date whose equipment the tenant reports on, and attaches the
servicing dealer's location, whether an in-warranty contract is in force,
the dealer's service engineer for the machine's category and type, and
exactly one customer name and contact number.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import (
    IN_WARRANTY, OUT_OF_WARRANTY, age_bucket, age_days, bucket_rank,
)
from salesmart.functions.predicates import DEFAULT_AS_OF, ntz
from salesmart.operators.equipment import match_equipment, scoped_equipment
from salesmart.operators.joins import distinct_rows
from salesmart.operators.lookups import (
    attach_customer, attach_dealer_location, attach_engineer, customer_candidates,
    dealer_locations, warranty_in_force,
)
from salesmart.operators.summary import Mode, SummarySpec, spec_summary
from salesmart.functions.amounts import row_count
from salesmart.sources.tables import Tables

TENANT = ["company_id", "country_code"]


def distinct_assets(t: Tables) -> DataFrame:
    return distinct_rows(t.asset_master(), t.assets_distinct)


def installed_assets(t: Tables) -> DataFrame:
    """Distinct machines that have an installation date."""
    return distinct_rows(t.asset_master().where(F.col("installation_date").isNotNull()),
                         t.assets_distinct)


def with_age(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Adds ref_date, age_days, ageing_period and bucket_rank."""
    ref = F.coalesce("lastcheck_date", "installation_date")
    return (assets.withColumn("ref_date", ref)
            .withColumn("age_days", age_days("ref_date", as_of))
            .withColumn("ageing_period", age_bucket(F.col("age_days")))
            .withColumn("bucket_rank", bucket_rank(F.col("ageing_period"))))


def asset_age_bucket(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age in days since last check (or installation) and ageing bucket of
    every installed machine."""
    return with_age(installed_assets(t), as_of).select(
        *TENANT, "asset_id", "ref_date", "age_days", "ageing_period", "bucket_rank")


def ageing_base(t: Tables, as_of: datetime = DEFAULT_AS_OF, *,
                category: str | None = None, allowed_categories: DataFrame | None = None,
                allowed_types: DataFrame | None = None) -> DataFrame:
    """Installed machines on reportable equipment of their own tenant, with
    equipment_category, equipment_type and their age. The reportable sets
    can be replaced (product-scoped roles)."""
    scoped = scoped_equipment(t.equipment(), t.category_type_link(),
                              category=category, allowed_categories=allowed_categories,
                              allowed_types=allowed_types)
    return with_age(match_equipment(installed_assets(t), scoped, "inner"), as_of)


def with_warranty(assets: DataFrame, t: Tables, as_of: datetime) -> DataFrame:
    """Adds ``in_warranty`` (boolean, never NULL)."""
    iw = warranty_in_force(t.asset_service_contract(), as_of).select(
        *TENANT, "asset_id", F.lit(True).alias("_iw"))
    return (assets.join(iw, on=TENANT + ["asset_id"], how="left")
            .withColumn("in_warranty", F.coalesce("_iw", F.lit(False))).drop("_iw"))


def machine_ageing_rows(t: Tables, as_of: datetime = DEFAULT_AS_OF, **match) -> DataFrame:
    rows = ageing_base(t, as_of, category=match.get("category"),
                       allowed_categories=match.get("allowed_categories"),
                       allowed_types=match.get("allowed_types"))
    rows = attach_dealer_location(rows, t.dealer_company_location_mapping())
    return with_warranty(rows, t, as_of)


def _ageing_modes(as_of: datetime) -> list:
    flag = F.when(F.col("in_warranty"), F.lit("1")).otherwise(F.lit("0"))
    return [
        Mode("company_location", F.col("company_location_code"),
             where=F.col("company_location_code").isNotNull()),
        Mode("org_lvl_code", F.col("servicing_org_level_code")),
        Mode("asset_status", flag,
             lambda gv: F.when(gv == "1", F.lit(IN_WARRANTY)).otherwise(F.lit(OUT_OF_WARRANTY))),
        Mode("equipment_type", F.col("equipment_type")),
        Mode("ageing_period", F.col("ageing_period")),
    ]


MACHINE_AGEING = SummarySpec("machine_ageing_summary", machine_ageing_rows, _ageing_modes)


def machine_ageing_summary(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Machines by location (NULL location left out), servicing dealer,
    warranty in force ('1'/'0'), equipment type and ageing bucket."""
    return spec_summary(MACHINE_AGEING, machine_ageing_rows(t, as_of), as_of)


def machine_ageing_detail(t: Tables, as_of: datetime = DEFAULT_AS_OF, *,
                          where: Column | None = None, **match) -> DataFrame:
    """One row per installed machine with a dealer location: age bucket,
    dealer, engineer, warranty in force and exactly one customer name and
    contact number; NULLs shown as ''. ``where`` filters the machines
    before the engineer and customer lookups."""
    rows = machine_ageing_rows(t, as_of, **match).where(F.col("company_location_code").isNotNull())
    if where is not None:
        rows = rows.where(where)
    rows = attach_engineer(rows, t.dealer_mapping_to_employee())
    rows = attach_customer(rows, t.customer_master())
    return rows.select(
        *TENANT, blank("ageing_period").alias("ageing_period"),
        blank("servicing_org_level_code").alias("org_lvl_code"),
        blank("asset_id").alias("asset_id"), blank("equipment_id").alias("equipment_id"),
        blank("equipment_category").alias("equipment_category"),
        blank("mapped_to_employee").alias("mapped_to_employee"),
        F.when(F.col("in_warranty"), F.lit(IN_WARRANTY)).otherwise(F.lit(OUT_OF_WARRANTY))
        .alias("asset_status"),
        blank("customer_name").alias("customer_name"),
        blank("contact_person_1_mobile_no").alias("contact_person_1_mobile_no"),
        blank("company_location_code").alias("comp_loc"))


def machine_ageing_filtered(t: Tables, period: str = "Three+ Yr", category: str = "COMPRESSOR",
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Machines of one ageing bucket and equipment category per servicing dealer."""
    rows = ageing_base(t, as_of, category=category).where(
        (F.col("equipment_category") == F.lit(category))
        & (F.col("ageing_period") == F.lit(period)))
    return rows.groupBy(*TENANT, "servicing_org_level_code").agg(row_count().alias("n"))


def installed_base_age_by_dealer(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Machines per servicing dealer and ageing bucket."""
    return (ageing_base(t, as_of)
            .groupBy(*TENANT, "servicing_org_level_code", "ageing_period", "bucket_rank")
            .agg(row_count().alias("n"))
            .select(*TENANT, "servicing_org_level_code", "ageing_period", "bucket_rank", "n"))


def machine_ageing_by_engineer(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Installed machines on reportable equipment per service engineer (the
    dealer's engineer for the machine's category and type, 'ALL' matching
    any value; NULL when none) and ageing bucket: each engineer's
    installed base by time since its last check."""
    rows = attach_engineer(ageing_base(t, as_of), t.dealer_mapping_to_employee())
    return (rows.groupBy(*TENANT, "mapped_to_employee", "ageing_period", "bucket_rank")
            .agg(row_count().alias("n"))
            .select(*TENANT, "mapped_to_employee", "ageing_period", "bucket_rank", "n"))


def dealer_primary_location(t: Tables) -> DataFrame:
    """Each dealer resolved to one location, with its number of locations."""
    return dealer_locations(t.dealer_company_location_mapping()).select(
        *TENANT, "dealer_id", "company_location_code", "n_locations")


def asset_service_engineer(t: Tables) -> DataFrame:
    """The dealer's service engineer for each machine's category and type,
    'ALL' matching any value."""
    eq = t.equipment().select(*TENANT, "equipment_id", "equipment_category", "equipment_type")
    assets = distinct_assets(t).join(eq, on=TENANT + ["equipment_id"], how="inner")
    return attach_engineer(assets, t.dealer_mapping_to_employee()).select(
        *TENANT, "asset_id", "servicing_org_level_code", "equipment_category",
        "equipment_type", "mapped_to_employee", "n_matches")


def asset_warranty_in_force(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whether each machine has an in-warranty contract in force at ``as_of``."""
    keys = t.asset_master().where(F.col("asset_id").isNotNull()).select(
        *TENANT, "asset_id").dropDuplicates()
    wif = warranty_in_force(t.asset_service_contract(), as_of)
    out = keys.join(wif, on=TENANT + ["asset_id"], how="left")
    return out.select(*TENANT, "asset_id",
                      F.col("n_in_force").isNotNull().alias("in_warranty"),
                      F.coalesce("n_in_force", F.lit(0).cast("bigint")).alias("n_in_force"),
                      "covered_until")


def asset_customer_contact(t: Tables) -> DataFrame:
    """Exactly one customer name and number per machine, with the number of
    candidate customer rows (0 missing, 1 clean, more ambiguous)."""
    return attach_customer(distinct_assets(t), t.customer_master()).select(
        *TENANT, "asset_id", "customer_id", "customer_name",
        "contact_person_1_mobile_no", "n_candidates")


def warranty_expiry_targets(t: Tables, as_of: datetime = DEFAULT_AS_OF,
                            horizon_days: int = 90) -> DataFrame:
    """Installed machines whose in-force warranty ends within
    ``horizon_days`` of ``as_of``, with one customer contact each."""
    wif = warranty_in_force(t.asset_service_contract(), as_of).where(
        F.col("covered_until") <= ntz(as_of + timedelta(days=horizon_days)))
    rows = installed_assets(t).join(wif, on=TENANT + ["asset_id"], how="inner")
    rows = rows.join(customer_candidates(t.customer_master()),
                     on=TENANT + ["customer_id"], how="left")
    return rows.select(
        *TENANT, "asset_id", "servicing_org_level_code", "customer_id", "covered_until",
        F.datediff(F.to_date("covered_until"), F.to_date(ntz(as_of))).alias("days_left"),
        "customer_name", "contact_person_1_mobile_no")


def customer_contact_check(t: Tables) -> DataFrame:
    """Customers breaking the one-name-one-number rule: several distinct
    rows (DUPLICATE) or no complete row (MISSING_CONTACT)."""
    rows = t.customer_master().dropDuplicates()
    per = rows.groupBy(*TENANT, "customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("customer_name").alias("n_names"),
        F.countDistinct("contact_person_1_mobile_no").alias("n_numbers"),
        F.max((F.col("customer_name").isNotNull()
               & F.col("contact_person_1_mobile_no").isNotNull()).cast("int")).alias("_complete"))
    bad = per.where((F.col("n_rows") > 1) | (F.col("_complete") == 0))
    assets = (t.asset_master().where(F.col("customer_id").isNotNull())
              .groupBy(*TENANT, "customer_id").agg(F.countDistinct("asset_id").alias("n_assets")))
    out = bad.join(assets, on=TENANT + ["customer_id"], how="left")
    return out.select(
        *TENANT, "customer_id", "n_rows", "n_names", "n_numbers",
        F.coalesce("n_assets", F.lit(0).cast("bigint")).alias("n_assets"),
        F.when(F.col("n_rows") > 1, F.lit("DUPLICATE")).otherwise(F.lit("MISSING_CONTACT"))
        .alias("problem"))


def blank(col: str):
    """Text of a column with NULL shown as ''."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


class DuplicateCustomerError(RuntimeError):
    """Raised when the ageing detail would attach a contact to a customer
    that has several different rows."""


def publish_machine_ageing_detail(t: Tables, path: str, as_of: datetime = DEFAULT_AS_OF,
                                  allow_duplicates: bool = False) -> DataFrame:
    """Write the ageing detail partitioned by tenant, after checking that
    every customer resolves to one row (unless ``allow_duplicates``)."""
    if not allow_duplicates:
        dup = customer_contact_check(t).where(F.col("problem") == "DUPLICATE")
        if dup.limit(1).count() > 0:
            raise DuplicateCustomerError(
                "customers with several rows exist; see customer_contact_check "
                "or pass allow_duplicates=True")
    detail = machine_ageing_detail(t, as_of)
    detail.write.mode("errorifexists").partitionBy(*TENANT).parquet(path)
    return t.spark.read.schema(detail.schema).parquet(path)
