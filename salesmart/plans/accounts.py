"""Customer accounts: what each machine owner has installed, asked for and bought, and
one record for an owner who was entered several times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import predicates as P
from salesmart.functions.predicates import DEFAULT_AS_OF
from salesmart.operators.lookups import customer_candidates
from salesmart.plans import call_base as B
from salesmart.plans.ageing import distinct_assets, with_warranty
from salesmart.plans.profiles import customer_contact_clusters
from salesmart.plans.status_history import AMOUNT_TYPE, sales_calls
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables


def customer_account_overview(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row for each owner of machines: machines, those in warranty at ``as_of``,
    the last service check, the sales calls about these machines by stage with their
    amounts, and one contact.

    Calls reach their customer through the machine. They are summed for each machine
    first, and machines for each customer, so neither join multiplies rows and a
    customer with very many machines is summed up in parts."""
    status = F.col("call_status")
    lead, quote = status.isin(*P.LEAD_STATUSES), status == P.QUOTED_STATUS
    win = (status == P.CLOSED_STATUS) & (F.col("won_lost_indicator") == P.WON)
    calls = (B.distinct_calls(t, sales_calls() & F.col("asset_id").isNotNull() & (lead | quote | win))
             .groupBy(*TENANT, "asset_id")
             .agg(F.count_if(lead).alias("leads"), F.count_if(quote).alias("quotes"),
                  F.sum(F.when(quote, F.col("proforma_net_amount"))).alias("quoted_amount"),
                  F.count_if(win).alias("wins"),
                  F.sum(F.when(win, F.col("charges_net_amount"))).alias("won_amount")))
    machines = distinct_assets(t).where(F.col("customer_id").isNotNull())
    rows = with_warranty(machines, t, as_of).join(calls, on=[*TENANT, "asset_id"], how="left")

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    owners = rows.groupBy(*TENANT, "customer_id").agg(
        F.count(F.lit(1)).alias("machines"), F.count_if("in_warranty").alias("in_warranty"),
        F.max("lastcheck_date").alias("last_check"), total("leads", "long"), total("quotes", "long"),
        total("quoted_amount", AMOUNT_TYPE), total("wins", "long"), total("won_amount", AMOUNT_TYPE))
    contacts = customer_candidates(t.customer_master())
    return owners.join(contacts, on=[*TENANT, "customer_id"], how="left").select(
        *TENANT, "customer_id", "customer_name", "contact_person_1_mobile_no", "machines", "in_warranty",
        "last_check", "leads", "quotes", "quoted_amount", "wins", "won_amount")


def customer_master_merge(t: Tables, out: str) -> DataFrame:
    """Customers that share a contact number, directly or through a chain, as one record
    each, with the number of merged ids and of machines.

    Writes three tables below ``out``: ``customer_ids`` (each old id and its new one,
    cluster_id), ``machines`` (with new customer ids; a machine without a known customer
    keeps what it has) and ``customers`` (the result). Name and number come from one
    row: the first, by name and number, that has both, else the first of all."""
    spark = t.spark
    customer_contact_clusters(t).write.parquet(f"{out}/customer_ids")
    ids = spark.read.parquet(f"{out}/customer_ids")

    new_ids = ids.select(*TENANT, "customer_id", "cluster_id")
    machines = distinct_assets(t)
    (machines.join(new_ids, [*TENANT, "customer_id"], "left")
     .withColumn("customer_id", F.coalesce("cluster_id", "customer_id")).select(*machines.columns)
     .write.parquet(f"{out}/machines"))
    owned = (spark.read.parquet(f"{out}/machines").groupBy(*TENANT, "customer_id")
             .agg(F.count(F.lit(1)).alias("machines")))

    name, number = F.col("customer_name"), F.col("contact_person_1_mobile_no")
    complete = F.coalesce((F.trim(name) != "") & (F.trim(number) != ""), F.lit(False))
    contacts = (t.customer_master().join(ids, [*TENANT, "customer_id"])
                .groupBy(*TENANT, F.col("cluster_id").alias("customer_id"))
                .agg(F.min_by(F.struct(name, number), F.struct(~complete, name, number)).alias("contact"),
                     F.max("cluster_size").alias("merged_ids")))
    (contacts.join(owned, [*TENANT, "customer_id"], "left")
     .select(*TENANT, "customer_id", "contact.*", "merged_ids",
             F.coalesce("machines", F.lit(0)).alias("machines"))
     .write.parquet(f"{out}/customers"))
    return spark.read.parquet(f"{out}/customers")
