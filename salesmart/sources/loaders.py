"""Loaders that turn raw extracts into clean, tenant-partitioned tables.

Each loader reads with the declared schema, sends rows that cannot be
attributed to a tenant or record to a quarantine table, keeps each
identical row once, and writes Parquet partitioned by
(company_id, country_code) so reports prune to the tenants they read.

Tables are written once per output folder: a folder that already holds a
complete table (Spark's ``_SUCCESS`` marker) is left as it is, so
re-running a load over the same extract gives the same table without
rewriting or deleting anything. A new extract goes to a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.schemas import SCHEMAS, TENANT
from salesmart.sources.tables import Tables

CALL_KEY = TENANT + ["call_ref_no"]
DIMENSIONS = ["equipment", "category_type_link", "employee", "users",
              "dealer_mapping_to_employee", "dealer_company_location_mapping"]


def _blank(col: str) -> Column:
    """NULL, or empty after trimming."""
    return F.col(col).isNull() | (F.trim(F.col(col)) == "")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def _has_rows(spark: SparkSession, path: str) -> bool:
    """True when readers see data files in ``path``."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException:  # no such folder, or no data file in it
        return False


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a complete table is
    already there; return the table as read back from ``path``.

    A write that was stopped leaves a folder without visible data, and the table is
    written there anew. Data files without a committed write are not touched: the
    call fails, and the caller decides about them."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        if _has_rows(spark, path):
            raise FileExistsError(f"{path} holds data of a write that did not finish")
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    # The declared schema also covers a table with no rows (no data files).
    return spark.read.schema(df.schema).parquet(path)


def bad_call_rows() -> Column:
    """Rows that name no tenant or no call number."""
    return _blank("company_id") | _blank("country_code") | _blank("call_ref_no")


def clean_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of a raw call register.

    clean: each identical good row once, all source columns unchanged,
    plus ``dup_key``: another kept row has the same tenant and call number.
    The per-key count is an aggregation joined back on the key, so a call
    number repeated very often is counted with map-side combine rather than
    gathered in one window partition.
    """
    bad = bad_call_rows()
    quarantine = calls.where(bad)
    good = calls.where(~bad).dropDuplicates()
    per_key = good.groupBy(*CALL_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    clean = (good.join(per_key, on=CALL_KEY, how="inner")
             .withColumn("dup_key", F.col("_rows") > 1)
             .select(*calls.columns, "dup_key"))
    return clean, quarantine


def load_call_register(t: Tables, out: str) -> DataFrame:
    """Clean call table at ``out/call_register`` (partitioned by tenant)
    and quarantined rows at ``out/call_register_quarantine``."""
    clean, quarantine = clean_calls(t.call_register())
    write_once(quarantine, f"{out}/call_register_quarantine")
    table = write_once(clean, f"{out}/call_register", TENANT)
    return table.select(*SCHEMAS["call_register"].fieldNames(), "dup_key")


def clean_assets(assets: DataFrame, contracts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(assets with iw_contracts, distinct contracts, quarantined assets).

    ``iw_contracts`` counts distinct contract rows of the machine whose type
    is exactly 'IW', valid or not."""
    quarantine = assets.where(F.col("asset_id").isNull())
    kept = assets.where(F.col("asset_id").isNotNull()).dropDuplicates()
    distinct_contracts = contracts.dropDuplicates()
    iw = (distinct_contracts.where(F.col("contract_type") == "IW")
          .groupBy(*TENANT, "asset_id").agg(F.count(F.lit(1)).alias("iw_contracts")))
    out = (kept.join(iw, on=TENANT + ["asset_id"], how="left")
           .withColumn("iw_contracts", F.coalesce("iw_contracts", F.lit(0).cast("bigint"))))
    cols = ["company_id", "country_code", "asset_id", "equipment_id", "customer_id",
            "servicing_org_level_no", "servicing_org_level_code", "installation_date",
            "lastcheck_date", "lastcheck_value", "iw_contracts"]
    return out.select(*cols), distinct_contracts, quarantine


def load_asset_base(t: Tables, out: str) -> DataFrame:
    """Clean machine and contract tables, partitioned by tenant."""
    assets, contracts, quarantine = clean_assets(t.asset_master(), t.asset_service_contract())
    write_once(quarantine, f"{out}/asset_master_quarantine")
    write_once(contracts, f"{out}/asset_service_contract", TENANT)
    table = write_once(assets, f"{out}/asset_master", TENANT)
    return table.select(*assets.columns)


def load_dimensions(t: Tables, out: str) -> DataFrame:
    """Publish the dimension tables (distinct rows, declared schema) under
    ``out/<table>``; returns one row per table with rows read and published."""
    marks = None
    for name in DIMENSIONS:
        raw = t.read(name)
        published = write_once(raw.dropDuplicates(), f"{out}/{name}")
        part = (raw.select(F.lit(name).alias("table_name"), F.lit(1).alias("r"), F.lit(0).alias("p"))
                .unionByName(published.select(F.lit(name).alias("table_name"),
                                              F.lit(0).alias("r"), F.lit(1).alias("p"))))
        marks = part if marks is None else marks.unionByName(part)
    return marks.groupBy("table_name").agg(F.sum("r").cast("bigint").alias("rows_read"),
                                           F.sum("p").cast("bigint").alias("rows_published"))


@dataclass
class CleanLoad:
    tables: Tables
    calls: DataFrame
    assets: DataFrame
    dimensions: DataFrame


def load_all(t: Tables, out: str) -> CleanLoad:
    """Load every source table into ``out`` and return ``Tables`` over the
    clean copies (calls and machines already distinct)."""
    calls = load_call_register(t, out)
    assets = load_asset_base(t, out)
    dims = load_dimensions(t, out)
    for name in ("customer_master", "call_status_history"):
        write_once(t.read(name).dropDuplicates(), f"{out}/{name}", TENANT)
    clean = Tables(t.spark, out, calls_distinct=True, assets_distinct=True,
                   paths={name: f"{out}/{name}" for name in SCHEMAS})
    return CleanLoad(clean, calls, assets, dims)
