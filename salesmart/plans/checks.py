"""Checks of the source tables: keys that lead nowhere, and warranty flags that the
contracts contradict. Reports drop or relabel such rows without a message."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fingerprint import row_fingerprint
from salesmart.functions.predicates import UNKNOWN
from salesmart.operators.joins import distinct_rows
from salesmart.operators.lookups import IN_WARRANTY_CONTRACT
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

#: For each table, its columns that refer to another table's key.
REFERENCES = {
    "call_register": {"asset_id": ("asset_master", "asset_id"),
                      "equipment_id": ("equipment", "equipment_id"),
                      "call_mapped_to_employee_id": ("employee", "employee_id")},
    "call_status_history": {"call_ref_no": ("call_register", "call_ref_no")},
    "asset_master": {"equipment_id": ("equipment", "equipment_id"),
                     "customer_id": ("customer_master", "customer_id"),
                     "servicing_org_level_code": ("dealer_company_location_mapping", "dealer_id")},
    "asset_service_contract": {"asset_id": ("asset_master", "asset_id")},
    "users": {"employee_id": ("employee", "employee_id")},
    "dealer_mapping_to_employee": {"employee_id": ("employee", "employee_id")},
}

MATCHED, UNMATCHED, EMPTY = "matched", "unmatched", "empty"


def _distinct(t: Tables, name: str) -> DataFrame:
    """Tenant and referring columns of each different row. Calls have many other columns;
    they are told apart by a digest of these, which takes less memory."""
    rows, kept = t.read(name), [*TENANT, *REFERENCES[name]]
    if name == "call_register":
        if t.calls_distinct:
            return rows.select(*kept)
        # Zeros of both signs are equal, but not as text.
        others = {c: F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)
                  for c, kind in rows.dtypes if c not in kept}
        rows = rows.withColumns(others).select(*kept, row_fingerprint([*others]).alias("_others"))
    return distinct_rows(rows, name == "asset_master" and t.assets_distinct).select(*kept)


def reference_values(t: Tables) -> DataFrame:
    """Every value of every referring column, once for each tenant: table_name,
    column_name, value, n_rows (distinct rows that hold it) and state (matched,
    unmatched or empty).

    Values and the keys that they refer to meet in one aggregation, with a counter for
    each column that refers to the same key. Nothing is sorted or joined, and a value
    that very many rows hold is summed up before the shuffle."""
    users: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for table, columns in REFERENCES.items():
        for column, key in columns.items():
            users.setdefault(key, []).append((table, column))
    numbers = {key: number for number, key in enumerate(users)}

    def entry(key: tuple[str, str], column: str, user: int) -> Column:
        return F.struct(F.lit(numbers[key]).cast("tinyint").alias("key"), F.col(column).alias("value"),
                        F.lit(user).alias("user"))

    frames = [_distinct(t, table).select(*TENANT, F.inline(F.array(*[
        entry(key, column, users[key].index((table, column))) for column, key in columns.items()])))
        for table, columns in REFERENCES.items()]
    frames += [t.read(key[0]).select(*TENANT, F.inline(F.array(entry(key, key[1], -1)))) for key in users]
    counters = range(max(map(len, users.values())))
    counted = reduce(DataFrame.union, frames).groupBy(*TENANT, "key", "value").agg(
        F.max(F.col("user") == -1).alias("found"),
        *[F.count_if(F.col("user") == user).alias(f"n{user}") for user in counters])
    uses = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.when(F.col("key") == numbers[key], F.col(f"n{user}")).alias("n_rows"))
        for key, named in users.items() for user, (table, column) in enumerate(named)])
    used = counted.select(*TENANT, "value", "found", F.inline(F.filter(uses, lambda use: use["n_rows"] > 0)))
    empty = F.col("value").isNull() | ((F.col("column_name") == "equipment_id") & (F.col("value") == UNKNOWN))
    return used.select(*TENANT, "table_name", "column_name", "value", "n_rows",
                       F.when(empty, EMPTY).when(F.col("found"), MATCHED).otherwise(UNMATCHED).alias("state"))


def table_reference_check(t: Tables, out: str) -> DataFrame:
    """For each tenant and referring column: rows, those without a value, those whose
    value the other table lacks, and how many values these are. The values themselves
    are written to ``out``, in a folder for each state."""
    found = reference_values(t)
    found.write.partitionBy("state").parquet(out)
    values = t.spark.read.schema(found.schema).parquet(out)
    unmatched = F.col("state") == UNMATCHED

    def rows(which):
        return F.coalesce(F.sum(F.when(which, F.col("n_rows"))), F.lit(0))

    return values.groupBy(*TENANT, "table_name", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), rows(F.col("state") == EMPTY).alias("n_empty"),
        rows(unmatched).alias("n_unmatched"), F.count_if(unmatched).alias("n_unmatched_values"))


def call_warranty_audit(t: Tables) -> DataFrame:
    """Calls about known machines whose warranty flag says something else than the
    machine's contracts at the time of the call; a missing flag means out of warranty.

    Copies of a call and its several covering contracts are folded by one
    aggregation after the joins, which both use the machine's key."""
    machine = [*TENANT, "asset_id"]
    calls = (t.call_register().withColumn("_remarks", F.sha2("remarks", 256)).drop("remarks")
             .join(t.asset_master().select(*machine).dropDuplicates(), machine, "left_semi"))
    contracts = t.asset_service_contract().where(F.col("contract_type") == IN_WARRANTY_CONTRACT).select(
        *[F.col(c).alias(f"_{c}") for c in machine], "contract_no", "effective_from_date",
        "effective_to_date", F.lit(True).alias("_covers"))
    in_force = [F.col(c) == F.col(f"_{c}") for c in machine] + [
        F.col("created_on_date").between(F.col("effective_from_date"), F.col("effective_to_date"))]
    judged = (calls.join(contracts, in_force, "left").groupBy(*calls.columns)
              .agg(F.count("_covers").alias("_n"), F.min("contract_no").alias("contract_no"))
              .withColumn("covered", F.col("_n") > 0))
    flag = F.coalesce("asset_in_warranty_ind", F.lit(False))
    return judged.where(flag != F.col("covered")).select(
        *TENANT, "call_ref_no", "asset_id", "organogram_level_code", "created_on_date",
        "asset_in_warranty_ind", "covered", "contract_no", "charges_net_amount")
