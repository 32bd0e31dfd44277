"""Equipment scope and the equipment match of calls and machines.

Each tenant reports only on equipment whose category and type are in its
reportable sets (``category_type_link`` rows of type 'EC'; a NULL category
or type on the equipment row is compared as ''). Categories and types are
two independent sets, not pairs.

Two match shapes exist:

* left match (lead, opportunity, win and loss reports): a call pairs with
  every reportable equipment row that has its equipment id, whatever
  tenant that row belongs to, and stays once, unmatched, when there is
  none. A model code reused by another tenant therefore multiplies calls,
  and a filter on the equipment side turns a call into 'unknown
  equipment' instead of dropping it.
* inner match (projection and revenue reports, machine reports): only
  reportable equipment rows of the call's own tenant, unmatched calls drop.

The inner match joins the fact to one relation keyed by (tenant, equipment
id). The left match would need the pairs (reporting tenant, equipment row
of any tenant), which grow with the square of the number of tenants;
instead the fact is joined to two linear lookups, the equipment rows of
each model code (at most one per tenant) and each tenant's reportable
sets, and the set test is a row-local filter on the model's list. Every
lookup is broadcast after a size check, so the fact never shuffles for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import REPORTABLE_LINK, opt_eq
from salesmart.operators.joins import bounded_broadcast

TENANT = ["company_id", "country_code"]
MATCH_KEY = TENANT + ["equipment_id"]


def reportable_sets(category_type_link: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tenant, category) and (tenant, type) sets a tenant reports on."""
    ec = category_type_link.where(F.col("link_type") == F.lit(REPORTABLE_LINK))
    cats = ec.select(*TENANT, F.col("category_code_value").alias("_allowed_category")).distinct()
    types = ec.select(*TENANT, F.col("type_code_value").alias("_allowed_type")).distinct()
    return cats, types


def scoped_equipment(equipment: DataFrame, category_type_link: DataFrame, *,
                     category: str | None = None, equipment_type: str | None = None,
                     allowed_categories: DataFrame | None = None,
                     allowed_types: DataFrame | None = None) -> DataFrame:
    """Equipment rows each tenant may report on, of that tenant.

    Columns: company_id, country_code, equipment_id, equipment_category,
    equipment_type; one row per equipment row, so the relation is as large
    as the equipment table. ``category`` / ``equipment_type`` are optional
    request filters; ``allowed_categories`` / ``allowed_types`` replace the
    tenant's sets (used for product-scoped roles).
    """
    cats, types = reportable_sets(category_type_link)
    if allowed_categories is not None:
        cats = allowed_categories
    if allowed_types is not None:
        types = allowed_types
    eq = equipment.select(*TENANT, "equipment_id", "equipment_category", "equipment_type").where(
        opt_eq("equipment_category", category, "") & opt_eq("equipment_type", equipment_type, ""))
    allowed_cat = eq.join(
        cats,
        (eq["company_id"] == cats["company_id"]) & (eq["country_code"] == cats["country_code"])
        & (F.coalesce(eq["equipment_category"], F.lit("")) == cats["_allowed_category"]),
        "left_semi")
    return allowed_cat.join(
        types,
        (allowed_cat["company_id"] == types["company_id"])
        & (allowed_cat["country_code"] == types["country_code"])
        & (F.coalesce(allowed_cat["equipment_type"], F.lit("")) == types["_allowed_type"]),
        "left_semi")


def match_equipment(calls: DataFrame, scoped: DataFrame, how: str) -> DataFrame:
    """Join facts (calls or machines) to scoped equipment on
    (tenant, equipment_id); ``how`` is 'left' or 'inner'."""
    return calls.join(bounded_broadcast(scoped), on=MATCH_KEY, how=how)


def match_any_equipment(calls: DataFrame, equipment: DataFrame) -> DataFrame:
    """Left match on the equipment id alone, without reportable sets: a
    call pairs with every equipment row of any tenant with its id."""
    eq = equipment.select("equipment_id", "equipment_category", "equipment_type")
    return calls.join(bounded_broadcast(eq), on="equipment_id", how="left")


MODEL = "struct<equipment_category:string,equipment_type:string>"
ANY_MODEL = ("struct<_eq_company_id:string,_eq_country_code:string,"
             "equipment_category:string,equipment_type:string>")


def models_by_id(equipment: DataFrame, *, category: str | None = None,
                 equipment_type: str | None = None) -> DataFrame:
    """One row per equipment id with ``_models``: the tenant, category and
    type of every equipment row with that id, of any tenant (at most one
    per tenant). Optional request filters drop rows first."""
    eq = equipment.where(opt_eq("equipment_category", category, "")
                         & opt_eq("equipment_type", equipment_type, ""))
    return eq.groupBy("equipment_id").agg(F.collect_list(F.struct(
        F.col("company_id").alias("_eq_company_id"), F.col("country_code").alias("_eq_country_code"),
        "equipment_category", "equipment_type")).alias("_models"))


def attach_models(facts: DataFrame, equipment: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Adds ``models``: category and type of every equipment row with the same ``keys``,
    whether reportable or not. Facts that differ only in who looks at them can so be
    summed first and matched to each viewer's sets afterwards."""
    models = equipment.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("equipment_category", "equipment_type"))).alias("models"))
    return facts.join(bounded_broadcast(models), on=keys, how=how)


def tenant_sets(category_type_link: DataFrame, *,
                allowed_categories: DataFrame | None = None,
                allowed_types: DataFrame | None = None) -> DataFrame:
    """One row per tenant with its reportable categories ``_cats`` and
    types ``_types`` as arrays (empty when the tenant lists none)."""
    if allowed_categories is None and allowed_types is None:
        ec = category_type_link.where(F.col("link_type") == F.lit(REPORTABLE_LINK))
        return ec.groupBy(*TENANT).agg(F.collect_set("category_code_value").alias("_cats"),
                                       F.collect_set("type_code_value").alias("_types"))
    cats, types = reportable_sets(category_type_link)
    if allowed_categories is not None:
        cats = allowed_categories
    if allowed_types is not None:
        types = allowed_types
    c = cats.groupBy(*TENANT).agg(F.collect_set("_allowed_category").alias("_cats"))
    t = types.groupBy(*TENANT).agg(F.collect_set("_allowed_type").alias("_types"))
    empty = F.array().cast("array<string>")
    return (c.join(t, on=TENANT, how="full")
            .select(*TENANT, F.coalesce("_cats", empty).alias("_cats"),
                    F.coalesce("_types", empty).alias("_types")))


def left_match_any_tenant(calls: DataFrame, models: DataFrame, sets: DataFrame, *,
                          own_tenant_only: bool = False) -> DataFrame:
    """Each call once per reportable equipment row of its id (any tenant's
    row, the call tenant's sets), or once with NULL category and type when
    there is none. Adds equipment_category and equipment_type.
    ``own_tenant_only`` matches only the call tenant's own equipment rows,
    so a model code reused by another tenant no longer multiplies calls."""
    cols = calls.columns
    joined = (calls.join(bounded_broadcast(models), on="equipment_id", how="left")
              .join(bounded_broadcast(sets), on=TENANT, how="left"))
    no_strings = F.array().cast("array<string>")
    cats, types = F.coalesce("_cats", no_strings), F.coalesce("_types", no_strings)

    def reportable(m):
        ok = (F.array_contains(cats, F.coalesce(m["equipment_category"], F.lit("")))
              & F.array_contains(types, F.coalesce(m["equipment_type"], F.lit(""))))
        if own_tenant_only:
            ok = (ok & (m["_eq_company_id"] == F.col("company_id"))
                  & (m["_eq_country_code"] == F.col("country_code")))
        return ok

    kept = F.transform(F.filter(F.coalesce("_models", F.array().cast(f"array<{ANY_MODEL}>")),
                                reportable),
                       lambda m: F.struct(m["equipment_category"].alias("equipment_category"),
                                          m["equipment_type"].alias("equipment_type")))
    unmatched = F.array(F.lit(None).cast(MODEL))
    chosen = F.when(F.size(kept) > 0, kept).otherwise(unmatched)
    return joined.select(*cols, F.inline(chosen))
