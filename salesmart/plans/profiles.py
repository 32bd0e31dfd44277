"""Data profiles of the call register and customer records: approximate
distinct machines per dealer, amount quartiles per location, dealers that
carry a large share of a tenant's calls, and customers entered twice.

The approximate measures use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): each task
builds a small sketch, sketches merge after the shuffle, so the cost is one
pass over the rows and the shuffled state does not grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.predicates import SALES
from salesmart.operators.components import components
from salesmart.operators.joins import bounded_broadcast
from salesmart.plans.call_base import distinct_calls
from salesmart.sources.tables import Tables

TENANT = ["company_id", "country_code"]

# Relative standard deviation of the distinct-count sketch; 1 % keeps
# estimates well inside 5 % of the exact count.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Minimum share of a tenant's calls for a frequent dealer.
FREQUENT_SHARE = 0.01
# A contact number key is the last ten digits of the number.
NUMBER_DIGITS = 10


def approx_distinct_assets_by_dealer(t: Tables) -> DataFrame:
    """Exact call count and approximate distinct machines per dealer."""
    calls = distinct_calls(t, F.lit(True))
    return (calls.groupBy(*TENANT, "organogram_level_code")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct("asset_id", DISTINCT_RSD).cast("double").alias("approx_assets")))


QUARTILES = (0.25, 0.5, 0.75)


def approx_amount_quantiles_by_location(t: Tables) -> DataFrame:
    """Approximate quartiles of proforma amounts of sales calls per location.

    Pass 1 builds a quantile sketch per group. The sketch answers by rank,
    so with repeated amounts the reported value may cover many more rows
    than the quantile asks for; pass 2 therefore counts, per group and
    candidate, the values at or below it and strictly below it (and the
    largest value below it), and keeps whichever of the candidate and that
    next-lower value puts the count at or below closer to q * n. Both passes
    aggregate with map-side combine; the candidate table has three values
    per group and is broadcast after a size check.
    """
    key = TENANT + ["company_location_code"]
    values = (distinct_calls(t, (F.col("call_category") == SALES)
                             & F.col("proforma_net_amount").isNotNull())
              .select(*key, F.col("proforma_net_amount").cast("double").alias("v")))
    sketch = values.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(QUARTILES), QUANTILE_ACCURACY).alias("_q"))
    cands = sketch.select(*key, "n", *[F.col("_q")[i].alias(f"c{i}") for i in range(len(QUARTILES))])
    probes = []
    for i in range(len(QUARTILES)):
        c = F.col(f"c{i}")
        probes += [F.sum(F.when(F.col("v") <= c, 1).otherwise(0)).alias(f"le{i}"),
                   F.sum(F.when(F.col("v") < c, 1).otherwise(0)).alias(f"lt{i}"),
                   F.max(F.when(F.col("v") < c, F.col("v"))).alias(f"below{i}")]
    small = bounded_broadcast(cands.select(
        F.col("company_id").alias("_co"), F.col("country_code").alias("_cc"),
        F.col("company_location_code").alias("_loc"), "n",
        *[f"c{i}" for i in range(len(QUARTILES))]))
    # A NULL location is a group of its own, so its key is matched null-safely.
    cond = ((F.col("company_id") == F.col("_co")) & (F.col("country_code") == F.col("_cc"))
            & F.col("company_location_code").eqNullSafe(F.col("_loc")))
    counted = (values.join(small, cond, "inner")
               .groupBy(*key, "n", *[f"c{i}" for i in range(len(QUARTILES))]).agg(*probes))
    picks = []
    for i, q in enumerate(QUARTILES):
        target = F.lit(q) * F.col("n")
        use_below = (F.col(f"below{i}").isNotNull()
                     & (F.abs(F.col(f"lt{i}") - target) < F.abs(F.col(f"le{i}") - target)))
        picks.append(F.when(use_below, F.col(f"below{i}")).otherwise(F.col(f"c{i}"))
                     .alias(("p25", "p50", "p75")[i]))
    return counted.select(*key, "n", *picks)


def frequent_dealers(t: Tables, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Dealers with at least ``min_share`` of their tenant's calls.

    Dealer counts come from one aggregation with map-side combine (one
    partial count per task and dealer), so the count is exact and the
    shuffled state is bounded by the number of dealers, however the calls
    are spread. Tenant totals are a window over those per-dealer rows.
    """
    calls = distinct_calls(t, F.lit(True))
    per_dealer = calls.groupBy(*TENANT, F.col("organogram_level_code").alias("dealer")).agg(
        F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy(*TENANT))
    return (per_dealer.withColumn("n", total)
            .where(F.col("dealer").isNotNull() & (F.col("c") >= F.lit(min_share) * F.col("n")))
            .select(*TENANT, "dealer", F.col("c").cast("double").alias("est_calls"),
                    (F.col("c") / F.col("n")).alias("share")))


def number_key(col: str = "contact_person_1_mobile_no"):
    """Last ten digits of a phone number; NULL when it has fewer digits."""
    digits = F.regexp_replace(F.col(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= NUMBER_DIGITS,
                  F.substring(digits, -NUMBER_DIGITS, NUMBER_DIGITS))


def customer_contact_clusters(t: Tables) -> DataFrame:
    """Customers of a tenant linked, directly or through a chain, by a
    shared contact number; cluster_id is the smallest customer id."""
    customers = t.customer_master()
    edges = (customers.select(*TENANT, "customer_id", number_key().alias("number_key"))
             .where(F.col("number_key").isNotNull()))
    return components(customers, edges, TENANT, "customer_id", "number_key")
