"""Amount legs of a call.

A call yields up to two amount rows ("legs"):

  sales call ('PE') with zero charges   -> proforma_net_amount, Quoted
  sales call ('PE')                      -> charges_net_amount,  Invoiced
  equipment enquiry ('EQ'), udf_float_3=0 -> udf_float_2,        Quoted
  equipment enquiry ('EQ')               -> udf_float_3,         Invoiced

so a zero-charge call appears in two legs. The legs are produced from one
scan with ``inline(array(struct...))`` and a filter rather than a union of
four scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import as_money
from salesmart.functions.predicates import ENQUIRY, SALES

QUOTED = "Quoted"
INVOICED = "Invoiced"


def amount_legs(calls: DataFrame, whole_call: bool = False) -> DataFrame:
    """Adds ``charge_type`` (Quoted/Invoiced) and ``charge_amount``
    (decimal(14,4)), one output row per leg. With ``whole_call`` every call
    also has a row without type and amount."""
    cat = F.col("call_category")
    legs = F.array(
        F.struct(F.lit(None).cast("string").alias("charge_type"), as_money(F.lit(None)).alias("charge_amount"),
                 F.lit(whole_call).alias("_leg")),
        F.struct(F.lit(QUOTED).alias("charge_type"),
                 as_money("proforma_net_amount").alias("charge_amount"),
                 ((cat == F.lit(SALES)) & (F.col("charges_net_amount") == 0)).alias("_leg")),
        F.struct(F.lit(INVOICED).alias("charge_type"),
                 as_money("charges_net_amount").alias("charge_amount"),
                 (cat == F.lit(SALES)).alias("_leg")),
        F.struct(F.lit(QUOTED).alias("charge_type"),
                 as_money("udf_float_2").alias("charge_amount"),
                 ((cat == F.lit(ENQUIRY)) & (F.col("udf_float_3") == 0)).alias("_leg")),
        F.struct(F.lit(INVOICED).alias("charge_type"),
                 as_money("udf_float_3").alias("charge_amount"),
                 (cat == F.lit(ENQUIRY)).alias("_leg")),
    )
    # Only legs whose condition is true stay (NULL drops).
    return calls.select("*", F.inline(legs)).where("_leg").drop("_leg")
