"""Win probability of open quoted opportunities.

A logistic regression learns from closed sales calls whether they were
won. Features are the call's tenant, type, location, dealer, engineer,
lead source, equipment model and warranty flag (one-hot encoded), and its
amounts (log scale, with missing-value flags), the charge-to-quote ratio,
the creation month and the length of the remarks. The outcome columns
(won/lost indicator, status, closing date) and the call number are never
used.

Quality is measured the way the model is used: calls created from the
hold-out date on are kept out of training and scored, and the area under
the ROC curve of those scores is reported. The model used for scoring is
then fitted on all closed calls with the same procedure.

Everything runs in Spark ML: indexing, encoding and the optimiser are
distributed, so training grows with the cluster, not the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.predicates import CLOSED_STATUS, LOST, QUOTED_STATUS, SALES, WON, ntz
from salesmart.operators.joins import distinct_rows
from salesmart.sources.schemas import TENANT
from salesmart.sources.tables import Tables

HOLDOUT_FROM = datetime(2026, 1, 1)
CATEGORICAL = ["company_id", "country_code", "call_type", "company_location_code",
               "organogram_level_code", "call_mapped_to_employee_id", "udf_char_4",
               "equipment_id", "warranty"]
# Width of the hashed categories: several times the values that are frequent.
HASHED_CATEGORIES = 1 << 14
AMOUNTS = ["proforma_net_amount", "charges_net_amount", "udf_float_2", "udf_float_3"]


def labelled_calls(t: Tables) -> DataFrame:
    """Distinct closed sales calls with a won (1.0) or lost (0.0) label."""
    calls = distinct_rows(t.call_register().where(
        (F.col("call_category") == SALES) & (F.col("call_status") == CLOSED_STATUS)
        & F.col("won_lost_indicator").isin(WON, LOST)), t.calls_distinct)
    return calls.withColumn("label", (F.col("won_lost_indicator") == WON).cast("double"))


def open_opportunities(t: Tables) -> DataFrame:
    """Distinct quoted sales calls to score."""
    return distinct_rows(t.call_register().where(
        (F.col("call_category") == SALES) & (F.col("call_status") == QUOTED_STATUS)),
        t.calls_distinct)


def features(calls: DataFrame) -> DataFrame:
    """Adds the model's input columns (text categories made non-empty)."""
    out = calls.withColumn("warranty", F.col("asset_in_warranty_ind").cast("string"))
    for c in CATEGORICAL:
        out = out.withColumn(f"f_{c}", F.when(F.col(c).isNull(), F.lit("<null>"))
                             .when(F.col(c) == "", F.lit("<blank>")).otherwise(F.col(c)))
    for c in AMOUNTS:
        v = F.col(c).cast("double")
        out = (out.withColumn(f"log_{c}", F.log1p(F.greatest(F.coalesce(v, F.lit(0.0)), F.lit(0.0))))
               .withColumn(f"null_{c}", v.isNull().cast("double")))
    ratio = F.try_divide(F.col("charges_net_amount").cast("double"),
                         F.col("proforma_net_amount").cast("double"))
    return (out.withColumn("charge_ratio", F.coalesce(ratio, F.lit(0.0)))
            .withColumn("created_month", F.month("created_on_date").cast("double"))
            .withColumn("remarks_length", F.coalesce(F.length("remarks"), F.lit(0)).cast("double")))


def pipeline() -> Pipeline:
    cats = [f"f_{c}" for c in CATEGORICAL]
    nums = ([f"log_{c}" for c in AMOUNTS] + [f"null_{c}" for c in AMOUNTS]
            + ["charge_ratio", "created_month", "remarks_length"])
    # Hashing needs no pass over the data and keeps no list of values.
    hashed = FeatureHasher(inputCols=cats, outputCol="categories", numFeatures=HASHED_CATEGORIES)
    assemble = VectorAssembler(inputCols=["categories"] + nums, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[hashed, assemble, model])


def holdout_auc(t: Tables, holdout_from: datetime = HOLDOUT_FROM,
                data: DataFrame | None = None) -> tuple[float, int]:
    """Area under ROC of scores on calls created from ``holdout_from`` by a
    model trained on the earlier calls; also returns the hold-out size."""
    data = data if data is not None else features(labelled_calls(t))
    cut = F.col("created_on_date") >= ntz(holdout_from)
    train, test = data.where(~cut), data.where(cut)
    scored = pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    return auc, test.count()


def score(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """company_id, country_code, call_ref_no, win_probability per call row."""
    return model.transform(features(calls)).select(
        *TENANT, "call_ref_no",
        vector_to_array("probability")[1].alias("win_probability"))


@dataclass
class WinModelRun:
    scores: DataFrame
    holdout_auc: float
    holdout_rows: int
    model_path: str


def train_and_score(t: Tables, out: str, holdout_from: datetime = HOLDOUT_FROM) -> WinModelRun:
    """Evaluate on the hold-out, fit on all closed calls, save the model
    under ``out/model`` and the scores under ``out/scores`` (by tenant).
    The labelled features are cached for the two fits and released after."""
    data = features(labelled_calls(t)).cache()
    try:
        auc, n = holdout_auc(t, holdout_from, data)
        model = pipeline().fit(data)
    finally:
        data.unpersist()
    model.write().save(f"{out}/model")
    scored = score(model, open_opportunities(t))
    scored.write.partitionBy(*TENANT).parquet(f"{out}/scores")
    spark = t.spark
    spark.createDataFrame([(float(auc), int(n), holdout_from.isoformat())],
                          "holdout_auc double, holdout_rows bigint, holdout_from string"
                          ).write.json(f"{out}/metrics")
    scores = spark.read.schema(scored.schema).parquet(f"{out}/scores").select(
        *TENANT, "call_ref_no", "win_probability")
    return WinModelRun(scores, auc, n, f"{out}/model")
