"""Predict a batch's risk of extermination from features known at transplant time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from cropledger.functions.dates import in_wet_season
from cropledger.loads.masters import GREENHOUSES, clean_batches
from cropledger.loads.run import Run
from cropledger.models.scores import report_scores
from cropledger.operators.cleaning import union_by_name
from cropledger.operators.joins import lookup_join
from cropledger.sources.scratch import materialize
from cropledger.sources.warehouse import TableSpec

BATCH_RISKS = TableSpec("batch_risks", "batch_id string, label int, risk double")

FEATURES = ("vegetable_variety", "construction_type", "wet_season")

# Feature hashing needs no vocabulary, so unseen or mistyped values cannot break or bloat the model.
NUM_HASHED_FEATURES = 2**14


def build_labelled_batches(
    batch_sheet: DataFrame, status_log: DataFrame, greenhouses: DataFrame
) -> DataFrame:
    """Return each batch's features and ``label``: 1 if exterminated, 0 if finished, else null."""
    closing_events = status_log.filter(col("status").isin("exterminated", "finished"))
    failed = (col("status") == "exterminated").cast("int")
    labels = closing_events.groupBy("batch_id").agg(F.max(failed).alias("label"))

    batches = clean_batches(batch_sheet).join(labels, "batch_id", "left")
    greenhouse_types = greenhouses.selectExpr("gh_code AS gh_name", "construction_type")
    joined = lookup_join(batches, greenhouse_types, ["gh_name"])
    features = joined.withColumn("wet_season", in_wet_season("transplant_date"))
    return features.select("batch_id", "transplant_date", "label", *FEATURES)


def train(batches: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labelled batches.

    Batches are pre-aggregated by label and features, so each iteration scans a few weighted rows.
    One pseudo-observation per class keeps the model defined if the training data lacks a class.
    """
    counts = batches.filter(isnotnull("label")).groupBy("label", *FEATURES).count()
    classes = batches.sparkSession.range(2, numPartitions=1)
    prior = classes.selectExpr("int(id) AS label", "1 AS count")
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="count", regParam=0.003, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(union_by_name([counts, prior]))


def score(model: PipelineModel, batches: DataFrame) -> DataFrame:
    """Return each batch's ``risk``, its predicted probability of extermination."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(batches).select("batch_id", "label", risk)


def area_under_roc(risks: DataFrame) -> float | None:
    """Return the ROC AUC over the labelled batches, or None unless both classes are present."""
    labelled = risks.filter(isnotnull("label"))
    if labelled.agg(F.min("label"), F.max("label")).first() != (0, 1):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )


def model_path(run: Run) -> str:
    """Return the storage path of the model trained by this run."""
    return f"{run.warehouse.folder}/batch_risk_model/{run.load_id}"


def publish_batch_risks(run: Run, cutoff: date) -> None:
    """Save a model trained on batches transplanted before the cutoff; publish risks for the rest."""
    read_sheet = run.staging.read
    batches = materialize(
        build_labelled_batches(
            read_sheet("batch_master"),
            read_sheet("gh_status"),
            run.tables.read(GREENHOUSES),
        )
    )
    is_train = col("transplant_date") < cutoff
    model = train(batches.filter(is_train))
    model.write().overwrite().save(model_path(run))
    risks = run.warehouse.publish(BATCH_RISKS, score(model, batches.filter(~is_train)))
    report_scores(run, "batch_failure_risk", {"area_under_roc": area_under_roc(risks)})
