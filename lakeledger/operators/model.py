"""A failure model for ledger legs, trained and scored with Spark MLlib.

Features: the amount (log scale), transaction type, both bank ids, and the
hour and weekday of the request. The label is a failed leg (status "false" or
"0"); legs with any other status text are not labelled and are left out.
Training is distributed (MLlib aggregates the gradient across partitions);
legs are split into training and held-out sets by a hash of their id, so the
split does not depend on partitioning or on the order of rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("transaction_type", "sender_bank_id", "receiver_bank_id", "hour", "weekday")
FAILED = ("false", "0")
SUCCEEDED = ("true", "1")


def leg_features(legs: DataFrame) -> DataFrame:
    """Every leg with its features and ``label``: 1.0 for a failure, 0.0 for a success, null when unknown."""
    return legs.select(
        "transaction_id",
        F.when(F.col("status").isin(*FAILED), 1.0).when(F.col("status").isin(*SUCCEEDED), 0.0).alias("label"),
        F.log1p(F.greatest(F.col("sender_amount"), F.lit(0)).cast("double")).alias("log_amount"),
        F.coalesce(F.col("transaction_type"), F.lit("?")).alias("transaction_type"),
        F.coalesce(F.col("sender_bank_id"), F.lit("?")).alias("sender_bank_id"),
        F.coalesce(F.col("receiver_bank_id"), F.lit("?")).alias("receiver_bank_id"),
        F.coalesce(F.hour("request_time").cast("string"), F.lit("?")).alias("hour"),
        F.coalesce(F.dayofweek("request_time").cast("string"), F.lit("?")).alias("weekday"),
    )


def labelled_legs(legs: DataFrame) -> DataFrame:
    """Legs with a known outcome, with their features and ``label``."""
    return leg_features(legs).filter(F.col("label").isNotNull())


def is_held_out(percent: int = 20):
    """True for the legs kept out of training: a fixed share chosen by a hash of ``transaction_id``."""
    return F.pmod(F.xxhash64("transaction_id"), F.lit(100)) < percent


def held_out(df: DataFrame, percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of ``transaction_id``: (training, held-out)."""
    flag = is_held_out(percent)
    return df.filter(~flag), df.filter(flag)


def fit_failure_model(train: DataFrame) -> PipelineModel:
    """Logistic regression over one-hot categories and the log amount, failures re-weighted.

    Failures are rare, so each class is weighted by the other's share; this
    keeps the model from predicting success for everything.
    """
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(1.0 - rate)).otherwise(F.lit(max(rate, 1e-6)))
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=["log_amount", *[f"{c}_oh" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(weighted)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``transaction_id``, ``failed`` (null when unknown), ``failure_probability`` and ``predicted_failure``."""
    scored = model.transform(df)
    extra = [c for c in ("held_out",) if c in df.columns]
    return scored.select(
        "transaction_id",
        (F.col("label") == 1.0).alias("failed"),
        *extra,
        vector_to_array("probability")[1].alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failure"),
    )


def area_under_roc(scored: DataFrame) -> float:
    """Held-out area under the ROC curve of ``failure_probability``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label")
    known = scored.filter(F.col("failed").isNotNull())
    if "held_out" in scored.columns:
        known = known.filter(F.col("held_out"))
    return ev.evaluate(known.select(F.col("failed").cast("double").alias("label"), "failure_probability"))
