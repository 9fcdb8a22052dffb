"""Sleep-stage classification from epoch features (Spark MLlib).

Epochs carry study-wide stage codes (W 0, N1 1, N2 2, N3 3 and 4, R 5);
stage 4 is merged into 3, as current scoring rules do, and movement and
unscored epochs are left out.  A random forest over the 28 channel
statistics is trained where it is asked to and scores the rest; training
and scoring are distributed MLlib jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.schema import CHANNELS, STATISTICS, feature_name

FEATURES = [feature_name(c, s) for s in STATISTICS for c in CHANNELS]
SCORED_STAGES = (0, 1, 2, 3, 4, 5)


def scored_epochs(features: DataFrame) -> DataFrame:
    """Epochs with a scored stage, 4 counted as 3."""
    label = F.when(F.col("stage") == 4, F.lit(3)).otherwise(F.col("stage")).cast("long")
    return features.where(F.col("stage").isin(*SCORED_STAGES)).withColumn("stage", label)


def labelled_epochs(features: DataFrame) -> DataFrame:
    """Scored epochs without gaps in their statistics, to learn from."""
    return scored_epochs(features).fillna(0.0, subset=FEATURES)


def fit_stage_classifier(train: DataFrame, trees: int = 60, depth: int = 10, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed
    )
    return Pipeline(stages=[assembler, forest]).fit(train.withColumn("label", F.col("stage").cast("double")))


def predict_stages(model: PipelineModel, scored: DataFrame) -> DataFrame:
    predicted = model.transform(scored)
    return predicted.select("recording_id", "interval", "stage", F.col("prediction").cast("long").alias("predicted"))


def split_by_subject(epochs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows: even subjects; scored rows: odd subjects."""
    even = F.col("Subject") % 2 == 0
    return epochs.where(even), epochs.where(~even)


def feature_importances(model: PipelineModel, spark) -> DataFrame:
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(FEATURES, values)), "feature string, importance double")
