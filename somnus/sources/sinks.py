"""Feature table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnus.schema import FEATURE_SCHEMA
from somnus.sources.outputs import current_output, replace_output


def write_features_csv(features: DataFrame, path: str) -> None:
    """Write a feature table as CSV with a header row, replacing the output of earlier runs."""
    replace_output(features, path, "csv", header="true")


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table last written by ``write_features_csv``."""
    return spark.read.schema(FEATURE_SCHEMA).option("header", "true").csv(current_output(spark, path))
