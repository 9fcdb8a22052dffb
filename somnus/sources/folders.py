"""Studies as they lie in a folder: EDF files, or JSON files of recordings.

Files are found at any depth, and each is named by its path below the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnus.operators.validation import ROW_KEY
from somnus.schema import CHANNELS, RECORDING_SCHEMA


def _below(spark: SparkSession, root: str, path: Column) -> Column:
    """``path`` without the folder ``root``; it begins with '/'."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return F.substring(path, F.lit(len(files.makeQualified(folder).toString().rstrip("/")) + 1), F.length(path))


def file_below(spark: SparkSession, root: str) -> Column:
    """The path below ``root`` of the file that a row was read from."""
    # The metadata hold the path as part of an address, where only '+' stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return _below(spark, root, F.regexp_replace(path, "^file:///", "file:/"))


def read_edf_folder(spark: SparkSession, root: str) -> DataFrame:
    """``path, modification_time, length, content`` of all signal and hypnogram files.

    Contents are read only where a query needs them.  Spark holds a file in one
    value, so none may exceed 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = files.option("pathGlobFilter", "*-{PSG,Hypnogram}.edf").load(root)
    return files.select(
        _below(spark, root, F.col("path")).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


# Names of a record's fields in recording files, by the column that holds them.
JSON_FIELDS = {"subject": "Subject", "night": "Night"} | {c.column: c.label for c in CHANNELS}


def read_json_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of all ``.json`` files, one record a line, with the columns of nested recordings.

    Fields go by their names, in any order; further fields are ignored.
    """
    own = [f for f in RECORDING_SCHEMA.fields if not f.name.startswith("file_")]
    schema = T.StructType([T.StructField(JSON_FIELDS.get(f.name, f.name), f.dataType) for f in own])
    files = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    return files.json(root).select(
        file_below(spark, root).alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        *[F.col(f"`{JSON_FIELDS.get(f.name, f.name)}`").alias(f.name) for f in own],
        F.xxhash64("_metadata.file_path", F.monotonically_increasing_id()).alias(ROW_KEY),
    )
