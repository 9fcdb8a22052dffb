"""An append-only table of row groups with a manifest, for incremental jobs.

Rows belong to *units* (a recording file, a signal file, a unit of files).
Each commit writes its rows under a new run folder first and its manifest
entries second, so a commit interrupted at any point leaves no visible
trace: readers only see rows whose (unit, run) is the latest manifest entry
of that unit.  Nothing is ever rewritten or deleted; replacing a unit is a
new entry, removing one is an entry with ``present`` false.  Unchanged units
are never touched, and a commit with no entries writes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class UnitStore:
    """Row groups keyed by ``unit`` (a string column) under ``path``."""

    def __init__(self, spark: SparkSession, path: str, unit: str = "unit"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.unit = unit

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/manifest"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"

    def manifest(self) -> DataFrame | None:
        """Latest entry of every unit ever committed (``present`` may be false)."""
        if not path_exists(self.spark, self._manifest_path):
            return None
        entries = self.spark.read.parquet(self._manifest_path)
        latest = Window.partitionBy(self.unit).orderBy(F.col("run").desc())
        return entries.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")

    def present(self) -> DataFrame | None:
        manifest = self.manifest()
        return None if manifest is None else manifest.where("present")

    def commit(self, rows: DataFrame | None, entries: DataFrame) -> str:
        """Write ``rows`` (carrying the unit column) then the manifest ``entries``.

        ``entries`` holds the unit column, ``present`` and any bookkeeping
        columns.  Returns the run id.
        """
        run = new_run_id()
        if rows is not None:
            rows.write.mode("errorifexists").parquet(f"{self._data_path}/run={run}")
        entries.withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{self._manifest_path}/run={run}")
        return run

    def read(self) -> DataFrame | None:
        """Current rows: those of each present unit's latest run."""
        present = self.present()
        if present is None or not path_exists(self.spark, self._data_path):
            return None
        data = self.spark.read.option("basePath", self._data_path).parquet(f"{self._data_path}/run=*")
        return data.join(present.select(self.unit, "run"), [self.unit, "run"], "left_semi").drop("run")
