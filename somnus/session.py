"""Session helpers: a sensible local session and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any executor.  Only when the
setting is absent (a laptop or a test) is a fresh local folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql import functions as F

#: Rows that a Parquet scan decodes together where a row holds a whole night or file.
WIDE_ROWS = 16


def build_session(
    app: str = "somnus",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Return a session configured for these jobs (adaptive execution on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set up for this session if unset."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="somnus-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` in the shared folder."""
    base = shared_folder(spark)
    path = f"{base}/somnus/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet data set) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def few_rows_at_once(spark: SparkSession) -> None:
    """Let Parquet scans of this session decode at most ``WIDE_ROWS`` rows together.

    A row of a study table takes megabytes, and Spark decodes 4,096 rows at
    once by default.  Scans take the number from their session, not from
    options of the reader, so it stays set; a smaller one is kept.
    """
    name = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(name, str(min(WIDE_ROWS, int(spark.conf.get(name)))))


def wide_rows_reader(spark: SparkSession) -> DataFrameReader:
    """``spark.read`` for tables whose rows hold a whole night or file."""
    few_rows_at_once(spark)
    return spark.read


def materialize(df, label: str):
    """Write ``df`` once as a table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint (the table survives the
    loss of any executor) but computes the plan only once, where an
    uncached checkpoint computes it twice.  The read-back table has exact
    row counts in its metadata, so sizing it is cheap.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'tables')}/{label}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def small_side(df, label: str):
    """``df`` written as a table, marked for broadcast if its files take at most ``somnus.maxBroadcastBytes``.

    For joins with sides that are costly to shuffle, such as whole signal files.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'tables')}/{label}"
    df.write.mode("errorifexists").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    table = spark.read.parquet(path)
    return F.broadcast(table) if size <= int(spark.conf.get("somnus.maxBroadcastBytes", str(32 << 20))) else table
