"""The file catalog of a study: which files are signal files, which are
hypnograms, which night each encodes, and which hypnogram labels which
signal file.

Everything here reads file paths only, so the scan of the file table skips
the file contents.  File names follow ``SC4<subject:2><night:1>...``; the
last such code in a path wins, so a folder named like a recording only
counts when the file name has no code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.functions.ids import folder_of, name_of, study_id_part
from somnus.schema import STUDY_PREFIX

PSG = "PSG"
HYPNOGRAM = "Hypnogram"
KINDS = (PSG, HYPNOGRAM)


def file_kind(path: str = "path") -> F.Column:
    name = name_of(path)
    return F.when(name.endswith("-PSG.edf"), F.lit(PSG)).when(name.endswith("-Hypnogram.edf"), F.lit(HYPNOGRAM))


def parse_recording_id(files: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    """Subject and night codes of every path (null when it carries none)."""
    return files.select(
        "path",
        study_id_part("path", 1, prefix).alias("Subject"),
        study_id_part("path", 2, prefix).alias("Night"),
    )


def scan_recording_files(files: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    """Signal and hypnogram files of the study with the night their name encodes."""
    return (
        parse_recording_id(files, prefix)
        .withColumn("kind", file_kind())
        .where(F.col("kind").isNotNull() & F.col("Subject").isNotNull())
        .select("path", "kind", "Subject", "Night")
    )


def count_recording_files(catalog: DataFrame) -> DataFrame:
    """Number of signal files and of hypnograms; both kinds always appear."""
    kinds = catalog.sparkSession.range(1).select(F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    counts = catalog.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    return kinds.join(counts, "kind", "left").select("kind", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def matching_hypnograms(catalog: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    """Each signal file with every hypnogram of its night: those in the same
    folder whose name starts with the signal file's study code.

    An equi-join on (folder, code), so the pairing is one shuffle of path rows
    whatever the size of the study.  Signal files without hypnogram have null.
    """
    psg = catalog.where(F.col("kind") == PSG).select(
        F.col("path").alias("psg_path"),
        "Subject",
        "Night",
        folder_of("path").alias("_folder"),
        F.concat(F.lit(prefix), "Subject", "Night").alias("_code"),
    )
    hyp = catalog.where(F.col("kind") == HYPNOGRAM).select(
        F.col("path").alias("hypnogram_path"),
        folder_of("path").alias("_folder"),
        F.substring(name_of("path"), 1, len(prefix) + 3).alias("_code"),
    )
    return psg.join(hyp, ["_folder", "_code"], "left").select("psg_path", "Subject", "Night", "hypnogram_path")


def pair_recording_files(catalog: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    """Each signal file with its hypnogram, the one with the smallest path of those that match."""
    matches = matching_hypnograms(catalog, prefix)
    return matches.groupBy("psg_path", "Subject", "Night").agg(F.min("hypnogram_path").alias("hypnogram_path"))


def unpaired_files(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Signal files without hypnogram and hypnograms chosen by no signal file."""
    lonely_psg = pairs.where(F.col("hypnogram_path").isNull()).select(F.col("psg_path").alias("path"), F.lit(PSG).alias("kind"))
    used = pairs.where(F.col("hypnogram_path").isNotNull()).select(F.col("hypnogram_path").alias("path")).distinct()
    unused = (
        catalog.where(F.col("kind") == HYPNOGRAM)
        .select("path")
        .join(used, "path", "left_anti")
        .select("path", F.lit(HYPNOGRAM).alias("kind"))
    )
    return lonely_psg.unionByName(unused)


def limit_recordings(catalog: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` signal files with the smallest paths (a top-n, not a sort)."""
    return catalog.where(F.col("kind") == PSG).orderBy("path").limit(n).select("path", "Subject", "Night")


def is_study_file(kind: str, path: str = "path", prefix: str = STUDY_PREFIX) -> F.Column:
    """Row-local test that a path is a study file of ``kind`` (no join needed)."""
    return (file_kind(path) == kind) & F.col(path).rlike(f"{prefix}[0-9]{{3}}")
