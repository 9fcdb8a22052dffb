"""How far two technicians agree who scored the same night."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.operators.classify import SCORED_STAGES

NIGHT = ["psg_path", "hypnogram_a", "hypnogram_b"]
UNLABELLED = -99  # after the last run of a hypnogram
STAGES = [s for s in SCORED_STAGES if s != 4]  # stage 4 counts as 3


def scorer_agreement(hypnograms: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds that both of two hypnograms score, the share scored alike, and Cohen's kappa.

    ``hypnograms`` (``psg_path, hypnogram_path``) names every hypnogram of a
    signal file, ``runs`` (the same and ``start, seconds, stage``) what it
    labels.  Both scorings of a pair change at few points; between two of them
    all seconds are alike and are counted at once.
    """
    side = lambda name: hypnograms.select("psg_path", F.col("hypnogram_path").alias(name))
    pairs = side("hypnogram_a").join(side("hypnogram_b"), "psg_path").where("hypnogram_a < hypnogram_b")

    end = F.struct((F.col("start") + F.col("seconds")).alias("t"), F.lit(UNLABELLED).cast("long").alias("stage"), F.lit(0).alias("begins"))
    begin = F.struct(F.col("start").alias("t"), F.when(F.col("stage") == 4, 3).otherwise(F.col("stage")).cast("long").alias("stage"), F.lit(1).alias("begins"))
    changes = runs.select("psg_path", "hypnogram_path", F.explode(F.array(end, begin)).alias("at")).select("psg_path", "hypnogram_path", "at.*")
    of = lambda name, other: pairs.join(changes.withColumnRenamed("hypnogram_path", name), ["psg_path", name]).select(
        *NIGHT, "t", "begins", F.col("stage").alias(name[-1]), F.lit(None).cast("long").alias(other)
    )
    order = Window.partitionBy(*NIGHT).orderBy("t", "begins")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = of("hypnogram_a", "b").unionByName(of("hypnogram_b", "a")).select(
        *NIGHT,
        F.last("a", ignorenulls=True).over(so_far).alias("a"),
        F.last("b", ignorenulls=True).over(so_far).alias("b"),
        (F.lead("t").over(order) - F.col("t")).alias("seconds"),
    )
    both = steps.where(F.col("a").isin(STAGES) & F.col("b").isin(STAGES))
    seconds = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("seconds"))), F.lit(0))
    counts = both.groupBy(*NIGHT).agg(
        F.sum("seconds").alias("n"),
        seconds(F.col("a") == F.col("b")).alias("same"),
        sum(seconds(F.col("a") == s) * seconds(F.col("b") == s) for s in STAGES).alias("chance"),
    )
    n = F.when(F.col("n") > 0, F.col("n"))
    agreement, chance = F.col("same") / n, F.col("chance") / (n * n)
    kappa = F.when(F.col("chance") < n * n, (agreement - chance) / (1 - chance))
    return pairs.join(counts, NIGHT, "left").select(
        *NIGHT, F.coalesce("n", F.lit(0)).cast("long").alias("n_seconds"), agreement.alias("agreement"), kappa.alias("kappa")
    )
