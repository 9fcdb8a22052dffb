"""Hard negatives: rows of other labels that score nearly as high as a positive, exactly.

Vectors are rounded to integers, so scores are exact in any order of addition.
An inverted multi-index has a codebook for each half of the vectors; a pair of
codes is a cell.  The score of a query with any member of a cell is at most the
sum of two half scores, each that of the centre plus the query's length times
the radius of the code.  A heap over both codebooks yields the cells in falling
order of this sum.

A query visits the most promising cells first.  What it finds there sets the
score that others have to reach, and a second visit takes all cells that might.
When no further cell can reach it, the result is certain.

Cells are kept in blocks of bounded size, small ones together and large ones in
parts.  Queries are streamed through the blocks that they visit, so neither
many queries nor many equal vectors gather in one place.

* Rows with a null id, label or vector, or a null or non-finite component, take
  no part; nor do vectors of another length than most, and those with a
  component so large that scores might not fit 64 bits.
* Ids must be unique; ties go to the smaller id.
* An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.session import materialize

CODES = 32
BLOCK_ROWS = 2000
#: Members of the cells that a query visits first.
FIRST_ROWS = 2000
LARGEST = float(1 << 28)


def rounded_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part, components multiplied by ``scale`` and rounded down."""
    rounded = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    within = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    known = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & within)
    known = materialize(known.select("id", F.col("label").cast("long"), rounded.alias("vector")), "vectors")
    lengths = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return known.where(F.size("vector") == (lengths["n"] if lengths else 0))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of integers."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class MultiIndex:
    """Two codebooks, the radius of every code, and the rows and blocks of every cell."""

    def __init__(self, sample: np.ndarray, codes: int = CODES, steps: int = 12):
        self.half = sample.shape[1] // 2
        self.centres = [self._centres(part, codes, steps) for part in self._halves(sample)]

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.half], x[:, self.half :]

    @staticmethod
    def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)

    def _centres(self, x: np.ndarray, codes: int, steps: int) -> np.ndarray:
        distinct = np.unique(x, axis=0)
        centres = np.random.default_rng(0).permutation(distinct)[:codes]
        for _ in range(steps):
            code = self._nearest(x, centres)
            members = np.bincount(code, minlength=len(centres))[:, None]
            sums = np.stack([np.bincount(code, weights=column, minlength=len(centres)) for column in x.T], axis=1) if x.shape[1] else centres
            centres = np.where(members > 0, sums / np.maximum(members, 1), centres)
        return centres

    def codes(self, x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the code of every row and its distance from the centre."""
        found = []
        for part, centres in zip(self._halves(x), self.centres, strict=True):
            code = self._nearest(part, centres)
            found.append((code, np.linalg.norm(part - centres[code], axis=1)))
        return found

    def settle(self, cells: dict[tuple[int, int], tuple[int, float, float]], block_rows: int) -> None:
        """Take in the rows and both radii of all cells, and lay the cells out in blocks."""
        shape = [len(c) for c in self.centres]
        self.rows, self.first, self.parts = (np.zeros(shape, np.int64) for _ in range(3))
        self.radii = [np.zeros(n) for n in shape]
        block, room = -1, 0
        for (i, j), (rows, one, two) in sorted(cells.items()):
            self.radii[0][i], self.radii[1][j] = max(self.radii[0][i], one), max(self.radii[1][j], two)
            if rows > room:
                block, room = block + 1, block_rows
            parts = -(-rows // block_rows)
            self.rows[i, j], self.first[i, j], self.parts[i, j] = rows, block, parts
            block, room = block + parts - 1, room - rows if parts == 1 else 0
        self.blocks = block + 1

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with the highest score that a member may have, in falling order of it."""
        bounds = []
        for part, centres, radii in zip(self._halves(query[None]), self.centres, self.radii, strict=True):
            bounds.append(centres @ part[0] + np.linalg.norm(part) * radii * (1 + 1e-9) + 1e-3)
        one, two = (np.argsort(-b) for b in bounds)
        u, v = bounds[0][one].tolist(), bounds[1][two].tolist()
        heap = [(-u[0] - v[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            yield -bound, one[i], two[j]
            if i + 1 < len(u):
                heappush(heap, (-u[i + 1] - v[j], i + 1, j))
            if i == 0 and j + 1 < len(v):
                heappush(heap, (-u[0] - v[j + 1], 0, j + 1))

    def visits(self, query: np.ndarray, needed: float | None, first_rows: int) -> list[int]:
        """Blocks of the first visit or, given the score ``needed``, the further ones where it may be reached."""
        first, further, rows = set(), set(), 0
        for bound, i, j in self.cells(query):
            if rows >= first_rows and (needed is None or bound < needed):
                break
            blocks = range(self.first[i, j], self.first[i, j] + self.parts[i, j])
            (first if rows < first_rows else further).update(blocks)
            rows += self.rows[i, j]
        return sorted(first if needed is None else further - first)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS, sample_rows: int = 20_000) -> tuple[MultiIndex, DataFrame] | None:
    """An index of all ``vectors``, and these with their ``block``; nothing for an empty table.

    The codebooks are learned from about ``sample_rows`` rows, chosen by a hash
    of the id; radii and cells cover every row.
    """
    share = sample_rows / max(1, vectors.count())
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = vectors.where(drawn < share).select("vector").toPandas()["vector"]
    sample = sample if len(sample) else vectors.limit(1).toPandas()["vector"]
    if not len(sample):
        return None
    index = MultiIndex(np.stack(sample.to_list()))

    @F.pandas_udf("i int, j int, one double, two double")
    def place(x: pd.Series) -> pd.DataFrame:
        (i, one), (j, two) = index.codes(np.stack(x.to_list())) if len(x) else ((x, x), (x, x))
        return pd.DataFrame({"i": i, "j": j, "one": one, "two": two})

    placed = materialize(vectors.select("*", place("vector").alias("at")).select("id", "label", "vector", "at.*"), "placed")
    cells = placed.groupBy("i", "j").agg(F.count("*").alias("n"), F.max("one").alias("one"), F.max("two").alias("two")).collect()
    index.settle({(r.i, r.j): (r.n, r.one, r.two) for r in cells}, block_rows)
    cell = F.col("i") * index.rows.shape[1] + F.col("j")
    first, parts = (F.get(F.lit(table.ravel().tolist()), cell) for table in (index.first, index.parts))
    return index, placed.select("id", "label", "vector", (first + F.pmod(F.xxhash64("id"), parts)).alias("block"))


def stream_through_blocks(held: DataFrame, asked: DataFrame, answer: Callable, schema: str) -> DataFrame:
    """``answer(members, queries)`` for each ``block`` of ``held`` and each batch of the ``asked`` rows that visit it.

    A task holds the members of one block at a time, while any number of
    queries passes by.
    """
    both = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def stream(batches):
        block, members = None, []
        for batch in batches:
            for (here, asks), rows in batch.groupby(["block", "asks"]):
                if here != block:
                    block, members = here, []
                if asks:
                    members = [pd.concat(members).sort_values("id")] if len(members) != 1 else members
                    yield answer(members[0], rows)
                else:
                    members.append(rows.sort_values("id"))

    return both.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(stream, schema)


def _best(score: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of the ascending positions ``at`` with the highest scores; ties to the first."""
    if len(at) > n:
        least = np.partition(score[at], len(at) - n)[len(at) - n]
        at = at[score[at] >= least]
    return at[np.argsort(-score[at], kind="stable")][:n]


def _top(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` highest ``score`` of each key with their ``rank``; ties to the smaller ``other``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256, first_rows: int = FIRST_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``id, vector, label``, ``anchors`` some of the ids.  The
    positives of an anchor are its nearest rows of the same label.  Negatives
    have another label and ``low`` to ``high`` % of the positive's score.
    """
    found = "id long, wanted int, other long, score long"
    usable = rounded_vectors(vectors, scale)
    built = build_index(usable, block_rows)
    if built is None:
        return usable.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    index, held = built
    asked = materialize(usable.join(anchors.select("id").distinct(), "id"), "anchors")

    def visit(asked: DataFrame, answer: Callable, certify: bool) -> DataFrame:
        @F.pandas_udf("array<long>")
        def blocks(queries: pd.Series, needed: pd.Series) -> pd.Series:
            return pd.Series([index.visits(q, n if certify else None, first_rows) for q, n in zip(queries, needed, strict=True)], dtype=object)

        visits = asked.withColumn("block", F.explode(blocks("vector", "needed"))).drop("needed")
        return materialize(stream_through_blocks(held, visits, answer, found), "found")

    def same_label(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, labels = members["id"].to_numpy(), members["label"].to_numpy()
        hits = []
        for score, query, label in zip(scores(np.stack(queries["vector"]), np.stack(members["vector"])), queries["id"], queries["label"], strict=True):
            at = _best(score, np.flatnonzero((labels == label) & (ids != query)), positives)
            hits.append(pd.DataFrame({"id": query, "wanted": 0, "other": ids[at], "score": score[at]}))
        return pd.concat(hits)

    def other_label(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, labels = members["id"].to_numpy(), members["label"].to_numpy()
        hits = []
        for score, query, label, tops in zip(scores(np.stack(queries["vector"]), np.stack(members["vector"])), queries["id"], queries["label"], queries["tops"], strict=True):
            at = np.flatnonzero((labels != label) & (100 * score >= low * min(tops)))
            at = at[np.argsort(-score[at], kind="stable")]
            for wanted, top in enumerate(tops):
                near = at[np.searchsorted(-100 * score[at], -high * top) :][:negatives]
                near = near[100 * score[near] >= low * top]
                hits.append(pd.DataFrame({"id": query, "wanted": wanted, "other": ids[near], "score": score[near]}))
        return pd.concat(hits)

    def search(asked: DataFrame, answer: Callable, keys: list[str], n: int, needed_of: Callable) -> DataFrame:
        """Both visits: what the first one finds tells the second one which score is needed."""
        near = visit(asked.withColumn("needed", F.lit(0.0)), answer, certify=False)
        needed = needed_of(_top(near, keys, n)).select("id", "needed")
        rest = asked.join(materialize(needed, "needed"), "id", "left").withColumn("needed", F.coalesce("needed", F.lit(float("-inf"))))
        return materialize(_top(near.unionByName(visit(rest, answer, certify=True)), keys, n), "best")

    full = F.when(F.count("*") == positives, F.min("score").cast("double"))
    positive = search(asked, same_label, ["id"], positives, lambda top: top.groupBy("id").agg(full.alias("needed")))
    in_order = F.array_sort(F.collect_list(F.struct("rank", "score")))
    # Scores below zero leave nothing between their percentages.
    windows = positive.where("score >= 0").groupBy("id").agg(F.transform(in_order, lambda p: p["score"]).alias("tops"))
    asked = materialize(asked.join(windows, "id"), "windows")

    def weakest(top: DataFrame) -> DataFrame:
        filled = top.groupBy("id", "wanted").agg(F.when(F.count("*") == negatives, F.min("score")).alias("score"))
        every = asked.select("id", F.posexplode("tops").alias("wanted", "top")).join(filled, ["id", "wanted"], "left")
        return every.groupBy("id").agg(F.min(F.coalesce("score", F.col("top") * low / 100)).alias("needed"))

    negative = search(asked, other_label, ["id", "wanted"], negatives, weakest)
    pair = positive.select("id", (F.col("rank") - 1).alias("wanted"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(pair, ["id", "wanted"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
