"""Groups of texts whose shingle sets have a high Jaccard similarity, exactly.

Two sets of high similarity differ in few elements.  The universe of shingles
is cut into twice as many segments as that, by hash, so similar sets agree on
half of the segments or more.  How many segments there are depends on the size
band of the sets.  Sets that may differ in one element only are indexed whole,
with each one element left out.

Costs decide which segments are indexed.  A set that shares fewer segments
with all others together than a partner would have to share is left out.
Otherwise it may leave out its most frequent segments, one less than a partner
must share, so that passages found in many texts do not make them candidates.

Texts that share an indexed segment are candidates.  These are compared by
their real sets, in blocks of bounded size, and linked where the similarity
holds.  Texts with equal sets are one throughout, so copies cost nothing.

* Null texts and texts without words have an empty set and link with nothing.
* Texts with fewer words than a shingle have one shingle, the whole text.
* Rows without an id link with nothing; rows that share an id are one document.
* Repeated rows are returned as often as they occur; further columns are
  ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.blocks import block_pairs, joining_links
from somnus.llm.components import connected_components
from somnus.llm.words import RollingHash, forget_words, mix, release_memory, word_hashes
from somnus.session import materialize, small_side

BLOCK = 500


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, ASCII letters in lower case."""
    hashes = word_hashes(bytes(text or b"").lower().split())
    if not len(hashes):
        return hashes
    starts = np.arange(max(1, len(hashes) - words + 1))
    return np.unique(RollingHash(hashes).of(starts, np.minimum(starts + words, len(hashes))))


@dataclass(frozen=True)
class SegmentIndex:
    """Segments of sets, of which sets with at least ``percent`` % Jaccard similarity have many in common."""

    percent: int

    def bands(self, size: int) -> list[int]:
        """The size bands a set belongs to: its own, and the one below if smaller partners may be there."""
        width = 3 * math.log(100 / self.percent)
        band = int(math.log(size) / width + 1e-9)
        smallest_partner = math.log(size * self.percent / 100)
        return [band, band - 1] if band and smallest_partner <= band * width + 1e-9 else [band]

    def differences(self, band: int) -> int:
        """Most elements that only one of two similar sets has, the smaller being in ``band``."""
        largest = (100 / self.percent) ** (3 * (band + 1))
        return int(largest * (100 - self.percent) / self.percent + 1e-9)

    def segments(self, hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """For each band of a set of sorted hashes: how many segments a partner has in common at least, and all segments."""
        size, found = len(hashes), []
        scrambled = mix(hashes)
        for below, band in enumerate(self.bands(size) if size else []):
            salt = np.uint64(band + 1)
            most = self.differences(band)
            if most <= 1:
                whole = scrambled.sum()
                found.append((1, np.unique(mix(np.append(whole - scrambled, whole) + salt))))
                continue
            # Small sets have a segment for each element: chance could put too many into one.
            segments = 2 * most if most >= 24 else 1 << 31
            segment = (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)  # rises with the hash
            starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
            sums = np.add.reduceat(scrambled, starts)
            apart = 100 - self.percent
            differ = 2 * size * apart // (100 + self.percent) if below else size * apart // self.percent
            found.append((max(1, len(starts) - differ), mix(sums + mix((segment[starts] << np.uint64(16)) + salt))))
        return found


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block, at most one per set."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(n), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    members, element = members[shared], np.unique(element[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(element, kind="stable")
    members, element = members[order], element[order]
    width = 1 << 14
    for low in range(0, int(element.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(element, [low, low + width]))
        has = np.zeros((n, width), np.float32)
        has[members[part], element[part] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    return joining_links(ids, similar)


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links of at least ``percent`` %
    similarity lead to, the row's own included.
    """
    index = SegmentIndex(percent)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def describe(batches):
        forget_words()
        for batch in batches:
            sets = [shingles(text, words) for text in batch.pop("text")]
            yield batch.assign(
                n_shingles=[len(s) for s in sets],
                set_a=[int(mix(s).sum().astype(np.int64)) for s in sets],
                set_b=[int(np.bitwise_xor.reduce(mix(s + np.uint64(1))).astype(np.int64)) for s in sets],
                bands=[[{"band": i, "common": n, "segments": e.view(np.int64)} for i, (n, e) in enumerate(index.segments(s))] for s in sets],
            )
            del batch, sets
            release_memory()

    band = "struct<band: int, common: int, segments: array<long>>"
    described = docs.mapInPandas(describe, f"doc_id long, n_shingles long, set_a long, set_b long, bands array<{band}>")
    described = materialize(described, "sets")
    same_set = ["set_a", "set_b", "n_shingles"]
    known = described.where("n_shingles > 0 and doc_id is not null")
    copies = known.groupBy(*same_set).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = materialize(copies, "copies")

    # Decided on narrow rows: the segments stay where they are while few copies must go.
    again = known.select("doc_id", *same_set).join(copies, same_set).where("first <> doc_id").select("doc_id", "set_a").distinct()
    distinct = known.join(small_side(again, "again"), ["doc_id", "set_a"], "left_anti")
    clusters = connected_components(_candidates(distinct.select("doc_id", F.explode("bands").alias("band")).select("doc_id", "band.*")))
    links = connected_components(_verify(docs, clusters, words, percent))

    joined = described.join(copies, same_set, "left").withColumn("id", F.coalesce("first", "doc_id")).drop("bands")
    joined = materialize(joined, "firsts").join(links, "id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _candidates(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all sets which may be similar, from ``doc_id, band, common, segments``."""
    segments = sets.select("doc_id", "band", "common", F.explode("segments").alias("segment"))
    shared = segments.withColumn("sets", F.count("*").over(Window.partitionBy("segment"))).where("sets > 1")
    rarest = F.sort_array(F.collect_list(F.struct("sets", "segment")))
    shared = shared.groupBy("doc_id", "band", "common").agg(rarest.alias("rarest")).where("size(rarest) >= common")
    indexed = shared.select("doc_id", F.explode(F.expr("slice(rarest, 1, size(rarest) - common + 1)")).alias("rare"))
    first = F.min("doc_id").over(Window.partitionBy("rare.segment"))
    return indexed.select(first.alias("a"), F.col("doc_id").alias("b")).where("a <> b").distinct()


def _verify(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar documents of each cluster of candidates."""
    members = block_pairs(clusters, BLOCK).join(docs, F.col("id") == F.col("doc_id")).select("component", "pair", "id", "text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = _linked(rows["id"].to_numpy(), [shingles(t, words) for t in rows["text"]], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.groupBy("component", "pair").applyInPandas(compare, "a long, b long")
