"""Drop lines that many documents share, and take documents back out again.

An index counts for every line how many documents hold it.  The counts are
exact, so a document that is deleted from the corpus takes its share back, and
lines that are no longer frequent return.  Beside the counts, every shard of
the keys has a cuckoo filter of its frequent lines.  Cuckoo filters forget keys
as well as learn them, so an update touches only lines that became frequent
or ceased to be.  While documents are cleaned, the filters spare nearly all of
their lines the way to the counts, which decide.

A line's key is the line without ASCII white space at both ends and with ASCII
letters in lower case.

* Null and empty texts have one empty line.
* Every row is a document, so repeated rows count as often as they occur; a
  line counts once for each document.  Ids may be null or repeated.
* Only documents that were inserted may be deleted, with the text they had.
* An empty table gives an empty result.  Further columns are kept, except
  those named like a column of the result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm.words import mix
from somnus.session import materialize
from somnus.sources.store import path_exists

KEY = ["key_a", "key_b"]
RESULT = ["n_lines", "n_dropped", "kept"]
#: Frequent lines that one filter holds when the index is new.
SHARD_KEYS = 100_000


def line_keys(text: bytes | None, min_length: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the lines with at least ``min_length`` characters in their key, and the 128-bit hash of each key."""
    keys = [line.strip() for line in bytes(text or b"").lower().split(b"\n")]
    counted = [len(k) >= min_length and (min_length <= 1 or len(k.decode(errors="replace")) >= min_length) for k in keys]
    hashes = b"".join(map(xxhash.xxh3_128_digest, compress(keys, counted)))
    return np.flatnonzero(counted), np.frombuffer(hashes, np.int64).reshape(-1, 2)


class CuckooFilter:
    """Fingerprints of keys in buckets of four; every key has two buckets to choose from.

    Where kicking others out finds no room, a further layer of buckets is added.
    """

    SLOTS = 4
    KICKS = 200

    def __init__(self, layers: np.ndarray):
        self.layers = layers  # layer, bucket, slot; 0 is free

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(2 * keys / cls.SLOTS).bit_length())
        return cls(np.zeros((1, buckets, cls.SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, content: bytes, buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(content, np.uint16).reshape(-1, buckets, cls.SLOTS).copy())

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scrambled = mix(np.asarray(keys).astype(np.int64).view(np.uint64))
        prints = np.maximum(scrambled >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (scrambled & np.uint64(self.layers.shape[1] - 1)).astype(np.int64)
        return prints, first, self._other(prints, first)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(self.layers.shape[1] - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be held; keys that were added always are."""
        prints, first, second = self._places(keys)
        found = np.zeros(len(prints), bool)
        for layer in self.layers:
            found |= (layer[first] == prints[:, None]).any(axis=1) | (layer[second] == prints[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        draw = np.random.default_rng(len(keys))
        for mark, first, second in zip(*self._places(keys), strict=True):
            if any(self._put(layer, mark, bucket) for layer in self.layers for bucket in (first, second)):
                continue
            layer, bucket = self.layers[-1], first
            for _ in range(self.KICKS):
                slot = draw.integers(self.SLOTS)
                mark, layer[bucket, slot] = layer[bucket, slot], mark
                bucket = int(self._other(np.array([mark]), np.array([bucket]))[0])
                if self._put(layer, mark, bucket):
                    break
            else:
                self.layers = np.concatenate([self.layers, np.zeros_like(self.layers[:1])])
                self._put(self.layers[-1], mark, bucket)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys, each of which must have been added."""
        for mark, first, second in zip(*self._places(keys), strict=True):
            at = next((layer, b) for layer in self.layers for b in (first, second) if (layer[b] == mark).any())
            at[0][at[1], np.flatnonzero(at[0][at[1]] == mark)[0]] = 0

    @staticmethod
    def _put(layer: np.ndarray, mark: int, bucket: int) -> bool:
        free = np.flatnonzero(layer[bucket] == 0)
        if len(free):
            layer[bucket, free[0]] = mark
        return len(free) > 0


class LineIndex:
    """Document counts of all lines in ``folder``, and filters of those in ``min_documents`` documents or more.

    Updates are kept beside each other and never changed; one that was cut off
    is as if it had never begun.  Filters are sent to all executors while they
    take up to ``max_filter_bytes``; beyond that, all lines are looked up in
    the counts.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 10, min_length: int = 1, max_filter_bytes: int = 1 << 26):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_documents, self.min_length, self.max_filter_bytes = min_documents, min_length, max_filter_bytes
        self.updates: list[str] = []
        self.begun = 0
        while path_exists(spark, self._update(self.begun)):
            if path_exists(spark, f"{self._update(self.begun)}/filters/_SUCCESS"):
                self.updates.append(self._update(self.begun))
            self.begun += 1

    def _update(self, number: int) -> str:
        return f"{self.folder}/{number:06d}"

    def counts(self) -> DataFrame:
        """``key_a, key_b, n``: in how many documents each line is."""
        if not self.updates:
            return self.spark.createDataFrame([], "key_a long, key_b long, n long")
        counts = self.spark.read.parquet(*[f"{u}/counts" for u in self.updates])
        return counts if len(self.updates) == 1 else counts.groupBy(*KEY).agg(F.sum("n").alias("n"))

    def _filters(self) -> DataFrame:
        if not self.updates:
            return self.spark.createDataFrame([], "shard int, shards int, buckets int, content binary")
        return self.spark.read.parquet(f"{self.updates[-1]}/filters")

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of ``docs`` (``text``)."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take back the lines of ``docs``, which were inserted before."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, by: int) -> None:
        min_length = self.min_length

        def keys(batches):
            for batch in batches:
                found = [np.unique(line_keys(text, min_length)[1], axis=0) for text in batch["text"]]
                yield pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *found]), columns=KEY)

        update = self._update(self.begun)
        self.begun += 1
        lines = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(keys, "key_a long, key_b long")
        changes = lines.groupBy(*KEY).agg((F.count("*") * by).alias("n"))
        changes.write.mode("errorifexists").parquet(f"{update}/counts")
        changes = self.spark.read.parquet(f"{update}/counts")
        if self.updates:
            before = self.counts().withColumnRenamed("n", "before")
            changes = changes.join(before, KEY, "left").withColumn("before", F.coalesce("before", F.lit(0)))
        else:
            changes = changes.withColumn("before", F.lit(0))
        was, is_now = F.col("before") >= self.min_documents, F.col("before") + F.col("n") >= self.min_documents
        turned = materialize(changes.where(was != is_now).select("key_a", is_now.alias("frequent")), "turned")

        filters = self._filters()
        known = filters.select("shards").first()
        shards = known[0] if known else 1 + turned.count() // SHARD_KEYS

        def renew(turned: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            shard = int(held["shard"].iloc[0] if len(held) else turned["shard"].iloc[0])
            if len(held):
                lines = CuckooFilter.from_bytes(held["content"].iloc[0], int(held["buckets"].iloc[0]))
            else:
                lines = CuckooFilter.sized_for(len(turned))
            frequent = turned["frequent"].to_numpy(bool)
            lines.remove(turned["key_a"].to_numpy()[~frequent])
            lines.add(turned["key_a"].to_numpy()[frequent])
            return pd.DataFrame({"shard": [shard], "shards": [shards], "buckets": [lines.layers.shape[1]], "content": [lines.layers.tobytes()]})

        turned = turned.withColumn("shard", F.pmod("key_a", F.lit(shards)).cast("int"))
        renewed = turned.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(renew, "shard int, shards int, buckets int, content binary")
        renewed.write.mode("errorifexists").parquet(f"{update}/filters")
        self.updates.append(update)

    def frequent_lines(self, docs: DataFrame) -> DataFrame:
        """``doc_id, text_hash, lines``: the numbers of frequent lines in the documents that have any."""
        filters, min_length = self._filters(), self.min_length
        held = None
        if (filters.agg(F.sum(F.octet_length("content"))).first()[0] or 0) <= self.max_filter_bytes:
            held = self.spark.sparkContext.broadcast([tuple(row) for row in filters.collect()])

        def candidates(batches):
            shards = {}
            if held is not None:
                shards = {shard: CuckooFilter.from_bytes(content, buckets) for shard, _, buckets, content in held.value}
                n_shards = held.value[0][1] if held.value else 1
            for batch in batches:
                found = [line_keys(text, min_length) for text in batch["text"]]
                lines = np.concatenate([np.zeros(0, np.int64), *[f[0] for f in found]])
                keys = np.concatenate([np.zeros((0, 2), np.int64), *[f[1] for f in found]])
                rows = batch[["doc_id", "text_hash"]].loc[batch.index.repeat([len(f[0]) for f in found])]
                rows = rows.assign(line=lines, key_a=keys[:, 0], key_b=keys[:, 1])
                if held is not None:
                    maybe, shard = np.zeros(len(keys), bool), keys[:, 0] % n_shards
                    for number, lines_of in shards.items():
                        here = np.flatnonzero(shard == number)
                        maybe[here] = lines_of.contains(keys[here, 0])
                    rows = rows[maybe]
                yield rows.astype({"doc_id": "Int64"})

        texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
        lines = materialize(texts.mapInPandas(candidates, "doc_id long, text_hash long, line int, key_a long, key_b long"), "candidates")
        frequent = materialize(self.counts().where(F.col("n") >= self.min_documents).select(*KEY), "frequent")
        return lines.join(frequent, KEY, "left_semi").groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` (``doc_id, text``) with ``n_lines``, ``n_dropped`` and ``kept``, the other lines (UTF-8 bytes)."""

        @F.pandas_udf("n_lines long, n_dropped long, kept binary")
        def drop(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
            rows = []
            for text, numbers in zip(texts, dropped, strict=True):
                lines = bytes(text or b"").split(b"\n")
                keep = np.ones(len(lines), bool)
                if numbers is not None:
                    keep[numbers] = False
                rows.append((len(lines), int((~keep).sum()), b"\n".join(compress(lines, keep.tolist()))))
            return pd.DataFrame(rows, columns=RESULT)

        frequent = materialize(self.frequent_lines(docs), "frequent_lines")
        rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
        same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
        cleaned = rows.join(frequent, same, "left").select("doc", drop(F.col("doc.text").cast("binary"), "lines").alias("left"))
        return cleaned.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in RESULT], "left.*")
