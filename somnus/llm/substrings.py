"""Remove passages that occur again anywhere in a corpus.

A window of ``window`` words is repeated if the same words also start
elsewhere, in another text or in the same one.  Every word that a repeated
window covers is removed.

Repeats are found with suffix automata of reference shards, through which
the texts are streamed for their matching statistics.  A corpus is too large
to stream all of it through every shard, so both sides are routed: every
window has an anchor, the smallest hash of the shorter runs of words inside
it, and equal windows have equal anchors.  Only stretches whose anchor occurs
twice are looked at further, each distinct stretch once, and they are sent to
the shard of their anchor.  An anchor with more stretches than a shard may
hold, such as a line found in very many surroundings, is no help: there the
whole window is its own anchor, and equal ones are counted.

* Null texts and texts without words have no words; nothing is removed.
* Texts shorter than a window are kept whole.
* All copies of a passage go, the first one too; so a repeated row loses all
  words that a window covers.
* Rows without an id count as places where a passage occurs, but keep their
  text.  Ids must identify texts.
* Further columns are kept; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.words import RollingHash, forget_words, release_memory, word_hashes
from somnus.session import materialize

ANCHOR_WORDS = 8
SHARD_STRETCHES = 2000
#: Most anchors that may be too frequent for a shard; shards grow where there would be more.
HOT_ANCHORS = 10_000_000


class SuffixAutomaton:
    """All substrings of some sequences, with how often each occurs."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def add(self, sequence: list, times: int = 1) -> None:
        """Add a sequence that occurs ``times`` times."""
        last = 0
        for item in sequence:
            last = self._extend(last, item)
            self.count[last] += times

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, item, target: int) -> int:
        """The state of the longest match through ``item``, split off ``target`` if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.next[target].copy(), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(item) == target:
            self.next[state][item] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, item) -> int:
        if item in self.next[last]:  # another sequence went this way
            return self._split(last, item, self.next[last][item])
        new = self._state({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and item not in self.next[state]:
            self.next[state][item] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, item, self.next[state][item])
        return new

    def finish(self) -> None:
        """Add up the counts of longer substrings; call once, after the last ``add``."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, sequence: list, window: int) -> list[int]:
        """How often each window of ``sequence`` occurs, from its matching statistics."""
        found = []
        state = matched = 0
        for at, item in enumerate(sequence, 1):
            while state and item not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if item in self.next[state]:
                state, matched = self.next[state][item], matched + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if at >= window:
                found.append(self.count[state] if matched >= window else 0)
        return found


def stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: anchor, content hash, first window, one past the last, and how often the anchor is in them."""
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 5
    rolling = RollingHash(hashes)
    starts = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    grams = rolling.of(starts, starts + ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR_WORDS + 1)
    least = inside.min(axis=1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    end = np.append(first[1:], len(least))
    entered = (inside[:, -1] == least).astype(np.int64)
    entered[first] = (inside[first] == least[first, None]).sum(axis=1)
    contents = rolling.of(first, end + window - 1)
    return least[first].view(np.int64), contents.view(np.int64), first, end, np.add.reduceat(entered, first)


def _words(text) -> list[bytes]:
    return bytes(text or b"").split()


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id`` and ``spans``, the word ranges (start, end) that repeated windows cover."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def cut(batches):
        forget_words()
        for batch in batches:
            parts = [stretches(word_hashes(_words(text)), window) for text in batch["text"]]
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * 5
            ids = batch["doc_id"].astype("Int64").repeat([len(p[0]) for p in parts])
            yield pd.DataFrame({"doc_id": ids.array, **dict(zip(("anchor", "content", "first", "end", "times"), columns, strict=True))})
            del batch, parts, columns
            release_memory()

    found = materialize(texts.mapInPandas(cut, "doc_id long, anchor long, content long, first int, end int, times int"), "stretches")
    twice = materialize(found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor"), "anchors")
    found = materialize(found.drop("times").join(twice, "anchor"), "repeated")
    place = F.struct("doc_id", "first", "end")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.max(place).alias("at"))
    distinct = materialize(distinct.select("anchor", "content", "copies", "at.*"), "distinct")

    most = max(SHARD_STRETCHES, distinct.count() // HOT_ANCHORS)
    hot = materialize(distinct.groupBy("anchor").count().where(F.col("count") > most).select("anchor"), "hot_anchors")
    anchors = np.sort(hot.toPandas()["anchor"].to_numpy(np.int64))
    if len(anchors):
        distinct = distinct.join(hot, "anchor", "left_anti")
    repeated = _match(distinct, texts, window)
    spans = found.join(repeated, ["anchor", "content"]).where("doc_id is not null")
    span = F.transform("starts", lambda s: F.struct((F.col("first") + s["start"]).alias("start"), (F.col("first") + s["end"]).alias("end")))
    spans = spans.select("doc_id", F.explode(span).alias("span"))
    if len(anchors):
        spans = spans.unionByName(_count_windows(texts, anchors, window))
    return spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def _count_windows(texts: DataFrame, anchors: np.ndarray, window: int) -> DataFrame:
    """``doc_id, span`` of the windows with one of the sorted ``anchors`` that occur again, found by counting whole windows."""
    hot = texts.sparkSession.sparkContext.broadcast(anchors)

    def cut(batches):
        for batch in batches:
            found = [pd.DataFrame({"doc_id": [], "start": [], "content": []}, dtype="int64")]
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                hashes = word_hashes(_words(text))
                anchor, _, first, end, _ = stretches(hashes, window)
                here = np.isin(anchor, hot.value)
                starts = np.concatenate([np.zeros(0, np.int64), *map(np.arange, first[here], end[here])])
                if len(starts):
                    contents = RollingHash(hashes).of(starts, starts + window).view(np.int64)
                    found.append(pd.DataFrame({"doc_id": doc_id, "start": starts, "content": contents}))
            yield pd.concat(found).astype({"doc_id": "Int64"})

    windows = materialize(texts.mapInPandas(cut, "doc_id long, start int, content long"), "windows")
    again = materialize(windows.groupBy("content").count().where("count > 1").select("content"), "again")
    span = F.struct("start", (F.col("start") + window).alias("end"))
    return windows.where("doc_id is not null").join(again, "content").select("doc_id", span.alias("span"))


def _match(distinct: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``anchor, content`` and ``starts``, the word ranges of a stretch that repeated windows cover."""
    shards = 1 + distinct.count() // SHARD_STRETCHES
    wanted = distinct.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "copies", "first", "end")).alias("wanted"))
    fields = "anchor long, content long, copies long, words array<long>"

    def read(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                hashes = word_hashes(_words(text)).view(np.int64)
                rows += [(w["anchor"], w["content"], w["copies"], hashes[w["first"] : w["end"] + window - 1]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "content", "copies", "words"])
            del batch, rows
            release_memory()

    read_back = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"])).select("text", "wanted").mapInPandas(read, fields)
    routed = read_back.withColumn("shard", F.pmod("anchor", F.lit(shards)))

    def stream(rows: pd.DataFrame) -> pd.DataFrame:
        automaton = SuffixAutomaton()
        sequences = [words.tolist() for words in rows["words"]]
        for sequence, copies in zip(sequences, rows["copies"], strict=True):
            automaton.add(sequence, copies)
        automaton.finish()
        spans = []
        for sequence, copies in zip(sequences, rows["copies"], strict=True):
            counts = np.array(automaton.occurrences(sequence, window))
            at = np.flatnonzero((counts > 1) | (copies > 1))
            breaks = np.flatnonzero(np.diff(at) > 1)
            ranges = zip(at[np.append(0, breaks + 1)], at[np.append(breaks, -1)] + window, strict=True) if len(at) else ()
            spans.append([{"start": int(a), "end": int(b)} for a, b in ranges])
        return rows[["anchor", "content"]].assign(starts=spans)

    matched = routed.groupBy("shard").applyInPandas(stream, "anchor long, content long, starts array<struct<start:int,end:int>>")
    return matched.where(F.size("starts") > 0)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space (UTF-8 bytes).

    Columns of ``docs`` with these names are replaced.
    """

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def remove(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, all_spans, strict=True):
            words = _words(text)
            keep = np.ones(len(words), bool)
            for span in spans if spans is not None else ():
                keep[span["start"] : span["end"]] = False
            rows.append((len(words), int((~keep).sum()), b" ".join(compress(words, keep.tolist()))))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    names = ["n_words", "n_removed", "kept"]
    packed = docs.select(F.struct("*").alias("document")).join(repeated_spans(docs, window), F.col("document.doc_id") == F.col("doc_id"), "left")
    left = packed.select("document", remove(F.col("document.text").cast("binary"), "spans").alias("left"))
    own = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in names]
    return left.select(*own, "left.*")
