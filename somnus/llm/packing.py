"""Pack token sequences of a fixed capacity from documents of any length.

Documents become token ids and are cut only where they exceed the capacity.
Which pieces share a sequence is decided on the histogram of piece lengths:
at most ``capacity`` numbers, however many documents there are.  Martello and
Toth's dominance rules first fix the sets that no other choice can beat (a
piece that fits with nothing, two pieces that fill a sequence exactly, the
largest partner where only one more piece fits); best fit places the rest,
longest first.  The plan says how many pieces of each length go where, and
every piece finds its place from its rank among the pieces of its length.

* Null and empty texts hold only the end token.
* Repeated rows are packed as often as they occur; ties go by rank.
* An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.words import Memo, kept_by_worker
from somnus.session import materialize


def _word_ids(tokenizer_json: str) -> Memo:
    """Token ids (little-endian 32-bit) of lower-cased words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters are one pre-token, whole and unchanged
            ids = [token.id for token in tokenizer.model.tokenize(word.decode())]
        elif word[-1:] in (b",", b".") and word[:-1].decode().isalpha():
            return memo[word[:-1]] + memo[word[-1:]]
        else:
            ids = tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    memo = Memo(encode)
    return memo


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's token pieces.

    The tokenizer must drop white space and ignore case, so that the ids of a
    text are those of its words in order; each distinct word is encoded once
    per worker.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        ids_of = kept_by_worker(_word_ids, tokenizer.value).__getitem__
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = b"".join(map(ids_of, bytes(text).lower().split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


class PackingPlan:
    """Where the pieces of each length go, from how many there are of each.

    ``runs`` holds rows (length, first rank, first sequence, pieces per
    sequence, offset): from that rank on, pieces of that length fill
    consecutive sequences.  ``sequences`` is how many sequences the plan uses.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.taken = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fix_dominant()
        self._best_fit()

    def _place(self, length: int, sequences: int, each: int, first: int, offset: int, count: int | None = None) -> None:
        count = sequences * each if count is None else count
        self.runs.append((length, int(self.taken[length]), first, each, offset))
        self.taken[length] += count
        self.left[length] -= count

    def _open(self, sequences: int) -> int:
        first = self.sequences
        self.sequences += sequences
        return first

    def _fix(self, length: int, partner: int | None, times: int) -> None:
        first = self._open(times)
        self._place(length, times, 1, first, 0)
        if partner:
            self._place(partner, times, 1, first, length)

    def _fix_dominant(self) -> None:
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.left)[::-1].tolist():
                while times := int(self.left[length]):
                    self.left[length] -= 1  # the piece itself is no partner
                    others = np.flatnonzero(self.left)
                    room = self.capacity - length
                    smallest = int(others[0]) if len(others) else room + 1
                    second = smallest if len(others) and self.left[smallest] > 1 else int(others[1]) if len(others) > 1 else room + 1
                    fitting = int(others[np.searchsorted(others, room, "right") - 1]) if smallest <= room else None
                    self.left[length] += 1
                    if fitting is not None and fitting < room and smallest + second <= room:
                        break  # two more pieces could fit: nothing dominates
                    if fitting == length:
                        times = max(1, times // 2)
                        first = self._open(times)
                        self._place(length, times, 2, first, 0)
                    else:
                        self._fix(length, fitting, min(times, int(self.left[fitting])) if fitting else times)
                    changed = True

    def _best_fit(self) -> None:
        rooms: list[int] = []  # sorted free lengths of open sequences
        groups: dict[int, list[tuple[int, int]]] = {}  # by free length: first sequence, sequences

        def keep(room: int, first: int, sequences: int) -> None:
            if room and sequences:
                if room not in groups:
                    insort(rooms, room)
                groups.setdefault(room, []).append((first, sequences))

        for length in np.flatnonzero(self.left)[::-1].tolist():
            while count := int(self.left[length]):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, sequences = groups[room].pop()
                    if not groups[room]:
                        del groups[room], rooms[at]
                else:
                    room = self.capacity
                    sequences = -(-count // (room // length))
                    first = self._open(sequences)
                each = room // length
                full = min(sequences, count // each)
                offset = self.capacity - room
                if full:
                    self._place(length, full, each, first, offset)
                    keep(room - each * length, first, full)
                rest = min(count - full * each, each) if full < sequences else 0
                if rest:
                    self._place(length, 1, rest, first + full, offset)
                    keep(room - rest * length, first + full, 1)
                keep(room, first + full + (rest > 0), sequences - full - (rest > 0))


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` holds ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and is read three times, so it should be a written table.  Ranks are dealt
    in many small groups per length: one length may hold most of the rows.
    """
    groups = max(64, pieces.count() // 100_000)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    by_group = pieces.groupBy("length", "_group").count()
    counts = {r["length"]: r["n"] for r in by_group.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(PackingPlan(counts, capacity).runs), np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(runs)

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_group.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("_rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "_group"])
        .withColumn("_rank", F.col("_rank") + F.col("_base"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = plan.value
        starts = (runs[:, 0] << 48) + runs[:, 1]
        run = np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        _, first_rank, first, each, offset = runs[run].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * length.to_numpy()})

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*[c for c in pieces.columns if c != "_group"], "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every token piece of ``docs`` with a checksum of its ids and its place."""
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id)
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)
