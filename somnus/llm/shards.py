"""Deal rows into shards of near-equal bytes by a histogram sort.

Rows are ordered by a hash of their text, then of their id.  Splitters are
found by counting: each round sums the exact bytes below candidate key
boundaries over all partitions, and narrows every splitter to the interval
that still holds its target, until a boundary is within the tolerance.  Only
then are the rows exchanged, once, in the order of their keys.

Copies of a text are neighbours in this order and stay in one shard unless
they alone would unbalance it.

* Null texts count as empty; a row weighs its text's UTF-8 bytes plus a fixed
  overhead.
* Repeated rows share a key, so a splitter can't part them; each has a slot.
* An empty table gives an empty result; further columns are kept as they are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.session import materialize

KEY_DIGITS = 32


def _hex(column: Column) -> Column:
    return F.lpad(F.lower(F.hex(column)), KEY_DIGITS // 2, "0")


def find_splitters(keys: DataFrame, parts: int, tolerance: float, digits: int = 3) -> list[tuple[str, int]]:
    """Boundaries that cut ``keys`` (``_key``, ``_size``) into ``parts`` ranges of near-equal bytes.

    Each is a key prefix and the number of rows below it.  A boundary is
    accepted within ``tolerance`` bytes of its target, or when its interval is
    down to one key.  A round brings at most ``16 ** digits`` sums per open
    splitter to the driver.
    """
    total = keys.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    open_at = {"": (0, 0, [total * i / parts for i in range(1, parts)])}  # prefix: bytes, rows below it, targets
    found = []
    depth = 0
    while open_at and total:
        depth = min(depth + digits, KEY_DIGITS)
        inside = F.substring("_key", 1, max(map(len, open_at))).isin(list(open_at)) if depth > digits else F.lit(True)
        counts = keys.where(inside).groupBy(F.substring("_key", 1, depth).alias("prefix")).agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
        children: dict[str, list] = {prefix: [] for prefix in open_at}
        width = len(next(iter(open_at)))
        for row in sorted(counts.collect()):
            children[row.prefix[:width]].append(row)
        narrowed: dict[str, tuple] = {}
        for prefix, (size, rows, targets) in open_at.items():
            sizes = list(accumulate((r["size"] for r in children[prefix]), initial=size))
            below = list(accumulate((r["rows"] for r in children[prefix]), initial=rows))
            for target in targets:
                i = min(bisect_right(sizes, target), len(children[prefix])) - 1
                nearest = i if target - sizes[i] <= sizes[i + 1] - target else i + 1
                if abs(target - sizes[nearest]) <= tolerance or depth == KEY_DIGITS:
                    last = nearest == len(children[prefix])
                    found.append((children[prefix][nearest - last].prefix + "~" * last, below[nearest]))
                else:
                    narrowed.setdefault(children[prefix][i].prefix, (sizes[i], below[i], []))[2].append(target)
        open_at = narrowed
    return sorted(found)


def histogram_shards(docs: DataFrame, shards: int, overhead: int = 16, tolerance: float = 0.01, ranges_per_shard: int = 4) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0).

    ``tolerance`` is the error allowed at a boundary, as a share of a shard.
    Every shard is made of ``ranges_per_shard`` key ranges, which are sorted
    by different tasks; raise it where a shard outgrows a task.
    """
    keyed = docs.withColumns(
        {
            "_key": F.concat(_hex(F.xxhash64("text")), _hex(F.xxhash64("doc_id", "text"))),
            "_size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead,
        }
    )
    keys = materialize(keyed.select("_key", "_size"), "keys")
    mean = (keys.agg(F.sum("_size")).first()[0] or 0) / shards
    splitters = find_splitters(keys, shards * ranges_per_shard, mean * tolerance)
    bounds = F.array(*[F.lit(key) for key, _ in splitters]).cast("array<string>")
    below = [0, *[rows for _, rows in splitters]]
    bases = [rows - below[i - i % ranges_per_shard] for i, rows in enumerate(below)]

    ranges = keyed.withColumn("_range", F.size(F.filter(bounds, lambda bound: bound <= F.col("_key"))))
    in_range = Window.partitionBy("_range").orderBy("_key")
    return ranges.select(
        *docs.columns,
        F.col("_size").alias("size"),
        F.floor(F.col("_range") / ranges_per_shard).cast("int").alias("shard"),
        (F.row_number().over(in_range) - 1 + F.get(F.array(*map(F.lit, bases)), F.col("_range"))).cast("long").alias("slot"),
    )
