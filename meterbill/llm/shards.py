"""Cut a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by id.  Borders between shards start as evenly spaced
probes over the id range.  The exact bytes below every probe are counted across
all partitions, and the intervals that hold a shard's border are probed again,
finer each time, until every border is within tolerance or down to one id.
Only then do the documents move, once, each straight to its interval.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.shared_store import stored

FIRST_PROBES = 2048
MOST_FIRST_PROBES = 1 << 18
PROBES = 64
INTERVAL_BYTES = 64 << 20
ROW_BYTES = 8

Range = tuple[int, int, int]  # first key, end, width of the intervals between them


def _interval(key: Column, ranges: list[Range]) -> Column:
    """First key of the interval that holds a key; later ranges are finer and go first."""
    start = F.lit(None).cast("long")
    for low, end, step in ranges:
        start = F.when((key >= low) & (key < end), F.lit(low) + ((key - low) / step).cast("long") * step if step > 1 else key
                       ).otherwise(start)
    return start


def count_intervals(rows: DataFrame, shards: int, tolerance: float) -> tuple[list[Range], list[tuple[int, int, int]]]:
    """Probed ranges, and the exact (first key, bytes, rows) of each interval, for rows of (key, size).

    Intervals are as fine as the shards' borders need.  Their number depends on
    the number of shards and, for one in 64 MB, on the corpus.
    """
    low, high, total = rows.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None:
        return [], []
    probes = min(MOST_FIRST_PROBES, max(FIRST_PROBES, total // INTERVAL_BYTES))
    fresh = [(low, high + 1, -(-(high + 1 - low) // probes))]
    ranges: list[Range] = []
    counted: dict[int, tuple[int, int, int]] = {}
    while fresh:
        ranges += fresh
        firsts = [start for start, _, _ in fresh]
        for start in firsts:
            counted.pop(start, None)
        for start, size, n in rows.groupBy(_interval(F.col("key"), fresh).alias("start")).agg(
                F.sum("size"), F.count("*")).where("start is not null").collect():
            _, end, step = fresh[bisect_right(firsts, start) - 1]
            counted[start] = size, n, min(start + step, end)
        fresh, below, border = [], 0, 1
        for start in sorted(counted):
            size, _, end = counted[start]
            coarse = False
            while border < shards and border * total < (below + size) * shards:
                inside = border * total / shards - below
                coarse |= min(inside, size - inside) > tolerance * total / shards
                border += 1
            if coarse and end - start > 1:
                fresh.append((start, end, -(-(end - start) // PROBES)))
            below += size
    return ranges, [(start, *counted[start][:2]) for start in sorted(counted)]


def shard(documents: DataFrame, shards: int = 24, tolerance: float = 0.001, key: str = "doc_id") -> DataFrame:
    """``documents`` with size (UTF-8 bytes of the text plus 8), shard and slot.

    Shards follow the order of ``key``, a whole number, and hold near-equal
    bytes: a border is off by at most ``tolerance`` of a shard or by the rows
    of one key.  Slots count from 0 without gaps in key order.  Rows with a
    null key come first, and null texts have no bytes.  Every column stays;
    those named like the results are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    rows = stored(documents.select(F.col(key).cast("long").alias("key"), size.alias("size")), "shard-sizes")
    first = rows.agg(F.min("key")).first()[0] or 0
    whole = F.coalesce(F.col(key).cast("long"), F.lit(first - 1))
    ranges, intervals = count_intervals(rows.withColumn("key", F.coalesce("key", F.lit(first - 1))), shards, tolerance)
    total, below, filled, places = sum(size_ for _, size_, _ in intervals), 0, [0] * shards, []
    for start, size_, n in intervals:
        number = min(shards - 1, (2 * below + size_) * shards // (2 * total))  # that of the interval's middle
        places.append((start, number, filled[number]))
        filled[number] += n
        below += size_
    table = documents.sparkSession.createDataFrame(places, "__start long, shard int, __before long")
    within = Window.partitionBy("__start").orderBy("__key", "size")
    return (
        documents.drop("size", "shard", "slot").withColumns({"size": size, "__key": whole, "__start": _interval(whole, ranges)})
        .withColumn("__slot", F.row_number().over(within) - 1).join(table, "__start")
        .withColumn("slot", F.col("__slot") + F.col("__before")).drop("__start", "__key", "__slot", "__before"))
