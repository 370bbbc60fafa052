"""Find and collapse stretches of words that repeat with a fixed period.

A run is a stretch that keeps a period and cannot be extended.  It is found at
the scale of its period: for periods of one octave the text is laid out in
tiles about half as long as the shortest stretch wanted, so that every run
holds a whole tile.  Each tile is solved alone: which shifts repeat it, and by
the Z-values at its two boundaries how far that goes on into the neighbouring
tiles.  The fragments found are then shuffled by document and period and
stitched where they touch.

Work grows with n log n words, however many periods a text repeats with, and a
task holds one block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.word_hashes import Words, blocks, hash_words, mix

LEAST_WORDS = 24
LEAST_REPEATS = 3
_RIGHT = np.uint64(0xA0761D6478BD642F)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _doubled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of 2 * width words from those of width words; stretches beyond the end never match."""
    ahead = np.arange(len(hashes), dtype=np.uint64)
    ahead[: len(hashes) - width] = hashes[width:]
    return mix(mix(hashes) + ahead * _RIGHT)


def _reach(levels: list[np.ndarray], at: np.ndarray, shift: np.ndarray, step: int) -> np.ndarray:
    """Z-values, up to the length of a tile less one: how many words from ``at`` on (step 1) or before it
    (step -1) equal those ``shift`` later."""
    reach = np.zeros(len(at), np.int64)
    for level in reversed(range(len(levels) - 1)):
        first = at + reach if step > 0 else at - reach - (1 << level)
        reach += np.where(levels[level][first] == levels[level][first + shift], 1 << level, 0)
    return reach


def _first_tile(least_words: int, least_repeats: int) -> int:
    """The longest power of two of which every stretch wanted holds a whole tile; periods below its double share it."""
    repeated = min(max(least_words - q, (least_repeats - 1) * q) for q in range(1, max(2, least_words)))
    return 1 << (((repeated + 1) // 2).bit_length() - 1)


def tile_fragments(words: Words, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows of (text, period, first, end): words first:end of a text equal those ``period`` later.

    Every run of the block is covered by fragments that touch; a fragment that
    ends inside its neighbours and is too short to be a run is left out.
    """
    counts, longest, shortest_tile = words.counts, int(words.counts.max(initial=0)), _first_tile(least_words, least_repeats)
    # Words of different texts never match, nor does what follows the last one.
    own = mix(words.hashes + mix(words.text_of_word().astype(np.uint64)))
    levels = [np.concatenate([own, mix(np.arange(1, longest + 4 * shortest_tile + 1, dtype=np.uint64) * _RIGHT)])]
    found = [np.empty((0, 4), np.int64)]
    tile = 1
    while tile <= shortest_tile or least_repeats * tile <= longest:
        if tile >= shortest_tile:
            periods = np.arange(1 if tile == shortest_tile else tile, 2 * tile)
            texts = np.flatnonzero(counts >= max(least_words, least_repeats * periods[0]))
            tiles = counts[texts] // tile
            text = np.repeat(texts, tiles)
            start = words.first[text] + tile * (np.arange(len(text)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
            which, period = np.nonzero(levels[-1][start[:, None] + periods] == levels[-1][start][:, None])
            text, start, period = text[which], start[which], periods[period]
            before, after = _reach(levels, start, period, -1), _reach(levels, start + tile, period, 1)
            length = before + tile + after + period
            keep = (length >= np.maximum(least_words, least_repeats * period)) | (before == tile - 1) | (after == tile - 1)
            first = start - before - words.first[text]
            found.append(np.stack([text, period, first, first + before + tile + after], axis=1)[keep])
        levels.append(_doubled(levels[-1], tile))
        tile *= 2
    return np.concatenate(found)


def _key(text: Column) -> list[Column]:
    """Columns that tell documents apart, also where ids are missing or repeated."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("__doc"), F.xxhash64(text).alias("__text")]


def find_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """One row per document text that has runs: __doc, __text and its runs by start, then period.

    A run has at least ``least_words`` words and ``least_repeats`` periods (3
    or more), and is listed under its smallest period.
    """
    if least_repeats < 3:
        raise ValueError("a run needs at least three periods")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(2)):
                found = tile_fragments(hash_words(texts), least_words, least_repeats)
                owner = pa.array(found[:, 0] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), *(pa.array(found[:, k].copy()) for k in (1, 2, 3))],
                    names=["__doc", "__text", "period", "first", "end"])

    fragments = documents.select(*_key(F.col("text")), "text").mapInArrow(
        solve, "__doc long, __text long, period long, first long, end long")
    in_order = Window.partitionBy("__doc", "__text", "period").orderBy("first", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stitched = fragments.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn(
        "nth", F.sum("apart").over(in_order)).groupBy("__doc", "__text", "period", "nth").agg(
        F.min("first").alias("start"), (F.max("end") + F.col("period") - F.min("first")).alias("length"))
    long_enough = stitched.where(F.col("length") >= F.greatest(F.lit(least_words), least_repeats * F.col("period")))
    # A stretch with a period also keeps its multiples.
    runs = long_enough.groupBy("__doc", "__text", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("__doc", "__text").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("start", "period", "length"))),
                    lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))
                    ).alias("runs"))


def _keep_once(texts: pa.Array, runs: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's number of words, and its words without those that repeat a run's first period."""
    counts, kept = [], []
    for text, of_text in zip(texts, runs):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []  # splits at ASCII white space only
        counts.append(len(words))
        if len(of_text):
            change = np.zeros(len(words) + 1, np.int64)
            start, length, period = (of_text.values.field(k).to_numpy() for k in range(3))
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        kept.append(b" ".join(words))
    return pa.array(counts, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())


def collapse_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``documents`` with n_words, runs and collapsed_text, in which only a run's first period stays.

    Words lie between ASCII white space.  Texts without runs have an empty
    array; a null, empty or blank text has no words and an empty
    collapsed_text.  Every other column stays; those named like the results
    are replaced.  Rows with equal, null or repeated ids each get their own
    text's result.
    """
    kept = documents.drop("n_words", "runs", "collapsed_text")
    found = find_runs(kept, least_words, least_repeats).hint("merge")
    keyed = kept.select("*", *_key(F.col("text"))).join(found, ["__doc", "__text"], "left")
    source = keyed.select(*(F.col(f"`{c}`") for c in kept.columns), F.coalesce("runs", F.array().cast(RUNS)).alias("runs"),
                          F.col("text").alias("__source"))
    schema = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(RUNS).alias("runs"),
                         F.lit("").alias("collapsed_text")).schema

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(batch.num_columns - 1)):
                *rest, runs = (c.slice(row, len(texts)) for c in batch.columns[:-1])
                n_words, collapsed = _keep_once(texts, runs)
                yield pa.RecordBatch.from_arrays([*rest, n_words, runs, collapsed], names=schema.names)

    return source.mapInArrow(collapse, schema)
