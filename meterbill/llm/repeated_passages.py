"""Remove passages that already stand in an earlier document.

The corpus is its own reference.  It is cut into reference blocks at anchors
that depend only on the words around them, so equal passages give equal blocks
in every document.  Each document is factored against all indexed blocks: a
run of its windows that equals a whole block of an earlier document is a
factor.  At factor boundaries, where a document shares a block's anchor but
not all its words, every window is compared on its own.  A word goes when a
window of ``window`` words that covers it also starts in a document with a
smaller id.

Only block hashes are shuffled for the whole corpus; texts move once, keyed by
document.  Common passages are aggregated before they are joined, so a passage
of many documents is one row of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared_store import stored
from meterbill.llm.word_hashes import blocks, hash_words, sliding_minimum, spans, windows

WINDOW = 50
ANCHOR_WORDS = 8


def _runs(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of windows, anchor) of each run of windows with one anchor."""
    if len(hashes) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    width = min(ANCHOR_WORDS, window)
    anchors = sliding_minimum(windows(hashes, width), window - width + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[: len(anchors)] == text[window - 1:])
    anchors = anchors[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
    begin = np.flatnonzero(new)
    return at[begin], np.diff(np.append(begin, len(at))), anchors[begin]


def reference_blocks(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per block: doc_id, start (word), windows, anchor, span (hash of all its words)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, texts in blocks(batch.column(1)):
                words = hash_words(texts)
                start, count, anchor = _runs(words.hashes, words.first, window)
                text = np.searchsorted(words.first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(row + text)),
                    pa.array((start - words.first[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(spans(words.hashes, start, count + window - 1).view(np.int64)),
                ], names=["doc_id", "start", "windows", "anchor", "span"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start int, windows int, anchor long, span long")


def _boundary_windows(documents: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Hash of each window in the wanted blocks (doc_id, spans): doc_id, start, hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0), batch.column(2)
            for row, texts in blocks(batch.column(1)):
                words = hash_words(texts)
                start, count, _ = _runs(words.hashes, words.first, window)
                if not len(start):
                    continue
                text = np.searchsorted(words.first, start, side="right") - 1
                span = spans(words.hashes, start, count + window - 1).view(np.int64)
                edge = np.searchsorted(text, np.arange(len(texts) + 1))
                keep = np.concatenate([
                    np.isin(span[edge[i]: edge[i + 1]], lists[row + i].values.to_numpy()) for i in range(len(texts))])
                start, count, text = start[keep], count[keep], text[keep]
                at = np.repeat(start - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                text = np.repeat(text, count)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(row + text)), pa.array((at - words.first[text]).astype(np.int32)),
                    pa.array(spans(words.hashes, at, window).view(np.int64)),
                ], names=["doc_id", "start", "hash"])

    return documents.join(wanted, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, start int, hash long")


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Duplicate factors of each document: doc_id, start, end (words, end exclusive)."""
    found = stored(reference_blocks(documents, window), "passage-blocks")
    index = stored(found.groupBy("anchor", "span").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")), "passage-index")
    whole = (
        found.join(index.where("last_doc > first_doc"), ["anchor", "span"]).where("doc_id > first_doc")
        .select("doc_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end")))
    # An anchor that two documents share with different words around it: its blocks are compared window by window.
    mixed = (index.groupBy("anchor").agg(F.min("first_doc").alias("low"), F.max("first_doc").alias("high"))
             .where("high > low").select("anchor"))
    wanted = index.join(mixed, "anchor", "left_semi").groupBy(F.col("first_doc").alias("doc_id")).agg(
        F.collect_set("span").alias("spans"))
    single = stored(_boundary_windows(documents, wanted, window), "passage-windows")
    earliest = single.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    edges = (single.join(earliest.where("last_doc > first_doc"), "hash").where("doc_id > first_doc")
             .select("doc_id", "start", (F.col("start") + window).alias("end")))
    return whole.unionByName(edges)


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in blocks(batch.column(1)):
            kept, total, removed = [], [], []
            for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
                words = text.split()
                total.append(len(words))
                if (cuts := batch.column(2)[row + i]).is_valid:
                    starts, ends = (cuts.values.field(k).to_numpy() for k in (0, 1))
                    depth = np.zeros(len(words) + 1, np.int32)
                    np.add.at(depth, starts, 1)
                    np.subtract.at(depth, ends, 1)
                    words = [w for w, covered in zip(words, np.cumsum(depth[:-1]).tolist()) if not covered]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(texts)), pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
            ], names=["doc_id", "kept_text", "n_words", "n_removed"])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The words of each document that no earlier document holds in a window of ``window`` words.

    Returns doc_id, kept_text (kept words joined by one space), n_words and
    n_removed for every row of ``documents`` (doc_id, text and any other
    columns, which are not used).  A null or empty text has no words.  Texts
    shorter than a window lose nothing, and neither does a passage that occurs
    only within its own document.  Rows that share a doc_id count as one
    document; a row without a doc_id is kept whole and matches nothing.
    """
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = named.where("doc_id is not null")
    cuts = repeated_spans(known, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    nameless = named.where("doc_id is null").withColumn("cuts", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return known.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts").unionByName(nameless).mapInArrow(
        _cut_words, "doc_id long, kept_text string, n_words long, n_removed long")
