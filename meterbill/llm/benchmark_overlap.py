"""Find benchmark passages in training documents, also with some words replaced.

Spaced seeds are masks over runs of words: the words under a mask's gaps are
ignored, so a seed still hits where one of them was replaced.  Hashes of the
benchmark's seeds are matched with those at every word of every document.
Around each hit the whole item is laid over the document, and the best run of
equal words, with replaced ones counted against it, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.arrow_columns import with_column
from meterbill.llm.word_hashes import PUNCTUATION, hash_words, mix, windows

# Places whose words count; each mask has six of them.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8), (0, 1, 4, 6, 9, 10))
LONGEST = 11
LEAST_WORDS = 13
REPLACED_COST = 3  # one replaced word needs three equal ones: at least three quarters are equal
BLOCK_BYTES = 16 << 20
HITS = "array<struct<item_id:long,start:int,end:int,equal_words:int>>"


def _seed(hashes: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    """Hash under a mask at each word from which it fits."""
    n = max(0, len(hashes) - mask[-1])
    out = np.full(n, number + 1, np.uint64)
    for place in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[place: place + n]
    return mix(out)


class SeedIndex:
    """Seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], least_words: int):
        words = hash_words(pa.array([t or "" for _, t in items], pa.large_string()), True, PUNCTUATION)
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words, self.first, self.least = words.hashes, words.first, least_words
        text, seeds, places = words.text_of_word(), [], []
        for number, mask in enumerate(MASKS):
            hashes = _seed(words.hashes, mask, number)
            inside = text[: len(hashes)] == text[mask[-1]:] if len(hashes) else np.empty(0, bool)
            seeds.append(hashes[inside])
            places.append(np.flatnonzero(inside))
        # Items too short for the masks are matched whole.
        self.short = sorted(set(words.counts[(words.counts > 0) & (words.counts < LONGEST)].tolist()))
        for size in self.short:
            at = words.first[:-1][words.counts == size]
            seeds.append(windows(words.hashes, size)[at] + np.uint64(size))
            places.append(at)
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], places[order]
        self.bits = max(16, int(len(seeds) * 16).bit_length())
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[(seeds & np.uint64((1 << self.bits) - 1)).astype(np.int64)] = True

    def _hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document word, benchmark word) pairs with equal seeds."""
        at = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, hashes[at], side=s) for s in ("left", "right"))
        count = high - low
        ahead = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.places[np.repeat(low, count) + ahead]

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Verified items of each text, by start."""
        words = hash_words(texts, True, PUNCTUATION)
        pairs = [self._hits(_seed(words.hashes, mask, n)) for n, mask in enumerate(MASKS)]
        pairs += [self._hits(windows(words.hashes, size) + np.uint64(size)) for size in self.short]
        here, there = (np.concatenate(p) for p in zip(*pairs))
        text = np.searchsorted(words.first, here, side="right") - 1
        item = np.searchsorted(self.first, there, side="right") - 1
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for t, k, shift in np.unique(np.stack([text, item, here - there]), axis=1).T.tolist():
            first, last = int(self.first[k]), int(self.first[k + 1])
            begin = max(first + shift, int(words.first[t]))
            end = min(last + shift, int(words.first[t + 1]))
            if end <= begin:
                continue
            equal = words.hashes[begin:end] == self.words[begin - shift: end - shift]
            score = np.append(0, np.cumsum(np.where(equal, 1, -REPLACED_COST)))
            gain = score - np.minimum.accumulate(score)
            stop = int(gain.argmax())
            start = int(score[: stop + 1].argmin())
            same = int(equal[start:stop].sum())
            if same >= min(self.least, -(-3 * (last - first) // 4)) and same > found[t].get(k, {"equal_words": 0})["equal_words"]:
                at = begin - int(words.first[t])
                found[t][k] = {"item_id": int(self.ids[k]), "start": at + start, "end": at + stop, "equal_words": same}
        return [sorted(f.values(), key=lambda h: (h["start"], h["item_id"])) for f in found]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about BLOCK_BYTES, so that what each task receives is bounded."""
    items = benchmark.where("item_id is not null and length(text) > 0").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for k in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()]


def find_benchmark_passages(frame: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS,
                            source: str = "text", name: str = "benchmark_hits") -> DataFrame:
    """``frame`` with the benchmark items found in each text: item_id, start and end (words), equal_words.

    Words are lower-cased runs of letters and digits.  An item counts when a
    run laid over it has at least ``least_words`` equal words (or three
    quarters of a shorter item) and no more than one replaced word for three
    equal ones.  Null or empty texts and items match nothing; with an empty
    benchmark every list is empty.  Of repeated item ids each text is matched.
    Every other column stays; one called ``name`` is replaced.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("equal_words", pa.int32())]))
    out = frame.withColumn(name, F.array().cast(HITS)) if name != source else frame
    for items in _item_blocks(benchmark):
        index = SeedIndex(items, least_words)
        found = with_column(out, source, "__hits", HITS, lambda texts, index=index: pa.array(index.find(texts), kind))
        out = found.withColumn(name, F.concat(name, "__hits")).drop("__hits")
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without any benchmark passage, with their columns unchanged."""
    found = find_benchmark_passages(documents, benchmark, least_words, name="__benchmark_hits")
    return found.where(F.size("__benchmark_hits") == 0).select(*(F.col(f"`{c}`") for c in documents.columns))
