"""Near-duplicate documents: SuperMinHash signatures, banding, verified links, components.

A document's set holds its distinct five-word shingles.  SuperMinHash gives each
shingle correlated ranks, one permutation of the signature's slots per shingle,
which estimates similarity with less variance than independent ranks and lets a
document stop as soon as every slot is filled at the current level.  Bands of
the signature propose what to compare; a link needs the full sets to be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.shared_store import stored
from meterbill.llm.similar_groups import Group, group_similar, may_be_similar, sign_documents
from meterbill.llm.word_hashes import mix

SHINGLE = 5
SLOTS = 128
BANDS = 32
_LEVEL = np.uint32(24)


def signatures(sets: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each set: level in the high byte, random rank below it."""
    counts = np.diff(first)
    out = np.full((len(counts), slots), np.iinfo(np.uint32).max, np.uint32)
    flat = out.reshape(-1)
    text, state = np.repeat(np.arange(len(counts)), counts), mix(sets + np.uint64(1))
    order = None  # each remaining shingle's permutation, kept from the third level on
    drawn: list[np.ndarray] = []
    for level in range(slots):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        rank = (state >> np.uint64(40)).astype(np.uint32) | (np.uint32(level) << _LEVEL)
        pick = level + ((state & np.uint64(0xFFFFFFFF)) % np.uint64(slots - level)).astype(np.int64)
        if level == 0:
            slot = pick
        elif level == 1:
            slot = np.where(pick == drawn[0], 0, pick)
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(text), 1))
                rows = np.arange(len(text))
                for done, earlier in enumerate(drawn):
                    order[rows, earlier], order[rows, done] = order[rows, done], order[rows, earlier].copy()
            rows = np.arange(len(text))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, level]
        if level < 2:
            drawn.append(pick)
        np.minimum.at(flat, text * slots + slot, rank)
        open_texts = out.max(axis=1) >= np.uint64(level + 1) << np.uint64(24)
        stay = open_texts[text]
        if not stay.any():
            break
        if not stay.all():
            text, state, drawn = text[stay], state[stay], [d[stay] for d in drawn]
            order = order[stay] if order is not None else None
    return out


def band_hashes(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each signature's bands."""
    slots = signatures(sets, first).reshape(len(first) - 1, BANDS, -1)
    folded = np.zeros(slots.shape[:2], np.uint64) + mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for k in range(slots.shape[2]):
        folded = mix(folded + slots[:, :, k])
    return folded.reshape(-1), np.arange(len(first)) * BANDS


class OutlineSearch(Group):
    """Compares each document with those before it whose outline is near, nearest first."""

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        if len(a) > len(b):
            a, b = b, a
        common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        return common >= self.required(len(a) + len(b))

    def links(self) -> Iterator[tuple[int, int]]:
        if len(self.ids) < 2:
            return
        drawn, sides, part = np.stack(self.outlines), np.array(self.sides), self.parts()
        sizes = np.array([len(s) for s in self.sets])
        across = sides.min() < sides.max()
        for k in range(1, len(self.ids)):
            able = np.flatnonzero((part[:k] != part[k]) & ((sides[:k] != sides[k]) | (not across)))
            able = able[may_be_similar(drawn[k], sizes[k], drawn[able], sizes[able], self.similarity)]
            nearest = np.argsort(-(drawn[able] == drawn[k]).sum(axis=1), kind="stable")
            for other in able[nearest].tolist():
                if part[other] != part[k] and self._similar(self.sets[other], self.sets[k]):
                    part[part == part[k]] = part[other]
                    yield self.ids[k], self.ids[other]


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, similarity: int = 75) -> DataFrame:
    """Group documents linked by a similarity of ``similarity`` percent or more.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether the document is that one) for every row.  Words
    are lower-cased (A-Z) runs between ASCII white space; a text with fewer
    words than a shingle counts as one shingle, and a null, empty or blank text
    has none and links with nothing.  Of equal texts the smallest id is kept.
    A row without doc_id is kept with a null component.  Other columns are not
    used.
    """
    signed = stored(sign_documents(documents, shingle, band_hashes), "signatures")
    grouped = group_similar(documents, signed, shingle, similarity, lambda: OutlineSearch(similarity))
    return grouped.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
