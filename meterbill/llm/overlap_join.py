"""Join documents whose shingle sets overlap almost wholly, by T-occurrence search.

Two sets are similar enough if they share a certain number of shingles, T.  The
documents of a group are searched through inverted lists, one for each shingle.
DivideSkip splits the lists that a document asks for: the short ones are merged,
which counts how often each other document occurs; the few documents that can
still reach T are then looked up in the long ones by binary search.  Shingles
that everything in a group has therefore cost next to nothing.

Which lists have to lie in one task follows from T as well.  Sets with few
differences are equal in at least one of somewhat more ranges of hashes, so
documents meet if such a part of their sets is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from meterbill.llm.shared_store import stored
from meterbill.llm.similar_groups import Group, group_similar, sign_documents
from meterbill.llm.word_hashes import mix

SHINGLE = 3
SIMILARITY = 90
CLASS_GROWTH = 1.25  # set sizes of a class differ by at most this factor
MOST_RANGES = 32
SKIP_WEIGHT = 0.05  # how many lists to skip: more if the weight is less


def _classes(similarity: int, largest: int) -> np.ndarray:
    """Least set size of each class; similar sets are of the same class or of neighbours."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] * 100 // similarity + 1, int(bounds[-1] * CLASS_GROWTH)))
    return np.array(bounds)


def equal_part_hashes(similarity: int):
    """Hashes of parts of each set such that similar sets share one, for ``sign_documents``.

    A set is cut into one range more than it can have differences.  Where there
    are many ranges, MOST_RANGES of them do: each is untouched with a chance of
    more than a third, so all fail once in two million.  Small sets, whose only
    untouched range may be empty, are cut in several ways.
    """
    def parts(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(first)
        text = np.repeat(np.arange(len(sizes)), sizes)
        bounds = _classes(similarity, int(sizes.max(initial=1)))
        own = np.searchsorted(bounds, sizes, side="right") - 1
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for lower in (0, 1):  # as the smaller set of a pair, and as the larger one of a pair across classes
            kind = own - lower
            most = bounds[np.maximum(kind, 0) + 1] - 1
            ranges = most * (100 - similarity) // similarity + 1
            ways = np.where(ranges <= 5, 4, np.where(ranges <= 24, 2, 1))
            takes_part = (sizes > 0) & (kind >= 0) & (sizes * similarity <= 100 * most)
            for way in range(4):
                used = takes_part & (ways > way)
                chosen = used[text]
                spread, of = mix(sets[chosen] + np.uint64(7 * way + 1)), text[chosen]
                place = ((spread >> np.uint64(32)) * ranges[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                inside = place < MOST_RANGES
                sums = np.zeros(len(sizes) * MOST_RANGES, np.uint64)
                np.add.at(sums, of[inside] * MOST_RANGES + place[inside], mix(spread[inside]))
                filled = np.flatnonzero(sums)
                owner = filled // MOST_RANGES
                label = (kind[owner] * 4 + way) * MOST_RANGES + filled % MOST_RANGES
                found.append(mix(sums[filled] + mix(label.astype(np.uint64) + np.uint64(1))))
                owners.append(owner)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))
    return parts


class ListSearch(Group):
    """Searches the inverted lists of a group's shingles for each of its documents."""

    def links(self) -> Iterator[tuple[int, int]]:
        if len(self.ids) < 2:
            return
        order = sorted(range(len(self.ids)), key=lambda k: len(self.sets[k]))  # so each only asks for smaller sets
        sets, ids = [self.sets[k] for k in order], [self.ids[k] for k in order]
        sides, part = np.array(self.sides)[order], self.parts()[order]
        across, sizes = sides.min() < sides.max(), np.array([len(s) for s in sets])
        shingles, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        by_shingle = np.argsort(shingles, kind="stable")  # one list after another, each in order of documents
        listed = doc[by_shingle]
        starts = np.append(True, np.diff(shingles[by_shingle]) != 0)
        head = np.maximum.accumulate(np.where(starts, np.arange(len(listed)), 0))
        place = np.empty(len(listed), np.int64)
        place[by_shingle] = np.arange(len(listed))
        ends = np.cumsum(sizes)
        for k in range(1, len(sets)):
            own = place[ends[k] - sizes[k]: ends[k]]
            first, length = head[own], own - head[own]  # the lists' documents before this one
            smallest = np.searchsorted(sizes, -(-self.similarity * sizes[k] // 100))
            least = self.required(sizes[k] + sizes[min(smallest, k)])
            if smallest >= k or np.count_nonzero(length) < least:
                continue
            by_length = np.argsort(length, kind="stable")
            skipped = min(least - 1, int(least / (SKIP_WEIGHT * np.log2(length.max() + 1) + 1)))
            short, long = by_length[: len(own) - skipped], by_length[len(own) - skipped:]
            at = np.repeat(first[short] - np.cumsum(length[short]) + length[short], length[short])
            times = np.bincount(listed[at + np.arange(len(at))], minlength=k)
            able = np.flatnonzero(times >= np.maximum(1, self.required(sizes[k] + sizes[:k]) - skipped))
            able = able[(able >= smallest) & (part[able] != part[k]) & ((sides[able] != sides[k]) | (not across))]
            wanted = np.sort(sets[k][long])
            for other in able[np.argsort(-times[able], kind="stable")].tolist():
                if part[other] == part[k]:
                    continue
                held = sets[other]
                found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
                if times[other] + np.count_nonzero(found) >= self.required(sizes[k] + sizes[other]):
                    part[part == part[k]] = part[other]
                    yield ids[k], ids[other]


def overlap_groups(documents: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose sets of ``shingle`` words have a Jaccard similarity of ``similarity`` percent or more.

    Returns doc_id, n_shingles and component_id, the smallest id reachable over
    such pairs, for every row.  Words are lower-cased (A-Z) runs between ASCII
    white space; a text with fewer words than a shingle counts as one shingle,
    and a null, empty or blank text has none and is in no pair.  A row without
    doc_id has a null component.  Other columns are not used.
    """
    signed = stored(sign_documents(documents, shingle, equal_part_hashes(similarity)), "signatures")
    return group_similar(documents, signed, shingle, similarity, lambda: ListSearch(similarity))
