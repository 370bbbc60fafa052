"""Link similar texts and group them, given hashes that similar texts share.

What both near-duplicate searches have in common.  Documents with equal shingle
sets collapse to one row first.  Documents that share a hash form a cluster,
found by linking each bucket to its smallest id, so no bucket ever emits its
pairs.  A cluster's texts meet in one task and only links leave it.

A large cluster is dealt into parts that share a few documents, which joins a
group of copies in work that grows with its size.  What is still apart then
meets by outlines, a few hundred bytes a document; only the texts of documents
whose outlines leave a link possible are compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.llm.components import connected_components
from meterbill.llm.shared_store import stored
from meterbill.llm.word_hashes import blocks, hash_words, mix, spans, windows

PART_DOCUMENTS = 1024
PART_SHINGLES = 1 << 20
PART_OUTLINES = 1 << 14
HUBS = 32  # documents that all parts of a large cluster share
LANES = 64
OUTLINE = 512
FILTER_WORDS = 1 << 20
HASH_BITS = np.uint64(56)
TASK = ["cluster", "one", "two"]


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 56-bit shingle hashes of at most 256 texts, sorted within each, and the first index of each text."""
    words = hash_words(texts, fold_case=True)
    hashes = windows(words.hashes, shingle)
    text = words.text_of_word()
    whole = text[: len(hashes)] == text[shingle - 1:] if len(hashes) else np.empty(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    keys = np.concatenate([
        (text[: len(hashes)][whole].astype(np.uint64) << HASH_BITS) | (hashes[whole] >> np.uint64(8)),
        (short.astype(np.uint64) << HASH_BITS)
        | (spans(words.hashes, words.first[short], words.counts[short]) >> np.uint64(8)),
    ])
    keys.sort()
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    first = np.searchsorted(keys, np.arange(len(texts)).astype(np.uint64) << HASH_BITS)
    return keys & np.uint64((1 << 56) - 1), np.append(first, len(keys))


def outlines(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One byte for each of OUTLINE equal ranges of hashes: 0, or a sign of the set's lowest hash there."""
    out = np.zeros((len(first) - 1, OUTLINE), np.uint8)
    text, place = np.repeat(np.arange(len(first) - 1), np.diff(first)), (sets >> (HASH_BITS - np.uint64(9))).astype(np.int64)
    key = text * OUTLINE + place
    lowest = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    out.reshape(-1)[key[lowest]] = mix(sets[lowest]) % np.uint64(255) + np.uint64(1)
    return out


def may_be_similar(one: np.ndarray, size: int, many: np.ndarray, sizes: np.ndarray, similarity: int) -> np.ndarray:
    """Which of ``many`` outlines leave a similarity possible.

    The ranges that either set fills are a sample of their union without
    repeats.  Similar sets agree on fewer than asked for here about three
    times in a million.
    """
    share = similarity / 100
    filled = ((one != 0) | (many != 0)).sum(axis=1)
    agree = ((one == many) & (one != 0)).sum(axis=1)
    left = 1 - np.minimum(1, filled * (1 + share) / (size + sizes))
    return agree >= share * filled - 4.5 * np.sqrt(share * (1 - share) * filled * left) - 1


def text_parts(texts: pa.Array, most: int = 256) -> Iterator[tuple[int, pa.Array]]:
    for at in range(0, len(texts), most):
        yield at, texts.slice(at, most)


def sign_documents(documents: DataFrame, shingle: int,
                   hashes_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """doc_id, n_shingles, two fingerprints of the whole set, its outline, and the hashes by which similar sets meet.

    ``hashes_of`` takes the sets of some texts and the first index of each, and
    returns their hashes in the same form.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                for at, texts in text_parts(block):
                    sets, first = shingle_sets(texts, shingle)
                    hashes, start = hashes_of(sets, first)
                    sums = [np.append(np.uint64(0), np.cumsum(part)) for part in (mix(sets), mix(sets ^ np.uint64(0x5DEECE66D)))]
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(row + at, len(texts)), pa.array(np.diff(first).astype(np.int64)),
                        *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                        pa.array([r.tobytes() for r in outlines(sets, first)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(hashes.view(np.int64))),
                    ], names=["doc_id", "n_shingles", "set_a", "set_b", "outline", "hashes"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, outline binary, hashes array<long>")


class Group:
    """Documents that meet in one task, and the links found among them.

    If they are of several sides, only documents of different sides are
    compared; those of side JOINED are known to be linked with each other.
    """

    JOINED = 2

    def __init__(self, similarity: int):
        self.similarity = similarity
        self.ids: list[int] = []
        self.sides: list[int] = []
        self.sets: list[np.ndarray] = []
        self.outlines: list[np.ndarray] = []

    def add(self, doc_id: int, side: int, shingles: np.ndarray, outline: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.sides.append(side)
        self.sets.append(shingles)
        self.outlines.append(outline)

    def parts(self) -> np.ndarray:
        """A number for each document, equal for those known to be linked."""
        return np.where(np.array(self.sides) == self.JOINED, len(self.ids), np.arange(len(self.ids)))

    def required(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Shingles that similar sets share, given the sum of their sizes."""
        return -(-self.similarity * sizes // (100 + self.similarity))

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that join what no earlier link of this group has joined."""
        raise NotImplementedError


def _compare(shingle: int, new_group: Callable[[], Group]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by task; one task's group is held at a time."""
        held, group = None, new_group()
        for batch in batches:
            links: list[tuple[int, int]] = []
            ids, cluster, one, two, side = (batch.column(k).to_pylist() for k in range(5))
            for row, block in blocks(batch.column(5)):
                for at, texts in text_parts(block):
                    sets, first = shingle_sets(texts, shingle)
                    drawn = outlines(sets, first)
                    for i in range(len(texts)):
                        k = row + at + i
                        if held != (key := (cluster[k], one[k], two[k])):
                            links += group.links()
                            held, group = key, new_group()
                        group.add(ids[k], side[k], sets[first[i]: first[i + 1]].copy(), drawn[i])
            yield _links_batch(links)
        yield _links_batch(list(group.links()))
    return compare


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["doc_id", "other"])


def _possible(similarity: int):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of each task's documents whose outlines leave a link to another piece possible."""
        held, rows = None, []
        for batch in batches:
            found: list[np.ndarray] = []
            for row in zip(*(batch.column(k).to_pylist() for k in range(8))):
                if held != row[1:4]:
                    found += _with_partner(rows, similarity)
                    held, rows = row[1:4], []
                rows.append(row)
            yield _ids_batch(found)
        yield _ids_batch(_with_partner(rows, similarity))
    return possible


def _ids_batch(found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *found]))], names=["doc_id"])


def _with_partner(rows: list[tuple], similarity: int) -> list[np.ndarray]:
    if len(rows) < 2:
        return []
    ids, sides, pieces, sizes = (np.array([r[k] for r in rows]) for k in (0, 4, 5, 6))
    drawn = np.frombuffer(b"".join(r[7] for r in rows), np.uint8).reshape(len(rows), OUTLINE)
    across, marked = sides.min() < sides.max(), np.zeros(len(rows), bool)
    for k in np.flatnonzero(sides != Group.JOINED).tolist():
        able = np.flatnonzero((pieces != pieces[k]) & ((sides != sides[k]) | (not across)))
        near = able[may_be_similar(drawn[k], sizes[k], drawn[able], sizes[able], similarity)]
        marked[near] = True
        marked[k] |= len(near) > 0
    return [ids[marked]]


def only_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id is not in ``ids``, before anything is shuffled.

    Ids are marked in a table of at most FILTER_WORDS words of 64 bits, which
    every task gets.  Beyond some ten million ids it lets more rows pass, never
    fewer, so an exact join has to follow.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * FILTER_WORDS))
    word, bit = F.shiftright(place, 6).alias("__word"), place.bitwiseAND(F.lit(63)).cast("int")
    marks = ids.select(word, F.expr("1L").alias("__one"), bit.alias("__bit")).groupBy("__word").agg(
        F.bit_or(F.expr("shiftleft(__one, __bit)")).alias("__bits"))
    marked = rows.withColumn("__word", word).withColumn("__bit", bit).join(F.broadcast(marks), "__word")
    return marked.where(F.expr("getbit(__bits, __bit) = 1")).select(*(F.col(f"`{c}`") for c in rows.columns))


def _parts_of(rows: Column, most: int, shingles: int) -> Column:
    """Into how many parts the rows of a group for which ``rows`` holds have to be dealt."""
    return F.greatest(F.ceil(F.sum(F.when(rows, F.col("n_shingles"))) / shingles),
                      F.ceil(F.count(F.when(rows, 1)) / most), F.lit(0)).cast("int")


def _join_clusters(rows: DataFrame, clusters: DataFrame, how: str) -> DataFrame:
    """Join documents with one row per cluster; a cluster's documents spread over LANES keys, so none fills a task."""
    lanes = clusters.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    return rows.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int")).join(
        lanes, ["cluster", "lane"], how).drop("lane")


def _dealt_to(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col(parts)).cast("int")


def _in_tasks(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TASK).sortWithinPartitions(*TASK)


def _pieces(large: DataFrame, links: DataFrame) -> DataFrame:
    """The documents of large clusters that are still in several pieces, and whether each is in its cluster's largest."""
    joined = connected_components(links.join(large.select("doc_id"), "doc_id", "left_semi"))
    pieces = stored(large.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", "cluster", "outline", F.coalesce("component", "doc_id").alias("piece")), "cluster-pieces")
    cores = pieces.groupBy("cluster", "piece").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "piece"))["piece"].alias("core"), F.count("*").alias("pieces")).where("pieces > 1")
    return stored(_join_clusters(pieces, cores, "inner").select(
        "doc_id", "n_shingles", "cluster", "outline", "piece", (F.col("piece") == F.col("core")).alias("in_core")), "clusters-apart")


def _tasks_across(apart: DataFrame, most: int, shingles: int) -> DataFrame:
    """Tasks in which the documents outside a cluster's largest piece meet that piece and each other."""
    dealt = _join_clusters(apart, apart.groupBy("cluster").agg(
        _parts_of(F.col("in_core"), most, shingles).alias("core_parts"),
        _parts_of(~F.col("in_core"), most, shingles).alias("rest_parts")), "inner")
    kept = [F.col(c) for c in apart.columns if c != "in_core"]

    def to_each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    core = dealt.where("in_core and rest_parts > 0").select(
        *kept, _dealt_to("core_parts").alias("one"), to_each("rest_parts").alias("two"), F.lit(Group.JOINED).alias("side"))
    rest = dealt.where("not in_core").withColumn("own", _dealt_to("rest_parts"))
    with_core = rest.where("core_parts > 0").select(
        *kept, to_each("core_parts").alias("one"), F.col("own").alias("two"), F.lit(0).alias("side"))
    with_rest = rest.withColumn("with", to_each("rest_parts")).select(
        *kept, (-1 - F.least("own", "with")).alias("one"), F.greatest("own", "with").alias("two"),
        (F.col("own") > F.col("with")).cast("int").alias("side"))
    return core.unionByName(with_core).unionByName(with_rest)


def verified_links(documents: DataFrame, clusters: DataFrame, shingle: int, similarity: int,
                   new_group: Callable[[], Group]) -> DataFrame:
    """Links that connect the similar documents of each cluster, confirmed on full shingle sets.

    ``clusters`` has doc_id, n_shingles, outline and cluster.  Memory is
    bounded by the size of a part, no similar documents stay apart, and no pair
    of documents ever becomes a row unless it is a link.
    """
    def meet(tasks: DataFrame) -> DataFrame:
        tasks = stored(tasks.select("doc_id", *TASK, "side"), "comparisons")
        texts = only_ids(documents.select(F.col("doc_id").cast("long"), "text"), tasks).join(tasks.hint("merge"), "doc_id")
        return stored(_in_tasks(texts.select("doc_id", *TASK, "side", "text")).mapInArrow(
            _compare(shingle, new_group), "doc_id long, other long"), "links-found")

    sizes = clusters.groupBy("cluster").agg(
        F.count("*").alias("n"), _parts_of(F.lit(True), PART_DOCUMENTS, PART_SHINGLES).alias("parts")).where("parts > 1")
    dealt = stored(_join_clusters(clusters, sizes, "left").withColumn("parts", F.coalesce("parts", F.lit(1))), "cluster-parts")
    own = dealt.select("doc_id", "cluster", _dealt_to("parts").alias("one"), F.lit(0).alias("two"), F.lit(0).alias("side"))
    large = dealt.where("parts > 1")
    shared = (F.col("doc_id") == F.col("cluster")) | (
        F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("n")) < F.least(F.lit(HUBS), F.col("n") / F.col("parts") / 8))
    hubs = large.where(shared).withColumn("one", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where(
        F.col("one") != _dealt_to("parts")).select("doc_id", "cluster", "one", F.lit(0).alias("two"), F.lit(0).alias("side"))
    within = meet(own.unionByName(hubs))
    if large.isEmpty():
        return within
    apart = _pieces(large, within)
    drawn = _in_tasks(_tasks_across(apart, PART_OUTLINES, PART_OUTLINES * PART_SHINGLES).select(
        "doc_id", *TASK, "side", "piece", "n_shingles", "outline"))
    possible = stored(drawn.mapInArrow(_possible(similarity), "doc_id long").distinct(), "links-possible")
    return within.unionByName(meet(_tasks_across(apart.join(possible, "doc_id", "left_semi"), PART_DOCUMENTS, PART_SHINGLES)))


def group_similar(documents: DataFrame, signed: DataFrame, shingle: int, similarity: int,
                  new_group: Callable[[], Group]) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable over links, for every row of ``signed``."""
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    copies = stored(filled.select("doc_id", "n_shingles", "set_a", "set_b").join(
        sets.where("last_doc > first_doc"), ["n_shingles", "set_a", "set_b"]).where("doc_id > first_doc").select(
        "doc_id", "first_doc"), "set-copies")
    distinct = filled.join(copies, "doc_id", "left_anti")

    members = stored(distinct.select("doc_id", F.explode("hashes").alias("hash")), "shared-hashes")
    shared = members.groupBy("hash").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last")).where("last > other")
    meeting = members.join(shared, "hash").where("doc_id > other").select("doc_id", "other").distinct()
    clusters = connected_components(meeting)
    roots = clusters.select(F.col("component").alias("node"), "component").distinct()
    placed = distinct.join(clusters.unionByName(roots), F.col("doc_id") == F.col("node")).select(
        "doc_id", "n_shingles", "outline", F.col("component").alias("cluster"))
    links = verified_links(documents, placed, shingle, similarity, new_group)
    joined = connected_components(links.unionByName(copies.select("doc_id", F.col("first_doc").alias("other"))))
    return signed.join(joined, signed.doc_id == joined.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
