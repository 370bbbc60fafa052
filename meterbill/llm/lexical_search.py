"""Rank documents for a set of query texts by the terms they share.

There is no index of the documents.  The queries' terms form an Aho-Corasick
automaton, each guarded by a separator on both sides so that only whole terms
match, and one pass over the texts counts all of them at once.  The automaton's
outputs lead to the queries that hold the term, so a document only meets the
queries it shares something with.

The queries go through in blocks whose terms have a bounded size, so neither
the automaton nor the driver ever holds more than one block.  Every task keeps
its best documents for each query, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.llm.shared_store import stored
from meterbill.llm.word_hashes import LOWER_CASE, PUNCTUATION, blocks

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 1 << 18  # terms of all queries of a block, with repeats between queries
MOST_SCORES = 1 << 22  # document-query scores that a task holds at once
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATED = np.where(PUNCTUATION, 0x20, LOWER_CASE).astype(np.uint8).tobytes()


def query_terms(queries: DataFrame, key: str = "item_id") -> DataFrame:
    """Each query's distinct terms; rows that share a key are one query."""
    terms = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(TERM), F.lit(0))
    return queries.select(F.col(key).alias("query"), F.explode(terms).alias("term")).distinct()


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ".encode().decode("latin-1"), number)  # one character for each byte
    automaton.make_automaton()
    return automaton


def count_terms(documents: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """doc_id, n_terms (all of a document's terms), and which of ``terms`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms)
        for batch in batches:
            for row, texts in blocks(batch.column(1), 1 << 20):
                lengths, ends, found, times = [], [0], [], []
                for text in texts:
                    plain = text.as_buffer().to_pybytes().translate(_SEPARATED)
                    lengths.append(len(plain.split()))
                    held = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} ")))
                    found += held.keys()
                    times += held.values()
                    ends.append(len(found))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), pa.array(lengths, pa.int64()),
                    *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part, pa.int32())) for part in (found, times)),
                ], names=["doc_id", "n_terms", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<int>")


class _Best:
    """The best documents of each query so far: highest score first, then lowest id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.enough = np.ones(queries)  # the score that a document needs to be among them
        self.query, self.doc, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self.enough)
        query, doc = np.append(self.query, query), np.append(self.doc, docs[row])
        score = np.append(self.score, scores[row, query[len(self.query):]])
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.most - 1
        self.enough[query[last]] = score[last]
        self.query, self.doc, self.score = (x[rank < self.most] for x in (query, doc, score))


def _best_of_block(counts: DataFrame, weights: np.ndarray, first: np.ndarray, holders: np.ndarray, queries: int,
                   documents: int, total: int, most: int) -> DataFrame:
    """Each task's best documents for the queries of a block; ``holders[first[t]:first[t + 1]]`` hold term t."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = _Best(queries, most), max(1, MOST_SCORES // queries)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                docs, lengths = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                held = np.diff(batch.column(2).offsets.to_numpy())
                term, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                row = np.repeat(np.arange(batch.num_rows), held)
                size = 10 + 90 * lengths * documents // total
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size[row]))
                spread = first[term + 1] - first[term]
                start = np.repeat(first[term] - (np.cumsum(spread) - spread), spread)
                query = holders[start + np.arange(len(start))]
                # Whole numbers below 2**53 add up exactly.
                scores = np.bincount(np.repeat(row, spread) * queries + query, np.repeat(gain, spread), batch.num_rows * queries)
                best.add(docs, scores.reshape(-1, queries))
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc), pa.array(best.score.astype(np.int64))], names=["number", "doc_id", "score"])

    return counts.mapInArrow(rank, "number long, doc_id long, score long")


def _search_block(documents: DataFrame, pairs: list, kind: str, most: int) -> DataFrame:
    """The best documents of every task for one block of queries, whose keys have type ``kind``."""
    terms, queries = tuple(sorted({p.term for p in pairs})), list({p.query: None for p in pairs})
    number_of_term, number = {t: k for k, t in enumerate(terms)}, {q: k for k, q in enumerate(queries)}
    held = np.array(sorted((number_of_term[p.term], number[p.query]) for p in pairs))
    first = np.searchsorted(held[:, 0], np.arange(len(terms) + 1))
    counts = stored(count_terms(documents, terms), "term-counts")
    n, total = counts.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    frequency = np.zeros(len(terms), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequency.tolist()])
    best = _best_of_block(counts, weights, first, held[:, 1], len(queries), n, total or 1, most)
    names = documents.sparkSession.createDataFrame(list(enumerate(queries)), f"number long, query {kind}")
    return best.join(names, "number").select("query", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, most: int = 10, key: str = "item_id") -> DataFrame:
    """The ``most`` highest-scoring documents of every query: its key, rank, doc_id and score.

    A document's score adds up, for each term it shares with the query, the
    term's rarity times a share that grows with its occurrences and shrinks
    with the document's length; see ``_best_of_block``.  Equal scores rank by
    doc_id.  Terms are runs of ASCII letters and digits and of all other
    characters beyond ASCII, with A-Z in lower case.  A query without terms, or
    that shares none with any document, has no rows; null texts have no terms.
    Further columns are not used.
    """
    terms = stored(query_terms(queries, key), "query-terms")
    kind = terms.schema["query"].dataType.simpleString()
    parts = max(1, -(-terms.count() // BLOCK_TERMS))
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(parts)))
    found = [stored(_search_block(documents, pairs, kind, most), "best-documents") for block in range(parts)
             if (pairs := dealt.where(F.col("block") == block).select("query", "term").collect())]
    if not found:
        return documents.sparkSession.createDataFrame([], f"{key} {kind}, rank int, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= most).select(F.col("query").alias(key), "rank", "doc_id", "score")
