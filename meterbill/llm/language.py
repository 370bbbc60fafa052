"""Label the languages inside each text.

Script ranges narrow the candidates of each word to the languages that are
written in its script.  Letter trigrams learned from labelled documents score
the word for each candidate, and a Viterbi pass with a penalty for every switch
turns the scores of a text into spans of one language.  A text's language is
the one whose spans hold most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.llm.arrow_columns import with_column
from meterbill.llm.word_hashes import LOWER_CASE, blocks, hash_words

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 4000
SWITCH_PENALTY = 12.0
_BUCKETS = 1 << 16
_WORD_FLOOR = -8.0  # no single word outweighs more than a few others
_BLOCK_BYTES = 1 << 20
RESULT = "struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"

# First UTF-8 bytes of each script's letters.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "greek": [0xCE, 0xCF], "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3], "armenian": [0xD4, 0xD5], "hebrew": [0xD6, 0xD7],
    "arabic": [0xD8, 0xD9, 0xDA, 0xDB], "indic": [0xE0], "other": [0xE1], "kana": [0xE3],
    "han": [0xE4, 0xE5, 0xE6, 0xE7, 0xE8, 0xE9], "hangul": [0xEA, 0xEB, 0xEC, 0xED],
}
_SCRIPT_OF = np.zeros(256, np.uint16)
for _n, _lead in enumerate(SCRIPTS.values()):
    _SCRIPT_OF[_lead] = 1 << _n
_TEXT_BYTE = np.where((_SCRIPT_OF > 0) | (np.arange(256) >= 0x80), LOWER_CASE, 0x20).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram bucket x language: log probability
    scripts: np.ndarray  # script x language: whether the language uses it


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the bytes before, at and after each place; what is no letter counts as a space."""
    codes = np.full(len(data) + 2, 0x20, np.int64)
    codes[1:-1] = _TEXT_BYTE[data]
    return ((codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> 13) & (_BUCKETS - 1)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the non-null text and lang of labelled documents.

    Reads a sample of about ``per_language`` documents of each language, chosen
    by a hash of the text; fewer are all read.  Only sums over trigrams reach
    the driver: at most 65,536 for each language.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = sorted((r.lang, r["count"]) for r in known.groupBy("lang").count().collect())
    languages = [lang for lang, _ in counts]
    number = {lang: n for n, lang in enumerate(languages)}
    tally = np.ones((_BUCKETS, max(1, len(languages)))) * 0.05
    scripts = np.zeros((len(SCRIPTS), max(1, len(languages))))
    if languages:
        share = F.create_map(*(x for lang, n in counts for x in (F.lit(lang), F.lit(per_language / n))))
        sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(languages), _BUCKETS + len(SCRIPTS)), np.int64)
            for batch in batches:
                langs = [number[x] for x in batch.column(1).to_pylist()]
                for row, texts in blocks(batch.column(0), 1):
                    data = hash_words(texts).data
                    sums[langs[row], :_BUCKETS] += np.bincount(_trigrams(data)[_TEXT_BYTE[data] != 0x20], minlength=_BUCKETS)
                    lead = np.bincount(data, minlength=256)
                    sums[langs[row], _BUCKETS:] += [int(lead[_SCRIPT_OF == 1 << n].sum()) for n in range(len(SCRIPTS))]
            lang, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(place), pa.array(sums[lang, place])],
                                             names=["lang", "place", "n"])

        for lang, place, n in sample.mapInArrow(count, "lang long, place long, n long").groupBy("lang", "place").agg(
                F.sum("n")).toPandas().itertuples(index=False):
            (tally if place < _BUCKETS else scripts)[place % _BUCKETS, lang] += n
    return LanguageModel(languages, np.log(tally / tally.sum(axis=0)).astype(np.float32),
                         scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0)))


def _word_scores(model: LanguageModel, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log odds of each word's languages against its best one, letters of each word)."""
    letter = _TEXT_BYTE[data] != 0x20
    edges = np.stack([begin, end], axis=1).ravel()
    letters = np.add.reduceat(np.append(letter, False).astype(np.int32), edges)[::2]
    bucket = _trigrams(data)
    out = np.empty((len(begin), len(model.languages)), np.float32)
    for n in range(len(model.languages)):
        out[:, n] = np.add.reduceat(np.append(np.where(letter, model.scores[bucket, n], np.float32(0)), np.float32(0)), edges)[::2]
    used = np.bitwise_or.reduceat(np.append(_SCRIPT_OF[data], np.uint16(0)), edges)[::2]
    for number in np.unique(used):
        shares = model.scripts[[n for n in range(len(SCRIPTS)) if number >> n & 1]].any(axis=0)
        if shares.any() and not shares.all():
            out[np.ix_(used == number, ~shares)] = -np.inf
    out -= out.max(axis=1, keepdims=True)
    return np.where(letters[:, None] > 0, np.maximum(out, _WORD_FLOOR), np.float32(0)), letters


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of each word of every text, all texts advancing together."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, longest = first[:-1][order], int(counts.max(initial=0))
    active = np.searchsorted(-counts[order], -np.arange(longest), side="left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    jumped = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    for t in range(longest):
        n = active[t]
        at, now = begin[:n] + t, value[:n]
        if t:
            best = now.argmax(axis=1)
            top = now[np.arange(n), best][:, None] - penalty
            source[at] = best
            jumped[at] = now < top
            np.maximum(now, top, out=now)
        now += scores[at]
    label = np.zeros(len(scores), np.int64)
    current = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at, now = begin[:n] + t, current[:n]
        label[at] = now
        current[:n] = np.where(jumped[at, now], source[at], now)
    return label


def _label(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    scores, letters = _word_scores(model, words.data, words.begin, words.end) if len(words.begin) else (
        np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int32))
    label = viterbi(scores, words.first, penalty)
    text = words.text_of_word()
    weight = np.zeros((len(texts), len(model.languages)))
    np.add.at(weight, (text, label), letters)
    new = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (text[1:] != text[:-1]))) if len(label) else np.empty(0, np.int64)
    stop = np.append(new[1:], len(label)).astype(np.int64)[: len(new)]
    names = pa.array(model.languages, pa.string())
    total = weight.sum(axis=1)
    # Signs and digits of other scripts share first bytes with letters, so texts without a to z are looked at again.
    lower = words.data | 0x20
    plain = np.add.reduceat(np.append((lower >= 97) & (lower <= 122), False).astype(np.int64),
                            np.minimum(words.begin, len(words.data))) if len(words.begin) else np.empty(0, np.int64)
    sure = np.bincount(text, weights=plain, minlength=len(texts)) > 0
    blank = np.array([t == 0 or not s and not any(map(str.isalpha, texts[i].as_py()))
                      for i, (t, s) in enumerate(zip(total.tolist(), sure.tolist()))], bool)
    best = weight.argmax(axis=1)
    spans = pa.StructArray.from_arrays(
        [names.take(pa.array(label[new])), *(pa.array((x - words.first[text[new]]).astype(np.int32)) for x in (new, stop))],
        names=["lang", "start", "end"])
    return pa.StructArray.from_arrays([
        pa.array([UNDETERMINED if b else model.languages[k] for b, k in zip(blank.tolist(), best.tolist())], pa.string()),
        pa.array(np.where(blank, 0.0, weight.max(axis=1) / np.maximum(total, 1))),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(new, words.first).astype(np.int32)), spans),
    ], names=["lang", "score", "spans"])


def label_languages(frame: DataFrame, model: LanguageModel, source: str = "text", name: str = "language",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``frame`` with a struct: lang, score (share of the letters in its spans) and spans (lang, start, end in words).

    A text that is null or has no letter is ``und`` with score 0; so is every
    text when nothing was learned.  Words without letters take the language
    around them.  Every other column stays; one called ``name`` is replaced.
    """
    if not model.languages:
        return frame.withColumn(name, F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                                               F.array().cast("array<struct<lang:string,start:int,end:int>>").alias("spans")))
    return with_column(frame, source, name, RESULT, lambda texts: _label(model, penalty, texts), most=_BLOCK_BYTES)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of the id, that training leaves out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
