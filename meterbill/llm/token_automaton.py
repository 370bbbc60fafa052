"""BPE encoding and decoding with a tokenization automaton.

Each merge (left, right) is a gadget on an automaton whose arcs are tokens: a
path may no longer take ``right`` after ``left``, and may take the new token
wherever it could take ``left``.  Applied in rank order, the gadgets give a
deterministic automaton that accepts exactly the token sequences BPE produces.
Its states are the last token taken.  The whole table would hold the square of
the vocabulary, so an arc's gadgets are resolved when a word first asks for it
and the answer stays in the transition table.

A word is encoded by walking its prefixes: each prefix has one accepted path,
and its last arc is found in the table.  Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meterbill.llm.arrow_columns import list_blocks, with_column, with_columns

CACHE_BYTES = 48 << 20  # for the texts' runs and, again, for their words
MOST_ARCS = 200_000
_ENTRY_BYTES = 250  # what a cache holds for an entry besides its text
_END = "\0"
_SPLIT_BY_PYTHON_ONLY = "\x1c\x1d\x1e\x1f"  # str.split() splits here, the vocabulary's pattern does not


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {b: chr(b) for b in visible}
    for b in range(256):
        names.setdefault(b, chr(0x100 + len(names) - len(visible)))
    return [names[b] for b in range(256)]


class TokenAutomaton:
    """Deterministic automaton over the tokens of one vocabulary with ranked merges."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.word_end = word_end
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            token = ids[a + b]
            self.rank[token], self.parts[token], self.merged[ids[a], ids[b]] = rank, (ids[a], ids[b]), rank
        self.arcs: dict[int, bool] = {}
        # Tokens that BPE never leaves whole have no arc.
        sound = {t for t in ids.values() if t not in self.parts}
        for token in self.parts:
            a, b = self.parts[token]
            if a in sound and b in sound and self._open(a, b, self.rank[token]):
                sound.add(token)
        # Every suffix of a token, with the token's id if it is one itself; word ends are one character here.
        self.suffixes: dict[str, int] = {}
        for name, token in ids.items():
            if token in sound:
                name = self._short(name)
                for k in range(1, len(name)):
                    self.suffixes.setdefault(name[k:], -1)
                self.suffixes[name] = token
        self.symbols = {name for name, token in self.suffixes.items() if len(name) == 1 and token >= 0}
        self.word, self.last, self.start = "", [0], [0]

    def _short(self, name: str) -> str:
        return name[: -len(self.word_end)] + _END if self.word_end and name.endswith(self.word_end) else name

    def _open(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether b may follow a once the merges ranked lower than ``before`` are applied."""
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            made_a, made_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                before, a = made_a, self.parts[a][1]
            else:  # merges of one rank go from left to right, so the pair across the boundary came first
                before, b = made_b + 1, self.parts[b][0]

    def _walk(self, word: str, known: int) -> None:
        """Extend the accepted paths of word[:known] to every longer prefix."""
        suffixes, arcs, last, start = self.suffixes, self.arcs, self.last, self.start
        del last[known + 1:], start[known + 1:]
        inner = len(word) - 1 if self.word_end else len(word) + 1
        for end in range(known + 1, len(word) + 1):
            last.append(-1)
            start.append(end - 1)
            if end == inner:  # the last character only occurs together with the word's end
                continue
            for begin in range(end - 1, -1, -1):
                token = suffixes.get(word[begin:end])
                if token is None:
                    break
                if token < 0:
                    continue
                if begin:
                    before = last[begin]
                    if before < 0:
                        continue
                    pair = before << 32 | token
                    arc = arcs.get(pair)
                    if arc is None:
                        arc = arcs[pair] = self._open(before, token)
                    if not arc:
                        continue
                last[end], start[end] = token, begin
                break

    def encode(self, symbols: str) -> list[int]:
        """Tokens of one word; symbols that the vocabulary lacks are left out.

        Paths of the prefix shared with the word before are kept, so sorted
        words are encoded fastest.
        """
        if not symbols:
            return []
        word = symbols + _END if self.word_end else symbols
        if not self.symbols.issuperset(symbols) or word[len(symbols) - 1:] not in self.suffixes:
            ending = word[len(symbols) - 1:]
            word = "".join([c for c in symbols[:-1] if c in self.symbols]) + (ending if ending in self.suffixes else "")
        if len(self.arcs) > MOST_ARCS:
            self.arcs.clear()
        shared = 0
        for a, b in zip(word[:-2], self.word[:-2]):
            if a != b:
                break
            shared += 1
        self._walk(word, shared)
        self.word, at, path = word, len(word), []
        while at:
            if self.last[at] >= 0:
                path.append(self.last[at])
            at = self.start[at]
        return path[::-1]


class Tokenizer:
    """A lower-casing word tokenizer read from a tokenizer file's JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None:
            raise ValueError("expected a word-level BPE tokenizer with NFC, white space and lower-case normalisation")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.automaton = TokenAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        labels = {t: name for name, t in model["vocab"].items()} | {t: name for name, t in self.special.items()}
        self.labels = np.array([labels.get(t) for t in range(max(labels) + 1)], object)
        self.symbols = {b: c for b, c in enumerate(byte_symbols())}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, list[int]] = {}
        self.chunk_bytes = self.word_bytes = 0

    def _encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a run without white space."""
        text = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        ids: list[int] = []
        for word in self.pattern.findall(text):
            known = self.words.get(word)
            if known is None:
                known = self.automaton.encode(word.encode().decode("latin-1").translate(self.symbols))
                self.words[word] = known
                self.word_bytes += _ENTRY_BYTES + len(word)
            ids += known
        return array("i", ids).tobytes()

    def _chunks_of(self, text: str) -> list[str]:
        """The text's runs without white space; a special token's string is a run of its own."""
        out: list[str] = []
        special = self.special and any(s in text for s in self.special)
        for part in self.special_pattern.split(text) if special else [text]:
            if part in self.special:
                out.append(part)
            elif any(c in part for c in _SPLIT_BY_PYTHON_ONLY):
                out += regex.split(r"\s+", part)
            else:
                out += part.split()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.  New runs are encoded once, in sorted order."""
        split = [self._chunks_of(t) for t in texts]
        distinct = set().union(*split)
        for chunk in sorted(distinct.difference(self.chunks)):
            self.chunks[chunk] = (np.int32(self.special[chunk]).tobytes() if chunk in self.special
                                  else self._encode_chunk(chunk))
            self.chunk_bytes += _ENTRY_BYTES + 5 * len(chunk)
        out = [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]
        if self.chunk_bytes > CACHE_BYTES:
            self.chunks, self.chunk_bytes = {}, 0
        if self.word_bytes > CACHE_BYTES:
            self.words, self.word_bytes = {}, 0
        return out

    def decode(self, ids: np.ndarray) -> list[str]:
        """Labels of known ids."""
        return [x for x in self.labels[ids[(ids >= 0) & (ids < len(self.labels))]].tolist() if x is not None]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, read once and sent to the tasks (a few MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encoded(definition: str, texts: pa.Array) -> pa.Array:
    packed = _tokenizer(definition).encode(texts.to_pylist())
    ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decoded(definition: str, ids: pa.Array) -> pa.Array:
    tokenizer = _tokenizer(definition)
    return pa.array([" ".join(tokenizer.decode(i.values.drop_null().to_numpy())) if i.is_valid else ""
                     for i in ids], pa.string())


def encode_texts(frame: DataFrame, definition: str, source: str = "text", name: str = "token_ids") -> DataFrame:
    """``frame`` with an array<int> of token ids for each text.

    A null or empty text has no ids.  The strings of special tokens inside a
    text give their ids.  Every other column stays; one called ``name`` is
    replaced.
    """
    return with_column(frame, source, name, "array<int>", lambda texts: _encoded(definition, texts))


def decode_tokens(frame: DataFrame, definition: str, source: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``frame`` with the labels of each row's token ids, joined by one space.

    Null or empty ids give an empty text; ids outside the vocabulary are left out.
    """
    return with_column(frame, source, name, "string", lambda ids: _decoded(definition, ids), list_blocks, 256)


def encode_and_decode(frame: DataFrame, definition: str, source: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Both columns of ``encode_texts`` and ``decode_tokens`` in one step, so that a task holds one tokenizer."""
    def both(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        tokens = _encoded(definition, texts)
        return tokens, _decoded(definition, tokens)

    return with_columns(frame, source, {ids: "array<int>", decoded: "string"}, both)
