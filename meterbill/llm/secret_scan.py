"""Find secrets in whole texts with a trigram index in front of the patterns.

Each rule's regular expression is turned into a Boolean query over trigrams
that every match must contain.  Texts are indexed block by block: the index
maps a trigram to the texts of the block that hold it, queries intersect and
unite these postings, and only the texts that remain are searched with the
pattern itself.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from re import _constants as ops
from re import _parser as parser

from meterbill.llm.arrow_columns import with_column
from meterbill.llm.word_hashes import LOWER_CASE

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


# What stands between the lines of a key: line breaks, also escaped ones, and marks of quoting or comments.
_BREAK = r"""(?:\\[rn]|[\s"',;>#*|])+"""
# From the first line to the last one or, where that is missing, to the end of the last line in base 64.
# Headers are never given back (?>...), so a long list of them is read once.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?>(?:{_BREAK}[A-Za-z-]+:\x20?[^\s\\]+)*)(?:{_BREAK}[A-Za-z0-9+/]{{16,}}=*)+"
    rf"(?:{_BREAK}[A-Za-z0-9+/]+(?:=+|(?=[\x20\t\r\"']*(?:\n|\\[rn]|\Z))))?)?")

BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=8, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# A query is True (no condition), a trigram, ("and", queries) or ("or", queries).
_MOST_STRINGS = 64


def _join(kind: str, queries: list):
    if kind == "or" and any(q is True for q in queries):
        return True
    queries = [q for q in dict.fromkeys(queries) if q is not True]
    return True if not queries else queries[0] if len(queries) == 1 else (kind, tuple(queries))


def _of_strings(strings: set[str]):
    return _join("or", [_join("and", [s.encode()[i: i + 3] for i in range(len(s.encode()) - 2)]) for s in sorted(strings)])


def _analyse(items) -> tuple[set[str] | None, object]:
    """(all strings that the expression can match, if few; trigrams that any match needs)."""
    found, strings = [], {""}
    whole = True
    for op, value in items:
        exact, need = None, True
        if op is ops.LITERAL:
            exact = {chr(value).lower()}
        elif op is ops.IN and len(value) <= 8 and all(o is ops.LITERAL for o, _ in value):
            exact = {chr(v).lower() for _, v in value}
        elif op is ops.SUBPATTERN:
            exact, need = _analyse(value[-1])
        elif op is ops.BRANCH:
            parts = [_analyse(p) for p in value[1]]
            exact = set().union(*(p[0] for p in parts)) if all(p[0] is not None for p in parts) else None
            need = _join("or", [p[1] for p in parts])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            least, most, body = value
            inner, inner_need = _analyse(body)
            if inner is not None and (least, most) == (0, 1):
                exact = inner | {""}
            elif least:
                need = inner_need
        if exact is not None and len(exact) * len(strings) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in exact}
            continue
        found += [_of_strings(strings), need if exact is None else _of_strings(exact)]
        strings, whole = {""}, False
    query = _join("and", found + [_of_strings(strings)])
    return (strings if whole else None), query


def trigram_query(pattern: str):
    """The Boolean trigram query, in lower case, that every match of a pattern satisfies."""
    return _analyse(parser.parse(pattern))[1]


def _trigrams(query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(_trigrams, query[1])) if isinstance(query, tuple) else set()


class TrigramIndex:
    """Postings of the wanted trigrams over one block of texts, without regard to case."""

    def __init__(self, wanted: np.ndarray, texts: pa.Array):
        """wanted: for each trigram number whether it is asked for."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        self.size, self.postings = len(texts), {}
        if offsets[-1] - offsets[0] < 3:
            return
        data = LOWER_CASE[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]].astype(np.int32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = np.flatnonzero(wanted[codes])
        pairs = np.unique((codes[at].astype(np.int64) << 32) | (np.searchsorted(offsets - offsets[0], at, side="right") - 1))
        codes, rows = pairs >> 32, pairs & 0xFFFFFFFF
        edges = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.empty(0, np.int64)
        self.postings = dict(zip(codes[edges].tolist(), np.split(rows, edges[1:])))

    def rows(self, query) -> np.ndarray:
        if query is True:
            return np.arange(self.size)
        if isinstance(query, bytes):
            return self.postings.get(int.from_bytes(query), np.empty(0, np.int64))
        parts = [self.rows(q) for q in query[1]]
        out = parts[0]
        for part in parts[1:]:
            out = np.intersect1d(out, part, assume_unique=True) if query[0] == "and" else np.union1d(out, part)
        return out


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(n, r, r.compiled(), trigram_query(r.pattern)) for n, r in enumerate(rules)]
        self.wanted = np.zeros(1 << 24, bool)
        for *_, query in self.rules:
            for t in _trigrams(query):
                self.wanted[int.from_bytes(t)] = True

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Sorted (kind, start, end) of each text, in code points."""
        index = TrigramIndex(self.wanted, texts)
        found: dict[int, list] = {}
        held: dict[int, str] = {}
        for n, rule, pattern, query in self.rules:
            for row in index.rows(query).tolist():
                text = held.get(row)
                if text is None:
                    text = held[row] = texts[row].as_py()
                for m in pattern.finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found.setdefault(row, []).append((m.start(), n, m.end(), rule.kind))
        return [[(kind, start, end) for start, _, end, kind in sorted(found.get(row, ()))] for row in range(len(texts))]


_scanners: dict[tuple[Rule, ...], Scanner] = {}


def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    if rules not in _scanners:
        _scanners[rules] = Scanner(rules)
    return _scanners[rules]


def find_secrets(frame: DataFrame, rules: tuple[Rule, ...] = RULES, source: str = "text", name: str = "secrets") -> DataFrame:
    """``frame`` with the secrets of each text: kind, start and end (code points, end exclusive).

    Matches are the leftmost non-overlapping ones of each rule, ordered by
    start and then as the rules are.  A null or empty text has none.  Every
    other column stays; one called ``name`` is replaced.
    """
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in _scanner(rules).scan(texts)],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return with_column(frame, source, name, SPANS, scan)


def mask_secrets(frame: DataFrame, rules: tuple[Rule, ...] = RULES, source: str = "text") -> DataFrame:
    """``frame`` with every secret in ``source`` replaced by ``[kind]``; overlapping secrets become one mark.

    Texts without secrets, null ones included, stay as they are.
    """
    def mask(texts: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for row, spans in enumerate(_scanner(rules).scan(texts)):
            if spans:
                text, parts, at = out[row], [], 0
                for kind, start, end in spans:
                    if start >= at:
                        parts += [text[at:start], f"[{kind}]"]
                    at = max(at, end)
                out[row] = "".join(parts) + text[at:]
        return pa.array(out, pa.string())

    masked = with_column(frame, source, "__masked", "string", mask)
    return masked.withColumn(source, F.when(F.col(source).isNotNull(), F.col("__masked"))).drop("__masked")
