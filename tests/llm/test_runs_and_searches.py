"""Periodic runs, ranked search and overlap groups against plain versions of their rules, on made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from meterbill.llm import lexical_search, near_duplicates, overlap_join, periodic_runs, similar_groups
from meterbill.llm.shared_store import stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(lexical_search.TERM)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _runs(words, least_words, least_repeats):
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        begin = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                begin = i if begin is None else begin
            elif begin is not None:
                if i - begin + q >= max(least_words, least_repeats * q):
                    found.setdefault((begin, i - begin + q), q)
                begin = None
    return sorted((s, q, n) for (s, n), q in found.items())


@pytest.mark.parametrize("least_words, least_repeats", [(24, 3), (9, 3), (40, 5)])
def test_runs_are_found_and_collapsed(spark, least_words, least_repeats):
    rnd = random.Random(1)
    texts = [None, "", " \t\n", "a", "a " * 5000, "ab " * 23, "ab " * 24, "\x1c " * 30, "é ü\x0b" * 20]
    thue_morse = [bin(k).count("1") % 2 for k in range(5000)]
    texts.append(" ".join("ab"[k] for k in thue_morse))
    for _ in range(150):
        words = []
        while len(words) < rnd.choice((20, 200, 900)):
            part = [rnd.choice("abcdé") for _ in range(rnd.choice((1, 2, 3, 7, 8, 15, 16, 17, 40, 100)))]
            words += (part * rnd.randint(1, 7))[: rnd.randint(1, 600)]
        texts.append(" ".join(words))
    ids = [None, 7, 7, *range(len(texts) - 3)]
    rows = spark.createDataFrame([(i, t, "x", 1.5) for i, t in zip(ids, texts)], "doc_id long, text string, runs string, period double")
    got = periodic_runs.collapse_runs(rows, least_words, least_repeats)
    assert got.columns == ["doc_id", "text", "period", "n_words", "runs", "collapsed_text"]
    want = []
    for i, text in zip(ids, texts):
        words = WORDS.findall(text or "")
        runs = _runs(words, least_words, least_repeats)
        gone = {k for s, q, n in runs for k in range(s + q, s + n)}
        want.append((str(i), len(words), [(s, n, q) for s, q, n in runs], " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in got.collect()) == sorted(want)


def test_ranks_equal_a_full_scoring(spark, monkeypatch):
    rnd = random.Random(2)
    term = lambda: "".join(rnd.choice(("ab", "Ab", "é", "1", "zz")) for _ in range(rnd.randint(1, 2)))
    texts = [None, "", "!?", *(rnd.choice((" ", "-", ", ")).join(term() for _ in range(rnd.randint(1, 60))) for _ in range(120))]
    texts += texts[50:60] * 3
    docs = dict(enumerate(texts))
    items = [(1, texts[9]), (2, "AB ab, ab"), (3, None), (4, "..."), (5, "absent"), (2, "zz"), (None, "é1")]
    n = {d: len(TERMS.findall(_lower(t))) for d, t in docs.items()}
    count, total = sum(v > 0 for v in n.values()), sum(n.values())
    held = {d: Counter(TERMS.findall(_lower(t))) for d, t in docs.items()}
    frequency = Counter(t for c in held.values() for t in c)
    want = set()
    for item in {i for i, _ in items}:
        scores = []
        for d, c in held.items():
            size = 100 - 90 + (90 * n[d] * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                        for t in {t for i, text in items if i == item for t in TERMS.findall(_lower(text))} if t in c)
            scores += [(-score, d)] if score else []
        want |= {(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:10], 1)}
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs.items()], "doc_id long, text string, score string").repartition(4)
    queries = spark.createDataFrame(items, "item_id int, text string")
    assert {tuple(r) for r in lexical_search.search(frame, queries).collect()} == want
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3)  # several blocks of queries
    assert {tuple(r) for r in lexical_search.search(frame, queries).collect()} == want
    assert lexical_search.search(frame.limit(0), queries).count() == 0
    assert lexical_search.search(frame, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def _groups(texts, shingle, similarity):
    sets = []
    for t in texts:
        words = WORDS.findall(_lower(t))
        sets.append({tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and root[i] != root[j] and 100 * len(a & b) >= similarity * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def _copies():
    """Large groups of near copies, chains of them, texts that are about half alike, and odd ones."""
    rnd = random.Random(3)
    prose = lambda n: ["".join(rnd.choice("abcdefgh") for _ in range(4)) for _ in range(n)]
    texts = [None, "", " ", "one two", "One  Two", "one"]
    for size, changes, many in ((90, 1, 60), (300, 12, 60), (12, 1, 15), (30, 1, 15), (400, 5, 8)):
        base = prose(size)
        for _ in range(many):
            near = list(base)
            for k in range(rnd.randint(0, changes)):
                near[rnd.randrange(size)] = prose(1)[0]
            texts.append(" ".join(near))
        for _ in range(6):  # each a little further from the first
            base = base[:-1] if size < 100 else base[2:] + prose(2)
            texts.append(" ".join(base))
    form = prose(110)
    texts += [" ".join(form + prose(70)) for _ in range(60)]
    rnd.shuffle(texts)
    return texts


@pytest.mark.parametrize("part", [1024, 16])
def test_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(similar_groups, "PART_DOCUMENTS", part)
    monkeypatch.setattr(similar_groups, "PART_OUTLINES", 2 * part)
    texts = _copies()
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, cluster string").repartition(3)
    overlap = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.overlap_groups(frame).collect()}
    assert overlap == _groups(texts, 3, 90)
    near = near_duplicates.near_duplicates(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near} == _groups(texts, 5, 75)
    assert all(r.kept == (r.doc_id == r.component_id) for r in near)


def test_texts_that_only_share_a_form_are_compared_in_proportion(spark, monkeypatch):
    """Half of every text is the same, so all of them form one large cluster without a single link."""
    monkeypatch.setattr(similar_groups, "PART_DOCUMENTS", 64)
    compared = []
    monkeypatch.setattr(similar_groups, "stored", lambda df, name: _counted(stored(df, name), name, compared))
    rnd = random.Random(4)
    prose = lambda n: ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    form, totals = prose(130), []
    for many in (250, 500):
        compared.clear()
        rows = [(k, " ".join(form + prose(65))) for k in range(many)]
        groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert groups.where("kept").count() == many
        totals.append(sum(compared))
    assert totals[0] < 2 * 250 and totals[1] < 2 * 500


def _counted(frame, name, compared):
    if name == "comparisons":
        compared.append(frame.count())
    return frame


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(none).count() == 0
    assert overlap_join.overlap_groups(none).count() == 0
