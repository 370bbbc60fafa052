"""Operators on documents against plain versions of their rules, on made-up rows with odd ones among them."""

import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterbill.llm import (
    benchmark_overlap, language, near_duplicates, quality_rules, repeated_passages, secret_scan, shards, similar_groups,
    token_automaton)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Random prose with copies, near copies, shared passages and odd texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice(("ta", "ri", "mon", "é", "lu", "ks")) for _ in range(rnd.randint(1, 4)))
    prose = lambda n: [word() for _ in range(n)]
    passage, long = prose(70), prose(400)
    texts = [None, "", " \n\t ", "one", "One", "...", " ".join(long), " ".join(long), " ".join(long).upper()]
    for n in range(40):
        base = prose(rnd.randint(5, 200))
        texts.append(" ".join(base))
        if n % 2:
            near = list(base)
            for _ in range(1 + len(near) // 60):
                near[rnd.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        if n % 3 == 0:
            at = rnd.randrange(len(base))
            texts.append(" ".join(base[:at]) + "\n" + " ".join(passage[rnd.randint(0, 15):]) + "  " + " ".join(base[at:]))
    texts.append(" ".join(prose(30) * 9))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * n + 1, t, ("en", "de", None)[n % 3], "a" if n % 4 else None, None, "other") for n, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _rows(documents):
    return [(r.doc_id, r.text or "") for r in documents.orderBy("doc_id").collect()]


@pytest.mark.parametrize("window", [50, 12])
def test_passages_go_where_an_earlier_document_has_them(documents, window):
    rows, first = [(i, WORDS.findall(t)) for i, t in _rows(documents)], {}
    for i, words in rows:
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    want = {}
    for i, words in rows:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        want[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(documents, window).collect()}
    assert got == want and any(n for _, _, n in want.values())


def _components(rows, similarity):
    sets = {}
    for i, t in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("part", [1024, 2])
def test_duplicate_groups_equal_brute_force(documents, monkeypatch, part):
    monkeypatch.setattr(similar_groups, "PART_DOCUMENTS", part)  # 2: clusters are dealt into parts that meet in pairs
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == _components(_rows(documents), 75)


def test_large_cluster_loses_no_link(spark, monkeypatch):
    """All texts in one cluster of many parts: a drifting chain, a big group of copies and strangers."""
    monkeypatch.setattr(similar_groups, "PART_DOCUMENTS", 6)
    rnd = random.Random(8)
    word = lambda: f"w{rnd.randrange(10 ** 6)}"
    chain = [[word() for _ in range(80)]]
    for _ in range(14):
        chain.append([*chain[-1][5:], *(word() for _ in range(5))])
    base = [word() for _ in range(100)]
    copies = [[*base[:at], word(), *base[at + 1:]] for at in range(5, 95, 3)]
    strangers = [[word() for _ in range(30)] for _ in range(9)]
    texts = [" ".join(t) for t in [*chain, *copies, *strangers]]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    signed = similar_groups.sign_documents(table, 5, near_duplicates.band_hashes)
    clusters = signed.select("doc_id", "n_shingles", "outline", F.lit(0).cast("long").alias("cluster"))
    links = similar_groups.verified_links(table, clusters, 5, 75, lambda: near_duplicates.OutlineSearch(75))
    found = {r.node: r.component for r in similar_groups.connected_components(links).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == {i: c for i, (_, c, _) in _components(rows, 75).items()}


def test_quality_counts(documents):
    def counts(text):
        words = WORDS.findall(text)
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + d for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for d in range(8)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    judged = {r.doc_id: r for r in quality_rules.judge(documents).collect()}
    for i, text in _rows(documents):
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.kept and r.base_failed)


def test_symbols_far_outside_their_group_fail(spark):
    rnd = random.Random(1)
    plain = [" ".join(rnd.choice(("tari", "monlu", "ksé", "rilu")) + str(rnd.randrange(999)) for _ in range(60)) for _ in range(150)]
    rows = [(n, t, "en", "a", None, "") for n, t in enumerate([*plain, re.sub(" ", "### ", plain[0])])]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(150) and all(kept.values())


def test_secrets_equal_a_full_scan(spark):
    # Made-up credentials.
    key, digest = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    texts = [None, "", "no token here", f"é Password = 'hunter2hunter2' {key}", f"api_key:{digest}, token: short", digest + "f", "AKIA12",
             "-----BEGIN RSA PRIVATE KEY-----", f"toKen:={digest} secret ='x' SECRET:\"abcdefgh\""]
    found = secret_scan.find_secrets(spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string"))
    for r in found.collect():
        want = []
        for n, rule in enumerate(secret_scan.RULES):
            want += [(m.start(), n, m.end(), rule.kind) for m in rule.compiled().finditer(r.text or "")
                     if m.end(rule.group) - m.start(rule.group) >= rule.least]
        assert [tuple(s) for s in r.secrets] == [(k, a, b) for a, _, b, k in sorted(want)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(found).collect()}
    assert masked[3] == "é [assign]' [access]" and masked[0] is None and masked[2] == texts[2]


def test_masking_removes_whole_private_keys(spark):
    # Made-up keys: random base 64.
    rnd = random.Random(3)
    lines = ["".join(rnd.choices("ABCDEFGHwxyz0189+/", k=n)) for n in (64, 64, 64, 21)]
    lines[-1] += "="
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    coded = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D4E5F6071", "", *lines]
    keys = [b.join(k) for b in ("\n", "\r\n", "\\n", "\n  > ", " ") for body in (lines, coded) for k in ([first, *body, last], [first, *body])]
    keys += ["\n".join([first, *lines[:3], "ABwx"]), first]
    texts = [f"before {key}\nand words after it" for key in keys] + [f"before {keys[1]}\n{keys[0]}\nand words after it"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in secret_scan.mask_secrets(frame).orderBy("doc_id").collect()]
    assert masked == ["before [private_key]\nand words after it"] * len(keys) + [
        "before [private_key]\n[private_key]\nand words after it"]


def test_long_lists_of_headers_are_scanned_at_once(spark):
    # Made-up headers after the first line of a key that never ends.
    first = "-----BEGIN RSA PRIVATE KEY-----"
    texts = [f"{first}\n" + between.join(["ab:cd"] * 10_000) for between in (",", ", ", "\n", '","')]
    start = time.monotonic()
    spans = secret_scan.Scanner(secret_scan.RULES).scan(pa.array(texts, pa.large_string()))
    assert time.monotonic() - start < 1 and spans == [[("private_key", 0, len(first))]] * 4


def test_benchmark_passages_with_replaced_words(spark):
    rnd = random.Random(2)
    prose = lambda n: ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    item, short = prose(40), prose(6)
    changed = [w if k % 8 else "replaced" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    texts = [None, "", " ".join(prose(300)), " ".join(prose(50) + item + prose(9)), " ".join(prose(50) + changed).upper(),
             ", ".join(prose(3) + short), " ".join(item[:10] + prose(40))]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    hits = {r.doc_id: [h.item_id for h in r.benchmark_hits] for r in benchmark_overlap.find_benchmark_passages(docs, benchmark).collect()}
    assert hits == {0: [], 1: [], 2: [], 3: [1], 4: [1], 5: [2], 6: []}
    assert benchmark_overlap.drop_contaminated(docs, benchmark).columns == docs.columns
    assert benchmark_overlap.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice((n, 10**12 + n)), "é" * rnd.randint(0, 90)) for n in range(3000)] + [(None, "x"), (5000, None)]
    got = shards.shard(spark.createDataFrame(rows, "doc_id long, text string"), 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 188 + 0.002 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert shards.shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_of_held_out_and_mixed_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.train(docs.where(~language.is_held_out()))
    held = language.label_languages(docs.where(language.is_held_out() & F.col("lang").isNotNull()), model)
    assert held.where("language.lang = lang").count() >= 0.98 * held.count()
    a, b = (docs.where(f"lang = '{x}' and length(text) between 400 and 3000").orderBy("doc_id").first().text for x in ("en", "de"))
    mixed = spark.createDataFrame([(a + " " + b,), ("12 !",), (None,)], "text string")
    first, blank, null = (r.language for r in language.label_languages(mixed, model).collect())
    assert [s.lang for s in first.spans] == ["en", "de"] and (blank.lang, null.lang) == ("und", "und")
    signs = ["12 × 3 ÷ 4", "。、", "٣ ٤", "०१२", "€ – “”", ""]
    letters = ["中", "12 ж", "ß", "م", "a"]
    frame = spark.createDataFrame([(t,) for t in signs + letters], "text string")
    assert {r.text for r in language.label_languages(frame, model).where("language.lang = 'und'").collect()} == set(signs)


def test_tokens_equal_the_library(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, definition = Tokenizer.from_file(path), token_automaton.read_definition(path)
    rnd = random.Random(4)
    odd = ["".join(rnd.choice("aaaabcdehlnorst'!?.-_ 0159éüßΣİıſ́ \x1c\x85中Д<|>") for _ in range(rnd.randint(0, 60))) for _ in range(500)]
    odd += ["a<|endoftext|>b", "a" * 500, "hahahahahaha lllllll"]
    frame = spark.createDataFrame([(-n, t) for n, t in enumerate(odd, 1)], "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    both = token_automaton.encode_and_decode(frame, definition)
    encoded = token_automaton.encode_texts(frame, definition)
    decoded = token_automaton.decode_tokens(encoded, definition)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, decoded.collect()))
    for r in decoded.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert quality_rules.judge(none).count() == 0
    assert language.label_languages(none, language.train(none)).count() == 0
