"""Each corpus operator against a plain computation of the same result, on small texts made up for the tests."""

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm import (chat, decontamination, edit_fingerprints, license_rules, licenses, packing, quality, repeats, simhash,
                           suffixes, token_files, tokenizing, url_filter)
from shoptrail.session import fresh_folder

DOCS = "doc_id long, text string, key string, n long"

ODD_TEXTS = [None, "", " ", "a", "it's 12 a\x1cb", "<|endoftext|>x", "ÉTÉ İstanbul ΣΑΣ. ½", "日本語 test", "a\tb\r\nc\x0bd\x85e\xa0f",
             "word " * 3000, "x" * 5000, "same text twice over", "same text twice over"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeats, a row twice, and columns whose names operators use themselves."""
    rows = [(i, t, "k", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_token_files_round_trip(spark, odd_docs, no_docs):
    whole = Tokenizer.from_file(tokenizing.tokenizer_path())
    folder = fresh_folder(spark, "test-tokens")
    token_files.write_tokens(odd_docs, folder, tokenizing.tokenizer_path(), block_tokens=100)
    read = {r.doc_id: r for r in token_files.read_documents(spark, folder).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(spark, folder).collect()}
    start = 0
    for i, text in enumerate(ODD_TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert (read[i].start, read[i].n_tokens, read[i].ids) == (start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = fresh_folder(spark, "test-tokens")
    token_files.write_tokens(no_docs, empty, tokenizing.tokenizer_path())
    assert token_files.read_documents(spark, empty).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 501).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == (501 * bits + 7) // 8
    assert (token_files.unpack(packed, bits, 333, 77) == ids[333:410]).all()


def test_planned_sequences_hold_each_length_once():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([5, 10, 50])
        counts = {n: rng.randint(1, 30) for n in range(1, capacity + 1) if rng.random() < 0.5}
        held = {}
        for filling, times in packing.plan_sequences(dict(counts), capacity):
            assert sum(filling) <= capacity and times > 0
            for n in filling:
                held[n] = held.get(n, 0) + times
        assert held == counts


def test_packed_documents_leave_no_gaps(spark, odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, fresh_folder(spark, "test-pieces"), tokenizing.tokenizer_path(), capacity=64).collect()
    sequences = {}
    for r in rows:
        assert r.start == 64 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    assert len(sequences) == -(-sum(r.length for r in rows) // 64)
    assert packing.pack_documents(no_docs, fresh_folder(spark, "test-pieces"), tokenizing.tokenizer_path()).count() == 0


def test_conversations_are_read_back_as_they_were(spark):
    # Made-up turns: control strings, escapes and ends that could join with the template's.
    texts = ["hi", "<|end|>", "<\\|next|>", "<", "\\", None, "", "<|start|>user<|message|>é", "a<\\\\|b"]
    rows = [(c, t, r, x) for c in (1, None) for t, (r, x) in enumerate((r, x) for x in texts for r in ("user", "assistant", "assistant", None))]
    rows += [(2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (2, None, "user", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                           chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(got) == 3
    for r in got:
        own = sorted([(t is not None, t or 0, role or "", x or "") for c, t, role, x in rows if c == r.conv_id])
        assert [(t.role, t.text) for t in r.turns] == [x[2:] for x in own]
        assert r.loss == "".join(x[3] for x in own if x[2] == "assistant")
    assert chat.digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_addresses_follow_the_longest_rule_else_the_host(spark):
    # Made-up addresses.
    urls = ["http://A.com/x?y", "https://www.example.com/en/1#t", "http://example.com/en/", "http://example.com", None, "no address",
            "http://bad.org/1", "http://bad.org/2", "http://good.org/1"] + ["http://bad.org/9"] * 40 + ["http://good.org/9"] * 40
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, "bad" in u) for i, u in enumerate(urls) if u and ".org" in u], "page_id long, bad boolean")
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, outcomes, rules).collect()}
    assert got[0] == ("a.com", "/x", "com/", "allow")
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2][2:] == ("example.com/en/", "block")
    assert got[3] == ("example.com", "", None, "allow") and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2:] == (None, "block") and got[8][2:] == (None, "allow")
    assert url_filter.judge_pages(pages.limit(0), outcomes.limit(0), rules).count() == 0


def test_sites_under_a_suffix_of_two_labels_are_strangers(spark):
    # Made-up addresses: one site's pages are bad, and another host of each of two sites has no labels.
    urls = ["http://a.bad.co.uk/"] * 40 + [f"http://www.good{i}.co.uk/" for i in range(40)] + ["http://b.bad.co.uk/", "http://b.good1.co.uk/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 40) for i in range(80)], "page_id long, bad boolean")
    share = {r.host: r.bad_share for r in url_filter.host_reputation(pages, outcomes).collect()}
    assert share["b.bad.co.uk"] > 0.8 > 0.5 > share["b.good1.co.uk"]


def test_license_phrases_and_rules(spark, no_docs):
    # Made-up notices; the long one crosses the blocks that a text is read in.
    texts = [None, "", "big apache. " * 700 + "MIT-License, mit license", "SPDX-License-Identifier: GPL-3.0-only", "The General\nPublic License",
             "a mit licenses b", "Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = plain_words(text)
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        found = [at for at, _ in places]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == (min(found, default=None), max(found, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert got[3].labels == "gpl-3.0" and got[6].labels == "apache,apache-2.0"
    assert licenses.scan_licenses(no_docs).count() == 0


def test_notices_without_the_word_licence_are_found(spark):
    # Made-up notices.
    verbs = ["released", "distributed", "published", "provided", "available", "covered"]
    docs = spark.createDataFrame([(i, f"{verb} under the MIT") for i, verb in enumerate(verbs)] + [(9, "Distributed under GPL v3"), (10, "odd notice")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert got == {**{i: ("mit", 0.8) for i in range(6)}, 9: ("gpl-3.0", 0.8), 10: ("", 0.0)}
    own = licenses.scan_licenses(docs, [license_rules.Rule("odd", 1, "odd", "odd notice")], {}).where("labels = 'odd'")
    assert [r.doc_id for r in own.collect()] == [10]


def written_out(parts, rng):
    """A random text that a parsed pattern matches."""
    text = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                text += chr(value)
            case "NOT_LITERAL":
                text += "q"
            case "IN":
                kind, value = rng.choice(value)
                text += "q" if str(kind) == "CATEGORY" else chr(value if str(kind) == "LITERAL" else rng.randint(*value))
            case "BRANCH":
                text += written_out(rng.choice(value[1]), rng)
            case "SUBPATTERN":
                text += written_out(value[3], rng)
            case "MAX_REPEAT" | "MIN_REPEAT":
                text += "".join(written_out(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], value[0] + 2))))
            case _:
                raise ValueError(kind)
    return text


def test_publishers_are_no_licences(spark):
    texts = ["a study published by MIT", "guidelines published by the W3C", "the code is covered by the MIT license", "published under MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert got == {0: "", 1: "", 2: "mit", 3: "mit"}


def test_matches_of_each_rule_hold_its_keywords():
    rng, rules = random.Random(9), license_rules.default_rules()
    words = license_rules.gate(rules)
    for rule in rules:
        for _ in range(30):
            text = written_out(re._parser.parse(rule.pattern), rng)
            assert re.fullmatch(rule.pattern, text)
            assert any(k in text for k in rule.keywords.split("|")) and any(w in text for w in words), (rule, text)


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(2)
    base = ["".join(rng.choices("abc", k=3)) for _ in range(200)]
    texts = ODD_TEXTS + [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 200, 9)]
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(10)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5))
    rows = [(1, a), (None, a), (None, b), (None, c), (2, d), (3, d), (3, e), (4, e.upper()), (4, e), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (None, c), (2, d), (3, e), (5, None)], key=str)


def test_edit_fingerprints_tell_order(spark):
    words = [f"w{i}" for i in range(400)]
    half = words[:200] + [f"v{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join(half), " ".join(reversed(words)), "", None, "one"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn(
        "p", edit_fingerprints.edit_fingerprint(F.col("text"))).collect()
    prints = [r.p for r in sorted(rows, key=lambda r: r.i)]
    assert prints[0] == prints[1] and prints[4] == prints[5] != prints[6]
    pairs = spark.createDataFrame([(0, prints[0], prints[1]), (1, prints[0], prints[2]), (2, prints[0], prints[3]), (3, prints[4], prints[5])],
                                  "i int, a string, b string")
    same, edited, turned, empty = [r.x for r in pairs.select("i", edit_fingerprints.likeness(F.col("a"), F.col("b")).alias("x")).orderBy("i").collect()]
    assert same == empty == 1.0 > edited > turned


def test_edit_fingerprints_of_texts_without_white_space(spark):
    rng = random.Random(5)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(3000))  # made-up text
    code = "".join(rng.choice("abcdefgxyz(){};=.,0123") for _ in range(6000))
    pairs = [(t, e) for t in (chinese, code) for e in (t[:1000] + "\u4e00" + t[1000:], t[:500] + t[501:], t[::-1], t)]
    pairs += [("a" * 5000, "a" * 4999), ("a" * 33, "a" * 33)]
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    alike = edit_fingerprints.likeness(*[edit_fingerprints.edit_fingerprint(F.col(c)) for c in "ab"])
    got = [r.x for r in docs.select("i", alike.alias("x")).orderBy("i").collect()]
    assert all(got[i] > 0.9 for i in (0, 1, 4, 5, 8)) and got[2] < 0.1 and got[6] < 0.1 and got[3] == got[7] == got[9] == 1.0


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(3)
    for k in range(150):
        text = np.array([rng.choice([0, 97, 98, 255]) if k % 5 else 97 for _ in range(rng.randint(1, 200))], np.uint8)
        raw = text.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffixes.suffix_array(text, 256).tolist() == order
        common = suffixes.common_prefixes(text, np.array(order), 100)
        for i in range(1, len(raw)):
            a, b = raw[order[i - 1]:], raw[order[i]:]
            assert common[i] == min(next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))), 100)


@pytest.mark.parametrize("array_bytes", [repeats.ARRAY_BYTES, 2000])
def test_repeated_strings_are_removed_to_the_byte(spark, no_docs, monkeypatch, array_bytes):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array_bytes)
    rng = random.Random(4)
    texts = ["".join(rng.choice(["ab", "ba ", "é", "a" * 43]) for _ in range(rng.randint(0, 200))) for _ in range(30)]
    texts += [rng.choice(texts)[rng.randint(0, 50):400] + "xyz" + rng.choice(texts)[20:] for _ in range(30)] + ["a" * 3000, None, "", "ab" * 900]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_no_suffix_array_covers_all_surroundings_of_a_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 20_000)
    search, most = repeats._search, []

    def watched(fetched, length):
        most.append(fetched.groupBy("anchor").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return search(fetched, length)

    monkeypatch.setattr(repeats, "_search", watched)
    rng = random.Random(8)
    around = lambda: "".join(rng.choices("abcdefgh ", k=150))
    phrase = "all pages of this made-up site end in the same words, whatever else they say"
    docs = spark.createDataFrame([(i, around() + phrase + around()) for i in range(500)], "doc_id long, text string")
    assert {r.n_removed for r in repeats.remove_repeats(docs).collect()} == {0}
    assert max(most) <= 20_000


def test_rows_are_told_apart_by_id_and_text(spark):
    rng = random.Random(7)
    a, b, c, d, shared = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (2, b + shared), (2, c), (None, d), (None, shared + "x"), (None, None), (None, None), (3, "short"), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == sorted([(1, 300, 0), (1, 300, 300), (1, 300, 300), (2, 600, 300), (2, 300, 0), (0, 300, 0), (0, 301, 0), (0, 0, 0), (0, 0, 0),
                          (3, 5, 0), (3, 5, 0)])


def test_benchmark_words_match_all_windows(spark, no_docs):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices("abcd", k=rng.choice([0, 11, 12, 13, 14, 20])))) for i in range(20)] + [(99, None)]
    docs = [(i, " ".join(rng.choices("abcd", k=rng.choice([0, 3, 200]))) + " " + (rng.choice(items)[1] or "") + " x") for i in range(60)]
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(item))
    got = decontamination.judge_contamination(spark.createDataFrame(docs + [(-1, None)], "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    for r in got.collect():
        words, hit, ids = plain_words(dict(docs).get(r.doc_id)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    ids |= found
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(ids))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert decontamination.find_items(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_quality_is_learned_for_texts_not_seen(spark, no_docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
    texts = [(" " if i % 3 else "$$$ ").join(word() for _ in range(rng.randint(5, 60))) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, bool(i % 3)) for i in range(300)] + [(900, None), (None, True)], "doc_id long, good boolean")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 3) for i in range(300, 600)]) > 0.97
    assert 0 <= scores[900] == scores[901] <= 1
    untaught = quality.fit_quality(no_docs, labels.limit(0))
    assert untaught.score("any") == 0.5
