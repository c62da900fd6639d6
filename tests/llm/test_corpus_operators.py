"""Corpus operators against brute force, exact round trips and held-out cases, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from carepath.llm import (licenses, mixing, near_duplicates, neighbours, packing, quality, queries, records, sharding, shingles, token_counts,
                          urls)
from carepath.llm.words import word_count
from carepath.sources.store import run_folder

WORD = re.compile(r"[^ \t-\r]+")
# Made-up texts: null, empty, blank, one word, odd spaces, separators, accents, contractions and special tokens.
ODD_TEXTS = [None, "", " \n\t ", "word", "a b\x0bc\r\nd", "x\x1cy\x85z\u00a0q \u2003 w", "É\u0301t\u00e9 DON'T can't!! 12,5 3.x. a_b.", "İSTANBUL Straße. Σας",
             "end<|endoftext|> of <|startoftext|>", "<|ENDOFTEXT|> Of <|StartOfText|>", "one.two, three , four.", "日本語 テキスト。 emoji 👩‍👩‍👧 x", "long " * 5000]
SCHEMA = "doc_id long, text string, lang string, source string"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts(n: int, seed: int = 1) -> list[str]:
    """Random texts, some with near copies that differ in a few words."""
    rng, out = random.Random(seed), []
    while len(out) < n:
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) + str(rng.randint(0, 300)) for _ in range(rng.randint(3, 150))]
        out.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 20))):
                copy[rng.randrange(len(copy))] = str(rng.random())
            out.append(" ".join(copy))
    return out[:n]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD_TEXTS + made_texts(250)
    rows = [(i, t, random.Random(i).choice(["en", None]), random.Random(-i).choice(["a", "b", None])) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicates(docs, run_folder(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)
    assert near_duplicates.near_duplicates(no_docs, run_folder(spark, "test")).count() == 0


def test_rings_find_links_that_miss_the_pivot(spark):
    """Two members link with each other but not with their region's pivot."""
    rows = [(1, 2, 0.4, 2, [1, 2, 3, 4, 5, 6, 7, 8]), (1, 3, 0.5, 3, [1, 2, 3, 4, 5, 6, 7, 9]), (1, 4, 0.5, 4, [20, 21])]
    members = spark.createDataFrame(rows, "pivot long, id long, distance double, component long, set array<long>")
    groups = near_duplicates.ring_groups(members.drop("set"), run_folder(spark, "test"))
    found = near_duplicates.join_rings(groups, members.select("id", "set"))
    assert {tuple(sorted(r)) for r in found.collect()} == {(2, 3)}
    least = shingles.least_hashes([np.array(r[4], np.uint64) for r in rows], shingles.odd_numbers(near_duplicates.MARKS, 9))
    marks = [(r[1], bytearray(m.tobytes())) for r, m in zip(rows, shingles.mixed(least).astype(np.uint8))]
    likely = near_duplicates.likely_members(groups, spark.createDataFrame(marks, "id long, marks binary"))
    assert {tuple(r) for r in likely.collect()} == {(1, 2), (1, 3)}


def test_repeated_ids_are_one_document(spark):
    """Rows that share an id, with equal or different texts, are linked under that id."""
    text = " ".join(map(str, range(100)))
    rows = [(1, text), (1, text), (1, text + " more"), (2, text + " end"), (3, "other words"), (None, text)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), run_folder(spark, "test"))
    assert {(r.doc_id, r.component_id) for r in found.collect() if r.doc_id} == {(1, 1), (2, 1), (3, 3)}


def test_token_counts_equal_the_tokenizer(docs, no_docs):
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {r.doc_id: (len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False))) for r in docs.collect()}
    assert token_counts.count_tokens(no_docs, path).count() == 0


def true_ids(docs, end: int) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return {r.doc_id: np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, end], "<u4") for r in docs.collect()}


def test_records_round_trip(spark, docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    found = records.read_records(records.write_records(docs, run_folder(spark, "test"), path, 1)).orderBy("doc_id").collect()
    start = 0
    for (key, ids), r in zip(sorted(true_ids(docs, 1).items()), found, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert records.read_records(records.write_records(no_docs, run_folder(spark, "test"), path, 1)).count() == 0


def test_damaged_record_is_an_error():
    import io
    good = records.frame(b"some ids")
    assert records.read_frame(io.BytesIO(good)) == b"some ids"
    for at in (0, 9, 14, len(good) - 1):
        with pytest.raises(ValueError):
            records.read_frame(io.BytesIO(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:]))


def test_packing_places_every_id_once(docs, no_docs):
    room = packing.Room(tokens=256, segments=8, loss_tokens=200)
    pieces = packing.cut_texts(docs, tokenizer_path("word_bpe_49k.json"), 2, 200).selectExpr("*", "tokens AS loss_tokens")
    texts, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack(pieces, room, block=100).collect():
        texts[r.doc_id].append((r.start, r.tokens, r.ids_crc32))
        bins[r.sequence_id].append((r.offset, r.tokens))
    for key, ids in true_ids(docs, 2).items():
        assert sorted(texts[key]) == [(a, len(p := ids[a:a + 200]), zlib.crc32(p.tobytes())) for a in range(0, len(ids), 200)]
    for held in bins.values():
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert len(held) <= room.segments and sum(n for _, n in held) <= room.loss_tokens
    assert packing.pack(packing.cut_texts(no_docs, tokenizer_path("word_bpe_49k.json"), 2, 200).selectExpr("*", "tokens AS loss_tokens")).count() == 0


def test_text_counts(docs):
    def expected(text):
        words, lines = WORD.findall(text or ""), [l for l in (text or "").split("\n") if WORD.search(l)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    # Made-up repetition: windows that overlap, touch and stand apart.
    rows = [(i, t, "en", "s") for i, t in enumerate(["a b c a b c", "a a a a", "a b c d a b c e f a b c\na\n\na\n a", "# $x <b> a|b"])]
    for source in (docs, docs.sparkSession.createDataFrame(rows, SCHEMA)):
        found = {r.doc_id: tuple(r)[1:] for r in quality.text_counts(source, ["doc_id"]).collect()}
        assert found == {r.doc_id: expected(r.text) for r in source.collect()}


COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lang string, source string"


def outlier_ids(spark, counts: list[tuple]) -> set[int]:
    found = quality.outliers(spark.createDataFrame(counts, COUNTS), run_folder(spark, "test")).collect()
    assert len(found) == len(counts)
    return {r.doc_id for r in found if r.outlier}


def test_outliers_are_texts_unlike_their_group(spark, no_docs):
    rng = random.Random(3)
    clean = [(i, 200, 1000 + rng.randint(-60, 60), 0, 0, rng.choice([0, 0, 6]), "en", "s") for i in range(300)]
    odd = [(1000 + i, 200, 1500, 500, 0, 0, "en", "s") for i in range(60)]  # every second word a symbol
    assert outlier_ids(spark, clean + odd) == {r[0] for r in odd}
    assert outlier_ids(spark, []) == set()


def test_outliers_are_found_where_they_are_two_fifths(spark):
    rng = random.Random(4)
    clean = [(i, 200, 1000 + rng.randint(-60, 60), 0, 0, rng.choice([0, 0, 6]), "en", "s") for i in range(300)]
    odd = [(1000 + i, 200, 1000 + rng.randint(-60, 60), 98 + rng.randint(-20, 20), 0, 0, "en", "s") for i in range(200)]
    assert outlier_ids(spark, clean + odd) == {r[0] for r in odd}


def test_repetition_alone_makes_an_outlier(spark):
    clean = [(i, 200, 1000 + i % 60, 0, 0, 40 * (i % 50 == 0), "en", "s") for i in range(300)]
    assert outlier_ids(spark, clean + [(1000, 200, 1030, 0, 0, 96, "en", "s")]) == {1000}


def test_distances_equal_numpy(spark):
    """Distances from blended estimates of small and large made-up groups, computed again step by step."""
    rng = np.random.default_rng(2)
    groups = [("en", "a")] * 300 + [("en", "b")] * 101 + [("en", "c")] * 7 + [("de", "a")] * 40
    rows = [(i, 200, int(rng.integers(900, 1300)), int(rng.integers(0, 30)), 0, int(rng.integers(0, 60)), *g) for i, g in enumerate(groups)]
    x = np.array([(np.log(r[2] / r[1]), np.arcsin(np.sqrt(r[3] / r[1])), np.arcsin(np.sqrt(r[5] / r[1]))) for r in rows])
    square = lambda v, mean, inverse: np.einsum("ij,jk,ik->i", v - mean, inverse, v - mean)
    lowest = lambda v, p: np.sort(v, axis=0)[int(np.ceil(p * len(v))) - 1]

    def estimate(v):
        mean, covariance = lowest(v, 0.5), np.diag(np.square(quality.RESOLUTION))
        for _ in range(quality.STEPS):
            distance = square(v, mean, np.linalg.inv(covariance))
            core = v[distance <= lowest(distance, quality.CORE)]
            mean, covariance = core.mean(axis=0), np.cov(core.T, bias=True) + np.diag(np.square(quality.RESOLUTION))
        return mean, covariance

    expected = np.zeros(len(rows))
    for group in set(groups):
        inside, language = np.array([g == group for g in groups]), np.array([g[0] == group[0] for g in groups])
        share = inside.sum() / (inside.sum() + quality.PRIOR)
        mean, covariance = (share * a + (1 - share) * b for a, b in zip(estimate(x[inside]), estimate(x[language])))
        expected[inside] = square(x[inside], mean, np.linalg.inv(covariance))
    found = quality.distances(spark.createDataFrame(rows, COUNTS), run_folder(spark, "test")).collect()
    assert np.allclose([r.distance for r in sorted(found, key=lambda r: r.doc_id)], expected)


def test_small_groups_are_judged_by_their_language(spark):
    # In the small sources most texts are odd for their language: every second word is a symbol.
    large = [(i, 200, 1000 + i % 60, 0, 0, 0, "en", "large") for i in range(300)]
    small = [(1000 + i, 200, 1000 + i % 60, 100 * (i % 4 > 0), 0, 0, "en", f"small{i % 2}") for i in range(80)]
    rare = [(2000 + i, 200, 1800 + i % 60, 0, 0, 0, None, "large") for i in range(20)]  # longer words, as usual in that language
    assert outlier_ids(spark, large + small + rare) == {r[0] for r in small if r[3]}


def test_mix_meets_targets(spark, docs, no_docs):
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    def queued(rows):
        sizes = rows.groupBy("source").agg({"size": "sum", "*": "count"}).toDF("source", "source_size", "rows")
        return mixing.queue(rows, mixing.targets(mixing.cyclic_weights(sizes, (5, 2, 1))))
    rows = queued(sized)
    stream = mixing.mix(rows, mixing.closing_time(rows)).collect()
    total, largest = sum(r["size"] for r in rows.collect()), 5000
    assert sum(r["size"] for r in stream) <= total
    for source, target in {(r.source, r.target) for r in rows.collect()}:
        assert abs(sum(r["size"] for r in stream if r.source == source) - target) <= largest
    assert max(Counter(r.doc_id for r in stream).values()) <= 3
    assert abs(sum({r.source: r.target for r in rows.collect()}.values()) - total) < 1e-6 * total
    empty = queued(no_docs.select("doc_id", "source", word_count(no_docs["text"]).alias("size")))
    assert mixing.mix(empty, mixing.closing_time(empty)).count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10, 5), ("b", 100, 2), (None, 1000, 1)], "source string, source_size long, weight int")
    assert {r.source: r.target for r in mixing.targets(sizes).collect()} == {"a": 30.0, "b": 300.0, None: 780.0}


def test_shards_are_even_and_moves_are_few(spark):
    sizes = spark.createDataFrame([(i, 100 + i % 50) for i in range(4096)], "slot int, bytes long")
    first = sharding.rebalance(sizes, 24).cache()
    held = Counter()
    for r in first.join(sizes, "slot").collect():
        held[r.shard] += r.bytes
    assert len(held) == 24 and max(held.values()) - min(held.values()) <= 150
    grown = sharding.rebalance(sizes, 25, first).withColumnRenamed("shard", "new").join(first, "slot").collect()
    assert len(grown) == 4096 and sum(r.new != r.shard for r in grown) < 4096 / 25 * 2


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/a*z/"), ("block", "casino")]
    cases = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://X.Example.ORG/es/1?q#f": ("x.example.org", "/es/1", "example.org/es/", "block"),
             "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"), "http://notorg/": ("notorg", "/", None, "allow"),
             "https://best-casino.net": ("best-casino.net", "", "casino", "block"), "http://s.com/abcz/": ("s.com", "/abcz/", "com/a*z/", "allow"),
             "http://a.org?x://b.com/": ("a.org", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*cases, *cases])], "page_id long, url string, host string")
    found = urls.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)


def test_spam_hosts_are_blocked(spark, tmp_path):
    # Made-up hosts.
    spam = ["lucky-bets.test", "www.sports-betting.test", "casinos.test", "onlinecasino.test", "bet365.test", "adult-films.test", "hot.nudes.test",
            "my-pharmacy.test", "buyviagra.test", "cdn.adverts.test", "ad-server.test", "spam-net.test", "backlinks4u.backlinks.test", "link-farms.test"]
    clean = ["alphabet.test", "sussex.test", "loads.test", "spamalot.test", "adulthood.test", "govern.ad", "link.test", "farm.test", "caterpillar.test"]
    pages = [(i, f"https://{h}/casino/") for i, h in enumerate(spam + clean)] + [(-1, "https://casino.org/"), (-2, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.filter_urls(spark, str(tmp_path)).collect()
    assert len(found) == len(pages)
    assert {r.host for r in found if r.verdict == "block"} == set(spam)


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((40, 32))[rng.integers(0, 40, 2000)] + 0.5 * rng.standard_normal((2000, 32)))
    # Made-up vectors without a direction take no part.
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [None] + [1.0] * 31), (5200, [float("inf")] * 32)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(rows, rows["vec_id"] % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2000, 50):
        best = [i for i in np.argsort(-(units @ units[q])) if i != q][:5]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 2000, 50)) and hits >= 0.95 * 5 * 40
    assert neighbours.nearest(rows.filter("vec_id < 0"), rows["vec_id"] % 50 == 0, 5).count() == 0


def test_licences_are_told_apart(spark):
    cases = {"Some text.\nReleased under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
             "This story is licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "He had no license to drive a truck.": "unknown",
             "The work is licensed under the GNU General Public License, version 3 or later": "GPL-3.0", "No word of it.": None, None: None, "": None}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.scan(docs, *licenses.train(docs)).collect()}
    assert found == {i: f for i, f in enumerate(cases.values()) if f}


def test_reserved_rights_and_wrapped_lines_are_found(spark):
    cases = {"All rights reserved.": "all-rights-reserved", "Alle Rechte vorbehalten.": "all-rights-reserved", "© 2021 Jane Roe. All rights reserved.": "all-rights-reserved",
             "of this software and associated documentation files": "MIT", "source and binary forms, with or without modification, are": "BSD-3-Clause",
             "Ask us about licensing.": "unknown", "of the": None, "The name of the river is used in the song.": None,
             "All the rights of way in the parish are open to any person on foot.": None, "She sold copies of the map, free of charge to any child.": None}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    plain = spark.createDataFrame([(0, "The children of the village walked to the river in the morning.\nNone of it was used in the book.")], "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.scan(docs, *licenses.train(plain)).collect()}
    assert found == {i: f for i, f in enumerate(cases.values()) if f}
    every = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(licenses.NOTICES)], "doc_id long, text string")
    assert {r.doc_id: r.family for r in licenses.scan(every, *licenses.train(plain)).collect()} == {i: f for i, (f, _) in enumerate(licenses.NOTICES)}


def test_other_licences_are_no_known_family(spark):
    """None of the licences below is among the notices learned from, though most share nearly all words with one."""
    others = ["licensed under the terms of the Acme Commercial license", "Eclipse Public License 2.0", "Released under the ISC License.",
              "Licensed under the GNU Lesser GPL 3", "Licensed under the GNU Affero GPL 3", "Licensed under the GNU GPL version 2", "SPDX-License-Identifier: LGPL-3.0-only",
              "This work is licensed under the GNU Lesser General Public License, version 3.", "Licensed under the Apache License, Version 1.1.",
              "Licensed under CC BY-NC-ND 4.0.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY 3.0.", "Released under the BSD 2-Clause License.",
              "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
              "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
              "the Free Software Foundation; either version 2 of the License, or any later version."]
    known = {"Licensed under the GNU GPL version 3": "GPL-3.0", "The MIT License": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0"}
    cases = dict.fromkeys(others, "unknown") | known
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    plain = spark.createDataFrame([(0, "The children of the village walked to the river in the morning.\nNone of it was used in the book."), (1, None)], docs.schema)
    found = {r.paragraph: r.family for r in licenses.scan(docs, *licenses.train(plain)).collect()}
    assert found == {t: f for t, f in cases.items() if t in found} and set(known) <= set(found)
    assert all("licen" not in t.lower() for t in set(others) - set(found))


def test_shingles_do_not_depend_on_the_batch():
    import pyarrow as pa
    texts = pa.array(ODD_TEXTS + made_texts(20))
    together = shingles.text_sets(texts)
    for k, t in enumerate(texts.to_pylist()):
        assert np.array_equal(together[k], shingles.text_sets(texts.slice(k, 1))[0]) and len(together[k]) == len(shingle_set(t))
