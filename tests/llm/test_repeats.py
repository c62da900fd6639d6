"""Removing repeated passages, against a search over all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from carepath.llm import repeats, suffixes
from carepath.sources.store import run_folder

LENGTH = 48


def expected(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {k + j for k in range(len(d) - length + 1) if seen[d[k:k + length]] > 1 for j in range(length)}
        spans = [k for k in range(len(d) + 1) if (k in gone) != (k - 1 in gone)]
        out.append((len(d), list(zip(spans[::2], spans[1::2])), bytes(c for k, c in enumerate(d) if k not in gone)))
    return out


def made_texts() -> list[str | None]:
    """Made-up texts: near copies, a line and a passage that many share, accents cut in two, one letter repeated, exact copies."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    first, line, passage = prose(900), prose(30), prose(160)
    near = [first[:k] + "X" + first[k + rng.randint(0, 2):] for k in (rng.randrange(900) for _ in range(25))]
    shared = [prose(rng.randint(0, 90)) + rng.choice([line, passage, passage[:70]]) + prose(rng.randint(0, 90)) for _ in range(60)]
    return [None, "", "short", "a" * 47, "b" * 48, "c" * 49, "ab" * 300, near[0], *near, *shared, prose(3000)]


@pytest.mark.parametrize("most_kinds", [repeats.MOST_KINDS, 3])
def test_removal_equals_a_search_of_all_strings(spark, monkeypatch, most_kinds):
    monkeypatch.setattr(repeats, "MOST_KINDS", most_kinds)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4096)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, print string, first int")
    found = repeats.remove_repeats(docs, LENGTH, run_folder(spark, "test")).orderBy("doc_id").collect()
    assert [(r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in found] == expected(texts, LENGTH)


def test_rows_of_one_id_are_texts_of_their_own(spark):
    text = "".join(random.Random(1).choices("abcdef", k=100))
    rows = [(1, text), (1, text), (1, text[::-1]), (None, text[::-1]), (None, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), LENGTH, run_folder(spark, "test")).collect()
    assert sorted((r["n_bytes"], len(r["kept"])) for r in found) == [(0, 0), (100, 0), (100, 0), (100, 0), (100, 0)]


def test_no_texts(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), LENGTH, run_folder(spark, "test")).count() == 0


def test_long_texts_are_cut_without_loss(monkeypatch):
    text = "".join(random.Random(2).choices("abc", k=5000)).encode()
    monkeypatch.setattr(repeats, "PIECE", 700)
    starts = sorted(k for *_, copies, first, last in repeats.text_runs(text, LENGTH) if copies for k in range(first, last + 1))
    assert starts == list(range(5000 - LENGTH + 1))


@pytest.mark.parametrize("length", [8, 20, 40, 200])
def test_suffixes_sort_like_their_bytes(length):
    rng = random.Random(length)
    base = bytes(rng.choice(b"ab\x00\xff") for _ in range(300))
    data = b"".join(base[:k] + b"b" + base[k + 1:] for k in range(0, 300, 30)) + b"a" * 400
    starts = np.random.default_rng(1).permutation(len(data) - length + 1)
    places: dict[bytes, int] = {}
    for k, s in enumerate(sorted(data[s:s + length] for s in starts)):
        places.setdefault(s, k)
    ranks = suffixes.sort_suffixes(suffixes.byte_words(np.frombuffer(data, np.uint8)), starts, length)
    assert ranks.tolist() == [places[data[s:s + length]] for s in starts]
