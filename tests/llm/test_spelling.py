"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from carepath.llm import spelling
from carepath.sources.store import run_folder


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts: list[str | None], shortest: int, fewest: int) -> set[tuple]:
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= fewest}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w
    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("most_words", [spelling.MOST_WORDS, 4])
def test_variants_equal_all_pairs(spark, monkeypatch, most_words):
    monkeypatch.setattr(spelling, "MOST_WORDS", most_words)
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 500)
    rng = random.Random(6)
    # Made-up words of few letters, so that many are one edit apart; chains of forms arise from the counts.
    words = ["".join(rng.choices("aabÉé", k=rng.randint(1, 8))) for _ in range(400)] + ["aaaaaa", "aaaaaaa", "Baaaaa", "aaaaaab"]
    texts = [None, "", "12 ... 3", *(" ".join([w] * rng.choice([1, 2, 5, 30, 200])) + rng.choice([".", "7", "\n"]) for w in words)]
    found = spelling.group_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), run_folder(spark, "test"), 3, 2).collect()
    assert {(r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected(texts, 3, 2)
    assert len(found) == len({r["word"] for r in found}) and any(r["root"] != r["form"] for r in found if r["form"])


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,)], "text string"), run_folder(spark, "test")).count() == 0
