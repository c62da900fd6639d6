"""Each stage of the corpus pipeline by its rows, on made-up documents with odd columns."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# Columns that share names with what the stages compute.
SCHEMA = "doc_id long, text string, lang string, source string, size int, target string, kept int, row string, n_words int"


def made_text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(words))


def rows_of(texts: list[tuple]) -> list[tuple]:
    return [(i, t, "en", s, 7, "t", 1, "r", 2) for i, t, s in texts]


def test_poor_texts_go(spark):
    good = [(i, made_text(i), "ab"[i % 2]) for i in range(300)]
    poor = [(1000, None, "a"), (1001, "", "b"), (1002, made_text(1, 20), None), (1003, "same words again " * 40, "a"),
            *((2000 + i, made_text(i).replace(" ", " # "), "a") for i in range(20))]
    docs = spark.createDataFrame(rows_of(good + poor), SCHEMA)
    found = corpus_pipeline.drop_poor_texts(spark, docs, "")
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == sorted(rows_of(good))


def test_one_document_of_each_group_stays(spark):
    near = made_text(5) + " end"
    texts = [(3, made_text(5), "a"), (4, near, "a"), (9, near, "b"), (5, made_text(6), "a"), (6, made_text(7), "a"), (6, made_text(7), "a"), (7, None, "a"), (8, None, "a")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns and sorted(r["doc_id"] for r in found.collect()) == [3, 5, 6, 7, 8]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.filter("doc_id < 6"), "").count() == 2


def test_sources_meet_their_targets(spark):
    texts = [(i, made_text(i, 50 + i % 20), random.Random(i).choice(["a", "b", "b", "b", None])) for i in range(400)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = corpus_pipeline.mix_sources(spark, docs, "")
    held, words = Counter(), Counter()
    for r in found.collect():
        held[r["source"]] += len(r["text"].split())
    for _, t, s in texts:
        words[s] += len(t.split())
    total = sum(words.values())
    # The weights are 5, 2 and 1, but no source gives more than three times its words.
    first = min(5 / 8 * total, 3 * words["a"])
    for source, target in {"a": first, "b": (total - first) * 2 / 3, None: (total - first) / 3}.items():
        assert held[source] == pytest.approx(target, abs=140)
    assert found.columns == docs.columns and max(Counter(r["doc_id"] for r in found.collect()).values()) <= 3


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
