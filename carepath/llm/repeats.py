"""Remove passages that occur more than once in a corpus, found by sorting suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else: in another text or in the same one, overlaps included. Strings are judged
on the texts as given and never cross texts.

No machine could sort the suffixes of all texts, so those that may be equal are
brought together first. Of the short grams in a string, the one of least hash
is its anchor. Equal strings have equal anchors, and neighbouring strings mostly
share theirs, so a text falls into runs of strings with one anchor each. Runs
that are equal as a whole are settled by counting. Where runs share an anchor
but differ, as around the edits of near copies, one run of each kind is sorted
by its suffixes (see ``suffixes``); equal neighbours in that order are repeated.
Anchors with more than ``MOST_KINDS`` kinds of runs would fill a task, so their
runs are first cut into single strings, which are again counted as a whole.

Null text is empty. Texts shorter than ``length`` keep all bytes. Rows count as
texts of their own, equal ones too, and an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from carepath.llm.suffixes import byte_words, sort_suffixes
from carepath.sources.store import materialize

GRAM = 32
PIECE = 1 << 20  # starts in a long text that are looked at together
MOST_KINDS = 4096
BLOCK_BYTES = 1 << 22

RUNS = "doc long, print long, anchor long, content long, copies int, first int, last int"
CONTEXTS = "doc long, print long, anchor long, copies int, kinds long, first int, bytes binary"
SPANS = "doc long, print long, first int, last int"

_ODD = np.random.default_rng(7).integers(1 << 62, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64(2 * PIECE - 1)


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns that ``schema`` lists."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows) if rows else [()] * len(fields), fields)],
                                      [n for n, _ in fields])


def signed(digest: int) -> int:
    return digest - (1 << 63)


def anchored_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of strings with the same anchor, and the anchor's hash."""
    grams = (text.astype(np.uint64) + np.uint64(1)) * _ODD[0]
    step, nth = 1, 1
    while step < GRAM:
        grams, step, nth = grams[:-step] * _ODD[nth] + grams[step:], 2 * step, nth + 1
    grams ^= grams >> np.uint64(29)
    grams *= _ODD[-1]
    grams ^= grams >> np.uint64(32)
    # The least gram of each string; its place takes the low bits, so that the leftmost of equal grams wins.
    least, held, wide = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * held <= wide:
        least, held = np.minimum(least[:-held], least[held:]), 2 * held
    strings = len(text) - length + 1
    place = np.minimum(least[:strings], least[wide - held:wide - held + strings]) & _PLACE
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return first, np.r_[first[1:], strings] - 1, grams[place[first]].view(np.int64)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (first, last) in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def text_runs(text: bytes, length: int) -> list[tuple]:
    """The text's different runs (anchor, content, copies, first, last).

    Runs that repeat inside the text also give the spans of their starts, as rows without copies.
    """
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(text) - length + 1, PIECE):
        for first, last, anchor in zip(*(c.tolist() for c in anchored_runs(data[at:at + PIECE + length - 1], length))):
            content = signed(xxh3_64_intdigest(text[at + first:at + last + length]))
            found.setdefault((anchor, content), []).append((at + first, at + last))
    inside = merged([p for places in found.values() if len(places) > 1 for p in places])
    return [(*kind, len(places), *places[0]) for kind, places in found.items()] + [(0, 0, 0, *p) for p in inside]


def settle(runs: DataFrame, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Spans of runs that occur again as a whole, and one run of each kind for anchors where others remain."""
    anchors = (runs.groupBy("anchor").agg(F.sum("copies").alias("all"), (F.min("content") != F.max("content")).alias("mixed"))
               .filter("all > 1").drop("all"))
    shared = materialize(runs.join(anchors, "anchor"), folder, f"{name}-shared")
    mixed = shared.filter("mixed")
    kinds = materialize(mixed.groupBy("anchor", "content").agg(F.sum("copies").cast("int").alias("copies"),
                                                               F.min(F.struct("doc", "print", "first", "last")).alias("one")),
                        folder, f"{name}-kinds")
    again = mixed.join(kinds.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    spans = shared.filter("NOT mixed").unionByName(again).filter("copies = 1").select("doc", "print", "first", "last")
    unsettled = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).filter("fewest = 1")
    return spans, kinds.join(unsettled.drop("fewest"), "anchor").select("anchor", "copies", "kinds", "one.*")


def repeated_spans(texts: DataFrame, length: int, folder: str) -> DataFrame:
    """Spans of starts (``first`` to ``last``) of repeated strings, by ``doc`` and ``print``; ``texts`` also has ``bytes``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in b.slice(at, 256).columns))
                yield table([(doc, mark, *run) for doc, mark, text in rows for run in text_runs(text, length)], RUNS)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, mark, text, wanted in zip(*(c.to_pylist() for c in b.columns)):
                yield table([(doc, mark, w["anchor"], w["copies"], w["kinds"], w["first"], text[w["first"]:w["last"] + length])
                             for w in wanted], CONTEXTS)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                digests = (xxh3_128_digest(r["bytes"][k:k + length]) for k in range(len(r["bytes"]) - length + 1))
                yield table([(r["doc"], r["print"], int.from_bytes(d[:8], signed=True), int.from_bytes(d[8:], signed=True), r["copies"], at, at)
                             for at, d in enumerate(digests, r["first"])], RUNS)

    def sort(block: pa.Table) -> pa.Table:
        contexts = block.column("bytes").to_pylist()
        sizes = np.array([len(c) for c in contexts])
        strings = sizes - length + 1
        owner = np.repeat(np.arange(len(contexts)), strings)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        rank = sort_suffixes(byte_words(np.frombuffer(b"".join(contexts), np.uint8)), (np.cumsum(sizes) - sizes)[owner] + nth, length)
        again = np.bincount(rank, minlength=len(rank))[rank] > 1
        again &= block.column("copies").to_numpy()[owner] == 1  # the others are settled
        opens = again & ~np.r_[False, again[:-1] & (owner[1:] == owner[:-1])]
        closes = again & ~np.r_[again[1:] & (owner[1:] == owner[:-1]), False]
        of, first = owner[opens], block.column("first").to_numpy()
        return pa.table({"doc": block.column("doc").to_numpy()[of], "print": block.column("print").to_numpy()[of],
                         "first": pa.array(first[of] + nth[opens], pa.int32()), "last": pa.array(first[of] + nth[closes], pa.int32())})

    runs = materialize(texts.filter(F.octet_length("bytes") >= length).select("doc", "print", "bytes").mapInArrow(cut, RUNS), folder, "runs")
    equal, unsettled = settle(runs.filter("copies > 0"), folder, "runs")
    wanted = unsettled.groupBy("doc", "print").agg(F.collect_list(F.struct("anchor", "copies", "kinds", "first", "last")).alias("wanted"))
    contexts = texts.join(wanted.hint("shuffle_hash"), ["doc", "print"]).select("doc", "print", "bytes", "wanted").mapInArrow(take, CONTEXTS)
    contexts = materialize(contexts, folder, "contexts")
    few = contexts.filter(F.col("kinds") <= MOST_KINDS)
    blocks = 1 + (few.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BLOCK_BYTES
    ordered = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks))).applyInArrow(sort, SPANS)
    strings = materialize(contexts.filter(F.col("kinds") > MOST_KINDS).mapInArrow(single, RUNS), folder, "strings")
    inside = runs.filter("copies = 0").select("doc", "print", "first", "last")
    return inside.unionByName(equal).unionByName(ordered).unionByName(settle(strings, folder, "strings")[0])


def remove_repeats(docs: DataFrame, length: int, folder: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (from, to) and the bytes ``kept`` of every text in ``docs``.

    Only ``doc_id`` and ``text`` are read. Intermediate tables go to ``folder``, which all machines share.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                        F.xxhash64("doc_id", "text").alias("print"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    spans = repeated_spans(texts.drop("doc_id"), length, folder)
    spans = spans.groupBy("doc", "print").agg(F.collect_list(F.struct("first", "last")).alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            removed, kept = [], []
            for text, starts in zip(b.column("bytes").to_pylist(), b.column("starts").to_pylist()):
                removed.append(merged([(s["first"], s["last"] + length - 1) for s in starts or ()]))
                edges = [0, *(e for first, last in removed[-1] for e in (first, last + 1)), len(text)]
                kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2])))
            pairs = pa.array([[{"from": a, "to": z + 1} for a, z in r] for r in removed],
                             pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
            sizes = pa.array(map(len, b.column("bytes").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), sizes, pairs, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return (texts.join(spans.hint("shuffle_hash"), ["doc", "print"], "left").select("doc_id", "bytes", "starts")
            .mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<from: int, to: int>>, kept binary"))
