"""Packing examples into fixed-length training sequences as vector bins.

An example needs room in three dimensions at once: tokens, segments (one each)
and loss-bearing tokens. A sequence is filled greedily: of the examples that
still fit, the one whose demands have the largest dot product with the room
left comes next, so that no dimension runs out while another is half empty.

The examples are dealt into blocks of about ``BLOCK`` by hash, and each block
is packed by itself in one task; a block leaves at most a few sequences partly
filled. Repeated rows are packed as often as they occur, and rows without
tokens take no room but a segment. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm import tokens

BLOCK = 8192


@dataclass(frozen=True)
class Room:
    """What one sequence holds at most."""
    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


def fill(demands: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each example, and its place in the order of packing.

    ``demands`` has a row for each example and a column for each dimension.
    """
    need = demands / room
    weight = need.mean(axis=0)
    rest = np.lexsort((np.arange(len(need)), -need[:, 0]))
    bins, nth = np.empty(len(need), np.int64), np.empty(len(need), np.int64)
    left, current = np.ones(need.shape[1]), 0
    waiting = need[rest]

    def best_fit() -> int | None:
        fits = (waiting <= left + 1e-9).all(axis=1)
        return int(np.where(fits, waiting @ (weight * left), -1).argmax()) if fits.any() else None

    for n in range(len(need)):
        best = best_fit()
        if best is None:
            left, current = np.ones(need.shape[1]), current + 1
            best = best_fit()
        bins[rest[best]], nth[rest[best]] = current, n
        left = left - waiting[best]
        waiting[best] = 2  # placed: fits nowhere any more
        if n % 512 == 511:
            open_ = waiting[:, 0] < 2
            waiting, rest = waiting[open_], rest[open_]
    return bins, nth


def pack(examples: DataFrame, room: Room = Room(), block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (tokens before it there) to every example.

    ``examples`` has ``tokens`` and ``loss_tokens``, neither above its limit in
    ``room``; other columns are carried along. It is read twice, so store it
    first where it is costly.
    """
    blocks = max(1, -(-examples.count() // block))
    limits = np.array([room.tokens, room.segments, room.loss_tokens], float)

    def place(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["tokens"].to_numpy()
        if (length > room.tokens).any() or (rows["loss_tokens"] > room.loss_tokens).any():
            raise ValueError("an example is longer than a sequence; cut it first")
        bins, nth = fill(np.column_stack([length, np.ones(len(rows)), rows["loss_tokens"]]), limits)
        out = rows.drop(columns="block").assign(sequence_id=bins * blocks + key[0])
        order = np.lexsort((nth, bins))
        before = np.cumsum(length[order]) - length[order]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return out.assign(offset=offset)

    plain = examples.drop("sequence_id", "offset", "block")
    dealt = plain.withColumn("block", F.pmod(F.xxhash64(*plain.columns, F.monotonically_increasing_id()), F.lit(blocks)))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return dealt.groupBy("block").applyInPandas(place, f"{columns}, sequence_id long, offset long")


def cut_texts(docs: DataFrame, tokenizer: str, end: int, longest: int) -> DataFrame:
    """Tokenize every text, append the id ``end`` and cut it into pieces of at most ``longest`` ids.

    Gives ``doc_id``, ``start`` (the text's ids before the piece), ``tokens``,
    ``ids_crc32`` of the piece's little-endian 32-bit ids and ``doc_tokens``.
    ``tokenizer`` is the path of a word tokenizer's file. Null text is empty.
    """
    names = ["doc_id", "start", "tokens", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tokens.slices(batches):
            rows = [(key, at, len(piece := ids[at:at + longest]), crc32(piece.tobytes()), len(ids))
                    for key, ids in zip(b.column("doc_id").to_pylist(),
                                        tokens.text_ids(tokenizer, b.column("text").to_pylist(), end))
                    for at in range(0, len(ids), longest)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                             names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))
