"""Token counts of whole texts, for budgets and length filters.

Texts travel in Arrow batches; only lengths come back. See ``tokens`` for how
long texts are split and batches balanced. Null text counts as empty: 0 tokens.
Repeated rows are counted each for itself; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm import tokens


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, without special tokens added.

    ``tokenizer`` is the path of a byte-level tokenizer's file, readable on every machine.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tokens.slices(batches):
            counts = [sum(pieces) for pieces in tokens.length_encoder(tokenizer)(b.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
