"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A file is a run of records. A record frames one text's token ids: the payload's
length (8 bytes), that length's masked checksum (4), the payload and the
payload's masked checksum (4), all little-endian. The payload holds the ids in
``width`` bytes each. A masked checksum is the CRC-32 rotated right by 15 bits
plus a constant, so that checksums of data that hold checksums stay sound.

The index is a Parquet table with a row for each record: ``doc_id``, ``file``,
``offset`` (the record's first byte), ``width``, ``part`` (files in the order
of ``doc_id``) and ``before`` (ids before it in the file). A file counts only
once the index names it, so what a lost task left behind is never read.

Null text is empty and has the end id alone. Repeated rows are written each for
itself, rows without a ``doc_id`` first. An empty table gives an empty index.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from struct import pack, unpack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm import tokens

INDEX = "doc_id long, file string, offset long, width int, part int, before long"
TOKENS = "doc_id long, part int, before long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = pack("<Q", len(payload))
    return length + pack("<I", masked_crc(length)) + payload + pack("<I", masked_crc(payload))


def read_frame(stream) -> bytes:
    """The payload of the record at the stream's position; an error if it is damaged."""
    head = stream.read(12)
    if len(head) < 12 or unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    payload = stream.read(unpack("<Q", head[:8])[0])
    if stream.read(4) != pack("<I", masked_crc(payload)):
        raise ValueError("damaged record")
    return payload


def columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)],
                                      schema=schema)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Write every text's ids and the id ``end``, in ascending ``doc_id``, to ``folder``; gives the index.

    ``folder`` is one that all machines share; ``tokenizer`` is the path of a word tokenizer's file.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("width", pa.int32()),
                        ("part", pa.int32()), ("before", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{folder}/records/part-{part:05d}-{uuid.uuid4().hex}.rec"
        store, path = FileSystem.from_uri(name)
        width = 2 if tokens.word_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
        store.create_dir(os.path.dirname(path), recursive=True)
        before = 0
        with store.open_output_stream(path) as out:
            for b in tokens.slices(batches):
                rows = []
                for key, ids in zip(b.column("doc_id").to_pylist(),
                                    tokens.text_ids(tokenizer, b.column("text").to_pylist(), end)):
                    rows.append((key, name, out.tell(), width, part, before))
                    out.write(frame(ids.astype(f"<u{width}").tobytes()))
                    before += len(ids)
                yield columns(rows, schema)

    # The row number splits a doc_id that very many rows share.
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("nth"))
               .repartitionByRange("doc_id", "nth").sortWithinPartitions("doc_id", "nth"))
    ordered.select("doc_id", "text").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names and check them.

    Gives ``doc_id``, ``start`` (ids of all records before it), ``n_tokens``
    and ``ids_crc32`` of the ids as little-endian 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream = None, None
        for b in batches:
            rows = []
            for r in b.to_pylist():
                if r["file"] != name:
                    if stream:
                        stream.close()
                    name = r["file"]
                    store, path = FileSystem.from_uri(name)
                    stream = store.open_input_file(path)
                stream.seek(r["offset"])
                ids = np.frombuffer(read_frame(stream), f"<u{r['width']}")
                rows.append((r["doc_id"], r["part"], r["before"], len(ids), crc32(ids.astype("<u4").tobytes())))
            yield columns(rows, schema)
        if stream:
            stream.close()

    found = index.mapInArrow(read, TOKENS)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    widest = F.max_by(F.struct("before", "n_tokens"), F.struct("before", "n_tokens"))
    files = (found.groupBy("part").agg(widest.alias("last"))  # a row for each file
             .select("part", F.coalesce(F.sum(F.col("last.before") + F.col("last.n_tokens")).over(ahead), F.lit(0)).alias("first")))
    return found.join(files, "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
