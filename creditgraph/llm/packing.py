"""Packing tokenised documents into sequences of one length: concatenate and cut.

The documents form one long stream of ids.  The first pass tokenises them and notes where each
stands within its partition; a prefix sum over the partitions' totals then gives every document
its place in the whole stream, and the second pass cuts each one at the multiples of the
sequence length, row by row.  A document that crosses such a boundary gives a record on each side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents, tokenizer_path
from creditgraph.llm.encoding import encoder_source
from creditgraph.session import staged

SEQUENCE_LENGTH = 1024
END_ID = 0


def partition_starts(totals: DataFrame) -> dict[int, int]:
    """Partition -> tokens in all partitions before it, from one row (`part`, `total`) for each.

    The driver gets two numbers for each partition of the staged table, whatever that holds.
    """
    starts, at = {}, 0
    for part, total in sorted(map(tuple, totals.collect())):
        starts[part], at = at, at + total
    return starts


def tokenised(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """`id`, `part`, `part_start` (ids before the document in its partition) and `ids` of each row, staged."""
    encoder_here = encoder_source(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = encoder_here(), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [np.concatenate([encoder.encode(x.as_py() or ""), end]) for x in rows.column(1)]
                starts = at + np.cumsum([0, *map(len, ids)])
                at = int(starts[-1])
                columns = [
                    rows.column(0),
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(starts[:-1], pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "part_start", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return staged(rows.mapInArrow(encode, f"id {id_type}, part int, part_start long, ids binary"), "tokenised")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most `length` ids.

    Columns: the id, `start` (ids of the document before the piece), `length`, `ids_crc32`,
    `doc_tokens`, `sequence_id`, `offset` (place in the sequence) and, if `with_ids`, `ids`.
    Every sequence is full but the last.  A null or empty text is its end id alone.  Rows with the
    same id are packed as documents of their own; an empty table gives no pieces; other columns
    are ignored.  A very long text gives one row for each sequence that it reaches.
    """
    parts = tokenised(docs, tokenizer_file, id_col, text_col, end_id)
    totals = parts.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long"))
    starts = docs.sparkSession.sparkContext.broadcast(partition_starts(totals))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {k: [] for k in ("row", "start", "length", "crc", "total", "sequence", "offset", "ids")}
            for row, (part, part_start, data) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))):
                first, total, at = starts.value[part] + part_start, len(data) // 4, 0
                while at < total:
                    sequence, offset = divmod(first + at, length)
                    size = min(length - offset, total - at)
                    ids = data[4 * at : 4 * (at + size)]
                    for k, v in zip(rows, (row, at, size, zlib.crc32(ids), total, sequence, offset, ids)):
                        rows[k].append(v)
                    at += size
            long = [pa.array(rows[k], pa.int64()) for k in ("start", "length", "crc", "total", "sequence", "offset")]
            columns = [batch.column(0).take(pa.array(rows["row"], pa.int64())), *long]
            if with_ids:
                columns.append(pa.array([np.frombuffer(x, "<u4") for x in rows["ids"]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = [id_type, *["long"] * 6, *["array<int>"] * with_ids]
    pieces = parts.mapInArrow(cut, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
    return pieces.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in sequences of 1024 under the 50k byte-level vocabulary."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), with_ids=False)
