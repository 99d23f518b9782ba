"""Token-id files held as wavelet matrices.

Each shard of documents, in ascending order of id, is one file.  It stores the shard's token ids
as one bit-plane for each binary digit, most significant first; after each plane the ids with a 0
in it move ahead of those with a 1.  Blocks of a plane are compressed on their own and carry
the number of ones before them, so a token, the count of an id up to a place, or the places
where it occurs are found by reading one block of each plane instead of the whole file.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents, tokenizer_path
from creditgraph.llm.encoding import encoder_source
from creditgraph.llm.packing import partition_starts
from creditgraph.session import fresh_folder

MAGIC = b"WVM1"
BLOCK_BITS = 1 << 16
SHARD_TOKENS = 4_000_000
END_ID = 0


def write_shard(ids: np.ndarray, header: dict) -> bytes:
    """The file of one shard: magic, header length, header (JSON), block directory, blocks.

    `header` may hold anything that JSON can; the directory has, for each block, where it ends
    and the ones before it in its plane.
    """
    levels = max(1, int(ids.max(initial=0)).bit_length())
    packer, blocks, ends, ones_before, zeros, at = zstandard.ZstdCompressor(level=1), [], [], [], [], 0
    for level in reversed(range(levels)):
        bits = (ids >> level & 1).astype(bool)
        seen = 0
        for i in range(0, len(bits), BLOCK_BITS):
            block = bits[i : i + BLOCK_BITS]
            blocks.append(packer.compress(np.packbits(block, bitorder="little").tobytes()))
            at += len(blocks[-1])
            ends.append(at)
            ones_before.append(seen)
            seen += int(np.count_nonzero(block))
        zeros.append(len(bits) - seen)
        ids = np.concatenate([ids[~bits], ids[bits]])
    head = json.dumps(header | {"size": len(ids), "zeros": zeros}).encode()
    directory = np.array([ends, ones_before], "<u8").tobytes()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, directory, *blocks])


class WaveletShard:
    """Reads one shard; `data` may be bytes or a memory map."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet token file")
        (n,) = struct.unpack("<I", data[4:8])
        self.header = json.loads(bytes(data[8 : 8 + n]))
        self.size, self.zeros = self.header["size"], self.header["zeros"]
        self.per_level = -(-self.size // BLOCK_BITS)
        count = self.per_level * len(self.zeros)
        self.ends, self.before = np.frombuffer(data, "<u8", 2 * count, 8 + n).reshape(2, count)
        self.data, self.base = data, 8 + n + 16 * count
        self.unpacker = zstandard.ZstdDecompressor()

    def block(self, level: int, i: int) -> np.ndarray:
        k = level * self.per_level + i
        start = self.base + (int(self.ends[k - 1]) if k else 0)
        raw = self.unpacker.decompress(self.data[start : self.base + int(self.ends[k])])
        return np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little")[: self.size - i * BLOCK_BITS]

    def ones(self, level: int, i: int) -> int:
        """Ones in the first `i` bits of a plane."""
        if i >= self.size:
            return self.size - self.zeros[level]
        k, rest = divmod(i, BLOCK_BITS)
        return int(self.before[level * self.per_level + k]) + int(self.block(level, k)[:rest].sum())

    def place(self, level: int, bit: int, nth: int) -> int:
        """Where the bit `bit` stands for the `nth` time (from 0) in a plane."""
        first = self.before[level * self.per_level : (level + 1) * self.per_level].astype(np.int64)
        before = first if bit else np.arange(self.per_level) * BLOCK_BITS - first
        k = int(np.searchsorted(before, nth, "right")) - 1
        return k * BLOCK_BITS + int(np.flatnonzero(self.block(level, k) == bit)[nth - before[k]])

    def token(self, i: int) -> int:
        """The id at place `i`."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.block(level, i // BLOCK_BITS)[i % BLOCK_BITS])
            value = value << 1 | bit
            i = zeros + self.ones(level, i) if bit else i - self.ones(level, i)
        return value

    def interval(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of `token` before place `stop` stand after the last plane."""
        start = 0
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self.ones(level, start), self.ones(level, stop)
            bit = token >> (len(self.zeros) - 1 - level) & 1
            start, stop = (zeros + a, zeros + b) if bit else (start - a, stop - b)
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of `token` before place `stop`, or in all."""
        start, end = self.interval(token, self.size if stop is None else stop)
        return end - start

    def find(self, token: int, nth: int) -> int:
        """The place of the `nth` occurrence (from 0) of `token`."""
        start, stop = self.interval(token, self.size)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        at = start + nth
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            at = self.place(level, bit, at - self.zeros[level] if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in their order, by undoing the moves from the last plane to the first."""
        ids = np.zeros(self.size, "<u4")
        for level in reversed(range(len(self.zeros))):
            blocks = [self.block(level, i) for i in range(self.per_level)]
            bits = np.concatenate(blocks).astype(bool) if blocks else np.zeros(0, bool)
            back = np.empty_like(ids)
            back[~bits], back[bits] = ids[: self.zeros[level]], ids[self.zeros[level] :]
            ids = back | bits.astype("<u4") << np.uint32(len(self.zeros) - 1 - level)
        return ids


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the documents' ids, each closed by `end_id`, as wavelet files into `folder`.

    Files hold ascending ids of documents (nulls first, equal ones by text) and about
    `shard_tokens` tokens, more only where a single document is longer.  A null or empty text is
    its end id alone; an empty table gives no token files.  Ids of documents must be integers or
    strings.  Spark's own writer stores the files, so any storage that it reaches will do and a
    repeated task leaves no second copy; it ends each file with a line feed.
    """
    encoder_here = encoder_source(docs.sparkSession, tokenizer_file)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_here(), TaskContext.get().partitionId()
        end, start = np.array([end_id], "<u4"), 0
        names, ids, size = [], [], 0

        def closed() -> pa.RecordBatch:
            header = {"part": part, "part_start": start, "docs": names, "lengths": [len(x) for x in ids]}
            return pa.RecordBatch.from_arrays([pa.array([write_shard(np.concatenate(ids), header)], pa.binary())], ["file"])

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                ids.append(np.concatenate([encoder.encode(text.as_py() or ""), end]))
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield closed()
                    names, ids, start, size = [], [], start + size, 0
        if ids:
            yield closed()

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = ordered.mapInArrow(shards, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Every document in the files of `folder`: `id`, `start` (ids of all documents before it),
    `n_tokens` and `ids_crc32` (of its ids as little-endian unsigned 32-bit integers)."""
    files = spark.read.format("binaryFile").load(folder).where("length > 1").select("content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletShard(x.as_buffer()).header for x in batch.column(0)]
            totals = [[h["part"] for h in found], [h["size"] for h in found]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in totals], ["part", "total"])

    totals = files.mapInArrow(heads, "part long, total long").groupBy("part").agg(F.sum("total"))
    starts = spark.sparkContext.broadcast(partition_starts(totals))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = WaveletShard(data.as_buffer())
                head, ids = shard.header, shard.tokens()
                stops = np.cumsum(head["lengths"])
                first = starts.value[head["part"]] + head["part_start"]
                crc = [zlib.crc32(ids[b - n : b]) for b, n in zip(stops, head["lengths"])]
                longs = [first + stops - head["lengths"], head["lengths"], crc]
                columns = [pa.array(head["docs"], id_arrow), *(pa.array(x, pa.int64()) for x in longs)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    id_arrow = pa.string() if id_type == "string" else {"int": pa.int32()}.get(id_type, pa.int64())
    return files.mapInArrow(documents, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet token files and list what reading them back gives."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).withColumnRenamed("id", "doc_id")
