"""Token counts of whole texts under a SentencePiece BPE model, without making identifiers.

Merging starts from single characters.  A heap gives the adjacent pair whose merged piece has
the best rank, a linked list joins it, and each merge makes the text one token shorter, so the
count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections.abc import Iterator
from operator import concat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditgraph.llm.corpus import once_per_worker, read_bytes, read_documents, tokenizer_path

MARK = "▁"  # stands for a space in pieces
CACHED_WORDS = 400_000
TOKEN_LIMIT = 4096


class PieceCounter(dict):
    """Word -> number of pieces of that word after a space; words are added when first asked for.

    Fits BPE models with byte fallback and no user-defined pieces.  Two neighbouring characters
    that no piece has side by side never merge, so a text falls into fragments there.  Where that
    holds for every start of a word, counts of frequent words and fragments are remembered;
    otherwise the whole text is merged at once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        usable = (i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)))
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in usable}
        whole = any(MARK in piece.lstrip(MARK) for piece in self.rank)
        self.chunks = re.compile("(?s).+" if whole else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.by_word = not whole
        self.adjacent = {piece[i : i + 2] for piece in self.rank for i in range(len(piece) - 1)}
        self.fragments: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        count = self.fragmented_size(MARK + word)
        if len(self) < CACHED_WORDS:
            self[word] = count
        return count

    def fragmented_size(self, chunk: str) -> int:
        adjacent, known, total, start = self.adjacent, self.fragments, 0, 0
        cuts = [i for i, pair in enumerate(map(concat, chunk, chunk[1:]), 1) if pair not in adjacent]
        for stop in [*cuts, len(chunk)]:
            fragment = chunk[start:stop]
            if (count := known.get(fragment)) is None:
                count = self.merged_size(fragment)
                if len(known) < CACHED_WORDS and len(fragment) < 100:
                    known[fragment] = count
            total, start = total + count, stop
        return total

    def count(self, text: str) -> int:
        marked = self.processor.normalize(text)
        if self.by_word and marked[:1] == MARK and MARK + MARK not in marked and marked[-1] != MARK:
            return sum(map(self.__getitem__, marked[1:].split(MARK)))
        return sum(map(self.fragmented_size, self.chunks.findall(marked)))

    def merged_size(self, chunk: str) -> int:
        rank, n = self.rank, len(chunk)
        symbols = sum(1 if c in rank else len(c.encode()) for c in chunk)
        end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once it is merged away
        before = list(range(-1, n))
        heap = [(rank[pair], i, i + 2) for i in range(n - 1) if (pair := chunk[i : i + 2]) in rank]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue  # one of the two has merged with another neighbour since
            merges += 1
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (r := rank.get(chunk[left : end[stop]])) is not None:
                    heapq.heappush(heap, (r, left, end[stop]))
            if left and (r := rank.get(chunk[before[left] : stop])) is not None:
                heapq.heappush(heap, (r, before[left], stop))
        return symbols - merges


def count_tokens(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Per row: its id, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    A null text counts as empty and has no tokens.  Rows with the same id or text each give a
    row, an empty table gives none, and other columns are ignored.  No row meets another, so
    there is no shuffle, and a very long text costs memory in proportion to its own length.
    """
    model, key = docs.sparkSession.sparkContext.broadcast(read_bytes(model_path)), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_worker(key, lambda: PieceCounter(model.value))
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            tokens = [counter.count(x) if x else 0 for x in texts]
            columns = [
                batch.column(0),
                pa.array([len(x.encode()) for x in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    )
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k piece model."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))
