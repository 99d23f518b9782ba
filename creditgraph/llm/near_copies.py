"""Near copies: documents whose sets of word n-grams have a Jaccard similarity of THRESHOLD or more.

Links are found by T-occurrence search.  A document that is similar enough to a set of n shingles has at
least T of them, so in the inverted index of a block it stands on T of the n lists.  DivideSkip puts the
longest lists aside, merges the short ones by sorting and looks up the few candidates
that this leaves in the long ones by binary search.  Every distinct set searches all others, so a group
of near copies costs the square of its members; its links are counted where they are found, never stored.

Blocks come from keys that two linked documents share with near certainty (see BANDS).  What the keys
connect is searched together, in one block or, beyond BLOCK_SHINGLES, in all pairs of its blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import once_per_worker, read_documents
from creditgraph.operators.components import component_roots
from creditgraph.session import staged

WORDS = 5
THRESHOLD = 80  # per cent
#: Each key joins ROWS minimum hashes.  At the threshold two documents share none of the keys with a
#: probability of (1 - 0.8 ** 4) ** 40 = 3e-10, and with less above it.
BANDS, ROWS = 40, 4
BLOCK_SHINGLES = 2_000_000
CACHED_WORDS = 400_000

_odd = np.random.default_rng(5).integers(0, 2**63, WORDS + ROWS + BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_FACTORS, ROW_FACTORS, HASH_FACTORS = np.split(_odd, [WORDS, WORDS + ROWS])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def shingles(text: str | None, words: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of the text's WORDS-word shingles, A-Z in lower case.

    With fewer words the whole sequence is the only shingle; without any there is none.
    """
    found = (text or "").encode().lower().split()  # splits at the space and \\x09-\\x0D
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    size = min(WORDS, len(hashes))
    windows = len(hashes) - size + 1
    total = sum(hashes[i : i + windows] * WORD_FACTORS[i] for i in range(size))
    return np.unique(mixed(total + np.uint64(size)))


def set_digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def meeting_keys(found: np.ndarray) -> np.ndarray:
    """BANDS keys of a set, each from the smallest of its members under ROWS different orders."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 2048):
        least = np.minimum(least, (HASH_FACTORS[:, None] * found[None, i : i + 2048]).min(axis=1))
    bands = (mixed(least).reshape(BANDS, ROWS) * ROW_FACTORS).sum(axis=1, dtype=np.uint64)
    return mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar_sets(sets: list[np.ndarray], sides: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every set: its place, the places of all sets similar to it, and those of them first reached from it.

    What is reached from a set searches next, so the pairs of a set and what it reached are a forest that
    connects all that similar pairs connect.  With `sides`, only pairs whose sides differ count.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    distinct, stops = tokens[starts], np.r_[starts[1:], len(tokens)]
    new = np.ones(len(sets), bool)

    def similar(me: int) -> np.ndarray:
        own = sets[me]
        lists = np.searchsorted(distinct, own)
        a, b = starts[lists], stops[lists]
        needed = -(-THRESHOLD * len(own) // 100)  # members of `own` that any similar set has
        ranked = np.argsort(b - a, kind="stable")
        short, long = np.split(ranked, [len(own) - needed + 1])  # a similar set is on one of the short lists at least
        several = [owners[a[i] : b[i]] for i in short if b[i] - a[i] > 1]
        if not several:
            return np.zeros(0, int)
        found, hits = np.unique(np.concatenate(several), return_counts=True)
        overlap = -(-THRESHOLD * (len(own) + sizes[found]) // (100 + THRESHOLD))
        able = (found != me) & (np.minimum(len(own), sizes[found]) >= overlap)
        if sides is not None:
            able &= sides[found] != sides[me]
        for k, i in enumerate(long):
            if k % 16 == 0:  # drop those that the remaining lists can't bring to the needed overlap
                able &= hits + (len(long) - k) >= overlap
                found, hits, overlap = found[able], hits[able], overlap[able]
                able = np.ones(len(found), bool)
                if not len(found):
                    return found
            holders = owners[a[i] : b[i]]
            hits = hits + (holders[np.minimum(np.searchsorted(holders, found), len(holders) - 1)] == found)
        return found[able & (hits >= overlap)]

    for first in range(len(sets)):
        waiting = [first] if new[first] else []
        new[first] = False
        while waiting:
            me = waiting.pop()
            found = similar(me)
            reached = found[new[found]]
            new[reached] = False
            waiting.extend(reached.tolist())
            yield me, found, reached


def word_hashes() -> WordHashes:
    return once_per_worker("word hashes", WordHashes)


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`id`, `node` (digest of the shingle set, null without shingles), `n_shingles` and `keys`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_hashes()
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words)
                sizes.append(len(found))
                nodes.append(set_digest(found) if len(found) else None)
                keys.append(meeting_keys(found) if len(found) else None)
            columns = [batch.column(0), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "n_shingles", "keys"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(sign, f"id {id_type}, node binary, n_shingles long, keys array<long>")


def block_search() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rows with `b` connect `a` and `b`; those without give the number of documents that `a` is linked with."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        words, found = word_hashes(), {}
        for node, text, block, copies in zip(rows["node"], rows["text"], rows["block"], rows["copies"]):
            own = shingles(text, words)
            if set_digest(own) == node:  # else another text under the same id
                found[bytes(node)] = own, block, copies
        names, sets = list(found), [s for s, _, _ in found.values()]
        sides, copies = np.array([b for _, b, _ in found.values()]), np.array([c for _, _, c in found.values()])
        links = []
        for me, others, reached in similar_sets(sets, sides if rows["i"].iloc[0] != rows["j"].iloc[0] else None) if sets else ():
            if len(others):
                links.append((names[me], None, int(copies[others].sum())))
                links.extend((names[me], names[other], 0) for other in reached)
        return pd.DataFrame(links, columns=["a", "b", "n"])

    return search


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, `n_shingles`, `component_id`, the smallest id that links lead to, and `n_links`.

    Two documents are linked when 100 * shared shingles >= 80 * all their shingles; `n_links` is the number
    of other rows that a row is linked with itself.  A null text or one without words has no shingles
    and is linked with nothing, so its component is its own id.
    Rows with equal ids each give a row; an empty table gives none; other columns are ignored.
    """
    signed = staged(signatures(docs, id_col, text_col), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("holder"),
        F.count(F.lit(1)).alias("copies"),
        F.first("n_shingles").alias("size"),
        F.first("keys").alias("keys"),
    )
    nodes = staged(nodes, "shingle-sets")
    keys = nodes.select("node", F.explode("keys").alias("key"))
    heads = keys.groupBy("key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    clusters = component_roots(keys.join(heads, "key").select("a", F.col("node").alias("b")))

    members = clusters.join(nodes.drop("keys"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    placed = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda x: F.struct(F.least("block", x).alias("i"), F.greatest("block", x).alias("j")),
    )
    texts = docs.select(docs[id_col].alias("holder"), docs[text_col].alias("text"))
    sought = texts.join(placed.hint("shuffle_hash"), "holder").select("root", "node", "text", "block", "copies", F.inline(others))
    links = staged(sought.groupBy("root", "i", "j").applyInPandas(block_search(), "a binary, b binary, n long"), "links")
    counted = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))

    linked = component_roots(links.where("b is not null")).join(nodes.select("node", "holder"), "node")
    smallest = linked.groupBy("root").agg(F.min("holder").alias("component_id"))
    components = linked.join(smallest, "root").select("node", "component_id")
    alone = nodes.join(components, "node", "left").join(counted, "node", "left").select(
        "node",
        F.coalesce("component_id", "holder").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
    )
    return signed.drop("keys").join(alone, "node", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay: of each group of linked documents, the one with the smallest id."""
    found = near_copies(docs, id_col, text_col).where(~F.col(id_col).eqNullSafe(F.col("component_id")))
    dropped = found.select(F.col(id_col).alias("dropped")).distinct()
    return docs.join(dropped.hint("shuffle_hash"), docs[id_col] == dropped["dropped"], "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_documents(spark, data_dir))
