"""Removing long passages that occur more than once, with a sorted array of suffixes.

A string of LENGTH bytes that also starts anywhere else is a repeat.  Sorting the suffixes at every byte
would take hundreds of times the corpus, so one is sorted for each anchor: the place of the smallest
hash among the GRAM-byte strings of a window.  Equal windows have equal anchors.

1. Each anchor has a context, all text that its windows cover.  Windows whose gram is unique have no
   repeat, and those whose whole context occurs again are repeats; counting settles nearly all.
2. The suffixes at the anchors that remain are sorted within each partition, front-coded (each
   says how many bytes it shares with the one before), exchanged by range and merged by a loser tree,
   which starts every comparison behind the bytes already known to be equal.
3. Neighbours that share the gram are compared window by window.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import join_counted, read_documents
from creditgraph.session import staged

LENGTH = 400
GRAM = 200
FACTOR = 0xD6E8FEB86659FD93
PLACE = np.uint64((1 << 31) - 1)  # a text has fewer bytes than this
SAMPLED = 20  # suffixes of each partition that help to choose the ranges

Suffix = tuple[bytes, int]  # the suffix's bytes and the row it belongs to


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(FACTOR)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class TextHashes:
    """Hashes of any substrings of a text, from running sums of its bytes times powers of an odd number."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(self.powers) <= n:
            for name, factor in (("powers", FACTOR), ("inverses", pow(FACTOR, -1, 1 << 64))):
                steps = np.full(1 << (n + 1).bit_length(), factor, np.uint64)
                steps[0] = 1
                setattr(TextHashes, name, np.multiply.accumulate(steps))
        terms = BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.powers[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverses[starts])


def smallest_of_neighbours(x: np.ndarray, w: int) -> np.ndarray:
    """The smallest of every w neighbours, from running minimums in both directions of blocks of w."""
    blocks = np.full((-(-len(x) // w), w), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[: len(x)] = x
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - w + 1
    return np.minimum(back[:n], ahead[w - 1 : w - 1 + n])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of window starts with one anchor: first and last start, hash of the gram and of the context."""
    hashes = TextHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # the place in the lower bits makes the first of equal grams the smallest
    least = smallest_of_neighbours(grams & ~PLACE | at.astype(np.uint64), LENGTH - GRAM + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1
    context = mixed(hashes.of(first, last + LENGTH) + (last - first).astype(np.uint64))
    return first, last, grams[(least[first] & PLACE).astype(np.int64)].view(np.int64), context.view(np.int64)


def anchor_place(context: bytes) -> int:
    """Where the anchor's gram starts in its context; all windows have the same one, so the first tells."""
    at = np.arange(LENGTH - GRAM + 1)
    return int((TextHashes(context[:LENGTH]).of(at, at + GRAM) & ~PLACE).argmin())


def front_coded(suffixes: list[Suffix]) -> bytes:
    """Sorted suffixes, each as: bytes shared with the one before, own bytes, row, and the bytes not shared."""
    parts, before = [], b""
    for suffix, row in suffixes:
        shared = len(commonprefix([before, suffix]))
        parts += [np.array([shared, len(suffix), row], "<u4").tobytes(), suffix[shared:]]
        before = suffix
    return b"".join(parts)


def decoded(run: bytes) -> Iterator[tuple[int, bytes, int]]:
    """Shared bytes, suffix and row, in order."""
    at, suffix = 0, b""
    while at < len(run):
        shared, size, row = np.frombuffer(run, "<u4", 3, at).tolist()
        suffix = suffix[:shared] + run[at + 12 : at + 12 + size - shared]
        at += 12 + size - shared
        yield shared, suffix, row


def merged(runs: list[bytes]) -> Iterator[tuple[int, bytes, tuple[int, int]]]:
    """All suffixes of sorted runs in order, with what each shares with the one before and its run and row.

    A loser tree over the runs.  Every waiting suffix knows how many bytes it shares with the one that
    beat it: the one that shares more comes first, and only equals are compared, from there on.
    """
    sources = [decoded(r) for r in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()

    def following(run: int) -> list | None:
        entry = next(sources[run], None) if run < len(runs) else None
        return entry and [entry[0], entry[1], run, entry[2]]

    def play(x: list | None, y: list | None) -> tuple[list | None, list | None]:
        """Winner and loser; both share their first number of bytes with the last suffix that left."""
        if x is None or y is None:
            return (x, y) if y is None else (y, x)
        if x[0] != y[0]:
            return (x, y) if x[0] > y[0] else (y, x)
        at, a, b = x[0], x[1], y[1]
        shared = at + len(commonprefix([a[at:], b[at:]]))
        winner, loser = (x, y) if a[shared : shared + 1] <= b[shared : shared + 1] else (y, x)
        loser[0] = shared
        return winner, loser

    losers: list[list | None] = [None] * size
    level = [following(i) for i in range(size)]
    for i, entry in enumerate(level):
        if entry:
            entry[0] = 0
    while len(level) > 1:
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    best = level[0]
    while best:
        yield best[0], best[1], (best[2], best[3])
        node = (best[2] + size) // 2
        best = following(best[2])
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(contexts: list[bytes], places: list[int], times: list[int]) -> list[np.ndarray]:
    """For contexts with the same gram: which of each one's windows occur more than once among them all.

    `places` says where the gram starts, `times` how often the whole context occurs.
    """
    rows, keys = [], []
    for i, (context, place) in enumerate(zip(contexts, places)):
        starts = np.arange(len(context) - LENGTH + 1)
        rows.append(np.full(len(starts), i))
        # equal windows have the gram at the same distance
        keys.append(TextHashes(context).of(starts, starts + LENGTH) + (place - starts).astype(np.uint64))
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    _, inverse = np.unique(keys, return_inverse=True)
    again = np.bincount(inverse, weights=np.array(times)[rows])[inverse] > 1
    return np.split(again, np.flatnonzero(np.diff(rows)) + 1)


def runs_of(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place of every run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


def anchor_table(rows: DataFrame, kinds: str) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [x.as_py().encode() for x in part.column(2)]
                own = [(i, *anchors(x)) for i, x in enumerate(texts) if len(x) >= LENGTH]
                if not own:
                    continue
                at = pa.array(np.repeat([o[0] for o in own], [len(o[1]) for o in own]))
                first, last, gram, context = (np.concatenate(x) for x in list(zip(*own))[1:])
                longs = [pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(gram), pa.array(context)]
                columns = [part.column(0).take(at), part.column(1).take(at), *longs]
                yield pa.RecordBatch.from_arrays(columns, ["id", "version", "first", "last", "gram", "context"])

    return staged(rows.mapInArrow(found, f"{kinds}, first int, last int, gram long, context long"), "anchors")


def sorted_runs(splits: list[bytes]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sort each batch of suffixes and cut the run where the ranges begin."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            suffixes = sorted((c[p:], i) for i, (c, p) in enumerate(zip(batch["bytes"], batch["place"])))
            parts: dict[int, list[Suffix]] = {}
            for suffix, i in suffixes:
                parts.setdefault(bisect_right(splits, suffix[:GRAM]), []).append((suffix, i))
            for target, part in parts.items():
                rows = batch.iloc[[i for _, i in part]]
                run = front_coded([(s, k) for k, (s, _) in enumerate(part)])
                heads = [c[:p] for c, p in zip(rows["bytes"], rows["place"])]
                columns = {k: [rows[k].tolist()] for k in ("id", "version", "first", "times")}
                yield pd.DataFrame({"target": [target], "run": [run], "heads": [heads], **columns})

    return runs


def resolve_range(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one range and find the repeated windows among suffixes that share their gram."""
    found, group = [], []

    def close() -> None:
        if len(group) > 1:
            rows = [runs.iloc[run] for _, (run, _) in group]
            at = [k for _, (_, k) in group]
            heads = [bytes(r["heads"][k]) for r, k in zip(rows, at)]
            contexts = [h + suffix for h, (suffix, _) in zip(heads, group)]
            times = [r["times"][k] for r, k in zip(rows, at)]
            for r, k, again in zip(rows, at, repeated_windows(contexts, [len(h) for h in heads], times)):
                for a, b in runs_of(again):
                    found.append((r["id"][k], r["version"][k], r["first"][k] + a, r["first"][k] + b))
        group.clear()

    for shared, suffix, row in merged(runs["run"].tolist()):
        if shared < GRAM:
            close()
        group.append((suffix, row))
    close()
    return pd.DataFrame(found, columns=["id", "version", "first", "last"])


def repeated_starts(rows: DataFrame, id_type: str) -> DataFrame:
    """`id`, `version`, `first`, `last`: runs of places where a repeated string of LENGTH bytes starts."""
    kinds = f"id {id_type}, version long"
    table = anchor_table(rows, kinds)
    grams = table.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
    grams = staged(grams.where("n > 1").selectExpr("gram", "n", "a <> b as open"), "shared-grams")
    total = table.count()
    shared = staged(join_counted(table, grams, ["gram"], "n", total).drop("n"), "shared-anchors")
    contexts = shared.groupBy("gram", "context").agg(
        F.count(F.lit(1)).alias("times"), F.first("open").alias("open"), F.min(F.struct("id", "version", "first", "last")).alias("one")
    )
    contexts = staged(contexts, "contexts")
    again = contexts.where("times > 1").select("gram", "context", "times")
    settled = join_counted(shared, again, ["gram", "context"], "times", total).select("id", "version", "first", "last")

    wanted = contexts.where("open").select("one.*", "times").groupBy("id", "version").agg(
        F.collect_list(F.struct("first", "last", "times")).alias("wanted")
    )
    texts = rows.join(wanted.hint("shuffle_hash"), ["id", "version"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for id_, version, text, wanted in zip(*(batch[c] for c in ("id", "version", "text", "wanted"))):
                data = text.encode()
                for w in wanted:
                    context = data[w["first"] : w["last"] + LENGTH]
                    out.append((id_, version, w["first"], w["times"], context, anchor_place(context)))
            yield pd.DataFrame(out, columns=["id", "version", "first", "times", "bytes", "place"])

    pieces = staged(texts.mapInPandas(cut, f"{kinds}, first int, times long, bytes binary, place int"), "open-contexts")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a fixed number of short strings for each range, however many suffixes there are
    share = min(1.0, parts * SAMPLED / max(1, pieces.count()))
    gram = F.expr(f"substring(bytes, place + 1, {GRAM})")
    sample = sorted(bytes(r[0]) for r in pieces.where(F.rand(1) < share).select(gram).collect())
    splits = sample[SAMPLED::SAMPLED]
    lists = f"id array<{id_type}>, version array<long>, first array<int>, times array<long>"
    runs = pieces.mapInPandas(sorted_runs(splits), f"target int, run binary, heads array<binary>, {lists}")
    opened = runs.groupBy("target").applyInPandas(resolve_range, f"{kinds}, first int, last int")
    return settled.union(opened)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, `n_bytes`, `n_removed`, `n_spans` and `kept`, the bytes that remain.

    Every byte goes that a string of LENGTH bytes covers which also starts anywhere else, in the same text or
    another; nothing stays of such a passage.  Strings are judged on the texts as given.  A null
    text counts as empty.  Equal rows are repeats of each other.  Rows without an id stay whole and
    count nowhere.  An empty table gives none.
    The kept bytes need not be valid UTF-8 where a passage ends inside a character.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    starts = repeated_starts(rows.where("id is not null"), id_type)
    spans = starts.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept, at, removed = text.as_py().encode(), [], 0, []
                for first, last in sorted((s["first"], s["last"] + LENGTH) for s in spans.as_py() or ()):
                    if removed and first <= removed[-1][1]:
                        removed[-1][1] = max(last, removed[-1][1])
                    else:
                        removed.append([first, last])
                for first, last in removed:
                    kept.append(data[at:first])
                    at = last
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), len(removed), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out) if out else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans.hint("shuffle_hash"), ["id", "version"], "left").select("id", "text", "spans")
    kept = joined.mapInArrow(cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur more than once.

    `kept_text` is the text that remains; half a character at the edge of a passage becomes U+FFFD there.
    """
    found = without_repeats(read_documents(spark, data_dir))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    digest = F.sha2("kept", 256)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"), text.alias("kept_text"))
