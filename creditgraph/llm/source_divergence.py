"""How the sources of each language differ in their words.

Every language keeps the terms that occur in enough of its documents.  A group, the documents of one
source in one language, gives each kept term a smoothed share of its words, and two groups differ by
the sum of (p - q)^2 / (p + q) over these shares.  The terms a source uses more than its language does
show what sets it apart.

1. One pass over the texts counts the documents of each term.
2. The kept terms, sorted, become transducers (see `transducer`), each of a bounded part of the vocabulary.
3. Texts run through them once more to count every kept term in every group.  A term is then a
   number in lexicographic order, which parts the terms into blocks and breaks ties.
4. Each block of terms is compared between all sources of its language; the sums over blocks add up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents
from creditgraph.llm.transducer import Transducer, Vocabulary
from creditgraph.session import staged

#: Runs of ASCII letters and of bytes beyond ASCII, so of all characters beyond it.
WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCS = 10
TOP_TERMS = 10
SHARD_BYTES = 32 << 20  # of kept terms in one transducer
PASS_BYTES = 128 << 20  # of transducers that a task holds; more take a further pass over the texts
BUILT = {"first": pa.binary(), "n": pa.int64(), "bytes": pa.int64(), "parts": pa.list_(pa.binary())}
BLOCK_CELLS = 1 << 18  # terms times sources compared at once
HELD_TERMS = 500_000  # counts that a task gathers before it passes them on
SCALE = 1_000_000_000
FACTORS = (31_250, 32_000)  # their product is SCALE; in two steps no number outgrows 64 bits


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / total), exactly, for totals below 2.9e14."""
    whole, rest = np.divmod((counts + 2) * FACTORS[0], totals)
    return 1 + whole * FACTORS[1] + rest * FACTORS[1] // totals


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def words(text: str) -> list[bytes]:
    """The terms of a text as UTF-8, with A-Z in lower case."""
    return WORD.findall(text.encode().lower())


def term_key(lang: str, term: bytes) -> bytes:
    """Language and term in one; a term has no zero byte, so the last one parts them."""
    return lang.encode() + b"\0" + term


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """`lang` and `key` (see `term_key`) of every term in at least `min_docs` documents of its language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flushed() -> pa.RecordBatch:
            rows = [(lang, term_key(lang, term), n) for lang, terms in held.items() for term, n in terms.items()]
            held.clear()
            kinds = [pa.string(), pa.binary(), pa.int64()]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 3, kinds)]
            return pa.RecordBatch.from_arrays(columns, ["lang", "key", "docs"])

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                held[lang.as_py()].update(set(words(text.as_py())))
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield flushed()
        yield flushed()

    found = docs.select("text", "lang").mapInArrow(counted, "lang string, key binary, docs long")
    total = found.groupBy("lang", "key").agg(F.sum("docs").alias("docs"))
    return staged(total.where(F.col("docs") >= min_docs).select("lang", "key"), "kept-terms")


def vocabularies(kept: DataFrame) -> Iterator[Vocabulary]:
    """The kept terms as transducers, as many at a time as a task can hold."""
    size = kept.agg(F.sum(F.octet_length("key"))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first = 0, b""

        def keys() -> Iterator[bytes]:
            nonlocal n, first
            for batch in batches:
                for key in batch.column(0).to_pylist():
                    first = first or key
                    n += 1
                    yield key

        t = Transducer.of(keys())
        if n:
            parts = [t.keys.tobytes(), t.targets.tobytes(), t.skips.tobytes(), t.final.tobytes()]
            row = {"first": first, "n": n, "bytes": sum(map(len, parts)), "parts": parts}
            yield pa.RecordBatch.from_pylist([row], pa.schema(BUILT))

    ranges = kept.select("key").repartitionByRange(1 + size // SHARD_BYTES, "key").sortWithinPartitions("key")
    built = staged(ranges.mapInArrow(build, "first binary, n long, bytes long, parts array<binary>"), "transducers")
    heads = sorted(built.select("first", "n", "bytes").collect())
    before, held = 0, 0
    starts, passes = {}, defaultdict(list)
    for first, n, size in heads:
        starts[first] = before
        passes[held // PASS_BYTES].append(first)
        before, held = before + n, held + size
    kinds = (np.int64, np.int32, np.int64, bool)
    for firsts in passes.values():
        rows = built.where(F.col("first").between(F.lit(firsts[0]), F.lit(firsts[-1]))).select("first", "parts").collect()
        yield Vocabulary(
            [
                (bytes(first), starts[first], Transducer(*(np.frombuffer(part, kind) for part, kind in zip(parts, kinds))))
                for first, parts in sorted(rows)
            ]
        )


def term_counts(docs: DataFrame, kept: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, DataFrame]:
    """How often each term of the vocabulary occurs in a group (`lang`, `source`, `ordinal`, `n`), and the
    terms themselves (`ordinal`, `term`)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
        size = 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, sources in held.items():
                terms = sorted(set().union(*sources.values()))
                ordinals = shared.value.ordinals([term_key(lang, term) for term in terms])
                known = {term: ordinal for term, ordinal in zip(terms, ordinals.tolist()) if ordinal >= 0}
                for source, counts in sources.items():
                    found = [(known[term], n) for term, n in counts.items() if term in known]
                    columns = [
                        pa.array([lang] * len(found), pa.string()),
                        pa.array([source] * len(found), pa.string()),
                        *(pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], []))),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "ordinal", "n"])
            held.clear()

        for batch in batches:
            for text, lang, source in zip(*(batch.column(i) for i in range(3))):
                counts = held[lang.as_py()][source.as_py()]
                size -= len(counts)
                counts.update(words(text.as_py()))
                size += len(counts)
                if size > HELD_TERMS:
                    yield from flushed()
                    size = 0
        yield from flushed()

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = sorted(batch.column(0).to_pylist())
            ordinals = shared.value.ordinals(keys)
            found = [(o, key.partition(b"\0")[2].decode()) for o, key in zip(ordinals.tolist(), keys) if o >= 0]
            columns = [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["ordinal", "term"])

    found = docs.select("text", "lang", "source").mapInArrow(counted, "lang string, source string, ordinal long, n long")
    counts = staged(found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "term-counts")
    terms = staged(kept.select("key").mapInArrow(numbered, "ordinal long, term string"), "terms")
    shared.destroy()
    return counts, terms


def compared(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """One block of a language's terms: what each adds to every pair of sources, and each source's own top terms."""
    columns = ["lang", "source", "part", "item", "ordinal", "value"]  # terms go by their ordinals
    if counts.empty or groups.empty:
        return pd.DataFrame([], columns=columns)
    lang, n_terms, names, totals = groups.loc[0, ["lang", "n_terms", "sources", "totals"]]
    ordinals, row = np.unique(counts["ordinal"], return_inverse=True)
    n = np.zeros((len(ordinals), len(names)), np.int64)
    n[row, pd.Index(names).get_indexer(counts["source"])] = counts["n"]
    p, q = shares(n, totals + 2 * n_terms), shares(n.sum(1), totals.sum() + 2 * n_terms)
    found = []
    for k, name in enumerate(names):
        sums = differences(p[:, [k]], p).sum(0)
        found += [(lang, name, "pair", other, None, int(v)) for other, v in zip(names, sums) if other != name]
        own = np.flatnonzero((n[:, k] > 0) & (p[:, k] > q))
        value = differences(p[own, k], q[own])
        best = np.lexsort((own, -value))[:TOP_TERMS]  # terms lie in lexicographic order
        found += [(lang, name, "term", None, ordinals[i], int(v)) for i, v in zip(own[best], value[best])]
    return pd.DataFrame(found, columns=columns).astype({"ordinal": "Int64"})


def source_divergence(
    docs: DataFrame, min_docs: int = MIN_DOCS, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """`lang`, `source`, `part`, `item`, `value`, `rank`: how each source differs from the others and which terms it favours.

    Part `pair` has a row for every other source of the language, `term` the ten terms that stand out
    most.  Ranks start at 1 in each part, equal values in the order of their items.  Null text, language and
    source count as ''.  A language without kept terms gives its pairs the value 0.  Repeated rows
    count each time; a lone source has no pairs; an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(
        *(F.coalesce(docs[c].cast("string"), F.lit("")).alias(k) for k, c in (("text", text_col), ("lang", lang_col), ("source", source_col)))
    )
    kept = kept_terms(docs, min_docs)
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    texts = docs.sparkSession.createDataFrame([], "ordinal long, term string")
    for vocabulary in vocabularies(kept):
        more, terms = term_counts(docs, kept, vocabulary)
        counts, texts = counts.unionByName(more), texts.unionByName(terms)

    sizes = docs.select("lang", "source", F.lit(0).cast("long").alias("n")).distinct().unionByName(counts.select("lang", "source", "n"))
    groups = sizes.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = F.array_sort(F.collect_list(F.struct("source", "total")))
    langs = groups.groupBy("lang").agg(sources.alias("s")).join(kept.groupBy("lang").agg(F.count("key").alias("n_terms")), "lang", "left")
    langs = staged(langs.selectExpr("lang", "n_terms", "s.source as sources", "s.total as totals"), "languages")

    height = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_CELLS) / F.size("sources")))
    blocks = counts.join(langs.select("lang", height.alias("height")), "lang").withColumn("block", F.expr("ordinal div height"))
    heads = blocks.select("lang", "block").distinct().join(langs, "lang").toDF("lang", "block", *langs.columns[1:])
    found = blocks.groupBy("lang", "block").cogroup(heads.groupBy("lang", "block")).applyInPandas(
        compared, "lang string, source string, part string, item string, ordinal long, value long"
    )
    found = staged(found, "compared-terms")

    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    every = langs.select("lang", "sources", F.explode("sources").alias("source"))
    every = every.select("lang", "source", F.explode("sources").alias("item")).where("source <> item")
    pairs = every.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    group = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "ordinal")))
    terms = terms.where(F.col("rank") <= TOP_TERMS).drop("item").join(texts.withColumnRenamed("term", "item"), "ordinal")
    return pairs.unionByName(terms.drop("ordinal"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return source_divergence(read_documents(spark, data_dir))
