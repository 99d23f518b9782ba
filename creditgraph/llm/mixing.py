"""Mixing sources to target weights by Poisson replication.

Each source should make up a given share of the mixture's text.  That share, over the source's
own size, is the mean number of times that its documents should appear.  Every document draws
its own number of copies from a Poisson distribution with that mean: a hash of its id and the seed
gives a fixed number between 0 and 1, which the distribution's cumulative sums turn into a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents

#: Without given weights, a source weighs its size to this power, so large ones dominate less.
FLATTENING = 0.7
CHUNK = 64  # a mean above this is drawn as a sum of smaller ones


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def poisson_count(mean: Column, draw: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds `draw`; `mean` is at most CHUNK."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("k"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), (s["sum"] + p).alias("sum"), (s["k"] + (s["sum"] <= draw).cast("int")).alias("k"))

    terms = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(terms, start, step, lambda s: s["k"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None, source_col: str, text_col: str) -> DataFrame:
    """`source_key` and `rate`, the mean number of copies; the mixture is as large as the corpus."""
    size = F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1)).alias("size")
    sizes = docs.groupBy(docs[source_col].cast("string").alias("source_key")).agg(size)
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighed = sizes.join(given, F.col("source_key") == F.col("name"), "left").na.fill(0.0, ["weight"])
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size"))
    return weighed.join(F.broadcast(totals)).select("source_key", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of `docs`, each repeated by its Poisson count, in an order shuffled over the whole.

    `weights` gives shares of text by source and need not add up to 1; sources that it leaves out
    do not appear.  Without it, a source weighs its size to the power FLATTENING.  Columns stay as
    they are.  A null source is a source of its own (under given weights it does not appear); null
    texts weigh one byte; rows with equal ids draw equal counts; an empty table gives an empty one.
    """
    rates = source_rates(docs, weights, source_col, text_col)
    names = docs.columns
    row = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), docs[id_col].alias("id"),
                      docs[source_col].cast("string").alias("source"))
    rated = row.join(rates, F.col("source").eqNullSafe(F.col("source_key")))
    chunks = F.greatest(F.ceil(F.col("rate") / CHUNK), F.lit(1)).cast("int")
    draws = F.transform(
        F.sequence(F.lit(1), F.col("chunks")),
        lambda i: poisson_count(F.col("rate") / F.col("chunks"), uniform(seed, F.col("id"), i)),
    )
    counted = rated.withColumn("chunks", chunks).withColumn("copies", F.aggregate(draws, F.lit(0), lambda a, b: a + b))
    repeated = counted.where("copies > 0").select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("copy"))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*[F.col("row")[c].alias(c) for c in names])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less than their size."""
    return mix_sources(read_documents(spark, data_dir))
