"""Exact deduplication by merging runs of digests in a tree.

Documents are dealt into runs.  Each run is reduced to one row for each distinct text: its digest, the
id that would stay and the number of rows.  In every round FAN_IN neighbouring runs exchange
their rows by digest and are merged by aggregation, until one run is left.  The results then go
back down the same tree, so no join or group ever sees more than FAN_IN rows of a text, or one
run's, even if a third of all documents are copies of one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents
from creditgraph.session import staged

FAN_IN = 8
#: What makes two texts equal: SHA-256, confirmed by the length and a second hash.
TEXT_KEY = ["digest", "n_bytes", "second_hash"]


def merged_runs(rows: DataFrame) -> DataFrame:
    """One row for each run and text from partial ones."""
    together = rows.repartition("run", "digest").sortWithinPartitions("run", "digest")
    return together.groupBy("run", *TEXT_KEY).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents have the same text, and which one of each group stays.

    One row for each document: its id, `keep_id` (the largest id with that text), `group_size` (rows
    with that text), `kept`, `text_sha256` and `copies` (rows with both that id and text, given as
    one).  Texts are compared as they are; null counts as empty.  Rows with one id and different
    texts are different documents.  A null id stays only if all with its text are null.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    levels = 1
    while FAN_IN**levels < int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        levels += 1
    leaves = staged(
        docs.select(
            docs[id_col].alias("id"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("second_hash"),
        )
        .groupBy("id", *TEXT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("run", F.pmod(F.xxhash64("id"), F.lit(FAN_IN**levels))),
        "digests",
    )
    first = leaves.groupBy("run", *TEXT_KEY).agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    tree = [staged(first, "runs")]
    for _ in range(levels):
        halved = tree[-1].withColumn("run", F.floor(F.col("run") / FAN_IN))
        tree.append(staged(merged_runs(halved), "runs"))

    def inherit(below: DataFrame, above: DataFrame, fan_in: int) -> DataFrame:
        found = above.withColumnRenamed("run", "upper")
        return below.withColumn("upper", F.floor(F.col("run") / fan_in)).join(found, ["upper", *TEXT_KEY]).drop("upper")

    result = tree.pop()
    while tree:
        result = inherit(tree.pop().select("run", *TEXT_KEY), result, FAN_IN)
    return inherit(leaves, result, 1).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "copies",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with their columns: one for each distinct text."""
    found = exact_copies(docs, id_col, text_col).where("kept")
    found = found.select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("sha256"), "copies")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("id"),
        F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256).alias("sha256"),
    )
    same = rows["id"].eqNullSafe(found["kept_id"]) & (rows["sha256"] == found["sha256"])
    stay = rows.join(found.hint("shuffle_hash"), same).select("row", "id", rows["sha256"], "copies")
    repeated = stay.where("copies > 1").dropDuplicates(["id", "sha256"])
    return stay.where("copies = 1").union(repeated).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the largest id of each text stays."""
    return exact_copies(read_documents(spark, data_dir))
