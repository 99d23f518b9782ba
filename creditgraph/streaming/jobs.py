"""Streaming jobs: landing, catalogue upserts, edge weights, first-seen edges and daily counts.

Each job is a class holding its output folders with a `handle(batch,
batch_id)` method for `foreachBatch` and a `result()` or `edges()` that reads the merged
state back.  Every handler writes only `batch_id=N` folders, so a replayed
batch is idempotent.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.operators import catalogue, pairs
from creditgraph.operators.mentions import clean_mentions
from creditgraph.sources import xml
from creditgraph.sources.catalogue import CATALOGUE_SCHEMA
from creditgraph.streaming.exports import FoldedLog, read_log, run_stream, write_batch
from creditgraph.streaming.key_state import MEMBER_SCHEMA, touched_members

REJECT_SCHEMA = "chunk_id BIGINT, export_file STRING, exported_at TIMESTAMP_NTZ, xml STRING, reason STRING"
LANDED_SCHEMA = f"chunk_id BIGINT, {CATALOGUE_SCHEMA}"


class LandExports:
    """Append every landed record to the records table and rejected chunks to quarantine."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.records = f"{out}/records"
        self.quarantine = f"{out}/quarantine"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        scanned = xml.scan_chunks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landed, rejects = xml.land_chunks_from_scan(scanned)
            write_batch(landed.select(*xml.LANDED_COLUMNS), self.records, batch_id)
            write_batch(rejects, self.quarantine, batch_id)
        finally:
            scanned.unpersist()

    def result(self) -> DataFrame:
        return read_log(self.spark, self.records, LANDED_SCHEMA)

    def rejects(self) -> DataFrame:
        return read_log(self.spark, self.quarantine, REJECT_SCHEMA)


class CatalogueUpsert:
    """Track the catalogue under a stream of landed versions.

    Each batch logs, per eprintid, its best landed candidate (greatest
    lastmod, then greatest chunk_id).  The current catalogue is the upsert of
    the starting table with the logged winners; since the winner rule is a
    total order, merging in any batch grouping gives the same table, and a
    late older version never displaces a newer one.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, out: str, fold_every: int = 20):
        self.spark = spark
        self.base = base
        self.winners = FoldedLog(spark, f"{out}/landed_winners", LANDED_SCHEMA, _best_landed, fold_every)
        self.quarantine = f"{out}/quarantine"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        scanned = xml.scan_chunks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landed, rejects = xml.land_chunks_from_scan(scanned)
            self.winners.append(_best_landed(landed.select(*xml.LANDED_COLUMNS)), batch_id)
            write_batch(rejects, self.quarantine, batch_id)
        finally:
            scanned.unpersist()

    def result(self) -> DataFrame:
        return catalogue.upsert_catalogue(self.base, self.winners.read())


def _best_landed(landed: DataFrame) -> DataFrame:
    """Per eprintid, the landed candidate with the greatest lastmod, then chunk_id."""
    order = F.struct(
        F.col("lastmod").isNotNull(),
        F.coalesce(F.col("lastmod"), F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")),
        F.col("chunk_id"),
    )
    best = landed.groupBy("eprintid").agg(F.max_by(F.struct(*xml.LANDED_COLUMNS), order).alias("w"))
    return best.select("w.*")


CONTRIBUTION_SCHEMA = (
    "source STRING, target STRING, weight BIGINT, start INT, `end` INT, first_seen TIMESTAMP_NTZ"
)


class EdgeState:
    """Merged edge weights, spans and first-visible times maintained over the export stream.

    Spark's state store holds the names of each record key, so a batch reads and pairs only the keys that it
    touches, however long the stream has run.  What their pairs gain goes to a log of one folder per batch.  The
    current edges are sums, minima and maxima over that log, so results do not depend on batch sizes, arrival
    order or restarts.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.touched = f"{out}/touched_members"
        self.contributions = f"{out}/edge_contributions"

    def run(self, stream: DataFrame, checkpoint: str, **kw):
        """Take in all exports of `stream`, going on after the last batch committed in `checkpoint`."""
        landed, _ = xml.land_chunks(stream)
        return run_stream(touched_members(clean_mentions(landed, extra_cols=["exported_at"])), self.handle, checkpoint, **kw)

    def handle(self, members: DataFrame, batch_id: int) -> None:
        # written first: the pairing below reads the members twice, the state must move on once
        members.write.mode("overwrite").parquet(self.touched)
        written = self.spark.read.schema(MEMBER_SCHEMA).parquet(self.touched)
        write_batch(_contributions(written), self.contributions, batch_id)

    def edges(self) -> DataFrame:
        return _merge_contributions(read_log(self.spark, self.contributions, CONTRIBUTION_SCHEMA))


def _contributions(members: DataFrame) -> DataFrame:
    """What the pairs of touched keys add to their edges.

    A pair of mentions is visible once both chunks have arrived, so a name pair's earliest visibility in a
    key is the later of the two names' earliest arrivals there.
    """
    found = pairs.name_pairs(members, carry=["m_before", "first_seen", "changed"])
    changed = found.where(F.col("changed_source") | F.col("changed_target"))
    return _merge_contributions(
        changed.select(
            "source",
            "target",
            (F.col("pair_rows") - F.col("m_before_source") * F.col("m_before_target")).alias("weight"),
            "start",
            "end",
            F.greatest("first_seen_source", "first_seen_target").alias("first_seen"),
        )
    )


def _merge_contributions(log: DataFrame) -> DataFrame:
    return log.groupBy("source", "target").agg(
        F.sum("weight").cast("bigint").alias("weight"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("first_seen").alias("first_seen"),
    )


class DailyExportCounts:
    """Chunks, rejects and distinct landed records per day of arrival, in Spark's state store.

    Chunk and reject counts are a streaming aggregation per day (complete
    output, rewritten each batch); distinct records per day come from a
    streaming de-duplication of (day, eprintid), whose first occurrences are
    appended per batch and counted on read.  Nothing is dropped as late.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.counts = f"{out}/counts"
        self.firsts = f"{out}/first_records"
        self.out = out

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        scanned = xml.scan_chunks(stream).select(
            F.to_date("exported_at").alias("day"),
            (F.col("malformed") | F.col("missing_id")).alias("rejected"),
            F.when(~(F.col("malformed") | F.col("missing_id")), F.transform("parsed", lambda p: p["eprintid"]))
            .otherwise(F.array())
            .alias("ids"),
        )
        per_day = scanned.groupBy("day").agg(
            F.count(F.lit(1)).alias("chunks"), F.sum(F.col("rejected").cast("long")).alias("rejects")
        )
        records = scanned.select("day", F.explode("ids").alias("eprintid")).dropDuplicates(["day", "eprintid"])

        def write_counts(df: DataFrame, batch_id: int) -> None:
            df.write.mode("overwrite").parquet(self.counts)

        def write_firsts(df: DataFrame, batch_id: int) -> None:
            write_batch(df, self.firsts, batch_id)

        q1 = (
            per_day.writeStream.outputMode("complete")
            .foreachBatch(write_counts)
            .option("checkpointLocation", f"{checkpoint}/counts")
        )
        q2 = records.writeStream.outputMode("append").foreachBatch(write_firsts).option(
            "checkpointLocation", f"{checkpoint}/firsts"
        )
        queries = []
        for q in (q1, q2):
            q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
            queries.append(q.start())
        if available_now:
            for q in queries:
                q.awaitTermination()
        return queries

    def result(self) -> DataFrame:
        counts = self.spark.read.schema("day DATE, chunks BIGINT, rejects BIGINT").parquet(self.counts)
        firsts = read_log(self.spark, self.firsts, "day DATE, eprintid STRING")
        per_day = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("records"))
        per_day = per_day.withColumnRenamed("day", "found_day")
        return counts.join(per_day, F.col("day").eqNullSafe(F.col("found_day")), "left").select(
            "day", "chunks", F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        )


def land_stream(stream: DataFrame, job: LandExports | CatalogueUpsert, checkpoint: str, **kw):
    """Drive a batch-handling job over `stream` with progress in `checkpoint`."""
    return run_stream(stream, job.handle, checkpoint, **kw)


__all__ = [
    "CatalogueUpsert",
    "DailyExportCounts",
    "EdgeState",
    "LandExports",
    "land_stream",
]
