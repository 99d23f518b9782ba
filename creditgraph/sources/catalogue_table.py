"""The catalogue as a table that takes in new exports in place.

The table lies in hash buckets of `eprintid`.  Merging an export reads the buckets of its records and
rewrites those in which a record changed; all other files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.session import staged
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES, CATALOGUE_SCHEMA
from creditgraph.streaming.exports import path_exists

BUCKET_RECORDS = 500_000
STORED = [*CATALOGUE_COLUMN_NAMES, "chunk_id"]
STORED_SCHEMA = f"{CATALOGUE_SCHEMA}, chunk_id BIGINT, buckets INT, bucket INT"


class CatalogueTable:
    """Each record's latest version, deletions included, so that an older version never brings a record back.

    `chunk_id` tells from which export chunk a version came; it is null for the versions that the table
    started with.  The number of buckets is fixed when the table is created, by its size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def stored(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def records(self) -> DataFrame:
        """The catalogue as it is now, without deleted records."""
        return self.stored().where("eprint_status is null or eprint_status <> 'deletion'").select(*CATALOGUE_COLUMN_NAMES)

    def merge(self, landed: DataFrame, start: DataFrame) -> None:
        """Take in landed versions; a table that doesn't exist yet starts with the records of `start`.

        The greatest `lastmod` wins, an unknown one loses to any other.  On a tie an exported version beats
        one that the table started with, and among exported ones the greatest `chunk_id` wins.  Merging the same
        export again changes nothing.
        """
        exists = path_exists(self.spark, self.path)
        if exists:
            first = self.stored().select("buckets").first()
            buckets = first.buckets if first else 1
        else:
            buckets = 1 + start.count() // BUCKET_RECORDS
        bucket = F.pmod(F.xxhash64("eprintid"), F.lit(buckets)).cast("int")
        arriving = landed.select(*STORED, bucket.alias("bucket"), F.lit(True).alias("arriving"))
        if exists:
            touched = [r.bucket for r in arriving.select("bucket").distinct().collect()]  # at most all buckets
            held = self.stored().where(F.col("bucket").isin(touched)).select(*STORED, "bucket")
        else:
            held = start.select(*CATALOGUE_COLUMN_NAMES, F.lit(None).cast("bigint").alias("chunk_id"), bucket.alias("bucket"))
        every = held.withColumn("arriving", F.lit(False)).unionByName(arriving)
        whole = F.struct(*STORED, "bucket", "arriving")
        latest = every.groupBy("eprintid").agg(F.max_by(whole, self._order()).alias("w")).select("w.*")
        if exists:
            latest = staged(latest, "latest-versions")  # the files it was read from are about to be replaced
            changed = [r.bucket for r in latest.where("arriving").select("bucket").distinct().collect()]
            latest = latest.where(F.col("bucket").isin(changed))
        rows = latest.select(*STORED, F.lit(buckets).cast("int").alias("buckets"), "bucket")
        writer = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("buckets", "bucket").parquet(self.path)

    @staticmethod
    def _order() -> Column:
        # nulls come first in comparisons of structs, so unknown dates and unexported versions lose
        return F.struct("lastmod", "chunk_id", ~F.col("arriving"))
