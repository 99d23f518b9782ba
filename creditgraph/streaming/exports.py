"""Structured Streaming over the XML export feed.

The feed is a folder of export files (Parquet rows of `record_xml`'s shape)
that grows as exports land.  Each streaming job reads it with the file
stream source, whose offsets are recorded in the query's checkpoint, and
writes through `foreachBatch` into per-batch folders (`batch_id=N`) in
overwrite mode.  A batch replayed after a failure or restart therefore
rewrites exactly the same rows: with the checkpointed offsets this gives
exactly-once output without a transactional table format.

Results that build up over batches (edge contributions, latest landed
versions) are kept as append-only logs merged on read: every merge rule used
here (sums, minima, maxima, a total order for winners) is associative, so the
current value is an aggregate over the log.  What a batch has to look up by key
lies in Spark's state store (`key_state.py`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.sources.catalogue import RECORD_XML_SCHEMA


def read_export_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream export rows from `folder` (optionally only files matching `file_glob`)."""
    reader = spark.readStream.schema(RECORD_XML_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into `table/batch_id=N`, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_log(
    spark: SparkSession, table: str, schema: str, before: int | None = None, keep_id: bool = False
) -> DataFrame:
    """All rows of a per-batch log (optionally only batches before `before`)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT" if keep_id else schema)
    df = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df if keep_id else df.drop("batch_id")


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
):
    """Run `handler` on each micro-batch with progress checkpointed at `checkpoint`.

    With `available_now` the query processes everything present and stops;
    started again with the same checkpoint it resumes after the last
    committed batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


class FoldedLog:
    """A per-batch state log that is folded into a base snapshot every `every` batches.

    `fold` merges rows of the log into current state (sums, minima, maxima,
    winners); because it is associative, state = fold(base ∪ later batches).
    The base after batch N is written to `base/upto=N` and only used once its
    write has committed, so reads cost one base plus at most `every` batches,
    however long the stream has run.  Re-running batch N rewrites the same
    batch folder and refolds the same base, so replays stay idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        every: int = 20,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.fold = fold
        self.every = every

    def _bases(self) -> list[int]:
        done = []
        for name in _list_dirs(self.spark, f"{self.root}/base"):
            if name.startswith("upto=") and path_exists(self.spark, f"{self.root}/base/{name}/_SUCCESS"):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def read(self, before: int | None = None, base_before: int | None = None) -> DataFrame:
        """State folded from every batch before `before` (all batches when None).

        `base_before` limits which bases may be used (a base is never read
        while it is being rewritten).
        """
        limit = base_before if base_before is not None else before
        usable = [b for b in self._bases() if limit is None or b < limit]
        batches = read_log(self.spark, f"{self.root}/batches", self.schema, before=before, keep_id=True)
        if usable:
            upto = usable[-1]
            base = self.spark.read.schema(self.schema).parquet(f"{self.root}/base/upto={upto}")
            batches = batches.where(F.col("batch_id") > upto)
            return self.fold(base.unionByName(batches.drop("batch_id")))
        return self.fold(batches.drop("batch_id"))

    def next_batch(self) -> int:
        """The batch id after the last one written."""
        written = [d for d in _list_dirs(self.spark, f"{self.root}/batches") if d.startswith("batch_id=")]
        return 1 + max((int(d.split("=", 1)[1]) for d in written), default=-1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{self.root}/batches", batch_id)
        if batch_id > 0 and batch_id % self.every == 0:
            state = self.read(before=batch_id + 1, base_before=batch_id)
            state.write.mode("overwrite").parquet(f"{self.root}/base/upto={batch_id}")
