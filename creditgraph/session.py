"""Session helpers: the shared work folder, checkpoints and the recommended settings.

Jobs cut long lineages with reliable checkpoints written to the folder the
cluster names in `spark.checkpoint.dir` (shared storage on a cluster), never
with local checkpoints, so a lost executor cannot lose materialised state.
Job outputs that a caller does not place explicitly go under
`spark.creditgraph.output.dir` when set, else beside the checkpoints.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: adaptive execution (coalescing, skew-join
# splitting), binary, zone-free timestamps, and streaming state on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "creditgraph", **conf: str) -> SparkSession:
    """A session with the recommended settings plus `conf` (dots written as `__`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Without that setting a local session gets a temporary folder; on a cluster, whose machines
    would not see it, this raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="creditgraph-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, on the storage that the whole cluster shares."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    fs, folder = _file_system(df.sparkSession, path)
    fs.deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet on shared storage and read it back.

    Later steps read files instead of repeating the work, also after executors are lost, and
    nothing stays cached that a later job could take for its own input.  The files go when the
    application ends.
    """
    return _written(df, fresh_folder(df.sparkSession, name))


class LoopState:
    """What a loop carries from one round to the next, staged on shared storage.

    Each round is deleted as soon as the next one is written, so a long loop needs no more room than
    a short one.
    """

    def __init__(self, name: str):
        self.name = name
        self.path: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """The new state; the one before it can't be read any more."""
        spark, previous = df.sparkSession, self.path
        self.path = fresh_folder(spark, self.name)
        state = _written(df, self.path)
        if previous:
            fs, folder = _file_system(spark, previous)
            fs.delete(folder, True)
        return state


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, replacing what an earlier run left there, and return its rows.

    The rows come from a copy of their own, so they stay readable after the next run has replaced the
    files at `path`.
    """
    rows = staged(df, "result")
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return rows


def output_root(spark: SparkSession) -> str:
    """Where jobs write when the caller gives no explicit location.

    Spark gives each application a checkpoint folder with a name of its own; outputs lie beside it, so the next
    application finds them and replaces them.
    """
    explicit = spark.conf.get("spark.creditgraph.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/').rpartition('/')[0]}/creditgraph-output"


def job_output_dir(spark: SparkSession, job: str) -> str:
    """The folder of `job` under the output root; each run overwrites what is there."""
    return f"{output_root(spark)}/{job}"
