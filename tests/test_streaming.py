"""Streaming jobs: a stop and restart, a replayed batch, and equality with the batch jobs."""

from __future__ import annotations

import datetime
import glob
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import as_multiset, sf_dir
from creditgraph.operators import catalogue
from creditgraph.plans import streaming_jobs
from creditgraph.plans.graph_build import CreditGraph
from creditgraph.session import RECOMMENDED_CONF
from creditgraph.sources import xml
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES, read_catalogue, read_record_xml
from creditgraph.streaming.exports import read_export_stream, run_stream
from creditgraph.streaming.jobs import CatalogueUpsert, DailyExportCounts, EdgeState, LandExports


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """The odd export table cut into four files in chunk_id order, fed in two steps."""
    data = sf_dir("odd")
    if not os.path.isdir(data):
        pytest.skip("no odd tables")
    root = tmp_path_factory.mktemp("feed")
    staged = str(root / "staged")
    read_record_xml(spark, data).repartitionByRange(4, "chunk_id").write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    return data, files, root


def run_in_two_steps(spark, files, root, name, run):
    src = root / f"{name}-in"
    src.mkdir()
    ckpt = str(root / f"{name}-ckpt")
    for step in (files[:2], files[2:]):
        for f in step:
            shutil.copy(f, src)
        run(read_export_stream(spark, str(src), max_files_per_trigger=1), ckpt)


def handled_by(job):
    return lambda stream, checkpoint: run_stream(stream, job.handle, checkpoint)


def test_land_exports_restart_and_replay(spark, feed):
    data, files, root = feed
    job = LandExports(spark, str(root / "land"))
    run_in_two_steps(spark, files, root, "land", handled_by(job))
    batch = read_record_xml(spark, data)
    want_landed, want_rejects = xml.land_chunks(batch)
    assert as_multiset(job.result().select(*xml.LANDED_COLUMNS).collect()) == as_multiset(
        want_landed.select(*xml.LANDED_COLUMNS).collect()
    )
    assert as_multiset(job.rejects().collect()) == as_multiset(want_rejects.collect())
    # replaying a batch id rewrites the same folder instead of adding rows
    replayed = LandExports(spark, str(root / "replay"))
    first = spark.read.parquet(files[0])
    replayed.handle(first, 0)
    replayed.handle(first, 0)
    assert replayed.result().count() == xml.land_chunks(first)[0].count()


def test_edge_state_equals_merged_edges(spark, feed):
    data, files, root = feed
    job = EdgeState(spark, str(root / "edges"))
    run_in_two_steps(spark, files, root, "edges", job.run)
    landed, _ = xml.land_chunks(read_record_xml(spark, data))
    g = CreditGraph(landed)
    want = g.edges.select("source", "target", "weight", "start", "end")
    got = job.edges()
    assert as_multiset(got.select("source", "target", "weight", "start", "end").collect()) == as_multiset(want.collect())
    # first visibility: per key the later of the two names' first arrivals, earliest over keys
    from creditgraph.operators.mentions import clean_mentions

    m = clean_mentions(landed, extra_cols=["exported_at"]).groupBy("record_key", "name").agg(F.min("exported_at").alias("t"))
    a, b = m.alias("a"), m.alias("b")
    seen = (
        a.join(b, (F.col("a.record_key") == F.col("b.record_key")) & (F.col("a.name") < F.col("b.name")))
        .groupBy(F.col("a.name").alias("source"), F.col("b.name").alias("target"))
        .agg(F.min(F.greatest("a.t", "b.t")).alias("first_seen"))
    )
    assert as_multiset(got.select("source", "target", "first_seen").collect()) == as_multiset(seen.collect())


def test_catalogue_upsert_stream_equals_batch(spark, feed):
    data, files, root = feed
    base = read_catalogue(spark, data)
    job = CatalogueUpsert(spark, base, str(root / "upsert"))
    run_in_two_steps(spark, files, root, "upsert", handled_by(job))
    landed, _ = xml.land_chunks(read_record_xml(spark, data))
    want = catalogue.upsert_catalogue(base, landed.select(*xml.LANDED_COLUMNS))
    assert as_multiset(job.result().collect()) == as_multiset(want.select(*CATALOGUE_COLUMN_NAMES).collect())


def test_daily_counts_equal_batch(spark, feed):
    data, files, root = feed
    src = root / "daily-in"
    src.mkdir()
    job = DailyExportCounts(spark, str(root / "daily"))
    for step in (files[:2], files[2:]):
        for f in step:
            shutil.copy(f, src)
        job.start(read_export_stream(spark, str(src), max_files_per_trigger=1), str(root / "daily-ckpt"))
    chunks = read_record_xml(spark, data)
    landed, rejects = xml.land_chunks(chunks)
    day = F.to_date("exported_at").alias("day")
    want = (
        chunks.select(day, "chunk_id")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("chunks"))
        .join(rejects.select(day).groupBy("day").agg(F.count(F.lit(1)).alias("rejects")), "day", "left")
        .join(landed.select(day, "eprintid").groupBy("day").agg(F.countDistinct("eprintid").alias("records")), "day", "left")
        .select("day", "chunks", F.coalesce("rejects", F.lit(0)), F.coalesce("records", F.lit(0)))
    )
    assert as_multiset(job.result().collect()) == as_multiset(want.collect())


def test_folded_state_with_replays(spark, feed):
    data, files, root = feed
    batches = [spark.read.parquet(f) for f in files]
    job = CatalogueUpsert(spark, read_catalogue(spark, data), str(root / "folded-upsert"), fold_every=2)
    for i, b in enumerate(batches):
        job.handle(b, i)
    # replay the folding batch and the one after it, as a restart would
    for i in (2, 3):
        job.handle(batches[i], i)
    landed, _ = xml.land_chunks(read_record_xml(spark, data))
    want = catalogue.upsert_catalogue(read_catalogue(spark, data), landed.select(*xml.LANDED_COLUMNS))
    assert as_multiset(job.result().collect()) == as_multiset(want.select(*CATALOGUE_COLUMN_NAMES).collect())
    assert os.path.isdir(str(root / "folded-upsert" / "landed_winners" / "base" / "upto=2"))


def test_edges_survive_a_batch_that_stops_after_writing(spark, feed):
    data, files, root = feed

    class Stopping(EdgeState):
        def handle(self, members, batch_id):
            super().handle(members, batch_id)
            if batch_id == 2:
                raise RuntimeError("stopped before the batch was committed")

    folder, out, checkpoint = str(root / "staged"), str(root / "stopped"), str(root / "stopped-ckpt")
    with pytest.raises(StreamingQueryException):
        Stopping(spark, out).run(read_export_stream(spark, folder, max_files_per_trigger=1), checkpoint)
    job = EdgeState(spark, out)
    job.run(read_export_stream(spark, folder, max_files_per_trigger=1), checkpoint)
    landed, _ = xml.land_chunks(read_record_xml(spark, data))
    columns = ["source", "target", "weight", "start", "end"]
    assert as_multiset(job.edges().select(*columns).collect()) == as_multiset(CreditGraph(landed).edges.select(*columns).collect())


def export_of(chunk, record, names, year):
    credits = "".join(f"<item><name><family>{n}</family></name></item>" for n in names)
    text = f"<eprint><eprintid>{record}</eprintid><date>{year}</date><contributors>{credits}</contributors></eprint>"
    return chunk, f"file-{chunk}", datetime.datetime(2020, 1, 1) + datetime.timedelta(days=chunk), text


def test_a_batch_of_edges_reads_only_the_keys_it_touches(spark, scratch_dir):
    """Twelve batches of equal size: each brings ten new records and a new version of the very first one."""
    exports = []
    for batch in range(12):
        fresh = [export_of(batch * 11 + i, f"r{batch}-{i}", ["Ames", f"Name {batch} {i}"], 1990) for i in range(10)]
        exports.append([*fresh, export_of(batch * 11 + 10, "first", ["Ames", "Birk"], 2000 - batch)])
    schema = "chunk_id bigint, export_file string, exported_at timestamp_ntz, xml string"
    for number, rows in enumerate(exports):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/part={number}")
    read = []

    class Watched(EdgeState):
        def handle(self, members, batch_id):
            super().handle(members, batch_id)
            read.append(self.spark.read.parquet(self.touched).count())

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, RECOMMENDED_CONF[provider])
    try:
        job = Watched(spark, f"{scratch_dir}/out")
        job.run(read_export_stream(spark, f"{scratch_dir}/in/*", max_files_per_trigger=1), f"{scratch_dir}/checkpoint")
    finally:
        spark.conf.set(provider, before)
    assert read == [22] * 12
    edges = {(r.source, r.target): r for r in job.edges().collect()}
    assert len(edges) == 121
    repeated = next(r for r in edges.values() if r.weight > 1)
    # two names in each of twelve versions are 12 x 12 pairs of mentions
    assert (repeated.weight, repeated.start, repeated.end) == (144, 1989, 2000)


@pytest.mark.parametrize(
    "job",
    [
        "stream_land_exports",
        "streaming_catalogue_upsert",
        "streaming_edge_weights",
        "streaming_first_seen_edges",
        "streaming_export_counts_by_day",
    ],
)
def test_jobs_read_a_folder_of_exports_and_resume(spark, scratch_dir, job):
    data_dir = sf_dir("sf0.001")
    source = spark.read.parquet(f"{data_dir}/record_xml.parquet")
    spark.read.parquet(f"{data_dir}/catalogue_records.parquet").write.parquet(f"{scratch_dir}/in/catalogue_records.parquet")
    table = f"{scratch_dir}/in/record_xml.parquet"
    run = getattr(streaming_jobs, job)
    source.where("chunk_id % 2 = 0").repartition(2).write.parquet(table)
    first = run(spark, f"{scratch_dir}/in", f"{scratch_dir}/run").count()
    source.where("chunk_id % 2 = 1").repartition(2).write.mode("append").parquet(table)
    resumed = run(spark, f"{scratch_dir}/in", f"{scratch_dir}/run")
    at_once = run(spark, f"{scratch_dir}/in")
    assert first > 0 and resumed.count() == at_once.count()
    if job != "streaming_first_seen_edges":
        assert resumed.exceptAll(at_once).isEmpty()
