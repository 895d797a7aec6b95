"""Streaming jobs: a run over files arriving in two rounds equals the batch answer over all files."""

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import data_dir
from viewerlens import schemas
from viewerlens.plans.sessions import LIVE_SESSIONS_SQL
from viewerlens.streaming import jobs
from viewerlens.testing import assert_same_rows, duckdb_frame

SCALE = os.environ.get("VIEWERLENS_TEST_SCALES", "sf0.01,odd").split(",")[-1]

JOBS = {
    "ingest": (jobs.run_clean_ingest, jobs.PEEK_STREAM_INGEST_SQL),
    "totals": (jobs.run_channel_game_totals, jobs.STREAM_CHANNEL_GAME_TOTALS_SQL),
    "live_now": (jobs.run_live_now, jobs.STREAM_LIVE_NOW_SQL),
    "hourly": (jobs.run_hourly_game_viewers, jobs.STREAM_HOURLY_GAME_VIEWERS_SQL),
    "sessions": (jobs.run_live_sessions, LIVE_SESSIONS_SQL),
}


@pytest.fixture(scope="module")
def arriving(spark):
    """The sample table cut into files by ingest time; the second half arrives after a restart."""
    src = tempfile.mkdtemp(prefix="viewerlens-stream-src-")
    peeks = spark.read.parquet(os.path.join(data_dir(SCALE), "stream_peeks.parquet"))
    ordered = peeks.orderBy("ingested_at").coalesce(1)
    parts = ordered.randomSplit([0.5, 0.5], seed=7)
    return src, parts


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_resumes_without_loss(spark, arriving, name):
    src_root, parts = arriving
    src = tempfile.mkdtemp(prefix=f"viewerlens-{name}-src-", dir=src_root)
    root = tempfile.mkdtemp(prefix=f"viewerlens-{name}-out-")
    run, sql = JOBS[name]
    source = jobs.StreamSource(src, max_files_per_trigger=1)
    parts[0].repartition(3).write.mode("append").parquet(src)
    run(spark, source, root).count()
    parts[1].repartition(3).write.mode("append").parquet(src)
    got = run(spark, source, root)
    assert_same_rows(got, duckdb_frame(data_dir(SCALE), sql))


@pytest.mark.parametrize("parts", [0, 3])
def test_stream_reads_one_file_or_a_folder(spark, tmp_path, parts):
    source = os.path.join(data_dir("sf0.001"), "stream_peeks.parquet")
    if parts:
        spark.read.parquet(source).repartition(parts).write.parquet(str(tmp_path / "stream_peeks.parquet"))
    got = jobs.stream_live_now_query(spark, str(tmp_path) if parts else data_dir("sf0.001"))
    assert_same_rows(got, duckdb_frame(data_dir("sf0.001"), jobs.STREAM_LIVE_NOW_SQL))


@pytest.mark.parametrize("run", [jobs.run_clean_ingest, jobs.run_channel_game_totals, jobs.run_live_now, jobs.run_hourly_game_viewers, jobs.run_live_sessions])
def test_no_samples_give_no_rows(spark, tmp_path, run):
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], schemas.STREAM_PEEKS).write.parquet(str(tmp_path / "empty"))
    for folder in ("none", "empty"):
        assert run(spark, jobs.StreamSource(str(tmp_path / folder)), str(tmp_path / f"{folder}-out")).count() == 0


@pytest.mark.parametrize("run", [jobs.run_clean_ingest, jobs.run_live_sessions])
def test_streams_keep_no_state_per_key(spark, tmp_path, run):
    at = dt.datetime(2024, 2, 1)
    for minute, game in ((20, 2), (0, 1), (0, 1)):  # late and repeated readings, each in a batch of its own
        row = (1, game, 5, at + dt.timedelta(minutes=minute), at + dt.timedelta(minutes=60))
        spark.createDataFrame([row], schemas.STREAM_PEEKS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        got = run(spark, jobs.StreamSource(str(tmp_path / "in")), str(tmp_path / "out"))
    if run is jobs.run_live_sessions:
        assert [(r.started_at, r.samples, r.games) for r in got.collect()] == [(at, 3, 2)]
    else:
        assert sorted(r.twitch_game_id for r in got.collect()) == [1, 2]
    assert not [d for d, _, _ in os.walk(tmp_path / "out" / "_ckpt") if os.path.basename(d) == "state" and os.listdir(d)]
