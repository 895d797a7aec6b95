"""Loads and publishing: exact lookups, safe reruns, atomic replacement."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import worked_example
from tests.conftest import data_dir
from viewerlens import schemas
from viewerlens.plans import loads
from viewerlens.plans.scorecard import CHANNEL_SCORECARD_SQL
from viewerlens.sources.csv import read_genre_csv, write_genre_csv
from viewerlens.sources.jdbc import slice_bounds, slice_predicates
from viewerlens.sources.sinks import VersionedParquetTable
from viewerlens.settings import ScoringSettings
from viewerlens.testing import assert_same_rows, duckdb_frame

SCALE = "sf0.01"


def test_genre_csv_read_exactly(spark, tmp_path):
    # A made-up lookup with CRLF line ends, quoted commas and quotes, accents, case twins and spaces.
    text = ('Game,Primary Genre\r\n"Smash, Grab & Run",Action\r\nPoké Arena,RPG\r\n'
            'Hollow raiders,Shooter\r\nHollow Raiders,Shooter\r\n"Say ""Hi""", Talk \r\n,Empty\r\n')
    path = tmp_path / "genres.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = sorted(((r.title, r.genre) for r in read_genre_csv(spark, str(path)).collect()), key=str)
    assert rows == sorted([("Smash, Grab & Run", "Action"), ("Poké Arena", "RPG"),
                           ("Hollow raiders", "Shooter"), ("Hollow Raiders", "Shooter"),
                           ('Say "Hi"', " Talk "), (None, "Empty")], key=str)


def test_genre_lookup_from_csv_equals_table(spark, tmp_path):
    table = spark.read.schema(schemas.GAME_GENRES).parquet(os.path.join(data_dir("odd"), "game_genres.parquet"))
    csv_path = str(tmp_path / "lookup_csv")
    write_genre_csv(table, csv_path)
    from_csv = loads.load_genre_lookup(read_genre_csv(spark, csv_path),
                                       VersionedParquetTable(str(tmp_path / "a")))
    from_table = loads.load_genre_lookup(table, VersionedParquetTable(str(tmp_path / "b")))
    assert sorted(from_csv.collect(), key=str) == sorted(from_table.collect(), key=str)
    assert_same_rows(from_table, duckdb_frame(data_dir("odd"), loads.GENRE_LOOKUP_LOAD_SQL))


def test_sample_batch_load_rerun_is_stable(spark, tmp_path):
    batch = spark.read.schema(schemas.STREAM_PEEKS).parquet(os.path.join(data_dir("odd"), "stream_peeks.parquet"))
    table = str(tmp_path / "samples")
    first = sorted(loads.load_sample_batch(batch, table).table.collect(), key=str)
    again = loads.load_sample_batch(batch, table)
    second, bad = again.table, again.quarantine
    assert sorted(second.collect(), key=str) == first
    assert_same_rows(second, duckdb_frame(data_dir("odd"), loads.SAMPLE_BATCH_LOAD_SQL))
    assert bad.where((F.col("viewers") >= 0) & (F.col("ingested_at") >= F.col("pulled_at"))).count() == 0


def test_channel_dimension_quarantines_repeated_ids(spark, tmp_path):
    # Made-up channels: id 2 appears twice and one row has no id.
    rows = [(1, "a", "en"), (2, "b", "de"), (2, "B", "de"), (None, "x", "en"), (3, " c ", "EN")]
    df = spark.createDataFrame(rows, schemas.CHANNELS)
    res = loads.load_channel_dimension(df, VersionedParquetTable(str(tmp_path / "t")),
                                       VersionedParquetTable(str(tmp_path / "q")))
    assert sorted(res.table.collect(), key=str) == sorted([(1, "a", "en"), (3, " c ", "EN")], key=str)
    assert res.quarantine.count() == 3


def test_publish_twice_keeps_one_copy_and_failure_keeps_old(spark, tmp_path):
    card = spark.createDataFrame([(1, "a", "en", 1.0, 0.5, "G", "T", 0.3, 1.2, "Mostly One Category", "High")],
                                 ", ".join(f"{c} {t}" for c, t in zip(schemas.SCORECARD_COLUMNS, [
                                     "bigint", "string", "string", "double", "double", "string", "string",
                                     "double", "double", "string", "string"])))
    targets = [VersionedParquetTable(str(tmp_path / "wh")), VersionedParquetTable(str(tmp_path / "db"))]
    loads.publish_scorecard(card, targets)
    out = loads.publish_scorecard(card, targets)
    assert out.count() == 1 and out.columns == schemas.SCORECARD_COLUMNS
    failing = card.withColumn("acv", F.raise_error(F.lit("made-up failure for the test")).cast("double"))
    with pytest.raises(Exception):
        loads.publish_scorecard(failing, targets)
    for t in targets:
        assert t.read(spark).collect() == card.collect()


def test_refresh_publishes_the_scorecard(spark):
    base = data_dir(SCALE)
    root = tempfile.mkdtemp(prefix="viewerlens-refresh-")
    from viewerlens.sources.tables import load_tables
    got = loads.refresh_scorecard(load_tables(spark, base), ScoringSettings(),
                                  [VersionedParquetTable(f"{root}/card")], VersionedParquetTable(f"{root}/counts"))
    assert_same_rows(got, duckdb_frame(base, CHANNEL_SCORECARD_SQL))
    assert VersionedParquetTable(f"{root}/counts").read(spark).count() == 10


def test_jdbc_slices_cover_window_without_gaps():
    s = ScoringSettings()
    b = slice_bounds(s)
    assert b[0][2] == s.as_of and b[-1][1] == s.window_b_first_day
    for (_, first, _), (_, _, last) in zip(b, b[1:]):
        assert (first - last).days == 1
    assert len(slice_predicates(s)) == 5


def test_sample_batch_replaces_only_its_days(spark, tmp_path):
    import datetime as dt
    # Made-up readings on two days, then a second batch for the second day only.
    d1, d2 = dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 2, 10)
    first = spark.createDataFrame([(1, 1, 5, d1, d1), (1, 1, 6, d2, d2)], schemas.STREAM_PEEKS)
    second = spark.createDataFrame([(1, 1, 7, d2, d2)], schemas.STREAM_PEEKS)
    table = str(tmp_path / "samples")
    loads.load_sample_batch(first, table)
    out = loads.load_sample_batch(second, table).table
    assert sorted((r.day, r.viewers) for r in out.collect()) == [(d1.date(), 5), (d2.date(), 7)]


def test_sample_batch_leaves_no_stale_rows(spark, tmp_path):
    import datetime as dt
    # Made-up readings: one day turns all invalid, the other is corrected.
    d1, d2 = dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 2, 10)
    load = lambda a, b: loads.load_sample_batch(
        spark.createDataFrame([(1, 1, a, d1, d1), (1, 1, b, d2, d2)], schemas.STREAM_PEEKS), str(tmp_path / "samples"))
    load(5, -1)
    res = load(-1, 6)
    assert [(r.day, r.viewers) for r in res.table.collect()] == [(d2.date(), 6)]
    assert [(r.day, r.viewers) for r in res.quarantine.collect()] == [(d1.date(), -1)]


def test_refresh_keeps_the_old_table_when_counting_fails(spark, tmp_path, monkeypatch):
    t = worked_example(spark)
    target = VersionedParquetTable(str(tmp_path / "card"))
    target.replace(spark.createDataFrame([(1,)], "old int"))

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(loads, "stage_counts", fail)
    with pytest.raises(RuntimeError):
        loads.refresh_scorecard(t, ScoringSettings(), [target])
    assert target.read(spark).columns == ["old"]
