"""Versions of daily figures: against reference SQL, and whatever the order and repetition of loads."""

import datetime as dt
import itertools

import pytest

from tests.conftest import data_dir
from viewerlens import schemas
from viewerlens.plans.versions import DAILY_HOURS_VERSIONS_SQL, daily_hours_versions_query, daily_versions, load_arrivals, read_versions
from viewerlens.settings import ScoringSettings
from viewerlens.testing import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same_rows(daily_hours_versions_query(spark, data_dir(scale)), duckdb_frame(data_dir(scale), DAILY_HOURS_VERSIONS_SQL))


def test_any_order_of_loads_gives_the_same_versions(spark, tmp_path):
    day = lambda n, h=0: dt.datetime(2024, 3, n, h)
    rows = [(1, 5, 10, day(1), day(1, 1)), (1, 5, None, day(1, 2), day(2)), (1, 6, 30, day(1, 3), day(4)), (1, 6, 7, day(2), day(2, 1)),
            (2, None, None, day(1), day(2)), (2, 5, 4, day(1), day(4)), (2, 5, 4, day(1), day(4))]
    peeks = spark.createDataFrame(rows, schemas.STREAM_PEEKS)
    results = []
    for i, order in enumerate([*itertools.permutations((1, 2, 4)), (4, 2, 1, 2, 4), (1, 1, 2, 4)]):
        path = str(tmp_path / str(i))
        for n in order:
            load_arrivals(peeks.where(f"to_date(ingested_at) = '2024-03-0{n}'"), path)
        results.append(sorted(map(tuple, daily_versions(read_versions(spark, path), ScoringSettings()).collect()), key=str))
    d = lambda n: dt.date(2024, 3, n)
    assert results[0] == sorted([
        (1, d(1), d(1), d(2), 1, 10, 10 / 6, 10.0, 10), (1, d(1), d(2), d(4), 2, 10, 10 / 6, 10.0, 10),
        (1, d(1), d(4), None, 3, 40, 40 / 6, 20.0, 30), (1, d(2), d(2), None, 1, 7, 7 / 6, 7.0, 7),
        (2, d(1), d(2), d(4), 1, None, None, None, None), (2, d(1), d(4), None, 3, 8, 8 / 6, 4.0, 4)], key=str)
    assert all(r == results[0] for r in results)


def test_nothing_to_load(spark, tmp_path):
    load_arrivals(spark.createDataFrame([], schemas.STREAM_PEEKS), str(tmp_path / "none"))
    assert read_versions(spark, str(tmp_path / "none")) is None
