"""Viewer forecasts against what came, and against the plain mean of earlier samples."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from tests.builders import peeks_rows
from tests.conftest import data_dir
from viewerlens import schemas
from viewerlens.plans.forecast import viewer_forecast, viewer_forecast_query
from viewerlens.sources.tables import read_table

START = dt.date(2024, 3, 19)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_holds_on_the_fortnight_after(spark, scale):
    base = data_dir(scale)
    truth = duckdb.sql(f"""SELECT twitch_channel_id, avg(viewers) FILTER (pulled_at < TIMESTAMP '2024-03-19') AS plain,
            avg(viewers) FILTER (pulled_at >= TIMESTAMP '2024-03-19' AND pulled_at < TIMESTAMP '2024-04-02') AS actual
        FROM '{base}/stream_peeks.parquet' WHERE viewers >= 0 GROUP BY 1""").df()
    got = viewer_forecast_query(spark, base).toPandas()
    assert set(got.twitch_channel_id) == set(truth.twitch_channel_id[truth.plain.notna()]) and got.twitch_channel_id.is_unique
    assert ((0 <= got.low) & (got.low <= got.expected_viewers) & (got.expected_viewers <= got.high)).all()
    both = got.merge(truth.dropna(), on="twitch_channel_id")
    error = lambda f: np.median(abs(np.log((f + 1) / (both.actual + 1))))
    assert error(both.expected_viewers) <= 1.1 * error(both.plain)
    assert 0.65 <= ((both.low <= both.actual) & (both.actual <= both.high)).mean() <= 0.95


def test_later_samples_do_not_matter(spark):
    peeks = read_table(spark, data_dir("sf0.001"), "stream_peeks")
    rows = lambda df: sorted(map(tuple, viewer_forecast(df, START).collect()))
    assert rows(peeks) == rows(peeks.where("pulled_at < timestamp_ntz'2024-03-19'"))


def test_short_history(spark):
    made = peeks_rows({1: [(5, 10, 3), (5, -1, 1), (5, None, 1)], 2: [(5, None, 2)], 3: [(5, 0, 1)]}, start=dt.datetime(2024, 3, 18))
    peeks = spark.createDataFrame(made, schemas.STREAM_PEEKS)
    assert {r.twitch_channel_id: (r.expected_viewers, round(r.low, 6), round(r.high, 6)) for r in viewer_forecast(peeks, START).collect()} == {
        1: (10.0, 4.5, 21.0), 3: (0.0, 0.0, 1.0)}
    assert viewer_forecast(peeks.where("false"), START).count() == 0
