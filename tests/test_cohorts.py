"""Retention of games against reference SQL."""

import pytest

from tests.builders import worked_example
from tests.conftest import data_dir
from viewerlens.plans.cohorts import GAME_RETENTION_SQL, game_retention, game_retention_query
from viewerlens.settings import ScoringSettings
from viewerlens.testing import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same_rows(game_retention_query(spark, data_dir(scale)), duckdb_frame(data_dir(scale), GAME_RETENTION_SQL))


def test_no_samples(spark):
    t = worked_example(spark)
    assert game_retention(t.replace(stream_peeks=t.stream_peeks.where("false")), ScoringSettings()).count() == 0
