"""Bought viewers: blocks of false viewers, made up for the test and added to some channels, are found."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewerlens.plans.inflated import inflated_viewers
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import load_tables


def test_steady_blocks_of_viewers_are_found(spark):
    t, s = load_tables(spark, data_dir("sf0.1")), ScoringSettings()
    clean = {r.twitch_channel_id: r for r in inflated_viewers(t, s).collect()}
    assert len(clean) > 100 and sum(r.suspicious for r in clean.values()) <= 0.01 * len(clean)
    bought = {c: 2 * r.usual_viewers for c, r in clean.items() if c % 10 == 0}
    block = spark.createDataFrame(list(bought.items()), "twitch_channel_id long, block long")
    peeks = t.stream_peeks.join(block, "twitch_channel_id", "left").withColumn("viewers", F.col("viewers") + F.coalesce("block", F.lit(0)))
    rows = {r.twitch_channel_id: r for r in inflated_viewers(t.replace(stream_peeks=peeks.drop("block")), s).collect()}
    found = {c for c, r in rows.items() if r.suspicious}
    assert len(found & set(bought)) >= 0.95 * len(bought) and len(found - set(bought)) <= 0.01 * len(clean)
    assert all(0.5 < rows[c].false_viewers / b < 1.5 for c, b in bought.items())


def test_no_samples(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    assert inflated_viewers(t.replace(stream_peeks=t.stream_peeks.where("false")), ScoringSettings()).count() == 0
