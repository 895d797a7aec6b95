"""Channels whose viewer counts look bought.

A real audience comes and goes: from one reading to the next, it changes by a share that is much the same for
channels of one size. False viewers stay. A steady block of them leaves the changes as they are and raises
what they are measured against, so the share falls with the part of the audience that is real. The scorecard
would take such steadiness for loyalty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.plans.activity import CH
from viewerlens.plans.common import kept, query_runner
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables


@dataclass(frozen=True)
class InflationSettings:
    """Readings at most ``gap_minutes`` apart make a change, of which a channel needs ``enough``.

    Channels with fewer than ``least_viewers`` change in too coarse steps to tell. Peers are channels with up to twice
    the viewers, all channels where there are fewer than ``peers`` of these. From ``suspicious_share`` false viewers
    on, a channel is suspicious.
    """

    gap_minutes: int = 20
    enough: int = 100
    least_viewers: int = 10
    peers: int = 20
    suspicious_share: float = 0.4


def inflated_viewers(t: SourceTables, s: ScoringSettings, i: InflationSettings = InflationSettings()) -> DataFrame:
    """Every channel with enough readings: how it changes, how its peers do, and the part of its viewers that may be false.

    ``change`` is the median relative change between readings of one day, ``peers_change`` the median of that among peers,
    ``false_share`` what is missing to it, and ``suspicious`` whether that is much. Repeated readings count once.
    """
    readings = (t.stream_peeks.where(F.col("viewers") >= 0).groupBy(CH, "pulled_at").agg(F.max("viewers").alias("viewers")))
    before = Window.partitionBy(CH, F.to_date("pulled_at")).orderBy("pulled_at")  # a day of a channel at most
    minutes = F.timestamp_diff("MINUTE", F.lag("pulled_at").over(before), F.col("pulled_at"))
    change = F.when(minutes <= i.gap_minutes, F.abs(F.log((F.col("viewers") + 1) / (F.lag("viewers").over(before) + 1))))
    channels = readings.select(CH, "viewers", change.alias("change")).groupBy(CH).agg(
        F.count("change").alias("changes"), F.percentile_approx("viewers", 0.5).alias("usual_viewers"), F.percentile_approx("change", 0.5).alias("change"))
    channels = kept(channels.where((F.col("changes") >= i.enough) & (F.col("usual_viewers") >= i.least_viewers))
                    .withColumn("scale", F.floor(F.log2("usual_viewers"))), "steadiness")
    # A row for each power of two of viewers, and one for all channels.
    usual = channels.rollup("scale").agg(F.count("*").alias("n"), F.percentile_approx("change", 0.5).alias("peers_change"), F.grouping("scale").alias("all"))
    alike = usual.where((F.col("all") == 0) & (F.col("n") >= i.peers)).select("scale", "peers_change")
    everyone = usual.where(F.col("all") == 1).select("peers_change").scalar()
    share = F.greatest(F.lit(0.0), 1 - F.col("change") / F.col("peers_change"))
    return (channels.join(alike, "scale", "left").withColumn("peers_change", F.coalesce("peers_change", everyone)).withColumn("false_share", share)
            .join(t.channels.select(CH, "name"), CH, "left")
            .select(CH, "name", "changes", "usual_viewers", "change", "peers_change", "false_share",
                    F.round(F.col("false_share") * F.col("usual_viewers")).cast("long").alias("false_viewers"),
                    (F.col("false_share") >= i.suspicious_share).alias("suspicious")))


inflated_viewers_query = query_runner(inflated_viewers)
