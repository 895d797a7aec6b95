"""Daily figures that stay right as late samples arrive, with every earlier version.

Samples reach the store up to days after they were taken. The table of versions has one partition for
each arrival day. Its rows hold what arrived that day for a channel and sampled day, and what was known
after it. Loading a day again replaces its partition, so a load can be repeated at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewerlens.functions.arith import hours, ratio
from viewerlens.plans.activity import CH
from viewerlens.session import work_path
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import read_table

TOTALS = {"samples": F.sum, "readings": F.sum, "viewer_sum": F.sum, "peak_viewers": F.max}
VERSIONS = (f"{CH} long, day date, " + ", ".join(f"{c} long, new_{c} long" for c in TOTALS) + ", known_on date")


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the table at ``path``, or None before the first load."""
    try:
        return spark.read.schema(VERSIONS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_arrivals(peeks: DataFrame, path: str) -> None:
    """Add the arrival days of ``peeks`` to the versions at ``path``; all rows of such a day must be among them.

    Days that the table already has are replaced. Any order of loading gives the same table: where later
    arrival days are there already, what was known on them is worked out again.
    """
    arrival = F.to_date("ingested_at")
    new = peeks.groupBy(CH, F.to_date("pulled_at").alias("day"), arrival.alias("known_on")).agg(
        F.count(F.lit(1)).alias("new_samples"), F.count("viewers").alias("new_readings"),
        F.sum("viewers").alias("new_viewer_sum"), F.max("viewers").alias("new_peak_viewers"))
    loaded = [row[0] for row in peeks.select(arrival).distinct().collect()]  # calendar days
    if not loaded:
        return
    table = read_versions(peeks.sparkSession, path)
    known = new.withColumn("_earlier", F.lit(False))
    if table is not None:
        later = table.where((F.col("known_on") > F.lit(min(loaded))) & ~F.col("known_on").isin(loaded))
        known = known.unionByName(later.select(*new.columns, F.lit(False).alias("_earlier")))
        last = F.max_by(F.struct(*TOTALS), "known_on")
        before = (table.where(F.col("known_on") < F.lit(min(loaded))).join(known.select(CH, "day").distinct(), [CH, "day"], "left_semi")
                  .groupBy(CH, "day").agg(F.max("known_on").alias("known_on"), last.alias("_last")))
        known = known.unionByName(before.select(CH, "day", "known_on", *[F.col(f"_last.{c}").alias(f"new_{c}") for c in TOTALS],
                                                F.lit(True).alias("_earlier")))
    # A channel's sampled day has one row for each day on which some of it arrived.
    so_far = Window.partitionBy(CH, "day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = known.withColumns({c: total(f"new_{c}").over(so_far) for c, total in TOTALS.items()}).where(~F.col("_earlier"))
    (rows.drop("_earlier").hint("rebalance", F.col("known_on")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("known_on").parquet(path))


def daily_versions(table: DataFrame, s: ScoringSettings) -> DataFrame:
    """Each version of a channel's daily figures, from the day it was ``known_on`` to the day it was ``replaced_on``.

    The current version has no ``replaced_on``.
    """
    following = Window.partitionBy(CH, "day").orderBy("known_on")
    return table.select(
        CH, "day", "known_on", F.lead("known_on").over(following).alias("replaced_on"), "samples", "viewer_sum",
        hours("viewer_sum", s.samples_per_hour).alias("hours_watched"), ratio("viewer_sum", "readings").alias("avg_viewers"), "peak_viewers")


def daily_hours_versions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the history at once, then its last arrival day as a daily run would, and that day again."""
    peeks, path = read_table(spark, base_dir, "stream_peeks"), work_path(spark, "daily_versions")
    last = F.lit(peeks.agg(F.max(F.to_date("ingested_at"))).first()[0])
    load_arrivals(peeks.where(F.to_date("ingested_at") < last), path)
    for _ in range(2):
        load_arrivals(peeks.where(F.to_date("ingested_at") == last), path)
    table = read_versions(spark, path)
    return daily_versions(table if table is not None else spark.createDataFrame([], VERSIONS), ScoringSettings())


DAILY_HOURS_VERSIONS_SQL = """
WITH p AS (SELECT *, CAST(pulled_at AS DATE) AS day, CAST(ingested_at AS DATE) AS arrived FROM stream_peeks),
k AS (SELECT DISTINCT twitch_channel_id, day, arrived AS known_on FROM p),
v AS (SELECT k.*, count(*) AS samples, CAST(sum(viewers) AS BIGINT) AS viewer_sum, sum(viewers) / 6.0 AS hours_watched,
             avg(viewers) AS avg_viewers, max(viewers) AS peak_viewers
      FROM k JOIN p USING (twitch_channel_id, day) WHERE arrived <= known_on GROUP BY ALL)
SELECT *, lead(known_on) OVER (PARTITION BY twitch_channel_id, day ORDER BY known_on) AS replaced_on FROM v
"""
