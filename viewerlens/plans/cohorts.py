"""Which games keep their streamers: channels still streaming a title in the weeks after taking it up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewerlens.plans.activity import CH, GM
from viewerlens.plans.affinity import title_numbers
from viewerlens.plans.common import query_runner
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables


def game_retention(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per title and week after it was taken up: channels observed in that week, and those still streaming it.

    A channel takes a title up on the day of its first sample of it; only days from the start of the activity window
    count, as the samples before it show who streamed the title already. Weeks have seven days, the first one starting
    a week after that day. A week counts once it is over, by the latest sample of all.
    """
    day = F.to_date("pulled_at")
    latest = F.lit(t.stream_peeks.agg(F.max(day)).first()[0]).cast("date")
    titles = title_numbers(t.games)
    # One row for each channel and title, with at most as many days as there are samples of.
    taken = (t.stream_peeks.select(CH, GM, day.alias("day")).distinct().join(titles, GM)
             .groupBy(CH, "title_id").agg(F.collect_set("day").alias("days")).withColumn("first", F.array_min("days"))
             .where(F.col("first") >= F.lit(s.window_a_start)).withColumn("weeks", F.floor((F.datediff(latest, "first") - 6) / 7).cast("int"))
             .where("weeks > 0"))
    streamed = F.transform("days", lambda d: F.floor(F.datediff(d, F.col("first")) / 7).cast("int"))
    weeks = taken.withColumn("streamed", streamed).select("title_id", "streamed", F.explode(F.sequence(F.lit(1), F.col("weeks"))).alias("week"))
    counts = weeks.groupBy("title_id", "week").agg(F.count("*").alias("channels"), F.count_if(F.array_contains("streamed", F.col("week"))).alias("still_streaming"))
    return counts.join(titles.where(F.col(GM) == F.col("title_id")), "title_id").select(
        "title", "week", "channels", "still_streaming", (F.col("still_streaming") / F.col("channels")).alias("retention"))


game_retention_query = query_runner(game_retention)

GAME_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT twitch_channel_id AS c, title, CAST(pulled_at AS DATE) AS day
           FROM stream_peeks JOIN games USING (twitch_game_id) WHERE title IS NOT NULL),
f AS (SELECT c, title, min(day) AS first FROM d GROUP BY ALL HAVING min(day) >= DATE '2024-01-02'),
w AS (SELECT f.*, CAST(k AS INTEGER) AS week FROM f, range(1, 60) r(k)
      WHERE first + CAST(7 * k + 6 AS INTEGER) <= (SELECT max(CAST(pulled_at AS DATE)) FROM stream_peeks)),
s AS (SELECT w.*, EXISTS (SELECT 1 FROM d WHERE d.c = w.c AND d.title = w.title
                          AND day BETWEEN first + 7 * week AND first + (7 * week + 6)) AS still FROM w)
SELECT title, week, count(*) AS channels, count(*) FILTER (still) AS still_streaming,
       count(*) FILTER (still) / count(*)::DOUBLE AS retention FROM s GROUP BY ALL
"""
