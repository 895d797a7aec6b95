"""The streaming jobs: clean ingest, running totals, latest reading, hourly viewing, sessions.

Every ``run_*`` function starts its streaming queries over ``source_dir``
(files arrive there), drains what is available, and returns the current
result. Calling it again with the same ``root`` resumes from the checkpoints
and folds in only the new files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewerlens import schemas
from viewerlens.functions.arith import ratio, trunc_div
from viewerlens.plans.activity import CH, GM
from viewerlens.plans.loads import invalid_sample
from viewerlens.plans.sessions import sessions_of_stretches, stretches_of
from viewerlens.functions.time import floor_minutes
from viewerlens.session import work_path
from viewerlens.streaming.upsert import BatchLog, run_to_end, sample_stream, start_log

FIELDS = schemas.STREAM_PEEKS.fieldNames()
LONG_MAX = 9223372036854775807


@dataclass(frozen=True)
class StreamSource:
    source_dir: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return sample_stream(spark, self.source_dir, schemas.STREAM_PEEKS, self.file_glob,
                             self.max_files_per_trigger)


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _logged(spark: SparkSession, src: StreamSource, log: BatchLog, checkpoint: str) -> DataFrame:
    """Drain the source into ``log`` and read all that it holds."""
    run_to_end(start_log(src.read(spark), log, checkpoint))
    return log.read(spark, schemas.STREAM_PEEKS)


def run_clean_ingest(spark: SparkSession, src: StreamSource, root: str) -> DataFrame:
    """Clean sample table: one row per (channel, instant), the earliest-ingested valid reading.

    Ties on ``ingested_at`` keep the larger viewer count (NULL lowest), then a known
    game before none and the least game id. Invalid
    readings (negative viewers, arrival before reading) go to the quarantine
    folder through their own append-only query. Valid ones are appended as they
    come; which of a key's readings counts is settled when the table is read.
    """
    stream = src.read(spark)
    quarantine = (stream.where(invalid_sample(stream)).writeStream.format("parquet").outputMode("append")
                  .option("path", _path(root, "quarantine"))
                  .option("checkpointLocation", _path(root, "_ckpt", "quarantine"))
                  .trigger(availableNow=True).start())
    log = BatchLog(_path(root, "samples"), lambda batch: batch.where(~invalid_sample(batch)))
    samples = _logged(spark, src, log, _path(root, "_ckpt", "samples"))
    run_to_end(quarantine)
    first = Window.partitionBy(CH, "pulled_at").orderBy("ingested_at", F.desc_nulls_last("viewers"), F.asc_nulls_last(GM))
    return samples.withColumn("_again", F.lag(F.lit(True)).over(first)).where(F.col("_again").isNull()).select(*FIELDS)


def run_channel_game_totals(spark: SparkSession, src: StreamSource, root: str) -> DataFrame:
    """Running samples, viewer sum and newest reading per (channel, game); whole hours on read."""
    log = BatchLog(_path(root, "totals"), lambda batch: batch.groupBy(CH, GM).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("viewers").alias("viewer_sum"),
        F.max("pulled_at").alias("last_pulled_at")))
    cur = _logged(spark, src, log, _path(root, "_ckpt")).groupBy(CH, GM).agg(
        F.sum("samples").alias("samples"), F.sum("viewer_sum").alias("viewer_sum"), F.max("last_pulled_at").alias("last_pulled_at"))
    return cur.select(CH, GM, "samples", "viewer_sum", trunc_div("viewer_sum", 6).alias("hours_watched"),
                      "last_pulled_at")


def run_live_now(spark: SparkSession, src: StreamSource, root: str) -> DataFrame:
    """The newest reading of every channel; a late row wins only with a newer ``pulled_at``."""
    # max() over the struct: newest reading, newest ingest, largest viewers (NULL lowest),
    # then a known game before none and the least game id.
    rank_viewers = F.coalesce(F.col("viewers"), F.lit(-LONG_MAX - 1))
    latest = F.max(F.struct(F.col("pulled_at").alias("_p"), F.col("ingested_at").alias("_i"),
                            rank_viewers.alias("_v"), F.col(GM).isNotNull().alias("_hasg"),
                            (-F.col(GM)).alias("_ng"), F.col(GM).alias("_g"), F.col("viewers").alias("_raw")))
    log = BatchLog(_path(root, "live_now"), lambda batch: batch.groupBy(CH).agg(latest.alias("_l")))
    return _logged(spark, src, log, _path(root, "_ckpt")).groupBy(CH).agg(F.max("_l").alias("_l")).select(
        CH, F.col("_l._g").alias(GM), F.col("_l._raw").alias("viewers"), F.col("_l._p").alias("pulled_at"),
        F.col("_l._i").alias("ingested_at"))


def run_hourly_game_viewers(spark: SparkSession, src: StreamSource, root: str) -> DataFrame:
    """Per clock hour of sample time and game: samples, distinct channels, viewer sum and mean.

    Figures are logged per (hour, game, channel), so distinct channels stay exact as
    late rows arrive; the hour-level figures are summed when read.
    """
    hour = floor_minutes("pulled_at", 60).alias("window_start")
    log = BatchLog(_path(root, "hour_game_channel"), lambda batch: batch.groupBy(hour, GM, CH).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("viewers").alias("viewer_sum"),
        F.count("viewers").alias("viewer_n")))
    cur = _logged(spark, src, log, _path(root, "_ckpt")).groupBy("window_start", GM, CH).agg(
        *[F.sum(c).alias(c) for c in ("samples", "viewer_sum", "viewer_n")])
    return cur.groupBy("window_start", GM).agg(
        F.sum("samples").alias("samples"), F.count(F.lit(1)).alias("channels"),
        F.sum("viewer_sum").alias("viewer_sum"), F.sum("viewer_n").alias("_vn")
    ).select("window_start", GM, "samples", "channels", "viewer_sum", ratio("viewer_sum", "_vn").alias("avg_viewers"))


def run_live_sessions(spark: SparkSession, src: StreamSource, root: str, gap_minutes: int = 30) -> DataFrame:
    """Live sessions from the stream: every batch adds its stretches, sessions are cut when read.

    Cutting sessions over the stretches of all batches lets a late reading join or
    merge sessions reported earlier.
    """
    log = BatchLog(_path(root, "stretches"), lambda batch: stretches_of(batch, gap_minutes))
    return sessions_of_stretches(_logged(spark, src, log, _path(root, "_ckpt")), gap_minutes)


def _source(base_dir: str) -> StreamSource:
    """The sample table as a stream, be it one file or a folder of part files.

    The pattern matches the table's own name only; Spark lists the files of a folder that it matches.
    """
    return StreamSource(f"{base_dir.rstrip('/')}/stream_peeks.parque[t]")


def peek_stream_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_clean_ingest(spark, _source(base_dir), work_path(spark, "stream_ingest"))


def stream_channel_game_totals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_channel_game_totals(spark, _source(base_dir), work_path(spark, "stream_totals"))


def stream_live_now_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_live_now(spark, _source(base_dir), work_path(spark, "stream_live_now"))


def stream_hourly_game_viewers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_hourly_game_viewers(spark, _source(base_dir), work_path(spark, "stream_hourly"))


def stream_live_sessions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_live_sessions(spark, _source(base_dir), work_path(spark, "stream_sessions"))


# -- reference SQL (DuckDB, tables as views under their own names): final results over the whole stream

PEEK_STREAM_INGEST_SQL = """
SELECT twitch_channel_id, twitch_game_id, viewers, pulled_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY twitch_channel_id, pulled_at
                               ORDER BY ingested_at ASC, viewers DESC NULLS LAST,
                                        twitch_game_id ASC NULLS LAST) AS rn
  FROM stream_peeks WHERE NOT coalesce(viewers < 0 OR ingested_at < pulled_at, false)) x
WHERE rn = 1
"""

STREAM_CHANNEL_GAME_TOTALS_SQL = """
SELECT twitch_channel_id, twitch_game_id, count(*) AS samples, CAST(sum(viewers) AS BIGINT) AS viewer_sum,
       CASE WHEN sum(viewers) >= 0 THEN CAST(sum(viewers) AS BIGINT) // 6
            ELSE -((-CAST(sum(viewers) AS BIGINT)) // 6) END AS hours_watched,
       max(pulled_at) AS last_pulled_at
FROM stream_peeks GROUP BY twitch_channel_id, twitch_game_id
"""

STREAM_LIVE_NOW_SQL = """
SELECT twitch_channel_id, twitch_game_id, viewers, pulled_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY twitch_channel_id
                               ORDER BY pulled_at DESC, ingested_at DESC, viewers DESC NULLS LAST,
                                        twitch_game_id ASC NULLS LAST) AS rn
  FROM stream_peeks) x
WHERE rn = 1
"""

STREAM_HOURLY_GAME_VIEWERS_SQL = """
SELECT date_trunc('hour', pulled_at) AS window_start, twitch_game_id, count(*) AS samples,
       count(DISTINCT twitch_channel_id) AS channels, sum(viewers) AS viewer_sum, avg(viewers) AS avg_viewers
FROM stream_peeks GROUP BY ALL
"""
