"""Loads and publishing: lookup, dimension and sample tables; the scheduled scorecard refresh.

Tables are written under a caller-given root. The ``*_query`` runners place
them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewerlens import schemas
from viewerlens.plans.activity import CH
from viewerlens.plans.common import kept
from viewerlens.plans.loyalty import loyalty_scores, windows_scanned
from viewerlens.plans.scorecard import channel_profile, channel_scorecard, scorecard_of, stage_counts
from viewerlens.plans.variety import genre_lookup
from viewerlens.session import checkpoint_dir, work_path
from viewerlens.settings import ScoringSettings
from viewerlens.sources.csv import read_genre_csv, write_genre_csv
from viewerlens.sources.sinks import VersionedParquetTable
from viewerlens.sources.tables import SourceTables, load_tables, read_table

log = logging.getLogger(__name__)


# -- genre lookup ------------------------------------------------------------------------

def load_genre_lookup(raw: DataFrame, target: VersionedParquetTable) -> DataFrame:
    """Clean the raw ``title, genre`` rows (from the CSV or a table) and replace the lookup table."""
    target.replace(genre_lookup(raw), ["title", "genre"])
    return target.read(raw.sparkSession, schemas.GAME_GENRES)


def genre_lookup_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lookup in the CSV form that it is kept in, and load it from there."""
    path = work_path(spark, "genre_csv")
    write_genre_csv(read_table(spark, base_dir, "game_genres"), path)
    return load_genre_lookup(read_genre_csv(spark, path), VersionedParquetTable(work_path(spark, "genre_lookup")))


# -- channel dimension -------------------------------------------------------------------

@dataclass(frozen=True)
class LoadResult:
    table: DataFrame
    quarantine: DataFrame


def load_channel_dimension(channels: DataFrame, target: VersionedParquetTable,
                           quarantine: VersionedParquetTable) -> LoadResult:
    """Replace the channel table with rows whose id is present and unique; the rest go to quarantine."""
    repeated = (channels.where(F.col(CH).isNotNull()).groupBy(CH).agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1).select(CH, F.lit(True).alias("_repeated")))
    marked = channels.join(repeated, CH, "left").withColumn(
        "_bad", F.col(CH).isNull() | F.coalesce(F.col("_repeated"), F.lit(False))).drop("_repeated")
    checkpoint_dir(channels.sparkSession)
    marked = marked.checkpoint(eager=True)
    quarantine.replace(marked.where("_bad").drop("_bad"))
    target.replace(marked.where(~F.col("_bad")).drop("_bad"), ["twitch_channel_id", "name", "language"])
    spark = channels.sparkSession
    return LoadResult(target.read(spark, schemas.CHANNELS), quarantine.read(spark, schemas.CHANNELS))


def channel_dimension_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "channel_dimension")
    res = load_channel_dimension(read_table(spark, base_dir, "channels"),
                                 VersionedParquetTable(f"{root}/channels"),
                                 VersionedParquetTable(f"{root}/quarantine"))
    return res.table


# -- sample batches ----------------------------------------------------------------------

def invalid_sample(df: DataFrame) -> F.Column:
    """A reading is invalid with an error-code viewer count or an arrival before its reading."""
    return F.coalesce((F.col("viewers") < 0) | (F.col("ingested_at") < F.col("pulled_at")), F.lit(False))


SAMPLE_TABLE = T.StructType([*schemas.STREAM_PEEKS.fields, T.StructField("day", T.DateType())])


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> DataFrame:
    """Replace the given ``days`` of the day-partitioned table at ``path`` by ``rows``, also those without any.

    A large day is written by several tasks. Other days stay as they are.
    """
    spark = rows.sparkSession
    (rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    table = spark.read.schema(SAMPLE_TABLE).parquet(path)
    gone = table.select("day").distinct().join(days, "day", "left_semi").join(rows.select("day").distinct(), "day", "left_anti")
    for (day,) in gone.collect():  # days of this batch that had rows before, and have none now
        rows.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")
    return spark.read.schema(SAMPLE_TABLE).parquet(path)


def load_sample_batch(batch: DataFrame, table_path: str, quarantine_path: str | None = None) -> LoadResult:
    """Load raw sample files into the day-partitioned sample table; safe to rerun.

    Rows that agree in all five columns count once. Invalid rows go to a table of their own, beside
    the samples unless a path is given. A batch replaces all that both tables have of its days.
    """
    rows = kept(batch.select(*schemas.STREAM_PEEKS.fieldNames(), (~invalid_sample(batch)).alias("valid"),
                             F.to_date("pulled_at").alias("day")).dropDuplicates(), "sample_batch")
    days = rows.select("day").distinct()
    return LoadResult(replace_days(rows.where("valid").drop("valid"), days, table_path),
                      replace_days(rows.where("not valid").drop("valid"), days, quarantine_path or f"{table_path}_quarantine"))


def sample_batch_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_sample_batch(read_table(spark, base_dir, "stream_peeks"), work_path(spark, "sample_batch")).table


# -- scorecard publish and refresh -------------------------------------------------------

def publish_scorecard(card: DataFrame, targets) -> DataFrame:
    """Compute the scorecard once, then replace every target in order with its fixed columns.

    The result is checkpointed to the shared folder before any target is
    touched, so every target gets the same rows and a failure while computing
    leaves all targets as they were. Returns the contents of the last target.
    """
    checkpoint_dir(card.sparkSession)
    fixed = card.select(*schemas.SCORECARD_COLUMNS).checkpoint(eager=True)
    for target in targets:
        target.replace(fixed, schemas.SCORECARD_COLUMNS)
    return targets[-1].read(card.sparkSession)


def scorecard_publish_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "scorecard_publish")
    targets = [VersionedParquetTable(f"{root}/warehouse"), VersionedParquetTable(f"{root}/source_db")]
    return publish_scorecard(channel_scorecard(load_tables(spark, base_dir), ScoringSettings()), targets)


def refresh_scorecard(t: SourceTables, s: ScoringSettings, targets, counts_target=None) -> DataFrame:
    """The scheduled run: score every channel, report stage counts, and last replace the published tables.

    Scores and counts are complete before any published table is touched, so a failure
    in either leaves the old ones in place. The counts come from the stages of the scores.
    """
    t = windows_scanned(t, s)
    scores = loyalty_scores(t, s)
    card = scorecard_of(channel_profile(t, s), scores, s).checkpoint(eager=True)
    counts = stage_counts(t, s, scores, card).checkpoint(eager=True)
    for row in counts.collect():
        log.info("stage %s: %d rows", row.stage, row.rows)
    if counts_target is not None:
        counts_target.replace(counts)
    return publish_scorecard(card, targets)


def refresh_today(t: SourceTables, targets, counts_target=None, s: ScoringSettings = ScoringSettings()) -> DataFrame:
    """The scheduled run for the current date, which is read once, in the session's time zone."""
    today = t.stream_peeks.sparkSession.range(1).select(F.current_date()).first()[0]
    return refresh_scorecard(t, s.with_as_of(today), targets, counts_target)


def scorecard_refresh_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "scorecard_refresh")
    return refresh_scorecard(load_tables(spark, base_dir), ScoringSettings(),
                             [VersionedParquetTable(f"{root}/scorecard")],
                             VersionedParquetTable(f"{root}/stage_counts"))


# -- reference SQL (DuckDB, tables as views under their own names) -----------------------

GENRE_LOOKUP_LOAD_SQL = """
SELECT DISTINCT title, genre FROM game_genres WHERE title IS NOT NULL AND genre IS NOT NULL
"""

CHANNEL_DIMENSION_LOAD_SQL = """
SELECT twitch_channel_id, name, language FROM channels
WHERE twitch_channel_id IS NOT NULL
  AND twitch_channel_id IN (SELECT twitch_channel_id FROM channels GROUP BY 1 HAVING count(*) = 1)
"""

SAMPLE_BATCH_LOAD_SQL = """
SELECT DISTINCT *, CAST(pulled_at AS DATE) AS day FROM stream_peeks
WHERE NOT coalesce(viewers < 0 OR ingested_at < pulled_at, false)
"""
