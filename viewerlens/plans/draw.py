"""How much a title itself adds to a channel's audience, apart from who streams it.

Each sample's log viewers are a level of its channel plus an effect of its title, by least squares. The
samples are summed up by channel and title once. The levels follow from the effects, so the equations left
have one unknown for each title of the catalogue; they are solved by conjugate gradients, where each step
is a pass over the channels and brings back one number for each title.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewerlens.plans.activity import CH, GM, trailing_window
from viewerlens.plans.common import kept, query_runner
from viewerlens.settings import ScoringSettings
from viewerlens.sources.tables import SourceTables

SOLVED = 1e-9
MOST_STEPS = 1000


def _over_channels(channels: DataFrame, size: int, step: Callable, combine: str = "sum") -> np.ndarray:
    """A number for each title, combined over all channels.

    ``step(title, n, logs, channel)`` gets the entries of a batch of channels, sorted by channel, and returns
    a number for each entry.
    """
    start, put = (0.0, np.add) if combine == "sum" else (np.inf, np.minimum)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.full(size, start)
        for batch in batches:
            lists = [batch.column(name) for name in ("titles", "n", "logs")]
            channel = np.repeat(np.arange(len(batch)), lists[0].value_lengths().to_numpy())
            title, n, logs = (column.flatten().to_numpy() for column in lists)
            if len(title):
                put.at(total, title, step(title, n, logs, channel))
        known = np.flatnonzero(total != start)
        yield pa.record_batch({"title": pa.array(known, pa.int32()), "value": pa.array(total[known])})

    rows = channels.mapInArrow(passed, "title int, value double").groupBy("title").agg(getattr(F, combine)("value").alias("value")).toPandas()
    out = np.full(size, start)
    out[rows["title"]] = rows["value"]
    return out


def _centred(values: np.ndarray, n: np.ndarray, channel: np.ndarray) -> np.ndarray:
    """The values less their channel's mean over its samples, times the samples."""
    return n * (values - (np.bincount(channel, n * values) / np.bincount(channel, n))[channel])


def title_effects(channels: DataFrame, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each title's effect, and the number of the first title that it is comparable with.

    Titles are comparable if channels link them. Effects average 0 over the ``samples`` of comparable titles.
    """
    size = len(samples)
    group = np.arange(size, dtype=float)
    while True:
        def least(title, n, logs, channel, group=group):
            first = np.full(channel[-1] + 1, np.inf)
            np.minimum.at(first, channel, group[title])
            return first[channel]

        linked = np.minimum(group, _over_channels(channels, size, least, "min"))
        linked = linked[linked.astype(int)]  # follow the first title's own first one
        if (linked == group).all():
            break
        group = linked
    group = group.astype(int)

    effects = np.zeros(size)
    left = _over_channels(channels, size, lambda title, n, logs, channel: _centred(logs / n, n, channel))
    scale = _over_channels(channels, size, lambda title, n, logs, channel: n - n * n / np.bincount(channel, n)[channel])
    alone = scale <= 1e-9 * samples  # no channel streams another title beside it
    scale[alone], left[alone] = 1.0, 0.0
    towards = left / scale
    size_left = first = left @ towards
    for _ in range(MOST_STEPS):
        if size_left <= SOLVED ** 2 * first:
            break
        change = _over_channels(channels, size, lambda title, n, logs, channel, x=towards: _centred(x[title], n, channel))
        change[alone] = 0.0
        step = size_left / (towards @ change)
        effects += step * towards
        left = left - step * change
        before, size_left = size_left, left @ (left / scale)
        towards = left / scale + size_left / before * towards
    mean = np.bincount(group, samples * effects, size) / np.maximum(1, np.bincount(group, samples, size))
    return effects - mean[group], group


def title_draw(t: SourceTables, s: ScoringSettings) -> DataFrame:
    """Per title: its group of comparable titles, channels, samples, and the factor by which it moves an audience.

    From the activity window's samples of titled games with a viewer count of 0 or more.
    """
    spark = t.stream_peeks.sparkSession
    per = (trailing_window(t.stream_peeks, s).where(F.col("viewers") >= 0).groupBy(CH, GM)
           .agg(F.count("*").alias("n"), F.sum(F.log1p("viewers")).alias("logs"))
           .join(t.games.where(F.col("title").isNotNull()), GM).groupBy(CH, "title").agg(F.sum("n").alias("n"), F.sum("logs").alias("logs")))
    per = kept(per, "channel_titles")
    # One row for each title of the catalogue.
    titles = kept(per.groupBy("title").agg(F.count("*").alias("channels"), F.sum("n").alias("samples"))
                  .withColumn("number", F.row_number().over(Window.orderBy("title")) - 1), "titles")
    entry = F.struct("number", F.col("n").cast("double").alias("n"), "logs")
    channels = per.join(titles.select("title", "number"), "title").groupBy(CH).agg(F.collect_list(entry).alias("e"))
    channels = kept(channels.select(F.col("e.number").alias("titles"), F.col("e.n").alias("n"), F.col("e.logs").alias("logs")), "channels")
    samples = titles.select("number", "samples").orderBy("number").toPandas()["samples"].to_numpy(float)
    effects, group = title_effects(channels, samples) if len(samples) else ([], [])
    found = spark.createDataFrame([(i, float(e), int(g)) for i, (e, g) in enumerate(zip(effects, group))], "number int, effect double, first int")
    groups = titles.select(F.col("number").alias("first"), F.col("title").alias("comparison_group"))
    return titles.join(found, "number").join(groups, "first").select(
        "title", "comparison_group", "channels", "samples", F.exp("effect").alias("draw"))


title_draw_query = query_runner(title_draw)
