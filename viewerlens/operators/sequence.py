"""Previous-row lookups and gap sessions over ordered events, without one task per key.

A window partitioned only by channel would put every sample of a hot channel
into one task. Here each key's events are cut into buckets (a day, say): the
previous event inside a bucket comes from a window over ``(key, bucket)``,
and the first event of a bucket takes the last event of the key's previous
non-empty bucket from a small per-bucket frame. Results equal those of one
window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: Sequence[str], order: str, carry: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each ``c`` in ``carry``: the previous row by ``order``.

    ``order`` must be unique and non-null within a key, and ``bucket`` must not
    decrease as ``order`` grows. The first row of a key gets NULLs.
    """
    fields = [order, *carry]
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(order)
    for f in fields:
        b = b.withColumn(f"_in_{f}", F.lag(f).over(inner))
    b = b.withColumn("_first", F.row_number().over(inner) == 1)
    last = b.groupBy(*key, "_bucket").agg(F.max_by(F.struct(*fields), F.col(order)).alias("_last"))
    outer = Window.partitionBy(*key).orderBy("_bucket")
    last = last.select(*key, "_bucket", F.lag("_last").over(outer).alias("_carry"))
    j = b.join(last, [*key, "_bucket"])
    for f in fields:
        j = j.withColumn(f"{prefix}{f}", F.when(F.col("_first"), F.col("_carry")[f]).otherwise(F.col(f"_in_{f}")))
    return j.drop("_bucket", "_first", "_carry", *[f"_in_{f}" for f in fields])


def with_gap_sessions(df: DataFrame, key: Sequence[str], ts: str, gap_seconds: int,
                      bucket: Column, alias: str = "session_start", until: str | None = None) -> DataFrame:
    """Add the start of each row's session: a new session begins after a gap of more than ``gap_seconds``.

    A row covers the time from ``ts`` to ``until``, or ``ts`` alone; rows may repeat
    or overlap. ``bucket`` must not decrease as ``ts`` grows, and a row must end in
    the bucket it begins in. A gap of exactly ``gap_seconds``
    continues the session. Sessions found inside a bucket come from one window
    over ``(key, bucket)``; whether a bucket's first row starts a session, and
    which session earlier rows continue, come from a per-bucket summary.
    """
    # Wall-clock differences, which no session time zone changes.
    limit = F.make_dt_interval(secs=F.lit(gap_seconds))
    until = until or ts
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(ts)
    b = b.withColumn("_start_in", session_start(ts, until, limit, inner))
    b = b.withColumn("_run_in", F.max("_start_in").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    summary = b.groupBy(*key, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(until).alias("_last"), F.max("_start_in").alias("_last_in"))
    over = Window.partitionBy(*key).orderBy("_bucket")
    prev_last = F.lag("_last").over(over)
    summary = summary.withColumn(
        "_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > limit))
    summary = summary.withColumn(
        "_bucket_start", F.coalesce("_last_in", F.when(F.col("_first_starts"), F.col("_first"))))
    summary = summary.withColumn(
        "_carry", F.max("_bucket_start").over(over.rowsBetween(Window.unboundedPreceding, -1)))
    out = b.join(summary.select(*key, "_bucket", "_first", "_first_starts", "_carry"), [*key, "_bucket"])
    head = F.when(F.col("_first_starts"), F.col("_first")).otherwise(F.col("_carry"))
    return (out.withColumn(alias, F.coalesce(F.col("_run_in"), head))
            .drop("_bucket", "_start_in", "_run_in", "_first", "_first_starts", "_carry"))


def session_start(ts: str, until: str, limit: Column, ordered: WindowSpec) -> Column:
    """``ts`` where it lies more than ``limit`` after the end of all earlier rows, else NULL; NULL for the first row."""
    before = F.max(until).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return F.when(F.col(ts) - before > limit, F.col(ts))
